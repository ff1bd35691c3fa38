"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A shingle is five consecutive words; its weight is its count in the text times a factor that
falls for shingles in more than a thousandth of all documents. Improved consistent weighted
sampling (a sampled shingle with its quantized weight) draws 64 samples per text whose
chance to agree is the texts' weighted Jaccard similarity. Texts that agree on a band of four
samples share a bucket; similarities within a bucket are then computed exactly, until every
two of its texts are connected or compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import common
from farelens.llm.batches import chunks, clean_text, hand_back_memory, ragged
from farelens.operators.graph import connected_components

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
# Document counts are kept in 2^21 hashed counters. A shingle whose counter stays below a
# thousandth of the documents has full weight; the weight of one in every document is half.
COUNTER_BITS, SEGMENT_BITS = 21, 15
COMMON_SHARE = 0.001
LEAST_WEIGHT = 0.5
FAN_IN = 64
# Hashing needs some dozens of bytes of memory for every byte of text.
CHUNK_BYTES = 1_000_000
# Large buckets are compared in pairs of blocks of about this many bytes of text.
BLOCK_BYTES = 4_000_000

_random = np.random.Generator(np.random.PCG64(20))
_BYTES = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(0, 1 << 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)
_FLIPS, _FACTORS = _random.integers(0, 1 << 63, (2, BANDS * ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# Draws (r, c, beta) of the sampling, in the order of the sample value of a unit weight. The
# top 16 bits of a shingle's hash pick the draw, so for unit weights the least hash wins.
_r, _c, _beta = _random.gamma(2, 1, 1 << 16), _random.gamma(2, 1, 1 << 16), _random.random(1 << 16)
_unit = np.log(_c) - _r * (1 - _beta)
_R, _LOG_C, _BETA, _UNIT = (values[np.argsort(_unit)] for values in (_r, np.log(_c), _beta, _unit))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct shingle, sorted; texts of 1 to 4 words have one.

    A word's hash is a difference of running sums over all bytes, so no word is handled alone.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.diff(blank.astype(np.int8), prepend=1)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    words = _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    last = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    doc = np.searchsorted(last, starts, side="right")
    n = np.bincount(doc, minlength=len(texts))
    padded, owners = np.concatenate([words, np.zeros(SHINGLE, np.uint64)]), np.concatenate([doc, np.full(SHINGLE, -1)])
    total = np.zeros(len(words), np.uint64)
    for i, factor in enumerate(_PLACES):
        total += np.where(owners[i:i + len(words)] == doc, padded[i:i + len(words)] * factor, np.uint64(0))
    first = np.concatenate([[0], np.cumsum(n)])[:-1]
    position = np.arange(len(words)) - first[doc]
    whole = (position + SHINGLE <= n[doc]) | (position == 0)
    doc, hashes = doc[whole], _mixed(total[whole])
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return doc[at], hashes[at], np.diff(np.append(at, len(doc)))


def _document_counts(texts: DataFrame) -> DataFrame:
    """Hashed document counts of all shingles: ``segment, counts``, summed over a tree of tasks."""
    width = 1 << SEGMENT_BITS

    def packed(segment: int, part: int, counts: np.ndarray) -> dict:
        return {"segment": segment, "part": part, "counts": zlib.compress(counts.astype("<u8").tobytes(), 1)}

    schema = pa.schema([("segment", pa.int32()), ("part", pa.int64()), ("counts", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in chunks(batches, "text", CHUNK_BYTES):
            _, hashes, _ = shingles(batch.column(0).cast(pa.binary()).to_pylist())
            totals += np.bincount((hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(totals))
        part = TaskContext.get().partitionId()
        rows = [packed(i, part, row) for i, row in enumerate(totals.reshape(-1, width)) if row.any()]
        yield pa.RecordBatch.from_pylist(rows, schema)
        hand_back_memory()

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(width, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(zlib.decompress(counts.as_py()), "<i8")
        return pa.Table.from_pylist([packed(table["segment"][0].as_py(), table["part"][0].as_py() // FAN_IN, total)], schema)

    ddl = "segment int, part long, counts binary"
    summed = common.staged(texts.mapInArrow(count, ddl), "shingle-counts")
    parts = (summed.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        summed = summed.groupBy("segment", F.floor(F.col("part") / FAN_IN)).applyInArrow(add, ddl)
        parts = -(-parts // FAN_IN)
    return summed


def common_shingles(texts: DataFrame, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Counters of shingles in more than ``COMMON_SHARE`` of the documents, and their weights.

    At most 2^21 pairs by construction, whatever the corpus.
    """
    least = max(2.0, COMMON_SHARE * documents)

    def heavy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, counts in zip(batch.column("segment").to_pylist(), batch.column("counts").to_pylist()):
                values = np.frombuffer(zlib.decompress(counts), "<i8")
                at = np.flatnonzero(values > least)
                yield pa.RecordBatch.from_pydict({"counter": at + (segment << SEGMENT_BITS), "documents": values[at]})

    rows = sorted(_document_counts(texts).mapInArrow(heavy, "counter long, documents long").collect())
    counts = np.array([row["documents"] for row in rows], float)
    share = np.log(np.maximum(documents / np.maximum(counts, 1), 1)) / np.log(max(documents / least, 2))
    return np.array([row["counter"] for row in rows], np.int64), LEAST_WEIGHT + (1 - LEAST_WEIGHT) * np.minimum(share, 1)


def weights(hashes: np.ndarray, counts: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    counters, factors = frequent
    result = counts.astype(float)
    if len(counters):
        own = (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)
        at = np.minimum(np.searchsorted(counters, own), len(counters) - 1)
        result *= np.where(counters[at] == own, factors[at], 1.0)
    return result


def samples(doc: np.ndarray, hashes: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have shingles and their sampled values, one column per draw."""
    starts = np.flatnonzero(np.diff(doc, prepend=-1))
    out = np.empty((len(starts), BANDS * ROWS), np.uint64)
    other = np.flatnonzero(weight != 1)
    log_weight, low = np.log(weight[other]), np.uint64((1 << 48) - 1)
    for k in range(out.shape[1]):
        keys = (hashes ^ _FLIPS[k]) * _FACTORS[k]
        if len(other):
            own = keys[other]
            draw = (own >> np.uint64(48)).astype(np.int64)
            r, beta = _R[draw], _BETA[draw]
            level = np.floor(log_weight / r + beta)
            value = _LOG_C[draw] - r * (level - beta + 1)
            place = np.minimum(np.searchsorted(_UNIT, value), (1 << 16) - 1).astype(np.uint64)
            quantum = level.astype(np.int64).astype(np.uint64) * _BASE
            keys[other] = place << np.uint64(48) | (own ^ quantum) & low
        out[:, k] = np.minimum.reduceat(keys, starts) & low if len(starts) else 0
    return doc[starts], out


def _signatures(texts: DataFrame, frequent) -> DataFrame:
    """``doc_id, copy, bytes, bands``: a digest and the length of the text, and its hashed bands (none without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", CHUNK_BYTES):
            doc, hashes, counts = shingles(batch.column("text").cast(pa.binary()).to_pylist())
            found, drawn = samples(doc, hashes, weights(hashes, counts, frequent.value))
            bands = _mixed((drawn.reshape(-1, BANDS, ROWS) * _PLACES[:ROWS]).sum(axis=2, dtype=np.uint64)).astype(np.int64)
            has = np.zeros(batch.num_rows, np.int64)
            has[found] = BANDS
            offsets = pa.array(np.concatenate([[0], np.cumsum(has)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), pc.binary_length(batch.column("text")).cast(pa.int64()),
                                              pa.ListArray.from_arrays(offsets, pa.array(bands.ravel()))], names=["doc_id", "copy", "bytes", "bands"])
        hand_back_memory()

    return texts.select("doc_id", "text", F.md5("text").alias("copy")).mapInArrow(run, "doc_id long, copy string, bytes long, bands array<long>")


def similarities(left: list[bytes], right: list[bytes], frequent) -> np.ndarray:
    """Weighted Jaccard similarity of the texts at equal places."""
    (d1, h1, c1), (d2, h2, c2) = shingles(left), shingles(right)
    w1, w2 = weights(h1, c1, frequent), weights(h2, c2, frequent)
    doc, hashes, weight = np.concatenate([d1, d2]), np.concatenate([h1, h2]), np.concatenate([w1, w2])
    order = np.lexsort((hashes, doc))
    doc, hashes, weight = doc[order], hashes[order], weight[order]
    both = np.flatnonzero((doc[1:] == doc[:-1]) & (hashes[1:] == hashes[:-1]))
    shared = np.bincount(doc[both], np.minimum(weight[both], weight[both + 1]), len(left))
    return shared / np.maximum(np.bincount(doc, weight, len(left)) - shared, 1e-12)


def connections(doc: np.ndarray, hashes: np.ndarray, weight: np.ndarray, component: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Pairs of texts, at most one per text, that connect all texts linked by their similarity.

    Takes the shingles of all texts in text order. Texts of one component are connected already.
    With two blocks, only texts of different blocks are compared. A text just connected is the
    next to be compared, so the texts around a common original are soon joined.
    """
    n, component, across = len(component), component.copy(), block.min() != block.max()
    order = np.argsort(hashes, kind="stable")
    holders, held = doc[order], weight[order]
    starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    lengths = np.diff(starts, append=len(order))
    shingle = np.empty(len(order), np.int64)
    shingle[order] = np.repeat(np.arange(len(starts)), lengths)
    rows, total, places = np.searchsorted(doc, np.arange(n + 1)), np.bincount(doc, weight, n), np.arange(len(order))
    waiting, pairs = np.ones(n, bool), [np.zeros((0, 2), np.int64)]
    for first in range(n):
        following = [first]
        while following:
            text = following.pop()
            others = waiting & (component != component[text])
            if across:
                others &= block != block[text]
            if not waiting[text] or not others.any():
                waiting[text] = False
                continue
            waiting[text] = False
            own = slice(rows[text], rows[text + 1])
            at = ragged(places, starts[shingle[own]], lengths[shingle[own]])
            shared = np.bincount(holders[at], np.minimum(held[at], np.repeat(weight[own], lengths[shingle[own]])), n)
            near = np.flatnonzero(others & (shared / np.maximum(total + total[text] - shared, 1e-12) >= SIMILARITY))
            joined, one = np.unique(component[near], return_index=True)
            component[np.isin(component, joined)] = component[text]
            pairs.append(np.stack([np.full(len(one), text), near[one]], axis=1))
            following.extend(near.tolist())
    return np.concatenate(pairs)


def _held(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    return common.staged(texts.join(wanted.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near-candidates")


def _connected_in_buckets(members: DataFrame, texts: DataFrame, frequent) -> DataFrame:
    """Links ``a, b`` that connect the similar texts of every bucket.

    ``members`` has ``band, key, doc_id, bytes, component``. A bucket needs work if it has more
    than two texts and not all are in the component of its first text. The texts outside that
    component are compared with all others, in pairs of blocks.
    """
    digests = [F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"digest_{i}") for i in range(2)]
    buckets = (members.groupBy("band", "key").agg(F.min_by("component", "doc_id").alias("settled"), F.min("component").alias("least"),
                                                  F.max("component").alias("most"), F.count(F.lit(1)).alias("n"), *digests)
               .filter("n > 2 AND least != most")
               .groupBy("n", "digest_0", "digest_1", "settled").agg(F.min(F.struct("band", "key")).alias("bucket"))  # equal buckets once
               .select("bucket.*", "settled"))
    outside = F.col("component") != F.col("settled")
    chosen = common.staged(members.join(buckets, ["band", "key"]).withColumn("outside", outside).drop("settled"), "near-buckets")

    def blocks(rows: Column) -> Column:
        return F.ceil(F.sum(F.when(rows, F.col("bytes")).otherwise(0)) / BLOCK_BYTES).cast("int")

    sizes = chosen.groupBy("band", "key").agg(blocks(F.lit(True)).alias("all"), blocks(F.col("outside")).alias("out"), blocks(~F.col("outside")).alias("in"))
    small, place = F.col("all") == 1, F.xxhash64("doc_id")
    dealt = (chosen.join(sizes, ["band", "key"])
             .withColumn("block", F.when(small, 0).when(F.col("outside"), F.pmod(place, "out")).otherwise(F.col("out") + F.pmod(place, "in")).cast("int"))
             .withColumn("last", F.when(small, 0).otherwise(F.col("out") + F.col("in") - 1)))
    block = F.col("block")
    later = F.transform(F.filter(F.sequence("block", "last"), lambda j: block < F.col("out")), lambda j: F.struct(block.alias("i"), j.alias("j")))
    earlier = F.transform(F.filter(F.sequence(F.lit(0), F.col("out") - 1), lambda i: i < block), lambda i: F.struct(i.alias("i"), block.alias("j")))
    rows = (dealt.select("band", "key", "doc_id", "component", "block", F.explode(F.concat(later, earlier)).alias("pair"))
            .select("band", "key", "pair.*", "doc_id", "component", "block").join(_held(texts, chosen.select("doc_id")), "doc_id"))

    def connect(table: pa.Table) -> pa.Table:
        found, done = [], 0
        for part in chunks(iter(table.to_batches()), "text", CHUNK_BYTES):
            doc, hashes, counts = shingles(part.column("text").cast(pa.binary()).to_pylist())
            found.append((doc + done, hashes, weights(hashes, counts, frequent.value)))
            done += part.num_rows
        pairs = connections(*map(np.concatenate, zip(*found)), table.column("component").to_numpy(), table.column("block").to_numpy())
        ids = table.column("doc_id").to_numpy()
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return common.staged(rows.groupBy("band", "key", "i", "j").applyInArrow(connect, "a long, b long"), "near-connections")


def _verified(pairs: DataFrame, texts: DataFrame, frequent) -> DataFrame:
    """Add ``similarity`` to pairs ``a, b`` of document ids."""
    held = _held(texts, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")))
    left, right = (held.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text_a", CHUNK_BYTES):
            for part in chunks(iter([batch]), "text_b", CHUNK_BYTES):
                found = similarities(*(part.column(c).cast(pa.binary()).to_pylist() for c in ("text_a", "text_b")), frequent.value)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(found)], names=["a", "b", "similarity"])
        hand_back_memory()

    rows = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return common.staged(rows.mapInArrow(run, "a long, b long, similarity double"), "near-links")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id``: the smallest id among the documents linked by near-duplicate texts.

    Equal texts are one text. The others of a band's bucket are compared with its first text,
    which settles most buckets in linear time. In the rest, all texts not yet connected are
    compared with each other. Null texts and texts without a word stay alone; rows with the
    same ``doc_id`` count as one document.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), clean_text().alias("text"))
    frequent = spark.sparkContext.broadcast(common_shingles(texts.select("text"), docs.count()))
    signed = common.staged(_signatures(texts, frequent), "near-signatures")
    worded = signed.filter(F.size("bands") > 0)
    first = worded.groupBy("copy").agg(F.min("doc_id").alias("first"), F.any_value("bands").alias("bands"), F.any_value("bytes").alias("bytes"))
    first = common.staged(first.filter("first is not null"), "near-texts")

    single = first.select(F.col("first").alias("doc_id"), "bytes", F.posexplode("bands").alias("band", "key"))
    heads = single.groupBy("band", "key").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    stars = single.join(heads, ["band", "key"]).filter("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    near = connected_components(_verified(stars, texts, frequent).filter(F.col("similarity") >= SIMILARITY))
    members = single.join(near.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    more = _connected_in_buckets(members, texts, frequent)
    near = connected_components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    classes = first.join(near, first["first"] == near["node"], "left").select("copy", F.coalesce("component", "first").alias("class_id"))
    return (signed.withColumn("copy", F.when(F.size("bands") > 0, F.col("copy"))).join(classes, "copy", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate class; the document that names the class is kept."""
    classes = near_duplicate_classes(common.read_table(spark, tables_dir, "documents"))
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of every class, with its columns unchanged."""
    extra = near_duplicate_classes(docs).filter("doc_id != class_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
