"""Ranked lexical search: the best documents for each item of a query set.

A document is a vector of term impacts (how much a term's frequency counts for its length), an
item a vector of term counts; both carry the square root of the term's weight, and a score is
their inner product. As in LEMP, document vectors are ordered by length and cut into buckets.
A bucket whose longest vector can't reach an item's current lowest place, by Cauchy-Schwarz, is
skipped. Inside a bucket the item's rarest terms are added up first, and the rest is bounded by
what length is left. Documents that may still reach the list are scored again in integers.

The longest vectors are searched first; the lists they give are the bar for all others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm import common
from farelens.llm.batches import chunks, hand_back_memory, ragged

# Letters and digits of ASCII and all other characters, in UTF-8; only A to Z are lower-cased.
TERMS = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
TOP = 20
# Items are searched in blocks of this many bytes, so that what tasks share stays small.
ITEM_BYTES = 2_000_000
BUCKET = 4_096
# Share of the documents, the longest vectors, that sets the bar for the others.
FIRST_SHARE = 0.03
ROUNDING = 1 + 1e-9
NO_ID = np.iinfo(np.int64).max


def terms(text: bytes) -> list[bytes]:
    return TERMS.findall(text.lower())


def impacts(counts: np.ndarray, sizes: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """Impact of terms that occur ``counts`` times in documents of ``sizes`` terms."""
    length = 75 + 25 * sizes * documents // max(1, all_terms)
    return 1_000_000_000 * counts // (1000 * counts + 12 * length)


@dataclass(frozen=True)
class Items:
    """A block of items as sparse vectors over their own vocabulary."""

    ids: list
    vocabulary: dict[bytes, int]
    vectors: list[tuple[np.ndarray, np.ndarray]]  # terms and how often the item has them

    @classmethod
    def of(cls, rows: list[tuple[int | None, bytes]]) -> Items:
        vocabulary: dict[bytes, int] = {}
        counted = [Counter(vocabulary.setdefault(term, len(vocabulary)) for term in terms(text)) for _, text in rows]
        return cls([i for i, _ in rows], vocabulary, [(np.fromiter(c, np.int64, len(c)), np.fromiter(c.values(), np.int64, len(c))) for c in counted])


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """The query set in bounded blocks. Rows with the same ``item_id`` are one item with the terms of all its texts."""
    whole = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").cast("binary").alias("text"))
    block, held = [], 0
    for row in whole.toLocalIterator():
        block.append((row["item_id"], bytes(row["text"])))
        held += len(block[-1][1]) + 100
        if held > ITEM_BYTES:
            yield Items.of(block)
            block, held = [], 0
    if block:
        yield Items.of(block)


def _counted(docs: DataFrame, items: Items) -> DataFrame:
    """``doc_id, n, terms, counts``: all terms of a document, and which of the items' terms it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(items.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in chunks(batches, "text"):
            found = [terms(text or b"") for text in batch.column("text").to_pylist()]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            codes = np.fromiter(map(known.get, chain.from_iterable(found), repeat(-1)), np.int64, int(sizes.sum()))
            doc = np.repeat(np.arange(len(found)), sizes)[codes >= 0]
            cells, counts = np.unique(doc * len(known) + codes[codes >= 0], return_counts=True)
            held = np.bincount(cells // max(1, len(known)), minlength=len(found))
            offsets = pa.array(np.concatenate([[0], np.cumsum(held)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *[pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32)))
                                                           for values in (cells % max(1, len(known)), counts)]], names=["doc_id", "n", "terms", "counts"])
        hand_back_memory()

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>"))


def _lists(batch: pa.RecordBatch, *names: str) -> tuple[np.ndarray, ...]:
    """Row numbers and values of list columns of equal shape."""
    columns = [batch.column(name) for name in names]
    sizes = np.diff(columns[0].offsets.to_numpy())
    return np.repeat(np.arange(len(sizes)), sizes), *[column.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for column in columns]


def _vectors(counted: DataFrame, weights: np.ndarray, documents: int, all_terms: int) -> DataFrame:
    """``doc_id, length, terms, impacts``: document vectors of the items' terms that weigh something."""
    shared = counted.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, term, count = _lists(batch, "terms", "counts")
            impact = impacts(count, batch.column("n").to_numpy()[doc], documents, all_terms)
            length = np.sqrt(np.bincount(doc, shared.value[term] * impact.astype(float) ** 2, batch.num_rows))
            lists = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=batch.num_rows))]), pa.int32()),
                                              pa.array(values.astype(np.int32))) for values in (term, impact)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(length), *lists], names=["doc_id", "length", "terms", "impacts"])

    return counted.mapInArrow(run, "doc_id long, length double, terms array<int>, impacts array<int>").filter("length > 0")


class Search:
    """Best documents so far for each item, fed with buckets of document vectors."""

    def __init__(self, items: Items, weights: np.ndarray, bars: np.ndarray, top: int) -> None:
        self.weights, self.bars, self.top = weights, bars.copy(), top
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items.ids)  # scores, documents
        self.vectors, self.sizes = [], np.zeros(len(items.ids))
        for number, (term, count) in enumerate(items.vectors):
            order = np.argsort(-(count ** 2 * weights[term]), kind="stable")
            term, count = term[order], count[order]
            squares = np.cumsum((count ** 2 * weights[term])[::-1])[::-1]
            self.sizes[number] = math.sqrt(squares[0]) if len(term) else 0.0
            # The first terms hold three quarters of the vector's square; the others are bounded at first.
            ahead = int((squares > squares[:1] / 4).sum())
            self.vectors.append((term, count, ahead, math.sqrt(squares[ahead]) if ahead < len(term) else 0.0))

    def add(self, ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Search one bucket: document ids and vector lengths, and all their coordinates."""
        open_items = np.flatnonzero(self.sizes * lengths.max(initial=0) * ROUNDING >= self.bars)
        order = np.argsort(term, kind="stable")
        doc, impact = doc[order], impact[order]
        starts = np.searchsorted(term[order], np.arange(len(self.weights) + 1))
        places = np.arange(len(doc))
        for number in open_items.tolist():
            wanted, count, ahead, rest = self.vectors[number]
            held = starts[wanted + 1] - starts[wanted]
            at = ragged(places, starts[wanted], held)
            owner, first = doc[at], int(held[:ahead].sum())
            shares = np.repeat(count * self.weights[wanted], held) * impact[at]
            inner = np.bincount(owner[:first], shares[:first], len(ids))
            seen = np.bincount(owner[:first], np.repeat(self.weights[wanted[:ahead]], held[:ahead]) * impact[at[:first]].astype(float) ** 2, len(ids))
            left = np.sqrt(np.maximum(lengths ** 2 * ROUNDING - seen, 0))
            chosen = ((inner + rest * left) * ROUNDING >= self.bars[number])[owner]
            scores = np.zeros(len(ids), np.int64)
            np.add.at(scores, owner[chosen], shares[chosen])
            near = np.flatnonzero(scores >= self.bars[number])
            if len(near):
                scores, names = (np.concatenate(pair) for pair in zip(self.best[number], (scores[near], ids[near])))
                order = np.lexsort((names, -scores))[:self.top]
                self.best[number] = scores[order], names[order]
                if len(order) == self.top:
                    self.bars[number] = max(self.bars[number], scores[order[-1]])


def _found(vectors: DataFrame, items: Items, weights: np.ndarray, bars: np.ndarray, top: int) -> DataFrame:
    """``item, score, doc_id``: for every item its best documents, up to ``top`` from each task."""
    shared = vectors.sparkSession.sparkContext.broadcast((Items(items.ids, {}, items.vectors), weights, bars))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*shared.value, top)
        for batch in batches:
            for begin in range(0, batch.num_rows, BUCKET):
                part = batch.slice(begin, BUCKET)
                search.add(part.column("doc_id").fill_null(NO_ID).to_numpy(), part.column("length").to_numpy(), *_lists(part, "terms", "impacts"))
        scores, names = (np.concatenate(column) for column in zip(*search.best))
        item = np.repeat(np.arange(len(search.best)), [len(best[0]) for best in search.best])
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(scores), pa.array(names, mask=names == NO_ID)], names=["item", "score", "doc_id"])

    return vectors.mapInArrow(run, "item int, score long, doc_id long")


def _search_block(docs: DataFrame, items: Items, top: int) -> DataFrame:
    counted = common.staged(_counted(docs, items), "term-counts")
    documents, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the items, which a block bounds.
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(items.vocabulary), np.int64)
    for row in holders:
        weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1)))
    ordered = common.staged(_vectors(counted, weights, documents, all_terms)
                            .repartitionByRange(F.desc("length"), F.xxhash64("doc_id"))  # copies have equal lengths
                            .sortWithinPartitions(F.desc("length")), "term-vectors")
    bars = np.ones(len(items.ids), np.int64)
    cut = ordered.agg(F.percentile_approx("length", 1 - FIRST_SHARE)).first()[0] or 0.0
    first = common.staged(_found(ordered.filter(F.col("length") >= cut), items, weights, bars, top), "longest-found")
    lowest = first.groupBy("item").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores")).filter(F.size("scores") >= top)
    for row in lowest.select("item", F.get("scores", F.lit(top - 1)).alias("bar")).collect():
        bars[row["item"]] = row["bar"]
    # No vector shorter than this reaches any item's list.
    sizes = Search(items, weights, bars, top).sizes
    least = float((bars[sizes > 0] / sizes[sizes > 0]).min(initial=np.inf)) / ROUNDING
    rest = _found(ordered.filter((F.col("length") < cut) & (F.col("length") >= least)), items, weights, bars, top)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    names = F.array(*[F.lit(i).cast("long") for i in items.ids])
    return (first.unionByName(rest).withColumn("rank", rank).filter(F.col("rank") <= top)
            .select(F.get(names, F.col("item")).alias("item_id"), "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``top`` documents with a score above 0, ties by ``doc_id``.

    Null texts have no terms. Rows with the same ``doc_id`` are ranked as documents of their own;
    rows with the same ``item_id`` are one item. Items whose terms no document has give no rows.
    """
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in item_blocks(items):
        found = found.unionByName(_search_block(docs, block, top))
    return found


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search(common.read_table(spark, tables_dir, "documents"), common.read_table(spark, tables_dir, "benchmark"))
