"""Byte-level BPE encoding and decoding over rank files.

All distinct pieces of a chunk of text are merged together: pieces of similar length form a
padded matrix of token ids, and in every round each row merges its leftmost pair of minimum
rank. A merge removes one cell from every row still at work, so the matrix is compacted to
one column less; rows without a mergeable pair leave it.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import common
from farelens.llm.batches import UnitEncoder, chunks, hand_back_memory, ragged, texts_of

RANK_FILE = "byte_bpe_50k.tiktoken"
# The published split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int32).max
MATRIX_CELLS = 1 << 18
LONGEST_ROW = 256
QUEUED = 100_000


class PairTable:
    """Open-addressing hash table from pairs of token ids to the id of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self.bits = max(4, int(len(merged) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_RANK, np.int32)
        keys, slots = self._slots(left, right)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] < 0)
            self.keys[slots[free]] = keys[free]
            self.values[slots[free]] = merged[free]
            rest = self.keys[slots] != keys
            keys, slots, merged = keys[rest], (slots[rest] + 1) & ((1 << self.bits) - 1), merged[rest]

    def _slots(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, which are also the ranks; ``NO_RANK`` where the pair or a side is none."""
        found = np.full(left.shape, NO_RANK, np.int32)
        at = np.flatnonzero((left >= 0) & (right >= 0))
        keys, slots = self._slots(left.ravel()[at], right.ravel()[at])
        flat = found.ravel()
        while len(at):
            held = self.keys[slots]
            hit = held == keys
            flat[at[hit]] = self.values[slots[hit]]
            on = ~hit & (held >= 0)
            at, keys, slots = at[on], keys[on], (slots[on] + 1) & ((1 << self.bits) - 1)
        return flat.reshape(left.shape)


class BytePairCodec:
    """Encodes texts and decodes ids by one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self.pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.split = regex.compile(PATTERN).findall
        self.units = UnitEncoder(self.encode_texts)

    def _merge_rows(self, ids: np.ndarray, rows: np.ndarray, out: list) -> None:
        """Merge the rows of a padded matrix to the end and put each one's ids into ``out``."""
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        while len(rows):
            if ids.shape[1] > 1:
                at = ranks.argmin(axis=1)
                best = ranks[np.arange(len(rows)), at]
                active = best < NO_RANK
            else:
                active = np.zeros(len(rows), bool)
            for row, cells in zip(rows[~active].tolist(), ids[~active]):
                out[row] = cells[cells >= 0]
            if not active.all():
                ids, ranks, rows = ids[active], ranks[active], rows[active]
                if not len(rows):
                    return
                at, best = at[active], best[active]
            every = np.arange(len(rows))
            ids[every, at] = best
            keep = np.ones(ids.shape, bool)
            keep[every, at + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            keep = np.ones(ranks.shape, bool)
            keep[every, at] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            inner = at > 0
            ranks[every[inner], at[inner] - 1] = self.pairs.find(ids[every[inner], at[inner] - 1], best[inner])
            inner = at < ranks.shape[1]
            ranks[every[inner], at[inner]] = self.pairs.find(best[inner], ids[every[inner], at[inner] + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, with a queue of pairs in place of a matrix row.

        Pairs of the piece's own bytes are sorted once; only pairs made by merges enter a heap.
        """
        first = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.find(first[:-1], first[1:]).astype(np.int64)
        waiting = ranks * len(first) + np.arange(len(ranks))
        waiting = np.sort(waiting[ranks < NO_RANK])
        ids, after, before = (array("q", values.astype(np.int64).tobytes()) for values in (first, np.arange(1, len(first) + 1), np.arange(-1, len(first) - 1)))
        known: dict[tuple[int, int], int] = {}

        def rank(left: int, right: int) -> int:
            if (left, right) not in known:
                known[left, right] = int(self.pairs.find(np.array([left]), np.array([right]))[0])
            return known[left, right]

        made: list[int] = []
        for start in range(0, len(waiting) + 1, QUEUED):
            queue = waiting[start:start + QUEUED].tolist()
            queue.reverse()
            more = start + QUEUED < len(waiting)
            while queue or made and not more:
                merged, i = divmod(queue.pop() if queue and (not made or queue[-1] <= made[0]) else heapq.heappop(made), len(first))
                j = after[i]
                if ids[i] < 0 or j >= len(first) or rank(ids[i], ids[j]) != merged:
                    continue
                ids[i], ids[j], after[i] = merged, -1, after[j]
                if after[j] < len(first):
                    before[after[j]] = i
                for a, b in ((before[i], i), (i, after[i])):
                    if a >= 0 and b < len(first) and (found := rank(ids[a], ids[b])) < NO_RANK:
                        heapq.heappush(made, found * len(first) + a)
        done = np.frombuffer(ids, np.int64)
        return done[done >= 0].astype(np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        out: list = [None] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order, begin = np.argsort(sizes, kind="stable"), 0
        ordered = sizes[order]
        while begin < len(order) and ordered[begin] <= LONGEST_ROW:
            # Rows up to a quarter longer than the shortest share a matrix.
            width = min(LONGEST_ROW, int(ordered[begin]) * 5 // 4 + 1)
            end = min(int(np.searchsorted(ordered, width, side="right")), begin + max(1, MATRIX_CELLS // width))
            rows = order[begin:end]
            lengths, width = sizes[rows], int(ordered[end - 1])
            ids = np.full((len(rows), max(1, width)), -1, np.int32)
            ids[np.arange(ids.shape[1]) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join([pieces[i] for i in rows]), np.uint8)]
            self._merge_rows(ids, rows, out)
            begin = end
        for row in order[begin:]:
            out[row] = self._merge_long(pieces[row])
        return out

    def encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        index: dict[str, int] = {}
        rows = [[index.setdefault(piece, len(index)) for piece in self.split(text)] for text in texts]
        done = self.encode_pieces([piece.encode() for piece in index])
        return [done[row[0]] if len(row) == 1 else np.concatenate([done[i] for i in row]) if row else self.byte_ids[:0]
                for row in rows]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts end to end, and where each text begins and the last one ends."""
        sizes = self.token_sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        return ragged(self.token_bytes, self.token_starts[ids], sizes), ends


_codecs: dict[int, BytePairCodec] = {}


def _codec(rank_file: bytes) -> BytePairCodec:
    """One codec per rank file and worker process."""
    key = hash(rank_file)
    if key not in _codecs:
        _codecs[key] = BytePairCodec(rank_file)
    return _codecs[key]


def rank_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def _rank_file(spark: SparkSession, path: str | None):
    with open(path or rank_path(), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of ``text`` (null: of the empty text) without special tokens.

    Ill-formed bytes count as the replacement character. An existing ``ids`` column is replaced;
    other columns, repeated rows and their values pass through.
    """
    shared = _rank_file(docs.sparkSession, ranks)
    rows = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in chunks(batches, "text"):
            ids, counts = codec.units(texts_of(batch.column("text")))
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))],
                                             names=[*batch.schema.names, "ids"])
        codec.units.clear()
        hand_back_memory()

    return rows.mapInArrow(run, rows.withColumn("ids", F.lit(None).cast("array<int>")).schema)


def decode(rows: DataFrame, ranks: str | None = None) -> DataFrame:
    """Replace ``ids`` by ``decoded``, the bytes they stand for (null ids: no bytes)."""
    shared = _rank_file(rows.sparkSession, ranks)
    others = [c for c in rows.columns if c not in ("ids", "decoded")]
    rows = rows.select(*others, F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                lists = part.column(part.num_columns - 1)
                counts = np.diff(lists.offsets.to_numpy())
                data, ends = codec.decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
                binary = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], binary], names=[*part.schema.names[:-1], "decoded"])
        hand_back_memory()

    return rows.mapInArrow(run, rows.drop("ids").withColumn("decoded", F.lit(None).cast("binary")).schema)


def token_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode, summarise the ids, decode them again and summarise the bytes."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    encoded = encode(docs.select("doc_id", "text"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "ids")
    return decode(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents after a round trip through the codec."""
    return token_digests(common.read_table(spark, tables_dir, "documents"))
