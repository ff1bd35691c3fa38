"""Token-id files with direct access to every id.

Directly addressable codes: an id is cut into 8-bit chunks, lowest first. Level 0 holds the
first chunk of every id and a bitmap of the ids that go on; level 1 the second chunk of those,
and so on. A directory of running bit counts turns a position in one level into the position
in the next, so any id is read without decoding its neighbours.

One file holds a range of documents in ``doc_id`` order: a JSON header with the size of every
array, then the arrays themselves.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm import common
from farelens.llm.batches import chunks, clean_text, hand_back_memory, ragged

if TYPE_CHECKING:
    from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
MAGIC = b"DACIDS1\n"
BLOCK = 512
# A file is closed once it holds so many ids.
IDS_PER_FILE = 2_000_000
# Files that one task reads back when there are more than the cluster's cores take at once.
FILES_PER_TASK = 64
# Bytes of text whose distinct words are encoded once, and words encoded in one call.
CHUNK_BYTES = 16_000_000
JOINED_WORDS = 200
BLANK = r"[\x09-\x0D\x1C-\x1F\x{85}\p{Z}]"
# White space at either end of a text or beside a space; a text without anything, too.
LOOSE_SPACE = rf"\A{BLANK}|{BLANK}\z|{BLANK} | {BLANK}|\A\z"
# Words of Latin letters, digits, line ends and ASCII signs but the apostrophe, which opens contractions.
PLAIN_WORD = r"\A[\n!-&(-~À-ÖØ-öø-ƺ]+\z"
# Vocabulary entries that lie within one match of the pattern in such words, after a leading space: letters, digits,
# signs or one control character. The vocabulary writes control characters as U+0100 to U+0121, and bytes of
# other letters as U+00A1 to U+00FF and U+0122 to U+0143.
ONE_MATCH = re.compile("[A-Za-z\u00A1-\u00FF\u0122-\u0143]*|[0-9]+|[!-/:-@\\[-`{-~]+|[\u0100-\u0121]")
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class DirectIds:
    """Directly addressable ids as a list of levels (chunks, continuation bitmap, rank directory)."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        self.levels = levels

    @classmethod
    def pack(cls, ids: np.ndarray) -> DirectIds:
        levels, rest = [], ids.astype(np.uint32)
        while len(rest) or not levels:
            more = rest > 0xFF
            bits = np.packbits(more, bitorder="little")
            bits = np.concatenate([bits, np.zeros(-len(bits) % (BLOCK // 8), np.uint8)])
            ones = _ONES[bits].reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
            levels.append(((rest & 0xFF).astype(np.uint8), bits, (np.cumsum(ones, dtype=np.uint32) - ones).astype(np.uint32)))
            rest = rest[more] >> 8
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """The ids at any positions."""
        ids, out = np.zeros(len(positions), np.uint32), np.arange(len(positions))
        at = np.asarray(positions, np.int64)
        for level, (parts, bits, directory) in enumerate(self.levels):
            ids[out] |= parts[at].astype(np.uint32) << np.uint32(8 * level)
            more = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            at, out = at[more], out[more]
            if not len(at):
                break
            # Rank: the directory up to the block, whole bytes of the block, the bits before the position.
            block = bits.reshape(-1, BLOCK // 8)[at // BLOCK]
            before = np.arange(BLOCK // 8) < ((at % BLOCK) >> 3)[:, None]
            within = bits[at >> 3] & ((1 << (at & 7)) - 1).astype(np.uint8)
            at = directory[at // BLOCK].astype(np.int64) + (_ONES[block] * before).sum(axis=1, dtype=np.int64) + _ONES[within]
        return ids

    def all(self) -> np.ndarray:
        """Every id in order, level by level."""
        ids, where = np.zeros(len(self), np.uint32), np.arange(len(self))
        for level, (parts, bits, _) in enumerate(self.levels):
            ids[where] |= parts.astype(np.uint32) << np.uint32(8 * level)
            where = where[np.unpackbits(bits, count=len(parts), bitorder="little").astype(bool)]
        return ids


def dump(ids: np.ndarray, doc_ids: np.ndarray, ends: np.ndarray) -> bytes:
    """The bytes of one file: ids, document ids and the end of each document within the file."""
    arrays = [np.asarray(doc_ids, np.int64), np.asarray(ends, np.int64), *[a for level in DirectIds.pack(ids).levels for a in level]]
    header = json.dumps([[a.dtype.str, len(a)] for a in arrays]).encode()
    return b"".join([MAGIC, len(header).to_bytes(4, "little"), header, *[a.tobytes() for a in arrays]])


def load(data: bytes) -> tuple[DirectIds, np.ndarray, np.ndarray]:
    if data[:8] != MAGIC:
        raise ValueError("not a token-id file")
    at, arrays = 12 + int.from_bytes(data[8:12], "little"), []
    for kind, length in json.loads(data[12:at]):
        arrays.append(np.frombuffer(data, kind, length, at))
        at += arrays[-1].nbytes
    return DirectIds([tuple(arrays[i:i + 3]) for i in range(2, len(arrays), 3)]), arrays[0], arrays[1]


class WordEncoder:
    """Token ids of texts under a byte-level tokenizer, encoding each distinct word of a chunk once.

    Byte-level tokenizers split texts by a pattern whose matches never reach across a single
    space between two other characters, so such spaces cut a text into independent words.
    Texts with other white space around spaces or at their ends are encoded whole.

    New words are encoded many at a time and told apart by the tokens that begin with a space.
    Where they hold only Latin letters, digits and ASCII signs, the pattern is left out, which
    takes half the time: merging bytes gives the same ids unless a token reaches across a place
    where the pattern would cut. Such tokens are known from the vocabulary; where one comes
    out, those words are encoded again with the pattern.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(definition)
        splits, model = parts.get("pre_tokenizer") or {}, parts["model"]
        self.merger = None
        if (splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not parts.get("normalizer")
                and model["type"] == "BPE" and not model.get("dropout") and not model.get("ignore_merges")):
            self.merger = Tokenizer.from_str(definition)
            self.merger.encode_special_tokens = True
            self.merger.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        space = self.tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        self.opens, self.crosses = np.zeros((2, self.tokenizer.get_vocab_size()), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.opens[i] = token.startswith(space)
            self.crosses[i] = not ONE_MATCH.fullmatch(token.removeprefix(space))

    @staticmethod
    def _ids(text: str, tokenizer: Tokenizer) -> np.ndarray:
        return np.asarray(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _words(self, words: pa.Array, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that each follow a space, and the number of ids of each word."""
        starts = np.append(np.arange(0, len(words), JOINED_WORDS), len(words)).astype(np.int32)
        rows = []
        for text in pc.binary_join(pa.ListArray.from_arrays(starts, words), " "):
            text = " " + text.as_py()
            ids = self._ids(text, tokenizer)
            if tokenizer is self.merger and self.crosses[ids].any():
                ids = self._ids(text, self.tokenizer)
            rows.append(ids)
        ids = np.concatenate(rows) if rows else np.zeros(0, np.int32)
        counts = np.diff(np.flatnonzero(self.opens[ids]), append=len(ids))
        if len(counts) != len(words):
            raise ValueError("the tokenizer joins text across single spaces")
        return ids, counts

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each text."""
        whole = pc.match_substring_regex(texts, LOOSE_SPACE)
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        firsts = words.offsets.to_numpy()[:-1]
        # No space comes before the first word of a text.
        heads = pc.if_else(whole, texts, pc.list_element(words, 0))
        coded = words.flatten().dictionary_encode()
        codes, known = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        codes[firsts] = len(known) + np.arange(len(texts))
        used = np.zeros(len(known) + len(texts), bool)
        used[codes] = True
        plain = pc.match_substring_regex(known, PLAIN_WORD).to_numpy(zero_copy_only=False) & (self.merger is not None)
        chosen = [np.flatnonzero(used[:len(known)] & kind) for kind in (plain, ~plain)]
        learned = [self._words(known.take(pa.array(chosen[0])), self.merger), self._words(known.take(pa.array(chosen[1])), self.tokenizer)]
        rows = [self._ids(text.as_py(), self.tokenizer) for text in heads]
        ids = np.concatenate([learned[0][0], learned[1][0], *rows])
        lengths = np.concatenate([learned[0][1], learned[1][1], [len(row) for row in rows]]).astype(np.int64)
        place = np.zeros(len(used), np.int64)
        place[np.concatenate([*chosen, len(known) + np.arange(len(texts))])] = np.arange(len(lengths))
        codes = place[codes]
        found = lengths[codes]
        return ragged(ids, (np.cumsum(lengths) - lengths)[codes], found), np.add.reduceat(found, firsts)


_encoders: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    if definition not in _encoders:
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


FILES = "file string, part int, number int, n_docs long, n_ids long"


def write_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize ``text``, append the end id to each document and write files below ``folder``.

    Returns the written files in document order with ``start``, the ids before each file.
    Null texts hold only the end id; rows are never dropped, whatever their ``doc_id``. A task
    that runs twice writes other file names; only the files listed in the result count.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    missing = np.iinfo(np.int64).min

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(definition.value), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        held: list = []
        number = 0

        def flush() -> pa.RecordBatch:
            ids, doc_ids, counts = (np.concatenate(column) for column in zip(*held))
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.ids"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(dump(ids, doc_ids, np.cumsum(counts)))
            held.clear()
            return pa.RecordBatch.from_pydict(
                {"file": [name], "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                 "n_docs": [len(doc_ids)], "n_ids": [len(ids)]})

        for batch in chunks(batches, "text", CHUNK_BYTES):
            ids, counts = encoder(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), END_ID)
            held.append((ids, batch.column("doc_id").fill_null(missing).to_numpy(), counts + 1))
            if sum(len(h[0]) for h in held) >= IDS_PER_FILE:
                yield flush()
                number += 1
        if held:
            yield flush()
        hand_back_memory()

    # Texts are cleaned after the shuffle, as sampling the ranges reads every row once more.
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .select("doc_id", clean_text().alias("text")))
    files = common.staged(ordered.mapInArrow(run, FILES), "token-file-list")
    # Only one row per writing task is summed in one place; the files of a task are summed apart.
    def earlier(rows: Window) -> Column:
        return F.coalesce(F.sum("n_ids").over(rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = (files.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
             .select("part", earlier(Window.orderBy("part")).alias("_before")))
    start = F.col("_before") + earlier(Window.partitionBy("part").orderBy("number"))
    return files.join(parts, "part").select(*files.columns, start.alias("start"))


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the files back: ``doc_id, start, n_tokens, ids_crc32`` for every document."""
    missing = np.iinfo(np.int64).min

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns)):
                with store.open_input_stream(f"{root}/{name}") as file:
                    packed, doc_ids, ends = load(file.read())
                data, starts = memoryview(packed.all().astype("<u4").tobytes()), np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, mask=doc_ids == missing), "start": starts + start,
                    "n_tokens": ends - starts, "ids_crc32": pa.array(sums, pa.int64())})

    # A fixed number of tasks, because the list itself is too small for Spark to spread.
    count, slots = files.count(), 4 * files.sparkSession.sparkContext.defaultParallelism
    spread = files.select("file", "start").repartition(max(1, min(count, slots), count // FILES_PER_TASK), "file")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token-id files and read back."""
    folder = common.scratch_path(spark, "token-files")
    return read_files(write_files(common.read_table(spark, tables_dir, "documents"), folder), folder)
