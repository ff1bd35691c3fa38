"""SentencePiece encoding with the source bytes of every piece, and decoding.

A text is normalised by the model's compiled character map: at each place the longest prefix
in the map is replaced. Every normalised byte keeps the place in the text that it came from,
so a piece, which is a run of normalised bytes, points back at the bytes it stands for.

No piece reaches across a space that follows other text. Normalised texts are therefore cut
at such spaces, and each distinct unit is segmented once per task.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import common
from farelens.llm.batches import chunks, hand_back_memory, ragged, texts_of

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN, CONTROL, BYTE = 2, 3, 6  # kinds of pieces in model files
MAX_CACHED_UNITS = 150_000

codecs.register_error("replace_one_byte", lambda error: ("�", error.start + 1))


class CharacterMap:
    """Replacements of a compiled character map: a double-array trie of prefixes, then the new texts.

    A trie cell holds a label, the offset of its children and whether a prefix ends there.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.cells, self.texts = np.frombuffer(compiled[4:4 + size], "<u4").tolist(), compiled[4 + size:]
        # Pairs of bytes with which a prefix begins; most places in a text have none.
        self.begins = np.zeros((256, 256), bool)
        for first in range(256) if self.cells else ():
            if self.longest(bytes([first])):
                self.begins[first] = True
            elif self._child(self._offset(self.cells[0]), first) is not None:
                for second in range(256):
                    self.begins[first, second] = self._reaches(bytes([first, second]))

    @staticmethod
    def _offset(cell: int) -> int:
        return (cell >> 10) << ((cell & 512) >> 6)

    def _child(self, base: int, byte: int) -> int | None:
        at = base ^ byte
        return at if at < len(self.cells) and self.cells[at] & 0x800000FF == byte else None

    def _reaches(self, key: bytes) -> bool:
        base = self._offset(self.cells[0])
        for byte in key:
            at = self._child(base, byte)
            if at is None:
                return False
            base = at ^ self._offset(self.cells[at])
        return True

    def longest(self, data: bytes, begin: int = 0) -> tuple[int, bytes] | None:
        """End and new text of the longest prefix at ``begin``."""
        base, found = self._offset(self.cells[0]), None
        for end in range(begin, len(data)):
            at = self._child(base, data[end])
            if at is None:
                break
            base = at ^ self._offset(self.cells[at])
            if self.cells[at] >> 8 & 1:
                text = self.cells[base] & 0x7FFFFFFF
                found = end + 1, self.texts[text:self.texts.index(b"\0", text)]
        return found

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The mapped bytes and the place each came from, followed by the length of ``data``."""
        codes = np.frombuffer(data + b"\0", np.uint8)
        texts, places, done = [], [], 0
        for at in np.flatnonzero(self.begins[codes[:-1], codes[1:]]).tolist():
            if at >= done and (match := self.longest(data, at)):
                texts += [data[done:at], match[1]]
                places += [np.arange(done, at), np.full(len(match[1]), at)]
                done = match[0]
        return b"".join([*texts, data[done:]]), np.concatenate([*places, np.arange(done, len(data) + 1)])


class Normaliser:
    """Character map and white space rules of one model."""

    def __init__(self, rules) -> None:
        self.map, self.prefix, self.squeeze = CharacterMap(rules.precompiled_charsmap), rules.add_dummy_prefix, rules.remove_extra_whitespaces

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the place in ``text`` of each of its bytes and of its end."""
        data, places = self.map.apply(text.encode())
        blank = np.frombuffer(data, np.uint8) == 32
        if self.squeeze and blank.any():
            # Of several spaces the first stays; none stays at either end.
            keep = ~(blank & np.concatenate([[True], blank[:-1]]))
            last = np.flatnonzero(keep)[-1:]
            end = places[last] if len(last) and blank[last[0]] else places[-1:]
            keep[last] &= ~blank[last]
            data, places, blank = np.frombuffer(data, np.uint8)[keep].tobytes(), np.concatenate([places[:-1][keep], end]), blank[keep]
        if not data:
            return "", places[-1:]
        width = np.where(blank, len(SPACE.encode()), 1)
        if self.prefix:
            width[0] += len(SPACE.encode())
        return SPACE * self.prefix + data.decode().replace(" ", SPACE), np.repeat(places, np.append(width, 1))


class PieceCodec:
    """Encodes texts with the source places of their pieces, and decodes ids, by one model file.

    The model must mark the space before a word and spell unknown characters in bytes.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, training = proto.normalizer_spec, proto.trainer_spec
        if training.treat_whitespace_as_suffix or not rules.escape_whitespaces or not training.byte_fallback:
            raise ValueError("the model must mark the space before a word and spell unknown characters in bytes")
        self.normalise = Normaliser(rules)
        names, kinds = [piece.piece for piece in proto.pieces], np.array([piece.type for piece in proto.pieces])
        special = {UNKNOWN: lambda name: training.unk_surface.encode(), CONTROL: lambda name: b"", BYTE: lambda name: bytes([int(name[1:-1], 16)])}
        self.surfaces = [special.get(kind, lambda name: name.replace(SPACE, " ").encode())(name) for name, kind in zip(names, kinds)]
        self.shown = kinds != CONTROL
        self.opens = np.array([name.startswith(SPACE) for name in names]) & rules.add_dummy_prefix
        # Normalised bytes of each piece.
        self.sizes = np.where(kinds == BYTE, 1, [len(name.encode()) for name in names])
        # Units end before a space that follows text, and around ASCII characters that no longer piece holds.
        joined = [name for name, kind in zip(names, kinds) if kind not in special and len(name) > 1]
        alone = "".join(re.escape(chr(c)) for c in range(128) if not any(chr(c) in name for name in joined))
        if any(SPACE in name.lstrip(SPACE) for name in joined):
            self.units = lambda text: [text] if text else []
        else:
            self.units = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else "")).findall
        # The library segments units, which are normalised already.
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.segment = SentencePieceProcessor(model_proto=proto.SerializeToString(), num_threads=1).encode
        self.clear()

    def clear(self) -> None:
        self.codes: dict[str, int] = {}
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, units: list[str]) -> None:
        rows = self.segment(units)
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(rows), np.int32, int(lengths.sum()))])
        self.codes.update(zip(units, range(len(self.codes), len(self.starts))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, the number of ids per text, and the places of the pieces.

        A text with ``n`` ids has ``n + 1`` places: piece ``i`` stands for the bytes between
        places ``i`` and ``i + 1``.
        """
        if max(len(self.codes), len(self.ids) // 8) > MAX_CACHED_UNITS:
            self.clear()
        normal = [self.normalise(text) for text in texts]
        split = [self.units(text) for text, _ in normal]
        self._learn(list(set().union(*split).difference(self.codes)))
        units = np.fromiter(map(len, split), np.int64, len(split))
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(split)), np.int64, int(units.sum()))
        lengths = self.lengths[codes]
        ids = ragged(self.ids, self.starts[codes], lengths)
        counts = np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(units)])])
        # Each text has one more place than normalised bytes.
        widths = self.sizes[ids]
        starts = np.cumsum(widths) - widths + np.repeat(np.arange(len(texts)), counts)
        places, ends = np.concatenate([p for _, p in normal]), np.cumsum([len(p) for _, p in normal]) - 1
        return ids, counts, np.insert(places[starts], np.cumsum(counts), places[ends])

    def decode(self, ids: np.ndarray) -> str:
        """The text of one row of ids, without the space that normalisation puts in front."""
        data, first = b"".join(map(self.surfaces.__getitem__, ids.tolist())), ids[self.shown[ids]][:1]
        return data[int(self.opens[first].any()):].decode("utf-8", "replace_one_byte")


_codecs: dict[int, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """One codec per model and worker process."""
    key = hash(model)
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def _shared_model(spark: SparkSession, path: str | None):
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``ids`` and ``places`` of the pieces of ``text`` (null: of the empty text).

    Piece ``i`` stands for the UTF-8 bytes of the text from ``places[i]`` up to ``places[i + 1]``.
    No begin or end ids. Ill-formed bytes count as the replacement character. Existing columns of
    these names are replaced; other columns and repeated rows pass through.
    """
    shared = _shared_model(docs.sparkSession, model)
    rows = docs.drop("ids", "places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in chunks(batches, "text"):
            ids, counts, places = codec.encode(texts_of(batch.column("text")))
            lists = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.astype(np.int32)))
                     for sizes, values in ((counts, ids), (counts + 1, places))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=[*batch.schema.names, "ids", "places"])
        codec.clear()
        hand_back_memory()

    return rows.mapInArrow(run, rows.withColumns({name: F.lit(None).cast("array<int>") for name in ("ids", "places")}).schema)


def decode(rows: DataFrame, model: str | None = None) -> DataFrame:
    """Replace ``ids`` by ``decoded``, the text they stand for (null ids: the empty text)."""
    shared = _shared_model(rows.sparkSession, model)
    others = [F.col(f"`{c}`") for c in rows.columns if c not in ("ids", "decoded")]
    rows = rows.select(*others, F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                texts = [codec.decode(ids.values.to_numpy()) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=[*part.schema.names[:-1], "decoded"])
        hand_back_memory()

    return rows.mapInArrow(run, rows.drop("ids").withColumn("decoded", F.lit(None).cast("string")).schema)


def piece_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encode, summarise ids and spans, decode the ids again and summarise the texts.

    ``spanned`` counts the bytes of the text that its pieces stand for.
    """
    encoded = encode(docs.select("doc_id", "text"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        (F.element_at("places", -1) - F.element_at("places", 1)).cast("long").alias("spanned"), "ids")
    return decode(encoded, model).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"), "spanned")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece counts and digests of all documents after a round trip through the codec."""
    return piece_digests(common.read_table(spark, tables_dir, "documents"))
