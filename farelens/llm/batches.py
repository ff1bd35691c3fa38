"""Arrow-batch helpers for operators that read whole texts in Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1_500_000
MAX_CACHED_UNITS = 150_000


def clean_text(text: str = "text") -> Column:
    """The text as well-formed UTF-8, empty where null, so that Python can always decode it."""
    return F.coalesce(F.make_valid_utf8(F.col(text)), F.lit(""))


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``limit`` bytes of ``column``, or one row where that is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, begin = np.cumsum(sizes), 0
        while begin < batch.num_rows:
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def texts_of(column: pa.Array) -> list[str]:
    """Texts of a string column: empty where null, ill-formed bytes as the replacement character."""
    try:
        return [text or "" for text in column.to_pylist()]
    except UnicodeDecodeError:
        return [(data or b"").decode("utf-8", "replace") for data in column.cast(pa.binary()).to_pylist()]


def hand_back_memory() -> None:
    """Return freed memory to the system: worker processes live on after a task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``values[starts[i]:starts[i] + lengths[i]]``."""
    total = int(lengths.sum())
    if not total:
        return values[:0]
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return values[shift + np.arange(total)]


class UnitEncoder:
    """Token ids of texts, encoding each distinct space-separated unit once.

    Byte-level tokenizers split texts by a pattern whose matches never reach across a single
    space between two other characters, so such spaces cut a text into independent units.
    Texts with other runs of white space around spaces are encoded whole. ``encode`` maps
    texts to their ids. The cache is emptied when it holds ``MAX_CACHED_UNITS``
    units, and by ``clear``: worker processes live on after a task.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]]) -> None:
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.codes: dict = {}
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, keys: list) -> None:
        rows = self.encode([key[0] if type(key) is tuple else " " + key for key in keys])
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        ids = np.concatenate([np.asarray(row, np.int32) for row in rows]) if len(rows) else self.ids[:0]
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.codes.update(zip(keys, range(len(self.starts) - len(keys), len(self.starts))))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each text."""
        if max(len(self.codes), len(self.ids) // 8) > MAX_CACHED_UNITS:
            self.clear()
        split, whole = [], []
        for text in texts:
            units: list = text.split(" ")
            units[0] = (units[0],)
            split.append(units)
        fresh = set().union(*split).difference(self.codes)
        odd = {u for u in fresh if type(u) is str and (not u or u[0].isspace() or u[-1].isspace())
               or type(u) is tuple and u[0] and (u[0][0].isspace() or u[0][-1].isspace())}
        if odd or ("",) in fresh:
            odd.add(("",))
            whole = [i for i, units in enumerate(split) if not odd.isdisjoint(units)]
            for i in whole:
                split[i] = [(texts[i],)]
            fresh = set().union(*split).difference(self.codes)
        self._learn(list(fresh))
        get = self.codes.__getitem__
        counts = np.fromiter(map(len, split), np.int64, len(split))
        codes = np.fromiter(map(get, chain.from_iterable(split)), np.int64, int(counts.sum()))
        lengths = self.lengths[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        result = ragged(self.ids, self.starts[codes], lengths), np.diff(ends)
        for i in whole:  # whole texts seldom come again
            self.codes.pop((texts[i],), None)
        return result
