"""Chat formatting that is proved by parsing it back.

A conversation is rendered with plain texts first. A deterministic parser reads it again, and
every turn that does not come back as it was is escaped; this repeats until the recovered
turns equal the source. Escaping puts a backslash into each control marker inside a text, one
more where some are there already, so it can always be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_ROLE_ESCAPES = {"\\": "\\\\", "\n": "\\n"}

Turn = tuple[str, str]


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape("".join(_ROLE_ESCAPES.get(c, c) for c in role))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """Role, text, and the text's begin and end for every turn; None where the grammar fails.

    Grammar: turn = START role newline text END newline, with no START or END in role or text.
    """
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        end = formatted.find(END, line)
        if not formatted.startswith(START, at) or line < 0 or end < 0 or formatted[end + len(END):end + len(END) + 1] != "\n":
            return None
        role, text = formatted[at + len(START):line], formatted[line + 1:end]
        if START in role or END in role or START in text:
            return None
        turns.append((_unescape_role(role), unescape(text), line + 1, end))
        at = end + len(END) + 1
    return turns


def _render(role: str, text: str) -> str:
    return f"{START}{role}\n{text}{END}\n"


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the text to learn from.

    Turns are rendered one after another, so the whole parses back exactly when each one does.
    """
    parts = []
    for role, text in turns:
        for shown in ((role, text), (role, escape(text)), (_escape_role(role), escape(text))):
            part = _render(*shown)
            if (found := parse(part)) and [turn[:2] for turn in found] == [(role, text)]:
                break
        else:
            raise ValueError("a turn cannot be recovered from its escaped form")
        parts.append(part)
    formatted = "".join(parts)
    recovered = parse(formatted)
    if [turn[:2] for turn in recovered] != list(turns):
        raise ValueError("the conversation does not parse back to its turns")
    return formatted, [turn[2:] for turn in recovered if turn[0] == LEARNED_ROLE]


def _valid(column: str) -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def format_conversations(rows: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss``: one row per conversation, its turns in ``turn`` order.

    ``loss`` lists the begin and end (code points) of each assistant text. Null texts and roles
    count as empty, null turns come first, equal turns follow their role and text, repeated
    rows are repeated turns, and rows without a ``conv_id`` form one conversation.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", _valid("role").alias("role"), _valid("text").alias("text"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                done = [render([(t["role"], t["text"]) for t in conversation]) for conversation in part.column("turns").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array([text for text, _ in done], pa.string()),
                     pa.array([[{"begin": a, "end": b} for a, b in spans] for _, spans in done],
                              pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
                    names=["conv_id", "formatted", "loss"])

    grouped = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns"))
    return grouped.mapInArrow(run, "conv_id long, formatted string, loss array<struct<begin: long, end: long>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns and of the learned text, taken from the formatted text."""

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conversation, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
                turns = parse(text)
                learned = "".join(unescape(text[s["begin"]:s["end"]]) for s in spans)
                out.append((conversation, len(turns), digest("".join(f"{r}\n{t}\n" for r, t, _, _ in turns)),
                            len(learned), digest(learned), len(text)))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)], names=names)

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
