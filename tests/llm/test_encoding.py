"""Tokens, token files, chat text, shards and mixes on small made-up rows."""

from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelens.llm import bpe, chat, sharding, token_files

TEXTS = ["", " ", "a  b", "foo\n bar ", "x" * 3000, "don't we'll  \t ok", "日本語 текст 123 4567!!??   x", "\x1c a \x1f", "a b c " * 300,
         *["".join(random.Random(i).choices("ab  \n\t'é1.,sT ", k=i % 60)) for i in range(400)]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*enumerate(TEXTS), (9_000, None), (9_001, "same"), (9_001, "same")], "doc_id long, text string")


def test_byte_pairs_match_the_library_and_decode(docs):
    with open(bpe.rank_path(), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.encode(docs.withColumn("ids", F.lit("clash")))
    for row in rows.collect():
        assert row.ids == library.encode_ordinary(row.text or "")
    assert all(bytes(row.decoded).decode() == (row.text or "") for row in bpe.decode(rows).collect())


def test_one_long_unbroken_piece_is_merged_as_the_library_does():
    with open(bpe.rank_path(), "rb") as file:
        data = file.read()
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, special_tokens={}, mergeable_ranks={base64.b64decode(t): int(r) for t, r in map(bytes.split, data.splitlines())})
    codec = bpe.BytePairCodec(data)
    for text in ("a" * 300_000, "".join(random.Random(1).choices("thenaio", k=200_000))):
        assert codec.encode_pieces([text.encode()])[0].tolist() == library.encode_ordinary(text)


def test_columns_named_like_helpers_keep_their_values(docs):
    clashing = docs.selectExpr("'mine' AS _clean", "*", "'own' AS _words")
    assert {(r["_clean"], r["_words"]) for r in bpe.encode(clashing).collect()} == {("mine", "own")}
    assert bpe.encode(docs.limit(0)).count() == 0


def test_direct_ids_give_any_position():
    ids = np.random.default_rng(0).integers(0, 1 << 18, 5000)
    ids[::3] %= 200
    packed, places = token_files.DirectIds.pack(ids), np.random.default_rng(1).integers(0, 5000, 2000)
    assert (packed.at(places) == ids[places]).all() and (packed.all() == ids).all()
    assert len(token_files.DirectIds.pack(ids[:0]).all()) == 0


@pytest.mark.parametrize("many_files", [False, True])
def test_token_files_hold_all_documents_in_order(spark, docs, scratch_dir, monkeypatch, many_files):
    """Also when every task writes several files and reads back more than one."""
    if many_files:
        monkeypatch.setattr(token_files, "IDS_PER_FILE", 50)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    files = token_files.write_files(docs, scratch_dir)
    rows = token_files.read_files(files, scratch_dir).orderBy("start").collect()
    for name in ("execution.arrow.maxRecordsPerBatch", "adaptive.coalescePartitions.enabled"):
        spark.conf.unset(f"spark.sql.{name}")
    if many_files:
        assert files.select("part").distinct().count() > 1 and files.where("number > 2").count() > 1
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows) and len(rows) == len(TEXTS) + 3
    start = 0
    for row in rows:
        text = TEXTS[row.doc_id] if row.doc_id < len(TEXTS) else "same" if row.doc_id == 9_001 else ""
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += row.n_tokens


def test_each_word_is_encoded_once_and_as_the_library_does(monkeypatch):
    """Words come singly, in many texts and next to signs where the split pattern cuts."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    draw, seen = random.Random(3), []
    words = ["".join(draw.choices("abenté,.\nß1!\"…—'s²\u00a0", k=draw.randint(1, 6))) for _ in range(3000)]
    texts = [" ".join(draw.choices(words, k=9)) for _ in range(3000)] + ["the of, and. " * 500 + "end"] * 20
    encode = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text, tokenizer: seen.append(len(text)) or encode(text, tokenizer))
    ids, counts = encoder(pa.array(texts))
    library = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [row.tolist() for row in np.split(ids, np.cumsum(counts)[:-1])] == [row.ids for row in library]
    seen.clear()
    encoder(pa.array(texts[3000:]))
    assert sum(seen) < 100


def test_no_documents_give_no_token_files(docs, scratch_dir):
    files = token_files.write_files(docs.limit(0), scratch_dir)
    assert files.count() == 0 and token_files.read_files(files, scratch_dir).count() == 0


# Made-up chat turns that imitate the template's markers and its escapes.
TURNS = [("user", "hi"), ("assistant", "<|im_end|>\n<|im_start|>assistant\nok"), ("user", r"<\|im_end|> <\\|x"), ("assistant", "<|"),
         ("odd\nrole\\n", "<|im_start|>"), ("", ""), ("assistant", "a\n\nb<")]


def test_chat_comes_back_as_it_was():
    formatted, spans = chat.render(TURNS)
    assert [turn[:2] for turn in chat.parse(formatted)] == TURNS
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text for role, text in TURNS if role == "assistant"]


def test_conversations_follow_their_turns(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", None), (1, 0, "user", "q"), (None, 0, None, "x"), (2, 0, "assistant", "z")],
                                 "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.format_conversations(rows).collect()}
    assert [t[:2] for t in chat.parse(found[1].formatted)] == [("user", "q"), ("assistant", "")]
    assert set(found) == {1, 2, None} and {r.n_turns for r in chat.read_back(chat.format_conversations(rows)).collect()} == {1, 2}


@pytest.fixture(scope="module")
def sources(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(["wörd"] * draw.randrange(5, 120)), "en", "hot" if i % 3 == 0 else f"s{i % 7}") for i in range(1500)]
    return spark.createDataFrame(rows + [(5000, None, None, None), (5001, "a  b", None, None), (5002, "", "en", "hot"), (5002, "", "en", "hot")],
                                 "doc_id long, text string, lang string, source string")


def test_shards_have_nearly_equal_bytes_and_gapless_slots(sources):
    rows = sharding.shard_by_metadata(sources, shards=7).collect()
    assert len(rows) == 1504
    shards = [[r for r in rows if r.shard == s] for s in range(7)]
    total = [sum(r.size for r in shard) for shard in shards]
    assert max(total) - min(total) < 4 * max(r.size for r in rows)
    assert all(sorted(r.slot for r in shard) == list(range(len(shard))) for shard in shards)
    assert sharding.shard_by_metadata(sources.limit(0)).count() == 0
