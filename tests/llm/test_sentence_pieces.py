"""Sentence pieces, their source bytes and decoding, compared with the library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from farelens.llm import sentence_pieces

TEXTS = ["", " ", "a  b", "foo\n bar ", "x" * 3000, "   don't we'll  \t ok", "日本語 текст 123 4567!!??   x", "\x1c a \x1f", "▁ a▁b ▁▁", "𒀀𒀁 é é ﬁn １２ ½ 　x y",
         "a b c " * 300, "<s> </s> <unk> <0x41>", "\x00\x01 �",
         *["".join(random.Random(i).choices("abé  \n\t'é1.,sT ▁́ｱ゙𒀀", k=i % 60)) for i in range(400)]]


def model_file() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE), "rb") as file:
        return file.read()


def with_rules(name: str, squeeze: bool) -> bytes:
    """The model with another of the library's character maps."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model_file())
    proto.normalizer_spec.ParseFromString(SentencePieceNormalizer(rule_name=name).serialized_normalizer_spec())
    proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.escape_whitespaces = True
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    return proto.SerializeToString()


@pytest.mark.parametrize("model", [model_file, lambda: with_rules("nmt_nfkc", True), lambda: with_rules("nfkc_cf", False)])
def test_ids_spans_and_texts_match_the_library(model):
    model = model()
    codec, library = sentence_pieces.PieceCodec(model), SentencePieceProcessor(model_proto=model, num_threads=1)
    ids, counts, places = codec.encode(TEXTS)
    ends = np.cumsum(counts)
    for i, text in enumerate(TEXTS):
        own, spans = ids[ends[i] - counts[i]:ends[i]], places[ends[i] - counts[i] + i:ends[i] + i + 1]
        expected = library.encode(text, return_type="offset_mapping", return_bytes=True)
        assert own.tolist() == expected["ids"], text
        whole = [k for k, piece in enumerate(expected["pieces"]) if not piece.startswith(b"<0x")]
        # The library counts removed control characters at the start to the first piece.
        assert [(spans[k] if k else 0, spans[k + 1]) for k in whole] == [(expected["offsets"][k][0] if k else 0, expected["offsets"][k][1]) for k in whole], text
        assert codec.decode(own) == library.decode(own.tolist())


def test_any_ids_decode_as_in_the_library():
    codec, library = sentence_pieces.PieceCodec(model_file()), SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE))
    draw = np.random.default_rng(4)
    for _ in range(300):
        ids = draw.choice([draw.integers(0, 400), draw.integers(0, 32_000), 1, 28705], size=draw.integers(0, 12))
        assert codec.decode(ids) == library.decode(ids.tolist())


def test_tables_keep_their_rows_and_columns(spark):
    rows = [*enumerate(TEXTS[:40]), (900, None), (901, "same"), (901, "same"), (None, "no id")]
    docs = spark.createDataFrame([(*row, "mine", 7) for row in rows], "doc_id long, text string, _clean string, places int")
    encoded = sentence_pieces.encode(docs.withColumn("ids", F.lit("clash")))
    assert encoded.columns == ["doc_id", "text", "_clean", "ids", "places"]
    found = sentence_pieces.decode(encoded).collect()
    assert len(found) == len(rows) and {r["_clean"] for r in found} == {"mine"}
    assert all(r.decoded == (r.text or "").replace("▁", " ") for r in found)
    digests = sentence_pieces.piece_digests(docs).collect()
    assert sorted(r.spanned for r in digests) == sorted(len((text or "").encode()) for _, text in rows)
    assert sentence_pieces.encode(docs.limit(0)).count() == 0
