"""Ranked search compared with scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from farelens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in term) for term in TERM.findall(text or "")]


def brute_force(docs: list[tuple], items: dict, top: int) -> set[tuple]:
    """The definition, document by document."""
    found = [(i, Counter(terms(text))) for i, text in docs]
    held = Counter(term for _, counts in found for term in counts)
    documents, total = sum(bool(counts) for _, counts in found), sum(sum(counts.values()) for _, counts in found)
    rows = set()
    for item, text in items.items():
        scores = []
        for i, counts in found:
            m = 75 + 25 * sum(counts.values()) * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[term] + 1))) * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * m))
                        for term in terms(text) if counts[term])
            if score > 0:
                scores.append((-score, i))
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)}
    return rows


@pytest.mark.parametrize(("bucket", "item_bytes", "top"), [(4096, 2_000_000, 20), (16, 200, 3)])
def test_lists_match_brute_force(spark, monkeypatch, bucket, item_bytes, top):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    draw = random.Random(1)
    words = [f"w{i}" for i in range(300)] + ["Ünï", "ÜNÏ", "日本", "x²"]

    def text(size: int) -> str:
        return " ".join(draw.choice([str.upper, str])(words[min(int(draw.expovariate(0.02)), 303)]) for _ in range(size))

    docs = [(i, text(draw.randrange(1, 80))) for i in range(600)]
    docs += [(700 + i, docs[3][1]) for i in range(30)] + [(800, None), (801, ""), (802, " .,;"), (803, "w1 " * 5000), (804, "common, plain."), (805, "'common'_plain")]
    items = {0: docs[3][1], 1: text(12), 2: "W1 w1 w2 nowhere", 3: "nowhere", 4: "", 5: "Ünï 日本 x²", 6: "plain COMMON", **{10 + i: text(20) for i in range(10)}}
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame([*items.items(), (7, None), (6, items[6])], "item_id long, text string"), top).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force(docs, items, top)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
