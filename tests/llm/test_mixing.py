"""The source mix on small made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelens.llm import mixing


def taken_and_targets(rows) -> tuple[dict, dict]:
    taken, targets = Counter(), {}
    for row in rows:
        targets[row.source_size] = row.target
        taken[row.source_size] += row.words
    return taken, targets


@pytest.fixture(scope="module")
def sources(spark):
    """Documents of uneven sources, with null ids, repeated rows and columns named like the mix's own."""
    draw = random.Random(5)
    rows = [(i, " ".join([f"wörd{i}"] * draw.randrange(5, 120)), "hot" if i % 3 == 0 else f"s{i % 7}") for i in range(1500)]
    rows += [(5000, None, None), (5001, "a  b", None), (5002, "", "en"), (5003, "same text", "hot"), (5003, "same text", "hot"), (None, "no id here", "hot")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'mine' AS _words", "doc_id AS size", "1 AS slot")


def test_small_sources_meet_their_target(spark):
    sizes = {"a": 40000, "b": 30000, "c": 7, "d": 5, "e": 900, "f": 3}
    rows = [(i, source, "word " * (size // n)) for source, size in sizes.items() for n in [10 if size > 100 else 1] for i in range(n)]
    taken, targets = taken_and_targets(mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect())
    assert set(targets) == set(sizes.values())
    assert all(abs(taken[size] - target) <= 1 for size, target in targets.items())


def test_slots_are_van_der_corput_points_in_order(spark):
    bits, rows = 6, []
    points = [int(f"{slot:06b}"[::-1], 2) for slot in range(1 << bits)]
    for first, last in ((0, 63), (5, 5), (7, 30), (40, 63)):
        slots = [slot for slot, point in enumerate(points) if first <= point <= last]
        rows += [(first, last, block, slot) for block, slot in enumerate(slots)]
    table = spark.createDataFrame(rows, "first long, last long, block long, slot long")
    assert table.filter(mixing.slot_of_block(F.col("first"), F.col("last"), F.col("block"), bits) != F.col("slot")).count() == 0


def test_every_stretch_has_the_target_mix(spark, sources, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_WORDS", 50)
    taken, targets = taken_and_targets(mixing.mix(sources).collect())
    mixed = mixing.mixed_documents(sources)
    assert mixed.columns == sources.columns
    rows = mixed.collect()
    known = Counter(r.source for r in rows)
    assert {r["_words"] for r in rows} == {"mine"} and max(Counter(r.doc_id for r in rows if r.doc_id != 5003 and r.doc_id).values()) == 2
    assert any(r.doc_id is None for r in rows) and set(known) >= {"hot", "s1", "s2", "s4", "s5"}

    def words(part) -> Counter:
        counts = Counter()
        for row in part:
            counts[row.source] += len((row.text or "").split())
        return counts

    whole = words(rows)
    assert abs(sum(whole.values()) - sum(targets.values())) <= 60 * len(targets)

    def furthest(ordered) -> float:
        """The largest difference in share between the whole and any tenth."""
        tenths = [words(ordered[i * len(ordered) // 10:(i + 1) * len(ordered) // 10]) for i in range(10)]
        return max(abs(part[s] / sum(part.values()) - whole[s] / sum(whole.values())) for part in tenths for s in whole)

    assert furthest(rows) < 0.08
    assert furthest(sorted(rows, key=lambda r: str(r.source))) > 0.3


def test_long_documents_stay_whole(spark):
    docs = spark.createDataFrame([(1, "long " * 50_000, "a"), (2, "short text", "a"), (3, "word " * 20_000, "b"), (4, "x " * 9_000, "c")], "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in docs.collect()}
    mixed = mixing.mixed_documents(docs).collect()
    assert mixed and all(r.text == texts[r.doc_id] for r in mixed)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
