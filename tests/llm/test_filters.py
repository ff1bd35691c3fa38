"""Classifiers, rules and near-duplicates on small made-up documents."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farelens.llm import labelled as labelled_module
from farelens.llm import near_texts, near_vectors, quality, rules, toxicity

WORDS = "river stone market window letter garden winter copper silver bridge candle forest".split()


def prose(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    return ".\n".join(" ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(10)) for _ in range(words // 10)) + "."


def junk(seed: int) -> str:
    return prose(seed).upper().replace(" ", "### ")


@pytest.fixture(scope="module")
def labelled(spark):
    docs = [(i, junk(i) if i % 4 == 0 else prose(i) + (" You vile grubbler" if i % 3 == 0 else "")) for i in range(400)]
    labels = [(i, int(i % 4 != 0), int(i % 4 != 0 and i % 3 == 0)) for i in range(400)]
    odd = [(1000, None), (1001, ""), (1002, "x " * 60_000), (1003, prose(1)), (1003, prose(1))]
    return (spark.createDataFrame(docs + odd, "doc_id long, text string"),
            spark.createDataFrame(labels + [(1000, 1, None), (5000, None, 1)], "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize(("score", "label", "expected"), [
    (toxicity.score_toxicity, "toxic", lambda i: i % 4 != 0 and i % 3 == 0), (quality.score_quality, "quality", lambda i: i % 4 != 0)])
def test_held_out_documents_are_told_apart(labelled, score, label, expected):
    docs, labels = labelled
    rows = score(docs, labels).collect()
    assert len(rows) == 405 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.5) == expected(r.doc_id) for r in rows if r.doc_id < 400]) > 0.97


def test_classifiers_keep_columns_named_like_helpers(labelled):
    docs, labels = labelled
    clashing = docs.selectExpr("*", "'mine' AS _clean", "'own' AS _quality_score")
    kept = quality.good_documents(clashing, labels)
    assert kept.columns == clashing.columns
    assert {(r["_clean"], r["_quality_score"]) for r in kept.collect()} == {("mine", "own")}


def test_training_texts_stay_below_their_bound(labelled, monkeypatch):
    docs, labels = labelled
    whole = labelled_module.training_texts(docs, labels, "quality")[0]
    monkeypatch.setattr(labelled_module, "TRAINING_BYTES", 20_000)
    some = labelled_module.training_texts(docs, labels, "quality")[0]
    assert 0 < sum(len(t.encode()) for t in some) <= 20_000 and set(some) < set(whole)


def test_toxicity_is_fitted_in_little_memory_whatever_the_vocabulary():
    draw = random.Random(5)
    texts = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(400)) + " grubbler" * (i % 5 == 0) for i in range(400)]
    tracemalloc.start()
    try:
        model = toxicity.fit(texts, [int(i % 5 == 0) for i in range(400)])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 150_000_000
    assert model.scores(["a grubbler"])[0] > model.scores(["a market"])[0]


def test_toxicity_weights_do_not_depend_on_the_blocks_of_words(monkeypatch):
    texts, labels = [prose(i) + " vile grubbler" * (i % 3 == 0) for i in range(60)], [int(i % 3 == 0) for i in range(60)]
    whole = toxicity.fit(texts, labels)
    monkeypatch.setattr(toxicity, "WORDS_PER_BLOCK", 7)
    cut = toxicity.fit(texts, labels)
    assert whole.weights.any() and np.allclose(whole.weights, cut.weights, atol=1e-6) and abs(whole.bias - cut.bias) < 1e-9


def test_classifiers_without_labels_or_rows(spark, labelled):
    docs, labels = labelled
    assert len({r.score for r in quality.score_quality(docs, labels.limit(0)).collect()}) == 1
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def brute_counts(text: str) -> tuple[int, ...]:
    words = text.split()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip()]
    return len(words), len("".join(words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_brute_force(spark):
    texts = ["", "a", "a b c a b c a b", "x\n\nx\n \nx y\nx y", "a a a a a", prose(3), "é# <b>\tq\r\nq", "w " * 90]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = rules.with_statistics(docs).select("doc_id", *[f"_stats.{c}" for c in rules.COUNTS]).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {i: brute_counts(t) for i, t in enumerate(texts)}


def test_millions_of_different_words_are_not_repeats(spark):
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4_000_000)), lambda i: i.cast("string")), " ")
    docs = spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"))
    stats = rules.with_statistics(docs).select("_stats.n_words", "_stats.n_repeat_words").first()
    assert tuple(stats) == (4_000_000, 0)


def test_rules_drop_junk_and_keep_columns(spark, labelled):
    docs, labels = labelled
    clashing = docs.selectExpr("*", "'mine' AS _kept", "1 AS n_words")
    kept = rules.kept_documents(clashing, labels)
    assert kept.columns == clashing.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {i for i in range(400) if i % 4} | {1003}


def test_near_texts(spark):
    base, other = prose(1, 200), prose(2, 200)
    changed = base.replace(base.split()[90], "changed", 1)
    half = " ".join(base.split()[:100] + prose(9, 100).split())
    rows = [(1, base), (2, base), (3, changed), (4, other), (5, half), (6, None), (7, ""), (8, "one two"), (9, "one two"), (None, other), (10, "  ")]
    found = near_texts.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found if r.doc_id} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10}
    assert near_texts.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def edited_copies(count: int) -> tuple[str, list[str]]:
    """A made-up text and copies near to it but not to each other."""
    words = prose(5, 400).split()
    return " ".join(words), [" ".join(f"edit{i}" if k % 100 == 5 * i else w for k, w in enumerate(words)) for i in range(count)]


@pytest.mark.parametrize("block_bytes", [4_000_000, 20_000])
def test_copies_are_joined_by_an_original_that_is_not_first(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(near_texts, "BLOCK_BYTES", block_bytes)
    original, copies = edited_copies(20)
    table = spark.createDataFrame([*enumerate(copies), (99, original), (100, prose(6, 400))], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_texts.near_duplicate_classes(table).collect()} == {**dict.fromkeys([*range(20), 99], 0), 100: 100}


def test_samples_agree_as_often_as_texts_are_similar():
    agree, exact, none = [], [], (np.zeros(0, np.int64), np.zeros(0))
    for seed in range(40):
        draw = random.Random(seed)
        words = [f"w{draw.randrange(10 ** 6)}" for _ in range(300)]
        left, right = " ".join(words + words[:60]).encode(), " ".join(words[:200] + words[230:]).encode()
        doc, hashes, counts = near_texts.shingles([left, right])
        _, drawn = near_texts.samples(doc, hashes, counts * 0.7)
        agree.append((drawn[0] == drawn[1]).mean())
        exact.append(near_texts.similarities([left], [right], none)[0])
    assert abs(np.mean(agree) - np.mean(exact)) < 0.03


def test_near_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(300, 16))
    rows = np.concatenate([centres, centres[:80] + random_.normal(size=(80, 16)) * 0.08, np.repeat(centres[:1], 30, axis=0)])
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0]), (905, [])]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert len(found) == len(rows) + len(odd)
    assert [found[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    label = np.arange(len(rows))
    for _ in range(20):
        label = np.where(near, label, len(rows)).min(axis=1)
    assert [found[i].component_id for i in range(len(rows))] == label.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_near_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0, 0.1]), (2, [1.0, 0.01, 0.1]), (3, [0.0, 1.0]), (4, [0.01, 1.0]), (5, [1.0, 0.0]), (6, [0.0, 1.0, 0.0]), (7, [0.0, 1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = near_vectors.near_duplicate_vectors(table)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (1, 6), 7: (1, 6)}
    assert near_vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_rules_are_learned_from_documents_that_earlier_stages_dropped(spark, scratch_dir):
    docs = spark.createDataFrame([(i, junk(i) if i % 4 == 0 else prose(i)) for i in range(400)], "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    docs.filter("doc_id < 300").selectExpr("doc_id", "int(doc_id % 4 != 0) AS quality").write.parquet(f"{scratch_dir}/labels.parquet")
    left = docs.filter("doc_id % 4 != 0 OR doc_id >= 300")
    kept = corpus_pipeline.keep_by_rules(spark, left, scratch_dir)
    assert {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 4}


def test_rules_find_rare_junk_with_one_extreme_value(spark):
    columns = [f"double({'if(id % 100 = 0, 0.5, id % 997 / 10000)' if name == 'capitals_per_word' else 0}) AS {name}" for name in rules.RATIOS]
    rows = spark.range(4000).selectExpr("id AS doc_id", "int(id % 100 != 0) AS _label", *columns)
    learned = rules.learn_rules(rows)
    assert {r.doc_id for r in rows.filter(~rules.verdict(learned)).collect()} == set(range(0, 4000, 100))
