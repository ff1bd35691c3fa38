"""Toxicity by a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A document's features count, for every hashed n-gram, its distinct lower-case words that
contain it. Each count is scaled by the n-gram's log ratio between toxic and clean training
documents, then a logistic regression weighs the scaled counts. The sum over n-grams is a sum
over words, so scoring looks up one number per distinct word.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import common
from farelens.llm.batches import chunks, hand_back_memory, texts_of
from farelens.llm.labelled import TRAINING_DOCUMENTS, training_texts

SIZES = (3, 4, 5, 6)
BUCKET_BITS = 20
SMOOTHING = 1.0
MIN_RATIO = 0.7
STEPS = 80
PENALTY = 1e-4
TOXIC_AT = 0.7
MAX_CACHED_WORDS = 150_000
WORDS_PER_BLOCK = 20_000


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of ``<word>`` for all words: buckets and the index of the word of each."""
    marked = [f"<{w}>" for w in words]
    points = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(points))
    buckets, owners, rolling = [], [], np.zeros(len(points), np.uint32)
    for size in range(1, max(SIZES) + 1):
        rolling[:len(points) - size + 1] = rolling[:len(points) - size + 1] * np.uint32(0x01000193) + points[size - 1:] + np.uint32(1)
        if size in SIZES:
            at = np.flatnonzero(left >= size)
            buckets.append((rolling[at] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
            owners.append(word[at])
    return np.concatenate(buckets), np.concatenate(owners)


def distinct_words(text: str) -> set[str]:
    return set(text.lower().split())


class ToxicityModel:
    """Weights per n-gram bucket, an intercept, and a cache of word scores for scoring."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.weights, self.bias, self.words = weights, bias, {}

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "words": {}}

    def scores(self, texts: list[str]) -> np.ndarray:
        sets = [distinct_words(text) for text in texts]
        if len(self.words) > MAX_CACHED_WORDS:
            self.words.clear()
        if fresh := list(set().union(*sets).difference(self.words)):
            buckets, owners = grams(fresh)
            self.words.update(zip(fresh, np.bincount(owners, self.weights[buckets], len(fresh)).tolist()))
        get = self.words.__getitem__
        sums = np.array([sum(map(get, sorted(words))) / max(1, len(words)) ** 0.5 for words in sets])
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))


def grams_of_blocks(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What :func:`grams` gives for all words, a bounded number of words at a time."""
    for begin in range(0, len(words), WORDS_PER_BLOCK):
        buckets, owners = grams(words[begin:begin + WORDS_PER_BLOCK])
        yield buckets, owners + begin


def word_pairs(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All distinct words, the number of distinct words of each text, and their indices end to end."""
    index: dict[str, int] = {}
    found, counts = array("i"), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = sorted(distinct_words(text))
        counts[i] = len(words)
        found.extend([index.setdefault(w, len(index)) for w in words])
    return list(index), counts, np.array(found, np.int32)


def telling_grams(words: list[str], holders: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log ratio of every bucket, and buckets and word indices of the n-grams where it is not 0.

    ``holders`` are the numbers of toxic and of clean texts that hold each word. The n-grams of
    all words are made twice, in blocks, so that memory follows the n-grams that tell the two
    apart and not the size of the vocabulary.
    """
    size = 1 << BUCKET_BITS
    toxic, clean = np.full(size, SMOOTHING), np.full(size, SMOOTHING)
    for buckets, owners in grams_of_blocks(words):
        toxic += np.bincount(buckets, holders[0][owners], size)
        clean += np.bincount(buckets, holders[1][owners], size)
    ratio = np.log(toxic / toxic.sum()) - np.log(clean / clean.sum())
    ratio[(np.abs(ratio) < MIN_RATIO) | (toxic + clean < 2 * SMOOTHING + 3)] = 0
    found = [np.zeros((2, 0), np.int32)]
    for buckets, owners in grams_of_blocks(words):
        used = ratio[buckets] != 0
        found.append(np.stack([buckets[used], owners[used]]).astype(np.int32))
    return ratio, *np.concatenate(found, axis=1)


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit on labelled texts; without both labels the share of toxic ones is the score of every text."""
    y = np.array(labels, float)
    rate = (y.sum() + 0.5) / (len(y) + 1)
    prior = float(np.log(rate / (1 - rate)))
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), prior)
    words, counts, word = word_pairs(texts)
    doc = np.repeat(np.arange(len(y), dtype=np.int32), counts)
    ratio, buckets, owners = telling_grams(words, [np.bincount(word[y[doc] == label], minlength=len(words)) for label in (1, 0)])
    kept = np.flatnonzero(np.bincount(buckets))
    column = np.searchsorted(kept, buckets).astype(np.int32)
    scale = ratio[kept]
    per_doc = 1 / np.sqrt(np.maximum(1, counts))
    weights, bias = np.full(len(kept), 0.05), prior
    momentum, spread = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, STEPS + 1):
        word_score = np.bincount(owners, (weights * scale)[column], len(words))
        score = np.bincount(doc, word_score[word], len(y)) * per_doc + bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y) / len(y)
        by_word = np.bincount(word, (error * per_doc)[doc], len(words))
        slope = np.append(np.bincount(column, by_word[owners], len(kept)) * scale + PENALTY * weights, error.sum())
        momentum, spread = 0.9 * momentum + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        move = 0.05 * (momentum / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    dense = np.zeros(1 << BUCKET_BITS, np.float32)
    dense[kept] = weights * scale
    return ToxicityModel(dense, float(bias))


def score_texts(docs: DataFrame, model, name: str = "score") -> DataFrame:
    """Add ``name`` to every document by a model with a ``scores(texts)`` method.

    Null texts count as empty; an existing column of that name is replaced, others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            scores = shared.value.scores(texts_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, name])
        hand_back_memory()

    return rows.mapInArrow(run, rows.withColumn(name, F.lit(0.0)).schema)


def score_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Fit on the training third's complement and score all documents in [0, 1]."""
    model = fit(*training_texts(docs, labels, "toxic", limit))
    hand_back_memory()
    return score_texts(docs, model)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the flag of the rows that taught nothing."""
    docs, labels = (common.read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), labels)
    return scored.select("doc_id", common.held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"))
