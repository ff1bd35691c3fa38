"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence comes from binned measures of the line itself and of
the lines before and after it; two transition weights let good and bad lines keep together.
Forward-backward gives each line's probability of being good, and the mean of these weighted
by line length becomes the document's score. Training has document labels only: lines start
with their document's label, and lines of bad documents that the field finds good are
relabelled before it is fitted again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import common
from farelens.llm.labelled import TRAINING_DOCUMENTS, training_texts
from farelens.llm.toxicity import score_texts

GOOD_AT = 0.5
SYMBOLS = "#*$%&|<>!{}=_~^\\"
# Upper ends of the bins of each measure.
BINS = {
    "words": (0, 1, 3, 8, 20, 60),
    "characters_per_word": (2, 3.5, 5, 7, 9, 14),
    "symbols_per_word": (0, 0.02, 0.1, 0.3, 0.7),
    "upper_case_share": (0, 0.05, 0.2, 0.6),
    "distinct_share": (0.2, 0.4, 0.6, 0.8, 0.95),
    "seen_before": (0,),
    "ends_a_sentence": (0,),
}
OFFSETS = np.cumsum([0, *[len(ends) + 1 for ends in BINS.values()]])
FEATURES = int(OFFSETS[-1])
STEPS = 60
RELABELLINGS = 2
PENALTY = 1e-3


def line_measures(text: str) -> list[tuple]:
    """The measures of ``BINS`` for every line, and its length in characters."""
    rows, seen = [], set()
    for line in text.split("\n"):
        words = line.split()
        n = len(words) or 1
        rows.append((len(words), len(line) / n, sum(map(line.count, SYMBOLS)) / n, sum(map(str.isupper, words)) / n,
                     len(set(words)) / n, line in seen and bool(words), line[-1:] in ".!?:", len(line)))
        seen.add(line)
    return rows


class Lines:
    """Lines of many texts: feature numbers of each line (own, before, after), lengths and places.

    ``chains`` lists the texts from most to fewest lines; step ``t`` of a forward or backward
    pass handles line ``t`` of all texts that have one.
    """

    def __init__(self, texts: list[str]) -> None:
        rows = [line_measures(text) for text in texts]
        self.counts = np.fromiter(map(len, rows), np.int64, len(rows))
        table = np.array([r for text in rows for r in text], float).reshape(-1, len(BINS) + 1)
        self.lengths = table[:, -1] + 1
        own = np.stack([np.searchsorted(ends, table[:, i], side="left") + OFFSETS[i]
                        for i, ends in enumerate(BINS.values())], axis=1)
        self.starts = np.cumsum(self.counts) - self.counts
        none = np.full((1, len(BINS)), 3 * FEATURES)
        before, after = np.concatenate([none, own + FEATURES])[:-1], np.concatenate([own + 2 * FEATURES, none])[1:]
        before[self.starts] = none
        after[self.starts + self.counts - 1] = none
        self.features = np.concatenate([own, before, after], axis=1)
        self.doc = np.repeat(np.arange(len(texts)), self.counts)
        order = np.argsort(-self.counts, kind="stable")
        live = np.searchsorted(-self.counts[order], -np.arange(self.counts.max(initial=0)), side="left")
        self.steps = [self.starts[order[:n]] + t for t, n in enumerate(live)]


def marginals(evidence: np.ndarray, keep: np.ndarray, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """P(line is good), and the expected count of (bad, bad) and (good, good) neighbours.

    ``evidence`` is the log-odds of good per line; ``keep`` holds the weights of the two
    transitions that stay. Messages are log-odds, so each step is one array expression.
    """
    forward, backward = np.zeros(len(evidence)), np.zeros(len(evidence))
    bad, good = keep

    def pass_on(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + good, 0) - np.logaddexp(odds, bad)

    for previous, here in zip(lines.steps, lines.steps[1:]):
        last = previous[:len(here)]
        forward[here] = pass_on(forward[last] + evidence[last])
    for here, following in zip(reversed(lines.steps[:-1]), reversed(lines.steps[1:])):
        backward[here[:len(following)]] = pass_on(backward[following] + evidence[following])
    share = 1 / (1 + np.exp(-np.clip(forward + evidence + backward, -500, 500)))
    first = np.ones(len(evidence), bool)
    first[lines.starts] = False
    b = np.flatnonzero(first)
    left, right = forward[b - 1] + evidence[b - 1], backward[b] + evidence[b]
    weights = np.stack([np.full(len(b), bad), right, left, left + right + good])
    joint = np.exp(weights - weights.max(axis=0))
    joint /= joint.sum(axis=0)
    return share, np.array([joint[0].sum(), joint[3].sum()])


class QualityModel:
    """Weights of the line features, the two transitions, and the map from mean marginal to score."""

    def __init__(self, weights: np.ndarray, keep: np.ndarray, slope: float, bias: float) -> None:
        self.weights, self.keep, self.slope, self.bias = weights, keep, slope, bias

    def line_shares(self, lines: Lines) -> np.ndarray:
        return marginals(self.weights[lines.features].sum(axis=1), self.keep, lines)[0]

    def good_share(self, lines: Lines) -> np.ndarray:
        """Length-weighted mean of the lines' probabilities of being good."""
        total = np.bincount(lines.doc, lines.lengths, len(lines.counts))
        return np.bincount(lines.doc, lines.lengths * self.line_shares(lines), len(lines.counts)) / total

    def scores(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * self.good_share(Lines(texts)) + self.bias, -30, 30)))


def _adam(values: np.ndarray, slope_of, steps: int, rate: float) -> np.ndarray:
    momentum, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        slope = slope_of(values)
        momentum, spread = 0.9 * momentum + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        values = values - rate * (momentum / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return values


def fit(texts: list[str], labels: list[int]) -> QualityModel:
    """Fit on labelled texts; without both labels every text gets the share of good ones."""
    y = np.array(labels, float)
    rate = (y.sum() + 0.5) / (len(y) + 1)
    if not 0 < y.sum() < len(y):
        return QualityModel(np.zeros(3 * FEATURES + 1), np.zeros(2), 0.0, float(np.log(rate / (1 - rate))))
    lines = Lines(texts)
    # Both labels weigh the same, and so do long and short documents.
    weight = (np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum())) / lines.counts)[lines.doc]
    pairs = np.ones(len(lines.doc), bool)
    pairs[lines.starts] = False
    second = np.flatnonzero(pairs)
    target = y[lines.doc]
    model = QualityModel(np.zeros(3 * FEATURES + 1), np.zeros(2), 1.0, 0.0)
    for _ in range(RELABELLINGS + 1):
        same = np.array([((1 - target[second - 1]) * (1 - target[second])).sum(), (target[second - 1] * target[second]).sum()])

        def slope_of(values: np.ndarray, target=target, same=same) -> np.ndarray:
            share, expected = marginals(values[:-2][lines.features].sum(axis=1), values[-2:], lines)
            error = weight * (share - target)
            by_feature = np.bincount(lines.features.ravel(), np.repeat(error, lines.features.shape[1]), len(values) - 2)
            by_feature[-1] = 0
            return np.append(by_feature, (expected - same) / len(target)) + PENALTY * values

        values = _adam(np.append(model.weights, model.keep), slope_of, STEPS, 0.1)
        model.weights, model.keep = values[:-2], values[-2:]
        share = model.line_shares(lines)
        target = np.where(y[lines.doc] == 1, 1.0, (share > 0.5).astype(float))
    mean = model.good_share(lines)
    # The score leans on neither label, so that 0.5 lies between the two kinds of documents.
    balance = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))

    def by_document(values: np.ndarray) -> np.ndarray:
        error = balance * (1 / (1 + np.exp(-np.clip(values[0] * mean + values[1], -30, 30))) - y)
        return np.array([(error * mean).sum(), error.sum()]) + PENALTY * values

    model.slope, model.bias = map(float, _adam(np.array([4.0, -2.0]), by_document, 400, 0.1))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, name: str = "score", limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Add ``name``: how likely each whole text is good. Null texts count as empty."""
    return score_texts(docs, fit(*training_texts(docs, labels, "quality", limit)), name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with the flag of the rows that taught nothing."""
    docs, labels = (common.read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = score_quality(docs.select("doc_id", "text"), labels)
    return scored.select("doc_id", common.held_out().alias("held_out"), "score", (F.col("score") >= GOOD_AT).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches ``GOOD_AT``, with their columns unchanged."""
    score = "_quality_score"
    while score in docs.columns:
        score += "_"
    return score_quality(docs, labels, score).filter(F.col(score) >= GOOD_AT).drop(score)
