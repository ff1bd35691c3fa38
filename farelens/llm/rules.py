"""Document rules learned as a decision list over text statistics.

Sequential covering: a rule grows by the threshold that best separates the bad documents it
still covers from the good ones, is pruned on rows it did not grow on, and takes its documents
out before the next rule grows. Every step tries all thresholds of a bounded sample. The result
is an ordered Spark conditional expression that people can read and edit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm import common
from farelens.llm.labelled import TRAINING_DOCUMENTS, training_labels

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW = 3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Ratios the rules may test, from the counts below. Of equally good thresholds the first wins:
# shares that clean text hardly has come before those in which all texts differ.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capitals_per_word": ("n_capitals", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
}
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_COVERED = 4
MIN_PRECISION = 0.95


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``_stats``, a struct of counts over the whole text, by column expressions alone.

    Repeated windows are found by sorting 64-bit values that hold the hash of three words above
    their position. Neighbours with equal hashes are repeats if their words are equal too.
    """
    text = common.text_or_empty()
    rows = docs.withColumn("_words", F.array_remove(F.split(text, f"[{common.BLANKS}]+"), ""))
    rows = rows.withColumn("_n", F.size("_words")).withColumn(
        "_bits", F.greatest(F.lit(1), F.ceil(F.log2(F.col("_n") + 2.0))).cast("int"))
    packed = F.transform(F.slice("_words", 1, F.greatest(F.col("_n") - WINDOW + 1, F.lit(0))), lambda word, i: F.call_function(
        "shiftleft", F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)), F.col("_bits")).bitwiseOR(i.cast("long")))
    rows = rows.withColumn("_sorted", F.sort_array(packed))

    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1

    def same(a: Column, b: Column) -> Column:
        equal = F.call_function("shiftright", a.bitwiseXOR(b), F.col("_bits")) == 0
        for k in range(WINDOW):
            equal = equal & (F.get("_words", (a.bitwiseAND(place) + k).cast("int")) == F.get("_words", (b.bitwiseAND(place) + k).cast("int")))
        return F.coalesce(equal, F.lit(False))

    repeats = F.filter("_sorted", lambda x, i: same(x, F.get("_sorted", i - 1)) | same(x, F.get("_sorted", i + 1)))
    rows = rows.withColumn("_places", F.sort_array(F.transform(repeats, lambda x: x.bitwiseAND(place))))
    covered = F.aggregate(F.transform("_places", lambda p, i: F.least(F.lit(WINDOW).cast("long"), F.coalesce(
        p - F.get("_places", i - 1), F.lit(WINDOW).cast("long")))), F.lit(0).cast("long"), lambda total, x: total + x)
    rows = rows.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{common.BLANKS}]")))
    counts = {
        "n_words": F.col("_n"), "word_chars": F.char_length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")), "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")), "n_repeat_words": covered,
        "n_distinct": F.size(F.array_distinct("_words")), "n_marks": F.regexp_count(text, F.lit("[!?]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
    }
    # A generated column: filters on it stay above the steps that share the words.
    return (rows.withColumn("_stats", F.explode(F.array(F.struct(*[c.cast("long").alias(name) for name, c in counts.items()]))))
            .drop("_words", "_n", "_bits", "_sorted", "_places", "_lines"))


def base_failed(stats: str = "_stats") -> Column:
    """Too short, or mostly repeated phrases."""
    n, repeated = F.col(f"{stats}.n_words"), F.col(f"{stats}.n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)


@dataclass(frozen=True)
class Condition:
    ratio: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.ratio) > self.threshold if self.above else F.col(self.ratio) <= self.threshold

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _matches(rule: Rule) -> Column:
    result = F.lit(True)
    for condition in rule:
        result = result & condition.column()
    return result


def ratios(stats: str = "_stats") -> dict[str, Column]:
    return {name: F.col(f"{stats}.{a}") / F.greatest(F.col(f"{stats}.{b}"), F.lit(1)) for name, (a, b) in RATIOS.items()}


def _best_condition(rows: DataFrame) -> Condition | None:
    """The threshold with the largest information gain (FOIL's) over the rows a rule covers.

    Every midpoint between neighbouring values is tried. The windows run over the distinct
    values of the labelled sample, whose size is bounded.
    """
    names = list(RATIOS)
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("place"), F.col(name).alias("value")) for i, name in enumerate(names)]))
    counts = (rows.select("_label", pairs.alias("r")).groupBy("r.place", "r.value")
              .agg(*[F.count_if(F.col("_label") == label).alias(name) for label, name in ((0, "bad"), (1, "good"))]))
    upward, whole = Window.partitionBy("place").orderBy("value"), Window.partitionBy("place")
    cuts = counts.select("place", ((F.col("value") + F.lead("value").over(upward)) / 2).alias("threshold"),
                         *[f(name).over(w).alias(f"{prefix}{name}") for name in ("bad", "good") for f, w, prefix in ((F.sum, upward, ""), (F.sum, whole, "all_"))])
    sides = F.array(*[F.struct(F.lit(above).alias("above"), *[(F.col(f"all_{n}") - F.col(n) if above else F.col(n)).alias(n) for n in ("bad", "good")])
                      for above in (False, True)])
    bad, all_bad = F.col("side.bad"), F.col("all_bad")
    gain = F.when(bad > 0, bad * (F.log2(bad / (bad + F.col("side.good"))) - F.log2(all_bad / (all_bad + F.col("all_good")))))
    best = (cuts.filter("threshold is not null").withColumn("side", F.explode(sides)).withColumn("gain", gain).filter("gain > 0")
            .orderBy(F.desc("gain"), "place", "threshold", "side.above").select("place", "side.above", "threshold").first())
    return Condition(names[best["place"]], best["above"], best["threshold"]) if best else None


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that reject documents, from ``doc_id``, ``_label`` (1: good) and the columns of ``RATIOS``.

    A third of the rows prunes. A rule enters the list only if it is precise on both parts and
    covers enough bad documents; the list ends with the first that isn't.
    """
    grow = F.pmod(F.xxhash64("doc_id", F.lit("grow")), F.lit(3)) > 0
    rules: list[Rule] = []
    rest = labelled.withColumn("_grow", grow)
    while len(rules) < MAX_RULES:
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS and (found := _best_condition(rest.filter(_matches(rule) & F.col("_grow")))):
            rule += (found,)
        if not rule:
            break
        tallies = rest.groupBy("_grow").agg(*[F.count_if(_matches(rule[:k]) & (F.col("_label") == label)).alias(f"c{k}_{label}")
                                              for k in range(1, len(rule) + 1) for label in (0, 1)]).collect()
        by_part = {row["_grow"]: row for row in tallies}

        def tally(k: int, part: bool, label: int) -> int:
            return by_part[part][f"c{k}_{label}"] if part in by_part else 0

        def worth(k: int) -> float:
            bad, good = tally(k, False, 0), tally(k, False, 1)
            return (bad - good) / (bad + good) if bad + good else -1.0

        length = max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))
        bad, good = (sum(tally(length, part, label) for part in (True, False)) for label in (0, 1))
        if bad < MIN_COVERED or bad < MIN_PRECISION * (bad + good):
            break
        rules.append(rule[:length])
        rest = rest.filter(~_matches(rule[:length]))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents that no rule rejects, the first match deciding."""
    decision = None
    for rule in rules:
        decision = F.when(_matches(rule), False) if decision is None else decision.when(_matches(rule), False)
    return F.lit(True) if decision is None else decision.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS, examples: DataFrame | None = None) -> DataFrame:
    """Add ``_stats``, ``_base_failed`` and ``_kept`` to every document.

    The list is learned from at most ``limit`` labelled documents of ``examples`` (by default
    ``docs``) outside the held-out third that pass the base rules. Null and empty texts have no words and fail; without labels of
    both kinds the base rules decide alone.
    """
    chosen = training_labels(labels, "quality", limit)
    sample = with_statistics((docs if examples is None else examples).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).filter(~base_failed())
    rules = learn_rules(common.staged(sample.select("doc_id", "_label", *[c.alias(n) for n, c in ratios().items()]), "rule-sample"))
    rows = with_statistics(docs).withColumn("_base_failed", base_failed()).withColumns(ratios())
    return rows.withColumn("_kept", ~F.col("_base_failed") & verdict(rules)).drop(*RATIOS)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs, labels = (common.read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return judge(docs.select("doc_id", "text"), labels).select(
        "doc_id", *[F.col(f"_stats.{name}") for name in COUNTS], F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))


def kept_documents(docs: DataFrame, labels: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """The documents that pass rules learned from ``examples``, with their columns unchanged."""
    names = [f"_c{i}" for i in range(len(docs.columns))]
    carried = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)], "doc_id", "text")
    return judge(carried, labels, examples=examples).filter("_kept").select(*[F.col(n).alias(c) for c, n in zip(docs.columns, names)])
