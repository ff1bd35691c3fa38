"""Shards of nearly equal bytes whose rows lie close together in the metadata.

A k-d tree over numeric coordinates of the metadata: every node is split at the
byte-weighted quantile along its widest dimension until each leaf holds the target bytes.
Only split points and bounded histograms reach Spark's driver; the rows stay distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import common

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
HISTOGRAM_BINS = 1024
# A split point is final once the rows it could still move weigh less than this share of a leaf.
SPLIT_TOLERANCE = 0.005


class KdTree:
    """Splits by node, numbered like a heap: the children of node ``n`` are ``2n + 1`` and ``2n + 2``."""

    def __init__(self, shards: int) -> None:
        self.depth = max(1, (shards - 1).bit_length())
        self.dimension = [-1] * (2 << self.depth)
        self.threshold = [0] * (2 << self.depth)
        self.first_shard = [0] * (2 << self.depth)

    def node(self, keys: Column) -> Column:
        """The leaf of a row with these keys. The splits are literals, so every level runs the same code."""
        dimension, threshold = F.lit(self.dimension), F.lit(self.threshold).cast("array<bigint>")
        return F.aggregate(F.sequence(F.lit(1), F.lit(self.depth)), F.lit(0), lambda node, _: F.when(
            F.get(dimension, node) < 0, node).when(
            F.get(keys, F.get(dimension, node)) <= F.get(threshold, node), node * 2 + 1).otherwise(node * 2 + 2))


@dataclass
class Box:
    """An unsplit node: the shards to cut from it, its bytes and its key ranges by dimension."""

    shards: int
    bytes: int
    ranges: list[tuple[int, int]]

    def widest(self, spans: list[float]) -> int:
        width = [((hi >> common.HASH_BITS) - (lo >> common.HASH_BITS)) / span for (lo, hi), span in zip(self.ranges, spans)]
        return max(range(len(width)), key=width.__getitem__)


def _weighted_quantiles(points: DataFrame, tree: KdTree, boxes: dict[int, Box], spans: list[float],
                        leaf_bytes: float) -> dict[int, tuple[int, int, int]]:
    """For each box its split dimension, the last key of the left part and the left part's bytes.

    One histogram per pass covers all boxes of the level; the bin that holds the quantile is
    divided again until it is light enough or holds a single key.
    """
    search, below, found = {}, dict.fromkeys(boxes, 0), {}
    for n, box in boxes.items():
        search[n] = (dimension := box.widest(spans), *box.ranges[dimension])
    while search:
        dims, lows, highs = ([search[n][i] if n in search else default for n in range(len(tree.dimension))]
                             for i, default in enumerate((-1, 0, -1)))
        low, high = (F.get(F.lit(v).cast("array<bigint>"), F.col("node")) for v in (lows, highs))
        placed = points.select("_size", "_keys", tree.node(F.col("_keys")).alias("node"))
        keyed = placed.select("_size", "node", F.get("_keys", F.get(F.lit(dims), F.col("node"))).alias("key"), low.alias("lo"), high.alias("hi"))
        bins = (keyed.filter("key between lo and hi")
                .groupBy("node", F.floor((F.col("key") - F.col("lo")) / (F.col("hi") - F.col("lo") + 1.0) * HISTOGRAM_BINS).alias("bin"))
                .agg(F.sum("_size").alias("bytes"), F.min("key").alias("lo"), F.max("key").alias("hi")).collect())
        by_node: dict[int, list] = {n: [] for n in search}
        for row in sorted(bins, key=lambda r: r["lo"]):
            by_node[row["node"]].append(row)
        for n, rows in by_node.items():
            dimension, last = search[n][0], search[n][1] - 1
            wanted = boxes[n].bytes * (boxes[n].shards // 2) / boxes[n].shards
            for row in rows:
                if below[n] + row["bytes"] >= wanted:
                    if row["lo"] < row["hi"] and row["bytes"] > SPLIT_TOLERANCE * leaf_bytes:
                        search[n] = (dimension, row["lo"], row["hi"])
                        break
                    if below[n] + row["bytes"] - wanted < wanted - below[n]:
                        below[n], last = below[n] + row["bytes"], row["hi"]
                    found[n] = (dimension, last, below[n])
                    break
                below[n], last = below[n] + row["bytes"], row["hi"]
            else:
                found[n] = (dimension, last, below[n])
            if n in found:
                del search[n]
    return found


def kd_tree(points: DataFrame, dimensions: int, shards: int) -> KdTree:
    """Grow the tree over ``points`` (``_keys``: an array of composite keys, and ``_size``)."""
    tree = KdTree(shards)
    keys = [F.col("_keys")[d] for d in range(dimensions)]
    whole = points.agg(F.coalesce(F.sum("_size"), F.lit(0)), *[f(k) for k in keys for f in (F.min, F.max)]).first()
    boxes = {0: Box(shards, whole[0], [(whole[i] or 0, whole[i + 1] or 0) for i in range(1, 2 * dimensions, 2)])}
    spans = [max(1, (hi >> common.HASH_BITS) - (lo >> common.HASH_BITS)) for lo, hi in boxes[0].ranges]
    while boxes := {n: box for n, box in boxes.items() if box.shards > 1}:
        children = {}
        for n, (dimension, last, left_bytes) in _weighted_quantiles(points, tree, boxes, spans, whole[0] / shards).items():
            box, half = boxes[n], boxes[n].shards // 2
            tree.dimension[n], tree.threshold[n] = dimension, last
            lo, hi = box.ranges[dimension]
            for child, part, size, ends in ((2 * n + 1, half, left_bytes, (lo, last)),
                                            (2 * n + 2, box.shards - half, box.bytes - left_bytes, (min(last + 1, hi), hi))):
                ranges = [*box.ranges[:dimension], ends, *box.ranges[dimension + 1:]]
                children[child] = Box(part, size, ranges)
            tree.first_shard[2 * n + 1], tree.first_shard[2 * n + 2] = tree.first_shard[n], tree.first_shard[n] + half
        boxes = children
    return tree


def shard_by_metadata(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal documents into shards of nearly equal bytes.

    Boxes are cut in source, language and text length; a hash of the row breaks ties, so a
    source with any share of the rows is split like the rest. Returns one row per input row:
    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. A null text weighs only the
    row overhead; null metadata share one position; an empty table gives no rows. Repeated
    rows are kept, each with its own slot. ``slot`` numbers the rows of a shard from 0 in
    a repeatable random order. ``text_crc32`` of a null text is null.
    """
    text = F.col("text").cast("binary")
    tie = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << common.HASH_BITS) - 1))

    def key(position: Column) -> Column:
        return F.shiftleft(F.coalesce(position, F.lit(0)).cast("long"), common.HASH_BITS) + tie

    points = common.staged(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES).alias("_size"),
        F.crc32(text).alias("text_crc32"), tie.alias("_order"),
        F.array(key(F.shiftright(F.crc32(F.col("source").cast("binary")), 1)),
                key(F.shiftright(F.crc32(F.col("lang").cast("binary")), 1)),
                key(F.char_length("text"))).alias("_keys")), "shard-points")
    tree = kd_tree(points, 3, shards)
    placed = points.withColumn("shard", F.get(F.lit(tree.first_shard), tree.node(F.col("_keys"))))
    slots = common.running_sum(placed, "shard", "_order", ["doc_id", "text_crc32"], F.lit(1).cast("long"), "slot", points.count())
    return slots.select("doc_id", F.col("_size").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard_by_metadata(common.read_table(spark, tables_dir, "documents"))
