"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Every vector has a home cell and also visits the cells whose centre is almost as near, so
that close vectors on two sides of a border meet. Within a cell, blocks of at most 2,000 home
vectors are multiplied with blocks of all vectors there; a block reports link counts and one
connection per vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import common
from farelens.operators.graph import connected_components

COSINE = 0.9
# Centres are fitted on this many distinct vectors; all vectors are assigned and compared.
FITTED_VECTORS = 10_000
VECTORS_PER_CELL = 500
MAX_CELLS = 4_096
ROUNDS = 8
# A vector visits cells whose centre's cosine is at most this much below its home cell's.
MARGIN = 0.12
BLOCK = 2_000


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int) -> np.ndarray:
    """Unit centres; a centre that loses all its rows stays where it is."""
    random = np.random.default_rng(7)
    centres = rows[random.choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(ROUNDS):
        home = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def _cells(vectors: DataFrame, size: int, centres: np.ndarray) -> DataFrame:
    """``cell, home, vec_id, copies, embedding`` for the home and the visited cells of each vector."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                part = batch.slice(begin, 1024)
                near = unit_rows(part.column("embedding"), size) @ shared.value.T
                home = near.argmax(axis=1)
                row, cell = np.nonzero(near >= near.max(axis=1, keepdims=True) - MARGIN)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), pa.array(cell == home[row]), *taken.columns],
                                                 names=["cell", "home", *taken.schema.names])

    return vectors.mapInArrow(run, f"cell int, home boolean, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in vectors.schema)}")


def _links(vectors: DataFrame, size: int, threshold: float) -> DataFrame:
    """``vec_id, links, root`` per block: linked rows (copies counted) and one connected vector."""
    count = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_VECTORS).select("embedding").toArrow()
    if not count:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("root"))
    rows = unit_rows(sample.column("embedding").combine_chunks(), size)
    centres = spherical_kmeans(rows, int(np.clip(count // VECTORS_PER_CELL, 1, MAX_CELLS)))
    placed = common.staged(_cells(vectors, size, centres), "vector-cells")
    # One row per cell, at most MAX_CELLS: into how many blocks its vectors are dealt.
    sizes = F.broadcast(placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")))
    dealt = placed.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    left = dealt.filter("home").select("cell", F.col("block").alias("i"), F.explode(every).alias("j"), F.lit(True).alias("own"), "vec_id", "copies", "embedding")
    right = dealt.select("cell", F.explode(every).alias("i"), F.col("block").alias("j"), F.lit(False).alias("own"), "vec_id", "copies", "embedding")

    def compare(table: pa.Table) -> pa.Table:
        own = table.column("own").to_numpy(zero_copy_only=False).astype(bool)
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        rows = unit_rows(table.column("embedding").combine_chunks(), size)
        a, b = np.flatnonzero(own), np.flatnonzero(~own)
        near = (rows[a] @ rows[b].T >= threshold) & (ids[a][:, None] != ids[b])
        links = near @ copies[b]
        row, column = np.nonzero(near)
        root = ids.copy()
        while len(row):  # the least id spreads over the block's links
            before = root.copy()
            np.minimum.at(root, a[row], root[b[column]])
            np.minimum.at(root, b[column], root[a[row]])
            if (before == root).all():
                break
        linked = np.zeros(len(ids), np.int64)
        linked[a] = links
        kept = np.flatnonzero((root != ids) | (linked > 0))
        return pa.table({"vec_id": ids[kept], "links": linked[kept], "root": root[kept]})

    return common.staged(left.unionByName(right).groupBy("cell", "i", "j").applyInArrow(compare, "vec_id long, links long, root long"), "vector-links")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Equal vectors are compared once and counted with their copies. Vectors that are null,
    zero or empty or hold null or non-finite components link with nothing; vectors link only with
    others of their length. Repeated ids count as separate rows.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    good = common.staged(rows.filter(usable), "vectors")
    distinct = common.staged(good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
                             .select("vec_id", "copies", "embedding"), "distinct-vectors")
    # One comparison per vector length, of which there are as many as embedding models.
    lengths = sorted(row[0] for row in distinct.select(F.size("embedding")).distinct().collect())
    links = reduce(DataFrame.unionByName, [_links(distinct.filter(F.size("embedding") == length), length, threshold) for length in lengths or [0]])
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = connected_components(links, "vec_id", "root").withColumnRenamed("node", "vec_id")
    known = (distinct.join(counts, "vec_id", "left").join(roots, "vec_id", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    linked = good.join(known, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings with their links and components."""
    return near_duplicate_vectors(common.read_table(spark, tables_dir, "embeddings"))
