"""Connected components, groups of routes linked through shared devices, and the importance of linked nodes.

Components are found by alternating two steps on the links. The large star points every
larger neighbour of a node at the smallest node around it; the small star does the same for
the node and its smaller neighbours. Both keep what is connected, and the links shrink to one
star per component in a few rounds, chains included. Minimums are taken before joining, so no
node's neighbours are ever gathered in one place, and every round is ``checkpoint()``-ed to
the shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .dimensions import MAX_BROADCAST_ROWS

# Steps of the importance search that run as one job.
STEPS_PER_JOB = 8


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node of the component, for every node with a link to another.

    Links may repeat and point either way; links with a NULL end or to the node itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def smaller_first(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("u") != F.col("v")).select(
            F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    edges = smaller_first(links.select(F.col(a).alias("u"), F.col(b).alias("v"))).checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
        seen = state
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = smaller_first(around.join(lowest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            lowest.select("u", F.col("m").alias("v")))
        edges = smaller_first(small).checkpoint()


def route_links(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Links (a, b) between nodes sharing a ``via``, as stars around the smallest node."""
    anchors = edges.groupBy(via).agg(F.min(node).alias("ancla"))
    return (edges.join(anchors, via)
            .where(F.col(node) != F.col("ancla"))
            .select(F.col(node).alias("a"), F.col("ancla").alias("b")).distinct())


def route_components(edges: DataFrame, node: str = "idrutaestacion", via: str = "idsam") -> DataFrame:
    """(node, componente, rutas): smallest node of each node's component and the component size.

    ``edges`` holds (via, node) pairs with non-NULL values. A node sharing no
    ``via`` with another is its own component of size 1.
    """
    edges = edges.select(via, node).distinct()
    found = connected_components(route_links(edges, node, via)).withColumnRenamed("node", node)
    labels = (edges.select(node).distinct().join(found, node, "left")
              .select(node, F.coalesce("component", node).alias("componente")))
    sizes = labels.groupBy("componente").agg(F.count(F.lit(1)).alias("rutas"))
    return labels.join(sizes, "componente").select(node, "componente", "rutas")


def importance(links: DataFrame, origin: str, target: str, weight: str, follow: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """(node, importancia): the long-run share of steps an endless traveller spends at each node.

    At a node with outgoing links the traveller follows one with probability ``follow``, in
    proportion to ``weight``; otherwise any node is equally likely. What does not come along a link
    thus reaches all nodes alike, so the shares are proportional to the visits that solve
    v = 1 + follow * (v passed along the links).

    Each job applies this equation a few times and keeps every result. The next job starts from
    the mix of them that changes least (reduced rank extrapolation), which takes far fewer steps
    than repetition alone. A last step that changes all visits by d in total leaves an error of at most
    d * follow / (1 - follow), and no exact v is below 1, so the search ends once that bound is
    below ``tolerance``: each share is then that close to the exact one, relative to its size.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = (links.groupBy(F.col(origin).alias("u"), F.col(target).alias("v")).agg(F.sum(weight).alias("_w"))
             .where("u IS NOT NULL AND v IS NOT NULL AND _w > 0").checkpoint())
    total = pairs.groupBy("u").agg(F.sum("_w").alias("_all"))
    nodes = pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct().checkpoint()
    small = nodes.count() <= MAX_BROADCAST_ROWS
    # A link from every node to itself carries its earlier results along.
    shares = (pairs.join(total, "u").select("u", "v", (F.lit(follow) * F.col("_w") / F.col("_all")).alias("_share"), F.lit(0.0).alias("_own"))
              .union(nodes.select("node", "node", F.lit(0.0), F.lit(1.0))).checkpoint())
    steps = [f"_{i}" for i in range(STEPS_PER_JOB + 1)]
    changes = [F.col(after) - F.col(before) for before, after in pairwise(steps)]
    products = [F.sum(a * b) for a in changes for b in changes]
    start, mixing, last = F.lit(1.0), True, float("inf")
    visits = nodes
    while True:
        visits = visits.select("node", start.alias(steps[0]))
        for done in range(1, len(steps)):
            passed = shares.join(F.broadcast(visits) if small else visits, F.col("u") == F.col("node"))
            visits = passed.groupBy(F.col("v").alias("node")).agg(
                *[F.sum(F.col("_own") * F.col(step)).alias(step) for step in steps[:done]],
                F.sum(F.col("_own") + F.col("_share") * F.col(steps[done - 1])).alias(steps[done]))
        visits = visits.checkpoint()
        found, change, *inner = visits.agg(F.sum(steps[-1]), F.sum(F.abs(changes[-1])), *products).first()
        if found is None or change * follow / (1 - follow) <= tolerance:
            return visits.select("node", (F.col(steps[-1]) / F.lit(found)).alias("importancia"))
        # Repetition alone always converges; it takes over should a mix ever fail to help.
        mixing, last = mixing and change < last, change
        start = F.col(steps[-1])
        if mixing:
            parts = np.linalg.lstsq(np.reshape(inner, (STEPS_PER_JOB, -1)), np.ones(STEPS_PER_JOB), rcond=None)[0]
            start = reduce(Column.__add__, [F.col(step) * float(part) for step, part in zip(steps[1:], parts / parts.sum())])
