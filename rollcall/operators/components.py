"""Connected components of a graph given as links, without gathering any part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rollcall.sources.snapshots import snapshot


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For each node that has a link: ``node`` and ``root``, the smallest node reachable from it.

    Each round hooks every node to its smallest neighbour, shortens the chains that this makes by
    doubling, and contracts what has met; it ends when no link between different roots is left.
    Each round's tables are written to the shared folder, so a lost executor costs one round at most.
    Links with a NULL end are ignored; a link from a node to itself makes it a component of its own.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    edges = snapshot(links.distinct(), "links")
    roots = None
    while roots is None or not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = snapshot(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "hooks")
        shorter = True
        while shorter:
            upper = hooks.select(F.col("node").alias("root"), F.col("root").alias("upper"))
            jumped = snapshot(hooks.join(upper, "root").select("node", F.col("upper").alias("root"), (F.col("upper") != F.col("root")).alias("moved")), "hooks")
            shorter = not jumped.where("moved").isEmpty()
            hooks = jumped.select("node", "root")
        if roots is None:
            roots = hooks
        else:
            upper = hooks.select(F.col("node").alias("root"), F.col("root").alias("upper"))
            roots = snapshot(roots.join(upper, "root", "left").select("node", F.coalesce("upper", "root").alias("root")), "roots")
        ends = [hooks.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in "ab"]
        contracted = edges.join(ends[0], "a").join(ends[1], "b").where("a_root != b_root")
        edges = snapshot(contracted.select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), "links")
    return roots
