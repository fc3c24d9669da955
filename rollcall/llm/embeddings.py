"""Near-duplicate vectors by tiles of quantised products with rigorous error bounds.

Vectors are compared within their label, tile by tile. A tile's products are taken on 8-bit integers;
each vector's quantisation error bounds how far a product can be off. Only pairs that may reach the
threshold are computed again in double precision. Tiles return counts and a forest, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rollcall.llm import arrays
from rollcall.operators.components import connected_components
from rollcall.sources.snapshots import snapshot

MIN_COSINE = 0.93
#: Vectors along the side of a tile.
TILE = 1024
#: Pairs computed again in double precision at a time.
PAIRS = 1 << 16


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit whole numbers (held as floats, whose products are exact), scale, length and error length of unit vectors."""
    scale = np.abs(units).max(axis=1) / 127
    whole = np.rint(units / scale[:, None])
    near = whole * scale[:, None]
    return whole.astype(np.float32), scale, np.linalg.norm(near, axis=1), np.linalg.norm(units - near, axis=1)


def near_pairs(left: np.ndarray, right: np.ndarray | None, min_cosine: float):
    """Positions of pairs of unit vectors with a cosine of ``min_cosine`` or more; without ``right``, of pairs within ``left``."""
    a = quantise(left)
    b = a if right is None else quantise(right)
    other = left if right is None else right
    # |uv - u'v'| <= |u'||v - v'| + |v'||u - u'| + |u - u'||v - v'|, and a little for rounding.
    slack = a[2][:, None] * b[3] + a[3][:, None] * b[2] + a[3][:, None] * b[3] + 1e-9
    possible = (a[0] @ b[0].T).astype(np.float64) * a[1][:, None] * b[1] + slack >= min_cosine
    i, j = np.nonzero(np.triu(possible, 1) if right is None else possible)
    for at in range(0, len(i), PAIRS):
        x, y = i[at : at + PAIRS], j[at : at + PAIRS]
        near = np.einsum("ij,ij->i", left[x], other[y]) >= min_cosine
        yield x[near], y[near]


def _compare(table: pa.Table, min_cosine: float) -> pa.Table:
    """Links of each vector inside a tile, and a vector that stands for those it has joined."""
    ids, copies = (table[c].to_numpy().astype(np.int64) for c in ("vec_id", "copies"))
    vectors = np.array(table["embedding"].combine_chunks().flatten(), np.float64).reshape(len(ids), -1)
    units = vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1)[:, None], axis=1)[:, None] / np.abs(vectors).max(axis=1)[:, None]
    side = table["side"].to_numpy()
    order = np.argsort(side, kind="stable")
    ids, copies, units, one = ids[order], copies[order], units[order], int((side == 0).sum())
    both = one < len(ids)
    links = np.zeros(len(ids), np.int64)

    def joined():
        for i, j in near_pairs(units[:one], units[one:] if both else None, min_cosine):
            j = j + one * both
            links[:] += (np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))).astype(np.int64)
            yield i, j

    root = arrays.forest(len(ids), joined())
    has = links > 0
    return pa.table({"vec_id": ids[has], "links": links[has], "root": ids[root[has]]})


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tile: int = TILE) -> DataFrame:
    """Links and component of each vector: vec_id, n_links, component_id, kept.

    Vectors link if they have the same label, not NULL, and a cosine of ``min_cosine`` or more.
    n_links counts the others linked directly, component_id is the smallest vec_id reachable, the
    vector's own included, and kept marks the vector that its component is named for. Vectors that
    are NULL or zero, or hold NULL or numbers that aren't finite, link with nothing; so do those of
    other lengths with each other. Repeated rows are vectors of their own. Other columns are ignored.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Equal vectors are compared once and count as often as they occur.
    value = F.when(usable, F.xxhash64("label", "embedding"))
    rows = snapshot(rows.withColumn("value", value), "vectors")
    distinct = rows.where("value IS NOT NULL").groupBy("label", "value", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = snapshot(distinct.withColumn("size", F.size("embedding")), "distinct-vectors")
    blocks = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / tile).cast("int").alias("blocks"))
    placed = distinct.join(blocks, ["label", "size"]).withColumn("block", F.pmod("value", "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("label", "size", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), (F.col("block") > F.col("other")).cast("int").alias("side"), "vec_id", "copies", "embedding")
    schema = "vec_id long, links long, root long"
    compared = snapshot(placed.groupBy("label", "size", "low", "high").applyInArrow(lambda table: _compare(table, min_cosine), schema), "vector-links")
    links = compared.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = connected_components(compared.where("vec_id != root"), "vec_id", "root").withColumnRenamed("node", "vec_id")
    known = distinct.join(links, "vec_id", "left").join(roots, "vec_id", "left")
    known = known.select("label", "value", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
    known = snapshot(known, "vector-components")
    out = rows.join(known, ["label", "value", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
