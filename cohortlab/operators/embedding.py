"""Embeddings of subjects: principal components, neighbour graph, graph layout.

PCA reduces a p x p covariance (p is the capped panel) computed by MLlib.
The neighbour graph is exact: rows are grouped into blocks around pivots, and
pairs of blocks too far apart to hold neighbours are skipped.  Each other pair
is compared in one task that keeps only every row's k nearest candidates.  The layout runs synchronous
force epochs as joins and grouped sums over the edge table.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
#: Centres that rows are grouped around, at most; larger groups are cut into several blocks.
MOST_PIVOTS = 1024
#: Rows that random partitions are fitted on, at most.
SAMPLED_ROWS = 20_000


def pca_2d(rows: DataFrame, key: str = "subject_id", z: str = "z") -> tuple[DataFrame, list[float]]:
    """Two principal components of centred rows; signs make the largest loading positive.

    Returns ``key, x, y`` and the two explained-variance ratios.
    """
    filled = rows.withColumn("_v", array_to_vector(F.transform(z, lambda x: F.coalesce(x, F.lit(0.0)))))
    p = len(rows.select(z).first()[0]) if rows.limit(1).count() else 0
    if p < 2:
        return rows.select(key, F.lit(0.0).alias("x"), F.lit(0.0).alias("y")), [float("nan"), float("nan")]
    # Centre with the column means (a p-vector), as principal components require.
    means = np.asarray(
        filled.select(vector_to_array("_v").alias("a")).select(
            F.array(*[F.avg(F.col("a")[i]) for i in range(p)]).alias("m")
        ).first().m,
        dtype=float,
    )
    centred = filled.withColumn(
        "_c", array_to_vector(F.zip_with(vector_to_array("_v"), F.array(*[F.lit(float(m)) for m in means]), lambda a, b: a - b))
    )
    model = PCA(k=2, inputCol="_c", outputCol="_pc").fit(centred)
    comps = model.pc.toArray()
    signs = [1.0 if comps[np.argmax(np.abs(comps[:, j])), j] >= 0 else -1.0 for j in range(2)]
    ratios = [float(v) for v in model.explainedVariance.toArray()[:2]]
    out = model.transform(centred).select(key, vector_to_array("_pc").alias("_p"))
    return out.select(key, (F.col("_p")[0] * signs[0]).alias("x"), (F.col("_p")[1] * signs[1]).alias("y")), ratios


def nearest_columns(distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the k smallest entries of each row; ties go to the first columns, infinite ones are left out."""
    limit = np.partition(distances, k - 1, axis=1)[:, k - 1 : k] if distances.shape[1] > k else np.inf
    row, column = np.nonzero((distances <= limit) & np.isfinite(distances))
    order = np.lexsort((column, distances[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def block_pairs(centres: np.ndarray, radius: np.ndarray, pivot: np.ndarray, reach: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of blocks that may hold neighbours of each other.

    A block lies within ``radius`` of the centre of its ``pivot``, and no row of
    it has its k-th neighbour beyond ``reach``.  Blocks further apart are skipped.
    """
    out = []
    for a in range(len(pivot)):
        others = np.arange(a, len(pivot))
        apart = np.sqrt(((centres[pivot[others]] - centres[pivot[a]]) ** 2).sum(axis=1))
        gap = apart - radius[pivot[a]] - radius[pivot[others]]
        near = gap <= np.maximum(reach[a], reach[others]) + 1e-6 * (1 + apart)
        out += [(a, int(o)) for o in others[near | (others == a)]]
    return out


def knn_edges(rows: DataFrame, k: int = 15, key: str = "subject_id", z: str = "z", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact k nearest others of every row by Euclidean distance (ties by id).

    Rows are grouped around pivots, in blocks of about ``block_rows``.  The
    neighbours within a block bound how far its rows need to look; pairs of
    blocks beyond that are never compared.  Returns directed ``a, b, distance, rank``.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    data = rows.select(F.col(key).cast("string").alias("id"), F.transform(z, lambda x: F.coalesce(x, F.lit(0.0))).alias("v"))
    wanted = min(MOST_PIVOTS, max(1, -(-data.count() // block_rows)))
    chosen = [r.v for r in data.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()]
    centres = np.array(chosen, dtype=float).reshape(len(chosen), -1)

    def place(batches):
        for batch in batches:
            x = np.array(batch["v"].tolist(), dtype=float).reshape(len(batch), -1)
            far = np.stack([np.sqrt(((x - c) ** 2).sum(axis=1)) for c in centres])
            yield batch.assign(pivot=far.argmin(axis=0).astype("int32"), far=far.min(axis=0))

    placed = data.mapInPandas(place, "id string, v array<double>, pivot int, far double")
    sizes = {r.pivot: r for r in placed.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("radius")).collect()}
    radius = np.array([sizes[p].radius if p in sizes else 0.0 for p in range(len(chosen))])
    parts = [-(-sizes[p].n // block_rows) if p in sizes else 1 for p in range(len(chosen))]
    pivot = np.repeat(np.arange(len(chosen)), parts)
    at = lambda numbers: F.get(F.array(*[F.lit(int(x)) for x in numbers]), F.col("pivot"))
    block = at(np.cumsum([0, *parts[:-1]])) + F.pmod(F.xxhash64("id"), at(parts)) if chosen else F.lit(0)
    blocks = placed.select("id", "v", block.cast("int").alias("block"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id")
        sides = [pdf[pdf["side"] == s] for s in ("L", "R")]
        same = pdf["pa"].iloc[0] == pdf["pb"].iloc[0]
        turns = [(sides[0], sides[0])] if same else [(sides[0], sides[1]), (sides[1], sides[0])]
        out = [pd.DataFrame({"a": pd.Series([], dtype=object), "b": pd.Series([], dtype=object), "distance": pd.Series([], dtype=float), "block": pd.Series([], dtype="int32")})]
        for one, other in turns:
            if one.empty or other.empty:
                continue
            x, y = (np.array(s["v"].tolist(), dtype=float).reshape(len(s), -1) for s in (one, other))
            ids, others, own = one["id"].to_numpy(), other["id"].to_numpy(), one["block"].to_numpy()
            for start in range(0, len(x), 256):
                some = x[start : start + 256]
                d = np.sqrt(np.maximum((some * some).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2.0 * some @ y.T, 0.0))
                if same:
                    d[np.arange(len(some)), np.arange(start, start + len(some))] = np.inf
                row, column = nearest_columns(d, k)
                out.append(pd.DataFrame({"a": ids[start + row], "b": others[column], "distance": d[row, column], "block": own[start + row]}))
        return pd.concat(out[1:] or out, ignore_index=True)

    def neighbours(pairs: list[tuple[int, int]]) -> DataFrame:
        table = rows.sparkSession.createDataFrame(pairs, "pa int, pb int")
        left = blocks.join(table, F.col("block") == F.col("pa")).withColumn("side", F.lit("L"))
        right = blocks.join(table.where("pa != pb"), F.col("block") == F.col("pb")).withColumn("side", F.lit("R"))
        return left.unionByName(right).groupBy("pa", "pb").applyInPandas(compare, "a string, b string, distance double, block int")

    reach = np.full(len(pivot), np.inf)
    if len(pivot) > 1:
        own = neighbours([(b, b) for b in range(len(pivot))]).groupBy("block", "a").agg(
            F.when(F.count(F.lit(1)) < k, float("inf")).otherwise(F.max("distance")).alias("kth")
        )
        for r in own.groupBy("block").agg(F.max("kth").alias("kth")).collect():
            reach[r.block] = r.kth
    found = neighbours(block_pairs(centres, radius, pivot, reach)).drop("block")
    nearest = Window.partitionBy("a").orderBy("distance", "b")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def approximate_knn_edges(
    rows: DataFrame, k: int = 15, trees: int = 12, key: str = "subject_id", z: str = "z", block_rows: int = BLOCK_ROWS, seed: int = 42
) -> DataFrame:
    """Near neighbours found in ``trees`` random partitions of the rows; columns as for :func:`knn_edges`.

    Each partition halves the rows again and again along random directions until
    about ``block_rows`` stay together, and those are compared with each other.  The
    work grows with the rows, not their square, whether they form groups or not; more
    trees miss fewer neighbours.  The halves are fitted on at most ``SAMPLED_ROWS``
    rows; a block with more rows than expected, such as copies of one row, is cut by hash.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    data = rows.select(F.col(key).cast("string").alias("id"), F.transform(z, lambda x: F.coalesce(x, F.lit(0.0))).alias("v"))
    n = data.count()
    depth = max(0, math.ceil(math.log2(max(1, n) / block_rows)))
    sample = np.array([r.v for r in data.orderBy(F.xxhash64("id"), "id").limit(min(n, SAMPLED_ROWS)).collect()], dtype=float)
    width = sample.shape[1] if sample.ndim == 2 else 0
    directions = np.random.default_rng(seed).normal(size=(trees, depth, width))
    cuts = []
    for tree in directions:
        leaf, levels = np.zeros(len(sample), int), []
        for direction in tree:
            along = sample @ direction
            cut = np.array([np.median(along[leaf == i]) if (leaf == i).any() else 0.0 for i in range(2 ** len(levels))])
            levels.append(cut)
            leaf = 2 * leaf + (along > cut[leaf])
        cuts.append(levels)

    def place(batches):
        for batch in batches:
            x = np.array(batch["v"].tolist(), dtype=float).reshape(len(batch), width)
            for t, (tree, levels) in enumerate(zip(directions, cuts)):
                leaf = np.zeros(len(x), int)
                for direction, cut in zip(tree, levels):
                    leaf = 2 * leaf + (x @ direction > cut[leaf])
                yield batch.assign(tree=t, leaf=leaf)

    placed = data.mapInPandas(place, "id string, v array<double>, tree int, leaf int")
    parts = placed.groupBy("tree", "leaf").agg(F.ceil(F.count(F.lit(1)) / (2 * block_rows)).alias("parts"))
    blocks = placed.join(parts, ["tree", "leaf"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        x, ids, out = np.array(block["v"].tolist(), dtype=float).reshape(len(block), width), block["id"].to_numpy(), []
        for start in range(0, len(x), 256):
            some = x[start : start + 256]
            d = np.sqrt(np.maximum((some * some).sum(1)[:, None] + (x * x).sum(1)[None, :] - 2.0 * some @ x.T, 0.0))
            d[np.arange(len(some)), np.arange(start, start + len(some))] = np.inf
            row, column = nearest_columns(d, k)
            out.append(pd.DataFrame({"a": ids[start + row], "b": ids[column], "distance": d[row, column]}))
        return pd.concat(out, ignore_index=True)

    found = blocks.groupBy("tree", "leaf", "part").applyInPandas(compare, "a string, b string, distance double")
    nearest = Window.partitionBy("a").orderBy("distance", "b")
    once = found.groupBy("a", "b").agg(F.min("distance").alias("distance"))
    return once.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def fuzzy_weights(edges: DataFrame, k: int = 15, iterations: int = 64) -> DataFrame:
    """Directed weights exp(-max(0, d - rho)/sigma), sigma making a row's weights sum to log2(k).

    sigma comes from a bisection written as an ``aggregate`` over the row's k
    distances, so it runs inside generated code.
    """
    target = math.log2(k)
    per = edges.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("distance", "b"))).alias("nb"))
    per = per.withColumn("rho", F.col("nb")[0]["distance"])

    def total(sig):
        return F.aggregate(
            F.col("nb"),
            F.lit(0.0),
            lambda acc, e: acc + F.exp(-F.greatest(e["distance"] - F.col("rho"), F.lit(0.0)) / sig),
        )

    def step(acc, _i):
        s = total(acc["mid"])
        too_big = s > F.lit(target)
        hi = F.when(too_big, acc["mid"]).otherwise(acc["hi"])
        lo = F.when(too_big, acc["lo"]).otherwise(acc["mid"])
        mid = F.when(hi.isNull(), acc["mid"] * 2).otherwise((lo + hi) / 2)
        return F.struct(lo.alias("lo"), hi.alias("hi"), mid.alias("mid"))

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(None).cast("double").alias("hi"), F.lit(1.0).alias("mid"))
    per = per.withColumn("sigma", F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), start, step)["mid"])
    out = per.select("a", "rho", "sigma", F.explode("nb").alias("e"))
    return out.select(
        "a",
        F.col("e.b").alias("b"),
        F.exp(-F.greatest(F.col("e.distance") - F.col("rho"), F.lit(0.0)) / F.col("sigma")).alias("w"),
    )


def symmetric_graph(directed: DataFrame) -> DataFrame:
    """Undirected weights u + v - uv, one row per unordered pair a < b with nonzero weight."""
    keyed = directed.select(
        F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"), (F.col("a") < F.col("b")).alias("fwd"), "w"
    )
    u = keyed.where("fwd").select("lo", "hi", F.col("w").alias("u"))
    v = keyed.where(~F.col("fwd")).select("lo", "hi", F.col("w").alias("v"))
    both = u.join(v, ["lo", "hi"], "full_outer").fillna(0.0, ["u", "v"])
    wt = F.col("u") + F.col("v") - F.col("u") * F.col("v")
    return both.select(F.col("lo").alias("a"), F.col("hi").alias("b"), wt.alias("weight")).where(F.col("weight") > 0)


# Layout kernel 1 / (1 + a d^(2b)) fitted to the default minimum distance of 0.1.
LAYOUT_A = 1.577
LAYOUT_B = 0.895


def layout(coords: DataFrame, graph: DataFrame, epochs: int, checkpoint, seed: int = 42, rate: float = 1.0) -> DataFrame:
    """Synchronous force layout of ``graph`` starting from ``coords`` (``id, x, y``).

    Each epoch joins edges to both endpoints' coordinates, sums attractive
    forces per node, and repels every node from the mean of a small random
    bucket of other nodes (negative sampling by hashed buckets).  ``checkpoint``
    writes and reads back the coordinates after every epoch: an epoch reads
    them several times, so an unbroken plan would grow geometrically.
    """
    a, b = LAYOUT_A, LAYOUT_B
    n = coords.count()
    buckets = max(1, n // 5)
    edges = graph.select("a", "b", "weight")
    und = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    cur = coords
    for epoch in range(epochs):
        alpha = rate * (1.0 - epoch / max(epochs, 1))
        pos_a = cur.select(F.col("id").alias("a"), F.col("x").alias("xa"), F.col("y").alias("ya"))
        pos_b = cur.select(F.col("id").alias("b"), F.col("x").alias("xb"), F.col("y").alias("yb"))
        e = und.join(pos_a, "a").join(pos_b, "b")
        dx = F.col("xa") - F.col("xb")
        dy = F.col("ya") - F.col("yb")
        d2 = dx * dx + dy * dy
        coef = F.when(d2 > 0, (-2.0 * a * b * F.pow(d2, b - 1.0)) / (1.0 + a * F.pow(d2, b))).otherwise(F.lit(0.0)) * F.col("weight")
        att = e.groupBy("a").agg(
            F.sum(F.greatest(F.least(coef * dx, F.lit(4.0)), F.lit(-4.0))).alias("fx"),
            F.sum(F.greatest(F.least(coef * dy, F.lit(4.0)), F.lit(-4.0))).alias("fy"),
        )
        bucket = F.pmod(F.xxhash64(F.lit(f"{seed}:{epoch}"), F.col("id")), F.lit(buckets))
        tagged = cur.withColumn("_bk", bucket)
        sums = tagged.groupBy("_bk").agg(F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.count(F.lit(1)).alias("m"))
        rep = tagged.join(sums, "_bk").where(F.col("m") > 1)
        ox = (F.col("sx") - F.col("x")) / (F.col("m") - 1)
        oy = (F.col("sy") - F.col("y")) / (F.col("m") - 1)
        rx = F.col("x") - ox
        ry = F.col("y") - oy
        r2 = rx * rx + ry * ry
        rcoef = (2.0 * b) / ((0.001 + r2) * (1.0 + a * F.pow(r2, b)))
        rep = rep.select(
            F.col("id").alias("a"),
            F.greatest(F.least(rcoef * rx, F.lit(4.0)), F.lit(-4.0)).alias("rx"),
            F.greatest(F.least(rcoef * ry, F.lit(4.0)), F.lit(-4.0)).alias("ry"),
        )
        nxt = (
            cur.join(att, cur["id"] == att["a"], "left").drop("a")
            .join(rep, cur["id"] == rep["a"], "left").drop("a")
            .select(
                "id",
                (F.col("x") + alpha * (F.coalesce("fx", F.lit(0.0)) + F.coalesce("rx", F.lit(0.0)))).alias("x"),
                (F.col("y") + alpha * (F.coalesce("fy", F.lit(0.0)) + F.coalesce("ry", F.lit(0.0)))).alias("y"),
            )
        )
        cur = checkpoint(nxt, epoch)
    return cur
