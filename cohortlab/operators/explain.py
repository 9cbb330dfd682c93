"""Path-dependent tree Shapley attributions, computed on executors.

Executors turn each tree of the saved ensemble into per-leaf path tables.  Rows
are put into blocks; a task receives a block and after it the trees, one by one,
and adds what each contributes to one array for the block.  So neither the driver
nor a task ever holds the whole ensemble, and no partial attributions travel:

For a leaf with value v whose path tests features j (each possibly several
times), let o_j(x) be 1 when x satisfies every test on j and z_j the share
of training weight that follows the path at j's tests.  The leaf's expected
value given a set S of known features is v * prod_{j in S} o_j * prod_{j
not in S} z_j, so feature i receives

    v * (o_i - z_i) * sum_k w_k e_k,   w_k = k! (d - k - 1)! / d!,

where e_k is the t^k coefficient of prod_{j != i} (z_j + o_j t) and d the
number of distinct features on the path.  Paths are padded with dummy
features (o = z = 1), which by the null-player property change nothing, so
whole trees are processed as arrays over (rows, leaves, path slots).  Summed
over leaves and trees this is exactly the path-dependent Tree SHAP of
Lundberg, Erion and Lee (2018); base + sum of attributions = model output.

Boosted models are explained in margin space (sum of weighted tree values),
forests in probability space (mean of the trees' leaf class shares).
"""

from __future__ import annotations

import math
import os
import pickle
import sys
import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .models import FittedModel


class TreeTables:
    """Leaf path arrays of one tree, ready for vectorised attribution."""

    def __init__(self, nodes: dict[int, dict], value_of, scale: float):
        leaves = []

        def walk(nid: int, path: list):
            n = nodes[nid]
            if n["leftChild"] < 0:
                leaves.append((nid, list(path)))
                return
            f = n["split"]["featureIndex"]
            thr = n["split"]["leftCategoriesOrThreshold"][0]
            w = n["w"]
            for child, left in ((n["leftChild"], True), (n["rightChild"], False)):
                ratio = nodes[child]["w"] / w if w > 0 else 0.0
                walk(child, path + [(f, thr, left, ratio)])

        walk(0, [])
        root_w = nodes[0]["w"]
        L = len(leaves)
        depth = max((len(p) for _, p in leaves), default=0)
        slots = max((len({f for f, *_ in p}) for _, p in leaves), default=0)
        self.n_leaves, self.depth, self.slots = L, depth, max(slots, 1)
        self.node_feat = np.zeros((L, depth), dtype=np.int64)
        self.node_thr = np.zeros((L, depth))
        self.node_left = np.ones((L, depth), dtype=bool)
        self.node_slot = np.zeros((L, depth), dtype=np.int64)
        self.node_valid = np.zeros((L, depth), dtype=bool)
        self.slot_feat = np.zeros((L, self.slots), dtype=np.int64)
        self.slot_real = np.zeros((L, self.slots), dtype=bool)
        self.slot_z = np.ones((L, self.slots))
        vals = []
        cover = []
        for li, (nid, path) in enumerate(leaves):
            order: dict[int, int] = {}
            for k, (f, thr, left, ratio) in enumerate(path):
                s = order.setdefault(f, len(order))
                self.node_feat[li, k], self.node_thr[li, k], self.node_left[li, k] = f, thr, left
                self.node_slot[li, k], self.node_valid[li, k] = s, True
                self.slot_z[li, s] *= ratio
            for f, s in order.items():
                self.slot_feat[li, s], self.slot_real[li, s] = f, True
            vals.append(value_of(nodes[nid]))
            cover.append(nodes[nid]["w"] / root_w if root_w > 0 else 0.0)
        # values: (L, C) scaled by the tree's weight in the ensemble
        self.values = np.asarray(vals, dtype=float).reshape(L, -1) * scale
        self.expected = (np.asarray(cover)[:, None] * self.values).sum(axis=0)
        d = self.slots
        self.weights = np.array([math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d) for k in range(d)])

    def arrays(self) -> dict:
        """Plain arrays of this tree, the form shipped to tasks."""
        return {k: v for k, v in vars(self).items() if isinstance(v, (np.ndarray, int))}


def tree_phi(t: dict, X: np.ndarray, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Attributions (n, n_features, C) and outputs (n, C) of this tree for rows X."""
    n = X.shape[0]
    L, S = t["n_leaves"], t["slots"]
    C = t["values"].shape[1]
    lidx = np.arange(L)
    o = np.ones((n, L, S))
    reach = np.ones((n, L), dtype=bool)
    for k in range(t["depth"]):
        f = t["node_feat"][:, k]
        goes = X[:, f] <= t["node_thr"][:, k]
        follows = np.where(t["node_left"][:, k], goes, ~goes) | ~t["node_valid"][:, k]
        o[:, lidx, t["node_slot"][:, k]] *= follows
        reach &= follows
    z = t["slot_z"]
    # Polynomial prod_s (z_s + o_s t); coefficients along the last axis.
    poly = np.zeros((n, L, S + 1))
    poly[:, :, 0] = 1.0
    for s in range(S):
        shifted = np.zeros_like(poly)
        shifted[:, :, 1:] = poly[:, :, :-1] * o[:, :, s : s + 1]
        poly = poly * z[None, :, s : s + 1] + shifted
    phi = np.zeros((n, n_features, C))
    for i in range(S):
        zi = z[None, :, i]
        oi = o[:, :, i]
        # Divide out (z_i + o_i t): synthetic division when o_i = 1, scaling when 0.
        q = np.zeros((n, L, S))
        q[:, :, S - 1] = poly[:, :, S]
        for j in range(S - 1, 0, -1):
            q[:, :, j - 1] = poly[:, :, j] - zi * q[:, :, j]
        q_zero = poly[:, :, :S] / np.where(zi > 0, zi, 1.0)[..., None]
        q = np.where((oi > 0)[..., None], q, q_zero)
        total = q @ t["weights"]
        contrib = (oi - zi) * total
        real = t["slot_real"][:, i]
        if not real.any():
            continue
        # Leaves that test the same feature in this slot stand together and are summed.
        leaves = lidx[real][np.argsort(t["slot_feat"][real, i], kind="stable")]
        tested, first = np.unique(t["slot_feat"][leaves, i], return_index=True)
        weighted = contrib[:, leaves, None] * t["values"][leaves]
        phi[:, tested] += np.add.reduceat(weighted, first, axis=1)
    out = reach.astype(float) @ t["values"]
    return phi, out


#: Attributions that a task adds up at a time: rows of a block, times features and classes.
BLOCK_VALUES = 1 << 20
#: Numbers in the kernel's largest array: rows at a time, times leaves and path slots.
KERNEL_VALUES = 1 << 21


def path_tables(model: FittedModel, path: str, spark: SparkSession) -> DataFrame:
    """Path tables of every tree of a saved model: ``part, tree, payload``.

    Boosted models have one part per class; a node weighs its training rows'
    second derivatives, which is what a row counts in their growth.  A forest
    is one part; its leaves hold class shares and its nodes weigh their rows.
    """
    if model.kind not in ("boosted_trees", "random_forest"):
        raise ValueError(f"tree attributions need a tree model, not {model.kind!r}")
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    k = len(model.labels)
    if model.kind == "boosted_trees":
        scale = 1.0
        nodes = spark.read.parquet(os.path.join(path, "trees")).select(
            "part", "tree", "id", F.array("prediction").alias("value"), "weight", "feature", "threshold",
            F.when(F.col("feature") >= 0, 2 * F.col("id") + 1).otherwise(-1).alias("left"),
            F.when(F.col("feature") >= 0, 2 * F.col("id") + 2).otherwise(-1).alias("right"),
        )
    else:
        scale = 1.0 / model.parts[0].getNumTrees
        data = lambda c: F.col(f"nodeData.{c}")
        weight = F.aggregate(data("impurityStats"), F.lit(0.0), lambda a, x: a + x)
        share = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda c: F.coalesce(F.get(data("impurityStats"), c) / weight, F.lit(0.0)))
        nodes = spark.read.parquet(os.path.join(path, "part_0", "data")).select(
            F.lit(0).alias("part"), F.col("treeID").alias("tree"), data("id").alias("id"), share.alias("value"), weight.alias("weight"),
            data("split.featureIndex").alias("feature"),
            F.get(data("split.leftCategoriesOrThreshold"), F.lit(0)).alias("threshold"),
            data("leftChild").alias("left"), data("rightChild").alias("right"),
        )

    def build(nodes: pd.DataFrame) -> pd.DataFrame:
        by_id = {
            n["id"]: {
                "leftChild": n["left"], "rightChild": n["right"], "w": n["weight"], "value": n["value"],
                "split": {"featureIndex": n["feature"], "leftCategoriesOrThreshold": [n["threshold"]]},
            }
            for n in nodes.to_dict("records")
        }
        table = TreeTables(by_id, lambda n: n["value"], scale)
        return pd.DataFrame({"part": nodes["part"][:1], "tree": nodes["tree"][:1], "payload": [pickle.dumps(table.arrays())]})

    return nodes.groupBy("part", "tree").applyInPandas(build, "part int, tree int, payload binary")


def attributions(
    rows: DataFrame,
    model: FittedModel,
    model_path: str,
    features: list[str],
    key: str = "subject_id",
    z: str = "z",
) -> DataFrame:
    """Attribution rows (``kind = 'shap'``) and per-row totals (``kind = 'total'``) in one table.

    Split them with :func:`split_outputs`: long ``key, feature, class, shap``
    and ``key, class, base, output`` (base + sum of shap = output).  The path
    tables are written beside the model first.
    """
    spark = rows.sparkSession
    stored = os.path.join(model_path, f"paths-{uuid.uuid4().hex}")
    path_tables(model, model_path, spark).write.parquet(stored)
    labels, names, nf = list(model.labels), np.array(features, dtype=object), len(features)
    k, shared = len(labels), model.kind == "random_forest"
    blocks = max(1, -(-rows.count() * nf * k // BLOCK_VALUES))
    schema = f"{key} string, feature string, class string, shap double, kind string, base double, output double"
    columns = [c.split()[0] for c in schema.split(", ")]

    def outputs(ids: np.ndarray, phi: np.ndarray, out: np.ndarray, base: np.ndarray) -> Iterator[pa.RecordBatch]:
        classes, step = np.array(labels, dtype=object), max(1, 100_000 // (nf * k))
        for at in range(0, len(ids), step):
            some, n = ids[at : at + step], len(ids[at : at + step])
            shap = (np.repeat(some, nf * k), np.tile(np.repeat(names, k), n), np.tile(classes, n * nf), phi[at : at + n].ravel(), "shap", None, None)
            total = (np.repeat(some, k), None, np.tile(classes, n), None, "total", np.tile(base, n), out[at : at + n].ravel())
            frames = [pd.DataFrame(dict(zip(columns, part))) for part in (shap, total)]
            for frame in frames:
                yield from pa.Table.from_pandas(frame, arrow_schema, preserve_index=False).to_batches()

    text, number = pa.string(), pa.float64()
    arrow_schema = pa.schema(list(zip(columns, (text, text, text, number, text, number, number))))

    def attribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of each block come first, then the trees in order."""
        arrived = (row for batch in batches for some in _few(batch) for row in some.to_pylist())
        for _, block in groupby(arrived, lambda r: r["block"]):
            ids, x, phi = [], [], None
            for row in block:
                if row["payload"] is None:
                    ids.append(row["key"])
                    x.append(row["z"])
                    continue
                if not ids:
                    continue  # a block without rows
                if phi is None:
                    n, x = len(ids), np.nan_to_num(np.array(x, dtype=float)).reshape(len(ids), nf)
                    phi, out, base = np.zeros((n, nf, k)), np.zeros((n, k)), np.zeros(k)
                tree = pickle.loads(row["payload"])
                own = slice(None) if shared else slice(row["part"], row["part"] + 1)
                step = max(1, KERNEL_VALUES // (tree["n_leaves"] * (tree["slots"] + 1)))
                for at in range(0, n, step):
                    some, value = tree_phi(tree, x[at : at + step], nf)
                    phi[at : at + step, :, own] += some
                    out[at : at + step, own] += value
                base[own] += tree["expected"]
            if phi is not None:
                yield from outputs(np.array(ids, dtype=object), phi, out, base)

    zeros, none = F.array_repeat(F.lit(0.0), nf), F.lit(None)
    subjects = rows.select(
        F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"), F.lit(-1).alias("tree"), F.lit(-1).alias("part"),
        F.col(key).cast("string").alias("key"), F.coalesce(z, zeros).alias("z"), none.cast("binary").alias("payload"),
    )
    trees = spark.read.parquet(stored).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "tree", "part",
        none.cast("string").alias("key"), none.cast("array<double>").alias("z"), "payload",
    )
    placed = subjects.unionByName(trees).repartition(blocks, "block").sortWithinPartitions("block", "tree", "part", "key")
    return placed.mapInArrow(attribute, schema)


def _few(batch: pa.RecordBatch, rows: int = 64) -> Iterator[pa.RecordBatch]:
    """A batch in slices, so that few rows at a time become Python objects."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def split_outputs(both: DataFrame, key: str = "subject_id") -> tuple[DataFrame, DataFrame]:
    shap = both.where(F.col("kind") == "shap").select(key, "feature", "class", "shap")
    totals = both.where(F.col("kind") == "total").select(key, "class", "base", "output")
    return shap, totals
