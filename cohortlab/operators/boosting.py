"""Multiclass boosted trees, grown together over one set of rows.

A *fit* is a model over all rows, or over all but one fold of them.  Every
level of a round's trees, for all classes and all fits, takes one pass: tasks
sum the gradients of their rows by node, feature and bin, the sums are added up
by node, and only the best splits reach the driver.  A node with few rows needs
no further pass: its rows go to one task, which grows all that is below it.
The number of passes depends on rounds and depth, not on the numbers of classes
or folds.

The loss is softmax cross-entropy with second-order splits and an L2 penalty on
leaves.  Features are cut into quantile bins.  Gradients are rounded to whole
multiples of 2**-24, so that their sums are exact: the same rows give the same
trees however they are partitioned, and a fit gives the same trees whatever
other fits are grown beside it.
"""

from __future__ import annotations

import dataclasses
import sys
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_root

#: Gradients are whole multiples of 1 / UNIT.
UNIT = float(1 << 24)
#: Rows that a task works on at a time.
BLOCK_ROWS = 10_000
#: Rounds after which the rows' margins are brought up to date and written.
ROUNDS_PER_WRITE = 20
#: Nodes with so few rows are completed, with all nodes below them, by one task.
COMPLETE_ROWS = 20_000
#: Splits that gain less are left out.
LEAST_GAIN = 1e-6
SPLIT_SCHEMA = (
    "tree int, node int, feature int, bin int, gain double, g double, h double, n double, g_left double, h_left double, n_left double"
)
SPLIT_COLUMNS = [c.split()[0] for c in SPLIT_SCHEMA.split(", ")]
NODE_SCHEMA = "part int, tree int, id int, feature int, threshold double, prediction double, weight double"


@dataclasses.dataclass(frozen=True)
class Growth:
    """How trees are grown: ``least_weight`` is the smallest sum of second derivatives in a leaf."""

    rounds: int = 100
    depth: int = 6
    rate: float = 0.3
    penalty: float = 1.0
    least_weight: float = 1.0
    bins: int = 32


def descend(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """Node that each row of ``x`` reaches in each tree, as (trees, rows).

    Trees are rows of ``feature`` (-1 at leaves) and ``cut``; the children of
    node i are 2 i + 1 (values up to the cut) and 2 i + 2.
    """
    trees, rows = np.arange(len(feature))[:, None], np.arange(len(x))
    node = np.zeros((len(feature), len(x)), np.int64)
    for _ in range(depth):
        tested = feature[trees, node]
        beyond = x[rows, tested] > cut[trees, node]
        node = np.where(tested >= 0, 2 * node + 1 + beyond, node)
    return node


def gradients(margins: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the loss, in units, for margins (fits, classes, rows)."""
    p = np.exp(margins - margins.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    actual = np.arange(margins.shape[1])[:, None] == codes
    return np.rint((p - actual) * UNIT), np.rint(2 * p * (1 - p) * UNIT)


def sum_cells(slot: np.ndarray, x: np.ndarray, stats: np.ndarray, nodes: int, bins: int) -> np.ndarray:
    """Sums of ``stats`` (kinds, rows) by node, feature and bin; ``slot`` numbers the nodes of the rows."""
    width = x.shape[1]
    index = (slot[:, None] * (width * bins) + np.arange(width) * bins + x).ravel()
    return np.stack([np.bincount(index, np.repeat(s, width), nodes * width * bins) for s in stats]).reshape(len(stats), nodes, width, bins)


def best_splits(sums: np.ndarray, growth: Growth) -> pd.DataFrame:
    """Best split of each node from its sums (gradients, second derivatives and rows by node, feature and bin).

    The gain is 0 where no split is allowed.  Of equal gains the first feature and the lowest cut win.
    """
    g, h, n = sums.cumsum(axis=3) / np.array([UNIT, UNIT, 1.0])[:, None, None, None]
    score = lambda g, h: g * g / (h + growth.penalty)
    all_g, all_h, all_n = (s[:, :1, -1:] for s in (g, h, n))
    g, h, n = (s[:, :, :-1] for s in (g, h, n))
    allowed = (h >= growth.least_weight) & (all_h - h >= growth.least_weight)
    gain = np.where(allowed, score(g, h) + score(all_g - g, all_h - h) - score(all_g, all_h), 0.0).reshape(len(g), -1)
    best, every = gain.argmax(axis=1), np.arange(len(g))
    of = lambda s: s.reshape(len(g), -1)[every, best]
    return pd.DataFrame(
        {"gain": of(gain), "feature": best // g.shape[2], "bin": best % g.shape[2], "g": all_g.ravel(), "h": all_h.ravel(),
         "n": all_n.ravel(), "g_left": of(g), "h_left": of(h), "n_left": of(n)}
    )


def worth_opening(h: pd.Series | np.ndarray, node: np.ndarray, growth: Growth) -> np.ndarray:
    """Whether nodes of weight ``h`` can be split."""
    return (np.asarray(h) >= 2 * growth.least_weight) & (node < 2**growth.depth - 1)


def complete(node: int, x: np.ndarray, stats: np.ndarray, growth: Growth) -> pd.DataFrame:
    """Best splits of a node and of all nodes below it, from all of its rows."""
    at, nodes, found = np.full(len(x), node), np.array([node]), []
    while len(nodes):
        inside = np.isin(at, nodes)
        at, x, stats = at[inside], x[inside], stats[:, inside]
        best = best_splits(sum_cells(np.searchsorted(nodes, at), x, stats, len(nodes), growth.bins), growth)
        found.append(best.assign(node=nodes))
        split = best["gain"].to_numpy() > LEAST_GAIN
        mine = np.searchsorted(nodes, at)
        beyond = x[np.arange(len(x)), best["feature"].to_numpy()[mine]] > best["bin"].to_numpy()[mine]
        at = np.where(split[mine], 2 * at + 1 + beyond, -1)
        sides = np.stack([best["h_left"], best["h"] - best["h_left"]], axis=1)[split].ravel()
        children = (2 * nodes[split][:, None] + [1, 2]).ravel()
        nodes = children[worth_opening(sides, children, growth)]
    return pd.concat(found)


@dataclasses.dataclass
class BoostedTrees:
    """Trees of one fit; the arrays are (rounds, classes, nodes)."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    weight: np.ndarray

    @property
    def depth(self) -> int:
        return self.feature.shape[2].bit_length() - 1

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Margins (rows, classes) of a matrix of feature values."""
        out = np.zeros((self.feature.shape[1], len(x)))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            out += np.take_along_axis(value, descend(x, feature, cut, self.depth), axis=1)
        return out.T

    def add_margins(self, df: DataFrame, features: str = "features") -> DataFrame:
        """``df`` with ``margins``, one number per class."""
        cloudpickle.register_pickle_by_value(sys.modules[__name__])

        @F.pandas_udf("array<double>")
        def of(rows: pd.Series) -> pd.Series:
            return pd.Series(list(self.margins(np.stack(rows.to_list())))) if len(rows) else pd.Series([], dtype=object)

        return df.withColumn("margins", of(vector_to_array(F.col(features))))

    def nodes(self) -> pd.DataFrame:
        """One row per node that a row can reach: ``part`` is the class and ``tree`` the round."""
        reached = np.zeros(self.feature.shape, bool)
        reached[..., 0] = True
        for i in range(self.feature.shape[2] // 2):
            reached[..., 2 * i + 1] = reached[..., 2 * i + 2] = reached[..., i] & (self.feature[..., i] >= 0)
        tree, part, node = np.nonzero(reached)
        at = tree, part, node
        columns = (part, tree, node, self.feature[at], self.cut[at], self.value[at], self.weight[at])
        return pd.DataFrame(dict(zip([c.split()[0] for c in NODE_SCHEMA.split(", ")], columns)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nodes, a table whose size follows from rounds, classes and depth."""
        shape = [*self.feature.shape]
        spark.createDataFrame(self.nodes(), NODE_SCHEMA).withColumn("shape", F.lit(shape)).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        nodes = spark.read.parquet(path).toPandas()
        shape = tuple(nodes["shape"][0])
        trees = cls(np.full(shape, -1), np.zeros(shape), np.zeros(shape), np.zeros(shape))
        at = tuple(nodes[c].to_numpy() for c in ("tree", "part", "id"))
        for array, column in ((trees.feature, "feature"), (trees.cut, "threshold"), (trees.value, "prediction"), (trees.weight, "weight")):
            array[at] = nodes[column]
        return trees


def quantile_cuts(rows: DataFrame, n_features: int, bins: int) -> list[np.ndarray]:
    """Ascending cuts of each feature at its quantiles, fewer where values repeat."""
    cells = rows.select(F.posexplode(vector_to_array("features")).alias("feature", "value"))
    shares = [i / bins for i in range(1, bins)]
    found = cells.groupBy("feature").agg(F.percentile_approx("value", shares, F.lit(10_000)).alias("cuts")).collect()
    cuts = {r.feature: np.unique(r.cuts) for r in found}
    return [cuts.get(i, np.zeros(0)) for i in range(n_features)]


def _blocks(rows: DataFrame, cuts: list[np.ndarray], fits: int, classes: int) -> DataFrame:
    """Rows as blocks of binned features, codes, folds and margins, all in bytes."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                some = batch.iloc[at : at + BLOCK_ROWS]
                x = np.stack(some["x"].to_list())
                binned = np.stack([np.searchsorted(c, x[:, j]) for j, c in enumerate(cuts)], axis=1).astype(np.uint8)
                arrays = (binned, some["code"].to_numpy(np.int32), some["fold"].to_numpy(np.int32), np.zeros((fits, classes, len(some))))
                yield pd.DataFrame([[a.tobytes() for a in arrays]], columns=["x", "code", "fold", "margins"])

    return rows.select(vector_to_array("features").alias("x"), "code", "fold").mapInPandas(
        pack, "x binary, code binary, fold binary, margins binary"
    )


def grow(
    rows: DataFrame, classes: int, n_features: int, growth: Growth = Growth(), folds: Sequence[int | None] = (None,), tasks: int = 8
) -> list[BoostedTrees]:
    """One model per entry of ``folds``: fitted without the rows of that fold, or on all rows (None).

    ``rows`` have a ``features`` vector, an integer ``code`` and, if a fold is
    named, ``fold``.  The sums are added up by ``tasks`` tasks.  Cuts are
    quantiles of all rows, for every fit.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    work_root(rows.sparkSession)  # names the folder that checkpoints go to
    if "fold" not in rows.columns:
        rows = rows.withColumn("fold", F.lit(-1))
    cuts = quantile_cuts(rows, n_features, growth.bins)
    held, left_out = np.array([-1 if f is None else f for f in folds]), np.array([f is not None for f in folds])
    trees, size = len(folds) * classes, 2 ** (growth.depth + 1) - 1
    done: list[tuple[np.ndarray, ...]] = []
    written = 0
    blocks = _blocks(rows, cuts, len(folds), classes).checkpoint()
    n_rows = blocks.agg(F.sum(F.length("code") / 4)).first()[0] or 0

    def read(row: dict, later: list) -> tuple[np.ndarray, ...]:
        codes, fold = np.frombuffer(row["code"], np.int32), np.frombuffer(row["fold"], np.int32)
        x = np.frombuffer(row["x"], np.uint8).reshape(len(codes), n_features)
        margins = np.frombuffer(row["margins"]).reshape(trees, len(codes)).copy()
        for feature, cut, value, _ in later:
            margins += np.take_along_axis(value, descend(x, feature, cut, growth.depth), axis=1)
        return x, codes, fold, margins

    def split_nodes(current: tuple, open_nodes: pd.DataFrame) -> pd.DataFrame:
        """Best splits of the open nodes, and of all nodes below those with few rows."""
        later, level = done[written:], int(open_nodes["node"].iloc[0] + 1).bit_length() - 1
        by_tree = {t: (o["node"].to_numpy(), (o["n"] <= COMPLETE_ROWS).to_numpy()) for t, o in open_nodes.groupby("tree")}

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for row in batch.to_pylist():
                    x, codes, fold, margins = read(row, later)
                    g, h = (d.reshape(trees, -1) for d in gradients(margins.reshape(len(folds), classes, -1), codes))
                    used = ~(left_out[:, None] & (fold == held[:, None])).repeat(classes, axis=0)
                    reached = descend(x, *current[:2], level)
                    for t, (nodes, small) in by_tree.items():
                        stats = np.stack([g[t], h[t], np.ones(len(x))])
                        for node in nodes[small]:
                            some = used[t] & (reached[t] == node)
                            if some.any():
                                yield _parcel(t, node, x[some], stats[:, some])
                        large = nodes[~small]
                        some = used[t] & np.isin(reached[t], large)
                        if some.any():
                            found = sum_cells(np.searchsorted(large, reached[t, some]), x[some], stats[:, some], len(large), growth.bins)
                            sums[t] = sums.get(t, 0) + found
            for t, total in sums.items():
                for i, node in enumerate(by_tree[t][0][~by_tree[t][1]]):
                    yield _parcel(t, node, np.zeros(0, np.uint8), total[:, i])

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parcels = (row for batch in batches for row in batch.to_pylist())
            for (t, node), some in groupby(parcels, lambda r: (r["tree"], r["node"])):
                nodes, small = by_tree[t]
                if small[nodes == node][0]:
                    some = list(some)
                    x = np.concatenate([np.frombuffer(r["x"], np.uint8).reshape(-1, n_features) for r in some])
                    best = complete(node, x, np.concatenate([np.frombuffer(r["stats"]).reshape(3, -1) for r in some], axis=1), growth)
                else:
                    total = sum(np.frombuffer(r["stats"]) for r in some)
                    best = best_splits(total.reshape(3, 1, n_features, growth.bins), growth).assign(node=node)
                best = best.assign(tree=t)[SPLIT_COLUMNS].astype(dict.fromkeys(SPLIT_COLUMNS[:4], "int32"))
                yield from pa.Table.from_pandas(best, preserve_index=False).to_batches()

        sent = blocks.mapInArrow(partial, "tree int, node int, x binary, stats binary")
        placed = sent.repartition(min(tasks, len(open_nodes)), "tree", "node").sortWithinPartitions("tree", "node")
        return placed.mapInArrow(choose, SPLIT_SCHEMA).toPandas().sort_values(["node", "tree"])

    for _ in range(growth.rounds):
        feature, cut = np.full((trees, size), -1), np.zeros((trees, size))
        value, weight = np.zeros((trees, size)), np.zeros((trees, size))
        leaf = lambda g, h: -growth.rate * g / (h + growth.penalty)
        open_nodes = pd.DataFrame({"tree": range(trees), "node": 0, "n": n_rows})
        while len(open_nodes):
            best = split_nodes((feature, cut), open_nodes)
            root = best[best["node"] == 0]
            value[root["tree"], 0], weight[root["tree"], 0] = leaf(root["g"], root["h"]), root["h"]
            best = best[best["gain"] > LEAST_GAIN]
            tree, node = best["tree"].to_numpy(), best["node"].to_numpy()
            feature[tree, node], cut[tree, node] = best["feature"], best["bin"]
            right = {c: best[c] - best[f"{c}_left"] for c in "ghn"}
            children = []
            for child, side in ((2 * node + 1, {c: best[f"{c}_left"] for c in "ghn"}), (2 * node + 2, right)):
                value[tree, child], weight[tree, child] = leaf(side["g"], side["h"]), side["h"]
                children.append(pd.DataFrame({"tree": tree, "node": child, "n": side["n"], "h": side["h"], "above": node}))
            below = pd.concat(children)
            # What is below a node with few rows has been split along with it.
            grown = open_nodes[open_nodes["n"] > COMPLETE_ROWS][["tree", "node"]].rename(columns={"node": "above"})
            open_nodes = below[worth_opening(below["h"], below["node"].to_numpy(), growth)].merge(grown).sort_values(["tree", "node"])
        done.append((feature, cut, value, weight))
        if len(done) - written == ROUNDS_PER_WRITE and len(done) < growth.rounds:
            later = done[written:]

            def forward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    yield batch.assign(margins=[read(row, later)[3].tobytes() for row in batch.to_dict("records")])

            blocks = blocks.mapInPandas(forward, blocks.schema).checkpoint()
            written = len(done)
    feature, cut, value, weight = (np.stack(a).reshape(len(done), len(folds), classes, size) for a in zip(*done))
    edges = np.full((n_features, growth.bins), np.inf)
    for j, c in enumerate(cuts):
        edges[j, : len(c)] = c
    cut = np.where(feature >= 0, edges[feature, cut.astype(int)], 0.0)
    return [BoostedTrees(feature[:, f], cut[:, f], value[:, f], weight[:, f]) for f in range(len(folds))]


def _parcel(tree: int, node: int, x: np.ndarray, stats: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([tree], pa.int32()), pa.array([node], pa.int32()), pa.array([x.tobytes()]), pa.array([stats.tobytes()])]
    return pa.RecordBatch.from_arrays(columns, ["tree", "node", "x", "stats"])
