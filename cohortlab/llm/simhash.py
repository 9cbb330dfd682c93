"""Near-duplicate documents by SimHash and vantage-point trees.

Fingerprints are split into shards by a vantage-point tree over Hamming space:
a node holds a fingerprint and a radius, and what lies within the radius goes
inside, the rest outside.  Two fingerprints close to each other can be parted
only if the outer one lies just beyond the radius; the triangle inequality
bounds how far.  Such fingerprints go to both sides, so that every close pair
meets in some shard.  A shard is split further in the same way by the task that
holds it, down to sets that are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import whole_text, written
from .components import connected_components

SHARD_ROWS = 50_000
#: Fingerprints that the top of the tree is fitted on, at most.
SAMPLE_ROWS = 50_000
DIRECT = 1024
BITS = 64


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of a text, ASCII letters in lower case; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    set_bits, n, block = np.zeros(BITS, np.int64), len(words) - size + 1, 1 << 16
    for at in range(0, n, block):  # a very long text in pieces
        some = words[at : min(n, at + block) + size - 1]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(s), 42) for s in zip(*(some[k:] for k in range(size)))])
        set_bits += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > n).tobytes(), "big")


def add_fingerprints(documents: DataFrame, text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """``documents`` with ``fingerprint``, a long that holds the 64 bits."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return documents.withColumn("fingerprint", of(whole_text(text_column)))


def distances(points: np.ndarray, to: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ to).astype(np.int16)


def split(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """Vantage point and radius that part ``points`` best, or None if their sides would hardly shrink.

    The radius is the one near the median with the fewest points just beyond it.
    """
    vantage = points[len(points) // 2]
    counts = np.bincount(distances(points, vantage), minlength=BITS + reach + 1)
    within = np.cumsum(counts)
    larger = [max(within[min(BITS, r + reach)], len(points) - within[r]) for r in range(BITS)]
    radius = int(np.argmin(larger))
    return (vantage, radius) if larger[radius] < 0.8 * len(points) else None


def plan_shards(sample: np.ndarray, shards: int, reach: int) -> list[tuple]:
    """Top of the tree as nodes (vantage, radius, inside, outside); negative children are shards."""
    nodes: list[tuple] = []
    least, leaves = max(2, len(sample) // max(1, shards)), 0

    def grow(points: np.ndarray) -> int:
        nonlocal leaves
        cut = split(points, reach) if len(points) > least else None
        if cut is None:
            leaves += 1
            return -leaves
        at, far = len(nodes), distances(points, cut[0])
        nodes.append(())
        inside = grow(points[far <= cut[1]])
        nodes[at] = (*cut, inside, grow(points[far > cut[1]]))
        return at

    root = grow(sample)
    return nodes if root == 0 else []


def shards_of(points: np.ndarray, nodes: list[tuple], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of points and the shards they go to; a point near a boundary goes to several."""
    if not nodes:
        return np.arange(len(points)), np.zeros(len(points), np.int32)
    out, todo = [], [(0, np.arange(len(points)))]
    while todo:
        at, rows = todo.pop()
        if at < 0:
            out.append((rows, np.full(len(rows), -at, np.int32)))
            continue
        vantage, radius, inside, outside = nodes[at]
        far = distances(points[rows], vantage)
        todo += [(inside, rows[far <= radius + reach]), (outside, rows[far > radius])]
    return np.concatenate([r for r, _ in out]), np.concatenate([s for _, s in out])


def close_pairs(points: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of linked points: all pairs within ``reach`` bits are joined, directly or by a path of such pairs."""
    todo = [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        here = points[rows]
        cut = split(here, reach) if len(rows) > DIRECT else None
        if cut:
            far = distances(here, cut[0])
            todo += [rows[far <= cut[1] + reach], rows[far > cut[1]]]
        elif len(rows) <= DIRECT or reach != 2:
            for i in range(0, len(rows), 256):
                near = np.bitwise_count(here[i : i + 256, None] ^ here[None, :]) <= reach
                a, b = np.nonzero(near)
                later = a + i < b
                yield rows[a[later] + i], rows[b[later]]
        else:
            # A dense ball: points within two bits of each other share a neighbour at one bit or less.
            flips = [np.uint64(0), *(np.uint64(1) << np.arange(BITS, dtype=np.uint64))]
            for part in range(16):  # by four bits of the neighbour, to bound memory
                mine = [(here ^ f) & np.uint64(15) == part for f in flips]
                keys = np.concatenate([here[m] ^ f for m, f in zip(mine, flips, strict=True)])
                own = np.concatenate([rows[m] for m in mine])
                order = np.argsort(keys, kind="stable")
                same = keys[order][1:] == keys[order][:-1]
                yield own[order][:-1][same], own[order][1:][same]


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A link from each linked point to the first point of its group."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            points = np.nonzero(root != np.arange(n))[0]
            return points, root[points]
        root = new


def link_fingerprints(fingerprints: DataFrame, reach: int = 2, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links between distinct fingerprints that connect all pairs within ``reach`` bits.

    ``fingerprints`` has distinct values of the column ``fingerprint``.  Returns
    columns ``a`` and ``b``.  The top of the tree is fitted on a sample of
    ``SAMPLE_ROWS`` at most; every fingerprint is placed in it.
    """
    spark = fingerprints.sparkSession
    total = fingerprints.count()
    shards = min(SAMPLE_ROWS // 16, total // shard_rows + 1)
    nodes: list[tuple] = []
    if shards > 1:
        share = min(0.5, 0.9 * min(SAMPLE_ROWS, 64 * shards) / total)
        sample = fingerprints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30)))
        rows = sample.limit(SAMPLE_ROWS).toPandas()["fingerprint"]
        nodes = plan_shards(np.sort(rows.to_numpy(np.int64).view(np.uint64)), shards, reach)
    tree = spark.sparkContext.broadcast(nodes)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            rows, shard = shards_of(values.view(np.uint64), tree.value, reach)
            yield pd.DataFrame({"shard": shard, "fingerprint": values[rows]})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(shard["fingerprint"].to_numpy(np.int64).view(np.uint64))
        root = np.arange(len(values))
        for a, b in close_pairs(values, reach):
            # What earlier pairs have joined stands for its group.
            points, to = spanning_links(root[a], root[b], len(values))
            root[points] = to
            root = root[root]
        linked = np.nonzero(root != np.arange(len(values)))[0]
        return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[root[linked]].view(np.int64)})

    return (
        fingerprints.select("fingerprint")
        .mapInPandas(place, "shard int, fingerprint long")
        .groupBy("shard")
        .applyInPandas(link, "a long, b long")
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    reach: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Id, ``fingerprint`` and ``component_id`` of every row.

    Documents whose fingerprints differ in ``reach`` bits or fewer are linked,
    and ``component_id`` is the smallest id that links lead to, the row's own
    included.  Null and empty texts have fingerprint 0 and link like others.  A
    component of null ids only has a null id.
    """
    rows = written(
        add_fingerprints(documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "text", shingle_words)
        .select("id", "fingerprint"),
        "fingerprints",
    )
    distinct = written(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(distinct, reach, shard_rows))
    placed = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = written(placed.join(least, "component").select("fingerprint", "component_id"), "component-ids")
    return rows.join(labels, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id, null last.

    The text's digest decides between equal ids, so a text that only shares its
    id with a removed one stays.  Of rows that repeat id and text, one stays.
    """
    keyed = documents.select(
        F.struct(F.isnull(id_column), F.col(id_column).alias("id"), F.xxhash64(whole_text(text_column))).alias("key"),
        F.col(text_column).alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
    )
    found = written(find_near_duplicates(keyed.select("key", "text"), id_column="key", **options), "near-duplicates")
    others = found.where(F.col("key") != F.col("component_id")).select("key").distinct()
    repeated = found.where(F.col("key") == F.col("component_id")).groupBy("key").count().where("count > 1").select("key")
    rest = keyed.select("key", "row").join(others, "key", "left_anti")
    return (
        rest.join(repeated, "key", "left_anti")
        .unionByName(rest.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
        .select("row.*")
    )
