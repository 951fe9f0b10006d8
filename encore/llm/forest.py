"""Near-duplicate vectors by a forest of random-projection trees.

A node of a tree splits its vectors at the median along a random direction.
Vectors close to the border go to both sides, so that near neighbours seldom
part; several trees catch most of those that do.  The trees are fitted on a
bounded sample, every vector is then placed in their leaves, compared with the
others there, and linked by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.plans.common import materialize

TREES = 6
#: Vectors that the trees are fitted on, at most; a leaf holds at least LEAF_SAMPLE of them.
SAMPLE_ROWS = 20_000
LEAF_SAMPLE = 8
#: Vectors of a leaf, on average, if the sample is large enough for so many leaves.
LEAF_ROWS = 1_000
#: Vectors of one block of a leaf; pairs of blocks are compared in tasks of their own.
BLOCK_ROWS = 2_000
#: Width of the border zone, in typical distances between linked vectors along one direction.
SPILL = 0.5


@dataclass
class Tree:
    """Directions and borders of the inner nodes, in heap order; all leaves are equally deep."""

    directions: np.ndarray
    borders: np.ndarray


def fit_forest(sample: np.ndarray, depth: int, trees: int, seed: int = 3) -> list[Tree]:
    """Split the sample's unit vectors ``depth`` times, with new random directions in each tree."""
    rng = np.random.default_rng(seed)
    forest = []
    for _ in range(trees):
        directions = rng.standard_normal(((1 << depth) - 1, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        borders, members = np.zeros(len(directions)), {0: np.arange(len(sample))}
        for node, direction in enumerate(directions):
            own = members.pop(node)
            along = sample[own] @ direction
            borders[node] = np.median(along) if len(own) else 0.0
            members[2 * node + 1], members[2 * node + 2] = own[along <= borders[node]], own[along > borders[node]]
        forest.append(Tree(directions, borders))
    return forest


def leaves(vectors: np.ndarray, forest: list[Tree], zone: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) pairs; leaf numbers are unique over the forest."""
    rows, places, first = [], [], 0
    for tree in forest:
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        inner = len(tree.borders)
        while len(node) and node[0] < inner:
            along = np.empty(len(node))
            for begin in range(0, len(node), 8192):
                part = slice(begin, begin + 8192)
                along[part] = np.einsum("ij,ij->i", vectors[row[part]], tree.directions[node[part]])
            along -= tree.borders[node]
            low, high = along <= zone, along > -zone
            row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low] + 1, 2 * node[high] + 2])
        rows.append(row)
        places.append(node - inner + first)
        first += inner + 1
    return np.concatenate(rows), np.concatenate(places)


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _compare(cosine: float):
    """Links inside the leaves of a bucket: each vector's links, and a tree of links per leaf."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (leaf, _, left, right), group in rows.groupby(["leaf", "kind", "left", "right"], sort=True):
            group = group.sort_values("node", ignore_index=True)
            nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
            vectors = _unit(group["vector"])
            # A pair that meets in several leaves counts in the first of them.
            counts = group["leaves"].map(len).to_numpy()
            owner, places = np.repeat(np.arange(len(group)), counts), np.concatenate(group["leaves"].tolist())
            before = places < leaf
            seen, column = np.unique(places[before], return_inverse=True)
            earlier = np.zeros((len(group), len(seen)), dtype=np.float32)
            earlier[owner[before], column] = 1
            in_left, in_right = (group["block"] == left).to_numpy(), (group["block"] == right).to_numpy()
            root, links = np.arange(len(nodes)), np.zeros(len(nodes), dtype=np.int64)
            for begin in range(0, len(nodes), 512):
                part = slice(begin, min(begin + 512, len(nodes)))
                close = vectors[part] @ vectors.T >= cosine
                # Each pair once: later with earlier node, and from different blocks if there are two.
                close &= np.arange(len(nodes))[None, :] < np.arange(part.start, part.stop)[:, None]
                if left != right:
                    close &= in_left[part, None] != in_left[None, :]
                close &= earlier[part] @ earlier.T == 0
                links[part] += close @ copies
                links += copies[part] @ close
                for i in np.flatnonzero(close.any(axis=1)):
                    # Labels point straight to the smallest member, so joining is one pass.
                    joined = np.unique(np.append(root[close[i]], root[part.start + i]))
                    root[np.isin(root, joined)] = joined[0]
            linked = np.flatnonzero(links)
            out.append(pd.DataFrame({"node": nodes[linked], "top": nodes[root[linked]], "links": links[linked]}))
        return pd.concat(out)

    return compare


def near_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    trees: int = TREES,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Classes of vectors with equal labels and a cosine of ``cosine`` or more.

    Columns: key, n_links (other vectors linked directly), component_id (the
    smallest key that links reach) and kept (whether that is the vector's own).
    A vector that is NULL, zero or empty, holds a NULL or a value that isn't
    finite, or has a NULL label links with nothing.  So do vectors of different
    length.  Equal vectors are always linked; of other pairs a few that part in
    every tree are missed, and none below ``cosine`` is linked.  Rows that
    repeat a key count as other vectors.
    """
    numbers = F.col(vector).cast("array<double>")
    sound = F.forall(numbers, lambda x: F.coalesce((x == x) & (F.abs(x) < float("inf")), F.lit(False)))
    length = F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x * x)
    usable = F.coalesce(sound & (length > 0) & (length < float("inf")) & F.col(label).isNotNull(), F.lit(False))
    # -0.0 and 0.0 are one value.
    same = F.transform(F.col(vector), lambda x: x + F.lit(0).cast("float"))
    node = F.when(usable, F.xxhash64(F.col(label).cast("string"), F.size(vector), same))
    known = materialize(
        vectors.select(
            F.col(key).alias("id"), node.alias("node"), F.xxhash64(F.col(label).cast("string"), F.size(vector)).alias("kind"), numbers.alias("vector")
        ),
        "vectors",
    )
    nodes = known.where("node IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("kind").alias("kind"), F.first("vector").alias("vector")
    )
    nodes = materialize(nodes, "vector-nodes")
    links = None
    # One forest for each length of vectors; a table has one or very few.
    for size, count in nodes.groupBy(F.size("vector")).count().collect():
        own = nodes.where(F.size("vector") == size)
        sample = _unit(own.orderBy(F.xxhash64(F.lit(1), "node")).limit(sample_rows).select("vector").toPandas()["vector"])
        depth = min(max(0, int(np.log2(max(1, count / LEAF_ROWS)))), max(0, int(np.log2(max(1, len(sample) / LEAF_SAMPLE)))))
        found = _links(own, fit_forest(sample, depth, trees), cosine, SPILL * np.sqrt(2 * (1 - cosine) / size))
        links = found if links is None else links.unionByName(found)
    if links is None:
        return known.select(F.col("id").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = materialize(links.groupBy("node", "top").agg(F.sum("links").alias("links")), "vector-links")
    classes = components(links.select(F.col("node").alias("a"), F.col("top").alias("b")))
    placed = nodes.select("node", "id", "copies").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    placed = placed.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = materialize(placed, "vector-classes")
    smallest = materialize(placed.groupBy("component").agg(F.min("id").alias("component_id")), "vector-smallest")
    placed = placed.join(smallest, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    out = known.join(materialize(placed, "vector-placed"), "node", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    return out.withColumn("kept", F.col("component_id").eqNullSafe(F.col(key)))


def _links(nodes: DataFrame, forest: list[Tree], cosine: float, zone: float) -> DataFrame:
    """Exact links of the vectors that share a leaf."""
    shared = nodes.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                row, leaf = leaves(_unit(batch["vector"]), shared.value, zone)
                order = np.argsort(row, kind="stable")
                cuts = np.searchsorted(row[order], np.arange(1, len(batch)))
                yield pd.DataFrame({"node": batch["node"], "kind": batch["kind"], "leaves": np.split(leaf[order], cuts)})

    placed = nodes.select("node", "kind", "vector").mapInPandas(place, "node BIGINT, kind BIGINT, leaves ARRAY<BIGINT>")
    placed = materialize(placed, "vector-leaves")
    each = placed.select("node", "kind", "leaves", F.explode("leaves").alias("leaf"))
    sizes = each.groupBy("leaf", "kind").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.count("*").alias("held"))
    sizes = materialize(sizes.where("held > 1"), "vector-leaf-sizes")
    total = sizes.agg(F.sum(F.col("held") * F.col("blocks"))).first()[0] or 0
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = each.join(sizes, ["leaf", "kind"]).withColumn("block", block)
    tasks = tasks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = tasks.withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
    bucket = F.pmod(F.xxhash64("leaf", "kind", "left", "right"), F.lit(1 + total // (2 * BLOCK_ROWS)))
    rows = tasks.join(nodes.select("node", "copies", "vector"), "node").select(
        "node", "copies", "vector", "leaves", "leaf", "kind", "block", "left", "right", bucket.alias("bucket")
    )
    return rows.groupBy("bucket").applyInPandas(_compare(cosine), "node BIGINT, top BIGINT, links BIGINT")
