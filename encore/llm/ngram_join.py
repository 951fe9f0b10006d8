"""Join documents whose word n-gram sets overlap almost completely.

Two sets are linked when their Jaccard similarity reaches a threshold; every
such link counts, none is estimated.

1. Equal sets are one node from the start, however many documents share them.
2. The order of the n-grams by hash is the same everywhere, so a set can be cut
   into ranges of that order.  With one range more than two similar sets can
   have differences, one range is equal in both.  Equal ranges tie sets
   together into candidate groups.
3. In each group the ordered sets form a prefix tree.  One walk counts the
   overlap of a path with all sets at once, shared by everything below it, and
   leaves subtrees out whose remaining length can't reach the threshold.

Passages that many texts quote can chain sets into a group that grows with the
corpus.  A group that is too large for one task is therefore formed anew from
the rarest n-grams of its sets: similar sets have one of those in common too,
texts with a common passage hardly ever.  What is still too large is cut into
blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.prefilter import split_by_keys
from encore.llm.words import blocks, mix, text_lists
from encore.plans.common import materialize

#: n-grams of one block of a candidate group, on average.
BLOCK_GRAMS = 200_000
#: Sets that a task remembers, so that copies don't bring the same keys again.
KNOWN_SETS = 1 << 17
#: How often nodes that share too few keys are left out before candidates are grouped, at most.
PASSES = 3
#: Bits of a range key, at least.  Keys are most of what the join shuffles, so they are no longer than needed.
KEY_BITS = 40


def gram_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's n-grams of words, with A-Z in lower case.

    A text of fewer words is one gram of all its words; without words it has none.
    """
    for begin, end, words in blocks(texts, lower=True):
        windows = words.windows(n)
        for i in range(end - begin):
            first, last = words.first[i], words.first[i + 1]
            if last - first >= n:
                yield np.unique(windows[first : last - n + 1])
            else:
                short = np.zeros(min(1, last - first), dtype=np.uint64)
                for value in words.hash[first:last]:
                    short = mix(short + value)
                yield short


def set_identity(grams: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))], dtype=np.uint64)).astype(np.int64)[0])


@lru_cache(maxsize=16)
def _size_classes(percent: int, largest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, int]]]:
    """Bounds of the size classes; for each, the range borders and the empty ranges it allows for.

    Similar sets are in the same class or in neighbouring ones.  The ranges of
    a class fit pairs whose smaller set is in it.  Wide classes let most sets
    do with their own ranges.
    """
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] * 100 // percent, bounds[-1] * 3 // 2) + 1)
    ranges = []
    for low, high in zip(bounds, bounds[1:]):
        differences = (high - 1) * (100 - percent) // percent
        empty = 0
        for _ in range(4):
            usual = (differences + 1 + empty) * np.exp(-low / (differences + 1 + empty))
            empty = int(np.ceil(usual + 3 * np.sqrt(usual)))
        count = differences + 1 + empty if differences else 0
        borders = np.array([(i << 64) // count for i in range(1, count)], dtype=np.uint64)
        ranges.append((borders, empty if count else -1))
    return np.array(bounds), ranges


def range_keys(grams: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Keys of the ranges of a sorted set, and how many of them it shares with all similar sets together, at least.

    Similar sets that are not equal share one key or more.  The last bit of a
    key tells even from odd size classes; the least numbers are for even and
    odd keys.  A set that reaches neither has no similar one.
    """
    least = [1, 1]
    if not len(grams):
        return np.zeros(0, dtype=np.int64), least
    size = len(grams)
    largest = 1 << int(2 * size).bit_length()
    bounds, ranges = _size_classes(percent, largest)
    own = int(np.searchsorted(bounds, size, side="right")) - 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams), dtype=np.uint64)])
    found = []
    for kind in (own - 1, own):
        # The smallest similar set tells whether the class below can hold one.
        if kind < 0 or ranges[kind][1] < 0 or -(-size * percent // 100) >= bounds[kind + 1]:
            continue
        borders, empty = ranges[kind]
        cuts = np.concatenate([[0], np.searchsorted(grams, borders), [size]])
        place = np.arange(len(borders) + 1, dtype=np.uint64) + np.uint64(kind << 32)
        keys = mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ mix(place + np.uint64(1)))
        keys = keys >> np.uint64(1) << np.uint64(1) | np.uint64(kind % 2)
        filled = cuts[1:] > cuts[:-1]
        unfilled = len(keys) - int(filled.sum())
        # Each difference spoils one range; ranges that are empty in both sets may have no key.
        smaller = min(size, int(bounds[kind + 1]) - 1)
        differences = smaller * (100 - percent) // percent
        if kind < own:
            differences = min(differences, (size + smaller) * (100 - percent) // (100 + percent))
        least[kind % 2] = max(1, len(keys) - differences - min(unfilled, empty))
        # Up to the allowed number, empty ranges can't be all that two sets
        # have in common; beyond it they count like the others.
        found.append(keys[filled] if unfilled <= empty else keys)
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, dtype=np.int64), least


def short_keys(grams: np.ndarray, percent: int, bits: int) -> tuple[np.ndarray, list[int]]:
    """The last ``bits`` of the range keys, and how many different ones similar sets share, at least.

    Keys of a set that become equal count once, so the least numbers go down by them.
    """
    keys, least = range_keys(grams, percent)
    keys = keys & np.int64((1 << bits) - 1)
    equal = len(keys) - len(np.unique(keys))
    return keys, [max(1, number - equal) for number in least]


def _similar(overlap: np.ndarray, size: np.ndarray, other: int, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (size + other - overlap)


def tree_join(sets: list[np.ndarray], percent: int, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each set of ``second``, the earlier ones of ``first`` that are similar to it.

    ``first`` and ``second`` are index arrays into ``sets``; a pair is found
    once, at its later member in index order if both are in both.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    grams, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # A gram of one set alone overlaps with nothing; the sizes still count it.
    shared = counts[inverse] > 1
    ranks, owner = inverse[shared], owner[shared]
    starts = np.searchsorted(owner, np.arange(len(sets) + 1))
    probing = np.zeros(len(sets), dtype=bool)
    probing[first] = True
    listed = probing[owner]
    by_gram = np.argsort(ranks[listed], kind="stable")
    postings = owner[listed][by_gram]
    posted = np.searchsorted(ranks[listed][by_gram], np.arange(len(grams) + 1))

    def overlaps(path: np.ndarray) -> np.ndarray:
        """How many grams of a path each probing set holds."""
        lengths = posted[path + 1] - posted[path]
        at = np.repeat(posted[path] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(postings[at], minlength=len(sets))

    paths = {int(i): ranks[starts[i] : starts[i + 1]] for i in second}
    # Depth-first walk: (members of the subtree, depth, overlap of the path so far).
    walk = [(list(paths), 0, np.zeros(len(sets), dtype=np.int64))]
    while walk and paths:
        members, depth, overlap = walk.pop()
        lengths = np.array([len(paths[i]) for i in members])
        own = sizes[members]
        # The most that the rest of any path below can add, against the least it needs.
        best = overlap + (lengths - depth).max()
        possible = probing & _similar(np.minimum(best, sizes), sizes, int(own.min()), percent)
        if not possible.any():
            continue
        if len(members) == 1:
            i = members[0]
            overlap = overlap + overlaps(paths[i][depth:])
            found = np.flatnonzero(possible & _similar(overlap, sizes, int(sizes[i]), percent))
            yield i, found
            continue
        # Go down the common path, then branch by the next gram.
        least = int(lengths.min())
        a, common = paths[members[0]][depth:least], least - depth
        for i in members[1:]:
            differ = np.flatnonzero(paths[i][depth : depth + common] != a[:common])
            if len(differ):
                common = int(differ[0])
            if not common:
                break
        if common:
            overlap = overlap + overlaps(a[:common])
            depth += common
        branches: dict[int, list[int]] = {}
        for i in members:
            branches.setdefault(int(paths[i][depth]) if len(paths[i]) > depth else -1 - i, []).append(i)
        walk.extend((below, depth, overlap) for below in branches.values())


def _join_groups(n: int, percent: int):
    """Links inside the candidate groups of a bucket: each set's links, and a tree of links per group."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.groupby(["part", "left", "right"], sort=True):
            group = group.drop_duplicates("node", ignore_index=True)
            sets = list(gram_sets(group["text"].tolist(), n))
            nodes = group["node"].to_numpy()
            right = [k for k, (s, node) in enumerate(zip(sets, nodes)) if set_identity(s) == node]
            if len(right) < 2:
                continue
            group, sets, nodes = group.iloc[right], [sets[k] for k in right], nodes[right]
            block, copies = group["block"].to_numpy(), group["copies"].to_numpy()
            same = group["left"].iloc[0] == group["right"].iloc[0]
            first = np.flatnonzero(block == group["left"].iloc[0])
            second = np.flatnonzero(block == group["right"].iloc[0])
            root, links = np.arange(len(nodes)), np.zeros(len(nodes), dtype=np.int64)

            def find(i: int) -> int:
                while root[i] != i:
                    root[i] = root[root[i]]
                    i = root[i]
                return i

            for i, found in tree_join(sets, percent, first, second):
                found = found[found < i] if same else found
                links[i] += copies[found].sum()
                links[found] += copies[i]
                for j in np.unique(root[found]):
                    a, b = find(i), find(int(j))
                    root[max(a, b)] = min(a, b)
            linked = np.flatnonzero(links)
            top = np.array([nodes[find(int(i))] for i in linked], dtype=np.int64)
            out.append(pd.DataFrame({"node": nodes[linked], "top": top, "links": links[linked]}))
        return pd.concat(out) if out else pd.DataFrame({"node": [], "top": [], "links": []}).astype("int64")

    return join


def _describe(n: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in text_lists(batch["text"]):
                for grams in gram_sets(texts, n):
                    rows.append((set_identity(grams), len(grams), *short_keys(grams, percent, KEY_BITS)[1]))
            found = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            yield pa.record_batch(
                [batch["doc"], *[pa.array(column.copy()) for column in found]],
                names=["doc", "node", "n_shingles", "least_even", "least_odd"],
            )

    return describe


def _keys(n: int, percent: int, bits: int = KEY_BITS):
    """Range keys of the sets, once in a task for equal ones: very many copies of a text would make each of its keys a hot one.

    The node comes first, as rows are then equal but for the few bytes of the
    key in one run, and shuffled rows compress better.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            for texts in text_lists(batch["text"]):
                nodes, found = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
                for grams in gram_sets(texts, n):
                    node = set_identity(grams)
                    if node in known:
                        continue
                    if len(known) >= KNOWN_SETS:
                        known.clear()
                    known.add(node)
                    found.append(short_keys(grams, percent, bits)[0])
                    nodes.append(np.full(len(found[-1]), node, dtype=np.int64))
                yield pa.record_batch([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(found))], names=["node", "key"])

    return keys


def _shared(keys: DataFrame) -> DataFrame:
    """Keys that two nodes or more have, once for each node: node, key, smallest (node of the key)."""
    ordered = Window.partitionBy("key").orderBy("node")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seen = keys.select(
        "node", "key", F.first("node").over(whole).alias("smallest"), F.last("node").over(whole).alias("largest"),
        F.lag("node").over(ordered).alias("before"),
    )
    return seen.where("smallest != largest AND (before IS NULL OR before != node)").select("node", "key", "smallest")


def _of_nodes(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keys of the given nodes, and of about one in 250 others: two bitmaps tell them, so that no key moves for it."""
    for turn in (1, 2):
        turned = F.col("node").bitwiseXOR(F.lit(turn)).alias("turned")
        shared, _ = split_by_keys(shared.select("node", "key", turned), nodes.select(turned), "turned")
    return shared.select("node", "key")


def _candidates(keys: DataFrame, nodes: DataFrame) -> DataFrame:
    """Shared keys of the nodes that can have a similar one.

    Documents that only have a passage in common share a few keys, and would
    chain into huge groups.  They go, as they share fewer keys than similar
    ones must; those they leave alone go in the next pass, if they are many.
    """
    shared = materialize(_shared(keys), "gram-keys")
    before = shared.count()
    for _ in range(PASSES):
        held = shared.groupBy("node").agg(
            F.count_if(F.col("key") % 2 == 0).alias("even"), F.count_if(F.col("key") % 2 != 0).alias("odd")
        )
        possible = held.join(nodes, "node").where("even >= least_even OR odd >= least_odd").select("node")
        shared = materialize(_shared(_of_nodes(shared, materialize(possible, "gram-possible"))), "gram-keys")
        left = shared.count()
        if left > 0.95 * before:
            break
        before = left
    return shared


def _whole_sets(n: int):
    """All n-grams of texts that are known to belong to a node: node, grams."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, place = batch["node"].to_numpy(), 0
            for texts in text_lists(batch["text"]):
                sets = list(gram_sets(texts, n))
                right = [k for k, grams in enumerate(sets) if set_identity(grams) == nodes[place + k]]
                values = pa.array([sets[k].astype(np.int64) for k in right], type=pa.list_(pa.int64()))
                yield pa.record_batch([pa.array(nodes[place : place + len(sets)][right]), values], names=["node", "grams"])
                place += len(sets)

    return whole


def _rare_ties(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that tie each group together by its rare n-grams: a, b.  ``sets`` has part, node and grams.

    A set shares at least ``percent`` of its n-grams with a similar one.  With
    all n-grams in one order, the rarest first, the two therefore have one in
    common among the first of each, the rest and one more.
    """
    grams = sets.select("part", "node", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    counts = materialize(grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"), "gram-counts")
    own = Window.partitionBy("node")
    shared = grams.join(counts, "gram").withColumns(
        {"place": F.row_number().over(own.orderBy("n", "gram")), "alone": F.col("size") - F.count("*").over(own)}
    )
    first = F.floor(F.col("size") * (100 - percent) / 100) + 1
    rare = shared.where(F.col("alone") + F.col("place") <= first).select(F.xxhash64("part", "gram").alias("key"), "node")
    return _shared(rare).select(F.col("node").alias("a"), F.col("smallest").alias("b")).where("a != b").distinct()


def _group_sizes(members: DataFrame) -> DataFrame:
    """Each group's number of blocks: part, blocks."""
    sizes = members.groupBy("part").agg(F.ceil(F.sum("n_shingles") / BLOCK_GRAMS).cast("int").alias("blocks"))
    return materialize(sizes, "gram-parts")


def _divided(members: DataFrame, sizes: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The members with groups of more than one block formed anew by rare n-grams; those left alone go."""
    large = materialize(members.join(sizes.where("blocks > 1").select("part"), "part"), "gram-large-groups")
    if large.isEmpty():
        return members
    possible, _ = split_by_keys(texts, large.select("doc"), "doc")
    sets = possible.join(large.select("doc", "node"), "doc").select("node", "text")
    sets = sets.mapInArrow(_whole_sets(n), "node BIGINT, grams ARRAY<BIGINT>").dropDuplicates(["node"])
    sets = materialize(sets.join(large.select("node", "part"), "node"), "gram-whole-sets")
    groups = components(_rare_ties(sets, percent)).withColumnRenamed("component", "part")
    small = members.join(sizes.where("blocks = 1").select("part"), "part")
    return materialize(small.unionByName(large.drop("part").join(groups, "node")), "gram-members")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Classes of documents with similar n-gram sets: key, n_shingles, n_links, component_id.

    Two documents are linked when 100 * intersection >= percent * union.
    n_links counts a document's links, component_id is the smallest key that
    links reach.  Documents without words, or with a NULL text, have no
    n-grams and link with nothing.  Rows that repeat a key and text count as
    copies; a NULL key only joins documents with an equal set.
    ``docs`` is read three times, and once more if there are large groups.
    """
    kind = docs.schema[key].dataType.simpleString()
    narrow = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    schema = f"doc {kind}, node BIGINT, n_shingles BIGINT, least_even BIGINT, least_odd BIGINT"
    known = narrow.mapInArrow(_describe(n, percent), schema)
    known = materialize(known, "gram-sets")
    nodes = known.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc").alias("doc"), F.count("*").alias("copies"),
        *[F.max(name).alias(name) for name in ("n_shingles", "least_even", "least_odd")],
    )
    nodes = materialize(nodes, "gram-nodes")

    # With 8 bits more than the number of n-grams takes, hardly any keys are equal by chance.
    bits = max(KEY_BITS, 8 + int(nodes.agg(F.sum("n_shingles")).first()[0] or 0).bit_length())
    keys = narrow.where("text IS NOT NULL").select("text").mapInArrow(_keys(n, percent, bits), "node BIGINT, key BIGINT")
    ties = _candidates(keys, nodes).select(F.col("node").alias("a"), F.col("smallest").alias("b")).where("a != b").distinct()
    groups = components(ties).withColumnRenamed("component", "part")

    members = materialize(nodes.join(groups, "node"), "gram-members")
    members = _divided(members, _group_sizes(members), narrow, n, percent)
    sizes = _group_sizes(members)
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = members.join(sizes, "part").withColumn("block", block).withColumn("other", others).select(
        "doc", "node", "copies", "part", "block", F.least("block", "other").alias("left"),
        F.greatest("block", "other").alias("right"), "n_shingles",
    )
    tasks = materialize(tasks, "gram-tasks")
    total = tasks.agg(F.sum("n_shingles")).first()[0] or 0
    bucket = F.pmod(F.xxhash64("part", "left", "right"), F.lit(1 + total // (2 * BLOCK_GRAMS)))
    # Only texts in a group move.
    grouped, _ = split_by_keys(narrow, members.select("doc"), "doc")
    texts = grouped.join(tasks.drop("n_shingles"), "doc").withColumn("bucket", bucket)
    found = texts.groupBy("bucket").applyInPandas(_join_groups(n, percent), "node BIGINT, top BIGINT, links BIGINT")
    found = materialize(found, "gram-links")

    classes = components(found.select(F.col("node").alias("a"), F.col("top").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = nodes.join(classes, "node", "left").join(links, "node", "left")
    placed = materialize(placed.withColumn("component", F.coalesce("component", "node")), "gram-classes")
    smallest_doc = materialize(placed.groupBy("component").agg(F.min("doc").alias("component_id")), "gram-smallest")
    placed = materialize(
        placed.join(smallest_doc, "component").select(
            "node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
        ),
        "gram-placed",
    )
    return known.join(placed, "node", "left").select(
        F.col("doc").alias(key),
        "n_shingles",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"),
    )


def without_near_copies(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each class of similar documents, and all others, unchanged.

    The row with the smallest key stays, one without a key only if no other
    is in its class.  Rows are told apart by a hash of key and text, so keys
    may repeat and no copy of the documents is written.  ``docs`` is read
    several times and must give the same rows each time.
    """
    identity = F.xxhash64(F.col(key).isNull(), key, text)
    keyed = docs.select(identity.alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    classes = similar_documents(keyed.select("row", "text"), n, percent, "text", "row").where("n_links > 0")
    classes = classes.groupBy("row", "component_id").agg(F.count("*").alias("times"))
    members = materialize(classes.join(keyed.select("row", "key").distinct(), "row"), "near-copies")
    first = F.min(F.struct(F.col("key").isNull(), "key", "row"))["row"]
    firsts = materialize(members.groupBy("component_id").agg(first.alias("row")).select("row"), "near-copies")
    copies = members.select("row").join(firsts, "row", "left_anti")
    # Rows that stay, but once only.
    repeated = materialize(members.where("times > 1").select("row").join(firsts, "row", "left_semi"), "near-copies")
    looked_up = materialize(copies.unionByName(repeated), "near-copies")
    # Most documents can't be among the copies, so only the others move to be looked up.
    rows = docs.select(identity.alias("row"), F.struct("*").alias("doc"))
    possible, others = split_by_keys(rows, looked_up, "row")
    kept = others.unionByName(possible.join(looked_up, "row", "left_anti"))
    if not repeated.isEmpty():
        kept = kept.unionByName(possible.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return kept.select("doc.*")
