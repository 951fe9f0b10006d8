"""Find and remove passages of benchmark items in training documents.

Every run of ten words of an item goes into a hash table that all tasks hold;
the documents' runs of ten words are looked up in it as they are read, and a
hit counts once its words are compared.  Texts stay in the JVM and are never
shuffled; only hits are.

A word is a maximal run of letters, digits and non-ASCII characters; A-Z and
a-z are equal.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.prefilter import split_by_keys
from encore.plans.common import materialize

WINDOW_WORDS = 10
#: Characters between words, once A-Z is lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word of the unchanged text with the separators after it.
SEGMENT = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
#: Item windows in a table that goes to every task; more are looked up in several passes.
TABLE_WINDOWS = 1_000_000


def benchmark_words(text: Column) -> Column:
    """Lower-case words of a text; none for NULL."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def item_windows(benchmark: DataFrame, n: int = WINDOW_WORDS, text: str = "text", key: str = "item_id") -> DataFrame:
    """Distinct windows of all items: hash, window (its words) and items (ids that have it).

    An item with fewer than ``n`` words is one window; one without words has none.
    """
    items = benchmark.select(F.col(key).alias("item"), benchmark_words(F.col(text)).alias("words")).where("size(words) > 0")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1))))
    windows = items.select("item", "words", starts.alias("start")).select("item", F.slice("words", F.col("start"), n).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items")).select(F.xxhash64("window").alias("hash"), "window", "items")


def _look_up(rows: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """The first word of each row and all places where a window begins: row, key, n_words, start, end, items."""
    words = rows.select("row", "key", benchmark_words(F.col("text")).alias("words"))
    places = words.select("row", "key", "words", F.posexplode_outer("words").alias("start", "word"))
    # Only lengths that items have are hashed, which is nearly always the full one alone.
    hashes = [F.xxhash64(F.slice("words", F.col("start") + 1, size)) for size in lengths]
    if len(hashes) > 1:
        places = places.select("row", "key", "words", "start", F.explode(F.array(*hashes)).alias("hash"))
    else:
        places = places.select("row", "key", "words", "start", (hashes or [F.lit(None).cast("bigint")])[0].alias("hash"))
    same = (places["hash"] == windows["hash"]) & (
        F.slice(places["words"], places["start"] + 1, F.size(windows["window"])) == windows["window"]
    )
    found = places.join(F.broadcast(windows), same, "left")
    found = found.where(F.col("window").isNotNull() | (F.coalesce("start", F.lit(0)) == 0))
    return found.select(
        "row",
        "key",
        F.size("words").alias("n_words"),
        F.when(F.col("window").isNotNull(), F.col("start")).alias("start"),
        (F.col("start") + F.size("window")).alias("end"),
        "items",
    )


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = WINDOW_WORDS,
    text: str = "text",
    key: str = "doc_id",
    item_text: str = "text",
    item_key: str = "item_id",
    table_windows: int = TABLE_WINDOWS,
) -> DataFrame:
    """What each document has of the benchmark: key, n_words, n_hit, items, runs.

    ``n_hit`` counts the words inside any occurrence of an item's window,
    ``items`` lists the ids with such windows in order, and ``runs`` the
    stretches of hit words as (start, end), counted from 0, ``end`` exclusive.

    One row per row of ``docs``, also where keys repeat or are NULL.  NULL and
    wordless texts have nothing, nor has any document if no item has words.
    Rows that repeat an item's id are one item; windows of items without an id
    hit, but aren't listed.
    """
    windows = materialize(item_windows(benchmark, n, item_text, item_key), "benchmark-windows")
    lengths = [row[0] for row in windows.select(F.size("window")).distinct().collect()]
    passes = max(1, -(-windows.count() // table_windows))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    if passes > 1:  # every pass has to see the same row numbers
        rows = materialize(rows, "benchmark-documents")
    found = None
    for part in range(passes):
        table = windows.where(F.pmod("hash", F.lit(passes)) == part)
        places = _look_up(rows, table, lengths)
        found = places if found is None else found.unionByName(places)
    found = materialize(found, "benchmark-places")

    hits = found.where("start IS NOT NULL")
    along = Window.partitionBy("row").orderBy("start", "end")
    before = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    runs = hits.select("row", "start", "end", F.coalesce(F.col("start") > before, F.lit(True)).cast("int").alias("opens"))
    runs = runs.select("row", "start", "end", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    runs = runs.groupBy("row", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = runs.groupBy("row").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs")
    )
    items = hits.select("row", F.explode("items").alias("item")).groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    rows = found.groupBy("row", "key", "n_words").agg(F.lit(1).alias("one"))
    joined = rows.join(runs, "row", "left").join(items, "row", "left")
    item_kind = benchmark.schema[item_key].dataType.simpleString()
    return joined.select(
        F.col("key").alias(key),
        F.col("n_words").cast("bigint"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast(f"array<{item_kind}>")).alias("items"),
        F.coalesce("runs", F.array().cast("array<struct<start:int,end:int>>")).alias("runs"),
    )


def _without_runs(text: Column, runs: Column) -> Column:
    """The text without the words in ``runs`` and the separators after them."""
    segments = F.regexp_extract_all(text, F.lit(SEGMENT), F.lit(0))
    # Kept stretches lie between the end of one run and the start of the next.
    ends = F.concat(F.array(F.lit(0)), F.transform(runs, lambda run: run["end"]))
    starts = F.concat(F.transform(runs, lambda run: run["start"]), F.array(F.size(segments)))
    kept = F.zip_with(ends, starts, lambda a, b: F.array_join(F.slice(segments, a + 1, b - a), ""))
    return F.array_join(kept, "")


def without_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    whole_documents: bool = False,
    n: int = WINDOW_WORDS,
    text: str = "text",
    item_text: str = "text",
    item_key: str = "item_id",
) -> DataFrame:
    """``docs`` without the words that stand in an occurrence of a benchmark window.

    Documents of which no word remains are dropped; with ``whole_documents``
    all documents with a hit are.  Other rows and all other columns are
    unchanged, repeated and NULL keys included.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    rows = materialize(rows, "numbered-documents")
    hits = benchmark_hits(rows.select("row", F.col(f"doc.{text}").alias("text")), benchmark, n, "text", "row", item_text, item_key)
    hits = materialize(hits.where("n_hit > 0").select("row", "n_words", "n_hit", "runs"), "benchmark-hits")
    possible, clean = split_by_keys(rows, hits.select("row"), "row")
    if whole_documents:
        return clean.unionByName(possible.join(hits, "row", "left_anti")).select("doc.*")
    joined = possible.join(hits, "row", "left").where("n_hit IS NULL OR n_hit < n_words")
    fresh = F.when(F.col("runs").isNull(), F.col("doc")[text]).otherwise(_without_runs(F.col("doc")[text], F.col("runs")))
    cut = joined.select([fresh.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
    return clean.select("doc.*").unionByName(cut)
