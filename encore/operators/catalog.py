"""Catalog operators: validation, label dictionaries, split bookkeeping and draws.

"First row wins" rules are computed as ``min(struct(file_name, row_no, ...))``
per group: a partial aggregate that needs no sort and no window, so a label
or split holding a large share of all rows is reduced inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.ratings import ranked
from encore.operators.sampling import sample_rows
from encore.sources.catalog import CATALOG_COLUMNS
from encore.sources.images import image_path_for

STORED_SPLITS = ["train", "main_test", "main_support", "new_test", "new_support"]
MAIN_SPLITS = ["train", "main_test", "main_support"]
NEW_SPLITS = ["new_test", "new_support"]
# Merged splits: each is the union of a main and a new split.
MERGED_SPLITS = {"merged_test": ["main_test", "new_test"], "merged_support": ["main_support", "new_support"]}
# Article types 0..38 are main classes, 39..68 new classes.
MAIN_LABELS = range(0, 39)
NEW_LABELS = range(39, 69)


def validate_catalog(rows: DataFrame) -> DataFrame:
    """Adds ``valid`` and ``reason``: main labels belong to main splits, new labels to new splits."""
    label = F.col("article_type_id")
    split = F.col("split")
    is_main = label.between(MAIN_LABELS.start, MAIN_LABELS.stop - 1)
    is_new = label.between(NEW_LABELS.start, NEW_LABELS.stop - 1)
    valid = (is_main & split.isin(MAIN_SPLITS)) | (is_new & split.isin(NEW_SPLITS))
    reason = (
        F.when(valid, F.lit(None).cast("string"))
        .when(~split.isin(STORED_SPLITS) | split.isNull(), "unknown_split")
        .when(label.isNull(), "missing_label")
        .when(~(is_main | is_new), "label_out_of_range")
        .otherwise("label_not_in_split")
    )
    return rows.withColumns({"valid": F.coalesce(valid, F.lit(False)), "reason": reason})


def validate_parsed(rows: DataFrame) -> DataFrame:
    """Rows of ``parse_split_lines`` with typed ids and ``reason``, NULL for valid ones.

    A valid row has as many fields as its header, plain decimal ids (the
    category's may be NULL) and a label of its split.
    """
    whole = lambda c: F.col(c).rlike("^[0-9]+$")
    typed = {"image_id": "bigint", "article_type_id": "int", "category_id": "int"}
    numbers = {c: F.when(whole(c), F.col(c).try_cast(kind)) for c, kind in typed.items()}
    broken = (
        F.when(F.col("n_fields") != F.col("n_columns"), "wrong_field_count")
        .when(numbers["image_id"].isNull(), "bad_image_id")
        .when(numbers["article_type_id"].isNull(), "bad_label")
        .when(F.col("category_id").isNotNull() & numbers["category_id"].isNull(), "bad_category")
    )
    checked = validate_catalog(rows.withColumn("broken", broken).withColumns(numbers))
    return checked.withColumn("reason", F.coalesce("broken", "reason")).drop("broken", "valid", "n_fields", "n_columns")


def with_label(rows: DataFrame, label_col: str = "article_type_id") -> DataFrame:
    """Adds ``label``: the article type, or another column such as ``category_id``."""
    return rows.withColumn("label", F.col(label_col))


def filter_labels(rows: DataFrame, labels) -> DataFrame:
    """Rows whose ``label`` is one of ``labels`` (any iterable of ids, or a range)."""
    if isinstance(labels, range) and labels.step == 1:
        return rows.where(F.col("label").between(labels.start, labels.stop - 1))
    return rows.where(F.col("label").isin(list(labels)))


def first_rows(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per group of ``keys``: the ``values`` of its first row in file order, plus row count."""
    first = F.min(F.struct("file_name", "row_no", *values)).alias("first")
    return rows.groupBy(*keys).agg(first, F.count(F.lit(1)).alias("rows")).select(
        *keys,
        F.col("first.file_name").alias("first_file"),
        F.col("first.row_no").alias("first_row_no"),
        *[F.col(f"first.{v}").alias(v) for v in values],
        "rows",
    )


def split_label_names(rows: DataFrame) -> DataFrame:
    """Per split and label: the name on its first row, where that row is, and the row count."""
    firsts = first_rows(rows, ["split", "article_type_id"], ["article_type_name"])
    return firsts.select(
        "split",
        F.col("article_type_id").alias("label"),
        F.col("article_type_name").alias("label_name"),
        "first_file",
        "first_row_no",
        "rows",
    )


def label_names(rows: DataFrame, split: str, labels: range | None = None) -> DataFrame:
    """(label, label_name) from the first row of each label in one split.

    With ``labels`` given, only those labels are kept and a label without
    rows still gets a row with a NULL name.
    """
    part = rows.where(F.col("split") == split)
    if labels is not None:
        part = part.where(F.col("article_type_id").between(labels.start, labels.stop - 1))
    names = first_rows(part, ["article_type_id"], ["article_type_name"]).select(
        F.col("article_type_id").alias("label"), F.col("article_type_name").alias("label_name")
    )
    if labels is None:
        return names
    spark = rows.sparkSession
    spine = spark.range(labels.start, labels.stop).select(F.col("id").cast("int").alias("label"))
    # The spine has one row per requested label, a size fixed by the argument.
    return F.broadcast(spine).join(names, "label", "left")


def merge_label_names(base: DataFrame, update: DataFrame) -> DataFrame:
    """Keyed union of two dictionaries; the update's name wins, even a NULL one."""
    kept = base.join(update.select("label"), "label", "left_anti").withColumn("source", F.lit("base"))
    return kept.unionByName(update.withColumn("source", F.lit("update")))


def label_dictionary(
    rows: DataFrame,
    main_split: str = "train",
    new_split: str = "new_test",
    main_labels: range = MAIN_LABELS,
    new_labels: range = NEW_LABELS,
) -> DataFrame:
    """The label id to name dictionary: main labels named from one split, new ones from another."""
    base = label_names(rows, main_split, main_labels)
    update = label_names(rows, new_split, new_labels)
    return merge_label_names(base, update).select("label", "label_name")


def merge_splits(main: DataFrame, new: DataFrame) -> DataFrame:
    """A merged split: every row of both parts, nothing deduplicated."""
    return main.unionByName(new)


def merged_splits(rows: DataFrame) -> DataFrame:
    """Rows of the merged splits, with ``split`` set to the merged name and ``source_split`` kept."""
    parts = []
    for merged, sources in MERGED_SPLITS.items():
        part = rows.where(F.col("split").isin(sources)).select(
            F.lit(merged).alias("split"),
            F.col("split").alias("source_split"),
            *[c for c in CATALOG_COLUMNS if c != "split"],
        )
        parts.append(part)
    return merge_splits(parts[0], parts[1])


def split_sizes(rows: DataFrame) -> DataFrame:
    """Rows, distinct images and distinct labels per stored and merged split.

    Each row is tagged with every split it belongs to (its own and at most one
    merged split), so all seven splits come out of one aggregation.
    """
    merged_of = F.create_map(
        *[x for merged, srcs in MERGED_SPLITS.items() for s in srcs for x in (F.lit(s), F.lit(merged))]
    )
    tags = F.array_compact(F.array(F.col("split"), merged_of[F.col("split")]))
    tagged = rows.select(F.explode(tags).alias("split"), "image_id", "article_type_id")
    return tagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("image_id").alias("images"),
        F.countDistinct("article_type_id").alias("labels"),
    )


def label_counts_by_split(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rows, images and share per split and label, with the dictionary name."""
    per_label = rows.groupBy("split", F.col("article_type_id").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("image_id").alias("images")
    )
    per_split = rows.groupBy("split").agg(F.count(F.lit(1)).alias("split_rows"))
    # The dictionary has one row per label id, a size bounded by the label space.
    joined = per_label.join(per_split, "split").join(F.broadcast(dictionary), "label", "left")
    return joined.select(
        "split",
        "label",
        "label_name",
        "rows",
        "images",
        (F.col("rows").cast("double") / F.col("split_rows").cast("double")).alias("share"),
    )


def normalize_name(c):
    """Trim, collapse inner white space to one space and lower-case."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))


def label_name_variants(rows: DataFrame) -> DataFrame:
    """Each distinct spelling of each article type name, with its normalised form."""
    return rows.groupBy(
        F.col("article_type_id").alias("label"), F.col("article_type_name").alias("variant")
    ).agg(F.count(F.lit(1)).alias("rows")).select(
        "label", "variant", normalize_name(F.col("variant")).alias("normalized"), "rows"
    )


def split_leakage(rows: DataFrame) -> DataFrame:
    """Images listed in two or more stored splits."""
    stored = rows.where(F.col("split").isin(STORED_SPLITS))
    return (
        stored.groupBy("image_id")
        .agg(
            F.array_sort(F.collect_set("split")).alias("splits"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("article_type_id").alias("labels"),
        )
        .where(F.size("splits") >= 2)
    )


def with_image_path(rows: DataFrame, img_dir: str = "images", ext: str = "jpg") -> DataFrame:
    """Adds ``image_path``: '<img_dir>/<image_id>.<ext>'."""
    return rows.withColumn("image_path", image_path_for("image_id", img_dir, ext))


def with_caption(rows: DataFrame) -> DataFrame:
    """Adds ``caption``: '<article type name> (<label>)', NULL when the name is NULL."""
    caption = F.concat(
        F.col("article_type_name"), F.lit(" ("), F.col("article_type_id").cast("string"), F.lit(")")
    )
    return rows.withColumn("caption", caption)


def head(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in file order, with their 1-based ``position``."""
    return ranked(rows, [F.asc("file_name"), F.asc("row_no")], n, "position")


def sample_draws(rows: DataFrame, n: int = 3, seed: int = 42) -> DataFrame:
    """``n`` independent seeded draws with replacement, repeatable on any cluster.

    Draw ``d`` picks the row whose image_id gives the smallest
    md5('<seed>:<d>:<image_id>'), and among rows sharing that image the first
    in file order.
    """
    return sample_rows(rows, "image_id", n, seed, order=("file_name", "row_no"))


def preview(rows: DataFrame, split: str = "train", n_head: int = 5, n_draws: int = 3, seed: int = 42) -> DataFrame:
    """Head rows and seeded draws of one split, each with a display caption."""
    part = rows.where(F.col("split") == split)
    cols = ["image_id", "article_type_id", "article_type_name"]
    heads = head(part, n_head).select(F.lit("head").alias("kind"), "position", *cols)
    draws = sample_draws(part, n_draws, seed).select(
        F.lit("draw").alias("kind"), F.col("draw").alias("position"), *cols
    )
    return with_caption(heads.unionByName(draws))


