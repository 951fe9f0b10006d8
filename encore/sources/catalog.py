"""The labelled product catalog: split files of (image, article type, category) rows.

File order matters for "first row wins" rules, so every row carries
``file_name`` and ``row_no``; ordering by that pair restores file order
without any global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.layout import number_lines, number_rows_in_files

CATALOG_COLUMNS = [
    "split",
    "file_name",
    "row_no",
    "image_id",
    "article_type_id",
    "article_type_name",
    "category_id",
]
CATALOG_ROWS_SCHEMA = (
    "split STRING, file_name STRING, row_no BIGINT, image_id BIGINT, "
    "article_type_id INT, article_type_name STRING, category_id INT"
)
# Columns of a split CSV file as written, in header order.
SPLIT_FILE_SCHEMA = "imageId BIGINT, articleTypeId INT, articleTypeName STRING, categoryId INT"


def read_catalog_rows(spark: SparkSession, path: str) -> DataFrame:
    """Catalog rows stored as a table, one row per data row of a split file."""
    return spark.read.schema(CATALOG_ROWS_SCHEMA).parquet(path)


def read_catalog_splits(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read split CSV files (header, explicit schema) into catalog rows.

    ``paths`` maps a split name to a file, folder or glob.  ``row_no`` is the
    1-based data row within each file, numbered split by split
    (``number_rows_in_files``), so a large file is read by many tasks.
    """
    parts = []
    for split, path in paths.items():
        rows = (
            spark.read.option("header", True)
            .option("mode", "PERMISSIVE")
            .schema(SPLIT_FILE_SCHEMA)
            .csv(path)
            .select(
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_scan_id"),
                F.lit(split).alias("split"),
                F.col("imageId").alias("image_id"),
                F.col("articleTypeId").alias("article_type_id"),
                F.col("articleTypeName").alias("article_type_name"),
                F.col("categoryId").alias("category_id"),
            )
        )
        parts.append(number_rows_in_files(rows).withColumnRenamed("_file", "file_name"))
    if not parts:
        raise ValueError("no split files given")
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    return rows.select(*CATALOG_COLUMNS)


SPLIT_LINES_SCHEMA = "file_name STRING, line_no BIGINT, value STRING"
#: A field after its comma: quoted with doubled quotes inside, or up to the next comma.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def read_split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of split files stored as a table, one row per physical line."""
    return spark.read.schema(SPLIT_LINES_SCHEMA).parquet(path)


def csv_fields(line: Column) -> Column:
    """Fields of a CSV line without their quotes; an empty field is NULL."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    quoted = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.nullif(F.when(f.rlike('^".*"$'), quoted(f)).otherwise(f), F.lit("")))


def parse_split_lines(lines: DataFrame) -> DataFrame:
    """Catalog rows as text from raw split-file lines, by each file's own header.

    A file's lowest line is its header; columns are found by name, others are
    ignored.  Blank lines are skipped and the rest numbered from 1 (``row_no``).
    The split is the folder that holds the file.  ``n_fields`` and ``n_columns``
    count the fields of row and header.
    """
    headers = lines.groupBy("file_name").agg(F.min(F.struct("line_no", "value")).alias("header"))
    headers = headers.select("file_name", F.col("header.line_no").alias("header_no"), csv_fields(F.col("header.value")).alias("columns"))
    data = lines.join(headers, "file_name").where((F.col("line_no") > F.col("header_no")) & F.col("value").rlike(r"\S"))
    rows = number_lines(data).withColumn("fields", csv_fields(F.col("value")))
    # A name that the header lacks has place 0, and no field.
    named = lambda name: F.get("fields", F.array_position("columns", name).cast("int") - 1)
    return rows.select(
        F.regexp_extract("file_name", "([^/]+)/[^/]+$", 1).alias("split"),
        "file_name",
        "row_no",
        named("imageId").alias("image_id"),
        named("articleTypeId").alias("article_type_id"),
        named("articleTypeName").alias("article_type_name"),
        named("categoryId").alias("category_id"),
        "value",
        F.size("fields").alias("n_fields"),
        F.size("columns").alias("n_columns"),
    )
