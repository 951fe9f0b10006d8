"""Jobs over the catalog split files: validated load, merged splits, label
dictionary, class balance, name spellings, leakage between splits and
seeded previews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import catalog as cat
from encore.plans.common import conform, materialize, output_dir, table_path
from encore.sources.catalog import (
    CATALOG_COLUMNS,
    parse_split_lines,
    read_catalog_rows,
    read_catalog_splits,
    read_split_lines,
)

CATALOG_TABLE_COLUMNS = (
    "split STRING, file_name STRING, row_no BIGINT, image_id BIGINT, article_type_id INT, "
    "article_type_name STRING, category_id INT"
)
MERGED_COLUMNS = (
    "split STRING, source_split STRING, file_name STRING, row_no BIGINT, image_id BIGINT, "
    "article_type_id INT, article_type_name STRING, category_id INT"
)


def catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_catalog_rows(spark, table_path(tables_dir, "catalog_rows"))


def write_catalog(rows: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write valid rows to '<out_dir>/catalog' (by split) and the rest to '<out_dir>/quarantine'."""
    checked = cat.validate_catalog(rows)
    catalog_path = f"{out_dir}/catalog"
    quarantine_path = f"{out_dir}/quarantine"
    checked.where(F.col("valid")).drop("valid", "reason").write.mode("overwrite").partitionBy(
        "split"
    ).parquet(catalog_path)
    checked.where(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(quarantine_path)
    return catalog_path, quarantine_path


def catalog_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate labels against their split, write the catalog table and quarantine, return the table."""
    target = output_dir(spark, "catalog_ingest", out_dir)
    catalog_path, _ = write_catalog(catalog_rows(spark, tables_dir), target)
    return conform(spark.read.schema(CATALOG_TABLE_COLUMNS).parquet(catalog_path), CATALOG_TABLE_COLUMNS)


def catalog_ingest_files(spark: SparkSession, split_paths: dict[str, str], out_dir: str) -> DataFrame:
    """Load split CSV files (header, explicit schema), validate, write catalog and quarantine.

    ``split_paths`` maps each split name to its file, folder or glob.  Rows
    are numbered within their files, so "first row wins" rules work on the
    written table exactly as on stored catalog rows.
    """
    catalog_path, _ = write_catalog(read_catalog_splits(spark, split_paths), out_dir.rstrip("/"))
    return conform(spark.read.schema(CATALOG_TABLE_COLUMNS).parquet(catalog_path), CATALOG_TABLE_COLUMNS)


def catalog_split_files_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the catalog from the raw lines of split files; write and return its valid rows.

    Each file's own header says where its columns are.  Rejected rows go to
    '<out>/quarantine' with a reason.
    """
    target = output_dir(spark, "catalog_split_files_ingest", out_dir)
    rows = parse_split_lines(read_split_lines(spark, table_path(tables_dir, "catalog_lines")))
    checked = materialize(cat.validate_parsed(rows), "parsed-lines", f"{target}/lines")
    checked.where("reason IS NULL").select(*CATALOG_COLUMNS).write.mode("overwrite").partitionBy("split").parquet(
        f"{target}/catalog"
    )
    quarantine = checked.where("reason IS NOT NULL").select("split", "file_name", "row_no", "value", "reason")
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    written = spark.read.schema(CATALOG_TABLE_COLUMNS).parquet(f"{target}/catalog")
    return conform(written, CATALOG_TABLE_COLUMNS)


def valid_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows ``catalog_ingest`` keeps, computed without writing."""
    checked = cat.validate_catalog(catalog_rows(spark, tables_dir))
    return conform(checked.where(F.col("valid")), CATALOG_TABLE_COLUMNS)


def catalog_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows ``catalog_ingest`` rejects, with the reason."""
    checked = cat.validate_catalog(catalog_rows(spark, tables_dir))
    return conform(checked.where(~F.col("valid")), CATALOG_TABLE_COLUMNS + ", reason STRING")


def merged_splits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build merged_test and merged_support, write them as split tables and return them."""
    target = output_dir(spark, "merged_splits", out_dir)
    merged = cat.merged_splits(catalog_rows(spark, tables_dir))
    merged.write.mode("overwrite").partitionBy("split").parquet(f"{target}/splits")
    return conform(spark.read.schema(MERGED_COLUMNS).parquet(f"{target}/splits"), MERGED_COLUMNS)


def label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 69-entry label dictionary (main ids from train, new ids from new_test)."""
    return conform(cat.label_dictionary(catalog_rows(spark, tables_dir)), "label INT, label_name STRING")


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, images and labels per split, the merged splits included."""
    return conform(cat.split_sizes(catalog_rows(spark, tables_dir)), "split STRING, rows BIGINT, images BIGINT, labels BIGINT")


def split_label_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-row label name per split and label."""
    return conform(
        cat.split_label_names(catalog_rows(spark, tables_dir)),
        "split STRING, label INT, label_name STRING, first_file STRING, first_row_no BIGINT, rows BIGINT",
    )


def label_counts_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance per split with the dictionary name."""
    rows = catalog_rows(spark, tables_dir)
    return conform(
        cat.label_counts_by_split(rows, cat.label_dictionary(rows)),
        "split STRING, label INT, label_name STRING, rows BIGINT, images BIGINT, share DOUBLE",
    )


def label_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spelling of each article type name and its normalised form."""
    return conform(
        cat.label_name_variants(catalog_rows(spark, tables_dir)),
        "label INT, variant STRING, normalized STRING, rows BIGINT",
    )


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images listed in more than one stored split."""
    return conform(
        cat.split_leakage(catalog_rows(spark, tables_dir)),
        "image_id BIGINT, splits ARRAY<STRING>, rows BIGINT, labels BIGINT",
    )


def catalog_image_paths(spark: SparkSession, tables_dir: str, img_dir: str = "images") -> DataFrame:
    """Each catalog row with the path of its image file."""
    return conform(
        cat.with_image_path(catalog_rows(spark, tables_dir), img_dir),
        "split STRING, file_name STRING, row_no BIGINT, image_id BIGINT, image_path STRING",
    )


def merge_label_names(
    spark: SparkSession, tables_dir: str, base_split: str = "main_test", update_split: str = "main_support"
) -> DataFrame:
    """Keyed union of the first-row names of two splits; the update wins."""
    rows = catalog_rows(spark, tables_dir)
    merged = cat.merge_label_names(cat.label_names(rows, base_split), cat.label_names(rows, update_split))
    return conform(merged, "label INT, label_name STRING, source STRING")


def catalog_sample_draws(
    spark: SparkSession, tables_dir: str, split: str = "train", n: int = 3, seed: int = 42
) -> DataFrame:
    """``n`` seeded draws with replacement from one split."""
    part = catalog_rows(spark, tables_dir).where(F.col("split") == split)
    return conform(
        cat.sample_draws(part, n, seed),
        "draw INT, file_name STRING, row_no BIGINT, image_id BIGINT, article_type_id INT, article_type_name STRING",
    )


def catalog_preview(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """First five rows and three seeded draws of a split, with captions."""
    return conform(
        cat.preview(catalog_rows(spark, tables_dir), split),
        "kind STRING, position INT, image_id BIGINT, article_type_id INT, article_type_name STRING, caption STRING",
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over a ``catalog_rows`` view) for the jobs above.
# ---------------------------------------------------------------------------

CATALOG_INGEST_SQL = """
SELECT split, file_name, row_no, image_id, article_type_id, article_type_name, category_id
FROM catalog_rows
WHERE (article_type_id BETWEEN 0 AND 38 AND split IN ('train', 'main_test', 'main_support'))
   OR (article_type_id BETWEEN 39 AND 68 AND split IN ('new_test', 'new_support'))
"""

CATALOG_QUARANTINE_SQL = """
SELECT split, file_name, row_no, image_id, article_type_id, article_type_name, category_id,
       CASE WHEN split IS NULL OR split NOT IN ('train', 'main_test', 'main_support', 'new_test', 'new_support')
                 THEN 'unknown_split'
            WHEN article_type_id IS NULL THEN 'missing_label'
            WHEN article_type_id NOT BETWEEN 0 AND 68 THEN 'label_out_of_range'
            ELSE 'label_not_in_split' END AS reason
FROM catalog_rows
WHERE NOT coalesce((article_type_id BETWEEN 0 AND 38 AND split IN ('train', 'main_test', 'main_support'))
                OR (article_type_id BETWEEN 39 AND 68 AND split IN ('new_test', 'new_support')), false)
"""

MERGED_SPLITS_SQL = """
SELECT CASE WHEN split IN ('main_test', 'new_test') THEN 'merged_test' ELSE 'merged_support' END AS split,
       split AS source_split, file_name, row_no, image_id, article_type_id, article_type_name, category_id
FROM catalog_rows WHERE split IN ('main_test', 'new_test', 'main_support', 'new_support')
"""

# First-row name per split and label, in file order.
SPLIT_LABEL_NAMES_SQL = """
SELECT split, label, first.n AS label_name, first.f AS first_file, first.r AS first_row_no, rows
FROM (SELECT split, article_type_id AS label,
             min(struct_pack(f := file_name, r := row_no, n := article_type_name)) AS first,
             CAST(count(*) AS BIGINT) AS rows
      FROM catalog_rows GROUP BY split, article_type_id)
"""

LABEL_DICTIONARY_SQL = f"""
WITH names AS ({SPLIT_LABEL_NAMES_SQL})
SELECT CAST(l.label AS INTEGER) AS label, n.label_name
FROM range(69) AS l(label)
LEFT JOIN names n ON n.label = l.label
 AND n.split = CASE WHEN l.label < 39 THEN 'train' ELSE 'new_test' END
"""

SPLIT_SIZES_SQL = """
WITH tagged AS (SELECT split, image_id, article_type_id FROM catalog_rows
                UNION ALL
                SELECT CASE WHEN split IN ('main_test', 'new_test') THEN 'merged_test' ELSE 'merged_support' END,
                       image_id, article_type_id
                FROM catalog_rows WHERE split IN ('main_test', 'new_test', 'main_support', 'new_support'))
SELECT split, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT image_id) AS BIGINT) AS images,
       CAST(count(DISTINCT article_type_id) AS BIGINT) AS labels
FROM tagged GROUP BY split
"""

LABEL_COUNTS_BY_SPLIT_SQL = f"""
WITH dictionary AS ({LABEL_DICTIONARY_SQL}),
     per_label AS (SELECT split, article_type_id AS label, count(*) AS rows, count(DISTINCT image_id) AS images
                   FROM catalog_rows GROUP BY split, article_type_id),
     per_split AS (SELECT split, count(*) AS split_rows FROM catalog_rows GROUP BY split)
SELECT p.split, p.label, d.label_name, CAST(p.rows AS BIGINT) AS rows, CAST(p.images AS BIGINT) AS images,
       CAST(p.rows AS DOUBLE) / s.split_rows AS share
FROM per_label p JOIN per_split s ON p.split = s.split LEFT JOIN dictionary d ON d.label = p.label
"""

LABEL_NAME_VARIANTS_SQL = """
SELECT article_type_id AS label, article_type_name AS variant,
       lower(regexp_replace(regexp_replace(article_type_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS normalized,
       CAST(count(*) AS BIGINT) AS rows
FROM catalog_rows GROUP BY article_type_id, article_type_name
"""

SPLIT_LEAKAGE_SQL = """
SELECT image_id, list_sort(list(DISTINCT split)) AS splits, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT article_type_id) AS BIGINT) AS labels
FROM catalog_rows
WHERE split IN ('train', 'main_test', 'main_support', 'new_test', 'new_support')
GROUP BY image_id HAVING count(DISTINCT split) >= 2
"""

CATALOG_IMAGE_PATHS_SQL = """
SELECT split, file_name, row_no, image_id, 'images/' || CAST(image_id AS VARCHAR) || '.jpg' AS image_path
FROM catalog_rows
"""

MERGE_LABEL_NAMES_SQL = f"""
WITH names AS ({SPLIT_LABEL_NAMES_SQL}),
     base AS (SELECT label, label_name FROM names WHERE split = 'main_test'),
     upd AS (SELECT label, label_name FROM names WHERE split = 'main_support')
SELECT label, label_name, 'update' AS source FROM upd
UNION ALL
SELECT label, label_name, 'base' AS source FROM base WHERE label NOT IN (SELECT label FROM upd)
"""

CATALOG_SAMPLE_DRAWS_SQL = """
WITH train AS (SELECT * FROM catalog_rows WHERE split = 'train'),
     draws AS (SELECT CAST(d.draw AS INTEGER) AS draw,
                      struct_pack(h := md5(concat_ws(':', 42, d.draw, t.image_id)), f := t.file_name, r := t.row_no,
                                  i := t.image_id, a := t.article_type_id, n := t.article_type_name) AS s
               FROM range(3) AS d(draw), train t),
     best AS (SELECT draw, min(s) AS b FROM draws GROUP BY draw)
SELECT draw, b.f AS file_name, b.r AS row_no, b.i AS image_id, b.a AS article_type_id, b.n AS article_type_name
FROM best
"""

CATALOG_PREVIEW_SQL = f"""
WITH heads AS (SELECT 'head' AS kind,
                      CAST(row_number() OVER (ORDER BY file_name, row_no) AS INTEGER) AS position,
                      image_id, article_type_id, article_type_name
               FROM catalog_rows WHERE split = 'train' ORDER BY file_name, row_no LIMIT 5),
     draws AS (SELECT 'draw' AS kind, draw AS position, image_id, article_type_id, article_type_name
               FROM ({CATALOG_SAMPLE_DRAWS_SQL})),
     both_parts AS (SELECT * FROM heads UNION ALL SELECT * FROM draws)
SELECT kind, position, image_id, article_type_id, article_type_name,
       article_type_name || ' (' || CAST(article_type_id AS VARCHAR) || ')' AS caption
FROM both_parts
"""
