"""The catalog from raw split-file lines: header order, quoting, numbering and rejects."""

from encore.plans import catalog
from encore.sources.layout import number_lines

LINES = "file_name STRING, line_no BIGINT, value STRING"


def ingest(spark, scratch, files):
    """Valid rows and rejects of files given as {path: lines}; all content is made up."""
    rows = [(name, n, value) for name, values in files.items() for n, value in enumerate(values, 3)]
    spark.createDataFrame(rows, LINES).repartition(3).write.parquet(f"{scratch}/catalog_lines.parquet")
    found = [tuple(r) for r in catalog.catalog_split_files_ingest(spark, scratch, f"{scratch}/out").collect()]
    rejected = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    return sorted(found), {(r.file_name, r.row_no): r.reason for r in rejected}


def test_order_of_columns_and_quotes_do_not_matter(spark, scratch):
    plain = ["imageId,articleTypeId,articleTypeName,categoryId", '7,3,"Tee, ""big""",1', "", "8,4, Polo ,", "9,5,,0"]
    other = [
        ",categoryId,articleTypeName,articleTypeId,imageId",
        '0,"1","Tee, ""big""","3","7"',
        "  ",
        '1,"",  Polo ,4,8'.replace("  Polo", " Polo"),
        "2,0,,5,9",
    ]
    found, rejected = ingest(spark, scratch, {"e/train/a.csv": plain, "e/train/b.csv": other})
    assert [r[2:] for r in found if r[1] == "e/train/a.csv"] == [r[2:] for r in found if r[1] == "e/train/b.csv"]
    assert found[:3] == [
        ("train", "e/train/a.csv", 1, 7, 3, 'Tee, "big"', 1),
        ("train", "e/train/a.csv", 2, 8, 4, " Polo ", None),
        ("train", "e/train/a.csv", 3, 9, 5, None, 0),
    ]
    assert not rejected


def test_rejects_keep_their_row_numbers(spark, scratch):
    header = "imageId,articleTypeId,articleTypeName,categoryId"
    values = ["1x,1,a,1", "1,4.5,a,1", "1,1,a,x", "1,1,a", "1,1,a,1,1", "1,40,a,1", "1,70,a,1", ",1,a,1", "1,1,a,1"]
    found, rejected = ingest(spark, scratch, {"e/train/a.csv": [header, *values], "e/else/a.csv": [header, "1,1,a,1"]})
    assert [r[2] for r in found] == [9]
    reasons = ["bad_image_id", "bad_label", "bad_category", "wrong_field_count", "wrong_field_count"]
    reasons += ["label_not_in_split", "label_out_of_range", "bad_image_id"]
    assert rejected == {("e/train/a.csv", n): r for n, r in enumerate(reasons, 1)} | {("e/else/a.csv", 1): "unknown_split"}


def test_no_lines_give_no_rows(spark, scratch):
    assert ingest(spark, scratch, {}) == ([], {})


def test_lines_are_numbered_across_blocks(spark):
    rows = [("a", n * 7, "") for n in range(50)] + [("b", 5, "")]
    found = number_lines(spark.createDataFrame(rows, LINES), block=20).collect()
    assert {(r.file_name, r.line_no): r.row_no for r in found} == {(f, n): n // 7 + 1 for f, n, _ in rows}
