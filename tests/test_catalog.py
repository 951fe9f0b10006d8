"""Catalog rules: first row wins, dictionaries, merges, draws and split sizes."""

from pyspark.sql import functions as F

from encore.operators import catalog as cat

SCHEMA = (
    "split STRING, file_name STRING, row_no BIGINT, image_id BIGINT, article_type_id INT, "
    "article_type_name STRING, category_id INT"
)


def rows_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_first_row_in_file_order_wins(spark):
    rows = rows_df(spark, [
        ("train", "b.csv", 1, 10, 0, "later file", 0),
        ("train", "a.csv", 2, 11, 0, "second row", 0),
        ("train", "a.csv", 1, 12, 0, None, 0),
        ("train", "a.csv", 3, 13, 1, " Spaced  Name ", 0),
        ("new_test", "n.csv", 1, 14, 40, "new", 4),
        ("main_test", "m.csv", 1, 15, 2, "not from train", 0),
    ])
    names = {r["label"]: r["label_name"] for r in cat.label_dictionary(rows).collect()}
    assert len(names) == 69
    assert names[0] is None and names[1] == " Spaced  Name " and names[40] == "new"
    assert names[2] is None and names[39] is None


def test_merge_label_names_update_wins_even_null(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "label INT, label_name STRING")
    update = spark.createDataFrame([(2, None), (3, "c")], "label INT, label_name STRING")
    got = {r["label"]: (r["label_name"], r["source"]) for r in cat.merge_label_names(base, update).collect()}
    assert got == {1: ("a", "base"), 2: (None, "update"), 3: ("c", "update")}


def test_draws_from_a_one_row_table_repeat_it(spark):
    rows = rows_df(spark, [("train", "a.csv", 1, 7, 0, "x", 0)])
    draws = cat.sample_draws(rows, 3).orderBy("draw").collect()
    assert [(r["draw"], r["image_id"]) for r in draws] == [(0, 7), (1, 7), (2, 7)]


def test_draw_prefers_first_row_of_a_repeated_image(spark):
    rows = rows_df(spark, [("train", "b.csv", 1, 7, 0, "second", 0), ("train", "a.csv", 9, 7, 0, "first", 0)])
    assert {r["article_type_name"] for r in cat.sample_draws(rows, 2).collect()} == {"first"}


def test_split_sizes_include_merged(spark):
    rows = rows_df(spark, [
        ("main_test", "m.csv", 1, 1, 0, "a", 0), ("main_test", "m.csv", 2, 1, 0, "a", 0),
        ("new_test", "n.csv", 1, 2, 40, "b", 4), ("train", "t.csv", 1, 3, 0, "a", 0),
    ])
    sizes = {r["split"]: (r["rows"], r["images"], r["labels"]) for r in cat.split_sizes(rows).collect()}
    assert sizes == {"main_test": (2, 1, 1), "new_test": (1, 1, 1), "train": (1, 1, 1), "merged_test": (3, 2, 2)}


def test_validation_and_variants(spark):
    rows = rows_df(spark, [
        ("train", "t.csv", 1, 1, 0, "Crew Tee", 0), ("train", "t.csv", 2, 2, 45, "x", 4),
        ("new_test", "n.csv", 1, 3, 3, "y", 0), ("new_test", "n.csv", 2, 4, 70, "z", 7),
        ("train", "t.csv", 3, 5, 0, " crew  TEE", 0),
    ])
    checked = {r["row_no"] if r["split"] == "train" else -r["row_no"]: r["reason"] for r in cat.validate_catalog(rows).collect()}
    assert checked == {1: None, 2: "label_not_in_split", -1: "label_not_in_split", -2: "label_out_of_range", 3: None}
    variants = {r["variant"]: r["normalized"] for r in cat.label_name_variants(rows).where(F.col("label") == 0).collect()}
    assert variants == {"Crew Tee": "crew tee", " crew  TEE": "crew tee"}
