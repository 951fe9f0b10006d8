"""Image jobs agree with each other on the test tables."""

from pyspark.sql import functions as F

from encore.plans import images


def test_image_jobs_are_consistent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = images.catalog_rows(spark, folder)
    examples = images.catalog_labelled_examples_table(spark, folder)
    missing = images.missing_images(spark, folder)
    assert examples.count() + missing.count() == rows.count()
    assert examples.join(missing, ["file_name", "row_no"]).count() == 0
    usable = images.usable_examples_by_label(spark, folder).agg(F.sum("usable"), F.sum("lost")).first()
    assert (usable[0], usable[1]) == (examples.count(), missing.count())

    decoded = images.decoded_image_table(spark, folder)
    formats = images.image_format_counts(spark, folder)
    ok_files = formats.where("status = 'ok'").agg(F.sum("files")).first()[0]
    assert ok_files == decoded.count()
    assert formats.agg(F.sum("files")).first()[0] == images.image_files(spark, folder).count()
    assert all(r["rgb_len"] == r["height"] * r["width"] * 3 for r in decoded.select(
        "height", "width", F.length("rgb").alias("rgb_len")).collect())

    sums = images.image_channel_sums(spark, folder)
    assert sums.count() == decoded.count()
    assert sums.where("source_channels = 1 AND NOT (r_sum = g_sum AND g_sum = b_sum)").count() == 0

    merged = images.merged_labelled_examples(spark, folder)
    per_split = {r["split"]: r["count"] for r in merged.groupBy("split").count().collect()}
    main_new = examples.where(F.col("split").isin("main_test", "new_test")).count()
    assert per_split.get("merged_test", 0) == main_new
    assert images.category_labelled_examples(spark, folder).where("split NOT IN ('main_test', 'main_support')").count() == 0
    first_ten = images.first_ten_classes_examples(spark, folder)
    assert first_ten.where("label < 0 OR label > 9 OR split NOT IN ('train', 'main_test')").count() == 0
