"""Strict variants fail on the test tables, which hold unparsable lines and missing images."""

import pytest
from pyspark.errors import PySparkException

from encore.plans import images, plays


def test_strict_hand_parser_fails_on_real_lines(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert plays.unparsable_rating_lines(spark, folder).count() > 0
    with pytest.raises(PySparkException):
        plays.best_average_user(spark, folder, strict=True).collect()
    with pytest.raises(PySparkException):
        plays.parse_rating_lines(spark, folder, strict=True).collect()
    assert plays.best_average_user(spark, folder).count() == 1


def test_strict_examples_fail_on_missing_images(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert images.missing_images(spark, folder).count() > 0
    with pytest.raises(PySparkException):
        images.catalog_labelled_examples_table(spark, folder, strict=True).collect()
