"""Jobs compared with their equivalent DuckDB SQL over the test tables.

Every job that has equivalent SQL is run at sf0.01 and on the odd tables
(nulls, repeated rows and keys) and must give the same multiset of rows.
"""

import math
from collections import Counter

import duckdb
import pytest

from encore.plans import catalog, charts, images, plays, quality, recommend, text

CASES = [
    (plays.plays_load_counts, plays.PLAYS_LOAD_COUNTS_SQL),
    (plays.best_average_user_min_id, plays.BEST_AVERAGE_USER_MIN_ID_SQL),
    (plays.most_played_songs, plays.MOST_PLAYED_SONGS_SQL),
    (plays.song_play_counts, plays.SONG_PLAY_COUNTS_SQL),
    (plays.max_play_count, plays.MAX_PLAY_COUNT_SQL),
    (plays.distinct_rated_users, plays.DISTINCT_RATED_USERS_SQL),
    (plays.rated_plays, plays.RATED_PLAYS_SQL),
    (plays.rated_line_filter, plays.RATED_LINE_FILTER_SQL),
    (plays.parse_rating_lines, plays.PARSE_RATING_LINES_SQL),
    (plays.user_rating_totals, plays.USER_RATING_TOTALS_SQL),
    (plays.active_user_averages, plays.ACTIVE_USER_AVERAGES_SQL),
    (plays.top_users_by_average, plays.TOP_USERS_BY_AVERAGE_SQL),
    (plays.user_activity_summary, plays.USER_ACTIVITY_SUMMARY_SQL),
    (plays.song_rating_summary, plays.SONG_RATING_SUMMARY_SQL),
    (plays.rating_distribution, plays.RATING_DISTRIBUTION_SQL),
    (plays.top_users_by_plays, plays.TOP_USERS_BY_PLAYS_SQL),
    (plays.rating_split_assignment, plays.RATING_SPLIT_ASSIGNMENT_SQL),
    (plays.repeated_pair_ratings, plays.REPEATED_PAIR_RATINGS_SQL),
    (plays.similar_songs, plays.SIMILAR_SONGS_SQL),
    (plays.cold_start_drop, plays.COLD_START_DROP_SQL),
    (plays.heavy_hitter_songs, plays.HEAVY_HITTER_SONGS_SQL),
    (plays.daily_plays_by_batch_date, plays.DAILY_PLAYS_BY_BATCH_DATE_SQL),
    (quality.line_quality_by_file, quality.LINE_QUALITY_BY_FILE_SQL),
    (quality.duplicate_lines_in_file, quality.DUPLICATE_LINES_IN_FILE_SQL),
    (quality.file_arrival_lag, quality.FILE_ARRIVAL_LAG_SQL),
    (quality.resent_files, quality.RESENT_FILES_SQL),
    (quality.parser_disagreement, quality.PARSER_DISAGREEMENT_SQL),
    (quality.clean_plays, quality.PLAYS_INGEST_SQL),
    (quality.plays_ingest, quality.PLAYS_INGEST_SQL),
    (quality.plays_resend_merge, quality.PLAYS_RESEND_MERGE_SQL),
    (quality.plays_delivery_upsert_state, quality.PLAYS_RESEND_MERGE_SQL),
    (charts.weekly_song_chart, charts.WEEKLY_SONG_CHART_SQL),
    (quality.latest_delivery_rows, quality.PLAYS_RESEND_MERGE_SQL),
    (recommend.song_mean_baseline_rmse, recommend.SONG_MEAN_BASELINE_RMSE_SQL),
    (catalog.catalog_ingest, catalog.CATALOG_INGEST_SQL),
    (catalog.merged_splits, catalog.MERGED_SPLITS_SQL),
    (catalog.catalog_quarantine, catalog.CATALOG_QUARANTINE_SQL),
    (plays.unparsable_rating_lines, plays.UNPARSABLE_RATING_LINES_SQL),
    (catalog.label_dictionary, catalog.LABEL_DICTIONARY_SQL),
    (catalog.split_sizes, catalog.SPLIT_SIZES_SQL),
    (catalog.split_label_names, catalog.SPLIT_LABEL_NAMES_SQL),
    (catalog.label_counts_by_split, catalog.LABEL_COUNTS_BY_SPLIT_SQL),
    (catalog.label_name_variants, catalog.LABEL_NAME_VARIANTS_SQL),
    (catalog.split_leakage, catalog.SPLIT_LEAKAGE_SQL),
    (catalog.catalog_image_paths, catalog.CATALOG_IMAGE_PATHS_SQL),
    (catalog.merge_label_names, catalog.MERGE_LABEL_NAMES_SQL),
    (catalog.catalog_sample_draws, catalog.CATALOG_SAMPLE_DRAWS_SQL),
    (catalog.catalog_preview, catalog.CATALOG_PREVIEW_SQL),
    (images.duplicate_images, images.DUPLICATE_IMAGES_SQL),
    (images.orphan_images, images.ORPHAN_IMAGES_SQL),
    (text.word_counts_wi, text.WORD_COUNTS_WI_SQL),
    (text.word_frequencies, text.WORD_FREQUENCIES_SQL),
]
TABLES = ["play_lines", "catalog_rows", "image_files", "text_lines"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}" if request.param != "odd" else f"{data_dir.rstrip('/')}/odd"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_equivalent_sql(spark, tables, job, sql):
    folder, con = tables
    got = Counter(tuple(norm(x) for x in r) for r in job(spark, folder).collect())
    want = Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
    assert got == want
