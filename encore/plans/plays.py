"""Jobs over the landed play log: the load counts, best-average users, most
played songs and the per-user / per-song reports around them.

Every job reads ``play_lines`` from a tables folder and returns a lazy
DataFrame with the output columns fixed by ``conform``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import approx, ratings, similar
from encore.operators.quality import daily_plays_by_batch_date as daily_by_batch
from encore.plans.common import conform, table_path
from encore.sources import plays as src


def play_lines(spark: SparkSession, tables_dir: str, heavy: bool = False) -> DataFrame:
    return src.read_play_lines(spark, table_path(tables_dir, "play_lines"), heavy)


def typed(spark: SparkSession, tables_dir: str, packed: bool = False) -> DataFrame:
    """Typed plays; the packed parse (used before the keyed split) also spreads a few-split scan."""
    return src.typed_plays(play_lines(spark, tables_dir, heavy=packed), packed)


def hand_parsed(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    return src.parse_rating_lines(play_lines(spark, tables_dir), on_error)


def active_averages(spark: SparkSession, tables_dir: str, min_ratings: int = 10, on_error: str = "drop") -> DataFrame:
    totals = ratings.user_rating_totals(hand_parsed(spark, tables_dir, on_error))
    return ratings.user_avg_rating(ratings.active_users(totals, min_ratings))


def plays_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q1: lines in the log (blank ones included) and rows of its typed CSV read.

    Both counts come from one scan: the typed read keeps exactly the
    non-empty lines, and no field needs parsing to count them.
    """
    lines = play_lines(spark, tables_dir)
    typed_row = F.col("value") != ""
    return lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(typed_row, 1)).alias("row_count"),
    )


def best_average_user(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Q2: a user with the highest average among users with at least ten hand-parsed ratings."""
    avgs = active_averages(spark, tables_dir, on_error="fail" if strict else "drop")
    return conform(ratings.top_user(avgs), "user_id INT, avg_rating DOUBLE")


def best_average_user_min_id(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Q3: as Q2, the smallest user id winning an exact tie."""
    avgs = active_averages(spark, tables_dir, on_error="fail" if strict else "drop")
    return conform(ratings.top_user_min_id(avgs), "user_id INT, avg_rating DOUBLE")


def song_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per song from the typed read, unrated plays included."""
    return conform(ratings.song_play_counts(typed(spark, tables_dir)), "song_id INT, play_count BIGINT")


def max_play_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest number of plays of any song (NULL on an empty log)."""
    counts = ratings.song_play_counts(typed(spark, tables_dir))
    return conform(ratings.max_play_count(counts), "max_play_count BIGINT")


def most_played_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q6: every song tied at the greatest play count."""
    counts = ratings.song_play_counts(typed(spark, tables_dir))
    return conform(ratings.most_played_songs(counts), "song_id INT, play_count BIGINT")


def distinct_rated_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least one rated play in the typed read."""
    return conform(ratings.distinct_rated_users(typed(spark, tables_dir)), "user_id INT")


RATED_PLAY_COLUMNS = "file_name STRING, line_no BIGINT, user_id INT, song_id INT, rating INT"


def rated_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed plays that carry a rating."""
    return conform(ratings.rated_plays(typed(spark, tables_dir)), RATED_PLAY_COLUMNS)


def rated_line_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with exactly three fields once trailing commas are removed."""
    kept = src.rated_line_filter(play_lines(spark, tables_dir))
    return conform(kept, "file_name STRING, line_no BIGINT, value STRING")


def parse_rating_lines(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Three-field lines parsed into user and rating by the hand parser."""
    parsed = hand_parsed(spark, tables_dir, "fail" if strict else "drop")
    return conform(parsed, "file_name STRING, line_no BIGINT, user_id INT, rating INT")


def unparsable_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side output of ``parse_rating_lines``: eligible lines that do not parse."""
    bad = src.unparsable_rating_lines(play_lines(spark, tables_dir))
    return conform(bad, "file_name STRING, line_no BIGINT, value STRING")


def user_rating_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and count of hand-parsed ratings per user, no threshold."""
    totals = ratings.user_rating_totals(hand_parsed(spark, tables_dir))
    return conform(totals, "user_id INT, rating_sum BIGINT, rating_count BIGINT")


def active_user_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rating of every user with at least ten hand-parsed ratings."""
    return conform(
        active_averages(spark, tables_dir),
        "user_id INT, rating_sum BIGINT, rating_count BIGINT, avg_rating DOUBLE",
    )


def top_users_by_average(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Leaderboard of the ten best averages among active users."""
    board = ratings.top_users_by_average(active_averages(spark, tables_dir), n)
    return conform(board, "rank INT, user_id INT, rating_count BIGINT, avg_rating DOUBLE")


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user plays, rated plays, distinct songs and mean rating."""
    return conform(
        ratings.user_activity_summary(typed(spark, tables_dir)),
        "user_id INT, plays BIGINT, rated_plays BIGINT, distinct_songs BIGINT, avg_rating DOUBLE",
    )


def song_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-song plays, rated plays, mean rating and distinct listeners."""
    return conform(
        ratings.song_rating_summary(typed(spark, tables_dir)),
        "song_id INT, plays BIGINT, rated_plays BIGINT, avg_rating DOUBLE, listeners BIGINT",
    )


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed plays per rating value, NULL (unrated) included."""
    return conform(ratings.rating_distribution(typed(spark, tables_dir)), "rating INT, plays BIGINT")


def top_users_by_plays(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The twenty heaviest users and their share of all plays."""
    return conform(
        ratings.top_users_by_plays(typed(spark, tables_dir), n),
        "rank INT, user_id INT, plays BIGINT, share DOUBLE",
    )


SPLIT_COLUMNS = RATED_PLAY_COLUMNS + ", bucket INT, side STRING"


def rating_split_assignment(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Each rated play with user and song assigned to train or test by an md5 bucket."""
    return conform(ratings.rating_split_assignment(typed(spark, tables_dir, packed=True), seed), SPLIT_COLUMNS)


def repeated_pair_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and song pairs rated more than once."""
    pairs = ratings.rating_split_assignment(typed(spark, tables_dir, packed=True))
    return conform(
        ratings.repeated_pair_ratings(pairs),
        "user_id INT, song_id INT, ratings BIGINT, distinct_ratings BIGINT, min_rating INT, max_rating INT",
    )


def similar_songs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every song the ``k`` songs that most share its raters, to suggest what else to play."""
    return conform(
        similar.similar_songs(rating_split_assignment(spark, tables_dir), k),
        "song_id INT, rank INT, similar_id INT, common_raters BIGINT, similarity DOUBLE",
    )


def cold_start_drop(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Test plays whose user and song both occur in the training part.

    The split rows are written once and read by the test side and by both
    key sets, instead of parsing and hashing the log three times.
    """
    from encore.plans.recommend import split_plays

    train, test = split_plays(spark, tables_dir, seed)
    return conform(ratings.cold_start_drop(train, test), RATED_PLAY_COLUMNS)


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users and songs, in one pass."""
    return conform(approx.approx_distinct_users(typed(spark, tables_dir)), "users BIGINT, songs BIGINT")


def approx_song_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact plays and estimated distinct listeners per song."""
    return conform(
        approx.approx_song_listeners(typed(spark, tables_dir)),
        "song_id INT, plays BIGINT, listeners BIGINT",
    )


def song_play_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of plays per song."""
    counts = ratings.song_play_counts(typed(spark, tables_dir))
    return conform(
        approx.song_play_count_quantiles(counts),
        "songs BIGINT, p50 BIGINT, p90 BIGINT, p99 BIGINT, max_plays BIGINT",
    )


def heavy_hitter_songs(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Songs with at least 0.1% of all plays naming a song."""
    return conform(approx.heavy_hitter_songs(typed(spark, tables_dir), support), "song_id INT, est_plays BIGINT")


def daily_plays_by_batch_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, rated plays, users and late plays per batch date."""
    return conform(
        daily_by_batch(play_lines(spark, tables_dir)),
        "batch_date DATE, plays BIGINT, rated_plays BIGINT, users BIGINT, late_plays BIGINT",
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over a ``play_lines`` view) for the jobs above.
# ---------------------------------------------------------------------------

PLAYS_LOAD_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(*) FILTER (WHERE value <> '') AS BIGINT) AS row_count
FROM play_lines
"""

SONG_PLAY_COUNTS_SQL = f"""
SELECT song_id, CAST(count(*) AS BIGINT) AS play_count FROM ({src.TYPED_PLAYS_SQL}) GROUP BY song_id
"""

MAX_PLAY_COUNT_SQL = f"""
SELECT CAST(max(play_count) AS BIGINT) AS max_play_count FROM ({SONG_PLAY_COUNTS_SQL})
"""

MOST_PLAYED_SONGS_SQL = f"""
WITH counts AS ({SONG_PLAY_COUNTS_SQL})
SELECT song_id, play_count FROM counts WHERE play_count = (SELECT max(play_count) FROM counts)
"""

DISTINCT_RATED_USERS_SQL = f"""
SELECT DISTINCT user_id FROM ({src.TYPED_PLAYS_SQL}) WHERE rating IS NOT NULL
"""

RATED_PLAYS_SQL = f"""
SELECT file_name, line_no, user_id, song_id, rating FROM ({src.TYPED_PLAYS_SQL}) WHERE rating IS NOT NULL
"""

RATED_LINE_FILTER_SQL = f"""
SELECT file_name, line_no, value FROM ({src.HAND_PARSED_SQL}) WHERE eligible
"""

PARSE_RATING_LINES_SQL = src.PARSED_RATINGS_SQL

UNPARSABLE_RATING_LINES_SQL = f"""
SELECT file_name, line_no, value FROM ({src.HAND_PARSED_SQL})
WHERE eligible AND (user_id IS NULL OR rating IS NULL)
"""

USER_RATING_TOTALS_SQL = f"""
SELECT user_id, CAST(sum(rating) AS BIGINT) AS rating_sum, CAST(count(*) AS BIGINT) AS rating_count
FROM ({src.PARSED_RATINGS_SQL}) GROUP BY user_id
"""

ACTIVE_USER_AVERAGES_SQL = f"""
SELECT user_id, rating_sum, rating_count, CAST(rating_sum AS DOUBLE) / rating_count AS avg_rating
FROM ({USER_RATING_TOTALS_SQL}) WHERE rating_count >= 10
"""

BEST_AVERAGE_USER_MIN_ID_SQL = f"""
SELECT user_id, avg_rating FROM ({ACTIVE_USER_AVERAGES_SQL}) ORDER BY avg_rating DESC, user_id ASC LIMIT 1
"""

TOP_USERS_BY_AVERAGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, user_id ASC) AS INTEGER) AS rank,
       user_id, rating_count, avg_rating
FROM ({ACTIVE_USER_AVERAGES_SQL}) ORDER BY avg_rating DESC, user_id ASC LIMIT 10
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS plays, CAST(count(rating) AS BIGINT) AS rated_plays,
       CAST(count(DISTINCT song_id) AS BIGINT) AS distinct_songs, avg(CAST(rating AS DOUBLE)) AS avg_rating
FROM ({src.TYPED_PLAYS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

SONG_RATING_SUMMARY_SQL = f"""
SELECT song_id, CAST(count(*) AS BIGINT) AS plays, CAST(count(rating) AS BIGINT) AS rated_plays,
       avg(CAST(rating AS DOUBLE)) AS avg_rating, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners
FROM ({src.TYPED_PLAYS_SQL}) WHERE song_id IS NOT NULL GROUP BY song_id
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT rating, CAST(count(*) AS BIGINT) AS plays FROM ({src.TYPED_PLAYS_SQL}) GROUP BY rating
"""

TOP_USERS_BY_PLAYS_SQL = f"""
WITH per_user AS (SELECT user_id, CAST(count(*) AS BIGINT) AS plays
                  FROM ({src.TYPED_PLAYS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, user_id ASC) AS INTEGER) AS rank, user_id, plays,
       CAST(plays AS DOUBLE) / (SELECT sum(plays) FROM per_user) AS share
FROM per_user ORDER BY plays DESC, user_id ASC LIMIT 20
"""

RATING_SPLIT_ASSIGNMENT_SQL = src.SPLIT_PLAYS_SQL

REPEATED_PAIR_RATINGS_SQL = f"""
SELECT user_id, song_id, CAST(count(*) AS BIGINT) AS ratings,
       CAST(count(DISTINCT rating) AS BIGINT) AS distinct_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ({src.SPLIT_PLAYS_SQL}) GROUP BY user_id, song_id HAVING count(*) >= 2
"""

SIMILAR_SONGS_SQL = f"""
WITH rated AS (SELECT DISTINCT user_id, song_id FROM ({src.SPLIT_PLAYS_SQL})),
     raters AS (SELECT song_id, count(*) AS n FROM rated GROUP BY song_id),
     pairs AS (SELECT a.song_id, b.song_id AS similar_id, count(*) AS common_raters
               FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.song_id <> b.song_id
               GROUP BY a.song_id, b.song_id HAVING count(*) >= 2),
     scored AS (SELECT p.*, CAST(common_raters AS DOUBLE) / (x.n + y.n - common_raters) AS similarity
                FROM pairs p JOIN raters x ON x.song_id = p.song_id JOIN raters y ON y.song_id = p.similar_id)
SELECT song_id, CAST(rank AS INT) AS rank, similar_id, common_raters, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY similarity DESC, similar_id) AS rank FROM scored)
WHERE rank <= 10
"""

COLD_START_DROP_SQL = f"""
WITH sides AS ({src.SPLIT_PLAYS_SQL})
SELECT file_name, line_no, user_id, song_id, rating FROM sides t
WHERE side = 'test'
  AND user_id IN (SELECT user_id FROM sides WHERE side = 'train')
  AND song_id IN (SELECT song_id FROM sides WHERE side = 'train')
"""

HEAVY_HITTER_SONGS_SQL = f"""
WITH typed AS (SELECT song_id FROM ({src.TYPED_PLAYS_SQL}) WHERE song_id IS NOT NULL)
SELECT song_id, CAST(count(*) AS BIGINT) AS est_plays FROM typed GROUP BY song_id
HAVING count(*) >= 0.001 * (SELECT count(*) FROM typed)
"""

DAILY_PLAYS_BY_BATCH_DATE_SQL = f"""
SELECT batch_date, CAST(count(*) AS BIGINT) AS plays, CAST(count(rating) AS BIGINT) AS rated_plays,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE epoch_us(landed_at) >
            (batch_date - DATE '1970-01-01') * 86400000000 + 48 * 3600000000) AS BIGINT) AS late_plays
FROM (SELECT *, TRY_CAST(regexp_extract(file_name, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS batch_date
      FROM ({src.TYPED_PLAYS_SQL}))
GROUP BY batch_date
"""
