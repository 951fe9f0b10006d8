"""The play log: landed lines, the typed CSV view and the hand line parser.

Two readings of the same lines exist, and they disagree on dirty input:

* the **typed read** gives every non-empty line one row of INT user, song
  and rating, with NULL for any field that is missing or not a plain
  integer (what a headerless CSV read with a fixed schema gives);
* the **hand parser** keeps lines with exactly three fields once trailing
  commas are removed, and reads a trimmed user and rating from them.

Both are plain column expressions, so Catalyst prunes the unused columns and
the parsing runs inside the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.parsing import csv_fields, hand_fields, split_csv_fields
from encore.sources.layout import spread

PLAY_LINE_COLUMNS = ["file_name", "line_no", "value", "landed_at"]
PLAY_LINES_SCHEMA = "file_name STRING, line_no BIGINT, value STRING, landed_at TIMESTAMP"

# A clean line: 'u,s,r', 'u,s' or 'u,s,' with optionally signed integers and nothing else.
CLEAN_LINE_PATTERN = r"^([+-]?[0-9]+),([+-]?[0-9]+)(,([+-]?[0-9]+)?)?\z"


def read_play_lines(spark: SparkSession, path: str, heavy: bool = False) -> DataFrame:
    """The landed play lines stored as a table (one row per physical line).

    ``heavy=True`` is for jobs with much per-line work (hashing, several
    parses, writes): when the table arrives in fewer splits than the cluster
    has cores it is spread on (file_name, line_no) first.  Light jobs skip
    the extra shuffle.
    """
    lines = spark.read.schema(PLAY_LINES_SCHEMA).parquet(path)
    return spread(lines, ["file_name", "line_no"]) if heavy else lines


def typed_plays(lines: DataFrame, packed: bool = False) -> DataFrame:
    """Typed read: each non-empty line becomes a row with INT user_id, song_id, rating.

    Blank lines give no row; every other line gives exactly one, whether it
    is clean, a header or malformed.

    Catalyst pushes later filters below this projection and inlines the
    parsing into them, so a pipeline that filters on several fields would
    parse each field several times per row.  ``packed=True`` generates the
    three fields as one row, which filters stay above, so a line is split
    and parsed once; it pays off when several fields are filtered on (the
    keyed split), while the default lets column pruning skip fields a job
    never reads.
    """
    nonempty = lines.where(F.col("value") != "")
    if not packed:
        user, song, rating = csv_fields("value")
        return nonempty.withColumns({"user_id": user, "song_id": song, "rating": rating})
    user, song, rating = split_csv_fields("_parts")
    fields = F.struct(user.alias("user_id"), song.alias("song_id"), rating.alias("rating"))
    split = nonempty.withColumn("_parts", F.split("value", ",", -1))
    return split.select("*", F.inline(F.array(fields))).drop("_parts")


def hand_parsed_lines(lines: DataFrame) -> DataFrame:
    """Adds ``eligible`` (three fields after trailing commas go) and the parsed user and rating."""
    eligible, user, rating = hand_fields("value")
    return lines.withColumns({"eligible": eligible, "user_id": user, "rating": rating})


def rated_line_filter(lines: DataFrame) -> DataFrame:
    """Raw lines with exactly three fields once trailing commas are removed, unchanged."""
    eligible, _, _ = hand_fields("value")
    return lines.where(eligible)


def parse_rating_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Eligible lines parsed into (user_id, rating); the song field is never read.

    ``on_error="drop"`` leaves out eligible lines whose user or rating does not
    parse (see :func:`unparsable_rating_lines` for them); ``"fail"`` makes the
    job raise on the first such line.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    parsed = hand_parsed_lines(lines).where(F.col("eligible"))
    ok = F.col("user_id").isNotNull() & F.col("rating").isNotNull()
    if on_error == "fail":
        message = F.concat(
            F.lit("unparsable rating line "),
            F.coalesce(F.col("file_name"), F.lit("?")) if "file_name" in lines.columns else F.lit("?"),
            F.lit(": "),
            F.col("value"),
        )
        guard = F.when(~ok, F.raise_error(message)).otherwise(F.lit(True))
        return parsed.where(guard).drop("eligible")
    return parsed.where(ok).drop("eligible")


def unparsable_rating_lines(lines: DataFrame) -> DataFrame:
    """Eligible lines the hand parser cannot read (the side output of ``parse_rating_lines``)."""
    parsed = hand_parsed_lines(lines).where(F.col("eligible"))
    bad = F.col("user_id").isNull() | F.col("rating").isNull()
    return parsed.where(bad).drop("eligible", "user_id", "rating")


def classify_play_lines(lines: DataFrame) -> DataFrame:
    """Ingest rules: adds ``clean`` (boolean), ``reason`` and the typed fields of clean lines.

    A clean line is 'u,s,r', 'u,s' or 'u,s,' with u, s and r optionally signed
    decimal integers within 32 bits and nothing else.  Every other line gets a
    reason and goes to quarantine; each line lands in exactly one of the two.
    """
    v = F.col("value")
    shaped = v.rlike(CLEAN_LINE_PATTERN)
    parts = F.split(v, ",", -1)
    # On a line of the clean shape every field is a digit string, so a cast
    # only fails (NULL) when the number does not fit in 32 bits.
    user = F.get(parts, 0).try_cast("int")
    song = F.get(parts, 1).try_cast("int")
    rating_text = F.coalesce(F.get(parts, 2), F.lit(""))
    rating = rating_text.try_cast("int")
    in_range = user.isNotNull() & song.isNotNull() & ((rating_text == "") | rating.isNotNull())
    clean = shaped & in_range
    field_count = F.size(F.split(v, ",", -1))
    reason = (
        F.when(clean, F.lit(None).cast("string"))
        .when(v == "", "blank")
        .when(F.lower(v).rlike(r'^\s*"?userid"?\s*,'), "header")
        .when(v.contains("|"), "glued_records")
        .when(shaped, "out_of_range")
        .when(v.contains('"'), "quoted")
        .when(v.rlike(r"^\s|\s$|\s,|,\s"), "padded")
        .when(field_count < 2, "missing_fields")
        .when(field_count > 3, "extra_fields")
        .otherwise("not_integer")
    )
    return lines.withColumns(
        {
            "clean": clean,
            "reason": reason,
            "user_id": F.when(clean, user),
            "song_id": F.when(clean, song),
            "rating": F.when(clean & (rating_text != ""), rating),
        }
    )


# ---------------------------------------------------------------------------
# The same readings stated in DuckDB SQL over a ``play_lines`` view.  Jobs'
# equivalent queries build on these; tests compare the Spark jobs with them.
# ---------------------------------------------------------------------------


def _sql_int(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


def _sql_unquote(text: str) -> str:
    return f"""regexp_replace({text}, '^"(.*)"$', '\\1')"""


def _sql_trim(text: str) -> str:
    return f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"


# Typed read: every non-empty line one row of INT user_id, song_id, rating.
TYPED_PLAYS_SQL = f"""
SELECT file_name, line_no, value, landed_at,
       {_sql_int('u')} AS user_id, {_sql_int('s')} AS song_id, {_sql_int('r')} AS rating
FROM (SELECT *, {_sql_unquote('f[1]')} AS u, {_sql_unquote('f[2]')} AS s, {_sql_unquote('f[3]')} AS r
      FROM (SELECT *, string_split(value, ',') AS f FROM play_lines WHERE value <> ''))
"""

# Hand parser: eligibility (three fields after trailing commas) and trimmed user and rating.
HAND_PARSED_SQL = f"""
SELECT file_name, line_no, value, landed_at, len(f) = 3 AS eligible,
       {_sql_int('u')} AS user_id, {_sql_int('r')} AS rating
FROM (SELECT *, {_sql_trim('f[1]')} AS u, {_sql_trim('f[3]')} AS r
      FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM play_lines))
"""

# Hand-parsed ratings: eligible lines whose user and rating both parse.
PARSED_RATINGS_SQL = f"""
SELECT file_name, line_no, user_id, rating FROM ({HAND_PARSED_SQL})
WHERE eligible AND user_id IS NOT NULL AND rating IS NOT NULL
"""

# Ingest rules: clean lines 'u,s,r', 'u,s' or 'u,s,' with 32-bit integers.
CLEAN_PLAYS_SQL = """
SELECT file_name, line_no, value, landed_at,
       TRY_CAST(u AS INTEGER) AS user_id, TRY_CAST(s AS INTEGER) AS song_id,
       CASE WHEN r <> '' THEN TRY_CAST(r AS INTEGER) END AS rating
FROM (SELECT *,
             regexp_extract(value, '^([+-]?[0-9]+),([+-]?[0-9]+)(,([+-]?[0-9]+)?)?$', 1) AS u,
             regexp_extract(value, '^([+-]?[0-9]+),([+-]?[0-9]+)(,([+-]?[0-9]+)?)?$', 2) AS s,
             regexp_extract(value, '^([+-]?[0-9]+),([+-]?[0-9]+)(,([+-]?[0-9]+)?)?$', 4) AS r
      FROM play_lines
      WHERE regexp_full_match(value, '([+-]?[0-9]+),([+-]?[0-9]+)(,([+-]?[0-9]+)?)?'))
WHERE TRY_CAST(u AS INTEGER) IS NOT NULL AND TRY_CAST(s AS INTEGER) IS NOT NULL
  AND (r = '' OR TRY_CAST(r AS INTEGER) IS NOT NULL)
"""

# Rated typed plays with user and song, with the md5 bucket and side of the keyed split.
SPLIT_PLAYS_SQL = f"""
SELECT file_name, line_no, user_id, song_id, rating, bucket,
       CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS side
FROM (SELECT *, CAST(CAST(('0x' || substr(md5(concat_ws(':', 42, user_id, song_id)), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket
      FROM ({TYPED_PLAYS_SQL})
      WHERE rating IS NOT NULL AND user_id IS NOT NULL AND song_id IS NOT NULL)
"""
