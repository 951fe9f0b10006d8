"""Songs with common raters, against all pairs."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from encore.operators import similar
from encore.operators.similar import similar_songs


def all_pairs(plays, k, least_common):
    raters = {}
    for user, song in plays:
        if user is not None and song is not None:
            raters.setdefault(song, set()).add(user)
    found = {}
    for song, own in raters.items():
        partners = [(Fraction(len(own & r), len(own | r)), -s, len(own & r)) for s, r in raters.items() if s != song]
        best = sorted((p for p in partners if p[2] >= least_common), reverse=True)[:k]
        found |= {(song, rank): (-s, n, float(share)) for rank, (share, s, n) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("busiest", [0, 1, 4, 8])
def test_equals_all_pairs_whoever_is_counted_apart(spark, busiest):
    random.seed(busiest)
    # Users 0 to 5 rated most songs, so many pairs have no other common rater.
    plays = [(u, s) for u in range(6) for s in range(60) if random.random() < 0.8 - u / 10]
    plays += [(random.randrange(6, 60), random.randrange(70)) for _ in range(250)]
    plays += plays[:50] + [(None, 1), (1, None)]
    rows = similar_songs(spark.createDataFrame(plays, "user_id INT, song_id INT"), k=4, busiest=busiest).collect()
    assert {(r.song_id, r.rank): (r.similar_id, r.common_raters, r.similarity) for r in rows} == all_pairs(plays, 4, 2)
    assert len(rows) == len({(r.song_id, r.rank) for r in rows})


def test_nothing_in_common(spark):
    schema = "user_id INT, song_id INT"
    assert similar_songs(spark.createDataFrame([], schema)).count() == 0
    assert similar_songs(spark.createDataFrame([(1, 1), (1, 2), (2, 3)], schema)).count() == 0


def test_pairs_are_counted_where_they_are_made(spark):
    rated = spark.createDataFrame([(u, s) for u in range(20) for s in range(u % 7 + 2)], "user_id INT, song_id INT")
    songs = rated.groupBy("song_id").agg(F.count("*").alias("raters"), F.lit(0).alias("busy"))
    counts = similar._counted(rated, songs)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Generate inline" in plan and "Exchange" not in plan.split("Generate inline")[0]
    users = lambda song: {u for u in range(20) if song < u % 7 + 2}
    found = {frozenset((r.song_id, r.other_song_id)): r.n for r in counts.collect()}
    assert found == {frozenset((a, b)): len(users(a) & users(b)) for a in range(8) for b in range(a)}
