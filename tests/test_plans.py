"""Plan shape: built-in expressions on the play path, pruned scans, bounded windows."""

import contextlib
import io

import pytest

from encore.plans import catalog, plays, quality, text

PLAY_JOBS = [
    plays.plays_load_counts,
    plays.best_average_user_min_id,
    plays.most_played_songs,
    plays.user_activity_summary,
    plays.top_users_by_average,
    plays.top_users_by_plays,
    plays.rating_split_assignment,
    plays.daily_plays_by_batch_date,
    quality.parser_disagreement,
    quality.line_quality_by_file,
    quality.resent_files,
    text.word_frequencies,
    catalog.label_dictionary,
    catalog.catalog_preview,
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", PLAY_JOBS, ids=[j.__name__ for j in PLAY_JOBS])
def test_no_python_udfs_and_bounded_windows(spark, data_dir, job):
    plan = physical_plan(job(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if "Window" in plan:
        # A window over all rows is only allowed on the k rows a top-k keeps.
        assert "TakeOrderedAndProject" in plan


def test_scans_are_pruned_and_filters_pushed(spark, data_dir):
    df = plays.song_play_counts(spark, f"{data_dir}/sf0.001")
    plan = physical_plan(df)
    assert "ReadSchema: struct<value:string>" in plan or "struct<value:string>" in plan
    assert "PushedFilters: [IsNotNull(value), Not(EqualTo(value,))]" in plan


def test_rated_plays_do_not_read_landed_at(spark, data_dir):
    plan = physical_plan(plays.rated_plays(spark, f"{data_dir}/sf0.001"))
    assert "landed_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
