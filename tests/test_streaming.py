"""Test streaming jobs under crashes, duplicate delivery and varying batch sizes."""

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unix_micros
from starsift.queries import streams_sql
from starsift.queries.modeling import fit_and_save_model
from starsift.sources.incremental import IncrementalTable
from starsift.sources.replay import split_into_batches
from starsift.sources.tables import FEED_SCHEMA, read_table
from starsift.streaming.feed import read_events
from starsift.streaming.ingest import RatingFileIngest
from starsift.streaming.scoring import ErrorMonitor, ScoredEvents, UserEffects
from starsift.streaming.statistics import (
    DailyRatings,
    LatestRatings,
    MovieStats,
    WeeklyTopMovies,
)
from tests.datasets import SECONDS_PER_DAY, FEED_START
from tests.support import (
    assert_tables_equal,
    make_df,
    make_movies_df,
    collect_sorted_rows,
    run_sql,
)

JOBS = {
    MovieStats: (["history"], streams_sql.MOVIE_STATS),
    DailyRatings: ([], streams_sql.DAILY_RATINGS),
    WeeklyTopMovies: (["movies"], streams_sql.WEEKLY_CHARTS),
    LatestRatings: ([], streams_sql.CURRENT_RATINGS),
    UserEffects: (["history"], streams_sql.USER_EFFECTS),
    ScoredEvents: (["model_path", "movies"], streams_sql.SCORED_EVENTS),
    ErrorMonitor: (["model_path", "movies"], streams_sql.DAILY_ERRORS),
}


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return {
        "history": read_table(spark, awkward_dir, "ratings"),
        "movies": read_table(spark, awkward_dir, "movies"),
        "model_path": fit_and_save_model(spark, awkward_dir),
    }


def split_feed_into_batches(spark, data_dir):
    return split_into_batches(
        read_table(spark, data_dir, "rating_feed"), unix_micros("received_at"), 3
    )


def append_events(events_df, landing_dir):
    events_df.coalesce(1).write.mode("append").parquet(str(landing_dir))


@pytest.mark.parametrize("job_type", JOBS)
def test_processes_events_exactly_once_after_crash_and_late_files(
    spark, awkward_dir, inputs, tmp_path, job_type
):
    required_inputs, expected_sql = JOBS[job_type]
    landing_dir = str(tmp_path / "landing")
    first_batch, second_batch, third_batch = reversed(
        split_feed_into_batches(spark, awkward_dir)
    )

    def create_job():
        return job_type(
            spark,
            str(tmp_path / "output"),
            **{name: inputs[name] for name in required_inputs},
        )

    def store_and_crash(batch_df, batch_id):
        job_type.store(job, batch_df, batch_id)
        raise InterruptedError

    append_events(first_batch, landing_dir)
    job = create_job()
    with patch.object(job, "store", store_and_crash), pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        job.start(read_events(spark, landing_dir)).awaitTermination()

    append_events(second_batch, landing_dir)
    append_events(third_batch.union(second_batch).union(first_batch), landing_dir)
    job = create_job()
    job.start(read_events(spark, landing_dir, files_per_batch=1)).awaitTermination()
    assert_tables_equal(job.result().toArrow(), run_sql(expected_sql, awkward_dir))
    assert not (tmp_path / "output" / "checkpoint" / "state").exists()


def test_deduplication_reads_seen_ids_only_for_batch_dates(spark, tmp_path):
    feed_df = make_df(
        spark,
        [(day, 1, 1, 4.0, 0, FEED_START + timedelta(day)) for day in range(5)],
        FEED_SCHEMA,
    )
    job = LatestRatings(spark, str(tmp_path / "output"))
    original_read = IncrementalTable.read
    ids_read = []

    def read_spy(table, **options):
        ids_read.append(
            collect_sorted_rows(original_read(table, **options).select("event_id"))
        )
        return original_read(table, **options)

    with patch.object(IncrementalTable, "read", read_spy):
        for batch_df in (feed_df, feed_df.filter("event_id IN (0, 3)")):
            append_events(batch_df, tmp_path / "landing")
            job.start(read_events(spark, str(tmp_path / "landing"))).awaitTermination()
    assert ids_read == [[], [(0,), (3,)]]


@pytest.mark.parametrize(
    "job_type, table",
    [(DailyRatings, "daily_raters"), (WeeklyTopMovies, "weekly_totals")],
)
def test_aggregate_reads_are_pruned_to_batch_days_or_weeks(
    spark, tmp_path, job_type, table
):
    times = [FEED_START + timedelta(weeks=week) for week in (0, 1, 2, 3, 1)]
    feed_df = make_df(
        spark,
        [(i, i, 1, 4.0, int(time.timestamp()), time) for i, time in enumerate(times)],
        FEED_SCHEMA,
    )
    job_kwargs = {name: make_movies_df(spark, []) for name in JOBS[job_type][0]}
    job = job_type(spark, str(tmp_path / "output"), **job_kwargs)
    original_read = IncrementalTable.read
    row_counts = []

    def read_spy(incremental_table, **options):
        df = original_read(incremental_table, **options)
        if files := [file for file in df.inputFiles() if f"/{table}/" in file]:
            row_counts.append(spark.read.parquet(*files).count())
        return df

    with patch.object(IncrementalTable, "read", read_spy):
        for batch_df in (
            feed_df.filter("event_id < 4"),
            feed_df.filter("event_id = 4"),
        ):
            append_events(batch_df, tmp_path / "landing")
            job.start(read_events(spark, str(tmp_path / "landing"))).awaitTermination()
    assert row_counts == [4, 2]
    assert collect_sorted_rows(job.result().select("n")) == [(1,), (1,), (1,), (2,)]


def test_late_events_across_many_weeks_write_few_files_and_merge_with_on_time_events(
    spark, tmp_path
):
    now = int(FEED_START.timestamp())
    one_year_later = FEED_START + timedelta(365)
    times = [now - 7 * SECONDS_PER_DAY * weeks for weeks in range(300)] + [
        -40 * SECONDS_PER_DAY
    ]
    first_batch = [(i, i, 1, 4.0, ts, FEED_START) for i, ts in enumerate(times)]
    second_batch = [
        (1000 + i, i, 1, 2.0, ts, one_year_later) for i, ts in enumerate(times)
    ]
    job = WeeklyTopMovies(spark, str(tmp_path / "output"), make_movies_df(spark, []))
    rankings_df = job.backfill(
        make_df(spark, first_batch + second_batch, FEED_SCHEMA),
        str(tmp_path / "landing"),
        n_deliveries=2,
    )
    assert collect_sorted_rows(rankings_df.select("place", "n", "avg_rating")) == [
        (1, 2, 3.0)
    ] * len(times)
    assert len(list(tmp_path.glob("output/*_totals/**/*.parquet"))) < 20


def test_lateness_is_evaluated_per_event(spark, tmp_path):
    now = int(FEED_START.timestamp())
    cutoff = now - 7 * SECONDS_PER_DAY
    events = [
        (4.0, now + 400 * SECONDS_PER_DAY),
        (4.0, now),
        (2.0, cutoff),
        (4.0, cutoff - 1),
        (4.0, None),
        (None, now),
    ]
    feed_df = make_df(
        spark,
        [(i, i, 1, *event, FEED_START) for i, event in enumerate(events)] * 2,
        FEED_SCHEMA,
    )
    job = DailyRatings(spark, str(tmp_path / "output"))
    daily_df = job.backfill(feed_df, str(tmp_path / "landing"), n_deliveries=1)
    assert collect_sorted_rows(daily_df) == [
        (FEED_START.date() - timedelta(7), 1, 1, 2.0),
        (FEED_START.date(), 1, 1, 4.0),
    ]
    reasons = collect_sorted_rows(job.rejected().select("event_id", "reason"))
    assert reasons == [
        (0, "future_time"),
        (3, "too_late"),
        (4, "no_time"),
        (5, "bad_rating"),
    ]


def test_running_job_handles_out_of_order_files(spark, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = LatestRatings(spark, str(tmp_path / "output"))
    query = job.start(read_events(spark, str(landing_dir)), interval="100 milliseconds")
    try:
        for batch_df in reversed(split_feed_into_batches(spark, awkward_dir)):
            append_events(batch_df, landing_dir)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_tables_equal(
        job.result().toArrow(), run_sql(streams_sql.CURRENT_RATINGS, awkward_dir)
    )


def test_each_input_line_is_loaded_or_quarantined_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # These files, including the malformed lines, are synthetic test data.
    files = {
        "a.dat": "1::2::3::0\n1::2::3::0\nbroken\n",
        "b.dat": "1::2::3::0\n1::2::9::0\n",
        "c.dat": "",
    }
    for name, content in files.items():
        (landing_dir / name).write_text(content)
        job = RatingFileIngest(spark, str(tmp_path / "output"))
        for query in job.start(str(landing_dir)):
            query.awaitTermination()
    assert collect_sorted_rows(job.result()) == [(1, 2, 3.0, 0, 1970)] * 3
    assert collect_sorted_rows(job.rejected().select("line", "status")) == [
        ("1::2::9::0", "bad_rating"),
        ("broken", "bad_shape"),
    ]
