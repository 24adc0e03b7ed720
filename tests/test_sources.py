import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest

from starsift.session import settings
from starsift.sources import delimited, files, replay, snapshots
from starsift.sources.incremental import IncrementalTable
from starsift.sources.scratch import materialize, release, get_shared_folder
from starsift.sources.tables import LINES_SCHEMA
from tests.datasets import EDGE_CASE_RATING_LINES
from tests.support import make_df, collect_sorted_rows


def test_lines_round_trip_preserves_content_and_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "LINES_PER_FILE", 5)
    lines_df = make_df(
        spark, list(enumerate(EDGE_CASE_RATING_LINES))[::-1], LINES_SCHEMA
    )
    reloaded_df = delimited.read_lines(
        spark, replay.export_lines(lines_df, str(tmp_path), ordered=True)
    )
    assert [
        row.line for row in reloaded_df.orderBy("position").collect()
    ] == EDGE_CASE_RATING_LINES


def test_deduplication_keeps_last_line_across_file_splits_and_compressed_files(
    spark, tmp_path
):
    (tmp_path / "a.dat").write_text(
        "".join(f"{i % 2}::Take {i}::Drama\r\n" for i in range(400))
    )
    (tmp_path / "b.dat.gz").write_bytes(gzip.compress(b"1::Final"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        movies = delimited.get_latest_valid_movies(
            delimited.parse_movie_lines(delimited.read_lines(spark, str(tmp_path)))
        )
        assert collect_sorted_rows(movies) == [
            (0, "Take 398", "Drama", 200),
            (1, "Final", None, 201),
        ]


def test_batches_contain_every_row_exactly_once_in_order(spark):
    numbers = [-(2**63), -1, 0, 0, 7, 2**63 - 1]
    batches = replay.split_into_batches(
        make_df(spark, [(n,) for n in numbers], "n bigint"), "n", 3
    )
    assert [n for batch in batches for (n,) in collect_sorted_rows(batch)] == numbers


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_only_materialized_tables_are_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(spark.range(3))
    paths = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (external_df, materialized_df)
    ]
    release(external_df, materialized_df)
    assert [path.exists() for path in paths] == [True, False]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_publish_replaces_output_and_keeps_old_versions_and_unrelated_files(
    spark, tmp_path
):
    path = str(tmp_path)
    (tmp_path / "notes.txt").write_text("keep me")
    first_snapshot = snapshots.publish(spark, path, numbers=spark.range(2))
    snapshots.publish(spark, path, numbers=spark.range(0))
    assert snapshots.open_snapshot(spark, path).table("numbers").count() == 0
    assert (
        snapshots.open_snapshot(spark, path, first_snapshot.version)
        .table("numbers")
        .count()
        == 2
    )
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_interrupted_run_publishes_no_snapshot(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(InterruptedError), snapshots.publishing(
        spark, path
    ) as pending_snapshot:
        pending_snapshot.write(numbers=spark.range(5))
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        snapshots.open_snapshot(spark, path)


def test_stage_reruns_only_when_inputs_change(spark, tmp_path):
    runs = []
    for inputs in (["a", 1], ["a", 1], ["a", 2]):
        snapshots.run_stage(spark, str(tmp_path), inputs, runs.append)
    assert len(runs) == 2


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.dat").write_text("1")
    original_fingerprint = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "a.dat").write_text("12")
    assert files.fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_incremental_table_add_is_idempotent_across_compaction(spark, tmp_path):
    schema = "key string, n bigint"
    table = IncrementalTable(
        spark, str(tmp_path), schema, ["key"], {"n": "sum(n)"}, compact_after=2
    )
    assert table.read().isEmpty()
    for initial_value in (100, 999):
        table.seed(
            make_df(spark, [("a", initial_value), ("untouched", initial_value)], schema)
        )
    for batch_id in (1, 1, 2, 2, 3):
        table.add(make_df(spark, [("a", batch_id), ("b", 1)], schema), batch_id)
    assert collect_sorted_rows(table.read()) == [
        ("a", 106),
        ("b", 3),
        ("untouched", 100),
    ]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_retried_change_replaces_previous_attempt(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), "id bigint")
    for attempt in range(6):
        table.add(spark.range(attempt, attempt + 1), number=1)
        assert collect_sorted_rows(table.read()) == [(attempt,)]


@pytest.mark.parametrize(
    "options",
    [{}, {"partition_by": "id % 2"}, {"keys": ["id"], "merge": {"n": "sum(n)"}}],
)
def test_small_changes_are_compacted_without_rewriting_large_base(
    spark, tmp_path, options
):
    table = IncrementalTable(
        spark, str(tmp_path), "id bigint, n bigint", compact_after=2, **options
    )
    table.seed(spark.range(100, 10_100).selectExpr("id", "1L AS n"))
    for row_id in range(1, 10):
        table.add(make_df(spark, [(row_id, 2)], "id bigint, n bigint"))
    assert collect_sorted_rows(table.read().groupBy("n").count()) == [
        (1, 10_000),
        (2, 9),
    ]
    assert table.read(before=9).count() == 10_008
    assert len({path.partition("/rows/")[0] for path in table.read().inputFiles()}) == 3
    assert len(snapshots.list_versions(spark, f"{tmp_path}/base")) == 1


def test_overlapping_config_overrides_are_reverted_only_after_last_exit(spark):
    conf_key = "spark.starsift.example"
    first_override = settings(spark, {conf_key: "on"})
    second_override = settings(spark, {conf_key: "on"})
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(conf_key, None) == "on"
    assert spark.conf.get(conf_key, None) is None


def test_read_includes_changes_written_before_table_was_partitioned(spark, tmp_path):
    IncrementalTable(spark, str(tmp_path), "id bigint").add(spark.range(1, 2))
    table = IncrementalTable(spark, str(tmp_path), "id bigint", partition_by="id")
    table.add(spark.range(3))
    assert collect_sorted_rows(table.read(partitions={1})) == [(1,), (1,)]
