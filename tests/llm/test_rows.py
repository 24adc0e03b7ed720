import pytest

from starsift.llm import rows
from starsift.llm.rows import spread, store
from starsift.sources.sizes import estimate_size_bytes
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def one_file(spark):
    ids_df = spark.range(4000, numPartitions=1)
    return store(
        ids_df.selectExpr(
            "id % 2 AS doc_id", "IF(id % 3 = 0, NULL, md5(string(id))) AS text"
        )
    )


def test_repartitions_single_file_table_evenly_across_cores(
    spark, monkeypatch, one_file
):
    monkeypatch.setattr(rows, "MIN_TASK_BYTES", 1)
    repartitioned = spread(one_file)
    sizes = [
        row["count"]
        for row in repartitioned.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        len(sizes) == spark.sparkContext.defaultParallelism
        and max(sizes) - min(sizes) <= 1
    )
    assert collect_sorted_rows(repartitioned) == collect_sorted_rows(one_file)


def test_skips_repartition_for_tiny_large_and_multi_file_tables(
    spark, monkeypatch, one_file
):
    assert spread(one_file) is one_file
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(rows, "MIN_TASK_BYTES", 1)
    multi_file_df = store(one_file.repartition(n_cores))
    assert spread(multi_file_df) is multi_file_df
    monkeypatch.setattr(
        rows, "MAX_TASK_BYTES", estimate_size_bytes(one_file) // (2 * n_cores)
    )
    assert spread(one_file) is one_file
