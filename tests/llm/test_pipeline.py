from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from starsift.llm.rows import store
from tests.llm.corpora import make_docs_df, read_rows
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def stages(spark, awkward_corpus):
    """Return the input, with a duplicate row and null IDs added, and each stage's output, keyed by name."""
    rows = [tuple(row.values()) for row in read_rows(awkward_corpus)]
    tables = {
        "input": make_docs_df(
            spark, [*rows, rows[9], (None, *rows[8][1:]), (None,) * 5], DOCUMENTS_SCHEMA
        )
    }
    docs = tables["input"]
    for name, stage in corpus_pipeline.STAGES:
        docs = tables[name] = store(stage(spark, docs, awkward_corpus))
    return tables


def count_doc_ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_all_stages_except_last_preserve_schema(stages):
    assert [df.dtypes == stages["input"].dtypes for df in stages.values()] == [
        True
    ] * 5 + [False]


def test_quality_rules_drop_low_quality_documents_and_keep_clean_ones(stages):
    kept_ids = count_doc_ids(stages["quality_rules"])
    assert set(range(300)) <= set(kept_ids)
    assert set(kept_ids).isdisjoint([*range(300, 320), *range(324, 336)])


def test_line_dedup_removes_footer_and_updates_n_chars(stages):
    assert count_doc_ids(stages["line_dedup"]) == count_doc_ids(stages["quality_rules"])
    for row in stages["line_dedup"].collect():
        assert "footer" not in row.text.lower() and row.n_chars == len(row.text)


def test_jaccard_join_removes_duplicates_and_keeps_originals(stages):
    assert count_doc_ids(stages["jaccard_join"]) == Counter([*range(300), 2**63 - 1])


def test_packs_every_copy_sampled_by_source_mix(stages):
    copy_counts = count_doc_ids(stages["source_mix"])
    assert set(copy_counts) < set(count_doc_ids(stages["jaccard_join"])) and set(
        copy_counts.values()
    ) == {1, 2}
    assert count_doc_ids(stages["packing"].filter("piece = 0")) == copy_counts


def test_run_on_empty_corpus_returns_no_sequences_and_cleans_up_intermediate_tables(
    spark, empty_corpus
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(checkpoint_dir.glob("starsift-*/table-*"))
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
    assert len(set(checkpoint_dir.glob("starsift-*/table-*")) - existing_tables) == 1
    assert Path(empty_corpus, "documents.parquet").exists()


def test_end_to_end_run_matches_stage_by_stage_output(spark, awkward_corpus, stages):
    """The extra rows in ``stages`` are duplicates or empty, so they are dropped before source mixing."""
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, awkward_corpus)
    ) == collect_sorted_rows(stages["packing"])


def test_line_dedup_does_not_add_n_chars_when_absent(spark, awkward_corpus):
    docs = make_docs_df(spark, [(1, "text")])
    assert (
        corpus_pipeline.remove_common_lines(spark, docs, awkward_corpus).dtypes
        == docs.dtypes
    )
