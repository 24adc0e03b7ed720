"""Pipeline that turns raw documents into packed training sequences using the ``starsift.llm`` operators.

Each stage consumes the full output of the previous stage, and its result is materialized to Parquet and read back. All
stages except the last preserve their input columns, regardless of name. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from starsift.llm.jaccard_join import drop_near_duplicates
from starsift.llm.line_dedup import drop_common_lines
from starsift.llm.mixing import mix_sources
from starsift.llm.packing import assemble_sequences, pack_documents
from starsift.llm.quality import filter_quality_documents
from starsift.llm.queries import read_corpus_table
from starsift.llm.rows import store
from starsift.session import build_session
from starsift.sources.scratch import temporary_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, which are calibrated per language on the ``labels`` table.

    Null, empty and short texts are dropped. Duplicate rows get the same result, and a null language forms its own
    group. Very long texts are evaluated in full. Empty input produces empty output.
    """
    return filter_quality_documents(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more rows, and recompute ``n_chars`` if that column exists.

    All rows are kept, even if their text becomes empty. A null text stays null and has a null length. Very long texts
    are processed in full. Empty input produces empty output.
    """
    cleaned = drop_common_lines(docs)
    return (
        cleaned.withColumn("n_chars", char_length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of exact or near duplicates.

    Rows with no words are always kept. Very long texts are compared in full. Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that sources approach their target weights.

    A null source forms its own group. Very long texts are never split. Empty input produces empty output.
    """
    return mix_sources(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each piece and its token ids to a sequence.

    A null text is treated as empty. Very long texts are split into sequence-length pieces. Empty input yields no rows.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage's input and intermediate tables are released once its output is materialized.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_tables() as temp_tables:
            temp_tables.append(docs)
            docs = store(stage(spark, docs, sf_dir))
            temp_tables.remove(docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
