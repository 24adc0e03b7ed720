"""Predefined corpus queries. Each applies one operator, with default settings, to a whole table in ``data_dir``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html). Results contain digests in place of texts or tokens.
"""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.expressions import named_exprs
from starsift.llm import mixing, quality, sharding, warc
from starsift.llm.alignment import COUNT_COLUMNS, align_tokens, score_links
from starsift.llm.jaccard_join import find_similarity_components
from starsift.llm.licenses import LicenseScan
from starsift.llm.line_dedup import dedup_lines
from starsift.llm.packing import SEQUENCE_LENGTH, place_pieces
from starsift.llm.rows import store
from starsift.llm.suffix_tree import score_corpus
from starsift.llm.tokenizing import tokenize
from starsift.llm.top_k import quantize, find_top_inner_products
from starsift.sources.outputs import new_output_path
from starsift.sources.tables import table_path

IS_QUERY = "vec_id % 50 = 0"
HELD_OUT = "(crc32(string(doc_id)) % 5 = 1) IS TRUE"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, and return each document's line counts and cleaned text digest."""
    cleaned = dedup_lines(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        *named_exprs(kept_sha256="sha2(coalesce(text, ''), 256)"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's explicit license mentions, and all its license labels including matched notices."""
    return (
        LicenseScan(read_corpus_table(spark, data_dir))
        .summary()
        .select(
            "doc_id",
            "n_words",
            *named_exprs(
                n_base="bigint(size(phrases))",
                first_word="array_min(phrases.start)",
                last_word="array_max(phrases.start)",
                base_labels="array_join(sort_array(array_distinct(phrases.label)), ',')",
                labels="array_join(labels, ',')",
            ),
            "score",
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, by inner product after quantization."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return find_top_inner_products(vectors.filter(IS_QUERY), vectors)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, at a Jaccard similarity threshold of 0.8 on 5-word shingles."""
    return find_similarity_components(read_corpus_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix of 150% of the corpus, cycling source weights 5, 2, 1."""
    sized_docs = store(
        mixing.with_sizes(read_corpus_table(spark, data_dir)).drop("row")
    )
    sampled = mixing.sample_copy_counts(sized_docs, mixing.plan_mix(sized_docs))
    return sampled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *named_exprs(taken="size * n_copies"),
        "n_copies",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, with revisit records for duplicate payloads, and return the pages read back.

    Gaps reported by the reader are published alongside the result. A page that cannot be read back is an error.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = new_output_path(spark, "page-archives")
    warc.write_archives(pages, archive_dir)
    audit = warc.audit_archives(
        spark, archive_dir, new_output_path(spark, "page-archive-audit"), pages.count()
    )
    return audit.table("pages").drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokenized documents into 4096-token sequences, and return each piece's sequence and offset."""
    return place_pieces(
        tokenize(read_corpus_table(spark, data_dir), SEQUENCE_LENGTH).drop("ids"),
        SEQUENCE_LENGTH,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, and whether it passes the rules calibrated on its language's labels."""
    measured = store(quality.measure(read_corpus_table(spark, data_dir)).drop("row"))
    evaluated = quality.apply_quality_rules(
        measured,
        quality.calibrate_cutoffs(
            measured, read_corpus_table(spark, data_dir, "labels")
        ),
    )
    signals = [
        f"signals.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    return evaluated.select(
        "doc_id",
        *signals,
        "base_failed",
        "kept",
        *named_exprs(broken_rules="concat_ws(',', broken_rules)"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under suffix tree and unigram models trained on 80% of the corpus."""
    scores = score_corpus(
        read_corpus_table(spark, data_dir), learn_from=f"NOT ({HELD_OUT})"
    )
    stat_columns = [
        *named_exprs(held_out=f"({HELD_OUT})"),
        "n_tokens",
        "n_known",
        "train_tokens",
    ]
    return scores.select("doc_id", *stat_columns, "base_score", "score", "mean_depth")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, colocating identical texts."""
    metadata_columns = named_exprs(
        size=f"bigint({sharding.RECORD_SIZE_SQL})",
        text_crc32="crc32(coalesce(text, ''))",
        text_key=sharding.TEXT_DIGEST_SQL,
    )
    doc_metadata = read_corpus_table(spark, data_dir).select(
        "doc_id", *metadata_columns
    )
    assigned = sharding.assign_shards(doc_metadata, group="text_key", size="size")
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens from two tokenizers into groups, and score its links by corpus frequency."""
    aligned = align_tokens(read_corpus_table(spark, data_dir), ["groups", "links"])
    with_digests = aligned.select(
        "doc_id",
        *COUNT_COLUMNS,
        "links",
        *named_exprs(groups_sha256="IF(n_a = 0, '', sha2(groups, 256))"),
    )
    return score_links(with_digests).select(
        "doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )
