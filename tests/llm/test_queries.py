"""Test the corpus queries against reference SQL or invariants on the supplied, edge-case and empty datasets."""

import math
import os
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

from starsift.llm import queries, queries_sql
from starsift.llm.tokenizing import DEFAULT_TOKENIZER
from tests.llm.corpora import ascii_lower, read_rows, run_sql, split_words
from tests.support import assert_tables_equal

EXPECTED_SQL = {
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
    queries.license_labels: queries_sql.LICENSE_PHRASES,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.source_mix: queries_sql.SOURCE_SIZES,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.quality_verdicts: queries_sql.QUALITY_SIGNALS,
}
QUERIES_WITHOUT_SQL = (
    queries.packed_pieces,
    queries.language_model_scores,
    queries.balanced_shards,
)

# Each case is (dataset fixture, broadcast threshold). A threshold of -1 forces every lookup onto its large-data path.
CASES = {
    "supplied": ("data_dir", "10MB"),
    "awkward": ("awkward_corpus", "-1"),
    "empty": ("empty_corpus", "10MB"),
}


@pytest.fixture(scope="module", params=CASES)
def case(request):
    return CASES[request.param]


@pytest.fixture(scope="module")
def folder(request, case):
    return request.getfixturevalue(case[0])


@pytest.fixture(scope="module")
def result_of(spark, case, folder):
    """Yield a function that returns a query's result. Queries run concurrently because each leaves most cores idle."""

    def run_query(query):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", case[1])
        return query(session, folder).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(run_query, query)
            for query in (*EXPECTED_SQL, *QUERIES_WITHOUT_SQL)
        }
        yield lambda query: futures[query].result()


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(result_of, folder, query):
    expected = run_sql(EXPECTED_SQL[query], folder)
    assert_tables_equal(result_of(query).select(range(expected.num_columns)), expected)


def test_packed_pieces_match_tokenizer_output_and_fill_sequences(result_of, folder):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    expected = []
    for doc in read_rows(folder):
        ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    pieces = result_of(queries.packed_pieces).sort_by("offset").to_pylist()
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)

    sequence_lengths = Counter()
    for piece in pieces:
        assert (
            piece["offset"]
            == sequence_lengths[piece["sequence_id"]]
            <= 4096 - piece["length"]
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert len(sequence_lengths) == math.ceil(sequence_lengths.total() / 4096)


def test_base_scores_match_smoothed_unigram_model(result_of, folder):
    tokens = {
        doc["doc_id"]: [*split_words(ascii_lower(doc["text"])), None]
        for doc in read_rows(folder)
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in tokens}
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens.items()
        if not held_out[doc_id]
        for token in doc_tokens
    )
    n = counts.total()
    scores = result_of(queries.language_model_scores).to_pylist()
    assert sorted(row["doc_id"] for row in scores) == sorted(tokens)
    for row in scores:
        doc_tokens = tokens[row["doc_id"]]
        assert tuple(row.values())[1:5] == (
            held_out[row["doc_id"]],
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
            n,
        )
        expected_score = sum(
            math.log10((counts[token] + 0.5) / (n + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        assert row["base_score"] == pytest.approx(expected_score)
        assert -math.inf < row["score"] < 0


def test_shards_are_balanced_and_colocate_identical_texts(result_of, folder):
    texts = {doc["doc_id"]: (doc["text"] or "").encode() for doc in read_rows(folder)}
    rows = result_of(queries.balanced_shards).sort_by("slot").to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    next_slot = Counter()
    shard_sizes = Counter()
    group_sizes = Counter()
    shard_by_text = {}
    for row in rows:
        text = texts[row["doc_id"]]
        shard = shard_by_text.setdefault(text, row["shard"])
        assert tuple(row.values())[1:] == (
            len(text) + 16,
            zlib.crc32(text),
            "bytes",
            shard,
            next_slot[shard],
            None,
        )
        next_slot[shard] += 1
        shard_sizes[shard] += row["size"]
        group_sizes[text] += row["size"]
    assert sorted(shard_sizes) == list(range(min(40, len(group_sizes))))
    assert all(
        size <= shard_sizes.total() / 40 + max(group_sizes.values())
        for size in shard_sizes.values()
    )
