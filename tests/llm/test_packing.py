import math
import os
import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import packing, tokenizing
from starsift.llm.packing import (
    assemble_sequences,
    find_best_fit_combination,
    pack_documents,
    place_pieces,
    plan_sequences,
)
from starsift.session import settings as session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_edge_case_rows,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"aJZ.,'!*1 \n\t\x85\xa0\x1cÉßЙΣİ東\N{COMBINING CARON}",
    "'S",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def read_tokenizer_definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_token_ids(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_definition(tokenizing.DEFAULT_TOKENIZER))


@pytest.mark.parametrize(
    "name, word_by_word",
    [(tokenizing.DEFAULT_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_word_cache_does_not_change_token_ids(monkeypatch, name, word_by_word):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 1500)
    rng = random.Random(1)
    encoder = tokenizing.Encoder(read_tokenizer_definition(name))
    reference = Tokenizer.from_str(read_tokenizer_definition(name))
    assert encoder.word_by_word == word_by_word
    random_batches = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(20))) for _ in range(500)]
        for _ in range(8)
    ]
    for texts in ([""], EDGE_CASE_TEXTS[1:], *random_batches):
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            encode_token_ids(reference, text) for text in texts
        ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(pieces=st.lists(st.integers(1, 30), min_size=1, max_size=9).map(sorted))
def test_best_fit_is_optimal_among_combinations_with_longest_piece(pieces):
    best_fit = find_best_fit_combination(sorted(set(pieces)), Counter(pieces), 30)
    totals = {
        pieces[-1] + sum(subset)
        for n in range(len(pieces))
        for subset in combinations(pieces[:-1], n)
    }
    assert best_fit <= Counter(pieces)
    assert sum(best_fit.elements()) == max(total for total in totals if total <= 30)


def test_minimum_slack_needs_fewer_sequences_than_best_fit_decreasing():
    """Best-fit decreasing would pack 5 with 4 and then need two more sequences."""
    assert sum(n for _, n in plan_sequences(Counter([5, 4, 3, 3, 3, 2]), 10)) == 2


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    histogram = {
        length: int(1e9 * math.exp(-length / 150)) + length % 7
        for length in range(1, 513)
    }
    plan = list(plan_sequences(histogram, 512))
    packed_counts = sum(
        (
            Counter({length: n * repeats for length, n in pattern.items()})
            for pattern, repeats in plan
        ),
        Counter(),
    )
    assert packed_counts == histogram
    assert len(plan) < 4 * 512
    assert (
        sum(repeats for _, repeats in plan)
        <= 1.001 * sum(length * n for length, n in histogram.items()) / 512
    )


def test_packed_sequences_preserve_document_tokens(spark, tokenizer):
    rng = random.Random(2)
    short_texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(100)]
    rows = with_edge_case_rows(
        [*short_texts, "a " * 63, "a " * 64, generate_text(rng, 9000)]
    )
    placements = pack_documents(make_docs_df(spark, rows), capacity=64)

    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        ids = encode_token_ids(tokenizer, text) + b"\1\0\0\0"
        expected.update(
            (doc_id, ids[start : start + 4 * 64])
            for start in range(0, len(ids), 4 * 64)
        )
    sequences = assemble_sequences(placements).collect()
    for sequence in sequences:
        spans = zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        )
        actual.update(
            (doc_id, bytes(sequence.ids[4 * start : 4 * stop]))
            for doc_id, start, stop in spans
        )
    assert actual == expected
    assert max(sequence.length for sequence in sequences) == 64
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


def test_placements_are_independent_of_partition_count(spark, no_broadcast):
    columns = [
        "id AS doc_id",
        "0 AS piece",
        "0 AS ids_crc32",
        "IF(id % 2 = 0, 7, id % 50) AS length",
        "-1 AS offset",
    ]
    pieces = spark.range(9000).selectExpr(*columns)
    placements = collect_sorted_rows(place_pieces(pieces, 50))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "29"}):
        assert (
            collect_sorted_rows(place_pieces(pieces.repartition(2), 50)) == placements
        )
    assert len({placement[-2:] for placement in placements}) == 9000


@pytest.fixture
def lanes(monkeypatch):
    """Capture the buckets (lanes) of the latest placement, each with its piece ``count``."""
    original_deal_into_lanes = packing.deal_into_lanes
    bucket_counts = []

    def record_bucket_counts(*args):
        bucketed = original_deal_into_lanes(*args)
        bucket_counts[:] = bucketed.groupBy(*packing.BUCKET_KEY).count().collect()
        return bucketed

    monkeypatch.setattr(packing, "deal_into_lanes", record_bucket_counts)
    return bucket_counts


def test_hot_key_is_split_across_buckets_without_changing_placements(
    spark, monkeypatch, either_join, lanes
):
    columns = [
        "IF(id % 3 = 0, NULL, id) AS doc_id",
        "0 AS piece",
        "0 AS ids_crc32",
        "IF(id % 3 = 1, 4, 7) AS length",
    ]
    pieces = spark.range(9000, numPartitions=1).selectExpr(*columns)
    placements = collect_sorted_rows(place_pieces(pieces, 50))
    sizes = [bucket["count"] for bucket in lanes]
    assert sum(sizes) == 9000 and max(sizes) <= 300

    monkeypatch.setattr(packing, "MIN_PIECES_PER_LANE", 9000)
    assert (
        collect_sorted_rows(place_pieces(pieces, 50)) == placements and len(lanes) == 2
    )


def test_tokens_per_bucket_are_bounded_regardless_of_piece_length(
    spark, monkeypatch, lanes
):
    monkeypatch.setattr(packing, "MAX_LANE_TOKENS", 50_000)
    columns = [
        "id AS doc_id",
        "0 AS piece",
        "0 AS ids_crc32",
        "IF(id % 3 = 0, 512, 8) AS length",
    ]
    place_pieces(spark.range(30_000).selectExpr(*columns), 512)
    assert max(bucket["length"] * bucket["count"] for bucket in lanes) < 2 * 50_000
