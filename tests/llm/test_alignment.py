import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from starsift.llm.alignment import (
    A_TOKENIZER,
    B_TOKENIZER,
    ID_BITS,
    align_tokens,
    count_links,
    score_links,
)
from starsift.llm.arrays import split_texts
from starsift.llm.queries import aligned_tokens
from starsift.llm.rows import store
from starsift.llm.tokenizer_pair import WORD_START, TokenizerPair, _split_at_word_starts
from tests.llm.corpora import (
    make_docs_df,
    generate_text,
    read_rows,
    with_edge_case_rows,
)
from tests.support import collect_sorted_rows

A_FILE, B_FILE = (
    Path(os.environ["TOKENIZER_DIR"], name) for name in (A_TOKENIZER, B_TOKENIZER)
)
A = Tokenizer.from_file(str(A_FILE))
B = SentencePieceProcessor(model_file=str(B_FILE))
A.encode_special_tokens = True

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "　",
    " ",
    "a",
    "The",
    "'s",
    "7",
    ".",
    "é",
    "東",
]


@cache
def tokens_of(text):
    """Encode the full text with both tokenizers and return each token's id and start and stop byte offsets."""
    if not text:
        return [], []
    a_encoding = A.encode(" " + text, add_special_tokens=False)
    b_ids = B.encode(text)
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in a_encoding.tokens]
    pieces = zip(b_ids, map(B.id_to_piece, b_ids))
    b_bytes = [
        bytes([int(p[1:-1], 16)]) if B.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in pieces
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
        return [], []
    encodings = ((a_encoding.ids, a_bytes), (b_ids, b_bytes))
    return [
        [
            (i, *span)
            for i, span in zip(
                ids, pairwise(accumulate(map(len, token_bytes), initial=0))
            )
        ]
        for ids, token_bytes in encodings
    ]


@cache
def groups_of(text):
    encodings = tokens_of(text)
    shared_boundaries = {stop for *_, stop in encodings[0]} & {
        stop for *_, stop in encodings[1]
    }
    grouped = ([[]], [[]])
    for tokens, groups in zip(encodings, grouped):
        for token, _, stop in tokens:
            groups[-1].append(token)
            if stop in shared_boundaries:
                groups.append([])
    return list(zip(*grouped))[:-1]


def format_alignment_groups(text):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups_of(text)
    )


def count_alignment_links(text):
    return Counter(
        (a, b) for a_ids, b_ids in groups_of(text) for a in a_ids for b in b_ids
    )


def brute_force_alignment_scores(rows):
    counts = Counter(pair for _, text in rows for pair in count_alignment_links(text))
    max_counts = defaultdict(int)
    for (a, _), n in counts.items():
        max_counts[a] = max(max_counts[a], n)
    for doc_id, text in rows:
        links = list(count_alignment_links(text).elements())
        n_best = sum(counts[a, b] == max_counts[a] for a, b in links)
        count_sum = sum(map(counts.get, links))
        yield doc_id, *map(len, tokens_of(text)), len(groups_of(text)), len(
            links
        ), n_best, count_sum


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *(generate_text(rng, 30) for _ in range(20)),
        *("".join(rng.choices(TEXT_FRAGMENTS, k=90)) for _ in range(60)),
    ]
    return with_edge_case_rows(
        [
            *texts,
            generate_text(rng, 3000),
            generate_text(rng, 300) + " a▁b " + generate_text(rng, 300),
            "<s> <0x41>",
        ]
    )


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(A_FILE.read_text(encoding="utf-8"), B_FILE.read_bytes())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "▁"]), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(pair, texts):
    prefixed_texts = [text and " " + text for text in texts]
    assert pair.word_by_word
    for i, actual in enumerate(pair.encode(pa.array(prefixed_texts))):
        assert actual.ids.tolist() == [
            token for text in texts for token, *_ in tokens_of(text)[i]
        ]
    parts = _split_at_word_starts(pa.array(prefixed_texts))[0].to_pylist()
    assert [part[1:].encode() for part in parts] == [
        w for text in prefixed_texts for w in WORD_START.split(text.encode())[1:]
    ]


def test_falls_back_to_full_text_encoding_when_tokens_span_words():
    tokenizer = Tokenizer.from_file(str(A_FILE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_tokens([" of the"])
    actual, _ = TokenizerPair(tokenizer.to_str(), B_FILE.read_bytes()).encode(
        pa.array([" end of the line"])
    )
    assert actual.sizes.tolist() == [4, 7, 5]


@pytest.mark.parametrize("token", [" New York", "};\n", "end "])
def test_detects_vocabulary_tokens_that_cross_word_boundaries(token):
    tokenizer = Tokenizer.from_file(str(A_FILE))
    tokenizer.add_tokens([token])
    actual, _ = TokenizerPair(tokenizer.to_str(), B_FILE.read_bytes()).encode(
        pa.array([f" x{token}y"])
    )
    assert (
        actual.ids.tolist()
        == tokenizer.encode(f" x{token}y", add_special_tokens=False).ids
    )


def test_splits_long_text_without_spaces_at_newlines_and_preserves_tokens(pair):
    text = (
        generate_text(random.Random(3), 3000).replace(" ", "、東").replace("ba", "\t")
    )
    (chunks,) = split_texts([pa.record_batch({"text": [" " + text]})], 500, WORD_START)
    assert max(len(chunk.encode()) for chunk in chunks["text"].to_pylist()) < 800
    for actual, expected in zip(pair.encode(chunks["text"]), tokens_of(text)):
        assert actual.ids.tolist() == [token for token, *_ in expected] != []


@pytest.mark.parametrize("batch_bytes", [200, 2**20])
def test_all_alignment_outputs_match_full_text_reference(spark, rows, batch_bytes):
    def build_expected_row(doc_id, text):
        encodings = tokens_of(text)
        ids_by_byte = [
            [token for token, start, stop in tokens for _ in range(start, stop)]
            for tokens in encodings
        ]
        boundaries = sorted(
            {offset for tokens in encodings for _, *span in tokens for offset in span}
        )
        overlaps = [
            (start, stop, ids_by_byte[0][start], ids_by_byte[1][start])
            for start, stop in pairwise(boundaries)
        ]
        ids = [[token for token, *_ in tokens] for tokens in encodings]
        return (
            str(doc_id),
            *ids,
            overlaps,
            format_alignment_groups(text),
            sorted(count_alignment_links(text).items()),
        )

    def normalize_row(row):
        links = [(divmod(pair, 2**ID_BITS), n) for pair, n in zip(*row.links)]
        return (
            str(row.doc_id),
            row.a_ids,
            row.b_ids,
            list(map(tuple, row.overlaps)),
            row.groups,
            links,
        )

    actual = align_tokens(make_docs_df(spark, rows), batch_bytes=batch_bytes).collect()
    assert sorted(map(normalize_row, actual)) == sorted(
        build_expected_row(*row) for row in rows
    )


def test_link_scores_match_brute_force_with_low_broadcast_limit(
    spark, rows, no_broadcast
):
    aligned = align_tokens(make_docs_df(spark, rows), ["links"], batch_bytes=4000)
    scored = score_links(
        aligned.selectExpr("*", "'old' AS n_best", "'own' AS row_id"),
        max_broadcast_pairs=400,
    )
    assert Counter(
        collect_sorted_rows(scored.filter("row_id = 'own'").drop("row_id"))
    ) == Counter(brute_force_alignment_scores(rows))


def test_single_file_corpus_uses_all_cores_and_matches_brute_force(
    spark, monkeypatch, rows
):
    monkeypatch.setattr("starsift.llm.rows.MIN_TASK_BYTES", 1)
    aligned = align_tokens(store(make_docs_df(spark, rows).coalesce(1)), ["links"])
    actual = collect_sorted_rows(
        score_links(aligned.selectExpr("spark_partition_id() AS task", "*"))
    )
    assert len({row[0] for row in actual}) == min(
        spark.sparkContext.defaultParallelism, len(rows)
    )
    assert Counter(row[1:] for row in actual) == Counter(
        brute_force_alignment_scores(rows)
    )


def test_marks_all_ties_as_best_and_counts_billions_of_links_in_one_group(spark):
    invalid_utf8_df = spark.sql("SELECT 2, string(X'61FF')")
    docs = (
        make_docs_df(spark, [(1, "xy" * 150_000)])
        .select("doc_id", "text")
        .union(invalid_utf8_df)
    )
    aligned = align_tokens(docs, ["links"])
    long_row, invalid_row = sorted(aligned.collect())
    assert (
        long_row.n_links
        == sum(long_row.links.counts)
        == sum(len(a) * len(b) for a, b in groups_of("xy" * 150_000))
    )
    assert invalid_row[:5] == (2, 0, 0, 0, 0)
    assert collect_sorted_rows(
        count_links(aligned).select("n_documents", "is_best").distinct()
    ) == [(1, True)]


@pytest.mark.parametrize("corpus", ["data_dir", "awkward_corpus", "empty_corpus"])
def test_aligned_tokens_query_matches_brute_force(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    docs = [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir)]
    digests = [
        format_alignment_groups(text)
        and hashlib.sha256(format_alignment_groups(text).encode()).hexdigest()
        for _, text in docs
    ]
    expected = [
        (*row, digest)
        for row, digest in zip(brute_force_alignment_scores(docs), digests)
    ]
    assert collect_sorted_rows(aligned_tokens(spark, corpus_dir)) == sorted(expected)
