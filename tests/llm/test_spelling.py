"""Test spelling variant detection. All words and misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from starsift.llm.grams import MAX_GRAM_LETTERS, build_dictionary
from starsift.llm.spelling import (
    build_vocabulary,
    group_variants,
    find_single_edit_pairs,
    extract_words,
)
from tests.llm.corpora import make_docs_df, ascii_lower, with_edge_case_rows
from tests.support import make_df, collect_sorted_rows


def is_one_edit_apart(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def brute_force_corrections(counts):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other), default=None)
        for word, others in neighbors.items()
    }
    corrections = {
        word: other
        for word, other in top_neighbor.items()
        if other and counts[other] >= 5 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), counts.get(
            corrections.get(word)
        )


def to_code_points(*words):
    return np.array([list(map(ord, word)) for word in words], np.uint32)


@pytest.fixture(scope="module")
def crowded():
    """Return many similar short words, groups that share a long stem or differ in one letter, and two very long words."""
    rng = random.Random(1)
    words = {
        "".join(rng.choices("abé\N{FILM FRAMES}", k=rng.randint(1, 8)))
        for _ in range(900)
    }
    for trigram in map("".join, product("abcd", repeat=3)):
        words |= {
            "internationalization" + trigram,
            trigram + "ization",
            f"over{trigram}ing",
        }
    words |= {"stem" + chr(code_point) for code_point in range(0x4E00, 0x4E80)}
    return sorted(words | {"x" * 5000, "x" * 2500 + "y" + "x" * 2500})


@pytest.fixture(scope="module")
def vocabulary(spark, crowded):
    return build_vocabulary(
        make_df(spark, [(word,) for word in [*crowded, "", None]], "word string"), 0, 1
    )


@pytest.mark.parametrize(
    "options", [{}, {"list_factor": 0.1, "part_words": 7}], ids=["usual", "long grams"]
)
def test_index_finds_each_single_edit_pair_once(
    crowded, vocabulary, no_broadcast, options
):
    actual = (
        find_single_edit_pairs(vocabulary, **options)
        .select("word", "other_word")
        .collect()
    )
    assert sorted(tuple(sorted(pair)) for pair in actual) == [
        pair for pair in combinations(crowded, 2) if is_one_edit_apart(*pair)
    ]


def test_frequent_substrings_use_long_grams_and_affected_gram_bound_is_tight(
    crowded, vocabulary
):
    dictionary = build_dictionary(vocabulary)
    grams = dictionary.decompose(
        to_code_points("internationalizationabc", "znternationalizationabc")
    )
    assert grams.stops[:, 0].tolist() == [MAX_GRAM_LETTERS, 1]
    for word in (word for word in crowded if len(word) < 30):
        substitutions = [
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in "az"
        ]
        grams = dictionary.decompose(to_code_points(word, *substitutions))
        assert (grams.keys != grams.keys[0]).sum(axis=1).max() == grams.affected()[0]


def test_corrections_and_roots_match_brute_force(spark, either_join):
    rng = random.Random(2)
    spellings = [
        "".join(rng.choices("aBéÉ×", [5, 5, 1, 1, 1], k=rng.randint(5, 7)))
        for _ in range(400)
    ]
    weights = [1 / (rank + 1) for rank in range(400)]
    texts = [
        rng.choice(" ,7\n東").join(rng.choices(spellings, weights, k=300))
        for _ in range(60)
    ]
    chain = " ".join(f"{'chains' + 's' * step} " * 5 ** (step + 1) for step in range(7))
    rows = with_edge_case_rows(
        [*texts, chain, "tiedaa " * 5 + "tiedac tiedab " * 25, ("y" * 3000 + " ") * 5]
    )

    counts = Counter(
        word
        for _, text in rows
        for word in re.findall("[a-z\xc0-\xff]+", ascii_lower(text))
    )
    expected = sorted(
        brute_force_corrections(
            {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
        )
    )
    assert {
        ("chains", "chainss", "chainsssssss", 5, 1, 25),
        ("tiedaa", "tiedab", "tiedab", 5, 2, 25),
    } < set(expected)
    assert (
        collect_sorted_rows(
            group_variants(build_vocabulary(extract_words(make_docs_df(spark, rows))))
        )
        == expected
    )


def test_empty_corpus_has_no_variants(spark):
    assert group_variants(
        build_vocabulary(extract_words(make_docs_df(spark, [])))
    ).isEmpty()
