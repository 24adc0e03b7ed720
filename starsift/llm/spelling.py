"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

Neighbors are found exactly, using an inverted index of variable-length grams (see ``grams``):

1. Each word is added to the posting list of each of its grams.
2. Each word probes words of the same length (substitution) and one character shorter (deletion). An edit only affects
   the grams that overlap it, so it is enough to merge the two shortest lists that no single edit can both affect.
3. A candidate is pruned if more of its other grams are missing from the probing word than one edit can account for.
4. The remaining pairs are verified by edit distance.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, explode, expr, lit, regexp_extract_all

from starsift.functions.expressions import double, named_exprs
from starsift.llm.arrays import positions_within_runs
from starsift.llm.grams import (
    LIST_FACTOR,
    GramDictionary,
    Grams,
    build_dictionary,
    batch_by_word_length,
)
from starsift.llm.rows import store
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import rank_all
from starsift.sources.scratch import release

# A word is a run of ASCII letters and upper Latin-1 characters.
LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"

MIN_LENGTH = 6
MIN_COUNT = 5
MIN_FREQUENCY_RATIO = 5

# Longer posting lists are salted into partitions of about this many words, so that separate tasks can merge them.
WORDS_PER_PARTITION = 4096

_ENTRY_COLUMNS = "place bigint, word string, grams bigint, letters bigint, key bigint"
_POSTINGS_SCHEMA = f"{_ENTRY_COLUMNS}, affected int, slot bigint"
_PROBES_SCHEMA = f"{_ENTRY_COLUMNS}, skip_start int, skip_size int, slot bigint"


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTER_PATTERN
) -> DataFrame:
    """Tokenize each full text into ``doc_id`` and ``word`` rows, one per run of ``letters``, lowercasing only A-Z."""
    pattern = lit(f"{letters}{{{min_length},}}")
    tokens = docs.select(
        "doc_id", explode(regexp_extract_all("text", pattern, 0)).alias("run")
    )
    # For ASCII-only tokens, ``lower`` gives the same result as ``translate`` and is several times faster.
    translate_sql = (
        f"translate(run, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return tokens.select(
        "doc_id",
        *named_exprs(
            word=f"IF(octet_length(run) = char_length(run), lower(run), {translate_sql})"
        ),
    )


def build_vocabulary(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Materialize each ``word`` that meets the length and count thresholds, with its count ``n`` and rank ``place``.

    Ranks start at 1 and are ordered by descending count, then by code point. Null and empty words are excluded.
    """
    eligible_words = occurrences.select("word").filter(
        f"char_length(word) >= {max(min_length, 1)}"
    )
    counts = store(
        eligible_words.groupBy("word")
        .agg(*named_exprs(n="count(*)"))
        .filter(f"n >= {min_count}")
    )
    vocabulary = rank_all(counts, [desc("n"), "word"])
    release(counts)
    return vocabulary


def find_single_edit_pairs(
    vocabulary: DataFrame,
    *,
    list_factor: float = LIST_FACTOR,
    part_words: int = WORDS_PER_PARTITION,
) -> DataFrame:
    """Return each unique pair of ``word`` and ``other_word`` at edit distance 1, with their ranks.

    An edit inserts, deletes or substitutes one code point. ``list_factor`` and ``part_words`` tune the posting lists
    and do not affect the result.
    """
    dictionary = build_dictionary(vocabulary, list_factor)
    words = vocabulary.select("place", "word")
    probes = store(
        words.mapInArrow(
            lambda batches: _generate_probes(batches, dictionary, part_words),
            _PROBES_SCHEMA,
        )
    )
    postings = words.mapInArrow(
        lambda batches: _generate_postings(batches, dictionary, part_words),
        _POSTINGS_SCHEMA,
    )
    # The posting lists at most positions are never probed, so filter them out before the shuffle.
    probed_postings = lookup_join(
        postings, store(probes.select("slot").distinct()), "slot", "left_semi"
    ).drop("slot")
    other_postings = probed_postings.withColumnsRenamed(
        {name: f"other_{name}" for name in ("place", "word", "grams", "letters")}
    )

    candidates = probes.drop("slot").join(other_postings.hint("merge"), "key")
    filtered = candidates.filter(
        "bit_count(other_grams & ~grams) <= affected AND bit_count(other_letters & ~letters) <= 1"
    )
    verified = filtered.filter("levenshtein(word, other_word, 1) = 1")
    ordered_pairs = verified.filter(
        "place < other_place OR char_length(word) > char_length(other_word)"
    )
    in_first_list = "substr(word, skip_start + 1, skip_size) = substr(other_word, skip_start + 1, skip_size)"
    return ordered_pairs.filter(f"skip_size < 0 OR NOT {in_first_list}").select(
        "place", "word", "other_place", "other_word"
    )


def group_variants(
    vocabulary: DataFrame, min_frequency_ratio: float = MIN_FREQUENCY_RATIO
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word from ``build_vocabulary``.

    ``n_near`` is the number of neighbors at edit distance 1. ``form`` is the most frequent neighbor, with ties broken
    by code point, if it is at least ``min_frequency_ratio`` times as frequent as the word; otherwise it is null.
    ``root`` is the end of the chain of forms, which may be the word itself.

    Words may have any length. Duplicate corpus rows are each counted, null texts contribute no words, and an empty
    vocabulary produces no rows.
    """
    if min_frequency_ratio <= 1:
        raise ValueError("a form must be more common than its variants")
    edges = find_single_edit_pairs(vocabulary).selectExpr(
        "stack(2, place, other_place, other_place, place) AS (place, other)"
    )
    neighbor_stats = edges.groupBy("place").agg(
        *named_exprs(n_near="count(*)", best="min(other)")
    )
    # A word without neighbors is its own best match, which never qualifies as a form and avoids a hot join key.
    joined = vocabulary.join(neighbor_stats, "place", "left").withColumn(
        "best", coalesce("best", "place")
    )
    words = store(joined.fillna(0, "n_near"))

    with_best_match = lookup_join(
        words,
        vocabulary.select(*named_exprs(best="place", form="word", form_n="n")),
        "best",
    )
    form_columns = {
        name: expr(f"IF(form_n >= {double(min_frequency_ratio)} * n, {name}, NULL)")
        for name in ("form", "form_n")
    }
    with_forms = store(
        with_best_match.withColumns(form_columns).withColumn(
            "root", coalesce("form", "word")
        )
    )
    release(words)
    return _resolve_roots(with_forms, min_frequency_ratio).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _resolve_roots(words: DataFrame, min_frequency_ratio: float) -> DataFrame:
    """Resolve each word's root by pointer jumping, doubling the number of hops on each pass.

    Counts grow by a factor of at least ``min_frequency_ratio`` per hop, which bounds the chain length.
    """
    max_ratio = words.selectExpr("coalesce(max(form_n) / min(n), 0)").first()[0]
    n_hops = 1
    while min_frequency_ratio**n_hops < max_ratio:
        with_next_root = lookup_join(
            words, words.select(*named_exprs(root="word", next_root="root")), "root"
        )
        previous = words
        words = store(
            with_next_root.drop("root").withColumnRenamed("next_root", "root")
        )
        release(previous)
        n_hops *= 2
    return words


def _generate_postings(
    batches: Iterator[pa.RecordBatch], dictionary: GramDictionary, part_words: int
) -> Iterator:
    for rows, letters in batch_by_word_length(batches):
        grams = dictionary.decompose(letters)
        row_indices, positions = np.indices(grams.keys.shape).reshape(2, -1)
        salts = rows["place"].to_numpy()[row_indices] % (
            grams.list_sizes.ravel() // part_words + 1
        )
        yield _build_entry_batch(
            rows,
            row_indices,
            _compute_signatures(dictionary, [letters], [grams]),
            key=grams.keys.ravel().view(np.int64) + salts,
            affected=grams.affected()[row_indices],
            slot=letters.shape[1] << 32 | positions,
        )


def _generate_probes(
    batches: Iterator[pa.RecordBatch], dictionary: GramDictionary, part_words: int
) -> Iterator:
    """Yield prefix and suffix probes, since a neighbor shares the prefix before the edit and the suffix after it."""
    for rows, letters in batch_by_word_length(batches):
        for length in {
            letters.shape[1],
            letters.shape[1] - 1,
        } & dictionary.n_words.keys():
            views = [letters[:, :length], letters[:, -length:]]
            prefix_grams, suffix_grams = map(dictionary.decompose, views)
            signatures = _compute_signatures(
                dictionary, views, [prefix_grams, suffix_grams]
            )
            word_indices = np.arange(rows.num_rows)
            first_pos, second_pos = _select_shortest_posting_lists(
                prefix_grams, suffix_grams, n_deleted=letters.shape[1] - length
            )
            # Skip candidates in the second list that also appear in the first, to avoid duplicate pairs.
            skip_sizes = (
                np.full(len(word_indices), -1),
                prefix_grams.stops[word_indices, first_pos] - first_pos,
            )
            for grams, positions, skip_size in zip(
                (prefix_grams, suffix_grams), (first_pos, second_pos), skip_sizes
            ):
                n_partitions = (
                    grams.list_sizes[word_indices, positions] // part_words + 1
                )
                row_indices = np.repeat(word_indices, n_partitions)
                yield _build_entry_batch(
                    rows,
                    row_indices,
                    signatures,
                    key=grams.keys[word_indices, positions].view(np.int64)[row_indices]
                    + positions_within_runs(n_partitions),
                    skip_start=np.int32(first_pos[row_indices]),
                    skip_size=np.int32(skip_size[row_indices]),
                    slot=length << 32 | positions[row_indices],
                )


def _select_shortest_posting_lists(
    prefix_grams: Grams, suffix_grams: Grams, n_deleted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two gram positions per word such that any edit falls after the first gram or before the second."""
    min_size_from = np.minimum.accumulate(suffix_grams.list_sizes[:, ::-1], axis=1)[
        :, ::-1
    ]
    min_second_pos = prefix_grams.stops[:, :-1] - n_deleted
    first_pos = np.argmin(
        prefix_grams.list_sizes[:, :-1]
        + np.take_along_axis(min_size_from, min_second_pos, axis=1),
        axis=1,
    )
    valid_mask = np.arange(min_size_from.shape[1]) >= np.take_along_axis(
        min_second_pos, first_pos[:, None], axis=1
    )
    return first_pos, np.argmin(
        np.where(valid_mask, suffix_grams.list_sizes, np.iinfo(np.int64).max), axis=1
    )


def _compute_signatures(
    dictionary: GramDictionary, views: list[np.ndarray], grams: list[Grams]
) -> dict[str, np.ndarray]:
    """Return two 64-bit signatures per word: one for its grams and one for its letters with their positions.

    Each bit set in one word's signature but not in another's implies at least one missing gram.
    """

    def to_bitmask(decompositions: list[Grams]) -> np.ndarray:
        keys = np.hstack([view_grams.keys[:, :-1] for view_grams in decompositions])
        return np.bitwise_or.reduce(
            np.uint64(1) << (keys >> np.uint64(58)), axis=1
        ).view(np.int64)

    return {
        "grams": to_bitmask(grams),
        "letters": to_bitmask(
            [dictionary.decompose(view, max_letters=1) for view in views]
        ),
    }


def _build_entry_batch(
    rows: pa.RecordBatch,
    row_indices: np.ndarray,
    signatures: dict,
    **columns: np.ndarray,
) -> pa.RecordBatch:
    word_columns = {name: rows[name].take(row_indices) for name in ("place", "word")}
    return pa.record_batch(
        word_columns
        | {name: bitmasks[row_indices] for name, bitmasks in signatures.items()}
        | columns
    )
