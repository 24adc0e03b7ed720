"""Detect license notices with an exact set-containment join between text blocks and templates.

Texts are split into overlapping blocks of words. The tokens of a block or template are its distinct word trigrams, so
word order matters, and a block matches a template if it contains enough of the template's tokens. Tokens are ordered by
block frequency across the corpus, and three filters then prune the candidate pairs before verification (Xiao et al.,
"Efficient similarity joins for near duplicate detection", 2008):

- length: the block must contain at least as many template tokens as a match requires;
- prefix: the block and the template must share one of their rarest tokens;
- position: the overlap so far plus the tokens remaining on both sides must be able to reach the required overlap.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    explode,
    expr,
    flatten,
    inline,
    monotonically_increasing_id,
)

from starsift.functions.expressions import bigint_array_sql, named_exprs
from starsift.llm.arrays import (
    to_bytes_array,
    counts_to_offsets,
    lookup_indices,
    positions_within_runs,
    run_start_mask,
    split_words,
    iter_text_chunks,
    get_text_array,
)
from starsift.llm.license_notices import NEGATIONS, PHRASES, TEMPLATES
from starsift.llm.rows import store

TOKEN_WORDS = 3

# Changing one word changes up to three tokens, which a fourteen-word template tolerates at this threshold.
CONTAINMENT_PERCENT = 75

# Blocks start every stride words and are two strides long, so a notice up to one stride long fits in a single block.
MIN_STRIDE = 24

# Words masked after a negation, along with the negation itself. This breaks the negated name but not the next one.
NEGATION_WINDOW_WORDS = 3

# Digits, letters and non-ASCII bytes are word characters. ASCII letters are lowercased; all other bytes become spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_SCAN_SCHEMA = """doc_id bigint, n_words bigint, phrases array<struct<label: string, start: bigint>>,
    blocks array<struct<block: int, tokens: array<int>>>"""


class LicenseScan:
    """A single pass over the full texts of ``docs_df``, from which ``matches`` and ``summary`` are derived.

    A null or empty text has no words. Every row counts as a document, including duplicates and rows with a null id.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input returns no rows. A very long text is scanned
    in one piece, and its task needs about ten times the text's size in memory. Templates and phrases are in-memory
    arguments, so they are small enough to broadcast. A phrase needs at least one word, and a template ``width`` words.

    A label means that a license is mentioned, not that it applies. A name directly after one of the ``negations``, such
    as "not licensed under", matches no template but is still reported as a phrase. Other negations are not detected.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        phrases: Mapping[str, str] = PHRASES,
        percent: int = CONTAINMENT_PERCENT,
        width: int = TOKEN_WORDS,
        negations: Sequence[str] = NEGATIONS,
    ):
        words, counts = _split_normalized_words(
            pa.array(
                [*(text for _, text in templates), *phrases, *negations], pa.string()
            )
        )
        if (
            not templates
            or not counts.all()
            or not 0 < width <= counts[: len(templates)].min()
        ):
            raise ValueError(
                "templates, phrases and denials need words, and a template as many as a token has"
            )
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary
        word_ids = np.split(encoded.indices.to_numpy(), counts_to_offsets(counts)[1:-1])
        if not 0 < percent <= 100 or len(vocabulary) ** width >= 2**63:
            raise ValueError(
                "the containment must be from 1 to 100 percent, and a token must fit 63 bits"
            )
        ngrams = [
            _encode_ngrams(ids, np.arange(len(ids) - width + 1), width, len(vocabulary))
            for ids in word_ids
        ]
        tokens = np.unique(np.concatenate(ngrams[: len(templates)]))
        self.stride = stride = max(MIN_STRIDE, int(counts[: len(templates)].max()))
        self._percent = percent
        self._n_tokens = len(tokens)
        self._templates = [
            (label, set(lookup_indices(codes, tokens).tolist()))
            for (label, _), codes in zip(templates, ngrams)
        ]
        phrase_patterns = list(zip(phrases.values(), word_ids[len(templates) :]))
        negation_patterns = word_ids[len(templates) + len(phrases) :]

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_text_chunks(batches):
                yield from _scan(
                    rows,
                    vocabulary,
                    phrase_patterns,
                    negation_patterns,
                    tokens,
                    width,
                    stride,
                ).to_batches()

        scanned_df = docs_df.select(
            *named_exprs(doc_id="bigint(doc_id)", text="string(text)")
        ).mapInArrow(scan_partition, _SCAN_SCHEMA)
        self._scanned = store(
            scanned_df.withColumn("row_id", monotonically_increasing_id())
        )

    def matches(self) -> DataFrame:
        """Return each block-template match: ``doc_id``, ``first_word``, ``template``, ``label``, ``containment``."""
        return self._join().select(
            "doc_id", "first_word", "template", "label", "containment"
        )

    def summary(self) -> DataFrame:
        """Return each document's ``n_words``, ``phrases`` (label and start), ``labels`` and ``score``.

        The score is the highest containment among its matches, or 0. A match adds no label if a better match in the
        same or an overlapping block covers the same tokens, so a CC BY-NC-ND notice is not also labelled CC BY-NC.
        """
        window_spec = "PARTITION BY row_id ORDER BY block RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING"
        nearby_match_cols = named_exprs(
            rivals=f"collect_list(struct(shared, containment)) OVER ({window_spec})"
        )
        matches_df = self._join().select(
            "row_id", "label", "shared", "containment", *nearby_match_cols
        )
        is_better_sql = "size(r.shared) > size(shared) OR r.containment > containment"
        best_matches_df = matches_df.filter(
            f"NOT exists(rivals, r -> ({is_better_sql}) AND size(array_except(shared, r.shared)) = 0)"
        )
        doc_labels_df = best_matches_df.groupBy("row_id").agg(
            *named_exprs(matched="collect_set(label)", score="max(containment)")
        )
        all_labels_sql = (
            "sort_array(array_union(phrases.label, coalesce(matched, array())))"
        )
        joined_df = self._scanned.join(doc_labels_df, "row_id", "left")
        return joined_df.select(
            "doc_id",
            "n_words",
            "phrases",
            *named_exprs(labels=all_labels_sql, score="coalesce(score, 0)"),
        )

    def _join(self) -> DataFrame:
        blocks_df = self._scanned.select("row_id", "doc_id", inline("blocks"))
        occurrences_df = self._scanned.select(
            explode(flatten("blocks.tokens")).alias("token")
        )
        token_counts = dict(occurrences_df.groupBy("token").count().collect())
        tokens_by_rank = sorted(
            range(self._n_tokens), key=lambda token: token_counts.get(token, 0)
        )
        ranks = np.argsort(tokens_by_rank).tolist()
        prefixes = list(self._template_prefixes(ranks))

        min_overlap = min(prefix["needed"] for prefix in prefixes)
        prefix_tokens_sql = f"array({', '.join(map(str, {tokens_by_rank[prefix['token']] for prefix in prefixes}))})"
        candidates_df = blocks_df.filter(
            f"size(tokens) >= {min_overlap} AND arrays_overlap(tokens, {prefix_tokens_sql})"
        )
        ranked_df = candidates_df.withColumn(
            "tokens",
            expr(f"sort_array(transform(tokens, t -> {bigint_array_sql(ranks)}[t]))"),
        )
        probes_df = ranked_df.selectExpr(
            "*",
            f"posexplode(slice(tokens, 1, size(tokens) - {min_overlap - 1})) (at, token)",
        )

        prefix_index_df = broadcast(
            blocks_df.sparkSession.createDataFrame(pa.Table.from_pylist(prefixes))
        )
        hits_df = probes_df.join(prefix_index_df, "token").filter(
            "size(tokens) - at >= needed"
        )
        pairs = hits_df.groupBy(
            "row_id",
            "doc_id",
            "block",
            "tokens",
            "template",
            "label",
            "words",
            "needed",
        )
        pairs = pairs.agg(
            *named_exprs(
                at_most="count(*) + min(least(size(tokens) - at, size(words) - position) - 1)"
            )
        )
        overlaps_df = pairs.filter("at_most >= needed").withColumn(
            "shared", array_intersect("tokens", "words")
        )
        match_cols = named_exprs(
            first_word=f"bigint(block) * {self.stride}",
            containment="size(shared) / size(words)",
        )
        return overlaps_df.filter("size(shared) >= needed").select("*", *match_cols)

    def _template_prefixes(self, ranks: list[int]) -> Iterator[dict]:
        for template_id, (label, tokens) in enumerate(self._templates):
            ranked_tokens = sorted(ranks[token] for token in tokens)
            required_overlap = -(-self._percent * len(ranked_tokens) // 100)
            template = {
                "template": template_id,
                "label": label,
                "words": ranked_tokens,
                "needed": required_overlap,
            }
            for position, token in enumerate(
                ranked_tokens[: len(ranked_tokens) - required_overlap + 1]
            ):
                yield {"token": token, "position": position, **template}


def _split_normalized_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    normalized = pa.array(
        [text.translate(_NORMALIZATION_TABLE) for text in to_bytes_array(texts)],
        pa.binary(),
    )
    return split_words(normalized.view(pa.string()))


def _encode_ngrams(
    word_ids: np.ndarray, starts: np.ndarray, width: int, vocabulary_size: int
) -> np.ndarray:
    """Encode the ``width``-word n-gram at each start as one integer, or -1 if it has an out-of-vocabulary word."""
    digits = word_ids[starts[:, None] + np.arange(width)].astype(np.int64)
    return np.where(
        (digits >= 0).all(axis=1), digits @ vocabulary_size ** np.arange(width), -1
    )


def _scan(
    rows: pa.Table,
    vocabulary: pa.Array,
    phrase_patterns: list,
    negation_patterns: list,
    tokens: np.ndarray,
    width: int,
    stride: int,
) -> pa.Table:
    """Reduce each text to what matching needs: its phrase matches and the tokens that occur in some template."""
    words, n_words = _split_normalized_words(get_text_array(rows))
    words, doc_offsets = pc.index_in(words, vocabulary).fill_null(
        -1
    ).to_numpy(), counts_to_offsets(n_words)
    known_indices = np.flatnonzero(words >= 0)
    doc_indices = np.searchsorted(doc_offsets, known_indices, "right") - 1
    known_words = words[known_indices]
    positions = known_indices - doc_offsets[doc_indices]
    n_remaining = doc_offsets[doc_indices + 1] - known_indices

    def find_pattern_starts(pattern: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(
            (known_words == pattern[0]) & (n_remaining >= len(pattern))
        )
        for offset, word in enumerate(pattern[1:], 1):
            starts = starts[words[known_indices[starts] + offset] == word]
        return starts

    phrases = [[] for _ in n_words]
    for label, pattern in phrase_patterns:
        starts = find_pattern_starts(pattern)
        for doc_index, position in zip(doc_indices[starts], positions[starts]):
            phrases[doc_index].append((label, position))
    phrases = pa.array(
        phrases, pa.list_(pa.struct({"label": pa.string(), "start": pa.int64()}))
    )

    masked_words = words.copy()
    for negation in negation_patterns:
        starts = find_pattern_starts(negation)
        n_masked = np.minimum(
            n_remaining[starts], len(negation) + NEGATION_WINDOW_WORDS
        )
        masked_words[
            np.repeat(known_indices[starts], n_masked) + positions_within_runs(n_masked)
        ] = -1

    starts = np.flatnonzero(n_remaining >= width)
    token_ids = lookup_indices(
        _encode_ngrams(masked_words, known_indices[starts], width, len(vocabulary)),
        tokens,
    )
    starts, n_blocks = starts[token_ids >= 0], np.maximum((n_words - 1) // stride, 1)
    blocks = _build_token_blocks(
        doc_indices[starts],
        positions[starts] // stride,
        token_ids[token_ids >= 0],
        n_blocks,
    )
    return pa.table(
        [rows["doc_id"], n_words, phrases, blocks],
        ["doc_id", "n_words", "phrases", "blocks"],
    )


def _build_token_blocks(
    doc_indices: np.ndarray,
    stride_indices: np.ndarray,
    token_ids: np.ndarray,
    n_blocks: np.ndarray,
) -> pa.ListArray:
    """Return each text's non-empty blocks. A token belongs to the two blocks that cover its first word's stride."""
    block_offsets = counts_to_offsets(n_blocks)
    token_block_ids = (
        np.clip([stride_indices, stride_indices - 1], 0, n_blocks[doc_indices] - 1)
        + block_offsets[doc_indices]
    )
    packed_pairs = np.sort(token_block_ids << 32 | token_ids, axis=None)
    block_ids, block_tokens = np.divmod(
        packed_pairs[run_start_mask(packed_pairs)], 2**32
    )
    block_ids, sizes = np.unique(block_ids, return_counts=True)
    doc_offsets = np.searchsorted(block_ids, block_offsets)
    local_block_ids = (
        block_ids - np.repeat(block_offsets[:-1], np.diff(doc_offsets))
    ).astype(np.int32)
    token_sets = pa.ListArray.from_arrays(
        counts_to_offsets(sizes), block_tokens.astype(np.int32)
    )
    return pa.ListArray.from_arrays(
        doc_offsets,
        pa.StructArray.from_arrays([local_block_ids, token_sets], ["block", "tokens"]),
    )
