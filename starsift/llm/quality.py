"""Quality filtering in Spark SQL, with cutoffs calibrated per stratum to bound the false rejection rate.

Each rule has a grid of cutoff levels from loose to strict. A candidate configuration sets all rules, or all but one, to
the same level; skipping a rule lets a stratum opt out of one that doesn't suit it. For each candidate, the labelled
good documents it rejects give an exact binomial test of the null hypothesis that its false rejection rate exceeds the
limit. Levels are tested in order until one fails (fixed-sequence testing, which needs no correction), and a Bonferroni
correction covers the rule subsets and strata. All certified configurations therefore meet the limit simultaneously at
the stated confidence, whichever one is selected (Angelopoulos et al., "Learn then Test", 2021).
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode, expr, lead, lit, sequence

from starsift.functions.expressions import double, double_array_sql, named_exprs, quoted
from starsift.llm.rows import WORD_PATTERN_SQL, wrap_rows, store
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import top_k_per_group
from starsift.sources.scratch import release


class QualityRule(NamedTuple):
    """A rule that a document fails if ``measure``, a SQL expression over ``signals``, exceeds the cutoff."""

    name: str
    measure: str
    loosest: float
    strictest: float

    def ladder(self) -> list[float]:
        return [
            self.loosest
            * (self.strictest / self.loosest) ** (level / (N_CUTOFF_LEVELS - 1))
            for level in range(N_CUTOFF_LEVELS)
        ]


RULES = (
    QualityRule(
        "symbols_per_word", "try_divide(signals.n_symbols, signals.n_words)", 1.0, 0.02
    ),
    QualityRule(
        "repeated_line_share",
        "try_divide(signals.n_dup_lines, signals.n_lines)",
        0.9,
        0.2,
    ),
    QualityRule(
        "repeated_word_share",
        "try_divide(signals.n_repeat_words, signals.n_words)",
        0.8,
        0.2,
    ),
    QualityRule(
        "word_length", "try_divide(signals.word_chars, signals.n_words)", 20.0, 8.0
    ),
    QualityRule(
        "word_shortness", "try_divide(signals.n_words, signals.word_chars)", 0.9, 0.3
    ),
    QualityRule(
        "capital_share", "try_divide(signals.n_capitals, signals.word_chars)", 0.8, 0.15
    ),
    QualityRule(
        "non_letter_share",
        "try_divide(signals.n_non_letters, signals.word_chars)",
        0.8,
        0.2,
    ),
)
N_CUTOFF_LEVELS = 16

MAX_FALSE_REJECTION = 0.05
CONFIDENCE = 0.95

MAX_LABEL_FILTER_WORDS = 2**20

# Documents that are too short or mostly repetition are rejected regardless of labels, and excluded from calibration.
BASE_FAILED_SQL = (
    "signals.n_words < 50 OR 100 * signals.n_repeat_words > 50 * signals.n_words"
)


def _bind_once_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once. A plain alias could be inlined into a lambda and run per element."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _duplicate_starts_sql(
    items: str, equality_template: str, start_template: str
) -> str:
    """Build SQL for the start positions of the ``items`` that equal an adjacent item after sorting."""
    pair = "sorted[i - 1]", "sorted[i]"
    duplicate_indices = (
        f"filter(sequence(1, size(sorted) - 1), i -> {equality_template.format(*pair)})"
    )
    starts = f"array_distinct(flatten(transform({duplicate_indices}, i -> array({', '.join(map(start_template.format, pair))}))))"
    return _bind_once_sql(
        "sorted", f"sort_array({items})", f"IF(size(sorted) < 2, array(), {starts})"
    )


# Sorting makes equal word trigrams adjacent, so a text of n words takes O(n log n). Trigrams are first sorted as
# integers (hash in the high bits, start position in the low 31), and only those with a repeated hash are compared exactly.
_TRIGRAM_SQL = "words[i], words[i + 1], words[i + 2]"
_TRIGRAM_HASHES_SQL = f"transform(sequence(0, size(words) - 3), i -> shiftleft(xxhash64({_TRIGRAM_SQL}), 31) | i)"
_CANDIDATE_STARTS_SQL = _duplicate_starts_sql(
    _TRIGRAM_HASHES_SQL, "shiftright({} ^ {}, 31) = 0", f"int({{}} & {2**31 - 1})"
)
_CANDIDATE_TRIGRAMS_SQL = f"transform({_CANDIDATE_STARTS_SQL}, i -> named_struct('three', concat_ws(' ', {_TRIGRAM_SQL}), 'start', i))"
_REPEATED_STARTS_SQL = _duplicate_starts_sql(
    _CANDIDATE_TRIGRAMS_SQL, "{}.three = {}.three", "{}.start"
)
_REPEATED_WORD_COUNT_SQL = f"size(array_distinct(flatten(transform({_REPEATED_STARTS_SQL}, i -> array(i, i + 1, i + 2)))))"

_SIGNAL_FIELDS_SQL = rf"""named_struct(
    'n_words', bigint(size(words)),
    'word_chars', bigint(char_length(concat_ws('', words))),
    'n_symbols', bigint(regexp_count(unusual, '[#*$%&|<>]')),
    'n_dup_lines', bigint(size(lines) - size(array_distinct(lines))),
    'n_repeat_words', bigint(IF(size(words) < 4, 0, {_REPEATED_WORD_COUNT_SQL})),
    'n_lines', bigint(size(lines)),
    'n_capitals', bigint(regexp_count(unusual, r'\p{{Lu}}')),
    'n_non_letters', bigint(regexp_count(unusual, r'[^\p{{L}}\p{{M}}\s]')))"""
_SIGNAL_BINDINGS = {
    "words": f"regexp_extract_all(coalesce(text, ''), {WORD_PATTERN_SQL}, 0)",
    "lines": rf"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE {WORD_PATTERN_SQL})",
    "unusual": "regexp_replace(coalesce(text, ''), '[a-z ]+', '')",
}
SIGNALS_SQL = reduce(
    lambda body, binding: _bind_once_sql(*binding, body),
    _SIGNAL_BINDINGS.items(),
    _SIGNAL_FIELDS_SQL,
)


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute quality ``signals`` for each document, alongside its ``doc_id``, ``stratum`` and input ``row`` struct.

    A null text has no words. ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line, and
    ``n_repeat_words`` counts words in trigrams that occur more than once. No shuffle is needed. Very long texts are
    processed whole, in O(n log n) time and with all their words in memory. Empty input gives no rows.
    """
    rows = wrap_rows(
        docs, doc_id="doc_id", stratum=quoted(stratum), text="string(text)"
    )
    # The explode stops the optimizer from inlining the signals into later filters and recomputing them per field.
    return rows.select(
        "row", "doc_id", "stratum", explode(array(expr(SIGNALS_SQL))).alias("signals")
    )


def calibrate_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return a materialized table of ``cutoffs`` by rule name for each ``stratum``, with the supporting statistics.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Nulls are ignored, an id with both labels is
    good, and duplicate documents count once. Null is treated as its own stratum. Each stratum gets the certified
    configuration with the fewest errors on the labels; if several levels classify the labels identically, the middle
    one is used. A stratum is omitted if no configuration is certified (e.g. too few labels) or none does better than
    keeping every document.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("the rate and the confidence must lie between 0 and 1")
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_exprs(good="max(quality) = 1"))
    )
    eligible = (
        measured.filter(f"NOT ({BASE_FAILED_SQL})")
        .select("doc_id", "stratum", "signals")
        .distinct()
    )
    candidates = store(_count_rejections(eligible.join(doc_labels, "doc_id"), rules))

    n_test_sequences = candidates.select("stratum", "skipped").distinct().count()
    better_than_baseline = candidates.filter(
        f"rung < {N_CUTOFF_LEVELS} AND bad_rejected > good_rejected"
    )
    within_limit = better_than_baseline.filter(
        f"good_rejected < n_good * {double(max_false_rejection)}"
    )
    tested = within_limit.withColumn(
        "p_value",
        expr(binomial_cdf_sql("good_rejected", "n_good", max_false_rejection)),
    )
    certified = tested.filter(
        f"p_value * {n_test_sequences} <= {double(1 - confidence)}"
    )

    sort_order = [
        expr("good_rejected - bad_rejected"),
        "good_rejected",
        "rung",
        "skipped",
    ]
    midpoint_cutoffs = [
        f"{double_array_sql(rule.ladder())}[int((rung + last_alike) DIV 2)]"
        for rule in rules
    ]
    cutoffs = [
        f"{rule.name!r}, IF(skipped = {i}, NULL, {midpoint_cutoffs[i]})"
        for i, rule in enumerate(rules)
    ]
    stat_columns = ["n_good", "good_rejected", "n_bad", "bad_rejected", "p_value"]
    best = top_k_per_group(certified, "stratum", sort_order, k=1)
    selected = store(
        best.select(
            "stratum",
            *named_exprs(cutoffs=f"named_struct({', '.join(cutoffs)})"),
            *stat_columns,
        )
    )
    release(candidates)
    return selected


def apply_quality_rules(
    measured: DataFrame, cutoffs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``base_failed``, the names of the ``broken_rules``, and ``kept`` to every measured row, including duplicates.

    A value equal to its cutoff passes. Only the base rules apply in strata without cutoffs.
    """
    violations = [
        f"IF({rule.measure} > cutoffs.{quoted(rule.name)}, {rule.name!r}, NULL)"
        for rule in rules
    ]
    result_columns = named_exprs(
        base_failed=f"({BASE_FAILED_SQL})",
        broken_rules=f"array_compact(array({', '.join(violations)}))",
    )
    joined = lookup_join(
        measured, cutoffs.select("stratum", "cutoffs"), "stratum", null_safe=True
    )
    evaluated = joined.select(*measured.columns, *result_columns)
    return evaluated.withColumn(
        "kept", expr("NOT base_failed AND size(broken_rules) = 0")
    )


def filter_quality_documents(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Calibrate the default rules on the labelled subset of ``docs``, and return the rows that pass, unchanged.

    No text is shuffled, regardless of label count. Null and empty texts are dropped. Empty input gives empty output.
    """
    cutoffs = calibrate_cutoffs(
        measure(_prefilter_labelled(docs, labels), stratum), labels
    )
    return (
        apply_quality_rules(measure(docs, stratum), cutoffs)
        .filter("kept")
        .select("row.*")
    )


def binomial_cdf_sql(k: str, n: str, p: float) -> str:
    """Build SQL for the exact probability of at most ``k`` successes in ``n`` trials. Uses logs to avoid underflow."""
    log_p_zero = f"{n} * log1p(-{double(p)})"
    log_term = f"acc.term + ln(({n} - i + 1) / i * {double(p / (1 - p))})"
    log_total = (
        f"greatest(acc.total, {log_term}) + log1p(exp(-abs(acc.total - ({log_term}))))"
    )
    return f"""aggregate(slice(sequence(0, {k}), 2, int({k})), named_struct('term', {log_p_zero}, 'total', {log_p_zero}),
        (acc, i) -> named_struct('term', {log_term}, 'total', {log_total}), acc -> exp(acc.total))"""


def _prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return all labelled rows and a few false positives, using a Bloom filter of ids broadcast as 64-bit words."""
    n_words = min(labels.count() // 4 + 1, MAX_LABEL_FILTER_WORDS)
    word_index = f"pmod(xxhash64(bigint(doc_id)), {n_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(xxhash64({seed}, bigint(doc_id)) & 63))"
        for seed in range(3)
    )
    filter_words = labels.groupBy(*named_exprs(word=word_index)).agg(
        *named_exprs(set_bits=f"bit_or({bitmask})")
    )
    probed = wrap_rows(docs, word=word_index, bits=bitmask).join(
        broadcast(filter_words), "word"
    )
    return probed.filter("(bits & set_bits) = bits").select("row.*")


def _count_rejections(labelled: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Count the good and bad documents each configuration rejects, at the levels (``rung``) where the counts change.

    ``skipped`` is the index of the omitted rule, or -1 for none. Level ``N_CUTOFF_LEVELS`` means "never rejected".
    """
    first_failed_levels = [
        f"size(filter({double_array_sql(rule.ladder())}, c -> ({rule.measure} > c) IS NOT TRUE))"
        for rule in rules
    ]
    levels = labelled.select(
        "stratum",
        "good",
        *named_exprs(
            rungs=f"array({', '.join(first_failed_levels)}, {N_CUTOFF_LEVELS})"
        ),
    )
    exploded = levels.withColumn(
        "skipped", explode(sequence(lit(-1), lit(len(rules) - 1)))
    )
    grouped = exploded.groupBy(
        "stratum",
        "skipped",
        *named_exprs(rung="array_min(filter(rungs, (r, i) -> i != skipped))"),
    )
    window = Window.partitionBy("stratum", "skipped")
    return grouped.agg(
        *named_exprs(good="count_if(good)", bad="count_if(NOT good)")
    ).withColumns(
        {
            "last_alike": lead("rung", default=N_CUTOFF_LEVELS).over(
                window.orderBy("rung")
            )
            - 1,
            "n_good": F.sum("good").over(window),
            "n_bad": F.sum("bad").over(window),
            "good_rejected": F.sum("good").over(window.orderBy("rung")),
            "bad_rejected": F.sum("bad").over(window.orderBy("rung")),
        }
    )
