"""Mix sources to target weights by upsampling and downsampling their documents, entirely in Spark SQL.

Document sizes are summed per source, and each source gets a target size and a sampling rate of target / size. Each
document is emitted ``floor(rate)`` times, plus once more if its hash falls below the fractional part of the rate. The
source table stays distributed, so sources can be as fine-grained as web domains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from starsift.functions.expressions import double, double_array_sql, named_exprs
from starsift.llm.rows import WORD_PATTERN_SQL, wrap_rows, store
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import rank_all

WORD_COUNT_SQL = f"regexp_count(text, {WORD_PATTERN_SQL})"

WEIGHT_CYCLE = (5, 2, 1)
BUDGET = 1.5
MAX_EPOCHS = 2.0


def with_sizes(docs: DataFrame, size: str = WORD_COUNT_SQL) -> DataFrame:
    """Wrap each input in a ``row`` struct, with ``doc_id``, ``source`` and the SQL expression ``size`` (0 if null)."""
    return wrap_rows(
        docs, doc_id="doc_id", source="source", size=f"bigint(coalesce({size}, 0))"
    )


def compute_source_sizes(sized_docs: DataFrame) -> DataFrame:
    """Return a materialized table of the total ``source_size`` per ``source``. Null sources form their own group."""
    return store(
        sized_docs.groupBy("source").agg(*named_exprs(source_size="sum(size)"))
    )


def assign_cyclic_weights(
    sources: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each source a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    ranked = rank_all(sources, [asc_nulls_last("source")])
    return ranked.select(
        *sources.columns,
        *named_exprs(
            weight=f"{double_array_sql(cycle)}[int((place - 1) % {len(cycle)})]"
        ),
    )


def compute_targets(
    sources: DataFrame, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Add ``target`` and ``rate`` to a materialized table of sources with ``source_size`` and ``weight``.

    Allocates ``budget`` times the total size across sources by weight. Each target is capped at ``max_epochs`` times
    the source's size, and the excess is redistributed among the other sources until none exceeds its cap. Sources with
    zero size or no positive weight get a target of 0. If all sources are capped, the remaining budget is unused.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("the budget and the number of epochs can't be negative")
    cap = f"({double(max_epochs)} * source_size)"
    weight = "greatest(double(weight), 0)"
    size_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = f"{cap} < {double(size_per_weight)} * {weight}"
        totals = sources.selectExpr(
            f"count_if({is_capped}) AS n_full",
            "sum(source_size) AS size",
            f"sum(IF({is_capped}, source_size, 0)) AS full_size",
            f"sum(IF({is_capped}, 0, {weight})) AS open_weight",
        ).first()
        if totals.n_full <= n_capped or not totals.open_weight:
            break
        size_per_weight = (
            budget * totals.size - max_epochs * totals.full_size
        ) / totals.open_weight
        n_capped = totals.n_full
    targets = sources.withColumn(
        "target", expr(f"least({cap}, {double(size_per_weight)} * {weight})")
    )
    return targets.withColumn(
        "rate", expr("coalesce(try_divide(target, source_size), 0)")
    )


def sample_copy_counts(
    sized_docs: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Add ``n_copies`` and the source's ``source_size``, ``target`` and ``rate`` to each row from ``with_sizes``.

    Sampling depends only on the seed and the row's id, source and size, any of which may be null, so it is
    deterministic across reruns and task retries. Duplicate rows each count and get the same result. Sources missing
    from ``targets`` get zero copies.
    """
    rates = targets.select("source", "source_size", "target", "rate")
    uniform = f"shiftrightunsigned(xxhash64({seed}, doc_id, source, size), 11) / {double(2**53)}"
    n_copies = f"coalesce(floor(rate) + IF({uniform} < rate - floor(rate), 1, 0), 0)"
    return lookup_join(sized_docs, rates, "source", null_safe=True).withColumn(
        "n_copies", expr(n_copies)
    )


def plan_mix(
    sized_docs: DataFrame,
    weights: DataFrame | None = None,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Compute targets for ``with_sizes`` output, using a table of ``source`` and ``weight`` or the default cycle."""
    sources = compute_source_sizes(sized_docs)
    if weights is None:
        return compute_targets(assign_cyclic_weights(sources), budget, max_epochs)
    weights = weights.groupBy("source").agg(*named_exprs(weight="sum(weight)"))
    return compute_targets(
        store(lookup_join(sources, weights, "source", null_safe=True)),
        budget,
        max_epochs,
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
    *,
    size: str = WORD_COUNT_SQL,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged once per sampled copy. Empty input gives empty output.

    A null text has size 0. Very long texts are counted and sampled whole, so one can push its source over the target.
    """
    sized_docs = with_sizes(docs, size)
    sampled = sample_copy_counts(
        sized_docs, plan_mix(sized_docs, weights, budget, max_epochs), seed
    )
    return sampled.selectExpr("row", "explode(array_repeat(0, int(n_copies)))").select(
        "row.*"
    )
