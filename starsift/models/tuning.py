"""Model comparison and shrinkage tuning for additive models.

Unless stated otherwise, errors are computed over the test rows whose five levels all occur in training.
"""

import logging
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from starsift.functions.dates import rating_year
from starsift.functions.expressions import (
    bigint_array_sql,
    double,
    double_array_sql,
    named_exprs,
    string_array_sql,
)
from starsift.models.effects import DEFAULT_SHRINKAGE, EFFECTS, Shrinkage
from starsift.models.evaluation import NESTED_MODEL_LABELS
from starsift.models.trials import Experiment, Split
from starsift.sources.tables import empty_table

logger = logging.getLogger(__name__)

# Candidate shrinkages: 2 to 6 in steps of 0.1, or in steps of 1 for cross-validation.
SHRINKAGE_GRID = tuple(tenths / 10 for tenths in range(20, 61))
COARSE_GRID = (2, 3, 4, 5, 6)
FOLDS = 5

TUNED_LABEL = "Regularization"

# The six nested models as trials: zero shrinkage for included effects, and infinite shrinkage for excluded ones.
NESTED_MODEL_SHRINKAGES = tuple(
    Shrinkage(*[0.0] * n_used, *[math.inf] * (len(EFFECTS) - n_used))
    for n_used in range(len(NESTED_MODEL_LABELS))
)

# The per-effect shrinkage search ignores RMSE improvements smaller than this.
SEARCH_TOLERANCE = 5e-7

RMSE = "sqrt(try_divide(squares, n))"

BACKTEST_SCHEMA = "rating_year int, n_train bigint, n bigint, n_cold bigint, rmse_mean double, rmse double"


def score_trials(
    experiment: Experiment, shrinkages: Sequence[float | Shrinkage]
) -> DataFrame:
    """Return one row per ``trial`` with the scored row count ``n`` and the ``rmse`` (null if no rows were scored)."""
    return experiment.errors(shrinkages).select("trial", "n", *named_exprs(rmse=RMSE))


def sweep_shrinkage(
    experiment: Experiment, grid: Sequence[float] = SHRINKAGE_GRID
) -> DataFrame:
    """Return the RMSE at each shrinkage ``lam``. ``is_best`` flags the lowest; ties go to the smallest shrinkage."""
    return build_sweep_curve(score_trials(experiment, grid), grid)


def score_comparison_trials(
    experiment: Experiment, grid: Sequence[float] = SHRINKAGE_GRID
) -> DataFrame:
    """Score the grid and nested models in the same passes, for ``build_sweep_curve`` and ``build_comparison_table``."""
    return score_trials(experiment, [*grid, *NESTED_MODEL_SHRINKAGES])


def build_sweep_curve(
    scores: DataFrame, grid: Sequence[float] = SHRINKAGE_GRID
) -> DataFrame:
    """Build the ``sweep_shrinkage`` result from scores whose first trials correspond to ``grid``."""
    grid_cols = named_exprs(step="trial + 1", lam=f"{double_array_sql(grid)}[trial]")
    curve = scores.filter(f"trial < {len(grid)}").select(*grid_cols, "n", "rmse")
    is_best = (
        "rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse NULLS LAST, lam) = 1"
    )
    return curve.select("*", *named_exprs(is_best=is_best))


def build_comparison_table(
    scores: DataFrame, grid: Sequence[float] = SHRINKAGE_GRID
) -> DataFrame:
    """Compare the six nested models and the best regularized one, each with its ``gain`` over the previous step."""
    is_grid_trial = f"trial < {len(grid)}"
    step_cols = named_exprs(
        step=f"IF({is_grid_trial}, {len(NESTED_MODEL_SHRINKAGES)}, trial - {len(grid)}) + 1",
        lam=f"IF({is_grid_trial}, {double_array_sql(grid)}[trial], 0)",
    )
    label = named_exprs(
        model=f"{string_array_sql([*NESTED_MODEL_LABELS, TUNED_LABEL])}[step - 1]"
    )
    return (
        scores.select(*step_cols, "n", "rmse")
        .groupBy("step")
        .agg(*named_exprs(best="min(struct(rmse, lam, n))"))
        .select("step", *label, "best.lam", "best.n", "best.rmse")
        .select("*", *named_exprs(gain="lag(rmse) OVER (ORDER BY step) - rmse"))
    )


def run_ablation(
    experiment: Experiment, shrinkage: float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """Refit without each ``effect`` in turn, and return the RMSE and its ``increase`` over the full model.

    The nested models attribute variance shared by two effects to the earlier one. Ablation shows each effect's unique
    contribution.
    """
    full_model = Shrinkage.of(shrinkage)
    scores = score_trials(
        experiment,
        [
            *[full_model._replace(**{effect: math.inf}) for effect in EFFECTS],
            full_model,
        ],
    )
    increase = named_exprs(
        increase=f"rmse - max(IF(trial = {len(EFFECTS)}, rmse, NULL)) OVER ()"
    )
    ablation_scores = scores.select("*", *increase).filter(f"trial < {len(EFFECTS)}")
    return ablation_scores.select(
        *named_exprs(effect=f"{string_array_sql(EFFECTS)}[trial]"),
        "n",
        "rmse",
        "increase",
    )


def select_best_shrinkage(curve: DataFrame) -> float:
    """Return the best shrinkage of a sweep, or the smallest if no rows could be scored."""
    return curve.orderBy(desc("is_best"), "lam").first().lam


def cross_validate(
    ratings: DataFrame,
    movies: DataFrame,
    grid: Sequence[float] = COARSE_GRID,
    folds: int = FOLDS,
) -> DataFrame:
    """Return the out-of-fold RMSE per shrinkage and ``fold``, with ``cv_rmse`` pooled over all folds.

    The fold is ``(user_id + movie_id) mod folds``, which keeps a re-rating in the same fold as the original rating.
    """
    fold_col = named_exprs(
        slice=f"int((pmod(user_id, {folds}) + pmod(movie_id, {folds})) % {folds})"
    )
    splits = [
        Split(tuple(fold for fold in range(folds) if fold != test_fold), test_fold)
        for test_fold in range(folds)
    ]
    errors = Experiment(ratings.select("*", *fold_col), movies, splits).errors(grid)
    pooled_rmse = "sqrt(try_divide(sum(squares) OVER (PARTITION BY trial), sum(n) OVER (PARTITION BY trial)))"
    lam = lit(list(grid))[col("trial")].alias("lam")
    return errors.select(
        lam,
        *named_exprs(fold="split"),
        "n",
        *named_exprs(rmse=RMSE, cv_rmse=pooled_rmse),
    )


def backtest(
    ratings: DataFrame, movies: DataFrame, shrinkage: float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """Return the RMSE of the model and a mean-only baseline for each rating year but the first, fit on earlier years.

    Every row of the test year is scored; unseen levels contribute zero, and ``n_cold`` counts the rows with an unseen
    user or movie. The test year is itself always unseen, so only the other four effects contribute.
    """
    dated_ratings = ratings.filter("ts IS NOT NULL").withColumn("slice", rating_year())
    moments = named_exprs(n="count(*)", mean="avg(rating)", variance="var_pop(rating)")
    years = sorted(dated_ratings.groupBy("slice").agg(*moments).collect())
    if len(years) < 2:
        return empty_table(ratings.sparkSession, BACKTEST_SCHEMA)

    test_years = years[1:]
    splits = [
        Split(tuple(earlier.slice for earlier in years if earlier < year), year.slice)
        for year in test_years
    ]
    experiment = Experiment(dated_ratings, movies, splits)
    baseline_rmses = [
        math.sqrt(year.variance + (year.mean - mu) ** 2)
        for year, mu in zip(test_years, experiment.means)
    ]
    columns = named_exprs(
        rating_year=f"int({bigint_array_sql(year.slice for year in test_years)}[split])",
        n_train=f"{bigint_array_sql(accumulate(year.n for year in years))}[split]",
        n="n",
        n_cold="n_cold",
        rmse_mean=f"{double_array_sql(baseline_rmses)}[split]",
        rmse=RMSE,
    )
    return experiment.errors([shrinkage], score_unseen=True).select(*columns)


def search_shrinkages(
    experiment: Experiment, grid: Sequence[float] = SHRINKAGE_GRID
) -> tuple[Shrinkage, float | None]:
    """Tune one shrinkage per effect by coordinate search, and return the result with its RMSE.

    The search stops when neither a single-effect change nor a uniform value improves the RMSE. Each step scores every
    single-effect change. The effects barely interact, so the step then applies the best value for all five at once.
    If that does not help, it falls back to the best combination scored so far.
    """
    rmse_cache: dict[Shrinkage, float] = {}

    def score_candidates(candidates: list[Shrinkage]) -> None:
        unscored = sorted(set(candidates) - set(rmse_cache))
        for score in score_trials(experiment, unscored).collect() if unscored else []:
            rmse_cache[unscored[score.trial]] = (
                math.inf if score.rmse is None else score.rmse
            )

    uniform_candidates = [Shrinkage.of(value) for value in grid]
    current = min(
        uniform_candidates,
        key=lambda shrinkage: abs(shrinkage.movie - DEFAULT_SHRINKAGE),
    )
    prev_best_rmse = math.inf
    while True:
        sweeps = [
            [current._replace(**{effect: value}) for value in grid]
            for effect in EFFECTS
        ]
        score_candidates(
            uniform_candidates + [candidate for sweep in sweeps for candidate in sweep]
        )
        best = min(sorted(rmse_cache), key=rmse_cache.get)
        logger.info(
            "error %.7f at %s; the lowest so far is %.7f",
            rmse_cache[current],
            current,
            rmse_cache[best],
        )
        if rmse_cache[current] <= rmse_cache[best] + SEARCH_TOLERANCE:
            return current, (
                rmse_cache[current] if math.isfinite(rmse_cache[current]) else None
            )
        combined = Shrinkage(
            *[min(sweep, key=rmse_cache.get)[i] for i, sweep in enumerate(sweeps)]
        )
        current, prev_best_rmse = (
            combined if rmse_cache[current] <= prev_best_rmse else best
        ), rmse_cache[best]


def build_shrinkage_table(
    experiment: Experiment, grid: Sequence[float] = SHRINKAGE_GRID
) -> DataFrame:
    """Run ``search_shrinkages`` and return one row per ``effect`` with its ``lam`` and the model's ``rmse``."""
    shrinkage, rmse = search_shrinkages(experiment, grid)
    values_sql = ", ".join(
        f"('{effect}', {double(lam)}, {double(rmse)})"
        for effect, lam in zip(EFFECTS, shrinkage)
    )
    return experiment.spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS chosen(effect, lam, rmse)"
    )
