"""DuckDB reference SQL for the additive model queries. Each shrinkage value and split is fitted independently."""

from starsift.models.evaluation import NESTED_MODEL_LABELS
from starsift.queries.shared_sql import (
    EFFECT_LEVEL_COLUMNS,
    enriched_ratings_sql,
    rating_facts_sql,
    fit_ctes,
    rmse,
    score_sql,
    single_fit_ctes,
    single_score_sql,
    snap_to_zero_sql,
)

_PROBE = rating_facts_sql("probe_ratings")
_UNREGULARIZED_FIT = single_fit_ctes("plain", 0)
_REGULARIZED_FIT = single_fit_ctes("shrunk", 4.8)
_UNREGULARIZED_PROBE = (
    f"(SELECT * FROM {single_score_sql('plain', _PROBE)} WHERE prediction IS NOT NULL)"
)
_REGULARIZED_PROBE = (
    f"(SELECT * FROM {single_score_sql('shrunk', _PROBE)} WHERE prediction IS NOT NULL)"
)

# Prediction expressions for the six nested models.
_NESTED_PREDICTIONS = [
    " + ".join(
        ["mu", *[f"b_{effect}" for effect in list(EFFECT_LEVEL_COLUMNS)[:n_effects]]]
    )
    for n_effects in range(len(EFFECT_LEVEL_COLUMNS) + 1)
]


def _coefficients(model: str) -> str:
    selects = [
        f"""SELECT '{effect}' AS effect, CAST(level AS VARCHAR) AS level, n, {snap_to_zero_sql("coef")} AS coef
            FROM {model}_{effect}"""
        for effect in EFFECT_LEVEL_COLUMNS
    ]
    return " UNION ALL ".join(
        [*selects, f"SELECT 'mu', NULL, count(*), max(mu) FROM {model}_0"]
    )


def _join_runs(runs_query: str, relation: str, condition: str = "true") -> str:
    return f"SELECT * FROM ({runs_query}) JOIN {relation} ON {condition}"


def _with_mean(query: str) -> str:
    return f"SELECT *, avg(rating) OVER (PARTITION BY run) AS mu FROM ({query})"


UNREGULARIZED_COEFFICIENTS = f"WITH {_UNREGULARIZED_FIT} {_coefficients('plain')}"

REGULARIZED_COEFFICIENTS = f"WITH {_REGULARIZED_FIT} {_coefficients('shrunk')}"

_HISTORY_AND_FEED = """(
    SELECT user_id, movie_id, rating, ts FROM ratings
    UNION ALL
    SELECT user_id, movie_id, rating, ts FROM (SELECT DISTINCT * FROM rating_feed))"""

REFRESHED_COEFFICIENTS = f"""
    WITH {_REGULARIZED_FIT}, {single_fit_ctes("refreshed", 4.8, _HISTORY_AND_FEED)}
    SELECT later.*, earlier.coef AS old_coef
    FROM ({_coefficients("refreshed")}) AS later
    LEFT JOIN ({_coefficients("shrunk")}) AS earlier
        ON earlier.effect = later.effect AND earlier.level IS NOT DISTINCT FROM later.level"""

EXAM_PREDICTIONS = f"""
    WITH {_REGULARIZED_FIT}
    SELECT user_id, movie_id, rating, ts, b_movie, b_user, b_genres, b_release_year, b_rating_year, prediction
    FROM {single_score_sql("shrunk", enriched_ratings_sql("exam_ratings"))}"""

PROBE_ERROR = f"""
    WITH {_REGULARIZED_FIT}
    SELECT count(*) AS n, count(*) - count(prediction) AS n_missing,
           CASE WHEN count(*) = count(prediction) THEN {rmse()} END AS rmse, {rmse()} AS rmse_scored
    FROM {single_score_sql("shrunk", _PROBE)} WHERE n_user > 0 AND n_movie > 0"""

ERROR_BY_SEGMENT = f"WITH {_REGULARIZED_FIT}, probe AS {_REGULARIZED_PROBE} " + " UNION ALL ".join(
    f"""SELECT '{segment}' AS segment, CAST({segment} AS VARCHAR) AS level, count(*) AS n,
               avg(prediction - rating) AS bias, avg(abs(prediction - rating)) AS mae, {rmse()} AS rmse
        FROM probe GROUP BY {segment}"""
    for segment in ("genres", "release_year", "rating_year")
)

CALIBRATION = f"""
    WITH {_REGULARIZED_FIT}
    SELECT CAST(floor(2 * prediction + 0.5) AS INTEGER) AS half_stars, count(*) AS n, avg(prediction) AS avg_prediction,
           avg(rating) AS avg_rating, {rmse()} AS rmse, {rmse("least(greatest(prediction, 0.5), 5)")} AS rmse_clipped
    FROM {_REGULARIZED_PROBE} GROUP BY ALL"""

ERROR_BY_COVERAGE = f"""
    WITH {_REGULARIZED_FIT}
    SELECT CASE WHEN n_user > 0 AND n_movie > 0 THEN 'known' WHEN n_movie > 0 THEN 'new_user'
                WHEN n_user > 0 THEN 'new_movie' ELSE 'both_new' END AS coverage,
           count(*) AS n, {rmse("mu")} AS rmse_mean,
           {rmse(" + ".join(["mu", *[f"coalesce(b_{effect}, 0)" for effect in EFFECT_LEVEL_COLUMNS]]))} AS rmse
    FROM {single_score_sql("shrunk", rating_facts_sql("exam_ratings"))} GROUP BY ALL"""

EFFECT_GAINS = f"WITH {_UNREGULARIZED_FIT}, probe AS {_UNREGULARIZED_PROBE} " + " UNION ALL ".join(
    f"""SELECT '{effect}' AS effect, count(*) AS n, CASE WHEN count(*) > 1 THEN avg(gain) END AS mse_gain,
               stddev_samp(gain) / sqrt(count(*)) AS std_error
        FROM (SELECT ({before} - rating) ** 2 - ({after} - rating) ** 2 AS gain FROM probe)"""
    for effect, before, after in zip(
        EFFECT_LEVEL_COLUMNS, _NESTED_PREDICTIONS, _NESTED_PREDICTIONS[1:]
    )
)

ERROR_BY_SUPPORT = f"""
    WITH {_UNREGULARIZED_FIT}, {_REGULARIZED_FIT},
    probe AS (SELECT false AS shrunk, * FROM {_UNREGULARIZED_PROBE} UNION ALL SELECT true, * FROM {_REGULARIZED_PROBE}),
    sides AS (SELECT 'movie' AS side, n_movie AS n_rows, * FROM probe UNION ALL SELECT 'user', n_user, * FROM probe)
    SELECT side, CAST(2 ** floor(log2(n_rows)) AS BIGINT) AS support, count(*) FILTER (shrunk) AS n,
           {rmse("CASE WHEN NOT shrunk THEN prediction END")} AS rmse_plain,
           {rmse("CASE WHEN shrunk THEN prediction END")} AS rmse_shrunk
    FROM sides GROUP BY ALL"""

NESTED_MODEL_ERRORS = f"WITH {_UNREGULARIZED_FIT}, probe AS {_UNREGULARIZED_PROBE} " + " UNION ALL ".join(
    f"SELECT {step} AS step, '{label}' AS model, count(*) AS n, {rmse(prediction)} AS rmse FROM probe"
    for step, (label, prediction) in enumerate(
        zip(NESTED_MODEL_LABELS, _NESTED_PREDICTIONS), start=1
    )
)

_GRID = (
    "SELECT CAST(range AS INTEGER) AS run, (19 + range) / 10 AS lam FROM range(1, 42)"
)

SWEEP_ERRORS = f"""
    WITH {fit_ctes("sweep", _with_mean(_join_runs(_GRID, rating_facts_sql())))},
    errors AS (
        SELECT run, count(prediction) AS n, {rmse()} AS rmse FROM {score_sql("sweep", _join_runs(_GRID, _PROBE))} GROUP BY run)
    SELECT run AS step, lam, coalesce(n, 0) AS n, rmse,
           rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse NULLS LAST, lam) = 1 AS is_best
    FROM ({_GRID}) LEFT JOIN errors USING (run)"""

_BEST_SWEEP_RESULT = (
    f"(SELECT lam, rmse FROM ({SWEEP_ERRORS}) ORDER BY is_best DESC, lam LIMIT 1)"
)

MODEL_COMPARISON = f"""
    SELECT *, lag(rmse) OVER (ORDER BY step) - rmse AS gain
    FROM (SELECT step, model, 0::DOUBLE AS lam, rmse FROM ({NESTED_MODEL_ERRORS})
          UNION ALL
          SELECT 7, 'Regularization', lam, rmse FROM {_BEST_SWEEP_RESULT})"""

_ABLATIONS = "SELECT range AS run, 4.8::DOUBLE AS lam FROM range(6)"

ABLATION_ERRORS = f"""
    WITH {fit_ctes("ablated", _with_mean(_join_runs(_ABLATIONS, rating_facts_sql())), omitted_step="run")},
    errors AS (
        SELECT run, count(prediction) AS n, {rmse()} AS rmse
        FROM {score_sql("ablated", _join_runs(_ABLATIONS, _PROBE))} GROUP BY run)
    SELECT {list(EFFECT_LEVEL_COLUMNS)}[run + 1] AS effect, coalesce(n, 0) AS n, rmse,
           rmse - (SELECT rmse FROM errors WHERE run = 5) AS increase
    FROM ({_ABLATIONS}) LEFT JOIN errors USING (run) WHERE run < 5"""


def _variance_components(effect: str, relation: str) -> str:
    return f"""
        SELECT '{effect}' AS effect, count(*) AS n_levels, sum(spread * (n - 1)) / sum(n - 1) AS within_variance,
               var_samp(mean) - within_variance * avg(1 / n) AS between_variance,
               CASE WHEN between_variance > 0 THEN within_variance / between_variance END AS lam
        FROM (SELECT count(*) AS n, avg(rating) AS mean, var_samp(rating) AS spread
              FROM {relation} GROUP BY {EFFECT_LEVEL_COLUMNS[effect]})"""


ESTIMATED_SHRINKAGES = f"""
    WITH by_movie AS ({_variance_components("movie", rating_facts_sql())}),
    centred AS (SELECT *, rating - avg(rating) OVER () AS excess, (SELECT lam FROM by_movie) AS lam FROM {rating_facts_sql()}),
    residuals AS (
        SELECT user_id, rating - coalesce(sum(excess) OVER movie / (count(*) OVER movie + lam), 0) AS rating
        FROM centred WINDOW movie AS (PARTITION BY movie_id))
    FROM by_movie UNION ALL {_variance_components("user", "residuals")}"""

NOISE_FLOOR = f"""
    SELECT count(*) AS n_pairs, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings,
           count(*) FILTER (n_values > 1) AS n_changed, sqrt(sum(spread * (n - 1)) / sum(n - 1)) AS rmse_floor
    FROM (SELECT count(*) AS n, count(DISTINCT rating) AS n_values, var_samp(rating) AS spread
          FROM (SELECT DISTINCT * FROM {rating_facts_sql()}) GROUP BY user_id, movie_id HAVING n > 1)"""

_DEVELOPMENT = rating_facts_sql(
    "(SELECT * FROM ratings UNION ALL SELECT * FROM probe_ratings)"
)

_REFIT = f"""
    chosen AS MATERIALIZED (SELECT 0 AS run, lam, (SELECT avg(rating) FROM {rating_facts_sql()}) AS mu FROM {_BEST_SWEEP_RESULT}),
    {fit_ctes("refit", _join_runs("SELECT * FROM chosen", _DEVELOPMENT))}"""

FINAL_COEFFICIENTS = f"""
    WITH {_REFIT}
    SELECT *, (SELECT lam FROM chosen) AS lam,
           (SELECT {rmse()} FROM {single_score_sql("refit", rating_facts_sql("exam_ratings"))}) AS holdout_rmse
    FROM (FROM ({_coefficients("refit")}) WHERE effect != 'mu'
          UNION ALL
          SELECT 'mu', NULL, count(*), avg(rating) FROM {rating_facts_sql()})"""

FINAL_ERROR = f"""
    WITH {_REFIT}
    SELECT (SELECT lam FROM chosen) AS lam, (SELECT mu FROM chosen) AS mu, count(prediction) AS n, {rmse()} AS rmse,
           {rmse()} < 0.8649 AS meets_target
    FROM {single_score_sql("refit", rating_facts_sql("exam_ratings"))}"""

_FOLD_RUNS = """
    SELECT range AS run, CAST(2 + range // 5 AS INTEGER) AS lam, CAST(range % 5 AS INTEGER) AS fold FROM range(25)"""
_FOLD_EXPR = "((user_id::HUGEINT + movie_id) % 5 + 5) % 5"

CROSS_VALIDATION_ERRORS = f"""
    WITH {fit_ctes("folds", _with_mean(_join_runs(_FOLD_RUNS, rating_facts_sql(), f"{_FOLD_EXPR} != fold")))},
    errors AS (
        SELECT run, count(prediction) AS n, sum((prediction - rating) ** 2) AS squares
        FROM {score_sql("folds", _join_runs(_FOLD_RUNS, rating_facts_sql(), f"{_FOLD_EXPR} = fold"))} GROUP BY run)
    SELECT lam, fold, coalesce(errors.n, 0) AS n, sqrt(squares / errors.n) AS rmse,
           sqrt(sum(squares) OVER (PARTITION BY lam) / sum(errors.n) OVER (PARTITION BY lam)) AS cv_rmse
    FROM ({_FOLD_RUNS}) LEFT JOIN errors USING (run)"""

_YEAR_RUNS = (
    f"SELECT DISTINCT rating_year AS run, 4.8::DOUBLE AS lam FROM {rating_facts_sql()}"
)

BACKTEST_ERRORS = f"""
    WITH {fit_ctes("past", _with_mean(_join_runs(_YEAR_RUNS, rating_facts_sql(), "rating_year < run")))}
    SELECT rating_year, n_train, count(*) AS n, count(*) FILTER (n_user IS NULL OR n_movie IS NULL) AS n_cold,
           {rmse("mu")} AS rmse_mean,
           {rmse(" + ".join(["mu", *[f"coalesce(b_{effect}, 0)" for effect in list(EFFECT_LEVEL_COLUMNS)[:4]]]))} AS rmse
    FROM {score_sql("past", _join_runs(_YEAR_RUNS, rating_facts_sql(), "rating_year = run"))} WHERE n_train > 0 GROUP BY ALL"""
