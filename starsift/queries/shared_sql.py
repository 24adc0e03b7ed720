"""DuckDB SQL fragments shared by the reference queries. They favor readability over performance."""

VALID_RATING_FILTER = "rating BETWEEN 0.5 AND 5"

RELEASE_YEAR = "TRY_CAST(regexp_extract(title, '(?s)([0-9]{4}).$', 1) AS INTEGER)"

RATING_DAY = "CAST(make_timestamp(ts * 1000000) AS DATE)"

RATING_YEAR = f"CAST(year({RATING_DAY}) AS INTEGER)"

PRIMARY_GENRE = """
    CASE WHEN contains(genres, 'Drama') THEN 'Drama'
         WHEN contains(genres, 'Romance') THEN 'Romance'
         WHEN contains(genres, 'Thriller') THEN 'Thriller'
         WHEN contains(genres, 'Comedy') THEN 'Comedy' END"""

EFFECT_LEVEL_COLUMNS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "release_year": "release_year",
    "rating_year": "rating_year",
}


def enriched_ratings_sql(ratings: str, movies: str = "movies") -> str:
    """Build a subquery that enriches every row of ``ratings`` with movie attributes and the rating year."""
    return f"""(
        SELECT r.*, title, genres, {RELEASE_YEAR} AS release_year, {RATING_YEAR} AS rating_year
        FROM {ratings} AS r LEFT JOIN {movies} USING (movie_id))"""


def rating_facts_sql(ratings: str = "ratings") -> str:
    """Build a subquery for the valid rows of ``ratings``, enriched with movie attributes and the rating year."""
    return (
        f"(SELECT * FROM {enriched_ratings_sql(ratings)} WHERE {VALID_RATING_FILTER})"
    )


def rmse(prediction: str = "prediction") -> str:
    return f"sqrt(avg(({prediction} - rating) ** 2))"


def snap_to_zero_sql(expr: str) -> str:
    return f"CASE WHEN abs({expr}) <= 1e-9 THEN 0 ELSE {expr} END"


def fit_ctes(model: str, training_query: str, omitted_step: str = "NULL") -> str:
    """Build the CTEs ``<model>_mean`` and ``<model>_<effect>``, fitting each ``run`` separately on row-level data.

    ``training_query`` selects rating facts with the additional columns ``run``, ``lam`` and ``mu``.
    ``omitted_step`` is a SQL expression for the zero-based index of the effect to omit from a run.
    """
    ctes = [
        f"{model}_0 AS (SELECT * EXCLUDE (title), rating - mu AS residual FROM ({training_query}))",
        f"{model}_mean AS (SELECT run, count(*) AS n_train, max(mu) AS mu FROM {model}_0 GROUP BY run)",
    ]
    for step, (effect, level_col) in enumerate(EFFECT_LEVEL_COLUMNS.items()):
        ctes.append(f"""{model}_{effect} AS (
            SELECT run, {level_col} AS level, count(*) AS n,
                   CASE WHEN {omitted_step} = {step} THEN 0 ELSE sum(residual) / (count(*) + lam) END AS coef
            FROM {model}_{step} GROUP BY run, lam, {level_col})""")
        ctes.append(
            f"""{model}_{step + 1} AS (
            SELECT r.* REPLACE (residual - coef AS residual)
            FROM {model}_{step} AS r
            JOIN {model}_{effect} AS e ON e.run = r.run AND e.level IS NOT DISTINCT FROM r.{level_col})"""
        )
    return ",\n".join(ctes)


def single_fit_ctes(model: str, shrinkage: float, ratings: str = "ratings") -> str:
    """Call ``fit_ctes`` for a single run, numbered 0."""
    return fit_ctes(
        model,
        f"SELECT *, 0 AS run, {shrinkage}::DOUBLE AS lam, avg(rating) OVER () AS mu FROM {rating_facts_sql(ratings)}",
    )


def score_sql(model: str, facts_query: str) -> str:
    """Build a subquery that scores ``facts_query`` with the models from ``fit_ctes``, joining on its ``run`` column."""
    columns = ", ".join(
        f"e_{effect}.coef AS b_{effect}, e_{effect}.n AS n_{effect}"
        for effect in EFFECT_LEVEL_COLUMNS
    )
    joins = "\n".join(
        f"LEFT JOIN {model}_{effect} AS e_{effect} "
        f"ON e_{effect}.run = r.run AND e_{effect}.level IS NOT DISTINCT FROM r.{level_col}"
        for effect, level_col in EFFECT_LEVEL_COLUMNS.items()
    )
    return f"""(
        SELECT r.*, m.mu, m.n_train, {columns},
               m.mu + b_movie + b_user + b_genres + b_release_year + b_rating_year AS prediction
        FROM ({facts_query}) AS r LEFT JOIN {model}_mean AS m ON m.run = r.run
        {joins})"""


def single_score_sql(model: str, facts_subquery: str) -> str:
    """Build a subquery that scores ``facts_subquery`` with the model from ``single_fit_ctes``."""
    return score_sql(model, f"SELECT *, 0 AS run FROM {facts_subquery}")
