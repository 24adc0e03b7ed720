from datetime import date

import pytest

from starsift.functions import dates, movies, numbers, text
from starsift.functions.expressions import (
    bigint_array_sql,
    double,
    double_array_sql,
    named_exprs,
)
from starsift.session import settings
from tests.support import make_df

NAN, INF = float("nan"), float("inf")

CASES = {
    "release_year": (
        movies.release_year,
        "string",
        {
            "Alpha (1995)": 1995,
            "Alpha (1995) ": None,
            "1995": None,
            "0042)": 42,
            "X (+995)": None,
            "X (１９９５)": None,
            None: None,
        },
    ),
    "primary_genre": (
        movies.primary_genre,
        "string",
        {
            "Comedy|Drama": "Drama",
            "Thriller|Romance": "Romance",
            "Comedy|Thriller": "Thriller",
            "Dark Comedy": "Comedy",
            "Docudrama": None,
        },
    ),
    "single_genre": (
        movies.single_genre,
        "string",
        {"Drama": "Drama", "Drama ": None, "Drama|Drama": None, None: None},
    ),
    "genre_names": (
        movies.genre_names,
        "string",
        {" Sport |Drama||Drama ": ["Sport", "Drama"], "": [], None: None},
    ),
    "rating_year": (
        dates.rating_year,
        "bigint",
        {946684799: 1999, 946684800: 2000, -1: 1969, 0: 1970, None: None},
    ),
    "week_start": (
        dates.week_start,
        "bigint",
        {0: date(1969, 12, 29), 345599: date(1969, 12, 29), 345600: date(1970, 1, 5)},
    ),
    "parse_integer": (
        text.parse_integer,
        "string",
        {
            " 12 ": 12,
            "+7": 7,
            "-007": -7,
            "3.7": None,
            "1\t": None,
            "": None,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
        },
    ),
    "parse_decimal": (
        text.parse_decimal,
        "string",
        {
            " 4.5": 4.5,
            ".5": 0.5,
            "5.": 5.0,
            "-1": -1.0,
            ".": None,
            "NaN": None,
            "4d": None,
            "4e0": None,
            "3,5": None,
        },
    ),
    "split_fields": (
        lambda line: text.split_fields(line, "|."),
        "string",
        {"a|.|.b|c|.": ["a", "", "b|c", ""]},
    ),
    "on_scale": (
        numbers.on_scale,
        "double",
        {0.5: True, 5.0: True, 0.0: False, 5.5: False, NAN: False, None: None},
    ),
    "clip_to_scale": (
        numbers.clip_to_scale,
        "double",
        {-1.0: 0.5, 3.3: 3.3, 7.0: 5.0, None: None},
    ),
    "finite": (numbers.finite, "double", {1.5: 1.5, NAN: None, INF: None, -INF: None}),
    "snap_to_zero": (
        numbers.snap_to_zero,
        "double",
        {1e-10: 0.0, -1e-10: 0.0, 1e-8: 1e-8, None: None},
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_column_function(spark, name, ansi):
    function, data_type, expected = CASES[name]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = (
            make_df(spark, [(value,) for value in expected], f"x {data_type}")
            .select(function("x"))
            .collect()
        )
    assert [row[0] for row in results] == list(expected.values())


def test_rmse_ignores_null_predictions(spark):
    df = make_df(
        spark,
        [(1.0, 2.0), (5.0, -2.0), (3.0, None)],
        "rating double, prediction double",
    )
    assert df.agg(numbers.rmse()).first()[0] == 5.0


def test_literals_round_trip_through_sql(spark):
    values = [0.1 + 0.2, -1e-300, INF, None]
    bigint_bounds = [-(2**63), 2**63 - 1]
    df = spark.range(1).select(
        *named_exprs(
            a=double(4.8),
            b=double_array_sql(values),
            c=double_array_sql([]),
            d=bigint_array_sql(bigint_bounds),
        )
    )
    assert tuple(df.first()) == (4.8, values, [], bigint_bounds)
