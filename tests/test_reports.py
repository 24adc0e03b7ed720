"""Tests that compare reports with hand-computed results and pandas reference implementations."""

import numpy as np
import pandas as pd
import pytest

from starsift.queries import exploration, modeling, splitting
from tests.brute_force import contributions, load_facts, compute_predictions, rmse
from tests.datasets import write_tables
from tests.support import collect_sorted_rows

NEW_YEAR_2000 = 946_684_800

MOVIES = [
    (1, "Old (1990)", "Drama| War |Drama"),
    (2, "New (2000)", "drama||War"),
    (3, "No year", None),
]
RATINGS = [
    (1, 1, 4.0, NEW_YEAR_2000 - 1),
    (1, 2, 2.0, NEW_YEAR_2000 - 1),
    (1, 2, 2.0, NEW_YEAR_2000 - 1),
    (2, 2, 3.25, None),
    (2, 2, 1.0, NEW_YEAR_2000),
    (2, 3, 5.0, NEW_YEAR_2000 + 1),
    (3, 1, 3.0, NEW_YEAR_2000),
    (3, 9, 99.0, NEW_YEAR_2000 + 5),
    (4, 9, None, None),
    (4, 1, float("nan"), NEW_YEAR_2000),
]


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("small"), {"movies": MOVIES, "ratings": RATINGS}
    )


def test_latest_rating_is_held_out_only_if_user_and_movie_remain_in_dev(
    spark, small_dir
):
    assert [
        (*row[:3], *row[4:])
        for row in collect_sorted_rows(splitting.latest_rating_split(spark, small_dir))
    ] == [
        (1, 1, 4.0, False, "dev"),
        *[(1, 2, 2.0, True, "holdout")] * 2,
        (2, 2, 1.0, False, "dev"),
        (2, 2, 3.25, False, "dev"),
        (2, 3, 5.0, True, "dev"),
        (3, 1, 3.0, True, "dev"),
    ]


def test_rating_is_counted_once_per_distinct_genre(spark, small_dir):
    assert collect_sorted_rows(exploration.genre_year_totals(spark, small_dir)) == [
        ("total", "Drama", None, 2, 2, 3.5),
        ("total", "War", None, 6, 3, 15.25 / 6),
        ("total", "drama", None, 4, 2, 8.25 / 4),
        ("year", "Drama", 1999, 1, 1, 4.0),
        ("year", "Drama", 2000, 1, 1, 3.0),
        ("year", "War", None, 1, 1, 3.25),
        ("year", "War", 1999, 3, 1, 8 / 3),
        ("year", "War", 2000, 2, 2, 2.0),
        ("year", "drama", None, 1, 1, 3.25),
        ("year", "drama", 1999, 2, 1, 2.0),
        ("year", "drama", 2000, 1, 1, 1.0),
    ]


def test_quality_audit_counts_violations_per_check(spark, small_dir):
    expected = {
        "null_rating": 1,
        "off_scale": 2,
        "off_step": 1,
        "null_ts": 2,
        "unlisted_movie": 2,
    }
    expected |= {
        "no_release_year": 1,
        "before_release": 2,
        "repeated_row": 1,
        "repeated_pair": 2,
    }
    actual = collect_sorted_rows(exploration.rating_quality_audit(spark, small_dir))
    assert actual == sorted((name, n, n / 10) for name, n in expected.items())


@pytest.fixture(scope="module")
def scored_probe(data_dir):
    train_pdf = load_facts(data_dir)
    probe_pdf = load_facts(data_dir, "probe_ratings")
    scored_pdf = probe_pdf.assign(
        plain=compute_predictions(train_pdf, probe_pdf, [0] * 5),
        shrunk=compute_predictions(train_pdf, probe_pdf, [4.8] * 5),
    )
    return train_pdf, scored_pdf.dropna(subset="shrunk")


def approx_rows_by_key(df, n_keys):
    return {
        row[:n_keys]: pytest.approx(row[n_keys:]) for row in collect_sorted_rows(df)
    }


def test_error_by_support_matches_pandas(spark, data_dir, scored_probe):
    (train_pdf, probe_pdf), expected = scored_probe, {}
    for entity in ("movie", "user"):
        counts = probe_pdf[f"{entity}_id"].map(train_pdf[f"{entity}_id"].value_counts())
        for support, group in probe_pdf.groupby(
            counts.map(lambda n: 2 ** (int(n).bit_length() - 1))
        ):
            expected[entity, support] = (
                len(group),
                rmse(group.plain, group.rating),
                rmse(group.shrunk, group.rating),
            )
    assert approx_rows_by_key(modeling.error_by_support(spark, data_dir), 2) == expected


def test_error_by_segment_matches_pandas(spark, data_dir, scored_probe):
    (_, probe_pdf), expected = scored_probe, {}
    for segment in ("genres", "release_year", "rating_year"):
        for level, errors in (probe_pdf.shrunk - probe_pdf.rating).groupby(
            probe_pdf[segment], dropna=False
        ):
            label = (
                None
                if pd.isna(level)
                else level if segment == "genres" else str(int(level))
            )
            expected[segment, label] = (
                len(errors),
                errors.mean(),
                errors.abs().mean(),
                rmse(errors, 0),
            )
    assert approx_rows_by_key(modeling.error_by_segment(spark, data_dir), 2) == expected


def test_cold_start_error_matches_pandas(spark, data_dir):
    train_pdf = load_facts(data_dir)
    exam_pdf = load_facts(data_dir, "exam_ratings")
    exam_pdf["predicted"] = np.nansum(
        contributions(train_pdf, exam_pdf, [4.8] * 5), axis=0
    )
    coverage_index = 2 * exam_pdf.user_id.isin(
        train_pdf.user_id
    ) + exam_pdf.movie_id.isin(train_pdf.movie_id)
    expected = {
        (coverage,): (
            len(group),
            rmse(train_pdf.rating.mean(), group.rating),
            rmse(group.predicted, group.rating),
        )
        for coverage, group in exam_pdf.groupby(
            np.array(["both_new", "new_user", "new_movie", "known"])[coverage_index]
        )
    }
    assert approx_rows_by_key(modeling.cold_start_error(spark, data_dir), 1) == expected
