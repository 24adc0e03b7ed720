"""Brute-force pandas implementation of the additive model, used as a reference for the Spark jobs."""

import numpy as np
import pandas as pd

from starsift.models.effects import LEVEL_COLUMNS
from starsift.queries.shared_sql import rating_facts_sql
from tests.support import run_sql


def load_facts(data_dir, table="ratings"):
    return run_sql(f"FROM {rating_facts_sql(table)}", data_dir).to_pandas()


def contributions(train, test, shrinkages, mu=None):
    """Return the prediction terms for ``test``: one array row for the mean, then one per effect (NaN if unseen)."""
    mu = train.rating.mean() if mu is None else mu
    residual = train.rating.to_numpy() - mu
    terms = [np.full(len(test), mu)]
    for column, shrinkage in zip(LEVEL_COLUMNS.values(), shrinkages, strict=True):
        codes, levels = pd.concat([train[column], test[column]]).factorize(
            use_na_sentinel=False
        )
        train_codes, test_codes = np.split(codes, [len(train)])
        n = np.bincount(train_codes, minlength=len(levels))
        effect = np.bincount(train_codes, residual, len(levels)) / np.where(
            n > 0, n + shrinkage, np.nan
        )
        residual = residual - effect[train_codes]
        terms.append(effect[test_codes])
    return np.array(terms)


def compute_predictions(train, test, shrinkages, mu=None):
    """Return predictions for ``test`` using one shrinkage per effect; NaN where a level is unseen."""
    return contributions(train, test, shrinkages, mu).sum(axis=0)


def rmse(predicted, actual):
    return np.sqrt(np.nanmean((np.asarray(predicted) - np.asarray(actual)) ** 2))


def compute_rmse(train, test, shrinkages, mu=None):
    return rmse(compute_predictions(train, test, shrinkages, mu), test.rating)
