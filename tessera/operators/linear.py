"""Per-reader least-squares models and linear scoring.

Each reader's fit is independent and small (one row per rated book), so all readers are
fitted in one job with ``groupBy(reader).applyInPandas``: the group is that reader's
rated books, solved with NumPy's least-squares solver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

INTERCEPT = "__intercept__"
WEIGHT_SCHEMA = "reader_id BIGINT, feature STRING, weight DOUBLE"


def min_norm_fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Minimum-norm least squares with an intercept: centre, ``w = lstsq(Xc, yc)``, ``b = ȳ - x̄·w``."""
    mx = x.mean(axis=0)
    my = float(y.mean())
    w = np.linalg.lstsq(x - mx, y - my, rcond=None)[0]
    return w, my - float(mx @ w)


def _design(rows: pd.DataFrame) -> tuple[np.ndarray, list[str]]:
    """Numeric features plus one 0/1 column per indicator that occurs in ``rows``, and the indicators' names."""
    present = sorted({name for names in rows["indicators"] for name in names})
    numbers = np.stack(rows["features"]).astype("float64")
    return np.hstack([numbers, _indicator_columns(rows["indicators"], present)]), present


def _indicator_columns(indicators: pd.Series, names: Sequence[str]) -> np.ndarray:
    places = {name: at for at, name in enumerate(names)}
    columns = np.zeros((len(indicators), len(places)))
    for row, held in enumerate(indicators):
        columns[row, [places[name] for name in (() if held is None else held) if name in places]] = 1.0
    return columns


def fit_reader_models(rows: DataFrame, numeric_names: Sequence[str]) -> DataFrame:
    """Fit one model per reader.

    ``rows``: ``(reader_id, book_id, label, features ARRAY<DOUBLE>, indicators ARRAY<STRING>)``.
    The design matrix is the numeric features plus one 0/1 column per indicator present in
    the reader's books. Returns ``(reader_id, feature, weight)`` with an intercept row.
    """
    names = list(numeric_names)

    def fit(rated: pd.DataFrame) -> pd.DataFrame:
        x, present = _design(rated)
        w, b = min_norm_fit(x, rated["label"].to_numpy(dtype="float64"))
        return pd.DataFrame({"reader_id": rated["reader_id"].iloc[0], "feature": names + present + [INTERCEPT],
                             "weight": np.append(w, b)})

    return rows.groupBy("reader_id").applyInPandas(fit, WEIGHT_SCHEMA)


def cross_validated_error(rows: DataFrame, folds: int = 5) -> DataFrame:
    """Root mean squared error per reader on books that the fit did not see.

    ``rows`` are those of :func:`fit_reader_models`. A reader's rows are dealt to the folds in turn by
    ``book_id``. Returns ``reader_id``, ``n_books``, ``rmse_model`` and ``rmse_mean`` (the error of
    predicting the mean of the other folds); readers with one book are left out.
    """
    def validate(rated: pd.DataFrame) -> pd.DataFrame:
        rated = rated.sort_values("book_id", ignore_index=True)
        label, missed = rated["label"].to_numpy("float64"), np.zeros((2, len(rated)))
        fold = np.arange(len(rated)) % folds
        for part in range(folds if len(rated) > 1 else 0):
            seen, unseen = rated[fold != part], fold == part
            if unseen.any():
                x, present = _design(seen)
                w, b = min_norm_fit(x, label[~unseen])
                new = np.hstack([np.stack(rated["features"][unseen]),
                                 _indicator_columns(rated["indicators"][unseen], present)])
                missed[:, unseen] = new @ w + b - label[unseen], label[~unseen].mean() - label[unseen]
        model, mean = np.sqrt((missed ** 2).mean(axis=1))
        return pd.DataFrame({"reader_id": rated["reader_id"][:1], "n_books": len(rated), "rmse_model": model,
                             "rmse_mean": mean})

    return rows.groupBy("reader_id").applyInPandas(
        validate, "reader_id BIGINT, n_books BIGINT, rmse_model DOUBLE, rmse_mean DOUBLE").where("n_books > 1")


def block_predictions(numeric_names: Sequence[str]):
    """Score function for blocks of models (``names``, ``weights``) and items (``features``, ``indicators``)."""
    numeric = [*numeric_names, INTERCEPT]

    def predict(models: pd.DataFrame, items: pd.DataFrame) -> np.ndarray:
        numbers = np.nan_to_num(np.stack(items["features"]).astype("float64"))
        held = sorted({name for names in items["indicators"] if names is not None for name in names})
        values = np.hstack([numbers, np.ones((len(items), 1)), _indicator_columns(items["indicators"], held)])
        places = {name: at for at, name in enumerate([*numeric, *held])}
        weights = np.zeros((len(models), len(places)))
        for row, (names, some) in enumerate(zip(models["names"], models["weights"])):
            known = [(places[name], weight) for name, weight in zip(names, some) if name in places]
            weights[row, [at for at, _ in known]] = [weight for _, weight in known]
        return weights @ values.T

    return predict
