"""Catalog and reader-model jobs: SQL statements where they exist, brute force for the fits."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import linear


def test_min_norm_worked_case():
    w, b = linear.min_norm_fit(np.array([[1.0, 0, 0], [0, 2.0, 0]]), np.array([10.0, 0.0]))
    assert w == pytest.approx([2, -4, 0])
    assert b == pytest.approx(8)
    assert b + np.array([1.0, 1, 1]) @ w == pytest.approx(6)


def test_reader_model_error_by_hand(spark):
    """Every book is predicted once, by a fit on the reader's books in the other folds."""
    rng = np.random.default_rng(5)
    books = [(1, book, float(rng.integers(1, 10)), rng.random(3).tolist(), [f"author={book % 3}"]) for book in range(12)]
    rows = spark.createDataFrame(books + [(2, 1, 5.0, [0.0] * 3, [])], "reader_id long, book_id long, label double, "
                                 "features array<double>, indicators array<string>")
    found = linear.cross_validated_error(rows).collect()
    assert [row.reader_id for row in found] == [1]
    x = np.array([[*features, *[float(name == f"author={a}") for a in range(3)]] for _, _, _, features, (name,) in books])
    y, fold, errors = np.array([book[2] for book in books]), np.arange(12) % 5, []
    for part in range(5):
        seen = fold != part
        w = np.linalg.pinv(x[seen] - x[seen].mean(axis=0), rcond=1e-10) @ (y[seen] - y[seen].mean())
        errors += list((x[~seen] - x[seen].mean(axis=0)) @ w + y[seen].mean() - y[~seen])
    assert found[0].rmse_model == pytest.approx(np.sqrt(np.mean(np.square(errors))))
