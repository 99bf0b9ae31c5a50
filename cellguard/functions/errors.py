"""Column functions over sequences and their reconstructions.

A sequence column is ``array<array<double>>``, time-major: ``x[step][feature]``.
All functions are Spark higher-order expressions, so they run inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v) / F.size(arr)


def _loss(a: Column, b: Column, loss: str) -> Column:
    if loss in ("l1", "l1_loss", "mae"):
        return F.abs(a - b)
    if loss in ("mse", "mse_loss", "l2"):
        return (a - b) * (a - b)
    raise ValueError(f"unknown loss: {loss}")


def column_of(matrix: str | Column, j: int) -> Column:
    """Column ``j`` of a row-major matrix: one value per row."""
    return F.transform(_col(matrix), lambda row: F.element_at(row, j + 1))


def field_of(rows: str | Column, name: str) -> Column:
    """Field ``name`` of every struct in an array."""
    return F.transform(_col(rows), lambda r: r[name])


def zeros_like(x: str | Column) -> Column:
    """A reconstruction of all zeros with the shape of ``x``."""
    return F.transform(_col(x), lambda row: F.transform(row, lambda v: F.lit(0.0)))


def reconstruction_error(x: str | Column, x_hat: str | Column, loss: str = "l1") -> Column:
    """Mean element-wise loss over all cells (the anomaly score)."""
    diffs = F.zip_with(F.flatten(_col(x)), F.flatten(_col(x_hat)), lambda a, b: _loss(a, b, loss))
    return _mean(diffs)


def timestep_error(x: str | Column, x_hat: str | Column, loss: str = "mse") -> Column:
    """Per step, the mean loss over its features."""
    return F.zip_with(
        _col(x), _col(x_hat), lambda r, rh: _mean(F.zip_with(r, rh, lambda a, b: _loss(a, b, loss)))
    )


def peak_step(errors: str | Column) -> Column:
    """The first index (from 0) of the largest value."""
    e = _col(errors)
    return (F.array_position(e, F.array_max(e)) - 1).cast("int")


def feature_error(x: str | Column, x_hat: str | Column, n_features: int, loss: str = "mse") -> Column:
    """Per feature, the mean loss over steps."""
    xc, hc = _col(x), _col(x_hat)
    steps = F.zip_with(xc, hc, lambda r, rh: F.zip_with(r, rh, lambda a, b: _loss(a, b, loss)))
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_features - 1)),
        lambda j: F.aggregate(steps, F.lit(0.0), lambda acc, row: acc + F.element_at(row, j + 1)) / F.size(steps),
    )


def same_shape(a: str | Column, b: str | Column) -> Column:
    """True when two matrices have equal row counts and equal row lengths."""
    ac, bc = _col(a), _col(b)
    rows_match = F.size(ac) == F.size(bc)
    widths = F.zip_with(ac, bc, lambda r, s: F.coalesce(F.size(r) == F.size(s), F.lit(False)))
    return rows_match & F.forall(widths, lambda ok: ok)


def residual_matrix(x: str | Column, x_hat: str | Column) -> Column:
    """Signed cell differences ``x - x_hat``; null when the shapes differ."""
    diff = F.zip_with(_col(x), _col(x_hat), lambda r, rh: F.zip_with(r, rh, lambda a, b: a - b))
    return F.when(same_shape(x, x_hat), diff)


def heat_levels(x: str | Column, levels: int = 5) -> Column:
    """Per cell, ``floor((v - min) / (max - min) * (levels - 1))`` with min and max of the matrix.

    A constant matrix maps to level 0.
    """
    flat = F.flatten(_col(x))
    lo, hi = F.array_min(flat), F.array_max(flat)
    return F.transform(
        _col(x),
        lambda row: F.transform(
            row,
            lambda v: F.when(hi > lo, F.floor((v - lo) / (hi - lo) * (levels - 1))).otherwise(F.lit(0)).cast("int"),
        ),
    )
