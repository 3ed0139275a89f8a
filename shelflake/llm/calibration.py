"""Isotonic calibration: turn raw scores into probabilities that never fall as the score rises.

Labelled scores are summed on a fixed grid before anything reaches the Spark driver, so what is
fitted there has a fixed size however many labels there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 2048


def cell(score: Column) -> Column:
    """The grid cell, 0 to CELLS - 1, of a score between 0 and 1."""
    return F.least(F.lit(CELLS - 1), F.greatest(F.lit(0), F.floor(score * CELLS))).cast("int")


def pool_adjacent(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to `values` in weighted least squares."""
    blocks: list[list[float]] = []  # mean, weight, length
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, heavy, n = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + mean * heavy) / (last[1] + heavy)
            last[1] += heavy
            last[2] += n
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def fit_isotonic(scored: DataFrame) -> Column | None:
    """From rows of `raw` (0 to 1) and `label` (0 or 1), the calibrated score as a function of `raw`.

    Cells without labels are interpolated.  Returns None if there is no label.
    """
    rows = (scored.groupBy(cell(F.col("raw")).alias("cell"))
            .agg(F.avg(F.col("label").cast("double")).alias("mean"), F.count(F.lit(1)).alias("n")).collect())
    if not rows:
        return None
    rows.sort(key=lambda r: r["cell"])
    fitted = pool_adjacent(np.array([r["mean"] for r in rows]), np.array([float(r["n"]) for r in rows]))
    steps = np.interp(np.arange(CELLS), [r["cell"] for r in rows], fitted)
    return F.element_at(F.lit([float(x) for x in steps]), cell(F.col("raw")) + 1)
