"""Logistic regression by Newton's method: each pass over the rows returns a few sums."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir

#: Passes at most. Newton's method needs about eight unless no finite fit exists.
PASSES = 40


def fit_logistic(rows: DataFrame, inputs: Sequence[str], label: str) -> list[float] | None:
    """The intercept and one factor per input of the fit of maximum likelihood, without penalty.

    ``label`` is 0 or 1; rows with a null label or input are left out, and repeated rows count
    each time. Rows with equal inputs are counted once and stored, so a pass reads only these
    counts. It returns the likelihood, its slopes and its curvature, from which the next step
    follows; a step that would lower the likelihood is halved.

    Inputs that say the same share their effect. Where no finite fit exists, the last pass
    counts. Without any row the result is None.
    """
    shared_dir(rows.sparkSession)
    known = rows.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(inputs, 1)],
                        F.col(label).cast("long").alias("y")).dropna()
    names = [f"x{i}" for i in range(1, len(inputs) + 1)]
    counts = known.groupBy(*names).agg(F.count("*").alias("n"), F.sum("y").alias("k")).checkpoint()
    row = counts.agg(F.sum("n"), *[F.sum(F.col("n") * F.col(x)) for x in names],
                     *[F.sum(F.col("n") * F.col(x) * F.col(x)) for x in names]).first()
    if not row[0]:
        return None
    size = len(names)
    mean = np.array(row[1:size + 1]) / row[0]
    scale = np.sqrt(np.maximum(np.array(row[size + 1:]) / row[0] - mean**2, 0))
    scale[scale <= 1e-9 * (1 + abs(mean))] = 1
    centred = [F.lit(1.0)] + [(F.col(x) - float(m)) / float(s) for x, m, s in zip(names, mean, scale)]

    def sums(factors: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        line = sum((x * float(f) for x, f in zip(centred[1:], factors[1:])), F.lit(float(factors[0])))
        held = counts.select("n", "k", line.alias("z"), *[x.alias(f"c{i}") for i, x in enumerate(centred)])
        held = held.withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
        c, pairs = [F.col(f"c{i}") for i in range(size + 1)], np.triu_indices(size + 1)
        # log(1 + exp(z)), written so that a large z does not overflow
        cost = F.greatest("z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("z")))
        spread = F.col("n") * F.col("p") * (1 - F.col("p"))
        found = held.agg(F.sum(F.col("k") * F.col("z") - F.col("n") * cost),
                         *[F.sum((F.col("k") - F.col("n") * F.col("p")) * x) for x in c],
                         *[F.sum(spread * c[i] * c[j]) for i, j in zip(*pairs)]).first()
        curve = np.zeros((size + 1, size + 1))
        curve[pairs] = found[size + 2:]
        return found[0], np.array(found[1:size + 2]), curve + np.triu(curve, 1).T

    factors, step = np.zeros(size + 1), np.zeros(size + 1)
    best = sums(factors)
    for _ in range(PASSES):
        step = np.linalg.lstsq(best[2], best[1], rcond=1e-12)[0]
        if best[1] @ step < 1e-16 * row[0]:
            break
        new = sums(factors + step)
        while not new[0] >= best[0] - 1e-12 * abs(best[0]) and abs(step).max() > 1e-12:
            step = step / 2
            new = sums(factors + step)
        factors, best = factors + step, new
    factors[1:] /= scale
    factors[0] -= factors[1:] @ mean
    return factors.tolist()


def probability(inputs: Sequence[str], fit: list[float] | None) -> Column:
    """The chance of label 1; null where an input is null or nothing was fitted."""
    if fit is None:
        return F.lit(None).cast("double")
    line = sum((F.col(c) * f for c, f in zip(inputs, fit[1:])), F.lit(fit[0]))
    return 1 / (1 + F.exp(-line))
