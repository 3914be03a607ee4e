"""Additive models: a baseline plus one learned effect per categorical feature of a trip.

This is unweighted ridge regression on one-hot features. Its normal equations are sums grouped by
pairs of categories, which Spark computes in a single scan. Their size depends on the number of
distinct categories, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, nvl2, try_element_at

from meterlake.functions.numbers import map_literal


@dataclass(frozen=True)
class AdditiveModel:
    """A baseline and, for each factor, the effect of every observed level, including null."""

    baseline: float
    effects: Sequence[tuple[Column, Mapping[int | None, float]]] = ()

    def prediction(self) -> Column:
        """Return the prediction column. Effects are literals in the plan, so scoring needs no join.

        Levels not seen in training contribute zero.
        """
        total = lit(self.baseline)
        for factor, by_level in self.effects:
            non_null = {
                level: effect for level, effect in by_level.items() if level is not None
            }
            matched = try_element_at(map_literal(non_null), factor.cast("bigint"))
            total += coalesce(
                matched, nvl2(factor, lit(0.0), lit(by_level.get(None, 0.0)))
            )
        return total


def _normal_equations(
    df: DataFrame, target: Column, factors: Sequence[Column]
) -> DataFrame:
    """Return the row count and the sum of `target` for each pair of co-occurring factor levels."""
    names = [f"level_{index}" for index in range(len(factors))]
    pairs = list(combinations_with_replacement(range(len(factors)), 2))
    stack_args = ", ".join(
        f"{index}, {names[index]}" for pair in pairs for index in pair
    )
    keys = "factor", "level", "other_factor", "other_level"
    return (
        df.groupBy(
            *[factor.cast("bigint").alias(name) for factor, name in zip(factors, names)]
        )
        .agg(count("*").alias("count"), F.sum(target).alias("total"))
        .select(
            expr(f"stack({len(pairs)}, {stack_args})").alias(*keys), "count", "total"
        )
        .groupBy(*keys)
        .sum("count", "total")
    )


def fit_additive(
    df: DataFrame,
    target: Column,
    factors: Sequence[Column],
    *,
    prior_rows: float,
    fallback: float,
) -> AdditiveModel:
    """Fit the effects of nullable integer `factors` on `target`, which must be finite.

    Each effect is shrunk towards zero as if `prior_rows` extra rows had shown no effect, so rare
    levels do not overfit. If `df` is empty, the model always predicts `fallback`.
    """
    *keys, counts, totals = (
        _normal_equations(df, target, factors).toArrow().to_pydict().values()
    )
    if not counts:
        return AdditiveModel(fallback)

    features = {
        feature: index for index, feature in enumerate(dict.fromkeys(zip(*keys[:2])))
    }
    row_idx, col_idx = (
        np.array([*map(features.get, zip(*side))]) for side in (keys[:2], keys[2:])
    )
    counts = np.array(counts)
    totals = np.array(totals)
    is_diag = row_idx == col_idx
    baseline = totals[is_diag].sum() / counts[is_diag].sum()
    gram = np.zeros((len(features), len(features)))
    gram[row_idx, col_idx] = gram[col_idx, row_idx] = counts
    residuals = np.bincount(
        row_idx[is_diag], totals[is_diag] - baseline * counts[is_diag]
    )
    coefs = np.linalg.solve(gram + prior_rows * np.eye(len(features)), residuals)

    # Centre each factor's effects and add their mean to the baseline, so a zero effect is average.
    factor_idx = np.array([factor for factor, _ in features])
    level_counts = gram.diagonal()
    means = np.bincount(factor_idx, coefs * level_counts) / np.bincount(
        factor_idx, level_counts
    )
    effects = [(factor, {}) for factor in factors]
    for (factor, level), effect in zip(features, (coefs - means[factor_idx]).tolist()):
        effects[factor][1][level] = effect
    return AdditiveModel(float(baseline + means.sum()), effects)
