"""Impute and standardize features using statistics fitted on the training set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame

from kerbline.functions.expressions import literal, aliased_columns
from kerbline.functions.numbers import finite_or
from kerbline.operators.percentiles import exact_percentiles
from kerbline.operators.reshape import unpivot_values


class Scaler(NamedTuple):
    """Imputation and scaling parameters for one feature.

    `std` is the population standard deviation, and is exactly 0 for a constant feature.
    """

    feature: str
    fill: float
    mean: float
    std: float

    @property
    def scale(self) -> float:
        return self.std or 1.0

    def scaled(self) -> str:
        """Return a SQL expression for the standardized feature. A constant feature is only centered."""
        return f"(({_impute_expr(self.feature, self.fill)} - {literal(self.mean)}) / {literal(self.scale)})"


def _impute_expr(feature: str, fill: float) -> str:
    """Return a SQL expression that replaces null and NaN with `fill`, and infinite values with 0."""
    return finite_or(
        (
            f"coalesce(nanvl(double({feature}), NULL), {literal(fill)})"
            if fill
            else feature
        ),
        0.0,
    )


def fit_scalers(
    train_df: DataFrame,
    features: Sequence[str],
    fill_values: Mapping[str, float] | None = None,
) -> list[Scaler]:
    """Fit one scaler per feature, in order, or return an empty list if there are no rows.

    Missing values are imputed from `fill_values` (default 0) before the statistics are computed.
    """
    feature_fills = [
        (feature, (fill_values or {}).get(feature, 0.0)) for feature in features
    ]
    agg_exprs = {
        "mean": "if(min(value) < max(value), avg(value), min(value))",
        "std": "if(min(value) < max(value), stddev_pop(value), 0D)",
    }
    feature_stats = (
        unpivot_values(train_df, starmap(_impute_expr, feature_fills))
        .groupBy("place")
        .agg(*aliased_columns(agg_exprs))
        .collect()
    )
    return [
        Scaler(*feature_fills[index], mean, std)
        for index, mean, std in sorted(feature_stats)
    ]


def fit_median_scalers(train_df: DataFrame, features: Sequence[str]) -> list[Scaler]:
    """Fit scalers that impute missing values with the exact median of the finite training values."""
    values_df = unpivot_values(
        train_df, (finite_or(f"double({feature})", None) for feature in features)
    )
    medians_df = exact_percentiles(
        values_df, "place", range(len(features)), {"median": 0.5}
    )
    return fit_scalers(
        train_df,
        features,
        {features[index]: median for index, median in medians_df.collect()},
    )
