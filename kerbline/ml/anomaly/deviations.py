"""Compute z-scores of event features relative to the training split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbline.functions.expressions import derive_columns, literal
from kerbline.ml.dataset.features import FEATURES
from kerbline.ml.scaling import Scaler, fit_scalers
from kerbline.ml.split import filter_train_rows

CANDIDATE_FEATURES = (*FEATURES, "lap_number")
Z_LIMIT = 3
TOP_SIGNALS = 3


def fit_candidate_scalers(dataset: DataFrame) -> list[Scaler]:
    return fit_scalers(filter_train_rows(dataset), CANDIDATE_FEATURES)


def fit_nonconstant_scalers(dataset: DataFrame) -> list[Scaler]:
    """Fit scalers on the training split, dropping zero-variance features since they cannot distinguish events."""
    return [scaler for scaler in fit_candidate_scalers(dataset) if scaler.std]


def with_z_scores(df: DataFrame, scalers: Sequence[Scaler]) -> DataFrame:
    """Add the array `z` of standardized features, the baseline score and label, and `top_signals`.

    Some features are multiples of others, so their z-scores differ only by rounding error. Signals are
    therefore ranked by absolute z-score rounded to six decimals, with ties broken by name. Packing both
    into one integer sort key lets Spark sort primitive values.
    """
    sorted_scalers = sorted(scalers, key=lambda scaler: scaler.feature)
    radix = max(len(sorted_scalers), 1)
    names = _array_of("string", [literal(scaler.feature) for scaler in sorted_scalers])
    sort_keys = [
        f"{i} - {radix} * bigint(least(rint(abs(z[{i}]) * 1e6), 1e17))"
        for i in range(len(sorted_scalers))
    ]
    top_indices = [
        f"int(pmod(signal_keys[{rank}], {radix}))"
        for rank in range(min(TOP_SIGNALS, len(sorted_scalers)))
    ]
    signals = [
        f"struct({names}[{index}] AS feature, abs(z[{index}]) AS abs_z)"
        for index in top_indices
    ]
    return derive_columns(
        df,
        {"z": _array_of("double", [scaler.scaled() for scaler in sorted_scalers])},
        {"signal_keys": f"sort_array({_array_of('bigint', sort_keys)})"},
        {
            "baseline_z_score": "abs(greatest(array_max(z), -array_min(z), 0D))",
            "top_signals": _array_of("struct<feature: string, abs_z: double>", signals),
        },
        {"baseline_label": f"int(baseline_z_score > {Z_LIMIT})"},
    ).drop("signal_keys")


def _array_of(element_type: str, elements: Sequence[str]) -> str:
    return (
        f"array({', '.join(elements)})"
        if elements
        else f"cast(array() AS array<{element_type}>)"
    )
