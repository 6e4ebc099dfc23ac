"""Summary statistics and correlations for raw telemetry measures."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.expressions import literal, aliased_columns
from kerbline.functions.numbers import finite_or
from kerbline.operators.percentiles import exact_percentiles
from kerbline.operators.reshape import unpivot_values, explode_variants, union_all

MEASURES = {
    **{
        name: name
        for name in ("throttle", "brake", "fuel_level", "fuel_used", "rain_intensity")
    },
    **{
        name: f"telemetry.{name}"
        for name in ("speed", "rpm", "torque", "engine_temperature", "engine_load")
    },
    **{name: f"aerodynamics.{name}" for name in ("downforce", "drag_coefficient")},
    **{
        f"{name}_fl": f"get(tires.{name}, 0)"
        for name in ("tire_temp", "tire_wear", "tire_pressure")
    },
}

PERCENTILES = {"p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Pairs of physically related measures. A weak correlation suggests a faulty sensor.
RELATED_MEASURES = (
    ("throttle", "engine_load"),
    ("throttle", "torque"),
    ("speed", "downforce"),
    ("speed", "drag_coefficient"),
    ("fuel_level", "tire_wear_fl"),
    ("rain_intensity", "speed"),
    ("engine_load", "engine_temperature"),
)

_SUMMARY_EXPRS = {
    "measure": f"{literal(list(MEASURES))}[place]",
    "value_count": "count(*)",
    "min_value": "min(value)",
    "max_value": "max(value)",
}


def select_measures(events: DataFrame) -> DataFrame:
    """Select the session type and all measures, replacing nulls with 0 and non-finite values with null."""
    measure_exprs = {
        name: finite_or(f"coalesce({source_expr}, 0D)", None)
        for name, source_expr in MEASURES.items()
    }
    return events.select("session_type", *aliased_columns(measure_exprs))


def _unpivot_measures(events: DataFrame) -> DataFrame:
    return unpivot_values(select_measures(events), MEASURES).filter("value IS NOT NULL")


def summary(events: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean, sample standard deviation and exact percentiles per measure."""
    measure_values = _unpivot_measures(events)
    agg_columns = aliased_columns(
        {
            **_SUMMARY_EXPRS,
            "mean_value": "avg(value)",
            "std_value": "stddev_samp(value)",
        }
    )
    percentiles = exact_percentiles(
        measure_values, "place", range(len(MEASURES)), PERCENTILES
    )
    return (
        measure_values.groupBy("place")
        .agg(*agg_columns)
        .join(percentiles, "place")
        .drop("place")
    )


def approximate_percentiles(events: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate percentiles per measure in one pass using a mergeable sketch. Count, min and max are exact."""
    percentile_expr = f"percentile_approx(value, {literal(PERCENTILES.values())}, {round(1 / rank_error)})"
    measure_stats = (
        _unpivot_measures(events)
        .groupBy("place")
        .agg(*aliased_columns({**_SUMMARY_EXPRS, "found": percentile_expr}))
    )
    return measure_stats.selectExpr(
        *_SUMMARY_EXPRS,
        *(f"found[{i}] AS {name}" for i, name in enumerate(PERCENTILES)),
    )


def compute_correlations(events: DataFrame) -> DataFrame:
    """Compute Pearson's r (0 if undefined) for each related pair, using events where both values are finite."""
    pair_variants = (
        {"var1": literal(x), "var2": literal(y), "x": x, "y": y}
        for x, y in RELATED_MEASURES
    )
    # Append an all-null row so every pair appears even for empty input. The aggregates ignore it.
    padded_measures = union_all(
        [select_measures(events), events.sparkSession.range(1, numPartitions=1)]
    )
    paired_values = explode_variants(padded_measures, [], pair_variants).selectExpr(
        "var1", "var2", "if(y IS NULL, NULL, x) AS x", "if(x IS NULL, NULL, y) AS y"
    )
    has_variance_expr = "min(x) < max(x) AND min(y) < max(y)"
    pearson_expr = f"if({has_variance_expr}, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), 0D)"
    return paired_values.groupBy("var1", "var2").agg(
        *aliased_columns({"pair_count": "count(x)", "pearson_r": pearson_expr})
    )


def summarize_by_session_type(events: DataFrame) -> DataFrame:
    """Aggregate speed, tire and rain metrics by session type."""
    agg_exprs = {
        "event_count": "count(*)",
        "mean_speed": "avg(speed)",
        "max_speed": "max(speed)",
        "mean_tire_temp": "avg(tire_temp_fl)",
        "max_tire_wear": "max(tire_wear_fl)",
        "mean_rain": "avg(rain_intensity)",
    }
    return (
        select_measures(events)
        .filter("session_type IS NOT NULL")
        .groupBy("session_type")
        .agg(*aliased_columns(agg_exprs))
    )
