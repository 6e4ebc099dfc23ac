"""Views over the event store for a pit-wall dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.expressions import derive_columns, first_match, aliased_columns
from kerbline.functions.numbers import finite_or, parse_number
from kerbline.functions.texts import parse_timestamp
from kerbline.functions.wheels import wheel_mean, wheel_values
from kerbline.operators.ranking import top_n_per_group

RECENT_DOCUMENT_LIMIT = 1000
READINGS = ("speed", "g_force", "torque")

# Scores out of 100, relative to a reference car that corners at 3.2 g, reaches 350 km/h and delivers 900 Nm.
INDICES = {
    "agility": "least(g_force / 3.2D * 100, 100D)",
    "speed_index": "least(top_speed / 350 * 100, 100D)",
    "power_index": "least(max_torque / 900 * 100, 100D)",
    "stability": "greatest(100 - 8 * g_force, 0D)",
    "stamina": "greatest(100 - avg_wear, 0D)",
}
TIRE_STATUS = {
    "front_critical": "wear[0] > 50 OR wear[1] > 50",
    "asymmetric": "abs(wear[0] - wear[2]) > 15",
}


def _cast_stored_fields(events_df: DataFrame) -> DataFrame:
    """Parse numeric readings and timestamps, which are stored as unvalidated strings."""
    return derive_columns(
        events_df,
        {
            "event_ts": parse_timestamp("event_time"),
            **{name: parse_number(name) for name in READINGS},
        },
    )


def latest_documents(
    events_df: DataFrame, limit: int = RECENT_DOCUMENT_LIMIT
) -> DataFrame:
    """Return the `limit` most recently stored events, excluding pings, numbered in event-time order."""
    recent_df = _cast_stored_fields(
        events_df.filter("ping IS NULL").orderBy(F.desc("doc_id")).limit(limit)
    )
    row_no = F.row_number().over(Window.orderBy("event_ts", "doc_id"))
    return recent_df.select(
        "doc_id", row_no.alias("row_no"), "event_id", "car_id", "event_ts", *READINGS
    )


def vehicle_kpis(events_df: DataFrame, limit: int = RECENT_DOCUMENT_LIMIT) -> DataFrame:
    """Compute latest readings, peak values, indices and tire status from each car's last `limit` stored events."""
    car_events_df = events_df.filter("ping IS NULL AND car_id IS NOT NULL")
    recent_df = _cast_stored_fields(
        top_n_per_group(car_events_df, ["car_id"], [F.desc("doc_id")], keep=limit)
    )
    aggregations = {
        "latest": "max_by(struct(doc_id, speed, g_force, torque, tire_wear), struct(event_ts, doc_id))",
        "top_speed": "max(speed)",
        "max_torque": "max(torque)",
        "max_g": "max(g_force)",
    }
    cars_df = (
        recent_df.groupBy("car_id")
        .agg(*aliased_columns(aggregations))
        .select("*", "latest.*")
    )
    wear_exprs = [
        finite_or(value, 0.0)
        for value in wheel_values("if(array_size(tire_wear) >= 4, tire_wear, NULL)")
    ]
    cars_df = derive_columns(
        cars_df,
        {"wear": f"array({', '.join(wear_exprs)})"},
        {"avg_wear": wheel_mean("wear")},
    )
    kpi_exprs = {
        **INDICES,
        "estimated_temps": "transform(wear, worn -> 90 + 0.4D * worn)",
        "estimated_pressures": "transform(wear, worn -> 22 + 0.04D * worn)",
        "tire_status": first_match(TIRE_STATUS, otherwise="nominal"),
    }
    latest_columns = (
        "car_id",
        F.col("doc_id").alias("latest_doc_id"),
        *READINGS,
        "avg_wear",
    )
    return cars_df.select(
        *latest_columns, "top_speed", "max_torque", "max_g", *aliased_columns(kpi_exprs)
    )
