"""Schema compliance for raw JSON lines: full error reporting and sample-based estimation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.expressions import derive_columns, aliased_columns
from kerbline.functions.numbers import percent
from kerbline.functions.texts import is_blank
from kerbline.schema.events import parse_lines
from kerbline.schema.validation import with_schema_errors

# This sample size limits the standard error to 0.25 percentage points for any compliance rate.
SAMPLE_LINES = 40_000


def find_schema_errors(lines: DataFrame) -> DataFrame:
    """Return one row (`line_id`, `field_path`, `rule`) per schema error, skipping blank lines."""
    return with_schema_errors(parse_lines(lines)).selectExpr(
        "line_id", "inline(errors)"
    )


def estimate_compliance(lines: DataFrame, sample_size: int = SAMPLE_LINES) -> DataFrame:
    """Estimate the compliance rate from about `sample_size` non-blank lines, or all of them if there are fewer.

    Errors cluster by file and time, so sample by a hash of `line_id` rather than taking the first lines.
    """
    non_blank_lines = lines.filter(f"NOT {is_blank('line_text')}")
    line_count = non_blank_lines.count()
    sample = non_blank_lines.filter(
        f"pmod(xxhash64(line_id), {max(line_count, 1)}) < {sample_size}"
    )
    count_exprs = {
        "total_events": f"{line_count}L",
        "checked_events": "count(*)",
        "valid": "count_if(array_size(errors) = 0)",
    }
    return derive_columns(
        with_schema_errors(parse_lines(sample)).agg(*aliased_columns(count_exprs)),
        {"compliance_rate_pct": percent("valid", "checked_events")},
        {"estimated_valid": "bigint(round(total_events * compliance_rate_pct / 100))"},
        {"estimated_invalid": "total_events - estimated_valid"},
    ).select(
        "total_events",
        "checked_events",
        "estimated_valid",
        "estimated_invalid",
        "compliance_rate_pct",
    )
