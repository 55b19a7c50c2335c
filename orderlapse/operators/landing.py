"""Validate raw text order lines, casting valid records and reporting errors for invalid ones."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline_outer,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from orderlapse.functions.parsing import cast_text, is_blank, is_malformed
from orderlapse.sources.schemas import LINE_TYPES, REQUIRED_LINE_COLUMNS

TYPED_COLUMNS = {
    name: dtype for name, dtype in LINE_TYPES.items() if dtype != StringType()
}


def accepted_records(landing: DataFrame) -> DataFrame:
    """Return valid records cast to their target types; string columns are left unchanged."""
    casts = {name: cast_text(col(name), dtype) for name, dtype in TYPED_COLUMNS.items()}
    return landing.filter(~reduce(or_, _build_error_conditions().values())).withColumns(
        casts
    )


def rejected_records(landing: DataFrame) -> DataFrame:
    """Return invalid records with their raw values and a ``faults`` array of validation errors."""
    conditions = _build_error_conditions()
    error_structs = (
        when(
            condition,
            struct(
                lit(name).alias("column_name"),
                lit(error).alias("fault"),
                col(name).alias("raw_value"),
            ),
        )
        for (name, error), condition in conditions.items()
    )
    invalid_records = landing.filter(reduce(or_, conditions.values()))
    return invalid_records.withColumn("faults", array_compact(array(*error_structs)))


def find_field_errors(landing: DataFrame) -> DataFrame:
    """Return one row per invalid field, including its raw value."""
    return rejected_records(landing).select("landing_id", inline_outer("faults"))


def _build_error_conditions() -> dict[tuple[str, str], Column]:
    """Map each possible (column, error type) pair to a condition that never evaluates to null."""
    missing_conditions = {
        (name, "missing"): is_blank(col(name)) for name in REQUIRED_LINE_COLUMNS
    }
    return missing_conditions | {
        (name, "malformed"): is_malformed(col(name), dtype)
        for name, dtype in TYPED_COLUMNS.items()
    }
