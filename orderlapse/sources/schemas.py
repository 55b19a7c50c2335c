"""Source table names, declared schemas and validation checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ITEMS = "store_order_items"
HEADERS = "store_orders"
CALENDAR = "dim_date"
DELIVERED_CALENDAR = "dim_date_staging"
CHANGES = "order_item_changes"
LANDING = "order_item_landing"

# Order line columns shared by the line table, its change log and the landing table.
LINE_TYPES: dict[str, DataType] = {
    "line_id": LongType(),
    "shipment_id": StringType(),
    "external_order_id": StringType(),
    "str_id": StringType(),
    "unit_price": DecimalType(12, 2),
    "quantity": IntegerType(),
    "order_date": TimestampNTZType(),
    "do_created": TimestampNTZType(),
    "do_cancelled": TimestampNTZType(),
    "ship_status": StringType(),
    "quantity_ready_to_collect": IntegerType(),
    "parent_shipment_id": StringType(),
    "modification_description": StringType(),
}
LINE_COLUMNS = tuple(LINE_TYPES)
REQUIRED_LINE_COLUMNS = ("line_id", "shipment_id", "external_order_id", "str_id")


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    ITEMS: _build_schema(**LINE_TYPES, loaded_at=TimestampNTZType()),
    HEADERS: _build_schema(
        shipment_id=StringType(),
        external_order_id=StringType(),
        str_id=StringType(),
        parent_shipment_id=StringType(),
        do_created=TimestampNTZType(),
        do_packing=TimestampNTZType(),
        loaded_at=TimestampNTZType(),
    ),
    CALENDAR: _build_schema(
        calendar_date=DateType(),
        accounting_year=IntegerType(),
        accounting_month_number=IntegerType(),
        accounting_week_number=IntegerType(),
        calendar_week_end_date=DateType(),
    ),
    CHANGES: _build_schema(
        change_id=LongType(),
        change_type=StringType(),
        changed_at=TimestampNTZType(),
        **LINE_TYPES,
    ),
    LANDING: _build_schema(
        landing_id=LongType(), **dict.fromkeys(LINE_COLUMNS, StringType())
    ),
}
SCHEMAS[DELIVERED_CALENDAR] = SCHEMAS[CALENDAR]


class SourceError(ValueError):
    """Raised when a source table is invalid or cannot be used as requested."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SourceError(f"{table}: " + "; ".join(errors))


def check_unique_dates(calendar: DataFrame) -> None:
    """Raise if the calendar has duplicate dates, which would inflate report amounts in joins."""
    duplicate = (
        calendar.groupBy("calendar_date").count().filter(col("count") > 1).first()
    )
    if duplicate:
        raise SourceError(f"{CALENDAR} holds {duplicate.calendar_date} more than once")
