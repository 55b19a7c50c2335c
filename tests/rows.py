"""Helpers for building small source tables in tests."""

import itertools
import os
import time
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderlapse.sources.schemas import CALENDAR, LINE_COLUMNS, SCHEMAS

TIME_COLUMNS = (
    "order_date",
    "do_created",
    "do_cancelled",
    "do_packing",
    "loaded_at",
    "changed_at",
)

_id_counter = itertools.count(1_000_000)
_file_times = itertools.count(int(time.time()) - 100_000)


def item(**overrides):
    """Build an order line, by default an upfront rejection costing 10 on 2020-07-01."""
    row_id = next(_id_counter)
    defaults = {
        "line_id": row_id,
        "shipment_id": f"S{row_id}",
        "external_order_id": f"W{row_id}",
        "str_id": "9999",
        "unit_price": "10.00",
        "quantity": 1,
        "order_date": "2020-07-01 10:00:00",
        "do_created": "2020-07-01 10:10:00",
        "do_cancelled": "2020-07-01 12:00:00",
        "ship_status": "ItemCancelled",
        "quantity_ready_to_collect": 0,
        "parent_shipment_id": "0",
        "modification_description": None,
        "loaded_at": "2020-07-01 13:00:00",
    }
    return _coerce_types(defaults | overrides)


def uncollected(**overrides):
    """Build an order line that, by default, was not collected from a regular store."""
    return item(**{"str_id": "1001", "quantity_ready_to_collect": 1} | overrides)


def header(**overrides):
    """Build a shipment header, by default created and packed on 2020-07-01."""
    row_id = next(_id_counter)
    defaults = {
        "shipment_id": f"S{row_id}",
        "external_order_id": f"W{row_id}",
        "str_id": "1001",
        "parent_shipment_id": None,
        "do_created": "2020-07-01 09:00:00",
        "do_packing": "2020-07-01 11:00:00",
        "loaded_at": "2020-07-01 13:00:00",
    }
    return _coerce_types(defaults | overrides)


def change(change_id, change_type, line):
    """Build a change log record with ``line`` as its after-image."""
    metadata = {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": "2022-10-24",
    }
    return _coerce_types(line | metadata)


def landing(**overrides):
    """Build a raw landing record that is valid by default."""
    line = item()
    record = {
        name: None if line[name] is None else str(line[name]) for name in LINE_COLUMNS
    }
    return {"landing_id": next(_id_counter)} | record | overrides


def calendar(start_date=date(2020, 6, 29), weeks=110):
    """Build calendar rows from a Monday: 52-week years from fiscal 2021, periods of 4+ weeks."""
    return [
        {
            "calendar_date": start_date + timedelta(weeks=week, days=weekday),
            "accounting_year": 2021 + week // 52,
            "accounting_month_number": min(week % 52 // 4 + 1, 12),
            "accounting_week_number": week % 52 + 1,
            "calendar_week_end_date": start_date + timedelta(weeks=week, days=6),
        }
        for week in range(weeks)
        for weekday in range(7)
    ]


def write_tables(folder, **tables):
    """Write all source tables; omitted tables are empty, except for the calendar."""
    tables.setdefault(CALENDAR, calendar())
    for table in SCHEMAS:
        add_file(Path(folder) / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def add_rows(sources, table, rows):
    """Append rows to a source table as a new Parquet file."""
    add_file(Path(sources.places[table]), table, rows)


def add_file(table_dir, table, rows):
    table_dir.mkdir(parents=True, exist_ok=True)
    file = table_dir / f"part-{next(_id_counter)}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), file)
    # File stream sources order files by modification time, so each mtime must be unique.
    mtime = next(_file_times)
    os.utime(file, (mtime, mtime))


def _coerce_types(row):
    for name in TIME_COLUMNS:
        if isinstance(row.get(name), str):
            row[name] = datetime.fromisoformat(row[name])
    if row.get("unit_price") is not None:
        row["unit_price"] = Decimal(row["unit_price"])
    return row
