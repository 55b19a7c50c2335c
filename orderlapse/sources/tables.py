"""Read source tables from their configured locations using their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlapse.sources import schemas
from orderlapse.sources.buckets import BucketedTable, line_bucket
from orderlapse.sources.filesystem import escape_glob, is_file, parquet_sql_identifier
from orderlapse.sources.stored import OverwriteTable

CATALOG_PREFIX = "table:"
STORED_PREFIX = "stored:"


@dataclass(frozen=True)
class Sources:
    """Locations and readers for the source tables.

    ``places`` maps a table name from :mod:`orderlapse.sources.schemas` to one of

    - the path of a Parquet file or folder,
    - ``table:<name>`` for a catalog table or view of any format,
    - ``stored:<path>`` for the latest version of a copy maintained by one of this library's jobs.

    Orders and calendar can therefore come from different databases. Only the tables that a job
    reads need a location. A table that does not match its declared schema fails on first read.
    """

    spark: SparkSession
    places: Mapping[str, str]

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, **overrides: str) -> Sources:
        """Locate each table at ``<folder>/<table>.parquet`` unless it is set in ``overrides``."""
        locations = {table: f"{folder}/{table}.parquet" for table in schemas.SCHEMAS}
        return cls(spark, locations | overrides)

    @property
    def items(self) -> DataFrame:
        """Order lines."""
        return self.read(schemas.ITEMS)

    @property
    def headers(self) -> DataFrame:
        """Shipment headers, one or more per order."""
        return self.read(schemas.HEADERS)

    @property
    def calendar(self) -> DataFrame:
        """The accounting calendar, one row per date."""
        return self.read(schemas.CALENDAR)

    @property
    def delivered_calendar(self) -> DataFrame:
        """The staged accounting calendar update, with its rows not yet validated."""
        return self.read(schemas.DELIVERED_CALENDAR)

    @property
    def changes(self) -> DataFrame:
        """The order line change log."""
        return self.read(schemas.CHANGES)

    @property
    def landing(self) -> DataFrame:
        """Raw order lines with unparsed string columns."""
        return self.read(schemas.LANDING)

    def read(self, table: str) -> DataFrame:
        """Read the declared columns of ``table``."""
        location = self._place(table)
        schema = schemas.SCHEMAS[table]
        if self.is_stored(table):
            return self._stored_copy(table).select(*schema.names)
        self._check_columns(table)
        if location.startswith(CATALOG_PREFIX):
            return self.spark.table(location.removeprefix(CATALOG_PREFIX)).select(
                *schema.names
            )
        return self.spark.read.schema(schema).parquet(location).select(*schema.names)

    def stream(self, table: str, options: Mapping[str, str] | None = None) -> DataFrame:
        """Read the declared columns of ``table`` as a stream of incoming files."""
        location = self._place(table)
        schema = schemas.SCHEMAS[table]
        if self.is_stored(table):
            raise schemas.SourceError(
                f"the stored copy of {table} changes and cannot be streamed"
            )
        self._check_columns(table)
        reader = self.spark.readStream.options(**(options or {}))
        if location.startswith(CATALOG_PREFIX):
            return reader.table(location.removeprefix(CATALOG_PREFIX)).select(
                *schema.names
            )
        if is_file(self.spark, location):
            # The file stream source requires a folder or glob, so express a single file as a glob.
            location = f"{escape_glob(location[:-1])}[{location[-1]}]"
        return reader.schema(schema).parquet(location).select(*schema.names)

    def sql_name(self, table: str) -> str:
        """Return a SQL identifier for ``table`` that remains valid when its data changes."""
        location = self._place(table)
        if self.is_stored(table):
            raise schemas.SourceError(
                f"a view cannot follow the stored copy of {table}; publish the reports instead"
            )
        if location.startswith(CATALOG_PREFIX):
            return location.removeprefix(CATALOG_PREFIX)
        return parquet_sql_identifier(self.spark, location)

    def is_stored(self, table: str) -> bool:
        """Return whether ``table`` is a job-maintained copy, subject to updates and deletes."""
        return self._place(table).startswith(STORED_PREFIX)

    def check(self, *tables: str) -> None:
        """Raise ``SourceError`` on a schema mismatch or duplicate calendar dates."""
        for table in tables:
            df = self.read(table)
            if table == schemas.CALENDAR:
                schemas.check_unique_dates(df)

    @cached_property
    def _checked(self) -> set[str]:
        return set()

    def _check_columns(self, table: str) -> None:
        """Validate the schema explicitly, since Spark reads missing Parquet columns as null."""
        if table in self._checked:
            return
        try:
            schemas.check_schema(table, self._found_schema(table))
        except AnalysisException as exc:
            # Treat a folder with no files yet as an empty table.
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        else:
            self._checked.add(table)

    def _found_schema(self, table: str) -> StructType:
        location = self._place(table)
        if location.startswith(CATALOG_PREFIX):
            return self.spark.table(location.removeprefix(CATALOG_PREFIX)).schema
        file_schema = self.spark.read.parquet(location, recursiveFileLookup=True).schema
        # Missing fields may be partition columns. Paths carry no types, so use the declared ones.
        missing_fields = [
            field
            for field in schemas.SCHEMAS[table]
            if field.name not in file_schema.names
        ]
        table_columns = (
            self.spark.read.parquet(location).columns if missing_fields else []
        )
        return StructType(
            [
                *file_schema,
                *(field for field in missing_fields if field.name in table_columns),
            ]
        )

    def _stored_copy(self, table: str) -> DataFrame:
        path = self._place(table).removeprefix(STORED_PREFIX)
        schema = schemas.SCHEMAS[table]
        if table == schemas.ITEMS:
            stored_table = BucketedTable(self.spark, path, line_bucket(), schema)
        else:
            stored_table = OverwriteTable(self.spark, path, schema)
        if not stored_table.versions():
            raise FileNotFoundError(f"no finished table at {path}")
        return stored_table.read()

    def _place(self, table: str) -> str:
        if table not in self.places:
            raise schemas.SourceError(f"no place is given for the table {table}")
        return self.places[table]
