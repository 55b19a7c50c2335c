"""Streaming jobs that emit individual order lines as they arrive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, floor, lit, pmod

from orderlapse.functions.clock import minute_index, minutes_between
from orderlapse.operators.classify import cancelled_lines
from orderlapse.sources.schemas import HEADERS, ITEMS
from orderlapse.streaming.base import AppendJob, deduplicate_locally, deduplicate_stream

MINUTE = timedelta(minutes=1)
JOIN_BUCKET_SPANS = 4


class CancelledLinesStream(AppendJob):
    """A stateless job that classifies order lines and appends the cancelled ones."""

    table_name = "cancelled_lines"

    def _rows(self) -> DataFrame:
        return cancelled_lines(self._stream(ITEMS), self.params)


@dataclass
class CancelledAfterPackingStream(AppendJob):
    """Flags lines cancelled ``within`` a given interval after their shipment was packed.

    Either side of the stream-stream join may arrive first, with any delay. Both sides are
    deduplicated before the join, so each match is emitted once.

    The join key includes a time bucket (the ``stretch`` column) to separate rows that cannot match.
    Only packing events near the end of a bucket are replicated into the next. Within a bucket,
    salting spreads the lines of a hot shipment over ``salts`` tasks, at the cost of storing its
    packing events that many times. Neither ``salts`` nor ``within`` may change after the stream
    first starts.

    Most shipments never have a cancellation, so a packing event is replicated only once its
    shipment has one.
    """

    table_name = "cancelled_after_packing"

    within: timedelta = timedelta(days=28)
    salts: int = 4

    def _rows(self) -> DataFrame:
        packed_at = col("do_packing")
        cancelled_at = col("do_cancelled")
        items = self._stream(ITEMS).filter(cancelled_at.isNotNull())
        headers = self._stream(HEADERS).filter(packed_at.isNotNull())
        lines = deduplicate_stream(items.select("line_id", "shipment_id", cancelled_at))
        packing_events = headers.select("shipment_id", "str_id", packed_at)
        salted_events = (
            deduplicate_stream(self._with_cancellations(packing_events, lines))
            .withColumnRenamed("shipment_id", "shipment")
            .withColumn("stretch", self._stretches_from(packed_at))
            .withColumn("salt", explode(lit(list(range(self.salts)))))
        )
        same_salt = pmod(F.hash("line_id"), lit(self.salts)) == col("salt")
        return (
            lines.join(
                salted_events, self._same_shipment_and_stretch(cancelled_at) & same_salt
            )
            .filter(cancelled_at.between(packed_at, packed_at + lit(self.within)))
            .select(
                "line_id",
                "shipment_id",
                "str_id",
                packed_at,
                cancelled_at,
                minutes_between(packed_at, cancelled_at).alias("minutes_after_packing"),
            )
        )

    def _with_cancellations(
        self, packing_events: DataFrame, lines: DataFrame
    ) -> DataFrame:
        """Return packing events with a candidate line. The rest stay in state until one arrives.

        A stream-stream semi join requires a watermark, so this uses an inner join on distinct keys.
        """
        time_bucket = self._stretches_from(col("do_cancelled") - lit(self.within))
        join_keys = lines.select(
            col("shipment_id").alias("shipment"), time_bucket.alias("stretch")
        )
        return (
            deduplicate_locally(packing_events)
            .join(
                deduplicate_stream(join_keys),
                self._same_shipment_and_stretch(col("do_packing")),
            )
            .select(*packing_events.columns)
        )

    def _same_shipment_and_stretch(self, event_time: Column) -> Column:
        same_shipment = col("shipment_id") == col("shipment")
        return same_shipment & (self._stretch(event_time) == col("stretch"))

    def _stretches_from(self, start: Column) -> Column:
        """Explode into the one or two time buckets that overlap ``[start, start + within]``."""
        endpoint_buckets = array(
            self._stretch(start), self._stretch(start + lit(self.within))
        )
        return explode(array_distinct(endpoint_buckets))

    def _stretch(self, event_time: Column) -> Column:
        bucket_minutes = JOIN_BUCKET_SPANS * (self.within // MINUTE + 1)
        return floor(minute_index(event_time) / bucket_minutes)
