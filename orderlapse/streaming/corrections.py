"""Daily cost, updated incrementally from the change log."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlapse.operators import ledger
from orderlapse.sources.buckets import BucketedLog, BucketedTable, line_bucket
from orderlapse.sources.schemas import CHANGES
from orderlapse.sources.scratch import materialize
from orderlapse.streaming.base import UpsertJob


@dataclass
class CorrectedCostStream(UpsertJob):
    """Line count and cost by date and reason, reflecting corrections, reinstatements and deletions.

    The order line table is read once, on the first start. After that, each batch looks up its lines
    in a narrow ledger (see :mod:`orderlapse.operators.ledger`), reading only the buckets that
    contain them. It appends its entries to the ledger's journal and applies them to the totals.
    Every ``journal_batches`` batches, the journal's many small files are compacted into new
    opening entries for the affected buckets.
    """

    table_name = "corrected_daily_cost"

    journal_batches: int = 200

    def start(self, every: str | None = None) -> StreamingQuery:
        if not self._table.versions():
            entries = ledger.build_opening_entries(self.sources.items, self.params)
            self._table.replace(
                ledger.compute_balances(self._opening.write(entries, version=0)), 0
            )
        return super().start(every)

    def read(self) -> DataFrame:
        return super().read().drop("priced_lines")

    @cached_property
    def _opening(self) -> BucketedTable:
        schema = StructType.fromDDL(ledger.ENTRY_SCHEMA)
        return BucketedTable(
            self.sources.spark, f"{self.path}_opening", line_bucket(), schema
        )

    @cached_property
    def _journal(self) -> BucketedLog:
        schema = StructType.fromDDL(ledger.ENTRY_SCHEMA)
        return BucketedLog(
            self.sources.spark, f"{self.path}_journal", line_bucket(), schema
        )

    def _rows(self) -> DataFrame:
        return self._stream(CHANGES)

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        opening_version = self._opening.latest_version(before=version)

        def read_ledger(buckets: Collection[int], before: int) -> DataFrame:
            journal = self._journal.read(buckets, opening_version, before)
            return self._opening.read(buckets, version).unionByName(journal)

        candidates = materialize(ledger.build_candidate_entries(batch_df, self.params))
        existing_entries = read_ledger(self._opening.touched(candidates), version)
        new_entries = self._journal.write(
            ledger.build_correcting_entries(existing_entries, candidates),
            version=version,
        )

        totals = self._table.read(before=version)
        self._table.replace(
            ledger.compute_balances(totals.union(new_entries.select(totals.columns))),
            version,
        )

        if version - opening_version >= self.journal_batches:
            affected_buckets = self._journal.buckets(opening_version, version + 1)
            self._opening.write(
                ledger.compact_ledger(read_ledger(affected_buckets, version + 1)),
                affected_buckets,
                version,
            )
        self._opening.discard_own_versions(before=opening_version)
        self._journal.discard_own_versions(before=opening_version + 1)
