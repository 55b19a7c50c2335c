"""Ingest order lines that arrive as raw strings."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from orderlapse.operators.joins import find_new_rows
from orderlapse.operators.landing import accepted_records, rejected_records
from orderlapse.session import run_concurrently
from orderlapse.sources.stored import AppendOnlyTable
from orderlapse.sources.tables import Sources


class IngestResult(NamedTuple):
    """The two output tables; every landing record is in exactly one of them."""

    accepted: DataFrame
    quarantine: DataFrame


def ingest_landing(sources: Sources, output: str) -> IngestResult:
    """Append new landing records to ``<output>/accepted`` (typed) or ``<output>/quarantine``.

    Only records whose ``landing_id`` is in neither table are parsed, so reruns are idempotent.
    Nothing is written if there are no new records.
    """
    landing_df = sources.landing
    transforms = {
        AppendOnlyTable(
            sources.spark, f"{output}/{name}", transform(landing_df).schema
        ): transform
        for name, transform in zip(
            IngestResult._fields, (accepted_records, rejected_records)
        )
    }
    ingested_id_dfs = [
        table.read().select("landing_id") for table in transforms if table.versions()
    ]
    if ingested_id_dfs:
        landing_df = find_new_rows(
            landing_df, reduce(DataFrame.union, ingested_id_dfs), "landing_id"
        )
    if landing_df is not None:
        run_concurrently(
            sources.spark,
            lambda table: table.append(transforms[table](landing_df)),
            transforms,
        )
    return IngestResult(*(table.read() for table in transforms))
