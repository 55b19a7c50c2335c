"""Shipment reroutes: store-to-store flows and parent-child shipment chains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from orderlapse import reasons
from orderlapse.functions.bounds import is_in_reporting_window
from orderlapse.functions.money import line_cost, safe_divide, total, sum_or_zero
from orderlapse.operators.classify import is_rejected, get_parent_shipment_id
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.sources.scratch import materialize

ROOTED, BROKEN, LOOP = "rooted", "broken", "loop"
STORE_REJECTIONS = (reasons.HD_STORE, reasons.CC_STORE, reasons.CC_FREE)

# A walk follows `hops` parent links from `shipment_id` to the ancestor `reached`. Once resolved,
# it also has a `chain_status` and that ancestor's store in `root_str_id`.
WALK_COLUMNS = ("shipment_id", "chain_status", "reached", "root_str_id", "hops")


def shipments(headers: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate to one row per shipment, taking the minimum ``str_id`` and ``parent_id``."""
    return headers.groupBy("shipment_id").agg(
        F.min("str_id").alias("str_id"),
        F.min(get_parent_shipment_id()).alias("parent_id"),
        *extra_aggs,
    )


def count_reroute_flows(headers: DataFrame) -> DataFrame:
    """Count rerouted shipments per source and destination store; an unknown source is null."""
    links = shipments(headers.filter(col("shipment_id").isNotNull()))
    # Pre-aggregate by parent so that a parent with many children does not skew the join.
    child_counts = (
        links.filter(col("parent_id").isNotNull())
        .groupBy("parent_id", col("str_id").alias("to_str_id"))
        .count()
    )
    # `str_id` is never null. Referencing `parent_id` too keeps the plans for both uses of `links`
    # identical, so they share one scan and one shuffle.
    source_store = coalesce("str_id", "parent_id").alias("from_str_id")
    parents = links.select(col("shipment_id").alias("parent_id"), source_store)
    flows = (
        child_counts.join(parents, "parent_id", "left")
        .groupBy("from_str_id", "to_str_id")
        .agg(F.sum("count").alias("shipment_count"))
    )
    outbound_total = F.sum("shipment_count").over(Window.partitionBy("from_str_id"))
    return flows.withColumn(
        "share_of_moves", safe_divide("shipment_count", outbound_total)
    )


def trace_reroute_chains(headers: DataFrame) -> DataFrame:
    """Trace every shipment through its parents, to any depth.

    A chain is ``rooted`` if it ends at a shipment without a parent, ``broken`` if it ends at one
    whose parent is unknown, and a ``loop`` if it enters a cycle. Only shipments with children are
    resolved iteratively; every shipment then derives its chain from its parent's.
    """
    # Union parent references with the shipments' own rows and aggregate to avoid a self-join.
    parent_refs = headers.select(
        get_parent_shipment_id().alias("shipment_id"), lit(True).alias("mention")
    )
    links = materialize(
        shipments(
            headers.unionByName(parent_refs.dropna(), allowMissingColumns=True),
            bool_or("mention").alias("was_passed_on"),
        ).filter(col("str_id").isNotNull())
    )
    chains = _get_root_walks(links).unionByName(
        _extend_parent_walks(links, _resolve_walks(links.filter("was_passed_on")))
    )
    return chains.withColumnRenamed("reached", "root_shipment_id")


def compute_cost_by_origin_store(lines: DataFrame, chains: DataFrame) -> DataFrame:
    """Aggregate store rejections by reason and by the root store of the shipment's chain."""
    rejections = (
        lines.filter(col("return_reason").isin(*STORE_REJECTIONS))
        .groupBy("shipment_id", "external_order_id", "return_reason")
        .agg(count("*").alias("lines"), F.sum("cost").alias("cost"))
    )
    return (
        rejections.join(chains, "shipment_id", "left")
        .groupBy(col("root_str_id").alias("origin_str_id"), "return_reason")
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("external_order_id").alias("order_count"),
            total("cost").alias("cost"),
            F.max("hops").alias("max_hops"),
        )
    )


def compute_rejections_by_hops(
    items: DataFrame, chains: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the line rejection rate by number of reroutes.

    Lines created in the reporting window are grouped by ``hops`` between regular stores (null if
    unknown), giving total and rejected line counts and values. A rejected line's final move, into
    the rejection store, is the outcome and does not count as a hop.
    """
    rejected = is_rejected(params)
    measures = {
        "line_count": count("*"),
        "rejected_lines": count_if(rejected),
        "ordered_value": sum_or_zero(line_cost()),
        "rejected_cost": sum_or_zero(when(rejected, line_cost())),
    }
    per_shipment = (
        items.filter(is_in_reporting_window(col("do_created"), params))
        .groupBy(
            "shipment_id",
            col("str_id").isin(*params.rejection_stores).alias("given_up"),
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    rejection_hop = (col("given_up") & (col("hops") > 0)).cast("int")
    return (
        per_shipment.join(chains, "shipment_id", "left")
        .groupBy((col("hops") - rejection_hop).alias("hops"))
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn("rejection_rate", safe_divide("rejected_lines", "line_count"))
    )


def _resolve_walks(links: DataFrame) -> DataFrame:
    """Resolve the walk of each shipment in ``links`` by pointer jumping.

    Each iteration extends an unresolved walk with the walk of the ancestor it has reached,
    doubling its length, so a chain of n links needs about log2(n) iterations. The unresolved walk
    closest to the end of a chain always resolves in the next iteration, so once an iteration
    resolves none, only loops remain.
    """
    is_resolved = col("chain_status").isNotNull()
    walks, resolved_count, unresolved_count = _materialize_iteration(
        _extend_parent_walks(links, _init_walks(links))
    )
    resolved_walks = [_get_root_walks(links), walks.filter(is_resolved)]
    ancestor_walks = walks
    while resolved_count and unresolved_count:
        extended_walks, resolved_count, unresolved_count = _materialize_iteration(
            _jump_pointers(walks.filter(~is_resolved), ancestor_walks)
        )
        walks = extended_walks.select(*WALK_COLUMNS)
        resolved_walks.append(walks.filter(is_resolved))
        # A walk can only reach an ancestor that another walk has already reached. From earlier
        # iterations, only the walks just appended are still needed, so each iteration reads less.
        appended_walks = (
            extended_walks.filter(is_resolved).select("taken_over.*").distinct()
        )
        ancestor_walks = walks.unionByName(appended_walks)

    loops = walks.filter(~is_resolved).select(
        "shipment_id", lit(LOOP).alias("chain_status")
    )
    return reduce(DataFrame.unionByName, resolved_walks).unionByName(
        loops, allowMissingColumns=True
    )


def _init_walks(links: DataFrame) -> DataFrame:
    """Create a zero-hop walk for each shipment, marked as rooted if it has no parent."""
    status = when(col("parent_id").isNull(), ROOTED)
    walks = links.select("shipment_id", status, "shipment_id", "str_id", lit(0))
    return walks.toDF(*WALK_COLUMNS)


def _get_root_walks(links: DataFrame) -> DataFrame:
    return _init_walks(links.filter(col("parent_id").isNull()))


def _extend_parent_walks(links: DataFrame, parent_walks: DataFrame) -> DataFrame:
    """Build each child shipment's walk by extending its parent's walk by one hop."""
    children = links.filter(col("parent_id").isNotNull()).alias("child")
    join_condition = col("child.parent_id") == col("parent.shipment_id")
    parent_exists = col("parent.shipment_id").isNotNull()
    walks = children.join(parent_walks.alias("parent"), join_condition, "left").select(
        "child.shipment_id",
        when(parent_exists, col("parent.chain_status")).otherwise(BROKEN),
        when(parent_exists, col("parent.reached")).otherwise(col("child.shipment_id")),
        when(parent_exists, col("parent.root_str_id")).otherwise(col("child.str_id")),
        when(parent_exists, col("parent.hops") + 1).otherwise(0),
    )
    return walks.toDF(*WALK_COLUMNS)


def _jump_pointers(unresolved_walks: DataFrame, ancestor_walks: DataFrame) -> DataFrame:
    join_condition = col("walk.reached") == col("onward.shipment_id")
    return (
        unresolved_walks.alias("walk")
        .join(ancestor_walks.alias("onward"), join_condition)
        .select(
            "walk.shipment_id",
            "onward.chain_status",
            "onward.reached",
            "onward.root_str_id",
            (col("walk.hops") + col("onward.hops")).alias("hops"),
            struct("onward.*").alias("taken_over"),
        )
    )


def _materialize_iteration(walks: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize an iteration's walks and return them with resolved and unresolved counts."""
    materialized = materialize(walks)
    status = col("chain_status")
    resolved_count, unresolved_count = materialized.agg(
        count(status), count_if(status.isNull())
    ).first()
    return materialized, resolved_count, unresolved_count
