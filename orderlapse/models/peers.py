"""Cluster stores into peer groups by their unpacked, same-day packing and non-collection rates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date

from orderlapse.operators.classify import not_collected_lines
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.session import run_concurrently
from orderlapse.sources.scratch import materialize

RATE_FEATURES = ["unpacked_rate", "same_day_rate", "not_collected_rate"]
MAX_ITERATIONS = 1000


def store_profiles(
    items: DataFrame, headers: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the shipment count and ``RATE_FEATURES`` per store, excluding rejection stores."""
    shipments = (
        headers.filter(~col("str_id").isin(*params.rejection_stores))
        .groupBy("shipment_id", "str_id")
        .agg(F.min("do_created").alias("created"), F.min("do_packing").alias("packed"))
    )
    uncollected_shipments = (
        not_collected_lines(items, params, keep=["shipment_id"])
        .groupBy("shipment_id")
        .agg(lit(True).alias("left_behind"))
    )
    conditions = [
        col("packed").isNull(),
        to_date("created") == to_date("packed"),
        "left_behind",
    ]
    return (
        shipments.join(uncollected_shipments, "shipment_id", "left")
        .groupBy("str_id")
        .agg(
            count("*").alias("shipment_count"),
            *(
                (count_if(condition) / count("*")).alias(name)
                for name, condition in zip(RATE_FEATURES, conditions)
            ),
        )
    )


def cluster_stores(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Add a ``cluster_id`` from the best of several k-means runs on the standardized rates.

    Each run iterates until the cluster assignments stop changing. Raises ``RuntimeError`` if the
    best run does not converge. Clusters are numbered by ascending unpacked rate.
    """
    # Sort the input so that seeded initialization, and therefore the clustering, is deterministic.
    stores = materialize(profiles.orderBy("str_id"))
    if stores.select(RATE_FEATURES).distinct().count() < 2:
        return stores.withColumn("cluster_id", lit(0))
    rates = VectorAssembler(inputCols=RATE_FEATURES, outputCol="rates").transform(
        stores
    )
    scaler = StandardScaler(inputCol="rates", outputCol="features", withMean=True)
    scaled_rates = scaler.fit(rates).transform(rates)

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            seed=seed,
            tol=0.0,
            maxIter=MAX_ITERATIONS,
        )
        return kmeans.fit(scaled_rates)

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_clusters - num_nonempty, model.summary.trainingCost

    best_model = min(
        run_concurrently(profiles.sparkSession, fit_kmeans, range(num_runs)),
        key=evaluate_model,
    )
    if best_model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the peer groups have not settled after {MAX_ITERATIONS} iterations"
        )
    centers = [tuple(center) for center in best_model.clusterCenters()]
    center_ranks = lit([sorted(centers).index(center) for center in centers])
    cluster_id = center_ranks[col("prediction")].alias("cluster_id")
    return best_model.transform(scaled_rates).select(*profiles.columns, cluster_id)
