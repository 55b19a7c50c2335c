"""Empirical Bayes reputation scores for web hosts, estimated from labelled pages.

The share of good pages varies across public suffixes, across registered domains within a suffix,
and across hosts within a domain. Each level has a beta-binomial prior whose strength is estimated
from the data. A host with many labels is scored mostly on its own labels. A host with few or none
is shrunk towards its parent's estimate, more strongly when siblings are similar.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from orderlapse.llm.frames import settle

# Common multi-label public suffixes. Pass a full list for production crawls.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "blogspot.com",
    "github.io",
)
HIERARCHY_LEVELS = ("host", "domain", "suffix", "web")
# Bounds on the estimated dispersion (intraclass correlation) of good shares among siblings.
DISPERSION_BOUNDS = (1e-4, 0.5)
DEFAULT_DISPERSION = 0.1


def compute_host_reputation(
    pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return one row per host in ``pages`` (host, good), where ``good`` is null if unlabelled.

    The output has host, domain, suffix, the host's own ``n_labelled`` and ``n_good``, the posterior
    mean ``good_share``, and its one-sided ``lower_bound`` and ``upper_bound`` at ``confidence``.
    A null host is treated as empty. If there are no labels, every host gets the uniform prior.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("confidence must be at least 0.5 and below 1")
    host_counts = pages.groupBy(coalesce("host", lit("")).alias("host")).agg(
        F.count("good").alias("n"), count_if("good").alias("good")
    )
    level_counts = [settle(_with_domain_hierarchy(host_counts, suffixes))]
    dispersions = []
    for level in range(1, len(HIERARCHY_LEVELS)):
        dispersions.append(
            _estimate_dispersion(level_counts[-1], HIERARCHY_LEVELS[level])
        )
        weight = _effective_label_weight(dispersions[-1])
        by_parent = level_counts[-1].groupBy(*HIERARCHY_LEVELS[level:])
        weighted_sums = (
            F.sum(col(name) * weight).alias(name) for name in ("n", "good")
        )
        level_counts.append(settle(by_parent.agg(*weighted_sums)))

    good = col("good")
    bad = col("n") - col("good")
    posteriors = level_counts[-1].withColumns({"alpha": good + 1, "beta": bad + 1})
    for level in reversed(range(len(dispersions))):
        parents = posteriors.select(HIERARCHY_LEVELS[level + 1], "alpha", "beta")
        posteriors = _update_posterior(
            level_counts[level].join(parents, HIERARCHY_LEVELS[level + 1]),
            dispersions[level],
        )

    @arrow_udf("lower_bound double, upper_bound double")
    def credible_bounds(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        bounds = beta_quantiles(
            alphas.to_numpy(), betas.to_numpy(), (1 - confidence, confidence)
        )
        return pa.StructArray.from_arrays(list(bounds), ["lower_bound", "upper_bound"])

    return posteriors.withColumn("bounds", credible_bounds("alpha", "beta")).select(
        *HIERARCHY_LEVELS[:-1],
        col("n").alias("n_labelled"),
        good.alias("n_good"),
        (col("alpha") / (col("alpha") + col("beta"))).alias("good_share"),
        "bounds.*",
    )


def beta_quantiles(
    alpha: np.ndarray, beta: np.ndarray, probs: Sequence[float]
) -> np.ndarray:
    """Return the quantiles of each beta distribution at ``probs``, accurate to about 0.001.

    The density is integrated in log-odds space, where it is smooth for any parameters, on a grid
    that is fine at the mode and coarser towards the tails.
    """
    quantiles = np.empty((len(probs), len(alpha)))
    grid = np.sinh(np.linspace(-8, 8, 801))
    for i, (a, b) in enumerate(zip(alpha, beta)):
        edges = np.log(a / b) + grid * np.sqrt(1 / a + 1 / b)
        midpoints = (edges[1:] + edges[:-1]) / 2
        log_density = a * midpoints - (a + b) * np.logaddexp(0, midpoints)
        cumulative_mass = np.cumsum(
            np.exp(log_density - log_density.max()) * np.diff(edges)
        )
        quantiles[:, i] = np.interp(
            probs, cumulative_mass / cumulative_mass[-1], edges[1:]
        )
    return np.exp(-np.logaddexp(0, -quantiles))


def _with_domain_hierarchy(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add domain, suffix and web columns. An IP address is its own domain, with an empty suffix."""
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    n_suffix_labels = lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_known_suffix = substring_index("name", ".", -n_labels).isin(list(suffixes))
        n_suffix_labels = when(is_known_suffix, n_labels).otherwise(n_suffix_labels)

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", col("name"), lit("."), -count)

    is_ip = col("name").rlike(r"^(\[|[0-9.]+\z)")
    ancestors = {
        "domain": when(is_ip, col("name")).otherwise(
            get_last_labels(n_suffix_labels + 1)
        ),
        "suffix": when(is_ip, "").otherwise(get_last_labels(n_suffix_labels)),
        "web": lit(""),
    }
    return hosts.withColumn("name", hostname).withColumns(ancestors).drop("name")


def _estimate_dispersion(children: DataFrame, parent_col: str) -> float:
    """Estimate overdispersion among siblings with the ANOVA method-of-moments estimator."""
    n = col("n").cast("double")
    good = col("good").cast("double")
    parent_stats = (
        children.filter(n > 0)
        .groupBy(parent_col)
        .agg(
            (F.count("*") - 1).alias("siblings"),
            (F.sum(good * good / n) - F.sum(good) ** 2 / F.sum(n)).alias("between"),
            (F.sum(good) / F.sum(n)).alias("share"),
            (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("weight"),
        )
    )
    variance = col("share") * (1 - col("share"))
    excess, scale = parent_stats.agg(
        F.sum(col("between") - variance * col("siblings")),
        F.sum(variance * (col("weight") - col("siblings"))),
    ).first()
    # The default acts as a prior with unit weight, so it only dominates when data is sparse.
    estimate = ((excess or 0) + DEFAULT_DISPERSION) / (max(scale or 0, 0) + 1)
    return min(max(estimate, DISPERSION_BOUNDS[0]), DISPERSION_BOUNDS[1])


def _effective_label_weight(dispersion: float) -> Column:
    """Return the label weight (inverse design effect) that stops a child dominating its parent."""
    return 1 / (1 + greatest(col("n") - 1, lit(0)) * dispersion)


def _update_posterior(children: DataFrame, dispersion: float) -> DataFrame:
    """Compute each child's posterior ``alpha`` and ``beta`` from its parent's.

    The child's labels are first subtracted from the parent to avoid double counting. The result is
    widened by the sibling dispersion to form the prior, then updated with the child's labels.
    """
    good = col("good")
    bad = col("n") - col("good")
    alpha = col("alpha") - good * _effective_label_weight(dispersion)
    beta = col("beta") - bad * _effective_label_weight(dispersion)
    discount = (1 - dispersion) / (1 + dispersion * (alpha + beta))
    return children.withColumns(
        {"alpha": alpha * discount + good, "beta": beta * discount + bad}
    )
