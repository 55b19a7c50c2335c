"""URL filtering with allow and block rules, falling back to host reputation."""

from __future__ import annotations

import string
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from orderlapse.llm.frames import settle, make_temp_column_names
from orderlapse.llm.reputation import COMPOUND_SUFFIXES, compute_host_reputation

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the path prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule] = (),
    min_good_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add host, path, rule, verdict, good_share and upper_bound to ``pages`` (url, good).

    ``good`` is the page's label, or null for the many unlabelled pages. The longest matching rule
    applies, and block rules take precedence on ties. If no rule matches, a page is blocked when its
    host's share of good pages is below ``min_good_share`` at ``confidence``, as measured by the
    ``upper_bound`` from :func:`~orderlapse.llm.reputation.compute_host_reputation`. Hosts with no
    evidence are therefore allowed.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    The path continues to ``?`` or ``#`` and is never truncated. Both are empty if the URL is null,
    empty or has no ``://``. All rows are preserved, and each duplicate row's label is counted.
    Empty input returns no rows. Existing columns with the six output names are overwritten.
    """
    host = regexp_extract("url", HOST_AND_PATH_PATTERN, 1)
    parts = {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": regexp_extract("url", HOST_AND_PATH_PATTERN, 2),
    }
    parsed = pages.withColumns(
        {name: coalesce(part, lit("")) for name, part in parts.items()}
    )

    key_col, reputation_col, rule_col = make_temp_column_names(
        parsed, "host", "standing", "ruling"
    )
    hosts = compute_host_reputation(parsed, confidence, suffixes).select(
        col("host").alias(key_col),
        struct("good_share", "upper_bound").alias(reputation_col),
    )
    upper_bound = col(reputation_col)["upper_bound"]
    reputation_verdict = when(upper_bound < min_good_share, BLOCK).otherwise(ALLOW)
    return (
        parsed.join(settle(hosts), col("host") == col(key_col), "left")
        .withColumn(rule_col, _match_longest_rule(rules))
        .withColumns(
            {
                "rule": col(rule_col)[0],
                "verdict": coalesce(col(rule_col)[1], reputation_verdict),
                "good_share": col(reputation_col)["good_share"],
                "upper_bound": upper_bound,
            }
        )
        .drop(key_col, reputation_col, rule_col)
    )


def _match_longest_rule(rules: Iterable[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    ordered = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = (
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in ordered
    )
    return coalesce(*matches, lit(None).cast("array<string>"))
