"""Named queries that run each corpus operator with production settings on a folder of tables.

Each takes ``(spark, folder)`` and processes its full input table. Where the result can be expressed
in plain SQL, a ``.sql`` file in this directory holds the DuckDB equivalent.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
)

from orderlapse.llm.decontamination import find_contamination
from orderlapse.llm.frames import to_utf8_bytes
from orderlapse.llm.html_text import extract_text
from orderlapse.llm.inner_products import quantize, top_inner_products
from orderlapse.llm.jaccard import JaccardJoin
from orderlapse.llm.language import fit_language_model, identify_languages
from orderlapse.llm.mixing import MixTarget, mix_sources
from orderlapse.llm.repeats import remove_duplicate_substrings
from orderlapse.llm.sharding import assign_shards
from orderlapse.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls

NUM_SHARDS = 16
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# A page's URL path ends in the doc_id of its document, e.g. /en/825.html?page=2.
URL_DOC_ID_PATTERN = r"://[^?#]*/([0-9]+)(?:\.html|/)?(?:[?#]|\z)"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def statement(name: str) -> str:
    """Read the DuckDB SQL statement from ``<name>.sql``."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on 4-word shingles."""
    documents = read_table(spark, folder, "documents")
    return JaccardJoin(documents, width=4, threshold=0.85).components()


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents containing a verbatim or edited benchmark item, with the item and position."""
    documents = read_table(spark, folder, "documents")
    return find_contamination(documents, read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build the manifest for 16 shuffled shards: each document's shard, slot, size and checksum.

    The size is the text length in bytes plus one separator. ``law`` records that shards are
    balanced by row count. Changing the shard count reassigns all rows, so ``grown_shard`` is null.
    """
    return assign_shards(read_table(spark, folder, "documents"), NUM_SHARDS).select(
        "doc_id",
        (length(to_utf8_bytes("text")).cast("long") + 1).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 inner products for every 50th embedding, with vectors quantized to 1/256."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    query_vectors = vectors.filter(col("vec_id") % 50 == 0)
    return top_inner_products(query_vectors, vectors, k=5, skip_own_id=True)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for removing all duplicate 400-byte substrings.

    A duplicate passage of over 50 words is kept if it is shorter than 400 bytes. ``n_repeated``
    counts its bytes, up to the first byte of its last word, in addition to the removed bytes.
    """
    documents = read_table(spark, folder, "documents")
    n_bytes = length(to_utf8_bytes("text")).cast("long")
    n_repeated = aggregate(
        "repeated", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return remove_duplicate_substrings(documents, length=400, report_words=51).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        n_repeated.alias("n_repeated"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    A page counts as good if its document is labelled high-quality and non-toxic.
    """
    doc_id = regexp_extract("url", URL_DOC_ID_PATTERN, 1).try_cast("long")
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_good = (col("quality") == 1) & (col("toxic") == 0)
    labels = read_table(spark, folder, "labels").select("doc_id", is_good.alias("good"))
    return classify_urls(
        pages.join(labels, "doc_id", "left"), URL_RULES, min_good_share=0.7
    ).select("page_id", "host", "path", "rule", "verdict", "good_share", "upper_bound")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a corpus-sized mix with near-uniform weights and at most two epochs per source."""
    target = MixTarget(budget=1.0, entropy=0.999, max_epochs=2.0)
    mix = mix_sources(read_table(spark, folder, "documents"), target)
    return mix.rows.withColumn("exponent", lit(mix.exponent))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    documents = read_table(spark, folder, "documents")
    model = fit_language_model(documents.filter(~_is_holdout()))
    return identify_languages(documents, model).select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text"
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
