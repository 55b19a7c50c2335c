"""Tests for each corpus pipeline stage, using documents with injected bad records."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from orderlapse.llm.frames import settle
from tests.compare import values
from tests.llm.corpus import SYLLABLES, replace_words, generate_text

SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_ITEM = generate_text(9000, 40)
CLEAN_DOCS = [
    (n, generate_text(n, 150, language), language, "hot" if n % 2 else f"small{n % 3}")
    for n, language in enumerate([*SYLLABLES] * 40)
]
BAD_DOCS_BY_STAGE = {
    "language_id": [
        (200, None, "en", "hot"),
        (201, "", None, None),
        (202, "1 2 3", "en", "hot"),
    ],
    "near_duplicates": [
        CLEAN_DOCS[0],
        (210, CLEAN_DOCS[3][1].upper(), "en", "hot"),
        (211, replace_words(CLEAN_DOCS[6][1], 1, 2), "en", "hot"),
    ],
    "decontamination": [
        (
            220,
            f"{generate_text(301, 30_000)} {replace_words(BENCHMARK_ITEM, 2, 4)}",
            "en",
            "hot",
        )
    ],
}
UNLABELLED_DOC = (None, generate_text(302, 80, "de"), None, None)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN_DOCS,
        UNLABELLED_DOC,
        *(row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs),
    ]
    colliding_cols = {
        name: lit(name) for name in ("score", "component_id", "item_id", "epoch")
    }
    docs_df = spark.createDataFrame(rows, SCHEMA).withColumns(colliding_cols)
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs_df = original_df = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        expected = values(docs_df, "doc_id")
        for row in BAD_DOCS_BY_STAGE[name]:
            expected.remove(row[0])
        docs_df = settle(stage(spark, docs_df, folder))
        assert (docs_df.dtypes, values(docs_df, "doc_id")) == (
            original_df.dtypes,
            expected,
        )

    mixed_df = settle(corpus_pipeline.balance_sources(spark, docs_df, folder))
    assert (
        mixed_df.dtypes == original_df.dtypes and mixed_df.exceptAll(docs_df).isEmpty()
    )
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert sum(source_counts.values()) == pytest.approx(0.8 * 121, abs=3)
    assert source_counts["hot"] / 60 < source_counts["small0"] / 20


def test_pipeline_writes_balanced_shards_of_distinct_documents(
    spark, data_root, output
):
    corpus_pipeline.main([str(data_root / "sf0.001"), output])
    result = spark.read.parquet(output)
    rows = result.collect()
    assert len(rows) == len({row.text for row in rows}) > 100
    assert values(result, "shard", "slot") == sorted(
        (n % 16, n // 16) for n in range(len(rows))
    )


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [
        stage(spark, empty_df, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
