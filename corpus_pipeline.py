"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables
and ``docs`` is the previous stage's full output. All stages but the last preserve the input
columns, regardless of their names. Texts may be of any length, and empty input yields empty output.

    python corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlapse.llm.decontamination import drop_contaminated
from orderlapse.llm.frames import settle, make_temp_column_names
from orderlapse.llm.jaccard import drop_near_duplicates
from orderlapse.llm.language import fit_language_model, filter_by_language
from orderlapse.llm.mixing import MIX_COLUMNS, MixTarget, mix_sources
from orderlapse.llm.queries import NUM_SHARDS, read_table
from orderlapse.llm.sharding import assign_shards, write_shards
from orderlapse.session import build_session
from orderlapse.sources.scratch import passing_steps


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    Texts that are null or contain no letters are dropped, as are all rows if none has a label. A
    null lang alone does not exclude a row, and duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 on 5-word shingles.

    Each cluster keeps one row, with the smallest doc_id. Documents without words and rows with a
    null doc_id never match and are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens, balancing sources as evenly as possible without upsampling.

    A null source is treated as a separate source, a null or empty text counts as one token, and
    duplicate rows count as separate documents.
    """
    temp_names = dict(zip(MIX_COLUMNS, make_temp_column_names(docs, *MIX_COLUMNS)))
    mix = mix_sources(
        docs.withColumnsRenamed(temp_names), MixTarget(budget=0.8, max_epochs=1.0)
    )
    return mix.rows.drop(*MIX_COLUMNS).toDF(*docs.columns)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a row_number, position, shard and slot to every row, regardless of its content."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", balance_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with passing_steps() as cleanup_intermediates:
        for _, stage in STAGES:
            docs = settle(stage(spark, docs, sf_dir))
            cleanup_intermediates()
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one directory per shard."""
    parser = ArgumentParser(description="Clean, balance and shard a corpus.")
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.corpus), args.output)


if __name__ == "__main__":
    main()
