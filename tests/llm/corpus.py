"""Synthetic text and small tables for the tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq

SYLLABLES = {
    "en": "th er on an ing ed st wh ly ou ea nd".split(),
    "de": "sch ung keit ver ge tz pf ie ü ch ein ß".split(),
    "fr": "eau é è ç oi eux ment que ier aux ê elle".split(),
}


def words(seed, num_words, language="en"):
    """Generate random words, such that different seeds share no long n-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words, language="en"):
    return " ".join(words(seed, num_words, language))


def replace_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def documents(spark, texts):
    """Create a DataFrame of ``texts`` with document IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
