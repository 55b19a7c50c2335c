"""Language identification with a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    greatest,
    length,
    lit,
    map_from_arrays,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from orderlapse.llm.arrays import lengths_to_offsets, iter_text_slices
from orderlapse.llm.byte_network import (
    WINDOW_STRIDE,
    ByteNetwork,
    split_into_windows,
    train,
)
from orderlapse.llm.frames import make_temp_column_names, to_utf8_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
WINDOWS_PER_SAMPLE = 8
# ASCII letters and all bytes of non-ASCII characters.
LETTER_BYTES = np.array([chr(byte).isalpha() or byte >= 0x80 for byte in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """A network and its class labels; ``network`` is None if there was no training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Average the class probabilities over each text's windows, weighted by letter count."""
        result = np.zeros((len(texts), len(self.languages)))
        for batch_slice in iter_text_slices(texts, overhead=WINDOW_STRIDE):
            windows, window_counts = split_into_windows(texts[batch_slice].to_pylist())
            letter_counts = np.count_nonzero(
                LETTER_BYTES.take(windows), axis=1, keepdims=True
            )
            weighted_probs = self.network.predict(windows) * letter_counts
            scores = np.add.reduceat(
                weighted_probs, lengths_to_offsets(window_counts)[:-1]
            )
            result[batch_slice] = scores / np.maximum(
                scores.sum(axis=1, keepdims=True), 1e-9
            )
        return result


def fit_language_model(
    training_df: DataFrame,
    max_documents: int = 8000,
    filters_per_width: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on a bounded sample of ``training_df`` (text, lang).

    The sample contains at most ``max_documents`` distinct texts, roughly balanced across languages,
    with up to eight evenly spaced windows per text. Sampling uses a hash of the text, so the model
    does not depend on partitioning. Rows with a null lang or no letters are ignored. Increase
    ``filters_per_width`` and ``steps`` for more than about a dozen languages.
    """
    sample = _sample_training_windows(
        training_df.filter(col("lang").isNotNull()), max_documents, seed
    )
    if not sample:
        return LanguageModel((), None)
    languages, labels = np.unique(
        [language for language, _ in sample], return_inverse=True
    )
    windows, _ = split_into_windows([window for _, window in sample])
    network = train(windows, labels, filters_per_width, steps, seed)
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to ``documents``, using only the text.

    Texts are never truncated, and no shuffle is needed. A text that is null or has no letters gets
    ``und`` with score 0, as does every text if the model is untrained. Ties go to the language that
    sorts first. Existing columns with the two output names are replaced. All other columns and all
    rows, including duplicates, are preserved. Empty input produces empty output.
    """
    if model.network is None:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )

    @arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        labels = pa.array(model.languages).take(probabilities.argmax(axis=1))
        scores = pa.array(probabilities.max(axis=1).round(4))
        return pa.StructArray.from_arrays([labels, scores], ["language", "score"])

    (pred_col,) = make_temp_column_names(documents, "guess")
    predictions = documents.withColumn(
        pred_col, when(_has_letter(), predict_language(to_utf8_bytes("text")))
    )
    return predictions.withColumns(
        {
            "lang_pred": coalesce(col(pred_col)["language"], lit(UNDETERMINED)),
            "score": coalesce(col(pred_col)["score"], lit(0.0)),
        }
    ).drop(pred_col)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts that are null or have no letters
    are dropped. The schema is unchanged.
    """
    predictions = identify_languages(
        documents.select(struct("*").alias("row"), "text"), model
    )
    is_allowed = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.filter(
        is_allowed & _has_letter() & (col("score") >= min_score)
    ).select("row.*")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_training_windows(
    training_df: DataFrame, max_documents: int, seed: int
) -> list[tuple[str, bytes]]:
    lang_counts = dict(
        training_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return []
    sample_rates = [
        max_documents / len(lang_counts) / count for count in lang_counts.values()
    ]
    sample_rate = map_from_arrays(lit(list(lang_counts)), lit(sample_rates))[
        col("lang")
    ]
    sample_key = (xxhash64("text", lit(seed)) / 2.0**64 + 0.5) / sample_rate

    text_bytes = to_utf8_bytes("text")
    stride = greatest(
        ceil(length(text_bytes) / WINDOWS_PER_SAMPLE).cast("int"), lit(WINDOW_STRIDE)
    )
    starts = sequence(lit(1), length(text_bytes), stride)
    windows = transform(
        starts, lambda start: substring(text_bytes, start, lit(WINDOW_STRIDE))
    )
    sampled = training_df.filter((sample_key < 1) & _has_letter()).select(
        sample_key.alias("draw"), "lang", windows.alias("windows")
    )
    rows = sampled.distinct().orderBy("draw", "lang").limit(max_documents).collect()
    return [(row.lang, bytes(window)) for row in rows for window in row.windows]
