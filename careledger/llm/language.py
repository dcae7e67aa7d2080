"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample of labelled rows. For inference, each text is split into
windows that are processed in batches. Each byte gets a probability per language, and these are
mean-pooled over the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm import gru
from careledger.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    counts_to_offsets,
    slice_batches,
    expand_run_lengths,
)
from careledger.llm.corpus import text_or_empty
from careledger.operators.skew import repartition_to_cores

UNDETERMINED = "und"
WINDOW_BYTES = 128
_INFERENCE_BATCH_SIZE = 1024
_EXCERPT_BYTES = 1024
_CROP_BYTES, _CROPS_PER_STEP = 32, 192


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and the trained network. A model fitted without labelled data has neither."""

    languages: tuple[str, ...] = ()
    network: gru.Network | None = None

    def byte_probabilities(self, text: bytes) -> np.ndarray:
        """Return per-byte language probabilities, which show where a text switches language."""
        probabilities = gru.predict_probabilities(
            self.network, _to_padded_windows([text])[0].T
        )
        return probabilities.T.reshape(-1, len(self.languages))[: len(text)]

    def text_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the mean per-byte probabilities for each text, or zeros for an empty text."""
        windows, window_counts = _to_padded_windows(texts)
        window_sums = []
        for batch in np.array_split(windows, -(-len(windows) // _INFERENCE_BATCH_SIZE)):
            tokens = np.ascontiguousarray(batch.T)
            window_sums.append(
                (
                    gru.predict_probabilities(self.network, tokens)
                    * (tokens != gru.PAD)
                ).sum(1)
            )
        text_sums = np.add.reduceat(
            np.hstack(window_sums).T.astype(float),
            counts_to_offsets(window_counts)[:-1],
        )
        return text_sums / np.maximum(text_sums.sum(axis=1, keepdims=True), 0.5)


def _to_padded_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded windows, one per row, and the number of windows per text."""
    lengths = np.array([len(text) for text in texts])
    window_counts = np.maximum(-(-lengths // WINDOW_BYTES), 1)
    padded_bytes = b"".join(
        text.ljust(n * WINDOW_BYTES) for text, n in zip(texts, window_counts)
    )
    windows = (
        np.frombuffer(padded_bytes, np.uint8).reshape(-1, WINDOW_BYTES).astype(np.int16)
    )
    text_idx, window_idx = expand_run_lengths(window_counts)
    windows[
        np.arange(WINDOW_BYTES)
        >= (lengths[text_idx] - window_idx * WINDOW_BYTES)[:, None]
    ] = gru.PAD
    return windows, window_counts


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def fit(
    labelled_docs: DataFrame,
    *,
    max_examples: int = 8000,
    hidden_size: int = 8,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``; other columns are ignored.

    Collects at most ``max_examples`` excerpts of up to 1,024 bytes, with an equal quota per
    language. Sampling uses a hash of the text, so the model does not depend on partitioning, and
    duplicates count once. Rows with a null label or no letters are ignored.
    """
    examples = _sample_excerpts(labelled_docs, max_examples)
    if not len(examples):
        return LanguageModel()
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = gru.Network.random(len(languages), hidden_size, rng)
    batches = _random_crop_batches(examples["excerpt"].to_pylist(), labels, rng)
    gru.train(network, batches, np.linspace(0.05, 0.002, steps).tolist())
    return LanguageModel(tuple(languages), network)


def _sample_excerpts(labelled_docs: DataFrame, max_examples: int) -> pa.Table:
    valid_docs = labelled_docs.select("lang", "text").filter("lang IS NOT NULL")
    counts = dict(valid_docs.groupBy("lang").count().collect())
    sample_fractions = [max_examples / len(counts) / count for count in counts.values()]
    fraction_by_lang = F.map_from_arrays(
        F.lit(list(counts)).cast("array<string>"),
        F.lit(sample_fractions).cast("array<double>"),
    )
    uniform_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52)
    num_starts = F.greatest(F.octet_length("text") - _EXCERPT_BYTES + 1, F.lit(1))
    start = F.pmod(F.hash("text"), num_starts) + 1
    return (
        valid_docs.filter(
            (uniform_hash < fraction_by_lang[F.col("lang")]) & _has_letter()
        )
        .select(
            "lang", F.substring(F.col("text").cast("binary"), start, _EXCERPT_BYTES)
        )
        .toDF("lang", "excerpt")
        .distinct()
        .orderBy(F.xxhash64("excerpt"), "lang")
        .limit(max_examples)
        .toArrow()
    )


def _random_crop_batches(
    excerpts: list[bytes], labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield training batches indefinitely, each with random crops of randomly sampled excerpts."""
    lengths = np.array([len(excerpt) for excerpt in excerpts])
    data = np.frombuffer(b"".join(excerpts), np.uint8).astype(np.int16)
    offsets = counts_to_offsets(lengths)
    while True:
        indices = rng.integers(len(excerpts), size=_CROPS_PER_STEP)
        starts = offsets[indices] + rng.integers(
            np.maximum(lengths[indices] - _CROP_BYTES, 0) + 1
        )
        positions = starts + np.arange(_CROP_BYTES)[:, None]
        in_bounds = positions < offsets[indices + 1]
        yield np.where(in_bounds, data.take(positions, mode="clip"), gru.PAD), labels[
            indices
        ]


def _predict(
    docs: DataFrame, passthrough_col: Column, model: LanguageModel
) -> DataFrame:
    scored_docs = repartition_to_cores(
        limit_arrow_batch_size(docs).select(passthrough_col.alias("row"), "text")
    ).select(
        "row",
        _has_letter().alias("has_letter"),
        _probabilities(model).alias("probabilities"),
    )
    score = F.array_max("probabilities")
    is_identifiable = F.col("has_letter") & bool(model.languages)
    best_idx = F.array_position("probabilities", score).cast("int") - 1
    language = F.get(F.lit(list(model.languages)), best_idx)
    return scored_docs.withColumns(
        {
            "lang_pred": F.when(is_identifiable, language).otherwise(UNDETERMINED),
            "score": F.when(is_identifiable, score).otherwise(0.0),
        }
    )


def _probabilities(model: LanguageModel) -> Column:
    if not model.languages:
        return F.array().cast("array<double>")

    def predict_batch(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        probabilities = np.vstack(
            [model.text_probabilities(batch["text"].to_pylist()) for batch in batches]
        )
        return to_list_array(
            probabilities.ravel(), np.full(len(probabilities), len(model.languages))
        )

    # Mark the UDF nondeterministic so that filtering on its result does not run inference twice.
    predict_udf = F.arrow_udf(predict_batch, "array<double>").asNondeterministic()
    return predict_udf(text_or_empty().cast("binary"))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``score`` and per-language ``probabilities`` per row.

    Predictions use only the text, which is never truncated. Text that is null or has no letters is
    labelled ``und`` with score 0, as is all text if the model has no languages. Ties go to the
    language that sorts first. Rows are scored independently, including duplicates and rows with a
    null id. Other columns are ignored and empty input returns no rows.
    """
    predictions = _predict(docs, F.col("doc_id"), model)
    return predictions.select(
        F.col("row").alias("doc_id"), "lang_pred", "score", "probabilities"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows scoring at least ``min_score`` in :func:`identify_language`, preserving all columns.

    The default threshold accepts text split evenly between two languages. A model with no
    languages rejects only text without letters.
    """
    threshold = min_score if model.languages else 0.0
    predictions = _predict(docs, F.struct("*"), model)
    return predictions.filter(
        F.col("has_letter") & (F.col("score") >= threshold)
    ).select("row.*")
