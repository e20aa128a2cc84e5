"""Language identification with a byte-level GRU whose predictions are mean-pooled per text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm import gru
from tastegrid.llm.arrays import (
    run_start_mask,
    flatten_text_bytes,
    concat_ranges,
    split_batches,
)
from tastegrid.llm.columns import doc_id, pack_row, unpack_rows, text_or_empty
from tastegrid.llm.memory import map_texts, release_freed_memory, use_small_batches
from tastegrid.operators.skew import skew_join
from tastegrid.runtime.staging import materialize, repartition_if_small

UNDETERMINED = "und"

# Texts are split into windows of this many bytes so that inference can be batched.
_WINDOW = 256
_WINDOWS_AT_ONCE = 384
_EXCERPT_BYTES = 1024
_CROP_BYTES = 64


@dataclass(frozen=True)
class TrainingSettings:
    """Model hyperparameters and limits on the training sample.

    The sample takes a 1 KiB excerpt from each of about `samples_per_language` documents per
    language, or from all of them if there are fewer. It is capped at `max_samples` excerpts.
    """

    units: int = 12
    steps: int = 300
    batch_size: int = 64
    learning_rate: float = 0.03
    samples_per_language: int = 1000
    max_samples: int = 50_000
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: gru.ByteGru

    def _labelled(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and per-byte probabilities of each batch of consecutive windows."""
        data, offsets = flatten_text_bytes(texts)
        n_windows = -(-np.diff(offsets) // _WINDOW)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_indices] + concat_ranges(0, n_windows) * _WINDOW
        lengths = np.minimum(offsets[text_indices + 1] - starts, _WINDOW)
        for batch_start in range(0, len(text_indices), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            symbols = gru.to_padded_symbols(data, starts[batch], lengths[batch])
            yield text_indices[batch], self.network.probabilities(symbols)

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, probabilities in self._labelled(texts):
            np.add.at(sums, text_indices, probabilities.sum(axis=0).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def byte_labels(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the most likely language for each byte of the concatenated texts."""
        labels = [np.empty(0, np.uint16)]
        for _, probabilities in self._labelled(texts):
            predictions = probabilities.argmax(axis=1).astype(np.uint16)
            labels.append(predictions.T[probabilities.any(axis=1).T])
        return np.concatenate(labels)


def fit_languages(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a `lang` classifier on a bounded, seeded sample, weighting all languages equally.

    Rows with a null `lang` or no letters in their text are ignored. If no rows remain, the model
    predicts every text as undetermined.
    """
    use_small_batches(docs.sparkSession)
    sample = _sample_excerpts(docs, settings).collect()
    rng = np.random.default_rng(settings.seed)
    languages = sorted({row.lang for row in sample}) or [UNDETERMINED]
    network = gru.ByteGru.untrained(len(languages), settings.units, rng)
    if sample:
        examples = sorted(
            {(bytes(row.excerpt), languages.index(row.lang)) for row in sample}
        )
        learning_rates = np.linspace(
            settings.learning_rate, 0, settings.steps, endpoint=False
        )
        gru.train(
            network,
            _random_crop_batches(examples, settings.batch_size, rng),
            learning_rates,
        )
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, predicted from the full text, and its probability `score`.

    Null texts and texts with no letters get 'und' with a score of 0. Ties are broken
    alphabetically. Predictions use only the text, and each input row produces one output row.
    """

    def predict(texts: pa.Array) -> pa.Array:
        pooled = model.pooled(texts)
        release_freed_memory()
        languages = pa.array(model.languages).take(pooled.argmax(axis=1))
        is_known = (pooled.max(axis=1) > 0) & (model.languages != [UNDETERMINED])
        scores = pa.array(pooled.max(axis=1).round(5))
        return pa.StructArray.from_arrays(
            [languages, scores], ["lang", "p"], mask=pa.array(~is_known)
        )

    use_small_batches(docs.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    predict_udf = F.arrow_udf(predict, "lang string, p double").asNondeterministic()
    text_bytes = F.when(_has_letter(), text_or_empty().cast("binary"))
    return unpack_rows(
        repartition_if_small(docs).select(
            pack_row(), predict_udf(text_bytes).alias("guess")
        ),
        lang_pred=F.coalesce("guess.lang", F.lit(UNDETERMINED)),
        score=F.coalesce("guess.p", F.lit(0.0)),
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows with an identified language scoring at least `min_score`, preserving all columns."""
    predictions = identify_languages(docs.select(pack_row(), "text"), model)
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return unpack_rows(predictions.filter(is_identified))


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `start`, `end` and `lang` for each byte span predicted as one language.

    Null texts produce no spans.
    """

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 1 << 22):
            labels = model.byte_labels(batch["text"])
            offsets = flatten_text_bytes(batch["text"])[1]
            boundaries = np.union1d(np.flatnonzero(run_start_mask(labels)), offsets)
            text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices),
                    "start": boundaries[:-1] - offsets[text_indices],
                    "end": boundaries[1:] - offsets[text_indices],
                    "lang": pa.array(model.languages).take(labels[boundaries[:-1]]),
                }
            )

    texts = repartition_if_small(docs).select(doc_id(), text_or_empty())
    return map_texts(
        texts, extract_spans, "doc_id bigint, start bigint, end bigint, lang string"
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_excerpts(docs: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Sample documents by hash, stratified by `lang`, and take an `excerpt` from each."""
    labelled = docs.filter("lang IS NOT NULL")
    labelled = labelled.select(F.col("lang").cast("string"), doc_id(), text_or_empty())
    lang_counts = materialize(labelled.groupBy("lang").count())
    text_bytes = F.col("text").cast("binary")
    doc_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(settings.seed), "doc_id", "text"), 1
    )
    start = (
        doc_hash % (F.greatest(F.length(text_bytes) - _EXCERPT_BYTES, F.lit(0)) + 1)
    ).cast("int")
    excerpt = F.substring(text_bytes, start + 1, _EXCERPT_BYTES).alias("excerpt")
    approx_rank = doc_hash / 2.0**63 * F.col("count")
    sampled = skew_join(labelled, lang_counts, "lang").filter(
        approx_rank < settings.samples_per_language
    )
    excerpts = sampled.filter(_has_letter()).select(
        approx_rank.alias("turn"), "lang", excerpt
    )
    return excerpts.orderBy("turn", "lang").limit(settings.max_samples)


def _random_crop_batches(
    examples: list[tuple[bytes, int]], batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random crops indefinitely.

    The examples are augmented with uppercase copies, since all-caps text is rare in documents.
    """
    uppercased = [
        (text.decode(errors="ignore").upper().encode(), y) for text, y in examples[::6]
    ]
    texts, labels = zip(*examples, *uppercased)
    data, offsets = flatten_text_bytes(pa.array(texts, pa.binary()))
    labels = np.array(labels)
    lengths = np.diff(offsets)
    sample_weights = 1 / np.bincount(labels)[labels]
    while True:
        indices = rng.choice(
            len(labels), batch_size, p=sample_weights / sample_weights.sum()
        )
        crop_lengths = np.minimum(lengths[indices], _CROP_BYTES)
        starts = offsets[indices] + rng.integers(0, lengths[indices] - crop_lengths + 1)
        yield gru.to_padded_symbols(data, starts, crop_lengths), labels[indices]
