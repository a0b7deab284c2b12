"""Language identification by logistic regression on TF-IDF vectors of hashed character n-grams."""

import random
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, xxhash64

from shelfrank.llm.batches import decode_text, map_texts
from shelfrank.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from shelfrank.llm.rows import bounded_sample, in_sample, with_fields
from shelfrank.operators.joins import lookup_join
from shelfrank.plans.scratch import materialize, scratch_scope
from shelfrank.plans.shipping import runs_on_executors

UNDETERMINED = "und"
MAX_EXAMPLES = 4_000
CALIBRATION_STRIDE = 5
MAX_EXCERPT_WORDS = 8

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CHARS_AT_ONCE = 1 << 18

NGRAM_COUNTS_TYPE = pa.struct(
    {"features": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())}
)


@runs_on_executors
@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with sparse weights.

    ``slots`` maps each feature to its row in ``weights``, whose first row is all zeros. Model size
    is bounded by the number of hashed features times the number of languages.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each language's uncalibrated score for a TF-IDF vector."""
        return values @ self.weights.take(self.slots[features], axis=0)

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its calibrated probability."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        features, counts = _ngram_counts(text)
        logits = self.logits(features, _tf_idf(features, counts, self.idf))
        probabilities = softmax(logits.astype(float) / self.temperature)
        return self.languages[probabilities.argmax()], probabilities.max()


def fit_language_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, trainer: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with no language or no letters.

    Document frequencies are counted over all rows. The weights are fitted on at most
    ``max_examples`` full documents, sampled so that rare languages are overrepresented. Each
    document also contributes an excerpt of a few words, so the model learns to classify short
    texts. A fifth of the sample is held out to calibrate the temperature.
    """
    labelled = docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(col("text").cast("binary"), col("lang").cast("string"))
    with scratch_scope(docs.sparkSession):
        sizes = materialize(labelled.groupBy("lang").count())
        total = sizes.agg(F.sum("count")).first()[0] or 0
        idf = _inverse_document_frequencies(labelled, total)
        sample = materialize(_balanced_sample(labelled, sizes, total, max_examples))
        ngram_counts = map_texts(
            col("text"), _text_and_excerpt_counts, pa.list_(NGRAM_COUNTS_TYPE)
        )
        table = sample.select("lang", ngram_counts.alias("counted")).toArrow()
    return _fit(table, idf, trainer)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability as ``score``, using only the full text as input.

    Ties go to the language that sorts first. A text that is null or has no letters gets ``und``
    with a score of 0, as does every text if the model had no training data.
    """
    fields = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
    return with_fields(
        docs, map_texts(col("text"), model.predict, fields), *fields.names
    )


def _inverse_document_frequencies(labelled: DataFrame, total: int) -> np.ndarray:
    partial_counts = labelled.select("text").mapInArrow(
        _count_documents, "feature long, documents long"
    )
    features, doc_counts = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    frequencies = np.zeros(NUM_FEATURES)
    frequencies[features.to_numpy()] = doc_counts.to_numpy()
    return (1 + np.log((1 + total) / (1 + frequencies))).astype(np.float32)


def _balanced_sample(
    labelled: DataFrame, sizes: DataFrame, total: int, max_rows: int
) -> DataFrame:
    """Sample distinct texts in proportion to the square root of each language's row count."""
    if total > max_rows:
        quota_scale = max_rows / sizes.agg(F.sum(sqrt("count"))).first()[0]
        with_counts = lookup_join(labelled, sizes, ["lang"], sizes=sizes)
        labelled = with_counts.filter(
            in_sample(xxhash64("text"), quota_scale / sqrt("count"))
        )
    return bounded_sample(
        materialize(labelled.select("lang", "text").distinct()), max_rows
    )


def _fit(sample: pa.Table, idf: np.ndarray, trainer: Ftrl) -> LanguageModel:
    languages = tuple(sorted(sample["lang"].unique().to_pylist()))
    slots = np.zeros(NUM_FEATURES, np.int32)
    weights = np.zeros((1, len(languages)), np.float32)
    if not languages:
        return LanguageModel(languages, idf, slots, weights)

    training = []
    held_out = []
    label_counts = [0] * len(languages)
    for language, ngram_counts in zip(sample["lang"].to_pylist(), sample["counted"]):
        label = languages.index(language)
        label_counts[label] += 1
        examples = training if label_counts[label] % CALIBRATION_STRIDE else held_out
        for vector in ngram_counts.values:
            features, counts = (
                vector[name].values.to_numpy() for name in NGRAM_COUNTS_TYPE.names
            )
            examples.append(Example(features, _tf_idf(features, counts, idf), label))

    active_features, fitted_weights = trainer.fit(training, len(languages))
    slots[active_features] = np.arange(len(active_features)) + 1
    model = LanguageModel(languages, idf, slots, np.vstack([weights, fitted_weights]))
    logits = np.array(
        [model.logits(features, values) for features, values, _ in held_out]
    )
    return replace(
        model, temperature=fit_temperature(logits, [label for *_, label in held_out])
    )


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_counts = np.zeros(NUM_FEATURES, np.int64)
    for batch in batches:
        for text in batch["text"]:
            doc_counts[_ngram_counts(decode_text(text))[0]] += 1
    features = np.flatnonzero(doc_counts)
    yield pa.record_batch({"feature": features, "documents": doc_counts[features]})


def _text_and_excerpt_counts(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    words = text.split() or [""]
    rng = random.Random(text)
    start = rng.randrange(len(words))
    excerpt = " ".join(words[start : start + rng.randint(1, MAX_EXCERPT_WORDS)])
    return [_ngram_counts(text), _ngram_counts(excerpt)]


def _ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of the lowercased text and their counts."""
    padded = f" {text.lower()} ".replace("\n", " ")
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    if len(code_points) <= CHARS_AT_ONCE:
        features, counts = np.unique(_hash_ngrams(code_points), return_counts=True)
    else:
        starts = range(0, len(code_points), CHARS_AT_ONCE)
        dense = sum(
            np.bincount(_hash_ngrams(code_points[start:]), minlength=NUM_FEATURES)
            for start in starts
        )
        features = np.flatnonzero(dense)
        counts = dense[features]
    return features.astype(np.int32), counts.astype(np.int32)


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return feature indexes of the n-grams starting in the first ``CHARS_AT_ONCE`` code points."""
    hashes = [code_points[:CHARS_AT_ONCE] * HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        shifted = code_points[offset : offset + CHARS_AT_ONCE]
        hashes.append((hashes[-1][: len(shifted)] ^ shifted) * HASH_MULTIPLIER)
    return np.concatenate(hashes) >> (32 - FEATURE_BITS)


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return values / np.sqrt(values @ values)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
