"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad."""

import operator
import unicodedata
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from shelfrank.llm.batches import map_texts
from shelfrank.llm.chain_crf import ChainCrf, fit_chain_crf
from shelfrank.llm.rows import bounded_sample, with_fields
from shelfrank.plans.scratch import materialize, scratch_scope
from shelfrank.plans.shipping import runs_on_executors

MAX_EXAMPLES = 4_000
THRESHOLD = 0.5

CAPITAL, LETTER, DIGIT, SPACE, STOP, OTHER_MARK, SYMBOL = KINDS = range(7)
END_PUNCTUATION = ".,;:?。，、"
CHAR_CLASS_BY_CATEGORY = {"L": LETTER, "M": LETTER, "N": DIGIT, "P": OTHER_MARK}

# Higher code points are nearly all ideographs, so they share this one's character class.
MAX_CLASSIFIED_CODE_POINT = 0x20000

# Character class ratios, five word features, a duplicate-line flag and line length.
FEATURES_PER_LINE = len(KINDS) + 7

QUALITY_TYPE = pa.struct({"score": pa.float64(), "line_scores": pa.list_(pa.float64())})


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ChainCrf:
    """Fit a CRF on the full text of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``: 1 for good and 0 for bad. Other values are ignored,
    and conflicting labels resolve to bad. Each line inherits its document's label. Documents are
    concatenated in pairs so that the CRF also sees quality transitions within a sequence.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    features = map_texts(col("text"), _flat_features, pa.list_(pa.float32()))
    with scratch_scope(docs.sparkSession):
        sampled_labels = broadcast(
            bounded_sample(materialize(doc_labels), max_examples)
        )
        texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        examples = texts.groupBy("doc_id", "quality").agg(F.max("text").alias("text"))
        sample = examples.select(xxhash64("doc_id").alias("lot"), "quality", features)
        _, quality, vectors = sample.toArrow().sort_by("lot").columns

    vectors = vectors.combine_chunks()
    doc_idx = np.repeat(
        np.arange(len(vectors)), vectors.value_lengths().to_numpy() // FEATURES_PER_LINE
    )
    continues_sequence = np.diff(doc_idx // 2, prepend=-1) == 0
    line_features = (
        vectors.flatten().to_numpy().reshape(-1, FEATURES_PER_LINE).astype(float)
    )
    return fit_chain_crf(line_features, quality.to_numpy()[doc_idx], continues_sequence)


def score_quality(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Add the per-line ``line_scores`` and the document-level ``score``.

    ``line_scores`` holds the probability that each non-blank line is good, and ``score`` is their
    mean weighted by line length. Only ``text`` is read. Null or blank text scores 0; any other
    text scores 0.5 if the model had no training data.
    """
    quality = map_texts(col("text"), partial(_score_text, model=model), QUALITY_TYPE)
    return with_fields(docs, quality, *QUALITY_TYPE.names)


def keep_good_documents(
    docs: DataFrame, model: ChainCrf, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`score_quality` score is at least ``threshold``."""
    score = map_texts(
        col("text"), lambda text: _score_text(text, model)[0], pa.float64()
    )
    return docs.filter(score >= threshold)


@runs_on_executors
def _score_text(text: str, model: ChainCrf) -> tuple[float, np.ndarray]:
    features, lengths = _line_features(text)
    if not len(lengths):
        return 0.0, np.zeros(0)
    line_scores = model.marginals(features)
    return min(line_scores @ lengths / lengths.sum(), 1.0), line_scores


def _flat_features(text: str) -> np.ndarray:
    return _line_features(text)[0].astype(np.float32).ravel()


def _line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per non-blank line, and the lengths of those lines."""
    lines = list(filter(None, map(str.strip, text.split("\n"))))
    lengths = np.array([len(line) for line in lines], np.int64)
    if not lines:
        return np.zeros((0, FEATURES_PER_LINE)), lengths
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    bins = np.repeat(np.arange(len(lines)) * len(KINDS), lengths)
    bins += CHAR_CLASS_BY_CODE_POINT.take(code_points, mode="clip")
    class_counts = np.bincount(bins, minlength=len(lines) * len(KINDS)).reshape(
        -1, len(KINDS)
    )
    line_counts = Counter(lines)
    extra_features = [(*_word_features(line), line_counts[line] > 1) for line in lines]
    return (
        np.column_stack(
            [np.sqrt(class_counts / lengths[:, None]), extra_features, np.log(lengths)]
        ),
        lengths,
    )


def _word_features(line: str) -> tuple[float, ...]:
    words = line.split()
    return (
        len(words) / (len(line) + 1),
        len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        line[0].islower(),
        line[-1] in END_PUNCTUATION,
    )


def _classify_char(character: str) -> int:
    if character.isspace():
        return SPACE
    if character in END_PUNCTUATION:
        return STOP
    if character.isupper():
        return CAPITAL
    return CHAR_CLASS_BY_CATEGORY.get(unicodedata.category(character)[0], SYMBOL)


CHAR_CLASS_BY_CODE_POINT = np.array(
    [_classify_char(chr(code)) for code in range(MAX_CLASSIFIED_CODE_POINT + 1)],
    np.uint8,
)
