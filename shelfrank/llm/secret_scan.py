"""Secret scanning: a high-recall regex finds candidates and a random forest drops false positives.

The forest is trained on manually labelled findings. The scan uses SQL functions only.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    left,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from shelfrank.functions.columns import with_pushdown_barrier
from shelfrank.llm.forest import Forest, fit_forest
from shelfrank.llm.rows import bounded_sample, let
from shelfrank.plans.scratch import materialize, scratch_scope

MAX_EXAMPLES = 10_000
THRESHOLD = 0.5
DICTIONARY_SIZE = 5_000
SHORTEST_WORD, LONGEST_WORD = 4, 24
CONTEXT_CHARS = 48
SHOWN_CHARS = 2

# Candidate patterns: a private key, any assigned value, or a long token with a digit or an inner
# uppercase letter. Each starts at a word boundary and avoids backtracking.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[\w+/=\s]*+(?:-----END [A-Z ]{1,36}-----)?"
)
ASSIGNED_VALUE = r"""(?<=[=:]|[=:][ "']|[=:] ["'])(?![/=:])[!-~&&[^"',;<>()]]{8,}+"""
LONG_TOKEN = r"(?=[\w+/-]{16})(?=[A-Za-z_+/-]*?(?:\d|[a-z][A-Z]))[\w+/-]++(?:\.[\w-]{10,}+){0,2}={0,2}"
CANDIDATE = (
    rf"(?<![\w+/-])(?=[!-~]{{8}})(?:{PRIVATE_KEY}|{ASSIGNED_VALUE}|{LONG_TOKEN})"
)

# Key prefixes used by well-known services.
KEY_PREFIX = (
    r"^(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abp]-|sk[_-]|eyJ|-----BEGIN)"
)

# Keywords in a candidate's context or path that suggest a real secret or a false positive.
CREDENTIAL_WORDS = "auth|bearer|credential|key|passw|pwd|secret|token"
DIGEST_WORDS = (
    r"checksum|commit|digest|etag|hash\b|integrity|md5|revision|sha-?\d|uuid|[^a-z]id\b"
)
EXAMPLE_WORDS = r"dummy|example(?!\.)|fake|placeholder|sample"
PATH_KINDS = (
    "test|example|fixture|mock|docs?/",
    r"\.env|config|deploy|settings",
    "lock|sum",
)

# Common words in placeholders and identifiers, always included in the dictionary.
PLACEHOLDER_WORDS = (
    "access api change client config default dummy env example get here insert key name password "
    "placeholder redacted replace secret settings string test token user value with your"
).split()


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the dictionary used to compute its training features."""

    forest: Forest
    dictionary: tuple[str, ...]


def find_frequent_words(docs: DataFrame, max_words: int = DICTIONARY_SIZE) -> list[str]:
    """Return the ``max_words`` most frequent words of ASCII letters, lower-cased.

    Ties are broken alphabetically.
    """
    counts = (
        docs.select(explode(split("text", " ")).alias("word"))
        .filter(octet_length("word").between(SHORTEST_WORD, LONGEST_WORD))
        .groupBy("word")
        .count()
    )
    normalized = lower(regexp_extract("word", r"\A([A-Za-z]+)[.,;:]?\z", 1))
    ranked_words = (
        counts.select(with_pushdown_barrier(normalized).alias("word"), "count")
        .filter(F.length("word") >= SHORTEST_WORD)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "word")
    )
    return [row["word"] for row in ranked_words.take(max_words)]


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract candidate secrets in the schema used for labelling findings.

    Each row has ``doc_id``, ``path`` (from ``path_col``), ``start`` (a zero-based code point
    offset), ``value`` and its ``before`` and ``after`` context. Documents are deduplicated.
    """

    def add_context(gaps: Column) -> Column:
        def build_candidate(value: Column, index: Column) -> Column:
            return struct(
                index.alias("index"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
                value.alias("value"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        return transform("values", build_candidate)

    values = with_pushdown_barrier(regexp_extract_all("text", lit(CANDIDATE), 0))
    doc_keys = ["doc_id", "path", "content"]
    end_offset = F.sum("advance").over(Window.partitionBy(*doc_keys).orderBy("index"))
    return (
        docs.select(
            "doc_id", col(path_col).alias("path"), "text", values.alias("values")
        )
        .filter(size("values") > 0)
        .withColumn("content", xxhash64("text"))
        .select(*doc_keys, inline(let(split("text", CANDIDATE), add_context)))
        .distinct()
        .withColumn("start", end_offset - F.length("value"))
        .select("doc_id", "path", "start", "value", "before", "after")
    )


def fit_secret_model(
    findings: DataFrame,
    dictionary: Iterable[str] = (),
    max_examples: int = MAX_EXAMPLES,
) -> SecretModel:
    """Fit a model on at most ``max_examples`` candidates with a boolean ``is_secret`` label.

    Rows without a value or a label are skipped. If none remain, the model classifies every
    candidate as a secret.
    """
    words = tuple(sorted({*map(str.lower, dictionary), *PLACEHOLDER_WORDS} - {""}))
    with scratch_scope(findings.sparkSession):
        findings = materialize(
            findings.select("path", "value", "before", "after", "is_secret")
        )
        labelled = findings.filter(F.length("value") > 0).dropna(subset=["is_secret"])
        sample = materialize(bounded_sample(labelled, max_examples))
        if sample.isEmpty():
            return SecretModel(Forest.constant(1.0), words)
        label = col("is_secret").cast("double").alias("label")
        examples = materialize(
            sample.select(_build_features(words).alias("features"), label)
        )
        return SecretModel(fit_forest(examples), words)


def scan_for_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one row per candidate secret that scores at least ``threshold``.

    Each row has ``doc_id``, ``path``, the span as ``start`` and ``length``, a ``masked`` value,
    ``value_sha256`` for matching a secret across locations, and ``score``, the fraction of trees
    that classify it as a secret. Null and empty texts have no findings, and duplicate rows count
    once. A null path is treated as empty; a null id is passed through.
    """
    score = with_pushdown_barrier(model.forest.votes(_build_features(model.dictionary)))
    return (
        find_candidates(docs, path_col)
        .withColumn("score", score)
        .filter(col("score") >= threshold)
        .select(
            "doc_id",
            "path",
            "start",
            F.length("value").alias("length"),
            concat(left("value", lit(SHOWN_CHARS)), lit("******")).alias("masked"),
            sha2("value", 256).alias("value_sha256"),
            "score",
        )
    )


def _build_features(dictionary: Sequence[str]) -> Column:
    value, length = col("value"), F.length("value")
    path, before, after = (
        lower(coalesce(col(name).cast("string"), lit("")))
        for name in ("path", "before", "after")
    )
    before = substring_index(before, "\n", -1)
    after = substring_index(after, "\n", 1)
    context = concat(lit(" "), before, lit(" "), after)

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    shape = [length, size(array_distinct(split(value, ""))), value.rlike(KEY_PREFIX)]
    transitions = [
        match_rate("[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++"),
        match_rate("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        match_rate("[a-zA-Z0-9](?=[^a-zA-Z0-9])"),
        match_rate(r"(.)(?=\1)"),
    ]
    coverage = (
        1
        - F.length(regexp_replace(lower(value), _build_trie_regex(dictionary), ""))
        / length
    )
    context_features = [
        before.rlike(rf"(?:{CREDENTIAL_WORDS})\w*\W*$"),
        before.rlike(r"""[=:] ?["']?$"""),
        *(
            context.rlike(pattern)
            for pattern in (CREDENTIAL_WORDS, DIGEST_WORDS, EXAMPLE_WORDS)
        ),
    ]
    features = [
        *shape,
        *transitions,
        coverage,
        *map(path.rlike, PATH_KINDS),
        *context_features,
    ]
    return array(*(feature.cast("double") for feature in features))


def _build_trie_regex(words: Sequence[str]) -> str:
    """Build a longest-match regex from sorted ``words``, as a trie to limit the branches tried."""
    branches = [
        re.escape(letter) + _build_trie_regex([word[1:] for word in group])
        for letter, group in groupby(filter(None, words), key=lambda word: word[0])
    ]
    if not branches:
        return ""
    if len(branches) == 1 and words[0]:
        return branches[0]
    return f"(?:{'|'.join(branches)})" + ("" if words[0] else "?")
