"""Small test corpora. All texts, including the edge cases and corrupted ones, are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = [
    "th",
    "er",
    "an",
    "on",
    "re",
    "he",
    "in",
    "ed",
    "nd",
    "ha",
    "at",
    "ou",
    "ly",
    "ble",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 + 34 = 46",
    "ÉTÉ été İ ß \N{GRINNING FACE}\N{GRINNING FACE} 漢字",
    "a\x00b\x1cc\x85d\xa0e f",
    "it's  they'll\n\n\n 'S   x \n",
    "ab" * 40_000,
]

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row score size count position line lines index indexes content document bucket root node lot "
    "target copies weight origin tree tokens value values pivot distance key _parts _hash"
).split()


def prose(dice: random.Random, words: int, syllables: list[str] = SYLLABLES) -> str:
    random_words = (
        "".join(dice.choices(syllables, k=dice.randint(1, 4))) for _ in range(words)
    )
    return " ".join(random_words).capitalize() + "."


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    return df.withColumns(extra_columns | {"odd.name": create_map(lit(1), lit(2))})


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
