"""Quarantine malformed input, so that it is neither processed nor silently dropped."""

import logging

from pyspark.sql import DataFrame

from shelfrank.errors import UnreadableInputError
from shelfrank.rankings.events import find_invalid_dates
from shelfrank.sources.tables import replace_table

logger = logging.getLogger(__name__)


def quarantine_path(output_dir: str, dataset: str, label: object) -> str:
    """Return the quarantine path for a dataset and label under ``output_dir``."""
    return f"{output_dir}/quarantine/{dataset}/{label}"


def quarantine(
    rejected_df: DataFrame,
    output_dir: str,
    dataset: str,
    label: object,
    strict: bool = False,
) -> DataFrame:
    """Store ``rejects`` at ``output/quarantine/DATASET/LABEL`` and return them as stored.

    A rerun with the same label replaces them. A strict run then stops if there are any.
    """
    path = quarantine_path(output_dir, dataset, label)
    quarantined_df = replace_table(rejected_df, path)
    row_count = quarantined_df.count()
    if row_count and strict:
        raise UnreadableInputError(
            f"{row_count} unreadable rows were found; see {path}"
        )
    logger.info("set aside %d rows at %s", row_count, path)
    return quarantined_df


def quarantine_invalid_dates(
    df: DataFrame, output_dir: str, log_name: str, label: object, strict: bool = False
) -> None:
    """Quarantine raw log rows whose date string cannot be parsed."""
    quarantine(find_invalid_dates(df), output_dir, log_name, label, strict)
