"""Storage for a training job's artifacts: the model, predictions and metric report."""

import json
import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfrank.errors import InputError
from shelfrank.functions.dates import DayRange
from shelfrank.sources import files
from shelfrank.sources.tables import replace_table, table_path

logger = logging.getLogger(__name__)


class MetricReport(NamedTuple):
    """Model and baseline scores for one metric; None if there was no data to evaluate."""

    metric: str
    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class ModelFolder:
    """The artifacts of one training job; rerunning the job overwrites them."""

    spark: SparkSession
    path: str

    @property
    def regression_path(self) -> str:
        """Path of the fitted MLlib model."""
        return f"{self.path}/regression"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the stored copy."""
        return replace_table(df, table_path(self.path, name))

    def load(self, name: str) -> DataFrame:
        """Read a stored table."""
        return self.spark.read.parquet(table_path(self.path, name))

    def save_report(self, report: MetricReport) -> None:
        """Log the report and store it as ``report.json``."""
        logger.info("%s: model %s, baseline %s", *report)
        files.write_marker(
            self.spark, f"{self.path}/report.json", json.dumps(report._asdict())
        )

    def report(self) -> MetricReport:
        """Read the stored report."""
        return MetricReport(
            **json.loads(files.read_marker(self.spark, f"{self.path}/report.json"))
        )


def validate_temporal_split(training_days: DayRange, test_days: DayRange) -> None:
    """Raise ``InputError`` unless the test period starts after the training period ends."""
    if test_days.first <= training_days.last:
        raise InputError("the test days must come after the training days")
