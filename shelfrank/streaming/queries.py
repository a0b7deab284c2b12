"""Named queries that each run a streaming job in a new scratch folder and return its output."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.scratch import new_scratch_path
from shelfrank.sources.tables import Tables
from shelfrank.streaming.clicks import ClickBurstStream, ClickMatchingStream
from shelfrank.streaming.job import StreamJob
from shelfrank.streaming.monitoring import OutageStream, SlidingCtrStream
from shelfrank.streaming.new_products import NewProductStream
from shelfrank.streaming.rankings import TopCtrStream, TopProductsStream
from shelfrank.streaming.staging import ActiveAdsStream
from shelfrank.streaming.uploads import UploadCountStream


def stream_active_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad events of active advertisers, staged in date partitions."""
    return _run_stream_to_completion(ActiveAdsStream, spark, data_dir)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's daily top products by view count."""
    return _run_stream_to_completion(TopProductsStream, spark, data_dir)


def stream_top_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's daily top products by click-through rate (CTR)."""
    return _run_stream_to_completion(TopCtrStream, spark, data_dir)


def stream_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts over the latest version of every uploaded file."""
    return _run_stream_to_completion(UploadCountStream, spark, data_dir)


def stream_sliding_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's CTR over a 24-hour window that slides every six hours."""
    return _run_stream_to_completion(SlidingCtrStream, spark, data_dir)


def stream_click_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click with its matching impression from the preceding 30 minutes, if any."""
    return _run_stream_to_completion(ClickMatchingStream, spark, data_dir)


def stream_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of five or more clicks on one product, with gaps of at most a minute."""
    return _run_stream_to_completion(ClickBurstStream, spark, data_dir)


def stream_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products seen in either log that were never recommended for their advertiser."""
    return _run_stream_to_completion(NewProductStream, spark, data_dir)


def stream_advertiser_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than a day in active advertisers' view events."""
    return _run_stream_to_completion(OutageStream, spark, data_dir)


def _run_stream_to_completion(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job_cls(Tables(spark, data_dir), new_scratch_path(spark, "stream")).drain()
