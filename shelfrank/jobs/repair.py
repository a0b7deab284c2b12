"""Repair the logs: normalize advertiser ids and event types, and deduplicate ad events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, struct, when

from shelfrank.functions.columns import normalize_text
from shelfrank.functions.rates import CLICK, IMPRESSION
from shelfrank.jobs.quarantine import quarantine
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.totals import with_group_totals
from shelfrank.operators.unions import union_tagged
from shelfrank.plans.branches import run_concurrently
from shelfrank.plans.scratch import materialize
from shelfrank.rankings.events import active_ids
from shelfrank.schemas import ADS_LOG, ADVERTISERS, LOGS, SCHEMAS, VIEWS_LOG
from shelfrank.sources.tables import Tables, table_path

MISSPELT = "misspelt"
DUPLICATE = "sent_twice"


def repair_logs(tables: Tables, output_dir: str) -> DataFrame:
    """Write both repaired logs to ``output_dir``, which any job can then use as input.

    An id or type is replaced by its canonical value if it matches exactly one listed id or known
    type, ignoring case and surrounding spaces. Ad events that then differ only in ``seq`` are
    deduplicated, keeping the lowest ``seq``; views are not deduplicated. The originals of modified
    and dropped rows are quarantined with a ``reason``. Returns the stored rows with a ``repaired``
    flag and their number of ``copies`` before deduplication.
    """
    tables.require(*LOGS, ADVERTISERS)
    id_lookup_df = materialize(
        active_ids(tables.advertisers)
        .groupBy(normalize_text("advertiser_id").alias("folded"))
        .agg(F.min("advertiser_id").alias("listed_id"), count("*").alias("spellings"))
        .filter(col("spellings") == 1)
    )

    def repair_views() -> DataFrame:
        views_df = materialize(_repair_rows(tables.views, id_lookup_df))
        originals_df = views_df.filter("repaired").select(
            "original.*", lit(MISSPELT).alias("reason")
        )
        quarantine(originals_df, output_dir, VIEWS_LOG, "repairs")
        return _write_repaired_log(views_df, output_dir, VIEWS_LOG).withColumn(
            "copies", lit(1)
        )

    def repair_ads() -> DataFrame:
        dedup_keys = [name for name in SCHEMAS[ADS_LOG].names if name != "seq"]
        min_seq_agg = {"kept_seq": F.min("seq")}
        ads_df = materialize(
            with_group_totals(
                _repair_rows(tables.ads, id_lookup_df), dedup_keys, min_seq_agg
            )
        )
        is_first = col("seq") == col("kept_seq")
        original_row = coalesce("original", struct(*SCHEMAS[ADS_LOG].names))
        reason = when(is_first, MISSPELT).otherwise(DUPLICATE).alias("reason")
        originals_df = ads_df.filter(col("repaired") | ~is_first).withColumn(
            "original", original_row
        )
        rejected_df = originals_df.select("original.*", reason, "kept_seq")
        duplicates_df = quarantine(rejected_df, output_dir, ADS_LOG, "repairs").filter(
            ~is_first
        )
        duplicate_counts_df = duplicates_df.groupBy(
            col("kept_seq").alias("seq")
        ).count()
        deduped_df = _write_repaired_log(
            ads_df.filter(is_first), output_dir, ADS_LOG
        ).join(duplicate_counts_df, "seq", "left")
        return deduped_df.withColumn("copies", coalesce("count", lit(0)) + 1)

    combined_df = union_tagged(
        dict(zip(LOGS, run_concurrently(tables.spark, repair_views, repair_ads))), "log"
    )
    return combined_df.select("log", *SCHEMAS[ADS_LOG].names, "repaired", "copies")


def _repair_rows(log_df: DataFrame, id_lookup_df: DataFrame) -> DataFrame:
    """Normalize ids and types. Changed rows are flagged ``repaired`` and keep the ``original``."""
    corrections = {"advertiser_id": coalesce("listed_id", "advertiser_id")}
    if "type" in log_df.columns:
        type_matches = (
            when(normalize_text("type") == event_type.upper(), event_type)
            for event_type in (IMPRESSION, CLICK)
        )
        is_valid_type = col("type").isin(IMPRESSION, CLICK)
        corrections["type"] = when(is_valid_type, col("type")).otherwise(
            coalesce(*type_matches, "type")
        )
    is_repaired = array(*corrections) != array(*corrections.values())
    audit_cols = {
        "repaired": is_repaired,
        "original": when(is_repaired, struct(*log_df.columns)),
    }
    keyed_df = log_df.withColumn("folded", normalize_text("advertiser_id"))
    joined_df = lookup_join(keyed_df, id_lookup_df, ["folded"], "left")
    return joined_df.withColumns(corrections | audit_cols).select(
        *log_df.columns, *audit_cols
    )


def _write_repaired_log(df: DataFrame, output_dir: str, log_name: str) -> DataFrame:
    """Write and read back the log, partitioned by ``repaired`` so the files keep its schema."""
    output_df = df.select(*SCHEMAS[log_name].names, "repaired")
    path = table_path(output_dir, log_name)
    output_df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", "repaired"
    )
    return df.sparkSession.read.schema(output_df.schema).parquet(path)
