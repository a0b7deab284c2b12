"""Audits of data quality issues in the event logs and their impact on the rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    get,
    greatest,
    hour,
    inline,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from shelfrank.functions.columns import (
    collect_in_order,
    normalize_text,
    sum_if,
    sum_columns,
)
from shelfrank.functions.dates import DayRange
from shelfrank.functions.rates import CLICK, IMPRESSION, is_event_type
from shelfrank.operators.ranking import top_k_by_rule
from shelfrank.operators.rolling import explode_rolling_windows
from shelfrank.rankings import events
from shelfrank.schemas import (
    ADS_LOG,
    DAILY_PRODUCT_KEY,
    LIST_DEPTH,
    LIST_KEY,
    VIEWS_LOG,
)

WAIT_HOURS_THRESHOLDS = (0, 1, 3, 6, 12, 24, 48, 96, 168)


def profile_log_quality(
    views: DataFrame, ads: DataFrame, advertisers: DataFrame
) -> DataFrame:
    """Count the rows that the rankings drop, miss or double-count, per log and arrival date.

    The checks are independent, so a row can fail several. Identical rows are aggregated first,
    which counts the duplicates and reduces heavily duplicated input before the shuffle.
    """
    logs = events.union_logs(views, ads).drop("seq")
    deduplicated = logs.groupBy(*logs.columns).agg(count("*").alias("copies"))
    advertiser_id = col("advertiser_id")
    copies = col("copies")
    issue_conditions = {
        "no_day": col("date").isNull(),
        "late": col("logged_on") > col("date"),
        "null_advertiser": advertiser_id.isNull(),
        "null_product": col("product_id").isNull(),
        "inactive": advertiser_id.isNotNull() & ~col("active"),
        "other_type": (col("log") == ADS_LOG)
        & ~is_event_type(CLICK)
        & ~is_event_type(IMPRESSION),
    }
    return (
        events.parse_log_date(events.with_active_flag(deduplicated, advertisers))
        .withColumn("logged_on", col("logged_at").cast("date"))
        .groupBy("log", "logged_on")
        .agg(
            F.sum(copies).alias("row_count"),
            *(
                sum_if(condition, copies).alias(name)
                for name, condition in issue_conditions.items()
            ),
            F.sum(copies - 1).alias("repeats"),
        )
    )


def summarize_discarded_traffic(
    views: DataFrame, ads: DataFrame, advertisers: DataFrame
) -> DataFrame:
    """Summarize traffic from unlisted advertisers and suggest a listed id for likely typos.

    Ids are matched ignoring leading and trailing spaces and ASCII letter case.
    """
    normalized_id = normalize_text("advertiser_id")
    id_lookup = advertisers.groupBy(normalized_id.alias("plain_id")).agg(
        F.min("advertiser_id").alias("likely_id")
    )
    return (
        events.union_logs(views, ads)
        .filter(col("advertiser_id").isNotNull())
        .groupBy("advertiser_id")
        .agg(
            count_if(col("log") == VIEWS_LOG).alias("views"),
            count_if(col("log") == ADS_LOG).alias("ad_events"),
            F.max("logged_at").alias("last_logged_at"),
        )
        .join(advertisers, "advertiser_id", "left_anti")
        .withColumn("plain_id", normalized_id)
        .join(id_lookup, "plain_id", "left")
        .drop("plain_id")
    )


def compute_completeness(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    wait_hours: Sequence[int] = WAIT_HOURS_THRESHOLDS,
) -> DataFrame:
    """Compute each log's ``share`` of rankable events logged by ``wait_hours`` after end of day."""
    days_late = datediff(col("logged_at").cast("date"), "date")
    delay_counts = (
        events.filter_rankable(events.union_logs(views, ads))
        .withColumn("hours_late", 24 * (days_late - 1) + hour("logged_at"))
        .groupBy(
            "log", "advertiser_id", greatest("hours_late", lit(-1)).alias("hours_late")
        )
        .count()
    )
    threshold_metrics = [
        struct(
            lit(hours).alias("wait_hours"),
            F.sum("count").alias("events"),
            sum_if(col("hours_late") < hours, col("count")).alias("arrived"),
        )
        for hours in wait_hours
    ]
    return (
        events.filter_active(delay_counts, advertisers)
        .groupBy("log")
        .agg(array(*threshold_metrics).alias("figures"))
        .select("log", inline("figures"))
        .withColumn("share", col("arrived") / col("events"))
    )


def measure_late_event_impact(
    views: DataFrame, advertisers: DataFrame, depth: int = LIST_DEPTH
) -> DataFrame:
    """Compare each ranking that has late-arriving views with what a midnight run would produce.

    ``entered`` counts products found only in the full ranking; ``reordered`` flags any difference.
    """
    is_late = col("logged_at").cast("date") > col("date")
    view_counts = events.filter_active(
        events.filter_rankable(views)
        .groupBy(*DAILY_PRODUCT_KEY)
        .agg(count("*").alias("views"), count_if(is_late).alias("late_views")),
        advertisers,
    )
    product_id = col("product_id")
    on_time_views = nullif(col("views") - col("late_views"), lit(0))
    rules = {
        "full": [-col("views"), product_id],
        "on_time": [-on_time_views, product_id],
    }
    ranked_products = [
        collect_in_order(when(col("rule") == rule, product_id), col("position")).alias(
            rule
        )
        for rule in rules
    ]
    rankings = (
        top_k_by_rule(view_counts, LIST_KEY, rules, depth)
        .groupBy(*LIST_KEY)
        .agg(*ranked_products)
    )
    totals = view_counts.groupBy(*LIST_KEY).agg(*sum_columns("views", "late_views"))
    return (
        totals.filter(col("late_views") > 0)
        .join(rankings, list(LIST_KEY))
        .withColumn("entered", size(array_except("full", "on_time")).cast("long"))
        .withColumn("reordered", col("full") != col("on_time"))
        .drop(*rules)
    )


def detect_view_anomalies(
    views: DataFrame,
    advertisers: DataFrame,
    dates: DayRange,
    baseline_days: int = 7,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Detect spikes and drops in each advertiser's daily views against a trailing median.

    The standard deviation of a count is roughly its square root, so a day is flagged when it
    differs from the baseline by more than ``z_threshold * sqrt(baseline + 1)``. Days without
    views count as 0.
    """
    daily_counts = events.active_view_counts(
        views, advertisers, dates.with_lead_in(baseline_days), LIST_KEY
    ).withColumn("viewed_on", col("date"))
    is_current_day = col("viewed_on") == col("date")
    # Days without views would sort last in descending order, so they need no zero-filling.
    prior_counts = sort_array(
        collect_list(when(~is_current_day, col("views"))), asc=False
    )
    median = coalesce(get(prior_counts, baseline_days // 2), lit(0))
    deviation = (col("views") - col("baseline")).cast("double")
    return (
        explode_rolling_windows(daily_counts, dates, baseline_days + 1)
        .groupBy("advertiser_id", "date")
        .agg(
            sum_if(is_current_day, col("views")).alias("views"),
            median.alias("baseline"),
        )
        .filter(deviation * deviation > z_threshold**2 * (col("baseline") + 1))
        .withColumn("kind", when(deviation > 0, "spike").otherwise("drop"))
    )
