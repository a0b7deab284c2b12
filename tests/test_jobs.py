"""Tests for job output on disk and for behavior on rerun or interruption."""

import csv
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from shelfrank.errors import InputError
from shelfrank.functions.dates import DayRange
from shelfrank.jobs import advertiser_list, queries, reports
from shelfrank.jobs.backfill import backfill, catch_up, publish_days
from shelfrank.jobs.compaction import import_history, compact
from shelfrank.jobs.file_run import read_file_history, run_to_files
from shelfrank.rankings.lists import read_history, union_models
from shelfrank.rankings.models import rank_both_models
from shelfrank.schemas import ADS_LOG, ADVERTISERS, CTR_MODEL, VIEWS_MODEL
from shelfrank.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    may_timestamp,
    may_date,
    collect_rows,
    write_tables,
)

WEEK = DayRange(may_date(2), may_date(9))


def read_csv_output(csv_dir):
    """Read a directory's CSV files in filename order and return their shared header and rows."""
    headers, rows = set(), []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *file_rows = csv.reader(csv_file)
        headers.add(",".join(header))
        rows += file_rows
    (header,) = headers
    return header, rows


def collect_rankings(tables, days=WEEK):
    rankings = rank_both_models(tables.views, tables.ads, tables.advertisers, days)
    return collect_rows(union_models(rankings))


def test_publish_days_writes_only_requested_dates(spark, example, output):
    publish_days(example, output, [may_date(9), may_date(2)])
    assert_same_rows(
        read_history(spark, output).select("date").distinct(),
        [(may_date(2),), (may_date(9),)],
    )


def test_unpartitioned_history_rejects_writes_but_can_be_imported(
    spark, example, tmp_path, output
):
    unpartitioned_dir = write_tables(
        tmp_path / "flat", top_ctr_df=[("A", None, may_date(1), None)] * 2
    )
    with pytest.raises(InputError, match="not stored by day"):
        publish_days(example, unpartitioned_dir, WEEK)
    import_history(Tables(spark, unpartitioned_dir), output)
    publish_days(example, output, WEEK)
    imported_rows = [(CTR_MODEL, "A", None, may_date(1), None)] * 2
    assert_same_rows(
        read_history(spark, output), imported_rows + collect_rankings(example)
    )


def test_catch_up_backfills_missing_partitions_and_skips_complete_ones(
    spark, example, output
):
    publish_days(example, output, [may_date(3)])
    existing_files = set(Path(output).glob("top_*/date=2024-05-03/*"))
    assert may_date(3) not in catch_up(example, output, WEEK)
    assert may_date(9) not in catch_up(example, output, WEEK)
    assert_same_rows(read_history(spark, output), collect_rankings(example))
    assert set(Path(output).glob("top_*/date=2024-05-03/*")) == existing_files


def test_file_job_overwrites_snapshots_and_appends_indexed_batches(
    spark, example, output
):
    for run_date in (may_date(10), may_date(4)):
        run_to_files(example, output, run_date, depth=2)
    assert read_csv_output(f"{output}/latest/top_product_df")[1] == [
        ["A", "p4", "2024-05-03", "1"]
    ]
    assert len(read_csv_output(f"{output}/latest/ads_views")[1]) == 1
    assert (
        read_csv_output(f"{output}/history/top_ctr_df")[0]
        == "index,advertiser_id,product_id,ctr,date"
    )
    history = (
        read_file_history(spark, output)
        .filter(col("model") == VIEWS_MODEL)
        .drop("model")
    )
    may_9_rows = [
        (0, "A", "p1", 3.0, may_date(9)),
        (1, "A", "p2", 2.0, may_date(9)),
        (2, "B", "p1", 1.0, may_date(9)),
    ]
    assert_same_rows(history, [*may_9_rows, (0, "A", "p4", 1.0, may_date(3))])


def test_reports_overwrite_output_and_sort_nulls_last(example, output):
    for ads_log in (
        example.ads.limit(1),
        example.ads.withColumnRenamed("date", "dates"),
    ):
        reports.export_report(reports.daily_ctr(ads_log), output, "ctr")
    header, rows = read_csv_output(f"{output}/ctr_report")
    assert header == "advertiser_id,product_id,date,ctr"
    assert [row[3] for row in rows] == [
        "0.5",
        "0.0",
        "0.0",
        "0.5",
        "0.0312",
        "0.0",
        "0.0",
    ]

    reports.export_report(reports.daily_visits(example.views), output, "visits")
    header, rows = read_csv_output(f"{output}/visits_report")
    assert header == "advertiser_id,product_id,date,count"
    assert rows[:2] == [["A", "p1", "2024-05-09", "3"], ["A", "p1", "", "2"]]
    assert [row[:2] for row in rows[-3:]] == [["A", ""], ["B", "p1"], ["Z", "p1"]]


def test_moving_between_files_at_same_timestamp_does_not_split_activity_period(
    spark, tmp_path
):
    versions = [
        ("a", 1, "X\nY"),
        ("a", 2, "Z"),
        ("a", 2, ""),
        ("b", 2, "X"),
        ("a", 3, "Y"),
    ]
    uploads = [
        (upload_id, ADVERTISERS, filename, may_timestamp(day), f"advertiser_id\n{ids}")
        for upload_id, (filename, day, ids) in enumerate(versions)
    ]
    tables = Tables(spark, write_tables(tmp_path, csv_uploads=uploads))
    periods = advertiser_list.build_activity_periods(tables.uploads)
    assert_same_rows(
        periods,
        [
            ("X", may_timestamp(1), None),
            ("Y", may_timestamp(1), may_timestamp(2)),
            ("Y", may_timestamp(3), None),
        ],
    )
    assert_same_rows(
        advertiser_list.get_advertisers_as_of(periods, may_timestamp(2)), [("X",)]
    )
    assert_same_rows(
        advertiser_list.get_advertisers_as_of(periods, datetime(2024, 4, 1)), []
    )


def test_activity_periods_match_sql_for_frequently_uploaded_files(
    spark, tmp_path, large_plans
):
    uploads = [
        (
            n,
            ADVERTISERS,
            "ab"[n % 7 == 0],
            may_timestamp(1, 0, n // 5 * 2, n % 4),
            f"advertiser_id\nX{n % 3}",
        )
        for n in range(40)
    ]
    data_dir = write_tables(tmp_path, csv_uploads=uploads)
    periods = advertiser_list.build_activity_periods(
        Tables(spark, data_dir).uploads, rows_per_task=10
    )
    assert_matches_sql(periods, queries.advertiser_list_periods, data_dir)
