"""Tests for validating, storing, repairing and erasing incrementally ingested logs."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfrank.jobs import erasure
from shelfrank.jobs.backfill import publish_days
from shelfrank.jobs.compaction import import_history
from shelfrank.jobs.log_store import store_by_day
from shelfrank.jobs.repair import repair_logs
from shelfrank.schemas import ADS_LOG, ADVERTISERS, VIEWS_LOG, VIEWS_MODEL
from shelfrank.sources.tables import Tables
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    may_timestamp,
    create_df,
    may_date,
    stopping,
    write_tables,
)


@pytest.fixture
def tables(spark, tmp_path):
    (tmp_path / "views").mkdir()
    history = [
        ("A", "p", may_date(1), 1),
        ("B", "p", may_date(1), 1),
        ("B", "p", may_date(2), 1),
    ]
    data_dir = write_tables(
        tmp_path / "data", advertiser_ids=[("A",)], top_product_df=history
    )
    return Tables(spark, data_dir, {VIEWS_LOG: str(tmp_path / "views")})


def write_log_file(tables, name, *dates, advertiser="A"):
    views = create_arrow_table(
        VIEWS_LOG, [(advertiser, "p", date_str, may_timestamp(2)) for date_str in dates]
    )
    path = Path(tables.path(VIEWS_LOG), f"{name}.parquet")
    pq.write_table(views.append_column("device.tags", [[["tv"]] * len(dates)]), path)
    return path


def test_repair_quarantines_original_rows_and_is_idempotent(spark, tmp_path, output):
    events = [
        (1, " a ", "Click"),
        (2, "A", "click"),
        (3, "bB", "hover"),
        (4, None, None),
    ]
    ads = [
        (seq, advertiser, "p", event_type, "x", may_timestamp(1))
        for seq, advertiser, event_type in events
    ]
    advertisers = [("A",), ("A",), ("BB",), ("bb",)]
    views = [("a", "p", None, may_timestamp(1))] * 2
    data_dir = write_tables(
        tmp_path, advertiser_ids=advertisers, ads_views=ads, product_views=views
    )
    columns = ["seq", "advertiser_id", "type", "repaired", "copies"]
    expected = [
        (1, "A", "click", True, 2),
        (3, "bB", "hover", False, 1),
        (4, None, None, False, 1),
    ]
    expected += [(None, "A", None, True, 1)] * 2
    assert_same_rows(
        repair_logs(Tables(spark, data_dir), output).select(columns), expected
    )
    quarantined_df = spark.read.parquet(f"{output}/quarantine/{ADS_LOG}/repairs")
    assert_same_rows(
        quarantined_df, [(*ads[0], "misspelt", 1), (*ads[1], "sent_twice", 1)]
    )

    repaired_tables = Tables(
        spark, output, {ADVERTISERS: Tables(spark, data_dir).path(ADVERTISERS)}
    )
    rerun_df = repair_logs(repaired_tables, str(tmp_path / "again")).select(columns)
    assert_same_rows(rerun_df, [(*row[:3], False, 1) for row in expected])


def test_interrupted_erasure_resumes_and_deletes_rows_from_all_files(
    spark, tables, output
):
    write_log_file(tables, "a", "2024-05-01", "2024-05-03", None)
    write_log_file(
        tables, "b", "2024-05-01", "2024-05-02", "2024-05-02", "soon", advertiser="B"
    )
    store_by_day(tables, output)
    import_history(tables, output)
    unaffected_files = set(
        Path(output).glob("product_views.parquet/date=2024-05-03/*/*")
    )
    removed_advertisers_df = create_df(spark, "advertiser_id string", [("B",)])
    with stopping(erasure._StoredTable, "_rewrite"):
        erasure.erase_advertisers(removed_advertisers_df, output)
    for data_file in Path(output).glob(
        "product_views.parquet/date=2024-05-01/*/*.parquet"
    ):
        data_file.unlink()

    view_counts = [
        (may_date(1), 1, 1, 1),
        (may_date(2), 2, 0, 0),
        (may_date(3), 0, 1, 1),
        (None, 1, 1, 1),
    ]
    expected = [(VIEWS_LOG, *row) for row in view_counts]
    expected += [
        (VIEWS_MODEL, may_date(1), 1, 1, 1),
        (VIEWS_MODEL, may_date(2), 1, 0, 0),
    ]
    assert_same_rows(
        erasure.erase_advertisers(removed_advertisers_df, output), expected
    )
    assert (
        erasure.erase_advertisers(removed_advertisers_df, output)
        .filter("deleted > 0")
        .isEmpty()
    )
    assert all(path.exists() for path in unaffected_files)
    arrow_tables = [
        pq.ParquetFile(path).read() for path in Path(output).rglob("part-*.parquet")
    ]
    advertiser_b_rows = [
        row
        for table in arrow_tables
        for row in table.to_pylist()
        if row["advertiser_id"] == "B"
    ]
    assert sum(row["deleted"] for row in advertiser_b_rows) == 6


def get_shuffle_write_bytes(spark):
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_erasure_does_not_shuffle_retained_rows(spark, tmp_path, output, large_plans):
    rng = random.Random(0)
    views = [
        ("AB"[n % 2], rng.randbytes(50).hex(), "2024-05-01", may_timestamp(1))
        for n in range(10_000)
    ]
    store_by_day(Tables(spark, write_tables(tmp_path, product_views=views)), output)
    bytes_before = get_shuffle_write_bytes(spark)
    report_df = erasure.erase_advertisers(
        create_df(spark, "advertiser_id string", [("B",)]), output
    )
    assert_same_rows(report_df, [(VIEWS_LOG, may_date(1), 5_000, 5_000, 1)])
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 50_000


@pytest.mark.parametrize("most_broadcast_bytes", [0, 1 << 20])
def test_erasure_gives_same_result_with_and_without_broadcast(
    spark, tables, output, large_plans, monkeypatch, most_broadcast_bytes
):
    monkeypatch.setattr(erasure, "MOST_BROADCAST_BYTES", most_broadcast_bytes)
    for file_index, advertiser in enumerate(["A", "B", "b", None]):
        write_log_file(
            tables, file_index, "2024-05-01", "2024-05-01", advertiser=advertiser
        )
    write_log_file(tables, "late", "2024-05-02", advertiser="B")
    store_by_day(tables, output)
    report_df = erasure.erase_advertisers(
        create_df(spark, "advertiser_id string", [("B",)]), output
    )
    assert_same_rows(
        report_df,
        [(VIEWS_LOG, may_date(1), 2, 6, 2), (VIEWS_LOG, may_date(2), 1, 0, 0)],
    )
    retained_rows = [
        (advertiser, "p", may_timestamp(2), may_date(1), 0)
        for advertiser in ("A", "b", None)
    ]
    assert_same_rows(Tables(spark, output).as_stored(VIEWS_LOG), retained_rows * 2)


def test_list_without_valid_ids_removes_no_advertisers(spark, tables):
    new_advertisers_df = create_df(spark, "advertiser_id string", [(None,)])
    assert erasure.find_removed_advertisers(
        tables.advertisers, new_advertisers_df
    ).isEmpty()
