import gzip
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error

from shelfrank.errors import MissingColumnsError
from shelfrank.schemas import ADS_LOG, DATE, LONG, schema_of
from shelfrank.sources import bucketed
from shelfrank.sources.csv_files import read_csv, replace_csv, write_csv
from shelfrank.sources.day_table import BatchTable, DayTable, MergedTable
from shelfrank.sources.tables import Tables
from tests import awkward_rows
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    may_timestamp,
    create_df,
    may_date,
)

SCHEMA = schema_of(date=DATE, n=LONG)


def create_numbers_df(spark, *rows):
    return create_df(
        spark, "date date, n long", [(may_date(day), n) for day, n in rows]
    )


def test_csv_round_trips_edge_case_values(spark, output):
    texts = [
        *awkward_rows.EDGE_CASE_PRODUCTS,
        *awkward_rows.CONTROL_CHAR_PRODUCTS,
        "text",
        '\\"',
        "\t",
    ]
    rows = [(text, text, may_timestamp(1, micros=1), 1 / 3) for text in texts]
    input_df = create_df(
        spark, "text string, again string, at timestamp_ntz, rate double", rows
    )
    assert_same_rows(replace_csv(input_df, output), rows)


def test_csv_round_trips_all_short_special_character_combinations(spark, output):
    rows = [
        ("".join(chars), "".join(chars[:2]))
        for chars in product('",\\\r\n \0#a', repeat=3)
    ]
    assert_same_rows(
        replace_csv(create_df(spark, "first string, last string", rows), output), rows
    )


@hypothesis_settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text() | st.text('",\\\r\n \0#'), min_size=60, max_size=60)
)
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    rows = [(text, index, text) for index, text in enumerate(texts)]
    input_df = create_df(spark, "first string, n int, last string", rows)
    assert_same_rows(replace_csv(input_df, str(tmp_path_factory.mktemp("csv"))), rows)


def test_read_csv_rejects_mismatched_header(spark, output):
    write_csv(create_numbers_df(spark, (1, 1)).toDF("day", "n"), output)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, output, SCHEMA).collect()


def test_schema_validation_error_lists_missing_columns(spark, example, output):
    example.ads.drop("type", "seq").write.parquet(output)
    with pytest.raises(
        MissingColumnsError, match="ads_views lacks the columns seq, type"
    ):
        Tables(spark, example.folder, {ADS_LOG: output}).require(ADS_LOG)


def test_replace_days_clears_emptied_partitions_and_preserves_others(spark, output):
    table = DayTable(spark, output, SCHEMA)
    assert table.read().collect() == []
    table.replace_all(create_numbers_df(spark, (1, 1), (2, 2), (3, 3)))
    table.replace_days(
        create_numbers_df(spark, (2, 20), (4, 40)),
        [may_date(2), may_date(3), may_date(4), may_date(5)],
    )
    assert_same_rows(
        table.read(), [(may_date(1), 1), (may_date(2), 20), (may_date(4), 40)]
    )
    assert_same_rows(
        table.read([may_date(2), may_date(3), may_date(9)]), [(may_date(2), 20)]
    )


def test_failed_write_preserves_existing_partitions(spark, output):
    table = DayTable(spark, output, SCHEMA)
    table.replace_all(create_numbers_df(spark, (1, 1)))
    with pytest.raises(Exception, match="broken"):
        table.replace_all(
            create_numbers_df(spark, (1, 2)).filter(raise_error("broken").isNull())
        )
    assert_same_rows(table.read(), [(may_date(1), 1)])


def test_batch_writes_are_idempotent(spark, output):
    table = BatchTable(spark, output, SCHEMA)
    for batch_id, n in [(0, 5), (1, 6), (1, 6)]:
        table.add(create_numbers_df(spark, (1, n)), batch_id)
    assert_same_rows(table.read(), [(may_date(1), 5), (may_date(1), 6)])
    assert_same_rows(table.read_batches(range(1), [may_date(1)]), [(may_date(1), 5)])
    assert (table.days_of(1), table.days_of(2)) == ([may_date(1)], [])


def test_interrupted_merge_recovers_from_journal(spark, output, monkeypatch):
    table = MergedTable(spark, output, SCHEMA)
    for _ in range(2):
        previous_df = table.read_before(0, table.days())
        table.replace_all(previous_df.union(create_numbers_df(spark, (1, 1), (2, 1))))

    def increment_values():
        table.replace_all(
            table.read_before(1, table.days()).withColumn("n", col("n") + 1)
        )

    def drop_partition_and_crash(self, df, days):
        self.clear([may_date(1)])
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DayTable, "replace_days", drop_partition_and_crash)
        increment_values()
    increment_values()
    increment_values()
    assert_same_rows(table.read(), [(may_date(1), 2), (may_date(2), 2)])


def test_bucketed_set_is_compacted_and_avoids_shuffle(
    spark, output, large_plans, monkeypatch
):
    monkeypatch.setattr(bucketed, "MOST_APPENDS", 2)
    table = bucketed.BucketedSet(spark, f"{output}/it's 100%", SCHEMA, ["n"])
    for n in (1, 2, 2, 3, 3, 3, 3):
        table.append(create_numbers_df(spark, (1, n)))
    assert_same_rows(table.read(), [(may_date(1), n) for n in (1, 2, 3)])
    joined_df = (
        table.read().groupBy("n").count().join(spark.range(5).toDF("n"), "n", "right")
    )
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
