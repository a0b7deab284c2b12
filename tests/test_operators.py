import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    floor,
    lit,
    spark_partition_id,
    when,
)

from shelfrank.functions.dates import DayRange
from shelfrank.operators import overlap_search, similarity, skew
from shelfrank.operators.as_of import as_of_join
from shelfrank.operators.components import connected_components
from shelfrank.operators.intervals import events_to_intervals, merge_intervals
from shelfrank.operators.joins import fan_out_join, lookup_join
from shelfrank.operators.ranking import number_rows, top_k, top_k_by_rule
from shelfrank.operators.rolling import rolling_counts
from shelfrank.operators.similarity import nearest_sets
from shelfrank.operators.totals import with_group_totals
from tests import brute_force
from tests.support import (
    assert_same_rows,
    may_timestamp,
    create_df,
    may_date,
    collect_rows,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has a third of the rows and some keys are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 > 1, col("id") % 400)
    return spark.range(0, 6_000, numPartitions=16).withColumn("key", key)


def largest_task_share(df):
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("rows_per_task", [100, 10_000])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, either_plan, how, rows_per_task):
    lookup_df = create_df(
        spark, "key int, label string", [(0, "a"), (0, "b"), (7, "c"), (None, "d")]
    )
    joined_df = lookup_join(
        skewed, lookup_df, ["key"], how, rows_per_task=rows_per_task
    )
    assert_same_rows(
        joined_df, skewed.join(lookup_df, "key", how).select(*joined_df.columns)
    )


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct", "identical"]
)
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, large_plans, columns
):
    df = skewed.select(columns)
    lookup_df = spark.range(400).toDF("key")
    with settings(spark, NO_AQE_CONF):
        assert largest_task_share(df.join(lookup_df, "key")) > 1 / 3
        assert (
            largest_task_share(lookup_join(df, lookup_df, ["key"], rows_per_task=50))
            < 1 / 4
        )


def test_lookup_join_replicates_only_hot_key_rows(spark, skewed, large_plans):
    hot_groups = skew.find_oversized_groups(skewed, ["key"], rows_per_task=500)
    salt_counts_df = skew.with_salt_counts(
        spark.range(400).toDF("key"), ["key"], hot_groups
    )
    assert dict(collect_rows(salt_counts_df)) == dict.fromkeys(range(400), 1) | {0: 4}
    unsalted_df = lookup_join(
        skewed, spark.range(400).toDF("key"), ["key"], rows_per_task=2_000
    )
    assert "Generate" not in unsalted_df._jdf.queryExecution().executedPlan().toString()


def test_salt_assignment_is_independent_of_row_order_on_retry(skewed):
    def sort_and_salt(sort_order):
        df = skewed.sortWithinPartitions(sort_order).select("key")
        return df.select(spark_partition_id(), "key", skew.assign_salt(df, lit(16)))

    assert_same_rows(sort_and_salt(asc("id")), sort_and_salt(F.hash("id")))


def test_fan_out_join_spreads_high_fan_out_key_across_partitions(spark, either_plan):
    df = spark.range(200).withColumn("key", col("id") % 2).repartition("key")
    calls_df = spark.range(51).toDF("call").withColumn("key", floor(col("call") / 50))
    with settings(spark, NO_COALESCE_CONF):
        joined_df = fan_out_join(df, calls_df, ["key"], rows_per_task=200)
        assert largest_task_share(joined_df) < 2 / 3
        assert_same_rows(joined_df, df.join(calls_df, "key").select(*joined_df.columns))


@pytest.mark.parametrize(
    "rows_per_task, most_named, singled_out",
    [(2_000, 9, 0), (1_999, 9, 2_000), (100, 1, 2_160)],
)
def test_only_oversized_groups_use_skew_handling_plan(
    skewed, large_plans, monkeypatch, rows_per_task, most_named, singled_out
):
    monkeypatch.setattr(skew, "MOST_NAMED_GROUPS", most_named)
    routed_df = skew.apply_by_group_size(
        skewed,
        ["key"],
        lambda df: df.withColumn("oversized", lit(False)),
        lambda df: df.withColumn("oversized", lit(True)),
        rows_per_task,
    )
    assert collect_rows(routed_df.agg(F.count("*"), count_if("oversized"))) == [
        (6_000, singled_out)
    ]


def test_bin_packing_exceeds_row_limit_only_for_single_group_bins(skewed):
    bins = skew.bin_pack_groups(skewed, ["key"], rows_per_pack=100).groupBy(
        "size_class", "pack"
    )
    bin_sizes = collect_rows(
        bins.agg(F.count("*"), F.sum("count")).drop("size_class", "pack")
    )
    assert (
        sum(row_count for _, row_count in bin_sizes) == 6_000 and len(bin_sizes) < 100
    )
    assert all(
        group_count == 1 or row_count <= 100 for group_count, row_count in bin_sizes
    )


@pytest.mark.parametrize("rows_per_task", [1, 100, 10_000])
def test_group_totals_are_exact_for_any_skew_threshold(
    skewed, either_plan, rows_per_task
):
    aggregations = {"rows": F.count("*"), "total": F.sum("id")}
    ids_by_key = brute_force.group_by_key(
        (key, row_id) for row_id, key in collect_rows(skewed)
    )
    expected = [
        (row_id, key, len(ids), sum(ids))
        for key, ids in ids_by_key.items()
        for row_id in ids
    ]
    assert_same_rows(
        with_group_totals(skewed, ["key"], aggregations, rows_per_task), expected
    )


def test_top_k_breaks_ties_and_rejects_zero_k(spark):
    df = create_df(
        spark,
        "key int, score int, name string",
        [(1, 5, "b"), (1, 5, "a"), (2, 0, "c")],
    )
    top_df = top_k(df, ["key"], [desc("score"), "name"], 1)
    assert_same_rows(top_df, [(1, 5, "a", 1), (2, 0, "c", 1)])
    with pytest.raises(ValueError, match="at least one place"):
        top_k(df, ["key"], ["name"], 0)


def test_top_k_by_rule_filters_and_orders_per_rule(spark):
    df = create_df(spark, "key int, a int, b int", [(1, 1, None), (1, 2, 9), (1, 3, 8)])
    ranked_df = top_k_by_rule(df, ["key"], {"a": [col("a")], "b": [col("b")]}, 1)
    assert_same_rows(ranked_df, [(1, 1, None, "a", 1), (1, 3, 8, "b", 1)])


@pytest.mark.parametrize("rows_per_task", [10, 10_000])
def test_row_numbers_are_consecutive_across_partitions_and_duplicates(
    skewed, large_plans, rows_per_task
):
    df = skewed.dropna().select("key", (col("id") % 7).alias("score"))
    expected = [
        (key, score, position)
        for key, scores in brute_force.group_by_key(collect_rows(df)).items()
        for position, score in enumerate(sorted(scores, reverse=True), start=1)
    ]
    with settings(df.sparkSession, NO_COALESCE_CONF):
        assert_same_rows(
            number_rows(df, ["key"], [desc("score")], rows_per_task), expected
        )


@pytest.mark.parametrize(
    "slot_length, rows_per_task", [(None, 1), (1, 1), (7, 80), (1_000, 1)]
)
def test_as_of_join_finds_latest_fact(spark, either_plan, slot_length, rows_per_task):
    rng = random.Random(slot_length or 0)
    keys = ["a", "a", "b", None]
    facts = [(rng.choice(keys), rng.randrange(10, 90), value) for value in range(80)]
    probes = [(rng.choice([*keys, "c"]), rng.randrange(100)) for _ in range(200)]
    joined_df = as_of_join(
        create_df(spark, "key string, time int", probes),
        create_df(spark, "key string, time int, value int", facts),
        ["key"],
        "time",
        "value",
        slot=floor(col("time") / slot_length) if slot_length else None,
        rows_per_task=rows_per_task,
    )

    def find_latest_fact(key, time):
        candidates = [
            fact[1:] for fact in facts if key and fact[0] == key and fact[1] <= time
        ]
        return max(candidates, default=(None, None))

    matches_df = joined_df.select(
        "key", "time", col("match.time").alias("matched_at"), "match.value"
    )
    assert_same_rows(
        matches_df, [(*probe, *find_latest_fact(*probe)) for probe in probes]
    )


@pytest.mark.parametrize("length, window_days", [(1, 1), (22, 7), (70, 7), (60, 45)])
def test_rolling_counts_span_block_boundaries(spark, length, window_days):
    rng = random.Random(length)
    dates = DayRange(may_date(1), may_date(1) + timedelta(days=length - 1))
    rows = [
        (
            rng.choice(["a", "b", None]),
            may_date(1) + timedelta(days=rng.randrange(-50, 80)),
        )
        for _ in range(300)
    ]
    expected = Counter(
        (end, key)
        for key, day in rows
        for end in dates
        if 0 <= (end - day).days < window_days
    )
    events_df = create_df(spark, "key string, date date", [*rows, ("a", None)])
    counts_df = rolling_counts(events_df, ["key"], dates, window_days)
    assert_same_rows(counts_df, [(*key, count) for key, count in expected.items()])


def test_merges_nested_intervals_and_intervals_within_max_gap(spark):
    intervals = [
        (1, may_timestamp(1), may_timestamp(9)),
        (1, may_timestamp(2), may_timestamp(3)),
        (1, may_timestamp(10), may_timestamp(11)),
        (1, may_timestamp(12, 1), may_timestamp(13)),
    ]
    df = create_df(
        spark, "key int, first_at timestamp_ntz, last_at timestamp_ntz", intervals
    )
    merged_df = merge_intervals(df, ["key"], timedelta(days=1))
    assert_same_rows(
        merged_df,
        [
            (1, may_timestamp(1), may_timestamp(11)),
            (1, may_timestamp(12, 1), may_timestamp(13)),
        ],
    )


def test_event_burst_is_aggregated_to_one_row_per_time_bucket(spark):
    events = [
        (1, may_timestamp(1) + timedelta(milliseconds=50 * i)) for i in range(2_400)
    ]
    df = create_df(spark, "key int, time timestamp_ntz", events)
    intervals_df = events_to_intervals(df, ["key"], "time", timedelta(minutes=1))
    assert collect_rows(intervals_df.select("rows")) == [(1_200,), (1_200,)]


@pytest.mark.parametrize("links_per_task", [0, 40, 10_000])
def test_connected_components_of_chains_stars_and_pairs(spark, links_per_task):
    chain_edges = [(f"c{i}", f"c{i + 1}") for i in range(120)]
    star_edges = [("hub", f"s{i}") for i in range(100)]
    edges = [
        *chain_edges,
        *star_edges,
        ("", "x"),
        ("x", ""),
        ("y", "z"),
        ("hub", "hub"),
    ]
    labels_df = connected_components(
        create_df(spark, "a string, b string", edges), links_per_task
    )
    nodes_by_label = brute_force.group_by_key(
        (label, node) for node, label in collect_rows(labels_df)
    )
    expected = set(brute_force.components(edges).values())
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(map(sorted, expected))


def popular_items(dice):
    weights = [1 / rank for rank in range(1, 61)]
    return {
        n: set(dice.choices(range(60), weights, k=dice.randint(1, 14)))
        for n in range(150)
    }


def one_item_everywhere(dice):
    return {n: {-1, *dice.sample(range(400), dice.randint(0, 5))} for n in range(150)}


def copies_and_a_giant(dice):
    sets = {
        n: {1, 2, 3} if n % 3 == 0 else set(dice.sample(range(25), 4))
        for n in range(150)
    }
    return sets | {999: set(range(500))}


@pytest.mark.parametrize(
    "make_sets", [popular_items, one_item_everywhere, copies_and_a_giant]
)
@pytest.mark.parametrize("crowd", [1, 12, 1_000])
def test_nearest_sets_are_exact_for_any_frequent_item_threshold(
    spark, make_sets, crowd
):
    sets = make_sets(random.Random(crowd))
    members = [(owner, item) for owner, items in sets.items() for item in items]
    nearest_df = nearest_sets(
        create_df(spark, "owner int, item int", members), k=4, crowd=crowd
    )
    assert_same_rows(nearest_df, brute_force.nearest_sets(sets, k=4))


@pytest.mark.parametrize(
    "make_sets, block",
    [
        (popular_items, 30),
        (popular_items, 8),
        (copies_and_a_giant, 30),
        (copies_and_a_giant, 1),
    ],
)
def test_nearest_sets_are_exact_with_many_blocks_and_oversized_sets(
    spark, large_plans, monkeypatch, make_sets, block
):
    monkeypatch.setattr(similarity, "ENTRIES_PER_BLOCK", block)
    monkeypatch.setattr(overlap_search, "SETS_PER_BAND", 3)
    monkeypatch.setattr(overlap_search, "MEETINGS_AT_ONCE", 20)
    suffixes = ["", "é", "\N{REPLACEMENT CHARACTER}", "\N{GRINNING FACE}"]
    sets = {
        f"{n // 4}{suffixes[n % 4]}": items
        for n, items in make_sets(random.Random(5)).items()
    }
    members = [
        (owner, str(item or "")) for owner, items in sets.items() for item in items
    ]
    nearest_df = nearest_sets(
        create_df(spark, "owner string, item string", members), k=4, crowd=6
    )
    assert_same_rows(nearest_df, brute_force.nearest_sets(sets, k=4))
