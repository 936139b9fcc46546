"""Tests for generic operators against brute-force results, using cluster-like query plans."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, islice

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan, create_df
from tillhouse.operators import running, upsert
from tillhouse.operators.asof import asof_join
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import skew_join

pytestmark = pytest.mark.usefixtures("cluster_like")


def collect_row_set(df) -> set[tuple]:
    return {tuple(row) for row in df.collect()}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    rows = [(1, "a", 1), (1, "a", 2), (1, None, 3), (2, "b", 4)]
    left = create_df(spark, rows, "n int, t string, x int")
    right = create_df(
        spark, [(1, "a", 5), (1, "a", 6), (1, None, 7)], "n int, t string, y int"
    )
    assert_same_rows(
        skew_join(left, right, ["n", "t"], how), left.join(right, ["n", "t"], how)
    )


def test_skew_join_splits_skewed_partition_when_regular_join_cannot(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(60_000, numPartitions=8).select(
        join_key.alias("key"), F.xxhash64("id")
    )
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(skewed_df.join(counts_df, "key"))
    assert "skew=true" in get_executed_plan(skew_join(skewed_df, counts_df, ["key"]))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(spark.range(1), create_df(spark, [(0,)], "id int"), ["id"])


def test_running_aggregates_span_partition_boundaries(spark):
    rng = random.Random(3)
    groups = ["hot"] * 6 + [None, "a", "z"]
    rows = [(rng.choice(groups), step, rng.randrange(-9, 9)) for step in range(600)]
    value = F.col("value")
    sorted_rows = running.SortedRows.of(
        create_df(spark, rows, "grp string, step int, value int"), ["grp"], ["step"]
    )
    result = sorted_rows.with_running(
        number=running.row_number(),
        total=running.running_sum(value),
        low=running.running_min(value),
    )

    expected = set()
    for group in set(groups):
        group_rows = [row for row in rows if row[0] == group]
        values = [row[2] for row in group_rows]
        aggregates = zip(group_rows, accumulate(values), accumulate(values, min))
        expected |= {
            (*row, row_number, total, minimum)
            for row_number, (row, total, minimum) in enumerate(aggregates, 1)
        }
    assert collect_row_set(result.rows) == expected
    assert (
        sorted_rows.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0]
        < 150
    )


def test_adds_global_row_numbers_without_partition_keys(spark):
    numbered_df = running.add_row_numbers(
        spark.range(500), [], [F.desc("id")], "number"
    )
    assert collect_row_set(numbered_df) == {
        (value, 500 - value) for value in range(500)
    }


def test_asof_join_matches_latest_event_at_or_before_probe_time(spark):
    rng = random.Random(4)

    def generate_rows(count: int) -> list[tuple]:
        keys = [1, 1, 1, 2, 3, None]
        times = [*range(25), None]
        return [
            (rng.choice(keys), rng.choice(times), row_id) for row_id in range(count)
        ]

    probes = generate_rows(200)
    events = generate_rows(90)
    joined_df = asof_join(
        create_df(spark, probes, "key int, time int, probe int"),
        create_df(spark, events, "key int, time int, event int"),
        on=["key"],
        time="time",
        probe_id="probe",
        event_id="event",
        name="latest",
    )

    def find_latest_event(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (t, event_id)
            for k, t, event_id in events
            if k == key and t is not None and t <= time
        ]
        return max(candidates)[1] if candidates else None

    expected = {
        (probe_id, find_latest_event(key, time)) for key, time, probe_id in probes
    }
    assert collect_row_set(joined_df.select("probe", "latest.event")) == expected


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        (500, 500),
    ]
    expected = {(node, 0) for node in range(1, 200)} | {
        (node, 300) for node in range(301, 400)
    }
    assert (
        collect_row_set(connected_components(create_df(spark, edges, "a int, b int")))
        == expected
    )


@pytest.mark.parametrize("tile", [3, 64])
def test_frequent_itemsets_does_not_truncate_large_baskets(spark, tile):
    rng = random.Random(6)
    sizes = [16, 12, 9, 9, *rng.choices(range(1, 6), k=70)]
    baskets = [rng.sample(range(16), size) for size in sizes]
    rows = [
        (basket_id, len(items), item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    levels = frequent_itemsets(
        create_df(spark, rows, "basket long, size long, item long"), 4, tile
    )
    for size, itemsets_df in enumerate(islice(levels, 3), start=2):
        counts = Counter(
            itemset
            for items in baskets
            for itemset in combinations(sorted(items), size)
        )
        expected = sorted(
            (items, count) for items, count in counts.items() if count >= 4
        )
        assert expected
        assert (
            sorted(
                (tuple(sorted(row[:size])), row.baskets)
                for row in itemsets_df.collect()
            )
            == expected
        )


def test_apply_updates_overwrites_with_null_and_preserves_other_columns(spark):
    target_df = create_df(
        spark, [(1, "old", "kept"), (2, "old", "kept")], "key int, a string, b string"
    )
    updates_df = create_df(
        spark, [(1, None, "new"), (3, "new", "new")], target_df.schema
    )
    result = upsert.apply_updates(target_df, updates_df, "key", ["a"])
    assert collect_row_set(result) == {(1, None, "kept"), (2, "old", "kept")}


def test_unseen_uses_null_safe_equality(spark):
    incoming_df = create_df(
        spark, [(1, None), (1, ""), (None, None), (2, "b")], "n int, t string"
    )
    existing_df = create_df(
        spark, [(1, None), (None, None), (3, "b")], incoming_df.schema
    )
    assert collect_row_set(upsert.unseen(incoming_df, existing_df, ["n", "t"])) == {
        (1, ""),
        (2, "b"),
    }


@pytest.mark.parametrize(("width", "broadcast"), [(10, True), (10_000, False)])
def test_unseen_broadcasts_based_on_key_size_not_file_size(
    spark, settings, tmp_path, width, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    path = str(tmp_path / "keys")
    spark.range(1000).selectExpr("id", f"lpad(id, {width}, '0') AS key").write.parquet(
        path
    )
    incoming_df = spark.read.parquet(path)
    existing_df = spark.read.parquet(path).where("id > 1")
    new_df = upsert.unseen(incoming_df, existing_df, ["key"]).select("id")
    assert ("BroadcastExchange" in get_executed_plan(new_df)) == broadcast
    assert collect_row_set(new_df) == {(0,), (1,)}


def test_new_ids_are_unique_stable_and_above_last_id(spark):
    skewed_df = spark.range(900, numPartitions=5).where("id < 200 OR id % 7 = 0")
    result = upsert.with_new_ids(skewed_df, "new_id", after=2**40)
    ids_by_value = defaultdict(set)
    for value, new_id in (
        result.collect() + result.where("id % 2 = 0").repartition(3).collect()
    ):
        ids_by_value[value].add(new_id)
    assigned_ids = set().union(*ids_by_value.values())
    assert len(assigned_ids) == len(ids_by_value) == skewed_df.count()
    assert 2**40 < min(assigned_ids) and max(assigned_ids) <= 2**40 + 900
