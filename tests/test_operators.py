"""Tests comparing the generic operators with brute-force Python implementations on random data with one hot key."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from tests.support import make_df, sort_rows, get_executed_plan, collect_sorted_rows
from wishlake.operators.asof import asof_join
from wishlake.operators.charts import Chart, box_plot_stats, chart_data
from wishlake.operators.joins import lookup_join, salted_join
from wishlake.operators.links import resolve_link_chains
from wishlake.operators.merge import (
    MergeConflictError,
    diff_rows,
    latest_per_key,
    merge_rows,
    build_scd2_history,
)
from wishlake.operators.ordered import (
    OrderedGroups,
    max_before,
    min_after,
    sum_after,
    sum_before,
)
from wishlake.operators.pairs import count_cooccurring_pairs
from wishlake.operators.parallelism import ensure_parallelism


@pytest.fixture
def random():
    return Random(7)


@pytest.fixture
def many_slices(spark, monkeypatch):
    """Lower the hot-key threshold and disable AQE partition coalescing so that large groups span multiple slices."""
    monkeypatch.setattr("wishlake.operators.ordered.ROWS_PER_KEY", 60)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def random_skewed_key(rng):
    return rng.choice([5, 5, 5, None, rng.randrange(12), rng.randrange(12)])


def test_running_aggregates_span_slices(spark, random, many_slices):
    rows = [
        (random_skewed_key(random), position, random.choice([None] * 20 + [position]))
        for position in range(600)
    ]
    value = col("value")
    groups = OrderedGroups.of(
        make_df(spark, "key int, position int, value int", rows), ["key"], ["position"]
    )
    result = groups.with_running(
        a=sum_before(value), b=sum_after(value), c=max_before(value), d=min_after(value)
    )

    def compute_expected_row(key, position, current_value):
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        return (
            key,
            position,
            current_value,
            sum(preceding),
            sum(following),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert collect_sorted_rows(result.rows()) == sort_rows(
        compute_expected_row(*row) for row in rows
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(groups.sliced.groupBy("_slice").count())
        )
        < len(rows) / 6
    )


def test_asof_join(spark, random, many_slices):
    def random_time():
        return random.choice([None, *range(15)])

    rows = [(random_skewed_key(random), random_time(), i % 350) for i in range(400)]
    states = [
        (random_skewed_key(random), random_time(), i, random.choice([None, i]))
        for i in range(60)
    ]

    def get_value_as_of(key, time):
        if key is None or time is None:
            return None
        versions = [
            (-1 if valid_from is None else valid_from, n, value)
            for k, valid_from, n, value in states
            if k == key
        ]
        return max(
            (version for version in versions if version[0] <= time), default=(None,)
        )[-1]

    left_df = make_df(spark, "key int, time int, payload int", rows)
    right_df = make_df(spark, "key int, since int, sequence int, value int", states)
    expected = sort_rows((*row, get_value_as_of(*row[:2])) for row in rows)
    assert (
        collect_sorted_rows(
            asof_join(left_df, right_df, "key", "time", "since", "sequence")
        )
        == expected
    )


def test_build_scd2_history(spark, random, many_slices):
    states = [
        (
            random_skewed_key(random) or 0,
            n,
            n // 2,
            random.choice([None, "a", "a", "gone"]),
        )
        for n in range(500)
    ]
    expected = []
    for key in {state[0] for state in states}:
        changes, previous_value = [], "gone"
        for _, _, valid_from, value in (state for state in states if state[0] == key):
            if value != previous_value:
                changes.append((valid_from, value))
            previous_value = value
        end_times = [valid_from for valid_from, _ in changes[1:]] + [None]
        periods = [
            (value, valid_from, valid_to)
            for (valid_from, value), valid_to in zip(changes, end_times, strict=False)
            if value != "gone"
        ]
        expected += [
            (key, version, *period, period[2] is None)
            for version, period in enumerate(periods, start=1)
        ]
    states_df = make_df(spark, "key int, sequence int, since int, value string", states)
    history_df = build_scd2_history(
        states_df, "key", "sequence", "since", ["value"], col("value") == "gone"
    )
    assert collect_sorted_rows(history_df) == sort_rows(expected)


def test_box_plot(spark, random, many_slices):
    rows = [
        (random_skewed_key(random), float(int(random.lognormvariate(4, 1))))
        for _ in range(900)
    ] + [(99, 1.0)]
    expected = []
    for key in {key for key, _ in rows}:
        values = sorted(value for k, value in rows if k == key)
        q1, q2, q3 = (
            values[-(-len(values) * quartile // 4) - 1] for quartile in (1, 2, 3)
        )
        inliers = [
            value
            for value in values
            if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
        ]
        expected.append(
            (
                key,
                len(values),
                q1,
                q2,
                q3,
                inliers[0],
                inliers[-1],
                len(values) - len(inliers),
            )
        )
    assert collect_sorted_rows(
        box_plot_stats(
            make_df(spark, "key int, value double", rows), "key", "value", "n"
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, random, how):
    df = make_df(
        spark,
        "key int, payload int",
        [(random_skewed_key(random), i % 250) for i in range(300)],
    )
    lookup_df = make_df(
        spark, "key int, value int", [(5, 1), (5, 2), (None, 3), (7, 4), (99, 5)]
    )
    assert collect_sorted_rows(
        salted_join(df, lookup_df, "key", how, rows_per_salt=10)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_supports_map_columns(spark):
    df = spark.range(5).selectExpr("id % 2 AS id", "map('n', id) AS details")
    assert salted_join(df, spark.range(1), "id", rows_per_salt=1).count() == 3


def test_lookup_join_broadcasts_only_below_size_threshold(spark):
    df, lookup_df = spark.range(100), spark.range(10)
    broadcast_df, salted_df = (
        lookup_join(df, lookup_df, "id", "left_anti", broadcast_bytes=threshold)
        for threshold in (1000, 10)
    )
    assert "_salt" not in get_executed_plan(broadcast_df)
    assert "_salt" in get_executed_plan(salted_df)
    assert (
        collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(salted_df)
        == [(i,) for i in range(10, 100)]
    )


def test_resolve_link_chains_handles_long_chains_and_cycles(spark, random):
    links = {node: node + 1 for node in range(1000, 1150)} | {
        1150: None,
        2000: 2000,
        2001: 2000,
    }
    links |= {node: 3000 + (node + 1) % 8 for node in range(3000, 3008)}
    links |= {
        node: random.choice([None, -1, 1000, 3000, *random.sample(range(200), 20)])
        for node in range(200)
    }

    def traverse_chain(start):
        path = [start]
        while links[path[-1]] in links:
            if links[path[-1]] in path:
                return start, None, None, None, "loop"
            path.append(links[path[-1]])
        return (
            start,
            path[-1],
            len(path) - 1,
            path,
            "resolved" if links[path[-1]] is None else "dangling",
        )

    result_df = resolve_link_chains(
        make_df(spark, "id bigint, link bigint", links.items()),
        "id",
        "link",
        trace="id",
    )
    assert collect_sorted_rows(result_df) == sort_rows(map(traverse_chain, links))


def test_count_cooccurring_pairs(spark, random):
    baskets = {
        0: range(120),
        1: range(80, 190),
        2: range(0, 200, 2),
        3: range(1, 200, 2),
    }
    baskets |= {
        basket: {0, *random.sample(range(200), random.randrange(6))}
        for basket in range(4, 150)
    }
    entries = [(basket, item) for basket, items in baskets.items() for item in items]
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for _, item in entries)
    result_df = count_cooccurring_pairs(
        make_df(spark, "list int, thing int", entries),
        "list",
        "thing",
        items_per_block=16,
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n > 1
    )


def test_large_baskets_do_not_cause_pair_explosion(spark):
    """Enumerating every item pair in these two baskets would produce 90 billion rows."""
    first_basket_df = spark.range(300_000).selectExpr("0 AS basket", "id AS item")
    second_basket_df = spark.range(299_998, 600_000).selectExpr(
        "1 AS basket", "id AS item"
    )
    assert collect_sorted_rows(
        count_cooccurring_pairs(
            first_basket_df.union(second_basket_df), "basket", "item"
        )
    ) == [(299_998, 299_999, 2, 2, 2)]


def test_latest_per_key_returns_entire_rows(spark, random):
    rows = [
        (random.choice([None, "a", "b"]), random_skewed_key(random), position)
        for position in range(200)
    ]
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row[1]].append(row)
    df = make_df(
        spark, "`a.b` string, key int, position int", random.sample(rows, len(rows))
    )
    result_df = latest_per_key(df, ["key"], ["position"], count("*").alias("n"))
    assert collect_sorted_rows(result_df) == sort_rows(
        (*group[-1], len(group)) for group in rows_by_key.values()
    )


def test_merge_inserts_updates_and_deletes(spark):
    target_df = make_df(
        spark,
        "id int, name string, note string",
        [(n, "old", "kept") for n in (None, 1, 2, 3)],
    )
    changes_df = make_df(
        spark,
        "id int, name string, gone boolean",
        [
            (None, "new", False),
            (1, None, None),
            (2, None, True),
            (4, "new", False),
            (5, None, True),
        ],
    )
    merged_df = merge_rows(target_df, changes_df, ["id"], delete=col("gone"))
    assert collect_sorted_rows(merged_df) == [
        (None, "new", "kept"),
        (1, None, "kept"),
        (3, "old", "kept"),
        (4, "new", None),
    ]
    diff_df = diff_rows(target_df, merged_df, ["id"], ["name"]).select(
        "id", "difference"
    )
    assert collect_sorted_rows(diff_df) == [
        (None, "changed"),
        (1, "changed"),
        (2, "removed"),
        (4, "added"),
    ]
    with pytest.raises(MergeConflictError, match=r"\(4,\)"):
        merge_rows(target_df, changes_df.union(changes_df.where("id = 4")), ["id"])


def test_chart_accepts_sql_expression_strings(spark):
    events = [(None, 1), (None, 2), ("a", 1), ("b", 1), ("c", 3), ("c", 3)]
    events_df = make_df(
        spark,
        "kind string, at timestamp_ntz",
        [(kind, datetime(2019, 1, 1, h, 30)) for kind, h in events],
    )
    chart = Chart(
        {"n": "count(*)"},
        by=["kind"],
        time="at",
        grain="hour",
        where="hour(at) < 3",
        series_limit=2,
    )
    hour_1 = datetime(2019, 1, 1, 1)
    hour_2 = datetime(2019, 1, 1, 2)
    assert collect_sorted_rows(chart_data(events_df, chart)) == [
        (hour_1, None, 1),
        (hour_1, "a", 1),
        (hour_2, None, 1),
    ]
    assert collect_sorted_rows(chart_data(events_df, Chart({"n": "count(kind)"}))) == [
        (4,)
    ]
    with pytest.raises(ValueError, match="series limit"):
        Chart({"n": "count(*)"}, series_limit=1)


def test_ensure_parallelism_repartitions_only_underpartitioned_scans(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    if num_cores < 3:
        pytest.skip("needs more than two cores")
    for name, num_files in (("one", 1), ("many", num_cores)):
        spark.range(100 * num_cores, numPartitions=num_files).write.parquet(
            str(tmp_path / name)
        )
    single_file_df, multi_file_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("one", "many")
    )
    assert ensure_parallelism(multi_file_df, min_rows_per_task=10) is multi_file_df
    assert (
        ensure_parallelism(single_file_df, min_rows_per_task=100 * num_cores)
        is single_file_df
    )
    partition_sizes_df = (
        ensure_parallelism(single_file_df, min_rows_per_task=10)
        .groupBy(spark_partition_id())
        .count()
    )
    assert collect_sorted_rows(partition_sizes_df) == [
        (partition_id, 100) for partition_id in range(num_cores)
    ]
