"""Test the generic DataFrame operators against pure Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, spark_partition_id

from orderlake import settings
from orderlake.errors import DuplicateKeyError
from orderlake.operators.graph import (
    connected_components,
    nodes_reaching,
    shortest_paths,
)
from orderlake.operators.keys import KeyFilter, find_duplicate_keys, require_unique
from orderlake.operators.merge import merge_changes, merge_upsert
from orderlake.operators.ordered import (
    OrderedGroups,
    next_non_null,
    max_before,
    number_rows,
    previous_non_null,
    rank_descending,
    sum_before,
)
from orderlake.operators.reshape import repeat_rows
from orderlake.operators.skew import (
    find_hot_keys,
    group_keys_by_salt_count,
    lookup_join,
    salted_join,
    split_for_grouping,
)
from orderlake.operators.updates import update_first, update_where, with_defaults
from orderlake.operators.versions import latest_per_key
from orderlake.schemas import PAYMENTS
from tests.comparison import physical_plan
from tests.shop import NOW, make_df, money, nulls_first, collect_sorted

small_ints = st.none() | st.integers(-3, 3)
texts = st.sampled_from([None, "", "a", "B", "😀", "Ａ"])


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@given(
    st.lists(st.tuples(small_ints, st.integers(0, 1), texts, small_ints), min_size=30)
)
def test_latest_per_key_orders_by_timestamp_and_breaks_ties_by_content(spark, rows):
    df = make_df(spark, "id int, updated_at int, text string, n int", rows)
    expected = sorted(
        {row[0]: row for row in sorted(rows, key=nulls_first)}.values(), key=nulls_first
    )
    assert collect_sorted(latest_per_key(df.repartition(5), ["id"])) == expected
    assert collect_sorted(latest_per_key(df, ["id"], columns=["id", "text"])) == [
        (row[0], row[2]) for row in expected
    ]


keyed_rows = st.dictionaries(
    st.integers(0, 12), st.tuples(small_ints, small_ints), min_size=6
)


@given(keyed_rows, keyed_rows)
@example({1: (None, None), 2: (1, 1)}, {1: (5, None), 2: (None, None), 3: (None, None)})
def test_merge_updates_selected_columns_inserts_full_rows_and_is_idempotent(
    spark, existing, staged
):
    target_df, source_df = (
        make_df(
            spark,
            "id int, kept int, updated int",
            [(key, *row) for key, row in rows.items()],
        )
        for rows in (existing, staged)
    )
    merged = {
        **existing,
        **{key: (existing.get(key, row)[0], row[1]) for key, row in staged.items()},
    }
    result_df = merge_upsert(target_df, source_df, "id", ["updated"])
    assert collect_sorted(result_df) == [(key, *merged[key]) for key in sorted(merged)]
    expected_changes = [
        (key, *merged[key])
        for key in sorted(merged)
        if merged[key] != existing.get(key)
    ]
    assert (
        collect_sorted(merge_changes(target_df, source_df, "id", ["updated"]))
        == expected_changes
    )
    assert merge_changes(result_df, source_df, "id", ["updated"]).isEmpty()


@pytest.mark.parametrize("hot", [[], [0, None]])
@given(
    st.lists(
        st.tuples(st.sampled_from([None, 0, 0, 1]), st.integers(0, 15), small_ints),
        min_size=40,
    )
)
def test_running_aggregates_are_exact_with_and_without_hot_key_splitting(
    spark, hot, records
):
    rows = sorted(
        ((key, time, n, value) for n, (key, time, value) in enumerate(records)),
        key=nulls_first,
    )
    value = col("value")
    groups = OrderedGroups.of(
        make_df(spark, "key int, time int, n int, value int", rows),
        "key",
        ["time", "n"],
        hot=hot,
    )
    result = groups.with_running(
        a=previous_non_null(value),
        b=next_non_null(value),
        c=max_before(value),
        d=sum_before(value),
    )

    def build_expected_row(index, row):
        preceding, following = (
            [other[3] for other in frame if other[0] == row[0] and other[3] is not None]
            for frame in (rows[:index], rows[index + 1 :])
        )
        return (
            *row,
            next(reversed(preceding), None),
            next(iter(following), None),
            max(preceding, default=None),
            sum(preceding),
        )

    assert collect_sorted(result.rows) == [
        build_expected_row(index, row) for index, row in enumerate(rows)
    ]


def test_row_numbers_are_contiguous_across_partitions(spark, as_if_large):
    # Consecutive IDs this large become equal when cast to double.
    ids = [*range(-50, 900, 3), *range(2**62, 2**62 + 5)]
    numbered_df = number_rows(
        make_df(spark, "id long", [(n,) for n in reversed(ids)]), "id", "n", start=10
    )
    assert collect_sorted(numbered_df) == [
        (n, 10 + index) for index, n in enumerate(ids)
    ]
    assert largest_task_share(numbered_df) < 0.7


def test_row_numbers_are_exact_with_sampled_range_boundaries(spark, configure):
    configure({"spark.sql.shuffle.partitions": "300"})
    numbered_df = number_rows(spark.range(0, 600_000, 3), "id", "n", start=0)
    assert tuple(
        numbered_df.agg(F.count("*"), count_if(col("id") == 3 * col("n"))).first()
    ) == (200_000, 200_000)


def test_ties_on_first_sort_column_are_spread_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "8"})
    df = spark.range(3000).selectExpr(
        "'same' AS key", "if(id BETWEEN 500 AND 2500, 500, id) AS time", "id"
    )
    running_count_df = (
        OrderedGroups.of(df, "key", ["time", "id"])
        .with_running(before=sum_before(lit(1)))
        .rows
    )
    assert collect_sorted(running_count_df, "id", "before") == [
        (n, n) for n in range(3000)
    ]
    assert largest_task_share(running_count_df) < 1 / 3


def test_ties_share_a_rank_in_hot_and_null_groups(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (n, rng.choice([None, "a", "a", "b"]), rng.randint(-4, 9)) for n in range(80)
    ]
    ranked_df = rank_descending(
        make_df(spark, "id int, kind string, score int", rows), "kind", "score", "place"
    )
    assert collect_sorted(ranked_df) == [
        (*row, 1 + sum(o[1] == row[1] and o[2] > row[2] for o in rows)) for row in rows
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_broadcast_joins_match_plain_join(spark, how):
    df = make_df(
        spark,
        "key int, n int",
        [(1, 0)] * 30 + [(None, 1)] * 9 + [(n % 6, n) for n in range(30)],
    )
    lookup_df = make_df(
        spark,
        "key int, label string",
        [(1, "one"), (2, None), (None, "none"), (9, "nine")],
    )
    expected = collect_sorted(df.join(lookup_df, "key", how))
    assert (
        collect_sorted(
            salted_join(df, lookup_df, "key", how, hot={1: 0.5, 3: 0.07, None: 0.1})
        )
        == expected
    )
    assert collect_sorted(lookup_join(df, lookup_df, "key", how)) == expected


def test_lookup_join_spreads_exact_duplicates_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    df = spark.range(9000, numPartitions=24).selectExpr("if(id % 3 = 0, 7, id) AS key")
    assert find_hot_keys(df, "key") == {7: pytest.approx(1 / 3, abs=0.01)}
    assert (
        largest_task_share(
            lookup_join(df, spark.range(9000).toDF("key"), "key", "inner")
        )
        < 0.2
    )


def test_salting_bounds_lookup_replication_for_many_mildly_skewed_keys(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "10000"})
    salt_groups = group_keys_by_salt_count(
        spark, {-1: 1 / 3, **dict.fromkeys(range(600), 0.001)}
    )
    assert salt_groups[max(salt_groups)] == [-1] and max(salt_groups) > 10_000
    assert (
        sum(salt_count * len(keys) for salt_count, keys in salt_groups.items())
        <= 16 * 10_000
    )


@pytest.mark.parametrize("limit", [1000, 50, 5])
def test_key_filter_is_exact_and_broadcasts_only_within_row_limit(
    spark, configure, limit
):
    configure(
        {
            settings.BROADCAST_MAX_ROWS: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    filter_keys = range(-100, 4000, 20)
    df = spark.range(-1000, 9000).selectExpr("floor(id / 2) AS key", "id")
    filtered_df = KeyFilter.of(
        make_df(spark, "key long", [(n,) for n in filter_keys])
    ).narrow(df)
    assert filtered_df.columns == df.columns
    assert Counter(row.key for row in filtered_df.collect()) == dict.fromkeys(
        filter_keys, 2
    )
    assert ("BroadcastHashJoin" in physical_plan(filtered_df)) == (
        len(filter_keys) <= limit
    )


def test_require_unique_rejects_duplicate_keys_including_nulls(spark):
    require_unique(spark.range(5), "id", "the table")
    with pytest.raises(
        DuplicateKeyError, match="the table repeats 1 of its keys, such as id 4"
    ):
        require_unique(make_df(spark, "id int", [(1,), (4,), (4,)]), "id", "the table")
    with pytest.raises(DuplicateKeyError):
        require_unique(make_df(spark, "id int", [(None,), (None,)]), "id", "the table")


def test_duplicate_keys_are_counted_exactly_without_hot_key_skew(spark, as_if_large):
    rows = (
        [(1, 1, str(n)) for n in range(80)]
        + [(None, 1, None)] * 80
        + [(1, None, "a"), (1, 2, "a"), (1, 2, "A")]
    )
    rows += [
        (n, None, text) for n in range(2, 40) for text in (None, None, "")[: n % 4]
    ]
    random.Random(1).shuffle(rows)
    df = make_df(spark, "id int, version int, text string", rows)
    keys = ["id", "version"]
    row_counts = Counter(row[:2] for row in rows)
    distinct_counts = Counter(row[:2] for row in set(rows))
    expected = [
        (*key, count, distinct_counts[key])
        for key, count in row_counts.items()
        if count > 1
    ]
    assert collect_sorted(find_duplicate_keys(df, keys)) == sorted(
        expected, key=nulls_first
    )
    non_skewed_df, _ = split_for_grouping(df, keys)
    assert max(Counter(collect_sorted(non_skewed_df, *keys)).values()) == 3


def shortest_distances(edges: list[tuple[int, int]], start: int) -> dict[int, int]:
    distances, frontier, depth = {start: 0}, {start}, 0
    while frontier := {
        dst for src, dst in edges if src in frontier and dst not in distances
    }:
        depth += 1
        distances.update(dict.fromkeys(frontier, depth))
    return distances


def make_mixed_graph_edges() -> list[tuple[int, int]]:
    """Build an edge list with a long chain, a cycle, a self-loop, a star and random edges."""
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(40)] + [(50, 51), (51, 52), (52, 50), (60, 60)]
    edges += [(n, 199) for n in range(100, 140)]
    return edges + [(rng.randint(200, 240), rng.randint(200, 240)) for _ in range(35)]


def test_connected_components_handles_long_chains(spark):
    edges = make_mixed_graph_edges()
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    components = {
        node: shortest_distances(undirected_edges, node) for node, _ in undirected_edges
    }
    expected = sorted(
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    )
    assert (
        collect_sorted(
            connected_components(make_df(spark, "x long, y long", edges), "x", "y")
        )
        == expected
    )


def test_shortest_paths_match_breadth_first_search(spark):
    edges = make_mixed_graph_edges()
    expected = {
        (start, *path)
        for start, _ in edges
        for path in shortest_distances(edges, start).items()
        if path[1]
    }
    assert collect_sorted(
        shortest_paths(make_df(spark, "x long, y long", edges), "x", "y")
    ) == sorted(expected)


def test_reverse_reachability_handles_chains_and_cycles(spark):
    edges = [(n + 1, n) for n in range(7)] + [
        (3, 6),
        (20, 21),
        (21, 20),
        (22, 21),
        (22, 5),
        (30, 31),
    ]
    expected = [(n, 0) for n in (*range(1, 8), 22)] + [(n, 20) for n in (20, 21, 22)]
    assert collect_sorted(
        nodes_reaching(make_df(spark, "x long, y long", edges), "x", "y", [0, 20, 99])
    ) == sorted(expected)


def test_repeat_rows_handles_null_nonpositive_and_large_counts(spark):
    counts = [-1, 0, None, 1, 10_000, 10_001, 35_000]
    exploded_df = repeat_rows(
        make_df(spark, "n int", [(n,) for n in counts]), "n", "unit"
    )
    summary_df = exploded_df.groupBy("n").agg(
        F.count("*"), count_distinct("unit"), F.min("unit"), F.max("unit")
    )
    assert collect_sorted(summary_df) == [(n, n, n, 1, n) for n in counts[3:]]


def test_update_where_evaluates_assignments_against_original_values(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (None, 3), (5, 4)])
    assert collect_sorted(
        update_where(df, col("a") < col("b"), {"a": col("b"), "b": col("a")})
    ) == [(2, 1)]


def test_update_first_applies_batches_in_order_until_matches_are_exhausted(spark):
    df = make_df(
        spark,
        "id int, state string",
        [(n, "open" if n % 2 else "shut") for n in range(8, 0, -1)],
    )
    batches = [(3, {"state": lit("first")}), (5, {"state": lit("second")})]
    updated_df = update_first(df, col("state") == "open", ["id"], batches)
    assert collect_sorted(updated_df) == [
        (1, "first"),
        (3, "first"),
        (5, "first"),
        (7, "second"),
    ]


def test_with_defaults_fills_omitted_columns_and_rejects_missing_required_columns(
    spark,
):
    df = make_df(
        spark,
        "payment_id int, order_id int, amount int, payment_status string",
        [(1, 2, 3, "PENDING")],
    )
    assert collect_sorted(with_defaults(df, PAYMENTS, NOW)) == [
        (1, 2, money(3), "AED", "PENDING", None, NOW, NOW)
    ]
    with pytest.raises(ValueError, match="payments.amount is required"):
        with_defaults(df.drop("amount"), PAYMENTS, NOW)
