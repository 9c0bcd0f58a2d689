"""Tests for the skew-handling operators, with thresholds lowered to suit the test data."""

from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from ledgersieve.operators import paging
from ledgersieve.operators.components import connected_components
from ledgersieve.operators.ordering import OrderedGroups
from ledgersieve.operators.similarity import find_similar_sets
from ledgersieve.operators.skew import lookup_join, tiled_join
from ledgersieve.operators.staging import create_local_table
from tests.brute_force import group_by
from tests.support import assert_same_rows, collect_rows, session_settings

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def create_skewed_df(spark, num_rows):
    """Create a DataFrame in which half the rows have key 0 and some have a null key."""
    return spark.range(num_rows).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 101, 1)) AS key"
    )


def get_max_partition_fraction(df):
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(spark, how):
    skewed_df = create_skewed_df(spark, 160_000)
    lookup_df = spark.range(120).selectExpr("int(id div 2) AS key", "id AS value")
    with session_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        salted_df = lookup_join(skewed_df, lookup_df, ["key"], how, spread_by="id")
        assert_same_rows(salted_df, skewed_df.join(lookup_df, "key", how))
        assert get_max_partition_fraction(salted_df) < 0.3


def test_lookup_join_does_not_broadcast_table_that_is_large_in_memory(spark, capsys):
    lookup_df = spark.range(5000).selectExpr("id AS key", "repeat('x', 1000) AS filler")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        lookup_join(
            create_skewed_df(spark, 100), lookup_df, ["key"], spread_by="id"
        ).explain()
        assert "Broadcast" not in capsys.readouterr().out
        lookup_join(
            create_skewed_df(spark, 100),
            lookup_df.select("key"),
            ["key"],
            spread_by="id",
        ).explain()
        assert "Broadcast" in capsys.readouterr().out


def test_lookup_join_distributes_null_keys_across_partitions(spark):
    df = create_skewed_df(spark, 160_000).selectExpr("id", "nullif(key, 0) AS key")
    with session_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        assert (
            get_max_partition_fraction(
                lookup_join(
                    df,
                    spark.range(50).toDF("key"),
                    ["key"],
                    "left_anti",
                    spread_by="id",
                )
            )
            < 0.3
        )


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left_df = create_skewed_df(spark, 1000)
    right_df = create_skewed_df(spark, 600).withColumnRenamed("id", "other")
    tiled_df = tiled_join(left_df, right_df, ["key"], spread_by="id")
    assert_same_rows(tiled_df, left_df.join(right_df, "key"))
    assert get_max_partition_fraction(tiled_df) < 0.35


def test_ordered_scans_propagate_values_across_blocks(spark):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 4 = 0, id % 7, 3) AS key", "IF(id % 997 < 2, id, NULL) AS mark"
    )
    ordered = OrderedGroups(df, ["key"], ["id"])
    mark_col = col("mark")

    def compute_expected(combine, initial, reverse=False):
        for group in group_by(
            sorted(collect_rows(df), reverse=reverse), lambda row: row[1]
        ).values():
            running_values = accumulate(
                (row[2] for row in group), combine, initial=initial
            )
            yield from (
                (*row, None if value == "none" else value)
                for row, value in zip(group, running_values)
            )

    def keep_last_non_null(acc, x):
        return acc if x is None else x

    assert_same_rows(
        ordered.with_previous(found=mark_col),
        compute_expected(keep_last_non_null, "none"),
    )
    assert_same_rows(
        ordered.with_next(found=mark_col),
        compute_expected(keep_last_non_null, "none", reverse=True),
    )
    assert_same_rows(
        ordered.with_totals_before(total=mark_col),
        compute_expected(lambda acc, x: acc + (x or 0), 0),
    )
    with session_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        assert (
            get_max_partition_fraction(ordered.numbered("place").where("place > 0"))
            < 0.5
        )


def test_connected_components_finds_chains_and_stars_across_tasks(spark):
    chain = range(600)
    star = range(1000, 1300)
    pair = (2000, 2001)
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], node) for node in star),
        pair,
        pair[::-1],
    ]
    edges_df = create_local_table(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )
    components = group_by(
        collect_rows(connected_components(edges_df, edges_per_task=100)),
        lambda row: row[1],
    )
    assert sorted(sorted(node for node, _ in rows) for rows in components.values()) == [
        list(chain),
        list(star),
        list(pair),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similarity_join_finds_all_pairs_meeting_threshold(spark, threshold):
    rng = Random(0)
    base_sets = [{0, 1, *rng.sample(range(400), rng.randrange(40))} for _ in range(25)]
    sets = {f"{index:03}": set(rng.choice(base_sets)) for index in range(150)}
    for items in sets.values():
        items ^= set(rng.sample(range(2, 400), rng.randrange(6)))
    rows = [
        {"name": name, "item": item} for name, items in sets.items() for item in items
    ]
    members_df = create_local_table(spark, rows, "name string, item bigint").withColumn(
        "item", xxhash64("item")
    )
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    assert_same_rows(
        find_similar_sets(members_df, threshold),
        [pair for pair in pairs if pair[2] >= threshold],
    )


@pytest.mark.parametrize(
    "requests", [{" 2 ": 2, "1.5": 1, "-1": 715}, {"350": 350, "715": 715, "": 1}]
)
def test_pagination_returns_boundary_and_middle_pages(spark, requests):
    ids = list(range(14997, -1, -3))
    expected = [
        (request, line_no, page, 715, row_id)
        for request, page in requests.items()
        for line_no, row_id in enumerate(ids[7 * page - 7 : 7 * page], 1)
    ]
    assert_same_rows(
        paging.paginate_descending(spark.range(0, 15000, 3), "id", list(requests), 7),
        expected,
    )
