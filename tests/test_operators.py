"""Compare generic operators with reference windows and loops on skewed data (one key has at least a third of the rows)."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators import joins, ordering
from starloom.operators.latest import latest_per_key
from starloom.operators.versions import with_end_date
from starloom.session import setting
from tests.support import to_multiset, make_df, physical_plan

DAYS = [None, *(date(2024, 1, 1) + timedelta(offset) for offset in range(0, 400, 2))]


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(1)
    keys = ["hot"] * 4 + ["a", "b", "", None]
    values = [None, -70_000, 0, 1, 5, 5, 70_000, 2**40]
    records = [
        (n, rng.choice(keys), rng.choice(DAYS + DAYS[:3] * 30), rng.choice(values))
        for n in range(900)
    ]
    return make_df(spark, "id bigint, key string, day date, value bigint", records)


def test_dense_keys_match_global_row_number(rows):
    expected_df = rows.select(
        F.row_number().over(Window.orderBy("day", "key", "id")), "*"
    )
    assert to_multiset(
        ordering.with_dense_key(rows.repartition(5, "id"), "place", ["day", "key"])
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("cuts", [1, 16, ordering.MAX_SLICES - 1])
def test_duplicates_get_consecutive_keys_across_chunks(spark, cuts):
    num_copies = 2 * ordering.COPIES_PER_PIECE + 5
    source_sql = f"SELECT * FROM VALUES ('z', 2L), ('m', {num_copies}L), (NULL, 1L) AS members (name, copies)"
    numbered_df = spark.sql(
        ordering.row_number_sql(source_sql, "place", ["name"], ["name"], cuts)
    )
    key_ranges_df = numbered_df.groupBy("name").agg(
        F.min("place"), F.max("place"), F.count_distinct("place"), F.count("*")
    )
    assert to_multiset(key_ranges_df) == to_multiset(
        [
            (None, 1, 1, 1, 1),
            ("m", 2, num_copies + 1, num_copies, num_copies),
            ("z", num_copies + 2, num_copies + 3, 2, 2),
        ]
    )


def test_running_aggregates_carry_across_range_buckets(rows):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("day", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.select(
        "*",
        F.zeroifnull(F.sum("value").over(preceding_window)),
        F.max("id").over(preceding_window),
        F.sum("value").over(Window.partitionBy("key")),
    )
    assert to_multiset(
        ordering.with_running_aggregates(
            rows, ["key"], ["day", "id"], sums=["value"], maxima=["id"]
        )
    ) == to_multiset(expected_df)


def test_previous_values_carry_across_all_null_range_buckets(rows):
    sparse_df = rows.withColumn("value", F.when(F.col("id") % 40 == 0, F.col("id")))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = sparse_df.select(
        "*", F.slice(F.reverse(F.collect_list("value").over(preceding_window)), 1, 3)
    )
    assert sorted(
        ordering.with_previous_values(sparse_df, ["key"], ["id"], "value", 3).collect()
    ) == sorted(expected_df.collect())


@pytest.mark.parametrize("percent", [50, 95])
def test_percentiles_are_exact(rows, percent):
    counts_df = rows.dropna(subset="value").groupBy("key", "value").count()
    histogram_df = ordering.with_cumulative_counts(counts_df, ["key"], "value", "count")
    actual_df = histogram_df.groupBy("key").agg(
        ordering.histogram_percentile("value", "count", percent)
    )
    expected_df = rows.groupBy("key").agg(
        F.expr(f"percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY value)")
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_latest_per_key_keeps_full_row_and_breaks_ties_ascending(rows):
    tied_df = rows.select("id", "key", "day", (F.col("id") % 300).alias("group"))
    row_number = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc_nulls_last("day"), "id")
    )
    expected_df = (
        tied_df.withColumn("place", row_number).filter("place = 1").drop("place")
    )
    assert to_multiset(latest_per_key(tied_df, ["group"], ["day"])) == to_multiset(
        expected_df
    )


def test_end_dates_match_lead_over_key_window(rows):
    versions_df = rows.drop("id")
    expected_df = versions_df.select(
        "*", F.lead("day").over(Window.partitionBy("key").orderBy("day", "value")) - 1
    )
    assert to_multiset(
        with_end_date(versions_df, "key", "day", "end", ties=["value"])
    ) == to_multiset(expected_df)


def test_as_of_join_finds_effective_version_across_time_buckets(rows):
    versions_df = rows.selectExpr("key", "day AS start", "id AS version")
    events_df = rows.selectExpr("id", "key", "day - int(id % 2) AS day")
    valid_versions = versions_df.dropna().collect()

    def get_effective_version(key, day):
        candidates = [
            version[1:]
            for version in valid_versions
            if version.key == key and day and version.start <= day
        ]
        return max(candidates, default=(None, None))

    expected = [
        (*event, *get_effective_version(event.key, event.day))
        for event in events_df.collect()
    ]
    assert to_multiset(
        joins.as_of_join(events_df, versions_df, "key", "day", "start")
    ) == to_multiset(expected)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_builtin_join(spark, rows, how):
    lookup_df = make_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("", 3), (None, 4), ("unused", 5)],
    )
    expected_df = rows.join(lookup_df, "key", how).select(
        *rows.columns, *(["label"] if how in ("left", "inner") else [])
    )
    assert to_multiset(joins.lookup(rows, lookup_df, ["key"], how)) == to_multiset(
        expected_df
    )


def test_lookup_into_skewed_table_matches_left_join(spark, rows):
    left_df = make_df(spark, "name string", [("hot",), ("hot",), ("unused",), (None,)])
    assert to_multiset(joins.lookup_all(left_df, rows, {"name": "key"})) == to_multiset(
        left_df.join(rows, F.expr("name = key"), "left")
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10**4, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, rows, limit, is_broadcast
):
    lookup_df = spark.range(10).withColumn("note", F.repeat(F.lit("é"), 1000))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), setting(
        spark, joins.BROADCAST_SETTING, limit
    ):
        joined_df = joins.lookup(
            rows, joins.broadcast_if_small(lookup_df), ["id"], "inner"
        )
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 10


def test_skew_join_splits_hot_key_between_two_aggregations(spark):
    skewed_df = spark.range(300_000, numPartitions=6).selectExpr(
        "if(id % 3 > 0, 0, id % 1000) AS key", "xxhash64(id)"
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"),
    ):
        joined_df = (
            joins.lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .max()
        )
        assert len(joined_df.collect()) == 1000
        assert "skew=true" in physical_plan(joined_df)
