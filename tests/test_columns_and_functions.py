import math

import pytest
from pyspark.sql.functions import col, lit, unix_micros, unix_seconds, window

from linktime import schemas
from linktime.columns import ALL_FEATURES, FeatureSet
from linktime.functions import clock, moments, numbers
from linktime.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows


def evaluate(spark, expression, values, data_type="double"):
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_feature_order_is_traffic_link_attributes_downstream_upstream():
    names = ALL_FEATURES.names
    assert len(set(names)) == len(names) == 366
    assert [names[i] for i in (0, 4, 5, 54, 55, 65, 66, 72, 96, 216, 365)] == [
        "min_vehicles_on_road",
        "sum_vehicles_on_road",
        "min_L1_TotalVeh_OutLinks",
        "sum_L5_TotalVeh_InLinks",
        "length",
        "ToNode_TotalLinksSize",
        "L1_TotalLength_OutLinks",
        "L2_TotalLength_OutLinks",
        "L1_TotalCapacity_OutLinks",
        "L1_TotalLength_InLinks",
        "L5_StdFreeSpeed_InLinks",
    ]


@pytest.mark.parametrize("levels", range(7))
def test_column_counts_scale_with_levels(levels):
    assert len(FeatureSet(levels).names) == 16 + 70 * levels
    assert len(FeatureSet(levels, with_ratios=True).names) == 16 + 71 * levels
    assert len(schemas.traversal_schema(levels)) == 6 + 12 * levels
    assert len(schemas.metadata_schema(levels, "trainer")) == 12 + 60 * levels
    assert len(schemas.metadata_schema(levels, "declared")) == 12 + 50 * levels


def test_declared_layout_orders_columns_by_level():
    names = schemas.metadata_schema(layout="declared").names
    assert [names[i] for i in (12, 18, 24, 30, 36, 37, 137)] == [
        "L1_TotalLength_OutLinks",
        "L1_TotalCapacity_OutLinks",
        "L1_TotalLanes_OutLinks",
        "L1_TotalFreeSpeed_OutLinks",
        "L1_TotalFlowCapacity_OutLinks",
        "L2_TotalLength_OutLinks",
        "L1_TotalLength_InLinks",
    ]


@pytest.mark.parametrize(
    ("duration", "seconds"),
    [
        (7, 7),
        ("100", 100),
        ("100 seconds", 100),
        (" 1 Hour 30 minutes", 5400),
        ("1 day", 86400),
    ],
)
def test_parses_window_durations(duration, seconds):
    assert clock.duration_seconds(duration) == seconds


@pytest.mark.parametrize(
    "duration", [0, -5, "", "0 minutes", "1.5 hours", "1 month", "soon"]
)
def test_rejects_invalid_window_durations(duration):
    with pytest.raises(ValueError, match="not a window length"):
        clock.duration_seconds(duration)


def test_window_includes_start_and_excludes_end(spark):
    times = [0.0, 99.75, 100.0, -0.25, -100.0, None, math.nan, math.inf, 1e300]
    expected_starts = [0, 0, 100, -100, -100, None, None, None, None]
    assert evaluate(spark, clock.window_start("x"), times) == expected_starts


def test_window_start_matches_spark_builtin_window(spark):
    df = spark.range(-500, 500).select((col("id") * 13.25).alias("x"))
    builtin_start = unix_seconds(window(clock.event_time("x"), "7 minutes").start)
    assert_same_rows(
        df.select("x", clock.window_start("x", "7 minutes")),
        df.select("x", builtin_start),
    )


def test_event_time_has_microsecond_precision(spark):
    micros = unix_micros(clock.event_time("x"))
    assert evaluate(spark, micros, [1.5000009, math.nan, -math.inf]) == [
        1_500_000,
        None,
        None,
    ]


def test_numeric_predicates_never_return_null(spark):
    values = [1.0, 0.0, -1.0, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, numbers.is_finite("x"), values) == [True] * 3 + [False] * 4
    assert evaluate(spark, numbers.is_positive("x"), values) == [True] + [False] * 6


def test_row_hash_depends_on_null_positions(spark):
    df = create_local_dataframe(
        spark, [(1.0, None), (None, 1.0), (None, 1.0)], "a double, b double"
    )
    first, second, third = df.select(numbers.row_hash(["a", "b"])).collect()
    assert first != second == third


def test_constant_column_has_zero_variance_and_null_correlation(spark):
    df = spark.range(0, 1001, numPartitions=7).withColumn("x", lit(0.1))
    assert df.agg(moments.variance("x"), moments.correlation("x", "id")).first() == (
        0.0,
        None,
    )
