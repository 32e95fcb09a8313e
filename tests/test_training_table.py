import math
import re

import pytest
from pyspark.sql.functions import array, col, concat, count, count_if, expr, lit

from linktime.columns import WINDOW_KEY, FeatureSet
from linktime.operators import conform, metadata, split, training, windows
from linktime.operators.traversals import busiest_link, filter_link
from linktime.plans.data import TrainingData, build_training_table, export_window_stats
from linktime.schemas import MissingColumnsError, metadata_schema, traversal_schema
from linktime.settings import MAX_BROADCAST_BYTES
from linktime.sources.published import MANIFEST
from linktime.sources.tables import DataFolder
from tests import building
from tests.comparing import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return DataFolder(spark, small_dir)


class TestWindowStats:
    def test_boundaries_nulls_and_nan(self, spark):
        columns = ("link_id", "leave_time", "travel_time", "vehicles_on_road")
        rows = [
            (1, 0, 10, 1),
            (1, 99.75, 20, 3),
            (1, 100, 30, 5),
            (1, None, 99, 9),
            (2, 50, 8, None),
            (2, 60, 12, 4),
            (3, 10, None, None),
            (4, 10, 5, 2),
            (4, 10, 5, math.nan),
        ]
        traversals_df = building.traversals(
            spark, [dict(zip(columns, row, strict=True)) for row in rows]
        )
        assert_same_rows(
            windows.window_feature_stats(traversals_df, "100 seconds", levels=0),
            [
                (1, 0, 100, 2, 15.0, 1.0, 3.0, 2.0, 2.0, 4.0),
                (1, 100, 200, 1, 30.0, 5.0, 5.0, 5.0, 5.0, 5.0),
                (2, 0, 100, 2, 10.0, 4.0, 4.0, 4.0, 4.0, 4.0),
                (3, 0, 100, 1, *[None] * 6),
                (4, 0, 100, 2, 5.0, 2.0, *[math.nan] * 4),
            ],
        )

    def test_supports_durations_that_are_not_multiples_of_each_other(self, data):
        combined_df = windows.window_stats_by_duration(
            data.traversals, [70, "5 minutes"], levels=0
        )
        for seconds in (70, 300):
            expected_df = windows.window_feature_stats(
                data.traversals, seconds, levels=0
            )
            assert_same_rows(
                combined_df.filter(col("duration") == seconds).drop("duration"),
                expected_df,
            )

    def test_stats_by_duration_scales_partitions_with_input_size(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(windows, "_PIECES_PER_TASK", 40)
        rows = [{"link_id": link_id, "leave_time": 0.0} for link_id in range(300)]
        stats_df = windows.window_stats_by_duration(
            building.traversals(spark, rows), levels=0
        )
        assert stats_df.rdd.getNumPartitions() >= 30 and stats_df.count() == 1200

    def test_plan_prunes_columns_and_shuffles_partial_aggregates_once(self, data):
        plan = get_physical_plan(windows.window_feature_stats(data.traversals))
        assert len(re.search(r"ReadSchema: struct<(.*)>", plan)[1].split(",")) == 14
        assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
        assert "partial_sum" in plan

    def test_link_filter_is_pushed_down_to_scan(self, data):
        plan = get_physical_plan(
            windows.window_feature_stats(filter_link(data.traversals, 7))
        )
        assert "EqualTo(link_id,7)" in plan

    def test_busiest_link_breaks_ties_by_lowest_id(self, spark):
        traversals_df = building.traversals(
            spark, [{"link_id": link_id} for link_id in (9, 9, 4, 4, 1)]
        )
        assert busiest_link(traversals_df) == 4
        assert busiest_link(traversals_df.limit(0)) is None


class TestExport:
    def test_writes_single_file_to_expected_path_and_overwrites_only_on_request(
        self, spark, data, tmp_path
    ):
        def export(**options):
            path = data.path("traversals")
            return export_window_stats(spark, path, "5 minutes", tmp_path, 1, **options)

        (output_file,) = export(single_file=True).inputFiles()
        assert f"{tmp_path}/link_stats_1_aggregated_300_seconds/" in output_file
        with pytest.raises(FileExistsError):
            export()
        assert output_file not in export(if_stored="replace").inputFiles()

    def test_resume_reuses_only_complete_stats_with_matching_duration(
        self, spark, data, tmp_path
    ):
        def resume(path, seconds):
            return export_window_stats(
                spark, path, seconds, tmp_path, 0, if_stored="resume"
            )

        initial_df = resume(data.path("traversals"), 100)
        initial_rows = initial_df.collect()
        assert (
            resume(data.path("traversals") + "/", 100).inputFiles()
            == initial_df.inputFiles()
        )
        assert resume(data.path("traversals"), 300).count() < len(initial_rows)

        next(tmp_path.glob(f"*_100_seconds/{MANIFEST}")).unlink()
        rebuilt_df = resume(data.path("traversals"), 100)
        assert rebuilt_df.inputFiles() != initial_df.inputFiles()
        assert_same_rows(rebuilt_df, initial_rows)

    def test_resume_rebuilds_stats_for_different_source(self, spark, data, tmp_path):
        export_window_stats(spark, data.path("traversals"), 100, tmp_path, 0)
        building.traversals(spark, [{}]).write.parquet(
            other_path := f"{tmp_path}/other"
        )
        assert (
            export_window_stats(
                spark, other_path, 100, tmp_path, 0, if_stored="resume"
            ).count()
            == 1
        )


class TestLinkAttributes:
    def test_ratios_are_computed_before_filling_nulls(self, spark):
        totals = [(6.0, 3.0), (6.0, 0.0), (None, 3.0), (math.nan, 3.0), (math.inf, 3.0)]
        columns = ("L1_TotalFlowCapacity_OutLinks", "L1_TotalFlowCapacity_InLinks")
        links = {
            link_id: dict(zip(columns, pair, strict=True))
            for link_id, pair in enumerate(totals)
        }
        ratios_df = metadata.flow_capacity_ratios(building.metadata(spark, links, 1), 1)
        ratios_df = ratios_df.select("link_id", "L1_flow_capacity_out_in_ratio")
        assert_same_rows(ratios_df, enumerate([2.0, None, None, math.nan, math.inf]))
        filled_df = metadata.fill_numeric_nulls(ratios_df)
        assert_same_rows(filled_df, enumerate([2.0, 0.0, 0.0, 0.0, math.inf]))

    def test_metadata_is_broadcast_only_within_size_limit(self, data, configure):
        stats_df = windows.window_travel_time(data.traversals)
        assert "Broadcast" in get_physical_plan(
            training.join_link_metadata(stats_df, data.link_metadata)
        )
        configure({MAX_BROADCAST_BYTES.key: 10_000})
        assert "Broadcast" not in get_physical_plan(
            training.join_link_metadata(stats_df, data.link_metadata)
        )

    def test_flat_table_is_written_on_request(self, spark, data, tmp_path, caplog):
        caplog.set_level("INFO", "linktime")
        paths = data.path("link_metadata"), data.path("traversals")
        packed_df = build_training_table(
            spark, *paths, levels=1, write_to=tmp_path / "flat"
        )
        flat_df = spark.read.parquet(str(tmp_path / "flat"))
        assert_same_rows(
            flat_df.select(*WINDOW_KEY, array(*FeatureSet(1).names)),
            packed_df.select(*WINDOW_KEY, concat("traffic_stats", "attributes")),
        )
        assert f"has {flat_df.count()} rows" in caplog.text

    def test_invalid_samples_are_dropped_and_counted(self, spark):
        rows = [
            {"leave_time": 0},
            {"leave_time": 100, "travel_time": math.nan},
            {"leave_time": 200, "vehicles_on_road": None},
            {"leave_time": 300, "vehicles_on_road": math.inf},
            {"leave_time": 300, "vehicles_on_road": -math.inf},
            {"link_id": 2},
            {"link_id": 3},
        ]
        metadata_df = building.metadata(
            spark, {1: {"lanes": None}, 2: {"lanes": math.inf}}
        )
        traversals_df = building.traversals(spark, rows)
        training_data = TrainingData.from_traversals(
            traversals_df, metadata_df, features=FeatureSet(0)
        )
        expected_features = [1.0] * 5 + [100.0, 1.0, 1.0, 0.0, 10.0] + [1.0] * 6
        assert_same_rows(training_data.samples, [(1, 0, 10.0, expected_features)])
        assert training_data.counts.first() == (5, 1, 4)


class TestConforming:
    def test_reorders_and_casts_columns_to_declared_schema(self, spark):
        traversals_df = building.traversals(spark, [{}], levels=1)
        reordered_df = traversals_df.select(
            [col(name).cast("string") for name in reversed(traversals_df.columns)]
        )
        conformed_df = conform.conform_traversals(
            reordered_df.withColumn("extra", lit(1)), levels=1
        )
        assert conformed_df.schema == traversal_schema(1)
        assert_same_rows(conformed_df, traversals_df)

    def test_declared_schema_lacks_columns_required_by_trainer(self, data):
        declared_df = conform.conform_link_metadata(data.link_metadata, 1, "declared")
        assert declared_df.schema == metadata_schema(1, "declared")
        with pytest.raises(
            MissingColumnsError, match="L1_MinFlowCapacity_OutLinks, .*_InLinks$"
        ):
            conform.conform_link_metadata(declared_df, 1, "trainer")


class TestSplit:
    @pytest.fixture
    def keys(self, spark):
        return spark.range(20_000).selectExpr(
            "id % 20 link_id", "id div 20 * 100 window_start"
        )

    def test_holds_out_20_percent_per_link_and_hour(self, keys):
        split_df = split.train_test_split(keys).withColumn(
            "hour", expr("window_start div 3600")
        )
        groups = split_df.groupingSets([["link_id"], ["hour"], []], "link_id", "hour")
        for *_, row_count, held_out_count in groups.agg(
            count("*"), count_if("is_test")
        ).collect():
            assert abs(held_out_count - 0.2 * row_count) <= 2.4 * math.sqrt(row_count)

    def test_split_assignment_depends_only_on_seed_and_key(self, keys):
        link_filter = col("link_id") < 2
        split_df = split.train_test_split(keys).filter(link_filter)
        assert_same_rows(
            split.train_test_split(keys.filter(link_filter).repartition(3)), split_df
        )
        assert (
            not split.train_test_split(keys.filter(link_filter), seed=1)
            .subtract(split_df)
            .isEmpty()
        )

    def test_validation_set_is_drawn_from_training_set(self, keys):
        split_df = split.three_way_split(keys)
        assert_same_rows(split_df.drop("is_validation"), split.train_test_split(keys))
        assert split.training_rows(split_df).count() == pytest.approx(12_000, rel=0.03)

    def test_keyless_split_is_independent_of_row_values(self, spark):
        df = spark.range(9000)
        input_dfs = (
            df.selectExpr("id", f"{key_expr} AS key")
            for key_expr in ("id", "greatest(id, 3000)")
        )
        distinct_df, repeated_df = (
            split.split_keyless_rows(input_df).drop("key") for input_df in input_dfs
        )
        assert split.held_out_rows(repeated_df).count() == pytest.approx(1800, rel=0.1)
        assert_same_rows(repeated_df, distinct_df)
