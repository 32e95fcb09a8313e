import gzip
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import assert_true, col, expr, input_file_name, lit

from linktime.operators.hourly import clean_hourly
from linktime.parallel import parallel_map
from linktime.plans import publishing
from linktime.plans.hourly_model import convert_hourly_csv
from linktime.schemas import MissingColumnsError
from linktime.sources import files, link_list, scratch, versioned
from linktime.sources.hourly_csv import scan_hourly_csv, write_hourly_csv
from linktime.sources.published import publish, read_published, list_archived_versions
from linktime.sources.tables import scan_traversals, create_local_dataframe
from linktime.sources.versioned import Delivery, KeyedTable, VersionedTable
from tests import building
from tests.comparing import assert_same_rows

HOURLY_HEADER = "link,hour,length,freespeed,capacity,stat,volume,traveltime"


def inject_failure(df):
    return df.filter(assert_true(col("id") < 0, "the job stops here").isNull())


def test_hourly_csv_is_filtered_before_casting(spark, tmp_path):
    lines = [
        HOURLY_HEADER,
        "1,7.0,100.0,10.0,600.0,AVG,12.0,11.5",
        "1,7.0,100.0,10.0,600.0,MIN,12.0,10.0",
        "1,0.0 - 30.0,100.0,10.0,600.0,AVG,90.0,11.0",
        "2,7.9,200.0,20.0,1200.0,AVG,n/a,10.5",
        "2,8.0 - 9.0,200.0,20.0,1200.0,AVG,3.0,10.0",
        "3,,300.0,30.0,1800.0,AVG,1.0,10.0",
        "3,9.0,300.0,30.0,1800.0,avg,1.0,10.0",
    ]
    path = tmp_path / "hourly.csv.gz"
    path.write_bytes(gzip.compress("\r\n".join(lines).encode()))
    typed_df = clean_hourly(scan_hourly_csv(spark, path)).select(
        "link", "hour", "volume"
    )
    assert_same_rows(typed_df, [(1, 7, 12.0), (2, 7, None), (2, None, 3.0)])


def test_single_gzip_file_is_converted_in_parallel(spark, tmp_path):
    lines = [
        HOURLY_HEADER,
        *(f"{n},7.0,100.0,10.0,600.0,AVG,12.0,11.5" for n in range(500)),
    ]
    (tmp_path / "hourly.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    typed_df = convert_hourly_csv(spark, tmp_path / "hourly.csv.gz", tmp_path / "typed")
    assert (typed_df.count(), len(typed_df.inputFiles())) == (
        500,
        spark.sparkContext.defaultParallelism,
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Synthetic values that exercise CSV writer edge cases.
    remarks = [
        " a, b ",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#x",
        " ",
        "é" * 9000,
    ]
    columns = [*HOURLY_HEADER.split(","), "remark"]
    rows = [(remark,) * len(columns) for remark in [*remarks, None]] + [tuple(columns)]
    df = create_local_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in columns)
    ).coalesce(1)
    assert_same_rows(
        scan_hourly_csv(spark, write_hourly_csv(df, tmp_path / "csv")), rows
    )


def test_hourly_job_reads_stats_exported_from_traversals(spark, tmp_path):
    traversals_df = building.traversals(
        spark, [building.make_crossing(1, 0, 10), building.make_crossing(1, 0, 30)]
    )
    publishing.export_hourly_stats(
        traversals_df, building.metadata(spark, {1: {}}), tmp_path / "csv"
    )
    typed_df = clean_hourly(scan_hourly_csv(spark, tmp_path / "csv"))
    assert_same_rows(typed_df, [(1, 0, 100.0, 10.0, 1.0, "AVG", 2.0, 20.0)])


def test_link_list_accepts_mixed_line_endings_and_logs_invalid_lines(
    spark, tmp_path, caplog
):
    (tmp_path / "links").write_bytes(
        b"12\r\n 7 \n\n12\n# bridges\n9223372036854775808\n-3"
    )
    assert_same_rows(
        link_list.scan_link_id_list(spark, tmp_path / "links"), [(12,), (7,), (-3,)]
    )
    assert "2 lines of the link list name no link" in caplog.text


def test_missing_link_list_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        link_list.scan_link_id_list(spark, tmp_path / "nowhere")


def test_exports_well_sampled_links_as_list(spark, tmp_path):
    traversals_df = building.traversals(
        spark, [{"link_id": 1}] * 3 + [{"link_id": 2}] * 2
    )
    publishing.export_well_sampled_links(traversals_df, tmp_path / "links", more_than=2)
    assert (
        "".join(
            part_file.read_text() for part_file in (tmp_path / "links").glob("part-*")
        )
        == "1\n"
    )


def test_scan_rejects_table_with_missing_columns(spark, tmp_path):
    spark.range(1).toDF("link_id").write.parquet(str(tmp_path / "table"))
    with pytest.raises(MissingColumnsError, match="travel_time, leave_time"):
        scan_traversals(spark, tmp_path / "table")


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    files.create_json(spark, tmp_path / "state.json", {"a": 1})
    with pytest.raises(FileExistsError):
        files.create_json(spark, tmp_path / "state.json", {"a": 2})
    assert files.read_json(spark, tmp_path / "state.json") == {"a": 1}


def test_writes_do_not_modify_session_config(spark, monkeypatch):
    mock_conf_set = Mock()
    monkeypatch.setattr(type(spark.conf), "set", mock_conf_set)
    parallel_map(
        spark,
        lambda row_count: scratch.materialize(spark.range(row_count), "table"),
        range(4),
    )
    mock_conf_set.assert_not_called()


class TestScratch:
    def test_materialize_writes_to_checkpoint_dir(self, spark):
        (written_file,) = scratch.materialize(
            spark.range(3).coalesce(1), "table"
        ).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in written_file

    @pytest.mark.parametrize(
        "master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"]
    )
    def test_cluster_requires_checkpoint_dir(self, master):
        session = Mock()
        session.sparkContext.master = master
        session.conf.get.return_value = (
            session.sparkContext.getCheckpointDir.return_value
        ) = None
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.shared_folder(session)

    def test_work_folder_cleans_up_only_its_own_tables(self, spark):
        unrelated_df = scratch.materialize(spark.range(3), "kept")
        with scratch.WorkFolder(spark, "loop") as work_folder:
            saved_df, row_count = work_folder.save_and_count(spark.range(5))
            saved_file = Path(saved_df.inputFiles()[0].removeprefix("file:"))
            assert row_count == 5 and saved_file.exists()
            assert work_folder.save_and_count(saved_df.limit(0))[1] == 0
        assert not saved_file.exists()
        assert unrelated_df.count() == 3


class TestPublishedTable:
    @pytest.fixture
    def folder(self, tmp_path):
        return str(tmp_path / "table")

    def test_overwrite_requires_replace_and_is_visible_to_parquet_readers(
        self, spark, folder
    ):
        publish(spark.range(3), folder)
        with pytest.raises(FileExistsError):
            publish(spark.range(5, 10), folder)
        publish(spark.range(5, 10), folder, replace=True)
        assert_same_rows(spark.read.parquet(folder), spark.range(5, 10))
        assert_same_rows(
            spark.read.parquet(*list_archived_versions(spark, folder)), spark.range(3)
        )

    def test_failed_overwrite_preserves_previous_version(self, spark, folder):
        publish(spark.range(3), folder)
        with pytest.raises(Exception, match="the job stops here"):
            publish(inject_failure(spark.range(5)), folder, replace=True)
        assert (
            read_published(spark, folder).count()
            == spark.read.parquet(folder).count()
            == 3
        )

    @pytest.mark.parametrize(
        "failure", [OSError, SystemExit], ids=["an error", "a lost machine"]
    )
    def test_failure_between_renames_does_not_lose_data(
        self, spark, folder, monkeypatch, failure
    ):
        def fail_on_draft_rename(session, path, new_path):
            if "/drafts/" in path:
                raise failure
            original_rename(session, path, new_path)

        original_rename = files.rename
        publish(spark.range(3), folder)
        monkeypatch.setattr(files, "rename", fail_on_draft_rename)
        with pytest.raises(failure):
            publish(spark.range(5), folder, replace=True)
        monkeypatch.undo()
        assert read_published(spark, folder).count() == 3
        assert publish(spark.range(7), folder, replace=True).count() == 7

    def test_ignores_version_with_missing_file_or_mismatched_settings(
        self, spark, folder
    ):
        publish(spark.range(0, 4, numPartitions=2), folder, settings={"seconds": 100})
        assert read_published(spark, folder, {"seconds": 100}).count() == 4
        assert read_published(spark, folder, {"seconds": 300}) is None
        next(Path(folder).glob("part-*")).unlink()
        assert read_published(spark, folder) is None


class TestVersionedTable:
    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda *args: VersionedTable(
            spark, tmp_path, "id long", expr("id div 10"), *args
        )

    def test_new_table_is_empty(self, open_table):
        assert open_table().read().collect() == []

    def test_commit_is_idempotent_after_restart(self, spark, open_table):
        for _ in range(2):
            open_table().commit(spark.range(3), Delivery("monday"))
        assert open_table().read().count() == 3

    def test_batches_are_merged_on_read(self, spark, open_table):
        table = open_table(lambda df: df.distinct())
        table.commit(spark.range(5, 15), Delivery("first"))
        table.commit(spark.range(12, 18), Delivery("second"))
        assert_same_rows(table.read(), spark.range(5, 18))
        assert_same_rows(table.read([1], among=spark.range(13)), spark.range(10, 13))
        assert table.unused_folders() == []

    def test_failed_commit_leaves_table_unchanged_and_can_be_retried(
        self, spark, open_table
    ):
        open_table().commit(spark.range(3), Delivery("first"))
        with pytest.raises(Exception, match="the job stops here"):
            open_table().commit(inject_failure(spark.range(5)), Delivery("second"))
        assert open_table().read().count() == 3
        open_table().commit(spark.range(5), Delivery("second"))
        assert open_table().read().count() == 8

    def test_compaction_skips_older_larger_folders(
        self, spark, open_table, monkeypatch
    ):
        monkeypatch.setattr(versioned, "FOLDERS_PER_TIER", 3)
        table = open_table()
        for batch_number in range(9):
            table.commit(
                spark.range(batch_number, batch_number + 1),
                Delivery("stream", batch_number),
            )
        assert_same_rows(table.read(), spark.range(9))
        rows_per_file_df = (
            table.read().withColumn("file", input_file_name()).groupBy("file").count()
        )
        assert_same_rows(rows_per_file_df.select("count"), [(4,), (4,), (1,)])

    def test_writer_cleans_up_only_its_own_commits(
        self, spark, open_table, monkeypatch, tmp_path
    ):
        monkeypatch.setattr(versioned, "RETAINED_COMMITS", 1)
        monkeypatch.setattr(versioned, "FOLDERS_PER_TIER", 1)
        open_table().commit(spark.range(1), Delivery("an earlier run"))
        table = open_table(lambda df: df.distinct())
        for batch_number in range(4):
            table.commit(
                spark.range(batch_number + 1), Delivery("stream", batch_number)
            )
        assert sorted(
            int(version_dir.name[:10]) for version_dir in tmp_path.glob("data/*")
        ) == [1, 4, 5]
        assert (table.read().count(), len(table.unused_folders())) == (4, 2)

    def test_compaction_does_not_restore_deleted_rows(
        self, spark, monkeypatch, tmp_path
    ):
        monkeypatch.setattr(versioned, "FOLDERS_PER_TIER", 2)
        table = KeyedTable(spark, tmp_path, "id bigint, batch int", lit(0), ["id"])
        for batch_number in range(6):
            batch_df = spark.range(2 if batch_number < 3 else 1).withColumn(
                "batch", lit(batch_number)
            )
            table.revise(
                batch_df, Delivery("stream", batch_number), outdated=table.read()
            )
        assert_same_rows(table.read(), [(0, 5)])
