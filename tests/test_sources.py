from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, when

from claimtrail.plans import mart, reports
from claimtrail.sources.inputs import MissingColumnsError, Sources
from claimtrail.sources.outputs import Outputs
from claimtrail.sources.storage import (
    Folder,
    materialize,
    materialize_with_cleanup,
    materialize_concurrently,
    scratch_scope,
    get_shared_folder,
)
from claimtrail.sources.text_exports import write_export
from claimtrail.streaming import orders
from claimtrail.streaming.runner import run_stream
from tests.support import (
    assert_matches_sql,
    append_source_file,
    create_df,
    record,
    collect_sorted_rows,
    fail_before_publish,
)


def test_missing_column_fails_batch_and_stream_reads(spark, make_sources):
    source_dir = make_sources()
    path = Path(source_dir) / "order_log.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["provider_name"]), path)
    with pytest.raises(
        MissingColumnsError, match="order_log lacks the columns: provider_name"
    ):
        reports.fulfillment_details_report(spark, source_dir)
    with pytest.raises(MissingColumnsError):
        Sources(spark, source_dir).stream("order_log")


def test_missing_column_in_later_file_fails_batch_and_running_stream(
    spark, make_sources, output_dir
):
    source_dir = make_sources(order_feed=None)
    append_source_file(source_dir, "order_feed", [record(1)])
    sources = Sources(spark, source_dir)
    stream_df = sources.stream("order_feed")
    feed_dir = Path(source_dir, "order_feed.parquet")
    pq.write_table(
        pq.read_table(feed_dir).drop_columns(["order_type"]),
        feed_dir / "z-later.parquet",
    )
    with pytest.raises(MissingColumnsError, match="order_type .in .*z-later"):
        mart.vendor_performance(spark, source_dir)
    with pytest.raises(Exception, match="lacks the columns: order_type"):
        run_stream(
            sources, stream_df, lambda *_: None, Outputs(spark, output_dir), "result"
        )


def test_partition_column_satisfies_source_schema(spark, odd_dir, tmp_path):
    procedures_df = Sources(spark, odd_dir).dim_procedure
    procedures_df.write.partitionBy("procedure_key").parquet(
        str(tmp_path / "dim_procedure.parquet")
    )
    assert collect_sorted_rows(
        Sources(spark, str(tmp_path)).dim_procedure
    ) == collect_sorted_rows(procedures_df)


def test_sources_conform_to_schema_column_names_order_and_types(spark, make_sources):
    source_dir = make_sources()
    columns = {"extra": [0], "PROCEDURE_CODE": ["E1"], "procedure_description": ["Bed"]}
    columns["procedure_key"] = pa.array([7], pa.int32())
    pq.write_table(pa.table(columns), f"{source_dir}/dim_procedure.parquet")
    procedures_df = Sources(spark, source_dir).dim_procedure
    assert procedures_df.dtypes[:2] == [
        ("procedure_key", "bigint"),
        ("procedure_code", "string"),
    ]
    assert collect_sorted_rows(procedures_df) == [(7, "E1", "Bed")]


def test_batch_and_streaming_jobs_support_csv_and_catalog_sources(
    spark, odd_dir, tmp_path
):
    feed_df = Sources(spark, odd_dir).order_feed
    write_export(feed_df, str(tmp_path / "order_feed.csv"))
    spark.sql(f"CREATE DATABASE clinic LOCATION '{tmp_path}/database'")
    feed_df.write.saveAsTable("clinic.order_feed")
    for source_location in (str(tmp_path), "catalog:clinic"):
        assert_matches_sql(
            mart.vendor_performance(spark, source_location),
            "vendor_performance",
            odd_dir,
        )
        assert_matches_sql(
            orders.incremental_order_load(spark, source_location),
            "incremental_order_load",
            odd_dir,
        )


def test_csv_source_with_missing_column_fails(spark, odd_dir, tmp_path):
    write_export(
        Sources(spark, odd_dir).order_feed.drop("diagnosis_code"),
        str(tmp_path / "order_feed.csv"),
    )
    with pytest.raises(Exception, match="header"):
        mart.vendor_performance(spark, str(tmp_path)).collect()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_outputs_use_unique_paths_in_shared_folder(spark):
    first_path = Outputs(spark).folder.path
    second_path = Outputs(spark).folder.path
    assert first_path != second_path and first_path.startswith(get_shared_folder(spark))


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_files = [
            file
            for df in materialize_concurrently(spark.range(1), spark.range(2))
            for file in df.inputFiles()
        ]
    assert scratch_files and not any(
        Path(urlparse(file).path).exists() for file in scratch_files
    )
    assert outer_df.count() == 3


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(5)))
        return intermediate_dfs[0].where("id > 2")

    assert collect_sorted_rows(materialize_with_cleanup(spark, compute)) == [(3,), (4,)]
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_dfs[0].inputFiles()
    )


def test_publish_does_not_overwrite_existing_file(spark, output_dir):
    folder = Folder(spark, output_dir)
    folder.publish("note", "première".encode())
    with pytest.raises(FileExistsError):
        folder.publish("note", b"second")
    assert folder.read_bytes("note").decode() == "première"


@pytest.fixture
def table(spark, output_dir):
    return Outputs(spark, output_dir).table("pairs")


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, rows, "key long, value string").coalesce(1)


def test_table_read_fails_before_first_commit(table):
    assert not table.exists() and table.note("batch") is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_existing_readers_and_previous_versions(table, pairs):
    original_df = table.replace(pairs((1, "old")), batch=1)
    assert collect_sorted_rows(table.replace(pairs())) == []
    assert (
        collect_sorted_rows(original_df)
        == collect_sorted_rows(table.restore(1))
        == [(1, "old")]
    )
    assert (table.version(), table.note("batch")) == (3, 1)


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table, pairs):
    table.replace(pairs((1, "old")))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(9).select(
                when(col("id") == 8, raise_error("broken row")).otherwise("new")
            )
        )
    with fail_before_publish("pairs"):
        table.upsert(pairs((1, "new")), ["key"])
    assert collect_sorted_rows(table.read()) == [(1, "old")]


def test_write_conflict_fails_without_overwriting_concurrent_commit(
    table, pairs, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_after_concurrent_commit(writer, path):
        monkeypatch.undo()
        table.append(pairs((1, "quick")))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(FileExistsError, match="another writer"):
        table.append(pairs((2, "slow")))
    assert collect_sorted_rows(table.read()) == [(1, "quick")]


def test_upsert_does_not_rewrite_existing_files(table, pairs):
    table.append(pairs((1, "a"), (2, "b")))
    existing_files = table.append(pairs((3, "c"), (4, "d"))).inputFiles()
    result_df = table.upsert(pairs((4, None), (5, "e")), ["key"])
    assert collect_sorted_rows(result_df) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, None),
        (5, "e"),
    ]
    assert collect_sorted_rows(table.matching(pairs((4, ""), (6, "")), ["key"])) == [
        (4, None)
    ]
    assert set(existing_files) < set(result_df.inputFiles())


def test_repeated_upserts_and_deletes_limit_file_count_without_rewriting_base_file(
    spark, table, monkeypatch
):
    monkeypatch.setattr("claimtrail.sources.outputs.MAX_PARTS", 4)
    expected = {key: (key, f"{key:x}" * 9, True) for key in range(20_000)}
    schema = "key long, value string, is_live boolean"
    (base_file,) = table.replace(
        create_df(spark, list(expected.values()), schema).coalesce(1)
    ).inputFiles()
    for batch in range(10):
        rows = [
            (batch * 1999, "removed", False),
            (7, str(batch), True),
            (-1 - batch, "new", True),
        ]
        expected |= {row[0]: row for row in rows}
        files = table.upsert(
            create_df(spark, rows, schema).coalesce(1), ["key"], "is_live"
        ).inputFiles()
        assert base_file in files and len(files) <= 4
    assert collect_sorted_rows(table.read()) == sorted(
        row for row in expected.values() if row[2]
    )


def test_deltas_larger_than_base_part_trigger_full_compaction(
    table, pairs, monkeypatch
):
    monkeypatch.setattr("claimtrail.sources.outputs.MAX_PARTS", 2)
    for batch in range(3):
        result_df = table.upsert(pairs((0, str(batch)), (batch + 1, "own")), ["key"])
    assert (
        collect_sorted_rows(result_df) == [(0, "2"), (1, "own"), (2, "own"), (3, "own")]
        and len(result_df.inputFiles()) == 1
    )


def test_replace_where_keeps_rows_when_predicate_is_null(table, pairs):
    table.replace(pairs((1, "a"), (2, "b"), (None, "c")))
    assert collect_sorted_rows(table.replace_where(pairs(), col("key") == 1)) == [
        (None, "c"),
        (2, "b"),
    ]


def test_append_missing_skips_existing_keys(table, pairs):
    table.append_missing(pairs((1, "first")), ["key"])
    assert collect_sorted_rows(
        table.append_missing(pairs((1, "again"), (2, "new")), ["key"])
    ) == [(1, "first"), (2, "new")]


def test_compaction_preserves_rows_and_metadata(table, pairs):
    for batch in range(3):
        table.append(pairs((batch, "a")), batch=batch)
    compacted_df = table.compact(sort_by="key")
    assert (
        len(compacted_df.inputFiles()),
        compacted_df.count(),
        table.note("batch"),
    ) == (1, 3, 2)
