import shutil
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.model.lake_tables import LakeTable
from tallyhouse.model.star import STAR_TABLES, WarehouseTable
from tallyhouse.operators.schema import SchemaMismatch
from tallyhouse.plans.refresh import build_tables
from tallyhouse.plans.schedules import SINGLE_RUN
from tallyhouse.plans.star_loads import export_text_tables
from tallyhouse.session import (
    materialize,
    materialize_steps,
    run_concurrently,
    make_scratch_path,
    scratch_scope,
)
from tallyhouse.sources.delimited import TextTables
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse
from tests.comparing import get_input_files, sort_rows, collect_sorted_rows

COLUMNS = {"id": "bigint", "part": "int"}
OVERWRITE_TABLE = WarehouseTable(
    "replaced", "It's a \\ test", COLUMNS, keys=("id",), partition_by=("part",)
)
APPEND_ONLY_TABLE = WarehouseTable(
    "appended",
    "A test",
    COLUMNS,
    keys=("id",),
    partition_by=("part",),
    append_only=True,
)
LAKE_TABLE = LakeTable("landed", COLUMNS)


def make_range_df(spark, *range_args, part="id % 2"):
    return spark.range(*range_args).selectExpr("id", f"CAST({part} AS INT) AS part")


def inject_failure(df):
    return df.filter(F.assert_true(F.col("id") < 1).isNull())


def test_write_batch_overwrites_only_its_partition_even_when_empty(spark, empty_lake):
    first_day = date(2023, 12, 31)
    second_day = date(2024, 1, 1)
    empty_lake.write_batch(LAKE_TABLE, make_range_df(spark, 2), first_day)
    empty_lake.write_batch(LAKE_TABLE, make_range_df(spark, 5), second_day)
    empty_lake.write_batch(LAKE_TABLE, make_range_df(spark, 7, 8), second_day)
    assert collect_sorted_rows(empty_lake.raw(LAKE_TABLE), "id", "batch_day") == [
        (0, first_day),
        (1, first_day),
        (7, second_day),
    ]
    assert Path(
        empty_lake.root,
        "landed.parquet/ingestion_year=2023/ingestion_month=12/ingestion_day=31",
    ).is_dir()

    empty_lake.write_batch(LAKE_TABLE, make_range_df(spark, 0), first_day)
    assert collect_sorted_rows(empty_lake.raw(LAKE_TABLE), "id") == [(7,)]


def test_reading_missing_lake_table_raises(empty_lake):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        empty_lake.latest(LAKE_TABLE)


def test_failed_overwrite_preserves_existing_batch(spark, empty_lake):
    empty_lake.write_batch(LAKE_TABLE, make_range_df(spark, 2), date(2024, 1, 1))
    with pytest.raises(PySparkException):
        empty_lake.write_batch(
            LAKE_TABLE, inject_failure(make_range_df(spark, 5)), date(2024, 1, 1)
        )
    assert collect_sorted_rows(empty_lake.raw(LAKE_TABLE), "id") == [(0,), (1,)]


def test_replace_supports_reading_from_target_table(spark, warehouse):
    assert warehouse.read(OVERWRITE_TABLE).isEmpty()
    warehouse.replace(OVERWRITE_TABLE, make_range_df(spark, 2))
    for _ in range(3):
        warehouse.replace(
            OVERWRITE_TABLE,
            warehouse.read(OVERWRITE_TABLE).withColumn("part", F.col("part") + 10),
        )
    assert collect_sorted_rows(warehouse.read(OVERWRITE_TABLE)) == [(0, 30), (1, 31)]


def test_replace_commits_rows_and_progress_atomically(spark, warehouse):
    def failing_check(written_df):
        raise ValueError(written_df.count())

    warehouse.replace(OVERWRITE_TABLE, make_range_df(spark, 9))
    warehouse.replace(OVERWRITE_TABLE, make_range_df(spark, 2), progress=0)
    with pytest.raises(PySparkException):
        warehouse.replace(
            OVERWRITE_TABLE, inject_failure(make_range_df(spark, 5)), progress=1
        )
    with pytest.raises(ValueError, match="5"):
        warehouse.replace(
            OVERWRITE_TABLE, make_range_df(spark, 5), progress=1, check=failing_check
        )
    with pytest.raises(SchemaMismatch):
        warehouse.replace(OVERWRITE_TABLE, spark.range(5), progress=1)
    assert (
        warehouse.read(OVERWRITE_TABLE).count(),
        warehouse.progress(OVERWRITE_TABLE),
    ) == (2, 0)


def test_append_skips_existing_keys_including_null_partition(spark, warehouse):
    for id_range in ((0, 4), (2, 6), (0, 6), (0, 0)):
        warehouse.append_new(
            APPEND_ONLY_TABLE, make_range_df(spark, *id_range, part="nullif(id % 2, 0)")
        )
    assert collect_sorted_rows(warehouse.read(APPEND_ONLY_TABLE)) == [
        (0, None),
        (1, 1),
        (2, None),
        (3, 1),
        (4, None),
        (5, 1),
    ]


def test_append_does_not_commit_orphaned_task_files(spark, warehouse):
    warehouse.append_new(APPEND_ONLY_TABLE, make_range_df(spark, 2))
    # Simulate the output of a task that finished before its application was killed.
    table_dir = Path(warehouse.appended(APPEND_ONLY_TABLE).path)
    shutil.copytree(
        table_dir / "part=0",
        table_dir / "_temporary/0/task_202401010000_0001_m_000000/part=7",
    )

    warehouse.append_new(APPEND_ONLY_TABLE, make_range_df(spark, 3))
    assert collect_sorted_rows(warehouse.read(APPEND_ONLY_TABLE)) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_catalog_is_updated_after_every_write(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "followed")
    for row_count in (2, 4, 6):
        warehouse.replace(
            OVERWRITE_TABLE, make_range_df(spark, row_count, part=row_count)
        )
        warehouse.append_new(
            APPEND_ONLY_TABLE, make_range_df(spark, row_count, part="id")
        )
        assert collect_sorted_rows(spark.table("followed.replaced")) == [
            (n, row_count) for n in range(row_count)
        ]
        assert spark.table("followed.appended").count() == row_count
    assert (
        spark.catalog.getTable("followed.replaced").description
        == OVERWRITE_TABLE.comment
    )


def test_replace_updates_catalog_location_without_dropping_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "moved")
    warehouse.replace(OVERWRITE_TABLE, make_range_df(spark, 4, part="nullif(id, 3)"))
    spark.sql("ALTER TABLE moved.replaced SET TBLPROPERTIES ('steward' = 'sales')")
    warehouse.replace(
        OVERWRITE_TABLE, make_range_df(spark, 7, 8), partitions=[("0",), ("1",)]
    )
    assert (
        collect_sorted_rows(spark.table("moved.replaced"))
        == collect_sorted_rows(warehouse.read(OVERWRITE_TABLE))
        == [(2, 2), (3, None), (7, 1)]
    )
    warehouse.replace(OVERWRITE_TABLE, make_range_df(spark, 1))
    assert collect_sorted_rows(spark.table("moved.replaced")) == [(0, 0)]
    assert ("steward", "sales") in collect_sorted_rows(
        spark.sql("SHOW TBLPROPERTIES moved.replaced")
    )


def test_mostly_overwritten_slot_is_released(spark, warehouse):
    warehouse.replace(OVERWRITE_TABLE, make_range_df(spark, 50_000, part="id > 0"))
    warehouse.replace(OVERWRITE_TABLE, make_range_df(spark, 1, 2), partitions=[("1",)])
    assert collect_sorted_rows(warehouse.read(OVERWRITE_TABLE)) == [(0, 0), (1, 1)]
    assert len(warehouse.folders(OVERWRITE_TABLE)) == 1


def test_add_versions_compacts_deltas_without_rewriting_large_base(spark, tmp_path):
    table = WarehouseTable(
        "versioned", "A test", COLUMNS, keys=("id",), newest_by="part"
    )
    warehouse = Warehouse(spark, str(tmp_path), "layered")
    warehouse.add_versions(table, make_range_df(spark, 50_000, part=2))
    base_files = get_input_files(warehouse.read(table))
    for version in (3, 5, 1, 4):
        warehouse.add_versions(table, make_range_df(spark, version, 6, part=version))
    assert (
        base_files < get_input_files(warehouse.read(table))
        and len(warehouse.folders(table)) <= 3
    )
    for df in (warehouse.read(table), spark.table("layered.versioned")):
        assert df.count() == 50_000 and collect_sorted_rows(df.filter("part != 2")) == [
            (3, 3),
            (4, 4),
            (5, 5),
        ]
    assert collect_sorted_rows(warehouse.read_keys(table, spark.range(2, 4))) == [
        (2, 2),
        (3, 3),
    ]


def test_replace_does_not_overwrite_managed_table_with_same_name(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "occupied")
    spark.range(9).write.saveAsTable("occupied.replaced")
    with pytest.raises(ValueError, match="does not belong"):
        warehouse.replace(OVERWRITE_TABLE, make_range_df(spark, 2))
    assert spark.table("occupied.replaced").count() == 9


def test_text_export_round_trips_all_star_tables(spark, awkward_dir, tmp_path):
    lake = Lake(spark, awkward_dir)
    text_tables = export_text_tables(
        lake, SINGLE_RUN, export_dir=str(tmp_path), database="as_text"
    )
    for table, expected_df in zip(
        STAR_TABLES, build_tables(lake, STAR_TABLES, SINGLE_RUN)
    ):
        text_tables.create(table)
        assert text_tables.read(table).dtypes == expected_df.dtypes
        assert sort_rows(text_tables.read(table).collect()) == sort_rows(
            expected_df.collect()
        )
        assert (
            spark.catalog.getTable(f"as_text.{table.name}").description == table.comment
        )
        assert list(tmp_path.glob(f"{table.name}/*.csv"))


def test_text_export_round_trips_special_characters(spark, tmp_path):
    table = WarehouseTable("texts", "A test", {"first": "string", "second": "string"})
    values = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product('a,"\\ \r\n\0#', repeat=length)
        ),
    ]
    values += [
        "\ufdd1\ufdd1",
        'a\ufdd0"b',
        "\ufdd0\ufdd0,",
        '"' * 4,
        'a""b""""c',
        '"",""',
    ]
    df = spark.createDataFrame(
        zip(values, reversed(values)), "first string, second string"
    )
    text_tables = TextTables(spark, str(tmp_path), "special_characters")
    text_tables.fill(table, df)
    assert collect_sorted_rows(text_tables.read(table)) == collect_sorted_rows(df)


def test_text_export_overwrites_only_previous_exports(spark, warehouse):
    text_tables = TextTables(spark, warehouse.root, "beside_parquet")
    for row_count in (5, 2):
        text_tables.fill(APPEND_ONLY_TABLE, make_range_df(spark, row_count))
    assert text_tables.read(APPEND_ONLY_TABLE).count() == 2

    warehouse.replace(OVERWRITE_TABLE, make_range_df(spark, 3))
    with pytest.raises(ValueError, match="other than an earlier export"):
        text_tables.fill(OVERWRITE_TABLE, make_range_df(spark, 1))
    assert warehouse.read(OVERWRITE_TABLE).count() == 3


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        run_concurrently(spark, [lambda: materialize(outer_df)] * 2)
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_materialize_steps_cleans_up_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert (
        materialize_steps(
            spark, lambda: materialize(materialize(spark.range(3)))
        ).count()
        == 3
    )
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(SimpleNamespace(sparkContext=stub_context, conf={}), "test")


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
