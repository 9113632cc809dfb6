from dataclasses import replace
from datetime import date, datetime

import pytest

from tallyhouse.model.lake_tables import INVOICES, LakeTable
from tallyhouse.plans.ingestion import (
    Feed,
    ingest_csv,
    ingest_table,
    ingest_tables,
    get_quarantine_table,
)
from tallyhouse.plans.run_reports import get_records_with_load_status
from tallyhouse.sources.delimited import WRITE_OPTIONS
from tallyhouse.sources.lake import Lake
from tests.comparing import collect_sorted_rows

DAY_1 = date(2024, 1, 30)
DAY_2 = date(2024, 1, 31)
DAY_3 = date(2024, 2, 1)
BY_ID = Feed("orders", "by_id", "id")
BY_DATE = Feed("orders", "by_date", "edited")
EDITS = [
    (1, datetime(2024, 1, 10, 8)),
    (2, datetime(2024, 1, 10, 23)),
    (3, datetime(2024, 1, 11)),
    (4, datetime(2024, 1, 9)),
]


def make_edits_df(spark, count):
    return spark.createDataFrame(EDITS[:count], "id bigint, edited timestamp_ntz")


def collect_order_batches(lake):
    return collect_sorted_rows(lake.raw(lake.describe("orders")), "id", "batch_day")


@pytest.mark.parametrize(
    "arguments",
    [
        ("t", "weekly"),
        ("t", "by_id"),
        ("../t",),
        ("t", "by_id", "id", 3, "id"),
        ("t", "by_date", "edited", 3),
    ],
)
def test_rejects_invalid_feed_config(arguments):
    with pytest.raises(ValueError):
        Feed(*arguments)


def test_csv_round_trip_preserves_edge_case_values(
    spark, awkward_dir, empty_lake, tmp_path
):
    invoices_df = Lake(spark, awkward_dir).raw(INVOICES).select(*INVOICES.columns)
    invoices_df.repartition(3).write.options(**WRITE_OPTIONS, header=True).csv(
        str(tmp_path / "files")
    )
    ingest_csv(str(tmp_path / "files"), empty_lake, INVOICES, DAY_1)
    assert collect_sorted_rows(
        empty_lake.raw(INVOICES), *INVOICES.columns
    ) == collect_sorted_rows(invoices_df)
    assert empty_lake.raw(get_quarantine_table(INVOICES)).isEmpty()


@pytest.mark.parametrize("line_separator", ["\n", "\r\n"])
def test_quarantines_malformed_records_with_reason_and_raw_text(
    empty_lake, tmp_path, line_separator
):
    table = LakeTable("notes", {"id": "bigint", "day": "date", "note": "string"})
    # The malformed records are synthetic test data.
    records = ["id,day,note", '1,2024-01-01,""', "2,,"]
    records += ['3,unknown,"a,\nb"', "4,2024-01-01", '5,"x,y"', "6,,a,b", "7.5,,"]
    (tmp_path / "notes.csv").write_bytes(line_separator.join(records).encode())
    ingest_csv(str(tmp_path / "notes.csv"), empty_lake, table, DAY_1, line_separator)

    assert collect_sorted_rows(empty_lake.raw(table), *table.columns) == [
        (1, date(2024, 1, 1), ""),
        (2, None, None),
    ]
    assert collect_sorted_rows(
        empty_lake.raw(get_quarantine_table(table)), "id", "fault", "record"
    ) == [
        (None, "bad_value", records[7]),
        (3, "bad_value", records[3]),
        (4, "short_record", records[4]),
        (5, "short_record", records[5]),
        (6, "long_record", records[6]),
    ]
    status_counts = dict(
        get_records_with_load_status(empty_lake, table)
        .groupBy("status")
        .count()
        .collect()
    )
    assert status_counts == {
        "loaded": 2,
        "bad_value": 2,
        "short_record": 2,
        "long_record": 1,
    }
