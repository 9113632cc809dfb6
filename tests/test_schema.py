import pytest
from pyspark.errors import NumberFormatException

from tallyhouse.operators.schema import (
    SchemaMismatch,
    cast_columns,
    conform_to_schema,
    create_empty_df,
    validate_schema,
)
from tallyhouse.quality.gates import load_deliveries, load_delivery
from tallyhouse.sources.folders import ParquetFolder
from tests.comparing import collect_sorted_rows

DECLARED_SCHEMA = {"id": "bigint", "name": "string"}


@pytest.fixture
def rows(spark):
    return spark.range(3).selectExpr("id", "CAST(id AS STRING) AS name")


def test_validation_ignores_case_nullability_and_metadata(rows):
    altered_df = rows.toDF("ID", "Name").withMetadata("ID", {"scale": 0})
    assert validate_schema(altered_df, DECLARED_SCHEMA) is altered_df


@pytest.mark.parametrize(
    "columns, expected",
    [
        (["id"], [("missing_column", "name")]),
        (["id", "name", "1 AS More"], [("extra_column", "more")]),
        (["id", "name", "name"], [("extra_column", "name")]),
        (["CAST(id AS INT) AS id", "name"], [("wrong_type", "id")]),
        (["name", "id"], [("wrong_order", None)]),
        (
            ["1 AS more", "1 AS id"],
            [
                ("missing_column", "name"),
                ("extra_column", "more"),
                ("wrong_type", "id"),
            ],
        ),
    ],
)
def test_schema_mismatch_lists_differences_by_severity(rows, columns, expected):
    with pytest.raises(SchemaMismatch) as exc_info:
        validate_schema(rows.selectExpr(*columns), DECLARED_SCHEMA)
    assert [difference[:2] for difference in exc_info.value.differences] == expected
    assert all(problem in str(exc_info.value) for problem, _ in expected)


def test_conform_to_schema_renames_reorders_and_casts_columns(rows):
    conformed_df = conform_to_schema(
        rows.selectExpr("7 AS spare", "id AS label", "name AS id"),
        DECLARED_SCHEMA,
        {"name": "label"},
    )
    assert dict(conformed_df.dtypes) == DECLARED_SCHEMA
    assert collect_sorted_rows(conformed_df) == collect_sorted_rows(rows)


def test_invalid_value_fails_cast_only_in_strict_mode(spark):
    invalid_df = spark.sql("SELECT 'seven' AS id")
    assert collect_sorted_rows(
        cast_columns(invalid_df, {"id": "bigint"}, strict=False)
    ) == [(None,)]
    with pytest.raises(NumberFormatException):
        cast_columns(invalid_df, {"id": "bigint"}).collect()


def test_empty_df_has_declared_schema(spark):
    schema = {"odd `name`.x": "array<string>", "amount": "decimal(18,2)"}
    assert dict(create_empty_df(spark, schema).dtypes) == schema
    assert create_empty_df(spark, schema).isEmpty()


def test_loads_only_deliveries_with_matching_schema(spark, rows, tmp_path):
    target = ParquetFolder(spark, str(tmp_path / "target"), columns=DECLARED_SCHEMA)
    results = load_deliveries(
        target, {"a": rows, "b": rows.drop("name"), "c": rows.toDF("ID", "NAME")}
    )

    assert [
        (result.offered_rows, result.loaded_rows) for result in results.values()
    ] == [(3, 3), (3, 0), (3, 3)]
    assert results["b"].differences[0].problem == "missing_column"
    with pytest.raises(SchemaMismatch):
        load_delivery(target, rows.drop("name"))
    assert collect_sorted_rows(target.read()) == collect_sorted_rows(rows.union(rows))
