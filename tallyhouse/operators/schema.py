"""Helpers to conform DataFrames to a declared schema and validate them against it.

A declared schema maps column names to Spark type names, in order, like ``dict(df.dtypes)``.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Columns = Mapping[str, str]


class SchemaDifference(NamedTuple):
    problem: str
    column: str | None
    detail: str


class SchemaMismatch(ValueError):
    """Raised when a DataFrame does not match its declared schema. ``differences`` lists the most severe first."""

    def __init__(self, subject: str, differences: Sequence[SchemaDifference]):
        self.differences = list(differences)
        summary = "; ".join(f"{diff.problem}: {diff.detail}" for diff in differences)
        super().__init__(f"{subject} does not match its declared schema ({summary})")


def quoted(name: str) -> str:
    """Quote and escape an identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Columns) -> str:
    """Convert a declared schema to a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_labels_df(
    spark: SparkSession, columns: Sequence[str], labels: Sequence[Sequence[str]]
) -> DataFrame:
    """Create a small DataFrame of string literals, such as the tables a report must list even if they are empty."""
    rows = [
        F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(columns, row, strict=True)
            )
        )
        for row in labels
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))


def project(
    df: DataFrame, columns: Iterable[str], source_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Select exactly the given columns, in order. ``source_names`` maps renamed columns to their current names."""
    rename_exprs = {
        name: f"{quoted(source)} AS {quoted(name)}"
        for name, source in (source_names or {}).items()
    }
    return df.selectExpr(*(rename_exprs.get(name, quoted(name)) for name in columns))


def cast_columns(df: DataFrame, dtypes: Columns, *, strict: bool = True) -> DataFrame:
    """Cast the given columns. If ``strict`` is false, values that cannot be cast become null."""
    return df.withColumns(
        {
            name: F.col(name).cast(dtype) if strict else F.col(name).try_cast(dtype)
            for name, dtype in dtypes.items()
        }
    )


def conform_to_schema(
    df: DataFrame, schema: Columns, source_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast columns to match the declared names, order and types exactly."""
    return cast_columns(project(df, schema, source_names), schema)


def diff_schema(df: DataFrame, schema: Columns) -> list[SchemaDifference]:
    """Compare column names, types and order, ignoring name case, nullability and metadata."""
    expected = {name.lower(): dtype for name, dtype in schema.items()}
    names = [name.lower() for name in df.columns]
    actual = {name.lower(): dtype for name, dtype in df.dtypes}
    common_cols = [name for name in expected if name in actual]

    diffs = [
        SchemaDifference("missing_column", name, name)
        for name in expected
        if name not in actual
    ]
    diffs += [
        SchemaDifference("extra_column", name, name)
        for name in Counter(names) - Counter(list(expected))
    ]
    diffs += [
        SchemaDifference(
            "wrong_type", name, f"{name} is {actual[name]}, not {expected[name]}"
        )
        for name in common_cols
        if actual[name] != expected[name]
    ]
    if common_cols != [name for name in actual if name in expected]:
        diffs.append(
            SchemaDifference("wrong_order", None, f"expected {', '.join(expected)}")
        )
    return diffs


def validate_schema(
    df: DataFrame, schema: Columns, subject: str = "The input"
) -> DataFrame:
    """Return ``df`` if it matches the schema, otherwise raise :class:`SchemaMismatch`. Triggers no Spark job."""
    if differences := diff_schema(df, schema):
        raise SchemaMismatch(subject, differences)
    return df
