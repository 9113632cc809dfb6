"""CSV support for delivered files and warehouse tables.

Fields are quoted as in RFC 4180. A null is an empty field and the empty string is ``""``. Quoted fields may
contain line breaks, so files are not splittable across tasks; deliver large tables as multiple files.
"""

import re
import secrets
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.star import WarehouseTable
from tallyhouse.operators.schema import Columns, to_ddl, validate_schema
from tallyhouse.sources.catalog import CatalogDatabase
from tallyhouse.sources.folders import list_names

_EXPORTED_FILE_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary|\..*\.crc")

# The nullValue option cannot be disabled, so use a random value that will not occur in the data.
_NULL_SENTINEL = secrets.token_hex(16)

_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Spark reads both empty fields and nullValue as null, so the default would also turn "" into null.
READ_OPTIONS = {**_DIALECT, "multiLine": "true", "nullValue": _NULL_SENTINEL}


def read_records(
    spark: SparkSession, path: str, columns: Columns, line_separator: str = "\n"
) -> DataFrame:
    """Read CSV files with a header using an explicit schema, keeping malformed records.

    ``fault`` is ``short_record`` or ``long_record`` for a wrong field count, ``bad_value`` if a field cannot
    be parsed as its type, and null for a valid record. A malformed record keeps its raw text in ``record``,
    along with any fields that could be parsed. A header that does not match the schema fails the job.
    """
    options = {
        **READ_OPTIONS,
        "lineSep": line_separator,
        "header": "true",
        "enforceSchema": "false",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "record",
    }
    records = (
        spark.read.schema(to_ddl({**columns, "record": "string"}))
        .options(**options)
        .csv(path)
    )
    field_count = (
        F.regexp_count(F.regexp_replace("record", '"[^"]*"', ""), F.lit(",")) + 1
    )
    fault = (
        F.when(field_count < len(columns), "short_record")
        .when(field_count > len(columns), "long_record")
        .when(field_count == len(columns), "bad_value")
    )
    return records.withColumn("fault", fault)


class TextTables:
    """Warehouse tables stored as typed, CSV-backed catalog tables, for tools that cannot read Parquet.

    CSV has no array type, so array columns are serialized as JSON and parsed by :meth:`read`.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root
        self.catalog = CatalogDatabase(spark, database, root)

    def create(self, table: WarehouseTable) -> None:
        """Create the table if it does not exist. An existing table and its data are left unchanged."""
        columns = {
            **table.columns,
            **dict.fromkeys(_get_array_columns(table), "string"),
        }
        self.catalog.require_own(table)
        self.catalog.create(
            replace(table, columns=columns, partition_by=()),
            self._path(table),
            "csv",
            READ_OPTIONS,
        )

    def fill(self, table: WarehouseTable, df: DataFrame) -> None:
        """Overwrite the table, creating it if needed. Fail if its location holds anything but a previous export."""
        json_columns = {name: F.to_json(name) for name in _get_array_columns(table)}
        export_df = validate_schema(df, table.columns, table.name).withColumns(
            json_columns
        )
        existing_files = list_names(self.spark, self._path(table))
        if not all(_EXPORTED_FILE_PATTERN.fullmatch(name) for name in existing_files):
            raise ValueError(
                f"{self._path(table)} holds something other than an earlier export."
            )
        self.create(table)
        export_df.write.options(**WRITE_OPTIONS).csv(self._path(table), "overwrite")
        self.spark.catalog.refreshTable(self.catalog.qualified(table))

    def read(self, table: WarehouseTable) -> DataFrame:
        parsed_columns = {
            name: F.from_json(name, table.columns[name])
            for name in _get_array_columns(table)
        }
        return self.spark.table(self.catalog.qualified(table)).withColumns(
            parsed_columns
        )

    def _path(self, table: WarehouseTable) -> str:
        return f"{self.root}/{table.name}"


def _get_array_columns(table: WarehouseTable) -> list[str]:
    return [
        name
        for name, data_type in table.columns.items()
        if data_type.startswith("array")
    ]
