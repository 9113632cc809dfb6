"""Table registration in the Spark catalog, for access by SQL users and BI tools."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import SparkSession

from tallyhouse.model.star import WarehouseTable
from tallyhouse.operators.schema import to_ddl, quoted
from tallyhouse.sources.folders import (
    NULL_PARTITION,
    ParquetFolder,
    Partition,
    parse_partition_path,
)

_OWNER_PROPERTY = "tallyhouse.root"


class CatalogDatabase:
    """A catalog database for the tables stored under ``root``.

    All tables are external, so catalog changes never modify data files.
    """

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {_quote_sql_literal(root)}"
        )

    def qualified(self, table: WarehouseTable) -> str:
        return f"{quoted(self.name)}.{quoted(table.name)}"

    def require_own(self, table: WarehouseTable) -> None:
        """Raise ``ValueError`` if a table with this name exists but is not owned by this root."""
        name = self.qualified(table)
        if self.spark.catalog.tableExists(name):
            properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
            if properties.get(_OWNER_PROPERTY) != self.root:
                raise ValueError(
                    f"{name} already exists and does not belong to {self.root}."
                )

    def create(
        self,
        table: WarehouseTable,
        location: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Create the catalog table if it does not exist."""
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({to_ddl(table.columns)}) USING {file_format}"
        ]
        if options:
            clauses.append(
                f"OPTIONS ({', '.join(f'{key} {_quote_sql_literal(value)}' for key, value in options.items())})"
            )
        if table.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, table.partition_by))})"
            )
        clauses.append(
            f"LOCATION {_quote_sql_literal(location)} COMMENT {_quote_sql_literal(table.comment)}"
        )
        clauses.append(
            f"TBLPROPERTIES ({_quote_sql_literal(_OWNER_PROPERTY)} = {_quote_sql_literal(self.root)})"
        )
        self.spark.sql(" ".join(clauses))

    def register(self, table: WarehouseTable, folders: Sequence[ParquetFolder]) -> None:
        """Point the catalog table at its current Parquet files.

        The table stays available to readers unless its schema has changed, in which case it is dropped and
        recreated. Partition locations are updated one at a time. A table with ``newest_by`` is registered as a view.
        """
        self.require_own(table)
        name = self.qualified(table)
        if table.newest_by:
            self._create_view(table, folders)
            return
        if self.spark.catalog.tableExists(name) and dict(
            self.spark.table(name).dtypes
        ) != dict(table.columns):
            self.spark.sql(f"DROP TABLE {name}")
        self.create(table, folders[-1].path)
        self.spark.sql(
            f"ALTER TABLE {name} SET LOCATION {_quote_sql_literal(folders[-1].path)}"
        )
        if table.partition_by:
            self._move_partitions(
                table,
                {
                    part: path
                    for folder in folders
                    for part, path in folder.partitions().items()
                },
            )
        self.spark.catalog.refreshTable(name)

    def add_partitions(
        self,
        table: WarehouseTable,
        folder: ParquetFolder,
        partitions: Collection[Partition],
    ) -> None:
        """Register partitions of an append-only table. Full partition discovery runs only for a new table."""
        name = self.qualified(table)
        if not self.spark.catalog.tableExists(name):
            self.create(table, folder.path)
            partitions = folder.partitions()
        if table.partition_by and partitions:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(_format_partition_spec(table, part) for part in partitions)}"
            )
        self.spark.catalog.refreshTable(name)

    def _move_partitions(
        self, table: WarehouseTable, locations: Mapping[Partition, str]
    ) -> None:
        alter_table = f"ALTER TABLE {self.qualified(table)}"
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table)}"
        ).collect()
        registered = {
            parse_partition_path(path, len(table.partition_by))
            for (path,) in partition_rows
        }
        if new_specs := [
            f"{_format_partition_spec(table, part)} LOCATION {_quote_sql_literal(locations[part])}"
            for part in locations.keys() - registered
        ]:
            self.spark.sql(f"{alter_table} ADD {' '.join(new_specs)}")
        for part in registered & locations.keys():
            self.spark.sql(
                f"{alter_table} {_format_partition_spec(table, part)} SET LOCATION {_quote_sql_literal(locations[part])}"
            )
        if stale := registered - locations.keys():
            self.spark.sql(
                f"{alter_table} DROP {', '.join(_format_partition_spec(table, part) for part in stale)}"
            )

    def _create_view(
        self, table: WarehouseTable, folders: Sequence[ParquetFolder]
    ) -> None:
        keys = ", ".join(map(quoted, table.keys))
        order_column = quoted(table.newest_by)
        latest_columns = ", ".join(
            f"max_by({name}, {order_column}) AS {name}"
            for name in map(quoted, table.columns)
        )
        versions_sql = " UNION ALL ".join(
            f"SELECT * FROM parquet.{quoted(folder.path)}" for folder in folders
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(table)} {self._description(table)} "
            f"AS SELECT {latest_columns} FROM ({versions_sql}) GROUP BY {keys}"
        )

    def _description(self, table: WarehouseTable) -> str:
        return f"COMMENT {_quote_sql_literal(table.comment)} TBLPROPERTIES ({_quote_sql_literal(_OWNER_PROPERTY)} = {_quote_sql_literal(self.root)})"


def _format_partition_spec(table: WarehouseTable, partition: Partition) -> str:
    values = (
        "NULL" if value == NULL_PARTITION else _quote_sql_literal(value)
        for value in partition
    )
    return f"PARTITION ({', '.join(f'{quoted(name)} = {value}' for name, value in zip(table.partition_by, values))})"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
