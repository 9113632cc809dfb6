"""The warehouse: a directory of Parquet tables, optionally registered in a catalog database.

Plain Parquet cannot be overwritten while it is being read, and a failed overwrite loses the table. Replaceable tables
are therefore stored in numbered directories called slots. Each write goes to an unused slot and is committed by a
marker file in that slot, which lists the slots and partitions that make up the new snapshot. Until then, readers
see the previous snapshot. Concurrent writes to the same table are not supported.
"""

import json
import re
from collections.abc import Callable, Collection, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model.star import WarehouseTable
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.schema import create_empty_df, validate_schema
from tallyhouse.operators.versions import latest_per_key
from tallyhouse.session import make_scratch_path
from tallyhouse.sources.catalog import CatalogDatabase
from tallyhouse.sources.folders import ParquetFolder, Partition, find_paths

Check = Callable[[DataFrame], None]

_PUBLISH_MARKER_PATTERN = re.compile(r".*/slot-(\d+)/_PUBLISHED_(\d+)")
# Limits the storage that superseded partitions use relative to live ones.
_MIN_LIVE_RATIO = 0.25


class RowCountMismatch(RuntimeError):
    """Raised when a job's output row count does not reconcile with its input."""


class _Layer(NamedTuple):
    """An active slot and its live partitions. ``None`` means the entire slot."""

    slot: int
    partitions: Sequence[Partition] | None = None


class _Publication(NamedTuple):
    serial: int = 0
    progress: object = None
    layers: Sequence[_Layer] = ()


class Warehouse:
    """Reads and writes tables under ``root``, which defaults to a new scratch directory for trial runs."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.root = root or make_scratch_path(spark, "warehouse")
        self.catalog = CatalogDatabase(spark, database, self.root) if database else None

    def read(self, table: WarehouseTable) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written."""
        return self._combined(table, self.folders(table))

    def read_keys(self, table: WarehouseTable, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose keys appear in ``keys_df``. Only these are shuffled to find their latest versions."""
        return self._combined(
            table, self.folders(table), keys_df.select(*table.keys).distinct()
        )

    def folders(self, table: WarehouseTable) -> list[ParquetFolder]:
        """Return the folders holding the table's committed files, or an empty list if it has never been written."""
        if table.append_only:
            return [self.appended(table)] if self.appended(table).exists() else []
        return [self._slot(table, *layer) for layer in self._published(table).layers]

    def appended(self, table: WarehouseTable) -> ParquetFolder:
        """Return the single folder that stores an append-only table."""
        if not table.append_only:
            raise ValueError(f"{table.name} is replaced and takes no appends.")
        return ParquetFolder(
            self.spark, f"{self.root}/{table.name}", table.partition_by, table.columns
        )

    def progress(self, table: WarehouseTable) -> object:
        """Return the progress metadata committed with the latest write."""
        return self._published(table).progress

    def replace(
        self,
        table: WarehouseTable,
        rows: DataFrame,
        progress: object = None,
        check: Check | None = None,
        partitions: Collection[Partition] | None = None,
        balance: bool = True,
    ) -> None:
        """Atomically overwrite the table with ``rows``, which may be derived from the table itself.

        If ``partitions`` is given, only those are overwritten; it must cover every partition in ``rows``. Other files
        stay in place, unless their slot has so little live data left that it is compacted. ``progress`` is any JSON
        value and is committed together with the rows. Incremental aggregations store their offset there so that a
        replay cannot double-count. ``check`` validates the written rows before the commit and can abort it by
        raising an error. Disable ``balance`` if the rows are already clustered by partition.
        """
        snapshot = self._published(table)
        rows = self._admit(table, rows)
        retained_layers = []
        for layer in snapshot.layers if partitions is not None else ():
            live_layer = _Layer(
                layer.slot,
                sorted(self._slot(table, *layer).partitions().keys() - set(partitions)),
            )
            if (
                self._slot(table, *live_layer).size()
                > _MIN_LIVE_RATIO * self._slot(table, layer.slot).size()
            ):
                retained_layers.append(live_layer)
            elif live_layer.partitions:
                rows = rows.unionByName(self._slot(table, *live_layer).read())
        new_layer = self._write(table, rows, snapshot, balance)
        if check:
            check(self._slot(table, new_layer.slot, partitions).read())
        self._announce(
            table,
            _Publication(snapshot.serial + 1, progress, [*retained_layers, new_layer]),
        )

    def add_versions(self, table: WarehouseTable, rows: DataFrame) -> None:
        """Upsert one row per key into a table versioned by ``newest_by``. Rows older than the stored one are ignored.

        The rows are written as a new layer, and newer layers are compacted into an older one only once they total
        half its size. Each row is thus rewritten O(log n) times, and a small upsert does not rewrite a large table.
        """
        if not table.newest_by:
            raise ValueError(
                f"{table.name} does not tell which of two versions is newer."
            )
        snapshot = self._published(table)
        layers = [
            *snapshot.layers,
            self._write(table, self._admit(table, rows), snapshot),
        ]
        sizes = [self._slot(table, *layer).size() for layer in layers]
        compact_from = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= 2 * sum(sizes[i + 1 :])),
            None,
        )
        if compact_from is not None:
            compacted_df = self._combined(
                table, [self._slot(table, *layer) for layer in layers[compact_from:]]
            )
            layers[compact_from:] = [
                self._write(table, compacted_df, snapshot._replace(layers=layers))
            ]
        self._announce(table, _Publication(snapshot.serial + 1, None, layers))

    def append_new(self, table: WarehouseTable, rows: DataFrame) -> None:
        """Append rows whose keys are not yet in an append-only table. ``rows`` is evaluated more than once."""
        folder = self.appended(table)
        self._admit(table, table.shape(rows) if table.shape else rows)
        affected_partitions = folder.append_new(rows, table.keys, table.shape)
        if self.catalog:
            self.catalog.add_partitions(table, folder, affected_partitions)

    def register(self, table: WarehouseTable) -> None:
        """Sync the catalog, if configured, with the committed files. Every write ends with a catalog sync."""
        if self.catalog and (folders := self.folders(table)):
            self.catalog.register(table, folders)

    def publish(
        self, name: str, comment: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a derived table using the schema of ``rows``, and read it back."""
        table = WarehouseTable(
            name, comment, dict(rows.dtypes), partition_by=tuple(partition_by)
        )
        self.replace(table, rows)
        return self.read(table)

    def _combined(
        self,
        table: WarehouseTable,
        folders: Sequence[ParquetFolder],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        rows = union_all(
            [folder.read() for folder in folders]
            or [create_empty_df(self.spark, table.columns)]
        )
        if keys_df is not None:
            rows = rows.join(keys_df, list(table.keys), "left_semi")
        return (
            latest_per_key(rows, table.keys, table.newest_by)
            if table.newest_by and len(folders) > 1
            else rows
        )

    def _write(
        self,
        table: WarehouseTable,
        rows: DataFrame,
        snapshot: _Publication,
        balance: bool = True,
    ) -> _Layer:
        used_slots = {layer.slot for layer in snapshot.layers}
        free_slot = next(slot for slot in count() if slot not in used_slots)
        self._slot(table, free_slot).overwrite(rows, balance=balance)
        return _Layer(free_slot)

    def _announce(self, table: WarehouseTable, snapshot: _Publication) -> None:
        marker_folder = self._slot(table, snapshot.layers[-1].slot)
        marker_folder.write_note(
            f"_PUBLISHED_{snapshot.serial}", json.dumps(snapshot._asdict())
        )
        self.register(table)

    def _published(self, table: WarehouseTable) -> _Publication:
        paths = find_paths(
            self.spark, f"{self.root}/{table.name}", "slot-*/_PUBLISHED_*"
        )
        markers = [
            (int(match[2]), int(match[1]))
            for match in map(_PUBLISH_MARKER_PATTERN.fullmatch, paths)
            if match
        ]
        if not markers:
            return _Publication()
        serial, slot = max(markers)
        manifest = json.loads(self._slot(table, slot).read_note(f"_PUBLISHED_{serial}"))
        layers = [
            _Layer(slot, partitions and list(map(tuple, partitions)))
            for slot, partitions in manifest["layers"]
        ]
        return _Publication(serial, manifest["progress"], layers)

    def _slot(
        self,
        table: WarehouseTable,
        slot: int,
        partitions: Collection[Partition] | None = None,
    ) -> ParquetFolder:
        if table.append_only:
            raise ValueError(f"{table.name} only takes appends.")
        path = f"{self.root}/{table.name}/slot-{slot}"
        return ParquetFolder(
            self.spark, path, table.partition_by, table.columns, partitions
        )

    def _admit(self, table: WarehouseTable, rows: DataFrame) -> DataFrame:
        if self.catalog:
            self.catalog.require_own(table)
        return validate_schema(rows, table.columns, table.name)
