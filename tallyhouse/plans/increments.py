"""Incremental loads for warehouse tables that checkpoint the lake batches they have processed."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import functions as F

from tallyhouse.model.lake_tables import LakeTable
from tallyhouse.model.star import WarehouseTable
from tallyhouse.operators.joins import union_all
from tallyhouse.session import scratch_scope
from tallyhouse.sources.lake import ONE_DAY, Lake
from tallyhouse.sources.warehouse import RowCountMismatch, Warehouse


def advance(
    lake: Lake,
    warehouse: Warehouse,
    table: WarehouseTable,
    sources: Sequence[LakeTable],
    merge_fn: Callable[[Lake, object], None],
) -> None:
    """Merge the complete, unprocessed batches in scope into a table.

    ``merge_fn`` receives the new batches and a checkpoint, which it must commit together with its result. Each batch is
    then processed exactly once, even when runs are replayed.

    Source tables land independently, so a day is processed only once it has landed for every source. If the last
    processed day still gains late-arriving rows, ``RowCountMismatch`` is raised instead of skipping them.
    """
    # Compute the cutoff before listing files, so that the listing includes every batch up to that day.
    cutoff_date = min(
        filter(None, [lake.last, *map(lake.landed_through, sources)]), default=None
    )
    lake, start_date = lake.pinned(), None
    if checkpoint := warehouse.progress(table):
        checkpoint_date = date.fromisoformat(checkpoint["day"])
        if (
            _count_distinct_ids(lake.batch(checkpoint_date), sources)
            > checkpoint["ids"]
        ):
            raise RowCountMismatch(
                f"Batch {checkpoint_date} gained rows after {table.name} counted it; build that table anew."
            )
        start_date = checkpoint_date + ONE_DAY
    is_up_to_date = start_date and cutoff_date and start_date > cutoff_date
    if not is_up_to_date and (
        end_date := lake.between(start_date, cutoff_date).last_batch_day(*sources)
    ):
        with scratch_scope(lake.spark):
            merge_fn(
                lake.between(start_date, end_date),
                {
                    "day": end_date.isoformat(),
                    "ids": _count_distinct_ids(lake.batch(end_date), sources),
                },
            )
    else:
        # The run that processed these batches may have stopped before registering the table in the catalog.
        warehouse.register(table)


def _count_distinct_ids(batch: Lake, tables: Sequence[LakeTable]) -> int:
    id_dfs = [
        batch.raw(table).select(F.lit(table.name), table.id_column).toDF("table", "id")
        for table in tables
    ]
    return union_all(id_dfs).distinct().count()
