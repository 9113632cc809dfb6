"""Data quality gates that load valid data and report or quarantine the rest."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.lake_tables import (
    CUSTOMERS,
    DELIVERY_METHODS,
    INVOICE_LINES,
    INVOICES,
    PEOPLE,
)
from tallyhouse.model.star import FACT_SALES, WarehouseTable
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.schema import (
    SchemaDifference,
    SchemaMismatch,
    validate_schema,
)
from tallyhouse.plans.sales_fact import (
    to_fact_rows,
    select_invoice_headers,
    list_prices,
    with_header,
)
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.folders import ParquetFolder
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import RowCountMismatch, Warehouse

CHECKED_SALES = WarehouseTable(
    "fact_sales_checked",
    "The required columns of the sales fact, for the lines that fill them all with known keys",
    {
        name: dtype
        for name, dtype in FACT_SALES.columns.items()
        if name != "promotion_key"
    },
    keys=FACT_SALES.keys,
    partition_by=FACT_SALES.partition_by,
    required=FACT_SALES.required,
)

SALES_QUARANTINE = WarehouseTable(
    "sales_quarantine",
    "Lines kept out of fact_sales_checked, with every reason",
    {
        "invoice_line_id": "bigint",
        "invoice_id": "bigint",
        "extended_price": "decimal(18,2)",
        "reasons": "string",
    },
)


@dataclass(frozen=True)
class DeliveryResult:
    """The result of loading one delivery. The load succeeded if ``differences`` is empty."""

    offered_rows: int
    loaded_rows: int
    differences: tuple[SchemaDifference, ...] = ()


def load_delivery(target: ParquetFolder, rows: DataFrame) -> None:
    """Append a delivery using the target's column names, or raise ``SchemaMismatch`` without writing anything."""
    target.append(
        validate_schema(rows, target.columns, "The delivery").toDF(*target.columns)
    )


def load_deliveries(
    target: ParquetFolder, deliveries: Mapping[object, DataFrame]
) -> dict[object, DeliveryResult]:
    """Load each delivery that matches the target's declared schema. A rejected delivery does not block the others."""
    results = {}
    row_count = target.read_or_empty().count()
    for name, rows in deliveries.items():
        try:
            load_delivery(target, rows)
        except SchemaMismatch as exc:
            results[name] = DeliveryResult(rows.count(), 0, tuple(exc.differences))
        else:
            previous_count, row_count = row_count, target.read().count()
            results[name] = DeliveryResult(rows.count(), row_count - previous_count)
    return results


def load_checked_sales(lake: Lake, warehouse: Warehouse) -> tuple[int, int]:
    """Write each line to either the checked fact table or the quarantine table, and return both row counts.

    Neither table is published unless the counts add up to the number of lines in the lake.
    """
    validated = materialize(
        to_fact_rows(
            _validate_lines(lake), {**CHECKED_SALES.columns, "reasons": "string"}
        )
    )
    is_valid = F.col("reasons") == ""
    valid_rows = validated.filter(is_valid).drop("reasons")
    rejected_rows = validated.filter(~is_valid).select(
        "invoice_line_id", "invoice_key", "gross_revenue", "reasons"
    )

    count_tasks = [
        valid_rows.count,
        rejected_rows.count,
        lake.versions(INVOICE_LINES).count,
    ]
    accepted, quarantined, total = run_concurrently(lake.spark, count_tasks)
    if accepted + quarantined != total:
        raise RowCountMismatch(
            f"{accepted} accepted and {quarantined} quarantined lines are not the lake's {total}."
        )
    outputs = (CHECKED_SALES, valid_rows), (
        SALES_QUARANTINE,
        rejected_rows.toDF(*SALES_QUARANTINE.columns),
    )
    run_concurrently(
        lake.spark, [partial(warehouse.replace, *output) for output in outputs]
    )
    return accepted, quarantined


def fact_quarantine(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the checked fact table and return the quarantined lines with all their rejection reasons."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_checked_sales(Lake(spark, lake_dir), warehouse)
    return warehouse.read(SALES_QUARANTINE)


def _validate_lines(lake: Lake) -> DataFrame:
    """Return every line with the fact's input columns and its comma-separated rejection ``reasons``."""
    invoices = select_invoice_headers(lake.versions(INVOICES))
    for foreign_key, parent_table, flag_col in (
        ("customer_id", CUSTOMERS, "has_customer"),
        ("delivery_method_id", DELIVERY_METHODS, "has_delivery_method"),
        ("salesperson_person_id", PEOPLE, "has_sales_person"),
    ):
        parent_ids = lake.raw(parent_table).select(parent_table.id_column).distinct()
        invoices = lookup(
            invoices, parent_ids, {foreign_key: parent_table.id_column}, found=flag_col
        )
    lines = with_header(lake.raw(INVOICE_LINES), invoices, "left")
    lines = lookup(lines, list_prices(lake), "stock_item_id", found="has_product")

    # The three invoice-level flags are null when the invoice is missing, so they add no extra rejection reasons.
    rejection_rules = {
        "no_invoice": F.isnull("header_day"),
        "no_customer": ~F.col("has_customer"),
        "no_delivery_method": ~F.col("has_delivery_method"),
        "no_sales_person": ~F.col("has_sales_person"),
        "no_date": F.isnotnull("header_day") & F.isnull("invoice_date"),
        "no_product": ~F.col("has_product"),
        "no_list_price": F.col("has_product") & F.isnull("list_price"),
        "bad_quantity": F.zeroifnull("quantity") == 0,
        "no_amount": F.isnull("unit_price")
        | F.isnull("line_profit")
        | F.isnull("extended_price"),
    }
    return lines.withColumn(
        "reasons",
        F.concat_ws(
            ",",
            *(
                F.when(condition, reason)
                for reason, condition in rejection_rules.items()
            ),
        ),
    )
