"""Compute each load's changes to the order ledger and to previously reported revenue."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_first,
    col,
    collect_set,
    create_map,
    explode,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from tillbook import rules
from tillbook.functions.money import total
from tillbook.incremental.loads import distinct_periods
from tillbook.operators.frames import union_all
from tillbook.operators.joins import lookup_join, build_in_filter, filter_by_keys
from tillbook.session import run_in_parallel, materialize
from tillbook.sources.inputs import TableSource
from tillbook.sources.schemas import (
    INCREMENTAL_LOADS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REFUNDS,
    TableSpec,
)
from tillbook.staging.orders import order_ledger
from tillbook.staging.shop import Shop

BEFORE, AFTER = -1, 1

_SUMMED_INPUTS = (ORDER_ITEMS, PAYMENTS, REFUNDS)
_LEDGER_INPUTS = (ORDERS, *_SUMMED_INPUTS)


def compute_ledger_changes(
    source: TableSource, ledger: DataFrame, load_dates: Sequence[date]
) -> DataFrame:
    """Return the ledger rows that each load retracts (``sign`` -1) and inserts (+1).

    ``ledger`` is the state before the first of ``load_dates``. A load affects the orders referenced
    by its rows and by the rows it replaces, e.g. when an item moves to another order. Only these
    orders are recomputed, for all loads in one pass, and unchanged orders are omitted from the
    result.
    """
    inputs, affected_orders = _find_affected_orders(source, load_dates)
    before = materialize(filter_by_keys(ledger, affected_orders, "order_id"))
    # The ledger already has the deduplicated row for each order, so avoid rereading the export.
    headers = before.select(
        *(column for column in ORDERS.columns if column in before.columns)
    )
    inputs[ORDERS] = union_all([headers, _read_incremental_rows(source, ORDERS)])
    load_date = col("load_date")
    snapshots = [
        _with_replacement_date(
            lookup_join(inputs[spec], affected_orders, "order_id"), source, spec
        )
        .withColumn("load_date", explode("load_dates"))
        .filter(is_current_as_of_load(load_date))
        .select(*spec.columns, "load_date")
        for spec in _LEDGER_INPUTS
    ]
    after = order_ledger(*snapshots, key=("order_id", "load_date"))
    versions = union_all([before, after]).join(affected_orders, "order_id")

    # Each version is inserted by its own load and retracted by the next load affecting its order.
    next_load_date = array_min(
        F.filter("load_dates", lambda day: load_date.isNull() | (day > load_date))
    )
    change_events = explode(
        create_map(lit(AFTER), load_date, lit(BEFORE), next_load_date)
    )
    signed_rows = versions.select(
        *ledger.columns, change_events.alias("sign", "load_date")
    )
    grouped = signed_rows.filter(load_date.isNotNull()).groupBy(
        *ledger.columns, "load_date"
    )
    return grouped.agg(F.sum("sign").alias("sign")).filter("sign != 0")


def order_versions(changes: DataFrame) -> DataFrame:
    """Collapse the output of :func:`compute_ledger_changes` to one row per order version.

    ``loaded_on`` is null if it predates the first load; ``replaced_on`` is null if it is current.
    """
    load_date = col("load_date")
    is_insert = col("sign") == AFTER
    order_window = Window.partitionBy("order_id").orderBy(load_date, "sign")
    versions = changes.withColumns(
        {
            "loaded_on": when(is_insert, load_date),
            "replaced_on": when(
                is_insert, lead(load_date).over(order_window)
            ).otherwise(load_date),
            "is_first_mention": is_insert | lag(load_date).over(order_window).isNull(),
        }
    )
    return versions.filter("is_first_mention").drop(
        "is_first_mention", "load_date", "sign"
    )


def _find_affected_orders(
    source: TableSource, load_dates: Sequence[date]
) -> tuple[dict[TableSpec, DataFrame], DataFrame]:
    """Return candidate items, payments and refunds, and the affected orders with their load dates.

    Small loads need only one filtered scan per table, unless a row has moved to another order.
    """
    updates = {
        s: source.read(INCREMENTAL_LOADS[s]).filter(
            col("load_date").isin(list(load_dates))
        )
        for s in INCREMENTAL_LOADS
    }
    order_ids = union_all(df.select("order_id") for df in updates.values())
    order_filter = build_in_filter(order_ids, "order_id")

    def read_candidate_rows(spec: TableSpec) -> DataFrame:
        history = _read_row_history(source, spec)
        if (
            order_filter is None
            or (id_filter := build_in_filter(updates[spec], spec.id_column)) is None
        ):
            return history
        return materialize(history.filter(order_filter | id_filter))

    candidate_dfs = run_in_parallel(source.spark, read_candidate_rows, _SUMMED_INPUTS)
    inputs = dict(zip(_SUMMED_INPUTS, candidate_dfs, strict=True))
    order_loads = union_all(
        _with_replacement_date(df, source, spec, how="inner").select(
            "order_id", explode(array("loaded_on", "replaced_on")).alias("load_date")
        )
        for spec, df in inputs.items()
    ).unionByName(updates[ORDERS].select("order_id", "load_date"))
    affected_orders = materialize(
        order_loads.filter(col("load_date").isin(list(load_dates)))
        .groupBy("order_id")
        .agg(collect_set("load_date").alias("load_dates"))
    )
    if order_filter is not None and not affected_orders.filter(~order_filter).isEmpty():
        inputs = {spec: _read_row_history(source, spec) for spec in _SUMMED_INPUTS}
    return inputs, affected_orders


def rows_after(
    source: TableSource, spec: TableSpec, load_date: date | None
) -> DataFrame:
    """Return a raw table's snapshot after a load, or its full export if ``load_date`` is None."""
    if load_date is None or spec not in INCREMENTAL_LOADS:
        return source.read(spec)
    versions = _with_replacement_date(_read_row_history(source, spec), source, spec)
    return get_rows_as_of_load(versions, spec, load_date)


def get_row_versions(
    source: TableSource, spec: TableSpec, changes: DataFrame, key: str
) -> DataFrame:
    """Return all row versions whose ``key`` is null or in ``changes``, with their validity dates."""
    history = _read_row_history(source, spec)
    matched = union_all(
        [filter_by_keys(history, changes, key), history.filter(isnull(key))]
    )
    return _with_replacement_date(matched, source, spec)


def get_rows_as_of_load(
    versions: DataFrame, spec: TableSpec, load_date: date
) -> DataFrame:
    """Filter the output of :func:`get_row_versions` to the rows that are current after a load."""
    return versions.filter(is_current_as_of_load(lit(load_date))).select(*spec.columns)


def is_current_as_of_load(load_date: Column) -> Column:
    """Check whether a row is current after a load, based on ``loaded_on`` and ``replaced_on``."""
    is_loaded = col("loaded_on").isNull() | (col("loaded_on") <= load_date)
    return is_loaded & (col("replaced_on").isNull() | (col("replaced_on") > load_date))


def _read_row_history(source: TableSource, spec: TableSpec) -> DataFrame:
    """Read a table's rows from all loads; ``loaded_on`` is null for rows from the full export."""
    return union_all([source.read(spec), _read_incremental_rows(source, spec)])


def _read_incremental_rows(source: TableSource, spec: TableSpec) -> DataFrame:
    return source.read(INCREMENTAL_LOADS[spec]).withColumnRenamed(
        "load_date", "loaded_on"
    )


def _with_replacement_date(
    df: DataFrame, source: TableSource, spec: TableSpec, how: str = "left"
) -> DataFrame:
    """Add ``replaced_on``, the id's next load date. ``inner`` keeps only incrementally loaded ids."""
    key = spec.id_column
    loaded_on = col("loaded_on")
    load_dates_by_id = (
        source.read(INCREMENTAL_LOADS[spec])
        .groupBy(key)
        .agg(collect_set("load_date").alias("sent"))
    )
    later_loads = F.filter("sent", lambda day: loaded_on.isNull() | (day > loaded_on))
    return lookup_join(df, load_dates_by_id, key, how=how).withColumn(
        "replaced_on", array_min(later_loads)
    )


def monthly_restatement(source: TableSource) -> DataFrame:
    """Return monthly sales count, gross and net revenue before and after each load changing them."""
    initial_ledger = materialize(Shop(source).ledger)
    sign = col("sign")
    load_dates = distinct_periods(
        source.read(spec) for spec in INCREMENTAL_LOADS.values()
    )
    changes = compute_ledger_changes(source, initial_ledger, load_dates)
    monthly_deltas = (
        union_all([initial_ledger.withColumn("sign", lit(AFTER)), changes])
        .filter(rules.is_sale())
        .groupBy("load_date", "order_month")
        .agg(
            F.sum(sign).alias("orders"),
            total(sign * col("gross_revenue")).alias("gross"),
            total(sign * col("net_revenue")).alias("net"),
        )
    )
    cumulative_window = Window.partitionBy("order_month").orderBy(
        asc_nulls_first("load_date")
    )
    metric_columns = {}
    for metric in ("orders", "gross", "net"):
        metric_columns[f"{metric}_before"] = F.sum(metric).over(
            cumulative_window
        ) - col(metric)
        metric_columns[f"{metric}_after"] = F.sum(metric).over(cumulative_window)
    return (
        monthly_deltas.withColumns(metric_columns)
        .filter("load_date is not null and (orders != 0 or gross != 0 or net != 0)")
        .select("load_date", "order_month", *metric_columns)
    )
