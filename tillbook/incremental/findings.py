"""Track the history of data quality findings: when each was opened, resolved or reopened."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillbook.incremental.changes import (
    get_rows_as_of_load,
    rows_after,
    get_row_versions,
)
from tillbook.incremental.loads import can_go_on, held_receipts, receipts, up_to
from tillbook.operators.frames import union_all
from tillbook.operators.joins import filter_by_keys
from tillbook.quality.detectors import DETECTORS, Detector
from tillbook.session import run_in_parallel, materialize, small_tasks
from tillbook.sources.inputs import TableSource
from tillbook.sources.schemas import (
    INCREMENTAL_LOADS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REFUNDS,
    TableSpec,
)
from tillbook.sources.warehouse import Warehouse

TABLE = "dq_finding_episodes"

_FINDING_KEY = ["detector", "record_id"]
_DETECTOR_INPUTS = {spec for detector in DETECTORS for spec in detector.inputs}
_INCREMENTAL_DETECTORS = [
    detector for detector in DETECTORS if INCREMENTAL_LOADS.keys() & detector.inputs
]


def track_findings(source: TableSource, warehouse: Warehouse) -> DataFrame:
    """Update the findings history through the latest load and return it.

    An ``episode`` spans consecutive snapshots with a finding. ``opened_on`` is null for findings in
    the export, and ``resolved_on`` is null while open. A load writes only the episodes it opens or
    resolves. If a load arrives late or changes after it was applied, the history is rebuilt.

    Each run checks all rows once, for its first snapshot, as the export may have changed since the
    last run. For subsequent loads it checks only the records that they can affect.
    """
    table = warehouse.table(TABLE)
    fingerprints = receipts(source.read(spec) for spec in INCREMENTAL_LOADS.values())

    def get_pending_loads() -> list[date]:
        return sorted(
            map(date.fromisoformat, fingerprints.keys() - held_receipts(table).keys())
        )

    def upsert_episodes(changes: DataFrame, load_date: date) -> None:
        table.upsert(
            _with_episode_key(changes),
            "episode_key",
            receipts=up_to(fingerprints, str(load_date)),
        )

    raw_tables = {spec: source.read(spec) for spec in _DETECTOR_INPUTS}
    with small_tasks(*raw_tables.values()):
        if not can_go_on(table, fingerprints):
            initial_findings = (
                _get_findings_as_of_load(source, None)
                .distinct()
                .withColumn("episode", lit(1))
            )
            null_date = lit(None).cast("date")
            initial_episodes = initial_findings.withColumns(
                {"opened_on": null_date, "resolved_on": null_date}
            )
            table.upsert(
                _with_episode_key(initial_episodes), "episode_key", afresh=True
            )
        elif first_load := min(get_pending_loads(), default=None):
            upsert_episodes(
                _compute_episode_changes(
                    table.read(),
                    _get_findings_as_of_load(source, first_load),
                    first_load,
                ),
                first_load,
            )
        if load_dates := get_pending_loads():
            versions = _get_affected_versions(source, load_dates[0])
            episodes = [materialize(_get_affected_episodes(table.read(), versions))]
            for load_date in load_dates:
                snapshots = {
                    spec: get_rows_as_of_load(df, spec, load_date)
                    for spec, df in versions.items()
                }
                findings = _run_detectors(
                    raw_tables | snapshots, _INCREMENTAL_DETECTORS
                )
                episodes.append(
                    materialize(
                        _compute_episode_changes(
                            union_all(episodes), findings, load_date
                        )
                    )
                )
                upsert_episodes(episodes[-1], load_date)
    return table.read().drop("episode_key")


def _get_affected_versions(
    source: TableSource, start_date: date
) -> dict[TableSpec, DataFrame]:
    """Return all row versions needed to recheck records affected by loads from ``start_date`` on.

    A payment affects every order it has ever referenced, and an order affects its refunds. A refund
    id may appear on multiple rows, so the orders for all of those rows are needed.
    """
    is_pending = isnull("load_date") | (col("load_date") >= start_date)
    updates = {
        spec: source.read(load_spec).filter(is_pending)
        for spec, load_spec in INCREMENTAL_LOADS.items()
    }
    refund_ids = union_all(
        [
            updates[REFUNDS],
            get_row_versions(source, REFUNDS, updates[ORDERS], "order_id"),
        ]
    )
    refunds = materialize(get_row_versions(source, REFUNDS, refund_ids, "refund_id"))
    payments = get_row_versions(source, PAYMENTS, updates[PAYMENTS], "payment_id")
    order_ids = materialize(
        union_all(df.select("order_id") for df in (updates[ORDERS], payments, refunds))
    )
    key_filters = {
        ORDERS: (order_ids, "order_id"),
        PAYMENTS: (order_ids, "order_id"),
        ORDER_ITEMS: (updates[ORDER_ITEMS], "order_item_id"),
    }

    def materialize_versions(spec: TableSpec) -> tuple[TableSpec, DataFrame]:
        return spec, materialize(get_row_versions(source, spec, *key_filters[spec]))

    return dict(run_in_parallel(source.spark, materialize_versions, key_filters)) | {
        REFUNDS: refunds
    }


def _get_affected_episodes(
    history: DataFrame, versions: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return the episodes in ``history`` for the records in ``versions``."""
    finding_keys = union_all(
        versions[detector.inputs[0]]
        .select(lit(detector.name), detector.record_id)
        .toDF(*_FINDING_KEY)
        for detector in _INCREMENTAL_DETECTORS
    )
    join_key = concat_ws(":", *_FINDING_KEY).alias("finding")
    episodes = filter_by_keys(
        history.select("*", join_key), finding_keys.select(join_key), "finding"
    )
    return episodes.drop("finding", "episode_key")


def _get_findings_as_of_load(source: TableSource, load_date: date | None) -> DataFrame:
    """Return the findings after a load. The result may contain duplicates."""
    return _run_detectors(
        {spec: rows_after(source, spec, load_date) for spec in _DETECTOR_INPUTS},
        DETECTORS,
    )


def _run_detectors(
    tables: Mapping[TableSpec, DataFrame], detectors: Iterable[Detector]
) -> DataFrame:
    return union_all(
        detector.find(*map(tables.get, detector.inputs))
        .select(lit(detector.name), detector.record_id)
        .toDF(*_FINDING_KEY)
        for detector in detectors
    )


def _compute_episode_changes(
    history: DataFrame, findings: DataFrame, load_date: date
) -> DataFrame:
    latest_episode = F.max(struct("episode", "opened_on", "resolved_on")).alias("last")
    is_detected = bool_or(isnull("episode")).alias("is_shown")
    states = (
        union_all([history, findings])
        .groupBy(_FINDING_KEY)
        .agg(latest_episode, is_detected)
    )
    was_open = isnotnull("last.episode") & isnull("last.resolved_on")
    return states.filter(was_open != col("is_shown")).select(
        *_FINDING_KEY,
        (coalesce("last.episode", lit(0)) + col("is_shown").cast("int")).alias(
            "episode"
        ),
        when(was_open, col("last.opened_on")).otherwise(load_date).alias("opened_on"),
        when(was_open, load_date).alias("resolved_on"),
    )


def _with_episode_key(episodes: DataFrame) -> DataFrame:
    return episodes.withColumn("episode_key", concat_ws(":", "episode", *_FINDING_KEY))
