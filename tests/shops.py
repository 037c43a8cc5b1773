"""Build small synthetic shop datasets as Parquet tables or CSV exports."""

import random
import uuid
from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.functions.money import MONEY
from tillbook.sources.schemas import (
    DATE,
    INTEGER,
    INCREMENTAL_LOADS,
    PRODUCT_SNAPSHOTS,
    RAW_TABLES,
    TEXT,
)

SPECS = {
    spec.name: spec
    for spec in (*RAW_TABLES, *INCREMENTAL_LOADS.values(), PRODUCT_SNAPSHOTS)
}

_PARSERS_BY_TYPE = {TEXT: str, DATE: date.fromisoformat, INTEGER: int, MONEY: Decimal}


def add_rows(folder: Path | str, **tables: Sequence[Sequence]) -> None:
    """Append one Parquet file to each named table. Values may be passed as strings."""
    for name, rows in tables.items():
        spec = SPECS[name]
        records = [
            {
                column: (
                    None if value is None else _PARSERS_BY_TYPE[data_type](str(value))
                )
                for (column, data_type), value in zip(
                    spec.columns.items(), row, strict=True
                )
            }
            for row in rows
        ]
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(records, to_arrow_schema(spec.schema))
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write a complete shop dataset and return its path. Omitted tables are written empty."""
    add_rows(folder, **(dict.fromkeys(SPECS, ()) | tables))
    return str(folder)


def paid_orders(*orders: tuple[str, str, str, str]) -> dict[str, list[tuple]]:
    """Build raw table rows for paid single-item orders from (order ID, customer ID, date, price)."""
    return {
        "raw_orders": [
            (order_id, customer_id, day, "delivered", None)
            for order_id, customer_id, day, _ in orders
        ],
        "raw_order_items": [
            (f"i-{order_id}", order_id, "p1", 1, price)
            for order_id, _, _, price in orders
        ],
        "raw_payments": [
            (f"y-{order_id}", order_id, day, "card", "captured", price)
            for order_id, _, day, price in orders
        ],
    }


def write_export(landing_dir: Path, export_date: str, files: dict[str, str]) -> str:
    """Write the files of one CSV export and return its directory."""
    export_dir = landing_dir / export_date
    export_dir.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (export_dir / name).write_bytes(text.encode())
    return str(export_dir)


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with many duplicates, ties, nulls and orphaned foreign keys.

    Keys are skewed: one customer, one order and one product each account for about a third of
    the references to that entity.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def random_key(prefix: str, cardinality: int, skewed: bool = False) -> str:
        index = 0 if skewed and rng.random() < 1 / 3 else rng.randrange(cardinality)
        # The last two characters sort in opposite orders by code point and by UTF-16 code unit.
        return f"{prefix}{['', ' ', 'Ａ', '😀'][index % 4]}{index // 4}"

    def random_date() -> date:
        start = choice(
            [
                date(2024, 12, 27),
                date(2025, 3, 1),
                date(2025, 12, 28),
                date(2026, 4, 27),
            ]
        )
        return start + timedelta(rng.randrange(7))

    def random_dirty_date() -> date | None:
        return choice(
            [
                None,
                date.min,
                date.max,
                date(2025, 3, 1),
                date(2025, 3, 1),
                random_date(),
                random_date(),
            ]
        )

    def random_amount() -> str:
        return choice(
            ["10", "10", "10", "25", "50", "0", "-10", "0.01", "33.35", "987654321.99"]
        )

    def make_product() -> tuple:
        name = choice([None, "", "Mug", "GIFT Card 10", "e-gift card", "giftcard"])
        category = choice(
            [None, "", "\t", "\u00a0\u3000", " A ", "A", "A", "a", "B", "Total", "😀"]
        )
        return (
            random_key("p", 16),
            name,
            category,
            choice([None, random_amount(), random_amount()]),
        )

    def make_customer() -> tuple:
        return (
            random_key("c", 28),
            choice([None, "Kim", 'a,"b"']),
            random_dirty_date(),
            choice([None, "BR", "br", ""]),
        )

    def make_order() -> tuple:
        status = choice(
            [None, "canceled", "canceled", "Canceled ", "shipped", *["delivered"] * 5]
        )
        return (
            random_key("o", 110),
            random_key("c", 32, skewed=True),
            random_date(),
            status,
            choice([None, None, random_dirty_date()]),
        )

    def make_item() -> tuple:
        quantity = choice([1, 1, 1, 2, 5, 0, -1, 1000])
        return (
            random_key("i", 900),
            random_key("o", 120, skewed=True),
            random_key("p", 18, skewed=True),
            quantity,
            random_amount(),
        )

    def make_payment() -> tuple:
        method = choice([None, "card", "card", "pix", ""])
        status = choice([None, "failed", "authorized", " CAPTURED", *["captured"] * 7])
        amount = choice([None, random_amount(), random_amount(), random_amount()])
        return (
            random_key("y", 700),
            random_key("o", 120, skewed=True),
            random_dirty_date(),
            method,
            status,
            amount,
        )

    def make_refund() -> tuple:
        amount = choice([None, random_amount(), random_amount()])
        reason = choice([None, "", "damaged"])
        return (
            random_key("r", 200),
            random_key("o", 120, skewed=True),
            random_dirty_date(),
            amount,
            reason,
        )

    load_dates = [date(2026, 5, 8), date(2026, 5, 9), date(2026, 5, 22)]
    snapshot_dates = [
        date(2025, 1, 1),
        date(2025, 3, 3),
        date(2025, 9, 1),
        date(2026, 1, 1),
    ]
    stable_products = [make_product() for _ in range(10)]
    tables = {
        "raw_customers": [make_customer() for _ in range(40)],
        "raw_products": [make_product() for _ in range(30)],
        "product_snapshots": [
            (*choice([make_product(), *stable_products]), choice(snapshot_dates))
            for _ in range(70)
        ],
    }
    for entity, make_row, count in [
        ("orders", make_order, 170),
        ("order_items", make_item, 420),
        ("payments", make_payment, 400),
        ("refunds", make_refund, 130),
    ]:
        rows = [make_row() for _ in range(count)]
        tables[f"raw_{entity}"] = rows + rng.sample(rows, 10)
        incr_rows = [make_row() for _ in range(count // 5)] + rng.sample(rows, 5)
        tables[f"incr_{entity}"] = [
            (*row, choice(load_dates)) for row in incr_rows + rng.sample(incr_rows, 5)
        ]
    return tables


def inject_nulls(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Randomly null out values, even in required columns, except for order and load dates."""
    rng = random.Random(0)
    excluded_columns = ("order_date", "load_date")

    def inject_row_nulls(name: str, row: tuple) -> tuple:
        values = zip(SPECS[name].columns, row, strict=True)
        return tuple(
            v if column in excluded_columns or rng.random() > 0.07 else None
            for column, v in values
        )

    return {
        name: [inject_row_nulls(name, row) for row in rows]
        for name, rows in tables.items()
    }
