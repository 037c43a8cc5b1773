"""Explicit schemas for all input tables. Schemas are never inferred from the data."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillbook.functions.money import MONEY

TEXT = StringType()
DATE = DateType()
INTEGER = LongType()


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has a different data type."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, description, typed columns in file order, and required columns."""

    name: str
    description: str
    columns: dict[str, DataType]
    required: tuple[str, ...]

    @property
    def id_column(self) -> str:
        """The record ID column. The source does not enforce uniqueness."""
        return next(iter(self.columns))

    @property
    def entity(self) -> str:
        """The table name without its layer prefix, as used in export file names."""
        return self.name.split("_", 1)[1]

    @property
    def schema(self) -> StructType:
        """The Spark schema. File readers ignore NOT NULL, so the loaders check ``required``."""
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    def dated(self, name: str, description: str, date_column: str) -> "TableSpec":
        """Return a new spec with the same columns plus a required date column at the end."""
        return replace(
            self,
            name=name,
            description=description,
            columns={**self.columns, date_column: DATE},
            required=(*self.required, date_column),
        )

    def check(self, actual: StructType) -> None:
        """Raise :class:`SchemaMismatch` if ``actual`` has missing columns or mismatched types."""
        actual_types = {field.name: field.dataType.simpleString() for field in actual}
        errors = [
            f"{name} should be {dtype.simpleString()} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype.simpleString()
        ]
        if errors:
            raise SchemaMismatch(f"{self.name}: {'; '.join(errors)}")


# The Portuguese descriptions are displayed in the catalog for the raw tables.
CUSTOMERS = TableSpec(
    "raw_customers",
    "Cadastro de clientes - carga bruta do CSV customers_1.csv",
    {"customer_id": TEXT, "customer_name": TEXT, "signup_date": DATE, "country": TEXT},
    required=("customer_id",),
)
PRODUCTS = TableSpec(
    "raw_products",
    "Catálogo de produtos - carga bruta do CSV products_1.csv",
    {"product_id": TEXT, "product_name": TEXT, "category": TEXT, "list_price": MONEY},
    required=("product_id",),
)
ORDERS = TableSpec(
    "raw_orders",
    "Pedidos - carga bruta do CSV orders_1.csv",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_date": DATE,
        "status": TEXT,
        "canceled_at": DATE,
    },
    required=("order_id", "customer_id", "order_date"),
)
ORDER_ITEMS = TableSpec(
    "raw_order_items",
    "Itens dos pedidos - carga bruta do CSV order_items_1.csv",
    {
        "order_item_id": TEXT,
        "order_id": TEXT,
        "product_id": TEXT,
        "quantity": INTEGER,
        "unit_price": MONEY,
    },
    required=("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
)
PAYMENTS = TableSpec(
    "raw_payments",
    "Pagamentos - carga bruta do CSV payments_1.csv",
    {
        "payment_id": TEXT,
        "order_id": TEXT,
        "payment_date": DATE,
        "payment_method": TEXT,
        "payment_status": TEXT,
        "amount": MONEY,
    },
    required=("payment_id", "order_id"),
)
REFUNDS = TableSpec(
    "raw_refunds",
    "Reembolsos - carga bruta do CSV refunds_1.csv",
    {
        "refund_id": TEXT,
        "order_id": TEXT,
        "refund_date": DATE,
        "amount": MONEY,
        "reason": TEXT,
    },
    required=("refund_id", "order_id"),
)

# In load order: each table comes after the tables it references.
RAW_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, REFUNDS)

# Maps each transactional table to its incremental table of inserted and updated rows.
INCREMENTAL_LOADS = {
    spec: spec.dated(f"incr_{spec.entity}", f"Later loads of {spec.name}.", "load_date")
    for spec in (ORDERS, ORDER_ITEMS, PAYMENTS, REFUNDS)
}

PRODUCT_SNAPSHOTS = PRODUCTS.dated(
    "product_snapshots", "Earlier catalogs.", "snapshot_date"
)
