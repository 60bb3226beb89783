"""Data lake table definitions: the layer, file format and schema of each table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition; `columns` maps each column name to its SQL type, in column order."""

    layer: str
    name: str
    columns: Columns
    file_format: str = "parquet"

    @property
    def schema(self) -> str:
        return to_ddl_schema(self.columns)


def to_ddl_schema(columns: Columns) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def _select_columns(columns: Columns, names: str) -> dict[str, str]:
    return {name: columns[name] for name in names.split()}


def _rename_columns(columns: Columns, renames: Mapping[str, str]) -> dict[str, str]:
    return {renames.get(name, name): sql_type for name, sql_type in columns.items()}


# Raw export schema, in file order. Source systems write integers as either 41 or 41.0, so IDs are
# doubles until the silver layer. Dates arrive in several formats, so they are read as strings.
RAW_COLUMNS = {
    "transaction_id": "double",
    "customer_id": "double",
    "full_name": "string",
    "email": "string",
    "phone": "string",
    "address": "string",
    "city": "string",
    "state_name": "string",
    "zipcode": "double",
    "country": "string",
    "age": "double",
    "gender": "string",
    "income": "string",
    "customer_segment": "string",
    "feedback": "string",
    "ratings": "int",
    "txn_date": "string",
    "txn_year": "double",
    "txn_month": "string",
    "txn_time": "string",
    "total_purchases": "int",
    "amount": "double",
    "total_amount": "double",
    "shipping_method": "string",
    "payment_method": "string",
    "order_status": "string",
    "products": "string",
    "product_category": "string",
    "product_brand": "string",
    "product_type": "string",
}
DATED_COLUMNS = RAW_COLUMNS | {"txn_date": "date"}
BRONZE_COLUMNS = DATED_COLUMNS | {
    "ship_date": "date",
    "delivery_date": "date",
    "product_id": "bigint",
}
INTEGER_COLUMNS = {
    "transaction_id": "bigint",
    "customer_id": "bigint",
    "zipcode": "int",
    "age": "int",
    "txn_year": "int",
}
SILVER_COLUMNS = BRONZE_COLUMNS | INTEGER_COLUMNS

# Natural key that identifies a product before product_id is assigned.
PRODUCT_DESCRIPTION_COLUMNS = (
    "products",
    "product_category",
    "product_brand",
    "product_type",
)

# Columns of the three entity tables split from the wide transactions table.
_CUSTOMER_COLUMNS = """customer_id full_name email phone address city state_name zipcode country age gender
    income customer_segment feedback ratings transaction_id product_id"""
_ORDER_COLUMNS = """transaction_id txn_date ship_date delivery_date txn_year txn_month txn_time
    total_purchases amount total_amount shipping_method payment_method order_status product_id
    customer_id"""
_PRODUCT_COLUMNS = """product_id products product_category product_brand product_type customer_id
    transaction_id"""

# Silver column name -> name in the wide gold table.
GOLD_RENAMES = {
    "transaction_id": "order_id",
    "full_name": "customer_name",
    "txn_date": "order_date",
    "txn_year": "order_year",
    "txn_month": "order_month",
    "txn_time": "order_time",
    "total_purchases": "order_total_purchases",
    "amount": "order_amount",
    "total_amount": "order_total_amount",
    "products": "product_name",
}
# Column name in the wide gold table -> name in the order, customer and product tables.
STAR_RENAMES = {
    "email": "customer_email",
    "phone": "customer_phone",
    "order_amount": "price",
}


def _star_columns(names: str) -> dict[str, str]:
    return _rename_columns(
        _rename_columns(_select_columns(SILVER_COLUMNS, names), GOLD_RENAMES),
        STAR_RENAMES,
    )


LINE_KEY = {"file_name": "string", "line_no": "bigint"}
LANDING_LINES = Table("landing", "landing_lines", LINE_KEY | {"line_text": "string"})

RAW_TRANSACTIONS = Table("raw", "raw_transactions", RAW_COLUMNS)
# The same table as written by the CSV load, with each record's source file and line number.
RAW_RECORDS = Table("raw", "raw_transactions", LINE_KEY | RAW_COLUMNS)
QUARANTINE = Table(
    "raw", "quarantine", LINE_KEY | {"line_text": "string", "reason": "string"}
)

BRONZE_TRANSACTIONS = Table("bronze", "bronze_transactions", BRONZE_COLUMNS, "csv")
# The same table as written by the bronze build; row_index increases in arrival order.
BRONZE_RECORDS = Table(
    "bronze", "bronze_transactions", BRONZE_COLUMNS | {"row_index": "bigint"}, "csv"
)
BRONZE_CUSTOMERS = Table(
    "bronze",
    "bronze_customers",
    _select_columns(BRONZE_COLUMNS, _CUSTOMER_COLUMNS),
    "csv",
)
BRONZE_ORDERS = Table(
    "bronze", "bronze_orders", _select_columns(BRONZE_COLUMNS, _ORDER_COLUMNS), "csv"
)
BRONZE_PRODUCTS = Table(
    "bronze",
    "bronze_products",
    _select_columns(BRONZE_COLUMNS, _PRODUCT_COLUMNS),
    "csv",
)
BRONZE_SPLITS = (BRONZE_CUSTOMERS, BRONZE_ORDERS, BRONZE_PRODUCTS)

SILVER_TRANSACTIONS = Table(
    "silver", "silver_transactions", {"row_index": "bigint"} | SILVER_COLUMNS, "csv"
)
SILVER_CUSTOMERS = Table(
    "silver",
    "silver_customers",
    _select_columns(SILVER_COLUMNS, _CUSTOMER_COLUMNS) | {"birth_year": "int"},
    "csv",
)
SILVER_ORDERS = Table(
    "silver", "silver_orders", _select_columns(SILVER_COLUMNS, _ORDER_COLUMNS), "csv"
)
SILVER_PRODUCTS = Table(
    "silver",
    "silver_products",
    _select_columns(SILVER_COLUMNS, _PRODUCT_COLUMNS),
    "csv",
)

GOLD_TRANSACTIONS = Table(
    "gold", "gold_transactions", _rename_columns(SILVER_COLUMNS, GOLD_RENAMES)
)
GOLD_ORDERS = Table("gold", "gold_orders", _star_columns(_ORDER_COLUMNS))
GOLD_CUSTOMERS = Table("gold", "gold_customers", _star_columns(_CUSTOMER_COLUMNS))
GOLD_PRODUCTS = Table("gold", "gold_products", _star_columns(_PRODUCT_COLUMNS))
GOLD_TABLES = (GOLD_TRANSACTIONS, GOLD_ORDERS, GOLD_CUSTOMERS, GOLD_PRODUCTS)
