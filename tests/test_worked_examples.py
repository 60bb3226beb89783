"""Tests for reports, forecasts and audits on a small dataset with hand-calculated results."""

import math
from datetime import date

import pytest

from tests.support import assert_same_rows, records, write_table
from tillhouse.jobs import discover_jobs
from tillhouse.tables import (
    GOLD_CUSTOMERS,
    GOLD_ORDERS,
    GOLD_PRODUCTS,
    GOLD_TRANSACTIONS,
    SILVER_TRANSACTIONS,
)

JAN = date(2024, 1, 9)
FEB = date(2024, 2, 9)
MAY = date(2024, 5, 9)

# Monthly sales are 10, 40 and 40; March and April have no orders and get no month index.
# The regression line is y = 15 + 15x, with residuals of -5, 10 and -5.
ORDER_FIELDS = """order_id customer_id product_id order_date order_month order_total_purchases
    order_total_amount payment_method"""
ORDERS = [
    (1, 1, 10, JAN, "January", 2, 30.0, "Cash"),
    (2, 1, 10, JAN, "January", -1, -20.0, "CASH"),
    (3, 2, 10, FEB, "February", 4, 40.0, "Cash"),
    (4, 2, 20, MAY, "May", None, 40.0, None),
    (5, 9, 99, MAY, "May", 6, math.nan, "Cash"),
]
CUSTOMER_FIELDS = "customer_id city customer_segment order_id product_id"
CUSTOMERS = [
    (1, "Ash", "New", 1, 10),
    (2, None, "New", 4, 20),
    (3, "Elm", "Premium", 77, None),
]
PRODUCT_FIELDS = (
    "product_id product_category product_brand product_type order_id customer_id"
)
PRODUCTS = [(10, "Home", "Acme", "Lamp", 1, 1), (20, "Toys", "Acme", "Kite", 4, 2)]
SILVER_FIELDS = (
    "row_index transaction_id customer_id txn_date txn_year total_amount products"
)
SILVER = [
    (0, 1, 7, FEB, 2025, 12.0, "Urn"),
    (1, 1, 8, JAN, 2024, 10.0, "Pot"),
    (2, 1, 8, JAN, 2024, 10.0, "Pot"),
    (3, None, None, None, 2024, 5.0, "Pot"),
]

ERROR = math.sqrt(50)
EXPECTED = {
    "revenue_by_category": [("Home", 5, 50.0), ("Toys", None, 40.0)],
    "revenue_by_city": [("Ash", 1, 10.0), (None, 4, 80.0)],
    "revenue_by_segment": [("New", 5, 90.0)],
    "sales_by_brand": [("Acme", 5, 90.0)],
    "sales_by_month_name": [
        ("January", 1, 10.0),
        ("February", 4, 40.0),
        ("May", 6, 40.0),
    ],
    "payment_method_usage": [("Cash", 3), ("CASH", 1), (None, 1)],
    "orders_by_product_type": [("Lamp", 3), ("Kite", 1)],
    "avg_purchase_per_customer": [(1, 0.5), (2, 4.0), (9, 6.0)],
    "avg_purchase_by_type": [("Lamp", 5 / 3), ("Kite", None)],
    "top_cities": [(1, None, 4), (2, "Ash", 1)],
    "top_avg_customers": [(1, 9, 6.0), (2, 2, 4.0), (3, 1, 0.5)],
    "monthly_sales_forecast": [
        ("2024-01", 0, 10.0, 15.0, -5.0, "down", 15.0, ERROR),
        ("2024-02", 1, 40.0, 30.0, 10.0, "up", 15.0, ERROR),
        ("2024-05", 2, 40.0, 45.0, -5.0, "down", 15.0, ERROR),
    ],
    "sales_forecast_ahead": [
        (f"{2024 + (5 + n) // 12}-{(5 + n) % 12 + 1:02}", 3 + n, 60.0 + 15 * n)
        for n in range(12)
    ],
    "sales_trend_by_category": [
        ("Home", 2, 30.0, 10.0, 0.0),
        ("Toys", 1, 0.0, 40.0, 0.0),
    ],
    "transaction_key_audit": [(1, 3, 2, 2, JAN, FEB), (None, 1, 1, 0, None, None)],
    "product_id_collisions": [(10_000, 2, 4, 1)],
    "dedupe_loss_by_year": [
        (2024, 3, 1, 1, 1, 25.0, 10.0),
        (2025, 1, 0, 0, 1, 12.0, 0.0),
    ],
    "star_integrity_check": [
        ("gold_orders", "customer_id", "gold_customers", 5, 0, 1),
        ("gold_orders", "product_id", "gold_products", 5, 0, 1),
        ("gold_customers", "customer_id", "gold_orders", 3, 0, 1),
        ("gold_customers", "order_id", "gold_orders", 3, 0, 1),
        ("gold_customers", "product_id", "gold_products", 3, 1, 0),
        ("gold_products", "product_id", "gold_orders", 2, 0, 0),
        ("gold_products", "order_id", "gold_orders", 2, 0, 0),
        ("gold_products", "customer_id", "gold_customers", 2, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    lake_root = str(tmp_path_factory.mktemp("worked"))
    for table, fields, rows in [
        (GOLD_ORDERS, ORDER_FIELDS, ORDERS),
        (GOLD_TRANSACTIONS, ORDER_FIELDS, ORDERS),
        (GOLD_CUSTOMERS, CUSTOMER_FIELDS, CUSTOMERS),
        (GOLD_PRODUCTS, PRODUCT_FIELDS, PRODUCTS),
        (SILVER_TRANSACTIONS, SILVER_FIELDS, SILVER),
    ]:
        write_table(lake_root, table, [dict(zip(fields.split(), row)) for row in rows])
    return lake_root


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_calculated_results(spark, worked, name):
    result_df = discover_jobs()[name](spark, worked)
    expected = [
        dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[name]
    ]
    assert_same_rows(records(result_df), expected)
