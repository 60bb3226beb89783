"""Run the end-to-end pipeline: raw to bronze to silver to gold to reports."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import join_dimensions
from tillhouse.plans.bronze.build import bronze_build
from tillhouse.plans.bronze.synthetic import SyntheticYear
from tillhouse.plans.forecast.trends import monthly_sales_forecast
from tillhouse.plans.gold.daily import mark_lines_loaded
from tillhouse.plans.gold.publishing import gold_csv_export
from tillhouse.plans.gold.star import gold_star_build
from tillhouse.plans.landing.ingest import land_csv_files, raw_csv_ingest
from tillhouse.plans.reports.sales import sales_report_pack
from tillhouse.plans.segments.clusters import customer_segmentation
from tillhouse.plans.silver.build import AS_OF_YEAR, silver_build
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.sources.lake import Lake
from tillhouse.sources.manifest import list_files
from tillhouse.tables import (
    BRONZE_TRANSACTIONS,
    GOLD_ORDERS,
    GOLD_PRODUCTS,
    GOLD_TRANSACTIONS,
    LANDING_LINES,
    RAW_TRANSACTIONS,
    SILVER_TRANSACTIONS,
    Table,
)

log = logging.getLogger(__name__)

LAYER_COUNTS = Table(
    "reports",
    "layer_counts",
    {
        "layer": "string",
        "rows_read": "bigint",
        "rows_added": "bigint",
        "rows_dropped": "bigint",
        "rows_written": "bigint",
    },
)

_ORDER_SUMMARY_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "order_year",
    "order_total_purchases",
    "price",
    "order_total_amount",
)


class Run:
    """Track completed steps with marker files in `<root>/runs/<number>-<digest of settings>`.

    Resumes the lake's latest run if it is incomplete and has the same settings.
    Otherwise starts a new run.
    """

    def __init__(self, lake: Lake, settings: dict[str, Any]):
        self._files = lake.files
        settings_json = json.dumps(settings, sort_keys=True)
        digest = hashlib.sha256(settings_json.encode()).hexdigest()[:16]
        latest_run_dir = max(lake.files.glob(f"{lake.root}/runs/*-*"), default="0-")
        run_number, latest_digest = latest_run_dir.rpartition("/")[2].split("-")
        if latest_digest == digest and not lake.files.exists(
            f"{latest_run_dir}/finished"
        ):
            self._folder = latest_run_dir
        else:
            self._folder = f"{lake.root}/runs/{int(run_number) + 1:08d}-{digest}"
            self._files.create(f"{self._folder}/settings.json", settings_json)

    def step(self, name: str, action: Callable[[], Any]) -> None:
        marker = f"{self._folder}/{name}.done"
        if self._files.exists(marker):
            log.info("step %s is already finished", name)
            return
        action()
        self._files.create(marker)

    def finish(self) -> None:
        self._files.create(f"{self._folder}/finished")


def lake_full_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    seed: int = 1,
    as_of_year: int = AS_OF_YEAR,
    year: SyntheticYear = SyntheticYear(),
    fresh_order_ids: bool = False,
    id_per_product: bool = False,
) -> DataFrame:
    """Build every layer under `target` from the raw table in `source`, and return the gold orders.

    Each layer reads the previous layer's persisted output. Gold feeds the nine sales reports, the
    forecast, the segmentation and the CSV export. Per-layer row counts are also written.
    Rerunning after an interruption skips completed steps. A new run starts if the raw data or
    settings changed, or if the last run finished. The last two options go to `bronze_build`.
    """
    origin = Lake(spark, source)
    lake = Lake(spark, target)
    root = lake.root
    bronze_options = {
        "seed": seed,
        "fresh_order_ids": fresh_order_ids,
        "id_per_product": id_per_product,
    }
    settings = {
        "raw": _fingerprint_raw_files(origin),
        "as_of_year": as_of_year,
        "year": asdict(year),
    }
    run = Run(lake, settings | bronze_options)

    run.step(
        "bronze",
        partial(bronze_build, spark, source, root, year=year, **bronze_options),
    )
    run.step("silver", partial(silver_build, spark, root, root, as_of_year=as_of_year))
    run.step("gold", partial(gold_star_build, spark, root, root, replace=True))
    output_steps = {
        "segmentation": partial(customer_segmentation, spark, root, root),
        "sales_reports": partial(_store_report, lake, sales_report_pack),
        "forecast": partial(_store_report, lake, monthly_sales_forecast),
        "export": partial(gold_csv_export, spark, root, root),
        "layer_counts": partial(_store_layer_counts, origin, lake),
    }
    run_concurrently(
        spark,
        [partial(run.step, name, action) for name, action in output_steps.items()],
    )
    run.finish()
    return lake.read(GOLD_ORDERS).select(*_ORDER_SUMMARY_COLUMNS)


def lake_run_from_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    seed: int = 1,
    as_of_year: int = AS_OF_YEAR,
    year: SyntheticYear = SyntheticYear(),
) -> DataFrame:
    """Build the lake under `target` from the CSV files in `source` and any previously landed files.

    Lands and ingests the files, then runs `lake_full_run`. The synthetic year gets new order ids
    so that deduplication keeps it in gold, and each product gets a single id. The output is
    deterministic for the same lines and seed. Returns the gold orders joined with their products.
    """
    lake = Lake(spark, target)
    root = lake.root
    land_csv_files(spark, source, root)
    raw_csv_ingest(spark, root, root)
    options = {"seed": seed, "as_of_year": as_of_year, "year": year}
    lake_full_run(
        spark, root, root, fresh_order_ids=True, id_per_product=True, **options
    )
    mark_lines_loaded(lake, lake.read(LANDING_LINES))

    orders = lake.read(GOLD_ORDERS).select(
        *_ORDER_SUMMARY_COLUMNS, "order_status", "product_id"
    )
    products = lake.read(GOLD_PRODUCTS).drop("customer_id", "order_id")
    enriched_orders = join_dimensions(orders, product_id=products)
    return enriched_orders.select(
        *_ORDER_SUMMARY_COLUMNS, "order_status", *products.columns
    )


def _fingerprint_raw_files(origin: Lake) -> list[int]:
    """Return a fingerprint that changes when any raw table file is added, removed or rewritten."""
    if not (paths := origin.paths(RAW_TRANSACTIONS)):
        raise FileNotFoundError(f"{origin.root} has no table {RAW_TRANSACTIONS.name}")
    files = list_files(origin.spark, paths)
    return list(files.selectExpr("count(*)", "bit_xor(xxhash64(*))").first())


def _store_report(lake: Lake, job: Callable[[SparkSession, str], DataFrame]) -> None:
    report = job(lake.spark, lake.root)
    lake.replace(Table("reports", job.__name__, dict(report.dtypes)), report)


def _store_layer_counts(origin: Lake, lake: Lake) -> None:
    """Write wide table row counts per layer. Bronze only adds rows; later layers only drop them."""
    rows_in = origin.read(RAW_TRANSACTIONS).count()
    counts = []
    for table in (BRONZE_TRANSACTIONS, SILVER_TRANSACTIONS, GOLD_TRANSACTIONS):
        rows_out = lake.report(table)["rows"]
        counts.append(
            (
                table.layer,
                rows_in,
                max(rows_out - rows_in, 0),
                max(rows_in - rows_out, 0),
                rows_out,
            )
        )
        log.info("%s: %d rows read, %d added, %d dropped, %d written", *counts[-1])
        rows_in = rows_out
    lake.replace(LAYER_COUNTS, create_small_df(lake.spark, counts, LAYER_COUNTS.schema))
