"""Tests for the command-line interface."""

import json
from datetime import date

import pyarrow.parquet as pq

from tests.support import write_table
from tillhouse.cli import build_parser, main
from tillhouse.tables import GOLD_CUSTOMERS, GOLD_ORDERS, RAW_TRANSACTIONS


def test_option_types_are_inferred_from_defaults():
    command = "segment_new_customers in out --cutoff 2024-06-01 --clusters 5 --refit"
    options = build_parser().parse_args(command.split())
    assert (options.cutoff, options.clusters, options.refit) == (
        date(2024, 6, 1),
        5,
        True,
    )
    assert build_parser().parse_args("layer_files in --layers a b".split()).layers == [
        "a",
        "b",
    ]


def test_result_is_printed_or_written_to_parquet(spark, source, target, capsys):
    write_table(
        source,
        GOLD_CUSTOMERS,
        [{"customer_id": 1}, {"customer_id": 2, "country": "Peru"}],
    )
    main(["usa_customers", source])
    assert "Tamsin Orvel" in capsys.readouterr().out
    main(["usa_customers", source, "--country", "Peru", "--parquet", target])
    assert pq.read_table(target)["customer_id"].to_pylist() == [2]


def test_status_reports_on_tables_written_by_job(spark, source, target, capsys):
    write_table(source, RAW_TRANSACTIONS, [{}] * 10)
    main(["augment_year", source, target, "--growth", "0.5", "--show", "0"])
    main(["status", target, "bronze", "augmented_transactions"])
    status = json.loads(capsys.readouterr().out)
    assert (
        status["report"]["rows"],
        len(status["paths"]),
        status["unused_folders"],
    ) == (15, 1, [])


def test_sql_command_queries_available_gold_tables(spark, source, capsys):
    write_table(source, GOLD_ORDERS, [{"order_id": 1}, {"order_id": 2}])
    main(
        ["sql", source, "SELECT sum(order_total_amount) AS money FROM gold_orders_view"]
    )
    assert "42.0" in capsys.readouterr().out
