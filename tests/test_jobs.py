"""Tests for behavior common to all jobs."""

from pathlib import Path

import pytest

import tillhouse
from tillhouse.cli import build_parser
from tillhouse.jobs import discover_jobs

# Jobs that use random sampling or ML. Jobs with reference SQL cover empty input in their SQL tests.
OPEN_ENDED = [
    "augment_year",
    "augment_year_fresh_keys",
    "ship_and_delivery_dates",
    "product_ids_per_product",
    "lake_full_run",
    "segment_profiles",
    "segment_separation",
    "sales_by_learned_segment",
    "segment_new_customers",
    "segments_from_business_labels",
    "segment_count_sweep",
    "stream_bronze_to_gold",
]


@pytest.mark.parametrize("name", OPEN_ENDED)
def test_empty_input_returns_empty_result(spark, empty, name):
    assert discover_jobs()[name](spark, empty).isEmpty()


def test_every_job_is_documented_in_help_and_readme():
    readme = (Path(tillhouse.__file__).parents[1] / "README.md").read_text(
        encoding="utf-8"
    )
    usage = build_parser().format_help()
    assert [
        name
        for name in discover_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []
