"""Inspect source CSV values before type casting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.missing import is_missing_text
from tillhouse.functions.numbers import PLAIN_NUMBER
from tillhouse.plans.landing.records import FIELD_EXPRS, parse_well_formed_records
from tillhouse.sources.lake import Lake
from tillhouse.tables import BRONZE_CUSTOMERS, LANDING_LINES, LINE_KEY, RAW_COLUMNS

# Up to 18 digits always fit a bigint.
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_VALUE_KINDS = ("missing", "integer", "decimal", "text")


def csv_type_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer each CSV field's type from all well-formed records, with counts per value kind.

    A field is a 'string' if any value is non-numeric text, otherwise a 'double' if any value is
    a decimal. Dates remain strings.
    """
    records = parse_well_formed_records(Lake(spark, source).read(LANDING_LINES))
    text = F.col("text")
    # Most text values start with a letter, which sorts after the digits, so they skip the regex.
    sorts_after_digits = text >= ":"
    kind = (
        F.when(F.expr(is_missing_text("text")), _VALUE_KINDS.index("missing"))
        .when(
            sorts_after_digits | ~text.rlike(PLAIN_NUMBER), _VALUE_KINDS.index("text")
        )
        .when(text.rlike(_INTEGER_PATTERN), _VALUE_KINDS.index("integer"))
        .otherwise(_VALUE_KINDS.index("decimal"))
    )
    classified = records.selectExpr("posexplode(fields) AS (pos, text)").select(
        "pos", kind.alias("kind")
    )
    field_positions = spark.range(len(RAW_COLUMNS), numPartitions=1).selectExpr(
        "int(id) AS pos"
    )
    counts = (
        classified.unionByName(field_positions, allowMissingColumns=True)
        .groupBy(F.expr("pos + 1 AS field_no"))
        .agg(
            *(
                F.expr(f"count_if(kind = {i}) AS {name}_count")
                for i, name in enumerate(_VALUE_KINDS)
            )
        )
    )
    inferred = """CASE WHEN text_count > 0 OR integer_count + decimal_count = 0 THEN 'string'
                       WHEN decimal_count > 0 THEN 'double'
                       ELSE 'bigint' END"""
    return counts.withColumn("inferred_type", F.expr(inferred)).orderBy("field_no")


def customer_csv_as_text(spark: SparkSession, source: str) -> DataFrame:
    """Return customer fields of well-formed records as strings; only empty strings become null."""
    records = parse_well_formed_records(Lake(spark, source).read(LANDING_LINES))
    columns = [name for name in RAW_COLUMNS if name in BRONZE_CUSTOMERS.columns]
    return records.selectExpr(
        *LINE_KEY, *(f"nullif({FIELD_EXPRS[c]}, '') AS {c}" for c in columns)
    )
