"""Build a training mix from a raw corpus in five stages.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py SOURCE TARGET

SOURCE contains `documents.parquet` and `benchmark.parquet`. Each stage takes the session, the
previous stage's output and the source directory, and returns documents with the same columns.
Every stage processes texts without truncation, passes extra columns through regardless of their
names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.language_id import filter_by_language
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.mixing import apply_mix, plan_mix
from tillhouse.llm.queries import SOURCE_WEIGHTS, fit_corpus_language_model, read_table
from tillhouse.session import build_session, new_scratch_path
from tillhouse.sources.staging import ParquetStager, staging


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the corpus's language labels and drop texts in unknown languages.

    Null texts and texts without letters are dropped, as are all rows if the corpus has no labels.
    Documents with a null label or id are classified normally. Duplicate rows get the same result.
    """
    return filter_by_language(docs, fit_corpus_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates of earlier lines, and documents that consist only of such lines.

    `n_chars` is recomputed, and is null for a null text. Texts without words and rows with a null
    id are unchanged. Rows with the same id and text count as one document and get the same result.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Null ids sort last, and duplicate rows are reduced to one. All texts without words are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text.

    Texts without words are kept. Rows with null or duplicate ids are evaluated on their own text.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that the sources reach their target weights.

    The null source sorts last, and texts without words are excluded. Duplicate rows are sampled
    the same number of times.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mixed corpus, materializing each stage in shared storage for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_transform) = STAGES
    with staging(spark) as stager:
        for _, transform in filter_stages:
            docs = stager(transform(spark, docs, sf_dir))
        return ParquetStager(new_scratch_path(spark))(
            final_transform(spark, docs, sf_dir)
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into a training mix."
    )
    parser.add_argument(
        "source", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.target)
