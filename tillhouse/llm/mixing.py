"""Weighted source mixing using Pareto order sampling (Rosén, 1997).

Each source is assigned a target word count and is repeated for as many full passes as fit within
that target. The remainder is filled with a fixed-size sample: documents are ranked by the odds of a
uniform draw divided by their inclusion odds, then selected in rank order until the sample is as
close to the required size as whole documents allow.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.draws import DRAW_KEY, uniform
from tillhouse.llm.expressions import split_words
from tillhouse.llm.rows import ROW_KEY, join_decisions, join_lookup, text_hash
from tillhouse.operators.ranking import number_rows
from tillhouse.session import materialize, create_small_df
from tillhouse.sources.staging import ParquetStager, staging

# Weights by source, or a sequence assigned round-robin to sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row in `documents` (doc_id, text, source) the mix includes.

    Document size is measured in words. The budget is `share` of the total word count, allocated to
    sources by weight. Each target is capped at `max_copies` times the source size, and any excess
    is redistributed to the other sources.

    `preference` is an expression over `documents`, such as a quality score, to which the inclusion
    odds are proportional. It defaults to the log of the text length in bytes, which slightly
    favours full documents over stubs. Rows with a null or non-positive preference rank last.

    Returns `doc_id`, `size`, `source_size`, `target` (per source), `taken` (words selected across
    all copies), `copies`, `source` and `text_hash`. Each source is within half a document of its
    target. Random draws hash the seed, ID and text, so results are deterministic regardless of
    partitioning.

    Null is treated as a regular source, and sources missing from `weights` get weight 0. Null texts
    have size 0, and texts without words are never selected. Rows with the same ID, text and source
    are sampled together as one document. Empty input produces an empty result.
    Texts are never truncated, and extra columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share) < 0 or max_copies < 1:
        raise ValueError(
            "give weights and a share of 0 or more, and allow at least one copy"
        )
    if preference is None:
        preference = F.log1p(F.octet_length("text"))
    word_count = F.size(split_words(F.coalesce("text", F.lit("")))).cast("long")
    preference_score = F.nanvl(preference.cast("double"), F.lit(0.0)).alias(
        "preference"
    )
    with staging(documents.sparkSession) as stage:
        doc_stats = stage(
            documents.select(
                preference_score,
                "doc_id",
                text_hash(),
                "source",
                word_count.alias("size"),
            )
        )
        sources = stage(
            _compute_source_targets(
                _compute_source_weights(doc_stats, weights, stage), share, max_copies
            )
        )
        ranked = stage(_with_pareto_rank(_join_sources(doc_stats, sources), seed))
        cutoffs = stage(_compute_rank_cutoffs(ranked, stage))
        sampled = F.coalesce(F.col("rank") <= F.col("cut"), F.lit(False)).cast("long")
        copies = F.when(F.col("size") > 0, F.col("passes") + sampled).otherwise(0)
        return materialize(
            _join_sources(ranked, cutoffs).select(
                "doc_id",
                "size",
                "source_size",
                "target",
                (copies * F.col("size")).alias("taken"),
                copies.alias("copies"),
                "source",
                "text_hash",
            )
        )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `documents` by its copy count in `plan`, preserving all columns."""
    selected = plan.filter("copies > 0").select(*ROW_KEY, "source", "copies").distinct()
    joined, decision_col = join_decisions(documents, materialize(selected), "inner")
    matched = joined.filter(F.col("source").eqNullSafe(F.col(decision_col)["source"]))
    return matched.withColumn(
        decision_col, F.explode(F.sequence(F.lit(1), F.col(decision_col)["copies"]))
    ).drop(decision_col)


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    # Wrap the key in a struct to make the join null-safe.
    join_key = "source_key"
    source_struct = F.struct("source")
    lookup = sources.withColumn(join_key, source_struct).drop("source")
    return join_lookup(
        df.withColumn(join_key, source_struct), lookup, join_key, "left"
    ).drop(join_key)


def _compute_source_weights(
    doc_stats: DataFrame, weights: Weights, stage: ParquetStager
) -> DataFrame:
    """Return one row per source with its word count, row count, mean preference and weight."""
    mean_preference = F.avg(F.when(F.col("preference") > 0, F.col("preference")))
    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.count("*").alias("rows"),
        mean_preference.alias("usual"),
    )
    if isinstance(weights, Mapping):
        weight_rows = ((source, float(weight)) for source, weight in weights.items())
        weights_df = create_small_df(
            doc_stats.sparkSession, weight_rows, "source string, weight double"
        )
        return stage(_join_sources(sources, weights_df).fillna(0.0, "weight"))
    numbered = number_rows(stage(sources), [F.asc_nulls_last("source")], "number")
    weight_array = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", weight_array[F.col("number") % len(weights)]
    ).drop("number")


def _compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget to sources by water-filling.

    Increases the words per unit of weight until sources below their cap absorb the remaining budget.
    """
    weight = F.col("weight")
    capacity = max_copies * F.col("source_size").cast("double")
    level, prev_uncapped_count = 0.0, None
    while True:
        is_capped = weight * level >= capacity
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        level_expr = F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        next_level, uncapped_count = sources.agg(
            level_expr, F.count_if(~is_capped)
        ).first()
        if next_level is None or uncapped_count == prev_uncapped_count:
            return sources.withColumn("target", F.least(weight * level, capacity))
        level = max(level, next_level)
        prev_uncapped_count = uncapped_count


def _with_pareto_rank(doc_stats: DataFrame, seed: int) -> DataFrame:
    """Add the full `passes`, words left to sample (`missing`), and each row's Pareto `rank` and `bin`."""
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = sampling_rate - F.floor(sampling_rate)
    relative_preference = F.greatest(F.try_divide("preference", "usual"), F.lit(1e-6))
    inclusion_odds = (
        fraction / (1 - fraction) * F.nanvl(relative_preference, F.lit(1.0))
    )
    draw = uniform(seed, "mix")
    # With Q = odds(draw) / inclusion_odds, this is Q / (1 + Q), which maps Q monotonically to [0, 1].
    rank = F.coalesce(
        F.try_divide(draw, draw + (1 - draw) * inclusion_odds), F.lit(0.0)
    )
    sampling_cols = {
        "passes": F.floor(sampling_rate),
        "missing": F.col("target") - F.floor(sampling_rate) * F.col("source_size"),
        "rank": rank,
        "bin": F.floor(rank * F.sqrt("rows")),
    }
    return (
        doc_stats.withColumn(DRAW_KEY, F.xxhash64(*ROW_KEY))
        .withColumns(sampling_cols)
        .drop(DRAW_KEY)
    )


def _compute_rank_cutoffs(ranked: DataFrame, stage: ParquetStager) -> DataFrame:
    """Compute each source's cutoff (`cut`), the largest rank included in the sample.

    To avoid sorting an entire source, its n rows are aggregated into about sqrt(n) bins. Only the
    bin in which the cumulative size reaches the sample size is scanned rank by rank.
    """
    eligible = ranked.filter("missing > 0 AND size > 0")
    bins = eligible.groupBy("source", "missing", "bin")
    bins = bins.agg(F.sum("size").alias("size"), F.max("rank").alias("rank"))
    rank_window = Window.partitionBy("source").orderBy("rank")
    preceding_size = F.sum("size").over(rank_window) - F.col("size")
    bins = bins.select(
        "source",
        "size",
        F.col("bin").alias("last_bin"),
        (F.col("missing") - preceding_size).alias("room"),
        F.lag("rank").over(rank_window).alias("reached"),
    )
    cutoff_bins = stage(bins.filter("room > 0 AND room <= size").drop("size"))

    ranks = _join_sources(eligible, cutoff_bins).filter("bin = last_bin")
    ranks = ranks.groupBy("source", "room", "reached", "rank").agg(
        F.sum("size").alias("size")
    )
    fits_budget = preceding_size + F.col("size") / 2 <= F.col("room")
    ranks = ranks.withColumn(
        "cut", F.when(fits_budget, F.col("rank")).otherwise(F.col("reached"))
    )
    return ranks.groupBy("source").agg(F.max("cut").alias("cut"))
