"""Near-duplicate line removal using an exact set-similarity join.

Implements PPJoin (Xiao et al., 2008) using only DataFrame functions. Each line is represented as a
set of words in ascending frequency order. Two similar lines must share a word in their prefixes, so
only the prefixes are joined. Length, positional and 256-bit bitmap filters prune most pairs within
the join, and the remaining candidates are verified by Jaccard similarity on their full word sets.

Two steps avoid pairwise comparison of large groups. Identical sets are first deduplicated with an
aggregation. Lines in hot buckets of near-duplicates are then compared with bucket representatives,
and confirmed duplicates are excluded from the probe side of the join. As in any exact prefix join,
lines containing only common words still produce many pairs for the filters to evaluate.

Words are compared by 64-bit hashes, and sets by 128-bit digests.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import evaluate_once
from tillhouse.llm.rows import ROW_KEY, join_decisions, with_join_hint, with_text
from tillhouse.session import cached, materialize, settings, get_shuffle_partitions
from tillhouse.sources.staging import ParquetStager, staging

# A token is an int with the word's frequency level in the high bits and this many hash bits below.
# Token collisions only add candidate pairs, which are verified as usual.
_HASH_BITS = 25
_MAX_FREQUENCY_LEVEL = 2 ** (31 - _HASH_BITS) - 1
# Number of words per line converted to tokens by generated code, and the batch size. Any remaining
# words go through a lambda, which is interpreted.
_COMPILED_WORDS, _RUN = 96, 8
# Frequency levels per doubling of the count.
_LEVELS_PER_OCTAVE = 2
# Buckets with at least this many lines are compared with their representatives before the main join.
_HOT_BUCKET_THRESHOLD = 16
# The prefix join runs in this many passes, each over a subset of the tokens, to limit disk usage.
_NUM_PASSES = 4
# A token is salted across tasks only if it occurs in more than this many lines.
_HOT_LINES = 2**22
# Upper bound on words per line, given that a text is smaller than 2 GB.
_MAX_WORDS = 2**30 - 1
_SPARK_CONF = {
    # Every step is staged, so its shuffle files are not needed downstream.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep each batch of word sets small enough to fit in the CPU cache.
    "spark.sql.inMemoryColumnarStorage.batchSize": "1000",
    # The legacy format writes non-null array elements as plain values, not one group per element.
    "spark.sql.parquet.writeLegacyFormat": "true",
    # Staged data is mostly hashes, which compress poorly.
    "spark.sql.parquet.compression.codec": "uncompressed",
    # Whole-stage codegen is required to pass the frequency table between operators without copying.
    "spark.sql.codegen.wholeStage": "true",
}

# Identifies and orders lines: the line with the smaller key is the earlier one.
_LINE_KEY = (*ROW_KEY, "line_no")
_DIGEST_COLUMNS = ("digest_1", "digest_2")
# The bitmap signature as 64-bit columns. One column alone cannot distinguish 100-word lines.
_BITMAP_COLUMNS = ("bits_1", "bits_2", "bits_3", "bits_4")
# A posting's role in the self-join: probe side only, both sides, or index side only.
_PROBES, _BOTH, _WAITS = range(3)


def drop_repeated_lines(
    documents: DataFrame,
    percent: int = 75,
    slot_bits: int = 20,
    keep_emptied: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the lines reported by `find_repeated_lines` from `documents` (doc_id, text).

    All columns are preserved. Documents that lose all their words are dropped unless `keep_emptied`
    is set. Texts with no removed lines, including nulls, are unchanged. If given, `count_as` names
    an output column for the number of lines removed.
    """
    joined, decision_col = join_decisions(
        documents, find_repeated_lines(documents, percent, slot_bits), "left"
    )
    removed_line_nos = F.col(decision_col)["line_nos"]

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_line_nos
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = F.when(removed_line_nos.isNull(), F.col("text")).otherwise(
        evaluate_once(_split_lines(), rebuild_text)
    )
    joined = _with_column_barrier(joined, "text", text)
    if not keep_emptied:
        joined = joined.filter(removed_line_nos.isNull() | F.col("text").rlike(r"\S"))
    if count_as:
        joined = joined.withColumn(
            count_as, F.size(F.coalesce(removed_line_nos, F.array())).cast("long")
        )
    return joined.drop(decision_col)


def find_repeated_lines(
    documents: DataFrame, percent: int = 75, slot_bits: int = 20
) -> DataFrame:
    """Find lines in `documents` (doc_id, text) at least `percent`% similar to an earlier line.

    Texts are split into lines on line feeds, and lines into lowercased words on ASCII whitespace.
    Lines are ordered by document ID, then line number. An earlier line counts as a match even if
    it is itself a duplicate. The metric is Jaccard similarity of word sets, so the default allows
    one changed word in seven. Word frequencies are stored in a table of 2**`slot_bits` bytes, whose
    size affects only performance.

    Returns one row per document with duplicate lines: `doc_id`, `text_hash` and the sorted,
    zero-based `line_nos`.

    Blank lines, null texts and rows with a null ID are excluded from matching. Rows with the same
    ID are ordered by `text_hash`; rows with the same ID and text are treated as one document.
    Empty input produces an empty result. Texts and lines are never truncated, and extra columns
    are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    with settings(documents.sparkSession, _SPARK_CONF), staging(
        documents.sparkSession
    ) as stage:
        # The word sets are as large as the corpus, so unpersist them once the signatures are staged.
        with cached(
            _extract_line_word_sets(texts), StorageLevel.DISK_ONLY
        ) as word_sets:
            signatures = stage(
                _compute_signatures(
                    word_sets,
                    percent,
                    _compute_frequency_levels(word_sets, slot_bits, stage),
                    slot_bits,
                )
            )
        distinct, exact_duplicates = _deduplicate_sets(signatures, stage)
        # If adding one word puts a set below the threshold, it can only match exact duplicates.
        distinct = distinct.filter(f"100L * size >= {percent}L * (size + 1)")

        def confirm_duplicates(pairs: DataFrame) -> DataFrame:
            return stage(_verify(stage(pairs), signatures, texts, percent, stage))

        bucket_duplicates = confirm_duplicates(
            _pair_with_bucket_representatives(distinct, stage)
        )
        prefix_duplicates = confirm_duplicates(
            _find_candidate_pairs(
                distinct, bucket_duplicates, percent, signatures.count(), stage
            )
        )
        near_duplicates = bucket_duplicates.union(prefix_duplicates).drop("line")
        by_document = exact_duplicates.unionByName(near_duplicates).groupBy(*ROW_KEY)
        line_nos = F.sort_array(F.collect_set("line_no")).alias("line_nos")
        return materialize(by_document.agg(line_nos))


def _split_lines() -> Column:
    return F.split("text", "\n")


def _extract_line_word_sets(texts: DataFrame) -> DataFrame:
    """Return the line key and `words` set for each non-blank line."""
    keyed = _with_column_barrier(texts, "text_hash", F.xxhash64("text"))
    lines = keyed.select(
        *ROW_KEY, F.posexplode(_split_lines()).alias("line_no", "words")
    )
    return _to_word_sets(lines).filter(F.size("words") > 0)


def _to_word_sets(lines: DataFrame) -> DataFrame:
    """Replace the text in `words` with an array of distinct word hashes."""
    lowercased = _with_column_barrier(lines, "words", F.lower("words"))
    # Few lines contain whitespace other than spaces, and splitting on a literal character is faster.
    has_other_whitespace = reduce(
        operator.or_, (F.col("words").contains(char) for char in "\r\t\v\f")
    )
    normalized = F.when(
        has_other_whitespace, F.regexp_replace("words", r"\s", " ")
    ).otherwise(F.col("words"))
    hashes = F.transform(F.split("words", " "), lambda word: F.xxhash64(word))
    hashed = _with_column_barrier(lowercased, "words", normalized).withColumn(
        "words", hashes
    )
    # Drop empty words while deduplicating the hashes, to avoid copying an array of strings.
    return _with_column_barrier(
        hashed, "words", F.array_except("words", F.array(F.xxhash64(F.lit(""))))
    )


def _with_column_barrier(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Set a column behind an optimizer barrier, so it uses codegen and is evaluated once per row.

    Spark would inline a plain projection at each use, and interpret it inside a lambda.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def _compute_frequency_levels(
    word_sets: DataFrame, slot_bits: int, stage: ParquetStager
) -> DataFrame:
    """Return a single row with an array of log-scaled line counts, indexed by word hash slot."""
    spark = word_sets.sparkSession
    # Each task emits counts for most slots regardless of input size, so fewer tasks shuffle less.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark) // 8
    )
    # Add one to every slot's count so that the array has no gaps.
    all_slots = spark.range(2**slot_bits, numPartitions=1).select(F.array("id"))
    words = word_sets.select("words").coalesce(num_partitions).union(all_slots)
    words = words.select(F.explode("words").alias("id"))
    slot_counts = words.groupBy(
        F.col("id").bitwiseAND(2**slot_bits - 1).alias("id")
    ).count()
    level = F.least(
        F.floor(_LEVELS_PER_OCTAVE * F.log2("count")), F.lit(_MAX_FREQUENCY_LEVEL)
    )
    sorted_entries = F.sort_array(F.collect_list(F.col("id") * 128 + level))
    levels = F.transform(sorted_entries, lambda entry: (entry % 128).cast("byte"))
    # Size Spark's fast aggregation hash map to fit every slot, avoiding the slower fallback map.
    hash_map_conf = {
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(max(slot_bits, 16))
    }
    with settings(spark, hash_map_conf):
        return stage(slot_counts.agg(levels.alias("levels")))


def _compute_signatures(
    word_sets: DataFrame, percent: int, levels: DataFrame, slot_bits: int
) -> DataFrame:
    """Assign each line an ID and compute its digest, size, bitmap, prefix and sampled bucket key."""
    digest_cols = [
        F.xxhash64(F.lit(salt), "parts").alias(name)
        for salt, name in enumerate(_DIGEST_COLUMNS)
    ]
    # Reference the frequency table only once, so it is read in place and not copied into each row.
    remaining_words_sql = f"slice(words, {_COMPILED_WORDS + 1}, size(words))"
    all_tokens_sql = f"concat(tokens, transform({remaining_words_sql}, word -> {_token_sql('word', slot_bits)}))"
    tokens = F.expr(
        f"if(size(words) > {_COMPILED_WORDS}, {all_tokens_sql}, tokens) AS tokens"
    )
    tokenized = _with_bitmap_signature(_with_first_tokens(word_sets, levels, slot_bits))
    tokenized = tokenized.withColumn("levels", levels.scalar()).select(
        *_LINE_KEY, *_BITMAP_COLUMNS, *digest_cols, tokens
    )
    with_sorted_tokens = _with_column_barrier(
        tokenized, "tokens", F.sort_array("tokens")
    )
    size = F.size("tokens")
    prefix_length = size - F.ceil(size.cast("long") * percent / 100) + 1
    sampled_position = F.pmod(F.xxhash64(*_LINE_KEY), prefix_length).cast("int")
    return with_sorted_tokens.select(
        *_LINE_KEY,
        F.monotonically_increasing_id().alias("line"),
        *_DIGEST_COLUMNS,
        size.alias("size"),
        *_BITMAP_COLUMNS,
        # Include one extra token so that every token in the probe prefix has a successor.
        F.slice("tokens", 1, prefix_length + 1).alias("prefix"),
        _bucket_key_at("tokens", sampled_position).alias("named"),
    )


def _token_sql(word_sql: str, slot_bits: int) -> str:
    level_sql = f"int(levels[{word_sql} & {2**slot_bits - 1}])"
    hash_sql = f"int(shiftrightunsigned({word_sql}, {64 - _HASH_BITS}))"
    # Spark sorts arrays of non-nullable elements without boxing.
    return f"coalesce(shiftleft({level_sql}, {_HASH_BITS}) | {hash_sql}, 0)"


def _with_first_tokens(
    word_sets: DataFrame, levels: DataFrame, slot_bits: int
) -> DataFrame:
    """Add a `tokens` column for the first `_COMPILED_WORDS` words of each line."""
    df = word_sets.crossJoin(F.broadcast(levels))
    batch_cols = []
    for start in range(0, _COMPILED_WORDS, _RUN):
        batch_sql = ", ".join(
            _token_sql(f"get(words, {start + offset})", slot_bits)
            for offset in range(_RUN)
        )
        batch_cols.append(f"run_{start}")
        df = _with_column_barrier(
            df,
            batch_cols[-1],
            F.expr(f"if(size(words) > {start}, array({batch_sql}), array())"),
        )
    return _with_column_barrier(
        df, "tokens", F.slice(F.concat(*batch_cols), 1, F.size("words"))
    ).drop("levels", *batch_cols)


def _with_bitmap_signature(word_sets: DataFrame) -> DataFrame:
    """Add an XOR bitmap signature for each word set (Sandes et al., 2020).

    Each word flips one bit, so the Hamming distance between two signatures is a lower bound on the
    number of differing words. Each bitmap column covers one hash range. Lambdas are interpreted, so
    generated code first splits the words by range into `parts`, and each word then passes through
    only one lambda.
    """
    range_width = 2**64 // len(_BITMAP_COLUMNS)
    boundaries = [
        F.lit(bound).cast("long")
        for bound in range(range_width - 2**63, 2**63, range_width)
    ]
    with_boundaries = _with_column_barrier(
        word_sets, "parts", F.sort_array(F.concat("words", F.array(*boundaries)))
    )
    # A boundary sentinel flips the same bit for every line, so it does not need to be removed.
    starts = [
        F.lit(1),
        *(F.array_position("parts", bound) for bound in boundaries),
        F.size("parts") + 1,
    ]
    ranges = [F.slice("parts", start, stop - start) for start, stop in pairwise(starts)]
    bit_masks = F.expr(f"array({', '.join(f'shiftleft(1L, {i})' for i in range(64))})")

    def flip_bit(acc: Column, word: Column) -> Column:
        return acc.bitwiseXOR(bit_masks[word.bitwiseAND(63)])

    empty_bitmap = F.lit(0).cast("long")
    bitmap_cols = {
        name: F.aggregate(F.col("parts")[i], empty_bitmap, flip_bit)
        for i, name in enumerate(_BITMAP_COLUMNS)
    }
    return _with_column_barrier(with_boundaries, "parts", F.array(*ranges)).withColumns(
        bitmap_cols
    )


def _deduplicate_sets(
    signed: DataFrame, stage: ParquetStager
) -> tuple[DataFrame, DataFrame]:
    """Return the first line for each distinct word set, and the keys of its later duplicates."""

    def min_per_duplicate_group(
        lines: DataFrame, value: Column, name: str
    ) -> DataFrame:
        groups = lines.groupBy(*_DIGEST_COLUMNS).agg(
            F.min(value).alias(name), F.count("*").alias("copies")
        )
        return with_join_hint(stage(groups.filter("copies > 1").drop("copies")))

    # min(doc_id) avoids the sort that min(struct) needs, so use the full line key only to break ties.
    first_ids = min_per_duplicate_group(signed, F.col("doc_id"), "first_id")
    members = stage(
        signed.select(*_LINE_KEY, "line", *_DIGEST_COLUMNS).join(
            first_ids, list(_DIGEST_COLUMNS)
        )
    )
    line_key = F.struct(*_LINE_KEY).alias("place")
    first_doc_lines = members.filter("doc_id = first_id")
    tied_lines = first_doc_lines.join(
        min_per_duplicate_group(first_doc_lines, F.col("line"), "any"),
        list(_DIGEST_COLUMNS),
        "left_semi",
    )
    first_tied_lines = min_per_duplicate_group(
        tied_lines, F.struct(line_key, "line"), "first"
    )
    members = members.join(first_tied_lines, list(_DIGEST_COLUMNS), "left")
    redundant_rows = members.filter("doc_id > first_id OR line != first.line")
    later_duplicates = members.filter(
        F.expr("doc_id > first_id") | (line_key != F.col("first.place"))
    )
    return _filter_by_line_ids(
        signed, redundant_rows, stage, keep=False
    ), later_duplicates.select(*_LINE_KEY)


def _filter_by_line_ids(
    lines: DataFrame, line_ids: DataFrame, stage: ParquetStager, keep: bool
) -> DataFrame:
    """Semi-join `lines` with `line_ids` if `keep` is true; otherwise anti-join them.

    The IDs are joined as a bitmap with one row per 64 consecutive lines. This stays broadcastable
    at larger scales than a list of IDs, and gives adjacent lines good CPU cache locality.
    """
    block_id = F.shiftright("line", 6).alias("cell")
    mask_sql = "shiftleft(1L, int(line & 63))"
    bitmap = stage(
        line_ids.groupBy(block_id).agg(F.expr(f"bit_or({mask_sql}) AS marks"))
    )
    joined = lines.select("*", block_id).join(
        with_join_hint(bitmap), "cell", "inner" if keep else "left"
    )
    return joined.filter(
        F.expr(f"(coalesce(marks, 0) & {mask_sql}) != 0") == keep
    ).select(lines.columns)


def _bucket_key_at(tokens_col: str, position: Column) -> Column:
    """Hash the token at `position` and its successor into a bucket key, or null if ineligible.

    A hot bucket is a large group of lines whose prefixes share two adjacent tokens. The rare words
    in such a group have similar frequencies, so only tokens of similar frequency are eligible.
    """
    min_token = (
        math.floor(_LEVELS_PER_OCTAVE * math.log2(_HOT_BUCKET_THRESHOLD)) << _HASH_BITS
    )
    token = F.get(tokens_col, position)
    successor = F.get(tokens_col, position + 1)
    has_similar_frequency = successor - token < 1 << _HASH_BITS
    return F.when(
        (token >= min_token) & has_similar_frequency, F.xxhash64(token, successor)
    )


def _pair_with_bucket_representatives(
    distinct: DataFrame, stage: ParquetStager
) -> DataFrame:
    """Pair each line in a hot bucket with the bucket's earliest line and its likely original.

    The likely original is the earliest of the lines with the fewest tokens rarer than the bucket's.
    Few adjacent token pairs form a hot bucket, so each line samples one of its bucket keys (`named`)
    and only buckets sampled at least twice are populated. Small buckets missed by the sampling are
    handled by the exact join.
    """
    sample_counts = (
        distinct.select(F.col("named").alias("crowd")).dropna().groupBy("crowd").count()
    )
    candidate_buckets = stage(sample_counts.filter("count > 1").drop("count"))
    tokens = distinct.select("*", F.posexplode("prefix").alias("position", "token"))
    bucket_key = _bucket_key_at("prefix", F.col("position")).alias("crowd")
    members = tokens.select(bucket_key, "line", "doc_id", "position")
    members = stage(members.join(with_join_hint(candidate_buckets), "crowd"))
    # Order by numbers, not structs, to avoid a sort aggregate. The scaled ID is within [-0.5, 0.5].
    order_keys = F.col("doc_id"), (F.col("position") + F.asinh("doc_id") / 100).cast(
        "float"
    )
    representatives = F.array(
        [F.min_by("line", order_key) for order_key in order_keys]
    ).alias("leaders")
    buckets = members.groupBy("crowd").agg(
        representatives, F.count("*").alias("members")
    )
    buckets = stage(
        buckets.filter(F.col("members") >= _HOT_BUCKET_THRESHOLD).drop("members")
    )
    pairs = members.join(with_join_hint(buckets), "crowd").select(
        "line", F.explode("leaders")
    )
    return pairs.toDF("one", "other").filter("one != other").distinct()


def _find_candidate_pairs(
    distinct: DataFrame,
    going: DataFrame,
    percent: int,
    total: int,
    stage: ParquetStager,
) -> DataFrame:
    """Return the pairs that pass all filters, excluding pairs of two known duplicates (`going`)."""
    postings = _postings(distinct, going, percent, total)
    # A scalar literal would be inlined in the generated code, forcing a recompile on every pass.
    pass_filters = (
        F.array_contains(F.lit([pass_index]), F.pmod("token", _NUM_PASSES))
        for pass_index in range(_NUM_PASSES)
    )
    batches = (postings.filter(pass_filter) for pass_filter in pass_filters)
    return reduce(
        DataFrame.union,
        (stage(_self_join_postings(batch, percent)) for batch in batches),
    ).distinct()


def _postings(
    distinct: DataFrame, going: DataFrame, percent: int, total: int
) -> DataFrame:
    """Build an inverted index: one row per line and prefix `token`, with a join `key` and `role`.

    Tokens that occur in more than one task's share of the `total` lines are salted to reduce skew.
    A line is indexed under one salted key and probes all of them.
    """
    duplicate_flags = with_join_hint(going.select("line", F.lit(True).alias("gone")))
    lines = distinct.join(duplicate_flags, "line", "left").fillna(False, "gone")
    postings = lines.select("*", F.posexplode("prefix").alias("position", "token"))
    size = F.col("size").cast("long")
    # Positional filter: if this is the first shared token, only tokens from this position onward
    # can overlap, which bounds the size of a matching set.
    max_match_size = (
        F.floor((size - F.col("position")) * (100 + percent) / percent) - size
    )
    postings = postings.withColumn("reach", max_match_size).filter(
        100 * F.col("reach") >= percent * size
    )

    num_partitions = get_shuffle_partitions(distinct.sparkSession)
    skew_threshold = max(_HOT_LINES, total / num_partitions)
    log_skew = F.shiftright("token", _HASH_BITS) / _LEVELS_PER_OCTAVE - math.log2(
        skew_threshold
    )
    num_salts = F.when(
        log_skew > 0, F.least(F.ceil(F.pow(2.0, log_skew)), F.lit(num_partitions))
    ).otherwise(1)
    salts = F.when(log_skew > 0, F.sequence(F.lit(0), num_salts - 1)).otherwise(
        F.array(F.lit(0))
    )
    is_index_salt = (log_skew <= 0) | (
        F.col("salt") == F.pmod(F.xxhash64("line"), num_salts)
    )
    salted = postings.withColumn("salt", F.explode(salts)).filter(
        is_index_salt | ~F.col("gone")
    )
    # When both lines probe, the larger set looks up the smaller, so a shorter index prefix suffices.
    role = F.when(F.col("gone"), _WAITS).when(
        is_index_salt & (F.col("reach") >= size), _BOTH
    )
    return salted.withColumns(
        {"key": F.expr("token ^ int(salt)"), "role": role.otherwise(_PROBES)}
    )


def _self_join_postings(postings: DataFrame, percent: int) -> DataFrame:
    """Self-join the postings and apply all filters. Both sides reuse the same shuffle."""
    # Every field of a shuffled row takes eight bytes, so pack the small integers into one field.
    packed_sql = (
        f"shiftleft(bigint(size), 32) | shiftleft(least(reach, {_MAX_WORDS}), 2) | role"
    )
    packed = postings.withColumn("shape", F.expr(packed_sql))
    # No values are null. Marking the columns non-nullable avoids null checks and per-side filters.
    required_cols = "key", "shape", "line", *_BITMAP_COLUMNS
    shuffled = packed.select(
        [F.coalesce(name, F.lit(0)).alias(name) for name in required_cols]
    )
    shuffled = shuffled.repartition("key")

    def exclude_role(role: int) -> DataFrame:
        # Spark would push a plain filter below the shuffle, requiring a separate shuffle per side.
        return shuffled.selectExpr(
            "*", f"explode(if((shape & 3) != {role}, array(0), NULL))"
        )

    def unpack_sizes(side: str) -> tuple[str, str]:
        return (
            f"shiftright({side}.shape, 32)",
            f"(shiftright({side}.shape, 2) & {_MAX_WORDS})",
        )

    (probe_size, probe_match_limit), (indexed_size, indexed_match_limit) = unpack_sizes(
        "probe"
    ), unpack_sizes("indexed")

    def build_bitmap_filter(bitmap_cols: Sequence[str]) -> str:
        # Doubles represent these integers exactly and avoid overflow checks.
        hamming_distance = " + ".join(
            f"double(bit_count(probe.{name} ^ indexed.{name}))" for name in bitmap_cols
        )
        return f"{100 + percent} * ({hamming_distance}) <= {100 - percent} * (double({probe_size}) + {indexed_size})"

    # Check half of the signature first, since that alone prunes nearly all pairs.
    candidate_filter = f"""
        {build_bitmap_filter(_BITMAP_COLUMNS[:2])} AND {build_bitmap_filter(_BITMAP_COLUMNS)} AND {indexed_size} <= {probe_match_limit} AND {probe_size} <= {indexed_match_limit}
        AND ((indexed.shape & 3) = {_WAITS} OR {indexed_size} < {probe_size}
             OR {indexed_size} = {probe_size} AND indexed.line < probe.line)
    """
    probes = exclude_role(_WAITS).alias("probe")
    index = exclude_role(_PROBES).alias("indexed")
    pairs = probes.join(index.hint("merge"), "key").filter(candidate_filter)
    return pairs.selectExpr("probe.line AS one", "indexed.line AS other")


def _verify(
    pairs: DataFrame,
    signed: DataFrame,
    texts: DataFrame,
    percent: int,
    stage: ParquetStager,
) -> DataFrame:
    """Return the later line of each pair meeting the Jaccard threshold. Rereads only paired lines."""
    candidate_ids = pairs.select(F.explode(F.array("one", "other")).alias("line"))
    lines_by_document = _filter_by_line_ids(
        signed, candidate_ids, stage, keep=True
    ).groupBy(*ROW_KEY)
    lines_by_document = stage(
        lines_by_document.agg(
            F.collect_list(F.struct("line", "line_no")).alias("wanted")
        )
    )

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda entry: entry.withField("words", lines[entry["line_no"]])
        )

    word_sets = with_text(lines_by_document, texts).select(
        *ROW_KEY, F.inline(evaluate_once(_split_lines(), attach_line_text))
    )
    line_key = F.struct(*_LINE_KEY, "line").alias("place")
    word_sets = stage(_to_word_sets(word_sets.select("line", line_key, "words")))
    joined = pairs.join(word_sets.toDF("one", "one_place", "one_words"), "one")
    joined = joined.join(word_sets.toDF("other", "other_place", "other_words"), "other")
    overlap = F.size(F.array_intersect("one_words", "other_words")).cast("long")
    combined_size = F.size("one_words").cast("long") + F.size("other_words")
    similar_pairs = joined.filter((100 + percent) * overlap >= percent * combined_size)
    return similar_pairs.select(
        F.inline(F.array(F.greatest("one_place", "other_place")))
    ).distinct()
