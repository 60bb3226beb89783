"""An exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., 2017).

Shingles are range-partitioned by hash into fragments, which splits each document's shingle set
into one segment per fragment. The overlap of two documents is computed independently in each
fragment, and the partial overlaps are summed per pair.

Candidate pairs are pruned by filters that produce no false negatives:

1. Documents with identical sets are deduplicated into one node.
2. Each node indexes a prefix of its set, about a third, with high-frequency shingles sorted last.
   The prefix is longer than needed to guarantee one common shingle, so similar nodes share many.
3. The indexed shingles are counted exactly. Those unique to one node are dropped, as are each
   node's most frequent ones, as long as every similar pair still shares one. This keeps a common
   passage from generating candidate pairs.

Shingles are compared by 64-bit hashes, and sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components
from tillhouse.llm.rows import (
    ROW_KEY,
    join_decisions,
    with_join_hint,
    text_hash,
    with_text,
    drop_rejected,
)
from tillhouse.llm.word_hashes import WHITESPACE_TRANSLATION, hash_ngrams, hash_words
from tillhouse.llm.workers import BATCH_BYTES, map_column, map_slices, iter_slice_bounds
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.session import materialize
from tillhouse.sources.staging import ParquetStager, staging

# High-frequency shingles are tracked in a table indexed by this many top bits of the hash.
_SLOT_BITS = 22
# Minimum count for a high-frequency slot. Only shingles repeated within a batch are counted.
_HIGH_FREQUENCY_THRESHOLD = 64
# Number of hash bits kept in a posting. The bits above them hold the frequency level.
_POSTING_BITS = 57


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: documents match if their Jaccard similarity is at least `percent` percent.

    Shingles are `width` words long, and a shorter text is a single shingle. Words are split on
    ASCII whitespace, and only ASCII letters are lowercased.
    """

    width: int = 5
    percent: int = 75
    fragments: int = 8

    def __post_init__(self) -> None:
        if self.width < 1 or self.fragments < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width and fragments must be positive, and percent from 1 to 100"
            )

    def tail(self, size):
        """Return the length of a set's unindexed suffix, before rounding down."""
        return size * self.percent * 8 / 900

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def may_hold(
        self, prefix_overlap: Column, size: Column, other_size: Column
    ) -> Column:
        """Check whether two sets sharing at most `prefix_overlap` indexed shingles can match."""
        max_overlap = prefix_overlap + F.floor(self.tail(F.greatest(size, other_size)))
        return self.holds(F.least(max_overlap, size, other_size), size, other_size)


def find_similar_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of `documents` (doc_id, text) to a connected component of similar documents.

    Returns `doc_id`, `n_shingles`, `component_id` (the group's smallest id), `group_size` in rows,
    `is_first` (whether the document is the group's representative) and `text_hash`.

    Avoids enumerating all pairs within a group: nodes are first compared with one leader per
    shingle, and then only with nodes in other components.

    A text that is null or has no words has no shingles and forms a singleton group. Every input row
    gets a result, including duplicate ids and duplicate rows; `text_hash` breaks ties between equal
    ids. Null ids are matched normally and sort last. Empty input gives an empty result.
    Texts are never truncated, and extra columns are ignored.
    """
    with staging(documents.sparkSession) as stage:
        join = _JaccardSelfJoin(documents, similarity, stage)
        nodes = join.nodes.join(with_join_hint(join.roots()), "node", "left")
        nodes = nodes.withColumn("root", F.coalesce("root", "node"))
        groups = nodes.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("rows").alias("n")
        )
        groups = stage(groups.filter("n > 1"))
        digest_groups = stage(
            nodes.select("digest", "root").join(with_join_hint(groups), "root")
        )
        is_singleton = F.isnull("n")
        return materialize(
            join.sets.join(with_join_hint(digest_groups), "digest", "left").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("first.doc_id", "doc_id").alias("component_id"),
                F.coalesce("n", F.lit(1)).alias("group_size"),
                (is_singleton | (F.col("first") == _document_sort_key())).alias(
                    "is_first"
                ),
                "text_hash",
            )
        )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the member documents of each set.

    Pairs have `left_id`, `right_id` and `jaccard`, with each set identified by its smallest id.
    Members map `doc_id` to that `representative_id`. Texts without words are in neither DataFrame.
    The pair count is quadratic in group size; `find_similar_groups` avoids enumerating the pairs.
    """
    with staging(documents.sparkSession) as stage:
        join = _JaccardSelfJoin(documents, similarity, stage)
        ids = join.nodes.select("node", "first.doc_id")
        edges = join.links(stage(join.candidates(join.postings, join.postings, "node")))
        edges = edges.join(ids.toDF("low", "one"), "low").join(
            ids.toDF("high", "two"), "high"
        )
        pairs = edges.selectExpr(
            "least(one, two) AS left_id", "greatest(one, two) AS right_id", "jaccard"
        )
        members = join.sets.join(join.nodes, "digest")
        members = members.selectExpr("doc_id", "first.doc_id AS representative_id")
        return materialize(pairs), materialize(members)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each `find_similar_groups` group, with all columns."""
    duplicates = find_similar_groups(documents, similarity).filter("group_size > 1")
    key_counts = duplicates.groupBy(*ROW_KEY, "is_first").count()
    rejected_keys = materialize(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    deduplicated = drop_rejected(documents, rejected_keys)
    duplicate_representatives = rejected_keys.filter("is_first")
    if duplicate_representatives.isEmpty():
        return deduplicated
    duplicate_rows, key = join_decisions(documents, duplicate_representatives, "inner")
    return deduplicated.union(duplicate_rows.dropDuplicates([key]).drop(key))


class _JaccardSelfJoin:
    """Builds and holds the staged tables for one self-join.

    sets      one row per document: its key, and the `size` and `digest` of its shingle set
    nodes     one row per distinct set: `node`, its `first` document and its number of `rows`
    postings  inverted index of `shingle`, `node`, `size` and `posted` (the shingle's rank among
              the node's shared shingles, most frequent first)
    segments  `node`, `fragment`, `size` and `shingles`, for the nodes that have postings
    """

    def __init__(
        self, documents: DataFrame, similarity: SimilarityConfig, stage: ParquetStager
    ):
        self._similarity, self._stage = similarity, stage
        summaries = map_column(
            documents.select("doc_id", text_hash(), "text"),
            "text",
            partial(_summarize_sets, similarity.width),
            "size long, digest binary, repeats array<struct<slot: int, count: long>>",
            BATCH_BYTES,
        )
        summaries = stage(summaries)
        self.sets = summaries.drop("repeats")
        distinct = self.sets.filter("size > 0").groupBy("digest", "size")
        distinct = distinct.agg(
            F.min(_document_sort_key()).alias("first"), F.count("*").alias("rows")
        )
        self.nodes = stage(distinct.withColumn("node", F.monotonically_increasing_id()))

        keys = self.nodes.select("first.doc_id", "first.text_hash", "node")
        levels = documents.sparkSession.sparkContext.broadcast(
            _compute_frequency_levels(summaries)
        )
        prefixes = map_slices(
            with_text(keys, documents).select("node", "text"),
            "text",
            partial(_build_prefix_postings, similarity, levels),
            "shingle long, node long, size long",
        )
        self.postings = stage(self._needed(prefixes))
        levels.unpersist()

        indexed_nodes = stage(self.postings.select("node").distinct())
        keys = stage(keys.join(with_join_hint(indexed_nodes), "node", "left_semi"))
        texts = (
            with_text(keys, documents)
            .groupBy("node")
            .agg(F.first("text").alias("text"))
        )
        split_fn = partial(_split_into_segments, similarity)
        schema = "node long, fragment int, size long, shingles array<long>"
        self.segments = stage(map_slices(texts, "text", split_fn, schema))

    def roots(self) -> DataFrame:
        """Return each non-root `node` with the `root` of its connected component."""
        stage = self._stage
        may_hold = self._similarity.may_hold
        size, posted = F.col("size"), F.col("posted")
        # The leader has the smallest fraction of its set before the shingle: usually the original.
        leader = F.max(
            F.struct((posted / size).alias("share"), "node", "size", "posted")
        )
        shingle_stats = self.postings.groupBy("shingle").agg(
            leader.alias("leader"),
            F.min(size).alias("least"),
            F.max(size).alias("most"),
        )
        shingle_stats = shingle_stats.selectExpr(
            "shingle",
            "leader.node AS leader_node",
            "leader.size AS leader_size",
            "leader.posted AS leader_posted",
            "least",
            "most",
        )
        followers = self.postings.join(stage(shingle_stats), "shingle").filter(
            "node != leader_node"
        )
        # Up to rounding, the easiest set size to match in a posting list is the min or the max.
        can_match = may_hold(
            posted + 1, size, F.greatest("least", self._smallest_partner(size))
        )
        can_match |= may_hold(
            posted + 1, size, F.least("most", self._largest_partner(size))
        )
        followers = stage(followers.filter(can_match))

        can_match_leader = may_hold(
            F.least(posted, "leader_posted"), size, F.col("leader_size")
        )
        edges = self.links(
            stage(
                _distinct_pairs(
                    followers.filter(can_match_leader), "node", "leader_node"
                )
            )
        )
        roots = connected_components(stage(edges.select("low", "high")), stage)

        root_lookup = with_join_hint(roots)
        with_root = followers.join(root_lookup, "node", "left")
        with_root = with_root.withColumn("root", F.coalesce("root", "node"))
        unmerged = with_root.join(
            root_lookup.toDF("leader_node", "leader_root"), "leader_node", "left"
        )
        unmerged = unmerged.filter(
            F.col("root") != F.coalesce("leader_root", "leader_node")
        )
        pairs, count = stage.measuring(
            self.candidates(stage(unmerged), with_root, "root"), F.count("*")
        )
        if count:
            edges, count = stage.measuring(
                self.links(pairs).select("low", "high"), F.count("*")
            )
        return connected_components(roots.union(edges), stage) if count else roots

    def candidates(
        self, probes: DataFrame, postings: DataFrame, group_col: str
    ) -> DataFrame:
        """Return node pairs that share a shingle, pass the filters and differ in `group_col`."""
        left = probes.alias("ours")
        right = postings.alias("theirs")
        prefix_overlap = F.least("ours.posted", "theirs.posted")
        can_match = self._similarity.may_hold(
            prefix_overlap, F.col("ours.size"), F.col("theirs.size")
        )
        joined = left.join(right, "shingle").filter(
            f"ours.{group_col} != theirs.{group_col}"
        )
        return _distinct_pairs(joined.filter(can_match), "ours.node", "theirs.node")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Sum each staged pair's per-fragment overlaps and keep pairs that meet the threshold."""
        low = self.segments.toDF("low", "fragment", "low_size", "low_shingles")
        high = self.segments.toDF("high", "fragment", "high_size", "high_shingles")
        joined = pairs.join(prefilter_by_keys(low, pairs, "low"), "low")
        joined = joined.join(
            prefilter_by_keys(high, pairs, "high"), ["high", "fragment"]
        )
        partial_overlap = F.size(F.array_intersect("low_shingles", "high_shingles"))
        overlaps = joined.groupBy("low", "high", "low_size", "high_size")
        overlaps = overlaps.agg(F.sum(partial_overlap).alias("overlap"))
        is_match = self._similarity.holds(
            F.col("overlap"), F.col("low_size"), F.col("high_size")
        )
        return overlaps.filter(is_match).selectExpr(
            "low", "high", "overlap / (low_size + high_size - overlap) AS jaccard"
        )

    def _needed(self, prefixes: DataFrame) -> DataFrame:
        """Keep only postings that could be the rarest shingle shared by a matching pair."""
        # Frequent shingles are known to be shared and need no exact count, so they can be salted.
        is_frequent = F.shiftright("shingle", _POSTING_BITS) > 0
        salted = prefixes.withColumn("salt", F.when(is_frequent, F.col("node")))
        node_count = F.count("*").over(Window.partitionBy("shingle", "salt"))
        shared = salted.withColumn("nodes", node_count).filter(
            is_frequent | (F.col("nodes") > 1)
        )
        frequency_window = Window.partitionBy("node").orderBy(
            is_frequent.desc(),
            F.when(~is_frequent, F.col("nodes")).desc(),
            F.desc("shingle"),
        )
        ranked = shared.withColumn(
            "posted", F.dense_rank().over(frequency_window).cast("long")
        )
        # The prefixes of a matching pair share at least a ninth of the minimum required overlap.
        has_min_overlap = (
            F.col("posted") * 900 >= F.col("size") * self._similarity.percent
        )
        return ranked.filter(has_min_overlap).select(
            "shingle", "node", "size", "posted"
        )

    def _smallest_partner(self, size: Column) -> Column:
        return F.ceil(size * self._similarity.percent / 100)

    def _largest_partner(self, size: Column) -> Column:
        return F.floor(size * 100 / self._similarity.percent)


def _document_sort_key() -> Column:
    """Return a sort key that orders documents by id, nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")


def _distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    pair_cols = F.least(left_col, right_col).alias("low"), F.greatest(
        left_col, right_col
    ).alias("high")
    return df.select(*pair_cols).distinct()


def _compute_frequency_levels(summaries: DataFrame) -> np.ndarray:
    """Return log2(count) for high-frequency slots and 0 for the rest. The array is always 4 MB."""
    repeats = summaries.select(F.inline("repeats"))
    mean = (repeats.agg(F.sum("count")).first()[0] or 0) / 2**_SLOT_BITS
    counts = repeats.groupBy("slot").agg(F.sum("count").alias("count"))
    frequent = counts.filter(
        F.col("count") >= max(_HIGH_FREQUENCY_THRESHOLD, 8 * mean)
    ).toArrow()
    levels = np.zeros(2**_SLOT_BITS, np.uint8)
    levels[frequent["slot"].to_numpy()] = np.log2(frequent["count"].to_numpy())
    return levels


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    for start, stop in iter_slice_bounds(texts):
        words, bounds = hash_words(texts[start:stop], WHITESPACE_TRANSLATION)
        ngrams = hash_ngrams(words, width)
        for first, end in pairwise(bounds.tolist()):
            if end - first < width:
                yield hash_ngrams(words[first:end], max(end - first, 1))
            else:
                sorted_hashes = np.sort(ngrams[first : end - width + 1])
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]


def _hash_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)


def _summarize_sets(width: int, texts: pa.Array) -> list:
    """Return each set's size and digest, with the batch's per-slot repeat counts in row 0."""
    sets = list(_shingle_sets(texts, width))
    hashes = np.concatenate(sets)
    hashes.sort()
    slot_counts = np.unique(
        _hash_slots(hashes[1:][hashes[1:] == hashes[:-1]]), return_counts=True
    )
    repeats = pa.StructArray.from_arrays(slot_counts, ["slot", "count"])
    return [
        [len(shingles) for shingles in sets],
        [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        pa.ListArray.from_arrays([0] + [len(repeats)] * len(sets), repeats),
    ]


def _build_prefix_postings(
    similarity: SimilarityConfig, levels: Broadcast, batch: pa.RecordBatch
) -> list:
    # Deduplicate by node: rows with the same id and text produce the same node more than once.
    sets = dict(
        zip(batch["node"].to_pylist(), _shingle_sets(batch["text"], similarity.width))
    )
    prefixes = []
    for shingles in sets.values():
        ranked = levels.value[_hash_slots(shingles)].astype(np.uint64) << np.uint64(
            _POSTING_BITS
        )
        ranked |= shingles >> np.uint64(64 - _POSTING_BITS)
        ranked.sort()
        prefixes.append(ranked[: len(ranked) - int(similarity.tail(len(ranked)))])
    lengths = [len(prefix) for prefix in prefixes]
    return [
        np.concatenate(prefixes).view(np.int64),
        np.repeat(list(sets), lengths),
        np.repeat([len(shingles) for shingles in sets.values()], lengths),
    ]


def _split_into_segments(similarity: SimilarityConfig, batch: pa.RecordBatch) -> list:
    """Split each set into one segment per fragment, at evenly spaced pivots in the hash range."""
    n_fragments = similarity.fragments
    pivots = np.array(
        [2**64 * fragment // n_fragments for fragment in range(n_fragments)], np.uint64
    )
    sets = list(_shingle_sets(batch["text"], similarity.width))
    sizes = np.array([len(shingles) for shingles in sets])
    split_indices = np.array([np.searchsorted(shingles, pivots) for shingles in sets])
    offsets = np.append(
        split_indices + (np.cumsum(sizes) - sizes)[:, None], sizes.sum()
    )
    return [
        np.repeat(batch["node"].to_numpy(), n_fragments),
        np.tile(np.arange(n_fragments), len(sets)),
        np.repeat(sizes, n_fragments),
        pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64)),
    ]
