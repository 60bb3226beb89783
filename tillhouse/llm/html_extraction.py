"""Main text extraction from web pages using per-host voting.

Scoring a page in isolation is unreliable: a long teaser can outscore a short article. Pages on the
same host share templates, so each page scores its containers and votes for the tag-and-class path
of the highest-scoring one. Spark aggregates the votes per host, and a second pass extracts each
page's text using the selected paths.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.expressions import url_host
from tillhouse.llm.html_blocks import Element, Page
from tillhouse.llm.rows import join_lookup
from tillhouse.llm.workers import as_strings, map_column, map_slices
from tillhouse.session import materialize

# Fraction of a container's score propagated to its parent, so that an outer container ranks
# highest only if it holds several parts of the text.
_INHERITED_SCORE_FACTOR = 0.6
# Score multipliers for an <article> tag, for containing the <h1>, and for a name like "content".
_ARTICLE_BONUS = 3.0
_TITLE_BONUS = 2.0
_NAME_BONUS = 1.5
# A path ending in a positional index can match by chance, so require this share of the top score.
_MIN_POSITION_WEIGHT = 0.25
# Minimum weight of a selected path, as a fraction of the top vote count. Protects rare templates.
_MIN_WEIGHT = 0.25
# Hosts with at most this many votes are exempt from the minimum vote count.
_SMALL_HOST_THRESHOLD = 20


def extract_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url`, `text` and `path` for each row of `pages` (page_id, url, html).

    `content_paths` defaults to `select_content_paths(pages)`; pass it to reuse an earlier crawl's
    paths. Each page ranks the containers matching its host's paths by votes times container score,
    and falls back to its own highest-scoring container if none of them has text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, hidden elements and
    reader comments are excluded. Character references are decoded, whitespace within a block is
    collapsed to one space, and blocks are joined with newlines in page order; `<br>` ends a block.

    Null, empty and boilerplate-only pages yield an empty string. Pages without a host are scored
    independently. Null and duplicate ids are passed through, and empty input gives an empty result.
    Pages are parsed in full regardless of length or depth, and extra columns are ignored.
    """
    content_paths = (
        materialize(select_content_paths(pages))
        if content_paths is None
        else content_paths
    )
    with_host = pages.select(
        "page_id", "url", "html", url_host(F.col("url")).alias("host")
    )
    with_paths = join_lookup(with_host, content_paths, "host", "left").drop("host")
    added_fields = StructType.fromDDL("text string, path string")
    schema = StructType(
        [with_paths.schema["page_id"], with_paths.schema["url"], *added_fields]
    )
    return map_slices(with_paths, "html", _extract_text_batch, schema)


def select_content_paths(
    pages: DataFrame, min_votes: int = 2, min_vote_ratio: float = 0.25
) -> DataFrame:
    """Return each `host` with its content paths in `winners`, an array of `path` and `votes`.

    A path is selected if it has at least `min_vote_ratio` of the top path's votes, or if most pages
    with text at that path voted for it, which admits rare templates but not teasers. Except on
    small hosts, a path also needs at least `min_votes`. Each input row counts as one vote.
    """
    with_host = pages.select(url_host(F.col("url")).alias("host"), "html").filter(
        "host != ''"
    )
    page_votes = map_column(
        with_host, "html", _compute_path_votes, "path string, keys array<long>"
    )
    candidates = page_votes.select("host", "path", F.explode("keys").alias("key"))
    voted_path = F.when(
        F.crc32(F.col("path").cast("binary")) == F.col("key"), F.col("path")
    )
    counts = candidates.groupBy("host", "key", voted_path.alias("path")).agg(
        F.count("*").alias("votes")
    )
    counts = counts.withColumn(
        "offers", F.sum("votes").over(Window.partitionBy("host", "key"))
    )
    host_window = Window.partitionBy("host")
    votes = F.col("votes")
    has_min_votes = (votes >= min_votes) | (
        F.sum(votes).over(host_window) <= _SMALL_HOST_THRESHOLD
    )
    has_support = (votes >= min_vote_ratio * F.max(votes).over(host_window)) | (
        2 * votes > F.col("offers")
    )
    selected = (
        counts.filter("path IS NOT NULL")
        .withColumn("wins", has_min_votes & has_support)
        .filter("wins")
    )
    paths = F.sort_array(F.collect_list(F.struct("path", "votes")))
    return selected.groupBy("host").agg(paths.alias("winners"))


def _score_containers(page: Page) -> dict[Element, float]:
    """Score each non-boilerplate container by text length, down-weighting link text."""
    text_lengths: dict[Element, float] = defaultdict(float)
    for run in page.runs:
        text_lengths[run.element] += len(run.text.strip()) * (0.05 if run.linked else 1)
    title_blocks = {
        element.parent.block for element in page.elements if element.tag == "h1"
    }
    scores = {}
    for element in reversed(page.elements):
        if element.is_container and not element.dropped:
            bonuses = (
                _ARTICLE_BONUS * (element.tag == "article"),
                _TITLE_BONUS * (element in title_blocks),
                _NAME_BONUS * element.traits.names_content,
            )
            scores[element] = text_lengths[element] * (
                max(1, *bonuses) if element.parent else 1
            )
        text_lengths[element.parent] += text_lengths[element] * (
            _INHERITED_SCORE_FACTOR if element.is_container else 1
        )
    return scores


def _select_main_text(
    page: Page, content_paths: Iterable[dict]
) -> tuple[str, str | None]:
    """Return the text and path of the best non-empty container matching `content_paths`.

    Falls back to the page's highest-scoring container.
    """
    scores = _score_containers(page)
    votes = {
        zlib.crc32(entry["path"].encode()): entry["votes"] for entry in content_paths
    }
    best = max(scores, key=scores.get)
    matches = [
        element
        for element, score in scores.items()
        if element.path_key in votes
        and (
            score >= _MIN_POSITION_WEIGHT * scores[best]
            or not element.step.endswith("]")
        )
    ]
    vote_floor = _MIN_WEIGHT * max(votes.values(), default=0)
    matches.sort(
        key=lambda element: -scores[element] * max(votes[element.path_key], vote_floor)
    )
    candidates = {
        element.path_key: element for element in [*matches, best] if scores[element] > 0
    }
    for path_key, element in candidates.items():
        if text := page.text_under(path_key):
            return text, element.path()
    return "", matches[0].path() if matches else None


def _compute_path_votes(markups: pa.Array) -> list:
    """Return each page's highest-scoring path and the path keys of its non-empty containers."""
    paths, keys = [], []
    for markup in as_strings(markups):
        scores = _score_containers(Page(markup))
        best = max(scores, key=scores.get)
        paths.append(best.path() if scores[best] > 0 else None)
        keys.append(
            list({element.path_key for element, score in scores.items() if score > 0})
        )
    return [paths, keys]


def _extract_text_batch(batch: pa.RecordBatch) -> list:
    texts, paths = [], []
    for markup, content_paths in zip(
        as_strings(batch["html"]), batch["winners"].to_pylist()
    ):
        text, path = _select_main_text(Page(markup), content_paths or ())
        texts.append(text)
        paths.append(path)
    return [batch["page_id"], batch["url"], texts, paths]
