"""License detection using prioritized signature rules.

A rule is a hand-written regex over a text's words; `license_signatures.txt` defines over 250. A
rule runs only if one of its keywords is present, so most texts skip regex matching entirely. Nested
detections are dropped, and partial overlaps are resolved by priority. As a result, "CC BY-NC-SA" is
not reported as CC BY or CC BY-NC, and "not licensed under the GPL" yields no detection.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.rows import text_hash
from tillhouse.llm.word_hashes import ALPHANUMERIC_TRANSLATION
from tillhouse.llm.workers import map_column

# Detection confidence for each section of a rule file, in descending order of priority.
CONFIDENCE = {
    "denial": 0.0,
    "identifier": 1.0,
    "wording": 0.95,
    "address": 0.9,
    "name": 0.8,
    "mention": 0.6,
}
_PHRASE_CONFIDENCE = 0.3
# Tokens that appear in SPDX expressions such as "Apache-2.0 WITH LLVM-exception OR MIT".
_SPDX_WORDS = (
    """[0-9]+ 0bsd agpl and apache artistic bsd bsl busl cc0 cddl classpath clause epl
eupl exception gfdl gpl isc later lgpl linux llvm mit mpl note ofl only or syscall unlicense with
zlib""".split()
)
_PATTERN_MACROS = {
    "<v>": "(version |ver |v ?)?",
    "<gap>": "([^ ]+ ){0,6}?",
    "<spdx>": f"spdx license identifier ((({'|'.join(_SPDX_WORDS)}) ){{1,40}}?(and|or) <from>)??",
    "<from>": "(?P<from>)",
}

_SPANS_TYPE = "array<struct<start: long, end: long, label: string, confidence: double>>"


class Rule(NamedTuple):
    section: str
    label: str
    keywords: tuple[str, ...]
    pattern: str


class Detection(NamedTuple):
    """A match of rule `rank` over the word span [`start`, `end`). Rank 0 has highest priority."""

    start: int
    end: int
    rank: int


def read_rules(text: str | None = None) -> list[Rule]:
    """Parse rules from `text` (default: `license_signatures.txt`), highest priority first."""
    if text is None:
        text = (resources.files(__package__) / "license_signatures.txt").read_text(
            encoding="utf-8"
        )
    rules, section = [], None
    for line in map(str.strip, text.splitlines()):
        if line.startswith("["):
            section = line.strip("[]")
        elif line and not line.startswith("#"):
            if section not in CONFIDENCE:
                raise ValueError(
                    f"a rule must stand in one of {list(CONFIDENCE)}: {line}"
                )
            label, keywords, pattern = re.split(" {2,}", line)
            for macro, expansion in _PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            rules.append(Rule(section, label, tuple(keywords.split(",")), pattern))
    return sorted(rules, key=lambda rule: list(CONFIDENCE).index(rule.section))


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[Rule] | None = None,
    phrases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Detect the licenses referenced in each row of `documents` (doc_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters; only ASCII is lowercased.
    `phrases` maps literal sequences of such words to labels. Phrase matches are always reported
    and are excluded from overlap resolution.

    Returns `doc_id`, `text_hash`, `n_words`, the rule `detections` and matched `phrases` (each with
    zero-based word offset `start`, exclusive `end`, `label` and `confidence`), the sorted distinct
    `labels` of both, and `score`, the highest confidence or 0 if nothing matched.

    A null text has no words. Null and duplicate ids are passed through, and empty input gives an
    empty result. Texts are never truncated, and extra columns are ignored.
    """
    phrase_rules = [
        Rule("phrase", label, tuple(phrase.split()[:1]), re.escape(phrase))
        for phrase, label in (phrases or {}).items()
    ]
    batch_fn = partial(
        _scan_batch,
        _KeywordPrefilter(read_rules() if rules is None else rules),
        _KeywordPrefilter(phrase_rules),
    )
    schema = f"n_words long, detections {_SPANS_TYPE}, phrases {_SPANS_TYPE}"
    scanned = map_column(
        documents.select("doc_id", text_hash(), "text"), "text", batch_fn, schema
    )
    matches = F.concat("detections", "phrases")
    return scanned.withColumns(
        {
            "labels": F.sort_array(F.array_distinct(matches["label"])),
            "score": F.coalesce(F.array_max(matches["confidence"]), F.lit(0.0)),
        }
    )


def resolve_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    """Drop nested detections, then resolve partial overlaps in favor of the higher priority."""
    outermost, max_end = [], 0
    for detection in sorted(
        detections, key=lambda span: (span.start, -span.end, span.rank)
    ):
        if detection.end > max_end:
            outermost.append(detection)
            max_end = detection.end
    resolved, covered_positions = [], set()
    for detection in sorted(outermost, key=lambda span: span.rank):
        positions = range(detection.start, detection.end)
        if covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            resolved.append(detection)
    return sorted(resolved)


class _KeywordPrefilter:
    """Indexes rules by keyword so that a rule runs only on texts containing one of its keywords."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = list(rules)
        self._ranks = defaultdict(list)
        for rank, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._ranks[keyword.encode()].append(rank)
        self.keywords = frozenset(self._ranks)

    def detect(
        self, words: list[bytes], keyword_hits: frozenset[bytes]
    ) -> Iterator[Detection]:
        ranks = {
            rank
            for keyword in keyword_hits & self.keywords
            for rank in self._ranks[keyword]
        }
        text = b" " + b" ".join(words) + b" " if ranks else b""
        for rank in ranks:
            offset = word_start = 0
            for match in _compile_pattern(self._rules[rank].pattern).finditer(text):
                has_context = match.groupdict().get("from") is not None
                byte_start = match.start("from") - 1 if has_context else match.start()
                word_start = word_start + text.count(b" ", offset, byte_start)
                offset = byte_start
                yield Detection(
                    word_start,
                    word_start + text.count(b" ", byte_start, match.end()),
                    rank,
                )

    def described(self, detections: Sequence[Detection]) -> list[tuple]:
        matches = ((start, end, self._rules[rank]) for start, end, rank in detections)
        return [
            (start, end, rule.label, CONFIDENCE.get(rule.section, _PHRASE_CONFIDENCE))
            for start, end, rule in matches
            if rule.section != "denial"
        ]


@cache
def _compile_pattern(pattern: str) -> re.Pattern[bytes]:
    """Compile `pattern` to match whole words, including the space before each word."""
    return re.compile(f" (?:{pattern})(?= )".encode())


def _scan_batch(
    rules: _KeywordPrefilter, phrases: _KeywordPrefilter, texts: pa.Array
) -> list:
    keywords = rules.keywords | phrases.keywords
    rows = []
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        words = text.translate(ALPHANUMERIC_TRANSLATION).split()
        keyword_hits = keywords.intersection(words)
        detections = rules.described(
            resolve_overlaps(list(rules.detect(words, keyword_hits)))
        )
        phrase_matches = phrases.described(sorted(phrases.detect(words, keyword_hits)))
        rows.append((len(words), detections, phrase_matches))
    return list(zip(*rows))
