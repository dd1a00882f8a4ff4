"""Detect licenses and rights statements using prioritised signature rules.

Rules are defined in ``license_rules.txt``. Each text is split into words, and a rule's regex runs
only if one of its keywords is present, so most texts skip regex matching entirely.
Overlapping matches are resolved by priority and containment: "GNU Lesser General Public License"
matches the LGPL but not the GPL.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pitwall.llm.tasks import per_text

# These phrases are always reported, regardless of any overlapping rule matches.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_NO_LABEL = "-"
_BASE_CONFIDENCE = 0.3
_SHORTHANDS = {"LICENSE": "licen[cs]e", "V": "(?:version |v ?)?"}
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "base": _MATCHES_TYPE, "detections": _MATCHES_TYPE}
)


@dataclass(frozen=True)
class Rule:
    """A license signature. When matches overlap, the higher ``priority`` takes precedence."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float

    def find(self, text: bytes) -> Iterator[Match]:
        """Yield matches in ``text``, which must have a single space before and after each word."""
        byte_offset = word_offset = 0
        for match in self._expression.finditer(text):
            word_offset += text.count(b" ", byte_offset, match.start())
            byte_offset = match.start()
            yield Match(self, word_offset, word_offset + match[0].count(b" "))

    @cached_property
    def _expression(self) -> re.Pattern[bytes]:
        return re.compile(f" (?:{self.pattern})(?= )".encode())


class Match(NamedTuple):
    """A rule match spanning the word offsets ``start:end``."""

    rule: Rule
    start: int
    end: int


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Scan each row's full ``text`` for licenses, using ``rules`` or the built-in defaults.

    Words are runs of ASCII alphanumerics and non-ASCII characters; only A to Z are lowercased.
    Returns ``doc_id``, ``n_words``, ``base`` (:data:`BASE_PHRASES` matches), ``detections`` (rule
    matches), and the sorted distinct ``labels`` and maximum ``score`` across both. Matches are
    ordered by position and have a ``label``, ``start`` and ``end`` word offsets, and a ``score``.

    Null or empty texts have no words, no labels and score 0. Ties are broken by rule order.
    Duplicate rows and null ids are preserved, and other columns are ignored. Does not shuffle.
    """
    scanner = LicenseScanner(default_rules() if rules is None else rules)
    scan = per_text(
        scanner.scan_all, "text", from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
    )
    matches = F.concat("base", "detections")
    score = F.coalesce(F.array_max(matches["score"]), F.lit(0.0))
    scanned = documents.select("doc_id", scan.alias("scan")).select("doc_id", "scan.*")
    return scanned.withColumns({"labels": distinct_labels(matches), "score": score})


def distinct_labels(matches: Column) -> Column:
    """Return the sorted distinct labels from an array of matches."""
    return F.sort_array(F.array_distinct(matches["label"]))


@cache
def default_rules() -> tuple[Rule, ...]:
    """Load the built-in rules."""
    return parse_rules(
        resources.files(__package__).joinpath("license_rules.txt").read_text("utf-8")
    )


def parse_rules(text: str) -> tuple[Rule, ...]:
    """Parse rules in the format documented in ``license_rules.txt``."""
    rules, priority, confidence = [], 0, 1.0
    for line in map(str.strip, text.splitlines()):
        if line.startswith("["):
            priority = priority - 1
            confidence = float(line.strip("[]").split()[-1])
        elif line and not line.startswith("#"):
            label, raw_keywords, pattern = line.split(maxsplit=2)
            pattern = re.sub(
                "|".join(_SHORTHANDS), lambda match: _SHORTHANDS[match[0]], pattern
            )
            keywords = tuple(
                raw_keywords.replace("LICENSE", "license,licence").split(",")
            )
            rules.append(Rule(label, keywords, pattern, priority, confidence))
    return tuple(rules)


class LicenseScanner:
    """Scans texts for licenses, using a keyword index to prefilter the rules."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        base_rules = (
            Rule(label, (max(phrase.split(), key=len),), phrase, 0, _BASE_CONFIDENCE)
            for phrase, label in BASE_PHRASES.items()
        )
        self._rules = [*base_rules, *rules]
        self._gated: dict[bytes, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(self._rules):
            for keyword in rule.keywords:
                self._gated[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gated)

    def scan_all(self, texts: pa.Array) -> pa.Array:
        """Return the word count, base phrase matches and rule detections for each text."""
        return pa.array(
            map(self._scan, texts.cast(pa.large_binary()).to_pylist()),
            _SCAN_RESULT_TYPE,
        )

    def _scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        keywords = self._keywords.intersection(words)
        padded_text = b" ".join([b"", *words, b""]) if keywords else b""
        base_matches, rule_matches = [], []
        for rule_id in sorted(
            {rule_id for keyword in keywords for rule_id in self._gated[keyword]}
        ):
            matches = base_matches if rule_id < len(BASE_PHRASES) else rule_matches
            matches.extend(self._rules[rule_id].find(padded_text))
        return (
            len(words),
            _format_matches(base_matches),
            _format_matches(_resolve_overlaps(rule_matches)),
        )


def _resolve_overlaps(matches: list[Match]) -> Iterator[Match]:
    """Drop matches that overlap a higher-priority match or lie within an equal-priority one."""
    max_end_at: dict[int, int] = {}
    priority_at: dict[int, int] = {}
    for match in sorted(
        matches, key=lambda match: (-match.rule.priority, match.start - match.end)
    ):
        priority, positions = match.rule.priority, range(match.start, match.end)
        is_contained = max_end_at.get(match.start, 0) >= match.end
        if not is_contained and all(
            priority_at.get(pos, priority) == priority for pos in positions
        ):
            max_end_at.update(
                {pos: max(max_end_at.get(pos, 0), match.end) for pos in positions}
            )
            priority_at.update(dict.fromkeys(positions, priority))
            yield match


def _format_matches(matches: Iterable[Match]) -> list[tuple]:
    return [
        (rule.label, start, end, rule.confidence)
        for rule, start, end in sorted(matches, key=lambda match: match.start)
        if rule.label != _NO_LABEL
    ]
