"""PII candidate extraction and weak-supervision labeling functions."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from pitwall.llm.pii_kinds import KINDS, PiiKind

FOR, ABSTAIN, AGAINST = 1, 0, -1
CANDIDATE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_base": pa.bool_(),
        "features": pa.int64(),
    }
)

_CONTEXT_WINDOW_CHARS = 32
_NON_PII_NUMBER_CUE = (
    r"(?i)\b(?:order|invoice|isbn|sku|serial|tracking|version|build|commit|checksum|sha\d*|md5"
    r"|reference|ticket|part)\b(?: (?:no|number|id))?[\s:#.=]*$"
)
_PLACEHOLDER = (
    r"(?i)^\W*(\w)(?:\W?\1){5,}+\W*$|^(\w++) \2$|x{5}|\*{4}|your[_-]|changeme"
)

_compile_pattern = cache(regex.compile)


class Candidate(NamedTuple):
    """A PII candidate record matching the :data:`CANDIDATE` schema."""

    kind: str
    start: int
    end: int
    is_base: bool
    features: int


class Span(NamedTuple):
    """A candidate value with its surrounding context."""

    kind: PiiKind
    value: str
    before: str
    after: str


def _matches_pattern(pattern: str | None, text: str) -> bool:
    return bool(pattern and _compile_pattern(pattern).search(text))


def regex_strict_format(span: Span) -> int:
    """Vote for values that match their PII type's strict format."""
    pattern = span.kind.strict
    return (
        FOR if pattern and _compile_pattern(pattern).fullmatch(span.value) else ABSTAIN
    )


def regex_well_formed(span: Span) -> int:
    """Vote based on checksum, range or length validation, abstaining if it is inconclusive."""
    is_valid = span.kind.check and span.kind.check(span.value)
    return {True: FOR, None: ABSTAIN, False: AGAINST}[is_valid]


def regex_placeholder(span: Span) -> int:
    """Vote against placeholders and values made of one repeated character or word."""
    return AGAINST * _matches_pattern(_PLACEHOLDER, span.value)


def gazetteer_listed(span: Span) -> int:
    """Vote for values with a known name, provider, issuer or prefix, unless malformed."""
    return FOR * (
        _matches_pattern(span.kind.listed, span.value)
        and regex_well_formed(span) != AGAINST
    )


def gazetteer_public(span: Span) -> int:
    """Vote against institution names, role accounts and reserved addresses."""
    return AGAINST * _matches_pattern(span.kind.public, span.value)


def context_announces(span: Span) -> int:
    """Vote for values preceded by a context keyword for their PII type."""
    return FOR * _matches_pattern(span.kind.cue, span.before)


def context_other_number(span: Span) -> int:
    """Vote against values labeled as an order number, version or other non-PII identifier."""
    return AGAINST * _matches_pattern(_NON_PII_NUMBER_CUE, span.before)


def context_embedded(span: Span) -> int:
    """Vote against values embedded in a longer word or number."""
    return AGAINST * (
        _matches_pattern(r"(?:\w|\d[ .-])\Z", span.before)
        or _matches_pattern(r"^\w|^[.-]\d", span.after)
    )


LABELERS = (
    regex_strict_format,
    regex_well_formed,
    regex_placeholder,
    gazetteer_listed,
    gazetteer_public,
    context_announces,
    context_other_number,
    context_embedded,
)
# Left-context features: a quote, a colon or equals sign, a line start, or a sentence boundary.
_CONTEXT_PATTERNS = (r"""["']\Z""", r"[:=]\W{0,2}\Z", r"(?:^|\n)\Z", r"[.!?] \Z")
# Feature bit layout: FOR vote per labeler, AGAINST vote per labeler, PII type, left context.
FEATURE_COUNT = 2 * len(LABELERS) + len(KINDS) + len(_CONTEXT_PATTERNS)


def find_candidates(texts: pa.Array) -> pa.Array:
    """Return each text's candidates, including those with no votes, ordered by kind and start."""
    candidates: list[list[Candidate]] = [[] for _ in range(len(texts))]
    rows_by_trigger = {
        trigger: pc.indices_nonzero(
            pc.match_substring_regex(texts, trigger)
        ).to_pylist()
        for trigger in {kind.trigger for kind in KINDS}
    }
    for kind in KINDS:
        for row in rows_by_trigger[kind.trigger]:
            candidates[row] += _find_candidates(kind, texts[row].as_py())
    return pa.array(map(_drop_covered_candidates, candidates), pa.list_(CANDIDATE))


def _drop_covered_candidates(candidates: list[Candidate]) -> list[Candidate]:
    """Drop non-base candidates fully covered by base spans, such as a phone number's local part."""
    covered = {
        pos
        for cand in candidates
        if cand.is_base
        for pos in range(cand.start, cand.end)
    }
    return [
        cand
        for cand in candidates
        if cand.is_base or not covered.issuperset(range(cand.start, cand.end))
    ]


def _find_candidates(kind: PiiKind, text: str) -> list[Candidate]:
    pattern = _compile_pattern(kind.pattern)
    candidates = []
    for match in pattern.finditer(text):
        start, end = match.span(pattern.groupindex.get("value", 0))
        before, after = (
            text[max(0, start - _CONTEXT_WINDOW_CHARS) : start],
            text[end : end + 2],
        )
        span = Span(kind, text[start:end], before, after)
        votes = [labeler(span) for labeler in LABELERS]
        is_base = kind.is_base and regex_well_formed(span) != AGAINST
        bits = [
            *(vote == label for label in (FOR, AGAINST) for vote in votes),
            *(other is kind for other in KINDS),
            *(
                _matches_pattern(context_pattern, before)
                for context_pattern in _CONTEXT_PATTERNS
            ),
        ]
        features = sum(bit << index for index, bit in enumerate(bits))
        candidates.append(Candidate(kind.name, start, end, is_base, features))
    return candidates
