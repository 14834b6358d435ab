"""Extract candidate secrets from text: matches of three base rules, plus looser matches for the network to score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from auditcast.llm.char_network import AFTER_CHARS, BEFORE_CHARS, Snippet

# High-confidence rules as (pattern, minimum value length). The span covers the whole match.
BASE_RULES = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
# Looser patterns whose span covers only the value. They match values after a credential keyword, passwords in
# URLs, and long runs of characters commonly used in keys.
LOOSE_PATTERNS = {
    "credential": r"(?ai)(?:(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth)[\"']? {0,3}[:=]>? {0,3}"
    r"[\"']?|password is |bearer |://[\w.-]{1,64}:(?=[^\s@/]{6,256}@))(?P<value>[^\s\"']{6,})",
    "token": r"(?P<value>[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{15,}={0,2})",
}
# Token candidates must mix character classes, which excludes plain words and numbers.
MIXED_CHARS_PATTERN = re.compile(
    r"[A-Za-z][+/_.-]?[0-9]|[0-9][+/_.-]?[A-Za-z]|[a-z][A-Z]"
)
TRAILING_PUNCTUATION = ".,;:!?*&%$#|)]}>"
# Any text with a candidate matches this pattern, which is much cheaper to check than the full rules.
PREFILTER_PATTERN = r"[0-9:=]|[a-z][A-Z]|AKIA|[a-f]{24}|(?i:password is |bearer )"


class Candidate(NamedTuple):
    """A span that may be a secret. ``base`` is true if it matched a base rule."""

    kind: str
    start: int
    end: int
    base: bool
    snippet: Snippet


def find_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return the candidates in each full text, sorted by start offset and then by rule and pattern order."""
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    per_text = [
        list(_iter_candidates(text.as_py())) if matched else []
        for text, matched in zip(texts, prefilter_mask)
    ]
    return [
        sorted(candidates, key=lambda candidate: candidate.start)
        for candidates in per_text
    ]


def _iter_candidates(text: str) -> Iterator[Candidate]:
    is_covered = bytearray(len(text))
    for kind, (pattern, min_length) in BASE_RULES.items():
        for match in re.finditer(pattern, text):
            if len(match["value"]) >= min_length:
                is_covered[match.start() : match.end()] = b"\1" * len(match[0])
                yield Candidate(
                    kind,
                    *match.span(),
                    True,
                    _extract_snippet(text, *match.span("value")),
                )
    seen = set()
    for kind, pattern in LOOSE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            value = (
                match["value"].partition("@")[0]
                if match[0].startswith("://")
                else match["value"]
            )
            start = match.start("value")
            end = match.start("value") + len(value.rstrip(TRAILING_PUNCTUATION))
            is_new = (start, end) not in seen and is_covered.find(0, start, end) >= 0
            if is_new and (kind != "token" or MIXED_CHARS_PATTERN.search(value)):
                seen.add((start, end))
                yield Candidate(
                    kind, start, end, False, _extract_snippet(text, start, end)
                )


def _extract_snippet(text: str, start: int, end: int) -> Snippet:
    return Snippet(
        text[max(start - BEFORE_CHARS, 0) : start],
        text[start:end],
        text[end : end + AFTER_CHARS],
    )
