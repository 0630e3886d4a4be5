"""Finding and redacting credentials through a trigram inverted index.

The index is partitioned by document, as in a search engine: each segment of up to 256 documents
has its own postings, built where the texts lie, so no text is shuffled and no trigram is a hot
key. A rule's expression runs only on the documents that its Boolean trigram query selects from
the postings. One more rule therefore costs a few look-ups per segment and not a pass over the
corpus. A rule without mandatory trigrams selects every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from crossfoot.llm.support.arrays import changes, flat_bytes, per_text
from crossfoot.llm.support.rows import free_name
from crossfoot.llm.support.words import lower_ascii
from crossfoot.llm.trigram_queries import Query, required_trigrams

SEGMENT_DOCUMENTS = 256
_FINDINGS = "array<struct<kind: string, start: long, end: long, secret_start: long>>"
_FINDING = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "secret_start": pa.int64(),
    }
)


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches are leftmost and do not overlap; classes and case are ASCII.

    The secret is the group named ``secret``, which must end the match, or else the whole match.
    A match whose secret is shorter than ``min_length`` is dropped.
    """

    kind: str
    pattern: str
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Credentials with a published format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule(
        "bearer", r"(?i:authorization: *bearer) +(?P<secret>[\w.~+/=-]+)", min_length=16
    ),
    Rule("url_password", r"://[^\s:/@]+:(?P<secret>[^\s/@\[]+)(?=@)"),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class Segment:
    """The postings of every trigram in up to 256 texts, as sorted ``trigram * 256 + text``."""

    def __init__(self, texts: pa.Array):
        data, offsets = flat_bytes(texts)
        padded = np.concatenate([lower_ascii(data), np.zeros(4, np.uint8)])
        entries = np.ndarray(len(data), ">u4", padded, strides=1) & np.uint32(
            0xFFFFFF00
        )
        entries |= np.repeat(np.arange(len(texts), dtype=np.uint8), np.diff(offsets))
        crossing = (offsets[1:, None] - [1, 2]).ravel()
        entries = np.sort(np.delete(entries, crossing[crossing >= 0]))
        self._entries = entries[changes(entries)]
        self._everything = (1 << len(texts)) - 1
        self._read: dict[bytes, int] = {}

    def select(self, query: Query | bytes) -> int:
        """The texts that satisfy a query or hold a trigram, as the bits of a number."""
        if isinstance(query, bytes):
            return self._postings(query)
        selected = self._everything if query.needs_all else 0
        for term in query.terms:
            if not query.needs_all:
                selected |= self.select(term)
            elif not (selected := selected & self.select(term)):
                break
        return selected

    def _postings(self, trigram: bytes) -> int:
        if trigram not in self._read:
            lowest = np.uint32(int.from_bytes(trigram) << 8)
            start = self._entries.searchsorted(lowest)
            stop = self._entries.searchsorted(lowest | 255, "right")
            holds = np.zeros(SEGMENT_DOCUMENTS, bool)
            holds[self._entries[start:stop] & 255] = True
            self._read[trigram] = int.from_bytes(np.packbits(holds[::-1]).tobytes())
        return self._read[trigram]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add ``secrets``: each match's ``kind``, ``start``, ``end`` and ``secret_start``.

    Positions count code points from 0, and the end is exclusive. Matches are ordered by start,
    then as their rules are listed; those of different rules may overlap. A null or empty text has
    none. Each row is scanned on its own, over its whole length.
    """
    return docs.withColumn("secrets", per_text(_scanner(rules), _FINDINGS, "text"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace every secret in ``text`` by the mask, and overlapping ones by a single mask.

    What leads up to a secret, such as ``password=``, stays. Texts without one, null and empty ones
    among them, are not changed. For the others, ``length_column`` gets the new length.
    """
    scan = _scanner(rules)

    def masked_where_needed(texts: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()), scan(texts).to_pylist(), strict=True)
        masked = [
            _masked(raw.as_py(), found, mask) if found else None for raw, found in rows
        ]
        return pa.array(masked, pa.binary())

    masked = free_name(docs, "masked")
    updates = {"text": coalesce(masked, "text")}
    if length_column:
        updates[length_column] = coalesce(length(masked), length_column)
    changed = per_text(masked_where_needed, "binary", "text").cast("string")
    return docs.withColumn(masked, changed).withColumns(updates).drop(masked)


def _masked(raw: bytes, findings: list[dict], mask: str) -> bytes:
    text = raw.decode(errors="surrogateescape")
    parts, done = [], 0
    for start, end in sorted(
        (found["secret_start"], found["end"]) for found in findings
    ):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]]).encode(errors="surrogateescape")


def _scanner(rules: Sequence[Rule]) -> Callable[[pa.Array], pa.Array]:
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    queries = [required_trigrams(pattern) for pattern in patterns]

    def scan_segment(texts: pa.Array) -> list[list[tuple]]:
        segment = Segment(texts)
        candidates = [segment.select(query) for query in queries]
        findings = []
        for number, raw in enumerate(texts.cast(pa.large_binary()).to_pylist()):
            text = (raw or b"").decode(errors="surrogateescape")
            found = [
                finding
                for rule, pattern, selected in zip(
                    rules, patterns, candidates, strict=True
                )
                if selected >> number & 1
                for finding in _verify(rule, pattern, text)
            ]
            findings.append(sorted(found, key=lambda finding: finding[1]))
        return findings

    def scan(texts: pa.Array) -> pa.Array:
        starts = range(0, len(texts), SEGMENT_DOCUMENTS)
        segments = (
            scan_segment(texts[start : start + SEGMENT_DOCUMENTS]) for start in starts
        )
        return pa.array(
            [found for each in segments for found in each], pa.list_(_FINDING)
        )

    return scan


def _verify(rule: Rule, pattern: re.Pattern[str], text: str) -> list[tuple]:
    secret = pattern.groupindex.get("secret", 0)
    return [
        (rule.kind, *match.span(), match.start(secret))
        for match in pattern.finditer(text)
        if match.end(secret) - match.start(secret) >= rule.min_length
    ]
