"""Compile a regular expression into a Boolean query that every matching text satisfies.

Queries use trigrams of UTF-8 bytes with ASCII letters lowercased (Cox, "Regular Expression Matching
with a Trigram Index", 2012). Patterns are parsed with Python's ``re`` parser. Unsupported
constructs add no constraints, which slows the search but never causes false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _parser
from typing import NamedTuple

# Maximum number of alternative strings tracked per set.
MAX_STRINGS = 64

Strings = frozenset[bytes]
_EMPTY_STRING_ONLY: Strings = frozenset({b""})


class TrigramQuery(NamedTuple):
    """An AND or OR of trigrams and subqueries."""

    needs_all: bool
    terms: frozenset[bytes | TrigramQuery]


MATCH_ALL = TrigramQuery(True, frozenset())


class _RegexInfo(NamedTuple):
    """A regex's prefixes, suffixes and required query. If ``exact``, ``heads`` lists all matches."""

    exact: bool
    heads: Strings = _EMPTY_STRING_ONLY
    tails: Strings = _EMPTY_STRING_ONLY
    query: TrigramQuery = MATCH_ALL


_UNKNOWN = _RegexInfo(exact=False)


def build_trigram_query(pattern: re.Pattern[str]) -> TrigramQuery:
    """Return the trigram query for a pattern, or ``MATCH_ALL`` if no trigram is required."""
    facts = _analyze_sequence(
        _parser.parse(pattern.pattern, pattern.flags), pattern.flags
    )
    return _to_query(facts)


def _all_of(*queries: TrigramQuery) -> TrigramQuery:
    terms = (query.terms if query.needs_all else {query} for query in queries)
    return TrigramQuery(True, frozenset().union(*terms))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else TrigramQuery(False, terms)


def _contains_any(strings: Strings) -> TrigramQuery:
    trigram_sets = ({text[i : i + 3] for i in range(len(text) - 2)} for text in strings)
    return _any_of(TrigramQuery(True, frozenset(trigrams)) for trigrams in trigram_sets)


def _to_query(facts: _RegexInfo) -> TrigramQuery:
    return _all_of(facts.query, _contains_any(facts.heads), _contains_any(facts.tails))


def _cross_concat(prefixes: Strings, suffixes: Strings) -> Strings | None:
    if len(prefixes) * len(suffixes) > MAX_STRINGS:
        return None
    return frozenset(prefix + suffix for prefix in prefixes for suffix in suffixes)


def _analyze_concatenation(left: _RegexInfo, right: _RegexInfo) -> _RegexInfo:
    combined = _cross_concat(left.tails, right.heads)
    if combined is None:
        return _RegexInfo(
            False, left.heads, right.tails, _all_of(_to_query(left), _to_query(right))
        )
    if left.exact and right.exact:
        return _RegexInfo(True, combined, combined)
    prefixes = combined if left.exact else left.heads
    suffixes = combined if right.exact else right.tails
    return _RegexInfo(
        False,
        prefixes,
        suffixes,
        _all_of(left.query, right.query, _contains_any(combined)),
    )


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    prefixes = frozenset().union(*(branch.heads for branch in branches))
    suffixes = frozenset().union(*(branch.tails for branch in branches))
    if max(len(prefixes), len(suffixes)) > MAX_STRINGS:
        prefixes = suffixes = _EMPTY_STRING_ONLY
    elif all(branch.exact for branch in branches):
        return _RegexInfo(True, prefixes, suffixes)
    return _RegexInfo(False, prefixes, suffixes, _any_of(map(_to_query, branches)))


def _analyze_repetition(
    min_count: int, max_count: int, operand: _RegexInfo
) -> _RegexInfo:
    if min_count == 0:
        return (
            _analyze_alternation([operand, _RegexInfo(exact=True)])
            if max_count == 1
            else _UNKNOWN
        )
    facts = operand
    for _ in range(min(min_count, 3) - 1):
        facts = _analyze_concatenation(facts, operand)
    return facts._replace(exact=facts.exact and min_count == max_count <= 3)


def _analyze_character_class(items: Iterable[tuple], flags: int) -> _RegexInfo:
    code_points: set[int] = set()
    for opcode, value in items:
        if opcode.name == "LITERAL":
            code_points.add(value)
        elif opcode.name == "RANGE" and value[1] - value[0] < MAX_STRINGS:
            code_points.update(range(value[0], value[1] + 1))
        else:
            return _UNKNOWN
    # Unicode case folding lets "k" match the Kelvin sign, which the index treats as distinct.
    if len(code_points) > MAX_STRINGS or (flags & re.IGNORECASE and flags & re.UNICODE):
        return _UNKNOWN
    strings = frozenset(
        chr(code).encode(errors="surrogateescape").lower() for code in code_points
    )
    return _RegexInfo(True, strings, strings)


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> _RegexInfo:
    facts = _RegexInfo(exact=True)
    for opcode, value in nodes:
        match opcode.name, value:
            case "LITERAL", _:
                node_facts = _analyze_character_class([(opcode, value)], flags)
            case "IN", items:
                node_facts = _analyze_character_class(items, flags)
            case "BRANCH", (_, branches):
                node_facts = _analyze_alternation(
                    [_analyze_sequence(branch, flags) for branch in branches]
                )
            case "SUBPATTERN", (_, add_flags, del_flags, subpattern):
                node_facts = _analyze_sequence(
                    subpattern, (flags | add_flags) & ~del_flags
                )
            case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
                min_count,
                max_count,
                subpattern,
            ):
                node_facts = _analyze_repetition(
                    min_count, max_count, _analyze_sequence(subpattern, flags)
                )
            case "AT" | "ASSERT" | "ASSERT_NOT", _:
                continue
            case _:
                node_facts = _UNKNOWN
        facts = _analyze_concatenation(facts, node_facts)
    return facts
