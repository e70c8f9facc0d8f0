"""Link credential parts within a single text by proximity.

A username, short password or host is harmless alone, but together they form a working login. Candidates are therefore
interval-joined to nearby parts in the same scope: a paragraph or a config file section.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from dialweave.llm.credentials.rules import Rule

# A scope ends at a blank line, before a ``[section]`` line, or before a ``---`` line.
_SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .:-]+\][ \t\r]*\n|---)")


class Part(NamedTuple):
    """A span matched by a rule. Offsets are in code points, and ``end`` is exclusive."""

    rule: Rule
    start: int
    end: int


def find_parts(text: str, rules: Iterable[Rule]) -> list[Part]:
    """Return all strong matches and weak candidates, sorted by start offset and then by the order of ``rules``."""
    parts = [
        Part(rule, *match.span(rule.compiled.groupindex.get("part", 0)))
        for rule in rules
        for match in rule.compiled.finditer(text)
        if rule.accepts(match)
    ]
    return sorted(parts, key=lambda part: part.start)


def compute_linked_flags(
    text: str, parts: Sequence[Part], max_distance: int
) -> list[bool]:
    """Flag each part that has a non-overlapping complementary part within ``max_distance`` in the same scope.

    A weak part is complemented by the roles in its rule's ``needs``, and a strong part by any other role. The
    relationship must be mutual, so that an unreported candidate never confirms another part.
    """
    scope_ends = [match.start() for match in _SCOPE_END.finditer(text)]
    scopes = [bisect_left(scope_ends, part.start) for part in parts]
    starts_by_rule: dict[Rule, list[tuple[int, int]]] = {}
    ends_by_rule: dict[Rule, list[tuple[int, int]]] = {}
    # Matches of the same rule never overlap, so sorting them by start also sorts them by end.
    for part, scope in zip(parts, scopes):
        starts_by_rule.setdefault(part.rule, []).append((scope, part.start))
        ends_by_rule.setdefault(part.rule, []).append((scope, part.end))
    return [
        any(
            _any_between(
                ends_by_rule[other_rule], scope, part.start - max_distance, part.start
            )
            or _any_between(
                starts_by_rule[other_rule], scope, part.end, part.end + max_distance
            )
            for other_rule in starts_by_rule
            if _is_complement(other_rule, part.rule)
            and _is_complement(part.rule, other_rule)
        )
        for part, scope in zip(parts, scopes)
    ]


def _is_complement(other_rule: Rule, rule: Rule) -> bool:
    return other_rule.role in rule.needs if rule.needs else other_rule.role != rule.role


def _any_between(
    positions: list[tuple[int, int]], scope: int, low: int, high: int
) -> bool:
    return bisect_right(positions, (scope, high)) > bisect_left(positions, (scope, low))
