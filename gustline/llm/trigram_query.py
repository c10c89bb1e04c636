"""Convert a regular expression into a Boolean query over the trigrams that any matching text must contain.

The conditions are necessary but not sufficient for a match. They use lowercase ASCII trigrams, so they apply
to both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Above these limits, a set of possible strings is not selective enough to justify looking up its trigrams.
_MAX_CLASS_SIZE = 8
_MAX_STRINGS = 64

# Spark uses Java regex syntax. Python's parser would misinterpret nested or intersected character classes,
# \v, octal escapes, and the Unicode-case and free-spacing flags.
_INCOMPATIBLE_SYNTAX_PATTERN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\[|&&|\\[v0]|\(\?[a-z]*[ux]"
)


@dataclass(frozen=True)
class AllOf:
    """Logical AND of subqueries. An empty conjunction matches any text."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Logical OR of subqueries."""

    parts: frozenset["Query"]


# A plain string is a trigram that the text must contain.
Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or return MATCH_ALL if no required trigram can be derived."""
    if _INCOMPATIBLE_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def collect_trigrams(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(collect_trigrams, query.parts))
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    """Return the strings that a node sequence matches, or a trigram query if there are too many to enumerate."""
    strings, conditions = {""}, []
    for match_info in (_analyze_node(opcode, args) for opcode, args in nodes):
        if not isinstance(match_info, set):
            conditions += [_as_query(strings), match_info]
            strings = {""}
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            conditions.append(_as_query(strings))
            strings = match_info
        else:
            strings = {prefix + suffix for prefix in strings for suffix in match_info}
    return _all_of([*conditions, _as_query(strings)]) if conditions else strings


def _analyze_node(opcode: object, args: object) -> set[str] | Query:
    match opcode, args:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case syntax.IN, members:
            chars = _union_alternatives([_analyze_node(*member) for member in members])
            return (
                chars
                if isinstance(chars, set) and len(chars) <= _MAX_CLASS_SIZE
                else MATCH_ALL
            )
        case syntax.BRANCH, (_, alternatives):
            return _union_alternatives(
                [_analyze_sequence(alternative) for alternative in alternatives]
            )
        case (syntax.SUBPATTERN, (_, _, _, subpattern)) | (
            syntax.ATOMIC_GROUP,
            subpattern,
        ):
            return _analyze_sequence(subpattern)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            subpattern,
        ):
            if max_count <= 3:
                return _union_alternatives(
                    [
                        _analyze_sequence(list(subpattern) * count)
                        for count in range(min_count, max_count + 1)
                    ]
                )
            return _as_query(_analyze_sequence(list(subpattern) * min(min_count, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL


def _union_alternatives(alternatives: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_as_query, alternatives))


def _as_query(known: set[str] | Query) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in known
    )


def _conjuncts(query: Query) -> frozenset[Query]:
    return query.parts if isinstance(query, AllOf) else frozenset([query])


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(*map(_conjuncts, queries))
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    """Combine queries with OR, dropping redundant alternatives that are stricter than another (absorption law)."""
    queries = set(queries)
    parts = frozenset(
        query
        for query in queries
        if not any(_conjuncts(other) < _conjuncts(query) for other in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
