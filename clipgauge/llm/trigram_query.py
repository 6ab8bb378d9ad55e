"""Convert a regular expression to a trigram index query (based on Cox, "Regular expression matching with a trigram
index", 2012).

Trigrams are lower-cased and consist of printable ASCII. Unsupported constructs add no constraints, so a query may
return false positives but never false negatives.
"""

import re
import warnings
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import TypeVar

# A subpattern's exact matches are enumerated only up to this many strings.
_MAX_EXACT_STRINGS = 16
_MAX_CLASS_SIZE = 8
_PRINTABLE = range(0x20, 0x7F)

Value = TypeVar("Value")


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query over trigrams and subqueries: AND if ``needs_all`` is true, otherwise OR."""

    needs_all: bool
    terms: tuple["TrigramQuery | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, str) else term.trigrams())
        }

    def evaluate(
        self,
        postings: Callable[[str], Value],
        intersect: Callable[..., Value],
        union: Callable[..., Value],
    ) -> Value:
        """Evaluate the query by combining its trigrams' posting lists. The query must not be ``MATCH_ALL``."""
        operands = (
            (
                postings(t)
                if isinstance(t, str)
                else t.evaluate(postings, intersect, union)
            )
            for t in self.terms
        )
        return reduce(intersect if self.needs_all else union, operands)


MATCH_ALL = TrigramQuery(True, ())


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


# Analysis result for a subpattern: either the exact set of strings it can match, or a query all its matches satisfy.
MatchInfo = frozenset[str] | TrigramQuery
_EMPTY_STRING = frozenset({""})


def _as_query(known: MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(known)
    )


def _analyse_concatenation(parts: Iterable[MatchInfo]) -> MatchInfo:
    """Expand the Cartesian product of adjacent exact string sets while it stays within ``_MAX_EXACT_STRINGS``."""
    segments, exact_strings = [], _EMPTY_STRING
    for part in parts:
        if isinstance(part, TrigramQuery):
            segments, exact_strings = [*segments, exact_strings, part], _EMPTY_STRING
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            segments, exact_strings = [*segments, exact_strings], part
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in part
            )
    return (
        _all_of(map(_as_query, [*segments, exact_strings]))
        if segments
        else exact_strings
    )


def _analyse_alternation(branches: list[MatchInfo]) -> MatchInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        return frozenset().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyse_character_class(members: Iterable[tuple]) -> MatchInfo:
    characters = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = argument if opcode is syntax.RANGE else (argument, argument)
        if first not in _PRINTABLE or last not in _PRINTABLE:
            return MATCH_ALL
        characters.update(chr(code).lower() for code in range(first, last + 1))
    return frozenset(characters) if len(characters) <= _MAX_CLASS_SIZE else MATCH_ALL


def _analyse(nodes: Iterable[tuple]) -> MatchInfo:
    return _analyse_concatenation(_analyse_node(*node) for node in nodes)


def _analyse_node(opcode, argument) -> MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyse_character_class([(opcode, argument)])
        case syntax.IN:
            return _analyse_character_class(argument)
        case syntax.SUBPATTERN:
            return _analyse(argument[-1])
        case syntax.BRANCH:
            return _analyse_alternation([_analyse(branch) for branch in argument[1]])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body_info = *argument[:2], _analyse(argument[2])
            if (min_repeats, max_repeats) == (0, 1):
                return _analyse_alternation([body_info, _EMPTY_STRING])
            return _analyse_concatenation(
                [body_info] * min(min_repeats, 3) + [MATCH_ALL]
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _EMPTY_STRING
    return MATCH_ALL


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if the pattern has no required trigrams.

    Spark uses Java's regex engine, while this analysis parses Python syntax. It therefore returns ``MATCH_ALL`` for
    patterns that Python cannot parse, that nest character classes, or that set the ``u`` or ``x`` flag.
    """
    if re.search(r"\[\^?\]?[^]]*(\[|&&)|\(\?[a-z]*[ux]", re.sub(r"\\.", "_", pattern)):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyse(syntax.parse(pattern)))
    except (re.error, Warning):
        return MATCH_ALL
