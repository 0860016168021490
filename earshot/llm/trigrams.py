"""Trigram indexing and extraction of the trigrams a regular expression requires (Cox 2012).

The index is case-insensitive. A query is only a prefilter: it can return false positives but never
false negatives. Any part of a pattern that cannot be analyzed is treated as matching anything.
"""

import operator
import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.corpus import char_ngrams, document_key, text_or_empty

# Sentinel trigram under which a full index lists every document, however short its text.
INDEXED = ""

# A subpattern that expands to more strings than this is treated as matching anything.
_MAX_EXPANSIONS = 16
_MAX_CHAR_CLASS_SIZE = 6
_MAX_REPEATS = 4
# Syntax that Java and Python both accept but interpret differently: nested character classes,
# vertical whitespace, octal escapes, and the flags for comments and Unicode case.
_JAVA_SPECIFIC_SYNTAX_PATTERN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z-]*[ux]"
)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if `needs_all`) or OR of `terms`, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["str | TrigramQuery", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *[{t} if isinstance(t, str) else t.trigrams() for t in self.terms]
        )

    def holds(self, predicate: Callable):
        """Evaluate the query with a per-trigram `predicate` returning a bool or Boolean column."""
        values = [
            predicate(term) if isinstance(term, str) else term.holds(predicate)
            for term in self.terms
        ]
        return reduce(operator.and_ if self.needs_all else operator.or_, values)


def build_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index with one row per `trigram` and `key` of a document containing it.

    The full index also supports future rules. If the rules are known up front, pass their
    `trigrams` to index only those.
    """
    text = F.col("text")
    if trigrams is None:
        doc_trigrams = F.array_append(F.array_distinct(char_ngrams(text, 3)), INDEXED)
    else:
        doc_trigrams = F.filter(
            F.lit(sorted(trigrams)), lambda trigram: text.contains(trigram)
        )
    lowercased_df = docs.select(
        document_key().alias("key"), F.lower(text_or_empty()).alias("text")
    )
    return lowercased_df.select(F.explode(doc_trigrams).alias("trigram"), "key")


def add_to_index(docs: DataFrame, index_path: str) -> DataFrame:
    """Append the documents' full postings to the stored index and return the updated index.

    Sorting by trigram within partitions lets queries skip most Parquet pages and avoids skew from
    common trigrams. Adding a document twice is harmless.
    """
    postings_df = build_postings(docs)
    postings_df.sortWithinPartitions("trigram").write.parquet(index_path, mode="append")
    return docs.sparkSession.read.schema(postings_df.schema).parquet(index_path)


def extract_required_trigrams(pattern: str) -> TrigramQuery | None:
    """Return a query that every match of a Java regex satisfies; None if no trigram is required."""
    if _JAVA_SPECIFIC_SYNTAX_PATTERN.search(pattern):
        return None
    try:
        return _build_trigram_query(syntax.parse(pattern))
    except re.error:
        return None


def _build_trigram_query(sequence: Iterable[tuple]) -> TrigramQuery | None:
    """Split the nodes into runs with few expansions and require one expansion from each run."""
    clauses, run_expansions = [], {""}
    for opcode, value in sequence:
        expansions = _expand_node(opcode, value)
        if extended := _concat_expansions([run_expansions, expansions]):
            run_expansions = extended
            continue
        clauses.append(_expansions_to_query(run_expansions))
        run_expansions = expansions or {""}
        if expansions:
            continue
        if opcode is syntax.SUBPATTERN:
            clauses.append(_build_trigram_query(value[-1]))
        elif opcode is syntax.BRANCH:
            clauses.append(_or_query(map(_build_trigram_query, value[1])))
        elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[0]:
            clauses.append(_build_trigram_query(value[2]))
    return _and_query([*clauses, _expansions_to_query(run_expansions)])


def _expand_node(opcode, value) -> set[str] | None:
    """Return all strings a node matches, lowercased, or None if too many or non-ASCII."""

    def expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
        return _concat_expansions(_expand_node(*node) for node in sequence)

    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.RANGE and value[1] - value[0] < _MAX_CHAR_CLASS_SIZE:
        return _union_expansions(
            _expand_node(syntax.LITERAL, code) for code in range(value[0], value[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_expansions(
            (_expand_node(*member) for member in value), _MAX_CHAR_CLASS_SIZE
        )
    if opcode is syntax.SUBPATTERN:
        return expand_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return _union_expansions(map(expand_sequence, value[1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[1] <= _MAX_REPEATS:
        return _union_expansions(
            _concat_expansions([expand_sequence(value[2])] * count)
            for count in range(value[0], value[1] + 1)
        )
    return None


def _concat_expansions(parts: Iterable[set[str] | None]) -> set[str] | None:
    expansions = {""}
    for part in parts:
        if part is None or len(expansions) * len(part) > _MAX_EXPANSIONS:
            return None
        expansions = {prefix + suffix for prefix in expansions for suffix in part}
    return expansions


def _union_expansions(
    alternatives: Iterable[set[str] | None], max_size: int = _MAX_EXPANSIONS
) -> set[str] | None:
    alternatives = list(alternatives)
    if None in alternatives:
        return None
    expansions = set().union(*alternatives)
    return expansions if len(expansions) <= max_size else None


def _expansions_to_query(expansions: set[str]) -> TrigramQuery | None:
    return _or_query(
        _and_query(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(expansions)
    )


def _and_query(terms: Iterable[str | TrigramQuery | None]) -> TrigramQuery | None:
    required_terms = tuple(dict.fromkeys(filter(None, terms)))
    return TrigramQuery(True, required_terms) if required_terms else None


def _or_query(terms: Iterable[TrigramQuery | None]) -> TrigramQuery | None:
    alternatives = tuple(dict.fromkeys(terms))
    return None if None in alternatives else TrigramQuery(False, alternatives)
