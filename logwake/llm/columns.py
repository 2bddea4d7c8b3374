"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat_ws,
    expr,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    transform,
    trim,
    when,
)

# A raw word: a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_CHARS = r"\p{L}\p{N}\p{M}"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal of 64-bit integers."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is 0 or less."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def array_sum(values: Column, term: Callable[[Column], Column]) -> Column:
    """Sum the integer expression ``term`` over the elements of an array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + term(x))


def normalized_words(text: Column) -> Column:
    """Extract lowercase alphanumeric words, ignoring whitespace and punctuation."""
    # Listing a-z first avoids Unicode property lookups for most characters.
    return regexp_extract_all(lower(text), lit(f"[a-z{_ALPHANUMERIC_CHARS}]+"), 0)


def normalized_text(text: Column) -> Column:
    """Join ``normalized_words`` with single spaces, using one regex match per clause, not per word."""
    # Explicitly listed characters are matched through a table, avoiding Unicode property lookups.
    latin1_alnum = "".join(filter(str.isalnum, map(chr, range(256))))
    clause_pattern = rf"[{_ALPHANUMERIC_CHARS}][ {latin1_alnum}]*[[ {latin1_alnum}][{_ALPHANUMERIC_CHARS}]]*"
    clauses = regexp_extract_all(lower(text), lit(clause_pattern), 0)

    def collapse_spaces(joined: Column) -> Column:
        return when(
            joined.contains("  "), regexp_replace(joined, "  +", " ")
        ).otherwise(joined)

    return trim(let(array_join(clauses, " "), collapse_spaces))


def shingles(words: Column, length: int) -> Column:
    """Return all space-joined shingles of ``length`` consecutive words.

    An array shorter than ``length`` yields one shingle, and an empty array yields none.
    ``words`` is evaluated once per shingle, so pass a plain column or a value bound by ``let``.
    """
    n_shingles = least(size(words), greatest(size(words) - (length - 1), lit(1)))
    return transform(
        index_range(n_shingles), lambda i: concat_ws(" ", F.slice(words, i + 1, length))
    )
