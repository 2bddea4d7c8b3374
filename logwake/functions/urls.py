"""Parse request paths. Values are not decoded or normalised unless the function name says so."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    when,
)

from logwake.functions.text import substring_after, ascii_lower

_MALFORMED_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_REPLACEMENT_CHAR_PATTERN = f"(?i)%EF%BF%BD|{_REPLACEMENT_CHAR}"


def file_path(path: Column) -> Column:
    """Return the path without its query string."""
    return substring_index(path, "?", 1)


def query_string(path: Column) -> Column:
    """Return the text after the first question mark."""
    return substring_after(path, "?")


def file_name(path: Column) -> Column:
    """Return the part of the file path after the last slash."""
    return substring_index(file_path(path), "/", -1)


def directory(path: Column) -> Column:
    """Return the file path up to and including the last slash."""
    return left(path, length(file_path(path)) - length(file_name(path)))


def extension(path: Column) -> Column:
    """Return the lowercased file extension, or an empty string if the file name has no dot."""
    name = file_name(path)
    return when(
        name.contains("."), ascii_lower(substring_index(name, ".", -1))
    ).otherwise("")


def section(page: Column) -> Column:
    """Return the top-level directory name, or an empty string for pages at the site root."""
    return regexp_extract(page, "/([^/]*)/", 1)


def decode_query_param(text: Column) -> Column:
    """Decode form-encoded text once, or return it unchanged if the encoding is invalid.

    Spark's decoder turns invalid UTF-8 into replacement characters. Those sent by the client are
    masked first, so any that appear after decoding indicate invalid input.
    """
    masked = try_url_decode(regexp_replace(text, _REPLACEMENT_CHAR_PATTERN, "_"))
    is_valid = ~text.rlike(_MALFORMED_ESCAPE) & ~masked.contains(_REPLACEMENT_CHAR)
    return when(is_valid, try_url_decode(text)).otherwise(text)


def percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving plus signs. Return null if an escape is malformed."""
    return try_url_decode(replace(text, lit("+"), lit("%2B")))
