"""Text helpers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import length, substr, substring_index, translate


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, since case folding for hosts and URLs is limited to ASCII."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def substring_after(text: Column, separator: str) -> Column:
    """Return the text after the first ``separator``, or an empty string if it is absent."""
    prefix = substring_index(text, separator, 1)
    return substr(text, length(prefix) + len(separator) + 1)
