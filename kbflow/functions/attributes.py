"""Attribute text: ``key=value`` lines inside a catalogue entry's ``ext``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def attribute_value(text: Column | str, key: str) -> Column:
    """Text after the first ``key=`` in ``text`` up to the next CR, LF or end.

    Matching is case-sensitive and may start anywhere in the text.  An absent
    key gives ``''``; a NULL text gives NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    pattern = "\\Q" + key + "=\\E([^\\r\\n]*)"
    return F.regexp_extract(col, pattern, 1)
