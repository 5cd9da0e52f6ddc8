"""Text expressions the report uses for comparison and cleaning.

The report compares text the way a case-insensitive, padded SQL collation would: letter
case is ignored and trailing spaces do not count, while leading spaces, tabs, no-break
spaces and combining marks do. ``match_key`` is that comparison as a value, so equality,
IN lists and DISTINCT can all be written on it. Only U+0020 counts as a space anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str, case_sensitive: bool = False) -> Column:
    """Comparison key: Unicode lower case (unless ``case_sensitive``), trailing U+0020 removed.

    Null stays null. Two values compare equal in the report exactly when their keys are equal.
    """
    c = _col(c)
    return F.rtrim(c) if case_sensitive else F.rtrim(F.lower(c))


def trim_text(c: Column | str) -> Column:
    """Remove U+0020 from both ends; tabs, no-break spaces and inner spaces stay."""
    return F.trim(_col(c))


def default_if_null(c: Column | str, value: str = "") -> Column:
    """A missing value becomes ``value`` (the empty string by default)."""
    return F.coalesce(_col(c), F.lit(value))


def halve_spaces(c: Column | str) -> Column:
    """Replace each pair of spaces by one, in a single left-to-right pass.

    A run of n spaces becomes ceil(n/2) spaces; the result is not scanned again, so this is
    deliberately not a collapsing regular expression.
    """
    return F.replace(_col(c), F.lit("  "), F.lit(" "))


def nfc(c: Column | str) -> Column:
    """Unicode NFC form (a letter plus combining mark becomes the composed letter).

    Spark SQL has no normalization function, but Spark ships ICU4J (for its collations),
    whose static ``Normalizer.compose(text, false)`` is NFC. It is called with the built-in
    ``reflect`` on the JVM, only for values with a character from U+0300 up, since NFC changes
    no text below that; all other values, nulls included, pass through unchanged.
    """
    c = _col(c)
    composed = F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False)
    )
    return F.when(c.rlike(r"[^\x{0}-\x{2FF}]"), composed).otherwise(c)


def address_key(c: Column | str) -> Column:
    """Loose address key: NFC, lower case, outer U+0020 removed, inner runs made single."""
    return F.regexp_replace(F.trim(F.lower(nfc(c))), " {2,}", " ")
