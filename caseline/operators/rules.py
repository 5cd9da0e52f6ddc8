"""The report's exclusion rules as Column predicates.

Each predicate is true when a row passes the rule, false when the rule rejects it, and null
when the tested value is null; a filter treats null as a rejection, which is the behaviour
of negative SQL predicates (NOT IN, <>, NOT LIKE) on a null value. Rule lists are
parameters (``RuleSet``); ``WEEKLY_RULES`` holds the weekly building-case report's values.

Rules, numbered as reports and audits refer to them:

1. the case time lies in the inclusive window [date_from 00:00, date_to 00:00]
2. the classification code is not an excluded code
3. the case has no custom field rows, or this field row's value is allowed
4. the case type is not an excluded type
5. the case type does not start with the excluded prefix
6. the trimmed title is not the excluded title
7. the title lacks the two ordered fragments
8. the title contains none of the excluded terms
9. the trimmed title does not match the excluded pattern (SQL LIKE, no wildcard by default)
10. the address is present (an empty address is present)
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseline.functions.dates import midnight
from caseline.functions.text import match_key
from caseline.sources.layout import MONTH_COLUMN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class RuleSet:
    """The lists and literals behind rules 2 to 9."""

    excluded_codes: tuple[str, ...]
    excluded_field_values: tuple[str, ...]
    excluded_case_types: tuple[str, ...]
    excluded_type_prefix: str
    excluded_title: str
    title_fragments: tuple[str, ...]
    title_terms: tuple[str, ...]
    excluded_title_pattern: str

    def __post_init__(self) -> None:
        for name in (
            "excluded_codes",
            "excluded_field_values",
            "excluded_case_types",
            "title_fragments",
            "title_terms",
        ):
            if any(v is None for v in getattr(self, name)):
                raise ValueError(f"{name} may not hold null: NOT IN with a null rejects every row")


# The weekly building-case report's rule values, as the report has always applied them:
# excluded classification codes, custom field values, case types, the case-type prefix of
# cases referred to a new application type, the planning-case title, the two ordered title
# fragments of a referral, the "created in error" and "test case" terms, and the title of
# the business BBR effort.
WEEKLY_RULES = RuleSet(
    excluded_codes=("02.00.20", "01.02.05", "01.04.00"),
    excluded_field_values=("Aktindsigt", "Juridisk", "Adresser"),
    excluded_case_types=("Stikprøvekontrol", "Aktindsigt", "Klagesager JUR", "Klagesager BYG"),
    excluded_type_prefix="Henvist til ny ansøgningstype i BOM",
    excluded_title="Plansager",
    title_fragments=("HENVIST TIL", "ANSØGNINGSTYPE"),
    title_terms=("Fejloprettet", "testsag"),
    excluded_title_pattern="BBR Erhvervsindsats",
)


def _folded(values: tuple[str, ...]) -> list[Column]:
    # Fold the literals with the same Spark expression as the column; constant folding
    # evaluates these once at planning time.
    return [match_key(F.lit(v)) for v in values]


def date_range(c: Column | str, date_from: dt.date | str, date_to: dt.date | str) -> Column:
    """Rule 1: date_from 00:00 <= c <= date_to 00:00, on the uncast time column.

    Comparing before any cast means a case at 09:00 on date_to waits for the next run.
    The literal bounds push down to the file scan.
    """
    c = _col(c)
    return (c >= midnight(date_from)) & (c <= midnight(date_to))


def window_filter(cases, date_from: dt.date | str, date_to: dt.date | str,
                  ts_column: str = "case_ts") -> Column:
    """Rule 1 for a case table, plus partition pruning when the table has a month column.

    On the month-partitioned layout (see ``sources.layout``) the month bounds prune whole
    partition folders before any file is opened; the exact time bounds still apply.
    """
    exact = date_range(ts_column, date_from, date_to)
    if MONTH_COLUMN not in cases.columns:
        return exact
    lo = F.date_format(F.lit(_as_date(date_from)), "yyyy-MM")
    hi = F.date_format(F.lit(_as_date(date_to)), "yyyy-MM")
    return exact & F.col(MONTH_COLUMN).between(lo, hi)


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def exclude_codes(c: Column | str, codes: tuple[str, ...]) -> Column:
    """Rule 2: the folded code is not one of ``codes``."""
    return ~match_key(c).isin(_folded(codes))


def exclude_values(c: Column | str, values: tuple[str, ...]) -> Column:
    """Rule 4 (and any NOT IN on text): the folded value is not one of ``values``.

    The column is not trimmed at the left, so a leading space makes a value differ.
    """
    return ~match_key(c).isin(_folded(values))


def allowed_or_unmatched(
    value: Column | str, has_field: Column | str, excluded: tuple[str, ...]
) -> Column:
    """Rule 3, per joined field row: true without a field row, else the value is allowed.

    This is not an anti join: a case with one excluded and one allowed value keeps the
    allowed row. A field row holding null is unknown, which rejects it.
    """
    return F.when(~_col(has_field), F.lit(True)).otherwise(exclude_values(value, excluded))


def exclude_prefix(c: Column | str, prefix: str) -> Column:
    """Rule 5: the lower-cased value does not start with the lower-cased prefix."""
    return ~F.startswith(F.lower(_col(c)), F.lower(F.lit(prefix)))


def exclude_trimmed_equal(c: Column | str, value: str) -> Column:
    """Rule 6: lower(trim(c)) differs from lower(value)."""
    return F.lower(F.trim(_col(c))) != F.lower(F.lit(value))


def exclude_fragments(c: Column | str, fragments: tuple[str, ...]) -> Column:
    """Rule 7: lower(c) lacks the fragments in order, each starting after the previous ends.

    Taking the earliest occurrence of each fragment is enough: if any chain of occurrences
    exists, the chain of earliest occurrences exists too. Plain substring search, no regex.
    """
    low = F.lower(_col(c))
    found = F.lit(1)
    for fragment in fragments:
        frag = F.lower(F.lit(fragment))
        pos = F.call_function("locate", frag, low, found)
        found = F.when(pos > 0, pos + F.length(frag))
    return F.when(low.isNotNull(), found.isNull())


def exclude_containing(c: Column | str, terms: tuple[str, ...]) -> Column:
    """Rule 8: lower(c) contains none of the terms."""
    low = F.lower(_col(c))
    return ~reduce(lambda a, b: a | b, [low.contains(F.lower(F.lit(t))) for t in terms])


def exclude_trimmed_like(c: Column | str, pattern: str) -> Column:
    """Rule 9: lower(trim(c)) NOT LIKE lower(pattern). Without wildcards this is inequality."""
    return ~F.lower(F.trim(_col(c))).like(pattern.lower())


def require_present(c: Column | str) -> Column:
    """Rule 10: the value is not null; empty and blank values are present."""
    return _col(c).isNotNull()


def case_rules(rules: RuleSet) -> dict[int, Column]:
    """Rules that test only case columns (class_code, title), by number."""
    return {
        2: exclude_codes("class_code", rules.excluded_codes),
        6: exclude_trimmed_equal("title", rules.excluded_title),
        7: exclude_fragments("title", rules.title_fragments),
        8: exclude_containing("title", rules.title_terms),
        9: exclude_trimmed_like("title", rules.excluded_title_pattern),
    }


def info_rules(rules: RuleSet) -> dict[int, Column]:
    """Rules that test only detail columns (case_type, address), by number."""
    return {
        4: exclude_values("case_type", rules.excluded_case_types),
        5: exclude_prefix("case_type", rules.excluded_type_prefix),
        10: require_present("address"),
    }


def field_allowed(rules: RuleSet, value: Column | str = "field_value") -> Column:
    """Rule 3 for a row known to be a field row: the value is non-null and not excluded."""
    return F.coalesce(exclude_values(value, rules.excluded_field_values), F.lit(False))


def all_pass(predicates) -> Column:
    """AND of predicates under three-valued logic; a filter drops false and unknown."""
    return reduce(and_, list(predicates))


def passes(predicate: Column) -> Column:
    """A predicate read as a definite outcome: unknown counts as failing."""
    return F.coalesce(predicate, F.lit(False))
