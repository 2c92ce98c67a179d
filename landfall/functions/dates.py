"""Strict date parsing and calendar parts. Malformed input returns null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Captures the three numeric components of an extract date. Any other string matches with empty groups.
_EXTRACT_DATE_PATTERN = r"(?s)^(?:(\d\d?)[/-](\d\d?)[/-](?!0000)(\d{4})|.*)\z"


def parse_extract_date(field: str, month_first: str = "false") -> Column:
    """Parse the first ten characters as day/month/year, with ``/`` or ``-`` and optional leading zeros.

    Date parsing is the largest per-row cost of cleaning. Most values are zero-padded and take a fast path
    that reorders them by byte position, which is over twice as fast as the regex fallback.

    Args:
        field: Name of the string column.
        month_first: SQL predicate that is true for rows in month/day/year format.
    """

    def slice_bytes(position: int | str, length: int) -> str:
        return f"substr(binary({field}), {position}, {length})"

    dash, slash = "binary('-')", "binary('/')"
    year = slice_bytes(7, 4)
    month = slice_bytes(f"if({month_first}, 1, 4)", 2)
    day = slice_bytes(f"if({month_first}, 4, 1)", 2)
    # The cast rejects invalid characters except at the end of the day field, and it accepts year zero.
    is_padded = (
        f"{slice_bytes(3, 1)} IN ({slash}, {dash}) AND {slice_bytes(6, 1)} IN ({slash}, {dash})"
        f" AND {slice_bytes(f'if({month_first}, 5, 2)', 1)} BETWEEN binary('0') AND binary('9')"
        f" AND {year} != binary('0000')"
    )
    return expr(f"""try_cast(CASE
            WHEN octet_length({field}) < 8 THEN NULL
            WHEN {is_padded} THEN string(concat({year}, {dash}, {month}, {dash}, {day}))
            ELSE regexp_replace(left({field}, 10), r'{_EXTRACT_DATE_PATTERN}', if({month_first}, '$3-$1-$2', '$3-$2-$1'))
        END AS date)""")


def parse_iso_date(field: str) -> Column:
    """Parse the first ten characters strictly as ``yyyy-MM-dd``."""
    return expr(
        rf"try_cast(if({field} RLIKE r'^(?!0000)\d\d\d\d-\d\d-\d\d', left({field}, 10), NULL) AS date)"
    )


def parse_dotted_date(field: str) -> Column:
    """Parse ``day.month.year``, the format exported by spreadsheets in European locales."""
    return expr(
        rf"try_to_date(if({field} RLIKE r'^\d\d?\.\d\d?\.(?!0000)\d\d\d\d\z', {field}, NULL), 'd.M.yyyy')"
    )


def weekday_name(date: str) -> Column:
    """Return the English weekday name of a date."""
    return expr(f"elt(weekday({date}) + 1, {', '.join(map(repr, WEEKDAYS))})")


def calendar_parts(date: str, *parts: str) -> dict[str, Column]:
    """Extract the requested date parts: any of ``year``, ``quarter``, ``month``, ISO ``week`` and ``doy``."""
    sql_functions = {
        "year": "year",
        "quarter": "quarter",
        "month": "month",
        "week": "weekofyear",
        "doy": "dayofyear",
    }
    return {part: expr(f"{sql_functions[part]}({date})") for part in parts}
