"""String expressions for source data: missing values, port names and routes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# Port cities on the west coast; every other city counts as east coast.
WEST_COAST_CITIES = (
    "Los Angeles",
    "Long Beach",
    "San Pedro",
    "Oakland",
    "Seattle",
    "Tacoma",
)


def null_if_missing(field: str) -> Column:
    """Replace empty strings and ``NA`` with null."""
    return expr(f"if({field} IN ('', 'NA'), NULL, {field})")


def is_present(field: str) -> Column:
    """Return whether the field is not null, empty or ``NA``. The result is never null."""
    return expr(f"{field} IS NOT NULL AND {field} NOT IN ('', 'NA')")


def split_port(port: str) -> dict[str, Column]:
    """Split "name, city, state" into columns. Missing parts are null and only the city is trimmed."""
    parts = f"split({port}, ',')"
    return {
        "port_name": expr(f"get({parts}, 0)"),
        "city": expr(f"trim(get({parts}, 1))"),
        "state": expr(f"get({parts}, 2)"),
    }


def classify_coast(city: str) -> Column:
    """Return ``west coast`` for :data:`WEST_COAST_CITIES` and ``east coast`` for anything else, including null."""
    return when(col(city).isin(*WEST_COAST_CITIES), "west coast").otherwise(
        "east coast"
    )


def route_key() -> Column:
    """Concatenate the origin and destination ports into a route key; null if either is null."""
    return expr("concat(origin_port, ' ', dest_port)")
