"""Clean raw extract records into typed shipments with labels, port congestion and a holiday flag."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from landfall.functions.columns import evaluate_once, aliased_columns
from landfall.functions.dates import calendar_parts, parse_extract_date, parse_iso_date
from landfall.functions.shipments import MEASURES, required_columns
from landfall.functions.text import is_present, null_if_missing
from landfall.operators.joins import join_lookup
from landfall.sources.schemas import (
    CLEAN_SHIPMENTS_SCHEMA,
    SOURCE_DATE_FIELDS,
    SOURCE_FIELDS,
    TYPED_SHIPMENTS_SCHEMA,
)

# Dates are month-first in the recent batch and day-first in all other batches.
MONTH_FIRST = "batch = 'recent'"

# A book date is invalid if its year sorts after LATEST_BOOK_YEAR as a string, or it contains a known mistyped year.
LATEST_BOOK_YEAR = "2500"
MISTYPED_YEARS = ("3016", "6186", "2528", "7340", "0006")

DROP_REASONS = ("out_of_scope", "not_unloaded", "bad_book_date")
CONGESTION_COLUMNS = frozenset({"doy", "city", "cap"})


@dataclass(frozen=True)
class CleaningRules:
    """Rules for filtering shipment records and resolving their carrier.

    Attributes:
        dest_country: Only records with this destination country are kept.
        origin_countries: If given, only records from these countries are kept.
        carrier_fields: Fields to coalesce into the carrier code, in priority order.
    """

    dest_country: str = "UNITED STATES"
    origin_countries: tuple[str, ...] = ()
    carrier_fields: tuple[str, ...] = ("vocc_carrier", "cbl_number")

    def checks(self) -> dict[str, Column]:
        """Return the conditions a valid record must meet, in order, keyed by drop reason."""
        in_scope = col("dest_country") == self.dest_country
        if self.origin_countries:
            in_scope &= col("origin_country").isin(*self.origin_countries)
        typo_conditions = [f"substr(book_date, 7, 4) > '{LATEST_BOOK_YEAR}'"]
        typo_conditions += [f"contains(book_date, '{year}')" for year in MISTYPED_YEARS]
        valid_book_date = expr(
            f"book_date IS NULL OR NOT ({' OR '.join(typo_conditions)})"
        )
        return dict(
            zip(
                DROP_REASONS,
                (in_scope, is_present("unload"), valid_book_date),
                strict=True,
            )
        )

    def drop_reason(self) -> Column:
        """Return the drop reason of the first failed check, or null for a valid record."""
        return coalesce(
            *(
                when(passed, None).otherwise(reason)
                for reason, passed in self.checks().items()
            )
        )

    def carrier(self) -> Column:
        """Return the operating carrier's code: the first non-missing value of ``carrier_fields``."""
        return coalesce(*map(null_if_missing, self.carrier_fields))


DEFAULT_RULES = CleaningRules()


def filter_valid_records(
    extracts: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep records that are in scope, have an unload date and have no mistyped book date."""
    in_scope, is_unloaded, valid_book_date = rules.checks().values()
    return extracts.where(in_scope & is_unloaded & valid_book_date)


def parse_shipments(
    extracts: DataFrame,
    columns: Iterable[str] = TYPED_SHIPMENTS_SCHEMA,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Filter raw records and parse them into typed columns, without a shuffle. Does not deduplicate.

    Args:
        extracts: Records with the 42 source fields and ``batch``.
        columns: Output columns: source fields, measures such as labels and legs, or other columns of
            ``extracts``, which pass through. Only the fields they depend on are read and parsed.
        rules: Rules for filtering records and resolving the carrier.
    """

    def parse_column(name: str) -> Column | str:
        if name == "carrier":
            return rules.carrier()
        if name in SOURCE_DATE_FIELDS:
            return evaluate_once(parse_extract_date(name, "_month_first"))
        return null_if_missing(name) if name in SOURCE_FIELDS else name

    columns = list(columns)
    return (
        filter_valid_records(extracts, rules)
        .selectExpr("*", f"{MONTH_FIRST} AS _month_first")
        .select(
            *aliased_columns(
                **{name: parse_column(name) for name in required_columns(columns)}
            )
        )
        .selectExpr(
            *(
                f"{MEASURES[name].sql} AS {name}" if name in MEASURES else name
                for name in columns
            )
        )
    )


def holiday_dates(calendar: DataFrame) -> DataFrame:
    """Return the distinct dates in a holiday calendar, dropping unparseable values and all other columns."""
    return (
        calendar.select(*aliased_columns(holiday_date=parse_iso_date("holiday_date")))
        .dropna()
        .distinct()
    )


def with_holiday(
    shipments: DataFrame, holidays: DataFrame, date_col: str = "etd"
) -> DataFrame:
    """Add ``holiday``: 1 if ``date_col`` is one of :func:`holiday_dates`, else 0."""
    lookup_df = holidays.selectExpr(f"holiday_date AS {date_col}", "1 AS holiday")
    return join_lookup(shipments, lookup_df, [date_col]).withColumn(
        "holiday", expr("coalesce(holiday, 0)")
    )


def with_congestion(shipments: DataFrame, profile: DataFrame) -> DataFrame:
    """Add ``doy``, ``city`` and ``cap``: the destination port's typical congestion on the ETA's day of year."""
    lookup_df = profile.selectExpr("city AS dest_port", "doy", "city", "cap")
    return join_lookup(
        shipments.withColumns(calendar_parts("eta", "doy")),
        lookup_df,
        ["dest_port", "doy"],
    )


def clean_shipments(
    extracts: DataFrame,
    profile: DataFrame | None,
    holidays: DataFrame | None,
    columns: Iterable[str] = CLEAN_SHIPMENTS_SCHEMA,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Parse and enrich raw records; enrichment never adds or drops a row. Supports streaming DataFrames.

    ``profile`` and ``holidays`` are joined only if ``columns`` includes a column they provide, and may be
    ``None`` otherwise.
    """
    columns = list(columns)
    needs_congestion = not CONGESTION_COLUMNS.isdisjoint(columns)
    needs_holiday = "holiday" in columns
    base_columns = [
        name for name in columns if name not in CONGESTION_COLUMNS and name != "holiday"
    ]
    base_columns += ["dest_port", "eta"] if needs_congestion else []
    base_columns += ["etd"] if needs_holiday else []
    shipments = parse_shipments(extracts, dict.fromkeys(base_columns), rules)
    if needs_congestion:
        shipments = with_congestion(shipments, profile)
    if needs_holiday:
        shipments = with_holiday(shipments, holidays)
    return shipments.selectExpr(*columns)


def dropped_records(
    extracts: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the records that fail validation, with all original columns plus the drop ``reason``."""
    return extracts.withColumn("reason", rules.drop_reason()).where(
        "reason IS NOT NULL"
    )


def cleaning_funnel(
    extracts: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the records dropped by each check and the records kept, per customer and batch."""
    drop_count_exprs = {
        reason: f"count_if(reason = '{reason}')" for reason in DROP_REASONS
    }
    return (
        extracts.withColumn("reason", evaluate_once(rules.drop_reason()))
        .groupBy("customer", "batch")
        .agg(
            *aliased_columns(
                records="count(*)", **drop_count_exprs, kept="count_if(reason IS NULL)"
            )
        )
    )
