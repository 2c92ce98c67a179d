"""Port volume, utilisation and congestion.

Import records are first aggregated to one row per port and day. Every window below runs over those daily
rows, so partition size is bounded by the number of days rather than by a port's record count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, count, expr, upper, when

from landfall.functions.columns import evaluate_once, aliased_columns
from landfall.functions.dates import calendar_parts, parse_iso_date
from landfall.functions.numeric import round_half_even
from landfall.functions.text import classify_coast, split_port
from landfall.operators.distributions import histogram

CENTRED_FRAME = (-1, 1)
TRAILING_FRAME = (-2, 0)


def compute_control_totals(imports: DataFrame) -> DataFrame:
    """Compute control totals per import file. Expects ``arrival_date`` to be already parsed as a date."""
    agg_exprs = aliased_columns(
        records="count(*)",
        undated="count_if(arrival_date IS NULL)",
        containers="coalesce(sum(containers), 0)",
        first_arrival="min(arrival_date)",
        last_arrival="max(arrival_date)",
    )
    return imports.groupBy("import_file").agg(*agg_exprs)


def compute_daily_volume(imports: DataFrame) -> DataFrame:
    """Sum containers per port and day, dropping records with a null port or an unparseable date.

    Each date has only one valid string form, so records are grouped by the raw string and parsed once per group.
    """
    return (
        imports.where("port IS NOT NULL")
        .groupBy("port", *aliased_columns(day="left(arrival_date, 10)"))
        .agg(*aliased_columns(containers="coalesce(sum(containers), 0)"))
        .select(
            "port",
            *aliased_columns(arrival_date=evaluate_once(parse_iso_date("day"))),
            "containers",
        )
        .where("arrival_date IS NOT NULL")
    )


def with_utilisation(daily: DataFrame) -> DataFrame:
    """Add ``max_cap``, the port's peak daily volume for the year, and ``cap``, daily volume as a fraction of it."""
    peak_volume = expr("max(containers) OVER (PARTITION BY port, year(arrival_date))")
    return daily.withColumn("max_cap", peak_volume).withColumn(
        "cap", round_half_even("try_divide(containers, max_cap)", 2)
    )


def port_summary(imports: DataFrame) -> DataFrame:
    """Compute the daily volume and utilisation of each port, with its name, city, state and coast."""
    return (
        compute_daily_volume(imports)
        .withColumns(calendar_parts("arrival_date", "year", "week"))
        .transform(with_utilisation)
        .withColumns(split_port("port"))
        .withColumn("coast", classify_coast("city"))
    )


def rolling_mean_cap(
    partition_cols: Sequence[str], frame: tuple[int, int], complete_only: bool = False
) -> Column:
    """Return the rolling mean of ``cap`` over a row-based window frame; days without a summary row are skipped.

    With ``complete_only``, the mean is null unless the frame is full and all of its values are non-null.
    """
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("arrival_date", "port")
        .rowsBetween(*frame)
    )
    mean = avg("cap").over(window)
    return (
        when(count("cap").over(window) == frame[1] - frame[0] + 1, mean)
        if complete_only
        else mean
    )


def congestion_profile(summary: DataFrame) -> DataFrame:
    """Smooth utilisation with a centred rolling mean, then average it per upper-cased city and day of year."""
    return (
        summary.where("city IS NOT NULL")
        .withColumn("city", upper("city"))
        .repartition("city")
        .withColumns(
            {
                **calendar_parts("arrival_date", "doy"),
                "cap": rolling_mean_cap(["city", "year"], CENTRED_FRAME),
            }
        )
        .groupBy("city", "doy")
        .agg(*aliased_columns(cap="avg(cap)"))
    )


def compute_strict_congestion_profile(summary: DataFrame) -> DataFrame:
    """Compute a profile like :func:`congestion_profile`, but per port name and from complete three-row windows only."""
    smoothed_cap = rolling_mean_cap(
        ["port_name", "year"], CENTRED_FRAME, complete_only=True
    )
    return (
        summary.repartition("port_name")
        .withColumns({**calendar_parts("arrival_date", "doy"), "cap": smoothed_cap})
        .groupBy("port_name", "doy")
        .agg(*aliased_columns(n="count(cap)", cap="avg(cap)"))
    )


def compute_trailing_utilisation(summary: DataFrame) -> DataFrame:
    """Compute each port's mean utilisation over its trailing three active days, across year boundaries."""
    trailing_mean = rolling_mean_cap(["port"], TRAILING_FRAME, complete_only=True)
    return summary.select(
        "port", "arrival_date", "cap", *aliased_columns(trailing_cap=trailing_mean)
    )


def compute_monthly_utilisation(summary: DataFrame) -> DataFrame:
    """Compute active days, total containers and mean utilisation per port and calendar month."""
    return (
        summary.withColumns(calendar_parts("arrival_date", "month"))
        .groupBy(
            "port",
            "year",
            "month",
            *aliased_columns(month_start="make_date(year, month, 1)"),
        )
        .agg(
            *aliased_columns(
                days="count(*)", containers="sum(containers)", mean_cap="avg(cap)"
            )
        )
    )


def compute_utilisation_histogram(summary: DataFrame, num_bins: int = 10) -> DataFrame:
    """Count days per port in equal-width utilisation bins, using integer hundredths to keep the binning exact."""
    counts = (
        summary.where("cap IS NOT NULL")
        .groupBy("port", *aliased_columns(hundredths="bigint(rint(cap * 100))"))
        .agg(*aliased_columns(n="count(*)"))
    )
    return histogram(counts, "hundredths", ["port"], num_bins).selectExpr(
        "port",
        "bin",
        "bin_low / 100 AS bin_low",
        "bin_high / 100 AS bin_high",
        "n AS days",
    )
