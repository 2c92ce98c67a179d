"""Test column expressions against plain Python and NumPy reference implementations."""

from __future__ import annotations

import math
import random
import re
import statistics
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from landfall.functions.dates import (
    parse_dotted_date,
    parse_extract_date,
    parse_iso_date,
    weekday_name,
)
from landfall.functions.numeric import (
    round_half_even,
    student_two_sided_p,
    weighted_mean,
    weighted_std,
)
from landfall.functions.shipments import measure
from landfall.functions.text import (
    classify_coast,
    null_if_missing,
    split_port,
    route_key,
)


def evaluate(spark, expression, **columns) -> list:
    return (
        spark.createDataFrame(pa.table(columns))
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def corrupt_texts(texts: list[str], count: int) -> list[str]:
    """Generate fuzzed variants of the texts by randomly replacing, deleting or inserting characters."""
    rng, results = random.Random(1), []
    for _ in range(count):
        characters = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(characters))
            characters[position : position + rng.randrange(2)] = rng.choice(
                [*"0001239/- T+.:\t\né٣", ""]
            )
        results.append("".join(characters))
    return results


def date_or_none(year: str, month: str, day: str) -> date | None:
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


@pytest.mark.parametrize("month_first", [False, True])
def test_parse_extract_date_matches_reference_on_fuzzed_input(spark, month_first):
    def reference_parse(text: str) -> date | None:
        match = re.fullmatch(
            r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text[:10].replace("-", "/")
        )
        return match and date_or_none(
            *(match.group(3, 1, 2) if month_first else match.group(3, 2, 1))
        )

    texts = corrupt_texts(
        [
            "03-04-2017 10:30",
            "1/2/2018",
            "29/02/2020",
            "12/31/0001",
            "1/11/9999",
            "10/10/1582",
        ],
        20_000,
    )
    result = evaluate(
        spark, parse_extract_date("text", str(month_first)), text=[*texts, None]
    )
    assert result == [*map(reference_parse, texts), None]


def test_parse_iso_date_matches_reference_on_fuzzed_input(spark):
    def reference_parse(text: str) -> date | None:
        match = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text[:10])
        return match and date_or_none(*match.groups())

    texts = corrupt_texts(["2024-02-29", "0001-12-31 23:59:59"], 5_000)
    assert evaluate(spark, parse_iso_date("text"), text=texts) == list(
        map(reference_parse, texts)
    )


def test_dotted_dates_are_day_first(spark):
    texts = ["3.4.2021", "03.04.2021", "31.02.2021", "2021-04-03", None]
    assert (
        evaluate(spark, parse_dotted_date("text"), text=texts)
        == [date(2021, 4, 3)] * 2 + [None] * 3
    )


def test_weekday_names(spark):
    days = [date(2024, 1, 1), date(2024, 1, 7), None]
    assert evaluate(spark, weekday_name("day"), day=days) == ["Monday", "Sunday", None]


@pytest.mark.parametrize("digits", [0, 1, 2, 4])
def test_round_half_even_matches_numpy_on_ties(spark, digits):
    values = np.arange(-4000, 4000) * 5 / 10 ** (digits + 1)
    result = evaluate(spark, round_half_even("value", digits), value=values)
    assert result == np.round(values, digits).tolist()
    assert not any(value == 0 and math.copysign(1, value) < 0 for value in result)


@given(
    st.lists(
        st.tuples(st.integers(-3_000_000, 3_000_000), st.integers(1, 3)),
        min_size=2,
        max_size=20,
    )
)
def test_weighted_mean_and_std_match_unweighted_on_repeated_values(spark, pairs):
    values = [value for value, weight in pairs for _ in range(weight)]
    df = spark.createDataFrame([*pairs, (None, 5)], "value int, weight int")
    result = df.agg(
        weighted_mean("value", "weight"), weighted_std("value", "weight")
    ).first()
    assert tuple(result) == pytest.approx(
        (statistics.mean(values), statistics.stdev(values)), rel=1e-14
    )


def test_weighted_std_is_exact_for_edge_cases(spark):
    groups = {
        "single": [(7, 1)],
        "doubled": [(7, 2)],
        "quarter": [(0, 15), (1, 1)],
        "twentieth": [(0, 399), (7, 1)],
        "huge": [(3_000_000, 10**12), (3_000_000, 1)],
    }
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    df = spark.createDataFrame(rows, "name string, x int, n bigint")
    result = dict(df.groupBy("name").agg(weighted_std("x", "n")).collect())
    assert result == {
        "single": None,
        "doubled": 0.0,
        "quarter": 0.25,
        "twentieth": 0.35,
        "huge": 0.0,
    }


def test_student_t_p_values_match_closed_forms_and_tables(spark):
    cases = [
        (3.0, 1, 1 - 2 * math.atan(3) / math.pi),
        (-1.5, 2, 1 - 1.5 / math.sqrt(2 + 1.5**2)),
        (2.570581835636314, 5, 0.05),
        (0.0, 30, 1.0),
        (4.5, 10**13, math.erfc(4.5 / math.sqrt(2))),
        (500.0, 10**6, 0.0),
    ]
    t, dof, expected = map(list, zip(*cases, strict=True))
    assert evaluate(
        spark, student_two_sided_p("t", "df"), t=t, df=dof
    ) == pytest.approx(expected, rel=1e-8)
    assert evaluate(
        spark, student_two_sided_p("t", "df"), t=[None, 1.0], df=[5, 0]
    ) == [None, None]


def test_only_empty_string_and_na_become_null(spark):
    texts = [None, "", "NA", " ", "na", "NA "]
    assert evaluate(spark, null_if_missing("text"), text=texts) == [
        None,
        None,
        None,
        " ",
        "na",
        "NA ",
    ]


def test_split_port_trims_only_city(spark):
    ports = ["Pier, Tacoma , WA, extra", "Anchorage"]
    result = {
        name: evaluate(spark, expression, port=ports)
        for name, expression in split_port("port").items()
    }
    assert result == {
        "port_name": ["Pier", "Anchorage"],
        "city": ["Tacoma", None],
        "state": [" WA", None],
    }
    assert evaluate(spark, classify_coast("city"), city=["Tacoma", "TACOMA", None]) == [
        "west coast",
        "east coast",
        "east coast",
    ]


def test_route_key_requires_both_ports(spark):
    assert evaluate(
        spark, route_key(), origin_port=["A", None], dest_port=["B", "B"]
    ) == ["A B", None]


def test_flags_and_schedule_deviations_handle_nulls(spark):
    planned = [date(2024, 1, 5)] * 4
    actual = [date(2024, 1, 3), date(2024, 1, 5), date(2024, 1, 6), None]
    assert evaluate(
        spark, measure("poo_late"), expected_receipt=planned, actual_receipt=actual
    ) == [0, 0, 1, 1]
    assert evaluate(spark, measure("late_departure"), etd=planned, atd=actual) == [
        0,
        0,
        1,
        0,
    ]
    assert evaluate(spark, measure("po_miss"), etd=planned, atd=actual) == [
        2,
        0,
        0,
        None,
    ]
    assert evaluate(spark, measure("is_cfs"), origin_service=["CFS", "cfs", None]) == [
        1,
        0,
        0,
    ]
