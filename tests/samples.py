"""Small input tables for tests. All names and records are synthetic, including the corrupted ones."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from landfall.milestones import MILESTONES
from landfall.sources.schemas import INPUT_SCHEMAS, REQUEST_DATE_COLUMNS, SOURCE_FIELDS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

MISSING_VALUES = (None, "", "NA")
INVALID_DATES = (
    "TBA",
    "31/02/2023",
    "2023-01-05",
    "1/2/23",
    " 1/02/2023",
    "1/2/2023 9:00",
    "01/01/0000",
    "1 /1 /2023",
)
OUTLIER_DATES = ("01/01/0006", "05/05/3016", "01/01/2501", "10/10/1582")
INVALID_ISO_DATES = (
    None,
    "",
    "unknown",
    "2023-2-3",
    "2023-02-30",
    "03.02.2023",
    "0000-01-01",
)


def make_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema. Missing fields are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(records), schema)


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, records))


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_extract_record(record_id: int, **overrides) -> dict:
    """Build a raw record whose defaults pass cleaning, with ``overrides`` applied."""
    return {
        "record_id": record_id,
        "customer": "ACME",
        "batch": "history",
        "exported_at": datetime(2023, 5, 1),
        "vocc_carrier": "BLUE",
        "origin_port": "EASTHAVEN",
        "origin_country": "CHINA",
        "dest_port": "SEATTLE",
        "dest_country": "UNITED STATES",
        "book_date": "01/03/2023",
        "atd": "01/04/2023",
        "ata": "20/04/2023",
        "unload": "21/04/2023",
        **overrides,
    }


def make_csv_line(
    fields: Iterable[str | None], quoting: int = csv.QUOTE_MINIMAL
) -> bytes:
    """Encode the fields as a Latin-1 CSV line with no line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue().encode("latin-1", errors="replace")


def make_record_line(**overrides) -> bytes:
    """Encode a :func:`make_extract_record` record as a line of a customer CSV file."""
    return make_csv_line(
        make_extract_record(0, **overrides).get(field) for field in SOURCE_FIELDS
    )


def write_delivered_file(path: Path, *lines: bytes) -> None:
    """Write a source file with CRLF-separated lines, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(b"\r\n".join(lines))


def _generate_iso_date_text(rng: random.Random, day: date, spoilt: float) -> str | None:
    return (
        rng.choice(INVALID_ISO_DATES)
        if rng.random() < spoilt
        else f"{day}{rng.choice(['', ' 10:00'])}"
    )


def _generate_shipment(
    rng: random.Random, first_booking: date, span_days: int
) -> tuple[dict, dict]:
    """Generate a shipment's string and date fields, skewed so one lane and one shipper each get well over a third of rows."""
    lanes = [("BLUE", "EASTHAVEN", "SEATTLE")] * 6 + [
        (carrier, origin, destination)
        for carrier, origin in (
            ("BLUE", "SOUTH QUAY"),
            ("blue", "EASTHAVEN"),
            ("ÑAVE", "EASTHAVEN"),
        )
        for destination in ("SEATTLE", "PUERTO AÑIL")
    ]
    carrier, origin, destination = rng.choice(lanes)
    attrs = {
        "customer": rng.choice(["ACME", "ACME", "BOLT"]),
        "carrier": carrier,
        "origin_port": origin,
        "dest_port": destination,
        "shipper": rng.choice(
            ["BIG, LTD", "BIG, LTD", ' "Ünique" \\ Co ', "𝔸" + "long " * 900]
        ),
        "origin_service": rng.choice(["CFS", "CY", "CY", "cfs"]),
    }
    day_offsets = {"book_date": rng.randrange(span_days)}
    day_offsets["expected_receipt"] = day_offsets["book_date"] + rng.randint(5, 20)
    day_offsets["latest_receipt"] = day_offsets["expected_receipt"] + 2
    day_offsets["actual_receipt"] = day_offsets["expected_receipt"] + rng.randint(-3, 4)
    day_offsets["consolidation_date"] = day_offsets["actual_receipt"] + rng.randint(
        -1, 2
    )
    day_offsets["gate_in"] = day_offsets["actual_receipt"] + rng.randint(0, 4)
    day_offsets["etd"] = (day_offsets["gate_in"] + 8) // 7 * 7
    day_offsets["atd"] = day_offsets["etd"] + rng.choice([-1, 0, 0, 0, 1, 7])
    day_offsets["eta"] = day_offsets["etd"] + (15 if destination == "SEATTLE" else 30)
    day_offsets["ata"] = (
        day_offsets["eta"]
        + day_offsets["atd"]
        - day_offsets["etd"]
        + rng.randint(-1, 3)
    )
    day_offsets["unload"] = day_offsets["ata"] + rng.randint(-1, 4)
    return attrs, {
        name: first_booking + timedelta(offset) for name, offset in day_offsets.items()
    }


def _generate_messy_extracts(rng: random.Random, count: int) -> list[dict]:
    records = []
    while len(records) < count:
        attrs, dates = _generate_shipment(rng, date(2021, 9, 1), 1150)
        batch = rng.choice(["history", "history", "recent"])
        parts = ("{month:0{width}}", "{day:0{width}}")
        date_format = rng.choice("/-").join(
            [*(parts if batch == "recent" else reversed(parts)), "{year}"]
        )
        width, time_suffix = rng.choice([(1, ""), (2, ""), (2, " 08:30")])
        record = make_extract_record(
            0,
            batch=batch,
            vocc_carrier=attrs["carrier"],
            cbl_number=f"BILL{rng.randrange(4)}",
            **attrs,
        )
        for name, day in dates.items():
            record[name] = (
                date_format.format(
                    day=day.day, month=day.month, year=day.year, width=width
                )
                + time_suffix
            )
        record |= {
            "booking_number": f"B{rng.randrange(300)}",
            "po_number": "17",
            "actual_measurement": "-2.5",
        }
        record |= {
            "equipment_number": f"BOX{rng.randrange(3)}",
            "exported_at": datetime(2024, 1, rng.randint(1, 3)),
        }
        for field in SOURCE_FIELDS:
            if rng.random() < 0.03:
                record[field] = rng.choice(
                    MISSING_VALUES
                    + (
                        INVALID_DATES + OUTLIER_DATES
                        if field in dates
                        else ("Seattle ",)
                    )
                )
        for _ in range(rng.choice([1, 1, 2, 3])):
            records.append({**record, "record_id": len(records) + 1})
    return records


def _generate_messy_extract_lines(extracts: list[dict]) -> list[dict]:
    headers = [
        b"Name,Name",
        b",Name",
        b'"Unnamed: 0",Name',
        b'"",Name',
        b"Unnamed: 01,Name",
        b"Only a header",
    ]
    lines = []
    for file_id, header in enumerate(headers):
        batch, index_field = ("recent" if file_id % 2 else "history"), ["7"] * (
            file_id in (1, 2, 3)
        )
        records = [
            record
            for record in extracts[file_id * 40 : file_id * 40 + 60]
            if record["batch"] == batch
        ]
        quoting = csv.QUOTE_ALL if file_id == 2 else csv.QUOTE_MINIMAL
        body = [
            make_csv_line(
                index_field + [record.get(field) for field in SOURCE_FIELDS], quoting
            )
            for record in records
        ]
        malformed = [
            b"",
            b"*** page break ***",
            body[0][:60],
            body[0] + b",extra",
            body[0] + b'"',
            b'x"y' + body[0],
        ]
        content = [header] if file_id == 5 else [header, *body[:5], *malformed, *body]
        file_name = ["ACME.csv", "BOLT.csv.csv", "ACME.CSV"][file_id % 3]
        lines += [
            {
                "file_id": file_id,
                "line_no": line_no,
                "batch": batch,
                "file_name": file_name,
                "raw_line": line,
            }
            for line_no, line in enumerate(content, 1)
        ]
    return lines


def _generate_messy_csv_lines() -> list[dict]:
    files = [
        [
            b',n,"x, ""y""",n',
            b"0,+3,-1.5,a",
            b'1,NA,"2",\xe9',
            b"",
            b"2,007,2",
            b'3,4,"cut',
            b'4,"",2,1',
            b"5,10,9,",
        ],
        [b"only,header"],
        [b'mis"quoted', b"1"],
        [b"", b"1"],
        [b"one", b"1" * 22, b"", b"5", b"5", b"1,200"],
        [b"dates", b"2024-01-01", b"1."],
    ]
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "folder": "other",
            "file_name": "any.csv",
            "raw_line": line,
        }
        for file_id, lines in enumerate([*files, files[0]])
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_messy_imports(rng: random.Random, count: int) -> list[dict]:
    ports = ["Pier 1, Seattle, Washington"] * 6 + ["Muelle,  Puerto Añil , Florida"] * 4
    ports += [
        "Pier 2, SEATTLE, Washington",
        "Pier 1,Tacoma",
        "Anchorage",
        "a, b, c, d",
        "Idle, Nome, Alaska",
        "",
        None,
    ]
    records = []
    for _ in range(count):
        port = rng.choice(ports)
        day = date(2022, 1, 1) + timedelta(rng.randrange(1096))
        records.append(
            {
                "import_file": rng.randint(1, 12),
                "port": port,
                "arrival_date": _generate_iso_date_text(rng, day, spoilt=0.03),
                "containers": (
                    0
                    if port == "Idle, Nome, Alaska"
                    else rng.choice([None, 0, 1, 5, 8, 20, 40])
                ),
                "goods": rng.choice(
                    [None, "", "toys, wooden", 'two\nlines "quoted"\r\n', "back\\"]
                ),
            }
        )
    return records + records[:50]


def _generate_messy_requests(rng: random.Random, count: int) -> list[dict]:
    requests = []
    for request_id in range(count):
        attrs, dates = _generate_shipment(rng, date(2025, 1, 1), 90)
        request = {
            "request_id": request_id,
            "shipment_ref": rng.choice(
                [None, 1, 1, 1, rng.randrange(60), rng.randrange(60), rng.randrange(60)]
            ),
            "requested_at": datetime(2025, 3, rng.randint(1, 4)),
            "milestone": rng.choice(
                [m.name for m in MILESTONES] * 4 + ["Booked", "", None]
            ),
            **{
                name: (
                    rng.choice([*MISSING_VALUES, "NEW"])
                    if rng.random() < 0.04
                    else value
                )
                for name, value in attrs.items()
            },
            **{
                name: _generate_iso_date_text(rng, dates[name], spoilt=0.06)
                for name in REQUEST_DATE_COLUMNS
            },
        }
        requests.append(request)
    return requests + requests[::7]


def _generate_messy_log(
    rng: random.Random, runs: list[dict], num_records: int
) -> list[dict]:
    log = [
        {
            "record_id": record_id,
            "run_id": run_id,
            "y_hat": rng.choice(
                [
                    None,
                    math.nan,
                    math.inf,
                    24.5,
                    24.5,
                    *(rng.uniform(15, 45) for _ in range(9)),
                ]
            ),
            "scored_at": datetime(2024, 1, 1)
            + timedelta(hours=12 * rng.randrange(120)),
        }
        for record_id in range(1, num_records + 5, 3)
        for run_id in [run["run_id"] for run in runs[:-1]] + [999]
    ]
    return log + log[::5]


def generate_messy_tables() -> dict[str, list[dict]]:
    """Generate small versions of all input tables with missing values, duplicates, outlier dates, unusual text and key skew."""
    rng = random.Random(7)
    extracts = _generate_messy_extracts(rng, 900)
    runs = [
        {
            "run_id": run_id,
            "milestone": milestone,
            "family": "linear" if run_id % 5 == 4 else "forest",
            "depth": None if run_id % 5 == 4 else run_id,
            "trees": None if run_id % 5 == 4 else 10,
            "in_service": run_id < 6,
            "trained_on": date(2023, 12, 1),
        }
        for run_id, milestone in enumerate(
            [m.name for m in MILESTONES] * 3 + ["departed", "depart"]
        )
    ]
    holidays = [
        f"{year}-02-{day:02d} 00:00"
        for year in (2022, 2023, 2023, 2024, 2025)
        for day in range(1, 15)
    ]
    return {
        "shipment_extracts": extracts,
        "extract_lines": _generate_messy_extract_lines(extracts),
        "csv_lines": _generate_messy_csv_lines(),
        "port_imports": _generate_messy_imports(rng, 4000),
        "transport_requests": _generate_messy_requests(rng, 300),
        "forecast_log": _generate_messy_log(rng, runs, len(extracts)),
        "model_runs": runs,
        "holiday_calendar": [
            {"holiday_date": day} for day in (*holidays, *INVALID_ISO_DATES)
        ],
    }
