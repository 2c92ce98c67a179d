"""Declared schemas, as ordered mappings from column name to SQL type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from landfall.milestones import LABEL_COLUMNS

Schema = Mapping[str, str]

# Encoding of the source files, using the charset name that Spark accepts.
LATIN_1 = "ISO-8859-1"

# The 42 fields of a customer extract in file order, with their logical types. All are ingested as strings.
_EXTRACT_LAYOUT = {
    "po_line_uploaded": "date",
    "poh_client_date": "date",
    "poh_upload_date": "date",
    "book_date": "date",
    "receipt_date": "date",
    "consolidation_date": "date",
    "etd": "date",
    "eta": "date",
    "atd": "date",
    "ata": "date",
    "consignee": "text",
    "po_number": "text",
    "origin_service": "text",
    "dest_service": "text",
    "consignee_name": "text",
    "carrier": "text",
    "vocc_carrier": "text",
    "carrier_scac": "text",
    "cbl_number": "text",
    "booking_number": "text",
    "shipper": "text",
    "supplier": "text",
    "buyer": "text",
    "seller": "text",
    "origin_port": "text",
    "origin_country": "text",
    "dest_port": "text",
    "dest_country": "text",
    "actual_measurement": "number",
    "earliest_receipt": "date",
    "expected_receipt": "date",
    "latest_receipt": "date",
    "actual_receipt": "date",
    "empty_dispatch": "date",
    "gate_in": "date",
    "loaded_on_vessel": "date",
    "consolidation_date_2": "date",
    "unload": "date",
    "gate_out": "date",
    "empty_return": "date",
    "equipment_number": "text",
    "confirmation_date": "date",
}
SOURCE_FIELDS = tuple(_EXTRACT_LAYOUT)
SOURCE_DATE_FIELDS = tuple(
    field for field, logical_type in _EXTRACT_LAYOUT.items() if logical_type == "date"
)

SHIPMENT_TEXT_COLUMNS = (
    "shipper",
    "carrier",
    "origin_port",
    "origin_country",
    "dest_port",
    "dest_country",
    "origin_service",
    "equipment_number",
)
SHIPMENT_DATE_COLUMNS = (
    "book_date",
    "expected_receipt",
    "latest_receipt",
    "actual_receipt",
    "consolidation_date",
    "gate_in",
    "etd",
    "atd",
    "eta",
    "ata",
    "unload",
)
REQUEST_TEXT_COLUMNS = (
    "milestone",
    "customer",
    "carrier",
    "shipper",
    "origin_port",
    "dest_port",
    "origin_service",
)
REQUEST_DATE_COLUMNS = (
    "book_date",
    "expected_receipt",
    "latest_receipt",
    "actual_receipt",
    "gate_in",
    "etd",
    "atd",
    "eta",
)

TYPED_SHIPMENTS_SCHEMA: Schema = {
    "record_id": "bigint",
    "customer": "string",
    **dict.fromkeys(SHIPMENT_TEXT_COLUMNS, "string"),
    **dict.fromkeys(SHIPMENT_DATE_COLUMNS, "date"),
    **dict.fromkeys(LABEL_COLUMNS, "int"),
}
CLEAN_SHIPMENTS_SCHEMA: Schema = {
    **TYPED_SHIPMENTS_SCHEMA,
    "doy": "int",
    "city": "string",
    "cap": "double",
    "holiday": "int",
}

INPUT_SCHEMAS: Mapping[str, Schema] = {
    "shipment_extracts": {
        "record_id": "bigint",
        "customer": "string",
        "batch": "string",
        "exported_at": "timestamp_ntz",
        **dict.fromkeys(SOURCE_FIELDS, "string"),
    },
    "extract_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "batch": "string",
        "file_name": "string",
        "raw_line": "binary",
    },
    "port_imports": {
        "import_file": "bigint",
        "bill_number": "string",
        "port": "string",
        "arrival_date": "string",
        "containers": "bigint",
        "goods": "string",
    },
    "transport_requests": {
        "request_id": "bigint",
        "shipment_ref": "bigint",
        "requested_at": "timestamp_ntz",
        **dict.fromkeys(REQUEST_TEXT_COLUMNS + REQUEST_DATE_COLUMNS, "string"),
    },
    "forecast_log": {
        "record_id": "bigint",
        "run_id": "bigint",
        "y_hat": "double",
        "scored_at": "timestamp_ntz",
    },
    "model_runs": {
        "run_id": "bigint",
        "milestone": "string",
        "family": "string",
        "depth": "int",
        "trees": "int",
        "in_service": "boolean",
        "trained_on": "date",
    },
    "holiday_calendar": {"holiday_date": "string"},
    "csv_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "folder": "string",
        "file_name": "string",
        "raw_line": "binary",
    },
    "header_names": dict.fromkeys(("folder", "header", "field"), "string"),
}

# Source file schemas for the input tables whose files include column names.
SOURCE_FILE_SCHEMAS: Mapping[str, Schema] = {
    "port_imports": {
        name: dtype
        for name, dtype in INPUT_SCHEMAS["port_imports"].items()
        if name != "import_file"
    },
    "transport_requests": INPUT_SCHEMAS["transport_requests"],
    "holiday_calendar": dict.fromkeys(("holiday_date", "holiday_name"), "string"),
}


class SchemaError(ValueError):
    """Raised when an input is missing columns required by its declared schema."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise :class:`SchemaError` listing any required columns that are missing from ``source``."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(f"{source} lacks required columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Select the declared columns and cast them to their declared types.

    Missing columns raise an error. Passing the schema to a reader would instead fill them with nulls,
    making them indistinguishable from missing values.
    """
    actual_schema = dict(df.dtypes)
    require_columns(actual_schema, schema, source)
    if list(actual_schema.items()) == list(schema.items()):
        return df
    return df.selectExpr(
        *(f"cast(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )
