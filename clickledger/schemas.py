"""Schemas for the tables that the library reads and writes, with helpers to cast and validate DataFrames."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(12, 2)
RATE = DecimalType(5, 4)
MONEY = DecimalType(18, 2)
UNROUNDED_MONEY = DecimalType(22, 6)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "partners": _build_schema(
        partner_id=INTEGER, partner_name=STRING, vertical=STRING, tier=STRING
    ),
    "campaigns": _build_schema(
        campaign_id=INTEGER,
        partner_id=INTEGER,
        campaign_name=STRING,
        vertical=STRING,
        start_date=DATE,
        end_date=DATE,
        landing_page_variant=STRING,
    ),
    "traffic": _build_schema(
        traffic_id=INTEGER,
        campaign_id=INTEGER,
        date=DATE,
        device_type=STRING,
        channel=STRING,
        impressions=INTEGER,
        clicks=INTEGER,
    ),
    "conversions": _build_schema(
        conversion_id=INTEGER,
        campaign_id=INTEGER,
        date=DATE,
        orders=INTEGER,
        revenue=MONEY,
        commission_paid=UNROUNDED_MONEY,
        new_customer_flag=BOOLEAN,
    ),
    "conversion_updates": _build_schema(
        update_id=INTEGER,
        change_type=STRING,
        conversion_id=INTEGER,
        date=DATE,
        campaign_id=INTEGER,
        revenue=MONEY,
        commission_paid=UNROUNDED_MONEY,
        orders=INTEGER,
        new_customer_flag=BOOLEAN,
        reported_at=TIMESTAMP_NTZ,
    ),
    "campaign_plans": _build_schema(
        campaign_id=INTEGER,
        base_impressions=INTEGER,
        ctr=RATE,
        cvr=RATE,
        aov=PRICE,
        commission_rate=RATE,
        budget=MONEY,
    ),
    "click_log": _build_schema(
        click_id=INTEGER,
        user_id=STRING,
        session_id=STRING,
        timestamp=TIMESTAMP_NTZ,
        product_asin=STRING,
        product_category=STRING,
        product_price=PRICE,
        device_type=STRING,
        utm_source=STRING,
        utm_medium=STRING,
        utm_campaign=STRING,
        referrer_url=STRING,
        is_converted=BOOLEAN,
        commission_rate=RATE,
        received_at=TIMESTAMP_NTZ,
    ),
    "click_export": _build_schema(file_name=STRING, line_no=INTEGER, line=STRING),
    "source_audits": _build_schema(
        audit_id=INTEGER, utm_source=STRING, audit_date=DATE, is_fraud=BOOLEAN
    ),
}
SCHEMAS["trial_clicks"] = SCHEMAS["click_log"]

# Columns that a click log cannot supply. They are null in a warehouse that was built from clicks.
OPTIONAL_COLUMNS = {
    "partners": {"tier"},
    "campaigns": {"vertical", "start_date", "end_date"},
    "conversions": {"new_customer_flag"},
}

# Maps a warehouse column to the click column to fall back on when it is missing.
CLICK_FIELDS = {
    "partner_name": "utm_source",
    "campaign_name": "utm_campaign",
    "channel": "utm_medium",
    "orders": "is_converted",
    "revenue": "revenue_amt",
    "commission_paid": "commission_amt",
}


class Warehouse(NamedTuple):
    """The four tables that all reports read."""

    partners: DataFrame
    campaigns: DataFrame
    traffic: DataFrame
    conversions: DataFrame


class SchemaError(ValueError):
    """Raised when a DataFrame does not match the schema of its target table."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select, rename and cast the columns of ``table`` by name. Other columns are dropped and NaN becomes null."""
    source_types = dict(df.dtypes)
    columns = []
    for field in SCHEMAS[table]:
        source_column = (
            field.name if field.name in source_types else CLICK_FIELDS.get(field.name)
        )
        if source_types.get(source_column) in ("float", "double"):
            value = F.when(~F.isnan(source_column), F.col(source_column))
        elif source_column in source_types:
            value = F.col(source_column)
        elif field.name in OPTIONAL_COLUMNS.get(table, ()):
            value = F.lit(None)
        else:
            raise SchemaError(f"{table} needs a column {field.name}; got {df.columns}")
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(columns)


def check_schema(df: DataFrame, table: str) -> None:
    """Raise :class:`SchemaError` if ``df`` has missing required columns, undeclared columns or mismatched types."""
    expected_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[table]
    }
    actual_types = dict(df.dtypes)
    optional = OPTIONAL_COLUMNS.get(table, ())
    errors = [
        f"{name} is missing"
        for name in expected_types
        if name not in actual_types and name not in optional
    ]
    for name, type_name in actual_types.items():
        if name not in expected_types:
            errors.append(f"{name} is not declared")
        elif type_name != expected_types[name]:
            errors.append(f"{name} is {type_name}, not {expected_types[name]}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
