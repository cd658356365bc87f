"""Readers for the stored tables, with declared column types.

Each reader selects and casts the columns it declares, so a scan reads only those
columns and later filters reach the parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LEDGER_SCHEMA = StructType([
    StructField("transaction_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("segment", StringType()),
    StructField("date", DateType()),
    StructField("amount", DoubleType()),
    StructField("has_discount", BooleanType()),
    StructField("discount_percent", DoubleType()),
    StructField("ingested_at", TimestampNTZType()),
])

PROFILE_SCHEMA = StructType([
    StructField("customer_id", StringType()),
    StructField("segment", StringType()),
    StructField("first_purchase_date", DateType()),
    StructField("churn_date", DateType()),
    StructField("avg_check", DoubleType()),
    StructField("frequency_weeks", DoubleType()),
    StructField("churn_rate", DoubleType()),
])

SETTINGS_SCHEMA = StructType([
    StructField("segment", StringType()),
    StructField("share", DoubleType()),
    StructField("avg_check", DoubleType()),
    StructField("check_std", DoubleType()),
    StructField("frequency_weeks", DoubleType()),
    StructField("churn_rate", DoubleType()),
    StructField("lifetime_months", IntegerType()),
])

UPLOAD_REQUEST_SCHEMA = StructType([
    StructField("upload_id", LongType()),
    StructField("file_name", StringType()),
    StructField("horizon_months", IntegerType()),
    StructField("received_at", TimestampNTZType()),
])

# Uploaded rows stay text until cleaning decides what they mean.
RAW_PURCHASE_SCHEMA = StructType([
    StructField("upload_id", LongType()),
    StructField("client_id", StringType()),
    StructField("date", StringType()),
    StructField("amount", StringType()),
    StructField("note", StringType()),
])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; with a schema, select and cast exactly those columns."""
    df = spark.read.parquet(table_path(folder, name))
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase ledger: one row per delivered purchase record (copies included)."""
    return read_table(spark, folder, "purchase_ledger", LEDGER_SCHEMA)


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Planned customer attributes, one row per customer."""
    return read_table(spark, folder, "customer_profiles", PROFILE_SCHEMA)


def read_segment_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Scenario settings per segment (a handful of rows)."""
    return read_table(spark, folder, "segment_settings", SETTINGS_SCHEMA)


def read_upload_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per uploaded purchase file to score."""
    return read_table(spark, folder, "upload_requests", UPLOAD_REQUEST_SCHEMA)


def read_raw_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the uploaded files, as text."""
    return read_table(spark, folder, "raw_purchases", RAW_PURCHASE_SCHEMA)
