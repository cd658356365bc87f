"""Readers and writers: parquet tables, uploaded CSV files, exports and manifests."""

from ledgerlens.sources.tables import (
    LEDGER_SCHEMA,
    RAW_PURCHASE_SCHEMA,
    read_ledger,
    read_profiles,
    read_raw_purchases,
    read_segment_settings,
    read_table,
    read_upload_requests,
)

__all__ = [
    "LEDGER_SCHEMA", "RAW_PURCHASE_SCHEMA", "read_ledger", "read_profiles", "read_raw_purchases",
    "read_segment_settings", "read_table", "read_upload_requests",
]
