"""Small hand-built ledgers and uploads for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.tables import LEDGER_SCHEMA, RAW_PURCHASE_SCHEMA


def ledger(spark: SparkSession, rows: list[tuple], year: int = 2023) -> DataFrame:
    """Rows of (customer_id, 'MM-DD', amount[, segment[, has_discount]]) as a ledger table.

    Transaction IDs number each customer's rows in the order given; arrival times are the
    purchase dates.
    """
    out, seq = [], {}
    for r in rows:
        cust, md, amount = r[0], r[1], r[2]
        segment = r[3] if len(r) > 3 else None
        disc = r[4] if len(r) > 4 else False
        n = seq.get(cust, 0)
        seq[cust] = n + 1
        day = dt.date.fromisoformat(f"{year}-{md}")
        out.append((f"TXN_{cust}_{n:04d}", cust, segment, day, float(amount) if amount is not None else None,
                    disc, 10.0 if disc else 0.0, dt.datetime.combine(day, dt.time(12))))
    return spark.createDataFrame(out, LEDGER_SCHEMA)


def raw_upload(spark: SparkSession, rows: list[tuple], upload_id: int = 1) -> DataFrame:
    """Uploaded text rows of (client_id, date, amount)."""
    return spark.createDataFrame([(upload_id, c, d, a, None) for c, d, a in rows], RAW_PURCHASE_SCHEMA)


def requests(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Upload requests of (upload_id, file_name, horizon_months)."""
    return spark.createDataFrame([(u, f, h, dt.datetime(2024, 1, 1)) for u, f, h in rows],
                                 "upload_id bigint, file_name string, horizon_months int, received_at timestamp_ntz")


# Nine made-up purchases by four customers, over spans of 0 to 122 days.
SAMPLE = [
    ("11", "03-01", 100), ("11", "04-01", 300), ("11", "07-01", 200),
    ("12", "02-10", 40), ("12", "03-12", 80),
    ("13", "05-05", 900),
    ("14", "06-01", 50), ("14", "06-16", 70), ("14", "07-01", 60),
]

# Ten purchases with segments and discounts.
SMALL_LEDGER = [
    ("CUST_00001", "01-10", 4000, "premium"), ("CUST_00001", "02-10", 5000, "premium", True),
    ("CUST_00001", "04-10", 6000, "premium"),
    ("CUST_00002", "01-15", 1500, "regular"), ("CUST_00002", "04-15", 1200, "regular", True),
    ("CUST_00003", "02-01", 1000, "regular"), ("CUST_00003", "04-01", 2000, "regular"),
    ("CUST_00004", "01-20", 400, "occasional"), ("CUST_00004", "04-20", 600, "occasional"),
    ("CUST_00005", "02-14", 500, "occasional"),
]
