"""Upload cleaning, validation, scoring per upload and the resumable scoring job."""

from __future__ import annotations

import os

import pytest

from ledgerlens.operators import cleaning
from ledgerlens.sources import sinks
from tests.ledgers import raw_upload

# Dirty uploaded rows (made up for the test): bad dates, bad amounts, odd client codes.
DIRTY = [
    ("CUST_00007", "2023-01-01", "100"), ("A7-B99", "2023-01-31", "300"), ("guest", "2023-02-01", "50"),
    (None, "2023-02-02", "70"), ("CUST_00008", "not-a-date", "10"), ("CUST_00008", "2023-02-30", "10"),
    ("CUST_00009", "2023-03-01", "0"), ("CUST_00009", "2023-03-02", "-5"), ("CUST_00009", "2023-03-03", "NaN"),
]


def test_cleaning_and_rejects_partition_the_rows(spark):
    raw = raw_upload(spark, DIRTY)
    clean = cleaning.clean_purchases(raw)
    rejects = {(r["client_id"], r["date"], r["amount"]): r["reason"] for r in cleaning.purchase_rejects(raw).collect()}
    assert clean.count() + len(rejects) == len(DIRTY)
    assert sorted(r["client_number"] for r in clean.collect()) == [0, 0, 7, 7]
    assert rejects[("CUST_00008", "not-a-date", "10")] == "bad_date"
    assert rejects[("CUST_00008", "2023-02-30", "10")] == "bad_date"
    assert rejects[("CUST_00009", "2023-03-03", "NaN")] == "bad_amount"


def test_missing_column_is_named(spark, scratch):
    path = os.path.join(scratch, "upload.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("client_id,date,total\n1,2023-01-01,10\n")
    with pytest.raises(sinks.MissingColumnsError, match="amount"):
        sinks.read_purchases_csv(spark, path)


def test_csv_upload_reads_as_text(spark, scratch):
    path = os.path.join(scratch, "upload.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("client_id,date,amount,note\n007,2023-01-01,10.50,x\nguest,2023-01-02,NA,\n")
    df = sinks.read_purchases_csv(spark, path, upload_id=5)
    assert df.columns == ["upload_id", "client_id", "date", "amount"]
    assert [tuple(r) for r in df.collect()] == [(5, "007", "2023-01-01", "10.50"), (5, "guest", "2023-01-02", "NA")]
    with pytest.raises(sinks.EmptyInputError):
        sinks.check_contract(df.filter("false"))


def test_quoted_csv_text_and_rows_of_another_length(spark, scratch):
    path = os.path.join(scratch, "quoted.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('client_id,date,amount\n"say ""hi"", ok",2024-01-01,5\n"two\nlines",2024-01-02,6\n')
    assert [tuple(r) for r in sinks.read_purchases_csv(spark, path).collect()] == [
        ('say "hi", ok', "2024-01-01", "5"), ("two\nlines", "2024-01-02", "6")]
    broken = os.path.join(scratch, "broken.csv")
    with open(broken, "w", encoding="utf-8") as f:
        f.write("client_id,date,amount\n1,2024-01-01,5,6,7\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        sinks.read_purchases_csv(spark, broken).collect()


def test_white_space_and_long_client_codes(spark):
    raw = raw_upload(spark, [("\t7", "\t2024-01-01\n", "\r5.5 "), ("12345678901234567890", "2024-01-01", "1"),
                             ("0012345678901234567890", "2024-01-01", "2"), ("98765432109876543210", "2024-01-01", "3")])
    rows = {float(r["amount"]): r["client_number"] for r in cleaning.clean_purchases(raw).collect()}
    assert rows[5.5] == 7
    assert rows[1.0] == rows[2.0] < 0 and rows[3.0] < 0 and rows[1.0] != rows[3.0]
