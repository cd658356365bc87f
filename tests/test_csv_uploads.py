"""Uploaded CSV files: exact text, and a reason for each bad file. All contents are made up for the test."""

from __future__ import annotations

import csv
import io
import os
import random

from ledgerlens.sources.csv_uploads import read_csv_uploads

HEADER = "client_id,date,amount,note"


def stored(folder: str, files: dict[int, str]) -> str:
    for upload_id, content in files.items():
        os.makedirs(f"{folder}/uploads/upload_id={upload_id}")
        with open(f"{folder}/uploads/upload_id={upload_id}/purchases.csv", "w", encoding="utf-8", newline="") as f:
            f.write(content)
    return f"{folder}/uploads"


def rows(spark, folder, files, **options):
    expected = spark.createDataFrame([(i,) for i in files] * 2, "upload_id long")
    table = read_csv_uploads(spark, expected, stored(folder, files), **options)
    assert table.columns == ["upload_id", "client_id", "date", "amount", "note", "reason"]
    return sorted((tuple(r) for r in table.collect()), key=str)


def test_reasons_and_exact_text(spark, scratch):
    files = {
        1: f'{HEADER}\n 7 ,2024-01-01,"1,5","said ""no"",\n\n then left"\n8,,"",\n',
        2: "",
        3: "client_id,date,note\n1,2024-01-01,x\n",
        4: f"{HEADER}\n1,2024-01-01,5,\n1,2,3,4,5,6\n",
        5: f'{HEADER}\n1,2024-01-01,5,\n"\n',
        6: "\ufeffnote,extra,amount,date,client_id\r\nn,e,5,2024-01-02,C-1\r\n\r\nn\r\n",
        7: HEADER,
        8: f'client_id,date\n1,2,3\n"',
        9: f'{HEADER}\n1,"a\r\nb",\x01,\x01\x02"\n',
    }
    assert rows(spark, scratch, files) == sorted([
        (1, " 7 ", "2024-01-01", "1,5", 'said "no",\n\n then left', None), (1, "8", None, None, None, None),
        (2, None, None, None, None, "EmptyFile"), (3, None, None, None, None, "MissingColumns"),
        (4, None, None, None, None, "ParseError"), (5, None, None, None, None, "ParseError"),
        (6, "C-1", "2024-01-02", "5", "n", None), (6, None, None, None, "n", None),
        (8, None, None, None, None, "ParseError"), (9, None, None, None, None, "ParseError"),
    ], key=str)


def test_random_text_survives_in_split_files(spark, scratch):
    rnd = random.Random(4)
    files, want = {}, []
    for upload_id in range(3):
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(HEADER.split(","))
        for _ in range(300):
            row = ["".join(rnd.choices(['"', ",", "\n", "ä", "b", " ", "\x01", "\t"], k=rnd.randint(1, 9))) for _ in range(4)]
            writer.writerow(row)
            want.append((upload_id, *row, None))
        files[upload_id] = out.getvalue()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        assert rows(spark, scratch, files, rows_per_range=400) == sorted(want, key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_rows_do_not_read_the_files_again(spark, scratch):
    uploads = spark.createDataFrame([(1,), (2,)], "upload_id long")
    table = read_csv_uploads(spark, uploads, stored(scratch, {1: f"{HEADER}\n1,2024-01-01,5,x\n", 2: f"{HEADER}\n", 3: f"{HEADER}\n2,2024-01-01,5,x\n"}))
    assert [tuple(r) for r in table.collect()] == [(1, "1", "2024-01-01", "5", "x", None)]
    assert not any(f"{scratch}/uploads" in file for file in table.inputFiles())
