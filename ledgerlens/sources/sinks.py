"""Writers and readers for exported tables, manifests, uploads and quarantine.

Exports are folders of UTF-8 CSV part files with a header (one part per task), so
writing scales with the cluster; readers declare every column type. Writers never remove
existing output: each run writes new folders, and readers take the newest run.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ledgerlens.sources.tables import LEDGER_SCHEMA

UPLOAD_COLUMNS = ("client_id", "date", "amount")

EXPORTED_LEDGER_DDL = ("transaction_id STRING, customer_id STRING, segment STRING, date DATE, amount DOUBLE, "
                       "has_discount BOOLEAN, discount_percent DOUBLE")
EXPORTED_RESULTS_DDL = ("customer_id STRING, total_revenue DOUBLE, avg_check DOUBLE, frequency BIGINT, "
                        "std_check DOUBLE, segment STRING, first_date DATE, last_date DATE, lifetime_months DOUBLE, "
                        "clv_simple DOUBLE, clv_with_trend DOUBLE, clv_normalized DOUBLE, clv_category STRING")


class MissingColumnsError(ValueError):
    """An input lacks required columns."""


class EmptyInputError(ValueError):
    """An input has no rows (before or after cleaning)."""


def check_contract(df: DataFrame, required=UPLOAD_COLUMNS) -> DataFrame:
    """Raise naming the missing columns, or when ``df`` has no rows; return ``df`` otherwise."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    if df.isEmpty():
        raise EmptyInputError("the input has no rows")
    return df


def read_purchases_csv(spark: SparkSession, path: str, upload_id: int | None = None) -> DataFrame:
    """Read an uploaded purchase CSV (header row) as text with a declared schema.

    Only ``client_id``, ``date`` and ``amount`` are kept (extra columns are allowed); a
    file lacking one of them is rejected by name. Quoted text may hold commas, doubled
    quotes and line breaks. Reading a row with too many or too few fields fails.
    """
    layout = {"header": True, "escape": '"', "multiLine": True, "mode": "FAILFAST"}
    header = spark.read.options(**layout).csv(path).columns
    missing = [c for c in UPLOAD_COLUMNS if c not in header]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    text_schema = ", ".join(f"`{c}` STRING" for c in header)
    # All columns are parsed: with fewer, a row of another length would pass.
    out = (spark.read.options(**layout).option("columnPruning", False).schema(text_schema).csv(path)
           .select(*UPLOAD_COLUMNS))
    if upload_id is not None:
        out = out.select(F.lit(upload_id).cast("long").alias("upload_id"), "*")
    return out


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV part files with a header into a new folder ``path``."""
    df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").csv(path)


def run_folder(base: str, run_time: dt.datetime) -> str:
    """The folder of one run under ``base``; names sort by run time."""
    return f"{base}/runs/{run_time.strftime('%Y%m%dT%H%M%S%f')}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the folders in ``path``; none if it doesn't exist."""
    if not folder_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory())


def latest_run(spark: SparkSession, base: str, last_file: str = "metadata/_SUCCESS") -> str:
    """The newest finished run under ``base``, which has the file that is written last (an export's manifest)."""
    jvm = spark.sparkContext._jvm
    runs = jvm.org.apache.hadoop.fs.Path(f"{base}/runs")
    fs = runs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(runs)
                   if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), last_file)))
    if not names:
        raise FileNotFoundError(f"no finished run under {base}")
    return f"{base}/runs/{names[-1]}"


def read_exported(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Read the newest exported ledger and results with declared types; a bad value fails the read."""
    folder = latest_run(spark, base)
    opts = {"header": True, "mode": "FAILFAST"}
    tx = spark.read.options(**opts).schema(EXPORTED_LEDGER_DDL).csv(f"{folder}/transactions")
    res = spark.read.options(**opts).schema(EXPORTED_RESULTS_DDL).csv(f"{folder}/clv_results")
    return tx, res


def write_manifest(stats: DataFrame, path: str, settings: dict, run_time: dt.datetime) -> None:
    """Write one JSON row: run time, settings (as JSON text) and the statistics row."""
    row = stats.select(
        F.lit(run_time.isoformat()).alias("generated_at"),
        F.lit(json.dumps(settings, sort_keys=True, ensure_ascii=False)).alias("settings"),
        F.struct(*stats.columns).alias("statistics"),
    )
    row.coalesce(1).write.mode("errorifexists").json(path)


def read_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Read the newest run's manifest and pick out the headline figures."""
    m = spark.read.json(f"{latest_run(spark, base)}/metadata")
    return m.select("generated_at", "statistics.total_customers", "statistics.total_transactions",
                    "statistics.total_revenue", "statistics.avg_transaction", "statistics.clv_stats")


def write_results(df: DataFrame, base: str) -> DataFrame:
    """Write ``df`` as the newest run under ``base`` and return the written table."""
    path = run_folder(base, dt.datetime.now(dt.timezone.utc))
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_results(spark: SparkSession, base: str) -> DataFrame:
    """The newest table that ``write_results`` finished under ``base``."""
    return spark.read.parquet(latest_run(spark, base, "_SUCCESS"))


def export_localized(localized: DataFrame, base: str, at: dt.datetime | None = None) -> str:
    """Write localized results as CSV into ``<base>/clv_export_<yyyyMMdd_HHmmss>``; return the folder."""
    at = at or dt.datetime.now(dt.timezone.utc)
    path = f"{base}/clv_export_{at.strftime('%Y%m%d_%H%M%S')}"
    write_csv_table(localized, path)
    return path


def table_fingerprint(df: DataFrame, **params) -> DataFrame:
    """Order-free content fingerprint of a table plus parameters, for change detection."""
    h = F.xxhash64(*[F.when(F.col(c).isNull(), F.lit("N")).otherwise(F.concat(F.lit("S"), F.col(c).cast("string")))
                     for c in df.columns])
    tag = json.dumps(params, sort_keys=True)
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(h.cast("decimal(38,0)")).alias("_s")).select(
        "row_count", F.sha2(F.concat_ws(":", F.lit(tag), F.col("row_count").cast("string"),
                                        F.coalesce(F.col("_s").cast("string"), F.lit("0"))), 256).alias("fingerprint"))


__all__ = ["LEDGER_SCHEMA", "check_contract", "read_purchases_csv", "write_csv_table", "read_exported",
           "write_manifest", "read_manifest", "run_folder", "latest_run", "write_results", "read_results", "export_localized", "table_fingerprint"]
