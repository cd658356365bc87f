"""Session helpers: a tuned session for local runs and the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgerlens",
                  extra: dict | None = None) -> SparkSession:
    """Session with the settings the operators are tuned for.

    ANSI mode stays on (bad casts throw, so the operators use ``try_`` forms), AQE is on
    so shuffle partitions coalesce and skewed joins split at run time, streaming state is
    kept in RocksDB, and the web UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (seen transaction IDs) lives in RocksDB, off the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, setting it from ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``;
    without it this raises. Only a local master, where the machine is the whole cluster,
    falls back to a fresh folder under the system temp directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledgerlens jobs")


#: Makes Spark delete a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, name: str = "table", drop_shuffles: bool = False) -> DataFrame:
    """Write ``df`` as parquet under the checkpoint folder and read it back, cutting lineage.

    Used for customer-level tables that several later jobs read (counts, range edges,
    the final plan): they are computed once from the ledger, and a lost executor
    re-reads the written table instead of re-running the ledger aggregation. Unlike an
    RDD checkpoint, the write computes its input once, and the read-back carries file
    statistics that adaptive execution uses to size joins.

    With ``drop_shuffles`` the shuffle files behind the table are deleted once it is written, not
    when the driver happens to collect garbage. Large tables in many steps need that disk.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, f"{name}-{uuid.uuid4().hex}")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, str(drop_shuffles or before == "true").lower())
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A folder for intermediate tables beside the checkpoint folder (shared storage)."""
    base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/ledgerlens/" + name


def output_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """``out_dir``, or a new scratch folder for a job that was given none."""
    return out_dir or scratch_dir(spark, f"{name}-{uuid.uuid4().hex}")
