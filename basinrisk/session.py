"""Spark session helpers and shared output locations."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Session settings the jobs are written for: UTC timestamps, adaptive query
# execution (runtime join selection, partition coalescing, skew splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # remove checkpoint files once the DataFrames reading them are gone
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "basinrisk", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises if the session has none: lineage cuts and job outputs must land on
    storage that every executor can reach.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return value


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when it is unset.

    On a cluster ``fallback`` must be a folder that all executors share.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def broadcast_measured_tables(spark: SparkSession) -> None:
    """Let the session broadcast a table in a join only once its size is measured.

    Estimates before a run miss the rows that ``explode`` adds and how far files are
    compressed, so tables of many times the session's limit pass through the driver.
    The limit stays as it is; adaptive execution applies it to the rows really there.
    """
    static, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    limit = spark.conf.get(static)
    if limit != "-1" and spark.conf.get("spark.sql.adaptive.enabled") == "true":
        spark.conf.set(measured, spark.conf.get(measured, None) or limit)
        spark.conf.set(static, "-1")


def output_dir(spark: SparkSession, table: str, source: str) -> str:
    """Default location of a job's output table.

    ``spark.basinrisk.output.dir`` wins when set; otherwise the table goes under
    the shared checkpoint folder. The folder is keyed by the input location, so
    jobs over different inputs never overwrite each other.
    """
    base = spark.conf.get("spark.basinrisk.output.dir", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/basinrisk-output"
    key = hashlib.sha1(os.path.abspath(source).encode() if "://" not in source
                       else source.encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{key}/{table}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Reliable checkpoints survive lost executors, unlike local ones.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas UDFs).

    The package folder is zipped once per Spark context and distributed with
    ``addPyFile``. Set ``spark.basinrisk.shipPackage=false`` when the package
    is already installed on the executors.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or spark.conf.get("spark.basinrisk.shipPackage", "true") == "false":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="basinrisk-pyfiles-")
    archive = os.path.join(folder, "basinrisk.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            if "__pycache__" in dirpath:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
