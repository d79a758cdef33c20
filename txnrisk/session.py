"""Session settings, the shared work folder and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; a cluster's own settings take precedence
# where they are already present.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "txnrisk", **conf) -> SparkSession:
    """A session with the recommended settings (UI off; UTC; AQE with skew-join splitting)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_recommended(spark)
    return spark


def apply_recommended(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: event times are zoneless wall-clock values."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name shared storage there: its executors cannot see a folder of the
    driver's machine. Only a local session without the setting gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="txnrisk-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new, unique folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/txnrisk-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a Parquet table in the shared checkpoint folder, and read it back.

    Used before an intermediate result is read by several passes. The table survives the
    loss of an executor, cuts the lineage, and later passes read only the columns they use.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set = set()
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Make ``txnrisk`` importable in Python workers (pandas UDFs), once per application.

    The package is zipped on the driver and distributed with ``addPyFile``, as
    ``--py-files`` would do at submit time.
    """
    import zipfile

    import txnrisk

    sc = spark.sparkContext
    if not sc.getConf().contains(BATCH_ROWS):
        # rows can hold long texts; small batches keep the memory of Python workers small
        spark.conf.set(BATCH_ROWS, "1000")
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(txnrisk.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="txnrisk-pyfiles-"), "txnrisk.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
