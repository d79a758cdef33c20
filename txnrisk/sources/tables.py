"""Table scans and sinks.

A stored table is a folder of its own: ``data`` holds one Parquet folder for each write, and ``commits`` tells which
of them make up the table. A write counts once its commit is there, so readers see a table before or after it, never
between, and a job that broke off leaves the table as it was. Replacing a table deletes nothing; the data of earlier
versions stays until its owner removes it. One job at a time may write to a table.

Writers conform to a fixed schema by column name and readers pass that schema, so a table that does not exist
reads as an empty typed DataFrame.
"""

from __future__ import annotations

import uuid
from collections import namedtuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.schemas import RAW_SCHEMA, conform

COMMIT_SCHEMA = "commit long, replaces boolean, part string, instead_of string"
LONGEST_METHOD = "spark.sql.codegen.hugeMethodLimit"
Watchlists = namedtuple("Watchlists", ["bad_ips", "drop_houses", "target_bins"])


def pin_utc(spark: SparkSession) -> None:
    # Event times and stamps are zoneless wall-clock text; every job reads them as UTC.
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(LONGEST_METHOD) == "65535":
        # Java only interprets methods above 8000 bytes, as the one for all columns of a transaction would be
        spark.conf.set(LONGEST_METHOD, "8000")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` inputs."""
    pin_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of files rather than one file."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the cluster when it yields fewer splits than task slots.

    A large table arrives in many row groups and keeps its scan splits (no
    shuffle); a small file written as one row group would otherwise put all
    row-level cleansing into a single task. Nothing is cached, so every job sees
    the files that are there when it runs.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw transactions with the fixed 37-column text schema."""
    pin_utc(spark)
    return spread(spark.read.schema(RAW_SCHEMA).parquet(f"{folder.rstrip('/')}/raw_transactions.parquet"))


def read_watchlists(spark: SparkSession, folder: str) -> Watchlists:
    """The listed IPs, drop-house addresses and card BINs."""
    return Watchlists(
        read_input(spark, folder, "bad_ips").select("ip_address"),
        read_input(spark, folder, "drop_houses").select("address"),
        read_input(spark, folder, "target_bins").select("card_bin"),
    )


def _parts(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """(number of commits, data folders of the current version)."""
    commits = read_table_or_empty(spark, f"{path}/commits", COMMIT_SCHEMA).orderBy("commit").collect()
    start = max((i for i, c in enumerate(commits) if c["replaces"]), default=0)
    gone = {c["instead_of"] for c in commits[start:]}
    return len(commits), [f"{path}/data/{c['part']}" for c in commits[start:] if c["part"] not in gone]


def _commit(df: DataFrame, path: str, schema: StructType, replaces: bool) -> DataFrame:
    """Write ``df`` as a new part of the table and commit it; returns the part."""
    spark, path, part = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    conform(df, schema).write.parquet(f"{path}/data/{part}")
    number, _ = _parts(spark, path)
    spark.createDataFrame([(number, replaces, part, None)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return spark.read.schema(schema).parquet(f"{path}/data/{part}")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current rows of a stored table; none if there is no such table."""
    _, parts = _parts(spark, path.rstrip("/"))
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def replace_table(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Replace a table with ``df``, which may read the table itself; returns the written rows."""
    return _commit(df, path, schema, True)


def append_table(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Append ``df`` to a table, which is created if there is none; returns the written rows."""
    return _commit(df, path, schema, False)


def read_table_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current rows of a stored table and, as ``_part``, the data folder that holds each."""
    return read_table(spark, path, schema).withColumn("_part", F.regexp_extract(F.input_file_name(), ".*/data/(.+)/[^/]+$", 1))


def rewrite_parts(df: DataFrame, path: str, schema: StructType) -> None:
    """Replace the data folders named in ``_part`` with the rows of ``df``; all others stay as they are."""
    spark, path, new = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    parts = [r[0] for r in df.select("_part").distinct().collect()]  # one for each write to the table
    if not parts:
        return
    place = F.array_position(F.lit(parts), F.col("_part"))
    df.select(*schema.names, place.alias("place")).write.partitionBy("place").parquet(f"{path}/data/{new}")
    number, _ = _parts(spark, path)
    commits = [(number + i, False, f"{new}/place={i + 1}", part) for i, part in enumerate(parts)]
    spark.createDataFrame(commits, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def land_raw(batch: DataFrame, path: str, reset: bool = False) -> None:
    """Land a batch as 37 text columns: replace the raw table on reset, append otherwise.

    Values are kept byte for byte; nothing is parsed, trimmed or de-duplicated.
    """
    (replace_table if reset else append_table)(batch, path, RAW_SCHEMA)


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet folder with a fixed schema; one that does not exist reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create an empty typed table at ``path`` if there is none; return the table."""
    if not _parts(spark, path.rstrip("/"))[1]:
        append_table(spark.createDataFrame([], schema), path, schema)
    return read_table(spark, path, schema)
