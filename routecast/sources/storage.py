"""Where jobs keep their outputs, checkpoints and stream state.

Everything goes under one shared folder that every executor can reach and that
is the same for every application with the same settings: ``routecast.output.dir``
when present, else the cluster's checkpoint folder (``spark.checkpoint.dir``),
else the SQL warehouse. Streams therefore resume, and forecasts replace earlier
ones, across restarts.

Published tables are versioned: each run writes a folder of its own, and the
newest complete one is the table. A failed write leaves the earlier output in
place, and frames that were read before stay readable.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SETTING = "routecast.output.dir"
CSV_NULL = "\\N"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or None when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs; raises when the session names none."""
    configured = spark.conf.get(OUTPUT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise RuntimeError(
            f"no shared folder: set {OUTPUT_SETTING} or spark.checkpoint.dir on the session"
        )
    return base.rstrip("/") + "/routecast"


def output_path(spark: SparkSession, name: str, source: str) -> str:
    """A stable location for the output of job ``name`` run over ``source``.

    Runs over the same source share the location, so a new run replaces the
    previous output; different sources never collide.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{name}/{digest}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Write ``df`` to ``path``, which has to be new."""
    writer = df.write.format(fmt)
    if fmt == "csv":
        # Nulls are written as \\N so that empty texts (an empty hub name) stay empty.
        writer = writer.option("header", "true").option("nullValue", CSV_NULL)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _hadoop(spark: SparkSession, path: str):
    """The file system of a path and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def new_version(path: str) -> str:
    """A folder for the next version of what is published at ``path``."""
    return f"{path.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, version: str) -> None:
    """Declare a version complete; Spark's table writers do this by themselves."""
    fs, marker = _hadoop(spark, f"{version}/_SUCCESS")
    fs.create(marker).close()


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version published at ``path``, or None."""
    fs, root = _hadoop(spark, path)
    if not fs.exists(root):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(root)), reverse=True)
    for name in names:
        version = f"{path.rstrip('/')}/{name}"
        if name.startswith("version=") and fs.exists(_hadoop(spark, f"{version}/_SUCCESS")[1]):
            return version
    return None


#: Versions that this process wrote, by the path they are published at.
_WRITTEN: dict[str, list[str]] = {}


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet", order_by=None) -> DataFrame:
    """Publish ``df`` at ``path`` as its newest version and return the written table.

    Reading back cuts the lineage, so callers work from durable files that
    survive the loss of any executor. ``order_by`` gives the returned frame a
    row order, since a file read does not promise one. Versions older than the
    previous one are removed if this process wrote them; those of earlier
    applications are left to the storage's own retention.
    """
    spark, version = df.sparkSession, new_version(path)
    write_table(df, version, fmt)
    written = _WRITTEN.setdefault(path, [])
    written.append(version)
    while len(written) > 2:
        fs, old = _hadoop(spark, written.pop(0))
        fs.delete(old, True)
    result = _read_version(spark, version, fmt, df.schema)
    return result.orderBy(*order_by) if order_by else result


def _read_version(spark: SparkSession, version: str, fmt: str, schema) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("nullValue", CSV_NULL)
    return (reader.schema(schema) if schema else reader).load(version)


def read_published(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """The table that :func:`write_and_read` last published at ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    return _read_version(spark, version, fmt, schema)


def lineage_cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage."""
    spark = df.sparkSession
    if checkpoint_dir(spark) is None:
        # No folder named by the cluster: use one inside the shared output folder.
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)
