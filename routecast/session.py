"""A SparkSession set up for the library's jobs."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

from routecast.sources.storage import OUTPUT_SETTING


def build_session(
    master: str | None = None,
    app_name: str = "routecast",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with adaptive execution and a UTC clock.

    ``checkpoint_dir`` is applied only when the cluster names no checkpoint
    folder of its own; it must be a folder every executor can reach. Job outputs
    then go there too, unless ``routecast.output.dir`` names another place.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Spark removes the checkpoint files of a frame once it is no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir() and not spark.conf.get(
        "spark.checkpoint.dir", None
    ):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        if not spark.conf.get(OUTPUT_SETTING, None):
            spark.conf.set(OUTPUT_SETTING, f"{checkpoint_dir.rstrip('/')}/routecast")
    ship_library(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    The package is zipped once per Spark application and added with
    ``addPyFile``, the same mechanism as ``--py-files``, so executors on other
    machines receive it from the driver.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="routecast-lib-")
    archive = os.path.join(archive_dir, "routecast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
