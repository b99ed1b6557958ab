"""Continuous ingestion of demand history with Structured Streaming.

Raw history files are read as an unbounded stream of arrivals, in any
batching. Late rows (shipped long before they were loaded) count whatever
their delay: no watermark ever drops them. Progress lives in a checkpoint
folder, so a stopped job resumes where it stopped without losing or
repeating rows.

Two jobs:

* :func:`ingest_history` appends the cleaned rows to the clean history table
  and the defective records (one row per record) to a quarantine table,
  both through Spark's exactly-once file sink.
* :func:`maintain_daily_totals` keeps route-day demand totals in a state
  store and upserts the changed route-days into a totals table after every
  micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routecast.columns import DAY, DEMAND, ROUTE
from routecast.operators.quality import RECORD_KEY, defect_reason
from routecast.sources.history import bound_first, clean_history
from routecast.sources.storage import latest_version, new_version, write_table

RECORDS = "records"
BATCH = "batch"
KEYS = [*ROUTE, DAY]
TOTALS = f"{', '.join(f'{name} string' for name in ROUTE)}, {DAY} date, {DEMAND} double, {RECORDS} long, {BATCH} long"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isFile()


def read_arrivals(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw history under ``source`` as a stream of Parquet file arrivals.

    ``source`` is a folder of Parquet files (new files are new arrivals) or a
    single Parquet file, which is then watched inside its folder by name.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return bound_first(reader.option("pathGlobFilter", name).load(folder))
    return bound_first(reader.load(source))


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query has processed what is there; its failure is raised."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")


def ingest_history(
    spark: SparkSession,
    source: str,
    clean_table: str,
    quarantine_table: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Stream raw history into the clean history and quarantine tables.

    Clean rows follow the history cleaning rules (rows with a missing hub are
    not part of the clean history). Quarantined records carry the first defect
    that applies: missing_hub, missing_day or bad_demand; repeated copies of a
    record are quarantined once, which keeps one state entry per defective
    record. With ``available_now`` the queries process everything present and
    stop; otherwise they keep running and the caller owns them.
    """
    arrivals = read_arrivals(spark, source, max_files_per_trigger)
    root = checkpoint_root.rstrip("/")

    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{root}/{name}")
            .queryName(f"{name}_{abs(hash(root)) % 10**8}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start(path)

    clean = clean_history(arrivals)
    defects = (
        arrivals.select(F.col(RECORD_KEY), defect_reason(arrivals).alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates([RECORD_KEY])
    )
    queries = (start(clean, clean_table, "clean"), start(defects, quarantine_table, "quarantine"))
    if available_now:
        for query in queries:
            run_to_end(query)
    return queries


def _rows(spark: SparkSession, table: str) -> DataFrame:
    """The latest merged totals with the changes of later batches; older changes are not read."""
    changes = spark.read.schema(TOTALS).parquet(f"{table}/changes")
    version = latest_version(spark, f"{table}/merged")
    if version is None:
        return changes
    merged = spark.read.schema(TOTALS).parquet(version)
    through = merged.agg(F.max(BATCH)).first()[0]
    return merged.unionByName(changes.where(F.col(BATCH) > F.lit(through)))


def _newest(rows: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct(DEMAND, RECORDS, BATCH), BATCH).alias("newest")
    return rows.groupBy(*KEYS).agg(newest).select(*KEYS, "newest.*")


def read_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current route-day totals of a table kept by :func:`maintain_daily_totals`."""
    return _newest(_rows(spark, table)).drop(BATCH)


def _upsert(table: str, merge_every: int):
    def write_batch(changed: DataFrame, batch_id: int) -> None:
        # A replayed batch has the same totals again, so its repeated rows change nothing.
        changes = changed.withColumn(BATCH, F.lit(batch_id).cast("long"))
        changes.write.mode("append").partitionBy(BATCH).parquet(f"{table}/changes")
        if (batch_id + 1) % merge_every == 0:
            merged = _newest(_rows(changed.sparkSession, table))
            if not merged.isEmpty():
                write_table(merged, new_version(f"{table}/merged"))

    return write_batch


def maintain_daily_totals(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    merge_every: int = 50,
) -> StreamingQuery:
    """Keep per route-day demand totals of the cleaned stream, upserted each batch.

    Dated clean rows are summed per route and day in the state store (no
    watermark, so arbitrarily late rows still count). Each micro-batch emits
    only the route-days it changed, with their running totals and the number of
    the batch; :func:`read_daily_totals` takes the newest row of each. After
    every ``merge_every`` batches the changes are merged into one row per
    route-day, so that readers need not go through the whole past. Merged changes
    and earlier merged versions are no longer read and may be removed.
    """
    clean = clean_history(read_arrivals(spark, source, max_files_per_trigger)).where(F.col(DAY).isNotNull())
    totals = clean.groupBy(*KEYS).agg(F.sum(DEMAND).alias(DEMAND), F.count(F.lit(1)).alias(RECORDS))
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert(table, merge_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        run_to_end(query)
    return query
