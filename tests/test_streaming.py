"""Streaming ingestion equals the batch jobs, in any batching and across restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import normalise
from routecast.plans import jobs
from routecast.streaming import ingest


def _split_by_month(spark, small_dir):
    """The history rewritten as one Parquet file per load month, to arrive in several batches."""
    folder = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    raw = spark.read.parquet(os.path.join(small_dir, "desi_records.parquet"))
    months = [r[0] for r in raw.select(F.date_format("loaded_at", "yyyy-MM")).distinct().orderBy(F.lit(1)).collect()]
    for month in sorted(months):
        part = raw.where(F.date_format("loaded_at", "yyyy-MM") == month)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "staging", month))
    return folder, raw


def test_daily_totals_survive_restarts(spark, small_dir):
    folder, raw = _split_by_month(spark, small_dir)
    source = os.path.join(folder, "incoming")
    os.makedirs(source)
    staged = sorted(os.listdir(os.path.join(folder, "staging")))
    table, checkpoint = os.path.join(folder, "totals"), os.path.join(folder, "checkpoint")
    half = len(staged) // 2
    for chunk in (staged[:half], staged[half:]):
        for month in chunk:
            for name in os.listdir(os.path.join(folder, "staging", month)):
                if name.endswith(".parquet"):
                    os.link(os.path.join(folder, "staging", month, name), os.path.join(source, f"{month}-{name}"))
        # Each run stops after what is present; the next run resumes from the checkpoint.
        ingest.maintain_daily_totals(spark, source, table, checkpoint, max_files_per_trigger=3, merge_every=2)
    ingest.maintain_daily_totals(spark, source, table, checkpoint, max_files_per_trigger=3, merge_every=2)
    got = ingest.read_daily_totals(spark, table)
    assert len(os.listdir(os.path.join(table, "merged"))) >= 2
    assert normalise(got.collect()) == normalise(jobs.daily_demand(spark, small_dir).collect())


def test_history_ingestion_matches_batch_cleaning(spark, small_dir):
    folder, _ = _split_by_month(spark, small_dir)
    source = os.path.join(folder, "incoming")
    os.makedirs(source)
    for month in sorted(os.listdir(os.path.join(folder, "staging"))):
        for name in os.listdir(os.path.join(folder, "staging", month)):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, "staging", month, name), os.path.join(source, f"{month}-{name}"))
    clean, held = os.path.join(folder, "clean"), os.path.join(folder, "quarantine")
    for _ in range(2):
        ingest.ingest_history(spark, source, clean, held, os.path.join(folder, "ck"), max_files_per_trigger=4)
    assert normalise(spark.read.parquet(clean).collect()) == normalise(jobs.history(spark, small_dir).collect())
    assert normalise(spark.read.parquet(held).collect()) == normalise(
        jobs.history_quarantine(spark, small_dir).collect()
    )
