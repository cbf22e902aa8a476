"""Streaming over weekly rating snapshots as they arrive.

* :func:`start_latest_ratings` keeps the current rating per title in the streaming state
  store: a running ``max(struct(week, loaded_at, votes, rating))`` per title over valid
  rows.  In update mode each batch emits only the titles whose current row changed; the
  batch is written to ``changes/batch_id=<n>``.  Because the running value only ever
  grows, the current table is the largest emitted value per title, whatever the batch
  boundaries were.  Late rows for old weeks never win over a newer week; a restatement
  loaded later for the same week does.
* :func:`start_weekly_arrivals` counts rows per (week, title) in the state store; the
  weekly report sums those counts per week.  No watermark is used: rows may arrive many
  weeks late and none may be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.plans.history import is_valid

LATE_AFTER_SECONDS = 7 * 24 * 3600


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")
    return write


def start_latest_ratings(updates_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    current = (updates_stream.where(is_valid())
               .groupBy("tconst")
               .agg(F.max(F.struct("snapshot_ts", "loaded_at", "numVotes", "averageRating")).alias("_best"))
               .select("tconst", "_best.*"))
    writer = (current.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_batch_writer(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = spark.read.schema(
        "tconst string, snapshot_ts timestamp, loaded_at timestamp, numVotes int, averageRating double, "
        "batch_id long").parquet(out_dir)
    best = changes.groupBy("tconst").agg(
        F.max(F.struct("snapshot_ts", "loaded_at", "numVotes", "averageRating")).alias("_b"))
    return best.select("tconst", "_b.averageRating", "_b.numVotes", "_b.snapshot_ts", "_b.loaded_at")


def start_weekly_arrivals(updates_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    late = (F.unix_seconds("loaded_at") - F.unix_seconds("snapshot_ts")) >= LATE_AFTER_SECONDS
    per_title = (updates_stream.groupBy("snapshot_ts", "tconst")
                 .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")))
    writer = (per_title.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_batch_writer(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_weekly_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = spark.read.schema(
        "snapshot_ts timestamp, tconst string, rows long, late_rows long, batch_id long").parquet(out_dir)
    per_title = changes.groupBy("snapshot_ts", "tconst").agg(F.max("rows").alias("rows"),
                                                             F.max("late_rows").alias("late_rows"))
    return per_title.groupBy("snapshot_ts").agg(F.sum("rows").cast("long").alias("rows"),
                                                F.count(F.lit(1)).alias("titles"),
                                                F.sum("late_rows").cast("long").alias("late_rows"))
