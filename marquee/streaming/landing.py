"""Streaming load of landed lines into the staging tables, exactly once across restarts.

Each micro-batch is one staging load.  Its id joins the id that Spark keeps in the stream's
checkpoint and the number of the batch: a batch replayed after a stop rewrites its own
folders, and a stream with a new checkpoint leaves earlier loads alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marquee.sources.staging import StagingWarehouse


def start_landed_ingest(lines_stream: DataFrame, warehouse: StagingWarehouse, checkpoint_dir: str,
                        name: str = "landed", available_now: bool = True) -> StreamingQuery:
    warehouse.create_tables()
    run_name = f"{name}-{uuid.uuid4().hex}"
    streams = lines_stream.sparkSession.streams

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = next(query.id for query in streams.active if query.name == run_name)
        warehouse.load(batch, load_id=f"{name}-{stream_id}-{batch_id:012d}")

    writer = lines_stream.writeStream.queryName(run_name).option("checkpointLocation", checkpoint_dir).foreachBatch(load_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
