"""Exact duplicates found by a stream that remembers every text it has seen.

The stream's state is kept on disk (RocksDB) and never expires.  For each digest of a
normalised text it holds the largest document id, which names the row that stays and finds
its content in the documents table, and the number of rows.  Texts are summed up before the
shuffle, so a text copied a billion times is one small row per task.  Where a digest was hit
more than once, the full texts behind it are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.stages import lower_ascii, read_documents, session_conf, stored
from marquee.session import new_work_dir

ROCKSDB = {"spark.sql.streaming.stateStore.providerClass":
           "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
           # With many small stores, room set aside for each one's log would outweigh the state.
           "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}


def sha256_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _normalised(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    texts = documents.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
    return texts.withColumn("digest", digest(F.col("text")))


def remember_texts(arriving: DataFrame, work_dir: str, digest: Callable[[Column], Column] = sha256_digest) -> DataFrame:
    """Run the stream over all documents that have arrived; (digest, keep_id, group_size).

    ``work_dir`` holds the stream's checkpoint, with its state, and the groups each batch
    changed.  Run again with the same folder, it takes in only what is new.
    """
    spark = arriving.sparkSession
    seen = (_normalised(arriving, digest).groupBy("digest")
            .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    changes = f"{work_dir}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{changes}/{batch_id:09d}")

    with session_conf(spark, ROCKSDB):
        query = (seen.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", f"{work_dir}/state").trigger(availableNow=True).start())
        query.awaitTermination()
    schema = f"digest {seen.schema['digest'].dataType.simpleString()}, keep_id long, group_size long, batch int"
    if not query.recentProgress and query.lastProgress is None:
        return spark.createDataFrame([], schema).drop("batch")
    changed = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(changes)
    # Ids and sizes only grow, so the latest state of a digest has the largest of both.
    return changed.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))


def group_exact_duplicates(documents: DataFrame, groups: DataFrame,
                           digest: Callable[[Column], Column] = sha256_digest) -> DataFrame:
    """Per document ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``groups`` is the state of the stream over the same documents.  Texts are equal when
    identical after lower-casing A-Z; of equal texts the row with the largest id stays.  A
    null text counts as empty.  Rows that repeat an id with its text share its decision.  Texts that differ but
    share a digest are told apart by their full content.  An empty table gives no rows.
    """
    docs = _normalised(documents, digest)
    hits = docs.join(groups.where("group_size > 1").select("digest"), "digest", "left_semi")
    texts = hits.groupBy("text").agg(F.first("digest").alias("digest"))
    mixed = stored(texts.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest"),
                   "mixed-digests")
    thin = docs.select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256"))
    placed = thin.join(groups, "digest")
    if not mixed.isEmpty():
        apart = docs.join(mixed, "digest", "left_semi")
        own = apart.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        apart = apart.join(own, "text").withColumn("text_sha256", F.sha2("text", 256))
        placed = placed.join(mixed, "digest", "left_anti").select(*placed.columns).unionByName(
            apart.select(*placed.columns))
    return placed.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         "text_sha256")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact-copy group of every document, and which document of each group stays."""
    documents = read_documents(spark, tables_dir)
    # A one-name pattern lets the file source take a single file as well as a folder.
    arriving = spark.readStream.schema(documents.schema).parquet(f"{tables_dir.rstrip('/')}/{{documents}}.parquet")
    groups = remember_texts(arriving, new_work_dir(spark, "exact-duplicates"))
    return group_exact_duplicates(documents, groups)
