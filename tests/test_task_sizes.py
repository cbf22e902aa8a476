"""Work is dealt into tasks that stay small however many rows there are."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from marquee.llm.stages import stored
from marquee.operators.cleaning import gather_by_key
from marquee.plans.people import crew_size_per_title
from marquee.schemas import TITLE_PRINCIPALS


def test_partitions_grow_in_number_not_in_size(spark):
    rows = spark.range(4000).select((F.col("id") % 1000).cast("string").alias("k"), "id")
    held = gather_by_key(rows, "k", rows_per_partition=100).withColumn("part", F.spark_partition_id())
    assert held.groupBy("k").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0
    assert held.count() == 4000 and held.groupBy("part").count().agg(F.max("count")).first()[0] < 400


def test_crew_sizes_move_each_credit_once(spark):
    credits = spark.createDataFrame(
        [("tt1", 1, "nm1", "actor", None, "A"), ("tt1", 2, "nm1", "writer", "story", None), ("tt1", 3, "nm2", "\\N", None, None),
         ("tt1", 1, "nm1", "actor", None, "A"), ("tt2", 1, "nm2", "self", None, None)], TITLE_PRINCIPALS)
    sizes = crew_size_per_title(credits)
    assert {tuple(row) for row in sizes.collect()} == {("tt1", 2, 1, 1), ("tt2", 1, 1, 0)}
    plan = crew_size_per_title(credits)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_python_steps_of_stored_tables_take_few_rows_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    taken = [r["rows"] for r in stored(spark.range(0, 9000, 1, 1).mapInArrow(sizes, "rows long"), "batch-sizes").collect()]
    assert sum(taken) == 9000 and max(taken) <= 2000
