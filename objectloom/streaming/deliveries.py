"""Publish deliveries of source records as they arrive, and watch what waits.

Rows carry the number of the delivery they belong to. However they reach the
stream, each delivery publishes one object per specimen record in it. Every
micro-batch writes its objects and its deliveries' counts into folders of its
own, which a replay after a stop replaces, so nothing is counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from objectloom import config
from objectloom.operators.objects import LoadStamp, build_objects, object_json


def start_delivery_publish(feed: DataFrame, root: str, checkpoint: str, stamp: LoadStamp = LoadStamp(),
                           available_now: bool = True) -> StreamingQuery:
    """Start publishing a stream of occurrence rows with a ``delivery`` column below ``root``."""

    def publish(rows: DataFrame, epoch: int) -> None:
        objects = build_objects(rows, stamp=stamp, per="delivery")
        objects.select("delivery", "id", object_json(objects).alias("co")).write.mode("overwrite").parquet(
            os.path.join(root, "objects", f"epoch={epoch}")
        )
        specimen = F.col("basisOfRecord") == config.SPECIMEN_BASIS
        counts = rows.groupBy("delivery").agg(
            F.count(F.lit(1)).alias("rows_read"), F.min(F.when(specimen, F.col("lastInterpreted"))).alias("oldest")
        )
        counts.write.mode("overwrite").parquet(os.path.join(root, "counts", f"epoch={epoch}"))

    w = feed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def publish_lag(spark: SparkSession, root: str) -> DataFrame:
    """``delivery, rows_read, objects_published, oldest_unpublished``, one row per delivery.

    ``oldest_unpublished`` is the earliest interpretation among the specimens of
    later deliveries. Only one row per delivery reaches the ordered window.
    """
    published = spark.read.parquet(os.path.join(root, "objects")).select("delivery", "id").distinct()
    objects = published.groupBy("delivery").agg(F.count(F.lit(1)).alias("objects_published"))
    counts = spark.read.parquet(os.path.join(root, "counts")).groupBy("delivery").agg(
        F.sum("rows_read").alias("rows_read"), F.min("oldest").alias("oldest")
    )
    later = Window.orderBy("delivery").rowsBetween(1, Window.unboundedFollowing)
    lag = counts.withColumn("oldest_unpublished", F.min("oldest").over(later)).join(objects, "delivery", "left")
    return lag.select(
        "delivery", "rows_read", F.coalesce("objects_published", F.lit(0)).alias("objects_published"), "oldest_unpublished"
    )
