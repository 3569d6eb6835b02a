"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.sources.tables import fresh_path


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in ``links`` (columns a and b).

    Alternates two steps until nothing changes: the larger neighbours of an id,
    then the smaller ones, are linked with the smallest of them.  The links
    never outgrow the input, and every step is written to the shared work
    folder.
    """
    spark = links.sparkSession
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("other")).join(least, "a").select(F.col("other").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
        path = fresh_path(spark, "links")
        edges.write.parquet(path)
        edges = spark.read.schema("a long, b long").parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
