"""Connected components of a large graph by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import fresh_dir


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` from ``a, b``: the component is its smallest node.

    Links of one node to several smaller ones first become links of all of them to the smallest, so a large group
    with many links keeps few. Then, in every round, a node takes the smallest label among its neighbours and that
    label's own label: stars settle in two rounds and chains in a logarithmic number. Minima combine before the
    shuffle, and each round is written to the shared folder, so a lost executor costs one round at most. Repeated
    edges do no harm; a node that is linked to itself only is left out.
    """
    spark = edges.sparkSession
    down = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down.write.parquet(path := fresh_dir(spark, "links"))
    down = spark.read.parquet(path)
    smallest = down.groupBy("a").agg(F.min("b").alias("smallest"))
    others = down.join(smallest, "a").where("b != smallest").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    edges = smallest.select("a", F.col("smallest").alias("b")).union(others).distinct()
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both.write.parquet(path := fresh_dir(spark, "edges"))
    both = spark.read.parquet(path)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component"))
    while True:
        labels.write.parquet(path := fresh_dir(spark, "labels"))
        labels = spark.read.parquet(path)
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        step = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        step = step.join(jump, "label").select("node", "old", F.least("label", "next").alias("component"))
        step.write.parquet(path := fresh_dir(spark, "labels"))
        labels = spark.read.parquet(path)
        if labels.where("component != old").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
