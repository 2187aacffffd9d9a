"""Connected components of an edge list, contracted until no edge is left."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _followed(spark: SparkSession, moves: DataFrame, path: str) -> DataFrame:
    """Moves (``old``, ``new``) with every target replaced by the end of its chain of moves.

    Each step doubles the distance covered, so a chain of a million moves takes twenty.
    """
    for step in count():
        moves.write.mode("overwrite").parquet(f"{path}-{step}")
        moves = spark.read.parquet(f"{path}-{step}")
        further = moves.select(F.col("old").alias("via"), F.col("new").alias("end"))
        onward = F.col("new") == F.col("via")
        if moves.join(further, onward, "left_semi").isEmpty():
            return moves
        moves = moves.join(further, onward, "left").select("old", F.coalesce("end", "new").alias("new"))


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, folder: str) -> DataFrame:
    """Label every node (``id``) with the smallest node id of its component (``label``).

    ``edges`` has ``src`` and ``dst``; either direction is enough. Each round moves every
    node to its smallest neighbour, and on from there if that one moves too, and replaces the
    edges by those between the nodes moved to. At least half of the nodes with edges vanish
    in two rounds, long chains included; the smallest node of a component never moves. Every round is written below
    ``folder`` and read back, which cuts the lineage and survives executor loss.
    """
    labels = nodes.select("id", F.col("id").alias("label")).distinct()
    edges = edges.select("src", "dst").where("src <> dst").distinct()
    for rnd in count():
        edges.write.mode("overwrite").parquet(f"{folder}/edges-{rnd}")
        edges = spark.read.parquet(f"{folder}/edges-{rnd}")
        if edges.isEmpty():
            return labels
        ends = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        moves = ends.groupBy(F.col("src").alias("old")).agg(F.min("dst").alias("new")).where("new < old")
        moves = _followed(spark, moves, f"{folder}/moves-{rnd}")

        def moved(df: DataFrame, column: str) -> DataFrame:
            joined = df.join(moves, df[column] == moves["old"], "left")
            return joined.withColumn(column, F.coalesce("new", column)).drop("old", "new")

        labels = moved(labels, "label")
        edges = moved(moved(edges, "src"), "dst").where("src <> dst").distinct()
