"""Connected components of a graph of any size, with written tables between the steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (long columns ``a`` and ``b``): ``node`` and ``component``, the smallest node it reaches.

    Each step points every node to its smallest neighbour, follows the pointers
    to their ends and keeps only the links between different ends, so the graph
    shrinks until no link is left.
    """
    left = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    found = None
    while found is None or not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "pointers")
        while True:
            ahead = ends.select(F.col("node").alias("component"), F.col("component").alias("further"))
            moved = stored(ends.join(ahead, "component").select("node", F.col("further").alias("component"), (F.col("further") < F.col("component")).alias("moved")), "pointers")
            ends = moved.drop("moved")
            if moved.where("moved").isEmpty():
                break
        if found is None:
            found = ends
        else:
            later = ends.select(F.col("node").alias("component"), F.col("component").alias("further"))
            found = found.join(later, "component", "left").select("node", F.coalesce("further", "component").alias("component"))
        of_a, of_b = (ends.select(F.col("node").alias(c), F.col("component").alias(f"end_{c}")) for c in ("a", "b"))
        left = stored(
            left.join(of_a, "a").join(of_b, "b").where("end_a <> end_b")
            .select(F.least("end_a", "end_b").alias("a"), F.greatest("end_a", "end_b").alias("b")).distinct(),
            "links",
        )
    return found
