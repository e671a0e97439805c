"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of ``edges(a, b)``; the component is its smallest id.

    Each pass gives a vertex the least label around it and then follows that
    label's own label, which halves the distance to the smallest id.  Labels
    are written to the shared scratch folder after each pass, so a lost
    executor costs one pass at most.  No edges give no rows.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct(), "edges")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")),
                         "labels")
    while True:
        around = (both.join(labels.withColumnRenamed("id", "b"), "b")
                  .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        nearer = labels.join(around, "id").select("id", F.col("component").alias("old"),
                                                  F.least("component", "near").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        step = materialize(nearer.join(jump, "component").select("id", "old", F.least("component", "further")
                                                                 .alias("component")), "labels")
        labels = step.drop("old")
        if step.filter("component < old").isEmpty():
            return labels
