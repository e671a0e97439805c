"""Follow links between ids to their end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import materialize


def final_ids(links: DataFrame) -> DataFrame:
    """(id, final_id) for every ``id`` of ``links(id, target)``: where its chain of links ends.

    An id with several targets follows the greatest.  A chain that runs into a
    circle ends at the least id of that circle.  Links with a NULL end are
    ignored.  Every pass doubles the number of links followed, so a chain of n
    links takes about log2(n) joins.
    """
    # least: the least id among the next ``reach`` ones from this id on, itself included
    paths = materialize(links.filter("id is not null and target is not null").groupBy("id").agg(F.max("target").alias("target"))
                        .withColumn("least", F.col("id")), "links")
    reach, before = 1, -1
    while True:
        onward = paths.select(F.col("id").alias("_id"), F.col("target").alias("_target"), F.col("least").alias("_least"))
        joined = paths.join(onward, F.col("target") == F.col("_id"), "left")
        moving = joined.filter("_id is not null").count()
        # once no more chains end, all that still move are in circles or lead to one; a path as long as their number has been round it
        if moving == 0 or moving == before and reach >= moving:
            return joined.select("id", F.coalesce("_least", "target").alias("final_id"))
        paths = materialize(joined.select("id", F.coalesce("_target", "target").alias("target"), F.least("least", "_least").alias("least")), "links")
        reach, before = reach * 2, moving
