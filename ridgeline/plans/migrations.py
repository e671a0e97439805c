"""Web activity of users whose accounts moved to other ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.links import final_ids


def activity_of_merged_users(events: DataFrame, moves: DataFrame) -> DataFrame:
    """One row per user as known today, over the raw tracker rows of all ids that the user ever had.

    ``moves(id, target)`` lists account migrations.  Rows without a user are
    left out.  Rows are reduced to one per user and event before the ids are
    exchanged, so a very active user is spread over tasks.
    """
    seen = (events.filter("user_id is not null").groupBy("user_id", "id")
            .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")))
    final = final_ids(moves).withColumnRenamed("id", "user_id")
    current = F.coalesce("final_id", "user_id")
    activity = (seen.join(final, "user_id", "left").groupBy(current.alias("_final"), "id")
                .agg(F.min("first").alias("first"), F.max("last").alias("last"))
                .groupBy(F.col("_final").alias("user_id"))
                .agg(F.count("id").alias("events"), F.min("first").alias("first_seen_at"), F.max("last").alias("last_seen_at")))
    former = final.filter("user_id != final_id").groupBy(F.col("final_id").alias("user_id")).agg(F.array_sort(F.collect_set("user_id")).alias("former_user_ids"))
    return activity.join(former, "user_id", "left").select(
        "user_id", F.coalesce("former_user_ids", F.array().cast("array<string>")).alias("former_user_ids"), "events", "first_seen_at", "last_seen_at")
