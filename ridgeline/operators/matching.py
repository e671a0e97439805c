"""Link records of two tables that share no id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridgeline.operators.ordered import CHUNK, running_sums

MONTH_SECONDS = 30 * 86400


def take_latest_free(takers: DataFrame, offers: DataFrame, keys: list[str], day: str, taker_order: list[Column], offer_order: list[Column]) -> DataFrame:
    """Give each taker the latest offer of its ``keys`` that no earlier taker has; each offer serves one taker.

    An offer is open to takers of its own ``day`` and later ones.  Takers
    choose by ``day``, then ``taker_order``; the latest offer is the last by
    ``day``, then ``offer_order``.  Returns all takers with the struct
    ``offer``, NULL if none was left; NULL keys match nothing, and an offer
    without a day is never taken.

    Offers and takers are like opening and closing brackets: a taker closes
    the innermost open offer.  Its partner is the row just before it at the
    same depth, and depths are running sums, so even a key with very many rows
    is spread over tasks.
    """
    unusable = F.lit(False)
    for key in [*keys, day]:
        unusable = unusable | F.col(key).isNull()
    fields = F.struct(*[F.col(c) for c in takers.columns]).alias("taker"), F.struct(*[F.col(c) for c in offers.columns]).alias("offer")
    no_taker, no_offer = F.lit(None).cast(takers.select(fields[0]).schema[0].dataType), F.lit(None).cast(offers.select(fields[1]).schema[0].dataType)
    at = F.col(day).cast("timestamp").alias("_at")
    opening = offers.filter(~unusable).select(*keys, at, F.lit(1).alias("_step"), F.struct(*offer_order).alias("_offer_order"), no_taker.alias("taker"), fields[1])
    closing = takers.filter(~unusable).select(*keys, at, F.lit(-1).alias("_step"), F.struct(*taker_order).alias("_taker_order"), fields[0], no_offer.alias("offer"))
    both = opening.unionByName(closing, allowMissingColumns=True)
    # offers of a day come before its takers
    order = [F.col("_at"), F.desc("_step"), F.col("_offer_order"), F.col("_taker_order"), F.xxhash64("taker", "offer")]
    depth = running_sums(both, keys, order, "_at", {"_depth": F.col("_step")}, MONTH_SECONDS).drop(CHUNK)
    level = F.when(F.col("_step") < 0, F.col("_depth") + 1).otherwise(F.col("_depth"))
    before = Window.partitionBy(*keys, "_level").orderBy(*order)
    paired = depth.withColumn("_level", level).withColumn("offer", F.when(F.col("_step") < 0, F.lag("offer").over(before)))
    return (paired.filter("_step < 0").select("taker.*", "offer")
            .unionByName(takers.filter(unusable).withColumn("offer", no_offer)))
