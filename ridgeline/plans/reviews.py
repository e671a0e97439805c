"""Product reviews: their sentiment against their star ratings, and the purchases behind them.

The sentiment classifier is a naive Bayes model over the words of all other reviews:
word counts per label are summed once, and each review's own words and label
are taken out again before it is scored, so no review helps to label itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.time import utc_date
from ridgeline.operators.matching import take_latest_free
from ridgeline.plans.medallion import silver_crm_sales
from ridgeline.session import pin_utc
from ridgeline.sources.tables import read_table

LABELS = ["POSITIVE", "NEGATIVE", "NEUTRAL"]


def expected_label(rating: Column) -> Column:
    return F.when(rating >= 4, "POSITIVE").when(rating == 3, "NEUTRAL").otherwise("NEGATIVE")


def classify_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct review texts and expected labels, with ``n`` copies each and the label ``given`` to them.

    Ratings and texts that are NULL, and blank texts, are left out.  A review
    without words gets the most common label of the others.
    """
    texts = (reviews.filter(F.col("rating").isNotNull() & F.col("review_text").rlike(r"\S"))
             .groupBy("review_text", expected_label(F.col("rating")).alias("label")).agg(F.count(F.lit(1)).alias("n")))
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_text"), F.lit(r"([\p{L}\p{N}']+)"), 1))
    tokens = texts.withColumn("words", words).withColumn("own", F.size("words")).select(
        "*", F.explode_outer("words").alias("word")).drop("words")

    def per_label(value: Column, name: str) -> list[Column]:
        return [F.sum(F.when(F.col("label") == x, value).otherwise(0)).alias(f"{name}_{x}") for x in LABELS]

    counts = tokens.filter("word is not null").groupBy("word").agg(*per_label(F.col("n"), "word"))
    sizes = texts.withColumn("own", F.size(words)).agg(
        *per_label(F.col("n"), "reviews"), *per_label(F.col("n") * F.col("own"), "words"))
    vocabulary = counts.agg(F.count(F.lit(1)).alias("vocabulary"))

    def others(name: str, label: str, own: Column) -> Column:
        return F.col(f"{name}_{label}") - F.when(F.col("label") == label, own).otherwise(0)

    totals = sizes.crossJoin(vocabulary)
    joined = tokens.join(counts, "word", "left").crossJoin(F.broadcast(totals))
    evidence = [F.sum(F.when(F.col("word").isNotNull(), F.log(
        (others("word", x, F.lit(1)) + 1) / (others("words", x, F.col("own")) + F.col("vocabulary")))).otherwise(0.0))
        .alias(f"score_{x}") for x in LABELS]
    scored = joined.groupBy("review_text", "label", "n").agg(*evidence).crossJoin(F.broadcast(totals))
    ranked = F.array_max(F.array(*[
        F.struct((F.col(f"score_{x}") + F.log(others("reviews", x, F.lit(1)) + 1)).alias("score"), F.lit(x).alias("label"))
        for x in LABELS]))
    return scored.select("review_text", "label", "n", ranked["label"].alias("given"))


def sentiment_accuracy(classified: DataFrame) -> DataFrame:
    """Per label: reviews that should have it, that were given it, and both, with precision and recall."""
    labels = classified.sparkSession.createDataFrame([(x,) for x in LABELS], "label string")
    sides = classified.select("n", (F.col("label") == F.col("given")).alias("right"), F.explode(F.array(
        F.struct(F.col("label").alias("label"), F.lit(True).alias("expected")),
        F.struct(F.col("given").alias("label"), F.lit(False).alias("expected")))).alias("s"))
    sums = sides.groupBy(F.col("s.label").alias("label")).agg(
        F.sum(F.when(F.col("s.expected"), F.col("n")).otherwise(0)).alias("reviews"),
        F.sum(F.when(~F.col("s.expected"), F.col("n")).otherwise(0)).alias("predicted"),
        F.sum(F.when(F.col("s.expected") & F.col("right"), F.col("n")).otherwise(0)).alias("correct"))
    full = labels.join(sums, "label", "left").fillna(0)
    return full.select("*", *[F.when(F.col(d) != 0, F.col("correct") / F.col(d)).alias(name)
                              for name, d in (("precision", "predicted"), ("recall", "reviews"))])


def verified_reviews(reviews: DataFrame, sales: DataFrame) -> DataFrame:
    """Reviews with the sales line they are about: the customer's latest earlier purchase of the product not yet reviewed."""
    columns = ["review_id", "customer_id", "product_number", "rating"]
    dated = reviews.select(*columns, "reviewed_at", utc_date("reviewed_at").alias("day"))
    lines = sales.select("customer_id", "product_number", "order_number", "order_date", F.col("order_date").alias("day"))
    linked = take_latest_free(dated, lines, ["customer_id", "product_number"], "day", [F.col("reviewed_at"), F.col("review_id")], [F.col("order_number")])
    return linked.select(*columns, F.col("offer").isNotNull().alias("is_verified"), "offer.order_number", "offer.order_date",
                         F.date_diff("day", "offer.order_date").cast("bigint").alias("days_to_review"))


def run_verified_reviews(spark: SparkSession, base: str) -> DataFrame:
    return verified_reviews(read_table(pin_utc(spark), base, "product_reviews"), silver_crm_sales(read_table(spark, base, "crm_sales")))


def run_review_sentiment_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return sentiment_accuracy(classify_reviews(read_table(spark, base, "product_reviews")))
