import datetime as dt
import random

from ridgeline.plans import reviews
from ridgeline.plans.medallion import silver_crm_sales
from ridgeline.sources.tables import read_table


def test_classifier_beats_the_most_common_label(spark, sf001):
    rows = reviews.run_review_sentiment_accuracy(spark, sf001).collect()
    assert sum(r.correct for r in rows) > max(r.reviews for r in rows)
    assert sum(r.predicted for r in rows) == sum(r.reviews for r in rows)


def test_own_rating_is_not_seen(spark):
    """A text that stands alone cannot be given a label only its own rating taught."""
    rows = [(5, "lovely boots"), (5, "lovely tent"), (4, "lovely stove"), (1, "zzz"), (None, "x"), (2, "  ")]
    got = {r.review_text: r.given for r in reviews.classify_reviews(
        spark.createDataFrame(rows, "rating bigint, review_text string")).collect()}
    assert got["zzz"] == "POSITIVE" and len(got) == 4


def test_no_reviews_still_give_three_rows(spark):
    empty = spark.createDataFrame([], "rating bigint, review_text string")
    assert {(r.label, r.reviews, r.precision) for r in reviews.sentiment_accuracy(reviews.classify_reviews(empty)).collect()} == {
        (label, 0, None) for label in reviews.LABELS}


def plain_links(takers, lines):
    """Each review in turn takes the latest purchase still free."""
    free, out = list(lines), []
    for review_id, customer, product, at in sorted(takers, key=lambda r: (r[3], r[0])):
        fit = [line for line in free if None not in (customer, product, line[3]) and line[:2] == (customer, product) and line[3] <= at.date()]
        best = max(fit, key=lambda line: (line[3], line[2]), default=None)
        if best:
            free.remove(best)
        out.append((review_id, best and best[2], best and best[3]))
    return sorted(out)


def links(df):
    return sorted((r.review_id, r.order_number, r.order_date) for r in df.collect())


def test_each_purchase_serves_one_review(spark, sf001):
    rng = random.Random(8)
    day = lambda: dt.date(2026, 1, 1) + dt.timedelta(days=rng.randrange(70))
    lines = [(rng.choice([1, 1, 2, None]), rng.choice("ab"), f"o{rng.randrange(40)}", rng.choice([day(), day(), None])) for _ in range(150)]
    lines += lines[:20]
    rows = [(i, rng.choice([1, 1, 2, None]), rng.choice(["a", "b", None]), dt.datetime.combine(day(), dt.time(rng.choice([0, 12])))) for i in range(160)]
    sales = spark.createDataFrame(lines, "customer_id bigint, product_number string, order_number string, order_date date")
    made_up = spark.createDataFrame([(*r, 3) for r in rows], "review_id bigint, customer_id bigint, product_number string, reviewed_at timestamp, rating bigint")
    assert links(reviews.verified_reviews(made_up, sales)) == plain_links(rows, lines)


def test_given_reviews(spark, sf001):
    rows = [tuple(r) for r in read_table(spark, sf001, "product_reviews").select("review_id", "customer_id", "product_number", "reviewed_at").collect()]
    sales = silver_crm_sales(read_table(spark, sf001, "crm_sales")).select("customer_id", "product_number", "order_number", "order_date")
    got = reviews.run_verified_reviews(spark, sf001)
    assert links(got) == plain_links(rows, [tuple(r) for r in sales.collect()]) and got.filter("is_verified and days_to_review >= 0").count() > 0
