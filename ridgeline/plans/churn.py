"""Early churn prediction from a user's first day on the site.

Features are first-day activity counts and the device category; the label
says whether the user's activity ended within 24 hours.  A logistic
regression is fitted with Spark ML (distributed L-BFGS over the feature
rows), saved, and used to score every user; held-out metrics and per-feature
log-odds contributions are computed as DataFrame aggregations.

The feature table has one row per user.  Events are first reduced to one row
per visitor, and only the few columns that are counted meet the users' first
times, so a hot user costs one partial aggregate per task, not one task.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.keys import md5_mod
from ridgeline.plans import web
from ridgeline.session import lake_root, materialize
from ridgeline.sources.paths import content_key, path_exists
from ridgeline.sources.tables import table_path

# Event types counted on the first day, with their feature names.
FIRST_DAY_COUNTS = {
    "n_page": "Page View",
    "n_product_viewed": "product_viewed",
    "n_add_to_cart": "add_to_cart",
    "n_signed_in": "signed_in",
    "n_contact_us": "contact_us_pressed",
    "n_order": "order_checkout",
}
COUNT_FEATURES = list(FIRST_DAY_COUNTS)
NULL_LEVEL = "NULL"
HOLDOUT_MODULUS = 5
EPS = 1e-15


def churn_features(norm: DataFrame, stitch: DataFrame) -> DataFrame:
    users = stitch.select("visitor_id", "blended_user_id")
    visitors = materialize(norm.groupBy("visitor_id").agg(
        F.min("event_ts").alias("first_ts"), F.max(F.struct("event_ts", "event_id", "device_category")).alias("last"))
        .join(users, "visitor_id"), "visitor-spans")
    span = visitors.groupBy("blended_user_id").agg(F.min("first_ts").alias("first_ts"), F.max("last").alias("last")).select(
        "blended_user_id", "first_ts", F.col("last.event_ts").alias("last_ts"), "last.device_category")
    kept = span.filter(F.col("last_ts") > F.col("first_ts") + F.expr("INTERVAL 10 MINUTES"))
    starts = visitors.select("visitor_id", "blended_user_id").join(kept.select("blended_user_id", "first_ts"), "blended_user_id")
    first_day = (norm.filter(F.col("event_type").isin(*FIRST_DAY_COUNTS.values())).select("visitor_id", "event_type", "event_ts")
                 .join(starts, "visitor_id")
                 .filter(F.col("event_ts") < F.col("first_ts") + F.expr("INTERVAL 24 HOURS")))
    counts = first_day.groupBy("blended_user_id").agg(
        *[F.count(F.when(F.col("event_type") == t, 1)).alias(n) for n, t in FIRST_DAY_COUNTS.items()])
    return kept.join(counts, "blended_user_id", "left").select(
        "blended_user_id", "first_ts", "last_ts",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in COUNT_FEATURES],
        "device_category",
        (F.col("last_ts") < F.col("first_ts") + F.expr("INTERVAL 24 HOURS")).cast("int").alias("churned"))


def with_split(features: DataFrame) -> DataFrame:
    """``is_training``: MD5 of the user id as a 128-bit number is not a multiple of 5."""
    return features.withColumn("is_training", md5_mod("blended_user_id", HOLDOUT_MODULUS) != 0)


def _device_level() -> F.Column:
    return F.coalesce(F.col("device_category"), F.lit(NULL_LEVEL))


def churn_pipeline() -> Pipeline:
    """One-hot device level (NULL is its own level, every level kept) plus counts -> logistic regression.

    No regularization, so the fit is the maximum-likelihood one; an
    intercept is fitted alongside the full one-hot set (the probabilities are
    unique even though the coefficients are not).
    """
    idx = StringIndexer(inputCol="_device_level", outputCol="_device_idx", handleInvalid="keep",
                        stringOrderType="alphabetAsc")
    # the indexer's extra "unseen level" slot stays 0 in training, so its coefficient stays 0
    hot = OneHotEncoder(inputCols=["_device_idx"], outputCols=["_device_vec"], dropLast=False)
    vec = VectorAssembler(inputCols=COUNT_FEATURES + ["_device_vec"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=True, maxIter=500, tol=1e-10, standardization=True)
    return Pipeline(stages=[idx, hot, vec, lr])


def _model_input(features: DataFrame) -> DataFrame:
    return features.withColumn("_device_level", _device_level()).withColumn("label", F.col("churned").cast("double"))


def fit_churn_model(features: DataFrame, path: str | None = None) -> PipelineModel:
    train = _model_input(with_split(features)).filter("is_training")
    model = churn_pipeline().fit(train)
    if path:
        model.write().overwrite().save(path)
    return model


def load_or_fit_churn_model(features: DataFrame, path: str) -> PipelineModel:
    """The saved model at ``path``, fitting and saving it only when none exists."""
    if path_exists(features.sparkSession, os.path.join(path, "metadata")):
        return PipelineModel.load(path)
    return fit_churn_model(features, path)


def predict_churn(features: DataFrame, model: PipelineModel) -> DataFrame:
    scored = model.transform(_model_input(with_split(features)))
    p = vector_to_array("probability")[1]
    return scored.select("blended_user_id", "is_training", "churned", p.alias("probability"),
                         (p >= 0.5).cast("int").alias("predicted_label"))


def evaluate_churn_classifier(predictions: DataFrame) -> DataFrame:
    held = predictions.filter(~F.col("is_training"))
    y, yhat = F.col("churned"), F.col("predicted_label")
    p = F.least(F.greatest(F.col("probability"), F.lit(EPS)), F.lit(1 - EPS))
    m = held.agg(
        F.count(F.when((y == 1) & (yhat == 1), 1)).alias("tp"), F.count(F.when((y == 0) & (yhat == 1), 1)).alias("fp"),
        F.count(F.when((y == 0) & (yhat == 0), 1)).alias("tn"), F.count(F.when((y == 1) & (yhat == 0), 1)).alias("fn"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.count(F.when(y == 1, 1)).alias("_pos"), F.count(F.when(y == 0, 1)).alias("_neg"))

    def ratio(a, b):
        return F.when(b != 0, a.cast("double") / b)

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    prec, rec = ratio(tp, tp + fp), ratio(tp, tp + fn)
    m = m.select("tp", "fp", "tn", "fn", prec.alias("precision"), rec.alias("recall"),
                 ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"), "log_loss", "_pos", "_neg")
    f1 = ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    m = m.select("tp", "fp", "tn", "fn", "precision", "recall", "accuracy", f1.alias("f1_score"),
                 "log_loss", "_pos", "_neg")
    stats = m.first()
    auc = None
    if stats._pos and stats._neg:
        # exact area: every distinct score is a threshold (no binning), ties share a trapezoid
        ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                           metricName="areaUnderROC", numBins=0)
        auc = ev.evaluate(held.select(F.col("probability"), F.col("churned").cast("double").alias("label")))
    return m.drop("_pos", "_neg").withColumn("roc_auc", F.lit(auc).cast("double"))


def explain_churn_predictions(features: DataFrame, model: PipelineModel) -> DataFrame:
    """coefficient x (value - training mean) per user and feature, with the shared baseline logit."""
    levels = model.stages[0].labels
    names = COUNT_FEATURES + [f"device_category={lv}" for lv in levels]
    lr = model.stages[-1]
    coef = lr.coefficients.toArray().tolist()[:len(names)]
    level = _device_level()
    values = [F.col(c).cast("double") for c in COUNT_FEATURES] + [(level == lv).cast("double") for lv in levels]
    data = with_split(features).select("blended_user_id", "is_training",
                                       *[v.alias(f"_x{i}") for i, v in enumerate(values)])
    means = data.filter("is_training").agg(*[F.avg(f"_x{i}").alias(f"_m{i}") for i in range(len(names))])
    baseline = F.lit(float(lr.intercept))
    for i, c in enumerate(coef):
        baseline = baseline + F.lit(float(c)) * F.col(f"_m{i}")
    rows = data.crossJoin(F.broadcast(means.withColumn("baseline_logit", baseline)))  # one row of means
    per_feature = F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(f"_x{i}").alias("feature_value"),
                 (F.lit(float(coef[i])) * (F.col(f"_x{i}") - F.col(f"_m{i}"))).alias("attribution"))
        for i, n in enumerate(names)])).alias("f")
    return rows.select("blended_user_id", per_feature, "baseline_logit").select(
        "blended_user_id", "f.feature", "f.feature_value", "f.attribution", "baseline_logit")


# ---------------------------------------------------------------- runners

def _features(spark: SparkSession, base: str) -> DataFrame:
    norm = web._norm(spark, base)
    return materialize(churn_features(norm, web.stitch_identity(norm)), "churn-features")


def _model(spark: SparkSession, base: str, features: DataFrame) -> PipelineModel:
    """The model saved for the events under ``base``; it is fitted again only when these have changed."""
    known = content_key(spark, table_path(base, "web_events"))
    return load_or_fit_churn_model(features, os.path.join(lake_root(spark), "models", f"churn-{known}"))


def run_churn_features(spark, base):
    norm = web._norm(spark, base)
    return churn_features(norm, web.stitch_identity(norm))


def run_predict_churn(spark, base):
    f = _features(spark, base)
    return predict_churn(f, _model(spark, base, f))


def run_evaluate_churn_classifier(spark, base):
    f = _features(spark, base)
    return evaluate_churn_classifier(materialize(predict_churn(f, _model(spark, base, f)), "churn-scores"))


def run_explain_churn_predictions(spark, base):
    f = _features(spark, base)
    return explain_churn_predictions(f, _model(spark, base, f))


CHURN_FEATURES_SQL = "with " + web.NORMALIZED_CTE + """,
stitch as (
  select visitor_id, coalesce(arg_max(user_id, (event_ts, event_id)) filter (where user_id is not null),
                              visitor_id) as blended_user_id
  from normd group by visitor_id),
ev as (select n.*, s.blended_user_id from normd n join stitch s using (visitor_id)),
span as (
  select blended_user_id, min(event_ts) as first_ts, max(event_ts) as last_ts,
         arg_max(device_category, (event_ts, event_id)) as device_category
  from ev group by blended_user_id
  having max(event_ts) > min(event_ts) + interval 10 minutes)
select s.blended_user_id, first_ts, last_ts,
  count(*) filter (where event_type = 'Page View' and event_ts < first_ts + interval 24 hours) as n_page,
  count(*) filter (where event_type = 'product_viewed' and event_ts < first_ts + interval 24 hours) as n_product_viewed,
  count(*) filter (where event_type = 'add_to_cart' and event_ts < first_ts + interval 24 hours) as n_add_to_cart,
  count(*) filter (where event_type = 'signed_in' and event_ts < first_ts + interval 24 hours) as n_signed_in,
  count(*) filter (where event_type = 'contact_us_pressed' and event_ts < first_ts + interval 24 hours)
    as n_contact_us,
  count(*) filter (where event_type = 'order_checkout' and event_ts < first_ts + interval 24 hours) as n_order,
  s.device_category,
  cast(last_ts < first_ts + interval 24 hours as integer) as churned
from span s join ev using (blended_user_id)
group by s.blended_user_id, first_ts, last_ts, s.device_category
"""
