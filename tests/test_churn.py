import math

import numpy as np
import pytest

from ridgeline.plans import churn as C
from ridgeline.plans import web
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def features(spark, sf001):
    return C._features(spark, sf001)


@pytest.fixture(scope="module")
def model(features, tmp_path_factory):
    return C.load_or_fit_churn_model(features, str(tmp_path_factory.mktemp("churn") / "model"))


def test_features_match_sql(spark, sf001):
    norm = web._norm(spark, sf001)
    assert_same(C.churn_features(norm, web.stitch_identity(norm)), sf001, C.CHURN_FEATURES_SQL)


def _design(rows, levels):
    x = [[float(r[c]) for c in C.COUNT_FEATURES] + [1.0 if (r.device_category or C.NULL_LEVEL) == lv else 0.0
                                                   for lv in levels] for r in rows]
    return np.array(x), np.array([float(r.churned) for r in rows])


def _newton_mle(x, y, iters=100):
    """Unregularized logistic regression by Newton's method (pseudo-inverse for the collinear one-hot)."""
    xa = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xa.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ w))
        g = xa.T @ (y - p)
        h = xa.T @ (xa * (p * (1 - p))[:, None])
        w = w + np.linalg.pinv(h) @ g
    return w


def test_predictions_match_maximum_likelihood(features, model):
    rows = C.with_split(features).collect()
    levels = model.stages[0].labels
    train = [r for r in rows if r.is_training]
    assert 0 < len(train) < len(rows)
    w = _newton_mle(*_design(train, levels))
    x_all, _ = _design(rows, levels)
    want = dict(zip([r.blended_user_id for r in rows], 1 / (1 + np.exp(-(w[0] + x_all @ w[1:])))))
    pred = C.predict_churn(features, model).collect()
    assert len(pred) == len(rows)
    for r in pred:
        assert r.probability == pytest.approx(want[r.blended_user_id], abs=1e-4)
        assert r.predicted_label == int(r.probability >= 0.5)


def test_saved_model_is_reused(features, model, tmp_path):
    path = str(tmp_path / "m")
    first = C.load_or_fit_churn_model(features, path)
    again = C.load_or_fit_churn_model(features.limit(0), path)  # loads; an empty frame could not be fitted
    assert list(again.stages[-1].coefficients) == list(first.stages[-1].coefficients)


def test_metrics_match_python(features, model):
    pred = [r for r in C.predict_churn(features, model).collect() if not r.is_training]
    got = C.evaluate_churn_classifier(C.predict_churn(features, model)).collect()[0]
    tp = sum(1 for r in pred if r.churned == 1 and r.predicted_label == 1)
    tn = sum(1 for r in pred if r.churned == 0 and r.predicted_label == 0)
    assert (got.tp, got.tn, got.tp + got.fp + got.tn + got.fn) == (tp, tn, len(pred))
    eps = 1e-15
    ll = -sum(math.log(min(max(r.probability, eps), 1 - eps)) if r.churned else
              math.log(1 - min(max(r.probability, eps), 1 - eps)) for r in pred) / len(pred)
    assert got.log_loss == pytest.approx(ll)
    pos = [r.probability for r in pred if r.churned == 1]
    neg = [r.probability for r in pred if r.churned == 0]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert got.roc_auc == pytest.approx(auc)


def test_explanations_add_up_to_log_odds(features, model):
    ex = C.explain_churn_predictions(features, model)
    pred = {r.blended_user_id: r.probability for r in C.predict_churn(features, model).collect()}
    sums = {}
    for r in ex.collect():
        base, total = sums.get(r.blended_user_id, (r.baseline_logit, 0.0))
        sums[r.blended_user_id] = (base, total + r.attribution)
    assert sums.keys() == pred.keys()
    for uid, (base, total) in sums.items():
        p = pred[uid]
        assert base + total == pytest.approx(math.log(p / (1 - p)), abs=1e-6)


def test_a_later_run_scores_with_the_saved_model(spark, sf001, features, monkeypatch):
    first = {r.blended_user_id: r.probability for r in C.run_predict_churn(spark, sf001).collect()}

    def refit(*_):
        raise AssertionError("fitted again")

    monkeypatch.setattr(C, "fit_churn_model", refit)
    assert {r.blended_user_id: r.probability for r in C.run_predict_churn(spark, sf001).collect()} == pytest.approx(first)


def test_features_read_the_events_once_after_the_visitors_are_known(spark, sf001):
    norm = web._norm(spark, sf001)
    plan = C.churn_features(norm, web.stitch_identity(norm))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("web_events.parquet") == 1
