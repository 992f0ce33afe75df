"""Delay models meet their quality bars on held-out flights (from July 2008 on) at sf0.1."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tarmac.plans import models


def test_classifier_auc_and_regression_mse(spark, data_root):
    sf = f"{data_root}/sf0.1"
    rows = models.model_rows(spark, sf)
    labels = rows.select("ingest_seq", "late", "arr_delay_minutes")
    scored = models.delay_classifier(spark, sf).join(labels, "ingest_seq")
    assert scored.count() >= 5000
    assert scored.agg(F.min("p_delayed"), F.max("p_delayed")).first() >= (0.0,)
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_delayed", labelCol="late").evaluate(scored)
    assert auc >= 0.62
    pred = models.delay_regression(spark, sf).join(labels, "ingest_seq")
    base = rows.where(F.col("flight_date") < models.SPLIT_DATE).agg(F.avg("arr_delay_minutes")).first()[0]
    mse, mse_base, low = pred.agg(
        F.avg((F.col("predicted_delay") - F.col("arr_delay_minutes")) ** 2),
        F.avg((F.lit(base) - F.col("arr_delay_minutes")) ** 2), F.min("predicted_delay")).first()
    assert low >= 0 and mse < mse_base


def test_fits_go_on_until_they_converge(spark, data_root):
    rows = models.model_rows(spark, f"{data_root}/sf0.001").persist()
    fit = models.fit_classifier(rows, iterations=2).stages[-1]
    assert 3 < len(fit.summary.objectiveHistory) <= fit.getMaxIter()
    same = rows.where(F.col("late") == 0)
    assert models.fit_classifier(same).transform(same).agg(F.max("prediction")).first()[0] == 0
    rows.unpersist()


def test_drivers_report_every_factor(spark, data_root):
    rep = models.delay_drivers(spark, f"{data_root}/sf0.01")
    factors = {r.factor for r in rep.select("factor").distinct().collect()}
    assert set(models.CATEGORICAL) | set(models.NUMERIC) <= factors
