"""Delay models trained with Spark ML on schedule facts only (carrier, airports, calendar,
scheduled times, distance): a classifier for 15-minute arrival delays, a regression on delay
minutes, and a report of how each schedule factor shifts the odds of a delay."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.filters import completed
from tarmac.sources.tables import ONTIME, read_table

SPLIT_DATE = "2008-07-01"
LATE_MINUTES = 15

# Categorical schedule factors (as text) and numeric ones.
CATEGORICAL = ["carrier", "origin", "dest", "month", "day_of_week", "dep_hour", "arr_hour"]
NUMERIC = ["distance", "crs_elapsed"]


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed flights with a date and a delay, one row per ``ingest_seq`` (copies count once),
    with the schedule features and the label columns."""
    df = (read_table(spark, data_dir, ONTIME).transform(completed)
          .where(F.col("flight_date").isNotNull() & F.col("arr_delay_minutes").isNotNull())
          .dropDuplicates(["ingest_seq"]))
    def hour(c: str):
        return F.floor(F.col(c) / 100).cast("int").cast("string")

    return df.select(
        "ingest_seq", "flight_date",
        F.coalesce(F.col("carrier"), F.lit("?")).alias("carrier"),
        F.coalesce(F.col("origin"), F.lit("?")).alias("origin"),
        F.coalesce(F.col("dest"), F.lit("?")).alias("dest"),
        F.coalesce(F.col("month").cast("string"), F.lit("?")).alias("month"),
        F.coalesce(F.col("day_of_week").cast("string"), F.lit("?")).alias("day_of_week"),
        F.coalesce(hour("crs_dep_time"), F.lit("?")).alias("dep_hour"),
        F.coalesce(hour("crs_arr_time"), F.lit("?")).alias("arr_hour"),
        F.coalesce(F.col("distance"), F.lit(0.0)).alias("distance"),
        F.coalesce(F.col("crs_elapsed"), F.lit(0.0)).alias("crs_elapsed"),
        F.col("arr_delay_minutes"),
        (F.col("arr_delay_minutes") >= LATE_MINUTES).cast("double").alias("late"),
    )


def _features() -> list:
    idx = [StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")]
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                        outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep", dropLast=True)
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    return [*idx, enc, vec]


#: Scores of all flights when there is no earlier flight to learn from.
PRIOR_DELAYED, PRIOR_DELAY = 0.5, 0.0


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    cut = F.to_date(F.lit(SPLIT_DATE))
    return rows.where(F.col("flight_date") < cut), rows.where(F.col("flight_date") >= cut)


@contextmanager
def _held(rows: DataFrame):
    """``rows`` persisted (memory, spilling to disk) while a model is fitted, then released.

    Fitting reads the training rows more than once (the indexers count the levels, the optimizer
    summarizes the features before it iterates); without this each pass re-scans the table and
    repeats the de-duplicating shuffle. Lost blocks are recomputed from the plan."""
    held = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield held
    finally:
        held.unpersist()


def _fit(regression: LogisticRegression | LinearRegression, train: DataFrame, iterations: int = 50) -> PipelineModel:
    """The fitted features and regression. A fit that stops at its limit before it converges is
    repeated with twice the limit."""
    while True:
        model = Pipeline(stages=[*_features(), regression.copy({regression.maxIter: iterations})]).fit(train)
        # The history starts with the objective before the first iteration.
        if len(model.stages[-1].summary.objectiveHistory) <= iterations:
            return model
        iterations *= 2


def fit_classifier(train: DataFrame, reg: float = 0.001, iterations: int = 50) -> PipelineModel:
    lr = LogisticRegression(featuresCol="features", labelCol="late", regParam=reg, tol=1e-4, standardization=True)
    return _fit(lr, train, iterations)


def delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of arriving at least 15 minutes late for every flight from July 2008 on, from a
    logistic regression trained on earlier flights."""
    train, score = _split(model_rows(spark, data_dir))
    with _held(train) as train:
        if train.isEmpty():
            return score.select("ingest_seq", F.lit(PRIOR_DELAYED).alias("p_delayed"))
        model = fit_classifier(train)
    return model.transform(score).select(
        "ingest_seq", vector_to_array("probability")[1].alias("p_delayed"))


def delay_regression(spark: SparkSession, data_dir: str, reg: float = 0.01) -> DataFrame:
    """Predicted arrival delay minutes (never negative) for every flight from July 2008 on, from a
    linear regression trained on earlier flights."""
    train, score = _split(model_rows(spark, data_dir))
    with _held(train) as train:
        if train.isEmpty():
            return score.select("ingest_seq", F.lit(PRIOR_DELAY).alias("predicted_delay"))
        lin = LinearRegression(featuresCol="features", labelCol="arr_delay_minutes", regParam=reg, tol=1e-4)
        model = _fit(lin, train)
    return model.transform(score).select(
        "ingest_seq", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_delay"))


def delay_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each schedule factor shifts the chance of a 15-minute delay: a logistic regression over
    all usable flights, reported per factor and level as coefficient, odds ratio, number of
    flights and observed delay rate (all flights for a numeric factor). Every seen level of a
    categorical factor has its own coefficient (an unseen level is the all-zero reference);
    numeric factors report the change per unit. Only the fitted coefficients (one per level) reach
    the driver."""
    rows = model_rows(spark, data_dir)
    with _held(rows) as held:
        if held.isEmpty():
            return spark.createDataFrame([], "factor string, level string, coefficient double, odds_ratio double, "
                                             "n_flights bigint, delay_rate double")
        model = fit_classifier(held)
    coef = model.stages[-1].coefficients.toArray().tolist()
    attrs = model.transform(rows.limit(1)).schema["features"].metadata["ml_attr"]["attrs"]
    names = {}
    for group in attrs.values():
        for a in group:
            names[a["idx"]] = a["name"]
    # The indexer's own labels are the seen levels; its extra slot for unseen values never occurs in
    # training (its coefficient is 0) and is left out of the report.
    seen = {c: set(labels) for c, labels in zip(CATEGORICAL, model.stages[0].labelsArray)}
    entries: list[tuple[str, str, float]] = []
    reported: set[tuple[str, str]] = set()
    for i, value in enumerate(coef):
        name = names.get(i, str(i))
        factor = next((c for c in CATEGORICAL if name.startswith(f"{c}_oh_")), None)
        if factor is not None:
            level = name[len(factor) + 4:]
            if level in seen[factor] and (factor, level) not in reported:
                reported.add((factor, level))
                entries.append((factor, level, float(value)))
        else:
            entries.append((name, "per unit", float(value)))
    weights = spark.createDataFrame(entries, "factor string, level string, coefficient double")
    # Support per categorical level; a numeric factor's support is every flight (its "per unit" row).
    levels = F.explode(F.array(
        *[F.struct(F.lit(c).alias("factor"), F.col(c).alias("level")) for c in CATEGORICAL],
        *[F.struct(F.lit(c).alias("factor"), F.lit("per unit").alias("level")) for c in NUMERIC]))
    support = rows.select(levels.alias("x"), "late").groupBy("x.factor", "x.level").agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("late").alias("delay_rate"))
    return (weights.join(support, ["factor", "level"], "left")
            .select("factor", "level", "coefficient", F.exp("coefficient").alias("odds_ratio"),
                    "n_flights", "delay_rate"))
