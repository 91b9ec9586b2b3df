"""A model of the chance that a distributor misses the SLA in the coming week.

Training rows are (distributor, week) pairs. Features describe the four
weeks up to the forecast: how many weekday runs found the distributor late, on
how many days it delivered, how stale its latest file was, and how many
reminders reached it or failed. The label says
whether any weekday run of the week found it late. Late days come from the
one-pass replay of the daily check, so the training set is built by Spark
joins and windows over the whole history. A logistic regression from Spark
ML is trained on all but the last weeks, scored on the held-out weeks, and
then applied to the week after the run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.functions import dates as D
from feedwatch.functions.status import failed
from feedwatch.operators import history
from feedwatch.operators.volume import delivery_dates
from feedwatch.session import new_work_dir

FEATURES = ["late_days_4w", "delivery_days_4w", "staleness", "reminders_4w", "failures_4w", "weekdays_4w"]


def _week(col) -> F.Column:
    return F.date_trunc("week", col).cast("date")


def week_after(as_of: dt.date) -> dt.date:
    """The Monday that follows the run date."""
    return as_of + dt.timedelta(days=7 - as_of.weekday())


def weekly_examples(roster: DataFrame, deliveries: DataFrame, exemptions: DataFrame, entries: DataFrame,
                    start: dt.date, as_of: dt.date, sla_days: int = 3) -> DataFrame:
    """One row per roster distributor and week, from ``start`` to the week after ``as_of``: features and late label.

    Every week is described by what was known on the run date's weekday in the
    week before, so the coming week has the same features as the past ones.
    """
    ids = roster.where(F.col("distributor_id").isNotNull()).select("distributor_id").distinct()
    first_monday = start - dt.timedelta(days=start.weekday())
    lead = (week_after(as_of) - as_of).days

    def forecast(day) -> F.Column:
        """The first week whose forecast knows the day."""
        return F.date_add(day, F.pmod(F.datediff(F.lit(as_of), day), F.lit(7)) + lead)

    replay = history.late_by_day(deliveries, exemptions, first_monday - dt.timedelta(days=35), as_of, sla_days)
    uses = F.array(F.struct(forecast(F.col("as_of")).alias("week"), F.lit(True).alias("known")),
                   F.struct(_week("as_of").alias("week"), F.lit(False).alias("known")))
    late = F.col("late_pairs") > 0
    per_week = replay.withColumn("_use", F.explode(uses)).select("*", "_use.*").groupBy("distributor_id", "week").agg(
        F.count_if(F.col("known") & late).alias("late_days"),
        F.count_if("known").alias("observed_days"),
        F.max(F.when(F.col("known"), F.col("last_seen"))).alias("last_seen"),
        F.count_if(~F.col("known") & late).alias("label_late"),
        F.count_if(~F.col("known")).alias("label_days"))
    deliv = delivery_dates(deliveries).groupBy("distributor_id", forecast(F.col("file_date")).alias("week")) \
        .agg(F.count(F.lit(1)).alias("delivery_days"))
    rem = entries.where(F.col("distributor_id") != "???").groupBy(
        "distributor_id", forecast(F.to_date("ts")).alias("week")).agg(
        F.count_if(~failed()).alias("reminders"), F.count_if(failed()).alias("failures"))
    weekly = per_week.join(deliv, ["distributor_id", "week"], "full").join(rem, ["distributor_id", "week"], "full") \
        .join(ids, "distributor_id", "left_semi")
    w = Window.partitionBy("distributor_id").orderBy(F.unix_date("week")).rangeBetween(-21, 0)

    def four_weeks(name: str) -> F.Column:
        return F.coalesce(F.sum(name).over(w), F.lit(0)).cast("double")

    feats = weekly.select(
        "distributor_id", "week",
        four_weeks("late_days").alias("late_days_4w"),
        four_weeks("delivery_days").alias("delivery_days_4w"),
        F.coalesce(D.business_days_between(F.col("last_seen"), F.date_sub("week", lead)), F.lit(60)).cast("double")
         .alias("staleness"),
        four_weeks("reminders").alias("reminders_4w"),
        four_weeks("failures").alias("failures_4w"),
        four_weeks("observed_days").alias("weekdays_4w"),
        F.coalesce(F.col("label_late") > 0, F.lit(False)).cast("double").alias("label"),
        F.coalesce(F.col("label_days") > 0, F.lit(False)).alias("labelled"))
    return feats.where((F.col("week") >= F.lit(first_monday)) & (F.col("week") <= F.lit(week_after(as_of))))


def train_and_score(examples: DataFrame, score_week: dt.date, holdout_weeks: int = 4):
    """Fit on early weeks and report the AUC on the last ``holdout_weeks`` before ``score_week``.

    Only weeks whose five weekdays were all observed carry a label.
    """
    labelled = examples.where(F.col("labelled") & (F.date_add("week", 4) < F.lit(score_week)))
    cut = score_week - dt.timedelta(days=7 * holdout_weeks)
    train = labelled.where(F.col("week") < F.lit(cut))
    test = labelled.where((F.col("week") >= F.lit(cut)) & (F.col("week") < F.lit(score_week)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01)])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction") \
        .evaluate(model.transform(test)) if not test.isEmpty() else None
    return model, auc


def late_risk(roster: DataFrame, deliveries: DataFrame, exemptions: DataFrame, entries: DataFrame,
              as_of: dt.date, history_weeks: int = 40, holdout_weeks: int = 6, sla_days: int = 3) -> DataFrame:
    """Probability that each roster distributor is late on some weekday of the week after as_of."""
    score_week = week_after(as_of)
    start = score_week - dt.timedelta(days=7 * history_weeks)
    examples = weekly_examples(roster, deliveries, exemptions, entries, start, as_of, sla_days)
    examples = examples.where((F.col("week") == F.lit(score_week)) | (F.date_add("week", 4) <= F.lit(as_of)))
    # The examples (one row per distributor and week, a small aggregate) feed the
    # scaler, every optimizer iteration, the evaluation and the scoring: write them
    # once instead of replaying the history for each pass.
    path = new_work_dir(roster.sparkSession, "late-risk-examples")
    examples.write.parquet(path)
    examples = roster.sparkSession.read.parquet(path)
    model, auc = train_and_score(examples, score_week, holdout_weeks)
    scored = model.transform(examples.where(F.col("week") == F.lit(score_week)))
    return scored.select(
        "distributor_id", F.col("week").alias("week_start"),
        vector_to_array("probability")[1].alias("late_probability"),
        "late_days_4w", "staleness", "reminders_4w",
        F.lit(auc).cast("double").alias("holdout_auc"))
