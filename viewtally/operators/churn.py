"""Which contracts will watch nothing in a week.

A logistic regression learns from the weeks before: what a contract had done
until a week began, and whether it then watched. Everything is counted from the
days on which a contract has rows; one shuffle gives them as a set per contract.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import write_once

WEEK = 7

# Past weeks that the model of a week learns from, at most.
TRAINING_WEEKS = 8

FEATURES = ("days_since", "share_of_days", "last_week", "last_two_weeks", "log_age")


def _examples(days: DataFrame, week_start: dt.date) -> DataFrame:
    """What each contract had done before the week, and whether it was silent in it."""
    start = F.lit(week_start)

    def within(least: int, most: int) -> Column:
        """Active days from so many to so many days before the week."""
        return F.size(F.filter("days", lambda d: F.datediff(start, d).between(least, most)))

    before = days.withColumn("before", F.filter("days", lambda d: d < start)).where(F.size("before") > 0)
    age = F.datediff(start, F.array_min("before"))
    return before.select(
        F.lit(week_start).alias("week_start"), "Contract", (within(1 - WEEK, 0) == 0).alias("fell_silent"),
        F.log1p(F.datediff(start, F.array_max("before"))).alias("days_since"), (F.size("before") / age).alias("share_of_days"),
        (within(1, WEEK) / F.least(age, F.lit(WEEK))).alias("last_week"),
        (within(1, 2 * WEEK) / F.least(age, F.lit(2 * WEEK))).alias("last_two_weeks"), F.log1p(age).alias("log_age"),
    )


def _scored(days: DataFrame, first_day: dt.date, week_start: dt.date) -> DataFrame:
    """The week's contracts with their risk, learnt only from what was known when it began."""
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    wanted = vectors.transform(_examples(days, week_start))
    known = days.select("Contract", F.filter("days", lambda d: d < F.lit(week_start)).alias("days"))
    starts = [week_start - dt.timedelta(WEEK * i) for i in range(1, TRAINING_WEEKS + 1)]
    training = None
    for start in (s for s in starts if s > first_day):
        week = _examples(known, start)
        training = week if training is None else training.unionByName(week)
    if training is None or training.isEmpty():
        return wanted.withColumn("score", F.lit(0.5))  # nothing to learn from
    rows = vectors.transform(training.withColumn("label", F.col("fell_silent").cast("double")))
    model = LogisticRegression(regParam=1e-4, probabilityCol="probability").fit(rows)
    if model.numClasses < 2:  # no contract was ever silent
        return wanted.withColumn("score", F.lit(0.0))
    return model.transform(wanted).withColumn("score", vector_to_array("probability")[1])


def churn_risk(log: DataFrame) -> DataFrame:
    """For the log's last seven days and the seven after it, the probability that a
    contract seen before has no row in them; ``fell_silent`` tells what came of the
    first week. An empty log gives no rows."""
    named = log.where(F.col("Contract").isNotNull() & F.col("log_date").isNotNull())
    days = write_once(named.groupBy("Contract").agg(F.collect_set("log_date").alias("days")), "contract-days")
    first, last = log.select(F.min("log_date"), F.max("log_date")).first()
    if last is None:
        last = first = dt.date(1970, 1, 1)
    past, coming = (_scored(days, first, last + dt.timedelta(i)) for i in (1 - WEEK, 1))
    columns = ["week_start", "Contract", "score"]
    return past.select(*columns, "fell_silent").unionByName(coming.select(*columns, F.lit(None).cast("boolean").alias("fell_silent")))
