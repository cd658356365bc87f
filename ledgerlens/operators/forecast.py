"""Next year's revenue of each customer, learned from how past customers went on.

The figures that the forecast uses describe a customer as of a date: revenue of the last months, yearly rate, and
how likely they are still active, judged by the time since the last purchase in units of their usual gap. A
linear model fitted on an earlier date and the year after it weighs them. Large accounts vary more and so
count less in the fit; otherwise one account could decide it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import MONEY
from ledgerlens.operators.history import years_later, revenue_between, value_as_of
from ledgerlens.session import materialize

FEATURES = ["last_quarter", "last_half", "last_year", "total", "yearly_rate", "active_rate", "active_half"]
#: Usual gaps between purchases after which the chance of being active has fallen to 1/e.
PATIENCE = 3.0


def features_as_of(rows: DataFrame, day: dt.date) -> DataFrame:
    """``FEATURES`` of every customer with a ledger row up to ``day``, from these rows alone. All are finite."""
    def since(months: int) -> Column:
        recent = F.col("date") > F.add_months(F.lit(day), -months)
        return F.coalesce(F.sum(F.when(recent, F.col("amount").cast(MONEY))), F.lit(0)).cast("double")

    past = rows.where(F.col("date") <= F.lit(day)).groupBy("customer_id").agg(
        since(3).alias("last_quarter"), since(6).alias("last_half"), since(12).alias("last_year"), F.sum(F.col("amount").cast(MONEY)).cast("double").alias("total"),
        F.count("*").alias("_n"), F.min("date").alias("_first"), F.max("date").alias("_last"))
    gap = (F.datediff("_last", "_first") + 30) / F.col("_n")
    active = F.exp(-F.datediff(F.lit(day), "_last") / gap / PATIENCE)
    rate = F.col("total") / (F.datediff(F.lit(day), "_first") + 30) * 365
    return (past.withColumn("yearly_rate", rate).withColumn("active_rate", F.col("yearly_rate") * active).withColumn("active_half", 2 * F.col("last_half") * active)
            .select("customer_id", *FEATURES))


def fit_forecast(rows: DataFrame, day: dt.date) -> dict[str, float]:
    """Weights of ``FEATURES`` and of ``constant``, fitted on the year after ``day``. Without customers up to it, last year's revenue alone counts."""
    target = revenue_between(rows, day, years_later(day))
    learned = materialize(features_as_of(rows, day).join(target, "customer_id", "left").fillna(0.0, ["actual"]), "forecast_learning")
    typical = learned.agg(F.avg(F.abs("total"))).first()[0]
    if typical is None:
        return {"last_year": 1.0, "constant": 0.0}
    weighted = learned.withColumn("_weight", 1 / (1 + F.abs("total") / (typical + 1)))
    model = LinearRegression(featuresCol="_features", labelCol="actual", weightCol="_weight", regParam=1e-3, solver="normal").fit(
        VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(weighted))
    return dict(zip(FEATURES, map(float, model.coefficients))) | {"constant": float(model.intercept)}


def forecast_revenue(rows: DataFrame, day: dt.date, weights: dict[str, float]) -> DataFrame:
    """``customer_id, forecast`` for the year after ``day``, never below 0, from rows up to ``day``."""
    known = features_as_of(rows, day).withColumn("constant", F.lit(1.0))
    return known.select("customer_id", F.greatest(F.lit(0.0), sum(F.col(name) * weight for name, weight in weights.items())).alias("forecast"))


def forecast_errors(forecasts: DataFrame, rows: DataFrame, learned: dt.date, day: dt.date, house_account: str) -> DataFrame:
    """``estimate, root_mean_squared_error, mean_absolute_error``, measured without the house account.

    Beside the forecast stand the mean revenue of the year after ``learned``, the same for everyone, and the annual value as of ``day``.
    """
    mine = F.col("customer_id") != house_account
    before = rows.where((F.col("date") <= F.lit(learned)) & mine).select("customer_id").distinct()
    mean = before.join(revenue_between(rows, learned, years_later(learned)), "customer_id", "left").agg(F.coalesce(F.avg(F.coalesce("actual", F.lit(0.0))), F.lit(0.0)).alias("mean of all"))
    held = forecasts.where(mine).join(value_as_of(rows, [day]).select("customer_id", F.col("clv_simple").alias("annual value")), "customer_id").crossJoin(F.broadcast(mean))
    errors = held.select("actual", F.posexplode(F.create_map(*[x for c in ("forecast", "mean of all", "annual value") for x in (F.lit(c), F.col(c))])).alias("_i", "estimate", "_value"))
    miss = F.col("_value") - F.col("actual")
    return errors.groupBy("estimate").agg(F.sqrt(F.avg(miss * miss)).alias("root_mean_squared_error"), F.avg(F.abs(miss)).alias("mean_absolute_error"))
