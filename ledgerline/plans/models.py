"""Predictive reports: customer churn risk and next-quarter revenue per country.

Both are fitted in Spark: features come from grouped aggregates over the
facts, the churn classifier is MLlib's distributed logistic regression,
and the forecast's least-squares fit uses the built-in ``regr_slope`` /
``regr_intercept`` aggregates, one small group per country.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.conform import conform
from ledgerline.plans.analytics import country_months
from ledgerline.plans.base import order_totals
from ledgerline.sources.star import Star

CHURN_FEATURES = [
    "recency_days", "tenure_days", "frequency", "orders_90d", "orders_365d",
    "monetary", "avg_order_value", "return_rate",
]

CHURN_SCORES = (
    "customer_id bigint, recency_days int, frequency bigint, monetary double, "
    "return_rate double, churn_probability double, churn_risk string, holdout_auc double"
)


def _anchor(star: Star) -> DataFrame:
    """One row: the latest order date of the data, as ``_anchor``."""
    return F.broadcast(star.orders.agg(F.max("order_date").alias("_anchor")))


def churn_features(star: Star, days_back: int = 0) -> DataFrame:
    """Per existing customer with an order on or before the cutoff: history features at the cutoff.

    The cutoff is ``days_back`` days before the latest order date. Features:
    recency and tenure in days, order counts (all, last 90 and 365 days),
    net spent, net per order, and returned units as a share of sold units.
    """
    anchor = _anchor(star).select(F.date_sub(F.col("_anchor"), days_back).alias("_cutoff"))
    cutoff = F.col("_cutoff")
    orders = (
        star.orders.select("order_id", "customer_id", "order_date")
        .join(order_totals(star), "order_id", "left")
        .crossJoin(anchor)
        .filter(F.col("order_date") <= cutoff)
    )
    days_before = F.datediff(cutoff, F.col("order_date"))
    per_customer = orders.groupBy("customer_id").agg(
        F.min(days_before).alias("recency_days"),
        F.max(days_before).alias("tenure_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.count_if(days_before < 90).alias("orders_90d"),
        F.count_if(days_before < 365).alias("orders_365d"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("double").alias("monetary"),
        F.sum("quantity").alias("_sold"),
    )
    returned = (
        star.returns.crossJoin(anchor)
        .filter(F.col("return_date") <= cutoff)
        .join(star.line_keys.select("line_item_id", "order_id"), "line_item_id")
        .join(star.orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("quantity").alias("_returned"))
    )
    return (
        per_customer.join(star.customers.select("customer_id"), "customer_id")
        .join(returned, "customer_id", "left")
        .withColumns(
            {
                "avg_order_value": F.col("monetary") / F.col("frequency"),
                "return_rate": F.coalesce(
                    F.try_divide(F.col("_returned").cast("double"), F.col("_sold").cast("double")), F.lit(0.0)
                ),
            }
        )
        .drop("_sold", "_returned")
    )


def churn_labels(star: Star, horizon_days: int) -> DataFrame:
    """Customers active in the last ``horizon_days`` of the data (the complement lapsed)."""
    anchor = _anchor(star)
    return (
        star.orders.crossJoin(anchor)
        .filter(F.col("order_date") > F.date_sub(F.col("_anchor"), horizon_days))
        .select("customer_id")
        .distinct()
        .withColumn("_active", F.lit(True))
    )


@dataclass
class ChurnModel:
    model: PipelineModel
    holdout_auc: float


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def training_set(star: Star, horizon_days: int = 180) -> DataFrame:
    """Features ``horizon_days`` before the latest date, labelled 1.0 when no order followed in the horizon."""
    return (
        churn_features(star, days_back=horizon_days)
        .join(churn_labels(star, horizon_days), "customer_id", "left")
        .withColumn("label", F.when(F.col("_active"), 0.0).otherwise(1.0))
        .drop("_active")
    )


def holdout_split(data: DataFrame, holdout: float) -> tuple[DataFrame, DataFrame]:
    """Split by a hash of the customer id, so the split is stable across runs and partitionings."""
    bucket = F.abs(F.xxhash64("customer_id")) % 1000
    cut = int(holdout * 1000)
    return data.filter(bucket >= cut), data.filter(bucket < cut)


def train_churn_model(star: Star, horizon_days: int = 180, holdout: float = 0.2) -> ChurnModel:
    """Fit the churn classifier; report the area under ROC on held-out customers."""
    data = training_set(star, horizon_days).checkpoint(eager=True)
    train, test = holdout_split(data, holdout)
    model = _pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    return ChurnModel(model, auc)


def customer_churn_model(star: Star, horizon_days: int = 180) -> DataFrame:
    """Train on history up to the latest date minus the horizon, then score every customer as of the latest date.

    churn_probability is the model's probability that the customer places
    no order in the next ``horizon_days``; churn_risk bands it into high
    (>= 0.7), medium (>= 0.4) and low; holdout_auc is the model's area under
    the ROC curve on customers held out of training. A customer who never
    ordered has no history to judge: frequency and monetary are 0, recency is
    NULL, and the probability is 1.
    """
    fitted = train_churn_model(star, horizon_days)
    scored = fitted.model.transform(churn_features(star)).withColumn(
        "churn_probability", vector_to_array("probability")[1]
    )
    every = star.customers.select("customer_id").join(scored, "customer_id", "left")
    out = every.fillna({"frequency": 0, "monetary": 0.0, "return_rate": 0.0, "churn_probability": 1.0}).withColumns(
        {
            "churn_risk": F.when(F.col("churn_probability") >= 0.7, "high")
            .when(F.col("churn_probability") >= 0.4, "medium")
            .otherwise("low"),
            "holdout_auc": F.lit(fitted.holdout_auc),
        }
    )
    return conform(out, CHURN_SCORES)


# ------------------------------------------------------------------ forecast

FORECAST = (
    "country string, quarter_start date, forecast_revenue double, monthly_trend double, "
    "trend_t_stat double, history_months bigint, last_quarter_revenue double"
)

# A trend is used only when its slope is at least this many standard errors from zero.
TREND_MIN_T = 2.0


def monthly_history(star: Star) -> DataFrame:
    """Revenue per country and month index t, from the first to the last month of all sales.

    A month in which a country sold nothing counts as zero.
    """
    series = country_months(star).select(
        "country", (F.col("year") * 12 + F.col("month") - 1).alias("t"), F.col("revenue").cast("double").alias("revenue")
    )
    months = series.agg(F.explode(F.sequence(F.min("t"), F.max("t"))).alias("t"))
    grid = series.select("country").distinct().crossJoin(F.broadcast(months))
    return grid.join(series, ["country", "t"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))


def trend_fit(history: DataFrame) -> DataFrame:
    """Per country: least-squares slope of revenue on t with its t statistic, and the mean level.

    Built from the regression aggregates (sums of squares and cross
    products), so each country is one partial aggregate however long its
    history.
    """
    n = F.col("n")
    sse = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    se = F.sqrt(F.greatest(sse, F.lit(0.0)) / (n - 2) / F.col("sxx"))
    return (
        history.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_sxx("revenue", "t").alias("sxx"),
            F.regr_syy("revenue", "t").alias("syy"),
            F.regr_sxy("revenue", "t").alias("sxy"),
            F.avg("revenue").alias("mean_y"),
            F.avg("t").alias("mean_t"),
            F.max("t").alias("last_t"),
        )
        .withColumn("slope", F.try_divide(F.col("sxy"), F.col("sxx")))
        .withColumn("slope_error", F.when(n > 2, se))
        .withColumn("t_stat", F.try_divide("slope", "slope_error"))
    )


def revenue_forecast_by_country(star: Star, min_t: float = TREND_MIN_T) -> DataFrame:
    """Forecast each country's net revenue for the calendar quarter after the last month of sales.

    Model: the mean monthly revenue of the whole history, months without sales
    included, plus a least-squares linear trend when the trend is significant
    (|t| >= ``min_t``); otherwise the level is flat. Bulk orders make the
    monthly series noisy, and a trend or seasonal term fitted to noise
    forecasts worse than the level alone. The quarter's forecast is the sum
    of its three monthly forecasts, and never below zero.
    """
    hist = monthly_history(star)
    fit = trend_fit(hist).withColumn(
        "used_slope",
        F.when(F.abs("slope") >= min_t * F.col("slope_error"), F.col("slope")).otherwise(F.lit(0.0)),
    )
    first_t = F.col("last_t") - F.col("last_t") % 3 + 3
    # Months first_t, first_t + 1 and first_t + 2: their mean offset from the history mean is first_t + 1 - mean_t.
    forecast = 3 * (F.col("mean_y") + F.col("used_slope") * (first_t + 1 - F.col("mean_t")))
    recent = (
        hist.join(fit.select("country", "last_t"), "country")
        .filter(F.col("t") >= F.col("last_t") - F.col("last_t") % 3)
        .groupBy("country")
        .agg(F.sum("revenue").alias("last_quarter_revenue"))
    )
    out = fit.join(recent, "country", "left").select(
        "country",
        F.make_date((first_t / 12).cast("int"), (first_t % 12 + 1).cast("int"), F.lit(1)).alias("quarter_start"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_revenue"),
        F.col("used_slope").alias("monthly_trend"),
        F.col("t_stat").alias("trend_t_stat"),
        F.col("n").alias("history_months"),
        "last_quarter_revenue",
    )
    return conform(out, FORECAST)
