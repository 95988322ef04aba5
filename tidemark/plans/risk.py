"""Cancellation risk: a learned score per open order giving the chance it ends cancelled.

Training rows are snapshots of finished orders (latest status ``delivered``
or ``canceled``, labelled 1 when cancelled): one snapshot per status event
before the final one, describing the order as it stood then. Open orders are
scored as they stand now (their latest event). A snapshot's features are the
status reached, the hours since the order was placed, and what was known when
it was placed: store region, notification opt-in, hour of day and weekday,
coupon use, whether the customer had registered, and the customer's orders on
earlier days.
The model is a logistic regression in a Spark ML pipeline, so feature
building, fitting and scoring all run distributed; the held-out split is by
order, so snapshots of one order never sit on both sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans import customers, order_reports, orders
from tidemark.session import store_table, use_utc, workspace
from tidemark.sources.feeds import ORDER_COLUMNS, read_landed

FINISHED = ("delivered", "canceled")
NUMERIC = ("opt_in", "hour", "weekday", "has_coupon", "known_customer", "earlier_orders_log", "hours_in")
ORDER_NUMERIC = NUMERIC[:-1]


def order_features(current_orders: DataFrame, customer_events: DataFrame) -> DataFrame:
    """One feature row per order (latest landing of each order).

    ``customer_events`` are the cleaned customer changes. Only what was known
    when the order was placed counts: whether the customer had registered by
    then, and the customer's orders on earlier days.
    """
    day = F.to_date("order_timestamp").alias("day")
    registered = customer_events.groupBy("customer_id").agg(F.min("timestamp_datetime").alias("registered_at"))
    # Summed over one row per customer and day, so a customer with very many orders is no single large group.
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = current_orders.groupBy("customer_id", day).agg(F.count(F.lit(1)).alias("n")).select(
        "customer_id", "day", F.sum("n").over(before).alias("earlier_orders")
    )
    return (
        current_orders.withColumn("day", F.to_date("order_timestamp"))
        .join(earlier, ["customer_id", "day"], "left")
        .join(registered, "customer_id", "left")
        .select(
            "order_id",
            F.coalesce(F.lower(F.trim("store_region")), F.lit("unknown")).alias("region"),
            (F.col("notifications") == "Y").cast("double").alias("opt_in"),
            F.hour("order_timestamp").cast("double").alias("hour"),
            F.dayofweek("order_timestamp").cast("double").alias("weekday"),
            F.col("coupon_code").isNotNull().cast("double").alias("has_coupon"),
            (F.col("registered_at") <= F.col("order_timestamp")).cast("double").alias("known_customer"),
            F.log1p(F.col("earlier_orders").cast("double")).alias("earlier_orders_log"),
            F.col("order_timestamp").alias("placed_at"),
        )
        .na.fill(0.0, list(ORDER_NUMERIC))
    )


def labelled(features: DataFrame, latest_status: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(snapshots of finished orders with a label, open orders as they stand now).

    ``events`` are the silver status events with a timestamp. Every order that
    is not finished is open: orders with an unknown status, without any status
    event, and orders that only the status feed knows, too.
    """
    st = latest_status.select("order_id", "order_status", F.col("order_status_timestamp").alias("at"))
    finished = F.coalesce(F.col("order_status").isin(*FINISHED), F.lit(False))
    fin = st.where(finished).select(
        "order_id", F.col("at").alias("final_at"), (F.col("order_status") == "canceled").cast("double").alias("label")
    )
    ev = events.select("order_id", F.col("order_status").alias("step"), F.col("order_status_timestamp").alias("at"))
    snaps = ev.join(fin, "order_id").where(F.col("at") < F.col("final_at")).drop("final_at").join(features, "order_id")
    open_ = features.join(st, "order_id", "full_outer").where(~finished).withColumnRenamed("order_status", "step")

    def complete(df: DataFrame) -> DataFrame:
        hours = (F.unix_micros("at") - F.unix_micros("placed_at")) / 3.6e9
        return df.withColumns({
            "hours_in": F.greatest(hours, F.lit(0.0)),
            "step": F.lower(F.trim("step")),
        }).na.fill(0.0, list(NUMERIC)).na.fill("unknown", ["region", "step"])

    return complete(snaps), complete(open_)


def pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["region", "step"], outputCols=["region_ix", "step_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["region_ix", "step_ix"], outputCols=["region_vec", "step_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["region_vec", "step_vec", *NUMERIC], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
    ])


def fit(train: DataFrame, store: str | None = None) -> PipelineModel:
    """Fit the pipeline; saved to ``store`` (a new folder) and loaded back from it.

    The reloaded model carries no training summary, so scoring plans never
    reference the training data or its session.
    """
    model = pipeline().fit(train)
    if store is None:
        store = workspace(train.sparkSession, "risk-model")
    model.write().save(store)
    return PipelineModel.load(store)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.select("order_id", vector_to_array("probability")[1].alias("cancel_probability"))


def binned_auc(scored: DataFrame, score: str = "cancel_probability", label: str = "label", bins: int = 10_000) -> float:
    """Area under the ROC curve from a score histogram (one aggregate; at most ``bins`` rows reach the driver).

    Scores in one bin count as ties (half credit), so the error is bounded by the bin width.
    """
    hist = (
        scored.groupBy(F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).alias("b"))
        .agg(F.sum(label).alias("pos"), F.sum(1 - F.col(label)).alias("neg"))
        .orderBy("b")
        .collect()
    )
    pos_total = sum(r.pos for r in hist)
    neg_total = sum(r.neg for r in hist)
    if not pos_total or not neg_total:
        return float("nan")
    neg_below, area = 0.0, 0.0
    for r in hist:
        area += r.pos * (neg_below + 0.5 * r.neg)
        neg_below += r.neg
    return area / (pos_total * neg_total)


def held_out_auc(snapshots: DataFrame, holdout_share: float = 0.2) -> float:
    """Area under ROC on the snapshots of a held-out fifth of the finished orders."""
    held = F.pmod(F.xxhash64("order_id"), F.lit(1000)) < F.lit(int(holdout_share * 1000))
    train, test = snapshots.where(~held), snapshots.where(held)
    model = fit(train)
    scored = model.transform(test).select("label", vector_to_array("probability")[1].alias("cancel_probability"))
    return binned_auc(scored)


def run_cancellation_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    current = order_reports.orders_current_from(read_landed(spark, folder, "order_feed", ORDER_COLUMNS))
    # The customer table is built without observed rule metrics: a fitted model
    # keeps its training plan, and observation handles cannot be serialized.
    events = customers.customers_clean_from(customers.customer_lines(spark, folder), keep_lineage=True, check=False)
    path = workspace(spark, "order-features")
    order_features(current, events).write.parquet(path)
    feats = spark.read.parquet(path)
    events = order_reports.status_events(spark, folder)
    latest = store_table(order_reports.order_latest_status_from(events), "latest-status")
    finished, open_ = labelled(feats, latest, events)
    # Fitting reads its rows many times, so their joins run once, into a table.
    model = fit(store_table(finished, "risk-snapshots"))
    return score(model, open_)
