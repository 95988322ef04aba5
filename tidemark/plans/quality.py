"""Data-quality reporting across all feeds: the ten rules' pass/fail counts and the gate.

The report stands in for a platform event log: it evaluates every rule on every
distinct landed line of its feed before any drop and never raises, so it is
where a failed update is inspected. The gate compares each rule's violation
rate with a maximum before downstream tables are published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.expectations import gate, require_gate
from tidemark.plans import customers, employees, orders
from tidemark.session import use_utc
from tidemark.sources.feeds import CUSTOMER_COLUMNS, EMPLOYEE_COLUMNS, STATUS_COLUMNS, read_landed

DEFAULT_MAX_RATE = 0.01


def expectation_report_from(order_lines: DataFrame, status_lines: DataFrame,
                            customer_lines: DataFrame, employee_lines: DataFrame) -> DataFrame:
    return (
        orders.order_rule_report(order_lines)
        .unionByName(orders.status_rule_report(status_lines))
        .unionByName(customers.customer_rule_report(customer_lines))
        .unionByName(employees.employee_rule_report(employee_lines))
    )


def _daily(lines: DataFrame, rules, table: str) -> DataFrame:
    flags = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.action).alias("action"), r.passed().alias("ok"))
        for r in rules
    ]))
    return lines.select(
        F.lit(table).alias("table_name"), F.to_date("arrived_at").alias("arrival_date"), flags.alias("f")
    ).select("table_name", "f.rule_name", "f.action", "arrival_date", "f.ok")


def rule_violations_by_day_from(order_lines: DataFrame, status_lines: DataFrame,
                                customer_lines: DataFrame, employee_lines: DataFrame) -> DataFrame:
    """Lines checked and lines failing each rule per UTC arrival day: the quality trend over time.

    One projection per feed turns every line into one (rule, passed) pair per
    rule, and a single aggregate counts them; no job per rule or per day.
    """
    parts = [
        _daily(orders.convert_orders(order_lines), orders.order_rules(), "orders_silver"),
        _daily(orders.convert_status(status_lines), orders.status_rules(), "status_silver"),
        _daily(customer_lines, customers.customer_rules(), "customers_bronze_clean"),
        _daily(employee_lines, employees.employee_rules(), "employees_bronze_clean"),
    ]
    u = parts[0]
    for p_ in parts[1:]:
        u = u.unionByName(p_)
    out = u.groupBy("table_name", "rule_name", "action", "arrival_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("ok")).alias("failed_records")
    )
    return out.withColumn("failed_rate", F.col("failed_records") / F.col("lines"))


def run_rule_violations_by_day(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    arrived = ("arrived_at",)
    return rule_violations_by_day_from(
        read_landed(spark, folder, "order_feed", orders.SILVER_ORDER_COLUMNS, lineage=arrived),
        read_landed(spark, folder, "status_feed", STATUS_COLUMNS, lineage=arrived),
        read_landed(spark, folder, "customer_feed", CUSTOMER_COLUMNS, lineage=arrived),
        read_landed(spark, folder, "employee_feed", EMPLOYEE_COLUMNS, lineage=arrived),
    )


def run_expectation_report(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return expectation_report_from(
        read_landed(spark, folder, "order_feed", orders.SILVER_ORDER_COLUMNS, lineage=()),
        read_landed(spark, folder, "status_feed", STATUS_COLUMNS, lineage=()),
        read_landed(spark, folder, "customer_feed", CUSTOMER_COLUMNS, lineage=()),
        read_landed(spark, folder, "employee_feed", EMPLOYEE_COLUMNS, lineage=()),
    )


def run_quality_gate(spark: SparkSession, folder: str, max_rate: float = DEFAULT_MAX_RATE) -> DataFrame:
    return gate(run_expectation_report(spark, folder), max_rate)


def check_gate(spark: SparkSession, folder: str, max_rate: float = DEFAULT_MAX_RATE) -> DataFrame:
    """The gate, raising :class:`~tidemark.operators.expectations.GateClosed` when any rule fails it."""
    found = run_quality_gate(spark, folder, max_rate)
    g = spark.createDataFrame(found.collect(), found.schema)  # one row per rule
    require_gate(g)
    return g
