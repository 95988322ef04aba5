"""Customer ids that belong to one person, for a single master record each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.groups import connected_groups
from tidemark.plans import customers
from tidemark.session import store_table

# Customers that agree in all columns of one of these are the same person.
SAME_PERSON = (("email",), ("name", "address", "zip_code"))


def identity_groups_from(current: DataFrame) -> DataFrame:
    """Every customer with the person's id (the least customer id) and number of customer ids.

    Values are compared in lower case and without spaces around them; a null or
    empty value links nobody. ``current`` is read several times; pass a stored table.
    """
    links = None
    for columns in SAME_PERSON:
        values = [F.nullif(F.lower(F.trim(c)), F.lit("")).alias(c) for c in columns]
        named = current.select("customer_id", *values).dropna()
        # Linking each to the least customer id of its value gives no more links than customers.
        least = named.groupBy(*columns).agg(F.min("customer_id").alias("other"), F.count("*").alias("n")).where("n > 1")
        found = named.join(least, list(columns)).select(F.col("customer_id").alias("id"), "other")
        links = found if links is None else links.union(found)
    people = current.select("customer_id").join(connected_groups(links).withColumnRenamed("id", "customer_id"), "customer_id", "left")
    people = people.select("customer_id", F.coalesce("group_id", "customer_id").alias("person_id"))
    return people.join(people.groupBy("person_id").agg(F.count("*").alias("group_size")), "person_id").select(
        "customer_id", "person_id", "group_size"
    )


def run_customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    current = customers.run_customers_current(spark, folder).select("customer_id", "email", "name", "address", "zip_code")
    return store_table(identity_groups_from(store_table(current, "customers")), "customer_identity_groups")
