"""Reports that investigators start from: rings of connected customers, places of card theft, watchlist upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.text import trim_ws
from txnrisk.operators.components import connected_components
from txnrisk.session import materialize


def ring_members(prepared: DataFrame) -> DataFrame:
    """Customers who are connected through shared devices and addresses, also through others; one row each.

    Every user of an identifier is linked to its smallest user, so an address that very many customers share gives
    one link for each of them. Identifiers that are NULL link nobody, and customers without a link are in no ring.
    """
    named = [F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in ("device_id", "ip_address")]
    uses = prepared.select("customer_key", F.explode(F.array(*named)).alias("used")).where("used.value is not null")
    uses = materialize(uses.select("customer_key", "used.kind", "used.value").distinct())
    shared = uses.groupBy("kind", "value").agg(F.count("*").alias("users"), F.min("customer_key").alias("first")).where("users > 1")
    links = materialize(uses.join(shared, ["kind", "value"]).select("customer_key", "first"))

    rings = connected_components(links.select(F.col("customer_key").alias("a"), F.col("first").alias("b")))
    fraud = F.count_if(F.col("is_fraud") == 1)
    totals = prepared.groupBy("customer_key").agg(F.count("*").alias("n"), fraud.alias("frauds"), F.sum("amount_clean").alias("amount"))
    members = materialize(
        rings.select(F.col("node").alias("customer_key"), F.col("component").alias("ring_id"))
        .join(links.groupBy("customer_key").agg(F.count("*").alias("shared_identifiers")), "customer_key")
        .join(totals, "customer_key"))
    sums = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_customers"), F.sum("n").alias("ring_transactions"), F.sum("frauds").alias("ring_frauds"), F.sum("amount").alias("ring_amount"))
    return members.select("customer_key", "ring_id", "shared_identifiers").join(sums, "ring_id").select(
        "customer_key", "ring_id", "shared_identifiers", "ring_customers", "ring_transactions", "ring_frauds", "ring_amount")


def merchant_exposure(current: DataFrame) -> DataFrame:
    """Per merchant: how many victims had bought there before their first fraud, against customers without fraud.

    ``current`` has one row per transaction; rows whose ``is_fraud`` is neither 0 nor 1 have no effect. Purchases are
    reduced to the first one of each customer and merchant before anything is joined.
    """
    time, is_fraud = F.col("transaction_timestamp"), F.col("is_fraud") == 1
    visits = materialize(
        current.where("is_fraud in (0, 1)").groupBy(trim_ws("customer_id").alias("customer"), "merchant_name")
        .agg(F.min(F.when(~is_fraud, time)).alias("bought"), F.min(F.when(is_fraud, time)).alias("defrauded")))
    customers = visits.groupBy("customer").agg(F.min("defrauded").alias("first_fraud"))
    size = customers.agg(F.count("first_fraud").alias("victims"), F.count_if(F.col("first_fraud").isNull()).alias("others"))
    exposed = visits.where("merchant_name is not null").join(customers, "customer").groupBy("merchant_name").agg(
        F.count_if(F.col("bought") < F.col("first_fraud")).alias("exposed_victims"),
        F.count_if(F.col("bought").isNotNull() & F.col("first_fraud").isNull()).alias("exposed_others"))
    shares = exposed.crossJoin(F.broadcast(size)).withColumns({
        "victim_share": F.try_divide("exposed_victims", "victims"), "other_share": F.try_divide("exposed_others", "others")})
    return shares.select(
        "merchant_name", "exposed_victims", "exposed_others", "victim_share", "other_share", F.try_divide("victim_share", "other_share").alias("lift"))


def watchlist_review(current: DataFrame, bad_ips: DataFrame, drop_houses: DataFrame, target_bins: DataFrame) -> DataFrame:
    """Per watchlist and value that is listed or met fraud: its transactions, customers, frauds, money lost, last use.

    ``current`` has one row per transaction. Values are compared as stored.
    """
    lists = {"bad_ips": ("ip_address", bad_ips), "drop_houses": ("shipping_address", drop_houses), "target_bins": ("card_bin", target_bins)}
    values = [F.struct(F.lit(name).alias("watchlist"), F.col(column).alias("value")) for name, (column, _) in lists.items()]
    is_fraud = F.col("is_fraud") == 1
    per_customer = (
        current.select(trim_ws("customer_id").alias("customer"), "is_fraud", "amount_clean", "transaction_timestamp", F.inline(F.array(*values)))
        .where("value is not null").groupBy("watchlist", "value", "customer")
        .agg(F.count("*").alias("n"), F.count_if(is_fraud).alias("f"), F.sum(F.when(is_fraud, F.col("amount_clean"))).alias("lost"), F.max("transaction_timestamp").alias("seen")))
    found = per_customer.groupBy("watchlist", "value").agg(
        F.sum("n").alias("transactions"), F.count("customer").alias("customers"), F.sum("f").alias("frauds"),
        F.sum("lost").alias("fraud_amount"), F.max("seen").alias("last_seen"))
    listed = None
    for name, (_, entries) in lists.items():
        part = entries.select(F.lit(name).alias("watchlist"), F.col(entries.columns[0]).alias("value"))
        listed = part if listed is None else listed.union(part)
    listed = listed.where("value is not null").distinct().withColumn("listed", F.lit(True))
    zero = {"listed": False, "transactions": 0, "customers": 0, "frauds": 0, "fraud_amount": 0.0}
    return found.join(listed, ["watchlist", "value"], "full").fillna(zero).where("listed or frauds > 0").select(
        "watchlist", "value", "listed", "transactions", "customers", "frauds", "fraud_amount", "last_seen")
