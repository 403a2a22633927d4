"""Resolve relationships between stores from their merchant codes and payees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    when,
)

from settlebook.functions.money import sum_amount
from settlebook.functions.text import is_tax_id
from settlebook.operators.graphs import connected_components, resolve_terminal_nodes
from settlebook.operators.joins import lookup_join
from settlebook.operators.sales import deduplicate_sales, aggregate_fee_totals
from settlebook.sources.scratch import materialize


def _build_store_edges(dim_store: DataFrame) -> DataFrame:
    """Link each store to the lowest store_id with the same valid tax ID or merchant code.

    This gives the same components as linking every pair, with at most three edges per store.
    """
    tax_id = when(is_tax_id("pay_tax_id"), concat(lit("tax id "), "pay_tax_id"))
    codes = (
        when(col(code) != "", concat(lit("code "), code))
        for code in ("sale_merchant", "pay_merchant")
    )
    link_keys = dim_store.select(
        "store_id", explode(array(tax_id, *codes)).alias("tie")
    ).dropna()
    hubs = (
        link_keys.groupBy("tie")
        .agg(F.min("store_id").alias("hub"), F.max("store_id").alias("last_store"))
        .where(col("hub") < col("last_store"))
    )
    edges = lookup_join(link_keys, hubs, ["tie"], spread_by=["store_id"])
    return edges.select(col("store_id").alias("a"), col("hub").alias("b"))


def group_linked_stores(dim_store: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each store with its group ID (the lowest linked store_id) and group sales totals."""
    components = connected_components(_build_store_edges(dim_store)).withColumnRenamed(
        "node", "store_id"
    )
    members = materialize(
        dim_store.select("store_id")
        .join(components, "store_id", "left")
        .join(
            aggregate_fee_totals(deduplicate_sales(entries), "store_id"),
            "store_id",
            "left",
        )
        .withColumn("component", coalesce("component", "store_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("store_id").alias("group_id"),
        count("*").alias("group_stores"),
        sum_amount("gross_total").alias("group_gross"),
        sum_amount("fee_total").alias("group_fee"),
    )
    stores = members.select("store_id", "component")
    return lookup_join(stores, groups, ["component"], spread_by=["store_id"]).drop(
        "component"
    )


def resolve_final_payees(dim_store: DataFrame) -> DataFrame:
    """Return the final store in each store's payee chain and the number of hops to reach it.

    `chain_state` is `resolved` if the final store is its own payee, `unknown_payee` if its payee
    code matches no store, and `cycle` if the chain never terminates.
    """
    is_own_payee = col("pay_merchant") == col("sale_merchant")
    payees = dim_store.groupBy(col("sale_merchant").alias("pay_merchant")).agg(
        F.min("store_id").alias("payee")
    )
    edges = lookup_join(
        dim_store, payees, ["pay_merchant"], "left", spread_by=["store_id"]
    ).select(
        col("store_id").alias("node"),
        when(~is_own_payee, col("payee")).alias("successor"),
    )
    terminal_states = dim_store.select(
        col("store_id").alias("last"),
        when(is_own_payee, "resolved").otherwise("unknown_payee").alias("ending"),
    )
    return lookup_join(
        resolve_terminal_nodes(edges),
        terminal_states,
        ["last"],
        "left",
        spread_by=["node"],
    ).select(
        col("node").alias("store_id"),
        coalesce("ending", lit("cycle")).alias("chain_state"),
        col("last").alias("final_store_id"),
        col("hops").cast("int"),
    )
