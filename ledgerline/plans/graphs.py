"""Address graph jobs: rings of related accounts and influence by transaction flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.cores import core_numbers
from ledgerline.operators.graph import (
    component_sizes,
    connected_components,
    nodes_of,
    pagerank,
    undirected_edges,
)
from ledgerline.sources.files import read_table

SENDER = "sending_address"
RECEIVER = "receiving_address"


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected sender-receiver graph.

    One row per address with the smallest address of its component and the component's size.
    """
    raw = read_table(spark, data_dir, "txn_raw").select(SENDER, RECEIVER)
    labels = connected_components(nodes_of(raw, SENDER, RECEIVER), undirected_edges(raw, SENDER, RECEIVER))
    return component_sizes(labels).select(F.col("node").alias("address"), "component", "size")


def transfer_edges(raw: DataFrame) -> DataFrame:
    """Directed sender-to-receiver edges weighted by their number of rows."""
    return (
        raw.where(F.col(SENDER).isNotNull() & F.col(RECEIVER).isNotNull())
        .groupBy(F.col(SENDER).alias("src"), F.col(RECEIVER).alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def address_influence_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Stationary PageRank of every address over the weighted transfer graph."""
    raw = read_table(spark, data_dir, "txn_raw").select(SENDER, RECEIVER)
    ranks = pagerank(nodes_of(raw, SENDER, RECEIVER), transfer_edges(raw), damping=damping)
    return ranks.select(F.col("node").alias("address"), "rank")


def address_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep every address of ``transfer_feed`` sits in the core of the transfer network."""
    feed = read_table(spark, data_dir, "transfer_feed").select(SENDER, RECEIVER)
    cores = core_numbers(nodes_of(feed, SENDER, RECEIVER), undirected_edges(feed, SENDER, RECEIVER))
    return cores.withColumnRenamed("node", "address")
