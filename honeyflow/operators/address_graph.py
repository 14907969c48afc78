"""The corpus as a graph of addresses, for graph neural networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeyflow.functions.joins import bounded_broadcast
from honeyflow.functions.ranking import dense_row_ids
from honeyflow.operators.labeling import ATTACK_LABELS
from honeyflow.operators.privacy import anonymize

PAIR = ["src_ip", "dst_ip"]


def address_graph(flows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(edges, nodes)`` of labeled flows. Addresses are pseudonyms; rows that lack one are left out.

    Nodes are numbered from 0 in the order of their pseudonyms, without gaps. An
    edge is an ordered pair of addresses with its flows, bytes, distinct ports,
    attack flows and first and last start. Flows are counted per port first, so
    a busy pair is combined before it is shuffled, and only edges are joined
    with the node numbers. A node's ``sources`` and ``destinations`` count the
    addresses that reach it and that it reaches.
    """
    known = anonymize(flows.select(*PAIR, "dst_port", "bytes", "label", "flow_start")).where("src_ip is not null and dst_ip is not null")
    per_port = known.groupBy(*PAIR, "dst_port").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"), F.count_if(F.col("label").isin(*ATTACK_LABELS)).alias("attack_flows"),
        F.min("flow_start").alias("first_seen"), F.max("flow_start").alias("last_seen"))
    edges = per_port.groupBy(*PAIR).agg(
        F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes"), F.count("dst_port").alias("ports"), F.sum("attack_flows").alias("attack_flows"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).checkpoint()
    ends = edges.select(F.col("src_ip").alias("address"), F.lit(0).alias("sources"), F.lit(1).alias("destinations")).unionByName(
        edges.select(F.col("dst_ip").alias("address"), F.lit(1).alias("sources"), F.lit(0).alias("destinations")))
    counted = ends.groupBy("address").agg(F.sum("sources").alias("sources"), F.sum("destinations").alias("destinations"))
    nodes = dense_row_ids(counted, [F.col("address")], "id").select((F.col("id") - 1).alias("id"), "address", "sources", "destinations")
    numbers = bounded_broadcast(nodes.select("id", "address"))
    for name, end in (("src_id", "src_ip"), ("dst_id", "dst_ip")):
        edges = edges.join(numbers.select(F.col("id").alias(name), F.col("address").alias(end)), end)
    return edges.select("src_id", "dst_id", "flows", "bytes", "ports", "attack_flows", "first_seen", "last_seen"), nodes
