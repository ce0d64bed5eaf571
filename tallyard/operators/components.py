"""Connected components of a graph with numeric node ids.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020): every node chooses the neighbour with the lowest hash, and merges into that neighbour's own
choice. Each iteration removes a constant fraction of the nodes, so even a long chain takes a
logarithmic number of iterations. A node's neighbours are never collected in one task: choices are
partially aggregated before the shuffle, and adaptive query execution splits the join partitions
skewed by high-degree nodes. Every iteration is written to shared storage, so losing an executor
costs at most one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.skew import Lookup
from tallyard.workspace import checkpoint_df, stage_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that a ``(src, dst)`` edge links to another.

    ``component`` is the id of one of the component's nodes, not necessarily the lowest.
    """
    endpoints = (F.col(endpoint).cast("bigint") for endpoint in ("src", "dst"))
    edges = stage_to_parquet(
        edges.select(*endpoints).filter(F.col("src") != F.col("dst"))
    )
    leader_mappings = []
    while not edges.isEmpty():
        leader_mappings.append(
            stage_to_parquet(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = stage_to_parquet(_contract(edges, leader_mappings[-1]))

    labels = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        labels = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def group_linked_records(
    df: DataFrame, id_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Group transitively linked rows and return each row's ``group_id`` and ``group_size``.

    Two rows are linked if they have the same non-null value in one of ``link_cols``. ``group_id``
    is the group's lowest ``id_col``. For each of its values, a row gets one edge to the lowest id
    with that value, so a value shared by ``n`` rows produces ``n`` edges rather than all pairs.
    """
    value_keys = ["_link", "_value"]
    unpivoted_df = df.unpivot(id_col, list(link_cols), *value_keys).filter(
        F.col("_value").isNotNull()
    )
    shared_values = (
        unpivoted_df.groupBy(*value_keys)
        .agg(F.min(id_col).alias("dst"), F.count("*").alias("_holders"))
        .filter(F.col("_holders") > 1)
    )
    edges = (
        Lookup(shared_values, value_keys)
        .attach(unpivoted_df)
        .withColumnRenamed(id_col, "src")
    )
    components = checkpoint_df(
        connected_components(edges).withColumnRenamed("node", id_col)
    )
    groups = components.groupBy("component").agg(
        F.min(id_col).alias("group_id"), F.count("*").alias("group_size")
    )
    members = Lookup(groups, ["component"]).attach(components)
    return df.join(members, id_col, "left").select(
        id_col,
        F.coalesce("group_id", id_col).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    src_has_lower_hash = F.xxhash64(F.lit(seed), "src") < F.xxhash64(F.lit(seed), "dst")
    choices = (
        edges.select(
            F.explode(F.array("src", "dst")).alias("node"),
            F.when(src_has_lower_hash, F.col("src"))
            .otherwise(F.col("dst"))
            .alias("choice"),
        )
        .groupBy("node")
        .agg(F.min_by("choice", F.xxhash64(F.lit(seed), "choice")).alias("choice"))
    )
    return choices.join(choices.toDF("choice", "leader"), "choice").select(
        "node", "leader"
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .distinct()
    )
