"""Connected components by randomized contraction.

Implements the algorithm of Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
node is contracted into its leader, the member of its neighbourhood that ranks first in a random order. This removes a
constant fraction of the nodes regardless of topology, so a path of n edges takes about log n steps, each on a smaller
graph than the last.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from txnmart.operators.duplicates import find_duplicate_rows
from txnmart.operators.joins import Lookup, lookup_join, apply_lookups
from txnmart.scratch import materialize

# Every third step, starting with the first, ranks nodes in natural rather than random order. Input edges often form
# stars centred on their smallest node, and one such step collapses a star of any size.
_NATURAL_ORDER_INTERVAL = 3


def build_edges_by_token(node_tokens: DataFrame, token: Sequence[str]) -> DataFrame:
    """Build ``(node, other)`` edges that connect nodes with the same values in the ``token`` columns.

    Each node is linked only to the token's smallest node, so a token shared by n nodes produces n - 1 edges.
    """
    shared_tokens = materialize(find_duplicate_rows(node_tokens, token))
    min_nodes = shared_tokens.groupBy(*token).agg(F.min("node").alias("other"))
    return lookup_join(shared_tokens, min_nodes, token).select("node", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of the graph given by ``(node, other)`` edges.

    Returns ``node``, ``component`` (the component's smallest node) and ``size`` for every node with an edge to a
    different node. A node ID is a scalar or a struct of scalars.
    """
    edges = materialize(edges.filter(col("node") != col("other")))
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_choose_leaders(edges, step=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    # Compose the leader mappings in reverse order, so that only the final join involves every node.
    assignments = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        joined_df = lookup_join(
            mapping, assignments.toDF("leader", "final"), ["leader"]
        )
        assignments = materialize(
            joined_df.select("node", coalesce("final", "leader").alias("leader"))
        )

    components = assignments.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(assignments, components, ["leader"]).drop("leader")


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Return ``(node, leader)``, where the leader ranks first among the node and its neighbours in this step's order."""
    ranks = {
        endpoint: (
            xxhash64(lit(step), endpoint) if step % _NATURAL_ORDER_INTERVAL else lit(0)
        )
        for endpoint in edges.columns
    }
    ranked_endpoints = (
        struct(rank.alias("rank"), col(endpoint).alias("leader"))
        for endpoint, rank in ranks.items()
    )
    candidates_df = edges.select(
        least(*ranked_endpoints).alias("offer"),
        explode(array("node", "other")).alias("node"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    endpoint_lookups = [
        Lookup(leaders.toDF("node", "left"), ("node",)),
        Lookup(leaders.toDF("other", "right"), ("other",)),
    ]
    contracted_df = apply_lookups(edges, endpoint_lookups).filter(
        col("left") != col("right")
    )
    return contracted_df.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("other")
    ).distinct()
