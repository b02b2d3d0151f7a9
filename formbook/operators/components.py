"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.workspace import materialize, materialize_with_count

# Reseeding is what shortens long paths. Reusing a seed for a few passes lets a high-degree node that has
# inherited its neighbours' minimum hash merge with all its remaining neighbours at once.
PASSES_PER_SEED = 4


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    hashed_nodes = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_nodes).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined_df = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        edges = joined_df.drop(endpoint).withColumnRenamed("component", endpoint)
    return _normalise_edges(edges)


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each row's ``node_col``.

    ``edges`` has the columns ``a`` and ``b``. Each pass merges nodes into their neighbours, so even long
    paths need only a logarithmic number of passes over a shrinking table. The edges of a high-degree
    node are only ever combined in an aggregation.
    """
    edges, edge_count = materialize_with_count(_normalise_edges(edges))
    levels = []
    while edge_count:
        levels.append(
            materialize(_choose_leaders(edges, seed=len(levels) // PASSES_PER_SEED))
        )
        edges, edge_count = materialize_with_count(_contract_edges(edges, levels[-1]))

    # Resolve from the smallest level to the largest so that each level is joined only once.
    levels.insert(0, df.withColumn("component", F.col(node_col)))
    resolved_df = levels.pop()
    for level in reversed(levels):
        component_lookup = resolved_df.selectExpr(
            "node AS component", "component AS _final"
        )
        joined_df = level.join(component_lookup, "component", "left")
        resolved_df = joined_df.withColumn(
            "component", F.coalesce("_final", "component")
        ).drop("_final")
    return resolved_df
