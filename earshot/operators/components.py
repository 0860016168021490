"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.lookup import Lookup, attach
from earshot.storage.workspace import stage_with_metrics


def connected_components(edges: DataFrame) -> Lookup:
    """Return a `node` to `component` lookup for an undirected graph with edge columns `a` and `b`.

    Each component is identified by one of its nodes. Nodes with only self-loops are excluded.
    In each iteration, every node merges into the member of its neighbourhood with the lowest hash.
    This shrinks the graph by a constant factor regardless of its shape, so even a long chain needs
    only a logarithmic number of iterations. Each iteration is materialized to truncate the lineage.
    """
    mappings: list[Lookup] = []
    for seed in count():
        canonical_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = stage_with_metrics(
            canonical_edges.distinct(), links=F.count("*")
        )
        if mappings and not metrics["links"]:
            break
        mappings.append(_merge_into_neighbours(edges, seed))
        edges = _contract_edges(edges, mappings[-1])

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined_df = attach(
            mapping.rows,
            _rename_lookup_columns(components, "component", "_final"),
            spread_by=["node"],
        )
        resolved_df = joined_df.selectExpr(
            "node", "coalesce(_final, component) AS component"
        )
        components = Lookup.of(resolved_df, "node")
    return components


def _merge_into_neighbours(edges: DataFrame, seed: int) -> Lookup:
    def sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("node"),
        )

    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("best"),
    )
    return Lookup.of(
        candidates_df.groupBy("node").agg(F.expr("min(best).node AS component")), "node"
    )


def _contract_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    endpoint_lookups = _rename_lookup_columns(
        mapping, "a", "_a"
    ), _rename_lookup_columns(mapping, "b", "_b")
    return attach(edges, *endpoint_lookups, spread_by=["a", "b"]).selectExpr(
        "_a AS a", "_b AS b"
    )


def _rename_lookup_columns(
    mapping: Lookup, node_col: str, component_col: str
) -> Lookup:
    return Lookup(mapping.rows.toDF(node_col, component_col), (node_col,), mapping.size)
