"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the lowest-hash node among itself and its neighbours. This
removes a constant fraction of the nodes regardless of topology, so a path of n edges takes about
log n iterations rather than n, and each iteration processes less data than the previous one.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tillhouse.operators.lookups import join_dimensions
from tillhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with a representative of its ``component``."""
    edges = _normalize_edges(edges)
    merge_mappings = []
    for iteration in count():
        merge_mappings.append(materialize(_merge_targets(edges, iteration)))
        endpoint_lookups = {
            column: merge_mappings[-1].toDF(column, f"new_{column}")
            for column in ("a", "b")
        }
        contracted_df = join_dimensions(edges, endpoint_lookups, spread_by=["a", "b"])
        edges = _normalize_edges(contracted_df.selectExpr("new_a AS a", "new_b AS b"))
        if edges.isEmpty():
            break

    # Propagate labels in reverse order, so each join is no larger than that iteration's mapping.
    labels_df = merge_mappings.pop()
    for mapping_df in reversed(merge_mappings):
        label_lookup = {"component": labels_df.toDF("component", "later")}
        labels_df = join_dimensions(
            mapping_df, label_lookup, spread_by=["node"]
        ).select("node", coalesce("later", "component").alias("component"))
    return labels_df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_df = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_df.distinct())


def _merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def hash_sql(column: str) -> str:
        return f"xxhash64({iteration}, {column})"

    candidates_df = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({hash_sql('a')} < {hash_sql('b')}, a, b) AS target",
    )
    return candidates_df.groupBy("node").agg(
        expr(f"min_by(target, {hash_sql('target')}) AS component")
    )
