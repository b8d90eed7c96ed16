"""Entity resolution for supplier rows that belong to the same firm.

A supplier is keyed on name, email and phone, so a firm that changes its email or phone gets a new
row. Rows that share either are linked, and each connected component is treated as one firm.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.money import to_money
from tillhouse.functions.text import null_if_empty
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookups import join_dimensions
from tillhouse.reports.totals import SalesTotals
from tillhouse.sources.scratch import materialize

_CONTACT_COLUMNS = ("email", "phone")


def label_firms(suppliers_df: DataFrame) -> DataFrame:
    """Assign a ``firm`` label to every ``supplier_id``. Null and empty contacts never match.

    To avoid a pairwise self-join, each shared email or phone becomes one node, identified by its
    lowest supplier id. Each row contributes at most one edge, between its email and phone nodes.
    """
    contacts_df = suppliers_df.select(
        col("id").alias("supplier_id"),
        *(null_if_empty(column).alias(column) for column in _CONTACT_COLUMNS)
    )
    node_lookups = {
        column: contacts_df.dropna(subset=column)
        .groupBy(column)
        .agg(F.min("supplier_id").alias(node_column), count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
        for column, node_column in zip(_CONTACT_COLUMNS, ("a", "b"), strict=True)
    }
    edges_df = materialize(
        join_dimensions(contacts_df, node_lookups, ["supplier_id"]).select(
            "supplier_id", "a", "b"
        )
    )
    supplier_nodes_df = edges_df.selectExpr(
        "supplier_id", "coalesce(a, b, supplier_id) AS node"
    )
    labelled_df = join_dimensions(
        supplier_nodes_df, {"node": connected_components(edges_df)}, ["supplier_id"]
    )
    return labelled_df.selectExpr("supplier_id", "coalesce(component, node) AS firm")


def supplier_duplicate_groups(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each supplier with its duplicate group's lowest id, row count and total revenue."""
    totals = SalesTotals.open(spark, warehouse_dir)
    supplier_firms_df = materialize(label_firms(totals.warehouse.table("supplier")))
    firm_totals_df = (
        supplier_firms_df.join(totals.suppliers(), "supplier_id", "left")
        .groupBy("firm")
        .agg(
            F.min("supplier_id").alias("group_id"),
            count("*").alias("group_size"),
            to_money(coalesce(F.sum("cents"), lit(0))).alias("group_revenue"),
        )
    )
    return join_dimensions(
        supplier_firms_df, {"firm": firm_totals_df}, ["supplier_id"]
    ).drop("firm")
