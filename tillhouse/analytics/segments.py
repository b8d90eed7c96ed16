"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    unix_date,
)

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.money import to_money
from tillhouse.reports.totals import SalesTotals
from tillhouse.sources.scratch import materialize

NUM_SEGMENTS = 5

# Recency is measured from the Unix epoch here, since standardization removes the offset anyway.
_FEATURES = {
    "recency": "double(-unix_date(last_sale))",
    "frequency": "log1p(orders_count)",
    "value": "log1p(greatest(total_revenue, 0))",
}

# Cell width in standard deviations. Customers in the same cell form one weighted training point.
_GRID_CELL_WIDTH = 0.05
_NUM_KMEANS_RUNS = 3


def segment_customers(
    totals: SalesTotals, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return RFM metrics and ``segment`` per customer with sales; segment 0 spends the least."""
    customers = materialize(
        totals.facts.groupBy("customer_id").agg(
            F.max("sale_date").alias("last_sale"),
            count("*").alias("orders_count"),
            to_money(F.sum("cents")).alias("total_revenue"),
        )
    )
    scaled_df = _with_scaled_features(customers)
    segment = _nearest_centroid(_fit_centroids(scaled_df, num_segments)).alias(
        "segment"
    )
    return scaled_df.select(
        "customer_id", "recency_days", "orders_count", "total_revenue", segment
    )


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add ``recency_days`` and the standardized (z-score) features. Constant features become 0."""
    stats_exprs = (
        f"struct(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), NULL)) AS {name}"
        for name, expr in _FEATURES.items()
    )
    stats = customers.selectExpr(
        "max(unix_date(last_sale)) AS last_day", *stats_exprs
    ).first()
    columns = {"recency_days": lit(stats.last_day) - unix_date("last_sale")}
    for name, expr in _FEATURES.items():
        mean, stddev = stats[name]
        columns[name] = (F.expr(expr) - mean) / stddev if stddev else lit(0.0)
    return customers.withColumns(columns)


def _fit_centroids(scaled_df: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, sorted by ascending monetary value.

    Customers are first binned into a fine grid. The grid size does not depend on the number of
    customers, so k-means iterations stay cheap and the customers are scanned only once.
    """
    cells = (
        scaled_df.groupBy(*(floor(col(name) / _GRID_CELL_WIDTH) for name in _FEATURES))
        .agg(array(*map(avg, _FEATURES)).alias("mean"), count("*").alias("weight"))
        .select("mean", "weight")
    )
    training_df = materialize(cells).withColumn("features", array_to_vector("mean"))
    if training_df.isEmpty():
        return [[0.0] * len(_FEATURES)]

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(
            k=num_segments, weightCol="weight", maxIter=50, tol=0.01, solver="row"
        )
        return kmeans.setSeed(seed).fit(training_df)

    models = map_concurrently(scaled_df.sparkSession, fit, range(_NUM_KMEANS_RUNS))
    best = min(models.values(), key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.tolist() for centroid in best.clusterCenters()), key=lambda c: c[::-1]
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col(name) - x) ** 2 for name, x in zip(_FEATURES, centroid, strict=True)
        )

    distances = array(*map(squared_distance, centroids))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def customer_segments(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Cluster a warehouse's customers with sales into five RFM segments."""
    return segment_customers(SalesTotals.open(spark, warehouse_dir))
