"""Stream valid sales into an append-only fact table and quarantine rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.tables import FACT
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.streaming.arrivals import (
    await_all,
    read_staged_stream,
    create_stream_writer,
)
from tillhouse.warehouse.identity import INITIAL_SEEDS, Seeds, natural_key
from tillhouse.warehouse.members import get_rejected_records, sales

QUARANTINE = "quarantine"


def to_facts(arrivals: DataFrame, seeds: Seeds = INITIAL_SEEDS) -> DataFrame:
    """Convert valid sales to fact rows. Store IDs are natural key hashes, so no state is needed."""
    store_fk = FACT.foreign_keys["store_id"]
    store_id = natural_key(store_fk.parent, store_fk.names).new_id(seeds)
    return (
        sales(arrivals)
        .withColumn("store_id", store_id)
        .select("batch_no", *FACT.columns)
    )


def start_fact_load(
    arrivals: DataFrame,
    target: str,
    every: str | None = None,
    seeds: Seeds = INITIAL_SEEDS,
) -> list[StreamingQuery]:
    """Append sales to ``target/fact_sales`` and rejected records to ``target/quarantine``.

    Both are Spark file sinks, whose metadata log guarantees exactly-once output. Pass a
    warehouse's ``seeds`` to generate the same store IDs as a load into that warehouse.
    """
    tables = {
        FACT.name: to_facts(arrivals, seeds),
        QUARANTINE: get_rejected_records(arrivals),
    }
    return [
        create_stream_writer(df, target, name, every).start(
            f"{target}/{name}", format="parquet"
        )
        for name, df in tables.items()
    ]


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries in ``data_dir`` into a new fact table and return it."""
    target = new_scratch_path(spark, "fact-stream")
    stream_df = read_staged_stream(spark, data_dir)
    await_all(start_fact_load(stream_df, target))
    return spark.read.schema(to_facts(stream_df).schema).parquet(
        f"{target}/{FACT.name}"
    )
