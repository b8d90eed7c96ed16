"""Run a multi-step operator and clean up its intermediate files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.texts import SMALL_BATCH_SETTINGS
from tillhouse.settings import overriding
from tillhouse.sources.scratch import new_step_path, temporary_steps

# Every step materializes its output, so its shuffle files can be deleted once it finishes.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def run_steps(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` in shared storage and drop intermediate tables."""
    path = new_step_path(spark)
    with overriding(spark, _STEP_SETTINGS | SMALL_BATCH_SETTINGS), temporary_steps(
        spark
    ):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
