"""Tests for the Parquet output and session config of multi-step operators."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from tillhouse.llm.steps import run_steps
from tillhouse.llm.texts import SMALL_BATCH_SETTINGS


def test_large_rows_are_written_in_multiple_row_groups(spark):
    df = spark.range(48, numPartitions=1).selectExpr(
        "repeat(md5(string(id)), 1 << 15) AS text"
    )

    def uncompressed_step():
        spark.conf.set("spark.sql.parquet.compression.codec", "uncompressed")
        return df

    (file,) = run_steps(spark, uncompressed_step).inputFiles()
    metadata = pq.read_metadata(urlparse(file).path)
    sizes = [
        metadata.row_group(n).total_byte_size for n in range(metadata.num_row_groups)
    ]
    assert metadata.num_rows == 48
    assert (
        max(sizes) < 1.1 * SMALL_BATCH_SETTINGS["parquet.block.size"] < sum(sizes) / 2
    )


def test_session_config_is_preserved(spark):
    original_conf = spark.conf.getAll
    run_steps(spark, lambda: spark.range(1))
    assert spark.conf.getAll == original_conf
