"""Test JDBC reads and writes against an embedded database."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import collect_row_counts
from tests.made_up import facts, write_data_dir, write_table
from tillhouse.plans.full_load import rebuild
from tillhouse.plans.staging import STAGING
from tillhouse.settings import MissingSetting
from tillhouse.sources.database import (
    Database,
    RowCountMismatchError,
    create_embedded_database,
    get_or_create_database,
)
from tillhouse.sources.frames import create_small_dataframe


@pytest.fixture
def database(spark):
    return create_embedded_database(spark)


def test_statements_execute_atomically(database):
    with pytest.raises(Exception, match="Syntax error"):
        database.execute(["CREATE TABLE half (id BIGINT)", "NO STATEMENT"])
    database.execute(["CREATE TABLE half (id BIGINT)"])
    assert database.count("half") == 0


def test_append_to_populated_table_is_atomic(spark, database):
    database.replace("numbers", spark.range(3), "id bigint NOT NULL")
    with pytest.raises(Exception, match="cannot accept a NULL"):
        database.append_whole(
            "numbers", spark.range(3, 50).selectExpr("nullif(id, 49) AS id")
        )
    database.append_whole("numbers", spark.range(3, 5))
    assert collect_row_counts(database.read("numbers")) == Counter(zip(range(5)))


@pytest.mark.parametrize(
    "ids",
    [
        range(800),
        [-(2**63), *range(-400, 400), 2**63 - 1],
        [2**power + offset for power in range(10, 60) for offset in range(16)],
    ],
    ids=["dense", "far-off ends", "ever wider gaps"],
)
def test_read_partitions_are_balanced_regardless_of_id_skew(spark, database, ids):
    database.replace("spread", create_small_dataframe(spark, zip(ids), "id bigint"))
    df = database.read("spread", split_on="id")
    assert collect_row_counts(df) == Counter(zip(ids))
    assert (
        max(collect_row_counts(df.select(spark_partition_id())).values())
        <= len(ids) / 4 + 2
    )


def test_replace_retries_when_task_retry_duplicates_rows(spark, database, monkeypatch):
    original_append = Database.append
    writes_per_attempt = [2, 1, 2, 2, 2]

    def append_with_simulated_task_retry(self, table, df):
        for _ in range(writes_per_attempt.pop(0)):
            original_append(self, table, df)

    monkeypatch.setattr(Database, "append", append_with_simulated_task_retry)
    database.replace("numbers", spark.range(5))
    assert database.count("numbers") == 5
    with pytest.raises(RowCountMismatchError):
        database.replace("numbers", spark.range(5))


def test_create_declares_not_null_constraints(spark, database):
    database.create("strict", "id bigint NOT NULL")
    with pytest.raises(Exception, match="cannot accept a NULL"):
        database.append("strict", create_small_dataframe(spark, [(None,)], "id bigint"))


def test_database_is_configured_from_session_settings(spark, configure):
    # The username and URL are placeholders; no connection is opened.
    configure({"spark.tillhouse.database.user": "reporter"})
    with pytest.raises(MissingSetting, match="spark.tillhouse.database.url"):
        get_or_create_database(spark)
    configure(
        {
            "spark.tillhouse.database.url": "jdbc:x",
            "spark.tillhouse.database.connections": 3,
        }
    )
    assert get_or_create_database(spark) == Database(
        spark, "jdbc:x", {"user": "reporter"}, 3
    )
