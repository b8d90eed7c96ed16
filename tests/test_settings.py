"""Test temporary overrides of the Spark session configuration."""

import pytest

from tillhouse.settings import overriding


def test_overriding_restores_set_and_unset_configs_on_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "parquet.page.row.count.limit": "7",
    }
    with pytest.raises(ZeroDivisionError), overriding(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
