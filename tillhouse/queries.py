"""Registry of the named queries available from the command line.

A query is any public function in these modules whose only parameters are ``spark`` and either
``warehouse_dir`` or ``data_dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import buyers, estimates, firms, forecast, ratings, segments
from tillhouse.audits import integrity, source
from tillhouse.drilldowns import assortment, directories, earnings, intake, sales
from tillhouse.plans import dimensions, merges, refresh
from tillhouse.reports import customer, period, product, quality, store, supplier, wide

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = {
    "Reports": (product, customer, period, store, supplier, quality, wide),
    "Analyses": (buyers, estimates, firms, forecast, ratings, segments),
    "Drill-downs": (assortment, directories, earnings, intake, sales),
    "Audits": (source, integrity),
    "Previews of loads": (dimensions, merges, refresh),
}

_SIGNATURES = (["spark", "warehouse_dir"], ["spark", "data_dir"])


def get_queries_by_topic() -> dict[str, dict[str, Query]]:
    """Return the queries grouped by topic and keyed by name."""
    return {
        topic: {
            name: function
            for module in modules
            for name, function in inspect.getmembers(module, inspect.isfunction)
            if function.__module__ == module.__name__ and _is_query(function)
        }
        for topic, modules in _TOPICS.items()
    }


def get_queries_by_name() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for queries in get_queries_by_topic().values()
        for name, query in queries.items()
    }


def _is_query(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters in _SIGNATURES and not function.__name__.startswith("_")
