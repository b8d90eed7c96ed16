"""DuckDB SQL for the load log and reconciliation of an incremental load."""

from tillhouse.functions.rules_sql import STAGED_SALES
from tillhouse.model.tables import TABLES
from tillhouse.plans.merges_sql import (
    MERGED_STORES,
    MERGED_SUPPLIERS,
    NEW_CITIES,
    NEW_LOOKUPS,
)

_BATCHES = """
SELECT batch_no, count(*) AS source_rows, count_if(decides AND product_name IS NULL) = 0 AS loaded
FROM (
    SELECT batch_no, product_name, sale_product_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY batch_no, sale_product_id ORDER BY id NULLS FIRST, product_name NULLS FIRST
    ) AS decides
    FROM staged_batches
) GROUP BY batch_no
"""

ACCEPTED_RECORDS = f"""
FROM staged_batches WHERE batch_no IN (SELECT batch_no FROM ({_BATCHES}) WHERE loaded)
"""

_UPSERTS = " UNION ALL ".join(f"""
    SELECT '{entity}', batch_no, member NOT IN (SELECT id FROM wh_{entity})
        AND batch_no = min(batch_no) OVER (PARTITION BY member)
    FROM (SELECT DISTINCT batch_no, sale_{entity}_id AS member FROM staged_batches)
    WHERE member IS NOT NULL
    """ for entity in ("product", "customer", "seller"))

# Selects the table name once for each existing warehouse row.
STORED_ROWS = "SELECT dim_name FROM wh_lookup UNION ALL " + " UNION ALL ".join(
    f"SELECT '{table}' FROM wh_{table.removesuffix('_sales')}"
    for table in "country city supplier product customer seller store fact_sales".split()
)

LOAD_LOG = f"""
WITH batches AS ({_BATCHES}),
accepted AS ({ACCEPTED_RECORDS}),
changes (table_name, batch_no, is_new) AS (
    WITH staged_batches AS (FROM accepted)
    SELECT dim_name, batch_no, true FROM ({NEW_LOOKUPS})
    UNION ALL SELECT 'city', batch_no, true FROM ({NEW_CITIES})
    UNION ALL SELECT 'supplier', batch_no, true FROM ({MERGED_SUPPLIERS})
    UNION ALL SELECT 'store', batch_no, true FROM ({MERGED_STORES})
    UNION ALL SELECT 'fact_sales', batch_no, true FROM ({STAGED_SALES})
    UNION ALL {_UPSERTS}
),
stored_rows (stored_in) AS ({STORED_ROWS}),
entries AS (
    SELECT batch_no, table_name, loaded, count(*) FILTER (is_new) AS rows_added,
        count(*) FILTER (NOT is_new) AS rows_updated
    FROM (SELECT *, unnest({list(TABLES)}) AS table_name FROM batches)
    LEFT JOIN changes USING (batch_no, table_name) GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM stored_rows WHERE stored_in = table_name)
    + (sum(rows_added) OVER (PARTITION BY table_name ORDER BY batch_no))::bigint AS row_count
FROM entries
"""

RECONCILIATION = f"""
SELECT b.batch_no, loaded, source_rows, count(s.batch_no) AS facts_added,
    coalesce(sum(sale_total_price), 0)::decimal(18,2) AS revenue_added,
    (SELECT count(*) FROM wh_fact)
        + (sum(count(s.batch_no)) OVER (ORDER BY b.batch_no))::bigint AS fact_rows
FROM ({_BATCHES}) b LEFT JOIN ({STAGED_SALES}) s ON s.batch_no = b.batch_no AND loaded
GROUP BY b.batch_no, loaded, source_rows
"""
