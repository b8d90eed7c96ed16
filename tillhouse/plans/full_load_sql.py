"""DuckDB SQL for the table row counts and denormalized sales after a full load."""

from tillhouse.functions.rules_sql import number
from tillhouse.model.records import CUSTOMER_COLUMNS, NUMBER_TYPES, PRODUCT_COLUMNS
from tillhouse.model.tables import TABLES
from tillhouse.plans import dimensions_sql
from tillhouse.plans.dimensions_sql import (
    CUSTOMERS,
    FACTS,
    PRODUCTS,
    SELLERS,
    SUPPLIERS,
)
from tillhouse.plans.incremental_load_sql import STORED_ROWS

_MEMBERS = {
    "country": dimensions_sql.COUNTRIES,
    "state": dimensions_sql.STATES,
    "city": dimensions_sql.CITIES,
    "supplier": SUPPLIERS,
    "product": PRODUCTS,
    "pet_breed": dimensions_sql.PET_BREEDS,
    "pet": dimensions_sql.PETS,
    "customer": CUSTOMERS,
    "seller": SELLERS,
    "store": dimensions_sql.STORES,
    "fact_sales": FACTS,
}
_BUILT_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' FROM ({sql})" for name, sql in _MEMBERS.items()
)

BUILT_TABLES = f"""
WITH built AS (SELECT dim_name FROM ({dimensions_sql.PRODUCT_LOOKUPS}) UNION ALL {_BUILT_ROWS}),
nameless AS (SELECT count(*) FROM ({PRODUCTS}) WHERE name IS NULL)
SELECT table_name, (SELECT count(*) FROM built WHERE dim_name = table_name) AS row_count,
    if(table_name = 'product', (FROM nameless), 0) AS violations, (FROM nameless) = 0 AS published
FROM (SELECT unnest({list(TABLES)}) AS table_name)
"""

ROWS_BEFORE_AND_AFTER = f"""
WITH stored_rows (stored_in) AS ({STORED_ROWS})
SELECT table_name, rows_before, if(published, row_count, rows_before) AS row_count
FROM (
    SELECT *, (SELECT count(*) FROM stored_rows WHERE stored_in = table_name) AS rows_before
    FROM ({BUILT_TABLES})
)
"""

_NAMED_SALES = f"""
WITH products AS ({PRODUCTS})
SELECT f.sale_date, f.customer_id, f.seller_id, f.product_id, f.quantity, f.total_price,
    f.unit_price, c.country AS customer_country, c.pet_name, c.pet_breed,
    e.country AS seller_country, p.name AS product_name, p.category AS product_category,
    p.supplier_name, s.country AS supplier_country,
    f.store_name, f.store_city, f.store_state, f.store_country
FROM ({FACTS}) f
JOIN ({CUSTOMERS}) c ON c.id = f.customer_id
JOIN ({SELLERS}) e ON e.id = f.seller_id
JOIN products p ON p.id = f.product_id
LEFT JOIN ({SUPPLIERS}) s ON s.name = p.supplier_name
    AND s.email IS NOT DISTINCT FROM p.supplier_email
    AND s.phone IS NOT DISTINCT FROM p.supplier_phone
WHERE NOT EXISTS (FROM products WHERE name IS NULL)
"""

# In typed staging, numeric dimension attributes break ties numerically rather than as strings.
_TYPED_TIEBREAKERS = ", ".join(
    f"{number(column, NUMBER_TYPES[column])} AS {column}"
    for column in (*CUSTOMER_COLUMNS, *PRODUCT_COLUMNS)
    if column in NUMBER_TYPES
)

SALES_WITH_NAMES = f"""
WITH staged AS (SELECT * REPLACE ({_TYPED_TIEBREAKERS}) FROM flat_sales)
SELECT * FROM (WITH flat_sales AS (FROM staged) SELECT * FROM ({_NAMED_SALES}))
"""
