"""DuckDB SQL for the merged tables, excluding the surrogate keys that a merge assigns."""

from tillhouse.functions.rules_sql import STAGED_SALES, asc_nulls_first_sql
from tillhouse.model import records
from tillhouse.model.tables import PRODUCT_LABELS
from tillhouse.plans.dimensions_sql import (
    CUSTOMER_VALUES,
    PRODUCT_VALUES,
    SELLER_VALUES,
    STORE_PLACE,
    STORE_VALUES,
    SUPPLIER_VALUES,
)

STORED_CITIES = """
SELECT c.id, [c.name, s.name, n.name] AS place
FROM wh_city c JOIN wh_country n ON n.id = c.country_id LEFT JOIN wh_lookup s ON s.id = c.state_id
WHERE c.state_id IS NULL OR s.id IS NOT NULL
"""

STORED_STORES = """
SELECT s.id AS known_id, s.name AS known_name, s.location AS known_location,
    CASE WHEN c.id IS NOT NULL THEN [c.name, l.name, n.name] END AS place
FROM wh_store s LEFT JOIN wh_city c ON c.id = s.city_id
LEFT JOIN wh_lookup l ON l.id = c.state_id LEFT JOIN wh_country n ON n.id = c.country_id
WHERE c.state_id IS NULL OR l.id IS NOT NULL
"""


def _qualify_first_row(
    partition_key: str, batch_order: str, columns: tuple[str, ...]
) -> str:
    order_by = f"b.batch_no {batch_order}, {asc_nulls_first_sql('b.id', *(f'b.{name}' for name in columns))}"
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_key} ORDER BY {order_by}) = 1"


def _select_latest_records(
    id_column: str, select_list: str, columns: tuple[str, ...]
) -> str:
    return f"""
    SELECT {id_column} AS id, {select_list}, batch_no FROM staged_batches b
    WHERE {id_column} IS NOT NULL {_qualify_first_row(id_column, "DESC", columns)}
    """


def _lookup_name_sql(table: str, column: str) -> str:
    return f"(SELECT name FROM {table} WHERE id = t.{column})"


_LOOKUP_SOURCE_COLUMNS = [
    *(
        ("country", f"{role}_country")
        for role in ("customer", "seller", "store", "supplier")
    ),
    *((label, label) for label in PRODUCT_LABELS),
]
_CANDIDATE_NAMES = " UNION ALL ".join(
    f"SELECT '{table}', {column}, NULL, NULL, NULL, batch_no FROM staged_batches"
    for table, column in _LOOKUP_SOURCE_COLUMNS
)

NEW_LOOKUPS = f"""
WITH offers (dim_name, name, country, pet_type, pet_breed, batch_no) AS (
    SELECT 'state', store_state, store_country, NULL::varchar, NULL::varchar, batch_no
    FROM staged_batches WHERE store_state <> '' AND store_country IS NOT NULL
    UNION ALL
    SELECT 'pet_breed', customer_pet_breed, NULL, customer_pet_type, NULL, batch_no
    FROM staged_batches WHERE customer_pet_type IS NOT NULL
    UNION ALL
    SELECT 'pet', customer_pet_name, NULL, customer_pet_type, customer_pet_breed, batch_no
    FROM staged_batches WHERE customer_pet_type IS NOT NULL AND customer_pet_breed IS NOT NULL
    UNION ALL {_CANDIDATE_NAMES}
), known AS (
    SELECT ['country', name, NULL, NULL, NULL] AS member FROM wh_country
    UNION ALL
    SELECT CASE l.dim_name
        WHEN 'state' THEN [l.dim_name, l.name, n.name, NULL, NULL]
        WHEN 'pet_breed' THEN [l.dim_name, l.name, NULL, l.type_name, NULL]
        WHEN 'pet' THEN [l.dim_name, l.name, NULL, b.type_name, b.name]
        ELSE [l.dim_name, l.name, NULL, NULL, NULL] END
    FROM wh_lookup l
    LEFT JOIN wh_country n ON n.id = l.country_id LEFT JOIN wh_lookup b ON b.id = l.pet_breed_id
)
SELECT dim_name, name, country, pet_type, pet_breed, min(batch_no) AS batch_no
FROM offers
ANTI JOIN known ON member IS NOT DISTINCT FROM [dim_name, name, country, pet_type, pet_breed]
WHERE name IS NOT NULL GROUP BY ALL
"""

MERGED_COUNTRIES = f"""
SELECT id AS stored_id, NULL::int AS batch_no, name FROM wh_country
UNION ALL
SELECT NULL, batch_no, name FROM ({NEW_LOOKUPS}) WHERE dim_name = 'country'
"""

NEW_CITIES = f"""
WITH offers (name, state, country, batch_no) AS (
    SELECT store_city, nullif(store_state, ''), store_country, batch_no FROM staged_batches
    UNION ALL
    SELECT supplier_city, NULL, supplier_country, batch_no FROM staged_batches
)
SELECT name, state, country, min(batch_no) AS batch_no
FROM offers ANTI JOIN ({STORED_CITIES}) ON place IS NOT DISTINCT FROM [name, state, country]
WHERE name IS NOT NULL AND country IS NOT NULL GROUP BY ALL
"""

MERGED_SUPPLIERS = f"""
SELECT s.id AS stored_id, NULL::int AS batch_no, s.name, contact, email, phone, address,
    c.name AS city, n.name AS country
FROM wh_supplier s
LEFT JOIN wh_city c ON c.id = s.city_id LEFT JOIN wh_country n ON n.id = c.country_id
UNION ALL
SELECT NULL, batch_no, {SUPPLIER_VALUES}
FROM staged_batches b
ANTI JOIN wh_supplier s ON [s.name, s.email, s.phone]
    IS NOT DISTINCT FROM [supplier_name, supplier_email, supplier_phone]
WHERE supplier_name IS NOT NULL
{_qualify_first_row("supplier_name, supplier_email, supplier_phone", "ASC", records.SUPPLIER_COLUMNS)}
"""

MERGED_STORES = f"""
WITH known AS ({STORED_STORES})
SELECT id AS stored_id, NULL::int AS batch_no, name, location, phone, email,
    {_lookup_name_sql("wh_city", "city_id")} AS city, {_lookup_name_sql("wh_lookup", "state_id")} AS state,
    {_lookup_name_sql("wh_country", "country_id")} AS country
FROM wh_store t
UNION ALL
SELECT NULL, batch_no, {STORE_VALUES}
FROM staged_batches b
ANTI JOIN known ON known_name = store_name AND known_location IS NOT DISTINCT FROM store_location
    AND place IS NOT DISTINCT FROM {STORE_PLACE}
WHERE store_name IS NOT NULL
{_qualify_first_row(f"store_name, store_location, {STORE_PLACE}", "ASC", records.STORE_COLUMNS)}
"""

DELIVERED_CUSTOMERS = _select_latest_records(
    "sale_customer_id", CUSTOMER_VALUES, records.CUSTOMER_COLUMNS
)

STORED_PRODUCTS = f"""
SELECT t.id, t.name, {_lookup_name_sql("wh_lookup", "pet_category_id")} AS pet_category,
    {_lookup_name_sql("wh_lookup", "category_id")} AS category, {_lookup_name_sql("wh_lookup", "brand_id")} AS brand,
    {_lookup_name_sql("wh_lookup", "material_id")} AS material, {_lookup_name_sql("wh_lookup", "color_id")} AS color,
    {_lookup_name_sql("wh_lookup", "size_id")} AS size,
    s.name AS supplier_name, s.email AS supplier_email, s.phone AS supplier_phone,
    quantity, weight, rating, reviews, release_date, expiry_date, description
FROM wh_product t LEFT JOIN wh_supplier s ON s.id = t.supplier_id
"""

UPSERTED_PRODUCTS = f"""
{_select_latest_records("sale_product_id", PRODUCT_VALUES, records.PRODUCT_COLUMNS)}
UNION ALL
SELECT p.*, NULL FROM ({STORED_PRODUCTS}) p ANTI JOIN staged_batches ON sale_product_id = p.id
"""

UPSERTED_CUSTOMERS = f"""
{DELIVERED_CUSTOMERS}
UNION ALL
SELECT t.id, first_name, last_name, age, email, postal_code, {_lookup_name_sql("wh_country", "country_id")},
    p.name, b.type_name, b.name, NULL
FROM wh_customer t
LEFT JOIN wh_lookup p ON p.id = t.pet_id LEFT JOIN wh_lookup b ON b.id = p.pet_breed_id
ANTI JOIN staged_batches ON sale_customer_id = t.id
"""

UPSERTED_SELLERS = f"""
{_select_latest_records("sale_seller_id", SELLER_VALUES, records.SELLER_COLUMNS)}
UNION ALL
SELECT t.id, first_name, last_name, email, postal_code, {_lookup_name_sql("wh_country", "country_id")}, NULL
FROM wh_seller t ANTI JOIN staged_batches ON sale_seller_id = t.id
"""

APPENDED_FACTS = f"""
WITH stores AS (
    SELECT min(s.id) AS stored_store_id, s.name, s.location, c.place
    FROM wh_store s JOIN ({STORED_CITIES}) c ON c.id = s.city_id GROUP BY ALL
)
SELECT batch_no, sale_date, sale_customer_id AS customer_id, sale_seller_id AS seller_id,
    sale_product_id AS product_id, stored_store_id, sale_quantity AS quantity,
    sale_total_price AS total_price, product_price AS unit_price
FROM ({STAGED_SALES})
LEFT JOIN stores ON name = store_name AND location IS NOT DISTINCT FROM store_location
    AND place IS NOT DISTINCT FROM [store_city, store_state, store_country]
"""
