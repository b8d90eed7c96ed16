"""DuckDB SQL that builds the warehouse tables from raw records, without surrogate keys."""

from tillhouse.functions.rules_sql import asc_nulls_first_sql, parse_date_sql, number
from tillhouse.model.records import (
    CUSTOMER_COLUMNS,
    PRODUCT_COLUMNS,
    SELLER_COLUMNS,
    STORE_COLUMNS,
    SUPPLIER_COLUMNS,
)
from tillhouse.model.tables import PRODUCT_LABELS

# Attributes selected from each dimension member's first record, and the city part of the store key.
SUPPLIER_VALUES = """
    supplier_name AS name, supplier_contact AS contact, supplier_email AS email,
    supplier_phone AS phone, supplier_address AS address,
    if(supplier_country IS NULL, NULL, supplier_city) AS city,
    if(supplier_city IS NULL, NULL, supplier_country) AS country
"""
STORE_VALUES = """
    store_name AS name, store_location AS location, store_phone AS phone, store_email AS email,
    if(store_country IS NULL, NULL, store_city) AS city,
    if(store_country IS NULL, NULL, nullif(store_state, '')) AS state, store_country AS country
"""
STORE_PLACE = """
    if(store_city IS NULL OR store_country IS NULL, NULL,
       [store_city, nullif(store_state, ''), store_country])
"""
PRODUCT_VALUES = f"""
    product_name AS name, pet_category, product_category AS category, product_brand AS brand,
    product_material AS material, product_color AS color, product_size AS size, supplier_name,
    if(supplier_name IS NULL, NULL, supplier_email) AS supplier_email,
    if(supplier_name IS NULL, NULL, supplier_phone) AS supplier_phone,
    {number("product_quantity::varchar", "int")} AS quantity,
    {number("product_weight::varchar", "decimal(12,3)")} AS weight,
    {number("product_rating::varchar", "decimal(4,2)")} AS rating,
    {number("product_reviews::varchar", "int")} AS reviews,
    {parse_date_sql("product_release_date")} AS release_date, {parse_date_sql("product_expiry_date")} AS expiry_date,
    product_description AS description
"""
_NO_PET = "customer_pet_name IS NULL OR customer_pet_type IS NULL OR customer_pet_breed IS NULL"
CUSTOMER_VALUES = f"""
    customer_first_name AS first_name, customer_last_name AS last_name,
    {number("customer_age::varchar", "int")} AS age, customer_email AS email,
    nullif(customer_postal_code, '') AS postal_code, customer_country AS country,
    if({_NO_PET}, NULL, customer_pet_name) AS pet_name,
    if({_NO_PET}, NULL, customer_pet_type) AS pet_type,
    if({_NO_PET}, NULL, customer_pet_breed) AS pet_breed
"""
SELLER_VALUES = """
    seller_first_name AS first_name, seller_last_name AS last_name, seller_email AS email,
    nullif(seller_postal_code, '') AS postal_code, seller_country AS country
"""


def _qualify_first_row(partition_by: str, columns: tuple[str, ...]) -> str:
    order_by = asc_nulls_first_sql(
        number("f.id"), *(f"f.{column}" for column in columns)
    )
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def _select_entities(id_column: str, select_list: str, columns: tuple[str, ...]) -> str:
    id_expr = number(id_column)
    return f"""
    SELECT {id_expr} AS id, {select_list} FROM flat_sales f
    WHERE {id_expr} IS NOT NULL {_qualify_first_row(id_expr, columns)}
    """


def _select_distinct_labels(column: str) -> str:
    return (
        f"SELECT DISTINCT {column} AS name FROM flat_sales WHERE {column} IS NOT NULL"
    )


COUNTRIES = " UNION ".join(
    _select_distinct_labels(f"{role}_country")
    for role in ("customer", "seller", "store", "supplier")
)

STATES = """
SELECT DISTINCT store_state AS name, store_country AS country
FROM flat_sales WHERE store_state <> '' AND store_country IS NOT NULL
"""

CITIES = """
SELECT * FROM (
    SELECT store_city AS name, nullif(store_state, '') AS state, store_country AS country
    FROM flat_sales
    UNION
    SELECT supplier_city, NULL, supplier_country FROM flat_sales
) WHERE name IS NOT NULL AND country IS NOT NULL
"""

PRODUCT_CATEGORIES = _select_distinct_labels("product_category")
PRODUCT_BRANDS = _select_distinct_labels("product_brand")
PRODUCT_MATERIALS = _select_distinct_labels("product_material")
PRODUCT_COLORS = _select_distinct_labels("product_color")
PRODUCT_SIZES = _select_distinct_labels("product_size")
PET_CATEGORIES = _select_distinct_labels("pet_category")

PRODUCT_LOOKUPS = " UNION ALL ".join(
    f"SELECT '{label}' AS dim_name, name FROM ({_select_distinct_labels(label)})"
    for label in PRODUCT_LABELS
)

SUPPLIERS = f"""
SELECT {SUPPLIER_VALUES} FROM flat_sales f WHERE supplier_name IS NOT NULL
{_qualify_first_row("supplier_name, supplier_email, supplier_phone", SUPPLIER_COLUMNS)}
"""

STORES = f"""
SELECT {STORE_VALUES} FROM flat_sales f WHERE store_name IS NOT NULL
{_qualify_first_row(f"store_name, store_location, {STORE_PLACE}", STORE_COLUMNS)}
"""

PET_BREEDS = """
SELECT DISTINCT customer_pet_type AS type_name, customer_pet_breed AS breed_name
FROM flat_sales WHERE customer_pet_type IS NOT NULL AND customer_pet_breed IS NOT NULL
"""

PETS = f"""
SELECT DISTINCT
    customer_pet_name AS name, customer_pet_type AS type_name, customer_pet_breed AS breed_name
FROM flat_sales WHERE NOT ({_NO_PET})
"""

PRODUCTS = _select_entities("sale_product_id", PRODUCT_VALUES, PRODUCT_COLUMNS)
CUSTOMERS = _select_entities("sale_customer_id", CUSTOMER_VALUES, CUSTOMER_COLUMNS)
SELLERS = _select_entities("sale_seller_id", SELLER_VALUES, SELLER_COLUMNS)

FACTS = f"""
SELECT * FROM (
    SELECT {parse_date_sql("sale_date")} AS sale_date, {number("sale_customer_id")} AS customer_id,
        {number("sale_seller_id")} AS seller_id, {number("sale_product_id")} AS product_id,
        store_name, store_location, store_city, nullif(store_state, '') AS store_state,
        store_country, {number("sale_quantity", "int")} AS quantity,
        {number("sale_total_price", "decimal(14,2)")} AS total_price,
        {number("product_price", "decimal(14,2)")} AS unit_price
    FROM flat_sales
) WHERE COLUMNS(* EXCLUDE (store_location, store_state, unit_price)) IS NOT NULL
"""
