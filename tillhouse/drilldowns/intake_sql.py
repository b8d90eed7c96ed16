"""DuckDB SQL equivalents of the pre-load checks of source records."""

from tillhouse.functions.rules_sql import (
    STAGED_SALES,
    asc_nulls_first_sql,
    parse_date_sql,
    number,
)
from tillhouse.model.records import NUMBER_TYPES, STORE_COLUMNS
from tillhouse.plans.dimensions_sql import STORE_PLACE, STORE_VALUES
from tillhouse.plans.merges_sql import STORED_CITIES, STORED_STORES

UNPARSEABLE_NUMBERS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {column} AS text, count(*) AS row_count FROM flat_sales
    WHERE {column} IS NOT NULL AND {number(column, data_type)} IS NULL GROUP BY ALL
    """ for column, data_type in NUMBER_TYPES.items())

POSTAL_CODE_COVERAGE = """
SELECT customer_country, count(*) AS row_count,
    count(*) FILTER (customer_postal_code <> '') AS with_postal_code
FROM flat_sales GROUP BY ALL
"""

EMAIL_ADDRESSES = " UNION ".join(
    f"SELECT {role}_email AS email FROM flat_sales WHERE {role}_email <> ''"
    for role in ("customer", "seller", "store", "supplier")
)

LOADABLE_SALES = f"""
SELECT batch_no, sale_date, sale_customer_id AS customer_id, sale_seller_id AS seller_id,
    sale_product_id AS product_id, store_name, store_location, store_city, store_state,
    store_country, sale_quantity AS quantity, sale_total_price AS total_price,
    product_price AS unit_price
FROM ({STAGED_SALES})
"""

DELIVERY_PERIODS = f"""
SELECT batch_no, min(sold) AS first_sale_date, max(sold) AS last_sale_date,
    count(*) FILTER (sold > received_at) AS future_rows
FROM (SELECT *, {parse_date_sql("sale_date")} AS sold FROM staged_batches) GROUP BY ALL
"""

_SALE_COLUMNS = "sale_date, customer_id, seller_id, product_id, quantity, total_price"

RESENT_SALES = f"""
SELECT DISTINCT {_SALE_COLUMNS}, batch_no, min(batch_no) OVER (PARTITION BY {_SALE_COLUMNS}) AS first_batch_no
FROM ({LOADABLE_SALES}) QUALIFY batch_no > first_batch_no
"""

IGNORED_SUPPLIER_CHANGES = """
SELECT DISTINCT s.id AS supplier_id, s.address AS stored_address,
    supplier_address AS delivered_address
FROM wh_supplier s JOIN staged_batches ON [s.name, s.email, s.phone]
    IS NOT DISTINCT FROM [supplier_name, supplier_email, supplier_phone]
WHERE supplier_address IS NOT NULL AND s.address IS DISTINCT FROM supplier_address
"""

SUPPLIER_CITY_MATCHES = f"""
SELECT supplier_city AS city, supplier_country AS country, min(c.id) AS city_id
FROM staged_batches
LEFT JOIN ({STORED_CITIES}) c ON place IS NOT DISTINCT FROM [supplier_city, NULL, supplier_country]
WHERE supplier_city IS NOT NULL AND supplier_country IS NOT NULL GROUP BY ALL
"""

STORE_MATCHES = f"""
SELECT name, location, city, state, country,
    (SELECT min(id) FROM wh_country n WHERE n.name = d.country) AS country_id,
    (SELECT min(l.id) FROM wh_lookup l JOIN wh_country n ON n.id = l.country_id
     WHERE dim_name = 'state' AND l.name = d.state AND n.name = d.country) AS state_id,
    (SELECT min(id) FROM ({STORED_CITIES}) WHERE place IS NOT DISTINCT FROM d.own_place) AS city_id,
    (SELECT min(known_id) FROM ({STORED_STORES})
     WHERE known_name = d.name AND known_location IS NOT DISTINCT FROM d.location
       AND place IS NOT DISTINCT FROM d.own_place) AS store_id
FROM (
    SELECT {STORE_VALUES}, {STORE_PLACE} AS own_place
    FROM staged_batches WHERE store_name IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY store_name, store_location, own_place
        ORDER BY {asc_nulls_first_sql("batch_no", "id", *STORE_COLUMNS)}
    )
) d
"""
