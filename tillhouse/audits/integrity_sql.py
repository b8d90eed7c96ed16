"""DuckDB SQL for the integrity checks on a warehouse extract, with one query per constraint."""

_NATURAL_KEYS = {
    "wh_country": "name",
    "wh_city": "name, state_id, country_id",
    "wh_lookup": "dim_name, name, type_name, country_id, pet_breed_id",
    "wh_supplier": "name, email, phone",
    "wh_store": "name, location, city_id",
}

_FOREIGN_KEYS = {
    "wh_fact": "customer seller product store",
    "wh_product": "pet_category category brand material color size supplier",
    "wh_customer": "country pet",
    "wh_seller": "country",
    "wh_store": "city state country",
    "wh_supplier": "city",
    "wh_city": "state country",
    "wh_lookup": "country pet_breed",
}
_DEDICATED_DIMENSIONS = (
    "customer",
    "seller",
    "product",
    "store",
    "supplier",
    "city",
    "country",
)

DUPLICATE_KEYS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, min(id) AS first_id, max(id) AS last_id, count(*) AS row_count
    FROM {table} GROUP BY {key} HAVING count(*) > 1
    """ for table, key in _NATURAL_KEYS.items())

ORPHANED_FOREIGN_KEYS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}_id' AS column_name, {name}_id AS missing_id,
        count(*) AS row_count, min(id) AS first_id
    FROM {table}
    WHERE {name}_id IS NOT NULL
      AND {name}_id NOT IN (SELECT id FROM wh_{name if name in _DEDICATED_DIMENSIONS else "lookup"})
    GROUP BY {name}_id
    """ for table, names in _FOREIGN_KEYS.items() for name in names.split())

DUPLICATE_FACTS = """
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS copies, sale_date, customer_id,
    product_id, (sum(total_price) - total_price)::decimal(18,2) AS excess_revenue
FROM wh_fact
GROUP BY sale_date, customer_id, seller_id, product_id, store_id, quantity, total_price, unit_price
HAVING count(*) > 1
"""
