"""DuckDB SQL for the duplicate rows that a key repair removes."""

REMOVED_ROWS = """
WITH cities AS (
    SELECT id, min(id) OVER (PARTITION BY name, state_id, country_id) AS kept_id FROM wh_city
), merged (table_name, removed_id, kept_id) AS (
    SELECT 'wh_city', * FROM cities
    UNION ALL
    SELECT 'wh_store', s.id,
        min(s.id) OVER (PARTITION BY name, location, coalesce(c.kept_id, s.city_id))
    FROM wh_store s LEFT JOIN cities c ON c.id = s.city_id
    UNION ALL
    SELECT 'wh_supplier', id, min(id) OVER (PARTITION BY name, email, phone) FROM wh_supplier
), referred (table_name, removed_id, referrer) AS (
    SELECT 'wh_city', city_id, id FROM wh_store
    UNION ALL SELECT 'wh_city', city_id, id FROM wh_supplier
    UNION ALL SELECT 'wh_store', store_id, id FROM wh_fact
    UNION ALL SELECT 'wh_supplier', supplier_id, id FROM wh_product
)
SELECT table_name, removed_id, kept_id, count(referrer) AS references_moved
FROM merged LEFT JOIN referred USING (table_name, removed_id)
WHERE removed_id <> kept_id GROUP BY ALL
"""
