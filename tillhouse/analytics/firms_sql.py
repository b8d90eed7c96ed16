"""DuckDB reference query for supplier entity resolution, using transitive closure."""

SUPPLIER_GROUPS = """
WITH RECURSIVE links AS (
    SELECT a.id AS here, b.id AS there FROM wh_supplier a JOIN wh_supplier b USING (email)
    WHERE email <> ''
    UNION
    SELECT a.id, b.id FROM wh_supplier a JOIN wh_supplier b USING (phone) WHERE phone <> ''
), reach (supplier_id, other) AS (
    SELECT id, id FROM wh_supplier
    UNION
    SELECT supplier_id, there FROM reach JOIN links ON here = other
), members AS (
    SELECT supplier_id, min(other) AS group_id FROM reach GROUP BY ALL
), earned AS (
    SELECT group_id, sum(total_price) AS amount
    FROM wh_fact f JOIN wh_product p ON p.id = f.product_id JOIN members USING (supplier_id)
    GROUP BY ALL
)
SELECT supplier_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(amount, 0)::decimal(18,2) AS group_revenue
FROM members LEFT JOIN earned USING (group_id)
"""
