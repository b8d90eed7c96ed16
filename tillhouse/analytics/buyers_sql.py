"""DuckDB reference queries for the customer analytics."""

from tillhouse.functions.rules_sql import mean, total

_MEASURES = f"""
    count(*) AS orders_count, count(DISTINCT customer_id) AS customers_count,
    {total("total_price")} AS revenue
"""

SELLER_PERFORMANCE = f"""
SELECT coalesce(f.seller_id, s.id) AS seller_id, coalesce(n.name, 'Unknown') AS seller_country,
    count(f.id) AS orders_count, count(DISTINCT customer_id) AS customers_count,
    coalesce({total("total_price")}, 0) AS total_revenue, {mean("total_price")} AS avg_check
FROM wh_fact f
FULL JOIN wh_seller s ON s.id = f.seller_id LEFT JOIN wh_country n ON n.id = s.country_id
GROUP BY ALL
"""

REVENUE_BY_PET_TYPE = f"""
SELECT breed.type_name AS pet_type, category.name AS pet_category, {_MEASURES}
FROM wh_fact f
LEFT JOIN wh_customer c ON c.id = f.customer_id
LEFT JOIN wh_lookup pet ON pet.id = c.pet_id
LEFT JOIN wh_lookup breed ON breed.id = pet.pet_breed_id
LEFT JOIN wh_product p ON p.id = f.product_id
LEFT JOIN wh_lookup category ON category.id = p.pet_category_id
GROUP BY ALL
"""

GEOGRAPHY_ROLLUP = f"""
WITH sales AS (
    SELECT coalesce(n.name, 'Unknown') AS store_country, l.name AS store_state,
        coalesce(c.name, 'Unknown') AS store_city, customer_id, total_price
    FROM wh_fact f
    LEFT JOIN wh_store s ON s.id = f.store_id LEFT JOIN wh_country n ON n.id = s.country_id
    LEFT JOIN wh_lookup l ON l.id = s.state_id LEFT JOIN wh_city c ON c.id = s.city_id
)
SELECT 'city' AS geo_level, store_country, store_state, store_city, {_MEASURES}
FROM sales GROUP BY ALL
UNION ALL SELECT 'state', store_country, store_state, NULL, {_MEASURES} FROM sales GROUP BY ALL
UNION ALL SELECT 'country', store_country, NULL, NULL, {_MEASURES} FROM sales GROUP BY ALL
UNION ALL SELECT 'all', NULL, NULL, NULL, {_MEASURES} FROM sales HAVING count(*) > 0
"""

COHORT_RETENTION = f"""
WITH sales AS (
    SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::date cohort_month
    FROM wh_fact
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM sales GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::int AS months_since,
    cohort_customers, count(DISTINCT customer_id) AS active_customers,
    {total("total_price")} AS revenue
FROM sales JOIN cohorts USING (cohort_month) GROUP BY ALL
"""
