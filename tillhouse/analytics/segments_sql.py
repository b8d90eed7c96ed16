"""DuckDB SQL for the RFM metrics used in customer segmentation."""

from tillhouse.functions.rules_sql import total

BUYING_HABITS = f"""
SELECT customer_id, ((SELECT max(sale_date) FROM wh_fact) - max(sale_date))::int AS recency_days,
    count(*) AS orders_count, {total("total_price")} AS total_revenue
FROM wh_fact GROUP BY customer_id
"""
