"""The product quality reports in DuckDB SQL."""

from tillhouse.functions.rules_sql import correlation_sql
from tillhouse.reports.product_sql import BY_SHOWN, SHOWN, SOLD_PRODUCTS

RATING_EXTREMES = f"""
SELECT DISTINCT {SHOWN}, rating::double AS avg_rating FROM ({SOLD_PRODUCTS})
QUALIFY 1 IN (
    row_number() OVER (ORDER BY rating DESC NULLS LAST, reviews DESC NULLS LAST, {BY_SHOWN}),
    row_number() OVER (ORDER BY rating NULLS FIRST, reviews DESC NULLS LAST, {BY_SHOWN})
)
"""

CORRELATION = f"""
SELECT {correlation_sql("rating", "total_quantity_sold")} AS rating_sales_correlation
FROM ({SOLD_PRODUCTS}) WHERE rating IS NOT NULL
"""

MOST_REVIEWED = f"""
SELECT {SHOWN}, reviews::bigint AS reviews_count FROM ({SOLD_PRODUCTS})
ORDER BY reviews DESC NULLS LAST, rating DESC NULLS LAST, {BY_SHOWN}
"""

QUALITY_REPORT = f"""
SELECT product_id, product_name, rating, reviews, total_quantity_sold,
    row_number() OVER (
        ORDER BY rating DESC NULLS LAST, reviews DESC NULLS LAST, product_name, product_id
    ) AS rating_rank,
    row_number() OVER (
        ORDER BY reviews DESC NULLS LAST, rating DESC NULLS LAST, product_name, product_id
    ) AS reviews_rank,
    ({CORRELATION}) AS rating_sales_correlation
FROM ({SOLD_PRODUCTS})
"""
