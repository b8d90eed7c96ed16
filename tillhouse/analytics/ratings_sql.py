"""DuckDB reference query for the regression of units sold on product rating."""

from tillhouse.functions.rules_sql import correlation_sql
from tillhouse.reports.product_sql import SOLD_PRODUCTS

RATING_REGRESSION = f"""
SELECT product_category, count(*) AS products_count,
    if(count(DISTINCT rating) > 1, regr_slope(total_quantity_sold, rating), NULL) AS slope,
    if(count(DISTINCT rating) > 1, regr_intercept(total_quantity_sold, rating), NULL) AS intercept,
    pow({correlation_sql("rating", "total_quantity_sold")}, 2) AS r_squared
FROM ({SOLD_PRODUCTS}) WHERE product_category IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
"""
