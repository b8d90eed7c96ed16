"""The denormalized sales view in DuckDB SQL. The report queries aggregate over this view."""

WIDE_SALES = """
SELECT f.sale_date, f.customer_id, f.store_id, f.quantity, f.total_price, f.unit_price,
    p.id AS product_id, p.name AS product_name,
    (SELECT name FROM wh_lookup WHERE id = p.category_id) AS product_category,
    (SELECT name FROM wh_lookup WHERE id = p.brand_id) AS product_brand,
    (SELECT name FROM wh_lookup WHERE id = p.color_id) AS product_color,
    (SELECT name FROM wh_lookup WHERE id = p.size_id) AS product_size,
    (SELECT name FROM wh_lookup WHERE id = p.material_id) AS product_material,
    p.rating AS product_rating, p.reviews AS product_reviews,
    c.first_name AS customer_first_name, c.last_name AS customer_last_name,
    coalesce((SELECT name FROM wh_country WHERE id = c.country_id), 'Unknown') AS customer_country,
    t.name AS store_name,
    coalesce((SELECT name FROM wh_city WHERE id = t.city_id), 'Unknown') AS store_city,
    coalesce((SELECT name FROM wh_country WHERE id = t.country_id), 'Unknown') AS store_country,
    s.id AS supplier_id, s.name AS supplier_name,
    coalesce((SELECT name FROM wh_country WHERE id = y.country_id), 'Unknown') AS supplier_country
FROM wh_fact f
LEFT JOIN wh_product p ON p.id = f.product_id
LEFT JOIN wh_customer c ON c.id = f.customer_id
LEFT JOIN wh_store t ON t.id = f.store_id
LEFT JOIN wh_supplier s ON s.id = p.supplier_id
LEFT JOIN wh_city y ON y.id = s.city_id
"""
