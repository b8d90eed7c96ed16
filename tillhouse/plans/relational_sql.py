"""DuckDB SQL for the rows that a database round trip must preserve."""

CUSTOMERS = "SELECT * FROM wh_customer"

FACTS_WITH_PRODUCT_NAMES = """
SELECT f.*, p.name AS product_name FROM wh_fact f LEFT JOIN wh_product p ON p.id = f.product_id
"""
