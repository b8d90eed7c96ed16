"""DuckDB SQL for the contact directories."""

SUPPLIER_CONTACTS = """
SELECT id AS supplier_id, name AS supplier_name, contact AS supplier_contact,
    email AS supplier_email, phone AS supplier_phone
FROM wh_supplier
"""

STORE_DIRECTORY = """
SELECT s.id, s.name, coalesce(c.name, 'Unknown') AS city, coalesce(n.name, 'Unknown') AS country
FROM wh_store s
LEFT JOIN wh_city c ON c.id = s.city_id LEFT JOIN wh_country n ON n.id = s.country_id
"""

SELLER_DIRECTORY = """
SELECT id, concat_ws(' ', first_name, last_name) AS full_name, email FROM wh_seller
"""

PET_OWNERS = """
SELECT c.id AS customer_id, c.email, pet.name AS pet_name, breed.type_name AS pet_type
FROM wh_customer c
JOIN wh_lookup pet ON pet.id = c.pet_id JOIN wh_lookup breed ON breed.id = pet.pet_breed_id
"""

PEOPLE_ON_FILE = """
WITH people AS (
    SELECT first_name, last_name, email, id AS customer_id, NULL AS seller_id FROM wh_customer
    UNION ALL
    SELECT first_name, last_name, email, NULL, id FROM wh_seller
)
SELECT first_name, last_name, email, min(customer_id) AS customer_id, min(seller_id) AS seller_id
FROM people WHERE trim(email, ' ') <> '' GROUP BY ALL
UNION ALL
FROM people
WHERE coalesce(trim(email, ' '), '') = '' AND coalesce(first_name, last_name, email) IS NOT NULL
"""
