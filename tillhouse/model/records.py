"""The denormalized sale record: one sale with its customer, seller, product, store and supplier."""

# The 50 columns of an export, in file order.
RECORD_COLUMNS = tuple("""
    id
    customer_first_name customer_last_name customer_age customer_email customer_country
    customer_postal_code customer_pet_type customer_pet_name customer_pet_breed
    seller_first_name seller_last_name seller_email seller_country seller_postal_code
    product_name product_category product_price product_quantity
    sale_date sale_customer_id sale_seller_id sale_product_id sale_quantity sale_total_price
    store_name store_location store_city store_state store_country store_phone store_email
    pet_category product_weight product_color product_size product_brand product_material
    product_description product_rating product_reviews product_release_date product_expiry_date
    supplier_name supplier_contact supplier_email supplier_phone supplier_address
    supplier_city supplier_country
    """.split())

# Numeric columns and the types their raw strings are cast to.
NUMBER_TYPES = {
    "id": "bigint",
    "customer_age": "int",
    "product_price": "decimal(14,2)",
    "product_quantity": "int",
    "sale_customer_id": "bigint",
    "sale_seller_id": "bigint",
    "sale_product_id": "bigint",
    "sale_quantity": "int",
    "sale_total_price": "decimal(14,2)",
    "product_weight": "decimal(12,3)",
    "product_rating": "decimal(4,2)",
    "product_reviews": "int",
}

DATE_COLUMNS = ("sale_date", "product_release_date", "product_expiry_date")

VALUE_TYPES = NUMBER_TYPES | dict.fromkeys(DATE_COLUMNS, "date")

# A record is loaded into the fact table only if all these columns are non-null and parseable.
SALE_REQUIRED_COLUMNS = (
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_city",
    "store_country",
)

RAW_SCHEMA = ", ".join(f"{name} string" for name in RECORD_COLUMNS)
TYPED_SCHEMA = ", ".join(
    f"{name} {NUMBER_TYPES.get(name, 'string')}" for name in RECORD_COLUMNS
)
DELIVERY_SCHEMA = f"batch_no int, received_at timestamp_ntz, {TYPED_SCHEMA}"


def columns_with_prefix(*prefixes: str) -> tuple[str, ...]:
    """Return the record columns that start with any of the prefixes, in file order."""
    return tuple(name for name in RECORD_COLUMNS if name.startswith(prefixes))


# The attribute columns of each entity. The price belongs to the sale, not to the product.
CUSTOMER_COLUMNS = columns_with_prefix("customer_")
SELLER_COLUMNS = columns_with_prefix("seller_")
STORE_COLUMNS = columns_with_prefix("store_")
SUPPLIER_COLUMNS = columns_with_prefix("supplier_")
SUPPLIER_KEY_COLUMNS = ("supplier_name", "supplier_email", "supplier_phone")
PRODUCT_COLUMNS = tuple(
    name
    for name in columns_with_prefix("product_", "pet_category", *SUPPLIER_KEY_COLUMNS)
    if name != "product_price"
)
