"""The snowflake schema: 16 dimensions and one fact table.

These declarations drive surrogate key assignment, merging, constraint checks and database DDL
generation.
"""

from dataclasses import dataclass, field
from enum import Enum


class MergeStrategy(Enum):
    """How a load merges incoming rows into a table."""

    INSERT_IF_ABSENT = "unseen natural keys get a new id; stored rows win"
    UPSERT = "the id comes from the source; the new row replaces the stored one"
    APPEND = "every row is added under a new id"


@dataclass(frozen=True)
class ForeignKey:
    """A reference to the ``parent`` table.

    ``names`` are the columns that hold the parent's natural key before ids are assigned.
    ``None`` marks a key part that is always null. ``names`` is empty if the source provides the id.
    """

    parent: str
    names: tuple[str | None, ...] = ()


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. Every table also has a primary key, ``id``.

    ``unique`` is the natural key as stored, with foreign keys resolved to ids. ``identity`` is
    the same key in source values, before resolution; a dimension member is valid even if its
    ``optional`` key parts are null.
    """

    name: str
    columns: dict[str, str]
    merge: MergeStrategy = MergeStrategy.INSERT_IF_ABSENT
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    identity: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    foreign_keys: dict[str, ForeignKey] = field(default_factory=dict)

    @property
    def stored_columns(self) -> dict[str, str]:
        """All stored columns. ``batch_no`` identifies the batch that wrote the row, if any."""
        return {"id": "bigint", **self.columns, "batch_no": "int"}

    @property
    def schema(self) -> str:
        """The stored schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.stored_columns.items()
        )

    @property
    def parents(self) -> dict[str, str]:
        """The table that each foreign key column refers to."""
        return {column: key.parent for column, key in self.foreign_keys.items()}


def _make_lookup_table(name: str) -> Table:
    key = ("name",)
    return Table(name, {"name": "string"}, required=key, unique=key, identity=key)


# The name-only product dimensions. Each is populated from the record column of the same name.
PRODUCT_LABELS = (
    "product_category",
    "product_brand",
    "product_material",
    "product_color",
    "product_size",
    "pet_category",
)

# All name-only dimensions. Loads derive them in a single pass.
LOOKUP_TABLES = ("country", *PRODUCT_LABELS)

STATE = Table(
    "state",
    {"name": "string", "country_id": "bigint"},
    required=("name", "country_id"),
    unique=("name", "country_id"),
    identity=("name", "country"),
    foreign_keys={"country_id": ForeignKey("country", ("country",))},
)

CITY = Table(
    "city",
    {"name": "string", "state_id": "bigint", "country_id": "bigint"},
    required=("name", "country_id"),
    unique=("name", "state_id", "country_id"),
    identity=("name", "state", "country"),
    optional=("state",),
    foreign_keys={
        "state_id": ForeignKey("state", ("state", "country")),
        "country_id": ForeignKey("country", ("country",)),
    },
)

SUPPLIER = Table(
    "supplier",
    {
        "name": "string",
        "contact": "string",
        "email": "string",
        "phone": "string",
        "address": "string",
        "city_id": "bigint",
    },
    required=("name",),
    unique=("name", "email", "phone"),
    identity=("name", "email", "phone"),
    optional=("email", "phone"),
    foreign_keys={"city_id": ForeignKey("city", ("city", None, "country"))},
)

PRODUCT = Table(
    "product",
    {
        "name": "string",
        "pet_category_id": "bigint",
        "category_id": "bigint",
        "brand_id": "bigint",
        "material_id": "bigint",
        "color_id": "bigint",
        "size_id": "bigint",
        "supplier_id": "bigint",
        "quantity": "int",
        "weight": "decimal(12,3)",
        "rating": "decimal(4,2)",
        "reviews": "int",
        "release_date": "date",
        "expiry_date": "date",
        "description": "string",
    },
    merge=MergeStrategy.UPSERT,
    required=("name",),
    foreign_keys={
        "pet_category_id": ForeignKey("pet_category", ("pet_category",)),
        "category_id": ForeignKey("product_category", ("category",)),
        "brand_id": ForeignKey("product_brand", ("brand",)),
        "material_id": ForeignKey("product_material", ("material",)),
        "color_id": ForeignKey("product_color", ("color",)),
        "size_id": ForeignKey("product_size", ("size",)),
        "supplier_id": ForeignKey(
            "supplier", ("supplier_name", "supplier_email", "supplier_phone")
        ),
    },
)

PET_BREED = Table(
    "pet_breed",
    {"type_name": "string", "breed_name": "string"},
    required=("type_name", "breed_name"),
    unique=("type_name", "breed_name"),
    identity=("type_name", "breed_name"),
)

PET = Table(
    "pet",
    {"name": "string", "pet_breed_id": "bigint"},
    unique=("name", "pet_breed_id"),
    identity=("name", "type_name", "breed_name"),
    foreign_keys={"pet_breed_id": ForeignKey("pet_breed", ("type_name", "breed_name"))},
)

CUSTOMER = Table(
    "customer",
    {
        "first_name": "string",
        "last_name": "string",
        "age": "int",
        "email": "string",
        "postal_code": "string",
        "country_id": "bigint",
        "pet_id": "bigint",
    },
    merge=MergeStrategy.UPSERT,
    foreign_keys={
        "country_id": ForeignKey("country", ("country",)),
        "pet_id": ForeignKey("pet", ("pet_name", "pet_type", "pet_breed")),
    },
)

SELLER = Table(
    "seller",
    {
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "postal_code": "string",
        "country_id": "bigint",
    },
    merge=MergeStrategy.UPSERT,
    foreign_keys={"country_id": ForeignKey("country", ("country",))},
)

STORE = Table(
    "store",
    {
        "name": "string",
        "location": "string",
        "phone": "string",
        "email": "string",
        "city_id": "bigint",
        "state_id": "bigint",
        "country_id": "bigint",
    },
    unique=("name", "location", "city_id"),
    identity=("name", "location", "city", "state", "country"),
    optional=("location", "city", "state", "country"),
    foreign_keys={
        "city_id": ForeignKey("city", ("city", "state", "country")),
        "state_id": ForeignKey("state", ("state", "country")),
        "country_id": ForeignKey("country", ("country",)),
    },
)

FACT = Table(
    "fact_sales",
    {
        "sale_date": "date",
        "customer_id": "bigint",
        "seller_id": "bigint",
        "product_id": "bigint",
        "store_id": "bigint",
        "quantity": "int",
        "total_price": "decimal(14,2)",
        "unit_price": "decimal(14,2)",
    },
    merge=MergeStrategy.APPEND,
    required=(
        "sale_date",
        "customer_id",
        "seller_id",
        "product_id",
        "store_id",
        "quantity",
        "total_price",
    ),
    foreign_keys={
        "customer_id": ForeignKey("customer"),
        "seller_id": ForeignKey("seller"),
        "product_id": ForeignKey("product"),
        "store_id": ForeignKey(
            "store",
            (
                "store_name",
                "store_location",
                "store_city",
                "store_state",
                "store_country",
            ),
        ),
    },
)

# All tables by name, in dependency order (parents first).
TABLES = {
    table.name: table
    for table in (
        _make_lookup_table("country"),
        STATE,
        CITY,
        *map(_make_lookup_table, PRODUCT_LABELS),
        SUPPLIER,
        PRODUCT,
        PET_BREED,
        PET,
        CUSTOMER,
        SELLER,
        STORE,
        FACT,
    )
}


def with_ancestors(*table_names: str) -> tuple[str, ...]:
    """Return the given tables and their transitive surrogate key dependencies, parents first."""
    required_tables = set(table_names)
    for table in reversed(TABLES.values()):
        if table.name in required_tables:
            required_tables.update(
                key.parent for key in table.foreign_keys.values() if key.names
            )
    return tuple(name for name in TABLES if name in required_tables)
