"""Declarative schemas for the nine warehouse tables and their denormalized source feed.

This is the single source of types, length limits and keys for cleaning, loading, auditing and maintenance.
"""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOCATIONS = "wh_locations"
CUISINES = "wh_cuisines"
ROUTES = "wh_routes"
RESTAURANTS = "wh_restaurants"
CUSTOMERS = "wh_customers"
ORDERS = "wh_orders"
ITEMS = "wh_order_items"
DELIVERIES = "wh_deliveries"
FEEDBACK = "wh_feedback"

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
FLAG, TIME = BooleanType(), TimestampNTZType()


class OnDelete(Enum):
    """The referential action applied to a child row when its parent row is deleted."""

    CASCADE = "cascade"
    SET_NULL = "set null"
    RESTRICT = "restrict"


@dataclass(frozen=True)
class Field:
    """A warehouse column. ``max_length`` counts code points."""

    name: str
    data_type: DataType
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    """A warehouse table. Its first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> Field:
        return self.fields[0]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child.column`` to the primary key of ``parent``, which has the same column name."""

    child: str
    column: str
    parent: str
    on_delete: OnDelete


@dataclass(frozen=True)
class LookupTable:
    """A table that assigns a surrogate key to each distinct name in one feed column."""

    table: str
    id_column: str
    name_column: str
    feed_column: str


_FIELDS = {
    LOCATIONS: (
        Field("location_id", BIGINT, required=True),
        Field("city", TEXT, 100, required=True),
    ),
    CUISINES: (
        Field("cuisine_id", BIGINT, required=True),
        Field("cuisine_name", TEXT, 100, required=True),
    ),
    ROUTES: (
        Field("route_id", BIGINT, required=True),
        Field("route_name", TEXT, 50, required=True),
        Field("route_type", TEXT, 50, required=True),
        Field("small_route", FLAG, required=True),
        Field("bike_friendly", FLAG, required=True),
    ),
    RESTAURANTS: (Field("restaurant_id", BIGINT, required=True),),
    CUSTOMERS: (
        Field("customer_id", TEXT, 20, required=True),
        Field("age", INT),
        Field("gender", TEXT, 20),
        Field("location_id", BIGINT),
        Field("order_history", INT),
        Field("order_frequency", TEXT, 50),
        Field("loyalty_program", FLAG, required=True),
        Field("cuisine_id", BIGINT),
    ),
    ORDERS: (
        Field("order_id", TEXT, 20, required=True),
        Field("customer_id", TEXT, 20, required=True),
        Field("restaurant_id", BIGINT, required=True),
        Field("order_time", TIME, required=True),
        Field("order_value", DecimalType(10, 2), required=True),
        Field("delivery_method", TEXT, 50, required=True),
    ),
    ITEMS: (
        Field("order_item_id", BIGINT, required=True),
        Field("order_id", TEXT, 20, required=True),
        Field("food_item", TEXT, 150, required=True),
    ),
    DELIVERIES: (
        Field("order_id", TEXT, 20, required=True),
        Field("delivery_time", TIME),
        Field("delivery_distance", DecimalType(8, 2)),
        Field("delivery_delay", DecimalType(8, 2)),
        Field("traffic_condition", TEXT, 50),
        Field("weather_condition", TEXT, 50),
        Field("route_id", BIGINT),
        Field("route_efficiency", DecimalType(8, 4)),
        Field("traffic_avoidance", FLAG),
    ),
    FEEDBACK: (
        Field("order_id", TEXT, 20, required=True),
        Field("customer_rating", INT),
        Field("customer_satisfaction", INT),
        Field("food_temperature", TEXT, 50),
        Field("food_freshness", INT),
        Field("packaging_quality", INT),
        Field("food_condition", TEXT, 50),
    ),
}

TABLES = {name: Table(name, fields) for name, fields in _FIELDS.items()}

# Table names grouped by primary key column.
TABLES_BY_PRIMARY_KEY = {
    table.key.name: [
        name for name, other in TABLES.items() if other.key.name == table.key.name
    ]
    for table in TABLES.values()
}

FOREIGN_KEYS = (
    ForeignKey(CUSTOMERS, "location_id", LOCATIONS, OnDelete.SET_NULL),
    ForeignKey(CUSTOMERS, "cuisine_id", CUISINES, OnDelete.SET_NULL),
    ForeignKey(ORDERS, "customer_id", CUSTOMERS, OnDelete.RESTRICT),
    ForeignKey(ORDERS, "restaurant_id", RESTAURANTS, OnDelete.RESTRICT),
    ForeignKey(ITEMS, "order_id", ORDERS, OnDelete.CASCADE),
    ForeignKey(DELIVERIES, "order_id", ORDERS, OnDelete.CASCADE),
    ForeignKey(DELIVERIES, "route_id", ROUTES, OnDelete.SET_NULL),
    ForeignKey(FEEDBACK, "order_id", ORDERS, OnDelete.CASCADE),
)

LOOKUPS = {
    LOCATIONS: LookupTable(LOCATIONS, "location_id", "city", "location"),
    CUISINES: LookupTable(CUISINES, "cuisine_id", "cuisine_name", "preferred_cuisine"),
    ROUTES: LookupTable(ROUTES, "route_id", "route_name", "route_taken"),
}

# The columns of the flat order export, in their usual order.
FEED_COLUMNS = (
    "order_id",
    "customer_id",
    "restaurant_id",
    "order_time",
    "order_value",
    "delivery_method",
    "food_item",
    "age",
    "gender",
    "location",
    "order_history",
    "order_frequency",
    "loyalty_program",
    "preferred_cuisine",
    "delivery_time",
    "delivery_distance",
    "delivery_delay",
    "traffic_condition",
    "weather_condition",
    "route_taken",
    "route_type",
    "small_route",
    "bike_friendly_route",
    "route_efficiency",
    "traffic_avoidance",
    "customer_rating",
    "customer_satisfaction",
    "food_temperature",
    "food_freshness",
    "packaging_quality",
    "food_condition",
)

# Maps warehouse column names to feed column names where they differ.
FEED_COLUMN_MAPPING = {
    "city": "location",
    "cuisine_name": "preferred_cuisine",
    "route_name": "route_taken",
    "bike_friendly": "bike_friendly_route",
}

_FIELDS_BY_FEED_COLUMN = {
    FEED_COLUMN_MAPPING.get(field.name, field.name): field
    for fields in _FIELDS.values()
    for field in fields
}

# The target warehouse field for each feed column.
FEED_FIELDS = {column: _FIELDS_BY_FEED_COLUMN[column] for column in FEED_COLUMNS}

# ``src_pos`` is a record's unique position in arrival order; ``batch_no`` identifies its export batch.
FEED_SCHEMA = StructType(
    [StructField("src_pos", BIGINT), StructField("batch_no", INT)]
    + [StructField(column, TEXT) for column in FEED_COLUMNS]
)

# Non-key text columns, whose values are compared case- and accent-insensitively.
LABEL_COLUMNS = {
    field.name
    for table in TABLES.values()
    for field in table.fields
    if field.data_type == TEXT
} - {*TABLES_BY_PRIMARY_KEY}

KEY_CHANGE_SCHEMA = StructType(
    [StructField("change_id", BIGINT)]
    + [
        StructField(column, TEXT)
        for column in ("change_kind", "table_name", "old_key", "new_key")
    ]
)


def get_foreign_keys(child: str) -> list[ForeignKey]:
    """Return the foreign keys defined on a table."""
    return [fk for fk in FOREIGN_KEYS if fk.child == child]


def get_referencing_foreign_keys(parent: str) -> list[ForeignKey]:
    """Return the foreign keys that reference a table."""
    return [fk for fk in FOREIGN_KEYS if fk.parent == parent]


def get_lookup_tables(child: str) -> list[LookupTable]:
    """Return the lookup tables that a table references."""
    return [
        LOOKUPS[fk.parent] for fk in get_foreign_keys(child) if fk.parent in LOOKUPS
    ]
