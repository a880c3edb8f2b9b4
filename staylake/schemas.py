"""Table names and the warehouse type map.

The operational tables arrive with loosely typed columns (dates as text, flags as
text, coordinates as doubles).  The warehouse layers type a fixed set of columns;
every column the map does not name keeps its values.
"""

from __future__ import annotations

SOURCE_TABLES = ("apartments", "apartment_attributes", "bookings", "user_viewing")

# Warehouse types of the columns each layer casts; unnamed columns pass through.
TYPE_MAP: dict[str, dict[str, str]] = {
    "apartment_attributes": {
        "id": "bigint",
        "bathrooms": "int",
        "bedrooms": "int",
        "fee": "decimal(10,2)",
        "square_feet": "int",
        "latitude": "decimal(10,8)",
        "longitude": "decimal(11,8)",
    },
    "apartments": {
        "id": "bigint",
        "price": "decimal(10,2)",
        "listing_created_on": "date",
        "last_modified_timestamp": "date",
    },
    "bookings": {
        "booking_id": "bigint",
        "user_id": "bigint",
        "apartment_id": "bigint",
        "booking_date": "date",
        "checkin_date": "date",
        "checkout_date": "date",
        "total_price": "decimal(10,2)",
        "updated_at": "timestamp_ntz",
    },
    "user_viewing": {
        "user_id": "bigint",
        "apartment_id": "bigint",
        "viewed_at": "date",
        "ingested_at": "timestamp_ntz",
    },
}

# Columns that default to a value before incomplete rows are dropped.
FILL_DEFAULTS: dict[str, dict[str, str]] = {
    "apartment_attributes": {"pets_allowed": "False"},
}

# Date columns that the date-normalization step rewrites to ISO text.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "apartments": ("listing_created_on",),
    "bookings": ("booking_date", "checkin_date", "checkout_date"),
    "user_viewing": ("viewed_at",),
}

CONFIRMED = "confirmed"
REPEAT_WINDOW_DAYS = 30
DAYS_PER_MONTH = 30

# Columns of the operational source tables and their Spark type names, in order.
SOURCE_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "apartments": (
        ("id", "bigint"), ("title", "string"), ("source", "string"), ("price", "decimal(10,2)"),
        ("currency", "string"), ("listing_created_on", "string"), ("is_active", "string"),
        ("last_modified_timestamp", "timestamp_ntz")),
    "apartment_attributes": (
        ("id", "bigint"), ("category", "string"), ("body", "string"), ("amenities", "string"),
        ("bathrooms", "double"), ("bedrooms", "int"), ("fee", "decimal(10,2)"), ("has_photo", "string"),
        ("pets_allowed", "string"), ("square_feet", "int"), ("address", "string"), ("cityname", "string"),
        ("state", "string"), ("latitude", "double"), ("longitude", "double")),
    "bookings": (
        ("booking_id", "bigint"), ("user_id", "bigint"), ("apartment_id", "bigint"),
        ("booking_date", "string"), ("checkin_date", "string"), ("checkout_date", "string"),
        ("total_price", "decimal(10,2)"), ("booking_status", "string"), ("updated_at", "timestamp_ntz")),
    "user_viewing": (
        ("user_id", "bigint"), ("apartment_id", "bigint"), ("viewed_at", "string"),
        ("is_wishlisted", "string"), ("call_to_action", "string"), ("ingested_at", "timestamp_ntz")),
}
