"""Declared schemas of the listing tables.

Inputs are always read with these schemas, never inferred, so a malformed file
cannot silently change a column's type.
"""

from pyspark.sql import types as T

LISTING_COLUMNS = [
    "listing_id", "row_key", "bathrooms", "bedrooms", "price", "latitude",
    "longitude", "manager_id", "building_id", "created", "features", "photos",
    "description", "display_address", "street_address", "interest_level",
]

_STR = T.StringType()
_ARR = T.ArrayType(T.StringType(), containsNull=True)

_LISTING_TYPES = {
    "listing_id": T.LongType(),
    "row_key": _STR,
    "bathrooms": T.DoubleType(),
    "bedrooms": T.LongType(),
    "price": T.LongType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "manager_id": _STR,
    "building_id": _STR,
    "created": _STR,
    "features": _ARR,
    "photos": _ARR,
    "description": _STR,
    "display_address": _STR,
    "street_address": _STR,
    "interest_level": _STR,
}

LISTINGS_SCHEMA = T.StructType(
    [T.StructField(c, _LISTING_TYPES[c], True) for c in LISTING_COLUMNS]
)

NEW_LISTINGS_SCHEMA = T.StructType(
    [f for f in LISTINGS_SCHEMA.fields if f.name != "interest_level"]
)

LISTING_JSON_SCHEMA = T.StructType([
    T.StructField("shard_id", T.LongType(), True),
    T.StructField("file_name", _STR, True),
    T.StructField("arrived_at", T.TimestampNTZType(), True),
    T.StructField("body", _STR, True),
])

LISTING_FIXES_SCHEMA = T.StructType([
    T.StructField("fix_id", T.LongType(), True),
    T.StructField("listing_id", T.LongType(), True),
    T.StructField("fixed_at", T.TimestampNTZType(), True),
    T.StructField("price", T.LongType(), True),
    T.StructField("bedrooms", T.LongType(), True),
    T.StructField("bathrooms", T.DoubleType(), True),
    T.StructField("features", _ARR, True),
    T.StructField("source", _STR, True),
])

# Columns a correction may change, in the order they appear in listings.
FIXABLE_COLUMNS = ["bathrooms", "bedrooms", "price", "features"]

TABLE_SCHEMAS = {
    "listings": LISTINGS_SCHEMA,
    "new_listings": NEW_LISTINGS_SCHEMA,
    "listing_json": LISTING_JSON_SCHEMA,
    "listing_fixes": LISTING_FIXES_SCHEMA,
}

# Columns of one parsed listing document row (see sources.column_json).
INGESTED_COLUMNS = ["file_name", "row_key"] + [
    c for c in LISTING_COLUMNS if c != "row_key"
]
INGESTED_SCHEMA = T.StructType(
    [T.StructField("file_name", _STR, True), T.StructField("row_key", _STR, True)]
    + [T.StructField(c, _LISTING_TYPES[c], True) for c in LISTING_COLUMNS if c != "row_key"]
)
