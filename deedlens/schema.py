"""Column names and SQL types of the house tables."""

from collections.abc import Mapping

FEATURE_TYPES = {
    "bedrooms": "int",
    "bathrooms": "double",
    "sqft_living": "int",
    "sqft_lot": "int",
    "floors": "double",
    "waterfront": "int",
    "view": "int",
    "condition": "int",
    "grade": "int",
    "sqft_above": "int",
    "sqft_basement": "int",
    "yr_built": "int",
    "yr_renovated": "int",
    "zipcode": "int",
    "lat": "double",
    "long": "double",
    "sqft_living15": "int",
    "sqft_lot15": "int",
}
SALE_TYPES = {
    "sale_id": "bigint",
    "house_id": "bigint",
    "sale_date": "date",
    "price": "double",
    **FEATURE_TYPES,
}
FEATURES = tuple(FEATURE_TYPES)
SALE_COLUMNS = tuple(SALE_TYPES)

TABLE_TYPES = {
    "house_sales": SALE_TYPES,
    "house_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "sale_feed": {
        "delivery_id": "bigint",
        "received_at": "timestamp_ltz",
        "recorded_at": "timestamp_ltz",
        "revision": "int",
        "voided": "boolean",
        **SALE_TYPES,
    },
    "house_listings": {
        "listing_id": "bigint",
        "house_id": "bigint",
        "listed_on": "date",
        "asking_price": "double",
        **FEATURE_TYPES,
        "remarks": "string",
    },
}

# Grouping keys for feature combinations and for price matrix cells.
COMBINATION_KEYS = ("bedrooms", "bathrooms", "sqft_living")
CELL_KEYS = ("zipcode", "yr_built")

# Sales below this threshold are gifts recorded at a nominal price, not market sales.
MIN_MARKET_PRICE = 1000


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())
