"""Input table schemas, column names and constants shared across jobs."""

LISTING_FIELDS = (
    "title",
    "price",
    "city",
    "district",
    "posted",
    "bedrooms",
    "bathrooms",
    "area",
    "url",
    "deal",
    "ptype",
)
LISTING_COLUMNS = ("listing_id", *LISTING_FIELDS)

# Maps each field to its name in the scraper's CSV headers and the site's JSON records.
EXTERNAL_NAMES = {
    "title": "nom",
    "price": "prix",
    "city": "ville",
    "district": "secteur",
    "posted": "date",
    "bedrooms": "Chambres",
    "bathrooms": "Salle de bain",
    "area": "Surface totale",
    "url": "link",
    "deal": "categories",
    "ptype": "Subcategories",
}

# Values of the `deal` column for rental and sale listings.
RENT = "louer"
SALE = "vendre"

SEGMENT_KEYS = ("city", "ptype")
SUBMARKET_KEYS = ("city", "ptype", "deal")
SIZE_FEATURES = ("area", "bedrooms", "bathrooms")
CATEGORICAL_COLUMNS = ("city", "district", "deal", "ptype")

_RAW_LISTING_SCHEMA = dict.fromkeys(LISTING_FIELDS, "string")
_REQUEST_LOG_SCHEMA = {"request_id": "bigint", "requested_at": "timestamp"}
_PROPERTY_SCHEMA = {
    "city": "string",
    "ptype": "string",
    **dict.fromkeys(SIZE_FEATURES, "double"),
}
_BRIEF_SCHEMA = {"city": "string", "budget": "double", "min_bedrooms": "int"}
_FILTER_SCHEMA = {
    "city": "string",
    "ptype": "string",
    "min_price": "double",
    "max_price": "double",
}
_VIEW_SCHEMA = {
    "search_text": "string",
    "sort_by": "string",
    "sort_desc": "boolean",
    "page_no": "int",
}

TABLE_SCHEMAS = {
    "listings_raw": {"listing_id": "bigint", **_RAW_LISTING_SCHEMA},
    "listing_feed": {
        "feed_id": "bigint",
        "listing_id": "bigint",
        "scraped_at": "timestamp",
        **_RAW_LISTING_SCHEMA,
    },
    "listing_files": {"file_id": "bigint", "file_name": "string", "content": "string"},
    "listing_dumps": {"piece_id": "bigint", "dump_id": "bigint", "content": "string"},
    "valuation_requests": {**_REQUEST_LOG_SCHEMA, **_PROPERTY_SCHEMA},
    "recommendation_requests": {**_REQUEST_LOG_SCHEMA, **_BRIEF_SCHEMA},
    "filter_requests": {**_REQUEST_LOG_SCHEMA, **_FILTER_SCHEMA, "page_no": "int"},
    "query_points": {"query_id": "bigint", **_PROPERTY_SCHEMA},
    "buyer_briefs": {"brief_id": "bigint", **_BRIEF_SCHEMA},
    "dashboard_views": {"view_id": "bigint", **_FILTER_SCHEMA, **_VIEW_SCHEMA},
}
