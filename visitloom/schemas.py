"""Schemas of the input tables and of the feature table, and the header names used in CSV files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()

# Column name -> header name in the shop's visit export.
VISIT_HEADERS = {
    "web_client_id": "webClientID",
    "visit_datetime": "VisitDateTime",
    "product_id": "ProductID",
    "user_id": "UserID",
    "activity": "Activity",
    "os": "OS",
    "browser": "Browser",
    "city": "City",
    "country": "Country",
}

# Column name -> header name in the shop's user export.
USER_HEADERS = {
    "user_id": "UserID",
    "signup_date": "Signup Date",
    "segment": "Segment",
}

# Column name -> header name that consumers of the feature file expect.
FEATURE_HEADERS = {
    "user_id": "UserID",
    "days_visited_7d": "No_of_days_Visited_7_Days",
    "products_viewed_15d": "No_Of_Products_Viewed_15_Days",
    "user_vintage_days": "User_Vintage",
    "most_viewed_product_15d": "Most_Viewed_product_15_Days",
    "most_active_os": "Most_Active_OS",
    "recently_viewed_product": "Recently_Viewed_Product",
    "pageloads_7d": "Pageloads_last_7_days",
    "clicks_7d": "Clicks_last_7_days",
}

VISIT_FIELDS = list(VISIT_HEADERS)
USER_FIELDS = list(USER_HEADERS)
FEATURE_NAMES = list(FEATURE_HEADERS)[1:]
COUNT_FEATURES = ["days_visited_7d", "products_viewed_15d", "pageloads_7d", "clicks_7d"]

# Deduplication key: normalized visits that match on all of these columns are duplicates of the same hit.
HIT_COLUMNS = ["web_client_id", "user_id", "visit_ts", "product_id", "activity", "os"]
VISIT_COLUMNS = ["log_id", *HIT_COLUMNS]


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def build_string_schema(column_names: list[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return _build_schema(**dict.fromkeys(column_names, TEXT))


VISITOR_LOGS = _build_schema(
    log_id=LONG, **dict.fromkeys(VISIT_FIELDS, TEXT), received_at=TIME
)
LOG_RESENDS = _build_schema(
    resend_id=LONG, log_id=LONG, **dict.fromkeys(VISIT_FIELDS, TEXT), received_at=TIME
)
USER_ACCOUNTS = build_string_schema(USER_FIELDS)
ACCOUNT_UPDATES = _build_schema(
    update_id=LONG,
    user_id=TEXT,
    update_kind=TEXT,
    signup_date=TEXT,
    segment=TEXT,
    updated_at=TIME,
)
CAMPAIGN_CONTACTS = _build_schema(
    contact_id=LONG, user_id=TEXT, sent_at=TIME, responded=INT
)
CSV_LINES = _build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

INGESTED_VISITS = _build_schema(
    log_id=LONG,
    **{name: TIME if name == "visit_ts" else TEXT for name in HIT_COLUMNS},
    visit_day=DateType(),
    has_account=BooleanType(),
    segment=TEXT,
)

FEATURES = _build_schema(
    user_id=TEXT,
    days_visited_7d=LONG,
    products_viewed_15d=LONG,
    user_vintage_days=INT,
    most_viewed_product_15d=TEXT,
    most_active_os=TEXT,
    recently_viewed_product=TEXT,
    pageloads_7d=LONG,
    clicks_7d=LONG,
)
