"""Table names, schemas and keys, and constants for the two recommendation models."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()

ADVERTISERS = "advertiser_ids"
VIEWS_LOG = "product_views"
ADS_LOG = "ads_views"
REQUESTS = "api_requests"
UPLOADS = "csv_uploads"
LOGS = (VIEWS_LOG, ADS_LOG)

# Published rankings, API requests and view/click events recorded during a recommendation trial.
TRIAL_HISTORY = "trial_history"
TRIAL_REQUESTS = "trial_requests"
TRIAL_EVENTS = "trial_events"

# Each model is identified by its history table name and has its own score column.
VIEWS_MODEL = "top_product_df"
CTR_MODEL = "top_ctr_df"
SCORE_COLUMN = {VIEWS_MODEL: "count", CTR_MODEL: "ctr"}
MODELS = tuple(SCORE_COLUMN)

LIST_DEPTH = 20
LOOKBACK_DAYS = 7

PRODUCT_KEY = ("advertiser_id", "product_id")
LIST_KEY = ("date", "advertiser_id")
DAILY_PRODUCT_KEY = ("date", "advertiser_id", "product_id")
MODEL_LIST_KEY = ("model", "advertiser_id", "date")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    ADVERTISERS: schema_of(advertiser_id=TEXT),
    VIEWS_LOG: schema_of(
        advertiser_id=TEXT, product_id=TEXT, date=TEXT, logged_at=TIMESTAMP_NTZ
    ),
    ADS_LOG: schema_of(
        seq=LONG,
        advertiser_id=TEXT,
        product_id=TEXT,
        type=TEXT,
        date=TEXT,
        logged_at=TIMESTAMP_NTZ,
    ),
    VIEWS_MODEL: schema_of(advertiser_id=TEXT, product_id=TEXT, date=DATE, count=LONG),
    CTR_MODEL: schema_of(advertiser_id=TEXT, product_id=TEXT, date=DATE, ctr=DOUBLE),
    REQUESTS: schema_of(
        request_id=LONG,
        requested_at=TIMESTAMP_NTZ,
        endpoint=TEXT,
        advertiser_id=TEXT,
        model=TEXT,
    ),
    UPLOADS: schema_of(
        upload_id=LONG,
        dataset=TEXT,
        file_name=TEXT,
        uploaded_at=TIMESTAMP_NTZ,
        body=TEXT,
    ),
    TRIAL_HISTORY: schema_of(
        advertiser_id=TEXT, date=DATE, product_id=TEXT, model=TEXT, score=DOUBLE
    ),
    TRIAL_EVENTS: schema_of(advertiser_id=TEXT, product_id=TEXT, type=TEXT, date=DATE),
}
SCHEMAS[TRIAL_REQUESTS] = SCHEMAS[REQUESTS]


def dated_schema(table: str) -> StructType:
    """Return a log table's schema with ``date`` as a date type instead of a string."""
    return schema_of(
        **{field.name: field.dataType for field in SCHEMAS[table]} | {"date": DATE}
    )
