"""Explicit schemas for the input tables. The library never infers a schema.

Timestamps are timezone-naive UTC values, so results do not depend on the session time zone.
"""

SCHEMES = "scheme_code BIGINT, scheme_name STRING"
NAV_HISTORY = (
    "scheme_code BIGINT, nav_date DATE, nav DOUBLE, is_live BOOLEAN, load_date DATE"
)
SCHEME_METADATA = (
    "scheme_code BIGINT, fund_house STRING, scheme_type STRING, scheme_category STRING, "
    "scheme_name STRING"
)
STATUS = "scheme_code BIGINT, crawled_historical_data BOOLEAN"
LIST_RESPONSES = "response_id BIGINT, fetch_date DATE, http_status INT, body STRING"
CRAWL_MESSAGES = "message_id BIGINT, sent_at TIMESTAMP_NTZ, body STRING"
NAV_RESPONSES = (
    "response_id BIGINT, requested_at TIMESTAMP_NTZ, url_path STRING, http_status INT, "
    "elapsed_ms INT, body STRING"
)
LANDED_FILES = "file_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, body STRING"
CSV_FILES = "file_path STRING, content STRING"

TABLES = {
    "schemes": SCHEMES,
    "nav_history": NAV_HISTORY,
    "scheme_metadata": SCHEME_METADATA,
    "historical_data_status": STATUS,
    "list_responses": LIST_RESPONSES,
    "crawl_messages": CRAWL_MESSAGES,
    "nav_responses": NAV_RESPONSES,
    "landed_files": LANDED_FILES,
    "csv_files": CSV_FILES,
}

# Composite key for one write to the landing area. File names repeat when a file is overwritten.
SOURCE_FILE = "file_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ"
FILE_KEY = ("file_id", "file_name", "landed_at")

# Scheme attributes in the ``meta`` object of a price document, excluding the scheme code.
METADATA_FIELDS = ("fund_house", "scheme_type", "scheme_category", "scheme_name")
