"""Build and parse URL paths, file names and scheme names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
)

from navledger.functions.values import CODE_PATTERN, ISO_DATE_PATTERN

# Price service endpoints: /mf lists the schemes, /mf/CODE returns a scheme's full history and
# /mf/CODE/latest returns its latest price.
LIST_PATH = "/mf"
LATEST_SUFFIX = "/latest"

_URL_PATH_PATTERN = rf"\A{LIST_PATH}/({CODE_PATTERN})(?:{LATEST_SUFFIX})?\z"
_LANDED_NAME_PATTERN = rf"\A({CODE_PATTERN})(?:_({ISO_DATE_PATTERN})\.live)?\.json\z"


def url_path(scheme_code: Column, crawl_historical: Column) -> Column:
    """Build the URL path for a crawl task. A false or null flag requests the latest price."""
    suffix = when(crawl_historical, "").otherwise(LATEST_SUFFIX)
    return concat(lit(f"{LIST_PATH}/"), scheme_code.cast("string"), suffix)


def extract_scheme_code(path: Column) -> Column:
    """Extract the scheme code from a history or latest-price path; null for any other path."""
    return regexp_extract(path, _URL_PATH_PATTERN, 1).try_cast("bigint")


def is_latest_price_path(path: Column) -> Column:
    """Check whether a path requests only the latest price."""
    return path.endswith(LATEST_SUFFIX)


def _file_stem(scheme_code: Column, is_live: Column, run_date: Column) -> Column:
    live_suffix = concat(lit("_"), run_date.cast("string"), lit(".live"))
    return concat(scheme_code.cast("string"), when(is_live, live_suffix).otherwise(""))


def landed_file_name(scheme_code: Column, is_live: Column, run_date: Column) -> Column:
    """Return ``CODE.json`` (history) or ``CODE_DATE.live.json`` (latest price fetched on DATE)."""
    return concat(_file_stem(scheme_code, is_live, run_date), lit(".json"))


def price_file_name(scheme_code: Column, is_live: Column, run_date: Column) -> Column:
    """Return the text store name ``nav_history_CODE.csv`` or ``nav_history_CODE_DATE.live.csv``."""
    return concat(
        lit("nav_history_"), _file_stem(scheme_code, is_live, run_date), lit(".csv")
    )


def metadata_file_name(scheme_code: Column) -> Column:
    """Return the text store name ``scheme_metadata_CODE.csv``."""
    return concat(lit("scheme_metadata_"), scheme_code.cast("string"), lit(".csv"))


def is_live_file_name(file_name: Column) -> Column:
    """Check whether a landed file's name marks it as a latest-price file."""
    return file_name.endswith(".live.json")


def parse_landed_file_name(file_name: Column) -> dict[str, Column]:
    """Parse ``scheme_code``, ``is_live`` and ``run_date`` from a landed file's name.

    The code is null if the name matches neither format or contains an invalid date.
    """
    code = regexp_extract(file_name, _LANDED_NAME_PATTERN, 1).try_cast("bigint")
    run_date = regexp_extract(file_name, _LANDED_NAME_PATTERN, 2).try_cast("date")
    is_live = is_live_file_name(file_name)
    return {
        "scheme_code": when(~is_live | run_date.isNotNull(), code),
        "is_live": is_live,
        "run_date": run_date,
    }


def tokenize_scheme_name(scheme_name: Column) -> Column:
    """Split a scheme name into lowercase ASCII alphanumeric tokens."""
    words = regexp_extract_all(scheme_name, lit("[A-Za-z0-9]+"), 0)
    return transform(words, lambda word: lower(word))
