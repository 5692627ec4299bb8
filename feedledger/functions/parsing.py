"""Safe casting of feed text: the result is null unless the whole string matches a known format.

Spark's casts accept more than the feed's formats (fractions, offsets, bare years), so a regex
validates the format first and the cast then rejects out-of-range values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\s*[+-]?\d+\s*"
_YEAR = r"(?!0000)\d{4}"
_DATETIME_PART = r"\d{1,2}"

# Feed formats: Y-M-D and M/D/Y for dates; Y-M-DTh:m:s, Y-M-D h:m:s and M/D/Y h:m for timestamps.
_ISO_DATE = f"{_YEAR}-{_DATETIME_PART}-{_DATETIME_PART}"
_US_DATE = f"({_DATETIME_PART})/({_DATETIME_PART})/({_YEAR})"
_ISO_TIME = f"{_ISO_DATE}[T ]{_DATETIME_PART}:{_DATETIME_PART}:{_DATETIME_PART}"
_US_TIME = f"{_US_DATE} {_DATETIME_PART}:{_DATETIME_PART}"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _normalize_to_iso(text: Column, iso_pattern: str, us_pattern: str) -> Column:
    reordered = F.regexp_replace(text, _US_DATE, "$3-$1-$2")
    return F.when(_full_match(text, iso_pattern), text).when(
        _full_match(text, us_pattern), reordered
    )


def parse(text: Column, sql_type: str) -> Column:
    """Parse `text` as a `date`, a `timestamp_ntz` or an integer type."""
    if sql_type == "date":
        matched_text = _normalize_to_iso(text, _ISO_DATE, _US_DATE)
    elif sql_type == "timestamp_ntz":
        matched_text = _normalize_to_iso(text, _ISO_TIME, _US_TIME)
    else:
        matched_text = F.when(_full_match(text, _INTEGER), text)
    return matched_text.try_cast(sql_type)
