"""Phone number and website normalization for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiermap.functions.text import empty_as_null

_EXTENSION_OR_NON_DIGIT = r"(?s)[A-Za-z].*|[^0-9]"
_NORTH_AMERICAN_NUMBER = r"\A1?([2-9][0-9]{9})\z"
_HOST = r"\A(?:https?://)?+(?:www\.)?+([a-z0-9-]++(?:\.[a-z0-9-]++)++)(?:[/?#:]|\z)"


def phone_e164(phone: Column) -> Column:
    """Normalize a North American number to E.164 ('+1' and ten digits, no extension); return null if invalid."""
    digits = F.regexp_replace(phone, _EXTENSION_OR_NON_DIGIT, "")
    return F.concat(
        F.lit("+1"), empty_as_null(F.regexp_extract(digits, _NORTH_AMERICAN_NUMBER, 1))
    )


def site_host(website: Column) -> Column:
    """Extract the lowercase hostname without a leading 'www.'; return null if it is not a domain name."""
    return empty_as_null(F.regexp_extract(F.lower(F.trim(website)), _HOST, 1))
