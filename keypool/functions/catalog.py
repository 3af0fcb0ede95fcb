"""Normalisation of catalogue attributes and device identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country of origin: spellings seen in catalogues (Vietnamese or English, any
# case, padded) mapped to one English name.  Keys are trimmed and lower-cased.
COUNTRY_NAMES: dict[str, str] = {
    "việt nam": "Vietnam",
    "viet nam": "Vietnam",
    "vietnam": "Vietnam",
    "hàn quốc": "South Korea",
    "han quoc": "South Korea",
    "korea": "South Korea",
    "south korea": "South Korea",
    "nhật bản": "Japan",
    "nhat ban": "Japan",
    "japan": "Japan",
    "trung quốc": "China",
    "trung quoc": "China",
    "china": "China",
    "thái lan": "Thailand",
    "thai lan": "Thailand",
    "thailand": "Thailand",
    "ấn độ": "India",
    "an do": "India",
    "india": "India",
    "pháp": "France",
    "phap": "France",
    "france": "France",
    "anh": "United Kingdom",
    "uk": "United Kingdom",
    "united kingdom": "United Kingdom",
    "mỹ": "United States",
    "my": "United States",
    "usa": "United States",
    "united states": "United States",
}

UNKNOWN = "Unknown"
UNKNOWN_COUNTRY = UNKNOWN


def origin_country(col: Column | str) -> Column:
    """One English name per country; unlisted spellings keep their trimmed text."""
    c = F.col(col) if isinstance(col, str) else col
    key = F.lower(F.trim(c))
    mapping = F.create_map(*[x for k, v in COUNTRY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    name = F.coalesce(F.try_element_at(mapping, key), F.trim(c))
    return F.when(c.isNull() | (F.trim(c) == F.lit("")), F.lit(UNKNOWN_COUNTRY)).otherwise(name)


def release_decade(col: Column | str) -> Column:
    """The decade of a release year as text ("1990s"); 0, NULL or NaN give "Unknown"."""
    c = F.col(col) if isinstance(col, str) else col
    known = c.isNotNull() & ~F.isnan(c) & (c > F.lit(0))
    decade = (F.floor(c / F.lit(10)) * F.lit(10)).cast("int").cast("string")
    return F.when(known, F.concat(decade, F.lit("s"))).otherwise(F.lit(UNKNOWN))


# A MAC address with its separators removed: twelve hexadecimal digits.
_MAC_DIGITS = r"^[0-9A-F]{12}$"
PLACEHOLDER_MAC = "000000000000"


def mac_digits(col: Column | str) -> Column:
    """The twelve upper-case hex digits of a MAC address in any common layout.

    Colons, dashes, dots and white space are dropped and letters upper-cased;
    anything that is not then twelve hex digits gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.upper(F.regexp_replace(c, r"[\s:.\-]", ""))
    return F.when(digits.rlike(_MAC_DIGITS), digits)


# Content types of plays: spellings seen in view logs mapped to one name.
CONTENT_TYPES: dict[str, str] = {
    "movie": "movie",
    "film": "movie",
    "series": "series",
    "trailer": "trailer",
}


def content_type(col: Column | str) -> Column:
    """One lower-case name per content type; unlisted values keep their trimmed lower-case text."""
    c = F.col(col) if isinstance(col, str) else col
    key = F.lower(F.trim(c))
    mapping = F.create_map(*[x for k, v in CONTENT_TYPES.items() for x in (F.lit(k), F.lit(v))])
    name = F.coalesce(F.try_element_at(mapping, key), key)
    return F.when(c.isNull() | (F.trim(c) == F.lit("")), F.lit(UNKNOWN)).otherwise(name)
