"""Text normalisation using native Spark expressions, without Python UDFs.

The three normalised forms of a name are not interchangeable: `slug` is for file names, `plain_name` is for
name matching, and canonical text (see `canonical`) is for review keys.
"""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    btrim,
    coalesce,
    concat,
    format_string,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    regexp_substr,
    size,
    substring,
    transform,
    translate,
)

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PHONE_SUFFIX_LENGTH = 8
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or only whitespace."""
    return ~coalesce(regexp_like(text, lit(r"\P{IsWhite_Space}")), lit(False))


def digits(text: Column | str) -> Column:
    """Extract the digits of a phone number. Return null if there are none, so that such values never match."""
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit(""))


def extract_phone_digits(phones: Column | str) -> Column:
    """Normalise an array of phone numbers to distinct, non-empty digit strings."""
    phone_digits = transform(phones, lambda phone: regexp_replace(phone, "[^0-9]+", ""))
    return array_distinct(F.filter(phone_digits, lambda phone: phone != ""))


def extract_phone_suffixes(phones: Column | str) -> Column:
    """Return each number's last eight digits, which national and international formats share. Skip shorter numbers."""
    valid_phones = F.filter(
        extract_phone_digits(phones), lambda phone: length(phone) >= PHONE_SUFFIX_LENGTH
    )
    return transform(
        valid_phones,
        lambda phone: substring(phone, -PHONE_SUFFIX_LENGTH, PHONE_SUFFIX_LENGTH),
    )


def plain_name(name: Column | str) -> Column:
    """Lowercase a name and keep only letters, numbers, underscores and inner whitespace.

    Accents are preserved, so accented and unaccented spellings differ. Null becomes an empty string.
    """
    cleaned_name = regexp_replace(lower(name), r"[^\p{L}\p{N}_\p{IsWhite_Space}]+", "")
    return coalesce(trim(cleaned_name), lit(""))


def area(address: Column | str) -> Column:
    """Extract the postcode (the first run of exactly five digits) from an address, or null if there is none."""
    return regexp_substr(address, lit("(?<![0-9])[0-9]{5}(?![0-9])"))


def leading_date(text: Column | str) -> Column:
    """Parse a leading YYYY-MM-DD date, returning null if it is missing or invalid."""
    return regexp_extract(text, f"^{DATE_PATTERN}", 0).try_cast("date")


def extract_letter_runs(text: Column | str) -> Column:
    """Extract the maximal runs of Unicode letters, in order."""
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def char_ngrams(text: Column | str, ngram_size: Column) -> Column:
    """Return all overlapping n-grams of `ngram_size` code points, in order."""
    return regexp_extract_all(text, format_string("(?s)(?=(.{%d})).", ngram_size), 1)


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two arrays of distinct elements, or 0 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / greatest(
        size(left) + size(right) - intersection_size, lit(1)
    )


def slug(text: Column | str) -> Column:
    """Keep the ASCII part of the NFD form and replace each character outside `A-Za-z0-9_-` with an underscore."""
    ascii_only = regexp_replace(
        translate(text, *_build_ascii_translation()), r"[^\x00-\x7f]+", ""
    )
    return regexp_replace(ascii_only, "[^A-Za-z0-9_-]", "_")


def file_key(
    name: Column | str, address: Column | str, activity: Column | str
) -> Column:
    """Build the file key that identifies a business in both raw zone sources."""
    return concat(slug(name), lit("_-_"), slug(address), lit("-_-"), activity)


@cache
def _build_ascii_translation() -> tuple[str, str]:
    """Return the characters with an ASCII base in NFD, and their bases. All such characters are below U+2300."""
    base_by_char = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point))[0]
        for code_point in range(0x80, 0x2300)
    }
    accented_chars = "".join(
        char for char, base in base_by_char.items() if base.isascii()
    )
    return accented_chars, "".join(base_by_char[char] for char in accented_chars)
