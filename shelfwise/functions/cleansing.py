"""Column rules that cleanse and check customer data.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Email format a cleaned (trimmed, lower-cased) address must match in full.
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}$"

# Street suffixes and the short form each one is written as, long forms first.
STREET_SUFFIXES = {
    "street": "St", "avenue": "Ave", "road": "Rd", "boulevard": "Blvd",
    "drive": "Dr", "lane": "Ln", "court": "Ct", "place": "Pl",
    "st": "St", "ave": "Ave", "rd": "Rd", "blvd": "Blvd",
    "dr": "Dr", "ln": "Ln", "ct": "Ct", "pl": "Pl",
}


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """True for an empty or all-white-space string, NULL for NULL."""
    return c.rlike(r"^\s*$")


def blank_to_null(c: Column) -> Column:
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def email_clean(email: Column) -> Column:
    """Trimmed and lower-cased email; NULL when nothing is left."""
    cleaned = F.lower(strip_ws(email))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def email_valid(cleaned: Column) -> Column:
    """True when a cleaned email is missing (the column is optional) or well formed."""
    return cleaned.isNull() | cleaned.rlike(EMAIL_PATTERN)


def phone_digits(phone: Column) -> Column:
    """The ASCII digits of a phone, dropping the leading 1 of an 11-digit number."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)


def phone_ok(phone: Column) -> Column:
    digits = phone_digits(phone)
    return phone.isNull() | F.length(digits).isin(7, 10)


def phone_std(phone: Column) -> Column:
    """``NNN-NNN-NNNN`` for ten digits, ``NNN-NNNN`` for seven, else the phone as given."""
    digits = phone_digits(phone)
    return (
        F.when(F.length(digits) == 10,
               F.concat_ws("-", F.substring(digits, 1, 3), F.substring(digits, 4, 3), F.substring(digits, 7, 4)))
        .when(F.length(digits) == 7, F.concat_ws("-", F.substring(digits, 1, 3), F.substring(digits, 4, 4)))
        .otherwise(phone)
    )


def collapse_ws(c: Column) -> Column:
    """Trim and collapse every run of white space to one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def title_words(c: Column) -> Column:
    """Capitalise each space-separated word: first letter upper case, the rest lower case."""
    return F.initcap(collapse_ws(c))


def _short_suffix(word: Column) -> Column:
    lowered = F.lower(word)
    chain = None
    for long_form, short in STREET_SUFFIXES.items():
        chain = (F.when(lowered == long_form, F.lit(short)) if chain is None
                 else chain.when(lowered == long_form, F.lit(short)))
    return chain


def standard_address(address: Column) -> Column:
    """Normalised street address.

    Spaces are collapsed and words capitalised; the last word of the street part
    (the text before the first comma) is written in its short form when it is a
    known street suffix, with any trailing period dropped.
    """
    text = title_words(address)
    comma = F.instr(text, ",")
    street = F.substring_index(text, ",", 1)
    # Everything from the first comma on is kept unchanged.
    after_comma = F.when(comma > 0, F.concat(F.lit(","), F.regexp_extract(text, r"^[^,]*,(.*)$", 1))).otherwise(F.lit(""))
    tail = F.regexp_extract(street, r"(\S+)(\s*)$", 1)
    trailing_space = F.regexp_extract(street, r"(\S+)(\s*)$", 2)
    short = _short_suffix(F.regexp_replace(tail, r"\.$", ""))
    prefix = F.regexp_replace(street, r"\S+\s*$", "")
    new_street = F.when(short.isNotNull(), F.concat(prefix, short, trailing_space)).otherwise(street)
    return F.when(address.isNull(), F.lit(None).cast("string")).otherwise(F.concat(new_street, after_comma))


def standard_city(city: Column) -> Column:
    return title_words(city)


def standard_state(state: Column) -> Column:
    return F.upper(strip_ws(state))


def standard_zip(zip_code: Column) -> Column:
    """Trimmed ZIP; an all-digit code shorter than five is left-padded with zeros."""
    z = strip_ws(zip_code)
    return F.when(z.rlike("^[0-9]{1,4}$"), F.lpad(z, 5, "0")).otherwise(z)


def rule_failures(rules: list[tuple[str, Column]]) -> Column:
    """Names of the failing rules, in rule order; a rule fails only when its check is false."""
    return F.array_compact(F.array(*[F.when(~check, F.lit(name)) for name, check in rules]))
