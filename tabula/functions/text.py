"""Text cleaning and validation expressions.

All functions take and return ``Column`` objects built from built-in Spark
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions. ``\z`` anchors at the very end of the text; ``$``
# would also accept a final line break.
VALID_AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"
VALID_EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+(\.0)?\z"

# Country spellings (lower case, untrimmed) mapped to one canonical name.
COUNTRY_ALIASES = {
    "usa": "United States",
    "us": "United States",
    "u.s.a.": "United States",
    "united states": "United States",
    "canada": "Canada",
    "mexico": "Mexico",
    "méxico": "Mexico",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_amount(c: Column | str) -> Column:
    """Digits with an optional one- or two-digit fraction; no sign, space or separator."""
    return _col(c).rlike(VALID_AMOUNT_PATTERN)


def is_valid_email(c: Column | str) -> Column:
    """ASCII local part, ``@``, domain, a dot and a top-level domain of two or more letters."""
    return _col(c).rlike(VALID_EMAIL_PATTERN)


def clean_name(c: Column | str) -> Column:
    """Trim spaces, upper-case the first character and lower-case the rest."""
    t = F.trim(_col(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 2147483647)))


def clean_email(c: Column | str) -> Column:
    """Lower-cased, trimmed email when the untrimmed text is valid, else NULL."""
    c = _col(c)
    return F.when(is_valid_email(c), F.lower(F.trim(c)))


def clean_amount(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """A valid amount as an exact decimal, else NULL (including overflow)."""
    c = _col(c)
    return F.when(is_valid_amount(c), c.try_cast(f"decimal({precision},{scale})"))


def title_case_words(c: Column | str) -> Column:
    """Capitalise each space-separated word and lower-case the rest."""
    return F.initcap(_col(c))


def clean_country(c: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Map known spellings (compared lower-cased, untrimmed) to one name; title-case the rest."""
    c = _col(c)
    aliases = COUNTRY_ALIASES if aliases is None else aliases
    lookup = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.lower(c)), title_case_words(F.trim(c)))


def whole_number(c: Column | str) -> Column:
    """Text holding a whole number (a trailing ``.0`` allowed) as a 64-bit integer, else NULL."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), F.regexp_replace(c, r"\.0$", "").try_cast("bigint"))


def nan_to_null(c: Column | str) -> Column:
    """Treat floating-point NaN as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def text_length(c: Column | str) -> Column:
    """Length in characters, ignoring trailing spaces."""
    return F.length(F.rtrim(_col(c)))


def part_from_right(c: Column | str, n: int, sep: str = ".", max_parts: int = 4) -> Column:
    """The n-th part from the right after splitting at ``sep``.

    NULL when the part is missing or empty, or when the text has more than
    ``max_parts`` parts.
    """
    parts = F.split(_col(c), "\\" + sep if sep in ".|$^*+?()[]{}\\" else sep)
    part = F.try_element_at(parts, F.lit(-n))
    return F.when(F.size(parts) <= max_parts, F.nullif(part, F.lit("")))


def parse_price(c: Column | str) -> Column:
    """Drop one leading currency character and read the rest as a double."""
    return F.substring(_col(c), 2, 2147483647).try_cast("double")


def token_at(c: Column | str, n: int) -> Column:
    """The n-th (1-based) whitespace-separated token, NULL if there are fewer."""
    tokens = F.split(F.trim(_col(c)), r"\s+")
    return F.try_element_at(tokens, F.lit(n))
