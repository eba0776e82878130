"""Column expressions that turn landed text into typed values.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character (the characters ``str.isspace`` accepts), built by rule.
WHITE_SPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())

# Plain decimal numbers with an optional sign, fraction and exponent; anything else
# (such as 'N/A', '12d' or 'Infinity') is not a number here.
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_INTEGER = r"^[+-]?\d+$"

# Accepted date layouts: ISO 'YYYY-MM-DD' and US 'M/D/YYYY' (one or two digit month and day).
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Strip Unicode white space from both ends; NULL stays NULL.

    ``btrim`` with an explicit character set does this without a regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c) -> Column:
    """Trimmed text, with empty text turned into NULL."""
    t = trim_space(c)
    return F.when(t != "", t)


def is_blank(c) -> Column:
    """TRUE when the value is NULL or empty after trimming Unicode white space."""
    return F.coalesce(trim_space(c) == "", F.lit(True))


def parse_date_text(c) -> Column:
    """A date from 'YYYY-MM-DD' or 'M/D/YYYY' text after trimming; impossible dates give NULL."""
    t = trim_space(c)
    return (F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
             .when(t.rlike(_US_DATE), F.try_to_date(t, "M/d/yyyy")))


def parse_money(c) -> Column:
    """A double from money text: '$' and ',' are dropped; unparseable text gives NULL."""
    t = F.translate(trim_space(c), "$,", "")
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_double(c) -> Column:
    """A double from decimal text after trimming; unparseable text gives NULL."""
    t = trim_space(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_int(c, dtype: str = "int") -> Column:
    """An integer from text after trimming; fractions, words and overflow give NULL."""
    t = trim_space(c)
    return F.when(t.rlike(_INTEGER), t.try_cast(dtype))


def capitalize_first(c) -> Column:
    """Trimmed text with its first letter upper case and the rest lower case; '' gives NULL."""
    t = clean_text(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2))))


def normalize_name(c) -> Column:
    """Lower-case text with '_' and '-' read as spaces and runs of spaces collapsed."""
    t = F.lower(trim_space(F.regexp_replace(_col(c), r"[_\-]", " ")))
    return F.regexp_replace(t, r"(?U)\s+", " ")
