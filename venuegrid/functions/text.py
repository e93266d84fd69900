"""Text column expressions: blank tests, cleaning, strict casts and small formatters.

Every function takes and returns ``pyspark.sql.Column`` objects, so the work
stays inside Spark's JVM expressions (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Java regex of "empty after trimming spaces": only Unicode space separators
# (category Zs) are trimmed, so tabs and line breaks keep a value non-blank.
_BLANK_PATTERN = r"^\p{Zs}*\z"

# Characters stripped by clean_text: Unicode white space plus the four
# information separators U+001C..U+001F, which Python also treats as space.
_EDGE_SPACE_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# What number parsing would accept beyond plain numbers: type letters after the
# digits ("1.5d") and hexadecimal digits ("0x1p3").
_PROGRAM_NUMBER = r"[xX]|[0-9.]\s*[dDfF]\s*\z"

# Borough names keyed by the first character of a borough-block-lot number.
BOROUGH_BY_DIGIT = {
    "1": "MANHATTAN",
    "2": "BRONX",
    "3": "BROOKLYN",
    "4": "QUEENS",
    "5": "STATEN ISLAND",
}


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after trimming Unicode space separators.

    NULL input gives NULL; combine with ``isNull`` where NULL counts as blank.
    """
    return col_(c).rlike(_BLANK_PATTERN)


def has_text(c: Column | str) -> Column:
    """True when the value is non-NULL and not blank (never NULL itself)."""
    c = col_(c)
    return c.isNotNull() & ~is_blank(c)


def null_if_empty(c: Column | str) -> Column:
    """Empty string becomes NULL; anything else, white space included, is kept."""
    c = col_(c)
    return F.when(c != F.lit(""), c)


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Apply ``null_if_empty`` to every string column, keeping names and order."""
    return df.select(
        [
            null_if_empty(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def clean_text(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; '' and '0' become NULL."""
    s = F.regexp_replace(col_(c), _EDGE_SPACE_PATTERN, "")
    return F.when(~s.isin("", "0"), s)


def plain_cast(c: Column, type_name: str) -> Column:
    """Number text as ``type_name``; NULL for anything else, numbers as programs write them included."""
    return F.when(~c.rlike(_PROGRAM_NUMBER), c.try_cast(type_name))


def strict_cast(c: Column | str, type_name: str, label: str) -> Column:
    """Cast text to ``type_name``; NULL stays NULL, unparseable text fails the job.

    Independent of the session's ANSI setting: ``try_cast`` detects bad text and
    ``raise_error`` stops the query with a message naming the value.
    """
    c = col_(c)
    parsed = plain_cast(c, type_name)
    return F.when(c.isNull(), F.lit(None).cast(type_name)).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot read {label} as {type_name}: '"), c, F.lit("'"))).cast(
            type_name
        )
    )


def strict_integer(c: Column | str, label: str) -> Column:
    """Strict integer read: a fraction such as '12.5' fails instead of rounding."""
    return strict_cast(c, "int", label)


def without_commas(c: Column | str) -> Column:
    """Remove every thousands comma from number text."""
    return F.replace(col_(c), F.lit(","), F.lit(""))


def grouped_number(c: Column | str, type_name: str, label: str) -> Column:
    """Number text such as '1,234.5': commas removed, then a strict cast."""
    return strict_cast(without_commas(c), type_name, label)


def cast_unless_blank(c: Column | str, type_name: str, label: str) -> Column:
    """NULL when NULL or blank after trimming spaces, else a strict cast."""
    c = col_(c)
    return F.when(has_text(c), strict_cast(c, type_name, label))


def street_address(*parts: Column | str) -> Column:
    """Join the non-NULL parts with one space; all NULL gives ''."""
    return F.concat_ws(" ", *[col_(p) for p in parts])


def borough_of(bbl: Column | str) -> Column:
    """Borough name from the first character of a BBL, NULL for anything else."""
    first = F.substring(col_(bbl), 1, 1)
    out = None
    for digit, name in BOROUGH_BY_DIGIT.items():
        out = (F.when if out is None else out.when)(first == F.lit(digit), F.lit(name))
    return out


def join_sorted(values: Column, sep: str = "; ") -> Column:
    """Sort an array of text ascending by code point, join it; empty gives NULL."""
    return F.nullif(F.array_join(F.array_sort(values), sep), F.lit(""))
