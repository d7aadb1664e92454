"""Helpers for parsing numbers, missing values and ranges from string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.columns import ColumnOrName, as_column

# Stored placeholders for a field omitted from the feed and for an explicit null, respectively.
ABSENT_TEXT = "nan"
NULL_TEXT = "None"
GAP_TEXTS = ("", ABSENT_TEXT, NULL_TEXT)


def is_gap(text: ColumnOrName) -> Column:
    """Check whether the text is a missing value: null, empty, ``nan`` or ``None``."""
    text = as_column(text)
    return text.isNull() | text.isin(*GAP_TEXTS)


def gap_to_null(text: ColumnOrName) -> Column:
    """Replace missing-value placeholders with null."""
    return F.when(~is_gap(text), as_column(text))


def whole_number(text: ColumnOrName) -> Column:
    """Parse up to 18 digits as a bigint, else null. Accepts ``7.0``, as some batches stored integers as floats."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A[0-9]{1,18}(?:\.0)?\z"),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def text_flag(text: ColumnOrName) -> Column:
    """Parse ``True`` or ``False`` as a boolean; return null for anything else."""
    text = as_column(text)
    return F.when(text == "True", True).when(text == "False", False)


def owners_band(text: ColumnOrName) -> Column:
    """A band such as ``20,000 .. 50,000`` as ``struct<low, high>``; null unless low is below high."""
    text = as_column(text)
    range_text = F.replace(text, F.lit(","))
    low = F.substring_index(range_text, " ", 1).try_cast("bigint")
    high = F.substring_index(range_text, " ", -1).try_cast("bigint")
    is_valid = text.rlike(r"\A[0-9,]+ \.\. [0-9,]+\z") & (low < high)
    return F.when(is_valid, F.struct(low.alias("low"), high.alias("high")))


def strip_tags(html: ColumnOrName, replacement: str = "") -> Column:
    """Replace each HTML tag, meaning anything from a ``<`` to the next ``>``, with ``replacement``."""
    return F.regexp_replace(html, r"\G([^<]*+)<[^>]*+>", "$1" + replacement)


def strip_white_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def comma_list(values: ColumnOrName) -> Column:
    """Sort an array in ascending order and join it with commas; return null if the result is empty."""
    return F.nullif(
        F.array_join(F.sort_array(values).cast("array<string>"), ","), F.lit("")
    )
