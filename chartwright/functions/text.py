"""Column expressions for normalising and comparing names and titles."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, carriage return and no-break space.
WHITE_SPACE = r"[ \t\n\r\xA0]+"


def split_on_commas(names: Column | str) -> Column:
    """Split on commas without trimming or dropping empty elements. Return null for null or empty input."""
    return F.split(F.nullif(names, F.lit("")), ",")


def lower_case(text: Column | str) -> Column:
    """Lowercase the text using Unicode rules. Without the collation, Spark would use the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def normalise_nfc(text: Column | str) -> Column:
    """Normalise the text to Unicode NFC with a UDF, since Spark has no built-in function for it."""

    @F.pandas_udf("string")
    def to_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return to_nfc(text)


def normalise_name(name: Column | str) -> Column:
    """Normalise a name's case, whitespace and Unicode form, preserving accents."""
    return F.trim(F.regexp_replace(lower_case(normalise_nfc(name)), WHITE_SPACE, " "))


def trigrams(text: Column | str) -> Column:
    """Return the distinct code point trigrams of the whole text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two duplicate-free arrays, or null if both are empty."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.array_size(left) + F.array_size(right) - intersection_size
    )
