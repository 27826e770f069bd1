"""Column expressions for parsing and validating records in the weekly feed's CSV dialect.

A field either contains no double quotes or line breaks, or is fully quoted with inner quotes doubled. Spark's built-in
CSV parser accepts stray quotes, padded numbers and several date formats, all of which the feed must reject.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_AND_COMMA = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+),'
INTEGER = r"\A[+-]?[0-9]+\z"
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
VALUE_PATTERNS = {"int": INTEGER, "bigint": INTEGER, "date": ISO_DATE}


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, keeping their quotes and stopping before the first with malformed quoting."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_AND_COMMA), 1)


def has_valid_quoting(record: Column, fields: Column | None = None) -> Column:
    """Check whether :func:`split_raw_fields` consumes the whole record. Pass ``fields`` if already computed."""
    return (
        F.array_join(split_raw_fields(record) if fields is None else fields, ",")
        == record
    )


def has_odd_quotes(text: Column) -> Column:
    """Check for an odd number of quotes, meaning the text leaves a quoted field open or closes an earlier one."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1


def unquote_field(field: Column) -> Column:
    """Unquote a raw field. An empty field becomes null if unquoted and an empty string if quoted."""
    unquoted = F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def try_cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to the given Spark type, returning null unless it is strictly valid for that type."""
    if data_type == "string":
        return text
    return F.when(text.rlike(VALUE_PATTERNS[data_type]), text.try_cast(data_type))


def quote_field(text: Column) -> Column:
    """Quote the text as a CSV field, doubling any inner quotes."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
