"""Parse CSV text stored in a column, for files whose headers differ.

Spark's CSV reader applies one schema, by position, to all files in a read. These expressions return lines and
fields as arrays instead, so that a single scan can handle any number of different headers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def csv_lines(content: str) -> Column:
    """Split file content into lines, dropping the BOM, line endings and blank lines (only spaces and tabs)."""
    text = f"IF(startswith({content}, '{_BYTE_ORDER_MARK}'), substr({content}, 2), {content})"
    return expr(
        f"filter(split(replace({text}, '\r\n', '\n'), '\n'), line -> line RLIKE '[^ \t]')"
    )


def csv_fields(line: str) -> Column:
    """Split a line into fields, unquoting but not trimming them."""
    return expr(f"""
        IF(contains({line}, '"'),
           transform(
               regexp_extract_all({line} || ',', r'{_FIELD_AND_COMMA}'),
               field -> IF(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)),
           split({line}, ','))""")


def field_at(fields: str, index: str) -> Column:
    """Return the field at a zero-based index, or null if it is empty or the index is out of range."""
    return expr(f"IF(get({fields}, {index}) = '', NULL, get({fields}, {index}))")
