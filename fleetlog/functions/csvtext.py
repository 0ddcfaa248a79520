"""CSV text handling as native Spark column expressions.

A log line is split into its fields with one regular expression instead of a
Python parser, so splitting runs inside whole-stage code generation.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field that starts at the line start or right after a separator:
# either a double-quoted field with doubled quotes inside, or a run of
# non-comma characters (possibly empty).  The possessive repetition runs as a
# loop, so a quoted field of any length fits the matcher's stack.
CSV_FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,]*)'


def unquote_field(field: Column) -> Column:
    """Strips the outer quotes of a quoted CSV field and undoubles inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_csv_text(line: Column) -> Column:
    """Array of the line's fields, unquoted; blank fields are ''."""
    # Lines without a quote (nearly all) take a plain split; only quoted lines
    # pay for the quote-aware pattern.
    quoted = F.transform(F.regexp_extract_all(line, F.lit(CSV_FIELD_PATTERN), 1), unquote_field)
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ",", -1))


def split_csv_line(line: Column) -> Column:
    """Array of the line's fields, unquoted; blank fields become NULL.

    Spaces and leading zeros are kept: ``007``, ``NA`` and `` x`` survive as
    they are.  A field left open by a cut-short line is kept as raw text.
    """
    return F.transform(split_csv_text(line), lambda f: F.nullif(f, F.lit("")))


def split_csv_raw(line: Column) -> Column:
    """Array of the line's fields as raw text, quotes kept, blanks as ''.

    Joining it with ',' gives back the line byte for byte.
    """
    quoted = F.regexp_extract_all(line, F.lit(CSV_FIELD_PATTERN), 1)
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ",", -1))


def quote_field(cell: Column) -> Column:
    """Renders one cell as CSV text: NULL is blank; cells with a comma, quote,
    or line break are quoted with inner quotes doubled; others stay verbatim."""
    needs = cell.rlike('[",\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(cell, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(cell), F.lit(""))


def join_csv_line(cells: Column) -> Column:
    """Joins an array of cells into one CSV line (NULL cells written blank)."""
    plain = F.array_join(cells, ",", "")
    # Nearly all lines are their cells joined; only a line with a comma, quote or line break in a cell is quoted cell by cell.
    commas = F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit("")))
    special = plain.rlike('["\r\n]') | (commas >= F.greatest(F.size(cells), F.lit(1)))
    return F.when(special, F.array_join(F.transform(cells, quote_field), ",")).otherwise(plain)
