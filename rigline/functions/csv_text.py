"""CSV decoding, parsing and formatting, implemented with built-in Spark expressions.

Spark's CSV reader matches columns across files by position, provides no line numbers, and cannot
read Windows-1252 or file contents stored in a table. Its writer uses the same header for all files.
The rig files need all of these features, and string splitting is sufficient because no cell spans
multiple lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigline.functions.columns import built_once, column

# Windows-1252 differs from ISO-8859-1, which Spark can decode, only in these bytes.
_WINDOWS_1252_BYTES = bytes(range(0x80, 0xA0))

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


@dataclass(frozen=True)
class Dialect:
    """A CSV file's delimiter and encoding (UTF-8 or Windows-1252)."""

    separator: str
    windows_encoding: bool = False

    def decode(self, content: Column) -> Column:
        """Decode file content and strip the byte order mark. Invalid bytes become U+FFFD."""
        text = self._characters(content)
        return (
            text if self.windows_encoding else F.regexp_replace(text, r"\A\uFEFF", "")
        )

    def decode_line(self, line: Column) -> Column:
        """Decode the bytes between two line feeds, stripping a trailing carriage return."""
        cr_length = F.endswith(line, F.lit(b"\r")).cast("int")
        return self._characters(F.substring(line, F.lit(1), F.length(line) - cr_length))

    def lines(self, content: Column) -> Column:
        """Split file content into non-blank lines. The first line is the header."""
        lines = F.split(self.decode(content), r"\r?\n|\r\z")
        return F.filter(lines, lambda line: F.trim(line) != "")

    def first_line(self, content: Column) -> Column:
        """Return the first element of :meth:`lines`, or null, without splitting the whole file."""
        first_line_pattern = r"\A(?: *\r?(?:\n|\z))*+([^\n]*?)\r?(?:\n|\z)"
        return F.nullif(
            F.regexp_extract(self.decode(content), first_line_pattern, 1), F.lit("")
        )

    def cells(self, line: Column) -> Column:
        """Split a line into unquoted cells. An unterminated quote runs to the end of the line."""
        separator = self.separator
        cell_pattern = f'{separator}((?:"{_QUOTED_TEXT_PATTERN}"?)?[^{separator}]*)'
        raw_cells = F.regexp_extract_all(
            F.concat(F.lit(separator), line), F.lit(cell_pattern)
        )
        # Unquoting column by column would make a generated method too large for the JVM to compile.
        unquoted_cells = F.transform(raw_cells, _unquote)
        return F.when(line.contains('"'), unquoted_cells).otherwise(
            F.split(line, separator)
        )

    def _characters(self, data: Column) -> Column:
        if self.windows_encoding:
            return F.translate(
                F.decode(data, "ISO-8859-1"),
                _WINDOWS_1252_BYTES.decode("iso-8859-1"),
                _WINDOWS_1252_BYTES.decode("cp1252", errors="replace"),
            )
        return F.make_valid_utf8(data.cast("string"))


def _unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape each ``""`` inside them to one quote."""
    pattern = f'(?s)"({_QUOTED_TEXT_PATTERN})"?(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    text = F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    return F.when(cell.startswith('"'), text).otherwise(cell)


@built_once
def plain_cell(value: Column | str) -> Column:
    """Format a number or timestamp as a CSV cell. Null becomes an empty string."""
    return F.coalesce(column(value).cast("string"), F.lit(""))


@built_once
def text_cell(value: Column | str) -> Column:
    """Format free text as a cell of a comma-separated file, quoting and escaping it if needed."""
    text = plain_cell(value)
    quote = F.lit('"')
    quoted_text = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike('[",\r\n]'), quoted_text).otherwise(text)
