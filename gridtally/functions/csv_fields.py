"""Field parsing and validation for readings CSV files.

Lines are split and cast here because Spark's CSV reader accepts ``NaN``, ``Infinity`` and ``1.5f``
as numbers, drops lines of control characters, and fails the job if one line has too many fields.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, TimestampNTZType

from gridtally.functions import ColumnOrName, as_column
from gridtally.schema import READING_COLUMNS, READING_SCHEMA

# RFC 4180: a quote inside a quoted field is doubled, and whitespace is part of the field.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

HEADER_LINE = ",".join(READING_COLUMNS)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',("{_QUOTED_CONTENT_PATTERN}(?:"[^,]*+|\z)|[^,]*+)'
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_NUMBER_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def parse_field(name: str) -> Column:
    """Cast the string column ``name`` to its schema type; empty or invalid values become null."""
    text = F.col(name)
    data_type = READING_SCHEMA[name].dataType
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    if isinstance(data_type, TimestampNTZType):
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text).try_cast(data_type)
    if isinstance(data_type, DoubleType):
        number = F.when(text.rlike(_NUMBER_PATTERN), text).try_cast(data_type)
        return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))
    return text.try_cast(data_type)


def parse_fields() -> dict[str, Column]:
    """Parse all nine reading columns from string columns of the same names."""
    return {name: parse_field(name) for name in READING_COLUMNS}


def _unquote(field: Column) -> Column:
    """Unquote a field unless it has a stray quote. An unclosed quote runs to the end of line."""
    inner = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?\z', "$1")
    return F.when(inner == field, field).otherwise(
        F.replace(inner, F.lit('""'), F.lit('"'))
    )


def split_csv_lines(lines: DataFrame) -> DataFrame:
    """Add the nine fields of ``raw_line`` as string columns, null if empty or missing.

    Also adds ``fits``, which is false if the line has more or fewer than nine fields.
    """
    line = F.col("raw_line")
    num_fields = len(READING_COLUMNS)
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    fields = F.when(line.contains('"'), regex_fields).otherwise(
        F.split(line, ",", num_fields + 1)
    )

    def extract_field(position: int) -> Column:
        field = F.get("fields", position)
        field = F.when(field.startswith('"'), _unquote(field)).otherwise(field)
        return F.nullif(field, F.lit("")).alias(READING_COLUMNS[position])

    # Use a generator so the split runs once; an expression would be inlined in every later filter.
    parsed = F.inline_outer(F.array(F.struct(*map(extract_field, range(num_fields)))))
    field_count_matches = (F.size("fields") == num_fields).alias("fits")
    return lines.withColumn("fields", fields).select(
        *lines.columns, parsed, field_count_matches
    )


def is_header(line: ColumnOrName) -> Column:
    """Return true if the line is the nine column names in order, in any case, quoted or not."""
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in READING_COLUMNS)
    return as_column(line).rlike(rf"(?i)\A{header_pattern}\z")


def is_blank(line: ColumnOrName) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return F.trim(line) == ""
