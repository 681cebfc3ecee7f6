"""Standard meter ids: a three-letter region prefix, a hyphen and a number, as in ``NOR-0007``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName, as_column

PREFIX_LENGTH = 3
MIN_DIGITS = 4


def format_meter_id(region: ColumnOrName, number: ColumnOrName) -> Column:
    """Format a meter id without truncating long numbers; null if either input is null."""
    digits = as_column(number).cast("string")
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(MIN_DIGITS)), "0")
    return F.concat(F.upper(F.substring(region, 1, PREFIX_LENGTH)), F.lit("-"), padded)


def extract_meter_number(meter_id: ColumnOrName) -> Column:
    """Extract the last sequence of ASCII digits, without leading zeros; null if there is none.

    The result is a string, since the number may overflow any integer type.
    """
    matches = F.regexp_extract_all(meter_id, F.lit("0*([0-9]+)"), 1)
    return F.try_element_at(matches, F.lit(-1))
