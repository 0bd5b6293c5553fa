"""String padding, key formatting and strict number parsing. Case- and whitespace-sensitive."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.values import ColumnOrName, as_column

ASCII_WHITESPACE = " \t\n\v\f\r"
PROPOSAL_NUMBER_WIDTH = 9


def zero_pad(value: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to at least ``width`` characters; unlike ``lpad``, never truncate."""
    text = as_column(value).cast("string")
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def application_key(proposal_num: ColumnOrName, life_seq: ColumnOrName) -> Column:
    """Build an application's display id: the zero-padded proposal number, then the life number."""
    life_suffix = as_column(life_seq).cast("string")
    return F.concat(zero_pad(proposal_num, PROPOSAL_NUMBER_WIDTH), life_suffix)


def strip_whitespace(text: ColumnOrName) -> Column:
    """Remove spaces, tabs and line breaks from both ends."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of ``substrings``; return null for null text."""
    text = as_column(text)
    return reduce(or_, (text.contains(substring) for substring in substrings))


def is_digits(text: ColumnOrName) -> Column:
    """Check whether the text consists of one or more digits 0-9, with no trailing newline."""
    return as_column(text).rlike(r"\A[0-9]+\z")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer from free text such as ``"12"``, ``" 5"`` or ``"3.0"``; null if invalid."""
    digits = F.regexp_extract(text, r"\A *([+-]?[0-9]{1,9})(?:\.0)? *\z", 1)
    return F.when(digits != "", digits.cast("int"))
