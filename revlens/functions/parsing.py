"""Column builders that turn exported text cells into typed values.

Exports arrive as text.  Missing cells are spelled in several ways, numbers can
be junk, and dates can be impossible; every builder here maps such input to
NULL instead of failing, so jobs run unchanged under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.config import NULL_TOKENS

# A whole decimal number (\z: a final line break is junk too): optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# 'YYYY-MM-DD' with an optional ' HH:MM:SS'.
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})( (\d{2}):(\d{2}):(\d{2}))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def null_tokens_sql(c: str, tokens=NULL_TOKENS) -> str:
    return f"CASE WHEN {c} IN ({', '.join(_sql_literal(t) for t in tokens)}) THEN NULL ELSE {c} END"


def parse_number_sql(c: str) -> str:
    value = f"try_cast({c} AS DOUBLE)"
    return f"CASE WHEN {c} RLIKE {_sql_literal(DECIMAL_PATTERN)} AND abs({value}) < double('Infinity') THEN {value} END"


def null_tokens(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """The cell, or NULL when it is exactly one of the missing-value spellings.

    Given a column name, the expression is built as one SQL string (one call
    into the JVM instead of one per token)."""
    if isinstance(c, str):
        return F.expr(null_tokens_sql(_name(c), tokens))
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def parse_number(c: Column | str) -> Column:
    """DOUBLE from whole decimal text; anything else ('five', '4,5', '$3') is NULL."""
    if isinstance(c, str):
        return F.expr(parse_number_sql(_name(c)))
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_flag(c: Column | str) -> Column:
    """BIGINT flag: the parsed number, or 0 when missing or unparsable."""
    return F.coalesce(parse_number(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_timestamp(c: Column | str) -> Column:
    """TIMESTAMP_NTZ from 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' naming a real
    instant; impossible dates such as Feb 30 or year 0 become NULL.

    One pattern check, then fixed-position fields."""
    c = _col(c)

    def field(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    has_time = F.length(c) == 19
    hour = F.when(has_time, field(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, field(15, 2)).otherwise(F.lit(0))
    second = F.when(has_time, field(18, 2)).otherwise(F.lit(0))
    valid = c.rlike(TIMESTAMP_PATTERN) & (field(1, 4) >= 1)
    return F.when(valid, F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), hour, minute,
                                                  second.cast("decimal(16,6)")))
