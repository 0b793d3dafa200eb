"""Rendering, parsing and rounding of parameter values as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline import rules

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent, surrounded by optional white space.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
NUMBER_FORMAT = "0.00#####"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def render_value(parameter_id: str | Column = "parameter_id", data_value_type: str | Column = "data_value_type",
                 value_int: str | Column = "value_int", value_str: str | Column = "value_str",
                 value_double: str | Column = "value_double", as_value_str: str | Column = "as_value_str") -> Column:
    """Display text of a tagged parameter value.

    The workset parameter and text values show their string; numbers show 2 to 7 decimals with a
    dot and no grouping, rounded half away from zero (the decimal cast), never as "-0.00".
    """
    text = F.coalesce(_col(value_str), _col(as_value_str))
    double = _col(value_double)
    as_decimal = double.try_cast("decimal(38,7)")
    number = (
        F.when(double.isNotNull(),
               F.coalesce(_format(as_decimal), _format(double)))
        .otherwise(_format(_col(value_int).cast("decimal(38,7)")))
    )
    return (
        F.when(_col(parameter_id) == rules.WORKSET_PARAMETER_ID, text)
        .when(_col(data_value_type) > 0, number)
        .otherwise(text)
    )


def _format(c: Column) -> Column:
    return F.call_function("format_number", c, F.lit(NUMBER_FORMAT))


def is_decimal(text: str | Column) -> Column:
    """True when the text is a decimal number (see DECIMAL_PATTERN); null for null text."""
    return _col(text).rlike(DECIMAL_PATTERN)


def parse_decimal(text: str | Column) -> Column:
    """The number written in the text, or null when it is not a decimal number."""
    t = _col(text)
    return F.when(is_decimal(t), F.trim(t).try_cast("double"))


def round2(x: str | Column) -> Column:
    """Round to 2 decimals as the stored binary double rounds (2.675 gives 2.67)."""
    return F.call_function("format_number", _col(x), F.lit("0.00")).try_cast("double")


def round_half_even(x: str | Column) -> Column:
    """Round to an integer, ties to even, as a long."""
    return F.rint(_col(x)).try_cast("long")


def section_of(file_name: str | Column = "file_name") -> Column:
    """Design section from the codes in a file name; first rule of SECTION_RULES wins."""
    name = _col(file_name)
    expr = None
    for code, section in rules.SECTION_RULES:
        test = name.contains("_" + code) | name.contains("-" + code)
        expr = F.when(test, F.lit(section)) if expr is None else expr.when(test, F.lit(section))
    return F.when(name.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(rules.OTHER_SECTION)))


def file_kind(section: str | Column = "section") -> Column:
    return F.when(_col(section) == rules.MASTER_SECTION, F.lit(rules.MASTER_FILE)).otherwise(F.lit(rules.WORKING_FILE))


def not_in_keep_null(c: str | Column, values) -> Column:
    return F.coalesce(~_col(c).isin(list(values)), F.lit(True))


def text_or_empty(c: str | Column) -> Column:
    return F.coalesce(_col(c).cast("string"), F.lit(""))
