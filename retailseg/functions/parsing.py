"""Column expressions that turn raw invoice-line text into typed values.

Every function here returns a JVM-side Column expression, so typing stays
inside whole-stage code generation; nothing runs row by row in Python.
Unparsable text becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"
LINE_TOTAL = "decimal(37,8)"

# Text a CSV cell may hold to mean "no value"; compared exactly, untrimmed.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A")

# The two invoice date layouts the feeds use: ISO 'yyyy-MM-dd HH:mm:ss'
# and US 'M/d/yyyy H:mm'.
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_decimal(c: Column | str, dtype: str = MONEY) -> Column:
    """Decimal value of the trimmed text; 'NaN', '1,25', '£2.10', empty give null."""
    return F.trim(_col(c)).try_cast(dtype)


def to_double_number(c: Column | str) -> Column:
    """Double value of the trimmed number text; 'NaN', 'inf' and '1,234.50' are null.

    Going through a decimal keeps 'NaN' and 'Infinity' out, which a plain
    double cast would accept.
    """
    return F.trim(_col(c)).try_cast("decimal(38,10)").cast("double")


def to_timestamp_ntz(c: Column | str) -> Column:
    """Timestamp without zone from either feed layout, after trimming.

    Impossible calendar dates such as 2023-02-30 and any other text are null.
    One pattern test picks the layout. ISO text is cast whole, and only what the cast
    refuses is put together from its fixed-width parts, where second 60 is the next
    minute. US text is put in ISO order by one replacement and cast. Neither depends
    on the session time zone. Splitting the US text would compile a pattern for each
    part of each row, which costs more than all other typing.
    """
    t = F.trim(_col(c))

    def sub(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).try_cast("int")

    parts = F.try_make_timestamp_ntz(sub(1, 4), sub(6, 2), sub(9, 2), sub(12, 2), sub(15, 2), sub(18, 2))
    iso = F.coalesce(t.try_cast("timestamp_ntz"), parts)
    us = F.regexp_replace(t, _US_DATE, "$3-$1-$2 $4:$5:00").try_cast("timestamp_ntz")
    return F.when(t.rlike(_ISO_DATE), iso).when(t.rlike(_US_DATE), us)


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """The same table, for a costly column on which rows are filtered later.

    Spark moves a filter below the projection that computes its columns and computes
    them there again, once for each time that they are used. It doesn't move a filter
    on exploded values.
    """
    return df.select(*(F.explode(F.array(c)).alias(c) if c == name else c for c in df.columns))


def to_customer_id(c: Column | str) -> Column:
    """Customer number as long from whole-number text ('17001.0' is 17001), else null."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike(_WHOLE_NUMBER),
        F.substring_index(t, ".", 1).try_cast("bigint"),
    )


def double_to_customer_id(c: Column | str) -> Column:
    """Customer number stored as a float: whole values become long; NaN, infinite and fractions null."""
    x = _col(c)
    ok = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(9.0e18)) & (x == F.floor(x))
    return F.when(ok, x.cast("bigint"))


def double_to_money(c: Column | str) -> Column:
    """Float price as decimal(18,4), rounded half-up; NaN and infinite values are null."""
    x = _col(c)
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(finite, x.try_cast(MONEY))


def invoice_text(c: Column | str) -> Column:
    """Invoice number as text; a missing one becomes the text 'nan'.

    A missing invoice stays a sale and counts as one invoice per customer.
    """
    return F.coalesce(_col(c).cast("string"), F.lit("nan"))


def is_cancellation(invoice: Column | str) -> Column:
    """True when the invoice text starts with upper-case 'C' (never for null)."""
    return F.coalesce(_col(invoice).startswith("C"), F.lit(False))


def null_tokens_to_null(c: Column | str) -> Column:
    """Null for the exact missing-value tokens of CSV extracts, the text otherwise."""
    x = _col(c)
    return F.when(~x.isin(*NULL_TOKENS), x)


def strip_replacement_chars(c: Column | str) -> Column:
    """Remove U+FFFD, which the CSV reader puts where bytes could not be decoded.

    Bytes that can't be decoded go as well. A plain replacement leaves texts without
    any as they are; a pattern would decode and copy every text.
    """
    return F.replace(F.make_valid_utf8(_col(c)), F.lit("\ufffd"), F.lit(""))
