"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them sends a row to Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
CENTS = T.DecimalType(19, 2)
WIDE_INT = T.DecimalType(38, 0)

# Placeholder in an account template that stands for the sales-type segment.
SEGMENT_TOKEN = "@@"
# Segment used when a line has no sales type or its type has no segment.
DEFAULT_SEGMENT = "00"
# Text used for a missing reason code or sales type in the fact table.
UNSPECIFIED = "Unspecific"
# Longest material identifier kept.
MATERIAL_ID_LENGTH = 40


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def typed_null(data_type: T.DataType | str) -> Column:
    """A NULL of a given type, for padding union branches."""
    return F.lit(None).cast(data_type)


def null_default(c: str | Column, default, data_type: T.DataType | str | None = None) -> Column:
    """`c`, or `default` (cast to `data_type` when given) where `c` is NULL."""
    d = F.lit(default)
    if data_type is not None:
        d = d.cast(data_type)
    return F.coalesce(col(c), d)


def is_blank(c: str | Column) -> Column:
    """True for a string that is empty after removing blanks; NULL stays NULL."""
    return F.trim(col(c)) == F.lit("")


def blank_fallback(c: str | Column, fallback: str | Column) -> Column:
    """A blank value takes `fallback`; NULL and non-blank values pass through."""
    return F.when(is_blank(c), col(fallback)).otherwise(col(c))


def debit_side(debit: str | Column) -> Column:
    """Whether a posting row is read as a debit: a non-zero, non-NULL debit."""
    return F.coalesce(col(debit) != F.lit(0), F.lit(False))


def amount_side(debit: str | Column = "debit") -> Column:
    """'debit' for a non-zero debit, else 'credit'."""
    return F.when(debit_side(debit), F.lit("debit")).otherwise(F.lit("credit"))


def side_amount(debit: str | Column = "debit", credit: str | Column = "credit") -> Column:
    """The debit when it is non-zero, else the credit; the sign is kept."""
    return F.when(debit_side(debit), col(debit)).otherwise(col(credit))


def posted_flag(posted: str | Column = "posted") -> Column:
    """'Y' when the posted flag is 1, else 'N' (NULL included)."""
    return F.when(col(posted) == F.lit(1), F.lit("Y")).otherwise(F.lit("N"))


def natural_id(subpost: str | Column = "subpost", sequence: str | Column = "sequence") -> Column:
    """Posting identifier `subpost-sequence` in plain decimal digits."""
    return F.concat(col(subpost).cast("string"), F.lit("-"), col(sequence).cast("string"))


def derive_gl_account(shippable: str | Column, sales_template: str | Column,
                      service_template: str | Column, segment: str | Column) -> Column:
    """Revenue account of a line.

    The sales template applies to shippable products (flag 1), the service
    template to everything else; every segment token in it becomes the sales
    type's segment, or the default segment when there is none.
    """
    template = F.when(col(shippable) == F.lit(1), col(sales_template)).otherwise(col(service_template))
    return F.replace(template, F.lit(SEGMENT_TOKEN),
                     F.coalesce(col(segment), F.lit(DEFAULT_SEGMENT)))


def material_id(item_id: str | Column, pack_id: str | Column) -> Column:
    """`item-pack`, or the item alone when the pack is NULL or blank; at most 40 characters."""
    suffix = F.when(~is_blank(pack_id), F.concat(F.lit("-"), col(pack_id))).otherwise(F.lit(""))
    return F.substring(F.concat(col(item_id), suffix), 1, MATERIAL_ID_LENGTH)


def round_cents(c: str | Column) -> Column:
    """Round to cents, halves away from zero, as decimal(19,2)."""
    return F.round(col(c), 2).cast(CENTS)


def _wide(c: Column) -> Column:
    return c.cast(WIDE_INT)


def pro_rata_cents(total: str | Column, weight: str | Column, weight_sum: str | Column) -> Column:
    """`round(total × n / d, 2)` computed exactly in integers.

    n is the weight, or 1 when the weight is 0; d is the sum of weights, or 1
    when that sum is 0 or NULL.  A NULL weight gives NULL.  `total` has at
    most four decimals and the weights at most two, so scaling them to whole
    ten-thousandths and cents turns the quotient into one integer division,
    rounded half away from zero.  Decimal division would first cut the
    quotient to six decimals and so round twice.
    """
    t = _wide(col(total) * F.lit(10000))
    n = _wide(F.when(col(weight) == F.lit(0), F.lit(100)).otherwise(col(weight) * F.lit(100)))
    d = _wide(F.when(col(weight_sum).isNull() | (col(weight_sum) == F.lit(0)), F.lit(100))
              .otherwise(col(weight_sum) * F.lit(100)))
    num = _wide(t * n)
    den = _wide(d * F.lit(100))
    # Half away from zero: floor((2|num| + |den|) / (2|den|)), then the sign.
    # The quotient is the share in cents, which fits a long.
    magnitude = _wide(F.abs(num) * F.lit(2) + F.abs(den))
    cents = _integral_divide(magnitude, _wide(F.abs(den) * F.lit(2)))
    negative = (num < F.lit(0)) != (den < F.lit(0))
    signed = F.when(negative, -cents).otherwise(cents)
    share = (_wide(signed) * F.lit(Decimal("0.01"))).cast(CENTS)
    return F.when(col(weight).isNull(), typed_null(CENTS)).otherwise(share)


def _integral_divide(a: Column, b: Column) -> Column:
    """SQL `div`: the integral part of a / b, as a long."""
    return F.call_function("div", a, b)
