"""Scalar column expressions: defaults, codes, accounts, money and cents."""

from .expressions import (
    CENTS, DEFAULT_SEGMENT, MONEY, SEGMENT_TOKEN, UNSPECIFIED, amount_side, blank_fallback,
    derive_gl_account, is_blank, material_id, natural_id, null_default, posted_flag,
    pro_rata_cents, round_cents, side_amount, typed_null,
)

__all__ = [
    "CENTS", "DEFAULT_SEGMENT", "MONEY", "SEGMENT_TOKEN", "UNSPECIFIED", "amount_side",
    "blank_fallback", "derive_gl_account", "is_blank", "material_id", "natural_id",
    "null_default", "posted_flag", "pro_rata_cents", "round_cents", "side_amount", "typed_null",
]
