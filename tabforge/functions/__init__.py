"""Column -> Column helpers.  All are built-in Spark expressions (no Python UDFs),
so they stay inside whole-stage code generation."""

from tabforge.functions.codes import argmax, cut, lookup, ordinal_codes, range_groups, threshold
from tabforge.functions.text import (
    add_nullable, bad_amount, blank_to_null, contains_flag, file_id, first_match,
    first_present, flag, is_ascii_digits, normalize_ein, title_case, to_amount,
    to_load_text, yes_no,
)

__all__ = [
    "argmax", "cut", "lookup", "ordinal_codes", "range_groups", "threshold",
    
    "add_nullable", "bad_amount", "blank_to_null", "contains_flag", "file_id",
    "first_match", "first_present", "flag", "is_ascii_digits", "normalize_ein",
    "title_case", "to_amount", "to_load_text", "yes_no",
]
