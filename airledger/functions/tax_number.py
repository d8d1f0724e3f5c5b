"""Validation of Brazilian company tax IDs (CNPJ): twelve digits and two modulo-11 check digits."""

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, exists, length, lit, when

from airledger.functions.text import extract_digits

_CNPJ_LENGTH = 14


def _digit_at(number: Column, position: int) -> Column:
    """Return the digit at a zero-based ``position`` from the right."""
    return call_function("div", number, lit(10**position)) % 10


def _is_valid_check_digit(number: Column, position: int) -> Column:
    """Validate a check digit against the preceding digits; weights cycle 2 to 9 from the right."""
    leading_positions = range(position + 1, _CNPJ_LENGTH)
    remainder = (
        sum(
            _digit_at(number, pos) * (i % 8 + 2)
            for i, pos in enumerate(leading_positions)
        )
        % 11
    )
    return _digit_at(number, position) == (11 - remainder) % 11 % 10


def is_valid_cnpj(col_name: str) -> Column:
    """Check for 14 digits ending in two valid check digits, ignoring non-digits. Never null."""
    number_array = array(extract_digits(col_name).try_cast("long"))
    is_valid = exists(
        number_array,
        lambda n: _is_valid_check_digit(n, 1) & _is_valid_check_digit(n, 0),
    )
    return when(length(extract_digits(col_name)) == _CNPJ_LENGTH, is_valid).otherwise(
        False
    )
