"""Arithmetic expressions that return null for missing or undefined results instead of NaN or an error."""

from stayline.functions.sql import literal

INFINITY = "double('inf')"


def finite_or_null(value: str) -> str:
    """Cast to double, replacing NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs(double({value})) < {INFINITY}, double({value}), NULL)"


def natural_log(value: str, infinite_as: float | None = 0.0) -> str:
    """Compute the natural logarithm, returning null for negative values and NaN.

    Infinite results (for 0 and infinity) are replaced with ``infinite_as`` unless it is None.
    """
    log_zero, log_inf = (
        (f"-{INFINITY}", INFINITY)
        if infinite_as is None
        else (literal(float(infinite_as)),) * 2
    )
    return (
        f"CASE WHEN {value} = 0 THEN {log_zero} WHEN {value} < {INFINITY} THEN ln({value}) "
        f"WHEN {value} = {INFINITY} THEN {log_inf} END"
    )


def safe_divide(dividend: str, divisor: str) -> str:
    """Divide two values. Division by zero gives infinity with the dividend's sign, and 0/0 gives null."""
    return f"IF({divisor} = 0, sign(nullif({dividend}, 0)) * {INFINITY}, try_divide({dividend}, {divisor}))"


def apply_operator(left: str, operator: str, right: str) -> str:
    """Apply an arithmetic operator, casting both operands to double to avoid overflow errors."""
    if operator not in ("+", "-", "*", "/"):
        raise ValueError(f"unknown operator {operator!r}; use +, -, * or /")
    left = f"double({left})"
    right = f"double({right})"
    result = (
        safe_divide(left, right) if operator == "/" else f"{left} {operator} {right}"
    )
    return f"nanvl({result}, NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Compute a ratio, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percent_change(new: str, old: str) -> str:
    """Compute ``100 * abs(new - old) / old``. The result has the sign of ``old`` and is infinite if only ``old`` is 0."""
    return (
        f"CASE WHEN {new} = {old} THEN 0D WHEN {old} = 0 AND {new} IS NOT NULL THEN {INFINITY} "
        f"ELSE try_divide(100 * abs({new} - {old}), {old}) END"
    )


def mean_ignoring_nulls(*values: str) -> str:
    """Compute the row-wise mean of the non-null values."""
    total = " + ".join(f"coalesce({value}, 0D)" for value in values)
    non_null_count = " + ".join(f"int({value} IS NOT NULL)" for value in values)
    return f"try_divide({total}, {non_null_count})"
