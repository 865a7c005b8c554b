"""Expressions for parsing CSV fields, numbers and predicted classes from strings."""

INTEGER_PATTERN = "[+-]?[0-9]++"
DECIMAL_PATTERN = "[+-]?([0-9]++[.]?[0-9]*+|[.][0-9]++)([eE][+-]?[0-9]++)?"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long quoted fields.
_QUOTED_FIELD_PATTERN = '"([^"]*+(?:""[^"]*+)*+)"?'


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regular expression."""
    return f"({text} RLIKE r'\\A(?:{pattern})\\z')"


def parse_integer(text: str) -> str:
    """Parse an optionally signed integer as a bigint, returning null if it is invalid or out of range."""
    return (
        f"IF({is_full_match(text, INTEGER_PATTERN)}, try_cast({text} AS bigint), NULL)"
    )


def parse_double(text: str) -> str:
    """Parse a decimal number with an optional exponent as a double, returning null if it is invalid."""
    return (
        f"IF({is_full_match(text, DECIMAL_PATTERN)}, try_cast({text} AS double), NULL)"
    )


def split_csv_line(line: str) -> str:
    """Split a CSV line into a variable-length array of unquoted fields.

    An unterminated quoted field extends to the end of the line. Lines without quotes use a plain split.
    """
    raw_fields = f"regexp_extract_all(concat(',', {line}), r',((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)', 1)"
    unquoted = f"""replace(regexp_replace(field, r'\\A{_QUOTED_FIELD_PATTERN}', '$1'), '""', '"')"""
    return (
        f"""IF(contains({line}, '"'), """
        f"""transform({raw_fields}, field -> IF(startswith(field, '"'), {unquoted}, field)), split({line}, ','))"""
    )


def parse_predicted_class(response: str) -> str:
    """Extract the leading class number from a response such as ``1 - churn``, or null if there is none."""
    prefix = f"trim(substring_index({response}, ' - ', 1))"
    return f"IF({is_full_match(prefix, '[0-9]{1,9}')}, try_cast({prefix} AS int), NULL)"
