"""Strict parsing of raw strings. A plain cast would also accept padding, partial values and exponents."""

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The only accepted input format for each data type.
TYPE_PATTERNS = {
    "bigint": "-?[0-9]+",
    "int": "-?[0-9]+",
    "decimal": "-?[0-9]+(?:[,.][0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def _get_base_type(data_type: str) -> str:
    return data_type.partition("(")[0]


def is_numeric_type(data_type: str) -> bool:
    return _get_base_type(data_type) in ("bigint", "int", "decimal")


def is_well_formed(col: str, data_type: str) -> str:
    """Build a predicate that checks whether `col` fully matches the type's format, without a range check."""
    return rf"({col} RLIKE r'\A{TYPE_PATTERNS[_get_base_type(data_type)]}\z')"


def parse(col: str, data_type: str) -> str:
    """Parse `col` as `data_type`, returning null if it is malformed, invalid or out of range.

    Decimals may use a comma as the decimal separator. They are never converted to a float, and
    are rounded half away from zero.
    """
    normalized = (
        f"replace({col}, ',', '.')" if _get_base_type(data_type) == "decimal" else col
    )
    return f"IF({is_well_formed(col, data_type)}, try_cast({normalized} AS {data_type}), NULL)"
