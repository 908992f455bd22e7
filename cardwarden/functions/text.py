"""Identifier cleaning and name formatting for reports."""

# The code points that have Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(ord("\N{EN QUAD}"), ord("\N{HAIR SPACE}") + 1)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def strip_or_null(col: str) -> str:
    """Convert empty strings to null and trim all others. Whitespace-only input becomes ''."""
    return f"btrim(nullif({col}, ''), '{WHITESPACE}')"


def short_name(last: str = "last_name", first: str = "first_name") -> str:
    """Concatenate last and first name. The result is null if either is null."""
    return f"concat({last}, ' ', {first})"


def full_name(
    last: str = "last_name", first: str = "first_name", patronymic: str = "patronymic"
) -> str:
    """Concatenate all three name parts, treating nulls as empty strings and always keeping both spaces."""
    return f"concat(coalesce({last}, ''), ' ', coalesce({first}, ''), ' ', coalesce({patronymic}, ''))"
