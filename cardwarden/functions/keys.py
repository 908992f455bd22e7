"""Surrogate keys."""


def surrogate_key(*key_cols: str) -> str:
    """Build a name-based UUID from a row's natural key columns, which must be non-null.

    Unlike a random UUID, the key is stable across task retries and reloads. Each value is
    prefixed with its length, so ('ab', 'c') and ('a', 'bc') do not collide.
    """
    parts = ", ".join(
        f"length(CAST({col} AS string)), ':', CAST({col} AS string)" for col in key_cols
    )
    uuid_pattern = "'(.{8})(.{4}).(.{3}).(.{3})(.{12})'"
    return f"regexp_replace(md5(concat({parts})), {uuid_pattern}, '$1-$2-3$3-8$4-$5')"
