"""Parser for the semicolon-delimited transaction files.

Files are scanned as lines, so large files are read in parallel splits. Spark's CSV reader is not used
because it skips whitespace-only lines, tolerates malformed quotes and does not expose line numbers,
which are the tiebreaker for duplicate keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cardwarden.functions.sql import literal, aliased_columns, over
from cardwarden.operators.evaluation import with_columns_no_pushdown
from cardwarden.operators.lookup import lookup_join
from cardwarden.schemas import DeliverySpec
from cardwarden.scratch import materialize, spill
from cardwarden.sources.feeds import FeedContent

# A double-quoted field with inner quotes escaped by doubling, or an unquoted field up to a semicolon.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^;]*+)'

# Splits `raw_text` into fields without unquoting them; null if the quoting is malformed.
_SPLIT_FIELDS_EXPR = rf"""CASE WHEN NOT contains(raw_text, '"') THEN split(raw_text, ';', -1)
                    WHEN raw_text RLIKE r'\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z'
                    THEN regexp_extract_all(concat(raw_text, ';'), r'({_FIELD_PATTERN});', 1) END"""

_SPLIT_KEY = ["file_path", "split_start"]


def parse_lines(
    scan: DataFrame,
    spec: DeliverySpec,
    identify_files: Callable[[DataFrame], DataFrame],
    by_header: bool = False,
) -> FeedContent:
    """Parse scanned lines into the spec's columns as strings, keeping the original line as `raw_text`.

    `scan` must have `file_path`, `split_start` and `value`, in original file order. `identify_files` adds
    `object_key` and `batch_date` to a path or filters it out, and runs per split rather than per line.

    A line with malformed quotes or the wrong field count gets all-null fields and a `problem`. A file is
    unreadable unless it is UTF-8 and starts with the declared header or, with `by_header`, a header that
    contains all declared columns. Duplicate column names resolve to the first occurrence.
    """
    header_pattern = ";".join(
        f'(?:{column}|"{column}")' for column in spec.source_columns
    )
    # `place` depends on how the scan is partitioned, so materialize it once for both consumers below.
    lines = materialize(
        scan.selectExpr(
            *_SPLIT_KEY,
            "monotonically_increasing_id() AS place",
            "is_valid_utf8(value) AS is_utf8",
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS raw_text",
        )
    )
    if by_header:
        splits = _with_layouts(
            spill(identify_files(_describe_splits(lines, "true"))),
            lines,
            spec.source_columns,
        )
    else:
        splits = identify_files(
            _describe_splits(
                lines, rf"raw_text RLIKE r'\A\x{{FEFF}}?{header_pattern}\z'"
            )
        )
    splits = spill(splits)
    layout = ("width", "positions") if by_header else _declared_layout(spec)
    numbered_lines = (
        lookup_join(lines, splits.filter("problem IS NULL"), _SPLIT_KEY)
        .selectExpr(
            "object_key",
            "batch_date",
            "place + line_offset AS row_id",
            "raw_text",
            *layout,
        )
        .filter("row_id > 1 AND raw_text <> ''")
    )
    files = splits.filter("split_start = 0").select(
        "object_key", "batch_date", "problem"
    )
    return FeedContent(_split_fields(numbered_lines, spec.source_columns), files)


def _describe_splits(lines: DataFrame, header_condition: str) -> DataFrame:
    """Return each split's file-level `problem` and the `line_offset` that converts `place` to a line number."""
    split_stats = lines.groupBy(*aliased_columns(path="file_path"), "split_start").agg(
        *aliased_columns(
            first_place="min(place)",
            line_count="count(*)",
            is_utf8="min(is_utf8)",
            has_header=f"min(place) <=> min(IF({header_condition}, place, NULL))",
        )
    )
    # Prevent a later path filter from being pushed below the aggregation, where it would run on every line.
    splits = with_columns_no_pushdown(split_stats, file_path="path")
    file_window = over(["file_path"])
    running_line_count = f"sum(line_count) {over(['file_path'], ['split_start'])}"
    return splits.selectExpr(
        *_SPLIT_KEY,
        f"{running_line_count} - line_count - first_place + 1 AS line_offset",
        f"""CASE WHEN NOT min(is_utf8) {file_window} THEN 'is not UTF-8 text'
                 WHEN NOT max(split_start = 0 AND has_header) {file_window} THEN 'lacks the declared header'
            END AS problem""",
    )


def _declared_layout(spec: DeliverySpec) -> tuple[str, str]:
    field_count = len(spec.fields)
    return (
        f"{field_count} AS width",
        f"array({', '.join(map(str, range(field_count)))}) AS positions",
    )


def _with_layouts(splits: DataFrame, lines: DataFrame, columns: list[str]) -> DataFrame:
    """Add `width` and column `positions` from each file's header. Missing columns are reported in `problem`."""
    header_ids = splits.filter("split_start = 0").selectExpr("1 - line_offset AS place")
    headers = lookup_join(lines, header_ids, ["place"], "left_semi").selectExpr(
        "file_path", r"regexp_replace(raw_text, r'\A\x{FEFF}', '') AS raw_text"
    )
    required_columns = f"array({', '.join(map(literal, columns))})"
    layouts = headers.selectExpr(
        "file_path",
        f"transform({_SPLIT_FIELDS_EXPR}, name -> {_unquote_expr('name')}) AS names",
    ).selectExpr(
        "file_path",
        "size(names) AS width",
        f"transform({required_columns}, name -> array_position(names, name) - 1) AS positions",
        f"nullif(array_join(array_except({required_columns}, coalesce(names, array())), ', '), '') AS lacking",
    )
    problem = "coalesce(problem, concat('lacks the column ', lacking)) AS problem"
    return splits.join(layouts, "file_path").selectExpr(
        "* EXCEPT (problem, lacking)", problem
    )


def _split_fields(lines: DataFrame, columns: list[str]) -> DataFrame:
    problem = "IF(size(fields) = width, NULL, concat('does not split into ', width, ' fields'))"
    fields_df = with_columns_no_pushdown(lines, fields=_SPLIT_FIELDS_EXPR).selectExpr(
        "*", f"{problem} AS problem"
    )
    column_exprs = {
        column: f"IF(problem IS NULL, {_unquote_expr(f'fields[positions[{index}]]')}, NULL)"
        for index, column in enumerate(columns)
    }
    return with_columns_no_pushdown(fields_df, **column_exprs).drop(
        "fields", "width", "positions"
    )


def _unquote_expr(field: str) -> str:
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
                    WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
                    ELSE {field} END"""
