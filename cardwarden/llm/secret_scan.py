"""Detect credentials and distinguish widely copied examples from secrets that belong to one owner.

Uses only built-in Spark SQL functions. Only hashes of the matched values are ever persisted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwarden.functions.sql import literal, aliased_columns, is_in, over
from cardwarden.llm.corpus import DOCUMENT_KEY_EXPR, attach_findings
from cardwarden.llm.steps import stored
from cardwarden.operators.lookup import lookup_join
from cardwarden.scratch import spill


@dataclass(frozen=True)
class Detector:
    """A regex whose leftmost, non-overlapping matches are candidates if `group` has at least `min_length` characters.

    `needles` is an optional substring prefilter: every match contains one, so texts with none skip the regex.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    needles: tuple[str, ...] = ()


# Formats that are always reported: a value assigned to a sensitive name, a cloud access key id, a long hex string.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        needles=(":", "="),
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", needles=("AKIA",)),
    Detector("hex", "[0-9a-f]{24,}"),
)

# Documented token prefixes of well-known services.
_VENDOR_PREFIXES = (
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "rk_live_",
    "AIza",
)

# Formats that are common in documentation. They are reported only if not classified as examples or placeholders.
EXTENDED_DETECTORS = (
    Detector(
        "vendor",
        rf"(?<![\w-])(?:{'|'.join(_VENDOR_PREFIXES)})[\w-]{{16,}}",
        needles=_VENDOR_PREFIXES,
    ),
    Detector(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", needles=("eyJ",)
    ),
    Detector("bearer", r"Bearer\x20++([\w.+/=-]{16,})", group=1, needles=("Bearer ",)),
    Detector(
        "login",
        r"(?<=://)[^\s:/@]++:([^\s/@]++)(?=@)",
        group=1,
        min_length=6,
        needles=("://",),
    ),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z\x20]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,}+)-----END [A-Z\x20]{0,20}PRIVATE KEY-----",
        group=1,
        needles=("PRIVATE KEY",),
    ),
)

BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)

_DETECTORS = BASE_DETECTORS + EXTENDED_DETECTORS

# Common placeholders for real credentials.
_PLACEHOLDER = "(?i)example|sample|dummy|changeme|placeholder|redacted|your|password|x{4}|0{8}|12345678"

_IS_LIKELY_SECRET = (
    "length(value) >= 8 AND value RLIKE '[A-Za-z]' AND value RLIKE '[0-9]|[a-z][A-Z]' "
    f"AND size(array_distinct(split(value, ''))) >= 6 AND value NOT RLIKE {literal(_PLACEHOLDER)}"
)


@dataclass(frozen=True)
class OwnershipSettings:
    """The `repository` and `owner` column names, and the thresholds for classifying a value as an example.

    An example has at least `example_owners` owners, or `example_repositories` repositories across multiple owners.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_owners: int = 3
    example_repositories: int = 10


def find_secrets(
    docs: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Add a `secrets` column with each match's `kind`, `start`, `end`, `verdict`, `owners` and `repositories`.

    Offsets cover the full match and are in code points, end-exclusive; the array is sorted by
    start, then kind. The verdict is the first of these that applies to the value across the corpus:

    - `example`: widely copied, according to the thresholds in `ownership`;
    - `placeholder`: short, low in character variety, or containing a word like "changeme";
    - `shared`: found under a few owners;
    - `live`: found under a single owner, in any number of repositories.

    Base kinds are reported regardless of verdict, extended kinds only when shared or live. Each input row
    is returned once, and null text has no secrets. All null owners count as one owner, and an owner's
    null repositories count as one repository. Duplicate rows do not affect the counts.
    """
    docs_with_secrets = attach_findings(
        docs, _find_secrets_by_document(docs, ownership)
    )
    return docs_with_secrets.withColumn("secrets", expr("coalesce(secrets, array())"))


def find_secret_candidates(
    docs: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Return every match with its `value_hash`, `size` and the `gap` since the previous match of its `detector`."""
    match_exprs = ", ".join(map(_matches_expr, _DETECTORS))
    metadata_exprs = (
        f"{DOCUMENT_KEY_EXPR} AS document",
        f"{ownership.repository} AS repository",
        f"{ownership.owner} AS owner",
    )
    scanned = docs.selectExpr(*metadata_exprs, "text").selectExpr(
        "*", f"posexplode(array({match_exprs})) AS (detector, hits)"
    )
    matches = (
        scanned.drop("text")
        .selectExpr("*", "posexplode(hits) AS (number, hit)")
        .selectExpr("*", "hit.*")
    )
    min_length_expr = f"array({', '.join(str(detector.min_length) for detector in _DETECTORS)})[detector]"
    return matches.filter("whole IS NOT NULL").selectExpr(
        "document",
        "repository",
        "owner",
        "detector",
        "number",
        "length(gap) AS gap",
        "length(whole) AS size",
        f"IF(length(value) >= {min_length_expr}, unhex(sha2(value, 256)), NULL) AS value_hash",
        f"{_IS_LIKELY_SECRET} AS looks_live",
    )


def compute_ownership_frequencies(
    matches: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Count the distinct `owners` and `repositories` of each `value_hash` in `matches`, and assign a `verdict`.

    The aggregation runs in three stages, each with a partial aggregate before its shuffle. This limits skew:
    a hot value, such as one found in a third of all documents, is partitioned by repository and then by owner.
    """
    value_cols = ("value_hash", "looks_live")
    by_repository = (
        matches.filter("value_hash IS NOT NULL")
        .select(*value_cols, "owner", "repository")
        .distinct()
    )
    by_owner = by_repository.groupBy(*value_cols, "owner").count()
    counts = by_owner.groupBy(*value_cols).agg(
        *aliased_columns(owners="count(*)", repositories="sum(count)")
    )
    verdict_expr = f"""CASE
        WHEN owners >= {ownership.example_owners} THEN 'example'
        WHEN owners > 1 AND repositories >= {ownership.example_repositories} THEN 'example'
        WHEN NOT looks_live THEN 'placeholder'
        WHEN owners > 1 THEN 'shared'
        ELSE 'live' END"""
    return counts.selectExpr(
        "value_hash", "owners", "repositories", f"{verdict_expr} AS verdict"
    )


def _matches_expr(detector: Detector) -> str:
    """Build SQL that lists each match with its value and preceding text. The last entry holds only the trailing text."""
    pattern = literal(detector.pattern)
    prefilter_expr = (
        " OR ".join(
            f"contains(text, {literal(substring)})" for substring in detector.needles
        )
        or "true"
    )
    array_exprs = (
        f"regexp_extract_all(text, {pattern}, 0), regexp_extract_all(text, {pattern}, {detector.group}), "
        f"split(text, {pattern})"
    )
    entries_expr = f"CAST(arrays_zip({array_exprs}) AS array<struct<whole:string,value:string,gap:string>>)"
    return f"IF(({prefilter_expr}) AND text RLIKE {pattern}, {entries_expr}, NULL)"


@stored
def _find_secrets_by_document(
    docs: DataFrame, ownership: OwnershipSettings
) -> DataFrame:
    matches = spill(find_secret_candidates(docs, ownership))
    distinct_matches = matches.select(
        "document", "detector", "number", "gap", "size", "value_hash"
    ).distinct()
    end_expr = (
        f"int(sum(gap + size) {over(['document', 'detector'], ['number'])}) AS end"
    )
    kind_expr = f"array({', '.join(literal(detector.kind) for detector in _DETECTORS)})[detector] AS kind"
    is_valid = "value_hash IS NOT NULL"
    spans = distinct_matches.selectExpr(
        "document", "detector", "size", "value_hash", kind_expr, end_expr
    ).filter(is_valid)
    classified = lookup_join(
        spans,
        compute_ownership_frequencies(matches, ownership),
        ["value_hash"],
        like=matches.filter(is_valid),
    )
    reported = classified.filter(
        f"{is_in('kind', BASE_KINDS)} OR verdict IN ('shared', 'live')"
    )
    secret_expr = (
        "struct(kind, end - size AS start, end, verdict, owners, repositories)"
    )
    sorted_secrets_expr = f"sort_array(collect_list(struct(end - size, detector, {secret_expr} AS secret))).secret"
    return reported.groupBy("document").agg(
        *aliased_columns(secrets=sorted_secrets_expr)
    )
