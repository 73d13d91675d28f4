"""Incremental secret scanning backed by a ledger of completed scans, using only Spark SQL.

Each document version is content-addressed by the SHA-256 of its text, and each rule by a hash of
its definition. The ledger records the rule versions applied to each blob and their findings.
A run scans only the missing (blob, rule) pairs, commits the results, and joins the findings back
to all rows. Duplicates and unchanged versions are therefore scanned once, and adding a rule does
not rerun existing ones. The ledger stores offsets, never the secret values.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from reelmart.llm.arrays import let, replace_spans, cumulative_sums, span
from reelmart.llm.corpus import nest_original_row, replace_text
from reelmart.operators.joins import star_join
from reelmart.operators.sieve import apply_bloom_filter
from reelmart.operators.sizing import limit_partitions, is_broadcastable
from reelmart.schema import unique_column_name
from reelmart.sources.scratch import materialize, resolve_output_dir
from reelmart.sources.snapshots import SnapshotTable

_FINDINGS_SCHEMA = (
    "array<struct<rule_version: string, start: int, value_start: int, end: int>>"
)
_LEDGER_SCHEMA = (
    f"blob_id string, rule_versions array<string>, findings {_FINDINGS_SCHEMA}"
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost non-overlapping Java regex matches.

    ``value_group`` captures the secret value and must end where the match ends. Matches with a
    value shorter than ``min_length`` are dropped. ``clues`` is an optional substring prefilter:
    a text containing none of them is assumed not to match.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    clues: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever any field does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=8,
        clues=(":", "="),
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", clues=("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Additional published formats: PEM keys, JSON web tokens, prefixed tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"(?s)-----BEGIN [A-Z ]*PRIVATE KEY-----(?:.{0,16384}?-----END [A-Z ]*PRIVATE KEY-----)?",
        clues=("-----BEGIN",),
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", clues=(".eyJ",)
    ),
    SecretRule(
        "prefixed_token",
        r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|[sr]k_live_[A-Za-z0-9]{16,}|xox[abprs]-[\w-]{16,})",
        clues=("_", "xox"),
    ),
    SecretRule(
        "url_password",
        r"://[^\s/:@]+:([^\s/@\[\]]+)(?=@)",
        value_group=1,
        clues=("://",),
    ),
)


def open_ledger(spark: SparkSession, path: str | None = None) -> SnapshotTable:
    """Open or create the ledger at ``path``. If no path is given, create a new ledger."""
    return SnapshotTable(
        spark, resolve_output_dir(spark, path), StructType.fromDDL(_LEDGER_SCHEMA)
    )


def with_secrets(
    docs: DataFrame, ledger: SnapshotTable, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Update the ledger and add ``blob_id`` and ``secrets`` to each row.

    Other columns, such as a path and a revision, pass through to identify where a text occurs.
    Each secret has a ``kind``, the ``start`` and exclusive ``end`` of its match in code points, and
    the ``value_start`` offset of the credential itself. Secrets are sorted by start, then by rule
    order; matches from different rules may overlap. Texts are scanned in full, and null is treated
    as empty. All rows are preserved, including duplicates. Existing ``blob_id`` and ``secrets``
    columns are replaced.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    rows = docs.withColumn("blob_id", sha2(text, 256)).drop("secrets")
    _scan_new_blobs(rows.select("blob_id", text.alias("text")), ledger, rules)
    blob_secrets = materialize(
        limit_partitions(_get_current_secrets(ledger.read(), rules))
    )
    empty_array = array().cast(blob_secrets.schema["secrets"].dataType)
    joined = star_join(rows, {"blob_id": blob_secrets}, optional=["blob_id"])
    return joined.withColumn("secrets", coalesce("secrets", empty_array))


def redact_secrets(
    docs: DataFrame,
    ledger: SnapshotTable,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret value with ``mask`` and update ``n_chars``, preserving all rows.

    Overlapping secrets share one mask. Texts without secrets, including nulls, are unchanged.
    """
    spans_col = unique_column_name(docs, "values")
    spans = transform(
        "secrets", lambda secret: span(secret["value_start"], secret["end"])
    )
    scanned = with_secrets(nest_original_row(docs), ledger, rules).select(
        "original.*", spans.alias(spans_col)
    )
    return replace_text(scanned, replace_spans(col("text"), col(spans_col), mask)).drop(
        spans_col
    )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<string>")


def _scan_new_blobs(
    blobs: DataFrame, ledger: SnapshotTable, rules: Sequence[SecretRule]
) -> None:
    # A blob has one ledger row for each run that applied new rules to it.
    applied_versions = flatten(collect_list("rule_versions")).alias("met")
    pending_versions = coalesce(
        array_except(_rule_versions(rules), "met"), _rule_versions(rules)
    )
    pending = materialize(
        blobs.select("blob_id")
        .distinct()
        .join(ledger.read().groupBy("blob_id").agg(applied_versions), "blob_id", "left")
        .select("blob_id", pending_versions.alias("rule_versions"))
        .filter(size("rule_versions") > 0)
    )
    if pending.isEmpty():
        return
    if is_broadcastable(pending):
        texts = blobs.join(broadcast(pending), "blob_id").dropDuplicates(["blob_id"])
    else:
        # After the first run most texts are already scanned, so filter them out before the shuffle.
        candidates = (
            apply_bloom_filter(blobs, pending.select("blob_id"))
            if ledger.version
            else blobs
        )
        texts = candidates.dropDuplicates(["blob_id"]).join(pending, "blob_id")
    findings_per_rule = (
        when(
            array_contains("rule_versions", rule.version),
            _find_rule_matches(col("text"), rule),
        )
        for rule in rules
    )
    findings = flatten(
        F.filter(array(*findings_per_rule), lambda matches: matches.isNotNull())
    )
    scanned = texts.select("blob_id", "rule_versions", findings.alias("findings"))
    ledger.append(scanned, ledger.shards_of(scanned))


def _find_rule_matches(text: Column, rule: SecretRule) -> Column:
    """Return the rule's findings, or null. Offsets are cumulative sums of match and gap lengths."""

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda string: F.length(string))

    def get_group_lengths(group: int) -> Column:
        return get_lengths(regexp_extract_all(text, lit(rule.pattern), group))

    def build_finding(match: Column, value_length: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            match["start"].alias("start"),
            (match["end"] - value_length).alias("value_start"),
            match["end"].alias("end"),
        )

    def locate_findings(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(split(text, rule.pattern)), 1, size(match_lengths)
        )
        ends = cumulative_sums(
            zip_with(gap_lengths, match_lengths, lambda gap, length: gap + length)
        )
        matches = zip_with(
            match_lengths, ends, lambda length, end: span(end - length, end)
        )
        findings = zip_with(matches, get_group_lengths(rule.value_group), build_finding)
        valid_findings = F.filter(
            findings, lambda x: x["end"] - x["value_start"] >= rule.min_length
        )
        return when(size(match_lengths) > 0, valid_findings)

    passes_prefilter = reduce(or_, map(text.contains, rule.clues), lit(not rule.clues))
    return when(passes_prefilter, let(get_group_lengths(0), locate_findings))


def _get_current_secrets(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return sorted findings for each blob that has any, ignoring rule versions not in ``rules``."""
    rank = array_position(_rule_versions(rules), col("rule_version")).cast("int")
    kind = get(lit([rule.kind for rule in rules]).cast("array<string>"), rank - 1)
    secret = struct(kind.alias("kind"), "start", "value_start", "end").alias("secret")
    sorted_findings = sort_array(
        collect_list(struct("start", rank.alias("rank"), secret))
    )
    return (
        ledger.select("blob_id", inline("findings"))
        .filter(rank > 0)
        .groupBy("blob_id")
        .agg(sorted_findings["secret"].alias("secrets"))
    )
