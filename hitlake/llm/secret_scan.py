"""Incremental secret scanning across all file versions, deduplicated by content.

Each text is identified by its SHA-256 hash, and each rule by a digest of its definition. A ledger records which rule
versions have been applied to each blob, along with their findings. A scan processes only the (blob, rule version)
pairs missing from the ledger, then joins the ledger back to all paths and versions. Only built-in Spark functions are
used.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    col,
    collect_set,
    concat,
    element_at,
    expr,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from hitlake.llm.frames import key_columns
from hitlake.storage.folder import HadoopFolder, escape_glob
from hitlake.storage.scratch import materialized, temporary_folder


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match is discarded if its capture ``group`` is shorter than
    ``min_length`` characters, but a finding always spans the full match. ``keyword`` is a literal that every match
    contains, used as a prefilter to skip the regex on texts without it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    keyword: str = ""

    @property
    def version(self) -> str:
        """Return an identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", keyword="AKIA"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus PEM private key headers, JSON web tokens, bearer tokens and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----",
        keyword="-----BEGIN ",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*", keyword=".eyJ"
    ),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}=*", keyword="Bearer "),
    SecretRule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", keyword="://"),
)

_LEDGER_SCHEMA = "blob_id binary, rule_versions array<string>, findings array<struct<rule_version: string, start: long, end: long>>"


class SecretLedger:
    """An append-only Parquet table of findings from previous scans. Stores offsets, never the secrets themselves.

    Each row holds the complete result for its blob and rule versions, so interrupted or concurrent scans can leave
    work unfinished or duplicated, but cannot produce incorrect results.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = HadoopFolder(spark, location)
        self._folder.make("")

    def entries(self) -> DataFrame:
        """Return one row per blob per scan, with ``blob_id``, the applied ``rule_versions`` and their ``findings``."""
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            escape_glob(self._folder.uri)
        )

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str],
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Scan the ``text`` column and return ``keys`` (e.g. path and commit), ``blob_id`` and ``findings`` per row.

        Findings are structs of ``kind``, ``start`` and ``end``, ordered by start and then by rule. Offsets are
        zero-based code point positions with an exclusive end. Null text is treated as empty, and there is no length
        limit. Keys may be null or duplicated; every input row produces one output row. Empty input returns an empty
        result, and extra columns are ignored. A key whose name collides with an output column is prefixed with
        ``key_``.
        """
        rules = list(dict.fromkeys(rules))
        if not rules:
            raise ValueError("a scan needs at least one rule")
        texts = versions.select(
            struct(*keys).alias("place"), expr("coalesce(string(text), '') AS text")
        )
        texts = texts.withColumn("blob_id", unhex(sha2("text", 256)))
        with temporary_folder(self._spark, "secret-scan") as folder:
            blob_refs = materialized(texts.drop("text"), folder)
            pending = materialized(self._unseen(blob_refs, rules), folder)
            if not pending.isEmpty():
                blobs_to_scan = texts.withColumn("place", xxhash64("place")).join(
                    pending, ["blob_id", "place"]
                )
                _scan_blobs(blobs_to_scan, rules).write.mode("append").parquet(
                    self._folder.uri
                )
            joined = blob_refs.join(
                materialized(self._findings(rules), folder), "blob_id", "left"
            )
            results = materialized(joined)
        result_cols = expr("lower(hex(blob_id)) AS blob_id"), expr(
            "coalesce(findings, array()) AS findings"
        )
        return results.select(
            *key_columns("place", keys, ["blob_id", "findings"]), *result_cols
        )

    def _unseen(self, blob_refs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return blobs with unapplied ``rule_versions``, each with the key hash (``place``) of one source row."""
        blobs = blob_refs.groupBy("blob_id").agg(
            F.min(xxhash64("place")).alias("place")
        )
        scanned = (
            self.entries()
            .groupBy("blob_id")
            .agg(flatten(collect_set("rule_versions")).alias("seen"))
        )
        missing = array_except(
            lit([rule.version for rule in rules]), expr("coalesce(seen, array())")
        )
        pending = blobs.join(scanned, "blob_id", "left").select(
            "blob_id", "place", missing.alias("rule_versions")
        )
        return pending.filter("size(rule_versions) > 0")

    def _findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the sorted findings per blob for the given rule versions, omitting blobs with no findings."""
        rule_index = array_position(
            lit([rule.version for rule in rules]), col("rule_version")
        ).cast("int")
        spans = (
            self.entries()
            .select("blob_id", inline("findings"))
            .withColumn("rule", rule_index)
            .filter("rule > 0")
        )
        kinds = lit([rule.kind for rule in rules])

        def to_finding(span: Column) -> Column:
            return struct(
                element_at(kinds, span.rule).alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            )

        sorted_spans = sort_array(collect_set(struct("start", "rule", "end")))
        return spans.groupBy("blob_id").agg(
            transform(sorted_spans, to_finding).alias("findings")
        )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply the rules to ``blobs(blob_id, text, rule_versions)`` and return ledger rows.

    Spark's regex functions return matches but not their offsets, so each end offset is computed as a running sum of
    the match lengths and the gaps between matches.
    """
    extracted = blobs.select(
        "*",
        *(_extract_matches(rule).alias(f"matches{i}") for i, rule in enumerate(rules)),
    )
    lengths = concat(
        *(_match_lengths(rule, col(f"matches{i}")) for i, rule in enumerate(rules))
    )
    with_lengths = extracted.select(
        "blob_id", "rule_versions", lengths.alias("lengths")
    ).dropDuplicates(["blob_id"])
    matches = with_lengths.select(
        "blob_id", "rule_versions", posexplode_outer("lengths").alias("number", "match")
    )
    running_window = Window.partitionBy("blob_id", "match.rule_version").orderBy(
        "number"
    )
    with_offsets = matches.withColumn(
        "end", F.sum(expr("match.gap + match.length")).over(running_window)
    )
    finding_sql = "IF(match.counts, struct(match.rule_version, `end` - match.length AS start, `end`), NULL)"
    return with_offsets.groupBy("blob_id", "rule_versions").agg(
        expr(f"collect_list({finding_sql}) AS findings")
    )


def _extract_matches(rule: SecretRule) -> Column:
    should_scan = array_contains("rule_versions", rule.version) & col("text").contains(
        rule.keyword
    )
    return when(should_scan, regexp_extract_all("text", lit(rule.pattern), 0))


def _match_lengths(rule: SecretRule, matches: Column) -> Column:
    """Return each match's ``length``, the preceding ``gap`` length, and whether it meets the minimum (``counts``)."""
    values = (
        regexp_extract_all("text", lit(rule.pattern), rule.group)
        if rule.group
        else matches
    )
    gaps = F.slice(split("text", rule.pattern, size(matches) + 1), 1, size(matches))

    def compute_lengths(parts: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            length(parts.gap).alias("gap"),
            length(parts.whole).alias("length"),
            (length(parts.value) >= rule.min_length).alias("counts"),
        )

    parts = arrays_zip(gaps.alias("gap"), matches.alias("whole"), values.alias("value"))
    return when(size(matches) > 0, transform(parts, compute_lengths)).otherwise(array())
