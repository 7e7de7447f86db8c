"""Detect credentials and classify them as examples or live secrets by their number of owners.

A value published by many unrelated owners was copied from documentation. A random-looking value
with a single owner is likely live, no matter how many repositories contain it. The scan therefore
counts distinct owners and repositories per SHA-256 fingerprint across the corpus. Raw values are
never shuffled or stored, and only native Spark expressions are used.

Null or empty texts have no findings. A null owner or repository counts as one distinct value.
Duplicate rows get the same findings and do not affect the counts. Other columns are ignored
regardless of their names, and empty input produces an empty result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.llm.spans import joined, merge_spans, slice_outside_spans
from citeweave.llm.tables import (
    row_key,
    write_scratch_table,
    unwrap_with_text,
    wrap_in_doc_struct,
)
from citeweave.operators.skew import lookup

# Regex for each kind of finding. Findings with the same start offset are listed in this order.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "opaque": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}={0,2}",
}
# These kinds are always reported. "opaque" matches any long identifier, so it is reported only
# when classified as live.
BASE_KINDS = ("assign", "access", "hex")
MIN_VALUE_LENGTH = 6
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|xxxx|123456|abcdef"
)


def find_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    min_example_owners: int = 3,
) -> DataFrame:
    """Return one row per finding: ``kind``, offsets, owner and repository counts, and ``verdict``.

    ``start`` and ``end`` are code point offsets of the full match; ``value_start`` and
    ``value_end`` are byte offsets of the credential. The verdict is ``example`` for values with at
    least ``min_example_owners`` owners, ``live`` for random-looking values with a single owner,
    and ``unclear`` otherwise.
    """
    matches = write_scratch_table(_matches(docs, owner_col, repository_col))
    fingerprint_counts = write_scratch_table(
        matches.filter(F.col("fingerprint").isNotNull())
        .select("fingerprint", "owner", "repository")
        .distinct()
        .groupBy("fingerprint", "owner")
        .count()
        .groupBy("fingerprint")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    verdict = (
        F.when(F.col("n_owners") >= min_example_owners, "example")
        .when((F.col("n_owners") == 1) & F.col("looks_random"), "live")
        .otherwise("unclear")
    )
    return (
        lookup(
            _compute_match_offsets(matches),
            fingerprint_counts,
            ["fingerprint"],
            keys_from=matches,
        )
        .select("row.doc_id", "*", verdict.alias("verdict"))
        .filter(F.col("kind").isin(*BASE_KINDS) | (F.col("verdict") == "live"))
    )


def collect_findings_per_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``findings`` array for each row, sorted by start offset and kind."""
    kind_order = F.array_position(F.lit(list(PATTERNS)), F.col("kind")).alias("order")
    finding = F.struct("start", kind_order, "kind", "end", "verdict")
    findings_by_row = findings.groupBy("row").agg(
        F.sort_array(F.collect_list(finding)).alias("findings")
    )
    docs_with_findings = docs.select("doc_id", row_key()).join(
        findings_by_row, "row", "left"
    )
    return docs_with_findings.select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def mask_secrets(
    docs: DataFrame,
    findings: DataFrame,
    verdicts: Sequence[str] = ("live", "unclear"),
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each credential in ``docs`` whose verdict is in ``verdicts`` with ``mask``."""
    to_mask = findings.filter(F.col("verdict").isin(*verdicts))
    spans = merge_spans(
        to_mask.selectExpr("row", "value_start AS start", "value_end AS end")
    )
    masked = joined(
        slice_outside_spans(F.col("doc.text").cast("binary"), F.col("spans")), mask
    )
    docs_with_spans = wrap_in_doc_struct(docs, row_key()).join(spans, "row", "left")
    return unwrap_with_text(
        docs_with_spans, F.when(F.col("spans").isNotNull(), masked.cast("string"))
    )


def _matches(docs: DataFrame, owner_col: str, repository_col: str) -> DataFrame:
    """Return all matches with the size of the preceding gap. Non-candidates have no fingerprint."""
    text = F.col("text")

    def extract_matches(kind: str) -> Column:
        kind_matches = F.zip_with(
            F.split(text, PATTERNS[kind]),
            F.regexp_extract_all(text, F.lit(PATTERNS[kind]), 0),
            lambda gap, match: F.struct(
                F.lit(kind).alias("kind"),
                F.length(gap).alias("gap_chars"),
                F.octet_length(gap).alias("gap_bytes"),
                match.alias("match"),
            ),
        )
        return F.when(text.rlike(PATTERNS[kind]), kind_matches).otherwise(F.array())

    matches = docs.select(
        row_key(),
        F.col(owner_col).alias("owner"),
        F.col(repository_col).alias("repository"),
        text,
    ).select(
        "row",
        "owner",
        "repository",
        F.posexplode(F.concat(*map(extract_matches, PATTERNS))),
    )
    kind = F.col("kind")
    match = F.col("match")
    value = F.col("value")
    assigned_value = F.regexp_extract(match, PATTERNS["assign"], 2)
    is_duplicate = (kind == "opaque") & value.rlike(
        f"^({PATTERNS['access']}|{PATTERNS['hex']})$"
    )
    is_candidate = (F.length(value) >= MIN_VALUE_LENGTH) & ~is_duplicate
    return (
        matches.select("row", "owner", "repository", "pos", "col.*")
        .filter(match.isNotNull())
        .withColumn("value", F.when(kind == "assign", assigned_value).otherwise(match))
        .withColumns(
            {
                "size": F.length(match),
                "value_size": F.length(value),
                "fingerprint": F.when(is_candidate, F.unhex(F.sha2(value, 256))),
                "looks_random": _looks_random(value),
            }
        )
        .drop("match", "value")
    )


def _compute_match_offsets(matches: DataFrame) -> DataFrame:
    """Compute candidate offsets as running sums of gap and match sizes. Matches are pure ASCII."""
    running_window = Window.partitionBy("row", "kind").orderBy("pos")
    end = F.sum(F.col("gap_chars") + F.col("size")).over(running_window).cast("int")
    value_end = (
        F.sum(F.col("gap_bytes") + F.col("size")).over(running_window).cast("int")
    )
    distinct_matches = matches.drop("owner", "repository").distinct()
    with_offsets = distinct_matches.select(
        "row",
        "kind",
        (end - F.col("size")).alias("start"),
        end.alias("end"),
        (value_end - F.col("value_size")).alias("value_start"),
        value_end.alias("value_end"),
        "fingerprint",
        "looks_random",
    )
    return with_offsets.filter(F.col("fingerprint").isNotNull())


def _looks_random(value: Column) -> Column:
    """Check for varied characters with frequent digit/letter/case transitions and no placeholder."""
    n_transitions = F.regexp_count(
        value, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])")
    )
    n_distinct_chars = F.size(F.array_distinct(F.split(value, "")))
    is_varied = n_distinct_chars >= F.least(F.length(value) / 2, F.lit(10))
    is_mixed = value.rlike("[0-9]") & (n_transitions * 6 >= F.length(value))
    return is_mixed & is_varied & ~value.rlike(PLACEHOLDER_PATTERN)
