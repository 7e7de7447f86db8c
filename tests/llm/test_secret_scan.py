"""Tests for secret detection, classification by owner count, and masking. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter

from citeweave.llm import queries, secret_scan
from tests.llm.corpus import (
    write_documents,
    documents,
    make_edge_case_rows,
    collect_dicts,
)
from tests.support import collect_sorted

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Maps each finding kind to (regex, capture group to measure, minimum length).
BASELINE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
OWN, COPIED = (hashlib.sha1(seed).hexdigest() for seed in (b"own", b"copied"))
OPAQUE = "mk_9fQz7LpW2xVb8RtY4nHs6JdK1c"
SHARED_OPAQUE = "mk_3TgU5wEo8iPa1SdF7hJk2LzX9v"


def find_baseline_spans(text: str | None) -> list[str]:
    matches = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASELINE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in matches]


def test_baseline_findings_match_brute_force(spark, tmp_path):
    fragments = [
        "token",
        "API_key",
        "Passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é😀",
        "abc",
        "AKIA",
    ]
    fragments += ["token=", "Q7" * 4, "0f" * 6, OWN]
    rng = random.Random(0)
    rows = [(100 + n, "".join(rng.choices(fragments, k=40)), None) for n in range(300)]
    rows += make_edge_case_rows() + rows[:1] + [(99, "token=token: abcdefg", None)]
    rows += [(None, f"é secret={OWN} " * 3000, None)]
    report_df = queries.secret_report(spark, write_documents(spark, tmp_path, rows))
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()

    expected = Counter()
    for doc_id, text, _ in rows:
        spans = find_baseline_spans(text)
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in BASELINE_RULES
        )
        expected[
            doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()
        ] += 1
    actual = collect_sorted(report_df)
    assert Counter(row[:5] for row in actual) == expected
    for row in actual:
        baseline_spans = ",".join(
            span for span in row[5].split(",") if not span.startswith("opaque")
        )
        assert hashlib.sha256(baseline_spans.encode()).hexdigest() == row[4]


def test_owner_count_distinguishes_example_from_live_credentials(spark, as_if_huge):
    rows = [
        (n, f"see token = '{COPIED}' or {SHARED_OPAQUE}", f"o{n % 7}")
        for n in range(150)
    ]
    rows += [(200 + n, f"é😀 token = '{OWN}', {OPAQUE}.", "acme") for n in range(5)]
    rows += [
        (300, "password: changeme", None),
        (300, "password: changeme", None),
    ] + make_edge_case_rows()
    docs_df = documents(spark, rows)
    findings_df = secret_scan.find_secrets(docs_df)
    assert set(
        collect_sorted(
            findings_df.select("kind", "n_owners", "n_repositories", "verdict")
        )
    ) == {
        ("assign", 7, 150, "example"),
        ("hex", 7, 150, "example"),
        ("assign", 1, 5, "live"),
        ("hex", 1, 5, "live"),
        ("opaque", 1, 5, "live"),
        ("assign", 1, 1, "unclear"),
    }

    masked_df = secret_scan.mask_secrets(docs_df, findings_df)
    assert masked_df.dtypes == docs_df.dtypes
    secret_pattern = re.compile(f"{OWN}|{OPAQUE}|changeme")
    expected = Counter(
        (row[0], row[1] and secret_pattern.sub("<SECRET>", row[1])) for row in rows
    )
    assert (
        Counter((row["doc_id"], row["text"]) for row in collect_dicts(masked_df))
        == expected
    )


def test_empty_table(spark, tmp_path):
    assert (
        queries.secret_report(spark, write_documents(spark, tmp_path, [])).count() == 0
    )
