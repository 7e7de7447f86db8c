"""Test ingestion of delivered files. All input lines, including malformed ones, are synthetic."""

import itertools
from collections import Counter

from citeweave import cli
from citeweave.jobs import ingest
from citeweave.sources.catalog import SCHEMAS
from citeweave.sources.delivery import parse_papers
from citeweave.sources.storage import create_small_table
from tests.support import collect_sorted


def write_files(folder, **files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.txt").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(folder)


def parse_csv_fields(line: str) -> list[str] | None:
    """Parse a CSV line with a reference state machine, returning None for malformed quoting."""
    fields, state = [""], "start"
    for char in line:
        if state == "escaped":
            fields[-1] += char if char in '"\\' else f"\\{char}"
            state = "quoted"
        elif state == "quoted":
            state = {'"': "closed", "\\": "escaped"}.get(char, "quoted")
            fields[-1] += char if state == "quoted" else ""
        elif char == ",":
            fields.append("")
            state = "start"
        elif state == "closed":
            return None
        elif state == "start" and char == '"':
            state = "quoted"
        else:
            fields[-1] += char
            state = "bare"
    return None if state in ("quoted", "escaped") else fields


def test_parser_matches_reference_on_quote_comma_and_backslash_combinations(spark):
    sequences = (itertools.product('",\\a', repeat=length) for length in range(8))
    lines = [("f", "1,2000," + "".join(chars)) for chars in itertools.chain(*sequences)]
    parsed_df = parse_papers(create_small_table(spark, lines, SCHEMAS["paper_lines"]))
    for row in parsed_df.toArrow().to_pylist():
        fields = parse_csv_fields(row["line_text"])
        assert row["outcome"] == ("ok" if fields else "bad_quotes"), row
        if fields:
            expected = [field or None for field in (fields + [""] * 3)[2:6]]
            assert [
                row["title"],
                row["authors"],
                row["journal"],
                row["abstract"],
            ] == expected


def test_large_quoted_field_is_not_truncated(spark):
    line = '1,2000,t,a,j,"' + r"say \"a, b\" " * 100_000 + '"'
    parsed_df = parse_papers(
        create_small_table(spark, [("f", line)], SCHEMAS["paper_lines"])
    )
    assert parsed_df.first().abstract == 'say "a, b" ' * 100_000


def test_malformed_and_superseded_papers_are_quarantined_with_file_name(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path / "in",
        first=["1,1999,short", "", "2,2000,twice", 'x,"open'],
        second=["1,1999,the longer one", "id,year", "2,2000,twice"],
    )
    papers_df = ingest.ingest_papers(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted(papers_df.select("paper_id", "title")) == [
        (1, "the longer one"),
        (2, "twice"),
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out/quarantine/paper_lines"))
    ) == [
        ("first.txt", "1,1999,short", "superseded"),
        ("first.txt", "2,2000,twice", "superseded"),
        ("first.txt", 'x,"open', "bad_quotes"),
        ("second.txt", "id,year", "bad_id"),
    ]


def test_rerun_overwrites_partial_output(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", pairs=["1 2 1", "1 2"])
    partial_file = tmp_path / "out/labeled_pairs/part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_bytes(b"cut off")
    for _ in range(2):
        pairs_df = ingest.ingest_pairs(spark, input_dir, str(tmp_path / "out"))
        assert collect_sorted(pairs_df) == [(1, 2, 1, "1 2")]


def test_check_delivery_cli(spark, tmp_path, capsys):
    cli.main(
        [
            "check-delivery",
            *("--paper-dir", write_files(tmp_path / "papers", a=["1", "2", "2,2001"])),
            *(
                "--pair-dir",
                write_files(tmp_path / "pairs", a=["1 2 1", "1 1 0", "1 3 0", "1 2"]),
            ),
            *(
                "--citation-dir",
                write_files(tmp_path / "citations", a=["# c", "2\t1", ""]),
            ),
            *("--save-as", str(tmp_path / "report")),
        ]
    )
    assert "unknown_paper" in capsys.readouterr().out
    report = collect_sorted(spark.read.parquet(str(tmp_path / "report")))
    line_counts = Counter(kind for kind, _, count in report for _ in range(count))
    assert line_counts == {"papers": 3, "pairs": 4, "citations": 3}


def test_load_delivery_reports_every_file_with_mixed_line_endings(spark, tmp_path):
    input_dirs = (
        write_files(
            tmp_path / "p",
            **{"a +%": ["1,1999,é\r", "\r"], "b": ['1,1999,"long"', "x"]},
        ),
        write_files(tmp_path / "l", crlf=["1 2 1\r", "1 2\r"], lf=["1 2 1"]),
        write_files(tmp_path / "c", crlf=["# note\r", "2\t1\r"], lf=["2 1"]),
    )
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert collect_sorted(ingest.load_delivery(spark, *input_dirs, output_dir)) == [
            ("citations", "crlf.txt", 2, 1, 0, 1, 3),
            ("citations", "lf.txt", 1, 0, 1, 0, 0),
            ("pairs", "crlf.txt", 2, 0, 1, 1, 5),
            ("pairs", "lf.txt", 1, 0, 0, 1, 5),
            ("papers", "a +%.txt", 2, 1, 0, 1, 8),
            ("papers", "b.txt", 2, 0, 1, 1, 13),
        ]
    expected = {
        "papers": [(1, 1999, "long", None, None, None)],
        "labeled_pairs": [(1, 2, 1, "1 2")] * 2,
        "citations": [(2, 1, 1)],
        "quarantine/paper_lines": [
            ("a +%.txt", "1,1999,é", "superseded"),
            ("b.txt", "x", "bad_id"),
        ],
    }
    assert {
        name: collect_sorted(spark.read.parquet(f"{output_dir}/{name}"))
        for name in expected
    } == expected
