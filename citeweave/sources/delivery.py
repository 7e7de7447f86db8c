"""Readers and parsers for a delivery: directories of raw paper, pair and citation text files.

Files are read line by line and each line is then parsed against its schema, so a malformed line
does not affect the others and can be quarantined verbatim. The parsers add an ``outcome`` column,
which is ``'ok'`` or the reason the line yielded no record.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.sources.catalog import read_table

# These outcomes are not errors, so their lines are skipped rather than quarantined.
SKIPPED_OUTCOMES = ["blank", "comment"]

# Column order for each record type. Missing fields become null and extra fields are dropped.
PAPER_COLUMNS = ["paper_id", "pub_year", "title", "authors", "journal", "abstract"]
PAIR_COLUMNS = ["src_id", "dst_id", "label"]
CITATION_COLUMNS = ["src_id", "dst_id"]

# The data type of each numeric field, and the regex its raw value must match to be cast.
_NUMBER_FORMATS = {
    "paper_id": ("bigint", "[0-9]{1,18}"),
    "src_id": ("bigint", "[0-9]{1,18}"),
    "dst_id": ("bigint", "[0-9]{1,18}"),
    "pub_year": ("int", "[0-9]{1,4}"),
    "label": ("int", "[01]"),
}

# A quoted or unquoted CSV field. Possessive quantifiers avoid a regex stack overflow on long fields.
_CSV_FIELD_PATTERN = r'(?s:"(?:[^"\\]++|\\.)*+"|(?!")[^,]*+)'


def read_lines(spark: SparkSession, path: str, crlf: bool = False) -> DataFrame:
    """Read the text files in ``path`` as rows of ``file_name`` and ``line_text``.

    Lines are split on line feeds. With ``crlf``, a trailing carriage return is also stripped.
    """
    lines = spark.read.text(path, lineSep="\n")
    if "file_name" in lines.columns:
        # Without an explicit schema, Spark would infer the partition value 007 as the number 7.
        lines = spark.read.schema("value string, file_name string").text(
            path, lineSep="\n"
        )
        file_name = F.expr("coalesce(file_name, '')")
    else:
        file_name = F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    text = F.regexp_replace("value", r"\r\z", "") if crlf else F.col("value")
    return lines.select(file_name.alias("file_name"), text.alias("line_text"))


def export_lines(
    spark: SparkSession, data_dir: str, table: str, output_dir: str
) -> str:
    """Export a catalog table of raw lines as text files and return their directory."""
    return write_lines(read_table(spark, data_dir, table), f"{output_dir}/{table}")


def write_lines(lines: DataFrame, path: str) -> str:
    """Write ``line_text`` to ``path``, partitioned by ``file_name``, and return ``path``.

    Each file becomes a directory of part files, so large files are written and read in parallel.
    """
    lines.write.mode("overwrite").partitionBy("file_name").text(path, lineSep="\n")
    return path


def parse_papers(lines: DataFrame) -> DataFrame:
    """Parse headerless CSV lines. In quoted fields, a backslash escapes a quote or a backslash.

    Spark's CSV reader tolerates unclosed quotes and text after a closing quote. Here the matched
    fields must cover the entire line; otherwise its outcome is ``'bad_quotes'``.
    """
    terminated_line = F.concat("line_text", F.lit(","))
    raw_fields = F.regexp_extract_all(
        terminated_line, F.lit(rf"\G({_CSV_FIELD_PATTERN}),")
    )

    def unquote(field: Column) -> Column:
        unescaped = F.regexp_replace(
            F.substring(field, 2, F.length(field) - 2), r'\\(["\\])', "$1"
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    outcome_expr = """CASE WHEN line_text = '' THEN 'blank' WHEN NOT whole THEN 'bad_quotes'
                      WHEN paper_id IS NULL THEN 'bad_id' ELSE 'ok' END"""
    split_df = _add_columns_without_pushdown(lines, {"fields": raw_fields}).withColumns(
        {
            "whole": F.array_join("fields", ",") == F.col("line_text"),
            "fields": F.transform("fields", unquote),
        }
    )
    return _cast_fields(split_df, PAPER_COLUMNS, outcome_expr).drop("whole")


def extract_leading_id() -> Column:
    """Extract the leading integer of a paper line, which is its ``paper_id`` if the line is valid."""
    return F.regexp_extract("line_text", r'\A"?([0-9]+)', 1).try_cast("bigint")


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Parse lines of citing id, cited id and label, delimited by single spaces."""
    outcome_expr = """CASE WHEN line_text = '' THEN 'blank'
                      WHEN src_id IS NULL OR dst_id IS NULL THEN 'bad_id'
                      WHEN label IS NULL THEN 'bad_label' ELSE 'ok' END"""
    return _cast_fields(
        lines.withColumn("fields", F.split("line_text", " ")),
        PAIR_COLUMNS,
        outcome_expr,
    )


def parse_citations(lines: DataFrame) -> DataFrame:
    """Parse tab-delimited lines of citing id and cited id. Lines starting with ``#`` are comments."""
    outcome_expr = """CASE WHEN line_text = '' THEN 'blank' WHEN line_text LIKE '#%' THEN 'comment'
                      WHEN src_id IS NULL OR dst_id IS NULL THEN 'bad_id' ELSE 'ok' END"""
    return _cast_fields(
        lines.withColumn("fields", F.split("line_text", "\t")),
        CITATION_COLUMNS,
        outcome_expr,
    )


def _cast_fields(lines: DataFrame, columns: list[str], outcome_expr: str) -> DataFrame:
    """Expand the ``fields`` array into named, typed columns. Empty or malformed values become null."""

    def parse_field(index: int, name: str) -> Column:
        text = F.get("fields", index)
        if name not in _NUMBER_FORMATS:
            return F.when(text != "", text)
        data_type, pattern = _NUMBER_FORMATS[name]
        return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))

    typed_cols = {name: parse_field(index, name) for index, name in enumerate(columns)}
    return (
        _add_columns_without_pushdown(lines, typed_cols)
        .withColumn("outcome", F.expr(outcome_expr))
        .drop("fields")
    )


def _add_columns_without_pushdown(
    lines: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Add columns through a generator so that predicate pushdown does not parse each line again."""
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return lines.select("*", F.inline(F.array(record)))
