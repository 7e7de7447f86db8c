"""Small test corpora. All texts, hosts and credentials are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.sources.storage import create_small_table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "an ber ción de é for gu hol in ka lé mo nü or pa qui ß ta ul ve".split()
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row doc spans kept start end ids length offset rank hash group range shard slot domain score"
    " n_words halves digest node copies core kind match value count new_text sequence_id"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic pseudo-random text with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + sep for sep in separators
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, "a.example"),
        (2, "", "a.example"),
        (3, " \t\n\x0b\x0c\r ", None),
        (None, generate_text(4, 90), "b.example"),
        (None, None, None),
        (5, generate_text(5, 120), "b.example"),
        (5, generate_text(5, 120), "b.example"),
        (6, generate_text(6, 70), "a.example"),
        (6, generate_text(7, 80), "c.example"),
        (-8, "Ünï ÇODE 😀\xa0x\x00y it's  <|endoftext|>\r\n\n 12 345  ", "c.example"),
        (2**62, generate_text(9, 30_000), "c.example"),
        (10, "one", "a.example"),
        (11, "ONE", "a.example"),
        (12, "to be " * 300, "b.example"),
        (13, "x" * 3000, "b.example"),
    ]


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text, source), with extra columns to test name collisions."""
    df = create_small_table(spark, rows, DOCUMENT_SCHEMA)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_documents(spark, data_dir, rows: list[tuple]) -> str:
    """Write ``rows`` as the ``documents`` table in ``data_dir`` and return the directory path."""
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def lowercase_words(text: str | None) -> list[str]:
    """Split ``text`` into words, lowercasing ASCII letters only."""
    return WORD_PATTERN.findall((text or "").encode().lower().decode())
