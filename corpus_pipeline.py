"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema; the
last returns the position of each document chunk in the packed sequences. See the operators in
``citeweave.llm`` for how nulls, empty texts and duplicate rows are handled.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave import cli
from citeweave.llm import near_dedup, quality_rules, repeats, secret_scan
from citeweave.llm.queries import build_packing_layout, read_table
from citeweave.llm.tables import write_scratch_table
from citeweave.sources.storage import is_complete, release, scratch_scope, write_table

# Approximate minimum size of 50 words, so that any longer repeated passage is detected.
REPEAT_BYTES = 200


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return quality_rules.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once across the remaining documents."""
    return repeats.strip_repeated_substrings(docs, REPEAT_BYTES)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, except example values that appear in many sources."""
    return secret_scan.mask_secrets(docs, secret_scan.find_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output.

    If ``output_dir`` is set, outputs are persisted there by stage name and a rerun resumes after
    the last completed stage. Otherwise they are written to scratch tables.
    """
    docs = read_table(spark, sf_dir)
    resuming = output_dir is not None
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        resuming = resuming and is_complete(spark, path)
        if resuming:
            docs = spark.read.parquet(path)
            continue
        with scratch_scope() as keep:
            result = stage(spark, docs, sf_dir)
            previous_docs, docs = docs, keep(
                write_table(result, path) if output_dir else write_scratch_table(result)
            )
        release(previous_docs)
    return docs


def stage_sizes(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Return the document count and text bytes of the input and of each stage before packing."""
    tables = [("input", read_table(spark, sf_dir))]
    tables += [
        (name, spark.read.parquet(f"{output_dir}/{name}")) for name, _ in STAGES[:-1]
    ]
    sizes = (
        docs.select(
            F.lit(step).alias("step"),
            F.lit(name).alias("stage"),
            F.count("*").alias("n_docs"),
            F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n_bytes"),
        )
        for step, (name, docs) in enumerate(tables)
    )
    return reduce(DataFrame.unionByName, sizes).orderBy("step")


if __name__ == "__main__":
    cli.main(
        parser=cli.build_command_parser([run, stage_sizes], "corpus_pipeline", __doc__)
    )
