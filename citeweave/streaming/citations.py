"""Streaming jobs for citation reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.influence import in_degrees
from citeweave.sources.catalog import PAIR_KEYS, SCHEMAS
from citeweave.sources.static import StaticTable
from citeweave.sources.storage import prefilter_by_keys
from citeweave.sources.versioned import AppendTable, KeyedTable
from citeweave.streaming.feeds import process_available_batches, utc_day

LATE_AFTER_HOURS = 48

DEGREE_SCHEMA = "paper_id bigint, in_degree bigint, gained bigint"
DAILY_SCHEMA = "found_day date, dst_id bigint, reports bigint, citing_papers bigint"
DAILY_REPORT_COUNT_SCHEMA = "day int, dst_id bigint, src_id bigint, reports bigint"


def track_in_degrees(
    reports: DataFrame, citations: DataFrame, output_dir: str
) -> DataFrame:
    """Incrementally maintain each paper's in-degree, seeded from the distinct ``citations``.

    A citation counts once no matter how late a duplicate arrives, so the deduplication state holds
    every pair seen. The baseline citations are persisted on the first run. Each batch shuffles only
    the citations it references and upserts only the papers whose in-degree increased.
    """
    spark = reports.sparkSession
    path = f"{output_dir}/static/citations"
    baseline_table = StaticTable.at(
        spark, path, PAIR_KEYS, lambda: citations.filter("src_id != dst_id")
    )
    degrees_table = KeyedTable(
        spark, f"{output_dir}/in_degrees", DEGREE_SCHEMA, ["paper_id"]
    )
    degrees_table.seed(in_degrees(baseline_table.read()).withColumn("gained", F.lit(0)))

    def update_in_degrees(batch_df: DataFrame, commit_id: int) -> None:
        new_citations = batch_df.join(
            baseline_table.read(wanted=batch_df), PAIR_KEYS, "left_anti"
        )
        previous_degrees = degrees_table.read(
            commit_id - 1, wanted=batch_df.selectExpr("dst_id AS paper_id")
        )
        increments = (
            in_degrees(new_citations)
            .toDF("paper_id", "gain")
            .join(previous_degrees, "paper_id", "left")
            .fillna(0)
        )
        update_exprs = ("in_degree + gain AS in_degree", "gained + gain AS gained")
        degrees_table.upsert(
            increments.selectExpr("paper_id", *update_exprs), commit_id
        )

    reported_pairs = (
        reports.select(PAIR_KEYS).filter("src_id != dst_id").dropDuplicates()
    )
    process_available_batches(reported_pairs, output_dir, update_in_degrees)
    return degrees_table.read()


def count_daily_citations(
    reports: DataFrame, output_dir: str, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Count reports and distinct citing papers per cited paper and UTC discovery date.

    Lateness is based on a report's own ``found_at`` and ``received_at``. A watermark would make it
    depend on other arrivals and would drop late reports instead of quarantining them. Each batch
    appends its daily counts per citation pair, then recomputes only the affected days and papers.
    """
    spark = reports.sparkSession
    daily_counts_table = KeyedTable(
        spark, f"{output_dir}/daily_counts", DAILY_SCHEMA, ["found_day", "dst_id"]
    )
    pair_counts_table = AppendTable(
        spark, f"{output_dir}/sightings", DAILY_REPORT_COUNT_SCHEMA
    )
    quarantine_table = AppendTable(
        spark, f"{output_dir}/set_aside", f"{SCHEMAS['citation_feed']}, reason string"
    )
    reason_expr = f"""CASE WHEN src_id IS NULL OR dst_id IS NULL OR found_at IS NULL THEN 'incomplete'
                      WHEN unix_micros(received_at) - unix_micros(found_at)
                           > {late_after_hours} * 3600 * 1000000L THEN 'late' END AS reason"""

    def update_daily_counts(batch_df: DataFrame, commit_id: int) -> None:
        quarantine_table.append(batch_df.filter("reason IS NOT NULL"), commit_id)
        on_time_groups = batch_df.filter("reason IS NULL").groupBy(
            utc_day("found_at"), "dst_id", "src_id"
        )
        batch_counts = pair_counts_table.append(
            on_time_groups.agg(F.count("*").alias("reports")), commit_id
        )
        first_day, last_day = batch_counts.agg(F.min("day"), F.max("day")).first()
        counts_in_range = pair_counts_table.read(commit_id).filter(
            F.col("day").between(first_day, last_day)
        )
        updated_counts = (
            prefilter_by_keys(counts_in_range, batch_counts, ["day", "dst_id"])
            .groupBy("day", "dst_id")
            .agg(
                F.sum("reports").alias("reports"),
                F.count_distinct("src_id").alias("citing_papers"),
            )
            .join(batch_counts.select("day", "dst_id").distinct(), ["day", "dst_id"])
        )
        daily_counts_table.upsert(
            updated_counts.withColumn("found_day", F.date_from_unix_date("day")),
            commit_id,
        )

    process_available_batches(
        reports.dropDuplicates(["report_id"]).selectExpr("*", reason_expr),
        output_dir,
        update_daily_counts,
    )
    return daily_counts_table.read()
