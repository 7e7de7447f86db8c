"""Streaming jobs for score requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.jobs.scoring import LinkModel
from citeweave.operators.features import build_content_profiles
from citeweave.operators.pairs import with_scoring_status
from citeweave.operators.profiles import PaperProfiles
from citeweave.operators.skew import lookup
from citeweave.sources.catalog import PAIR_KEYS, SCHEMAS
from citeweave.sources.static import StaticTable
from citeweave.sources.storage import materialize, prefilter_by_keys
from citeweave.sources.versioned import AppendTable, KeyedTable
from citeweave.streaming.feeds import process_available_batches, utc_day

CONFIRMATION_WINDOW_DAYS = 7

PREDICTION_SCHEMA = """request_id bigint, src_id bigint, dst_id bigint, abstract_dot double,
    title_dot double, shared_authors bigint, same_journal int, year_gap bigint,
    probability double, prediction int"""
EVENT_SCHEMA = """src_id bigint, dst_id bigint, day int, micros bigint, request_id bigint,
    report_id bigint"""
OUTCOME_SCHEMA = (
    "request_id bigint, src_id bigint, dst_id bigint, label int, report_id bigint"
)


def score_request_stream(
    requests: DataFrame, papers: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Score each request once with a saved model, quarantining those that cannot be scored.

    Paper profiles are persisted once per model version, and each batch shuffles only the profiles
    of the papers it references.
    """
    spark = requests.sparkSession
    model = LinkModel.load(spark, model_dir)
    path = (
        f"{output_dir}/static/profiles-coded-{LinkModel.versions(spark, model_dir)[-1]}"
    )
    profiles_table = StaticTable.at(
        spark,
        path,
        ["paper_id"],
        lambda: build_content_profiles(papers, model.weights).table,
    )
    predictions_table = AppendTable(spark, f"{output_dir}/answers", PREDICTION_SCHEMA)
    quarantine_table = AppendTable(
        spark,
        f"{output_dir}/quarantine/requests",
        f"{SCHEMAS['score_requests']}, status string",
    )

    def score_batch(batch_df: DataFrame, commit_id: int) -> None:
        paper_ids = batch_df.select(F.explode(F.array(*PAIR_KEYS)).alias("paper_id"))
        profiles = PaperProfiles(
            materialize(profiles_table.read(wanted=paper_ids)), model.weights
        )
        rejected_requests = with_scoring_status(batch_df, profiles.table).filter(
            "status != 'scored'"
        )
        quarantine_table.append(rejected_requests, commit_id)
        predictions_table.append(model.score(batch_df, profiles), commit_id)

    process_available_batches(
        requests.dropDuplicates(["request_id"]), output_dir, score_batch
    )
    return predictions_table.read()


def track_outcomes(
    requests: DataFrame,
    reports: DataFrame,
    output_dir: str,
    window_days: int = CONFIRMATION_WINDOW_DAYS,
) -> DataFrame:
    """Label each request 1 if a report confirms its citation within ``window_days``, else 0.

    A stream-stream join would need a watermark to emit unconfirmed requests and would drop late
    rows. Instead, both streams are appended to one event log. Each batch recomputes the outcomes
    for its own pairs, reading only the date range it can affect.
    """
    spark = requests.sparkSession
    event_log = AppendTable(spark, f"{output_dir}/events", EVENT_SCHEMA)
    outcomes_table = KeyedTable(
        spark, f"{output_dir}/outcomes", OUTCOME_SCHEMA, ["request_id"]
    )

    def to_events(df: DataFrame, id_col: str, timestamp_col: str) -> DataFrame:
        micros = F.unix_micros(timestamp_col).alias("micros")
        return df.select(*PAIR_KEYS, utc_day(timestamp_col), micros, id_col).dropna()

    def update_outcomes(batch_df: DataFrame, commit_id: int) -> None:
        new_events = event_log.append(batch_df.distinct(), commit_id)
        first_day, last_day = map(
            F.lit, new_events.agg(F.min("day"), F.max("day")).first()
        )
        lookahead_days = F.when(F.col("report_id").isNotNull(), window_days).otherwise(
            0
        )
        candidate_events = event_log.read(commit_id).filter(
            F.col("day").between(first_day - window_days, last_day + lookahead_days)
        )
        candidate_events = prefilter_by_keys(candidate_events, new_events, PAIR_KEYS)
        affected_events = materialize(
            lookup(
                candidate_events, new_events.select(PAIR_KEYS).distinct(), PAIR_KEYS
            ).distinct()
        )
        outcomes_table.upsert(
            find_first_confirmations(affected_events, window_days), commit_id
        )

    event_stream = to_events(requests, "request_id", "requested_at").unionByName(
        to_events(reports, "report_id", "found_at"), allowMissingColumns=True
    )
    process_available_batches(event_stream, output_dir, update_outcomes)
    return outcomes_table.read()


def find_first_confirmations(events: DataFrame, window_days: int) -> DataFrame:
    """Match each request to the next report for its pair, if it falls within ``window_days``.

    ``events`` must be deduplicated. Joining requests to reports would cause row explosion for hot
    pairs, so this uses a window partitioned by pair and minute instead. Each partition also gets a
    copy of the earliest report from any later minute.
    """
    report_struct = F.when(
        F.col("report_id").isNotNull(), F.struct("micros", "report_id")
    )
    events = events.withColumn("minute", F.expr("micros DIV 60000000"))
    later_minutes_window = Window.partitionBy(*PAIR_KEYS).orderBy(F.desc("minute"))
    later_minutes_window = later_minutes_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    lookahead_reports = (
        events.groupBy(*PAIR_KEYS, "minute")
        .agg(F.min(report_struct).alias("first"))
        .withColumn("first", F.min("first").over(later_minutes_window))
        .filter("first IS NOT NULL")
        .select(*PAIR_KEYS, "minute", "first.*")
    )
    next_report_window = Window.partitionBy(*PAIR_KEYS, "minute").orderBy(
        F.desc("micros")
    )
    is_confirmed = f"next.micros - micros <= {window_days} * 86400 * 1000000L"
    return (
        events.unionByName(lookahead_reports, allowMissingColumns=True)
        .withColumn("next", F.min(report_struct).over(next_report_window))
        .filter("request_id IS NOT NULL")
        .selectExpr(
            "request_id",
            *PAIR_KEYS,
            f"IF({is_confirmed}, 1, 0) AS label",
            f"IF({is_confirmed}, next.report_id, NULL) AS report_id",
        )
    )
