"""Test the link prediction jobs end to end, from delivered files to stored metrics."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from citeweave import cli
from citeweave.functions.sampling import pair_role
from citeweave.jobs import pipelines
from citeweave.operators.evaluation import compute_confusion_matrix
from citeweave.plans import delivery, delivery_sql
from citeweave.sources.delivery import export_lines
from tests.support import (
    assert_tables_equal,
    query,
    compute_concurrently,
    collect_sorted,
    write_catalog,
)

INPUT_SIZES_SQL = f"""
    WITH delivered AS ({delivery_sql.INGEST_PAPER_FILE}),
    dated AS (SELECT paper_id FROM delivered WHERE pub_year IS NOT NULL)
    SELECT (SELECT count(*) FROM delivered), count(*) FILTER (usable),
           count(*) FILTER (usable AND label = 1), count(*) FILTER (NOT usable)
    FROM (SELECT label, src_id IN (FROM dated) AND dst_id IN (FROM dated) AS usable
          FROM ({delivery_sql.INGEST_PAIR_FILE}))"""

# Each case is (job, fraction of pairs used only for training, minimum weighted F1).
SUPERVISED_JOB_CASES = [
    (delivery.content_link_job, 0.4, 0.70),
    (delivery.graph_link_job, 0, 0.75),
    (delivery.graph_link_holdout_job, 0.8, 0.75),
]


@pytest.fixture(scope="module")
def finished(spark, sample, tmp_path_factory):
    output_dirs = {
        job: str(tmp_path_factory.mktemp(job.__name__))
        for job, *_ in SUPERVISED_JOB_CASES
    }
    futures = compute_concurrently(
        {job: partial(job, spark, sample, out) for job, out in output_dirs.items()}
    )
    return lambda job: (futures[job].result(), output_dirs[job])


@pytest.mark.parametrize(("job", "train_share", "least_f1"), SUPERVISED_JOB_CASES)
def test_supervised_jobs(spark, sample, finished, job, train_share, least_f1):
    metrics, output_dir = finished(job)
    [row] = metrics.to_pylist()
    quarantined_count = spark.read.parquet(f"{output_dir}/quarantine/pairs").count()
    sizes = (row["papers"], row["pairs"], row["positives"], quarantined_count)
    assert [sizes] == collect_sorted(query(sample, INPUT_SIZES_SQL))

    train_pairs = row.get("train_pairs", 0)
    assert train_pairs + row["tp"] + row["fp"] + row["fn"] + row["tn"] == row["pairs"]
    assert train_pairs / row["pairs"] == pytest.approx(train_share, abs=0.03)
    assert row["weighted_f1"] >= least_f1
    recomputed_df = compute_confusion_matrix(
        spark.read.parquet(f"{output_dir}/predictions")
    )
    assert_tables_equal(metrics.select(recomputed_df.columns), recomputed_df)


def test_holdout_labels_do_not_leak_into_graph_or_model(spark, awkward, tmp_path):
    flipped_label = F.when(pair_role(0.8) == "test", 1 - F.col("label")).otherwise(
        F.col("label")
    )
    pair_lines_df = delivery.ingest_pair_file(spark, awkward).select(
        F.lit("pairs.txt"), F.concat_ws(" ", "pair_key", flipped_label)
    )
    paper_lines = collect_sorted(query(awkward, "FROM paper_lines"))
    flipped_catalog = write_catalog(
        tmp_path, paper_lines=paper_lines, pair_lines=collect_sorted(pair_lines_df)
    )

    def run_holdout_job(data_dir, output_dir):
        delivery.graph_link_holdout_job(spark, data_dir, str(output_dir))
        return spark.read.parquet(str(output_dir / "predictions")).drop("label")

    runs = {
        n: partial(run_holdout_job, d, tmp_path / str(n))
        for n, d in enumerate([awkward, flipped_catalog])
    }
    assert_tables_equal(
        *(future.result() for future in compute_concurrently(runs).values())
    )


def test_report_resumes_without_rerunning_completed_jobs(
    spark, tiny, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    def inject_failure(patch, job_name):
        patch.setitem(
            pipelines.REPORT_CONFIGS,
            job_name,
            (SimpleNamespace(run=raise_connection_error), [], ""),
        )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_failure(patch, "graph")
        delivery.metrics_report(spark, tiny, str(tmp_path))
    inject_failure(monkeypatch, "content")
    inject_failure(monkeypatch, "similarity")
    report = collect_sorted(delivery.metrics_report(spark, tiny, str(tmp_path)))
    inject_failure(monkeypatch, "graph")
    assert collect_sorted(delivery.metrics_report(spark, tiny, str(tmp_path))) == report

    assert len({row[:2] for row in report}) == len(report) == 6
    for job, metric, value, input_rows in report:
        stored_metrics = spark.read.parquet(str(tmp_path / job / "metrics")).first()
        assert value == stored_metrics[metric]
        assert (
            input_rows == stored_metrics["papers" if job == "similarity" else "pairs"]
        )


def test_cli_options_configure_jobs(spark, sample, tmp_path):
    paper_dir, pair_dir, citation_dir = (
        export_lines(spark, sample, f"{kind}_lines", str(tmp_path))
        for kind in ("paper", "pair", "citation")
    )
    common_args = f"--paper-dir {paper_dir} --output-dir {tmp_path}/out --width 65536"

    svm_args = "--classifier svm --scaler minmax"
    cli.main(f"run-content-job {common_args} --pair-dir {pair_dir} {svm_args}".split())
    predictions = spark.read.parquet(f"{tmp_path}/out/predictions").toPandas()
    assert (predictions.prediction == (predictions.margin > 0)).all()
    assert (predictions.prediction == predictions.label).mean() > 0.62
    assert predictions.abstract_dot.quantile(0.99) < 1

    similarity_args = "--method minhash --max-distance 0.5 --eras 3 --max-year-gap 1"
    cli.main(
        f"run-similarity-job {common_args} --citation-dir {citation_dir} {similarity_args}".split()
    )
    links = spark.read.parquet(f"{tmp_path}/out/links").toPandas()
    assert links.distance.max() < 0.5 and set(links.cluster_id) == {0, 1, 2}
    assert set(links.src_year - links.dst_year) == {0, 1}
