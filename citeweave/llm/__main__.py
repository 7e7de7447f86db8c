"""CLI for the corpus jobs and audit tables: ``python -m citeweave.llm --help``."""

from collections.abc import Sequence

from citeweave import cli
from citeweave.llm import jobs, queries

COMMANDS = (
    jobs.train_language_model,
    jobs.score_documents,
    jobs.index_embeddings,
    jobs.search_embeddings,
    jobs.write_training_shards,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.duplicate_groups,
    queries.repeat_report,
    queries.secret_report,
    queries.token_round_trip,
    queries.packed_pieces,
    queries.shard_manifest,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    cli.main(
        argv,
        cli.build_command_parser(
            COMMANDS, "citeweave.llm", "Training data for language models."
        ),
    )


if __name__ == "__main__":
    main()
