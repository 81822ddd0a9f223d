"""Command-line interface: run one job on a corpus directory and save its result to an output directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tallyfork.llm import jobs
from tallyfork.session import build_session
from tallyfork.sources.results import Results

COMMANDS = (
    jobs.document_languages,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.periodic_runs,
    jobs.documents_without_loops,
    jobs.training_mixture,
    jobs.document_lengths,
    jobs.bpe_round_trip,
    jobs.piece_round_trip,
    jobs.tokenizer_agreement,
    jobs.vocabulary_map,
    jobs.token_shards,
    jobs.chat_windows,
    jobs.conversation_digests,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, save its result as a new version under the job's name, and show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    spark = build_session(options.pop("master"))
    job = options.pop("job")
    store = Results(spark, options.pop("output"))
    store.save(job.__name__, job(spark, **options)).show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyfork.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in COMMANDS:
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        command = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="folder with the corpus tables",
        )
        command.add_argument("--output", required=True, help="folder for the results")
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if "tokenizer_dir" in parameters:
            command.add_argument(
                "--tokenizers",
                dest="tokenizer_dir",
                help="their folder; default: $TOKENIZER_DIR",
            )
        if "output_dir" in parameters:
            command.add_argument(
                "--files",
                dest="output_dir",
                required=True,
                help="new folder for the job's files",
            )
    return parser
