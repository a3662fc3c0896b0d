"""Command-line interface to run a corpus operator on a data directory and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfit.errors import TallyfitError
from tallyfit.llm import queries
from tallyfit.llm.conversation_trie import build_prefix_trie
from tallyfit.session import get_session
from tallyfit.sources.folder import write_with_cleanup
from tallyfit.sources.tables import read_table


def _run_prefix_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix with its last turn and the savings from sharing it."""
    return build_prefix_trie(
        read_table(spark, data_dir, "conversations")
    ).nodes_with_texts()


_JOBS = {
    "benchmark-leaks": queries.benchmark_leaks,
    "url-verdicts": queries.url_verdicts,
    "tokens": queries.sentencepiece_tokens,
    "language-model-scores": queries.language_model_scores,
    "repeated-bytes": queries.repeated_bytes,
    "repeated-windows": queries.repeated_windows,
    "similar-documents": queries.similarity_components,
    "near-duplicates": queries.near_duplicate_groups,
    "quality-scores": queries.quality_scores,
    "quality-verdicts": queries.quality_verdicts,
    "collocations": queries.top_collocations,
    "prefix-trie": _run_prefix_trie,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfit.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in _JOBS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="a folder of NAME.parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a path that does not exist yet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result as Parquet and clean up its intermediate tables."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = get_session()
    try:
        write_with_cleanup(spark, partial(args.job, spark, args.input), args.output)
    except TallyfitError as error:
        parser.exit(1, f"tallyfit: {error}\n")
