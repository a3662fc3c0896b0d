"""Command-line interface to run the study, ingest deliveries, or stream fieldwork data."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallyfit import sources, streaming
from tallyfit.errors import TallyfitError
from tallyfit.session import get_session
from tallyfit.study import (
    analysis,
    archive,
    fieldwork,
    missing_answers,
    publication,
    respondents,
)
from tallyfit.study.coding import CODING_SCHEMES, TARGET_COUNTRY
from tallyfit.study.schemas import interview_schema, record_schema

_INTERVIEW_STREAMS = {
    "analytic-sample": fieldwork.keep_analytic_sample,
    "distribution": fieldwork.keep_distribution,
    "daily-sample-size": fieldwork.keep_daily_sample_size,
    "interaction-model": fieldwork.keep_interaction_model,
    "latest-respondents": fieldwork.keep_latest_respondents,
}


def _run_study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full study for one country, from a Parquet table or .dta files."""
    findings_df = analysis.STUDIES[args.version].run(
        spark, args.input, args.country, args.output
    )
    findings_df.orderBy("result", "item").show(findings_df.count(), truncate=False)


def _run_delivery_study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the interaction model per survey round from a table of delivered files."""
    results_df = archive.study_deliveries(spark, args.input, args.country, args.output)
    results_df.show(results_df.count(), truncate=False)


def _read_survey_rounds(
    spark: SparkSession, args: argparse.Namespace
) -> archive.Respondents:
    paths = {
        survey_round: getattr(args, f"round{survey_round}")
        for survey_round in CODING_SCHEMES
    }
    if not any(paths.values()):
        raise TallyfitError("name the table of at least one survey round")
    return {
        survey_round: spark.read.parquet(path)
        for survey_round, path in paths.items()
        if path
    }


def _run_country_studies(spark: SparkSession, args: argparse.Namespace) -> None:
    """Estimate both hypotheses for every country in the given survey rounds."""
    archive.study_countries(_read_survey_rounds(spark, args), args.output)


def _run_harmonize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the given survey rounds as one labelled analytic table."""
    archive.harmonize_rounds(_read_survey_rounds(spark, args), args.output)


def _run_appendix(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the labelled factor tables for every country in the given survey rounds."""
    archive.publish_appendix(_read_survey_rounds(spark, args), args.output)


def _missing_answers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report missing answers by type for a table of delivered files."""
    missing_answers.report_missing_answers(spark.read.parquet(args.input), args.output)


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build one row per person from the given survey rounds and a table of delivered files."""
    respondents.build_archive(
        _read_survey_rounds(spark, args), spark.read.parquet(args.files), args.output
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a table of delivered .dta files to labelled Parquet."""
    sources.ingest_files(spark.read.parquet(args.input), args.output, record_schema())


def _run_compare_editions(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the changes between successive editions in a table of delivered files."""
    sources.compare_editions(spark.read.parquet(args.input), args.output)


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the given survey rounds as labelled .dta files per country, with their codebook."""
    label_dfs = map(spark.read.parquet, (args.variable_labels, args.value_labels))
    publication.publish_country_files(
        _read_survey_rounds(spark, args), *label_dfs, args.output
    )


def _run_interview_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update one of the study's tables from a directory of incoming interviews."""
    schema = interview_schema(args.survey_round)
    interviews_df = streaming.read_stream(
        spark, args.input, schema, args.files_per_increment
    )
    job = _INTERVIEW_STREAMS[args.table]
    job(
        interviews_df, CODING_SCHEMES[args.survey_round], args.output, args.every
    ).awaitTermination()


def _run_delivery_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the latest edition of each batch from a directory of incoming delivery tables."""
    schema = sources.DELIVERY_SCHEMA
    files_df = streaming.read_stream(
        spark, args.input, schema, args.files_per_increment
    )
    fieldwork.upsert_latest_editions(
        files_df, args.output, args.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, single_input: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if single_input:
            subparser.add_argument("--input", required=True)
        else:
            for survey_round in CODING_SCHEMES:
                subparser.add_argument(f"--round{survey_round}", metavar="TABLE")
        subparser.add_argument("--output", required=True)
        return subparser

    study_parser = add_command("study", _run_study)
    study_parser.add_argument("version", choices=analysis.STUDIES)
    for subparser in (
        study_parser,
        add_command("study-deliveries", _run_delivery_study),
    ):
        subparser.add_argument("--country", default=TARGET_COUNTRY)
    add_command("study-countries", _run_country_studies, single_input=False)
    add_command("harmonize", _run_harmonize, single_input=False)
    add_command("appendix", _run_appendix, single_input=False)
    add_command("archive", _run_archive, single_input=False).add_argument(
        "--files", required=True
    )
    add_command("missing-answers", _missing_answers)
    add_command("ingest", _run_ingest)
    add_command("compare-editions", _run_compare_editions)
    publish_parser = add_command("publish", _run_publish, single_input=False)
    for flag in ("--variable-labels", "--value-labels"):
        publish_parser.add_argument(flag, metavar="TABLE", required=True)
    interviews_parser = add_command("follow-interviews", _run_interview_stream)
    interviews_parser.add_argument("table", choices=_INTERVIEW_STREAMS)
    interviews_parser.add_argument(
        "--survey-round", type=int, choices=CODING_SCHEMES, default=max(CODING_SCHEMES)
    )
    for subparser in (
        interviews_parser,
        add_command("follow-deliveries", _run_delivery_stream),
    ):
        subparser.add_argument(
            "--every", help='keep running and look this often, as in "5 minutes"'
        )
        subparser.add_argument("--files-per-increment", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Master and cluster settings come from spark-submit or Spark's defaults."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(get_session(), args)
    except TallyfitError as error:
        parser.exit(1, f"tallyfit: {error}\n")
