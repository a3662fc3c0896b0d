"""End-to-end analysis for one country, from raw respondent data to report tables and chart data.

The study tests whether full-time work is disapproved of more for mothers than for fathers of small
children, and whether that gap is wider among respondents who have a child themselves.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyfit import models, sources
from tallyfit import operators as ops
from tallyfit.models import Estimate, Fit, Sample
from tallyfit.session import checkpointed, run_concurrently, create_local_df
from tallyfit.study.coding import (
    BINARY_OUTCOME_COL,
    CHILD_AXIS_LABELS,
    CONTROL_COLS,
    REQUIRED_COLS,
    FACTOR_COLS,
    NESTED_MODELS,
    OUTCOME_COL,
    ROUND_COL,
    ROUND_3,
    ROUND_3_KEPT_CODES,
    ROUND_9,
    SEX_LABELS,
    WEIGHT_COL,
    CodingScheme,
)
from tallyfit.study.missing_answers import (
    count_answer_states,
    decode_with_missing_reasons,
)
from tallyfit.variables import require_columns

log = logging.getLogger(__name__)

# Maps each report name to a builder function, which runs in the thread that writes the report.
Reports = dict[str, Callable[[], DataFrame]]

_AGE_BAND_COLUMN = "alter_gr"
_FILE_SUFFIX = ".dta"
_FINDING_TYPES = {
    "result": pa.string(),
    "item": pa.string(),
    "estimate": pa.float64(),
    "std_error": pa.float64(),
    "n": pa.int64(),
}


def read_respondents(
    spark: SparkSession, source_path: str, coding: CodingScheme
) -> DataFrame:
    """Read the required columns from a Parquet table or ``.dta`` files. Raise if any is missing."""
    if source_path.endswith(_FILE_SUFFIX):
        return sources.read_dta(spark, source_path, coding.required)
    respondents_df = spark.read.parquet(source_path)
    require_columns(respondents_df, coding.required)
    return respondents_df.select(*coding.required)


class RespondentCounts(NamedTuple):
    """Pre-aggregated respondent data for the reports. In each table, ``n`` is the respondent count.

    ``answers`` has one row per combination of raw codes and age band in the country, with the
    factors and weight sums. Exact ages would inflate its cardinality, so they are kept in ``ages``.
    """

    countries: DataFrame
    ages: DataFrame
    answers: DataFrame

    @classmethod
    def of(
        cls, respondents_df: DataFrame, coding: CodingScheme, country: str
    ) -> RespondentCounts:
        age_col = coding.source(_AGE_BAND_COLUMN)
        in_country = col("cntry") == country
        code_cols = [
            name
            for name in coding.required
            if name not in ("cntry", age_col, WEIGHT_COL)
        ]
        age_metadata = respondents_df.schema[age_col].metadata
        age_in_country = when(in_country, col(age_col)).alias(
            age_col, metadata=age_metadata
        )
        age_banded_df = coding.recode(
            respondents_df.filter(in_country), [_AGE_BAND_COLUMN]
        )
        aggregates = [
            ops.count_by(respondents_df, ["cntry", age_in_country]),
            ops.weighted_total(
                age_banded_df, WEIGHT_COL, [*code_cols, _AGE_BAND_COLUMN]
            ),
        ]
        age_counts_df, code_counts_df = run_concurrently(
            respondents_df.sparkSession, checkpointed, aggregates
        )
        answers_df = coding.recode(
            code_counts_df, [name for name in coding.rules if name != _AGE_BAND_COLUMN]
        )
        return cls(
            age_counts_df.drop(age_col),
            age_counts_df.filter(in_country).drop("cntry"),
            answers_df,
        )

    @property
    def analytic(self) -> DataFrame:
        """The rows of ``answers`` that remain after listwise deletion."""
        return ops.complete_cases(self.answers, REQUIRED_COLS)

    def per_column(
        self, build_report: Callable[..., DataFrame], columns: Sequence[str]
    ) -> DataFrame:
        """Build a per-column report, reading each raw column from the aggregate that contains it."""
        answers_report_df, ages_report_df = (
            build_report(
                counts_df,
                [name for name in columns if name in counts_df.columns],
                count="n",
            )
            for counts_df in (self.answers, self.ages)
        )
        return answers_report_df.unionByName(ages_report_df)


@dataclass(frozen=True)
class Study:
    """The analysis for one coding scheme. Its tables report missing values as a separate category."""

    name: str
    coding: CodingScheme

    comparison: ClassVar[str] = "pooled"
    effects_use_t: ClassVar[bool] = False

    def run(
        self, spark: SparkSession, source_path: str, country: str, output_path: str
    ) -> DataFrame:
        """Analyse one country, write all reports, and return the saved main findings.

        All reports and models are computed from pre-aggregated counts, whose size does not grow
        with the input table. Reports are written to ``self.folder(output_path, country)``. A rerun
        overwrites them without affecting other studies or countries.
        """
        counts = RespondentCounts.of(
            read_respondents(spark, source_path, self.coding), self.coding, country
        )
        sample = models.tally(
            counts.analytic, [OUTCOME_COL, BINARY_OUTCOME_COL, *FACTOR_COLS], count="n"
        )
        fits = self._fits(sample)
        shares_df = ops.proportions_of_totals(
            counts.analytic, OUTCOME_COL, ["treatment"]
        )
        chart_df = models.distribution_chart(shares_df, OUTCOME_COL, "treatment")
        findings_df = self._findings(fits, chart_df)
        reports = {
            **self._raw_profile(counts),
            **self._recoding_checks(counts),
            **self._model_reports(fits),
            **self._comparison_of_sexes(sample.where("geschlecht", list(SEX_LABELS))),
            "weighted_shares": lambda: shares_df,
            "distribution_chart": lambda: chart_df,
            "findings": lambda: findings_df,
        }
        if source_path.endswith(_FILE_SUFFIX):
            reports["missing_answers"] = lambda: self._missing_answers(
                spark, source_path, country
            )
        report_dir = self.folder(output_path, country)

        def write_report(name: str) -> None:
            sources.write_results(reports[name](), f"{report_dir}/{name}")

        run_concurrently(spark, write_report, reports)
        return sources.read_results(spark, f"{report_dir}/findings", findings_df.schema)

    def folder(self, output_path: str, country: str) -> str:
        """Return the partition path of this study's reports for a country."""
        return sources.partition_path(output_path, study=self.name, country=country)

    def _raw_profile(self, counts: RespondentCounts) -> Reports:
        answer_col, treatment_col, education_col, residence_col = self._sources()
        raw_df = counts.answers
        return {
            "raw_summaries": lambda: counts.per_column(
                ops.profile, self.coding.profiled
            ),
            "raw_missing": lambda: counts.per_column(
                ops.missing_count, self.coding.required
            ),
            "raw_countries": lambda: ops.frequency(
                counts.countries, "cntry", count="n"
            ),
            "raw_frequencies": lambda: ops.frequencies(
                raw_df, [answer_col, treatment_col], count="n"
            ),
            "raw_answer_by_education": lambda: ops.crosstab(
                raw_df, answer_col, education_col, count="n"
            ),
            "raw_means_by_residence": lambda: ops.group_mean(
                raw_df, answer_col, [residence_col], count="n"
            ),
        }

    def _missing_answers(
        self, spark: SparkSession, source_path: str, country: str
    ) -> DataFrame:
        """Count answer states from the source files, since only they retain missing-value codes."""
        decoded_df = decode_with_missing_reasons(
            sources.list_files(spark, source_path), [self.coding]
        )
        survey_round = self.coding.survey_round
        states_df = count_answer_states(
            decoded_df.withColumn(ROUND_COL, lit(survey_round)),
            {survey_round: self.coding},
        )
        return states_df.filter(col("cntry") == country).drop(ROUND_COL)

    def _sources(self) -> list[str]:
        return [
            self.coding.source(name)
            for name in (OUTCOME_COL, "treatment", "bildung", "urban")
        ]

    def _recoding_checks(self, counts: RespondentCounts) -> Reports:
        def audit_recodes(
            counts_df: DataFrame, columns: Sequence[str], count: str
        ) -> DataFrame:
            rules = [
                rule for rule in self.coding.rules.values() if rule.source in columns
            ]
            return ops.recode_audit(counts_df, rules, count)

        def crosstab_outcome(counts_df: DataFrame, factors: Sequence[str]) -> DataFrame:
            crosstab_df = ops.crosstabs(
                counts_df, OUTCOME_COL, factors, decimals=1, count="n"
            )
            return ops.decode(
                ops.label_levels(crosstab_df, counts_df, factors), [OUTCOME_COL]
            )

        def build_frequency_table(
            counts_df: DataFrame, factors: Sequence[str]
        ) -> DataFrame:
            return ops.label_levels(
                ops.frequencies(counts_df, factors, count="n"), counts_df, factors
            )

        recoded_df = counts.answers
        sample_conditions = {"n_sample": ops.is_complete(recoded_df, REQUIRED_COLS)}
        return {
            "recode_audit": lambda: counts.per_column(
                audit_recodes, self.coding.required
            ),
            "factor_frequencies": lambda: build_frequency_table(
                recoded_df, [OUTCOME_COL, *CONTROL_COLS]
            ),
            "answer_by_controls": lambda: crosstab_outcome(recoded_df, CONTROL_COLS),
            "sample_sizes": lambda: ops.sample_size(
                recoded_df, sample_conditions, count="n"
            ),
            "answer_by_treatment": lambda: crosstab_outcome(
                counts.analytic, ["treatment"]
            ),
        }

    def _fits(self, sample: Sample) -> dict[str, Fit]:
        fits = {
            name: models.ols(sample, OUTCOME_COL, terms)
            for name, terms in NESTED_MODELS.items()
        }
        fits["lpm"] = models.ols(sample, BINARY_OUTCOME_COL, FACTOR_COLS)
        fits["logit"] = models.logit(
            self._logit_sample(sample), BINARY_OUTCOME_COL, FACTOR_COLS, strict=False
        )
        if not fits["logit"].rank:
            log.warning(
                "%s: the logistic model has no solution and is left empty", self.name
            )
        return fits

    def _logit_sample(self, sample: Sample) -> Sample:
        return sample

    def _model_reports(self, fits: Mapping[str, Fit]) -> Reports:
        return {
            "linear_models": lambda: models.model_table(
                {name: fits[name] for name in NESTED_MODELS}
            ),
            "binary_models": lambda: models.binary_model_table(
                fits["logit"], fits["lpm"]
            ),
            "effect_chart": lambda: models.effect_chart(
                fits["m3"], "treatment", "child", CHILD_AXIS_LABELS, self.effects_use_t
            ),
        }

    def _comparison_of_sexes(self, sample: Sample) -> Reports:
        def build_model_table() -> DataFrame:
            fits = models.split_fits(sample, OUTCOME_COL, FACTOR_COLS, "geschlecht")
            fits = models.stack(fits) if self.comparison == "stacked" else fits
            return models.model_table(
                {SEX_LABELS[code]: fit for code, fit in fits.items()}
            )

        def compare_coefficients(terms: list[str] | None) -> DataFrame:
            return models.compare_groups(
                sample,
                OUTCOME_COL,
                FACTOR_COLS,
                "geschlecht",
                self.comparison,
                terms,
                strict=False,
            )

        def run_hypothesis_tests() -> DataFrame:
            test_results = {
                "all_slopes": compare_coefficients(None),
                "child": compare_coefficients(["child=1"]),
            }
            return ops.stack_tables(test_results, "hypothesis")

        return {
            "models_by_sex": build_model_table,
            "tests_by_sex": run_hypothesis_tests,
        }

    def _findings(self, fits: Mapping[str, Fit], chart_df: DataFrame) -> DataFrame:
        """Return all coefficients, the treatment effect by child status, and the weighted shares."""
        effects = models.average_effects(fits["m3"], ["treatment"], at="child")
        results = {name: fit.terms() for name, fit in fits.items()}
        results["effect"] = [
            effect._replace(term=f"child={effect.group}") for effect in effects
        ]
        shares_df = chart_df.selectExpr(
            "'share' AS result",
            f"concat('treatment=', treatment, ',y=', {OUTCOME_COL}) AS item",
            "pct AS estimate",
            "double(NULL) AS std_error",
            "sum(n) OVER () AS n",
        )
        return _build_findings_df(chart_df.sparkSession, results).unionByName(shares_df)


class KeptCodesStudy(Study):
    """The analysis for a coding scheme that keeps unmatched codes as separate levels.

    These levels are rare, so they are dropped from the logistic model when they cause perfect
    separation. The sexes are compared using robust standard errors, and effects use t-based
    confidence intervals.
    """

    comparison = "stacked"
    effects_use_t = True

    def _raw_profile(self, counts: RespondentCounts) -> Reports:
        answer_col, treatment_col, education_col, residence_col = self._sources()
        raw_df = counts.answers
        non_missing_opts = {"missing": False, "count": "n"}
        complete_df = ops.complete_cases(raw_df, [answer_col, residence_col])
        return {
            "raw_codebook": lambda: counts.per_column(
                ops.codebook, self.coding.profiled
            ),
            "raw_countries": lambda: ops.frequency(
                counts.countries, "cntry", **non_missing_opts
            ),
            "raw_frequencies": lambda: ops.frequencies(
                raw_df, [answer_col, treatment_col], count="n"
            ),
            "raw_answer_by_education": lambda: ops.crosstab_totals(
                raw_df, answer_col, education_col, **non_missing_opts
            ),
            "raw_answer_by_residence": lambda: ops.crosstab_totals(
                raw_df, answer_col, residence_col, **non_missing_opts
            ),
            "raw_percentages": lambda: ops.crosstabs(
                raw_df, answer_col, [education_col, residence_col], **non_missing_opts
            ),
            "raw_means_by_residence": lambda: ops.group_mean(
                complete_df, answer_col, [residence_col], interval=True, count="n"
            ),
        }

    def _logit_sample(self, sample: Sample) -> Sample:
        return models.without_perfect_levels(sample, BINARY_OUTCOME_COL, FACTOR_COLS)

    def _findings(self, fits: Mapping[str, Fit], chart_df: DataFrame) -> DataFrame:
        """Return the estimated coefficients of the three nested models."""
        results = {name: fits[name].terms() for name in NESTED_MODELS}
        return _build_findings_df(chart_df.sparkSession, results).dropna(
            subset="estimate"
        )


def _build_findings_df(
    spark: SparkSession, results: Mapping[str, Sequence[Estimate]]
) -> DataFrame:
    records = [
        dict(estimate._asdict(), result=name, item=estimate.term)
        for name, estimates in results.items()
        for estimate in estimates
    ]
    return create_local_df(spark, records, _FINDING_TYPES)


STUDY_ROUND_3 = Study("round3", ROUND_3)
STUDY_ROUND_9 = Study("round9", ROUND_9)
STUDY_ROUND_3_KEPT_CODES = KeptCodesStudy("round3_kept_codes", ROUND_3_KEPT_CODES)
STUDIES = {
    study.name: study
    for study in (STUDY_ROUND_3, STUDY_ROUND_9, STUDY_ROUND_3_KEPT_CODES)
}
