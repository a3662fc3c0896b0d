"""Variable definitions, model specifications and recoding rules for each survey round.

Each respondent was randomly asked about either a mother or a father of a small child who works
full time. This assignment is the ``treatment``; the outcome ``trad_family`` measures disapproval.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tallyfit import operators as ops
from tallyfit.functions import finite, whole_number
from tallyfit.operators import Between, Level, Recode
from tallyfit.study.schemas import ITEMS
from tallyfit.variables import require_columns

TARGET_COUNTRY = "AT"
ROUND_COL = "survey_round"
WEIGHT_COL = "pspwght"
# The ``mnactic`` (main activity) code for retired respondents.
RETIRED_CODE = 6
# Minimum number of complete cases needed to compute estimates for a country or interviewer.
MIN_GROUP_SIZE = 30

OUTCOME_COL = "trad_family"
BINARY_OUTCOME_COL = "trad_family_bin"
CONTROL_COLS = ("child", "geschlecht", "alter_gr", "bildung", "urban")
FACTOR_COLS = ("treatment", *CONTROL_COLS)
# A respondent belongs to the analytic sample if all of these columns are non-null.
REQUIRED_COLS = (OUTCOME_COL, "bildung", "child")

BIVARIATE_MODEL = ("treatment",)
INTERACTION_MODEL = (*FACTOR_COLS, ("treatment", "child"))
NESTED_MODELS = {"m1": BIVARIATE_MODEL, "m2": FACTOR_COLS, "m3": INTERACTION_MODEL}
NUMERIC_MODEL = ("treatment", "age", ("age", "age"), *ITEMS)
# Valid ranges of the numeric predictors. Out-of-range values are missing-value codes.
VALID_RANGES = {"age": (0, 120), **dict.fromkeys(ITEMS, (0, 10))}

# Group labels for the split models, and axis labels for the effect chart.
SEX_LABELS = {0: "men", 1: "women"}
CHILD_AXIS_LABELS = {0: "Kein Kind", 1: "Kind vorhanden"}


@dataclass(frozen=True)
class CodingScheme:
    """Recoding rules that derive the study's factors from one survey round's raw columns."""

    survey_round: int
    rules: Mapping[str, Recode]

    @classmethod
    def of(cls, survey_round: int, *rules: Recode) -> CodingScheme:
        """Create a coding scheme. Later rules override earlier rules for the same factor."""
        return cls(survey_round, {rule.name: rule for rule in rules})

    def source(self, factor: str) -> str:
        """Return the name of the raw column that a factor is derived from."""
        return self.rules[factor].source

    @property
    def profiled(self) -> list[str]:
        """The raw predictor columns that are profiled before recoding."""
        return [
            *map(self.source, ("geschlecht", "alter_gr", "bildung", "urban")),
            "bthcld",
        ]

    @property
    def required(self) -> list[str]:
        """All raw columns that the study requires."""
        source_cols = [rule.source for rule in self.rules.values()]
        return list(dict.fromkeys(["cntry", *source_cols, *self.profiled, WEIGHT_COL]))

    def recode(self, df: DataFrame, factors: Iterable[str] | None = None) -> DataFrame:
        """Add the given factor columns (all by default) without dropping any rows."""
        return ops.recode(df, (self.rules[name] for name in factors or self.rules))

    def analytic_sample(self, df: DataFrame) -> DataFrame:
        """Return the recoded rows with a non-null outcome, education and child status."""
        return ops.recode(df, self.rules.values(), complete_in=REQUIRED_COLS)

    def model_sample(self, df: DataFrame) -> DataFrame:
        """Return the recoded rows where the outcome and all factors are non-null."""
        return ops.recode(
            df, self.rules.values(), complete_in=(OUTCOME_COL, *FACTOR_COLS)
        )

    def harmonize(self, df: DataFrame) -> DataFrame:
        """Convert all respondents to the labelled schema shared by all survey rounds."""
        require_columns(df, ["idno", "cntry", WEIGHT_COL])
        age = whole_number(self.source("alter_gr"))
        return self.recode(df).select(
            *(
                "idno",
                "cntry",
                OUTCOME_COL,
                BINARY_OUTCOME_COL,
                "treatment",
                "child",
                "geschlecht",
            ),
            age.alias("alter", metadata={"label": "Alter in Jahren"}),
            *("alter_gr", "bildung", "urban"),
            finite(WEIGHT_COL).alias(WEIGHT_COL, metadata={"label": "Gewicht"}),
        )


# The study's codebook: each level's code, its German label, and the raw values that map to it.
ROUND_3 = CodingScheme.of(
    3,
    Recode(
        OUTCOME_COL,
        source="aftjbyc",
        label="Ablehnung von Vollzeitarbeit",
        levels=(
            Level(0, "sehr dafür", [5]),
            Level(1, "dafür", [4]),
            Level(2, "unentschieden", [3]),
            Level(3, "dagegen", [2]),
            Level(4, "sehr dagegen", [1]),
        ),
    ),
    Recode(
        BINARY_OUTCOME_COL,
        source="aftjbyc",
        label="Gegen Vollzeit Arbeit",
        levels=(Level(0, "nicht dagegen", [3, 4, 5]), Level(1, "dagegen", [1, 2])),
    ),
    Recode(
        "treatment",
        source="icsbfm",
        label="Geschlecht der beurteilten Person",
        levels=(Level(0, "Mann", [2]), Level(1, "Frau", [1])),
    ),
    Recode(
        "child",
        source="chldhm",
        label="Kind <18 im Haushalt",
        levels=(
            Level(0, "Kein Kind im Haushalt", [2]),
            Level(1, "Kind im Haushalt", [1]),
        ),
    ),
    Recode(
        "geschlecht",
        source="gndr",
        label="Geschlecht der befragten Person",
        levels=(Level(0, "Mann", [1]), Level(1, "Frau", [2])),
    ),
    Recode(
        "alter_gr",
        source="age",
        label="Alter",
        truncate=True,
        levels=(
            Level(0, "15-29 Jahre", Between(None, 29)),
            Level(1, "30-44 Jahre", Between(30, 44)),
            Level(2, "45-59 Jahre", Between(45, 59)),
            Level(3, ">=60 Jahre", Between(60, None)),
        ),
    ),
    Recode(
        "bildung",
        source="edulvla",
        label="Höchster Bildungsabschluss",
        levels=(
            Level(0, "<= Sekundarstufe I", [1, 2]),
            Level(1, "Sekundarstufe II", [3]),
            Level(2, "post-sek., tertiär", [4, 5]),
        ),
    ),
    Recode(
        "urban",
        source="domicil",
        label="Wohnortgröße",
        levels=(
            Level(0, "Gr. Stadt", [1]),
            Level(1, "Vorstadt, kleine Stadt", [2, 3]),
            Level(2, "Land", [4, 5]),
        ),
    ),
)

# Survey round 9 renames two source columns. It also measures education on a different scale and asks
# about ever having had a child, so these two factors are not comparable between the rounds.
ROUND_9 = CodingScheme.of(
    9,
    *ROUND_3.rules.values(),
    replace(ROUND_3.rules["treatment"], source="admge"),
    replace(ROUND_3.rules["alter_gr"], source="agea"),
    Recode(
        "child",
        source="bthcld",
        label="Eigenes Kind",
        levels=(Level(0, "Kein Kind", [2]), Level(1, "Kind vorhanden", [1])),
    ),
    Recode(
        "bildung",
        source="eisced",
        label="Höchster Bildungsabschluss",
        levels=(
            Level(0, "<= Sekundarstufe I", [1, 2, 3, 4]),
            Level(1, "Sekundarstufe II", [5, 6]),
            Level(2, "post-sek., tertiär", [7, 8]),
        ),
    ),
)

# Alternative coding of survey round 3: unmatched values are kept as separate levels, and the top
# age band ends at 99. The binary outcome still maps only the five valid answers.
ROUND_3_KEPT_CODES = CodingScheme.of(
    3,
    *ROUND_3.rules.values(),
    *(
        replace(ROUND_3.rules[name], keep_unmatched=True)
        for name in (OUTCOME_COL, *FACTOR_COLS)
    ),
    replace(
        ROUND_3.rules["alter_gr"],
        keep_unmatched=True,
        levels=(
            *ROUND_3.rules["alter_gr"].levels[:-1],
            Level(3, ">=60 Jahre", Between(60, 99)),
        ),
    ),
)

CODING_SCHEMES = {coding.survey_round: coding for coding in (ROUND_3, ROUND_9)}
