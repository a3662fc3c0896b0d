"""Size limits on data collected into local memory, each set through the Spark session config.

Exceeding a limit raises an error that names the config key. Data is never truncated to fit.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyfit.errors import SizeLimitError


class Limit(NamedTuple):
    """A size limit: its config key, its default value and a description of what it counts."""

    setting: str
    default: int
    what: str

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured for this session."""
        return int(spark.conf.get(self.setting, str(self.default)))

    def check(self, spark: SparkSession, size: int) -> None:
        """Raise ``SizeLimitError`` if ``size`` exceeds the limit."""
        if size > (limit := self.of(spark)):
            raise SizeLimitError(
                f"more than {limit:,} {self.what}; raise {self.setting} to allow it"
            )

    def fetch(self, df: DataFrame) -> pa.Table:
        """Collect ``df`` as an Arrow table, raising if its row count exceeds the limit."""
        table = df.limit(self.of(df.sparkSession) + 1).toArrow()
        self.check(df.sparkSession, table.num_rows)
        return table


MODEL_COLUMNS_LIMIT = Limit(
    "spark.tallyfit.maxModelColumns", 2_000, "columns in a model"
)
LEVELS_LIMIT = Limit("spark.tallyfit.maxLevels", 5_000, "undeclared levels")
DICTIONARY_ENTRIES_LIMIT = Limit(
    "spark.tallyfit.maxDictionaryEntries", 100_000, "dictionary entries"
)
