"""Stages that standardize numeric columns or correct their skewness."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, stddev_pop, when

from hearthmart.features.columns import Projection
from hearthmart.functions.numeric import box_cox_sql, varies
from hearthmart.functions.sql_text import identifier, literal
from hearthmart.operators.profile import skewness
from hearthmart.operators.reshape import melt, get_numeric_columns
from hearthmart.stage import Stage


@dataclass
class BoxCox(Projection):
    """Replace x with ((1 + x)^power - 1) / power, which maps 0 to 0 and is null for x <= -1."""

    columns: Sequence[str]
    power: float

    def expressions(self) -> Mapping[str, str]:
        return {
            name: box_cox_sql(identifier(name), self.power) for name in self.columns
        }


@dataclass
class SkewCorrector(Stage, Estimator):
    """Apply :class:`BoxCox` to the numeric columns whose absolute skewness exceeds a threshold."""

    threshold: float
    power: float
    exclude: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> BoxCox:
        melted_df = melt(dataset, get_numeric_columns(dataset, self.exclude))
        stats_df = melted_df.groupBy("feature").agg(skewness("value").alias("skew"))
        skewed_features = stats_df.filter(F.abs("skew") > self.threshold).collect()
        return BoxCox(sorted(row.feature for row in skewed_features), self.power)


@dataclass
class ZScores(Projection):
    """Replace values with z-scores, preserving nulls.

    Values become 0 if the column's standard deviation is zero or missing.
    """

    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    def expressions(self) -> Mapping[str, str]:
        return {
            name: (
                f"({identifier(name)} - {literal(self.means[name])}) / {literal(stddev)}"
                if stddev
                else f"if({identifier(name)} IS NULL, NULL, 0D)"
            )
            for name, stddev in self.deviations.items()
        }


@dataclass
class Standardizer(Stage, Estimator):
    """Standardize columns using their mean and population standard deviation, ignoring nulls."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> ZScores:
        stats_df = (
            melt(dataset, self.columns)
            .groupBy("feature")
            .agg(avg("value"), when(varies("value"), stddev_pop("value")))
        )
        means = dict.fromkeys(self.columns)
        stddevs = dict.fromkeys(self.columns)
        for name, mean, stddev in stats_df.collect():
            means[name], stddevs[name] = mean, stddev
        return ZScores(means, stddevs)
