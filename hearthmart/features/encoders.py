"""Encoders that map each categorical level to a numeric code."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthmart.features.columns import Projection
from hearthmart.features.level_table import LevelTable
from hearthmart.functions.sql_text import identifier, literal
from hearthmart.operators import levels
from hearthmart.operators.reshape import get_numeric_columns
from hearthmart.stage import Stage


@dataclass
class OrdinalEncoder(Projection):
    """Encode levels with fixed ``scores``; null and unlisted levels map to ``other``."""

    columns: Sequence[str]
    scores: Mapping[str, int]
    other: int = 0

    def expressions(self) -> Mapping[str, str]:
        cases = " ".join(
            f"WHEN {literal(k)} THEN {literal(v)}" for k, v in self.scores.items()
        )
        return {
            c: f"CASE {identifier(c)} {cases} ELSE {self.other} END"
            for c in self.columns
        }


@dataclass
class LevelCodes(Stage, Model):
    """Encode levels with fitted codes; null and unseen levels map to ``missing``."""

    table: LevelTable
    missing: int | None

    @classmethod
    def of(
        cls, mapping_df: DataFrame, columns: Sequence[str], missing: int | None
    ) -> "LevelCodes":
        """Create the model from a mapping table of ``feature``, ``level`` and ``code``."""
        return cls(
            LevelTable.of(mapping_df.withColumnRenamed("code", "value"), columns),
            missing,
        )

    def dictionary(self) -> DataFrame:
        """Return the mapping from ``code`` to ``level`` for each ``feature``."""
        return self.table.rows().select("feature", col("value").alias("code"), "level")

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Convert codes back to string levels; the ``missing`` code becomes null."""
        inverse_df = self.dictionary().selectExpr(
            "feature", "level AS value", "string(code) AS level"
        )
        table = LevelTable.of(inverse_df, self.table.columns)
        return table.apply(encoded_df, lambda name, level: {name: f"string({level})"})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.table.apply(
            dataset,
            lambda name, code: {
                name: f"bigint(coalesce({code}, {literal(self.missing)}))"
            },
        )


@dataclass
class FrequencyRankEncoder(Stage, Estimator):
    """Encode k levels from k (most frequent) down to 1; null and unseen levels map to 0.

    On a frequency tie, the smaller level gets the higher code. Strings are compared by code point,
    and numbers by value unless ``as_text`` is set.
    """

    columns: Sequence[str]
    as_text: bool = False

    def _fit(self, dataset: DataFrame) -> LevelCodes:
        numeric_cols = (
            []
            if self.as_text
            else [c for c in get_numeric_columns(dataset) if c in self.columns]
        )
        mapping_df = levels.add_rank_code(
            levels.level_counts(dataset, self.columns), numeric_cols
        )
        return LevelCodes.of(mapping_df, self.columns, missing=0)


@dataclass
class AlphabeticalEncoder(Stage, Estimator):
    """Index levels from 0 in lexicographic order; null and unseen levels map to null."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> LevelCodes:
        mapping_df = levels.add_alphabetical_code(
            levels.level_counts(dataset, self.columns)
        )
        return LevelCodes.of(mapping_df, self.columns, missing=None)


@dataclass
class FrequencyIndexEncoder(Stage, Estimator):
    """Index levels from 0 by descending frequency; null and unseen levels map to null."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> LevelCodes:
        mapping_df = levels.add_frequency_index(
            levels.level_counts(dataset, self.columns)
        )
        return LevelCodes.of(mapping_df, self.columns, missing=None)


@dataclass
class FirstSeenEncoder(Stage, Estimator):
    """Index levels from 0 by first appearance in ``key`` order; null and unseen map to -1."""

    columns: Sequence[str]
    key: str

    def _fit(self, dataset: DataFrame) -> LevelCodes:
        mapping_df = levels.build_first_seen_dictionary(dataset, self.columns, self.key)
        return LevelCodes.of(mapping_df, self.columns, missing=-1)
