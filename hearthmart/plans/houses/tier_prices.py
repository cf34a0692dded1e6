"""Linear price models trained separately for each market tier.

A single scan collects the moments for every tier and fold. Folds are contiguous ranges of house ids
within a tier, so each tier gets every fold regardless of how the ids are distributed.
"""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from hearthmart.functions.numeric import truncate
from hearthmart.models.linear import (
    LeastSquares,
    MomentRegressor,
    PenalisedRegressor,
    sorted_coefficients,
)
from hearthmart.models.moments import GroupedMoments, collect_moments
from hearthmart.models.subsets import RoutedModel
from hearthmart.models.target import LOG
from hearthmart.operators.joins import lookup_join
from hearthmart.operators.metrics import add_residual, score
from hearthmart.operators.ordering import add_row_number
from hearthmart.operators.reshape import union_with_source_tag
from hearthmart.operators.splits import fold_for_position
from hearthmart.parallel import map_concurrently
from hearthmart.plans.houses import recipes
from hearthmart.plans.houses.linear_prices import (
    ELASTIC_NET_PATHS,
    LASSO_PATHS,
    RIDGE_PATHS,
)
from hearthmart.plans.houses.matrix import HouseMatrix, select_split
from hearthmart.plans.houses.pricing import (
    PREDICTED_PRICE,
    REPORT_FOLDS,
    PriceModels,
    export_predictions,
)
from hearthmart.plans.houses.tables import KEY, PRICE, SPLIT, read_houses
from hearthmart.sources.outputs import JobOutput
from hearthmart.sources.tables import read_table, create_df_from_tuples
from hearthmart.validation.penalties import build_fold_rmse_rows, search_penalties

FOLD_COUNTS = {"search_fold": 5, "fold": REPORT_FOLDS}
# Model family -> (candidate regularization paths, cross-validation fold column).
MODEL_FAMILIES = {
    "lasso": (LASSO_PATHS, "search_fold"),
    "ridge": (RIDGE_PATHS, "search_fold"),
    "elastic_net": (ELASTIC_NET_PATHS, "fold"),
}

_FIXED_L1_RATIOS = {"lasso": 1.0, "ridge": 0.0}


@dataclass(frozen=True)
class TierStudy:
    """The rank-encoded feature matrix with a ``tier`` column, and the moments of each tier."""

    matrix: HouseMatrix
    tiers: Mapping[str, GroupedMoments]

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "TierStudy":
        """Build the feature matrix and per-tier moments from the tables in ``data_dir``."""
        tier_lookup = read_table(spark, data_dir, "neighborhood_tiers")
        houses = lookup_join(
            read_houses(spark, data_dir), tier_lookup, ["neighborhood"]
        )
        matrix = HouseMatrix.prepare(houses, recipes.main_recipe("ranked"))
        train_df = matrix.training(LOG).dropna(subset="tier")
        position_and_size = col("position"), col("houses")
        fold_cols = {
            name: fold_for_position(*position_and_size, count)
            for name, count in FOLD_COUNTS.items()
        }
        folds_df = add_row_number(train_df, [KEY], ["tier"], size="houses").withColumns(
            fold_cols
        )
        moments = collect_moments(folds_df, [*fold_cols, "held_out", "tier"])
        return cls(
            matrix,
            {tier: moments.only("tier", tier) for tier in moments.values("tier")},
        )

    def houses(self, tier: str) -> int:
        """Return the number of training rows in ``tier``."""
        return round(self.tiers[tier].total().count)

    def tune(
        self, least_houses: int
    ) -> dict[tuple[str, str], tuple[PenalisedRegressor, list]]:
        """Return the best regressor and all candidate scores for each tier and model family.

        Tiers with fewer than ``least_houses`` training rows are skipped.
        """
        spark = self.matrix.train.sparkSession
        eligible_tiers = [
            tier for tier in self.tiers if self.houses(tier) >= least_houses
        ]
        pairs = list(itertools.product(eligible_tiers, MODEL_FAMILIES))
        search_results = map_concurrently(
            lambda pair: search_penalties(
                spark, self.tiers[pair[0]], *MODEL_FAMILIES[pair[1]]
            ),
            pairs,
        )
        return dict(zip(pairs, search_results))

    def models(self, regressors: Mapping[str, MomentRegressor]) -> PriceModels:
        """Fit holdout and final submodels for each tier that has a regressor and training rows."""
        final_models = {
            tier: regressor.solve(self.tiers[tier].total())
            for tier, regressor in regressors.items()
        }
        holdout_models = {
            tier: regressor.solve(self.tiers[tier].within("held_out", False))
            for tier, regressor in regressors.items()
            if False in self.tiers[tier].values("held_out")
        }
        return PriceModels(
            self.matrix,
            LOG,
            RoutedModel("tier", holdout_models),
            RoutedModel("tier", final_models),
        )

    def fold_rows(self, regressors: Mapping[str, MomentRegressor]) -> list[dict]:
        """Build report rows with the RMSE for each tier and fold."""
        return [
            {"tier": tier, **row}
            for tier, regressor in regressors.items()
            for row in build_fold_rmse_rows(regressor, self.tiers[tier], "fold")
        ]


def price_by_tier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whole-dollar prices with one least-squares model per market tier.

    Houses with no tier, or in a tier with no training rows, get no prediction.
    """
    study = TierStudy.of(spark, data_dir)
    regressors = dict.fromkeys(study.tiers, LeastSquares())
    with JobOutput(spark, "price_by_tier", output_dir) as output:
        output.report("fold_scores", study.fold_rows(regressors))
        predictions = study.models(regressors).publish(output, whole_dollars=True)
    return predictions.select(SPLIT, KEY, "tier", PREDICTED_PRICE)


def tier_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's best lasso, ridge and elastic net parameters and cross-validation RMSE.

    A tier with a single house cannot be cross-validated, so its results are null.
    """
    study = TierStudy.of(spark, data_dir)
    results = dict.fromkeys(itertools.product(study.tiers, MODEL_FAMILIES), [None] * 4)
    for pair, (_, scores) in study.tune(least_houses=2).items():
        (best,) = [row for row in scores if row["is_best"]]
        rmse_values = best["train_mse"] ** 0.5, best["test_mse"] ** 0.5
        results[pair] = best["alpha"], best.get("l1_ratio"), *rmse_values
    rows = [
        (tier, family, study.houses(tier), *best)
        for (tier, family), best in results.items()
    ]
    schema = """tier string, model string, houses bigint, alpha double, l1_ratio double,
        train_rmse double, test_rmse double"""
    return create_df_from_tuples(spark, rows, schema)


def price_tuned_by_tier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict prices with lasso, ridge and elastic net models tuned per market tier.

    A tier needs at least ten training rows. Each model family's report directory holds its
    per-tier candidates, fold scores, holdout scores and coefficients. Holdout residuals and test
    predictions are also written.
    """
    study = TierStudy.of(spark, data_dir)
    search_results = study.tune(least_houses=REPORT_FOLDS)

    def publish_family(family: str) -> DataFrame:
        family_results = {
            tier: result
            for (tier, name), result in search_results.items()
            if name == family
        }
        best_regressors = {
            tier: regressor for tier, (regressor, _) in family_results.items()
        }
        candidates = [
            {"tier": tier, **row}
            for tier, (_, rows) in family_results.items()
            for row in rows
        ]
        output.report(f"{family}/candidates", candidates)
        l1_ratios = {
            t: _FIXED_L1_RATIOS.get(
                family, getattr(best_regressors[t], "l1_ratio", None)
            )
            for t in best_regressors
        }
        return _write_family_outputs(output, study, family, best_regressors).select(
            SPLIT,
            KEY,
            "tier",
            _tier_value_if_predicted(
                {tier: best_regressors[tier].alpha for tier in best_regressors}
            ).alias("alpha"),
            _tier_value_if_predicted(l1_ratios).alias("l1_ratio"),
            PREDICTED_PRICE,
        )

    with JobOutput(spark, "price_tuned_by_tier", output_dir) as output:
        return union_with_source_tag(
            dict(zip(MODEL_FAMILIES, map_concurrently(publish_family, MODEL_FAMILIES))),
            "model",
        )


def _tier_value_if_predicted(values_by_tier: Mapping[str, float]) -> Column:
    cases = [when(col("tier") == tier, value) for tier, value in values_by_tier.items()]
    value = coalesce(*cases, lit(None).cast("double"))
    return when(col(PREDICTED_PRICE).isNotNull(), value)


def _write_family_outputs(
    output: JobOutput,
    study: TierStudy,
    family: str,
    best_regressors: Mapping[str, PenalisedRegressor],
) -> DataFrame:
    models = study.models(best_regressors)
    predictions = models.prices()
    holdout_df = select_split(predictions, "holdout")
    test_df = select_split(predictions, "test")
    holdout_df = holdout_df.dropna(subset=PREDICTED_PRICE)
    coefficients = [
        {"tier": tier, **row}
        for tier, model in models.final.models.items()
        for row in sorted_coefficients(model, study.matrix.names)
    ]
    output.report(f"{family}/coefficients", coefficients)
    output.report(f"{family}/fold_scores", study.fold_rows(best_regressors))
    scores = score(holdout_df, PRICE, PREDICTED_PRICE, groups=["tier"])
    output.report(f"{family}/holdout_scores", scores)
    output.table(
        f"{family}/holdout_residuals", add_residual(holdout_df, "label", "prediction")
    )
    if family == "lasso":
        test_df = test_df.withColumn(PREDICTED_PRICE, truncate(col(PREDICTED_PRICE)))
    export_predictions(output, test_df, f"{family}/predictions")
    return predictions
