"""Per-neighborhood regressions of log price on overall quality."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, log, sqrt

from hearthmart.models.grouped import fit_hierarchical_lines, fit_independent_lines
from hearthmart.plans.houses.tables import PRICE, read_train
from hearthmart.sources.outputs import JobOutput

_ROLES = {"x": "overall_qual", "y": "log_price", "group": "neighborhood"}


def _log_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_train(spark, data_dir).withColumn("log_price", log(PRICE))


def neighborhood_regressions(
    spark: SparkSession, data_dir: str, prior_sd: float = 1.0
) -> DataFrame:
    """Fit an independent Bayesian linear regression for each neighborhood."""
    coefficients_df = fit_independent_lines(
        _log_prices(spark, data_dir), **_ROLES, prior_sd=prior_sd
    )
    return coefficients_df.withColumnRenamed("rows", "houses")


def neighborhood_hierarchical_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a hierarchical regression, using partial pooling to stabilize small neighborhoods.

    Reports the shared estimates and whether the fit converged.
    """
    fit = fit_hierarchical_lines(_log_prices(spark, data_dir), **_ROLES)
    with JobOutput(spark, "neighborhood_hierarchical_model", output_dir) as output:
        output.report("fit", [{"converged": fit.converged, **asdict(fit.shared)}])
    return fit.lines.withColumnRenamed("rows", "houses").withColumns(
        {
            "shared_intercept": lit(fit.shared.intercept),
            "shared_slope": lit(fit.shared.slope),
            "noise_sd": sqrt(lit(fit.shared.noise_variance)),
        }
    )
