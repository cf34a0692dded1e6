import pytest
from pyspark.ml import Pipeline

from hearthmart.plans.houses import matrix
from tests.helpers import settings

LIMIT = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize(("own", "used"), [(None, "8000"), ("20000", "20000")])
def test_prepare_limits_codegen_method_size_and_restores_session_config(
    spark, monkeypatch, own, used
):
    limits, store = [], matrix.store
    monkeypatch.setattr(
        matrix,
        "store",
        lambda *args: limits.append(spark.conf.get(LIMIT)) or store(*args),
    )
    houses_df = spark.range(3).selectExpr(
        "id AS house_id", "'train' AS split", "id AS lot_area"
    )
    with settings(spark, {LIMIT: "20000"}):
        if own is None:
            spark.conf.unset(LIMIT)
        assert (
            matrix.HouseMatrix.prepare(houses_df, Pipeline(stages=[])).train.count()
            == 3
        )
        assert limits == [used] and spark.conf.get(LIMIT, None) == own


def test_repartitioned_training_vectors_are_written_only_once(spark, monkeypatch):
    row_counts, store = [], matrix.store
    monkeypatch.setattr(
        matrix,
        "store",
        lambda *args: row_counts.append(args[0].count()) or store(*args),
    )
    split_expr = "if(id < 5, 'train', 'test') AS split"
    houses_df = spark.range(7).selectExpr(
        "id AS house_id", split_expr, "id AS lot_area"
    )
    prepared = matrix.HouseMatrix.prepare(
        houses_df, Pipeline(stages=[]), repeatable=True
    )
    assert sorted(row.features[0] for row in prepared.train.collect()) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert row_counts == [prepared.test.count()] == [2]
