import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Binarizer

from hearthmart.features.columns import (
    Assemble,
    DropColumns,
    ReplaceSubstrings,
    ParallelEstimators,
    WeightedSums,
)
from hearthmart.features.components import PrincipalComponents
from hearthmart.features.encoders import FrequencyRankEncoder
from hearthmart.features.imputers import FillGroupMedian
from hearthmart.features.indicators import OneHotEncoder
from hearthmart.features.scaling import SkewCorrector, Standardizer
from tests.helpers import create_labelled_vectors_df, rows, values


def test_standardizer_uses_population_stddev_of_training_data(spark):
    schema = "id int, x int, c int, e int"
    train_df = spark.createDataFrame([(0, 1, 5, None), (1, 3, 5, None)], schema)
    test_df = train_df.union(
        spark.createDataFrame([(2, 6, 9, 9), (3, None, None, 0)], train_df.schema)
    )
    scaled_df = Standardizer(["x", "c", "e"]).fit(train_df).transform(test_df)
    assert rows(scaled_df) == [
        (0, -1, 0, None),
        (1, 1, 0, None),
        (2, 4, 0, 0),
        (3, None, None, 0),
    ]


def test_only_skewed_columns_are_corrected(spark):
    df = spark.createDataFrame(
        [(i, x, x, "text") for i, x in enumerate([0, 1, 2, 50])],
        ["id", "area", "price", "roof"],
    )
    model = SkewCorrector(threshold=0.75, power=0.5, exclude=["price"]).fit(df)
    assert model.columns == ["area"]
    assert values(model.transform(df), "area") == pytest.approx(
        2 * np.sqrt([1, 2, 3, 51]) - 2
    )


def test_weighted_sums_propagate_nulls_and_do_not_overflow(spark):
    df = spark.createDataFrame(
        [(0, 2**31 - 1, 2), (1, 1, None)], "id int, a int, b int"
    )
    summed_df = WeightedSums({"total": {"a": 1, "b": 0.5}}).transform(df)
    assert values(summed_df, "total") == [2**31, None]


def test_pca_keeps_fewest_components_reaching_variance_threshold(spark):
    rng = np.random.default_rng(5)
    rotation = np.linalg.qr(rng.normal(size=(4, 4)))[0]
    points = rng.normal(size=(200, 4)) * [10, 5, 1, 0.1] @ rotation + 100
    df = create_labelled_vectors_df(spark, points, np.zeros(200))
    model = PrincipalComponents(0.95).fit(df)
    scores = np.array(values(model.transform(df), "features"))

    centred = points - points.mean(axis=0)
    axes = np.linalg.svd(centred)[2][:2]
    np.testing.assert_allclose(np.abs(scores), np.abs(centred @ axes.T), atol=1e-8)
    assert all(axis[np.abs(axis).argmax()] > 0 for axis in model.axes)


@pytest.fixture
def pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            ReplaceSubstrings(["wall"], {"Brk": "Brick"}),
            FillGroupMedian("area", "place"),
            ParallelEstimators(
                [FrequencyRankEncoder(["place"]), OneHotEncoder(["wall"], True, True)]
            ),
            Standardizer(["area"]),
            Binarizer(inputCol="area", outputCol="large"),
            Assemble(["area", "place", "large"]),
        ]
    )


def test_pipeline_and_fitted_model_save_load_round_trip(spark, tmp_path, pipeline):
    df = spark.createDataFrame(
        [
            (0, "a", "Brk", 1.0),
            (1, "a", "Wood", None),
            (2, "b", None, 5.0),
            (3, "a", "Brick", 2.0),
        ],
        ["id", "place", "wall", "area"],
    )
    pipeline.save(str(tmp_path / "recipe"))
    Pipeline.load(str(tmp_path / "recipe")).fit(df).save(str(tmp_path / "fitted"))
    actual_df = PipelineModel.load(str(tmp_path / "fitted")).transform(df)
    expected_df = pipeline.fit(df).transform(df)
    assert actual_df.columns == expected_df.columns
    assert rows(actual_df, "id") == rows(expected_df, "id")


def test_load_rejects_classes_outside_package(spark, tmp_path):
    # Write fake stage metadata that references a class outside the package.
    (tmp_path / "metadata").mkdir()
    (tmp_path / "metadata/part-00000").write_text(
        '{"class": "io.StringIO", "fields": {}}'
    )
    with pytest.raises(ValueError, match="may not name"):
        DropColumns.load(str(tmp_path))
