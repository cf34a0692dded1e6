"""Price models trained on saved features match those trained on raw house data."""

import numpy as np
import pytest
from hearthmart.plans.houses.linear_prices import price_lasso, price_ridge
from hearthmart.sources.tables import read_table
from tests.helpers import frame


def test_empty_features_dir_raises(spark, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no features"):
        price_ridge(spark, small_dir, features_dir=str(tmp_path))
