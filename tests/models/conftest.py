from types import SimpleNamespace

import numpy as np
import pytest

from hearthmart.models import shared_rows
from tests.brute_force import assign_consecutive_folds
from tests.helpers import create_labelled_vectors_df


@pytest.fixture(scope="module")
def problem(spark) -> SimpleNamespace:
    """Regression dataset with widely varying feature scales, a constant and a collinear feature."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(121, 5)) * [1, 100, 0.01, 5, 1] + [0, 2000, 0, 0, 7]
    y = x @ [1.0, 0.02, -50, 0, 0] + rng.normal(size=121)
    x = np.column_stack([x, np.full(121, 0.1), x[:, 0] + x[:, 3]])
    folds = assign_consecutive_folds(121, 3)
    segments = rng.choice(np.array(["a", "b", None]), 121)
    df = create_labelled_vectors_df(spark, x, y, fold=folds, segment=segments)
    return SimpleNamespace(x=x, y=y, folds=folds, segments=segments, table=df)


@pytest.fixture(scope="session")
def large(spark):
    """Dataset large enough to be packed, with low cardinality so any sample gives the same thresholds."""
    rng = np.random.default_rng(1)
    x = rng.integers(0, [2, 2, 3, 9, 20, 1, 30], (24_000, 7)).astype(float)
    y = 9 + np.sin(x).sum(axis=1) + rng.normal(size=len(x))
    return create_labelled_vectors_df(
        spark, x, y, fold=assign_consecutive_folds(len(x), 2)
    )


@pytest.fixture
def codings(monkeypatch) -> list:
    """Record each call to ``_SharedTable.coded``, which encodes a table's feature vectors."""
    calls = []
    original_coded = shared_rows._SharedTable.coded
    monkeypatch.setattr(
        shared_rows._SharedTable,
        "coded",
        lambda *args: calls.append(args) or original_coded(*args),
    )
    return calls
