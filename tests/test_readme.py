import re
from pathlib import Path

import pytest

from hearthmart.cli import find_jobs
from hearthmart.plans.houses.tables import read_test, read_train

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_readme_lists_every_job():
    assert [name for name in find_jobs() if f"`{name}`" not in README] == []


@pytest.mark.slow
def test_readme_example_predicts_price_for_every_house(spark, small_dir, tmp_path):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    train_df = read_train(spark, small_dir)
    test_df = read_test(spark, small_dir)
    namespace = {"sold": train_df, "unsold": test_df, "folder": str(tmp_path / "model")}
    exec(example, namespace)
    assert (
        namespace["priced"].filter("prediction BETWEEN 1e4 AND 1e7").count()
        == test_df.count()
    )
