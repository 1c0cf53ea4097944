"""Tests that the package README has a runnable example and lists every CLI job."""

import re
from importlib import resources

from recordflow.llm.__main__ import JOBS

README = (resources.files("recordflow.llm") / "README.md").read_text(encoding="utf-8")


def test_readme_example_runs(spark, sample_data, tmp_path):
    (example,) = re.findall(r"```python\n(.*?)```", README, flags=re.DOTALL)
    exec(example, {"spark": spark, "data_dir": sample_data, "folder": str(tmp_path)})
    assert (
        spark.read.parquet(str(tmp_path / "sequences")).filter("tokens = 4096").count()
        > 10
    )


def test_readme_lists_every_job():
    assert [job for job in JOBS if f"`{job.__name__}`" not in README] == []
