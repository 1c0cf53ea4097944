"""Check that the README examples run and that the README lists every job."""

import re
from pathlib import Path

from recordflow.plans.index import all_jobs

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_examples_run(spark, sample_data, tmp_path):
    examples = re.findall(r"```python\n(.*?)```", README, flags=re.DOTALL)
    assert examples
    for example in examples:
        exec(
            example, {"spark": spark, "data_dir": sample_data, "folder": str(tmp_path)}
        )


def test_every_job_is_listed():
    assert [name for name in all_jobs() if f"`{name}`" not in README] == []
