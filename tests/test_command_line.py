"""Tests for listing and running jobs from the command line."""

import pytest

from recordflow.__main__ import main
from recordflow.plans.index import all_jobs
from recordflow.plans.topics.jobs import topic_list
from tests.support import collect_sorted_rows


def test_lists_jobs_with_descriptions(capsys):
    main([])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_writes_result_to_output_path(spark, sample_data, tmp_path):
    main(["topic_list", sample_data, "--output", str(tmp_path / "topics")])
    output_df = spark.read.parquet(str(tmp_path / "topics"))
    assert collect_sorted_rows(output_df) == collect_sorted_rows(
        topic_list(spark, sample_data)
    )


@pytest.mark.parametrize("arguments", [["no_such_job", "data"], ["topic_list"]])
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
