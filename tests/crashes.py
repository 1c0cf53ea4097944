"""Fault injection helpers for streaming job tests. All crashes are simulated."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from recordflow.plans.index import all_jobs, load_reference_sql
from recordflow.sources.batches import BatchTable
from recordflow.sources.stored import DayPartitionedTable
from tests.support import list_data_files, run_sql


def inject_crashes(monkeypatch):
    """Fail the stream right after any table writes a new batch, before anything else is saved."""
    original_append = BatchTable.append

    def append_then_crash(table, *args, **kwargs):
        next_id_before = table.next_batch_id()
        batch_id = original_append(table, *args, **kwargs)
        if table.next_batch_id() != next_id_before:
            raise RuntimeError("planned crash")
        return batch_id

    def crash_after_change(write):
        def write_then_crash(table, *args):
            files_before = list_data_files(Path(table.path))
            write(table, *args)
            if list_data_files(Path(table.path)) != files_before:
                raise RuntimeError("planned crash")

        return write_then_crash

    monkeypatch.setattr(BatchTable, "append", append_then_crash)
    for name in ("append", "replace_days"):
        monkeypatch.setattr(
            DayPartitionedTable,
            name,
            crash_after_change(getattr(DayPartitionedTable, name)),
        )


def drain_through_crashes(make_job, *sources):
    for _ in range(30):
        try:
            make_job().drain(*(source.stream() for source in sources))
            return make_job().result()
        except StreamingQueryException as exc:
            assert "planned crash" in str(exc)
    pytest.fail("the job makes no progress")


def split_rows(rows, order_by=(), num_splits=3):
    Random(3).shuffle(rows)
    rows.sort(key=lambda row: [row[column] for column in order_by])
    return [
        rows[len(rows) * i // num_splits : len(rows) * (i + 1) // num_splits]
        for i in range(num_splits)
    ]


def expected_result(job_name, data_dir):
    return run_sql(load_reference_sql(all_jobs()[job_name]), data_dir)
