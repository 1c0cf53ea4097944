"""Tests for incremental runs: with a state directory, a rerun processes only new files."""

import pyarrow.parquet as pq
import pytest

from recordflow import settings
from recordflow.plans.index import all_jobs, load_reference_sql
from recordflow.schemas import TABLE_SCHEMAS
from tests.support import assert_tables_equal, run_sql, session_with, side_by_side

LOG = ("topic_records", ["appended_at"])
DRAFTS = ("order_drafts", ["draft_id"])
REQUESTS = ("order_requests", ["received_at", "request_id"])
SCRAPES = ("scrape_bodies", ["scraped_at"])

# Maps each job to the table that grows between runs and the columns that define its arrival order.
INCREMENTAL_INPUTS = {
    "purchases_publish": DRAFTS,
    "purchases_consume": LOG,
    "lines_publish": ("console_inputs", ["input_id"]),
    "lines_consume": ("topic_records", ["record_offset"]),
    "food_orders_publish": DRAFTS,
    "posts_publish": ("post_drafts", ["post_id"]),
    "posts_consume": LOG,
    "chat_publish": ("console_inputs", ["started_at", "input_id"]),
    "topics_subscribe": LOG,
    "topic_archive": LOG,
    "topic_append": DRAFTS,
    "topic_repartition": LOG,
    "delivery_receipts": LOG,
    "delivery_timeouts_stream": LOG,
    "dedupe_retries_stream": LOG,
    "advance_positions": ("poll_results", ["polled_at"]),
    "drain_and_resume": LOG,
    "metrics_collect": SCRAPES,
    "target_outages_stream": SCRAPES,
    "shop_orders_intake": REQUESTS,
    "shop_daily_revenue": REQUESTS,
    "shop_notifications_stream": ("order_requests", ["received_at"]),
    "product_price_history": ("catalog_pages", ["body_text"]),
    "metrics_retain": ("metric_samples", ["sample_ts"]),
    "topic_compact": LOG,
    "topic_convert_stream": LOG,
}

# Printed block numbering restarts at 0 on every run.
RUN_DEPENDENT_COLUMNS = ("ordinal", "block")


@pytest.fixture(scope="module")
def results(spark, request, sample_data, tmp_path_factory):
    root = tmp_path_factory.mktemp("scheduled")

    def run_twice(name):
        data_dir, (incremental_table, sort_columns) = (
            root / name / "data",
            INCREMENTAL_INPUTS[name],
        )
        tables = {
            table: pq.read_table(f"{sample_data}/{table}.parquet")
            for table in TABLE_SCHEMAS
        }
        sorted_rows = tables[incremental_table].sort_by(
            [(column, "ascending") for column in sort_columns]
        )
        midpoint = len(sorted_rows) // 2
        batches = [
            {**tables, incremental_table: sorted_rows[:midpoint]},
            {incremental_table: sorted_rows[midpoint:]},
        ]
        session = session_with(spark, {settings.STATE_DIR: str(root / name / "state")})
        for batch_id, batch in enumerate(batches):
            for table, rows in batch.items():
                (data_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    rows, data_dir / f"{table}.parquet" / f"{batch_id}.parquet"
                )
            result = all_jobs()[name](session, str(data_dir))
        return result.toArrow()

    with side_by_side(request, run_twice) as futures:
        yield futures


@pytest.mark.parametrize("name", INCREMENTAL_INPUTS)
def test_incremental_runs_match_full_run(spark, request, results, sample_data, name):
    job = all_jobs()[name]
    sql = load_reference_sql(job)
    expected = run_sql(sql, sample_data) if sql else job(spark, sample_data).toArrow()
    stable_columns = [
        column
        for column in expected.column_names
        if column not in RUN_DEPENDENT_COLUMNS
    ]
    assert_tables_equal(
        results[request.node.name].result().select(stable_columns),
        expected.select(stable_columns),
    )
