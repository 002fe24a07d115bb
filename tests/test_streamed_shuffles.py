"""Tests that partition counts are capped for streamed shuffle writes, provided tasks stay small."""

import re
from functools import partial

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.layers import silver
from tallyhouse.operators.frames import repartition_by_key
from tallyhouse.storage.scratch import materialise
from tests import shop
from tests.results import to_sorted_rows
from tests.shop import make_line


@pytest.fixture
def run_sliced(spark, monkeypatch, writes):
    """Return a job runner over 300 lines in 300 time buckets, each resent with a new price."""
    timestamps = [
        f"2024-03-{day:02} {hour:02}:00:00"
        for day in range(1, 31)
        for hour in range(8, 18)
    ]
    lines = [
        make_line(ts, at=ts, quantity="1", price=price)
        for price in "23"
        for ts in timestamps
    ]
    monkeypatch.setattr(
        silver, "load_raw_lines", lambda *_: shop.make_history_df(spark, lines)
    )
    monkeypatch.setattr(
        silver, "deal_by_period", partial(silver.deal_by_period, lines_per_task=8)
    )

    def run_job(job_name: str):
        result_df = materialise(JOBS[job_name](spark, "unused"))
        plans = "".join(write.plan for write in writes)
        (num_partitions,) = re.findall(
            r"Exchange hashpartitioning\(_period.*_bucket\S+ (\d+)\)", plans
        )
        return result_df, int(num_partitions)

    return run_job


@pytest.mark.parametrize(
    ("parts", "tasks"), [(150, 150), (201, 200), (800, 200), (801, 801)]
)
def test_repartition_by_key_caps_partitions_only_while_tasks_stay_small(
    spark, capsys, parts, tasks
):
    repartition_by_key(spark.range(10), parts, "id").explain()
    assert f", {tasks}), REPARTITION" in capsys.readouterr().out


def test_silver_transactions_caps_shuffle_partitions(run_sliced):
    transactions_df, num_partitions = run_sliced("silver_transactions")
    assert num_partitions == 200
    assert to_sorted_rows(transactions_df.select("source_row")) == [
        (n,) for n in range(301, 601)
    ]


def test_fact_sales_caps_shuffle_partitions_and_prunes_description(run_sliced, writes):
    fact_df, num_partitions = run_sliced("gold_fact_sales")
    assert num_partitions == 200 and not any(
        "description" in write.columns for write in writes
    )
    assert to_sorted_rows(fact_df.select("gross_revenue")) == [(3,)] * 300
