"""Quality history, batch summary generation and tool-call answers."""

import datetime as dt
import os

from pyspark.sql import functions as F
from courtlens.plans import quality as PQL
from tests.helpers import rows_of


def test_monitor_history_appends_runs(spark, small_dir, scratch):
    history = os.path.join(scratch, "history")
    PQL.dq_monitor_history(spark, small_dir, history, dt.datetime(2025, 1, 1))
    out = PQL.dq_monitor_history(spark, small_dir, history, dt.datetime(2025, 1, 2))
    assert out.count() == 18 and out.select("measured_at").distinct().count() == 2
    first = out.where(F.col("measured_at") == dt.datetime(2025, 1, 1)).drop("measured_at")
    assert rows_of(first) == rows_of(PQL.dq_expectation_report(spark, small_dir))
