"""Helpers for inspecting the physical plans of a job's result and intermediate writes."""

import re
from contextlib import ExitStack, contextmanager, redirect_stdout
from io import StringIO
from threading import Lock
from unittest import mock

from pyspark.sql import DataFrameWriter

_stdout_lock = Lock()


def explain_plan(df, mode="simple"):
    with _stdout_lock, redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def parse_shuffles(*plans):
    """Return each exchange's partitioning and origin from formatted plans, without expression IDs."""
    plan_text = re.sub(r"#\d+L?", "", "".join(plans))
    return re.findall(r"\) Exchange\n.*\nArguments: (.*), \[plan_id", plan_text)


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet or text write inside the block."""
    plans = []

    def with_plan_capture(write):
        def capture_and_write(writer, *args, **kwargs):
            plans.append(explain_plan(writer._df, "formatted"))
            write(writer, *args, **kwargs)

        return capture_and_write

    with ExitStack() as patches:
        for method_name in ("parquet", "text"):
            wrapper = with_plan_capture(getattr(DataFrameWriter, method_name))
            patches.enter_context(
                mock.patch.object(DataFrameWriter, method_name, wrapper)
            )
        yield plans
