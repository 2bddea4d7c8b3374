"""Helpers for capturing a job's intermediate Parquet writes and their physical plans."""

import io
from contextlib import contextmanager, redirect_stdout
from unittest import mock

from pyspark.sql import DataFrameWriter


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def parquet_writes():
    """Capture the physical plan of each Parquet write in the block, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield plans
