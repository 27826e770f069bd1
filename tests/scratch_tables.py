"""Helpers for measuring the intermediate tables a job materialises."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.dataset as ds

from chartwright.sources.scratch import new_scratch_path


def max_scratch_row_count(spark):
    """Return the row count of the largest table in the current scratch scope."""
    scratch_dir = Path(urlparse(new_scratch_path(spark)).path).parent
    return max(
        ds.dataset(table_path).count_rows() for table_path in scratch_dir.iterdir()
    )
