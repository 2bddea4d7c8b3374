"""Fault injection for simulating job failures at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from logwake.sources.store import Store


@contextmanager
def stopped_at_commit(after: bool = False) -> Iterator[None]:
    """Fail the enclosed job once its rows are written: before the commit, or after it if `after` is set."""
    original_commit = Store.commit

    def failing_commit(store: Store, *args: int) -> None:
        if after:
            original_commit(store, *args)
        raise RuntimeError("stopped by the test")

    with patch.object(Store, "commit", failing_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
