"""Inject write errors to simulate a cluster failure partway through a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from kerbline.sources.folders import BatchTable


@contextmanager
def stopped_before_writing(table: str) -> Iterator[None]:
    """Make batch writes to the given table fail, and assert that the enclosed job raises the injected error."""
    original_write = BatchTable.write

    def write_or_fail(self: BatchTable, *args: object, **kwargs: object) -> int:
        if self.path.endswith(f"/{table}"):
            raise OSError("stopped for the test")
        return original_write(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        monkeypatch.setattr(BatchTable, "write", write_or_fail)
        yield
