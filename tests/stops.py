"""Fault injection helpers that simulate an application crash during a write."""

from contextlib import contextmanager
from unittest import mock

import pytest

from rigline.sources.storage import Location
from rigline.sources.stored import StoredTable


@contextmanager
def stopped_before_note(ending: str, times_allowed: int = 0):
    """Inject and expect a failure before JSON metadata is written to a path ending in ``ending``."""
    original_write = Location.write_json
    allowed_writes = iter(range(times_allowed))

    def write_or_fail(location, document):
        if location.qualified().endswith(ending) and next(allowed_writes, None) is None:
            raise RuntimeError("stopped by the test")
        original_write(location, document)

    with mock.patch.object(Location, "write_json", write_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def stopped_after_append():
    """Inject and expect a failure after rows are appended but before the batch is committed."""
    original_append = StoredTable.append_missing

    def append_and_fail(*args):
        original_append(*args)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(StoredTable, "append_missing", append_and_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def stopped_before_renaming():
    """Inject and expect a failure after an export is written but before its files are renamed."""
    error = RuntimeError("stopped by the test")
    with mock.patch.object(Location, "change_suffixes", side_effect=error):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
