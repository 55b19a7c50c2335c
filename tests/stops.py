"""Fault injection helpers: crash a job mid-run, or corrupt files that it should not read."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from orderlapse.sources.stored import StoredTable


@contextmanager
def stopped_at(table_name, finished=False):
    """Inject and expect a crash just before a table write commits (just after if ``finished``)."""
    original_write = StoredTable._write

    def write_and_fail(table, df, folder, *args):
        original_write(table, df, folder, *args)
        if Path(table.path).name == table_name:
            if not finished:
                (Path(folder) / "_SUCCESS").unlink()
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(StoredTable, "_write", write_and_fail)
        yield


@contextmanager
def unreadable(files):
    """Temporarily corrupt the given files so that the enclosed job fails if it reads them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
