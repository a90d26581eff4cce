"""Fault injection for interrupting a job mid-commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from holdshelf.sources import files


@contextmanager
def stopped_at_commit(number: int = 1) -> Iterator[None]:
    """Inject and expect a failure in the nth commit, between the data write and the marker write."""
    commit_counter = count(1)
    original_write_text = files.write_text

    def write_or_fail(spark, path, text="", **options):
        if not text and next(commit_counter) == number:
            raise InterruptedError("stopped by the test")
        original_write_text(spark, path, text, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(files, "write_text", write_or_fail)
        yield
