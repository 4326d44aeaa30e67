"""Inject a failure after a job has written its rows but before it commits them."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from slopewise.sources.files import VersionedJsonStore


@contextmanager
def stop_before_commit(number: int) -> Iterator[None]:
    """Fail the `number`-th commit (1-based) and assert that the enclosed code raises."""
    publish = VersionedJsonStore.publish
    attempts = count(1)

    def flaky_publish(*args) -> None:
        if next(attempts) == number:
            raise OSError("stopped for the test")
        publish(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for"
    ):
        patch.setattr(VersionedJsonStore, "publish", flaky_publish)
        yield
