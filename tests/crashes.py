"""Fault injection for simulating job crashes at commit boundaries."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from ledgerhound.sources.files import HadoopFileSystem


@contextmanager
def crash_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject a crash just before (or ``after``) the ``number``-th commit and assert that the block raises it."""
    commit_counter = count(1)
    original_create = HadoopFileSystem.create

    def create_or_crash(fs: HadoopFileSystem, path: str, content: bytes) -> bool:
        if next(commit_counter) != number:
            return original_create(fs, path, content)
        if after:
            original_create(fs, path, content)
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(HadoopFileSystem, "create", create_or_crash)
        yield
