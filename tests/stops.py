"""Fault injection for interrupting a job immediately before or after a commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tierscope.sources.files import HadoopFileSystem


@contextmanager
def stopped_at_commit(number: int = 1, *, published: bool = False) -> Iterator[None]:
    """Interrupt the enclosed job just before commit `number` (1-based), or just after it if `published` is true."""
    original_publish = HadoopFileSystem.publish_text
    commit_counter = count(1)

    def publish_with_fault(fs: HadoopFileSystem, *args: str) -> None:
        should_interrupt = next(commit_counter) == number
        if published or not should_interrupt:
            original_publish(fs, *args)
        if should_interrupt:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(HadoopFileSystem, "publish_text", publish_with_fault)
        yield
