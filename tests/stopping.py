"""Fault injection for interrupting a job at a chosen point."""

from __future__ import annotations

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from wagebasket.sources.files import Folder


@contextmanager
def stopped_after(changes: int):
    """Interrupt the job after it publishes `changes` batches or editions, and assert it raises."""
    original_move, published = Folder.move, []

    def move_or_interrupt(folder, source, target):
        if not target.startswith(("batch=", "edition=")):
            original_move(folder, source, target)
            return
        if len(published) < changes:
            original_move(folder, source, target)
            published.append(target)
        if len(published) >= changes:
            raise InterruptedError("stopped by the test")

    with (
        patch.object(Folder, "move", move_or_interrupt),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
