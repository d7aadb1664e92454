"""Fault injection that simulates a job crashing at a given step."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest


class InjectedFailure(Exception):
    """Raised by a test to simulate a job failure."""


@contextmanager
def stopping_at(
    owner: object, step: str, reported_as: type[Exception] = InjectedFailure
) -> Iterator[None]:
    """Patch ``step`` on ``owner`` to fail, and assert that the block calls it and raises ``reported_as``."""
    with mock.patch.object(
        owner, step, side_effect=InjectedFailure
    ) as patched, pytest.raises(reported_as):
        yield
    assert patched.called
