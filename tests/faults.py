"""Fault injection for simulating a node failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

_FAULT_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject an error at, or just ``after``, a method's nth call and expect the block to raise it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_fault(*args: object) -> object:
        if next(call_counter) != call:
            return original(*args)
        if after:
            original(*args)
        raise RuntimeError(_FAULT_MESSAGE)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_fault)
        with pytest.raises(Exception, match=_FAULT_MESSAGE):
            yield
