"""Memory that Python workers give back between tasks.

A worker process serves many tasks and otherwise keeps what the last one took,
while other workers and the JVM need it.  Waiting a few seconds first lets the
tasks of one stage share what they remember.
"""

from __future__ import annotations

import ctypes
import sys
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa

IDLE_SECONDS = 3.0

_waiting: threading.Timer | None = None
_forgetting: set[Callable[[], None]] = set()


def forget_when_idle(forget: Callable[[], None]) -> None:
    """Call ``forget`` each time this process has been idle for a while."""
    _forgetting.add(forget)


def _give_back() -> None:
    for forget in _forgetting:
        forget()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)


@contextmanager
def given_back_when_idle() -> Iterator[None]:
    """Give free memory back to the system unless another such block follows soon."""
    global _waiting
    if _waiting:
        _waiting.cancel()
    try:
        yield
    finally:
        _waiting = threading.Timer(IDLE_SECONDS, _give_back)
        _waiting.daemon = True
        _waiting.start()
