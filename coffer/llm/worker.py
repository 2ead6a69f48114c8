"""What a Python worker keeps in memory from one task to the next.

Spark runs the tasks of several stages in the same workers. An operator that keeps words it
has seen claims the worker first, which frees what another operator has left there; else
every stage's words would stay beside those of the next.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa


def nothing() -> None:
    """For operators that keep nothing but want the room."""


_free: Callable[[], object] = nothing


def claim(free: Callable[[], object] = nothing) -> None:
    """Frees what another operator keeps in this worker. ``free`` drops what the caller is about to keep."""
    global _free
    if free is not _free:
        _free()
        pa.default_memory_pool().release_unused()
        _free = free
