"""Tables that Python workers keep between tasks, one at a time.

Spark reuses its Python workers. A table that makes one step fast, such as the numbers of known words, would
otherwise stay in memory while all later steps of the session run and build their own.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa

_held: list[tuple[object, Callable[[], None]]] = []


def hold(table: object, clear: Callable[[], None]) -> None:
    """Says that this worker now uses ``table``; ``clear`` is called as soon as it uses another one."""
    if _held and _held[0][0] is table:
        return
    for _, drop in _held:
        drop()
        pa.default_memory_pool().release_unused()
    _held[:] = [(table, clear)]
