"""Memory of the worker processes in which the operators' functions run."""

from __future__ import annotations

import ctypes
import os

import pyarrow as pa

# What a step keeps in the process from task to task, such as a tokenizer with its known words.
kept: dict[str, object] = {}
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None


def release_unused(same_step: bool = False) -> None:
    """Give memory that earlier batches have freed back to the system.

    Arrow and the C library keep freed blocks for later. A worker process runs
    one task after the other, so the most that any step ever needed would stay
    taken while the next steps run. What those steps have ``kept`` goes as
    well, unless the caller is the ``same_step`` and still needs it.
    """
    if not same_step:
        kept.clear()
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)
