"""Tests for Python worker memory usage between tasks, as reported by Linux."""

import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np

from loadledger.llm.frames import BroadcastValue

# Allocates many small arrays, frees 90% (the allocator retains that memory), then runs a task.
WORKER_SCRIPT = """
import re
from pathlib import Path

import numpy as np
import pyarrow as pa

from loadledger.llm.words import chunks


def resident_mb():
    return int(re.search(r"RssAnon:\\s*(\\d+)", Path("/proc/self/status").read_text())[1]) >> 10


batch = pa.record_batch({"text": ["some words"]})
kept = [np.ones(8_000) for _ in range(3_000)][::-10]
before = resident_mb()
list(chunks([batch]))
print(before - resident_mb())
"""


def test_worker_releases_freed_memory_after_last_batch():
    root = Path(__file__).parents[2]

    released_mb = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], cwd=root
    )

    assert int(released_mb) > 100


def test_broadcast_array_is_deserialized_without_extra_copy(spark):
    array = np.arange(2_000_000)
    broadcast = BroadcastValue(spark, array)

    tracemalloc.start()
    try:
        deserialized = broadcast.value
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert np.array_equal(deserialized, array)
    assert deserialized.flags.writeable
    assert peak_bytes < 1.5 * array.nbytes
