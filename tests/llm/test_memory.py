"""What Python processes hold at once, and give back."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa

from spokewise.llm.neighbours import TERMS, fit_space
from spokewise.llm.text import pieces


def megabytes() -> int:
    with open("/proc/self/smaps_rollup") as found:
        return int(re.search(r"\nPss_Anon:\s+(\d+)", found.read())[1]) // 1024


def test_freed_memory_is_released():
    # Small enough for the C library's heap, where one array in use at the end keeps all.
    arrays = [np.ones(100_000, np.uint8) for _ in range(3000)]
    in_use = arrays[-1]
    del arrays
    before = megabytes()
    batch = pa.RecordBatch.from_pydict({"text": ["a", "b"]})
    assert sum(part.num_rows for part in pieces([batch], "text", 10)) == 2
    assert megabytes() < before - 200 and in_use.all()


def test_term_counts_are_held_once():
    counts = np.random.default_rng(5).poisson(0.2, (2000, TERMS)).astype(np.float32)
    size = counts.nbytes
    tracemalloc.start()
    space = fit_space(counts, np.arange(2000) % 2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert space.vectors.shape == (2000, 64) and most < size / 2
