"""Slices of text batches, and the memory that working on them leaves."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa

from ledgerspark.llm.common import slices


def held_mb() -> int:
    """Memory of this process without mapped files."""
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) >> 10


def test_memory_of_a_batch_goes_back_to_the_system():
    np.ones(3 << 20)  # from here on, smaller arrays are not mapped one by one
    before = held_mb()
    for _ in slices(iter([pa.record_batch({"text": ["some words"]})]), "text", 100):
        arrays = [np.ones(1 << 17) for _ in range(300)]
        last = arrays[-1]  # lies above the others, which are free now
        del arrays
    assert len(last) and held_mb() - before < 100
