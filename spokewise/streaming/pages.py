"""Streaming state in pages: many keys share one group and one stored value.

A Python call for each group costs about a millisecond, so a micro-batch with
many keys is worked off page by page. A batch reads and writes only the pages its
keys fall into. The number of pages is fixed for the life of a checkpoint; with
more of them a page is smaller, and a batch of few keys touches less of the state.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PAGES = 1024


def page_of(key: str, pages: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(pages)).alias("page")


def packed(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(page: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(page).read_pandas()
