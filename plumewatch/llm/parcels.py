"""Pack many small records into a few Spark rows for shuffling between blocks.

In an all-to-all shuffle of small records, per-row overhead far exceeds the payload size. Each
``parcel`` value holds all of one task's records for one destination block, as an Arrow IPC stream.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from plumewatch.llm.ragged import run_offsets

PACKED_BLOCKS_SCHEMA = "block int, parcel binary"

_PRIME, _MULTIPLIER = 2**31 - 1, 1583458089

Ids = TypeVar("Ids", Column, np.ndarray)


def get_block_id(ids: Ids, n_blocks: int) -> Ids:
    """Hash each id to a block, using arithmetic that gives the same result in Spark and NumPy."""
    return (ids % _PRIME + _PRIME) * _MULTIPLIER % _PRIME % n_blocks


def pack(records: pa.Table, block_ids: np.ndarray) -> pa.Table:
    """Serialize records into one row per destination block."""
    order = block_ids.argsort(kind="stable")
    records, offsets = records.take(order), run_offsets(block_ids[order])
    payloads = pa.array(
        [_serialize(records[a:b]) for a, b in pairwise(offsets)], pa.binary()
    )
    return pa.table(
        {"block": block_ids[order[offsets[:-1]]].astype(np.int32), "parcel": payloads}
    )


def unpack(payloads: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more Arrow IPC payloads into a single table."""
    return pa.concat_tables(
        pa.ipc.open_stream(payload.as_buffer()).read_all() for payload in payloads
    )


def _serialize(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, records.schema) as writer:
        writer.write_table(records)
    return sink.getvalue().to_pybytes()
