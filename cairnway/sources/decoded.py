"""Common intermediate representation for passing decoded GPX and FIT recordings to Spark."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# GPX stores elevations and timestamps as text, which Spark parses; FIT stores them as numbers.
_NUMERIC_FIELDS = {
    "lat": pa.float64(),
    "lon": pa.float64(),
    "ele": pa.float64(),
    "unix_seconds": pa.int64(),
}
_TEXT_FIELDS = {"ele_text": pa.string(), "time_text": pa.string()}
FIX_TYPE = pa.struct(_NUMERIC_FIELDS | _TEXT_FIELDS)

# A subset of the `FIX_TYPE` fields that always includes `lat`.
# Numeric fields are arrays with NaN for null; text fields are lists.
Fixes = dict[str, np.ndarray | list]


class BadRecording(ValueError):
    """Raised when a recording cannot be read. The message gives the reason."""


class SegmentChunk(NamedTuple):
    """A chunk of consecutive points from a track segment.

    `about` holds track metadata: the text of the track's other elements, keyed by name. These elements
    may follow the points, so it is complete only after the whole track has been read.
    """

    track_no: int
    segment_no: int
    about: dict[str, str | None]
    fixes: Fixes


def build_fixes_array(chunks: Sequence[Fixes]) -> pa.ListArray:
    """Build an Arrow array with one `FIX_TYPE` list per chunk. Batching is far cheaper than converting each chunk."""
    sizes = [len(fixes["lat"]) for fixes in chunks]

    def get_field_chunks(name: str, nulls: Sequence) -> list:
        return [
            fixes[name] if name in fixes else nulls[:size]
            for fixes, size in zip(chunks, sizes, strict=True)
        ]

    numeric_nulls = np.full(max(sizes), np.nan)
    text_nulls = [None] * max(sizes)
    fields = [
        pa.array(
            np.concatenate(get_field_chunks(name, numeric_nulls)),
            _NUMERIC_FIELDS[name],
            from_pandas=True,
        )
        for name in _NUMERIC_FIELDS
    ]
    fields += [
        pa.array(
            list(chain.from_iterable(get_field_chunks(name, text_nulls))), pa.string()
        )
        for name in _TEXT_FIELDS
    ]
    points = pa.StructArray.from_arrays(fields, fields=list(FIX_TYPE))
    return pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), points)
