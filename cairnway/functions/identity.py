"""Stable track ids, and fingerprints for comparing whole tracks without collecting their points."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The UUIDv5 namespace for track ids. Stored ids depend on it.
TRACK_NAMESPACE = uuid.UUID("ad776e31-cdf9-549c-b4ef-ae58a7eda654")


def _hex_digits(digest: str, start: int | str, length: int) -> str:
    """Build SQL that slices a hex digest. `substr` is several times cheaper on binary than on strings."""
    return f"substr(binary({digest}), {start}, {length})"


def _format_uuid(*groups: str) -> Column:
    concat_args = ", binary('-'), ".join(groups)
    return expr(f"string(concat({concat_args}))")


def track_uid() -> Column:
    """Return the MD5 of source, file, track name and track number, formatted as a UUID."""
    key_parts = (
        "coalesce(source, ''), coalesce(source_file, ''), coalesce(track_name, '')"
    )
    digest = f"md5(concat_ws('::', {key_parts}, string(coalesce(track_fid, 0))))"
    return _format_uuid(
        *(
            _hex_digits(digest, start, length)
            for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
        )
    )


def track_uuid5() -> Column:
    """Return the UUIDv5 of source, file and track number, which is stable across track renames."""
    name = "concat_ws('::', source, source_file, coalesce(string(track_fid), 'nan'))"
    digest = f"sha1(concat(X'{TRACK_NAMESPACE.hex}', binary({name})))"
    # The variant digit is 8, 9, a or b, selected by the two low bits of the digit it replaces.
    ascii_code = f"ascii(string({_hex_digits(digest, 17, 1)}))"
    variant = _hex_digits(
        "'89ab'", f"({ascii_code} + shiftright({ascii_code}, 6)) % 4 + 1", 1
    )
    return _format_uuid(
        _hex_digits(digest, 1, 8),
        _hex_digits(digest, 9, 4),
        f"binary('5'), {_hex_digits(digest, 14, 3)}",
        f"{variant}, {_hex_digits(digest, 18, 3)}",
        _hex_digits(digest, 21, 12),
    )


def multiset_fingerprint(*columns: str) -> Column:
    """Return an aggregate hash that is equal for groups with the same values, including duplicates.

    Sums two 64-bit hashes of each row. Sums are order-independent and support map-side aggregation,
    so a group of any size shuffles only one row per input partition.
    """
    hash_args = ", ".join(columns)
    sums = (
        f"sum(CAST(xxhash64({seed}, {hash_args}) AS decimal(28, 0)))" for seed in (1, 2)
    )
    return expr(
        f"concat_ws(':', {', '.join(f'CAST({total} AS string)' for total in sums)})"
    )
