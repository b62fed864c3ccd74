"""Read and write the CSV format that GPS tools use to exchange tracks."""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cairnway.functions import named_columns
from cairnway.functions.times import parse_time, format_utc_time
from cairnway.operators.sequences import Sequences, running_count
from cairnway.operators.skew import repartition_for_fanout
from cairnway.schemas import ARCHIVE_KEY
from cairnway.session import checkpoint
from cairnway.sources.filesystem import Folder, get_arrow_filesystem
from cairnway.sources.folders import list_files

CSV_TYPES = {
    "track": "string",
    "trackseg": "int",
    "latitude": "double",
    "longitude": "double",
    "altitude": "double",
    "time": "string",
}
HEADER = ",".join(CSV_TYPES)

# An RFC 4180 field. The quantifiers are possessive, so a very long line cannot overflow the stack.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def write_track_csv(points: DataFrame, output_dir: str, track_column: str) -> None:
    """Write CSV partitioned by archive and sorted by `track_column` and time, truncating timestamps to seconds.

    A large archive is split across several files, whose names sort in row order.
    """
    order_columns = [*ARCHIVE_KEY, track_column, "time"]
    csv_columns = named_columns(
        track=track_column,
        trackseg="0",
        latitude="lat",
        longitude="lon",
        altitude="ele",
        time=format_utc_time("time"),
    )
    sorted_df = points.orderBy(order_columns).select(*ARCHIVE_KEY, *csv_columns)
    csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    sorted_df.write.partitionBy(*ARCHIVE_KEY).csv(
        output_dir, header=True, **csv_options
    )


def read_track_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output of `write_track_csv`."""
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in (CSV_TYPES | {"archive_id": "bigint"}).items()
    )
    return spark.read.csv(
        input_dir, schema, header=True, escape='"', mode="FAILFAST"
    ).select(*ARCHIVE_KEY, *CSV_TYPES)


def read_csv_lines(
    spark: SparkSession, root: str, archive_id: int, split_bytes: int = 2**24
) -> DataFrame:
    """Recursively read one archive's CSV files under `root` as raw lines matching `schemas.CSV_LINES_SCHEMA`.

    Files are included regardless of name prefix, such as `_` or `.`. Large files are read in parallel,
    in splits of `split_bytes`.
    """
    files = list_files(spark, root, (".csv",)).where("bytes > 0")
    splits = checkpoint(
        files.selectExpr(
            "stored_path", f"explode(sequence(0L, bytes - 1, {split_bytes})) AS offset"
        )
    )
    read_splits = partial(
        _read_splits, uri=Folder(spark, root).uri, split_bytes=split_bytes
    )
    lines = repartition_for_fanout(splits, *splits.columns).mapInArrow(
        read_splits, "file_name string, offset bigint, line binary"
    )
    numbered_lines = (
        Sequences.of_whole(lines, ("file_name", "offset"))
        .scan(line_id=running_count())
        .rows
    )
    return numbered_lines.selectExpr(
        "line_id",
        f"{archive_id}L AS archive_id",
        "file_name",
        "string(line) AS line_text",
    )


def _read_splits(
    batches: Iterable[pa.RecordBatch], uri: str, split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the lines that start within each split. The preceding byte is read to detect a line starting on the boundary."""
    filesystem, root = get_arrow_filesystem(uri)
    for path, offset in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with filesystem.open_input_file(f"{root}/{path}") as file:
            file.seek(read_offset := max(offset - 1, 0))
            chunks = [file.read(offset + split_bytes - read_offset)]
            while chunk := file.read(2**16):
                chunks.append(chunk)
                if b"\n" in chunk or b"\r" in chunk:
                    break
        lines = b"".join(chunks).splitlines(keepends=True)
        line_starts = accumulate(map(len, lines[:-1]), initial=read_offset)
        lines_in_split = {
            start: line
            for start, line in zip(line_starts, lines, strict=True)
            if offset <= start < offset + split_bytes
        }
        if lines_in_split:
            stripped_lines = [
                (line if start else line.removeprefix(BOM_UTF8)).rstrip(b"\r\n")
                for start, line in lines_in_split.items()
            ]
            yield pa.record_batch(
                {
                    "file_name": [path] * len(lines_in_split),
                    "offset": list(lines_in_split),
                    "line": stripped_lines,
                }
            )


def _parse_number_sql(field: str) -> str:
    """Build SQL that parses `field` as a finite double, or NULL if invalid. A plain cast would accept 'NaN' or '1d'."""
    return f"if({field} RLIKE r'{_NUMBER_PATTERN}' AND abs(try_cast({field} AS double)) < double('inf'), double({field}), NULL)"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines, adding `status`, `track`, `time`, `lat`, `lon` and `ele` and dropping blank lines and headers.

    The status is the first match among 'bad_shape', 'bad_position', 'bad_time' and 'ok'. Parsed values are
    null unless the status is 'ok'. An unparseable elevation becomes null and does not invalidate the line.
    """
    unquote_sql = """field -> if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    fields_sql = rf"""CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ',', 7)
                       WHEN line_text RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{5}}\z'
                       THEN transform(regexp_extract_all(line_text || ',', r'({_FIELD_PATTERN}),'), {unquote_sql}) END"""
    trimmed_exprs = {
        f"_{name}": f"trim(get(_fields, {i}))" for i, name in enumerate(CSV_TYPES)
    }
    parsed_exprs = {
        "track": "get(_fields, 0)",
        "time": parse_time("_time"),
        "lat": _parse_number_sql("_latitude"),
        "lon": _parse_number_sql("_longitude"),
        "ele": _parse_number_sql("_altitude"),
    }
    status_sql = """CASE WHEN NOT array_size(_fields) <=> 6 THEN 'bad_shape'
                     WHEN (abs(lat) <= 90 AND abs(lon) <= 180) IS NOT TRUE THEN 'bad_position'
                     WHEN time IS NULL THEN 'bad_time' ELSE 'ok' END"""
    return (
        lines.where(f"trim(line_text) != '' AND line_text != '{HEADER}'")
        .withColumn("_fields", expr(fields_sql))
        .select("*", *named_columns(**trimmed_exprs))
        .select("*", *named_columns(**parsed_exprs))
        .withColumn("status", expr(status_sql))
        .select(
            *lines.columns,
            "status",
            *named_columns(
                **{name: f"if(status = 'ok', {name}, NULL)" for name in parsed_exprs}
            ),
        )
    )
