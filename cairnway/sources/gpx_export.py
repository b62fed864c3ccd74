"""Export points as GPX documents with one track per label and day."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, expr, format_string, lit, when

from cairnway.functions import named_columns
from cairnway.functions.times import format_iso_time, utc_date
from cairnway.operators.sequences import Sequences, after, before
from cairnway.sources.filesystem import Folder, get_arrow_filesystem, task_output
from cairnway.sources.folders import RecordingFolder
from cairnway.sources.recordings import extract_points

_DOCUMENT_START = (
    b'<?xml version="1.0" encoding="UTF-8"?>\n'
    b'<gpx version="1.1" creator="cairnway" xmlns="http://www.topografix.com/GPX/1/1">\n'
)
_TRACK_START = "<trk><name>%s</name><desc>%s</desc><src>%s</src><trkseg>\n"
_TRACK_END = "</trkseg></trk>\n"
_DOCUMENT_END = b"</gpx>\n"

# Characters that XML forbids or normalizes on parsing are percent-encoded, as is `%` itself.
_XML_UNSAFE_PATTERN = r"[%\x00-\x1f\x{fffe}\x{ffff}]"


def write_daily_gpx(points: DataFrame, output_dir: str) -> int:
    """Write `<archive_id>/<name>.gpx` for each archive and `file_name`, and return the number of files written.

    Each `track` label and UTC day becomes a GPX track named `yyyyMMdd`, with the label as its
    description and the file name as its source. The XML is built per block, so the only step that
    runs in a single task per document is copying the serialized blocks into the file.
    """
    target = Folder(points.sparkSession, output_dir)
    target.create()
    order_columns = ("track", "time", "line_id")
    track_key = "struct(track, day)"
    documents = (
        Sequences.of(points, ("archive_id", "file_name"), order_columns)
        .with_columns(day=utc_date("time"))
        .scan(earlier=before(track_key), later=after(track_key))
    )
    track_start = format_string(
        _TRACK_START,
        expr("replace(string(day), '-')"),
        _escape_xml("track"),
        _escape_xml("file_name"),
    )
    row_xml = concat_ws(
        "",
        when(expr(f"NOT earlier <=> {track_key}"), track_start),
        _format_track_point(),
        when(expr(f"NOT later <=> {track_key}"), _TRACK_END),
    )
    # Sanitize and truncate file names for portability. The hash suffix added below keeps them unique.
    stem_sql = (
        r"left(regexp_replace(file_name, r'(?i)\.csv\z|[^\p{L}\p{N} ()-]', '-'), 48)"
    )
    blocks = (
        documents.frame.withColumn("text", row_xml)
        .groupBy(*documents.block_keys)
        .agg(
            expr(
                f"array_join(sort_array(collect_list(struct({', '.join(order_columns)}, text))).text, '') AS text"
            )
        )
        .repartition(*documents.keys)
        .sortWithinPartitions(*documents.block_keys)
        .select(
            *named_columns(
                path=f"archive_id || '/' || {stem_sql} || left(md5(file_name), 16) || '.gpx'",
                text="binary(text)",
            )
        )
    )
    write_counts = blocks.mapInArrow(
        partial(_write_documents, uri=target.uri), "written bigint"
    )
    return write_counts.selectExpr("coalesce(sum(written), 0)").first()[0]


def read_daily_gpx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output of `write_daily_gpx` as points with `file_name`, `track` and `title` columns."""
    folder = RecordingFolder(spark, input_dir)
    decode_template = "url_decode(replace(coalesce({}, ''), '+', '%2B'))"
    return extract_points(
        folder.decode(folder.listing()),
        file_name=decode_template.format("track.src"),
        label=decode_template.format("track.desc"),
    ).withColumnsRenamed({"label": "track", "track_name": "title"})


def _format_track_point() -> Column:
    """Format a point as a `trkpt` element, omitting `ele` if the elevation is null."""
    return concat_ws(
        "",
        concat(
            lit('<trkpt lat="'),
            _format_decimal("lat"),
            lit('" lon="'),
            _format_decimal("lon"),
            lit('">'),
        ),
        concat(lit("<ele>"), _format_decimal("ele"), lit("</ele>")),
        concat(lit("<time>"), format_iso_time("time"), lit("</time></trkpt>\n")),
    )


def _format_decimal(column: str) -> Column:
    """Format a double as a string. GPX forbids scientific notation, so it is used only to avoid losing precision."""
    string_sql = f"string({column})"
    decimal_sql = f"try_cast({column} AS decimal(38, 24))"
    fixed_point_sql = rf"regexp_replace(replace(format_number({decimal_sql}, 24), ','), r'\.?0+\z', '')"
    return expr(
        f"if(contains({string_sql}, 'E') AND double({decimal_sql}) = {column}, {fixed_point_sql}, {string_sql})"
    )


def _escape_xml(column: str) -> Column:
    chars_sql = f"regexp_extract_all({column}, '(?s).', 0)"
    encoded_sql = f"array_join(transform({chars_sql}, c -> if(c RLIKE r'{_XML_UNSAFE_PATTERN}', url_encode(c), c)), '')"
    return expr(
        f"replace(replace(replace({encoded_sql}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )


def _write_documents(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, output_dir = get_arrow_filesystem(uri)
    rows = (row for batch in batches for row in batch.to_pylist())
    for path, blocks in groupby(rows, itemgetter("path")):
        with task_output(filesystem, f"{output_dir}/{path}") as stream:
            stream.write(_DOCUMENT_START)
            stream.writelines(block["text"] for block in blocks)
            stream.write(_DOCUMENT_END)
        yield pa.record_batch({"written": [1]})
