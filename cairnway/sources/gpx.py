"""Streaming GPX parser that extracts the track points of one document in columnar form."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, compress
from operator import attrgetter, methodcaller
from typing import BinaryIO
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser

import numpy as np

from cairnway.sources.decoded import BadRecording, Fixes, SegmentChunk

FEED_BYTES = 2**16

_NON_NUMERIC_CHAR_PATTERN = re.compile(r"[^\d\s.eE+-]", re.ASCII)
_get_tag = attrgetter("tag")


def read_gpx(stream: BinaryIO) -> Iterator[SegmentChunk]:
    """Yield the points of all tracks in chunks, ignoring namespaces, waypoints, routes and extensions.

    Elements are removed from the tree once fully parsed, so memory usage does not grow with file size.
    """
    track_no, segment_no, metadata = 0, 0, {}
    for root, is_eof in _parse_incrementally(stream):
        for track, track_closed in _pop_children(root, is_eof):
            if _strip_namespace(track.tag) != "trk":
                continue
            for child, child_closed in _pop_children(track, track_closed):
                if _strip_namespace(child.tag) == "trkseg":
                    if points := _pop_points(child, child_closed):
                        yield SegmentChunk(
                            track_no, segment_no, metadata, _parse_fixes(points)
                        )
                    segment_no += child_closed
                elif child_closed:
                    metadata.setdefault(_strip_namespace(child.tag), child.text or None)
            if track_closed:
                track_no = track_no + 1
                segment_no = 0
                metadata = {}


def _parse_incrementally(stream: BinaryIO) -> Iterator[tuple[Element, bool]]:
    """Parse the stream in chunks, yielding the root element and an end-of-file flag after each."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    data, is_eof = stream.read(FEED_BYTES), False
    while not is_eof:
        try:
            parser.feed(data)
            if is_eof := not (data := stream.read(FEED_BYTES)):
                parser.close()
        except (ParseError, ValueError, LookupError) as error:
            raise BadRecording(f"not well-formed XML: {error}") from error
        for root in document:
            if _strip_namespace(root.tag) != "gpx":
                raise BadRecording(
                    f"the root element is {_strip_namespace(root.tag)}, not gpx"
                )
            yield root, is_eof


def _pop_children(parent: Element, is_closed: bool) -> list[tuple[Element, bool]]:
    """Return `(child, is_complete)` for each child parsed so far, removing complete ones from `parent`."""
    children = parent[:]
    del parent[: None if is_closed else -1]
    return [(child, is_closed or child is not children[-1]) for child in children]


def _pop_points(segment: Element, is_closed: bool) -> list[Element]:
    complete_children = segment[: None if is_closed else -1]
    del segment[: len(complete_children)]
    tags = list(map(_get_tag, complete_children))
    point_tags = {tag for tag in set(tags) if _strip_namespace(tag) == "trkpt"}
    return list(compress(complete_children, map(point_tags.__contains__, tags)))


def _parse_fixes(points: list[Element]) -> Fixes:
    child_tags = set(map(_get_tag, chain.from_iterable(points)))

    def get_child_texts(name: str) -> list[str | None]:
        # An exact tag lookup is many times faster than a namespace wildcard search.
        tag, *other_tags = [
            tag for tag in child_tags if _strip_namespace(tag) == name
        ] or [name]
        return list(
            map(methodcaller("findtext", f"{{*}}{name}" if other_tags else tag), points)
        )

    lat, lon = (
        _parse_coordinates(list(map(methodcaller("get", name, ""), points)))
        for name in ("lat", "lon")
    )
    return {
        "lat": lat,
        "lon": lon,
        "ele_text": get_child_texts("ele"),
        "time_text": get_child_texts("time"),
    }


def _parse_coordinates(texts: list[str]) -> np.ndarray:
    coordinate_error = BadRecording("a track point has no numeric lat and lon")
    try:
        degrees = np.array(texts, float)
    except ValueError as error:
        raise coordinate_error from error
    if (
        _NON_NUMERIC_CHAR_PATTERN.search("".join(texts))
        or not np.isfinite(degrees).all()
    ):
        raise coordinate_error
    return degrees


def _strip_namespace(tag: str) -> str:
    return tag.rpartition("}")[2]
