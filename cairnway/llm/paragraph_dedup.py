"""Deduplicate paragraphs and passages with MinHash LSH banding.

The deduplication units are paragraphs and the content-defined excerpts from `passages`. Excerpts are
needed because paragraphs that share a copied passage can still be dissimilar. Both follow these steps:

1. Compute one key per band of each unit's MinHash signature.
2. Read the text of the units that share a band key from the corpus. The rest need no more processing.
3. Merge units with identical words into one node. Group nodes that share a key into a cell, identified
   by its earliest node, and link them by exact Jaccard similarity.
4. Keep the first occurrence in the corpus from each connected component.

Neighbouring excerpts overlap and are therefore similar, so excerpts must match exactly. At that
threshold the whole signature is a single band, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from cairnway.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    component_labels,
    flatten_bytes,
    flatten_list,
    list_column,
    mix64,
    hash_multipliers,
    row_indices,
    run_offsets,
    slices_column,
)
from cairnway.llm.corpus import (
    CACHED_BYTES,
    Corpus,
    Documents,
    as_corpus,
    group_offsets,
    assign_blocks,
    prepare_join_side,
    map_chunks,
    map_groups,
    stored,
    stored_alone,
)
from cairnway.llm.passages import (
    word_ends_with_whitespace,
    find_passage_boundary_spans,
    winnow,
)
from cairnway.llm.spans import remove_spans, with_spans
from cairnway.llm.words import Words, find_words, hash_windows, hash_slices
from cairnway.operators.components import connected_components
from cairnway.operators.skew import skew_join

# Extracts the deduplication units from a chunk of texts.
UnitExtractor = Callable[[pa.RecordBatch], dict]

_UNIT_SCHEMA = "start bigint, end bigint, is_excerpt boolean, bands array<bigint>"
_ALONE, _FIRST, _LATER = range(3)
_CONTENT_KEYS = ["is_excerpt", "text"]
_TILE_KEYS = ("cell", "block", "stray_block")
# Each paragraph counts as at least this many bytes, which caps the number of members per block.
_MIN_MEMBER_BYTES = 512


@dataclass(frozen=True)
class Banding:
    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two paragraphs with this similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_bands(threshold: float, recall: float = 0.99, max_hashes: int = 48) -> Banding:
    """Return the most selective banding of at most `max_hashes` hashes that reaches `recall` at `threshold`."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if (banding := Banding(bands, rows)).recall(threshold) >= recall:
                return banding
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
    )


def dedup_paragraphs(
    docs: Documents,
    width: int = 5,
    threshold: float = 0.8,
    min_words: int = 25,
    min_bytes: int = 256,
    banding: Banding | None = None,
    block_bytes: int = 2**18,
) -> DataFrame:
    """Remove duplicate paragraphs and passages, keeping the first occurrence.

    A paragraph is a line of at least `min_words` words or `min_bytes` bytes, or consecutive shorter,
    non-blank lines that together reach that size. Two paragraphs are linked when their sets of `width`-word
    shingles have a Jaccard similarity of at least `threshold` and they share a band. Default recall is 99%
    at the threshold and higher above it. Any repeated run of 2 * `min_words` - 1 words is detected at any
    position and removed up to the words where it diverges from its first occurrence. Words are split on
    ASCII whitespace and A to Z are lowercased. Text without spaces is split into words of a few
    characters (see `Words.subdivided`).

    Returns `n_bytes`, `n_removed`, the removed byte `spans` and the remaining `text` for each document.
    Short texts are unchanged and null texts become empty. Rows with a null id are dropped and rows with
    the same id count as one document. `block_bytes` limits the work per task and does not affect the result.
    """
    if not 1 <= width <= min_words or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be from 1 to min_words, and the threshold above 0 and at most 1."
        )
    corpus = as_corpus(docs)
    banding = banding or tune_bands(threshold)
    describe = partial(
        _describe_units,
        width=width,
        min_words=min_words,
        min_bytes=min_bytes,
        banding=banding,
    )
    duplicates = _find_duplicate_units(
        corpus,
        describe,
        width,
        Fraction(threshold).limit_denominator(10**6),
        block_bytes,
    )
    spans = duplicates.select("doc_id", "start", "end").union(
        find_passage_boundary_spans(duplicates.where("is_excerpt"), corpus, min_words)
    )
    return (
        remove_spans(corpus, spans)
        .withColumn("text", col("kept").cast("string"))
        .drop("kept")
    )


@stored_alone
def _find_duplicate_units(
    corpus: Corpus,
    describe: UnitExtractor,
    width: int,
    threshold: Fraction,
    block_bytes: int,
) -> DataFrame:
    """Return the spans of all but the first unit of each component, with an earlier unit's position in `first`."""
    candidates = _find_candidate_units(corpus, describe)
    earliest = expr("min(struct(doc_id, start, end, bands)) AS unit")
    distinct_units = (
        candidates.groupBy(_CONTENT_KEYS).agg(earliest).select(*_CONTENT_KEYS, "unit.*")
    )
    nodes = stored(distinct_units.withColumn("node", monotonically_increasing_id()))
    nodes = nodes.withColumn("first", struct("doc_id", "start"))
    exact_matches = candidates.drop("bands").join(
        nodes.select(*_CONTENT_KEYS, "first"), _CONTENT_KEYS
    )

    paragraphs = nodes.where("NOT is_excerpt")
    components = connected_components(
        _find_verified_links(_cell_members(paragraphs), width, threshold, block_bytes)
    )
    linked = stored(paragraphs.drop("text", "bands").join(components, "node"))
    first_occurrences = linked.groupBy("component").agg(expr("min(first) AS first"))
    near_matches = skew_join(
        linked.drop("first"), first_occurrences, ["component"], "inner", ("node",)
    )
    units = exact_matches.drop("text").unionByName(
        near_matches.drop("node", "component")
    )
    return units.where("struct(doc_id, start) != first")


def _describe_units(
    chunk: pa.RecordBatch, width: int, min_words: int, min_bytes: int, banding: Banding
) -> dict:
    """Return the spans and band keys of a chunk's paragraphs, followed by those of its excerpts."""
    words = find_words(chunk["text"]).subdivided()
    shingles = hash_windows(words.hashes(), width)
    doc_indices = row_indices(words.bounds)

    paragraph_starts, paragraph_ends = _find_paragraphs(words, min_words, min_bytes)
    excerpt_starts = winnow(
        words, np.cumulative_sum(shingles, include_initial=True), width, min_words
    )
    starts = np.concatenate([paragraph_starts, excerpt_starts])
    ends = np.concatenate([paragraph_ends, excerpt_starts + min_words])
    is_excerpt = np.arange(len(starts)) >= len(paragraph_starts)
    multipliers = hash_multipliers(banding.bands * banding.rows)
    excerpt_shingles = shingles[
        excerpt_starts + np.arange(min_words - width + 1)[:, None]
    ]
    excerpt_keys = mix64(
        np.stack(
            [(excerpt_shingles * multiplier).min(axis=0) for multiplier in multipliers]
        )
    ).sum(axis=0)

    # Hash a paragraph with fewer than `width` words as a single shingle.
    is_short = ends - starts < width
    shingles[starts[is_short]] = hash_slices(
        words.data, words.starts[starts[is_short]], words.ends[ends[is_short] - 1]
    )
    paragraph_keys = _band_keys(
        shingles,
        paragraph_starts,
        np.maximum(paragraph_ends - width + 1, paragraph_starts + 1),
        banding,
    )

    unit_docs = doc_indices[starts]
    keys = np.append(paragraph_keys, excerpt_keys).view(np.int64)
    return {
        "doc_id": chunk["doc_id"].to_numpy()[unit_docs],
        "start": words.starts[starts] - words.byte_bounds[unit_docs],
        "end": word_ends_with_whitespace(words, ends - 1, unit_docs, greedy=~is_excerpt)
        - words.byte_bounds[unit_docs],
        "is_excerpt": is_excerpt,
        "bands": list_column(
            keys, lengths_to_offsets(np.where(is_excerpt, 1, banding.bands))
        ),
    }


def _find_paragraphs(
    words: Words, min_words: int, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word index of each paragraph."""

    def meets_min_length(breaks: np.ndarray) -> np.ndarray:
        return (np.diff(breaks) >= min_words) | (
            words.ends[breaks[1:] - 1] - words.starts[breaks[:-1]] >= min_bytes
        )

    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    line_offsets = np.union1d(line_starts, words.bounds)
    after_blank_lines = line_starts[~change_mask(line_starts)]
    is_long = meets_min_length(line_offsets)
    breaks = np.unique(
        np.concatenate(
            [
                words.bounds,
                after_blank_lines,
                line_offsets[:-1][is_long],
                line_offsets[1:][is_long],
            ]
        )
    )
    is_long = meets_min_length(breaks)
    return breaks[:-1][is_long], breaks[1:][is_long]


def _band_keys(
    shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, banding: Banding
) -> np.ndarray:
    boundaries = np.column_stack([starts, ends]).ravel()
    padded = np.append(shingles, np.uint64(0))
    multipliers = hash_multipliers(banding.bands * banding.rows)
    signatures = np.column_stack(
        [
            np.minimum.reduceat(padded * multiplier, boundaries)[::2]
            for multiplier in multipliers
        ]
    )
    return (
        mix64(signatures).reshape(len(starts), banding.bands, banding.rows).sum(axis=2)
    )


@stored_alone
def _find_candidate_units(corpus: Corpus, describe: UnitExtractor) -> DataFrame:
    """Return the span, `text` and shared `bands` of each unit that shares a band key with another."""
    schema = f"doc_id bigint, {_UNIT_SCHEMA}, text binary"
    return map_chunks(
        with_spans(corpus, _shared_postings(corpus, describe), "inner"),
        _extract_units,
        schema,
        CACHED_BYTES,
    )


def _shared_postings(corpus: Corpus, describe: UnitExtractor) -> DataFrame:
    """Return one row per unit and shared `band` key, using a single shuffle.

    A key that repeats within a chunk is already known to be shared. Only its first occurrence is grouped
    with the keys from other chunks. The rest are salted by document id so that hot keys do not cause skew.
    """
    schema = f"doc_id bigint, {_UNIT_SCHEMA}, repeats array<tinyint>"
    units = map_chunks(
        corpus.texts,
        lambda chunk: _flag_repeated_bands(describe(chunk)),
        schema,
        CACHED_BYTES,
    )
    unit_cols = ("doc_id", "start", "end", "is_excerpt")
    postings = units.selectExpr(
        *unit_cols, "repeats", "posexplode(bands) AS (i, band)"
    ).selectExpr(
        *unit_cols,
        f"repeats[i] != {_ALONE} AS is_shared",
        f"if(repeats[i] = {_LATER}, doc_id, NULL) AS aside",
        "band",
    )
    counted = postings.withColumn(
        "holders", expr("count(*) OVER (PARTITION BY band, aside)")
    )
    return counted.where("is_shared OR holders > 1").select(*unit_cols, "band")


def _flag_repeated_bands(units: dict) -> dict:
    """Flag each band key as unique in the chunk (`_ALONE`), or as the `_FIRST` or a `_LATER` occurrence."""
    keys, offsets = flatten_list(units["bands"])
    _, first_indices, counts = np.unique(
        keys.to_numpy(), return_index=True, return_counts=True
    )
    repeat_flags = np.full(len(keys), _LATER, np.int8)
    repeat_flags[first_indices] = np.where(counts > 1, _FIRST, _ALONE)
    return units | {"repeats": list_column(repeat_flags, offsets)}


def _extract_units(chunk: pa.RecordBatch) -> dict:
    """Group postings by unit and extract each unit's words, lowercased and joined with single spaces."""
    data, byte_offsets = flatten_bytes(chunk["text"])
    spans, span_offsets = flatten_list(chunk["spans"])
    keys = ("owner", "start", "end", "is_excerpt")
    postings = pa.RecordBatch.from_struct_array(spans).append_column(
        "owner", pa.array(row_indices(span_offsets))
    )
    postings = postings.sort_by([(name, "ascending") for name in keys])
    unit_offsets = run_offsets(
        *(postings[name].to_numpy(zero_copy_only=False) for name in keys)
    )
    units = postings.take(unit_offsets[:-1])
    starts, ends = (
        units[name].to_numpy() + byte_offsets[units["owner"].to_numpy()]
        for name in ("start", "end")
    )
    words = find_words(slices_column(data, starts, ends))
    return {
        "doc_id": chunk["doc_id"].take(units["owner"]),
        **{name: units[name] for name in keys[1:]},
        "bands": list_column(postings["band"], unit_offsets),
        "text": pc.binary_join(list_column(words.column(), words.bounds), b" "),
    }


def _cell_members(nodes: DataFrame) -> DataFrame:
    """Return one row per `cell` and member `node`, with the node's `text`."""
    postings = nodes.select("node", "first", explode("bands").alias("band"))
    buckets = postings.groupBy("band").agg(
        expr("min_by(node, first) AS cell"), expr("count(*) AS members")
    )
    memberships = (
        postings.join(stored(buckets.where("members > 1")), "band")
        .select("cell", "node")
        .distinct()
    )
    return stored(memberships.join(nodes.select("node", "text"), "node"))


def _find_verified_links(
    members: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return edges (`a`, `b`) that connect the similar members of each cell.

    A large cell is split into blocks, and its representative (earliest) paragraph is replicated to each.
    Members connected to the representative need no further comparison. Only unmatched members are compared
    across blocks, so a large group of near-duplicates takes linear time. So does a large group that only
    shares a passage, since its members have too many unique shingles to match and are pruned.
    """

    def split_into_blocks(df: DataFrame) -> DataFrame:
        return assign_blocks(
            df, ["node"], f"greatest(length(text), {_MIN_MEMBER_BYTES})", block_bytes
        )

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        tiles = tiles.select(*_TILE_KEYS, "node", "text")
        link_fn = partial(_link_tiles, width=width, least=threshold)
        return stored(
            map_groups(tiles, _TILE_KEYS, link_fn, "cell bigint, a bigint, b bigint")
        )

    blocked_members = split_into_blocks(members)
    target_blocks = expr(
        "explode(if(node = cell, sequence(0L, blocks - 1), array(block)))"
    )
    links = verify_tiles(
        blocked_members.withColumn("block", target_blocks).withColumn(
            "stray_block", lit(0)
        )
    )

    large_cells = blocked_members.where(
        "blocks > 1 AND node != cell"
    ).withColumnsRenamed({"block": "home", "blocks": "homes"})
    matched = links.where("b = cell").selectExpr("cell", "a AS node")
    unmatched = stored(large_cells.join(matched, ["cell", "node"], "left_anti"))
    if unmatched.isEmpty():
        return links
    large_cells = large_cells.join(
        prepare_join_side(unmatched.select("cell").distinct()), "cell"
    )
    pruned_nodes = _find_unmatchable_nodes(large_cells, width, threshold)
    large_cells, unmatched = (
        stored(df.join(pruned_nodes, "node", "left_anti"))
        for df in (large_cells, unmatched)
    )
    unmatched = split_into_blocks(unmatched).withColumnsRenamed(
        {"block": "stray_block", "blocks": "stray_blocks"}
    )
    probes = unmatched.withColumn("block", expr("explode(sequence(0L, homes - 1))"))
    targets = large_cells.join(
        prepare_join_side(unmatched.select("cell", "stray_blocks").distinct()), "cell"
    )
    targets = targets.selectExpr(
        "*", "home AS block", "explode(sequence(0L, stray_blocks - 1)) AS stray_block"
    )
    return links.union(verify_tiles(probes.unionByName(targets)))


def _find_unmatchable_nodes(
    members: DataFrame, width: int, least: Fraction
) -> DataFrame:
    """Return the nodes with too many unique shingles to reach similarity `least` with any other member."""

    def extract_shingles(chunk: pa.RecordBatch) -> dict:
        shingles, offsets = find_words(chunk["text"]).subdivided().shingle_sets(width)
        return {
            "node": chunk["node"],
            "shingles": list_column(shingles.view(np.int64), offsets),
        }

    texts = members.select("node", "text").distinct()
    return stored(
        map_chunks(
            texts, extract_shingles, "node bigint, shingles array<bigint>", CACHED_BYTES
        )
        .selectExpr(
            "node", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
        )
        .groupBy("shingle")
        .agg(
            expr("count(*) AS holders"),
            expr("min(node) AS node"),
            expr("min(size) AS size"),
        )
        .where("holders = 1")
        .groupBy("node", "size")
        .count()
        .where(f"(size - count) * {least.denominator} < size * {least.numerator}")
        .select("node")
    )


def _link_tiles(bundle: pa.RecordBatch, width: int, least: Fraction) -> dict:
    """Link each tile member to its component's root, preferring the cell's representative as the root."""
    bundle = bundle.append_column(
        "follows", pc.not_equal(bundle["node"], bundle["cell"])
    )
    bundle = bundle.sort_by(
        [(name, "ascending") for name in (*_TILE_KEYS, "follows", "node")]
    )
    shingles, offsets = find_words(bundle["text"]).subdivided().shingle_sets(width)
    sizes = np.diff(offsets)
    member_indices = row_indices(offsets)
    roots = np.arange(bundle.num_rows)
    for start, end in pairwise(group_offsets(bundle, _TILE_KEYS).tolist()):
        tile_slice = slice(offsets[start], offsets[end])
        overlaps = _count_shared_shingles(
            member_indices[tile_slice] - start, shingles[tile_slice]
        )
        unions = sizes[start:end, None] + sizes[start:end] - overlaps
        roots[start:end] = start + component_labels(
            overlaps * least.denominator >= unions * least.numerator
        )
    cells = bundle["cell"].to_numpy()
    nodes = bundle["node"].to_numpy()
    is_linked = nodes[roots] != nodes
    return {
        "cell": cells[is_linked],
        "a": nodes[is_linked],
        "b": nodes[roots[is_linked]],
    }


def _count_shared_shingles(holders: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of distinct members. `holders` is each shingle's member index."""
    sorted_shingles = np.sort(shingles)
    repeated = sorted_shingles[~change_mask(sorted_shingles)]
    shared = np.append(repeated[change_mask(repeated)], sorted_shingles[-1])
    columns = np.searchsorted(shared, shingles)
    is_shared = shared[columns] == shingles
    membership = np.zeros((holders[-1] + 1, len(shared)))
    membership[holders[is_shared], columns[is_shared]] = 1
    return membership @ membership.T
