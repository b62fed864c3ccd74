"""Exact Jaccard similarity self-join of documents on their word shingles, using prefix trees.

1. Group documents with identical shingle sets into equivalence classes, and keep the first of each.
2. Prune classes that have too many shingles unique to them to reach the threshold.
3. Sort the remaining shingles in one global order, rarest first. Shingles that occur in exactly the
   same classes are merged into one weighted token.
4. Apply prefix filtering: the first common token of two similar sets lies in the prefix of both. Each
   set is assigned to the cell of every token in its prefix. A cell is keyed by the first class that
   contains the token, so near-duplicates are co-located in few cells.
5. Within each cell, index the sets in a `PrefixTree` and probe them against it. A pair counts only in
   the cell of its first common token. Tasks emit a spanning forest, never the individual pairs.
6. Split hot cells into blocks, and replicate one representative to each. Sets connected to it within
   their block need no further comparison. Only the unconnected sets also probe the other blocks, so
   a large group of near-duplicates takes linear time.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, least

from cairnway.llm.arrays import (
    component_labels,
    flatten_list,
    list_column,
    mix64,
    row_sums,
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
)
from cairnway.llm.ownership import KeySpace
from cairnway.llm.prefix_tree import PrefixTree
from cairnway.llm.words import find_words
from cairnway.operators.components import connected_components
from cairnway.operators.skew import skew_join

_CLASS_KEYS = ("fingerprint", "checksum")
_TILE_KEYS = ("cell", "tree_block", "probe_block")
_BYTES_PER_WORD = 6
# A minimum weight per set limits the number of sets in a block as well as the number of tokens.
_SET_WEIGHT = "greatest(length, 512)"


def jaccard_join(
    docs: Documents,
    width: int = 5,
    threshold: float = 0.8,
    block_tokens: int = 2**19,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per document with `n_shingles` and `component_id`, the smallest id in its connected
    component. `count_links` adds `n_links`, the number of linked documents, which requires comparing all
    pairs in each near-duplicate group. Words are split on ASCII whitespace, A-Z is lowercased, and shingles
    are compared by 64-bit hash. A text shorter than `width` is one shingle; a text that is null or has no
    words has no shingles and no links. The threshold is inclusive. Rows with a null id are dropped and the
    rest are deduplicated by id. `block_tokens` limits the work per task and does not affect the result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be at least 1 and the threshold above 0 and at most 1."
        )
    corpus = as_corpus(docs)
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    schema = "doc_id bigint, n_shingles bigint, fingerprint bigint, checksum bigint"
    fingerprints = stored(
        map_chunks(
            corpus.texts,
            partial(_fingerprint_shingle_sets, width=width),
            schema,
            CACHED_BYTES,
        )
    )
    classes = stored(
        fingerprints.where("n_shingles > 0")
        .groupBy(*_CLASS_KEYS)
        .agg(
            expr("min(doc_id) AS doc_id"),
            expr("min(n_shingles) AS size"),
            expr("count(*) AS copies"),
        )
    )
    candidates = prepare_join_side(
        _filter_candidate_classes(classes, corpus, width, min_similarity)
    )
    sets = stored(_build_ordered_sets(candidates, corpus, width, min_similarity))
    links = (_find_all_links if count_links else _find_spanning_links)(
        sets, min_similarity, block_tokens
    )

    forest = links.where("doc_id != root").selectExpr("doc_id AS a", "root AS b")
    class_components = stored(
        classes.join(
            connected_components(forest).toDF("doc_id", "component"), "doc_id", "left"
        )
        .join(
            links.groupBy("doc_id").agg(expr("sum(partners) AS partners")),
            "doc_id",
            "left",
        )
        .where("copies > 1 OR partners > 0")
        .selectExpr(
            *_CLASS_KEYS,
            "coalesce(component, doc_id) AS component",
            "copies - 1 + coalesce(partners, 0) AS links",
        )
    )
    doc_components = skew_join(
        fingerprints, class_components, _CLASS_KEYS, spread_by=("doc_id",)
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )
    return doc_components if count_links else doc_components.drop("n_links")


def _fingerprint_shingle_sets(chunk: pa.RecordBatch, width: int) -> dict:
    shingles, offsets = find_words(chunk["text"]).shingle_sets(width)
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": np.diff(offsets),
        "fingerprint": row_sums(shingles, offsets).view(np.int64),
        "checksum": row_sums(mix64(shingles), offsets).view(np.int64),
    }


def _meets_threshold_sql(overlap: str, threshold: Fraction) -> str:
    """Build a SQL predicate for whether a set of `size` shingles could reach the threshold with this overlap."""
    return f"({overlap}) * {threshold.denominator} >= size * {threshold.numerator}"


def _filter_candidate_classes(
    classes: DataFrame, corpus: Corpus, width: int, threshold: Fraction
) -> DataFrame:
    """Keep the classes that share enough shingles with the rest of the corpus to reach the threshold."""

    def extract_postings(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = find_words(chunk["text"]).shingle_sets(width)
        return shingles, np.repeat(
            row_sums(shingles, offsets).view(np.int64), np.diff(offsets)
        )

    def count_unshared(
        keys: np.ndarray, fingerprints: np.ndarray, is_shared: np.ndarray
    ) -> dict:
        return dict(
            zip(
                ("fingerprint", "private"),
                np.unique(fingerprints[~is_shared], return_counts=True),
                strict=True,
            )
        )

    key_space = KeySpace.for_about(corpus.text_bytes // _BYTES_PER_WORD, corpus.spark)
    unshared_counts = key_space.tally(
        corpus.texts,
        extract_postings,
        count_unshared,
        "fingerprint bigint, private bigint",
    )
    class_stats = classes.join(
        unshared_counts.groupBy("fingerprint").agg(expr("sum(private) AS private")),
        "fingerprint",
        "left",
    )
    return class_stats.where(
        _meets_threshold_sql("size - coalesce(private, 0)", threshold)
    ).select("doc_id", "size", "copies")


def _build_ordered_sets(
    candidates: DataFrame, corpus: Corpus, width: int, threshold: Fraction
) -> DataFrame:
    """Build each candidate's ascending `tokens`, their `weights`, and the (cell, token) pairs of its `prefix`."""

    def extract_shingles(chunk: pa.RecordBatch) -> dict:
        shingles, offsets = find_words(chunk["text"]).shingle_sets(width)
        return {
            "doc_id": chunk["doc_id"],
            "shingles": list_column(shingles.view(np.int64), offsets),
        }

    texts = corpus.texts.join(candidates, "doc_id", "left_semi")
    sets = stored(
        map_chunks(
            texts,
            extract_shingles,
            "doc_id bigint, shingles array<bigint>",
            CACHED_BYTES,
        )
    )
    postings = sets.selectExpr("doc_id", "explode(shingles) AS shingle")
    # A token's high byte increases with document frequency; the remaining bytes are a hash of its posting list.
    token_expr = "shiftleft(floor(3 * log2(holders)), 56) | shiftrightunsigned(holder_hash, 8) AS token"
    tokens = (
        postings.groupBy("shingle")
        .agg(
            *map(
                expr,
                (
                    "count(*) AS holders",
                    "bit_xor(xxhash64(doc_id)) AS holder_hash",
                    "min(doc_id) AS cell",
                ),
            )
        )
        .where("holders > 1")
        .selectExpr("shingle", token_expr, "cell")
    )
    suffix_window = (
        Window.partitionBy("doc_id")
        .orderBy(desc("token"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        postings.join(prepare_join_side(tokens), "shingle")
        .repartition("doc_id")
        .groupBy("doc_id", "token")
        .agg(expr("int(count(*)) AS weight"), expr("min(cell) AS cell"))
        .withColumn("rest", F.sum("weight").over(suffix_window))
        .join(candidates, "doc_id")
        .groupBy("doc_id", "size", "copies")
        .agg(
            expr("sort_array(collect_list(struct(token, weight))) AS entries"),
            expr(
                f"collect_list(struct(cell, token)) FILTER (WHERE {_meets_threshold_sql('rest', threshold)}) AS prefix"
            ),
        )
        .where("size(prefix) > 0")
        .selectExpr(
            "doc_id",
            "size",
            "copies",
            "entries.token AS tokens",
            "entries.weight AS weights",
            "prefix",
        )
    )


def _explode_prefix_cells(sets: DataFrame) -> DataFrame:
    """Return one row per set and prefix `cell`, with the tokens that can be a pair's first common token there."""
    exploded = sets.selectExpr("doc_id", "size(weights) AS length", "inline(prefix)")
    return stored(
        exploded.groupBy("cell", "doc_id", "length").agg(
            expr("collect_list(token) AS openers")
        )
    )


def _find_all_links(
    sets: DataFrame, threshold: Fraction, block_tokens: int
) -> DataFrame:
    """Compare every pair of blocks within each cell, so that each link is found exactly once."""
    blocks = assign_blocks(
        _explode_prefix_cells(sets),
        ["doc_id"],
        _SET_WEIGHT,
        block_tokens,
        min_members=2,
        cost_power=2,
    )
    tiles = blocks.withColumn("other", expr("explode(sequence(0L, blocks - 1))"))
    tiles = tiles.withColumns(
        {
            "tree_block": least("block", "other"),
            "probe_block": greatest("block", "other"),
        }
    )
    return _find_tile_links(tiles, sets, threshold)


def _find_spanning_links(
    sets: DataFrame, threshold: Fraction, block_tokens: int
) -> DataFrame:
    """Find a subset of the links that preserves the connected components."""
    blocks = assign_blocks(
        _explode_prefix_cells(sets),
        ["doc_id"],
        _SET_WEIGHT,
        block_tokens,
        min_members=2,
        cost_power=1,
    )
    hot_cells = blocks.where("blocks > 1")
    representatives = prepare_join_side(
        hot_cells.groupBy("cell", "blocks").agg(F.min("doc_id").alias("first"))
    )
    target_blocks = expr(
        "explode(if(doc_id = first, sequence(0L, blocks - 1), array(block)))"
    )
    tiles = blocks.join(representatives, ["cell", "blocks"], "left").withColumn(
        "block", target_blocks
    )
    links = _find_tile_links(
        tiles.withColumns(dict.fromkeys(_TILE_KEYS[1:], col("block"))),
        sets,
        threshold,
        "first",
    )
    if (unconnected := links.where("is_stray")).isEmpty():
        return links

    hot_cells = hot_cells.withColumnsRenamed({"block": "home", "blocks": "homes"})
    unconnected = stored(hot_cells.join(unconnected, ["cell", "doc_id"], "left_semi"))
    unconnected = assign_blocks(
        unconnected, ["doc_id"], _SET_WEIGHT, block_tokens, cost_power=2
    )
    # Blocks of unconnected sets get negative ids to distinguish them from the blocks they probe.
    probe_side = unconnected.withColumns(
        dict.fromkeys(("block", "probe_block"), expr("-1 - block"))
    )
    probe_side = probe_side.withColumn(
        "tree_block", expr("explode(sequence(0L, homes - 1))")
    )
    build_side = hot_cells.join(
        prepare_join_side(unconnected.select("cell", "blocks").distinct()), "cell"
    )
    build_side = build_side.selectExpr(
        "*",
        "home AS block",
        "home AS tree_block",
        "explode(sequence(-blocks, -1)) probe_block",
    )
    return links.union(
        _find_tile_links(probe_side.unionByName(build_side), sets, threshold)
    )


def _find_tile_links(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction, first: str = "bigint(NULL)"
) -> DataFrame:
    """Return the local component `root` and linked document count (`partners`) for each tile and linked class.

    In a tile with a representative, `first`, any token can be a pair's first common token, and classes
    not connected to the representative are flagged `is_stray`.
    """
    tile_sets = tiles.selectExpr(
        *_TILE_KEYS, "block", "doc_id", "openers", f"doc_id = {first} AS is_first"
    )
    tile_sets = tile_sets.join(sets.drop("prefix"), "doc_id").withColumn(
        "openers", expr("nvl2(is_first, tokens, openers)")
    )
    schema = (
        "cell bigint, doc_id bigint, root bigint, partners bigint, is_stray boolean"
    )
    return stored(
        map_groups(
            tile_sets, _TILE_KEYS, partial(_link_tiles, threshold=threshold), schema
        )
    )


def _link_tiles(bundle: pa.RecordBatch, threshold: Fraction) -> dict:
    cells, ids, class_sizes = (
        bundle[name].to_numpy() for name in ("cell", "doc_id", "copies")
    )
    is_representative = (
        bundle["is_first"].fill_null(False).to_numpy(zero_copy_only=False)
    )
    roots = np.empty_like(ids)
    link_counts = np.empty_like(ids)
    is_unconnected = np.zeros(len(ids), bool)
    for start, end in pairwise(group_offsets(bundle, _TILE_KEYS)):
        adjacency = _build_adjacency_matrix(bundle.slice(start, end - start), threshold)
        labels = component_labels(adjacency)
        roots[start:end] = ids[start + labels]
        link_counts[start:end] = np.einsum("ij,j->i", adjacency, class_sizes[start:end])
        if is_representative[start:end].any():
            is_unconnected[start:end] = labels != labels[is_representative[start:end]]
    columns = {
        "cell": cells,
        "doc_id": ids,
        "root": roots,
        "partners": link_counts,
        "is_stray": is_unconnected,
    }
    return {
        name: values[is_unconnected | (link_counts > 0)]
        for name, values in columns.items()
    }


def _build_adjacency_matrix(tile: pa.RecordBatch, threshold: Fraction) -> np.ndarray:
    tokens, offsets = flatten_list(tile["tokens"])
    vocabulary, token_ids = np.unique(tokens.to_numpy(), return_inverse=True)
    weights = np.empty(len(vocabulary), np.int64)
    weights[token_ids] = tile["weights"].flatten().to_numpy()
    can_start_match = np.zeros(len(vocabulary), bool)
    can_start_match[
        np.searchsorted(vocabulary, tile["openers"].flatten().to_numpy())
    ] = True

    sets = np.split(token_ids, offsets[1:-1])
    sizes = tile["size"].to_numpy()
    blocks = tile["block"].to_numpy()
    build_rows, probe_rows = (
        np.flatnonzero(blocks == tile[side].to_numpy()) for side in _TILE_KEYS[1:]
    )
    adjacency = np.zeros((len(sets), len(sets)), bool)
    if len(build_rows) and len(probe_rows):
        tree = PrefixTree(
            [sets[index] for index in build_rows], sizes[build_rows], weights
        )
        matches = tree.similar(
            [sets[index] for index in probe_rows],
            sizes[probe_rows],
            threshold,
            can_start_match,
        )
        adjacency[np.ix_(build_rows, probe_rows)] = matches
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T
