"""Removing repeated runs of lines from a corpus (Raffel and others, JMLR 2020), with built-in functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from cairnway.llm.corpus import Documents, as_corpus, prepare_join_side, stored
from cairnway.operators.skew import skew_join

# Two 64-bit hashes with different seeds identify a line or a window.
_HASH_COLUMNS = ("hash_0", "hash_1")
_WHITESPACE_CHARS = " \t\v\f\r"


def dedup_lines(docs: Documents, window: int = 3) -> DataFrame:
    """Remove each run of `window` consecutive lines that also starts earlier in the corpus.

    Returns per document `n_lines`, `n_removed`, the maximal removed `spans` of line numbers and the
    remaining `text`. Windows overlap and are judged on the input. Lines end at line feeds and are
    compared without surrounding ASCII white space. Blank lines are passed over, and go only if they
    lie inside a removed window. A text of too few lines stays as it is; a null or empty one has no
    lines and comes back empty. Rows without an id are left out and a repeated id is one document.
    """
    if window < 1:
        raise ValueError("A window needs at least one line.")
    texts = as_corpus(docs).texts
    windows = stored(_hash_line_windows(texts, window))
    counted = windows.groupBy(*_HASH_COLUMNS).agg(
        expr("min(struct(doc_id, start)) AS first"), expr("count(*) AS copies")
    )
    firsts = stored(counted.where("copies > 1").drop("copies"))
    later = skew_join(
        windows, firsts, _HASH_COLUMNS, "inner", ("doc_id", "start")
    ).where("struct(doc_id, start) != first")

    marked = texts.join(
        prepare_join_side(_merge_window_spans(later), "size(spans)"), "doc_id", "left"
    ).select(
        "doc_id",
        coalesce("spans", array()).alias("spans"),
        when(col("text") != "", split("text", "\n")).otherwise(array()).alias("lines"),
    )
    gaps = """zip_with(array_prepend(spans.end, 0), array_append(spans.start, size(lines)),
                       (first, last) -> slice(lines, first + 1, last - first))"""
    return marked.select(
        "doc_id",
        expr("bigint(size(lines)) AS n_lines"),
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        "spans",
        array_join(flatten(expr(gaps)), "\n").alias("text"),
    )


def _hash_line_windows(texts: DataFrame, window: int) -> DataFrame:
    content = btrim("line", lit(_WHITESPACE_CHARS))
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("start", "line")
    ).where(content != "")
    hashed = lines.select(
        "doc_id",
        "start",
        *(xxhash64(lit(name), content).alias(name) for name in _HASH_COLUMNS),
    )
    in_order = Window.partitionBy("doc_id").orderBy("start")
    return hashed.select(
        "doc_id",
        "start",
        (lead("start", window - 1).over(in_order) + 1).alias("end"),
        *(
            xxhash64(
                *(lead(name, step).over(in_order) for step in range(window))
            ).alias(name)
            for name in _HASH_COLUMNS
        ),
    ).where(col("end").isNotNull())


def _merge_window_spans(windows: DataFrame) -> DataFrame:
    """Per document, the sorted `spans` that its windows cover together."""
    in_order = Window.partitionBy("doc_id").orderBy("start")
    opens = col("start") > lag("end", default=-1).over(in_order)
    numbered = windows.withColumn("opens", opens).withColumn(
        "span", count_if("opens").over(in_order)
    )
    spans = numbered.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
