"""Group spelling variants in a corpus so that rare spellings can be normalized to common ones.

Two words are similar if their Levenshtein distance is 1. Encoded as binary vectors with one dimension
per (letter, occurrence number), such words have a Hamming distance of at most 2.
PartEnum (Arasu, Ganti and Kaushik, VLDB 2006) splits the dimensions into groups and each group into
parts, and emits a signature for every combination of parts that two differences could leave unchanged.
Similar words therefore always share a signature, and an equi-join plus exact verification finds every pair.

Anagrams share all signatures, so buckets can be heavily skewed. Oversized buckets are split without
losing pairs: a single edit leaves either the first or the second half of a word unchanged, so words are
re-bucketed by signature and each half, recursing on the remaining half.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    regexp_extract_all,
    xxhash64,
)

from cairnway.functions import named_columns
from cairnway.llm.corpus import Documents, as_corpus, map_chunks, stored
from cairnway.llm.words import ALPHANUMERIC, find_words
from cairnway.operators.points import union_sources
from cairnway.operators.skew import join_summary, skew_join, repartition_for_fanout

# ASCII letters and the upper quarter of Latin-1.
WESTERN_LETTERS = r"[A-Za-zÀ-ÿ]"

_MAX_DIFFERENCES = 2
# Spark's levenshtein takes quadratic time, so longer substrings are halved before comparison.
_MAX_COMPARED_LENGTH = 256

# Words in a bucket have length `size` or `size - 1` and share a `head`-letter prefix and a `tail`-letter suffix.
_MIDDLE_LENGTH_SQL = "(size - head - tail)"
_MIDDLE_SQL = "substr(word, head + 1, length(word) - head - tail)"


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme with `groups` groups of `parts` parts. More parts give more signatures and smaller buckets."""

    groups: int = 1
    parts: int = 4

    def __post_init__(self):
        if self.groups < 1 or self.intact_parts < 1:
            raise ValueError(
                "Two differences must leave some part of a group untouched"
            )

    @property
    def intact_parts(self) -> int:
        """Number of parts guaranteed to be unchanged in the group with the fewest differences."""
        return self.parts - math.ceil((_MAX_DIFFERENCES + 1) / self.groups) + 1

    def sign(self, words: DataFrame) -> DataFrame:
        """Explode each row into one row per `signature` of its `word`. All dimensions of a letter map to one part."""
        num_parts = self.groups * self.parts
        part_hashes = {
            f"_{i}": f"xxhash64(filter(_letters, letter -> ascii(letter) % {num_parts} = {i}))"
            for i in range(num_parts)
        }
        groups = (
            list(part_hashes)[group :: self.groups] for group in range(self.groups)
        )
        subsets = (
            subset
            for group in groups
            for subset in combinations(group, self.intact_parts)
        )
        signatures = array(
            *(xxhash64(lit(i), *subset) for i, subset in enumerate(subsets))
        )
        hashed = words.withColumn(
            "_letters", expr("sort_array(split(word, ''))")
        ).select("*", *named_columns(**part_hashes))
        return hashed.select(*words.columns, explode(signatures).alias("signature"))


def count_words(docs: Documents, letters: str = WESTERN_LETTERS) -> DataFrame:
    r"""Return each `word` in the corpus with its occurrence count, `n`. Only ASCII letters are lowercased.

    A word is a maximal run of `letters`, a regex character class such as `\p{L}` that must exclude ASCII
    punctuation and whitespace. Counts are pre-aggregated per text chunk, so frequent words cost
    no more than rare ones. See `cairnway.llm` for the handling of nulls and other edge cases.
    """
    partial_counts = map_chunks(
        as_corpus(docs).texts, _count_tokens, "token binary, n bigint"
    )
    token_counts = partial_counts.groupBy(col("token").cast("string")).agg(
        F.sum("n").alias("n")
    )
    words = explode(regexp_extract_all("token", lit(f"{letters}+"), 0)).alias("word")
    return token_counts.select(words, "n").groupBy("word").agg(F.sum("n").alias("n"))


def group_spellings(
    counts: DataFrame,
    min_letters: int = 5,
    min_count: int = 3,
    ratio: float = 2,
    **search_options: PartEnum | int,
) -> DataFrame:
    """Map each word from `count_words` that meets the length and count thresholds to its canonical spelling.

    Returns `word`, `n`, `n_near` (the number of similar words), `form` (the most frequent of those, with
    ties going to the first in code-point order) and `form_n` (its count). `form` and `form_n` are null
    unless `form_n >= ratio * n`. `root` is the word reached by following `form` transitively.
    `search_options` are passed to `find_similar_word_pairs`.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more common than its variant, or forms could run in circles"
        )
    words = stored(
        counts.where(
            f"length(word) >= {min_letters} AND n >= {max(min_count, 1)}"
        ).select("word", "n")
    )
    symmetric_pairs_sql = (
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    neighbour_aggs = named_columns(
        n_near="count(*)",
        form="min_by(other, struct(-other_n, other))",
        form_n="max(other_n)",
    )
    neighbours = (
        find_similar_word_pairs(words, **search_options)
        .selectExpr(symmetric_pairs_sql)
        .groupBy("word")
        .agg(*neighbour_aggs)
    )
    form_exprs = {
        name: f"if(form_n >= {ratio} * n, {name}, NULL)" for name in ("form", "form_n")
    }
    with_forms = words.join(neighbours, "word", "left").select(
        "word", "n", *named_columns(n_near="nvl(n_near, 0)", **form_exprs)
    )
    with_forms = stored(with_forms)
    with_roots = with_forms.join(
        _roots(with_forms.where("form IS NOT NULL").selectExpr("word", "form AS root")),
        "word",
        "left",
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_similar_word_pairs(
    words: DataFrame, scheme: PartEnum = PartEnum(), bucket_words: int = 64
) -> DataFrame:
    """Return each pair at edit distance 1 once, as `word`, `n`, `other` and `other_n`, with `word < other`.

    Input words must be distinct. Buckets with more than `bucket_words` words are split before the
    self-join, unless all their words are similar to each other. The number of comparisons therefore
    scales with the number of words and pairs rather than quadratically with bucket size.
    """
    signatures = scheme.sign(words).withColumn(
        "size", expr("explode(array(length(word), length(word) + 1))")
    )
    members = signatures.selectExpr(
        "xxhash64(signature, size) AS bucket",
        "word",
        "n",
        "size",
        "0 AS head",
        "0 AS tail",
    )
    is_oversized = f"{_MIDDLE_LENGTH_SQL} > 1 AND count > if({_MIDDLE_LENGTH_SQL} > {_MAX_COMPARED_LENGTH}, 1, {bucket_words})"
    pair_dfs = []
    while True:
        members = stored(members)
        bucket_counts = members.groupBy("bucket", "size", "head", "tail").count()
        oversized = stored(bucket_counts.where(is_oversized).select("bucket"))
        if not (num_oversized := oversized.count()):
            return union_sources(*pair_dfs, _checked_pairs(members)).distinct()
        pair_dfs.append(
            stored(
                _checked_pairs(
                    join_summary(
                        members,
                        oversized,
                        ("bucket",),
                        "left_anti",
                        ("word",),
                        num_oversized,
                    )
                )
            )
        )
        members = _bucket_by_halves(
            join_summary(
                members, oversized, ("bucket",), "left_semi", ("word",), num_oversized
            )
        )


def _count_tokens(chunk: pa.RecordBatch) -> dict:
    counts = find_words(chunk["text"], ALPHANUMERIC).column().value_counts()
    return {"token": counts.field("values"), "n": counts.field("counts")}


def _bucket_by_halves(members: DataFrame) -> DataFrame:
    """Assign each member to two sub-buckets, keyed by the first and second half of its unmatched middle."""
    halves_sql = f"stack(2, head + shiftright({_MIDDLE_LENGTH_SQL}, 1), tail, head, tail + shiftright({_MIDDLE_LENGTH_SQL} + 1, 1)) AS (head, tail)"
    bucket = expr("xxhash64(bucket, head, left(word, head), right(word, tail))")
    return members.selectExpr("bucket", "word", "n", "size", halves_sql).withColumn(
        "bucket", bucket
    )


def _checked_pairs(members: DataFrame) -> DataFrame:
    """Self-join each bucket to find pairs at edit distance 1. Pairs of two shorter words are handled at `size - 1`."""
    members = repartition_for_fanout(members, "bucket").select(
        "*", *named_columns(middle=_MIDDLE_SQL, is_full="length(word) = size")
    )
    is_similar = """(a.is_full OR b.is_full) AND a.word < b.word AND levenshtein(a.middle, b.middle, 1) = 1
              AND a.word = left(b.word, b.head) || a.middle || right(b.word, b.tail)"""
    pairs = (
        members.alias("a")
        .join(members.alias("b").hint("merge"), "bucket")
        .where(is_similar)
    )
    return pairs.selectExpr("a.word", "a.n", "b.word AS other", "b.n AS other_n")


def _roots(edges: DataFrame) -> DataFrame:
    """Resolve each `word` to its final `root` by pointer jumping, doubling the distance on each iteration."""
    while True:
        next_hops = edges.selectExpr("word AS root", "root AS further")
        joined = stored(skew_join(edges, next_hops, ("root",), spread_by=("word",)))
        edges = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.where("further IS NOT NULL").isEmpty():
            return edges
