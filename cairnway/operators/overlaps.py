"""Group trimmed, downsampled and overlapping copies of a recording by their shared timestamps."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from cairnway.functions import named_columns
from cairnway.functions.identity import multiset_fingerprint
from cairnway.operators.components import connected_components
from cairnway.operators.pairing import join_many_to_many
from cairnway.operators.points import ensure_track_uid
from cairnway.operators.sequences import Sequences, group_min, group_sum, running_sum
from cairnway.operators.skew import skew_join
from cairnway.schemas import ARCHIVE_KEY, HAS_TIME, TRACK_KEY
from cairnway.session import checkpoint


def find_overlap_groups(
    points: DataFrame, min_similarity: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return one row per timestamped track with its `group_uid`, `group_size` and `is_fullest`.

    Two tracks in an archive are linked if their timestamp sets have a Jaccard similarity of at least
    `min_similarity`. Groups are the connected components of those links. The result is exact, but
    avoids comparing every pair of copies of a recording:

    1. Tracks with identical timestamps are collapsed into one `member`.
    2. Timestamps that occur in the same set of members are collapsed into one weighted `atom`.
    3. Linked members must share an atom that is among the rarest of both (prefix filtering).
    4. Each member is first compared with one leader per rare atom, which already connects most
       copies. Only members that are still in different groups are then compared pairwise.
    """
    size = points.count()
    timestamps = checkpoint(
        ensure_track_uid(points.where(HAS_TIME))
        .groupBy(*TRACK_KEY, "time")
        .agg(F.min("point_id").alias("id"))
    )
    aggregates = named_columns(
        instants="count(*)", times=multiset_fingerprint("time"), id="min(id)"
    )
    by_fingerprint = Sequences.of(
        timestamps.groupBy(*TRACK_KEY).agg(*aggregates),
        (*ARCHIVE_KEY, "instants", "times"),
        ("id",),
        size,
    )
    tracks = checkpoint(by_fingerprint.scan(member=group_min("id")).rows)

    members = tracks.where("id = member").select(*TRACK_KEY, "member", "instants")
    atoms = _find_shared_atoms(
        skew_join(timestamps, members, TRACK_KEY, "inner", ("id",), size),
        min_similarity,
        size,
    )
    grouped = _with_group(
        tracks, _find_member_components(atoms, min_similarity, size), ("id",), size
    )
    groups = Sequences.of(grouped, ("group",), ("id",), size).scan(
        group_uid=group_min("track_uid"),
        group_size=group_sum("1"),
        fullest=group_min("struct(-instants, track_uid)"),
    )
    return groups.rows.selectExpr(
        *TRACK_KEY,
        "group_uid",
        "group_size",
        "fullest.track_uid = track_uid AS is_fullest",
    )


def _find_shared_atoms(
    member_timestamps: DataFrame, min_similarity: Fraction, size: int
) -> DataFrame:
    """Return one row per member and shared atom, with its `weight` and whether it is `rare` for that member."""
    aggregates = named_columns(holders="count(*)", atom=multiset_fingerprint("member"))
    shared_timestamps = (
        member_timestamps.groupBy(*ARCHIVE_KEY, "time")
        .agg(*aggregates)
        .where("holders > 1")
    )
    atoms = (
        skew_join(
            member_timestamps,
            shared_timestamps,
            (*ARCHIVE_KEY, "time"),
            "inner",
            ("member",),
            size,
        )
        .groupBy("member", "instants", "holders", "atom")
        .agg(count("*").alias("weight"))
    )
    # A link must cover at least `min_similarity` of a member's timestamps. While the cumulative weight
    # of the most common atoms is below that threshold, they cannot form a link without a rarer atom.
    most_common_first = Sequences.of(
        atoms, ("member",), ("-holders", "atom"), size
    ).scan(so_far=running_sum("weight"))
    rare_expr = f"so_far * {min_similarity.denominator} >= instants * {min_similarity.numerator} AS rare"
    return checkpoint(
        most_common_first.rows.selectExpr(
            "member", "instants", "atom", "weight", rare_expr
        )
    )


def _find_member_components(
    atoms: DataFrame, min_similarity: Fraction, size: int
) -> DataFrame:
    """Return the connected components of the graph of linked members."""
    rare_atoms = atoms.where("rare").select("atom", "member", "instants")
    leaders = rare_atoms.groupBy("atom").agg(
        expr("max_by(member, struct(instants, member)) AS leader")
    )
    followers = skew_join(
        rare_atoms, leaders, ("atom",), "inner", ("member",), size
    ).where("member != leader")
    groups = connected_components(
        _filter_pairs_by_overlap(
            followers.selectExpr("member AS a", "leader AS b"),
            atoms,
            min_similarity,
            size,
        )
    )

    grouped_followers = checkpoint(
        _with_group(followers, groups, ("atom",), size).select(
            "atom", "member", "group"
        )
    )
    atom_groups = grouped_followers.selectExpr(
        "atom", "group AS other_group"
    ).distinct()
    cross_group = checkpoint(
        join_many_to_many(grouped_followers, atom_groups, ("atom",)).where(
            "group < other_group"
        )
    )
    if cross_group.isEmpty():
        return groups
    other_members = grouped_followers.selectExpr(
        "atom", "group AS other_group", "member AS b"
    )
    pairs = join_many_to_many(
        cross_group.selectExpr("atom", "other_group", "member AS a"),
        other_members,
        ("atom", "other_group"),
    )
    return connected_components(
        _filter_pairs_by_overlap(pairs, atoms, min_similarity, size).union(
            groups.toDF("a", "b")
        )
    )


def _filter_pairs_by_overlap(
    pairs: DataFrame, atoms: DataFrame, min_similarity: Fraction, size: int
) -> DataFrame:
    """Keep the member pairs (`a`, `b`) with a Jaccard similarity of at least `min_similarity`."""
    a_atoms = atoms.selectExpr(
        "member AS a", "atom", "weight", "instants AS a_instants"
    )
    b_atoms = atoms.selectExpr("member AS b", "atom", "instants AS b_instants")
    pair_atoms = join_many_to_many(
        checkpoint(pairs.select("a", "b").distinct()), a_atoms, ("a",)
    )
    return (
        skew_join(pair_atoms, b_atoms, ("b", "atom"), "inner", ("a",), size)
        .groupBy("a", "b", "a_instants", "b_instants")
        .agg(F.sum("weight").alias("common"))
        .where(
            f"common * {min_similarity.denominator} >= (a_instants + b_instants - common) * {min_similarity.numerator}"
        )
        .select("a", "b")
    )


def _with_group(
    df: DataFrame, components: DataFrame, salt_columns: tuple[str, ...], size: int
) -> DataFrame:
    joined = skew_join(
        df, components.toDF("member", "group"), ("member",), "left", salt_columns, size
    )
    return joined.withColumn("group", coalesce("group", "member"))
