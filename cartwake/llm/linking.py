"""Link similar sets within groups of any size, without enumerating all pairs.

Deduplication only needs connectivity, so each task emits a spanning forest with at most one link per member. A group
that fits in one task is processed in a single pass. An oversized group is split into partitions (``piece``), with a
few anchor members replicated to all of them, so members linked to the same anchor are connected without a direct
comparison. Only members outside the largest such cluster (``loose``) must then be compared with the whole group,
which is done in block pairs. No pair is missed: each is compared, transitively connected, or provably below the
threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartwake.llm.arrays import RaggedArray, map_text_blocks
from cartwake.llm.frames import SaltedGroups
from cartwake.session import get_shuffle_partitions
from cartwake.workspace import materialize, materialize_with_metrics

PIECE_TOKENS = 1 << 19

_NUM_ANCHORS = 8
# Small sets count as this many tokens, which bounds the member count of a piece as well as its token count.
_MIN_MEMBER_WEIGHT = 128
# Above this many blocks of unclustered members, counting a group's tokens is cheaper than comparing its block pairs.
_PREFILTER_BLOCK_THRESHOLD = 8


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two payloads are similar if the Jaccard index of their ``sets`` of 64-bit tokens is at least ``threshold``."""

    sets: Callable[[pa.Array], RaggedArray]
    threshold: Fraction

    def reached(self, intersection, union):
        """Check whether set sizes meet the threshold, using integer arithmetic. Accepts arrays or columns."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def leaders(self, payloads: pa.Array) -> np.ndarray:
        """Return, for each payload, the smallest index in its connected component of the similarity graph.

        The traversal compares a member only with unvisited members, so a cluster of duplicates takes one step.
        Token bitmaps give an upper bound on each intersection, and the remaining candidates are verified exactly.
        """
        sets = self.sets(payloads)
        _, token_idx, token_counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        shared = sets.holding(np.cumsum(token_counts > 1)[token_idx]).where(
            token_counts[token_idx] > 1
        )
        sizes = sets.lengths()
        shared_sizes = shared.lengths()
        bits = np.zeros(
            (len(sets), 64 * (len(shared.values) // len(sets) // 16 + 1)), bool
        )
        bits[shared.owners(), shared.values % bits.shape[1]] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)

        roots = np.arange(len(sets))
        last_seen_in = np.full(len(token_counts) + 1, -1)
        frontier = []
        unvisited = np.flatnonzero(self.reached(shared_sizes, sizes) & (sizes > 0))
        while len(unvisited):
            if not frontier:
                frontier = [unvisited[0]]
                unvisited = unvisited[1:]
            member = frontier.pop()
            hamming_distance = np.bitwise_count(
                bitmaps[unvisited] ^ bitmaps[member]
            ).sum(axis=1, dtype=np.int64)
            max_overlap = (
                shared_sizes[unvisited] + shared_sizes[member] - hamming_distance
            ) // 2
            candidates = unvisited[
                self.reached(
                    max_overlap, sizes[unvisited] + sizes[member] - max_overlap
                )
            ]
            if len(candidates):
                last_seen_in[shared[member]] = member
                candidate_sets = shared.take(candidates)
                overlap = candidate_sets.holding(
                    last_seen_in[candidate_sets.values] == member
                ).sums()
                matches = candidates[
                    self.reached(overlap, sizes[candidates] + sizes[member] - overlap)
                ]
                roots[matches] = roots[member]
                frontier.extend(matches)
                unvisited = unvisited[roots[unvisited] == unvisited]
        return roots


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    similarity: JaccardSimilarity,
    piece_tokens: int = PIECE_TOKENS,
) -> DataFrame:
    """Return ``(id, leader)`` links with the same connected components as the graph of similar pairs within groups.

    ``members`` has one row per group and id, with long columns ``group``, ``id`` and ``tokens`` (the set size).
    ``payloads`` has one ``payload`` per ``id``. A task holds about twice ``piece_tokens`` tokens at a time.
    """
    weighted_df = members.withColumn(
        "weight", greatest("tokens", lit(_MIN_MEMBER_WEIGHT))
    )
    groups = SaltedGroups(weighted_df, "group", spread_by="id")
    sizes_df = groups.totals(
        members=count("*"),
        pieces=ceil(F.sum("weight") / piece_tokens),
        roster=struct(F.min("id"), bit_xor(xxhash64("id"))),
    ).where("members > 1")
    # Deduplicate groups that have identical members.
    sizes_df = (
        sizes_df.groupBy("roster", "members", "pieces", "_salts")
        .agg(F.min("group").alias("group"))
        .drop("roster")
    )
    is_anchor = (col("pieces") > 1) & (
        pmod(xxhash64("id", "group"), col("members")) < _NUM_ANCHORS
    )
    flagged_df, metrics = materialize_with_metrics(
        groups.join(sizes_df).withColumn("anchor", is_anchor),
        crowded=count_if(col("pieces") > 1),
    )
    hashed_piece = pmod(xxhash64("group", "id"), col("pieces"))
    piece_ids = when(col("anchor"), sequence(lit(0), col("pieces") - 1)).otherwise(
        array(hashed_piece)
    )
    forests_df = _build_spanning_forests(
        flagged_df.join(payloads, "id").withColumn("piece", explode(piece_ids)),
        similarity,
    )
    links_df = forests_df.select("id", "leader")
    if not metrics["crowded"]:
        return links_df
    leaders_df = forests_df.groupBy("group", "id").agg(F.min("leader").alias("leader"))
    oversized_df = flagged_df.where("pieces > 1").join(
        leaders_df, ["group", "id"], "left"
    )
    oversized_df = oversized_df.select(
        "group", "id", "tokens", "weight", coalesce("leader", "id").alias("leader")
    )
    return links_df.union(
        _link_unclustered_members(oversized_df, payloads, similarity, piece_tokens)
    )


def _link_unclustered_members(
    oversized_df: DataFrame,
    payloads: DataFrame,
    similarity: JaccardSimilarity,
    piece_tokens: int,
) -> DataFrame:
    """Compare each member outside its group's largest cluster with all other members of the group."""
    clusters_df = oversized_df.groupBy("group", "leader").agg(
        F.sum("weight").alias("weight")
    )
    largest_df = clusters_df.groupBy("group").agg(
        F.max(struct("weight", "leader"))["leader"].alias("largest"),
        (F.sum("weight") - F.max("weight")).alias("loose_weight"),
    )
    groups = SaltedGroups(oversized_df, "group", spread_by="id")
    pending_df = groups.join(
        groups.totals().join(largest_df.where("loose_weight > 0"), "group")
    )
    should_prefilter = col("loose_weight") > _PREFILTER_BLOCK_THRESHOLD * piece_tokens
    pending_df, metrics = materialize_with_metrics(
        pending_df.join(payloads, "id").withColumn("loose", expr("leader <> largest")),
        rows=count("*"),
        to_sift=count_if(should_prefilter),
    )
    if not metrics["rows"]:
        return pending_df.select("id", "leader")
    if metrics["to_sift"]:
        isolated_df = _find_isolated_members(
            pending_df.where(should_prefilter), similarity
        )
        pending_df = materialize(
            pending_df.join(isolated_df, ["group", "id"], "left_anti")
        )
    return _build_spanning_forests(
        _build_block_pairs(pending_df, piece_tokens), similarity
    ).select("id", "leader")


def _find_isolated_members(
    members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Find members with too many unique tokens to be similar to any other member of their group.

    This eliminates groups that are oversized only because their members quote the same passage.
    """

    def to_token_lists(payloads: pa.Array) -> dict:
        sets = similarity.sets(payloads)
        return {
            "set": pa.LargeListArray.from_arrays(
                sets.offsets, sets.values.view(np.int64)
            )
        }

    token = explode(
        map_text_blocks(to_token_lists, "set array<long>", col("payload"))["set"]
    )
    by_token = members.withColumn("token", token).groupBy("group", "token")
    counts_df = by_token.agg(
        count("*").alias("holders"),
        F.min("id").alias("id"),
        F.min("tokens").alias("tokens"),
    )
    counts_df = counts_df.where("holders = 1").groupBy("group", "id", "tokens").count()
    return counts_df.where(
        ~similarity.reached(col("tokens") - col("count"), col("tokens"))
    ).select("group", "id")


def _build_block_pairs(members: DataFrame, piece_tokens: int) -> DataFrame:
    """Hash members into blocks, unclustered ones first, and emit a piece per unclustered block and later block."""
    groups = SaltedGroups(members, "group", spread_by="id")
    loose_blocks = col("loose_blocks")
    total_blocks = col("loose_blocks") + col("other_blocks")
    block_counts_df = groups.totals(
        loose_blocks=ceil(
            F.sum(col("weight") * col("loose").cast("long")) / piece_tokens
        ),
        other_blocks=floor(
            F.sum(col("weight") * (~col("loose")).cast("long")) / piece_tokens
        )
        + 1,
    )
    member_hash = xxhash64("group", "id")
    block = when(col("loose"), pmod(member_hash, loose_blocks)).otherwise(
        loose_blocks + pmod(member_hash, col("other_blocks"))
    )
    paired_blocks = sequence(
        lit(0), when(col("loose"), total_blocks).otherwise(loose_blocks) - 1
    )
    return (
        groups.join(block_counts_df.where(loose_blocks > 0))
        .select(
            "*",
            block.alias("block"),
            explode(paired_blocks).alias("partner"),
            lit(False).alias("anchor"),
        )
        .where("block <> partner")
        .withColumn(
            "piece",
            least("block", "partner") * total_blocks + greatest("block", "partner"),
        )
    )


def _build_spanning_forests(
    pieces: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Materialize a spanning forest per piece. A tree's root (``leader``) is its smallest anchor, else smallest id."""

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            keys = np.column_stack([batch["group"], batch["piece"]])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            yield from (
                (keys[start].tolist(), batch[start:end])
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, slices in groupby(split_by_key(batches), key=lambda item: item[0]):
            piece = pa.concat_batches([rows for _, rows in slices])
            roots = similarity.leaders(piece["payload"])
            forest = piece.select(["group", "id"]).append_column(
                "leader", piece["id"].take(roots)
            )
            yield forest.filter(roots != np.arange(len(piece)))

    # This stage is CPU-heavy per byte, so set the partition count explicitly to stop AQE from coalescing by size.
    partitioned_df = pieces.repartition(
        get_shuffle_partitions(pieces.sparkSession), "group", "piece"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "group", "piece", desc("anchor"), "id"
    )
    sorted_df = sorted_df.select("group", "piece", "id", "payload")
    return materialize(
        sorted_df.mapInArrow(build_forests, "group long, id long, leader long")
    )
