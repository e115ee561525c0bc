"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Shingles are sorted by ascending document frequency across the corpus. Two similar sets must share a shingle
in their prefixes, so only the prefixes are joined. The length and positional filters are applied in the join;
the suffix filter and the exact overlap count run once per remaining candidate pair.

Identical sets are deduplicated before the join. When grouping, pairs already in the same connected component
are skipped, which avoids quadratic cost on large clusters of near-duplicates.

Text is lowercased (A-Z only) and split into words. A document's set contains its distinct n-grams of
`shingle_words` words, or the whole word sequence if that is shorter. Null or wordless text has an empty set and
matches nothing. Shingles are identified by 56-bit hashes. Repeated input rows are treated like any other
duplicate, and a null `doc_id` is used as a group's id only if all its members have null ids. Very long texts
are not truncated, so they increase the size of the block that contains them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from matchflow.functions.columns import named, quoted
from matchflow.llm.blocks import BLOCK_BYTES
from matchflow.llm.shingles import count_overlaps, build_ordered_shingle_sets
from matchflow.llm.staging import staged_steps
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.graphs import connected_components
from matchflow.operators.joins import disable_broadcast

# Approximate number of pairs that one task compares from a prefix shingle's posting list.
_PAIRS_PER_TILE = 1_000_000
_SHINGLES_PER_TASK = 1_000_000
_FAN_OUT_GROWTH_FACTOR = 64


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus, with identical sets collapsed into equivalence classes.

    `members` has each row's `doc_id`, `n_shingles` and `class_id`, the smallest id with the same set. `links`
    has one row per pair of similar classes: `class_id`, `other_class_id`, `n_common` and `jaccard`.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarPairs:
    """Return all pairs of distinct shingle sets with a Jaccard similarity of at least `threshold`."""
    with staged_steps(docs.sparkSession) as stage:
        prefix_join = _PrefixJoin.of(docs, threshold, shingle_words, block_bytes, stage)
        posting_lists = prefix_join.open_lists(
            prefix_join.postings.withColumn("label", col("set_id")), fan_out=None
        )
        links = prefix_join.stage(
            prefix_join.verify(prefix_join.candidates(posting_lists)).filter(
                "n_common IS NOT NULL"
            )
        )
        for side in ("x", "y"):
            links = _join(
                links,
                prefix_join.sets.selectExpr(
                    f"set_id AS {side}", f"first AS {side}_first"
                ),
                side,
            )
        links = links.selectExpr(
            "least(x_first, y_first).doc_id AS class_id",
            "greatest(x_first, y_first).doc_id AS other_class_id",
            "n_common",
            "n_common / (sizes - n_common) AS jaccard",
        )
        members = prefix_join.members(prefix_join.sets.select("fingerprint", "first"))
        members = members.selectExpr(
            "key.doc_id AS doc_id", "n_shingles", "first.doc_id AS class_id"
        )
        return SimilarPairs(checkpoint(members), checkpoint(links))


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component."""
    components = _find_connected_components(docs, threshold, shingle_words, block_bytes)
    return components.selectExpr(
        "key.doc_id AS doc_id", "n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep each group's row with the smallest `doc_id`, unchanged. Rows with equal id and text are deduplicated."""
    retained_keys = (
        _find_connected_components(docs, threshold, shingle_words, block_bytes)
        .filter("key = first")
        .select("key")
    )
    keyed_docs = docs.select(
        _row_key().alias("key"), struct(*map(quoted, docs.columns)).alias("row")
    )
    duplicate_rank = row_number().over(
        Window.partitionBy("key").orderBy(to_json(col("row").dropFields("text")))
    )
    return (
        _join(keyed_docs, retained_keys, "key", "semi")
        .withColumn("copy", duplicate_rank)
        .filter("copy = 1")
        .select("row.*")
    )


def _find_connected_components(
    docs: DataFrame, threshold: float, shingle_words: int, block_bytes: int
) -> DataFrame:
    """Return each row's `key` and `n_shingles`, with the smallest key in its component as `first`."""
    with staged_steps(docs.sparkSession) as stage:
        prefix_join = _PrefixJoin.of(docs, threshold, shingle_words, block_bytes, stage)
        sets = prefix_join.sets.selectExpr("fingerprint", "first", "set_id AS label")
        postings, checked_pairs, fan_out = (
            prefix_join.postings.withColumn("label", col("set_id")),
            None,
            1,
        )

        # Each iteration compares more pairs within each posting list and merges the components that match.
        # A list is finished once all its entries are in one component or all its pairs have been considered.
        while not (
            posting_lists := prefix_join.open_lists(
                postings, fan_out, are_merged=checked_pairs is not None
            )
        ).isEmpty():
            pairs = prefix_join.candidates(posting_lists)
            overlaps = prefix_join.stage(
                prefix_join.verify(
                    pairs
                    if checked_pairs is None
                    else _join(pairs, checked_pairs, ["x", "y"], "anti")
                )
            )
            checked_pairs = (
                overlaps
                if checked_pairs is None
                else checked_pairs.unionByName(overlaps)
            )
            postings = pending_postings = posting_lists.filter("share < 1").select(
                postings.columns
            )
            links = overlaps.filter("n_common IS NOT NULL").select("x_label", "y_label")
            if links.isEmpty():
                fan_out = None
            else:
                merges = prefix_join.stage(
                    connected_components(links).selectExpr(
                        "node AS label", "label AS merged"
                    )
                )
                sets, postings, fan_out = (
                    _apply_label_merges(sets, merges),
                    _apply_label_merges(postings, merges),
                    _increase_fan_out(fan_out),
                )
            if pending_postings.isEmpty():
                break

        sets = prefix_join.stage(sets)
        representatives = prefix_join.stage(
            sets.groupBy("label").agg(*named(first="min(first)"))
        )
        return checkpoint(
            prefix_join.members(_join(sets.drop("first"), representatives, "label"))
        )


def _increase_fan_out(fan_out: int | None) -> int | None:
    return None if fan_out is None else fan_out * _FAN_OUT_GROWTH_FACTOR


def _apply_label_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        _join(rows, merges, "label", "left")
        .withColumn("label", coalesce("merged", "label"))
        .drop("merged")
    )


def _row_key() -> Column:
    """Build a row key that tolerates duplicate and null ids. Keys sort by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _join(
    rows: DataFrame, stored: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join with a shuffle. Because `stored` is read from files, AQE can split the skewed keys of `rows`."""
    return rows.join(disable_broadcast(stored), keys, how)


@dataclass(frozen=True)
class _PrefixJoin:
    """The steps of the prefix-filtering similarity join.

    `rows` has one row per document. `sets` has one row per distinct set that could have a match, with its smallest
    row key as `first` and its `shingles` sorted rarest first, excluding those that occur in only one document.
    """

    threshold: Fraction
    rows: DataFrame
    sets: DataFrame
    stage: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        threshold: float,
        shingle_words: int,
        block_bytes: int,
        stage: Callable,
    ) -> _PrefixJoin:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words at least 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        keyed_docs = docs.select("doc_id", "text", _row_key().alias("key"))
        rows = stage(
            build_ordered_shingle_sets(
                keyed_docs, shingle_words, exact_threshold, block_bytes
            )
        )
        sets = rows.filter("fingerprint IS NOT NULL").groupBy(
            "fingerprint", col("n_shingles").alias("size")
        )
        sets = sets.agg(*named(first="min(key)", shingles="any_value(shingles)"))
        # Later steps are all smaller than the sets, so coalesce to avoid writing a tiny file per shuffle partition.
        total_shingles = (
            rows.filter("fingerprint IS NOT NULL").agg(F.sum("n_shingles")).first()[0]
            or 0
        )
        num_partitions = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            total_shingles // _SHINGLES_PER_TASK,
        )

        def coalesce_and_stage(df: DataFrame) -> DataFrame:
            return stage(df.coalesce(num_partitions))

        sets_with_ids = sets.coalesce(num_partitions).withColumn(
            "set_id", monotonically_increasing_id()
        )
        return cls(exact_threshold, rows, stage(sets_with_ids), coalesce_and_stage)

    @property
    def postings(self) -> DataFrame:
        """The inverted index: one row per set and prefix `shingle`. `left` counts that shingle and all after it."""
        min_overlap = f"(size * {self.threshold.numerator} - 1) DIV {self.threshold.denominator} + 1"
        prefix = f"posexplode(slice(shingles, 1, int(size(shingles) - ({min_overlap}) + 1))) AS (place, shingle)"
        entries = self.sets.selectExpr(
            "set_id", "size", "size(shingles) AS shared", prefix
        )
        return entries.selectExpr(
            "shingle", "set_id", "size", "bigint(shared - place) AS left"
        )

    def open_lists(
        self, postings: DataFrame, fan_out: int | None, are_merged: bool = False
    ) -> DataFrame:
        """Return the postings of lists that span several labels, with the metadata for the next iteration.

        Every unconnected pair has an entry outside the list's largest component, so only those entries are probes.
        They are compared with the list's most typical entry (`hub`) and a sampled `share` of the others, giving
        about `fan_out` pairs per entry, or all pairs if it is None. Long lists are split into `tiles`.

        The smaller set of a pair must have enough shingles remaining to match a set of its own size. Entries that
        cannot match even the smallest such set in their list are pruned here, so large clusters just below the
        threshold generate no candidates.
        """
        eligible_size = f"if(left >= {self._needed('2 * size')}, size, NULL)"
        hub_sort_key = "struct(1 - left / size AS oddness, set_id)"
        label_stats = postings.select(
            "shingle",
            "label",
            *named(members="1L", hub=hub_sort_key, smallest=eligible_size),
        )
        if are_merged:
            label_aggs = named(
                members="sum(members)", hub="min(hub)", smallest="min(smallest)"
            )
            label_stats = label_stats.groupBy("shingle", "label").agg(*label_aggs)
        list_stats = label_stats.groupBy("shingle").agg(
            *named(
                main="min(struct(-members AS order, hub, label)).label",
                probes="sum(members) - max(members)",
                entries="sum(members)",
                hub="min(hub).set_id",
                smallest="min(smallest)",
            )
        )
        sample_fraction = "1D" if fan_out is None else f"least({fan_out} / probes, 1)"
        list_stats = list_stats.filter(
            "probes > 0 AND smallest IS NOT NULL"
        ).withColumn("share", expr(sample_fraction))
        num_tiles = (
            f"int(ceil(share * entries * least(probes / {_PAIRS_PER_TILE}, 0.001)))"
        )
        list_stats = self.stage(
            list_stats.select(
                "shingle", "main", "hub", "smallest", "share", *named(tiles=num_tiles)
            )
        )
        return self.stage(
            _join(postings, list_stats, "shingle").filter(
                f"left >= {self._needed('size + smallest')}"
            )
        )

    def candidates(self, posting_lists: DataFrame) -> DataFrame:
        """Return the distinct pairs of sets `x` < `y` that pass the length and positional filters."""
        entry = "struct(set_id, size, left, label)"
        probes = posting_lists.filter("label <> main").selectExpr(
            "shingle", "explode(sequence(0, tiles - 1)) AS tile", f"{entry} AS probe"
        )
        targets = posting_lists.filter(
            f"set_id = hub OR pmod(xxhash64(set_id), {1 << 40}) < share * {1 << 40}"
        ).selectExpr(
            "shingle", "pmod(hash(set_id), tiles) AS tile", f"{entry} AS target"
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = self._needed("probe.size + target.size")
        candidate_pairs = (
            _join(probes, targets, ["shingle", "tile"])
            .filter("probe.label <> target.label")
            .filter(
                f"least(probe.size, target.size) * {denominator} >= greatest(probe.size, target.size) * {numerator}"
            )
            .filter(f"least(probe.left, target.left) >= {min_overlap}")
            .selectExpr(
                "least(probe, target) AS x",
                "greatest(probe, target) AS y",
                f"{min_overlap} AS needed",
            )
        )
        pair_columns = named(
            x="x.set_id",
            y="y.set_id",
            x_label="x.label",
            y_label="y.label",
            sizes="x.size + y.size",
        )
        return candidate_pairs.select(*pair_columns, "needed").distinct()

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Add the overlap count `n_common`, which is null if the two sets share fewer than `needed` shingles."""
        pairs_with_shingles = pairs
        for side in ("x", "y"):
            pairs_with_shingles = _join(
                pairs_with_shingles,
                self.sets.selectExpr(
                    f"set_id AS {side}", f"shingles AS {side}_shingles"
                ),
                side,
            )
        return count_overlaps(pairs_with_shingles)

    def members(self, representatives: DataFrame) -> DataFrame:
        """Return each row's `key`, `n_shingles` and `first`, looked up by `fingerprint` or else its own key."""
        rows = self.rows.select("key", "n_shingles", "fingerprint")
        singletons = rows.filter("fingerprint IS NULL").selectExpr(
            "key", "n_shingles", "key AS first"
        )
        grouped = _join(
            rows.filter("fingerprint IS NOT NULL"), representatives, "fingerprint"
        )
        return singletons.unionByName(grouped.select(singletons.columns))

    def _needed(self, sizes: str) -> str:
        """Build SQL for the minimum overlap that two sets with combined size `sizes` need to reach the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"((({sizes}) * {numerator} - 1) DIV {numerator + denominator} + 1)"
