"""Near-duplicate detection with bottom-k MinHash sketches.

Each document is represented as a set of 64-bit word shingle hashes. Its sketch is the k smallest hashes.

1. Collapse documents with identical sets into one node, so exact duplicates never generate candidate pairs.
2. Build an inverted index on sketch values. Similar sketches share most of their values, so each node is indexed
   only by its rarest ones (prefix filtering). This keeps boilerplate out of the index without losing matches.
3. Merge posting lists with the same leader (their most central node) into one neighbourhood. Comparing each
   member with its leader resolves a group of near-duplicates of any size in linear time.
4. Group the resulting edges into connected components. When several large groups share a neighbourhood (e.g.
   copies of two versions of a text), their shingle overlap gives an upper bound on every cross-group
   similarity, which also resolves them in linear time.
5. In large neighbourhoods, use the shingles unique to a member to bound its similarity with any other member.
   This prunes pairs of templated pages or heavily edited copies without generating them.
6. Compare the pairs that are neither connected nor pruned in tiles of bounded size. Each tile skips pairs it
   has already connected and returns a spanning forest rather than all matching pairs.

Each comparison estimates similarity from the union sketch, then verifies passing pairs on the full sets.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    array_union,
    bool_and,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sprintgauge.llm.batches import (
    lengths_to_offsets,
    gather_segments,
    ngram_hashes,
    split_words,
    with_computed,
)
from sprintgauge.llm.corpus import with_join_hint, text_or_empty
from sprintgauge.operators.graphs import connected_components
from sprintgauge.operators.joins import join_on
from sprintgauge.sources.workspace import stage

# A tile compares two blocks. Each block holds about this many sets or shingles, whichever limit is reached first.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 2**19

# Join key for looking up a row's text, even when ids are not unique.
_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    Attributes:
        percent: minimum Jaccard similarity for two sets to match, as a percentage.
        shingle_words: number of words per shingle. A shorter text produces a single shingle.
        sketch_size: number of hashes per sketch (k). Larger values shorten posting lists but increase shuffle cost.
        miss_probability: maximum probability that the sketch estimate rejects a true match.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or self.min_agreement < 1
        ):
            raise ValueError(
                "A sketch of this size cannot find pairs of this similarity"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum number of values in a full union sketch that must be in both sets, from the binomial tail bound."""
        k = self.sketch_size
        threshold = self.percent / 100
        probabilities = (
            math.comb(k, n) * threshold**n * (1 - threshold) ** (k - n)
            for n in range(k)
        )
        return sum(tail <= self.miss_probability for tail in accumulate(probabilities))


DEFAULT_SIMILARITY = SimilarityConfig()


def near_duplicate_components(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the connected component's minimum id) and `kept` for each row.

    Text is split on ASCII whitespace and only A-Z is lowercased. Null texts and texts without words have no
    shingles and match nothing. Each row is treated as a separate document regardless of its id, and duplicate
    rows are preserved. A row with a null id can connect other rows but is never `kept`. Other columns are ignored.
    """
    rows = _assign_component_groups(docs, config)
    component_ids = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    is_kept = (col("doc_id") == col("component_id")).eqNullSafe(True)
    return join_on(rows, component_ids, ["group"]).select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, preserving all columns.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    rows = _assign_component_groups(docs, config).withColumn(
        "rank", struct(isnull("doc_id").alias("unnamed"), *_ROW_KEY)
    )
    min_ranks = rows.groupBy("group").agg(F.min("rank").alias("first"))
    key_stats = join_on(rows, min_ranks, ["group"]).groupBy(*_ROW_KEY)
    key_stats = key_stats.agg(
        bool_or(col("rank") == col("first")).alias("stays"), count("*").alias("rows")
    )
    duplicate_keys = stage(key_stats.filter(~col("stays") | (col("rows") > 1)))
    key_count = duplicate_keys.count()

    keyed_docs = docs.select(*_row_key(), struct("*").alias("row"))
    unique_docs = join_on(
        keyed_docs,
        with_join_hint(duplicate_keys, key_count),
        _ROW_KEY,
        "left_anti",
        nulls_match=True,
    )
    repeated_docs = join_on(
        keyed_docs,
        with_join_hint(duplicate_keys.filter("stays"), key_count),
        _ROW_KEY,
        "left_semi",
        nulls_match=True,
    )
    return unique_docs.union(repeated_docs.dropDuplicates(_ROW_KEY)).select("row.*")


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each non-null text."""
    words = split_words(pc.ascii_lower(texts))
    hashes_by_width = list(
        ngram_hashes(words.distinct_hashes()[words.codes], shingle_words)
    )
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        width = max(1, min(shingle_words, end - start))
        hashes = np.sort(
            hashes_by_width[width - 1][start : end - width + 1].view(np.int64)
        )
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def _row_key() -> list[Column]:
    return [col("doc_id"), xxhash64(text_or_empty()).alias("text_hash")]


def _assign_component_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, `n_shingles` and the `group` id of its connected component."""
    texts = docs.select(*_row_key(), "text")
    rows = stage(
        _with_sketches(texts, config)
        .drop("text")
        .withColumn("row", monotonically_increasing_id())
    )
    nodes = rows.filter(col("n_shingles") > 0).groupBy("set_hash")
    nodes = nodes.agg(F.min("row").alias("node"), any_value("sketch").alias("sketch"))

    members = stage(_find_candidate_neighbourhoods(nodes, config))
    candidate_keys = rows.select(col("row").alias("node"), *_ROW_KEY).join(
        members, "node", "left_semi"
    )
    candidate_texts = join_on(
        texts,
        with_join_hint(candidate_keys, members.count()),
        _ROW_KEY,
        nulls_match=True,
    )
    sets = stage(_build_shingle_sets(candidate_texts.dropDuplicates(["node"]), config))
    groups = connected_components(_find_similarity_edges(members, sets, config))

    rows = join_on(rows, nodes.drop("sketch"), ["set_hash"], "left")
    group_id = coalesce("group", "node", "row").alias("group")
    return stage(
        join_on(rows, groups, ["node"], "left").select(
            *_ROW_KEY, "n_shingles", group_id
        )
    )


def _with_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_sketches(batch: pa.Array) -> list[list]:
        sets = shingle_sets(batch, config.shingle_words)
        sketches = [hashes[: config.sketch_size] for hashes in sets]
        return [list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets)), sketches]

    return with_computed(
        texts,
        text_or_empty(),
        compute_sketches,
        "n_shingles long, set_hash binary, sketch array<long>",
    )


def _build_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    width = config.shingle_words
    sets = with_computed(
        texts,
        text_or_empty(),
        lambda batch: [shingle_sets(batch, width)],
        "shingles array<long>",
    )
    return sets.select("node", "shingles", F.size("shingles").alias("n_shingles"))


def _find_candidate_neighbourhoods(
    nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (`leader`, `node`) rows such that any two nodes that pass the sketch estimate share a leader.

    Uses prefix filtering: sketches that share m values still share one after each drops its m - 1 most frequent
    values. Values unique to one sketch count as the rarest but need no posting list.
    """
    sketch_values = nodes.select(
        "node", F.size("sketch").alias("size"), explode("sketch").alias("value")
    )
    shared_values = sketch_values.groupBy("value").count().filter(col("count") > 1)
    values_by_frequency = sort_array(collect_list(struct("count", "value"))).alias(
        "values"
    )
    sketches = join_on(
        sketch_values, shared_values.hint("shuffle_hash"), ["value"]
    ).groupBy("node", "size")
    sketches = sketches.agg(values_by_frequency, F.sum("count").alias("centrality"))
    min_overlap = ceil(col("size") * config.min_agreement / config.sketch_size).cast(
        "int"
    )
    prefix = F.slice(
        "values.value", 1, greatest(F.size("values") - min_overlap + 1, lit(0))
    )
    postings = stage(
        sketches.select("node", "centrality", explode(prefix).alias("value"))
    )

    leader = F.max(struct("centrality", "node"))["node"].alias("leader")
    value_leaders = (
        postings.groupBy("value")
        .agg(leader, count("*").alias("length"))
        .filter(col("length") > 1)
    )
    return (
        join_on(postings, value_leaders, ["value"]).select("leader", "node").distinct()
    )


def _find_similarity_edges(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (`node`, `other`) edges that connect all similar sets within each neighbourhood."""
    is_leader = col("node") == col("leader")
    member_cols = ["leader", "node", "n_shingles"]
    leaders = _join_shingle_sets(members.filter(is_leader), sets)
    followers = _join_shingle_sets(members.filter(~is_leader), sets)
    leader_pairs = join_on(
        followers,
        leaders.select("leader", col("shingles").alias("leading")),
        ["leader"],
    )
    matches_leader = _are_similar(col("shingles"), col("leading"), config).alias(
        "settled"
    )
    member_status = stage(
        leader_pairs.select(*member_cols, matches_leader).union(
            leaders.select(*member_cols, lit(True))
        )
    )
    groups = connected_components(
        member_status.filter("settled").select("node", col("leader").alias("other"))
    )
    member_status = stage(_mark_settled_members(member_status, groups, sets, config))

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, config)

    tiles = _tiles(_filter_candidates(member_status, sets, config), sets)
    tile_edges = tiles.groupBy("leader", "low", "high").applyInArrow(
        compare_tile, "node long, other long"
    )
    return tile_edges.union(groups)


def _join_shingle_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Join narrow, staged rows to their shingle sets on `node`. The sets are not shuffled if the row count is small."""
    return sets.join(with_join_hint(members, members.count()), "node")


def _are_similar(first: Column, second: Column, config: SimilarityConfig) -> Column:
    """Check whether two sorted sets pass the sketch estimate and then the exact Jaccard test."""
    k = config.sketch_size
    sketches = F.slice(first, 1, k), F.slice(second, 1, k)
    union_sketch = F.slice(sort_array(array_union(*sketches)), 1, k)
    agreement = F.size(array_intersect(array_intersect(*sketches), union_sketch))
    overlap = F.size(array_intersect(first, second)).cast("long")
    meets_threshold = (100 + config.percent) * overlap >= config.percent * (
        F.size(first) + F.size(second)
    ).cast("long")
    return (
        agreement * k >= config.min_agreement * F.size(union_sketch)
    ) & meets_threshold


def _shingle_cost() -> Column:
    return greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_SETS))


def _max_match_size(max_overlap: Column, config: SimilarityConfig) -> Column:
    """Return the size of the largest set a member can match when they share at most `max_overlap` shingles."""
    max_combined_size = call_function(
        "div", (100 + config.percent) * max_overlap, lit(config.percent)
    )
    return max_combined_size - col("n_shingles")


def _mark_settled_members(
    member_status: DataFrame,
    groups: DataFrame,
    sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Mark additional members as `settled`. Any two settled members are either already connected or cannot match.

    A member of a ranked group is settled unless its overlap with the union of an earlier group's shingles is
    large enough to match that group's smallest set.
    """
    ranked_members = stage(_with_group_ranks(member_status, groups))
    rank = col("rank")
    overlap = col("count")
    member_shingles = _join_shingle_sets(
        ranked_members.filter("has_rivals").select(
            "leader", "node", "rank", "smallest"
        ),
        sets,
    )
    member_shingles = member_shingles.withColumn("shingle", explode("shingles"))
    group_shingles = member_shingles.select(
        "leader", "shingle", rank.alias("rival"), "smallest"
    ).distinct()
    probe_shingles = member_shingles.filter(rank > 1).select(
        "leader", "shingle", "node", "n_shingles", "rank"
    )
    shared_shingles = join_on(
        probe_shingles, group_shingles, ["leader", "shingle"]
    ).filter(col("rival") < rank)
    overlaps = shared_shingles.groupBy(
        "leader", "node", "n_shingles", "rival", "smallest"
    ).count()
    possible_matches = overlaps.filter(
        _max_match_size(overlap, config) >= greatest("smallest", overlap)
    )
    unsettled_members = possible_matches.groupBy("leader", "node").agg(
        F.min("rival").alias("rival")
    )
    is_settled = (rank.isNotNull() & isnull("rival")).alias("settled")
    return ranked_members.join(unsettled_members, ["leader", "node"], "left").select(
        "leader", "node", "n_shingles", is_settled
    )


def _with_group_ranks(member_status: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each member's group `rank`, the group's minimum set size (`smallest`) and a `has_rivals` flag.

    The leader's group ranks first, followed by other groups larger than one block. The remaining groups get
    nulls. `has_rivals` is true when the neighbourhood has more than one ranked group.
    """
    members = member_status.join(groups, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )
    group_stats = members.groupBy("leader", "group").agg(
        bool_or("settled").alias("leads"),
        F.sum(_shingle_cost()).alias("load"),
        F.min("n_shingles").alias("smallest"),
    )
    eligible_groups = group_stats.filter(col("leads") | (col("load") > BLOCK_SHINGLES))
    leader_window = Window.partitionBy("leader")
    rank = (
        row_number()
        .over(leader_window.orderBy(desc("leads"), desc("load"), "group"))
        .alias("rank")
    )
    has_other_groups = (count("*").over(leader_window) > 1).alias("has_rivals")
    return join_on(
        members,
        eligible_groups.select("leader", "group", "smallest", rank, has_other_groups),
        ["leader", "group"],
        "left",
    )


def _filter_candidates(
    member_status: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members that could still match a node other than their leader, with an `aloof` flag.

    Shingles unique to a member cannot contribute to an overlap, which caps the size of any set it can match
    (`reach`). `aloof` is true when that cap is below the member's own size. In a matching pair, the larger set must
    be within the smaller set's cap, so two `aloof` members never match. Unique shingles are counted only in
    neighbourhoods larger than one block.
    """
    followers = member_status.filter(col("node") != col("leader"))
    size = col("n_shingles")
    needs_pruning = (F.sum(_shingle_cost()) > BLOCK_SHINGLES) & ~bool_and("settled")
    large_neighbourhoods = (
        followers.groupBy("leader")
        .agg(needs_pruning.alias("crowded"))
        .filter("crowded")
    )
    member_sets = _join_shingle_sets(
        stage(
            join_on(
                followers.select("leader", "node"),
                large_neighbourhoods,
                ["leader"],
                "left_semi",
            )
        ),
        sets,
    )
    by_shingle = member_sets.select(
        "leader", "node", explode("shingles").alias("shingle")
    ).groupBy("leader", "shingle")
    unique_shingles = by_shingle.agg(
        count("*").alias("holders"), F.min("node").alias("node")
    ).filter(col("holders") == 1)
    unique_counts = unique_shingles.groupBy("leader", "node").agg(
        count("*").alias("unshared")
    )

    max_match_size = _max_match_size(size - zeroifnull("unshared"), config)
    candidates = followers.join(unique_counts, ["leader", "node"], "left")
    candidates = stage(
        candidates.withColumns(
            {"reach": max_match_size, "aloof": max_match_size < size}
        )
    )
    min_sizes = (
        candidates.filter(~col("aloof"))
        .groupBy("leader")
        .agg(F.min(size).alias("smallest"))
    )
    return join_on(candidates, min_sizes, ["leader"]).filter(
        col("reach") >= col("smallest")
    )


def _tiles(contenders: DataFrame, sets: DataFrame) -> DataFrame:
    """Replicate each member's set to every tile (`low`, `high`) that pairs its `block` with a `partner` block.

    Two blocks are paired unless both are `settled` or both are `aloof`. Blocks are numbered by category (the
    combination of those flags), in an order that gives each category a contiguous range of partners.
    """
    is_settled = col("settled")
    matches_only_smaller = col("aloof")
    categories = [
        ~is_settled & matches_only_smaller,
        ~is_settled & ~matches_only_smaller,
        is_settled & ~matches_only_smaller,
        is_settled & matches_only_smaller,
    ]
    block_counts = (
        ceil(F.sum(when(condition, _shingle_cost()).otherwise(0)) / BLOCK_SHINGLES)
        for condition in categories
    )
    block_offsets = contenders.groupBy("leader").agg(
        array(*accumulate(block_counts, initial=lit(0))).alias("starts")
    )

    starts = col("starts")
    category = coalesce(
        *(when(condition, index) for index, condition in enumerate(categories))
    )
    block = starts[category] + pmod(
        xxhash64("node"), starts[category + 1] - starts[category]
    )
    partner_start = when(matches_only_smaller, starts[1]).otherwise(starts[0])
    partner_end = (
        when(is_settled, starts[2])
        .when(matches_only_smaller, starts[3])
        .otherwise(starts[4])
    )
    assignments = join_on(contenders, block_offsets, ["leader"]).filter(
        partner_start < partner_end
    )
    assignments = stage(
        assignments.select(
            "leader",
            "node",
            block.alias("block"),
            partner_start.alias("first"),
            (partner_end - 1).alias("last"),
        )
    )
    return (
        _join_shingle_sets(assignments, sets)
        .select(
            "leader",
            "node",
            "shingles",
            "block",
            explode(sequence("first", "last")).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )


def _find_tile_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the matches between a tile's two blocks, or within a single-block tile."""
    nodes, block, partner = (
        tile[name].to_numpy() for name in ("node", "block", "partner")
    )
    shingle_index = _TileShingleIndex(tile["shingles"].combine_chunks(), config)
    row_indices = np.arange(len(tile))
    roots = row_indices.copy()
    for i in row_indices:
        candidates = np.flatnonzero(
            (row_indices > i) & (block == partner[i]) & (roots != roots[i])
        )
        if len(matches := shingle_index.similar(i, candidates)):
            roots[np.isin(roots, roots[matches])] = roots[i]
    return pa.table({"node": nodes, "other": nodes[roots]}).filter(roots != row_indices)


class _TileShingleIndex:
    """A tile's shingle sets, dictionary-encoded so that one query set can be compared with many candidates."""

    def __init__(self, sets: pa.ListArray, config: SimilarityConfig):
        self.percent = config.percent
        self.k = config.sketch_size
        self.min_agreement = config.min_agreement
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self.bounds = lengths_to_offsets(self.sizes)
        distinct_shingles, self.numbers = np.unique(
            sets.flatten().to_numpy(), return_inverse=True
        )
        # Each shingle's 1-based rank in the query set, or 0 if absent. The last entry pads short sketches.
        self.marks = np.zeros(len(distinct_shingles) + 1, np.int32)
        ranks = np.arange(self.k)
        bottom_k = self.numbers.take(self.bounds[:-1, None] + ranks, mode="clip")
        self.sketches = np.where(
            ranks < self.sizes[:, None], bottom_k, len(distinct_shingles)
        )

    def similar(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the indices of the candidate sets that match the set at `query_index`."""
        size = self.sizes[query_index]
        candidate_sizes = self.sizes[candidates]
        candidates = candidates[
            100 * np.minimum(size, candidate_sizes)
            >= self.percent * np.maximum(size, candidate_sizes)
        ]
        if len(candidates):
            query_shingles = self.numbers[
                self.bounds[query_index] : self.bounds[query_index + 1]
            ]
            self.marks[query_shingles] = np.arange(1, size + 1)
            candidates = self._verified(size, self._estimated(size, candidates))
            self.marks[query_shingles] = 0
        return candidates

    def _estimated(self, size: int, candidates: np.ndarray) -> np.ndarray:
        query_rank = self.marks[self.sketches[candidates]]
        in_both = (query_rank > 0) & (query_rank <= self.k)
        cumulative_overlap = in_both.cumsum(axis=1, dtype=np.int32)
        union_rank = (
            query_rank + np.arange(1, self.k + 1, dtype=np.int32) - cumulative_overlap
        )
        agreement = np.count_nonzero(in_both & (union_rank <= self.k), axis=1)
        union_size = np.minimum(
            self.k, size + self.sizes[candidates] - cumulative_overlap[:, -1]
        )
        return candidates[agreement * self.k >= self.min_agreement * union_size]

    def _verified(self, size: int, candidates: np.ndarray) -> np.ndarray:
        shingle_ids, offsets = gather_segments(self.numbers, self.bounds, candidates)
        overlap = np.add.reduceat(
            self.marks[shingle_ids] > 0, offsets[:-1], dtype=np.int64
        )
        return candidates[
            100 * overlap >= self.percent * (size + self.sizes[candidates] - overlap)
        ]
