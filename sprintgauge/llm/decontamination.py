"""Detect benchmark contamination in documents using only Spark SQL functions.

Each benchmark item is a bag of word shingles, weighted by inverse document frequency so that phrases shared
by many items contribute little. A document window matches an item of the same length if their weighted Jaccard
similarity (the sum of minimum weights over the sum of maximum weights) reaches a threshold.

1. A window can match only if most of its shingles occur in the benchmark, and no match is lost by advancing
   its start to the first such shingle. A SimHash is computed for exactly those windows, at every item length.
2. Fingerprints are split into m blocks. Two fingerprints within Hamming distance r differ by at most r // m
   bits in some block, so indexing each item's blocks and their bit-flip variants finds all such pairs
   (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
3. Every candidate is verified by computing the exact similarity of its shingles.

Shingles absent from the benchmark count against a match at full weight, but are excluded from fingerprints,
where they would only add noise.
"""

import json
import math
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    flatten,
    floor,
    from_json,
    get,
    getbit,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    log1p,
    md5,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from sprintgauge.llm.corpus import with_join_hint, text_or_empty
from sprintgauge.llm.expressions import let
from sprintgauge.operators.joins import join_on
from sprintgauge.sources.workspace import stage

BITS = 64
WORD = r"[\p{L}\p{M}\p{N}]+"
# Maximum integer weight, given to shingles that occur in at most one item.
FULL_WEIGHT = 100
# Long texts are searched in segments. Each segment covers the windows that start within this many words.
SEGMENT_WORDS = 256


@dataclass(frozen=True)
class MatchingConfig:
    """Match threshold and candidate generation settings.

    Attributes:
        percent: minimum weighted similarity for a match.
        shingle_words: number of words per shingle. A shorter item has no shingles and matches nothing.
        radius: maximum Hamming distance between the fingerprints of a candidate pair. A verbatim copy is at
            distance 0, and a window with 80 percent similarity at about 7 +/- 2.5.
        blocks: number of blocks per fingerprint. Fewer blocks give a larger but more selective index.
    """

    percent: int = 80
    shingle_words: int = 5
    radius: int = 14
    blocks: int = 5

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and self.radius >= 0
            and 2 <= self.blocks <= BITS
        ):
            raise ValueError(f"{self} is out of range")

    def parts(self, fingerprint: Column) -> list[Column]:
        """Split a fingerprint into its blocks."""
        return [
            shiftrightunsigned(fingerprint, low).bitwiseAND(2 ** (high - low) - 1)
            for low, high in self._cuts
        ]

    @property
    def variants(self) -> list[dict[str, int]]:
        """Each `block` paired with every XOR mask (`flips`) by which a candidate's closest block can differ."""
        return [
            {"block": block, "flips": sum(2**bit for bit in bits)}
            for block, (low, high) in enumerate(self._cuts)
            for n_flips in range(self.radius // self.blocks + 1)
            for bits in combinations(range(high - low), n_flips)
        ]

    @property
    def _cuts(self) -> list[tuple[int, int]]:
        return list(
            pairwise(BITS * block // self.blocks for block in range(self.blocks + 1))
        )


DEFAULT_MATCHING = MatchingConfig()


class BenchmarkIndex:
    """Lookup tables for a benchmark with `item_id` and `text`. Each is broadcast only if its row count is small.

    Items with identical texts are indexed once. Case, punctuation and whitespace are ignored.
    """

    def __init__(
        self, benchmark: DataFrame, matching: MatchingConfig = DEFAULT_MATCHING
    ):
        self.matching = matching
        texts = benchmark.select(
            xxhash64(text_or_empty()).alias("item"), "item_id", "text"
        )
        n_items, n_rows = texts.agg(count_distinct("item"), count("*")).first()
        self.names = with_join_hint(texts.select("item", "item_id").distinct(), n_rows)

        shingles = _explode_shingles(
            texts.dropDuplicates(["item"]), col("item"), matching.shingle_words
        )
        bags = shingles.groupBy(col("owner").alias("item"), "shingle").agg(
            count("*").alias("uses")
        )
        idf = log1p(n_items / count("*")) / math.log1p(max(n_items, 1))
        weight = greatest(F.round(FULL_WEIGHT * idf).cast("int"), lit(1))
        bags = stage(
            join_on(
                bags, bags.groupBy("shingle").agg(weight.alias("weight")), ["shingle"]
            )
        )
        n_shingles = bags.count()
        self.bags = with_join_hint(bags.drop("weight"), n_shingles)
        self.weights = with_join_hint(
            bags.select("shingle", "weight").distinct(), n_shingles
        )

        entry = struct("shingle", (col("weight") * col("uses")).alias("weight"))
        items = bags.groupBy("item").agg(
            F.sum("uses").cast("int").alias("size"),
            F.sum(entry["weight"]).alias("item_weight"),
            _simhash_fingerprint(
                _zero_votes(),
                aggregate(collect_list(entry), _zero_votes(), _add_simhash_votes),
            ).alias("fingerprint"),
        )
        self.blocks = with_join_hint(
            build_block_index(items, matching), n_items * len(matching.variants)
        )
        # Safe to collect: a benchmark of n words has fewer than sqrt(2n) distinct item lengths.
        min_hits = ceil(
            F.min("item_weight") * matching.percent / (100 * FULL_WEIGHT)
        ).alias("least_hits")
        self.sizes = [
            row.asDict() for row in items.groupBy("size").agg(min_hits).collect()
        ]


def find_matching_passages(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the best match per row and item: `doc_id`, `item_id`, `similarity`, `word_start` and `word_end`.

    Word offsets are zero-based with an exclusive end, and ties go to the earliest window. A window may be
    truncated at the end of its text. A null, empty or too-short text matches nothing. Duplicate rows produce
    duplicate matches, null ids are preserved, and other columns are ignored.
    """
    matches = docs.select("doc_id", _text_digest().alias("owner")).join(
        stage(_find_best_matches(docs, index)), "owner"
    )
    return matches.select("doc_id", "item_id", "similarity", "word_start", "word_end")


def with_contamination(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Add `contaminated`, `n_items`, and the `item_id` and `similarity` of the best match (null if there is none).

    Ties go to the smallest item id. A null or empty text is never contaminated. Existing columns with these
    names are overwritten, and duplicate rows are preserved.
    """
    best = F.min(struct((-col("similarity")).alias("shortfall"), "item_id"))
    summary = (
        _find_best_matches(docs, index)
        .groupBy("owner")
        .agg(count("*").alias("n_items"), best.alias("best"))
    )
    summary = stage(summary)
    keyed_docs = docs.select(_text_digest().alias("owner"), struct("*").alias("row"))
    row = (
        col("row")
        .withField("contaminated", col("n_items").isNotNull())
        .withField("n_items", zeroifnull("n_items"))
        .withField("item_id", col("best.item_id"))
        .withField("similarity", -col("best.shortfall"))
    )
    return (
        keyed_docs.join(with_join_hint(summary, summary.count()), "owner", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Drop rows that match any benchmark item, leaving the rest unchanged."""
    flagged_docs = with_contamination(
        docs.select("text", struct("*").alias("document")), index
    )
    return flagged_docs.filter(~col("contaminated")).select("document.*")


def build_block_index(items: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Index rows of `size` and `fingerprint` by a `probe` join key for every variant of each fingerprint block."""
    variants = inline(
        _typed_literal(matching.variants, "array<struct<block: int, flips: long>>")
    )
    bits = array(*matching.parts(col("fingerprint")))[col("block")].bitwiseXOR(
        col("flips")
    )
    indexed_items = items.select("*", variants).withColumn(
        "probe", xxhash64("size", "block", bits)
    )
    return indexed_items.drop("size", "block", "flips").withColumnRenamed(
        "fingerprint", "item_fingerprint"
    )


def join_within_radius(
    windows: DataFrame, block_index: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Join each row once to every indexed row with the same `size` and a `fingerprint` within the Hamming radius."""
    probes = windows.select(
        "*",
        posexplode(array(*matching.parts(col("fingerprint")))).alias("block", "bits"),
    )
    pairs = probes.withColumn("probe", xxhash64("size", "block", "bits")).join(
        block_index, "probe"
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    is_near = [
        bit_count(part) <= matching.radius // matching.blocks
        for part in matching.parts(diff_bits)
    ]
    first_near_block = coalesce(
        *(when(near, block) for block, near in enumerate(is_near))
    )
    return pairs.filter(
        (bit_count(diff_bits) <= matching.radius) & (col("block") == first_near_block)
    )


def _find_best_matches(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the best match per distinct text and item, keyed by the text digest in `owner`."""
    windows = _collect_segment_hits(docs, index).withColumn(
        "windows", _candidate_windows(index)
    )
    # With a plain inline, Spark would evaluate the windows a second time just to check that they are non-empty.
    windows = windows.select("*", inline_outer("windows")).drop("windows")
    candidates = join_within_radius(windows, index.blocks, index.matching)

    candidate_keys = [
        "owner",
        "segment",
        "item",
        "start",
        "span",
        "n_hits",
        "item_weight",
    ]
    shingles = (
        candidates.select(
            *candidate_keys,
            inline(F.slice("hits", col("first_hit") + 1, col("n_hits"))),
        )
        .groupBy(*candidate_keys, "shingle", "weight")
        .count()
        .join(index.bags, ["item", "shingle"], "left")
    )
    intersection_weight = F.sum(col("weight") * least("count", zeroifnull("uses")))
    window_weight = (
        F.sum(col("weight") * col("count"))
        + (col("span") - col("n_hits")) * FULL_WEIGHT
    )
    union_weight = window_weight + col("item_weight") - intersection_weight
    verified = shingles.groupBy(*candidate_keys).agg(
        intersection_weight.alias("smaller"), union_weight.alias("larger")
    )
    verified = verified.filter(
        100 * col("smaller") >= index.matching.percent * col("larger")
    )

    end = col("start") + col("span") + index.matching.shingle_words - 1
    best = F.min(
        struct(
            (-col("smaller") / col("larger")).alias("shortfall"),
            "start",
            end.alias("end"),
        )
    )
    best_matches = verified.groupBy("owner", "item").agg(
        (-best["shortfall"]).alias("similarity"),
        best["start"].alias("word_start"),
        best["end"].alias("word_end"),
    )
    return best_matches.join(index.names, "item")


def _text_digest() -> Column:
    return unhex(md5(text_or_empty()))


def _explode_shingles(df: DataFrame, text_key: Column, shingle_words: int) -> DataFrame:
    """Return one row per `shingle` with its `position`, text key (`owner`) and the text's shingle count (`length`)."""
    words = transform(
        regexp_extract_all(upper(text_or_empty()), lit(WORD), 0),
        lambda word: xxhash64(word),
    )
    n_shingles = size("words") - shingle_words + 1
    positions = explode(when(n_shingles > 0, sequence(lit(0), n_shingles - 1))).alias(
        "position"
    )
    shingle = xxhash64(
        *(get("words", col("position") + offset) for offset in range(shingle_words))
    )
    hashed = df.select(text_key.alias("owner"), words.alias("words")).select(
        "*", positions
    )
    return hashed.select(
        "owner", n_shingles.alias("length"), "position", shingle.alias("shingle")
    )


def _collect_segment_hits(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """For each `segment` of each distinct text, collect the benchmark shingles (`hits`) its windows can cover."""
    max_size = max((entry["size"] for entry in index.sizes), default=1)
    min_hits = min((entry["least_hits"] for entry in index.sizes), default=1)
    position = col("position")
    first, last = (
        floor(pos / SEGMENT_WORDS)
        for pos in (greatest(position - max_size + 1, lit(0)), position)
    )
    hits = _explode_shingles(docs, _text_digest(), index.matching.shingle_words).join(
        index.weights, "shingle"
    )
    # Segments are small but compute-heavy, so use a fixed partition count instead of sizing partitions by bytes.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        hits.withColumn("segment", explode(sequence(first, last)))
        .groupBy("owner", "length", "segment")
        .agg(
            sort_array(collect_set(struct("position", "shingle", "weight"))).alias(
                "hits"
            )
        )
        .filter(size("hits") >= min_hits)
        .repartition(n_partitions, "owner", "segment")
    )


def _candidate_windows(index: BenchmarkIndex) -> Column:
    """Return a segment's windows that start at a hit and contain enough hits to match, with their fingerprints.

    Prefix sums of the SimHash votes are computed once, so each window's votes take a single subtraction.
    """
    hits = col("hits")
    base_position = col("hits")[0]["position"]
    sizes = _typed_literal(index.sizes, "array<struct<size: int, least_hits: int>>")
    cumulative_votes = aggregate(
        hits,
        array(_zero_votes()),
        lambda acc, hit: array_append(
            acc, _add_simhash_votes(element_at(acc, -1), hit)
        ),
    )

    def repeat_hit_index(hit: Column, i: Column) -> Column:
        return array_repeat(
            i,
            hit["position"] - coalesce(get(hits, i - 1)["position"], base_position - 1),
        )

    def build_windows(votes: Column, hit_counts: Column) -> Column:
        def build_window(start: Column, first_hit: Column, entry: Column) -> Column:
            span = least(entry["size"], col("length") - start)
            end_hit = coalesce(
                get(hit_counts, start + span - base_position), size(hits)
            )
            n_hits = end_hit - first_hit
            fields = {
                "start": start,
                "span": span,
                "size": entry["size"],
                "first_hit": first_hit,
                "n_hits": n_hits,
            }
            fields["fingerprint"] = _simhash_fingerprint(
                votes[first_hit], votes[end_hit]
            )
            can_match = (n_hits >= entry["least_hits"]) & (
                100 * n_hits >= index.matching.percent * span
            )
            return when(
                can_match,
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        def build_windows_at_hit(hit: Column, i: Column) -> Column:
            return F.filter(
                transform(sizes, lambda entry: build_window(hit["position"], i, entry)),
                isnotnull,
            )

        segment_hits = F.filter(
            hits, lambda hit: hit["position"] < (col("segment") + 1) * SEGMENT_WORDS
        )
        return flatten(transform(segment_hits, build_windows_at_hit))

    preceding_hit_counts = flatten(transform(hits, repeat_hit_index))
    return let(
        cumulative_votes,
        lambda votes: let(
            preceding_hit_counts, lambda counts: build_windows(votes, counts)
        ),
    )


def _zero_votes() -> Column:
    return array_repeat(lit(0).cast("long"), BITS)


def _add_simhash_votes(votes: Column, entry: Column) -> Column:
    """Add a shingle's weight to the votes where its hash has a 1 bit, and subtract it where it has a 0 bit."""
    return transform(
        votes,
        lambda total, bit: total
        + (2 * getbit(entry["shingle"], bit) - 1) * entry["weight"],
    )


def _simhash_fingerprint(start_votes: Column, end_votes: Column) -> Column:
    """Build a fingerprint with a 1 bit wherever `end_votes` exceeds `start_votes`."""
    bits = zip_with(
        start_votes,
        end_votes,
        lambda start, end: when(end > start, 1).otherwise(0).cast("long"),
    )
    return aggregate(
        bits, lit(0).cast("long"), lambda acc, bit: shiftleft(acc, 1).bitwiseOR(bit)
    )


def _typed_literal(rows: list[dict], schema: str) -> Column:
    return from_json(lit(json.dumps(rows)), schema)
