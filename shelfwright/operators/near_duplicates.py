"""Exact near-duplicate detection by cosine similarity, without comparing all pairs of texts.

1. Deduplication: texts with identical shared terms (those that also occur in another text) collapse
   into one *profile*, so any number of copies costs the same as one.
2. Prefix filtering: two profiles only need comparing in the *block* of their rarest common word. A
   profile enters a block only if its terms from that word on have enough weight to reach the
   threshold (Anastasiu and Karypis, L2AP, ICDE 2014). Oversized blocks are split on the next common
   word.
3. Pruning: within the join, an upper bound from short sketches of both vectors discards nearly all
   remaining non-matches.

Each step only drops pairs that are provably below the threshold.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    get,
    lit,
    map_from_arrays,
    max_by,
    pmod,
    posexplode,
    sha2,
    sort_array,
    sqrt,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from shelfwright.functions.compare import round_score
from shelfwright.functions.vectors import sparse_dot
from shelfwright.operators.components import connected_components
from shelfwright.operators.joins import lookup, lookup_columns, tiled_join
from shelfwright.operators.projection import union_all
from shelfwright.scratch import materialize

# Blocks with more than BLOCK_SIZE profiles are oversized, and split at most MAX_BLOCK_SPLITS times.
BLOCK_SIZE = 256
MAX_BLOCK_SPLITS = 2
SKETCH_SLOTS = 16
# Target size of the hash buckets used to find initial edges within an oversized block.
HUDDLE_SIZE = 8

# Pruning uses a cutoff this far below the threshold, which is well beyond any rounding error.
_MARGIN = 1e-5

# The L2 norm of a profile's vector within each of a few hash slots. By the Cauchy-Schwarz
# inequality, the dot product of two sketches is an upper bound on that of their vectors.
_SKETCH_SQL = f"""
    aggregate(
        transform(terms, t -> struct(pmod(hash(t.word), {SKETCH_SLOTS}) AS slot, t.unit AS unit)),
        array_repeat(0D, {SKETCH_SLOTS}),
        (sums, t) -> transform(sums, (sum, slot) -> if(slot = t.slot, sum + t.unit * t.unit, sum)),
        sums -> transform(sums, sum -> float(sqrt(sum)))
    )"""

# Appended to every profile's terms to represent having no further word in common.
_SENTINEL_TERM_SQL = "named_struct('n_texts', 0L, 'word', '', 'unit', 0D, 'rest', 0D)"


class NearDuplicates:
    """Find near-duplicates among texts given as rows of (`id`, `word`, `n_texts`, `weight`)."""

    def __init__(self, weights: DataFrame, threshold: float):
        if not _MARGIN < threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")
        self._is_similar = round_score("similarity") >= threshold
        self._floor = threshold - _MARGIN
        self._texts = materialize(
            _build_term_profiles(weights, self._floor), "shared-terms"
        )
        self._profiles = materialize(_profiles(self._texts), "profiles")

    def pairs(self) -> DataFrame:
        """Return each pair of similar texts once, as (`a`, `b`, `similarity`) with `a` < `b`."""
        entries, oversized_blocks = _build_blocks(self._profiles, self._floor)
        edges = self._links(
            entries, entries, "a < b", tiled=oversized_blocks is not None
        )
        pairs = edges.union(self._own_links())
        is_skewed = not self._profiles.filter(col("n_copies") > BLOCK_SIZE).isEmpty()
        for key, other in (("a", "b"), ("b", "text_a")):
            texts = self._copies().toDF(key, f"text_{key}")
            if is_skewed:
                pairs = tiled_join(
                    materialize(pairs, "links"), texts, key, (other, f"text_{key}")
                )
            else:
                pairs = pairs.join(texts, key)
        return pairs.filter("a != b OR text_a < text_b").selectExpr(
            "least(text_a, text_b) AS a", "greatest(text_a, text_b) AS b", "similarity"
        )

    def groups(self) -> DataFrame:
        """Map each text (`node`) with a near-duplicate to the `root` of its connected component.

        A large component needs only enough edges to connect it, not all of its pairs.
        """
        entries, oversized_blocks = _build_blocks(self._profiles, self._floor)
        if oversized_blocks is None:
            edges = self._links(entries, entries, "a < b", tiled=False)
        else:
            edges = self._spanning_links(entries, oversized_blocks)
        roots = connected_components(edges.union(self._own_links())).toDF(
            "profile_id", "root"
        )
        return lookup(self._copies(), roots, "profile_id", "inner").selectExpr(
            "id AS node", "root"
        )

    def _copies(self) -> DataFrame:
        """Return the mapping from profiles to their texts, as (`profile_id`, `id`)."""
        profile_ids = self._profiles.selectExpr("digest", "id AS profile_id")
        joined = lookup(self._texts.select("digest", "id"), profile_ids, "digest")
        return joined.select("profile_id", "id")

    def _own_links(self) -> DataFrame:
        """Return a self-loop for each profile whose texts are similar to each other."""
        duplicated = self._profiles.filter("n_copies > 1")
        edges = duplicated.selectExpr(
            "id AS a", "id AS b", "get(terms, 0).rest AS similarity"
        )
        return edges.filter(self._is_similar)

    def _links(
        self, left: DataFrame, right: DataFrame, predicate: str, tiled: bool
    ) -> DataFrame:
        """Return the similar pairs (`a`, `b`) that share a block and satisfy `predicate`."""
        left = left.selectExpr(
            "block", "id AS a", "reach AS reach_a", "sketch AS sketch_a"
        )
        right = right.selectExpr(
            "block", "id AS b", "reach AS reach_b", "sketch AS sketch_b"
        )
        if tiled:
            joined = tiled_join(left, right, "block", ("a", "b"))
        else:
            joined = left.join(right.hint("merge"), "block")
        bound = " + ".join(
            f"sketch_a[{slot}] * sketch_b[{slot}]" for slot in range(SKETCH_SLOTS)
        )
        may_match = (
            f"reach_a * reach_b >= {self._floor**2}D AND {bound} >= {self._floor}D"
        )
        candidates = (
            joined.filter(predicate).filter(may_match).select("a", "b").distinct()
        )

        vectors = self._profiles.select(
            "id", map_from_arrays("terms.word", "terms.unit")
        )
        vector_lookups = {key: vectors.toDF(key, f"vector_{key}") for key in ("a", "b")}
        pairs = lookup_columns(
            materialize(candidates, "candidates"), vector_lookups, "inner"
        )
        scored = pairs.select(
            "a", "b", sparse_dot("vector_a", "vector_b").alias("similarity")
        )
        return scored.filter(self._is_similar)

    def _spanning_links(
        self, entries: DataFrame, oversized_blocks: DataFrame
    ) -> DataFrame:
        """Return a subset of edges with the same connected components as the full graph.

        Two rounds of comparisons in small hash buckets build initial components within oversized
        blocks. A block's largest component then only needs comparing with the rest of the block.
        """
        to_bucket = lookup(entries, oversized_blocks, "block", "inner")
        to_bucket = to_bucket.withColumn("draw", explode(lit([1, 2])))
        bucket = pmod(xxhash64("id", "block", "draw"), ceil(col("size") / HUDDLE_SIZE))
        bucketed = to_bucket.withColumn("block", xxhash64("block", "draw", bucket))
        initial_edges = materialize(
            self._links(bucketed, bucketed, "a < b", tiled=False), "links"
        )

        components = connected_components(initial_edges).toDF("id", "family")
        entries = materialize(entries.join(components, "id", "left"), "blocks")
        sizes = entries.filter("family IS NOT NULL").groupBy("block", "family").count()
        largest = sizes.groupBy("block").agg(max_by("family", "count").alias("largest"))
        remaining = lookup(entries, materialize(largest, "largest-families"), "block")
        remaining = remaining.filter("family IS NULL OR family != largest")
        return initial_edges.union(
            self._links(remaining, entries, "a != b", tiled=True)
        )


def _build_term_profiles(weights: DataFrame, cutoff: float) -> DataFrame:
    """Collect each text's shared `terms`, dropping texts that cannot reach the similarity `cutoff`.

    Terms are sorted rarest first. `unit` is a term's L2-normalized weight, and `rest` is the
    squared norm of the suffix that starts at that term.
    """
    squared_norm = F.sum(col("weight") * col("weight"))
    frequency_window = Window.partitionBy("id").orderBy(desc("n_texts"), desc("word"))
    cumulative, total = (
        squared_norm.over(frequency_window.rowsBetween(Window.unboundedPreceding, end))
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    normalized = weights.filter("weight > 0").withColumns(
        {"unit": col("weight") / sqrt(total), "rest": cumulative / total}
    )
    terms = sort_array(collect_list(struct("n_texts", "word", "unit", "rest")))
    texts = normalized.filter("n_texts > 1").groupBy("id").agg(terms.alias("terms"))
    candidates = texts.filter(get("terms", 0)["rest"] >= cutoff**2)
    return candidates.withColumn("digest", unhex(sha2(to_json("terms"), 256)))


def _profiles(texts: DataFrame) -> DataFrame:
    """Deduplicate texts into one profile per term list, identified by the lowest text id."""
    profiles = texts.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("n_copies"),
        first("terms").alias("terms"),
    )
    return profiles.withColumn("sketch", expr(_SKETCH_SQL))


def _build_blocks(
    profiles: DataFrame, cutoff: float
) -> tuple[DataFrame, DataFrame | None]:
    """Return the profiles' block entries and the sizes of any blocks that remain oversized."""
    initial_state = {"block": lit(0), "place": lit(-1), "shared": lit(0.0)}
    entries = _split_by_next_word(profiles.withColumns(initial_state), cutoff).drop(
        "parent"
    )
    oversized_blocks = _find_oversized_blocks(entries)
    finalized = []
    while oversized_blocks is not None and len(finalized) < MAX_BLOCK_SPLITS:
        oversized = lookup(entries, oversized_blocks, "block", "semi")
        subblocks = _split_by_next_word(
            oversized.join(profiles.select("id", "terms"), "id"), cutoff
        )
        subblocks = materialize(subblocks, "block-parts")
        to_split = materialize(
            _select_blocks_to_split(oversized_blocks, subblocks), "divided-blocks"
        )
        finalized.append(lookup(entries, to_split, "block", "anti"))
        entries = lookup(subblocks, to_split.toDF("parent"), "parent", "semi").drop(
            "parent"
        )
        oversized_blocks = _find_oversized_blocks(entries)
    if not finalized:
        return entries, oversized_blocks
    entries = materialize(union_all([*finalized, entries]), "blocks")
    return entries, _find_oversized_blocks(entries)


def _split_by_next_word(entries: DataFrame, cutoff: float) -> DataFrame:
    """Assign each entry to sub-blocks by extending its blocking key with a term after `place`.

    `shared` is the squared norm of the block's words in the profile. `reach` also includes all
    later words, so it is an upper bound on the profile's overlap with any other in the block.
    """
    terms = array_append("terms", expr(_SENTINEL_TERM_SQL))
    exploded = entries.select("*", posexplode(terms).alias("next_place", "term"))
    bound = col("shared") + col("term.rest")
    return (
        exploded.filter("next_place > place OR term.word = ''")
        .filter(bound >= cutoff**2)
        .select(
            "id",
            "sketch",
            col("block").alias("parent"),
            xxhash64("block", "term.word").alias("block"),
            col("next_place").alias("place"),
            expr("shared + term.unit * term.unit AS shared"),
            bound.alias("reach"),
        )
    )


def _find_oversized_blocks(entries: DataFrame) -> DataFrame | None:
    sizes = entries.groupBy("block").agg(count("*").alias("size"))
    oversized_blocks = materialize(
        sizes.filter(col("size") > BLOCK_SIZE), "crowded-blocks"
    )
    return None if oversized_blocks.isEmpty() else oversized_blocks


def _select_blocks_to_split(
    oversized_blocks: DataFrame, subblocks: DataFrame
) -> DataFrame:
    """Return the blocks for which splitting leaves fewer than half as many candidate pairs.

    Splitting does not always help, because true near-duplicates co-occur in every sub-block.
    """
    sizes = subblocks.groupBy("parent", "block").count()
    costs = (
        sizes.groupBy("parent").agg(F.sum(F.pow("count", 2))).toDF("block", "n_pairs")
    )
    return (
        costs.join(oversized_blocks, "block")
        .filter("2 * n_pairs < pow(size, 2)")
        .select("block")
    )
