"""Exact nearest-neighbour search by edit distance, without a cross join.

Take any k + 1 non-overlapping n-grams (segments) of a name, numbered 0 to k. In a string at most k edits away, some
segment i is unchanged, with at most i edits before it and k - i after it (Li et al., "PASS-JOIN", 2011). This limits
the segment's position and the string's length to a few values, so candidates come from an equi-join on all three.
Longer names can use longer n-grams, and each name uses its rarest ones, which keeps boilerplate such as "COOPERATIVA DE
CREDITO" out of the join. A bit signature filter prunes most remaining pairs before the edit distance is computed.

Names too short to segment are joined on their deletion variants, with up to k deletions (Bocek et al., 2007).

Strings and their n-grams use sort-merge joins. Spark would otherwise broadcast them, because it estimates their size
from the compressed source files and ignores that each string explodes into many rows. Bloom filters drop n-grams that
no name probes for before these shuffles, and each shuffle carries only the columns needed by the next step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bool_or,
    call_function,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    getbit,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from lastro.functions.columns import eval_once
from lastro.operators.combine import apply_bloom_filter, salted_join, union_all
from lastro.operators.dedup import min_row_per_key
from lastro.runtime import materialize, allow_small_partitions

# Allowed n-gram lengths. Every length that fits into a name k + 1 times is tried.
NGRAM_LENGTHS = (2, 3, 4, 6, 9, 16)
# N-grams up to this length may need to fit inside a short word, so segmentation is tried from every offset. Longer ones
# suit names that are distinctive throughout, where segmenting from the first character is about as good as any offset.
MAX_SHIFTED_NGRAM_LENGTH = 3
NGRAM_JOIN_KEY = ["piece", "place", "length"]

# Number of character classes counted in a signature. One edit removes at most one character and adds at most one.
NUM_CHARACTER_CLASSES = 32
BIT_FLIPS_PER_EDIT = 2


def find_nearest_matches(
    names: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Return the nearest `candidate` within `max_distance` of each distinct `name`, with its `label` and `distance`.

    Ties are broken by lowest label, then lowest candidate. All three columns are null if there is no match.
    """
    candidate_texts = candidates.filter("candidate IS NOT NULL").selectExpr(
        "candidate AS text", "label", "true AS offered"
    )
    combined = union_all(
        [
            candidate_texts,
            names.select("name").distinct().selectExpr("name AS text", "true AS asked"),
        ]
    )
    role_flags = (bool_or(role).alias(role) for role in ("offered", "asked"))
    # Each string explodes into many n-grams, so partition across all cores even when the input is small.
    with allow_small_partitions(names.sparkSession):
        texts = materialize(
            combined.groupBy("text").agg(F.min("label").alias("label"), *role_flags)
        )
    candidates = texts.filter("offered").selectExpr("text AS candidate", "label")
    queries = texts.filter("asked").selectExpr(
        "text AS name", "if(offered, text, NULL) AS candidate", "label"
    )

    pairs = generate_candidate_pairs(
        queries.filter("candidate IS NULL").select("name"), candidates, max_distance
    )
    distance = eval_once(levenshtein("name", "candidate", max_distance))
    scored = pairs.filter(col("flips") <= BIT_FLIPS_PER_EDIT * max_distance).withColumn(
        "distance", distance
    )

    exact_results = queries.withColumn(
        "distance", when(col("candidate").isNotNull(), 0)
    )
    matches = exact_results.unionByName(
        scored.filter("distance >= 0").select(exact_results.columns)
    )
    return min_row_per_key(matches, ["name"], ["distance", "label", "candidate"])


def generate_candidate_pairs(
    names: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Generate the `name`, `candidate` and `label` rows to compare. Each name's best match is always included.

    `flips` is a lower bound on the number of characters present in one string but not the other.
    """
    min_segmented_length = NGRAM_LENGTHS[0] * (max_distance + 1)
    is_short = length("name") < min_segmented_length
    short_candidates = candidates.filter(
        length("candidate") < min_segmented_length + max_distance
    )
    pair_dfs = [
        _pairs_by_ngrams(names.filter(~is_short), candidates, max_distance),
        _pairs_by_deletions(
            names.filter(is_short), short_candidates, max_distance
        ).withColumn("flips", lit(0)),
    ]
    return union_all(
        df.select("name", "candidate", "label", "flips") for df in pair_dfs
    )


def _pairs_by_ngrams(
    names: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    with_signatures = materialize(
        candidates.withColumn("candidate_bits", _char_count_signature("candidate"))
    )
    index = _explode_ngrams(
        with_signatures, "candidate", length("candidate") + max_distance, max_distance
    ).drop("width")
    rarest = _select_rarest_ngrams(names, index, max_distance).withColumn(
        "name_bits", eval_once(_char_count_signature("name"))
    )
    join_key = xxhash64(*NGRAM_JOIN_KEY).alias("key")
    probes = _build_probes(materialize(rarest), max_distance).select(
        "name", "name_bits", join_key
    )
    filtered_index = apply_bloom_filter(
        index.select("candidate", "label", "candidate_bits", join_key), probes, ["key"]
    )
    hamming_distance = expr("bit_count(name_bits ^ candidate_bits)")
    # A candidate has at most one row per n-gram, position and length, so the candidate count bounds the rows per key.
    return salted_join(
        filtered_index, probes.hint("merge"), ["key"], busiest=with_signatures.count()
    ).withColumn("flips", hamming_distance)


def _pairs_by_deletions(
    names: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Join names to candidates that share a deletion variant.

    Candidates with the same variant and deletion positions align with a name at equal cost, so only the best is kept.
    The join fan-out per name is therefore bounded by its length, regardless of the number of candidates.
    """
    best = min_row_per_key(
        _generate_deletion_variants(candidates, "candidate", max_distance),
        ["variant", "cuts"],
        ["label", "candidate"],
    )
    return (
        _generate_deletion_variants(names, "name", max_distance)
        .drop("cuts")
        .distinct()
        .join(best.hint("merge"), "variant")
    )


def _generate_deletion_variants(
    df: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Generate every `variant` with up to k deletions. `cuts` holds the original length and the deletion positions.

    A deletion past the end of the string is a no-op.
    """
    variants = df.withColumns(
        {"variant": col(column), "cuts": length(column).cast("string"), "cut": lit(1)}
    )
    for _ in range(max_distance):
        variants = variants.withColumn(
            "cut", explode(sequence("cut", length("variant") + 1))
        ).withColumns(
            {
                "variant": overlay("variant", lit(""), "cut", 1),
                "cuts": concat_ws(" ", "cuts", "cut"),
            }
        )
    return variants.drop("cut")


def _char_count_signature(text: str) -> Column:
    """Build a signature with a two-bit, modulo-4 counter per character class. Shared boilerplate cancels out under XOR.

    The counters use Gray code (00, 01, 11, 10), so adding or removing a character flips exactly one bit.
    """
    positions = sequence(lit(1), length(text))
    bit_offsets = transform(
        positions,
        lambda pos: 2 * pmod(F.ascii(substring(text, pos, 1)), NUM_CHARACTER_CLASSES),
    )

    def increment_counter(bits: Column, offset: Column) -> Column:
        bit_to_flip = when(
            getbit(bits, offset) == getbit(bits, offset + 1), offset
        ).otherwise(offset + 1)
        return bits.bitwiseXOR(call_function("shiftleft", expr("1L"), bit_to_flip))

    return aggregate(bit_offsets, expr("0L"), increment_counter)


def _explode_ngrams(
    df: DataFrame, column: str, name_length: Column, max_distance: int
) -> DataFrame:
    """Explode strings into n-grams of every `width` that a name of `name_length` can use.

    Each row has the n-gram's hash (`piece`), its position (`place`) and the string's `length`.
    """
    widths = F.filter(
        lit(list(NGRAM_LENGTHS)),
        lambda width: width * (max_distance + 1) <= name_length,
    )
    with_widths = df.withColumns({"length": length(column), "width": explode(widths)})
    with_positions = with_widths.withColumn(
        "place", explode(sequence(lit(1), col("length") - col("width") + 1))
    )
    return with_positions.withColumn("piece", _hash_ngram(column))


def _build_tiles(names: DataFrame, max_distance: int) -> DataFrame:
    """Return the n-grams of each name that belong to one of its possible segmentations."""
    width = col("width")
    ngrams = _explode_ngrams(names, "name", length("name"), max_distance)
    return ngrams.filter(
        (width <= MAX_SHIFTED_NGRAM_LENGTH) | ((col("place") - 1) % width == 0)
    )


def _hash_ngram(text: str) -> Column:
    """Hash the n-gram at `place`. A collision only adds a candidate pair, which is verified like any other."""
    return xxhash64(substr(text, "place", "width"))


def _with_uses(
    pieces: DataFrame, index: DataFrame, max_distance: int, n_names: int
) -> DataFrame:
    """Return each n-gram's `name_id`, `width` and `place` with `uses`, an upper bound on its index matches.

    Positions and lengths are bucketed, and an index row counts towards every bucket it could be matched from.
    Each n-gram and bucket is keyed by a 32-bit hash. Collisions only overestimate the frequency.
    """
    bucket_size = 2 * max_distance + 1
    buckets = {"place_cell": col("place"), "length_cell": col("length")}
    for bucket, value in buckets.items():
        bucket_range = sequence(
            floor((value - max_distance) / bucket_size),
            floor((value + max_distance) / bucket_size),
        )
        index = index.withColumn(bucket, explode(bucket_range))
        pieces = pieces.withColumn(bucket, floor(value / bucket_size))
    join_key = F.hash("piece", *buckets).alias("key")
    pieces = pieces.select("name_id", "width", "place", join_key)
    frequencies = (
        apply_bloom_filter(index.select(join_key), pieces, ["key"])
        .groupBy("key")
        .agg(count("*").alias("uses"))
    )
    with_frequencies = salted_join(
        pieces,
        frequencies.hint("merge"),
        ["key"],
        "left",
        busiest=bucket_size * n_names,
    )
    return with_frequencies.drop("key").fillna(0, "uses")


def _select_rarest_ngrams(
    names: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    """Select the `width` and the positions (`places`) of k + 1 segments per name.

    Picks the segmentation whose k + 1 rarest segments have the lowest total frequency in the index.
    """
    num_segments = max_distance + 1
    names_with_ids = materialize(
        names.withColumn("name_id", monotonically_increasing_id())
    )
    segments = _build_tiles(names_with_ids, max_distance)
    # Repartition once so that both aggregations and the join share a single shuffle.
    with_frequencies = _with_uses(
        segments, index, max_distance, names_with_ids.count()
    ).repartition("name_id")
    # Each group holds the segments of one name, so the collected list is bounded by the name's length.
    segmentations = with_frequencies.groupBy(
        "name_id", "width", col("place") % col("width")
    ).agg(
        F.slice(
            sort_array(collect_list(struct("uses", "place"))), 1, num_segments
        ).alias("tiles")
    )
    cost = aggregate(
        "tiles.uses", lit(0).cast("bigint"), lambda acc, frequency: acc + frequency
    )
    eligible = segmentations.filter(array_size("tiles") == num_segments)
    best = eligible.groupBy("name_id").agg(
        F.min(struct(cost, -col("width"), "tiles", "width")).alias("best")
    )
    with_names = best.join(names_with_ids.hint("merge"), "name_id")
    return with_names.select(
        "name", "best.width", sort_array("best.tiles.place").alias("places")
    )


def _build_probes(names: DataFrame, max_distance: int) -> DataFrame:
    """Expand each segment into every position (`place`) and string `length` it could have in a matching candidate."""
    edits_before = col("number")
    edits_after = max_distance - col("number")
    return (
        names.select(
            "name", "name_bits", "width", posexplode("places").alias("number", "place")
        )
        .withColumn("piece", _hash_ngram("name"))
        .withColumn("shift", explode(sequence(-edits_before, edits_before)))
        .withColumn("stretch", explode(sequence(-edits_after, edits_after)))
        .withColumns(
            {
                "place": expr("place + shift"),
                "length": expr("length(name) + shift + stretch"),
            }
        )
        .select("name", "name_bits", *NGRAM_JOIN_KEY)
    )
