"""Near-duplicate detection: an exact Jaccard self-join on shingles with adaptive prefix filtering.

If two sets overlap enough and both are sorted by ascending shingle frequency, their short prefixes
share at least one shingle, plus one more for each shingle the prefixes are extended by (Wang, Li
and Feng, "Can we beat the prefix filtering?", 2012). Each set uses the prefix length with the
lowest estimated cost, and a pair is verified only if it has the required number of prefix matches.

1. Prune sets with too many unique shingles to reach the threshold, and deduplicate identical sets.
2. Prune again using exact shingle frequencies, and select a prefix for each remaining set.
3. Match each set to the most central set of each of its prefix shingles. This connects a cluster
   of near duplicates with about one comparison per member.
4. Match all pairs that are still in different connected components. This finds every edge that
   could merge components without generating pairs within one. For hot shingles, a preliminary pass
   against a single salt bucket first connects the sets that step 3 missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.llm.components import merge_components, map_to_roots
from starsift.llm.documents import (
    KEY_TYPE,
    apply_dedup_flags,
    join_with_bloom_filter,
    map_slices,
    row_key,
    select_and_rebalance,
    text_bytes,
)
from starsift.llm.texts import Words, list_array, lengths_to_offsets
from starsift.plans.joins import lookup_join
from starsift.plans.workspace import TempTableManager

MAX_MATCHES = 8
# Verifying a pair costs about one prefix match per this many shingles.
SHINGLES_PER_MATCH_COST = 16
POSTINGS_PER_SALT = 256
HOT_KEY_SALTS = 16
PAIRS_PER_SALT = 10_000

# Extending the probe by 1/20 of the set size also prunes sets that share a little boilerplate.
_PROBE_MARGIN = 20


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle length (``shingle_words``) and Jaccard similarity threshold (``percent``)."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and percent must be 1 to 100"
            )

    def slack(self, size: Column) -> Column:
        """Return how many of a set's shingles a near duplicate may be missing."""
        return floor(size.cast("long") * (100 - self.percent) / 100).cast("int")

    def slack_among_equals(self, size: Column) -> Column:
        """Return how many of a set's shingles a near duplicate of equal size may be missing."""
        return floor(
            size.cast("long") * (100 - self.percent) / (100 + self.percent)
        ).cast("int")

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Return whether two sets with this overlap and sum of sizes meet the threshold."""
        return (100 + self.percent) * overlap.cast(
            "long"
        ) >= self.percent * total_size.cast("long")


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` per row.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text shorter than one shingle produces a single shingle of all its words. Null or blank
    text has no shingles and matches nothing. ``component_id`` is the smallest ID in the component,
    or null if all its IDs are null. Exactly one row per component is kept, one with that ID, even
    if the input contains duplicate rows.
    """
    return _cluster_documents(docs, similarity).select(
        "key.doc_id",
        col("size").cast("long").alias("n_shingles"),
        "component_id",
        "component_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all input columns."""
    duplicates = _cluster_documents(docs, similarity).filter(col("component_size") > 1)
    dedup_flags = duplicates.groupBy("key").agg(bool_or("kept").alias("kept"))
    temp_tables = TempTableManager(docs.sparkSession, "near")
    return apply_dedup_flags(
        docs, temp_tables.table(dedup_flags, "verdicts", keep=True), blanks_stay=True
    )


def _cluster_documents(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    with TempTableManager(docs.sparkSession, "near") as temp_tables:
        signatures = temp_tables.table(
            _compute_signatures(docs, similarity), "summaries"
        )
        candidates = temp_tables.table(
            _select_distinct_candidates(signatures, similarity), "distinct"
        )
        rows = temp_tables.table(signatures.drop("probe"), "rows")
        temp_tables.drop(signatures)

        unpruned_sets = temp_tables.table(
            _build_shingle_sets(docs, candidates, similarity), "sets"
        )
        frequencies = temp_tables.table(
            count_shingle_frequencies(unpruned_sets), "census"
        )
        sets = temp_tables.table(
            _prune_by_unique_shingles(unpruned_sets, frequencies, similarity), "viable"
        )
        postings = temp_tables.table(
            build_prefix_postings(sets, frequencies, similarity), "postings"
        )
        temp_tables.drop(unpruned_sets, frequencies)

        def build_edges(matches: DataFrame) -> DataFrame:
            pairs = temp_tables.table(_find_candidate_pairs(matches), "candidates")
            return temp_tables.table(_verify_pairs(pairs, sets, similarity), "links")

        roots = merge_components(
            build_edges(_match_to_centres(postings, similarity)), temp_tables
        )
        cross_postings = _find_cross_component_postings(postings, roots, temp_tables)
        hot_postings = cross_postings.filter(col("salts") > HOT_KEY_SALTS)
        if not hot_postings.isEmpty():
            sample_matches = _match_across_components(
                hot_postings, similarity, first_salt_only=True
            )
            roots = merge_components(build_edges(sample_matches), temp_tables, roots)
            cross_postings = _find_cross_component_postings(
                postings, roots, temp_tables
            )
        remaining_matches = _match_across_components(cross_postings, similarity)
        roots = merge_components(build_edges(remaining_matches), temp_tables, roots)

        components = temp_tables.table(
            map_to_roots(candidates.drop("key"), "set_no", roots), "classes"
        )
        members = lookup_join(rows, components, ["digest"]).select(
            "key", "row_no", "size", coalesce("set_no", "row_no").alias("class_no")
        )
        return temp_tables.table(
            _mark_representatives(temp_tables.table(members, "members")),
            "result",
            keep=True,
        )


def _compute_signatures(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each row's shingle set size, 128-bit digest and probe (its smallest hashes)."""

    def compute_batch_signatures(batch: pa.RecordBatch) -> dict:
        sets = Words.lowered(batch["text"]).shingle_sets(similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        probe_lengths = (
            sizes * (100 - similarity.percent) // 100 + 1 + sizes // _PROBE_MARGIN
        )
        return {
            "key": batch["key"],
            "size": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "probe": _to_list_array(
                [shingles[:length] for shingles, length in zip(sets, probe_lengths)]
            ),
        }

    schema = f"key {KEY_TYPE}, size int, digest binary, probe array<bigint>"
    signatures = map_slices(
        select_and_rebalance(docs, row_key(), text_bytes()),
        compute_batch_signatures,
        schema,
    )
    return signatures.withColumn("row_no", monotonically_increasing_id())


def _select_distinct_candidates(
    signatures: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return one row per distinct shingle set that passes the probe filter.

    Probes are extended prefixes in hash order. A set with a near duplicate therefore shares at
    least as many probe shingles as the probe of its smallest possible match is extended by.
    """
    unique_counts = (
        signatures.select("row_no", explode("probe").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("row_no").alias("row_no"))
        .filter(col("holders") == 1)
        .groupBy("row_no")
        .agg(F.count("*").alias("private"))
    )
    size = col("size")
    min_shared = 1 + floor((size - similarity.slack(size)) / _PROBE_MARGIN)
    return (
        signatures.select(
            "key", "row_no", "digest", "size", F.size("probe").alias("probed")
        )
        .join(unique_counts, "row_no", "left")
        .filter(col("probed") - coalesce("private", lit(0)) >= min_shared)
        .groupBy("digest")
        .agg(F.min("row_no").alias("set_no"), F.min("key").alias("key"))
    )


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = Words.lowered(batch["text"]).shingle_sets(similarity.shingle_words)
        return {
            "set_no": batch["set_no"],
            "size": list(map(len, sets)),
            "shingles": _to_list_array(sets),
        }

    texts = join_with_bloom_filter(
        docs.select(row_key(), text_bytes()), candidates.select("key", "set_no")
    )
    distinct_texts = texts.select("set_no", "text").dropDuplicates(["set_no"])
    return map_slices(
        distinct_texts, shingle_batch, "set_no bigint, size int, shingles array<bigint>"
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return list_array(
        np.concatenate(arrays), lengths_to_offsets(list(map(len, arrays)))
    )


def count_shingle_frequencies(sets: DataFrame) -> DataFrame:
    """Count sets per shared ``shingle`` and unique shingles per ``owner`` set, as ``holders``."""
    is_shared = col("holders") > 1
    shingle = when(is_shared, col("shingle"))
    owner = when(~is_shared, col("first"))
    return (
        sets.select("set_no", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_no").alias("first"))
        .groupBy(shingle.alias("shingle"), owner.alias("owner"))
        .agg(F.sum("holders").alias("holders"))
    )


def _prune_by_unique_shingles(
    sets: DataFrame, frequencies: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    unique_counts = frequencies.filter(col("owner").isNotNull())
    exceeds_slack = col("holders") > similarity.slack(col("size"))
    return sets.join(
        unique_counts, (col("set_no") == col("owner")) & exceeds_slack, "left_anti"
    )


def build_prefix_postings(
    sets: DataFrame, frequencies: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build an inverted index with one row per shared shingle in each set's adaptive prefix.

    ``posting`` contains the set ID, its ``size``, the number of ``matches`` its prefix guarantees
    and the number of shingles ``after`` this one. ``centrality`` is the mean log frequency of the
    set's shingles, so it is highest for the set whose shingles are most widely shared.
    """
    exploded = sets.select("set_no", "size", explode("shingles").alias("shingle"))
    shared_counts = frequencies.filter(col("shingle").isNotNull()).drop("owner")
    sorted_sets = (
        lookup_join(exploded, shared_counts, ["shingle"], "inner")
        .groupBy("set_no", "size")
        .agg(
            sort_array(collect_list(struct("holders", "shingle"))).alias("shared"),
            F.round(F.sum(log("holders")) / col("size"), 9).alias("centrality"),
        )
    )
    # Unique shingles sort first: they count toward the prefix length but add no join cost.
    n_unique = col("size") - F.size("shared")
    remaining_slack = similarity.slack(col("size")) - n_unique
    prefix_sets = sorted_sets.withColumn("spare", remaining_slack).withColumn(
        "matches", _choose_match_count(similarity)
    )
    prefix = F.slice(col("shared.shingle"), lit(1), col("spare") + col("matches"))
    set_cols = [
        "set_no",
        "size",
        "matches",
        "centrality",
        F.size("shared").alias("n_shared"),
    ]
    suffix_length = (col("n_shared") - col("place") - 1).alias("after")
    return prefix_sets.select(
        *set_cols, posexplode(prefix).alias("place", "shingle")
    ).select(
        "shingle",
        "centrality",
        struct("set_no", "size", "matches", suffix_length).alias("posting"),
    )


def _choose_match_count(similarity: SimilaritySettings) -> Column:
    """Choose the required number of prefix matches with the lowest estimated cost.

    A longer prefix joins more postings but leaves fewer pairs to verify: a set that joins ``n``
    postings has at most ``n / matches`` candidates. Most candidates are about the same size as the
    set, so the estimate covers only the part of the prefix they can match. This avoids extending
    the prefix into the shingles of a template that the set is too dissimilar to match.
    """
    remaining_slack = (
        similarity.slack_among_equals(col("size")) - col("size") + F.size("shared")
    )

    def estimate_cost(n_matches: Column) -> Column:
        prefix_counts = F.slice(
            col("shared.holders"), lit(1), greatest(remaining_slack + n_matches, lit(0))
        )
        n_postings = aggregate(
            prefix_counts, lit(0.0), lambda acc, count: acc + count - 1
        )
        verify_cost = col("size") / (SHINGLES_PER_MATCH_COST * n_matches)
        return struct(
            (n_postings * (1 + verify_cost)).alias("cost"), n_matches.alias("matches")
        )

    max_matches = least(lit(MAX_MATCHES), F.size("shared") - col("spare"))
    return array_min(transform(sequence(lit(1), max_matches), estimate_cost))["matches"]


def _match_to_centres(postings: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Join each posting to the posting with the highest centrality for the same shingle."""
    centres = postings.groupBy("shingle").agg(
        F.max(struct("centrality", "posting"))["posting"].alias("other")
    )
    sets_differ = col("posting.set_no") != col("other.set_no")
    return lookup_join(postings, centres, ["shingle"], "inner").filter(
        sets_differ & _passes_positional_filter(similarity)
    )


def _find_cross_component_postings(
    postings: DataFrame, roots: DataFrame, temp_tables: TempTableManager
) -> DataFrame:
    """Return postings for shingles that span components, tagged with the ``largest`` component."""
    labelled = postings.select(
        "shingle", "posting", col("posting.set_no").alias("class_no")
    )
    labelled = temp_tables.table(map_to_roots(labelled, "class_no", roots), "rooted")
    cross_shingles = (
        labelled.groupBy("shingle", "class_no")
        .count()
        .groupBy("shingle")
        .agg(
            F.count("*").alias("classes"),
            F.max(struct("count", "class_no"))["class_no"].alias("largest"),
            ceil(F.sum("count") / POSTINGS_PER_SALT).alias("salts"),
        )
        .filter(col("classes") > 1)
    )
    return temp_tables.table(
        lookup_join(labelled, cross_shingles, ["shingle"], "inner"), "contested"
    )


def _match_across_components(
    postings: DataFrame, similarity: SimilaritySettings, first_salt_only: bool = False
) -> DataFrame:
    """Self-join postings on shingle, keeping pairs from different components.

    The replicated side excludes the shingle's largest component, so that component is never
    joined with itself. Postings of frequent shingles are salted to spread them across tasks.
    """
    max_salt = lit(0) if first_salt_only else col("salts") - 1
    salted = postings.withColumn("salt", pmod(xxhash64("posting.set_no"), col("salts")))
    replicated = postings.filter(col("class_no") != col("largest")).select(
        "shingle",
        col("posting").alias("other"),
        col("class_no").alias("other_class"),
        explode(sequence(lit(0).cast("long"), max_salt)).alias("salt"),
    )
    is_canonical_pair = (col("class_no") == col("largest")) | (
        col("class_no") < col("other_class")
    )
    # Use a fixed partition count, since coalescing small partitions would undo the salting.
    n_partitions = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted.repartition(n_partitions, "shingle", "salt")
        .join(
            replicated.repartition(n_partitions, "shingle", "salt"), ["shingle", "salt"]
        )
        .filter(is_canonical_pair & _passes_positional_filter(similarity))
    )


def _required_matches() -> Column:
    return least("posting.matches", "other.matches")


def _passes_positional_filter(similarity: SimilaritySettings) -> Column:
    """Return whether a match occurs early enough in both sets to count as a required match."""
    max_overlap = least(
        least("posting.after", "other.after") + _required_matches(),
        "posting.size",
        "other.size",
    )
    return similarity.reached(max_overlap, col("posting.size") + col("other.size"))


def _find_candidate_pairs(matches: DataFrame) -> DataFrame:
    """Return the set pairs with at least as many matches as both prefixes guarantee.

    A set can be on either side of the join depending on the shingle, so both directions count.
    """
    id_cols = "posting.set_no", "other.set_no"
    return (
        matches.groupBy(least(*id_cols).alias("a"), greatest(*id_cols).alias("b"))
        .agg((F.count("*") >= F.min(_required_matches())).alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    for side in "ab":
        lookup = sets.select(
            col("set_no").alias(side), col("shingles").alias(f"{side}_shingles")
        )
        pairs = lookup_join(pairs, lookup, [side], "inner", PAIRS_PER_SALT)
    overlap = F.size(array_intersect("a_shingles", "b_shingles"))
    meets_threshold = similarity.reached(
        overlap, F.size("a_shingles") + F.size("b_shingles")
    )
    return pairs.filter(meets_threshold).select("a", "b")


def _mark_representatives(members: DataFrame) -> DataFrame:
    """Add each row's component size and smallest ID, and flag one row per component to keep."""
    sort_key = struct(col("key.doc_id").isNull().alias("nameless"), "key", "row_no")
    components = (
        members.groupBy("class_no")
        .agg(F.count("*").alias("members"), F.min(sort_key).alias("keeper"))
        .filter(col("members") > 1)
    )
    representative = coalesce("keeper", sort_key)
    return lookup_join(members, components, ["class_no"]).select(
        "key",
        "size",
        representative["key"]["doc_id"].alias("component_id"),
        coalesce("members", lit(1)).alias("component_size"),
        (representative["row_no"] == col("row_no")).alias("kept"),
    )
