"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

Uses the adaptive prefix filter from Wang, Li and Feng, "Can We Beat the Prefix Filtering? An Adaptive Framework for
Similarity Join and Search" (2012): a set whose candidates are expensive to verify probes with a longer prefix and
requires correspondingly more matches.

The inverted index points to *blocks* of sets rather than individual sets, and sets on the same long posting list are
blocked together. A thousand near duplicates therefore produce a thousand block probes instead of half a million pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.documents import (
    KEY_COLUMNS,
    NULL_ID_SENTINEL,
    join_results,
    document_key,
    select_with_key,
    temp_column_name,
)
from tickerloom.llm.large_groups import explode_salts, assign_salt, compute_salt_counts
from tickerloom.llm.prefix_filter import (
    LINKS_SCHEMA,
    MAX_MATCHES,
    join_tile,
    min_overlap_fraction,
)
from tickerloom.llm.shingles import build_ordered_shingle_sets
from tickerloom.operators.components import connected_components
from tickerloom.runtime.scratch import materialize

# Block capacity is measured in slots. A set with up to this many shingles takes one slot; longer sets take more.
_SHINGLES_PER_SLOT = 512
# Cost of verifying one shingle of a candidate, relative to reading one posting list entry.
_VERIFICATION_COST = 1 / 16


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_size: int = 1024,
) -> DataFrame:
    """Group documents by linking all pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are compared after ASCII lowercasing, and shingles by 64-bit hash. A text with fewer than ``shingle_words``
    words is a single shingle. Returns all rows, with ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the
    connected component) and ``n_links`` (the number of other documents directly linked to it). ``block_size`` bounds
    per-task memory.

    Null or empty texts have no shingles or links, and texts are never truncated. ``threshold`` is inclusive.
    ``component_id`` is null only if every id in the component is null. Rows with the same id and text count as one
    document; different texts with the same id are separate documents. Empty input produces empty output, and other
    columns pass through.
    """

    def build_result(component: Column) -> Column:
        component_id = F.nullif(component["leader"]["doc"], F.lit(NULL_ID_SENTINEL))
        return F.struct(
            component["size"].alias("n_shingles"),
            component_id.alias("component_id"),
            component["n_links"],
        )

    return join_results(
        docs,
        _assign_components(docs, shingle_words, threshold, block_size),
        build_result,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_size: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of :func:`find_similarity_groups`.

    A document with no words forms its own component and is kept. Rows with the same id and text are deduplicated.
    """
    components = _assign_components(docs, shingle_words, threshold, block_size)
    join_keys = [temp_column_name() for _ in KEY_COLUMNS]
    representatives = (
        components.filter(F.col("leader") == F.struct(*KEY_COLUMNS))
        .select(*KEY_COLUMNS)
        .toDF(*join_keys)
    )
    keyed_docs = docs.withColumns(dict(zip(join_keys, document_key().values())))
    # The join co-locates duplicate rows, so dropDuplicates does not shuffle the texts a second time.
    return (
        keyed_docs.join(representatives.hint("shuffle_hash"), join_keys)
        .dropDuplicates(join_keys)
        .drop(*join_keys)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float, block_size: int
) -> DataFrame:
    """Return each document's key, ``size``, ``n_links`` and ``leader`` (the smallest key in its component)."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"Cannot join on shingles of {shingle_words} words at a similarity of {threshold}."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")
    documents = materialize(
        select_with_key(docs, digest, F.octet_length("text").alias("bytes")).distinct(),
        "documents",
    )
    text_bytes = documents.agg(F.sum("bytes")).first()[0] or 0
    sets = build_ordered_shingle_sets(
        docs.select(digest, "text"), text_bytes, shingle_words, exact_threshold
    )
    copy_counts = documents.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min(F.struct(*KEY_COLUMNS)).alias("first")
    )
    texts = materialize(copy_counts.join(sets.drop("shared"), "digest"), "texts")

    links = materialize(
        _links(sets.filter(F.col("n_shared") > 0), texts, exact_threshold, block_size),
        "links",
    )
    roots = connected_components(links.select("set_id", "root")).toDF("set_id", "root")
    link_counts = links.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    texts_with_roots = texts.join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    representatives = materialize(
        texts_with_roots.groupBy("root").agg(F.min("first").alias("leader")), "leaders"
    )

    has_words = F.col("size") > 0
    return documents.join(
        texts_with_roots.join(link_counts, "set_id", "left").join(
            representatives, "root"
        ),
        "digest",
    ).select(
        *KEY_COLUMNS,
        "size",
        F.when(has_words, F.coalesce("partners", F.lit(0)) + F.col("copies") - 1)
        .otherwise(0)
        .alias("n_links"),
        F.when(has_words, F.col("leader"))
        .otherwise(F.struct(*KEY_COLUMNS))
        .alias("leader"),
    )


def _links(
    sets: DataFrame, texts: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Find links by probing each set against smaller sets. A pair occurs in at most one tile, so counts are additive."""
    probe_prefixes = explode_prefixes(sets, threshold)
    index_prefixes = explode_prefixes(sets, min_overlap_fraction(threshold))
    slots = F.greatest(F.col("n_shared") / _SHINGLES_PER_SLOT, F.lit(1.0))
    plans = plan_probes(probe_prefixes, index_prefixes, threshold).join(
        texts.select("set_id", "copies"), "set_id"
    )
    plans = materialize(plans, "plans")

    members = plans.join(
        compute_salt_counts(plans.dropna(subset="crowd"), ["crowd"], slots, block_size),
        "crowd",
    )
    members = materialize(
        members.select(
            "set_id", F.xxhash64("crowd", assign_salt("set_id")).alias("block")
        ),
        "members",
    )
    probes = materialize(
        _find_candidate_blocks(
            probe_prefixes, plans, index_prefixes.join(members, "set_id"), threshold
        ),
        "visits",
    )

    # Salt heavily probed blocks across several tiles to limit skew.
    tile_counts = compute_salt_counts(probes, ["block"], slots, block_size)
    probe_side = probes.join(tile_counts, "block").select(
        "set_id", "block", assign_salt("set_id").alias("tile"), "matches"
    )
    index_side = members.join(tile_counts, "block").select(
        "set_id", "block", explode_salts(), F.lit(0)
    )
    set_data = sets.drop("digest").join(
        plans.select("set_id", "copies").hint("shuffle_hash"), "set_id"
    )
    tile_rows = set_data.join(
        probe_side.union(index_side).hint("shuffle_hash"), "set_id"
    )
    return tile_rows.groupBy("block", "tile").applyInArrow(
        lambda tile: join_tile(tile, threshold), LINKS_SCHEMA
    )


def _min_overlap(overlap_fraction: Fraction) -> Column:
    """Compute ``ceil(size * overlap_fraction)`` using integer arithmetic."""
    return F.expr(
        f"(size * {overlap_fraction.numerator} + {overlap_fraction.denominator - 1}) div {overlap_fraction.denominator}"
    )


def explode_prefixes(sets: DataFrame, overlap_fraction: Fraction) -> DataFrame:
    """Explode each set's longest prefix to one row per ``shingle``, skipping sets that cannot reach the overlap.

    ``level`` is the lowest required match count whose prefix includes the shingle.
    """
    eligible = sets.withColumn(
        "spare", F.col("n_shared") - _min_overlap(overlap_fraction)
    ).filter(F.col("spare") >= 0)
    prefix = F.slice("shared", 1, (F.col("spare") + MAX_MATCHES).cast("int"))
    entries = eligible.select(
        "set_id",
        "size",
        "n_shared",
        "spare",
        F.posexplode(prefix).alias("at", "shingle"),
    )
    return entries.withColumn(
        "level", F.greatest(F.col("at") + 1 - F.col("spare"), F.lit(1))
    ).drop("spare")


def plan_probes(
    probe_prefixes: DataFrame, index_prefixes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Choose each set's lowest-cost number of required ``matches`` and its blocking key, ``crowd``.

    ``crowd`` is the shingle of the longest posting list containing the set. A prefix's cost is the posting list entries
    read plus candidate verification, where each candidate accounts for ``matches`` entries.
    """
    posting_counts = materialize(
        index_prefixes.groupBy("shingle").agg(F.count("*").alias("entries")), "lists"
    )
    slack = F.col("n_shared") - _min_overlap(min_overlap_fraction(threshold))
    is_indexed = (slack >= 0) & (F.col("at") < slack + MAX_MATCHES)

    def build_plan(matches: int) -> Column:
        other_entries = F.sum(
            F.when(
                F.col("level") <= matches, F.col("entries") - is_indexed.cast("int")
            ).otherwise(0)
        )
        cost = (
            other_entries
            + F.floor(other_entries / matches) * F.col("n_shared") * _VERIFICATION_COST
        )
        return F.when(
            _min_overlap(threshold) >= matches,
            F.struct(cost.alias("cost"), F.lit(matches).alias("matches")),
        )

    cheapest_plan = F.least(
        *(build_plan(matches) for matches in range(1, MAX_MATCHES + 1))
    )
    longest_list = F.max(F.when(is_indexed, F.struct("entries", "shingle")))
    by_set = probe_prefixes.join(posting_counts, "shingle").groupBy(
        "set_id", "size", "n_shared"
    )
    return by_set.agg(
        cheapest_plan["matches"].alias("matches"),
        longest_list["shingle"].alias("crowd"),
    )


def _find_candidate_blocks(
    probe_prefixes: DataFrame,
    plans: DataFrame,
    index_prefixes: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Pair each set with the blocks where it has enough prefix matches against other sets of compatible size."""
    index = index_prefixes.groupBy("shingle", "block").agg(
        F.min("level").alias("lowest_level"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.when(F.count("*") == 1, F.min("set_id")).alias("only_set"),
    )
    probes = probe_prefixes.join(plans.select("set_id", "matches"), "set_id").filter(
        F.col("level") <= F.col("matches")
    )
    hits = probes.join(materialize(index, "index"), "shingle").filter(
        (F.col("lowest_level") <= F.col("matches"))
        & (F.col("smallest") <= F.col("size"))
        & (F.col("largest") >= _min_overlap(threshold))
        & ~F.col("only_set").eqNullSafe(F.col("set_id"))
    )
    hit_counts = hits.groupBy("set_id", "n_shared", "matches", "block").count()
    return hit_counts.filter(F.col("count") >= F.col("matches")).drop("count")
