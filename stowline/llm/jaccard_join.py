"""An exact similarity self-join of documents on the Jaccard index of their word shingles.

1. ``segment_sieve`` filters out documents that cannot have a match.
2. Remaining documents with the same word sequence are deduplicated into one set.
3. ``segment_index`` indexes these sets' segments and one-deletion neighbourhoods, and assigns each
   set the cheapest posting lists that are guaranteed to contain its matches.
4. ``tiles`` verifies the candidate pairs in each posting list against their actual words.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from stowline.llm import tiles
from stowline.llm.arrays import configure_arrow_batch_size
from stowline.llm.components import connected_components
from stowline.llm.pigeonhole import SimilaritySettings
from stowline.llm.segment_index import plan_probes
from stowline.llm.segment_sieve import sieve
from stowline.llm.words import sanitize_text
from stowline.operators.joins import KeyBloomFilter, join_skewed
from stowline.sources.scratch import materialize, materialize_steps


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    The component id is the smallest id in the row's connected component, including its own. Words
    are compared after ASCII lowercasing. ``count_links`` adds ``n_links``, the number of other rows
    that a row matches. This requires comparing all pairs of near duplicates in a group, which is
    otherwise skipped once they are known to be connected.

    A text that is null or has no words has no shingles and no links. A text shorter than a shingle
    has one shingle, and long texts are not truncated. Rows with a duplicate or null id are treated
    as separate documents, and a component with only null ids has a null id. Other columns are not
    read, and empty input returns no rows.
    """
    components = _SimilarityJoin(docs, similarity).grouped(count_links)
    count_cols = ["n_links"] if count_links else []
    return components.select("doc_id", "n_shingles", "component_id", *count_cols)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per component of ``find_near_duplicates``, with all its columns.

    The row with the smallest id is kept, with nulls last. If it is duplicated, one copy is kept.
    """
    linked_docs = (
        _SimilarityJoin(docs, similarity)
        .grouped(count_links=False)
        .where("n_links > 0")
    )
    is_canonical = (col("row_key") == col("first_row_key")).alias("stays")
    keep_flags = (
        linked_docs.groupBy("doc_id", "row_key", is_canonical)
        .count()
        .where("count > 1 or not stays")
    )
    keep_flags = materialize(keep_flags, "near-copies")
    bloom_filter = KeyBloomFilter.fitted(keep_flags.select("doc_id"))
    candidates = bloom_filter.possible(docs, "doc_id").select(
        _row_key(), struct("*").alias("row")
    )
    flagged = join_skewed(
        candidates, keep_flags.select("row_key", "stays"), "row_key", "left"
    )
    retained = materialize(flagged.where("stays is not false"), "survivors")
    deduplicated = retained.where("stays").dropDuplicates(["row_key"])
    deduplicated = deduplicated.unionByName(retained.where("stays is null"))
    return bloom_filter.absent(docs, "doc_id").union(deduplicated.select("row.*"))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for all similar but distinct word sequences.

    Each pair appears once, with the smaller id first. Documents with the same words are represented
    by their smallest id. Edge cases are handled as in ``find_near_duplicates``.
    """
    pairs = _SimilarityJoin(docs, similarity).pairs()
    sorted_ids = array_sort(array("a", "b"))
    return pairs.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
    )


class _SimilarityJoin:
    """Runs the stages that precede verification, materializing each to shared scratch storage."""

    def __init__(self, docs: DataFrame, similarity: SimilaritySettings):
        configure_arrow_batch_size(docs.sparkSession)
        texts = docs.select(
            col("doc_id").cast("long"), _row_key(), sanitize_text().alias("text")
        )
        self._similarity = similarity
        self._step = run_step = partial(materialize_steps, docs.sparkSession)
        self._profiles = run_step("profiles", lambda: sieve(texts, similarity))
        self._sets = run_step(
            "sets", lambda: _deduplicate_sets(texts, self._profiles.where("unsettled"))
        )
        self._plans = run_step("probes", lambda: plan_probes(self._sets, similarity))
        self._blocks = run_step("blocks", lambda: tiles.group_into_blocks(self._plans))

    def pairs(self) -> DataFrame:
        return tiles.find_linked_pairs(
            self._sets, tiles.build_all_tiles(self._blocks), self._similarity
        )

    def grouped(self, count_links: bool) -> DataFrame:
        """Return each row's profile, number of links found, and component's first id and row."""
        labels = self._step(
            "components",
            lambda: _label_components(self._sets, self._stars(count_links)),
        )
        return join_skewed(self._profiles, labels, "digest", "left").select(
            "doc_id",
            "row_key",
            "n_shingles",
            coalesce("first.doc_id", "doc_id").alias("component_id"),
            col("first.row_key").alias("first_row_key"),
            zeroifnull("n_links").alias("n_links"),
        )

    def _stars(self, count_links: bool) -> DataFrame:
        """Return edges that connect the matching sets.

        Unless links are counted, large groups are connected first so that comparisons within the
        resulting components can be skipped.
        """
        large_groups = self._blocks.where(col("bundles") >= tiles.LARGE_GROUP_BLOCKS)
        if count_links or large_groups.isEmpty():
            return self._verified(tiles.build_all_tiles(self._blocks))
        initial_edges = self._verified(tiles.build_large_group_tiles(large_groups))
        known_components = materialize(
            connected_components(initial_edges.drop("links")), "crowds"
        )
        plans = tiles.with_known_components(self._plans, known_components)
        blocks = self._step("blocks", lambda: tiles.group_into_blocks(plans))
        return initial_edges.union(self._verified(tiles.build_all_tiles(blocks)))

    def _verified(self, candidate_tiles: DataFrame) -> DataFrame:
        return materialize(
            tiles.linked_stars(self._sets, candidate_tiles, self._similarity), "links"
        )


def _row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ids, unless their texts match."""
    return concat_ws(":", "doc_id", xxhash64(sanitize_text())).alias("row_key")


def _min_row_struct() -> Column:
    return F.min(struct(isnull("doc_id"), "doc_id", "row_key")).alias("first")


def _deduplicate_sets(texts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per distinct word sequence. Only these rows' texts are shuffled."""
    representatives = profiles.groupBy("digest").agg(
        _min_row_struct(), count("*").alias("copies")
    )
    representatives = representatives.select(
        "digest", "copies", "first.doc_id", "first.row_key"
    )
    representatives = materialize(representatives, "classes")
    candidate_texts = (
        KeyBloomFilter.fitted(representatives.select("doc_id"))
        .possible(texts, "doc_id")
        .drop("doc_id")
    )
    derived_cols = {
        "set_id": monotonically_increasing_id(),
        "text_bytes": octet_length("text"),
    }
    joined = representatives.join(
        candidate_texts.dropDuplicates(["row_key"]), "row_key"
    )
    return joined.withColumns(
        {name: column.cast("long") for name, column in derived_cols.items()}
    )


def _label_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each set's ``digest``, ``n_links`` and the ``first`` row of its component."""
    degrees = edges.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = degrees.join(connected_components(edges.drop("links")), "node")
    labelled = sets.join(
        nodes.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).select(
        "digest",
        "doc_id",
        "row_key",
        coalesce("component", "set_id").alias("component"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )
    labelled = materialize(labelled, "labelled-sets")
    first_rows = labelled.groupBy("component").agg(_min_row_struct())
    return join_skewed(labelled, first_rows, "component").select(
        "digest", "n_links", "first"
    )
