"""Near-duplicate clustering using an inverted index join on MinHash signature coordinates.

Documents with identical shingle sets collapse into one node. Each node is indexed under every (coordinate,
value) of its signature, and two nodes are a candidate pair if they collide in at least T posting lists. Three
optimizations keep the join well below quadratic cost without losing any candidate pair:

- Prefix filtering. With all lists ordered by length, a pair must collide outside each node's T - 1 longest
  lists, so only that prefix is merged. The long lists are skipped and checked via the signatures of colliding
  pairs instead.
- Pivots. Nodes that match a list's most central node are linked first, in blocks that each include that pivot.
  This connects a large cluster of near duplicates in linear time.
- Skip merging. Within a block, and then in the remainder of a list, nodes already in the same component are
  not compared.

Candidates are shuffled as bounded-size tiles, never as pairs. Every edge is verified on the full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    to_json,
    when,
    xxhash64,
)

from gustline.errors import require
from gustline.llm import arrays, minhash
from gustline.llm.components import connected_components
from gustline.llm.frames import (
    DOC_ID,
    KEY_COLUMNS,
    TEXT,
    attach,
    broadcast_if_small,
    row_key_columns,
    compute_shard_count,
    hash_shard_id,
    unused_column_name,
    stored,
    materialize_with_cleanup,
    sum_column,
)

_TILE_SCHEMA = "tile bigint, node bigint, component bigint"

_POSTINGS_PER_SHARD = 8_000
_SHINGLES_PER_SHARD = 800_000
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their `shingle_words`-word shingle sets is at least
    `similarity`. `miss_rate` bounds the probability that a pair at exactly that similarity has too few matching
    coordinates; the probability drops sharply for more similar pairs. `block_size` only controls how long
    posting lists are split into tasks and never affects the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-5
    block_size: int = 512

    def __post_init__(self) -> None:
        require(
            self.shingle_words > 0 and 0 < self.similarity <= 1,
            "shingles need words, and similarity is 0 to 1",
        )
        require(
            self.coordinates <= 1 << minhash.COORDINATE_BITS,
            "there are too many coordinates",
        )
        require(
            self.min_matches > 0,
            "the similarity is too low for this number of coordinates",
        )

    @property
    def min_matches(self) -> int:
        """The minimum number of matching coordinates for a candidate pair (T)."""
        return minhash.match_threshold(
            self.coordinates, self.similarity, self.miss_rate
        )


def group_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that is the row's
    own id. Null texts and texts without words are never linked. Rows that share an id are clustered
    independently by their text. A null id is the component id only if the component has no other id.
    Other columns are ignored.
    """
    return materialize_with_cleanup(
        lambda: _label_duplicates(docs, settings).drop(*KEY_COLUMNS)
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one unchanged document per cluster. Rows with the same id and text are also deduplicated."""
    is_duplicate = ~col("kept") | (col("count") > 1)
    status_col = unused_column_name(docs)
    duplicates = materialize_with_cleanup(
        lambda: _label_duplicates(docs, settings)
        .groupBy(*KEY_COLUMNS, "kept")
        .count()
        .filter(is_duplicate)
    )
    flagged_docs = attach(docs, duplicates, row_key_columns(), status_col)
    unique_docs = flagged_docs.filter(col(status_col).isNull()).drop(status_col)
    if duplicates.filter("kept").isEmpty():
        return unique_docs
    exact_duplicates = flagged_docs.filter(col(status_col)["kept"]).select(
        status_col, struct("*").alias("row")
    )
    deduplicated = exact_duplicates.groupBy(status_col).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*").drop(status_col))


def _label_duplicates(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    keys = (value.alias(name) for name, value in row_key_columns().items())
    texts = docs.select(*keys, DOC_ID, arrays.sanitize_text(TEXT).alias(TEXT))
    sketch_fn = partial(
        minhash.compute_sketches,
        width=settings.shingle_words,
        n_coordinates=settings.coordinates,
    )
    sketch_udf = arrays.sliced_udf(
        docs.sparkSession, sketch_fn, minhash.SKETCH_SCHEMA, arrays.SMALL_SLICE_BYTES
    )
    sketches = stored(
        texts.select(
            *KEY_COLUMNS, DOC_ID, sketch_udf(col(TEXT)).alias("sketch")
        ).select(*KEY_COLUMNS, DOC_ID, "sketch.*")
    )
    nodes = stored(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min(struct(*KEY_COLUMNS, "signature")).alias("any"),
            F.min(DOC_ID).alias("first_id"),
            count("*").alias("n"),
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "n_shingles",
            "any.*",
            "first_id",
            "n",
        )
    )
    labels = _cluster_nodes(nodes, texts, settings)

    labelled_nodes = _relabel_components(
        nodes.select("digest", "first_id", "n", col("node").alias("component")), labels
    )
    component_stats = labelled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("n").alias("n")
    )
    clusters = broadcast_if_small(stored(component_stats.filter("n > 1").drop("n")))
    digest_to_component = broadcast_if_small(
        stored(
            labelled_nodes.join(clusters, "component").select("digest", "component_id")
        )
    )
    component_id = coalesce("component_id", DOC_ID)
    return sketches.join(digest_to_component, "digest", "left").select(
        *KEY_COLUMNS,
        DOC_ID,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col(DOC_ID)).alias("kept"),
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compute connected components, running pivot rounds while they shrink the long lists, then a final merge round."""
    postings = _build_prefix_postings(nodes, settings.min_matches)
    labels = nodes.select("node", col("node").alias("component")).limit(0)
    prev_n_unmerged = None
    while True:
        unresolved_lists = _find_unresolved_lists(postings)
        unmerged_in_long_lists = when(
            col("n_strays") > settings.block_size, col("n_strays")
        ).otherwise(0)
        n_lists, n_unmerged = unresolved_lists.agg(
            count("*"), F.sum(unmerged_in_long_lists)
        ).first()
        if not n_lists:
            return labels
        members = stored(postings.join(unresolved_lists, "list"))
        is_final_round = (
            prev_n_unmerged is not None and not 0 < n_unmerged < 0.9 * prev_n_unmerged
        )
        tiles = (_build_block_pair_tiles if is_final_round else _build_pivot_tiles)(
            members, nodes, settings
        )
        if not tiles.isEmpty():
            labels = connected_components(
                labels.union(_find_verified_edges(tiles, nodes, texts, settings))
            )
        if is_final_round:
            return labels
        remaining_postings = members.filter(col("node") != col("pivot")).select(
            *postings.columns
        )
        postings = _relabel_components(remaining_postings, labels)
        prev_n_unmerged = n_unmerged


def _relabel_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    mapping = broadcast_if_small(labels.toDF("component", "moved"))
    return (
        df.join(mapping, "component", "left")
        .withColumn("component", coalesce("moved", "component"))
        .drop("moved")
    )


def _build_prefix_postings(nodes: DataFrame, min_matches: int) -> DataFrame:
    """Return the postings in each node's prefix, excluding singleton lists. Nodes in longer lists have higher centrality."""
    postings = nodes.select("node", explode("signature").alias("list"))
    shared_lists = stored(postings.groupBy("list").count().filter("count > 1"))
    lists_per_node = (
        postings.join(shared_lists, "list")
        .groupBy("node")
        .agg(
            collect_list(struct("count", "list")).alias("lists"),
            F.sum(log2("count")).alias("centrality"),
        )
    )
    prefix = F.slice(sort_array("lists")["list"], 1, size("lists") - min_matches + 1)
    prefix_postings = lists_per_node.filter(size("lists") >= min_matches).select(
        "node", "centrality", explode(prefix).alias("list")
    )
    return stored(prefix_postings).withColumn("component", col("node"))


def _find_unresolved_lists(postings: DataFrame) -> DataFrame:
    """Return the lists that span multiple components, with their pivot, largest component and node count outside it."""
    component_stats = postings.groupBy("list", "component").agg(
        count("*").alias("n"),
        F.max(struct("centrality", "node", "component")).alias("pivot"),
    )
    list_stats = component_stats.groupBy("list").agg(
        F.max("pivot").alias("pivot"),
        F.max(struct("n", "component")).alias("main"),
        F.sum("n").alias("n"),
    )
    flattened_stats = list_stats.select(
        "list",
        col("pivot.node").alias("pivot"),
        col("pivot.component").alias("pivot_component"),
        col("main.component").alias("main_component"),
        col("main.n").alias("n_main"),
        (col("n") - col("main.n")).alias("n_strays"),
    )
    return stored(flattened_stats.filter("n_strays > 0"))


def _build_pivot_tiles(
    members: DataFrame, nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Build tiles that each contain a pivot and one block of the candidate nodes from its posting lists."""
    n_blocks = ceil(F.max(col("n_main") + col("n_strays")) / settings.block_size)
    collisions = (
        members.filter(col("component") != col("pivot_component"))
        .groupBy("node", "component", "pivot", "pivot_component")
        .agg(n_blocks.alias("n_blocks"))
    )
    signatures = nodes.select("node", "signature")
    with_signatures = collisions.join(signatures, "node").join(
        signatures.toDF("pivot", "pivot_signature"), "pivot"
    )
    candidates = with_signatures.filter(
        size(array_intersect("signature", "pivot_signature")) >= settings.min_matches
    )
    tile_id = xxhash64("pivot", hash_shard_id(col("n_blocks"), "node"))
    node_and_pivot = stack(
        lit(2), "node", "component", "pivot", "pivot_component"
    ).alias("node", "component")
    return stored(candidates.select(tile_id.alias("tile"), node_and_pivot).distinct())


def _build_block_pair_tiles(
    members: DataFrame, nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Build tiles that cover all cross-component candidate pairs.

    Each list is split into blocks, starting with the nodes outside its largest component, and a tile is a pair
    of blocks. Blocks of the largest component are never paired with each other.
    """
    n_unmerged_blocks, n_main_blocks = (
        ceil(col(count_col) / settings.block_size)
        for count_col in ("n_strays", "n_main")
    )
    is_unmerged = col("component") != col("main_component")
    block_id = when(is_unmerged, hash_shard_id(n_unmerged_blocks, "node")).otherwise(
        n_unmerged_blocks + hash_shard_id(n_main_blocks, "node")
    )
    n_partners = when(is_unmerged, n_unmerged_blocks + n_main_blocks).otherwise(
        n_unmerged_blocks
    )
    n_shards = compute_shard_count(
        members.sparkSession, sum_column(members, n_partners), _POSTINGS_PER_SHARD
    )

    block_assignments = collect_list(
        struct("list", block_id.alias("block"), n_partners.alias("n_partners"))
    )
    with_signatures = (
        members.groupBy("node", "component")
        .agg(block_assignments.alias("seats"))
        .join(nodes["node", "signature"], "node")
    )
    block_rows = with_signatures.select(
        "node",
        "component",
        "signature",
        col("seats.list").alias("open"),
        inline("seats"),
    )
    tile_id = xxhash64("list", least("block", "partner"), greatest("block", "partner"))
    partner_block = explode(sequence(lit(0), col("n_partners") - 1))
    tile_rows = block_rows.withColumn("partner", partner_block).withColumn(
        "tile", tile_id
    )
    shards = tile_rows.withColumn("shard", hash_shard_id(n_shards, "tile")).groupBy(
        "shard"
    )
    return stored(
        shards.applyInArrow(
            lambda shard: _filter_candidate_nodes(shard, settings.min_matches),
            _TILE_SCHEMA,
        )
    )


def _filter_candidate_nodes(tile_rows: pa.Table, min_matches: int) -> pa.Table:
    """Keep the nodes that share at least `min_matches` coordinates with a node of another component in their tile.

    A pair that collides in several unresolved lists is counted only in the list with the lowest coordinate.
    """
    arrays.release_memory()
    tile_rows = tile_rows.sort_by(
        [("tile", "ascending"), ("component", "ascending")]
    ).combine_chunks()
    tile_ids, components, list_keys, block_ids, partner_blocks = (
        tile_rows[name].to_numpy()
        for name in ("tile", "component", "list", "block", "partner")
    )
    coordinate_mask = (1 << minhash.COORDINATE_BITS) - 1
    signatures = (
        tile_rows["signature"].chunk(0).flatten().to_numpy().reshape(len(tile_rows), -1)
    )
    is_unresolved = np.zeros(signatures.shape, bool)
    unresolved_coordinates = (
        tile_rows["open"].chunk(0).flatten().to_numpy() & coordinate_mask
    )
    is_unresolved[
        arrays.spread(arrays.value_lengths(tile_rows["open"]))[0],
        unresolved_coordinates,
    ] = True

    def find_run_ends(*columns: np.ndarray) -> np.ndarray:
        boundaries = arrays.find_run_boundaries(*columns)
        return np.repeat(boundaries[1:], np.diff(boundaries))

    component_ends = find_run_ends(tile_ids, components)
    tile_ends = find_run_ends(tile_ids)
    has_candidate = np.zeros(len(tile_rows), bool)
    for batch in arrays.slice_by_weight(tile_ends - component_ends, _PAIR_BATCH_SIZE):
        left, positions = arrays.spread(tile_ends[batch] - component_ends[batch])
        left, right = left + batch.start, component_ends[left + batch.start] + positions
        needs_check = (partner_blocks[left] == block_ids[right]) & ~(
            has_candidate[left] & has_candidate[right]
        )
        left = left[needs_check]
        right = right[needs_check]
        collides = signatures[left] == signatures[right]
        is_first_collision = (
            collides & is_unresolved[left] & is_unresolved[right]
        ).argmax(axis=1) == list_keys[left] & coordinate_mask
        is_candidate = is_first_collision & (collides.sum(axis=1) >= min_matches)
        has_candidate[left[is_candidate]] = has_candidate[right[is_candidate]] = True
    return tile_rows.select(["tile", "node", "component"]).filter(has_candidate)


def _find_verified_edges(
    tiles: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Return edges between components that give the same connectivity as all verified candidate pairs in the tiles."""
    tile_nodes = stored(
        tiles.join(nodes.select("node", "n_shingles", *KEY_COLUMNS), "node")
    )
    shard_id = hash_shard_id(
        compute_shard_count(
            tiles.sparkSession,
            sum_column(tile_nodes, "n_shingles"),
            _SHINGLES_PER_SHARD,
        ),
        "tile",
    )
    tiles_per_node = stored(
        tile_nodes.groupBy(*KEY_COLUMNS, "node", "component").agg(
            collect_list("tile").alias("tiles")
        )
    )
    node_texts = texts.join(
        broadcast_if_small(tiles_per_node), KEY_COLUMNS
    ).dropDuplicates(["node"])
    tile_rows = node_texts.select(
        explode("tiles").alias("tile"), "component", TEXT
    ).withColumn("shard", shard_id)
    return tile_rows.groupBy("shard").applyInArrow(
        lambda shard: _verify_candidates(shard, settings),
        "node bigint, component bigint",
    )


def _verify_candidates(
    tile_rows: pa.Table, settings: NearDuplicateSettings
) -> pa.Table:
    arrays.release_memory()
    tile_rows, shingle_sets = tile_rows.sort_by("tile"), []
    for batch in arrays.slice_by_weight(
        arrays.value_lengths(tile_rows[TEXT]), arrays.SLICE_BYTES
    ):
        shingle_sets += minhash.compute_shingle_sets(
            tile_rows[TEXT][batch].combine_chunks(), settings.shingle_words
        )
    signatures = minhash.compute_signatures(shingle_sets, settings.coordinates)
    old_labels = tile_rows["component"].to_numpy()
    tile_slices = starmap(
        slice,
        pairwise(arrays.find_run_boundaries(tile_rows["tile"].to_numpy()).tolist()),
    )
    new_labels = np.concatenate(
        [
            _merge_tile_components(
                shingle_sets[tile], signatures[tile], old_labels[tile], settings
            )
            for tile in tile_slices
        ]
    )
    return pa.table({"node": old_labels, "component": new_labels}).filter(
        old_labels != new_labels
    )


def _merge_tile_components(
    shingle_sets: list[np.ndarray],
    signatures: np.ndarray,
    components: np.ndarray,
    settings: NearDuplicateSettings,
) -> np.ndarray:
    """Return the component labels after merging each node with the later candidates that meet the exact Jaccard threshold."""
    threshold = Fraction(settings.similarity).limit_denominator()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    encoded_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    in_current_set = np.zeros(len(vocabulary), bool)
    components = components.copy()
    for node in range(len(shingle_sets) - 1):
        candidates = (
            node + 1 + np.flatnonzero(components[node + 1 :] != components[node])
        )
        candidates = candidates[
            (signatures[candidates] == signatures[node]).sum(axis=1)
            >= settings.min_matches
        ]
        if len(candidates):
            in_current_set[encoded_sets[node]] = True
            is_shared = in_current_set[
                np.concatenate(
                    [encoded_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            in_current_set[encoded_sets[node]] = False
            n_shared = np.add.reduceat(
                is_shared,
                arrays.lengths_to_offsets(sizes[candidates])[:-1],
                dtype=np.int64,
            )
            is_similar = (
                n_shared * threshold.denominator
                >= (sizes[node] + sizes[candidates] - n_shared) * threshold.numerator
            )
            labels_to_merge = components[np.append(candidates[is_similar], node)]
            components[np.isin(components, labels_to_merge)] = labels_to_merge.min()
    return components
