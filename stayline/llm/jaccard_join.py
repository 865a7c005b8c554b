"""Find and cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are collapsed into one node. Chosen Path bucketing groups the nodes into
leaves, and each leaf is searched by brute force twice: first on sketches, to avoid fetching texts with no likely
match, and then exactly. The search returns each member's link count and one edge that preserves connectivity.
Pairs are never materialized as rows, so a near-duplicate group yields one row per member. In large leaves, pairs
within a family that is already proven to be connected are skipped entirely.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.arrays import slice_batches
from stayline.llm.chosen_paths import SimilarityConfig, find_leaves
from stayline.llm.components import connected_components
from stayline.llm.families import (
    FamilyStrategy,
    cliques,
    find_families,
    count_family_links,
    stars,
)
from stayline.llm.shingles import (
    SKETCH_TYPE,
    SLICE_BYTES,
    HashSets,
    compute_set_digests,
    count_intersections,
    build_shingle_sets,
    sketches,
)
from stayline.llm.tables import (
    KEY,
    KEY_TYPE,
    join_to_documents,
    broadcast_if_small,
    with_document_key,
    join_lookup_table,
    map_text_batches,
    save,
    exclude_documents,
)
from stayline.operators.frames import aggregate, union_all

_BLOCK_SHINGLES = 1 << 19
_SKETCH_ROWS = 32


def jaccard_join(
    docs: DataFrame, search: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` for every input row.

    ``n_links`` counts the other rows at or above the similarity threshold in ``search``. Every link is verified
    on the full texts. ``n_copies`` counts the linked rows with an identical shingle set. ``class_id``
    identifies the row's cluster (connected component) by its lowest ``doc_id``, with nulls sorting first.

    Texts are lowercased and split on whitespace. A text shorter than a shingle is treated as one shingle.
    A null or empty text has no shingles or links and forms a singleton cluster. Duplicate rows count as
    copies of each other.
    """
    clusters = _cluster_documents(docs, search, cliques)
    return clusters.selectExpr(
        "key.doc_id AS doc_id", "root.doc_id AS class_id", "n_links", "n_copies"
    )


def drop_near_duplicates(
    docs: DataFrame, search: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``jaccard_join`` cluster, the one with the lowest ``doc_id``, preserving all columns.

    Link counts are not needed here, so near duplicates of one original are compared only with that original.
    """
    clusters = save(
        _cluster_documents(docs, search, stars)
        .filter("n_links > 0")
        .select("key", "root"),
        "classes",
    )
    canonical_docs = exclude_documents(docs, clusters.filter("key != root"))
    return _deduplicate_by_key(
        with_document_key(canonical_docs), clusters.filter("key = root")
    ).select("doc.*")


def _cluster_documents(
    docs: DataFrame, search: SimilarityConfig, kind: FamilyStrategy
) -> DataFrame:
    """Return ``key``, ``root``, ``n_copies`` and ``n_links`` for each row.

    With the ``stars`` strategy, ``n_links`` only indicates whether the row has any links.
    """
    texts = docs.selectExpr(KEY, "text")
    doc_sketches = save(_compute_sketches(texts, search), "sketches", bulky=True)
    texts = _deduplicate_by_key(texts, doc_sketches.filter("n_shingles > 0"))
    node_aggs = {"first": "min(struct(key, n_shingles, sketch))", "copies": "count(*)"}
    nodes = aggregate(
        doc_sketches.filter("n_shingles > 0"), ["node"], node_aggs
    ).select("node", "first.*", "copies")
    nodes = save(nodes, "distinct-sets")

    members = save(
        nodes.join(broadcast_if_small(find_leaves(nodes, search)), "node"),
        "leaf-members",
    )
    families = find_families(members, texts, search, kind)
    members = members.join(
        broadcast_if_small(families.select("node", "family")), "node", "left"
    )
    candidates = save(_filter_by_sketch_similarity(members, search), "likely-members")
    links = save(
        _verify_candidate_pairs(candidates, texts, search).unionByName(
            count_family_links(families)
        ),
        "links",
    )

    # Aggregate each node's results under the key of its first document, then join them back to all its copies.
    partial_results = [
        nodes.filter("copies > 1").select("key", "node", "copies"),
        links.select("key", "node", "links"),
        connected_components(links.select("key", "neighbour")).toDF("key", "root"),
    ]
    summary_aggs = {
        "node": "max(node)",
        "root": "nvl(max(root), key)",
        "copies": "max(copies)",
        "links": "sum(links)",
    }
    node_summary = save(
        aggregate(union_all(partial_results), ["key"], summary_aggs).drop("key"),
        "related-sets",
    )
    return join_lookup_table(
        doc_sketches.select("key", "node"), node_summary, "node", "left"
    ).selectExpr(
        "key",
        "nvl(root, key) AS root",
        "nvl(copies - 1, 0) + nvl(links, 0) AS n_links",
        "nvl(copies - 1, 0) AS n_copies",
    )


def _deduplicate_by_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one row for each ``key`` that is duplicated in ``keys``. Only rows with those keys are shuffled."""
    duplicate_keys = save(
        keys.groupBy("key").count().filter("count > 1").select("key"), "repeated"
    )
    if duplicate_keys.isEmpty():
        return rows
    return join_to_documents(rows, duplicate_keys, "left_anti").unionByName(
        join_to_documents(rows, duplicate_keys, "left_semi").dropDuplicates(["key"])
    )


def _compute_sketches(texts: DataFrame, search: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], search.shingle_words)
            columns = {
                "node": compute_set_digests(shingle_sets),
                "n_shingles": shingle_sets.sizes,
                "sketch": list(map(bytes, sketches(shingle_sets))),
            }
            yield pa.record_batch({"key": batch["key"], **columns})

    return map_text_batches(
        texts,
        sketch_batches,
        f"key {KEY_TYPE}, node bigint, n_shingles bigint, sketch binary",
    )


def _filter_by_sketch_similarity(
    members: DataFrame, search: SimilarityConfig
) -> DataFrame:
    """Keep the members whose sketch is similar enough to another in the same leaf to form a candidate pair."""
    min_agreement = search.least_agreement
    output_schema = members.drop("sketch").schema

    def filter_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        tokens = np.frombuffer(
            b"".join(tile["sketch"].to_pylist()), SKETCH_TYPE
        ).reshape(len(tile), -1)
        chunks = (
            tokens[start : start + _SKETCH_ROWS, None]
            for start in range(0, len(tile), _SKETCH_ROWS)
        )
        agreement = np.concatenate(
            [(chunk == tokens).sum(axis=2, dtype=np.uint8) for chunk in chunks]
        )
        return tile.select(output_schema.names).filter(
            ((agreement >= min_agreement) & _tile_pair_mask(tile)).any(axis=1)
        )

    return _search_tiles(
        _assign_blocks(members, search), filter_tile, output_schema.toDDL()
    ).distinct()


def _verify_candidate_pairs(
    members: DataFrame, texts: DataFrame, search: SimilarityConfig
) -> DataFrame:
    """Return the linked document count and a ``neighbour`` edge for each member with verified links in a tile.

    Two nodes may share several leaves. A pair is counted only in the first of them to avoid double counting.
    """

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        sort_keys = pa.table(
            {"doc_id": tile["key"].field("doc_id"), "node": tile["node"]}
        )
        tile = tile.take(
            pc.sort_indices(
                sort_keys, [(name, "ascending") for name in sort_keys.column_names]
            )
        )
        shingle_sets = build_shingle_sets(tile["text"], search.shingle_words)
        n_shared = count_intersections(shingle_sets)
        adjacency = (
            n_shared / (shingle_sets.sizes[:, None] + shingle_sets.sizes - n_shared)
            >= search.similarity
        ) & _tile_pair_mask(tile)
        if len(earlier_leaves := tile["earlier"].values):
            adjacency &= (
                count_intersections(
                    HashSets(
                        earlier_leaves.to_numpy(), tile["earlier"].offsets.to_numpy()
                    )
                )
                == 0
            )
        link_counts = adjacency @ tile["copies"].to_numpy()
        neighbours = tile["key"].take(_find_component_roots(adjacency))
        columns = {
            "key": tile["key"],
            "node": tile["node"],
            "links": link_counts,
            "neighbour": neighbours,
        }
        return pa.record_batch(columns).filter(link_counts > 0)

    preceding_window = (
        Window.partitionBy("node")
        .orderBy("leaf")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_assignments = save(
        _assign_blocks(members, search).withColumn(
            "earlier", F.collect_list("leaf").over(preceding_window)
        ),
        "places",
    )
    output_schema = f"key {KEY_TYPE}, node bigint, links bigint, neighbour {KEY_TYPE}"
    return _search_tiles(
        join_to_documents(texts, block_assignments), verify_tile, output_schema
    )


def _assign_blocks(members: DataFrame, search: SimilarityConfig) -> DataFrame:
    """Partition each leaf's members into blocks small enough that any two fit in one task.

    Each member is assigned a ``block`` and is compared against blocks 0 to ``faces - 1``. Members of the leaf's
    largest family go in the last blocks and are compared only against the blocks before those.
    """

    def build_block_count_expr(n_rows: str, n_shingles: str) -> str:
        return f"int(least({n_rows}, ceil(greatest(({n_rows}) / {search.bucket_size}, ({n_shingles}) / {_BLOCK_SHINGLES}))))"

    family_stats = aggregate(
        members, ["leaf", "family"], {"size": "count(*)", "shingles": "sum(n_shingles)"}
    )
    largest_family_expr = (
        "max(struct(size, shingles, family)) FILTER (WHERE family IS NOT NULL)"
    )
    leaf_stats = aggregate(
        family_stats,
        ["leaf"],
        {"size": "sum(size)", "shingles": "sum(shingles)", "core": largest_family_expr},
    )
    layouts = leaf_stats.selectExpr(
        "leaf",
        "core.family AS core_family",
        f"{build_block_count_expr('core.size', 'core.shingles')} AS core_blocks",
        f"{build_block_count_expr('size - nvl(core.size, 0)', 'shingles - nvl(core.shingles, 0)')} AS other_blocks",
    )
    return (
        join_lookup_table(
            members,
            save(layouts.filter("core_blocks > 0 OR other_blocks > 1"), "leaf-layouts"),
            "leaf",
            "left",
        )
        .fillna({"core_blocks": 0, "other_blocks": 1})
        .selectExpr(
            *members.columns,
            "int(if(family = core_family, other_blocks + pmod(node, core_blocks), pmod(node, other_blocks))) AS block",
            "if(family = core_family, other_blocks, other_blocks + core_blocks) AS faces",
        )
    )


def _search_tiles(
    members: DataFrame, compare: Callable[[pa.RecordBatch], pa.RecordBatch], result: str
) -> DataFrame:
    """Apply ``compare`` to every tile: the members of one block, or of two blocks from the same leaf.

    Most tiles have only two rows, so slicing them from sorted batches is much cheaper than a grouped map per tile.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            starts = [
                0,
                *(np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1).tolist(),
            ]
            pending = [batch[starts[-1] :]]
            if len(starts) > 1:
                yield pa.concat_batches(
                    [
                        compare(batch[start:stop])
                        for start, stop in zip(starts, starts[1:])
                    ]
                )
        yield from map(compare, pending)

    tiled = (
        members.filter("faces > 0")
        .selectExpr("*", "explode(sequence(0, faces - 1)) AS facing")
        .selectExpr(
            "*", "xxhash64(leaf, least(block, facing), greatest(block, facing)) AS tile"
        )
    )
    return map_text_batches(
        tiled.repartition("tile").sortWithinPartitions("tile"),
        process_partition,
        result,
    )


def _tile_pair_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of row pairs to compare, excluding pairs within a family or covered by another tile of the leaf."""
    family_codes = (
        tile["family"].dictionary_encode().indices.to_numpy(zero_copy_only=False)
    )  # NaN if family is null.
    is_eligible = (family_codes[:, None] != family_codes) & ~np.eye(
        len(tile), dtype=bool
    )
    return (
        tile["block"].to_numpy()[:, None] == tile["facing"].to_numpy()
    ) & is_eligible


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """For each row of an adjacency matrix, return the lowest row index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_labels = labels.copy()
        np.minimum.at(
            new_labels, labels, np.where(adjacency, labels, labels[:, None]).min(axis=1)
        )
        while (new_labels != new_labels[new_labels]).any():
            new_labels = new_labels[new_labels]
        if (new_labels == labels).all():
            return labels
        labels = new_labels
