"""Detect near-duplicates with an inverted index join on MinHash signature coordinates.

1. Identical texts are deduplicated into one *node*, which is indexed under each (coordinate, value) of its signature.
2. A pair must collide in at least ``T`` posting lists, so each node skips nearly ``T`` of its longest lists and
   collisions are first counted in the remaining *prefix*. See Li, Lu and Lu, "Efficient merging and filtering
   algorithms for approximate string searches" (ICDE 2008).
3. Nodes whose prefixes collide are grouped into *cells* of likely duplicates and compared in blocks of bounded size.
   Each block counts collisions across all lists, verifies the pairs above the threshold on their full shingle sets,
   and returns only a spanning forest of its edges.
4. A large cell is first compared only with its most representative member. All nodes that match it are connected and
   need not be compared with each other, so the cost of a duplicate group is linear in its size rather than quadratic.

Nothing is capped. Every edge is verified, and ``SimilarityConfig.miss_chance`` bounds the probability of missing one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    mode,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dinertrail.llm.batches import to_list_array, split_by_text_size, lengths_to_offsets
from dinertrail.llm.columns import digest, document_key, null_to_empty
from dinertrail.llm.minhash import (
    SimilarityConfig,
    build_shingle_sets,
    compute_signatures,
    find_spanning_edges,
)
from dinertrail.llm.sieve import prefilter_by_key
from dinertrail.operators.components import connected_components
from dinertrail.operators.reshape import union_by_name
from dinertrail.operators.skew import GROUP_ROWS, salted_join, summarise
from dinertrail.storage.scratch import materialize, materialize_with_cleanup

# Prefixes are sized so that every pair above the threshold collides at least this often. Unrelated pairs rarely do.
PREFIX_COLLISIONS = 3

# Longer prefix posting lists are not expanded into pairs. Their members are passed to the block comparison as a group.
SHORT_POSTING_LIST_LIMIT = 16

# Target block size, in shingles. Each text also adds a fixed overhead for its row and signature.
BLOCK_WEIGHT = 250_000
_ROW_WEIGHT = 400

_CELL_KEYS = ["cell", "connected"]


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group similar documents into connected components.

    Texts are split on ASCII whitespace, with A to Z lower-cased, and are never truncated. Each input row produces one
    output row, including duplicates and rows that share an id with another text. Null, empty and whitespace-only
    texts match nothing. Rows with a null id are matched like any other. Empty input produces no rows.

    Returns:
        ``doc_id``, ``n_shingles``, and ``component_id``: the smallest id in the group, null only if all ids are null.
    """
    clustered_texts = materialize_with_cleanup(lambda: _cluster_texts(docs, similarity))
    hashed_docs = docs.select("doc_id", _text_digest().alias("digest"))
    return salted_join(
        hashed_docs, clustered_texts, ["digest"], ["doc_id"], "inner"
    ).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from ``find_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. Ties are broken by text digest, then arbitrarily among duplicate rows.
    """
    clustered_texts = materialize_with_cleanup(lambda: _cluster_texts(docs, similarity))
    hashed_docs = docs.select(struct("*").alias("row"), _text_digest().alias("digest"))
    candidates, unique_docs = prefilter_by_key(
        hashed_docs,
        clustered_texts.filter((col(GROUP_ROWS) > 1) | ~col("is_kept")),
        "digest",
    )
    canonical_keys = clustered_texts.filter("is_kept").select(
        document_key("digest", "first_id").alias("key")
    )
    keyed_candidates = candidates.select(
        "row", document_key("digest", "row.doc_id").alias("key")
    )
    return (
        keyed_candidates.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
        .union(unique_docs.select("row.*"))
    )


def _text_digest() -> Column:
    """Hash the text, falling back to ``doc_id`` so that texts without words are not treated as duplicates."""
    has_words = null_to_empty("text").rlike(r"\S")
    return digest(
        when(has_words, concat(lit("text "), "text")).otherwise(
            col("doc_id").cast("string")
        )
    )


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text with its ``component_id``. ``is_kept`` marks each group's canonical text."""
    nodes = materialize(_build_nodes(docs, similarity))
    edges = materialize_with_cleanup(lambda: _build_edges(docs, nodes, similarity))
    components = connected_components(edges).toDF("node", "component")

    rank = struct(isnull("first_id").alias("unnamed"), "first_id", "digest")
    members = materialize(
        nodes.select("node", rank.alias("rank")).join(components, "node")
    )
    canonical_by_node = salted_join(
        members,
        summarise(members, ["component"], keeper=F.min("rank")),
        ["component"],
        ["node"],
    )
    canonical = coalesce("keeper", rank)
    return nodes.join(canonical_by_node, "node", "left").select(
        "digest",
        GROUP_ROWS,
        "first_id",
        "n_shingles",
        canonical["first_id"].alias("component_id"),
        (canonical["digest"] == col("digest")).alias("is_kept"),
    )


def _build_nodes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            flat_signatures = compute_signatures(
                shingle_sets, similarity.coordinates
            ).ravel()
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column(
                    "signature",
                    to_list_array(
                        flat_signatures,
                        np.arange(len(shingle_sets) + 1) * similarity.coordinates,
                    ),
                )
            )

    hashed_docs = docs.select(
        col("doc_id").cast("bigint"), _text_digest().alias("digest"), "text"
    )
    signatures = hashed_docs.mapInArrow(
        add_signatures,
        "doc_id bigint, digest binary, n_shingles bigint, signature array<bigint>",
    )
    aggregations = {
        "first_id": F.min("doc_id"),
        "n_shingles": first("n_shingles"),
        "signature": first("signature"),
    }
    return summarise(signatures, ["digest"], **aggregations).withColumn(
        "node", monotonically_increasing_id()
    )


def _build_edges(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    min_prefix_collisions = min(PREFIX_COLLISIONS, similarity.min_collisions)
    postings = materialize(
        _build_prefix_postings(nodes, similarity.min_collisions, min_prefix_collisions)
    )
    groups = materialize(_find_candidate_groups(postings, min_prefix_collisions))
    texts = materialize(_join_node_texts(docs, nodes, groups))
    groups = materialize(_prune_candidates(groups, texts, similarity))

    # Assign each node to the cell of its most frequent group head, so that duplicates end up in the same cell.
    cells = groups.groupBy("node", "weight", "rank").agg(
        mode("head", deterministic=True)["node"].alias("cell")
    )
    cells, edge_dfs = _split_large_cells(
        materialize(cells.withColumn("connected", lit(False))), texts, similarity
    )
    return union_by_name(
        [
            *edge_dfs,
            _compare(
                cells,
                materialize(_assign_probe_cells(groups, cells)),
                texts,
                similarity,
            ),
        ]
    )


def _build_prefix_postings(
    nodes: DataFrame, min_collisions: int, min_prefix_collisions: int
) -> DataFrame:
    """Build each node's prefix postings, keeping only posting lists with more than one entry.

    Nodes with longer posting lists get a lower ``rank``, so the lowest in a duplicate group is the most representative.
    """
    postings = (
        nodes.filter("n_shingles > 0")
        .select("node", posexplode("signature").alias("coordinate", "value"))
        .select("node", xxhash64("coordinate", "value").alias("list"))
    )
    # Singleton lists sort first in any prefix and contain no collisions, so only the longer lists are needed.
    list_lengths = materialize(
        summarise(postings, ["list"]).filter(col(GROUP_ROWS) > 1)
    )
    candidate_postings = prefilter_by_key(postings, list_lengths, "list").candidates
    shared_postings = salted_join(
        candidate_postings,
        list_lengths.withColumn("length", col(GROUP_ROWS)),
        ["list"],
        ["node"],
        "inner",
    )
    log_length_sum = aggregate(
        "lists.length", lit(0.0), lambda acc, length: acc + log(length)
    )
    prefixes = materialize(
        shared_postings.groupBy("node")
        .agg(sort_array(collect_list(struct("length", "list"))).alias("lists"))
        .filter(size("lists") >= min_collisions)
        .join(nodes.select("node", "n_shingles"), "node")
        .withColumn("rank", struct((-log_length_sum).alias("solitude"), "node"))
        .withColumn(
            "list",
            explode(
                F.slice(
                    "lists.list",
                    1,
                    size("lists") - min_collisions + min_prefix_collisions,
                )
            ),
        )
        .drop("lists")
    )
    list_stats = summarise(
        prefixes, ["list"], head=F.min("rank"), fewest_shingles=F.min("n_shingles")
    )
    list_stats = list_stats.filter(col(GROUP_ROWS) > 1).withColumn(
        "is_long", col(GROUP_ROWS) > SHORT_POSTING_LIST_LIMIT
    )
    return salted_join(prefixes, list_stats, ["list"], ["node"], "inner")


def _find_candidate_groups(
    postings: DataFrame, min_prefix_collisions: int
) -> DataFrame:
    """Return node groups that cover every pair above the threshold: long posting lists, and pairs from short ones."""
    member = struct("rank", "node", "n_shingles")
    pairs = (
        postings.filter("NOT is_long")
        .groupBy("list")
        .agg(sort_array(collect_list(member)).alias("members"))
        .select("members", posexplode("members").alias("place", "second"))
        .select(explode(F.slice("members", 1, col("place"))).alias("first"), "second")
        .groupBy("first", "second")
        .count()
        .filter(col("count") >= min_prefix_collisions)
        .select(
            xxhash64("first.node", "second.node").alias("list"),
            col("first.rank").alias("head"),
            lit(False).alias("is_long"),
            inline(array("first", "second")),
        )
    )
    return union_by_name([postings.filter("is_long"), pairs]).withColumn(
        "weight", col("n_shingles") + _ROW_WEIGHT
    )


def _join_node_texts(docs: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row with the text of each node in ``groups``.

    The texts are shuffled only once, and duplicate rows are combined before that shuffle.
    """
    candidate_nodes = materialize(
        groups.groupBy("node")
        .agg(F.max("is_long").alias("in_long_list"))
        .join(prefilter_by_key(nodes, groups, "node").candidates, "node")
        .withColumnRenamed("first_id", "doc_id")
        .select(
            "node",
            "in_long_list",
            "signature",
            "doc_id",
            document_key("digest").alias("key"),
        )
    )
    candidate_docs = prefilter_by_key(
        docs.select(col("doc_id").cast("bigint"), "text"), candidate_nodes, "doc_id"
    ).candidates
    keyed_docs = candidate_docs.select(
        document_key(_text_digest()).alias("key"), "text"
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(candidate_nodes, "key")
        .drop("key", "doc_id")
    )


def _prune_candidates(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove a node from a long posting list if too many of its shingles are unique among the texts in long lists.

    Pages dominated by the same passage fill long lists without being duplicates. This exact upper bound on their
    similarity avoids comparing them.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, 1 << 22):
            shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            shingles, first_indices, counts = np.unique(
                np.concatenate(shingle_sets), return_index=True, return_counts=True
            )
            row_indices = (
                np.searchsorted(
                    lengths_to_offsets(
                        [len(shingle_set) for shingle_set in shingle_sets]
                    ),
                    first_indices,
                    side="right",
                )
                - 1
            )
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "node": batch["node"].take(row_indices),
                    "n": counts,
                }
            )

    unique_shingle_counts = (
        texts.filter("in_long_list")
        .select("node", "text")
        .mapInArrow(count_shingles, "shingle bigint, node bigint, n bigint")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"), F.min("node").alias("node"))
        .filter("n = 1")
        .groupBy("node")
        .agg(count("*").alias("n_own"))
    )
    max_intersection = col("n_shingles") - coalesce("n_own", lit(0))
    min_union = (
        col("n_shingles")
        + greatest("fewest_shingles", max_intersection)
        - max_intersection
    )
    can_match = ~col("is_long") | (
        100 * max_intersection >= similarity.percent * min_union
    )
    return (
        groups.join(unique_shingle_counts, "node", "left")
        .filter(can_match)
        .select("list", "node", "weight", "rank", "head")
    )


def _split_large_cells(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, list[DataFrame]]:
    """Move the nodes that match a large cell's most representative member into a ``connected`` cell.

    Repeats until no large unconnected cells remain or an iteration matches fewer than 10% of their members.
    """
    edge_dfs: list[DataFrame] = []
    representative = F.min(struct("rank", "node", "weight"))
    while True:
        cell_sizes = summarise(
            cells.filter("NOT connected"),
            _CELL_KEYS,
            total=F.sum("weight"),
            typical=representative,
        )
        large_cells = cell_sizes.filter(
            (col("total") > BLOCK_WEIGHT) & (col(GROUP_ROWS) > SHORT_POSTING_LIST_LIMIT)
        )
        (n_members,) = large_cells.agg(F.sum(GROUP_ROWS)).first()
        if not n_members:
            return cells, edge_dfs
        edge_dfs.append(
            _compare(
                cells,
                large_cells.select(*_CELL_KEYS, "typical.node", "typical.weight"),
                texts,
                similarity,
            )
        )
        reassignments = (
            edge_dfs[-1]
            .select(explode(array("a", "b")).alias("node"), col("a").alias("centre"))
            .distinct()
        )
        updated_columns = {
            "cell": coalesce("centre", "cell"),
            "connected": col("connected") | isnotnull("centre"),
        }
        cells = materialize(
            cells.join(reassignments, "node", "left")
            .withColumns(updated_columns)
            .drop("centre")
        )
        if edge_dfs[-1].count() * 10 < n_members:
            return cells, edge_dfs


def _assign_probe_cells(groups: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the cells each node probes: its own unless already connected, and any larger cells in its groups."""
    cell_sizes = summarise(cells, _CELL_KEYS, total=F.sum("weight"))
    node_cells = salted_join(cells, cell_sizes, _CELL_KEYS, ["node"]).select(
        "node", struct("total", *_CELL_KEYS).alias("home")
    )
    members = materialize(
        groups.select("list", "node", "weight").join(node_cells, "node")
    )
    group_cells = members.select("list", col("home").alias("host")).distinct()
    probes = salted_join(
        members,
        summarise(members, ["list"]),
        ["list"],
        ["node"],
        "inner",
        lambda summary: summary.join(group_cells, "list"),
    )
    return (
        probes.filter("host > home OR (host = home AND NOT home.connected)")
        .select("host.cell", "host.connected", "node", "weight")
        .distinct()
    )


def _compare(
    cells: DataFrame, guests: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges from probe nodes ``a`` in ``guests`` to matching members ``b`` of the cells they probe.

    The cell members form the build side. Each comparison processes one build block and one probe block.
    """
    build_rows = cells.select(*guests.columns, lit(True).alias("is_host"))
    all_rows = build_rows.union(guests.withColumn("is_host", lit(False)))
    is_build_side = col("is_host")

    def count_blocks(side_filter: Column) -> Column:
        return least(
            ceil(F.sum(when(side_filter, col("weight"))) / BLOCK_WEIGHT),
            count_if(side_filter),
        )

    block_counts = summarise(
        all_rows,
        _CELL_KEYS,
        host_blocks=count_blocks(is_build_side),
        guest_blocks=count_blocks(~is_build_side),
    )
    n_side_blocks = when(is_build_side, col("host_blocks")).otherwise(
        col("guest_blocks")
    )
    block_id = pmod(xxhash64("node"), n_side_blocks)
    other_block_id = col("other")
    replicated_rows = (
        salted_join(
            all_rows,
            block_counts,
            _CELL_KEYS,
            ["node"],
            "inner",
            lambda summary: summary.filter("guest_blocks > 0"),
        )
        .join(texts, "node")
        .withColumn(
            "other",
            explode(
                sequence(lit(0), expr("host_blocks + guest_blocks") - n_side_blocks - 1)
            ),
        )
        .select(
            *_CELL_KEYS,
            when(is_build_side, block_id).otherwise(other_block_id).alias("host_block"),
            when(is_build_side, other_block_id)
            .otherwise(block_id)
            .alias("guest_block"),
            when(is_build_side & col("connected"), col("cell"))
            .otherwise(col("node"))
            .alias("label"),
            *["node", "is_host", "signature", "text"],
        )
    )
    # Blocks are small but expensive to process, so spread them over a fixed number of partitions.
    n_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_keys = [*_CELL_KEYS, "host_block", "guest_block"]
    min_collisions = similarity.min_collisions
    return materialize(
        replicated_rows.repartition(n_partitions, *partition_keys)
        .groupBy(*partition_keys)
        .applyInArrow(
            lambda block: find_spanning_edges(block, similarity, min_collisions),
            "a bigint, b bigint",
        )
    )
