"""A Jaccard self-join on word n-grams: MinHash LSH, then verification on the full shingle sets.

Documents with identical shingle sets are deduplicated into one node. Nodes that share a band hash
(an LSH bucket) are candidates. Pairs are never materialized as rows, however large a bucket is:

- Each candidate is assigned to one group, keyed by its largest bucket, and groups are split into
  blocks of bounded size. Two blocks that share a bucket form a tile. One task verifies a tile and
  returns a row per linked node, so every pair is evaluated exactly once.
- In a large group, the nodes within half the maximum distance of its centre form a core. Jaccard
  distance is a metric, so core nodes are all linked and need no pairwise comparison.
- When link counts aren't needed, a core only has to be connected. Large groups are then probed
  in linear time, and the resulting connected components, which may span groups, become the cores.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from curbline.llm.batches import limit_arrow_batches
from curbline.llm.corpus import Corpus
from curbline.llm.minhash import Banding, intersection_sizes, shingle_set
from curbline.operators.components import connected_components, find_component_roots
from curbline.operators.lookup import Lookup
from curbline.operators.skew import salted_join
from curbline.session import register_module_by_value, shuffle_partition_count
from curbline.workspace import materialize, store

register_module_by_value(__name__)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
# Approximate limits on nodes and shingles per block; whichever is reached first applies.
BLOCK_NODES = 768
BLOCK_SHINGLES = 2**19
# Groups with more nodes than this get a core. Its centre is estimated from about half as many.
CROWD = 64
# Number of times that probing assigns a group's nodes to random blocks.
PROBE_ROUNDS = 2
# Unless a group has more blocks than this, probing costs more than it saves.
PROBE_BLOCK_THRESHOLD = 4

_MAX_SAMPLED_BYTES = 2**20


def _compute_sketches(
    n_words: int, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(data, n_words) for data in batch["data"].to_pylist()]
        non_empty = [shingles for shingles in sets if len(shingles)]
        yield pa.record_batch(
            {
                "doc_no": batch["doc_no"].filter(
                    [len(shingles) > 0 for shingles in sets]
                ),
                "digest": pa.array(map(xxh3_128_digest, non_empty), pa.binary()),
                "bands": pa.array(map(banding.bands, non_empty), pa.list_(pa.int64())),
            }
        )


def _unpack_shingles(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed or b"", np.uint64) for packed in column.to_pylist()]


def _get_bucket_memberships(nodes: DataFrame) -> DataFrame:
    """Return each node's shared buckets, with their size (``n_rows``) and min node (``home``)."""
    entries = nodes.select("node", explode("bands").alias("bucket"))
    stats = entries.groupBy("bucket").agg(
        count("*").alias("n_rows"), F.min("node").alias("home")
    )
    shared_buckets = materialize(stats.where(col("n_rows") > 1))
    return salted_join(
        entries, shared_buckets.hint("merge"), ["bucket"], key_counts=shared_buckets
    )


def _build_candidates(
    assignments: DataFrame, texts: DataFrame, n_words: int
) -> DataFrame:
    """Add packed ``shingles`` to the candidate nodes, the only ones that need them stored."""

    def pack_shingles(data: pa.Array) -> pa.Array:
        sets = (shingle_set(text, n_words).tobytes() for text in data.to_pylist())
        return pa.array(sets, pa.binary())

    joined = texts.withColumnRenamed("doc_no", "node").join(
        assignments.hint("merge"), "node"
    )
    return joined.withColumn(
        "shingles", arrow_udf(pack_shingles, "binary")("data")
    ).drop("data")


def _centre(sample: pa.Table) -> pa.Table:
    """Compute a group's centre: the shingles present in a majority of its sampled nodes."""
    shingles, counts = np.unique(
        np.concatenate(_unpack_shingles(sample["shingles"])), return_counts=True
    )
    centre = shingles[2 * counts > len(sample)].tobytes()
    return sample.select(["home"]).slice(0, 1).append_column("centre", [[centre]])


def _compute_block_size(candidates: DataFrame) -> float:
    """Return the clamped candidate count per partition, so a large group spreads over all tasks."""
    rows_per_partition = candidates.count() / shuffle_partition_count(
        candidates.sparkSession
    )
    return min(max(rows_per_partition, 2 * CROWD), BLOCK_NODES)


def _with_cores(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each candidate's block ``weight``, ``closeness`` to the centre and ``in_core``."""
    core_cutoff = (1 + threshold) / 2

    def count_shared(sets: pa.Array, centres: pa.Array) -> pa.Array:
        counts = [
            (
                len(np.intersect1d(shingles, centre, assume_unique=True))
                if len(centre)
                else 0
            )
            for shingles, centre in zip(
                _unpack_shingles(sets), _unpack_shingles(centres)
            )
        ]
        return pa.array(counts, pa.int64())

    group_sizes = candidates.groupBy("home").agg(count("*").alias("n_rows"))
    large_groups = Lookup.of(group_sizes.where(col("n_rows") > CROWD))
    members = large_groups.joined_to(
        candidates, ["home"], key_counts=large_groups.table
    )
    is_sampled = pmod(xxhash64("node"), col("n_rows")) < CROWD // 2
    sample = members.where(
        is_sampled & (octet_length("shingles") <= _MAX_SAMPLED_BYTES)
    )
    centres = sample.groupBy("home").applyInArrow(_centre, "home long, centre binary")
    n_shingles = octet_length("shingles") / 8
    block_size = _compute_block_size(candidates)
    joined = Lookup.of(centres).joined_to(
        candidates, ["home"], "left", key_counts=large_groups.table
    )
    n_shared = col("n_shared")
    n_union = n_shingles + coalesce(octet_length("centre") / 8, lit(0)) - n_shared
    intersection_size = arrow_udf(count_shared, "long")("shingles", "centre")
    return joined.withColumn("n_shared", intersection_size).select(
        "node",
        "home",
        "n_copies",
        greatest(n_shingles / BLOCK_SHINGLES, lit(1 / block_size)).alias("weight"),
        (n_shared / n_union).alias("closeness"),
        (n_shared * core_cutoff.denominator >= n_union * core_cutoff.numerator).alias(
            "in_core"
        ),
    )


def _assign_groups(nodes: DataFrame) -> DataFrame:
    """Add each node's ``group`` id (its min node) and the group's block and document counts."""
    nodes = materialize(nodes)
    groups = nodes.groupBy("home", "in_core").agg(
        F.min("node").alias("group"),
        ceil(F.sum(least("weight", lit(1.0)))).alias("n_blocks"),
        F.sum("n_copies").alias("n_documents"),
    )
    return materialize(salted_join(nodes, groups.hint("merge"), ["home", "in_core"]))


def _assign_tiles(memberships: DataFrame, grouped: DataFrame) -> DataFrame:
    """Return the ``tiles`` each node belongs to, with its side (left or right) in each."""
    entries = memberships.select("node", "bucket").join(grouped.hint("merge"), "node")
    groups = entries.select(
        "bucket", struct("group", "n_blocks").alias("other")
    ).distinct()
    own_block = array("group", pmod(xxhash64("node"), col("n_blocks"))).alias("own")
    bucket_sizes = memberships.where(col("node") == col("home")).select(
        "bucket", "n_rows"
    )
    node_blocks = entries.select("node", "bucket", "in_core", own_block)
    joined = salted_join(
        node_blocks, groups.hint("merge"), ["bucket"], key_counts=bucket_sizes
    )
    to_verify = joined.where(~col("in_core") | (col("own")[0] != col("other.group")))

    def build_group_tiles(other_group: Column) -> Column:
        def build_tile_entry(block: Column) -> Column:
            other_block = array(other_group["group"], block)
            tile = concat(least("own", other_block), greatest("own", other_block))
            return struct(
                tile.alias("tile"), (col("own") > other_block).alias("is_right")
            )

        return transform(
            sequence(lit(0).cast("long"), other_group["n_blocks"] - 1), build_tile_entry
        )

    tiles = flatten(transform(collect_set("other"), build_group_tiles))
    return to_verify.groupBy("node", "own").agg(tiles.alias("tiles")).drop("own")


def _verify_tile(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Verify a tile's pairs and return each linked node with its link count and component root.

    The two halves of a tile's key identify its blocks. A block paired with itself has only left
    rows; any other tile with an empty side has no pairs.
    """
    tile = tile.sort_by([("is_right", "ascending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_left = len(nodes) - int(tile["is_right"].to_numpy().sum())
    key = tile["tile"][0].as_py()
    is_self_join = key[: len(key) // 2] == key[len(key) // 2 :]
    if not is_self_join and n_left in (0, len(nodes)):
        return pa.table(dict.fromkeys(("node", "root", "n_links"), nodes[:0]))
    left = slice(0, n_left)
    right = slice(0 if is_self_join else n_left, len(nodes))

    sets = _unpack_shingles(tile["shingles"])
    sizes = np.array([len(shingles) for shingles in sets])
    n_shared = intersection_sizes(sets, left, right).astype(np.int64)
    n_union = sizes[left, None] + sizes[right] - n_shared
    src, dst = np.nonzero(
        n_shared * threshold.denominator >= n_union * threshold.numerator
    )
    dst = dst + right.start
    src, dst = src[src < dst], dst[src < dst]

    n_links = np.zeros(len(sets), np.int64)
    np.add.at(n_links, src, n_copies[dst])
    np.add.at(n_links, dst, n_copies[src])
    roots = nodes[find_component_roots(len(sets), src, dst)]
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _tile_links(seated: DataFrame, threshold: Fraction) -> DataFrame:
    """Shuffle candidates to their ``tiles`` and apply ``_verify_tile`` to each tile."""

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(threshold, tile)

    # Range-partition on a hash to mix large and small tiles and balance row counts across tasks.
    return (
        seated.select("node", "n_copies", "shingles", inline("tiles"))
        .withColumn("lot", xxhash64("tile"))
        .repartitionByRange(shuffle_partition_count(seated.sparkSession), "lot")
        .groupBy("lot", "tile")
        .applyInArrow(verify, "node long, root long, n_links long")
    )


def _build_core_links(grouped: DataFrame) -> DataFrame:
    n_core_links = col("n_documents") - col("n_copies")
    return grouped.where("in_core").select("node", "group", n_core_links)


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.select(lit(0), "root", "node").toDF("scope", "a", "b")
    return connected_components(edges).drop("scope")


def _find_hubs(large_groups: DataFrame, memberships: DataFrame) -> DataFrame:
    """Find each large group's hubs: its most central ``node`` and that of a neighbouring group.

    Near-duplicates of a document can span several groups, only one of which contains the original.
    """
    central_nodes = large_groups.select("home", "n_blocks", "closest", "closest.node")
    entries = central_nodes.join(
        memberships.select("node", "bucket").hint("merge"), "node"
    )
    best_per_bucket = entries.groupBy("bucket").agg(F.max("closest").alias("best"))
    hub_nodes = array_distinct(array(F.max("node"), F.max("best")["node"]))
    grouped = entries.join(best_per_bucket.hint("merge"), "bucket").groupBy(
        "home", "n_blocks"
    )
    return grouped.agg(hub_nodes.alias("both")).withColumn("node", explode("both"))


def _assign_probe_tiles(
    candidates: DataFrame, memberships: DataFrame, large_groups: Lookup
) -> DataFrame:
    """Assign probe ``tiles`` in large groups: a random block per round, and all blocks for hubs."""

    def build_tile_entry(round_no: int, block: Column) -> Column:
        key = array("home", lit(round_no), block)
        return struct(concat(key, key).alias("tile"), lit(False).alias("is_right"))

    random_tiles = [
        build_tile_entry(
            round_no, pmod(xxhash64("node", lit(round_no)), col("n_blocks"))
        )
        for round_no in range(PROBE_ROUNDS)
    ]
    blocks = sequence(lit(0).cast("long"), col("n_blocks") - 1)
    hub_tiles = transform(blocks, lambda block: build_tile_entry(0, block))
    members = large_groups.joined_to(
        candidates, ["home"], key_counts=large_groups.table
    )
    hubs = candidates.drop("home").join(
        _find_hubs(large_groups.table, memberships).hint("merge"), "node"
    )
    columns = ("node", "n_copies", "shingles")
    assigned = members.select(*columns, array(*random_tiles).alias("tiles"))
    return assigned.union(hubs.select(*columns, hub_tiles))


def _expand_cores(
    grouped: DataFrame,
    candidates: DataFrame,
    memberships: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Regroup the nodes so that each core is the largest connected component found by probing.

    Hubs connect the near-duplicates of one original, and random blocks connect high-degree nodes.
    Nodes outside a core are still assigned all their tiles, so connectivity is preserved.
    """
    group_stats = (
        grouped.groupBy("home", "in_core", "n_blocks")
        .agg(
            count("*").alias("n_rows"),
            F.max(struct("closeness", "node")).alias("closest"),
        )
        .groupBy("home")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_rows", "n_blocks")],
            F.max("closest").alias("closest"),
        )
    )
    large_groups = Lookup.of(group_stats.where(col("n_rows") > CROWD))
    if large_groups.table.where(col("n_blocks") > PROBE_BLOCK_THRESHOLD).isEmpty():
        return grouped
    probe_links = _tile_links(
        _assign_probe_tiles(candidates, memberships, large_groups), threshold
    )
    components = _find_components(probe_links.union(_build_core_links(grouped)))
    labelled = materialize(grouped.join(components.hint("merge"), "node", "left"))
    sizes = labelled.dropna(subset="component").groupBy("home", "component").count()
    cores = sizes.groupBy("home").agg(F.max(struct("count", "component")).alias("core"))
    in_core = coalesce(col("component") == col("core.component"), lit(False))
    group_key = when(in_core, col("component")).otherwise(col("home"))
    joined = salted_join(
        labelled, cores.hint("merge"), ["home"], "left", key_counts=large_groups.table
    )
    reassigned = joined.withColumns({"home": group_key, "in_core": in_core})
    return _assign_groups(
        reassigned.select("node", "home", "n_copies", "weight", "in_core")
    )


def _find_similarity_links(
    nodes: DataFrame,
    texts: DataFrame,
    n_words: int,
    threshold: Fraction,
    count_links: bool,
) -> DataFrame:
    """Return rows of a ``node``, a ``root`` it is connected to, and a partial ``n_links`` count.

    The counts are only meaningful when ``count_links`` is true.
    """
    memberships = store(_get_bucket_memberships(nodes))
    group_key = min_by("home", struct(-col("n_rows"), "home")).alias("home")
    assignments = (
        memberships.groupBy("node")
        .agg(group_key)
        .join(nodes.select("node", "n_copies"), "node")
    )
    candidates = store(_build_candidates(assignments, texts, n_words))
    grouped = _assign_groups(_with_cores(candidates, threshold))
    if not count_links:
        grouped = _expand_cores(grouped, candidates, memberships, threshold)
    tiled = candidates.join(_assign_tiles(memberships, grouped).hint("merge"), "node")
    return _tile_links(tiled, threshold).union(_build_core_links(grouped))


def _build_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``digest`` with its ``n_links`` and its cluster's ``first`` document and size."""
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = link_counts.join(_find_components(links).hint("merge"), "node")
    labelled = materialize(
        nodes.join(linked.hint("merge"), "node", "left").select(
            "digest",
            "node",
            "n_copies",
            coalesce("component", "node").alias("component"),
            (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
        )
    )
    clusters = labelled.groupBy("component").agg(
        F.min("node").alias("first"), F.sum("n_copies").alias("class_size")
    )
    clustered = salted_join(labelled, clusters.hint("merge"), ["component"])
    return clustered.drop("node", "n_copies", "component")


def _cluster_documents(
    corpus: Corpus, n_words: int, threshold: float, recall: float, *, count_links: bool
) -> DataFrame:
    """Return each ``doc_no`` that has words, with the columns from ``_build_clusters``."""
    if n_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {n_words}")
    sketch_fn = partial(
        _compute_sketches, n_words, Banding.for_recall(threshold, recall)
    )
    texts = corpus.texts.select("doc_no", col("text").cast("binary").alias("data"))
    limit_arrow_batches(texts.sparkSession)
    sketches = store(
        texts.mapInArrow(sketch_fn, "doc_no long, digest binary, bands array<long>")
    )
    nodes = store(
        sketches.groupBy("digest").agg(
            F.min("doc_no").alias("node"),
            count("*").alias("n_copies"),
            first("bands").alias("bands"),
        )
    )
    exact_threshold = Fraction(threshold).limit_denominator()
    links = store(
        _find_similarity_links(nodes, texts, n_words, exact_threshold, count_links)
    )
    counts = nodes.select("digest", col("n_copies").alias("n_rows"))
    members = sketches.select("doc_no", "digest")
    clusters = _build_clusters(nodes, links).hint("merge")
    return salted_join(members, clusters, ["digest"], key_counts=counts).drop("digest")


def jaccard_join(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. There
    are no false positives, and a pair at the threshold is found with probability ``recall``.

    Every row gets ``n_links``, the number of other documents it is linked to. Connected components
    form clusters: ``class_id`` is the id of the cluster's first document, the only one marked
    ``kept``, and ``class_size`` is the cluster's row count.

    A text with fewer than ``n_words`` words is a single n-gram. Null texts and texts without words
    have no links. Duplicate rows are linked like any other duplicates, and null ids sort last.
    Existing columns with the four output names are overwritten. Empty input yields empty output.
    """
    corpus = Corpus(docs)
    clustered = materialize(
        _cluster_documents(corpus, n_words, threshold, recall, count_links=True)
    )
    is_first = col("doc_no") == col("first")
    cluster_sizes = clustered.where(is_first).select(
        "first", col("class_size").alias("n_rows")
    )
    cluster_ids = corpus.ids.toDF("first", "class_id").hint("merge")
    joined = salted_join(clustered, cluster_ids, ["first"], key_counts=cluster_sizes)
    results = joined.select(
        "doc_no", "class_id", "class_size", "n_links", is_first.alias("kept")
    )
    defaults = {"class_id": col("doc_id"), "class_size": 1, "n_links": 0, "kept": True}
    has_no_words = isnull("kept")
    return corpus.with_results(results).withColumns(
        {
            name: when(has_no_words, value).otherwise(col(name))
            for name, value in defaults.items()
        }
    )


def drop_near_copies(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """Keep only the first document of each ``jaccard_join`` cluster, with its columns unchanged."""
    corpus = Corpus(docs)
    clustered = _cluster_documents(
        corpus, n_words, threshold, recall, count_links=False
    )
    return corpus.without(clustered.where(col("doc_no") != col("first")))
