"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are linked up front, and only one representative proceeds.
2. Documents that share a band of their MinHash signatures are candidates. All buckets with the same
   minimum document id (the pivot) are merged into one neighbourhood, so a cluster of
   near-duplicates is processed once rather than once per band.
3. Each neighbourhood is partitioned into tiles of bounded size. Within a tile, signatures are
   compared in batches and unlikely pairs are pruned. Full shingle sets are fetched and compared
   only for the remaining pairs, and each task emits only a spanning forest of the verified links.
4. Small neighbourhoods fit in one tile. Large ones are first checked in small tiles that each
   include the pivot, which connects a dense cluster in linear time. Documents with too many unique
   shingles to match any other are then excluded, which handles buckets skewed by a shared passage
   in linear time too. The remaining tiles cover every pair with a member outside the largest
   component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    every,
    explode,
    expr,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lakewright.llm import arrays, minhash
from lakewright.llm.frames import (
    heavy_step,
    unique_column_name,
    with_struct_fields,
    join_results,
)
from lakewright.llm.minhash import MinHashConfig
from lakewright.llm.workers import (
    pack_by_bucket,
    apply_per_bucket,
    rebatch,
    make_arrow_udf,
)
from lakewright.operators.components import connected_components
from lakewright.operators.lookups import join_dimension
from lakewright.operators.skew import with_group_min
from lakewright.scratch import materialize
from lakewright.sqltext import col

# A document uses one tile slot ("place") per this many shingles, which bounds a tile's memory.
SHINGLES_PER_PLACE = 2048
FIRST_TILES_PER_BLOCK = 8
SET_BYTES_PER_BUCKET = 8 << 20

_SEVERAL_OWNERS = 0
_TILE = ("pivot", "low_block", "high_block")
_SURVIVORS = """pivot long, low_block long, high_block long, doc_id long, group long,
    rivals array<long>"""


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_documents: int = 256,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept``.

    Two documents are linked if the exact Jaccard similarity of their shingle sets is at or above
    the threshold. The document with the lowest id in each component is kept.

    A text that is null or has no words has no shingles and no links. A row with a null id has no
    links, gets a null component and is kept. Rows with the same id are treated as one document:
    links from all of their texts apply, and they share a component.

    Args:
        block_documents: Approximate number of documents per block. A task compares two blocks at
            a time. Does not affect the result.
    """
    groups = _find_duplicate_groups(docs, config, doc_id, text, block_documents)

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "n_shingles": result["n_shingles"],
            "component_id": result["group"],
            "kept": result["group"].eqNullSafe(result["doc_id"]),
        }

    return join_results(docs, groups, _keys(doc_id, text), build_output_columns)


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_documents: int = 256,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with only the input columns.

    Rows with the same non-null id and text are also deduplicated, unless the text has no words.
    """
    groups = _find_duplicate_groups(docs, config, doc_id, text, block_documents)
    canonical = groups.filter("group <=> doc_id")
    is_repeated = expr("copies > 1 AND n_shingles > 0 AND doc_id IS NOT NULL")
    flag_col = unique_column_name(docs, "_stays")

    def filter_docs(subset: DataFrame) -> DataFrame:
        joined = join_results(
            docs, subset, _keys(doc_id, text), lambda r: {flag_col: r.isNotNull()}
        )
        return joined.filter(flag_col).drop(flag_col)

    unique = filter_docs(canonical.filter(~is_repeated))
    if canonical.filter(is_repeated).isEmpty():
        return unique
    return unique.union(
        filter_docs(canonical.filter(is_repeated)).dropDuplicates([doc_id, text])
    )


def _keys(doc_id: str, text: str) -> dict[str, Column]:
    return {"doc_id": col(doc_id).cast("long"), "version": xxhash64(col(text))}


def _find_duplicate_groups(
    docs: DataFrame, config: MinHashConfig, doc_id: str, text: str, block_documents: int
) -> DataFrame:
    """Return ``n_shingles``, ``copies`` (row count) and ``group`` per distinct id and text."""
    spark = docs.sparkSession
    keys = _keys(doc_id, text)
    rows = docs.select(
        *(key.alias(name) for name, key in keys.items()), col(text).alias("text")
    )
    sketch_udf = make_arrow_udf(
        spark, partial(minhash.sketch, config), minhash.SKETCH_SCHEMA
    )
    with heavy_step(spark) as step:
        sketches = materialize(
            with_struct_fields(rows, sketch_udf("text")).drop("text")
        )
        eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        eligible = materialize(
            with_group_min(eligible, "fingerprint", "doc_id", "original")
        )
        components = _cluster_documents(rows, eligible, config, block_documents)
        counts = sketches.groupBy(*keys, "n_shingles").agg(count("*").alias("copies"))
        return step.keep(materialize(_with_group(counts, components)))


def _cluster_documents(
    rows: DataFrame, sketches: DataFrame, config: MinHashConfig, block_documents: int
) -> DataFrame:
    """Map each linked ``node`` to its ``component``, omitting each component's minimum node."""
    members = materialize(
        _group_candidates_by_pivot(sketches.filter("doc_id = original"))
    )
    shingle_sets = _build_shingle_sets(rows, members, config)
    num_blocks = ceil(
        F.sum("places") / max(block_documents // FIRST_TILES_PER_BLOCK, 1)
    )
    sizes = materialize(members.groupBy("pivot").agg(num_blocks.alias("blocks")))
    links = _compare_tiles(config, shingle_sets, _build_pivot_tiles(members, sizes))
    components = _find_components(links.union(sketches.select("doc_id", "original")))
    if sizes.filter("blocks > 1").isEmpty():
        return components

    skewed = join_dimension(members, sizes.filter("blocks > 1"), ["pivot"], "left_semi")
    unmatchable = _find_unmatchable_ids(
        shingle_sets.join(skewed, "doc_id", "left_semi"), config
    )
    skewed = materialize(
        _with_group(skewed.join(unmatchable, "doc_id", "left_anti"), components)
    )
    tiles = _tiles_across_groups(skewed, block_documents)
    links = materialize(_compare_tiles(config, shingle_sets, tiles))
    return components if links.isEmpty() else _find_components(components.union(links))


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links, "node", "component")


def _with_group(rows: DataFrame, components: DataFrame) -> DataFrame:
    groups = components.selectExpr("node AS doc_id", "component AS group")
    return rows.join(groups, "doc_id", "left").withColumn(
        "group", coalesce("group", "doc_id")
    )


def _group_candidates_by_pivot(sketches: DataFrame) -> DataFrame:
    """Return one row per pivot and document, with a bitmask of bands where they share a bucket."""
    banded = sketches.select("doc_id", posexplode("buckets").alias("band", "bucket"))
    shared_buckets = materialize(
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
        .filter("pivot < last")
        .drop("last")
    )
    num_slots = ceil(F.col("n_shingles") / SHINGLES_PER_PLACE).alias("places")
    return (
        join_dimension(banded, shared_buckets, ["bucket"], "inner")
        .groupBy("pivot", "doc_id")
        .agg(expr("bit_or(shiftleft(1L, band))").alias("bands"))
        .join(sketches.select("doc_id", "signature", num_slots).distinct(), "doc_id")
    )


def _build_shingle_sets(
    rows: DataFrame, members: DataFrame, config: MinHashConfig
) -> DataFrame:
    def encode_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = minhash.shingle_sets(texts, config.shingle_words)
        return pa.array([shingles.tobytes() for shingles in shingle_sets], pa.binary())

    candidate_ids = members.select("doc_id").distinct().hint("shuffle_hash")
    texts = (
        rows.select("doc_id", "text")
        .join(candidate_ids, "doc_id", "left_semi")
        .distinct()
    )
    shingles = make_arrow_udf(rows.sparkSession, encode_shingles, "binary")("text")
    return materialize(texts.select("doc_id", shingles.alias("shingles")))


def _find_unmatchable_ids(shingle_sets: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return ids that share too few shingles with all other sets combined to meet the threshold."""
    shingle_sets = materialize(shingle_sets.withColumn("owner", xxhash64("shingles")))
    num_buckets = (
        shingle_sets.agg(F.sum(length("shingles"))).first()[0] // SET_BYTES_PER_BUCKET
        + 1
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in rebatch(batches, "shingles", SET_BYTES_PER_BUCKET):
            content, offsets = arrays.flatten_bytes(rows["shingles"])
            owner = np.repeat(rows["owner"], np.diff(offsets) // 8)
            shingle, owner = _find_shingle_owners(content.view(np.int64), owner)
            yield pack_by_bucket(shingle % num_buckets, shingle=shingle, owner=owner)

    def count_exclusive(rows: pa.Table) -> pa.Table:
        _, owner = _find_shingle_owners(
            *(arrays.flatten_lists(rows[c])[0] for c in ("shingle", "owner"))
        )
        return pa.table(list(np.unique(owner, return_counts=True)), ["owner", "own"])

    shingles = shingle_sets.mapInArrow(
        partition_shingles, "bucket int, shingle array<long>, owner array<long>"
    )
    counts = apply_per_bucket(
        shingles, num_buckets, count_exclusive, "owner long, own long"
    )
    is_unmatchable = 100 * zeroifnull("own") > (100 - config.percent) * F.col("size")
    return materialize(
        shingle_sets.selectExpr("doc_id", "owner", "length(shingles) DIV 8 AS size")
        .join(counts.groupBy("owner").agg(F.sum("own").alias("own")), "owner", "left")
        .groupBy("doc_id")
        .agg(every(is_unmatchable).alias("is_alone"))
        .filter("is_alone")
    )


def _find_shingle_owners(
    shingle: np.ndarray, owner: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(shingle)
    starts, counts = arrays.runs(arrays.changes(shingle[order]))
    return shingle[order[starts]], np.where(
        counts == 1, owner[order[starts]], _SEVERAL_OWNERS
    )


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("pivot", "doc_id"), F.col(num_blocks_col))


def _build_pivot_tiles(members: DataFrame, sizes: DataFrame) -> DataFrame:
    all_blocks = sequence(lit(0), F.col("blocks") - 1)
    blocks = when(expr("doc_id = pivot"), all_blocks).otherwise(
        array(_assign_block("blocks"))
    )
    return (
        join_dimension(members, sizes, ["pivot"], "inner")
        .withColumn("block", explode(blocks))
        .selectExpr("*", "block AS low_block", "block AS high_block", "doc_id AS group")
    )


def _tiles_across_groups(members: DataFrame, size: int) -> DataFrame:
    """Pair each block outside the largest group (the core) with every block, including itself."""
    groups = members.groupBy("pivot", "group").agg(F.sum("places").alias("places"))
    core = F.max(struct("places", "group"))
    sizes = groups.groupBy("pivot").agg(
        core["group"].alias("core"),
        ceil(core["places"] / size).alias("inner_blocks"),
        ceil((F.sum("places") - core["places"]) / size).alias("outer_blocks"),
    )
    in_core = expr("group = core")
    num_outer = F.col("outer_blocks")
    block = when(in_core, num_outer + _assign_block("inner_blocks")).otherwise(
        _assign_block("outer_blocks")
    )
    num_tiles = when(in_core, num_outer).otherwise(num_outer + F.col("inner_blocks"))
    return (
        join_dimension(
            members, materialize(sizes.filter("outer_blocks > 0")), ["pivot"], "inner"
        )
        .select(
            "*",
            block.alias("block"),
            explode(sequence(lit(0), num_tiles - 1)).alias("other"),
        )
        .selectExpr(
            "*",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
    )


def _compare_tiles(
    config: MinHashConfig, shingle_sets: DataFrame, tiles: DataFrame
) -> DataFrame:
    return (
        tiles.select(*_TILE, "block", "doc_id", "group", "bands", "signature")
        .groupBy(*_TILE)
        .applyInArrow(lambda tile: _prune_tile(config, tile), _SURVIVORS)
        .join(shingle_sets, "doc_id")
        .groupBy(*_TILE)
        .applyInArrow(
            lambda tile: _verify_tile(config, tile), "node long, component long"
        )
    )


def _prune_tile(config: MinHashConfig, tile: pa.Table) -> pa.Table:
    """Return documents in pairs that pass pruning, listing each pair in one side's ``rivals``."""
    block, ids, group, bands = (
        np.asarray(tile[c]) for c in ("block", "doc_id", "group", "bands")
    )
    side = ids if tile["low_block"][0] == tile["high_block"][0] else block
    candidates = (
        (side[:, None] < side)
        & (group[:, None] != group)
        & (bands[:, None] & bands != 0)
    )
    signatures = arrays.flatten_bytes(tile["signature"])[0].reshape(len(tile), -1)
    left, right = minhash.filter_candidate_pairs(
        config, signatures, *np.nonzero(candidates)
    )
    candidate_ids = arrays.list_array(
        ids[right], np.searchsorted(left, np.arange(len(tile) + 1))
    )
    result = tile.select([*_TILE, "doc_id", "group"]).append_column(
        "rivals", candidate_ids
    )
    return result.take(np.union1d(left, right))


def _verify_tile(config: MinHashConfig, tile: pa.Table) -> pa.Table:
    """Verify a tile's candidate pairs and return a spanning forest of the links between groups."""
    tile = tile.sort_by("group")
    group = np.asarray(tile["group"])
    ids, inverse = np.unique(tile["doc_id"], return_inverse=True)
    candidate_ids, offsets = arrays.flatten_lists(tile["rivals"])
    candidates = np.zeros((len(tile), len(ids)), bool)
    candidates[
        np.repeat(np.arange(len(tile)), np.diff(offsets)),
        np.searchsorted(ids, candidate_ids),
    ] = True
    content, offsets = arrays.flatten_bytes(tile["shingles"])
    shingle_sets = content.view(np.uint64), offsets // 8
    adjacency = minhash.verify_candidate_pairs(
        config, *shingle_sets, candidates[:, inverse]
    )
    roots = group[arrays.label_components(adjacency | adjacency.T)]
    return pa.table({"node": group[roots != group], "component": roots[roots != group]})
