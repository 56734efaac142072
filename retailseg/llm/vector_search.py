"""Exact nearest vectors by inner product, as products of matrix tiles.

Vectors are packed into shards, the queries among them into tiles. Each pair
of a tile and a few shards is one small matrix product whose best rows per
query are kept; the partial lists are then merged in a tree. No step holds
more than one tile, one group of shards and a fixed number of short lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailseg.llm.common import store

SHARD_ROWS = 4096
TILE_QUERIES = 4096
SHARDS_PER_GROUP = 8
LISTS_PER_MERGE = 16
PRODUCT_ROWS = 512
NO_LOSS = np.iinfo(np.int64).max

SHARD_SQL = "shard long, dim int, n int, type string, ids binary, vectors binary"
TOP_TYPE = pa.list_(pa.struct([("loss", pa.int64()), ("id", pa.int64())]))


def _pack(scale: int):
    """Turn batches of (id, vector) into shards of whole numbers, sorted by id."""

    def shard(number: int, dim: int, ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(ids, kind="stable")
        kind = "f4" if np.abs(values).max(initial=0) < 2**24 else "f8"
        row = [number, dim, len(ids), kind, ids[order].tobytes(), values[order].astype(kind).tobytes()]
        types = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.binary(), pa.binary()]
        names = [c.split()[0] for c in SHARD_SQL.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: dict[int, list] = {}
        for batch in batches:
            ids, column = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            starts = column.offsets.to_numpy()
            flat = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
            sizes = np.diff(starts)
            for dim in np.unique(sizes):
                rows = np.flatnonzero(sizes == dim)
                values = np.floor(flat[starts[rows][:, None] + np.arange(dim)] * scale)
                waiting.setdefault(int(dim), []).append((ids[rows], values))
                if sum(len(i) for i, _ in waiting[int(dim)]) >= SHARD_ROWS:
                    all_ids, all_values = (np.concatenate(x) for x in zip(*waiting.pop(int(dim)), strict=True))
                    for at in range(0, len(all_ids), SHARD_ROWS):
                        yield shard(number, int(dim), all_ids[at : at + SHARD_ROWS], all_values[at : at + SHARD_ROWS])
                        number += 1
        for dim, parts in waiting.items():
            yield shard(number, dim, *(np.concatenate(x) for x in zip(*parts, strict=True)))
            number += 1

    return pack


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shard's ids, row keys and vectors."""
    ids = np.frombuffer(row["ids"], dtype=np.int64)
    keys = np.int64(row["shard"]) * SHARD_ROWS + np.arange(len(ids))
    return ids, keys, np.frombuffer(row["vectors"], dtype=row["type"]).reshape(len(ids), row["dim"])


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in the fastest type that holds them all."""
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    if reach < 2**24:
        return (queries.astype("f4") @ vectors.astype("f4").T).astype(np.int64)
    if reach < 2**53:
        return (queries.astype("f8") @ vectors.astype("f8").T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query the k smallest (-score, id), unsorted; ids ascend, `own` marks a query's own row."""
    width = scores.shape[1]
    loss = np.where(own, NO_LOSS, -scores)
    if width > k:
        if np.abs(scores).max(initial=0) < 2**62 // width:
            place = np.where(own, NO_LOSS, -scores * width + np.arange(width))
            take = np.argpartition(place, k - 1, axis=1)[:, :k]
        else:
            take = np.argsort(loss, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(loss, take, 1), ids[take]
    return loss, np.broadcast_to(ids, loss.shape)


def top_k(
    vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k best other rows for each row that satisfies the SQL condition `is_query` on the id.

    Components become floor(scale * x). Returns query_id, rank (from 1), the
    found row's id and the score, all whole numbers; ties go to the smaller id.
    Rows with a null id, a null vector or a null or non-finite component take
    no part. Vectors are compared with those of their own length. A repeated id
    counts as several rows, each with its own list. An empty table gives an
    empty result; other columns are ignored.
    """
    spark = vectors.sparkSession
    x = F.col("vector")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    shards = store(rows.where(x.isNotNull() & F.col("id").isNotNull() & ~bad).mapInArrow(_pack(scale), SHARD_SQL), "shards")

    # Number the shards without gaps within their vector length; a row stands for thousands of vectors.
    index = shards.select("dim", "shard", "n")
    total = {r["dim"]: (r["shards"], r["n"]) for r in index.groupBy("dim").agg(F.count("*").alias("shards"), F.sum("n").alias("n")).collect()}
    groups = max([1, *(math.ceil(s / SHARDS_PER_GROUP) for s, _ in total.values())])

    def queries_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, keys, values = _unpack(row)
                data = [v.astype("f8").tobytes() for v in values]
                columns = [pa.array(ids), pa.array(keys), pa.array([row["dim"]] * len(ids), pa.int32()), pa.array(data, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "query", "dim", "vector"])

    queries = shards.mapInArrow(queries_of, "query_id long, query long, dim int, vector binary")
    queries = queries.where(is_query.replace(id, "query_id"))
    tiles = max(1, math.ceil(queries.select("query").count() / TILE_QUERIES))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    left = queries.select("*", F.pmod(F.xxhash64("query"), F.lit(tiles)).cast("int").alias("tile"), everywhere)
    right = shards.select(
        "*",
        F.pmod(F.xxhash64("shard"), F.lit(groups)).cast("int").alias("group"),
        F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"),
    )

    def search(queries: pa.Table, shards: pa.Table) -> pa.Table:
        n = queries.num_rows if shards.num_rows else 0
        if n:
            dim = queries.column("dim")[0].as_py()
            query_keys = queries.column("query").to_numpy()
            matrix = np.frombuffer(b"".join(queries.column("vector").to_pylist()), dtype="f8").reshape(n, dim)
        loss, found = np.full((n, k), NO_LOSS), np.zeros((n, k), dtype=np.int64)
        for i in range(shards.num_rows if n else 0):
            ids, keys, values = _unpack(shards.slice(i, 1).to_pylist()[0])
            for at in range(0, n, PRODUCT_ROWS):
                part = slice(at, at + PRODUCT_ROWS)
                own = query_keys[part, None] == keys
                new = _best(_products(matrix[part], values), ids, own, k)
                both = np.concatenate([loss[part], new[0]], 1), np.concatenate([found[part], new[1]], 1)
                order = np.lexsort((both[1], both[0]), axis=1)[:, :k]
                loss[part], found[part] = (np.take_along_axis(b, order, 1) for b in both)
        real = loss != NO_LOSS
        ends = np.concatenate([[0], np.cumsum(real.sum(1))]).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(loss[real]), pa.array(found[real])], fields=list(TOP_TYPE.value_type))
        group = shards.column("group")[0].as_py() if n else 0
        return pa.Table.from_arrays(
            [
                queries.column("query_id").slice(0, n),
                queries.column("query").slice(0, n),
                pa.array([group] * n, pa.int32()),
                pa.ListArray.from_arrays(pa.array(ends), pairs),
            ],
            ["query_id", "query", "group", "top"],
        )

    keys = ("dim", "tile", "group")
    lists = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "query_id long, query long, group int, top array<struct<loss:long,id:long>>"
    )
    while groups > 1:
        groups = math.ceil(groups / LISTS_PER_MERGE)
        lists = lists.groupBy("query_id", "query", F.floor(F.col("group") / LISTS_PER_MERGE).cast("int").alias("group")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias("top")
        )
    ranked = lists.select("query_id", F.posexplode("top").alias("at", "hit"))
    return ranked.select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(id), (-F.col("hit.loss")).alias("score")
    )
