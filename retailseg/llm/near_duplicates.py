"""Near-duplicate texts by weighted minwise hashing with darts.

Every shingle owns regions of a board, one for each unit of its weight. Darts
hit the regions at places and times that depend on the shingle alone. Each
dart belongs to one coordinate, and a text keeps the earliest dart for each
coordinate. Two texts then agree in a coordinate with a probability equal to
their weighted Jaccard similarity. Only about k log k darts per text are
needed, however many shingles it has. Groups of coordinates form join keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailseg.llm.common import U64, find_words, mix, store, text_chunks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 6
COORDINATES = BANDS * ROWS
DARTS = math.ceil(COORDINATES * math.log(COORDINATES) + 2 * COORDINATES)
# Estimates this far from the threshold are taken as they are; others are checked on the shingles.
SURE, POSSIBLE = 0.88, 0.68
# Share of regions with at most 0, 1, 2, ... darts when one is expected.
DART_COUNTS = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
UNSET = np.iinfo(np.uint64).max
SHINGLE_BITS = 40
# Texts compared at once, and the texts and shingles that one task holds.
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 1_000_000
TASK_TEXTS, TASK_SHINGLES = 20_000, 8_000_000
# Keys of 8 bytes that are broadcast at most.
BROADCAST_KEYS = 8_000_000


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of the texts of a chunk: text, 40-bit hash and count.

    A text of fewer words than a shingle is one shingle; without words it has none.
    """
    words = find_words(data, offsets)
    n = np.bincount(words.text, minlength=len(offsets) - 1)
    first = np.cumsum(n) - n
    size = np.minimum(n, SHINGLE_WORDS)
    place = np.arange(len(words.hash)) - first[words.text]
    starts = np.flatnonzero(place <= (n - size)[words.text])
    text = words.text[starts]
    value = size[text].astype(np.uint64)
    for step in range(SHINGLE_WORDS):
        inside = step < size[text]
        value[inside] = mix(value[inside] * U64(31) + words.hash[starts[inside] + step])
    key = (text.astype(np.uint64) << U64(SHINGLE_BITS)) | (value >> U64(64 - SHINGLE_BITS))
    key, count = np.unique(key, return_counts=True)
    return (key >> U64(SHINGLE_BITS)).astype(np.int64), key & U64((1 << SHINGLE_BITS) - 1), count


def dart_signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """Signatures (texts x coordinates, 16-bit) of sets of hashed elements with whole-number weights."""
    layer = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    text = np.repeat(text, weight)
    element = mix(np.repeat(element, weight) + layer.astype(np.uint64) * U64(0xA24BAED4963EE407))
    total = np.maximum(np.bincount(text, minlength=texts), 1)
    best = np.full(texts * COORDINATES, UNSET)
    since, until = np.zeros(texts, dtype=np.int64), np.ceil(DARTS / total).astype(np.int64)
    latest = np.maximum(DARTS / total, 1e-300)
    while len(text):
        rounds = (until - since)[text]
        region = np.repeat(np.arange(len(text)), rounds)
        time = np.arange(len(region)) - np.repeat(np.cumsum(rounds) - rounds, rounds) + since[text[region]]
        seed = mix(element[region] + time.astype(np.uint64) * U64(0x9FB21C651E98DF25))
        darts = np.searchsorted(DART_COUNTS, (seed >> U64(11)) / 2.0**53)
        hit = np.repeat(np.arange(len(region)), darts)
        nth = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(seed[hit] + (nth + 1).astype(np.uint64) * U64(0xD1B54A32D192ED03))
        when = (time[hit].astype(np.uint64) << U64(32)) | (dart >> U64(32))
        of = text[region[hit]]
        early = when / 2.0**32 < latest[of]
        slot = of[early] * COORDINATES + ((dart[early] & U64(0xFFFFFFFF)) % U64(COORDINATES)).astype(np.int64)
        np.minimum.at(best, slot, when[early])
        # Texts with an empty coordinate get more time; what came earlier stays the earliest.
        short = (best.reshape(texts, COORDINATES) == UNSET).any(1)
        keep = short[text]
        text, element = text[keep], element[keep]
        since, until, latest = np.where(latest < 1, 0, until), until * 2, latest * 2
    return (mix(best) >> U64(48)).astype(np.uint16).reshape(texts, COORDINATES)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            n = len(offsets) - 1
            row += n
            text, element, _ = shingles(data, offsets)
            signature = dart_signatures(text, element, np.ones(len(text), dtype=np.int64), n)
            bounds = np.searchsorted(text, np.arange(n + 1))
            sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(element + U64(1)), dtype=np.uint64)])
            copy = mix(sums[bounds[1:]] - sums[bounds[:-1]])
            element = element.astype("<u8")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row - n, row)),
                    batch.column(0).slice(first, n),
                    pa.array(np.diff(bounds)),
                    pa.array(copy.view(np.int64)),
                    pa.array([s.tobytes() for s in signature], pa.binary()),
                    pa.array([_pack(element[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                ],
                ["row", "key", "n", "copy", "signature", "shingles"],
            )


def _pack(values: np.ndarray) -> bytes:
    """Sorted 40-bit integers in five bytes each."""
    return values.view(np.uint8).reshape(-1, 8)[:, : SHINGLE_BITS // 8].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    width = SHINGLE_BITS // 8
    values = np.zeros((len(packed) // width, 8), dtype=np.uint8)
    values[:, :width] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, width)
    return values.view("<u8").ravel()


def _jaccard(a: bytes, b: bytes) -> float:
    """Exact similarity of two packed sets."""
    a, b = _unpack(a), _unpack(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / max(1, len(a) + len(b) - both)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signature = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype=np.uint16).reshape(-1, BANDS, ROWS)
        value = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
        for row in range(ROWS):
            value = mix(value * U64(31) + signature[:, :, row])
        row = pa.array(np.repeat(np.arange(batch.num_rows), BANDS))
        columns = [pa.array(value.ravel().view(np.int64)), batch.column(0).take(row), batch.column(1).take(row)]
        yield pa.RecordBatch.from_arrays(columns, ["band", "key", "n"])


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, COORDINATES) for c in (2, 3))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array((a == b).mean(1))], ["a", "b", "similarity"])


def _agreeing(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose signatures leave no doubt that the texts are similar."""
    signature = texts.select("key", "signature")
    both = pairs.join(signature.toDF("a", "sa"), "a").join(signature.toDF("b", "sb"), "b").select("a", "b", "sa", "sb")
    return both.mapInArrow(_agreement, "a long, b long, similarity double").where(F.col("similarity") >= SURE)


def _link_blocks(table: pa.Table) -> pa.Table:
    """Links that join different classes within the blocks of one task, one for each two classes joined."""
    table = table.combine_chunks()
    keys, packed = table.column("key"), table.column("shingles")
    signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint16).reshape(-1, COORDINATES)
    labels = table.column("class").combine_chunks().dictionary_encode().indices.to_numpy()
    blocks = table.column("block").to_numpy()
    order = np.argsort(blocks, kind="stable")
    links = []
    for rows in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
        label, signature = labels[rows], signatures[rows]
        values, counts = np.unique(label, return_counts=True)
        # Of two texts in different classes, at least one is outside the largest class.
        for i in np.flatnonzero(label != values[counts.argmax()]):
            others = np.flatnonzero(label != label[i])
            alike = (signature[others] == signature[i]).mean(1)
            for at in np.argsort(-alike)[: np.count_nonzero(alike >= POSSIBLE)]:
                j = others[at]
                if label[j] == label[i]:
                    continue
                if alike[at] >= SURE or _jaccard(packed[rows[i]].as_py(), packed[rows[j]].as_py()) >= SIMILARITY:
                    links.append((rows[i], rows[j]))
                    label[label == label[j]] = label[i]
    a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
    return pa.Table.from_arrays([keys.take(pa.array(a)), keys.take(pa.array(b))], ["a", "b"])


def _links_between_classes(bands: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between texts of different classes that share a band.

    Bands whose texts are all in one class are done. The texts of the others
    are dealt into blocks, and each two blocks of a band are compared in one
    place, which returns no more links than it has texts.
    """
    named = bands.join(classes, "key", "left").select("band", "key", "n", F.coalesce("class", "key").alias("class"))
    size = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES)
    mixed = named.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.ceil(size).alias("blocks"))
    mixed = mixed.where("low != high").select("band", "blocks")
    own = F.pmod(F.xxhash64("key"), F.col("blocks"))
    block = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other"))
    dealt = named.join(mixed, "band").withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = store(dealt.select("key", "n", "class", block.alias("block")), "blocks")
    total = dealt.agg(F.count("*").alias("texts"), F.sum("n").alias("shingles")).first()
    # Only the texts to compare are moved, wherever a list of their keys can go to every task.
    needed = dealt.select("key").distinct()
    if total["texts"] <= BROADCAST_KEYS:
        needed = F.broadcast(needed)
    texts = texts.join(needed, "key", "left_semi")
    tasks = 1 + total["texts"] // TASK_TEXTS + (total["shingles"] or 0) // TASK_SHINGLES
    return (
        dealt.drop("n")
        .join(texts.select("key", "signature", "shingles"), "key")
        .groupBy(F.pmod("block", F.lit(tasks)))
        .applyInArrow(_link_blocks, "a long, b long")
    )


def connected(links: DataFrame) -> DataFrame:
    """The smallest key reachable from each linked key: one row (key, class) per key.

    Keys take over the smallest class among their neighbours, then the class of
    their class, until nothing changes; the number of steps grows with the
    logarithm of the longest chain.
    """
    links = store(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    classes = store(links.groupBy(F.col("a").alias("key")).agg(F.least("key", F.min("b")).alias("class")), "classes")
    while True:
        near = links.join(classes, links.b == classes.key).groupBy("a").agg(F.min("class").alias("near"))
        lower = classes.join(near, classes.key == near.a).select("key", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        above = classes.select(F.col("key").alias("class"), F.col("class").alias("top"))
        new = store(lower.join(above, "class").select("key", "old", F.least("class", "top").alias("class")), "classes")
        classes = new.select("key", "class")
        if new.where("class != old").isEmpty():
            return classes


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Class of near-duplicate texts for every row: the key column, `class` and `is_first`.

    Texts belong together when the sets of their five-word shingles have a
    Jaccard similarity of 0.8 or more, directly or through others. A class is
    named by its smallest key, whose row has `is_first` true. Texts are compared
    as written, apart from white space. A text without words is alone, as is a
    row with a null key. Rows that repeat a key are classed by their own texts;
    where these differ, classes of the same name can each have a first row. An
    empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    columns = f"key {kind}, n long, copy long, signature binary, shingles binary"
    sketches = store(rows.mapInArrow(_sketch, f"row long, {columns}"), "sketches")

    # Texts with the same set of shingles are one text from here on.
    usable = sketches.where("n > 0 and key is not null")
    copies = usable.groupBy("copy").agg(F.min(F.struct("key", "row")).alias("first"))
    chosen = store(copies.select("copy", "first.*"), "chosen")
    # Texts go by their row until the end, so that signatures and shingles are shuffled by nothing else.
    texts = sketches.select(F.col("row").alias("key"), "n", "signature", "shingles")

    # Within a band, all texts are first compared with two of them, which settles most bands.
    bands = texts.select("key", "n", "signature").join(chosen.select(F.col("row").alias("key")), "key", "left_semi")
    # Dealt out once, for finding and for keeping the bands that several texts share; most have one text.
    bands = bands.mapInArrow(_bands, "band long, key long, n long").repartition("band")
    order = F.struct(F.xxhash64("band", "key").alias("order"), "key")
    hubs = bands.groupBy("band").agg(F.min(order).alias("low"), F.max(order).alias("high")).where("low.key != high.key")
    bands = store(bands.join(hubs, "band").select("band", "key", "n", F.array("low.key", "high.key").alias("hubs")), "bands")
    pairs = (
        bands.select("key", F.explode("hubs").alias("hub"))
        .where("key != hub")
        .select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b"))
        .distinct()
    )
    classes = connected(_agreeing(pairs, texts))
    more = store(_links_between_classes(bands, classes, texts), "more_links")
    if not more.isEmpty():
        classes = connected(more.union(classes.select("key", "class").where("key != class")))

    # Classes are named by their smallest key, and its row is first.
    named = chosen.join(classes.withColumnRenamed("key", "row"), "row", "left").withColumn("class", F.coalesce("class", "row"))
    tops = named.groupBy("class").agg(F.min(F.struct("key", "row")).alias("top"))
    named = named.join(tops, "class").select("copy", F.col("top.key").alias("class"), F.col("top.row").alias("first_row"))
    compared = usable.select("key", "row", "copy").join(named, "copy")
    compared = compared.select("key", "class", (F.col("row") == F.col("first_row")).alias("is_first"))
    alone = sketches.where("n = 0 or key is null").select("key", F.col("key").alias("class"), F.lit(True).alias("is_first"))
    return compared.union(alone).withColumnRenamed("key", key)
