"""Near duplicates by DartMinHash signatures and banded joining.

Every shingle of five words owns a region as tall as its weight, which is 1 for all
here: classes go by plain Jaccard similarity.  Darts with hashed
heights, ranks and coordinates fall on it; a signature keeps the earliest dart per
coordinate.  Texts that agree in a whole band of coordinates meet in a bucket, and
linked texts form a class.  All members of a bucket are compared with its leader
first, exactly by their shingles.  Where that leaves a bucket in several classes,
texts that share rare shingles are compared block by block, which finds every link
between classes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.llm.grouping import small, with_group_summary
from beatline.llm.text import WORD_BYTES, runs, slices, utf8
from beatline.session import stage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 4  # a pair at 0.8 misses all 20 bands once in 40,000 times

#: Texts that are compared at once where two classes meet.
BLOCK = 512

_LOWER = np.frombuffer(WORD_BYTES, np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` lower-cased words, and the shingles before each row border.

    A text of fewer words is one shingle; a text without words has none.
    ``offsets`` start at 0.
    """
    lower = _LOWER[data]
    starts, ends, before = runs(lower != 0x20, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), before
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(first[-1] + sizes[-1]) - np.repeat(first, sizes)
    letters = lower[place + np.repeat(starts, sizes)].astype(np.uint64) + np.uint64(1)
    words = _mixed(np.add.reduceat(letters * _powers(int(sizes.max()))[place], first))
    per_row = np.diff(before)
    end = np.repeat(before[1:], per_row)
    index, total = np.arange(len(words)), np.zeros(len(words), np.uint64)
    for k in range(width):
        there = index + k < end
        total[there] = total[there] * _BASE + words[index[there] + k]
    valid = (index + width <= end) | (index == np.repeat(before[:-1], per_row))
    return _mixed(total[valid]), np.r_[0, np.cumsum(valid)][before]


def dart_signatures(elements: np.ndarray, before: np.ndarray, coordinates: int, weights: np.ndarray | None = None) -> np.ndarray:
    """The rank of the earliest dart per row and coordinate; two rows agree in one with the probability of their weighted Jaccard similarity.

    Row ``i`` holds the elements ``before[i]`` to ``before[i + 1]``; repeats count once.
    An element's region is cut into strips of height 1, the last one partly
    filled.  Darts reach a strip at random ranks and heights that depend on the
    element alone; those above the weight miss.  About
    ``coordinates * (ln(coordinates) + 2)`` darts fall on a row, whatever its size;
    rows with an empty coordinate throw twice as long.  A row without elements
    keeps infinite ranks.
    """
    n_rows = len(before) - 1
    ranks = np.full((n_rows, coordinates), np.inf)
    row = np.repeat(np.arange(n_rows), np.diff(before))
    if weights is None:
        strip, height = elements, None
    else:
        layers = np.ceil(weights).astype(np.int64)
        level = np.arange(layers.sum()) - np.repeat(np.cumsum(layers) - layers, layers)
        strip, row, height = _mixed(np.repeat(elements, layers) + level.astype(np.uint64) * _BASE), np.repeat(row, layers), np.repeat(weights, layers) - level
    mass = np.bincount(row, height if height is None else np.minimum(height, 1), minlength=n_rows)
    horizon = coordinates * (math.log(coordinates) + 2) / np.maximum(mass, 1e-9)
    missing = mass > 0
    while missing.any():
        use = missing[row]
        e, r, h = strip[use], row[use], None if height is None else height[use]
        rank, number = np.zeros(len(e)), 0
        while len(e):
            dart = _mixed(e + np.uint64((number + 1) * 0xD1B54A32D192ED03 % 2 ** 64))
            rank = rank - np.log(((dart >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53)
            near = rank < horizon[r]
            e, r, rank, dart = e[near], r[near], rank[near], _mixed(dart[near])
            on = slice(None)
            if h is not None:
                h = h[near]
                on = (_mixed(dart) >> np.uint64(11)).astype(float) * 2.0 ** -53 < h
            np.minimum.at(ranks, (r[on], (dart[on] % np.uint64(coordinates)).astype(np.int64)), rank[on])
            number += 1
        missing &= np.isinf(ranks).any(axis=1)
        horizon = horizon * 2
    return ranks


def set_hashes(elements: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One hash of each row's set of elements: repeats and order do not count."""
    order = np.argsort(elements, kind="stable")
    row = np.repeat(np.arange(len(before) - 1), np.diff(before))[order]
    repeat = np.zeros(len(elements), bool)
    repeat[order[1:]] = (elements[order[1:]] == elements[order[:-1]]) & (row[1:] == row[:-1])
    total = np.r_[np.uint64(0), np.cumsum(np.where(repeat, np.uint64(0), _mixed(elements + np.uint64(1))))]
    return (total[before[1:]] - total[before[:-1]]).view(np.int64)


def band_keys(ranks: np.ndarray, bands: int) -> np.ndarray:
    """One hash per row and band."""
    bits = ranks.view(np.uint64).reshape(len(ranks), bands, -1)
    keys = np.zeros(bits.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
    for k in range(bits.shape[2]):
        keys = _mixed(keys * _BASE + bits[:, :, k])
    return keys.view(np.int64)


def signatures(texts: DataFrame, width: int, bands: int, band_rows: int) -> DataFrame:
    """(key, set, bands) of (key, text) rows; ``set`` is a hash of the text's shingles."""
    def signed(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, j in slices(offsets):
                elements, before = shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], width)
                keys = band_keys(dart_signatures(elements, before, bands * band_rows), bands)
                rows = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), bands).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(i, j - i), pa.array(set_hashes(elements, before)), rows], names=["key", "set", "bands"])
    return texts.mapInArrow(signed, "key long, set long, bands array<long>")


def _shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """(key, set) of (key, text) rows: the distinct shingles as sorted 8-byte hashes."""
    def collected(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, j in slices(offsets):
                elements, before = shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], width)
                rows = [np.unique(elements[a:b]).tobytes() for a, b in zip(before[:-1], before[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(i, j - i), pa.array(rows, pa.binary())], names=["key", "set"])
    return texts.mapInArrow(collected, "key long, set binary")


def _similar(pairs: DataFrame, threshold: float) -> DataFrame:
    """The (a, b) of (a, b, set_a, set_b) rows whose Jaccard similarity reaches ``threshold``."""
    def checked(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both >= threshold * (len(x) + len(y) - both) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return pairs.select("a", "b", "set_a", "set_b").mapInArrow(checked, "a long, b long")


def _shingle_rows(sets: DataFrame) -> DataFrame:
    """One row per shingle of (node, label, set) rows, with the ``size`` of its set."""
    def spread(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("set"))
            node, label = batch.column("node").to_numpy(), batch.column("label").to_numpy()
            for i, j in slices(offsets):
                size = np.diff(offsets[i:j + 1]) // 8
                columns = [np.repeat(x, size) for x in (node[i:j], label[i:j], size)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*columns, np.frombuffer(data[offsets[i]:offsets[j]].tobytes(), np.int64))],
                                                 names=["node", "label", "size", "shingle"])
    return sets.select("node", "label", "set").mapInArrow(spread, "node long, label long, size long, shingle long")


def _questions(texts: DataFrame, threshold: float) -> DataFrame:
    """(node, label, block): the blocks that may hold a text similar to ``node`` under another label; none that does is left out.

    Shingles are put in one order, the rarest first.  Sets as similar as that share
    one among the first of both: the larger set may miss ``1 - threshold`` of its
    shingles, the smaller one only ``(1 - threshold) / (1 + threshold)``.  In a family
    of texts that resemble each other less, the smaller set's share holds only what
    is its own, so the family is not compared with itself.  Each shingle lists the
    blocks that hold it, so a text looks up every shingle once, however many texts share it.
    """
    rows = stage(_shingle_rows(texts), "near-shingles")
    # Shingles of one label come first in the order, since they join nothing.
    shared = (rows.groupBy("shingle", "label").agg(F.count("*").alias("n"))
              .groupBy("shingle").agg(F.sum("n").alias("found"), F.count("*").alias("labels")).filter("labels > 1").drop("labels"))
    own = Window.partitionBy("node")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("found", "shingle"))
    first = lambda share: F.col("place") <= F.floor(F.col("size") * share + 1e-6) + 1
    held = stage(rows.join(small(stage(shared, "near-shared")), "shingle").withColumn("place", place).filter(first(1 - threshold))
                 .withColumn("short", first((1 - threshold) / (1 + threshold))).select("shingle", "node", "label", "short"), "near-prefixes")
    blocks = (held.join(small(texts.select("node", "block")), "node").groupBy("shingle", "block").agg(F.min("label").alias("low"), F.max("label").alias("high"))
              .groupBy("shingle").agg(F.sort_array(F.collect_list(F.struct("block", "low", "high"))).alias("blocks")))
    others = F.transform(F.filter("blocks", lambda b: (b["low"] != F.col("label")) | (b["high"] != F.col("label"))), lambda b: b["block"])
    return (held.filter("short").join(small(stage(blocks, "near-blocks")), "shingle").groupBy("node", "label").agg(F.collect_set(others).alias("met"))
            .select("node", "label", F.explode(F.array_distinct(F.flatten("met"))).alias("block")))


def _links_in_cells(asking: DataFrame, answering: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) from every asking text to each other label that has a similar text in its cell, one for each label."""
    def compared(asks, texts):
        out = [np.empty((2, 0), np.int64)]
        if len(asks) and len(texts):
            data, offsets = utf8(texts.column("set").combine_chunks())
            values, sizes = np.frombuffer(data[offsets[0]:offsets[-1]].tobytes(), np.uint64), np.diff(offsets) // 8
            order = np.argsort(values, kind="stable")
            values, owner = values[order], np.repeat(np.arange(len(sizes)), sizes)[order]
            labels, nodes = texts.column("label").to_numpy(), texts.column("node").to_numpy()
            for node, label, some in zip(asks.column("node").to_pylist(), asks.column("label").to_pylist(), asks.column("own")):
                own = np.frombuffer(some.as_buffer(), np.uint64)
                low = np.searchsorted(values, own, "left")
                n = np.searchsorted(values, own, "right") - low
                hits = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                both = np.bincount(owner[hits], minlength=len(sizes))
                linked = np.flatnonzero((both >= threshold * (len(own) + sizes - both) - 1e-9) & (labels != label))
                linked = linked[np.unique(labels[linked], return_index=True)[1]]
                out.append(np.array([np.full(len(linked), node), nodes[linked]], np.int64))
        a, b = np.concatenate(out, axis=1)
        return pa.table({"a": a, "b": b})
    return asking.groupBy("cell").cogroup(answering.groupBy("cell")).applyInArrow(compared, "a long, b long")


def links_across(texts: DataFrame, threshold: float, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that join all (node, label, family, set) rows with different labels that belong together.

    Texts of one ``family``, a hint at what lies close together, share blocks of
    about ``block`` texts.  Every text asks the blocks that may hold a similar one.
    Blocks and questions meet in cells of bounded size, so a text makes one row per
    block and never one per text that resembles it.
    """
    spread = lambda n: F.pmod(F.xxhash64(F.lit(7), "node"), F.col(n))
    ceil = lambda n: F.ceil(n / block).alias("parts")
    families = texts.groupBy("family").agg(ceil(F.count("*")))
    texts = stage(texts.join(small(families), "family").withColumn("block", F.xxhash64("family", spread("parts"))).drop("family", "parts"), "near-texts")
    questions = stage(_questions(texts, threshold), "near-questions")
    asked = stage(questions.groupBy("block").agg(ceil(F.count("*"))), "near-asked")
    # A block that many ask answers in several cells; small blocks share one.
    cells = max(1, math.ceil((texts.select("block").join(small(asked), "block").agg(F.sum("parts")).first()[0] or 0) / block))
    cell = F.pmod(F.xxhash64("block", "part"), F.lit(cells)).alias("cell")
    asking = questions.join(small(asked), "block").withColumn("part", spread("parts")).select(cell, "node", "label").distinct().join(texts.select("node", F.col("set").alias("own")), "node")
    answering = texts.join(small(asked), "block").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(cell, "node", "label", "set")
    return _links_in_cells(asking, answering, threshold)


def connected(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the undirected (a, b) links; nodes share a label if a chain of links joins them.

    Each round merges every node into its smallest neighbour and keeps the links
    between merged nodes, so few rounds remain even for long chains.
    """
    labels, rest = None, stage(links.filter("a != b").distinct(), "links")
    while rest.head(1):
        both = rest.select("a", "b").unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = small(stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels"))
        rest = stage(rest.join(merged.select(F.col("node").alias("a"), F.col("label").alias("_a")), "a")
                     .join(merged.select(F.col("node").alias("b"), F.col("label").alias("_b")), "b")
                     .select(F.col("_a").alias("a"), F.col("_b").alias("b")).filter("a != b").distinct(), "links")
        if labels is None:
            labels = merged
        else:
            onward = merged.select(F.col("node").alias("label"), F.col("label").alias("_next"))
            labels = stage(labels.join(onward, "label", "left").select("node", F.coalesce("_next", "label").alias("label")), "labels")
    return labels if labels is not None else rest.select(F.col("a").alias("node"), F.col("b").alias("label"))


def row_key(id_col: str, text_col: str) -> Column:
    """Rows that repeat both id and text share a key."""
    return F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))


def near_classes(documents: DataFrame, threshold: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text",
                 width: int = SHINGLE_WORDS, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """The class of near duplicates of every document.

    One row per input row: ``key``, the id, ``class_id`` (the smallest id of the
    class), ``class_size`` and ``kept`` (true for one row of each class).  Two texts
    are linked if the Jaccard similarity of their shingles is at least
    ``threshold``; letter case and punctuation do not count.  Texts without words,
    null ones included, are copies of each other.
    """
    texts = documents.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = stage(signatures(texts.select("key", "text"), width, bands, band_rows), "near-signatures")
    # Texts with equal sets of shingles are one node.
    node = stage(signed.groupBy("set").agg(F.min("key").alias("node"), F.min_by("bands", "key").alias("bands")), "near-nodes")

    # Every bucket has a leader of its own, so a text that lies in many buckets meets many leaders.
    leader = F.struct(F.xxhash64("bucket", "node").alias("h"), F.col("node").alias("node"))
    met = with_group_summary(node.select("node", F.explode("bands").alias("bucket")), ["bucket"], "node",
                             {"n": F.count("*"), "_leader": F.min(leader), "_least": F.min("node")},
                             {"members": F.sum("n"), "leader": F.min("_leader"), "least": F.min("_least")})
    held = stage(met.filter("members > 1").select("node", "bucket", F.col("leader.node").alias("leader"), "least"), "near-buckets")
    involved = small(stage(held.select(F.col("node").alias("key")).distinct(), "near-involved"))
    sets = stage(_shingle_sets(texts.select("key", "text").join(involved, "key", "left_semi"), width).dropDuplicates(["key"]), "near-sets")

    pairs = stage(held.select(F.col("node").alias("a"), F.col("leader").alias("b")).filter("a != b").distinct(), "near-pairs")
    to_leaders = stage(_similar(pairs.join(sets.select(F.col("key").alias("a"), F.col("set").alias("set_a")), "a")
                                .join(sets.select(F.col("key").alias("b"), F.col("set").alias("set_b")), "b"), threshold), "near-links")
    labels = connected(to_leaders)
    unsettled = stage(sets.withColumnRenamed("key", "node").join(small(_unsettled(held, labels)), "node"), "near-unsettled")
    across = stage(links_across(unsettled, threshold), "near-links")
    if across.head(1):
        labels = connected(to_leaders.unionByName(across))

    classed = node.select("set", "node").join(labels, "node", "left").select("set", F.coalesce("label", "node").alias("class"))
    ids = stage(texts.select("id", "key"), "near-ids")
    return _summarised(ids, signed.select("key", "set").distinct(), classed).withColumnRenamed("id", id_col)


def _unsettled(held: DataFrame, labels: DataFrame) -> DataFrame:
    """(node, label, family) of all members of buckets that hold more than one label; a family is the least node that its texts share a bucket with."""
    labelled = stage(held.join(small(labels), "node", "left").select("node", "bucket", "least", F.coalesce("label", "node").alias("label")), "near-labels")
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high").select("bucket")
    members = labelled.join(small(stage(mixed, "near-mixed")), "bucket", "left_semi")
    return stage(members.groupBy("node", "label").agg(F.min("least").alias("family")), "near-unsettled")


def _summarised(ids: DataFrame, signed: DataFrame, classed: DataFrame) -> DataFrame:
    rows = stage(ids.join(signed, "key").join(classed, "set").select("id", "key", "class", F.monotonically_increasing_id().alias("row_no")), "near-classes")
    grouped = with_group_summary(rows, ["class"], "row_no", {"n": F.count("*"), "first": F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row_no"))},
                                 {"class_size": F.sum("n"), "keep": F.min("first")})
    return grouped.select("key", "id", F.col("keep.id").alias("class_id"), "class_size", (F.col("row_no") == F.col("keep.row_no")).alias("kept"))


def drop_near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with one row of each class of near duplicates, with their columns unchanged."""
    marks = near_classes(documents, id_col=id_col, text_col=text_col, **options)
    keys = stage(marks.groupBy("key").agg(F.max("kept").alias("kept"), F.count("*").alias("n")), "near-keys").withColumnRenamed("key", "_key")
    keyed = documents.withColumn("_key", row_key(id_col, text_col))
    single = keyed.join(small(keys.filter("not kept or n > 1").select("_key")), "_key", "left_anti")
    # Rows that repeat id and text stand for one document.
    repeated = keyed.join(small(keys.filter("kept and n > 1").select("_key")), "_key", "left_semi").dropDuplicates(["_key"])
    return single.unionByName(repeated).select(*documents.columns)


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_classes(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("key")
