"""Ranked lexical search by pipelined term partitioning.

Every term of the searched items has one owner, and owners lie in a row, those of
rare terms first.  A bundle of items starts without scores.  At each owner it meets
the postings of the owner's terms, adds their integer contributions to a sparse set
of document scores, and travels on to the next owner; the last one selects the best
documents.  Owners keep their postings in parts of some thousand documents, so a
bundle travels as one message per part.

Rare terms come first because they weigh most: a document that can no longer reach
the best ones of its part, even with every term still to come, is left behind.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatline.llm.text import WORD_BYTES, slices, utf8
from beatline.session import stage

TOP = 10
OWNERS = 3
PART_DOCUMENTS = 1 << 14

#: (item, term) pairs that travel as one bundle; more items travel in several.
BUNDLE_TERMS = 200_000

#: A document's length counts 90% in how fast repeats of a term wear off.
LENGTH_PERCENT = 90
_CHUNK = 4 << 20

#: A term adds at most this much per unit of its weight.
MOST_PER_WEIGHT = 1_000_000

_LAST_ID = 2 ** 63 - 1

_POSTINGS = "part long, row long, id long, dampening long, terms array<int>, times array<int>"
_SCORES = "part long, item int, rows array<long>, ids array<long>, scores array<long>"


def words(text: bytes) -> Iterator[list[bytes]]:
    """Runs of letters and digits, A to Z in lower case, in lists of bounded size; non-ASCII characters are letters."""
    folded, at = text.translate(WORD_BYTES), 0
    while at < len(folded):
        cut = folded.find(b" ", at + _CHUNK)
        cut = len(folded) if cut < 0 else cut
        yield folded[at:cut].split()
        at = cut


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _counted(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(row, id, n, terms, times): every document's number of words, and how often it holds each searched term."""
    def counted(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, j in slices(offsets):
                n, terms, times = [], [], []
                for k in range(i, j):
                    found: Counter[bytes] = Counter()
                    for some in words(data[offsets[k]:offsets[k + 1]].tobytes()):
                        found.update(some)
                    held = [(numbers[w], c) for w, c in found.items() if w in numbers]
                    n.append(found.total())
                    terms.append([t for t, _ in held])
                    times.append([c for _, c in held])
                some = pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(i, j - i), batch.column("id").slice(i, j - i), pa.array(n, pa.int64()), pa.array(terms, some), pa.array(times, some)],
                                                 names=["row", "id", "n", "terms", "times"])
    return documents.mapInArrow(counted, "row long, id long, n long, terms array<int>, times array<int>")


def _owned(counted: DataFrame, owner_of: np.ndarray, owner: int) -> DataFrame:
    """One owner's postings, a row per document that holds any of its terms."""
    def kept(batches):
        for batch in batches:
            lists = batch.column("terms")
            terms, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            mine = owner_of[terms] == owner
            left = np.r_[0, np.cumsum(mine)][np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]]
            some = [pa.ListArray.from_arrays(pa.array(left, pa.int32()), pa.array(x[mine], pa.int32())) for x in (terms, times)]
            rows = pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("part", "row", "id", "dampening")], *some], names=["part", "row", "id", "dampening", "terms", "times"])
            yield rows.filter(pa.array(np.diff(left) > 0))
    return counted.mapInArrow(kept, _POSTINGS)


def _meeting(items: dict[int, np.ndarray], still_to_come: dict[int, int], weights: np.ndarray, top: int, last: bool):
    """What happens when a bundle reaches an owner, in one part of the documents.

    ``items`` lists each item's terms of this owner, and ``still_to_come`` the most that
    later owners can add to a document's score.
    """
    def meet(key, bundle, postings):
        size = postings.column("terms").combine_chunks().value_lengths().to_numpy() if len(postings) else np.empty(0, np.int64)
        flat = lambda table, name: pa.concat_arrays([c.flatten() for c in table.column(name).chunks]).to_numpy() if len(table) else np.empty(0, np.int64)
        known, ids = (np.r_[flat(bundle, f"{c}s"), postings.column(c).fill_null(_LAST_ID).to_numpy()] for c in ("row", "id"))
        known, first = np.unique(known, return_index=True)
        ids = ids[first]

        terms, times = flat(postings, "terms"), flat(postings, "times").astype(np.int64)
        gains = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(postings.column("dampening").to_numpy(), size)))
        order = np.argsort(terms, kind="stable")
        holders, gains = np.repeat(np.searchsorted(known, postings.column("row").to_numpy()), size)[order], gains[order]
        border = np.searchsorted(terms[order], np.arange(len(weights) + 1))

        carried = {i: (rows.values.to_numpy(), scores.values.to_numpy()) for i, rows, scores in zip(bundle.column("item").to_pylist(), bundle.column("rows"), bundle.column("scores"))}
        out = []
        for item, own in items.items():
            total = np.zeros(len(known), np.int64)
            if item in carried:
                rows, scores = carried[item]
                total[np.searchsorted(known, rows)] = scores
            for term in own:
                some = slice(border[term], border[term + 1])
                total[holders[some]] += gains[some]
            at = np.flatnonzero(total)
            if len(at) > top:
                if last:
                    at = at[np.lexsort((known[at], ids[at], -total[at]))[:top]]
                else:
                    at = at[total[at] + still_to_come[item] >= np.partition(total[at], -top)[-top]]
            if len(at):
                out.append((key[0].as_py(), item, known[at], ids[at], total[at]))
        columns = list(zip(*out)) or [[]] * 5
        kinds = [pa.int64(), pa.int32(), *[pa.list_(pa.int64())] * 3]
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["part", "item", "rows", "ids", "scores"])
    return meet


def _item_terms(items: DataFrame) -> DataFrame:
    """(item, terms) of (item, text) rows: each item's distinct terms."""
    def split(batches):
        for batch in batches:
            terms = [sorted({w for some in words((t or "").encode()) for w in some}) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(terms, pa.list_(pa.binary()))], names=["item", "terms"])
    return items.mapInArrow(split, "item long, terms array<binary>")


def _search_bundle(documents: DataFrame, items: list[tuple[int, list[bytes]]], top: int, owners: int, part_documents: int) -> DataFrame:
    """The best documents of every part for one bundle: (item, rows, ids, scores), where item is a place in ``items``."""
    spark = documents.sparkSession
    vocabulary = sorted({t for _, terms in items for t in terms})
    numbers = {t: k for k, t in enumerate(vocabulary)}
    counted = stage(_counted(documents, numbers), "search-counts")
    total, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([term_weight(total, int(n)) for n in holding], np.int64)

    # Owners hold equally many postings, from the rarest terms to the most frequent.
    order = np.argsort(holding, kind="stable")
    owner_of = np.zeros(len(vocabulary), np.int32)
    owner_of[order] = np.minimum(np.cumsum(holding[order]) * owners // max(1, holding.sum()), owners - 1)
    searched = [np.array([numbers[t] for t in terms], np.int64) for _, terms in items]

    parts = max(1, math.ceil(total / part_documents))
    dampening = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * n * {total}L) div {max(1, length)}L")
    placed = counted.filter(F.size("terms") > 0).select(F.pmod(F.xxhash64("row"), F.lit(parts)).cast("long").alias("part"), "row", "id", dampening.alias("dampening"), "terms", "times")
    bundle = spark.createDataFrame([], _SCORES)
    for owner in range(owners):
        own = {k: terms[owner_of[terms] == owner] for k, terms in enumerate(searched)}
        later = {k: int(weights[terms[owner_of[terms] > owner]].sum()) * MOST_PER_WEIGHT for k, terms in enumerate(searched)}
        meet = _meeting(own, later, weights, top, owner == owners - 1)
        bundle = bundle.groupBy("part").cogroup(_owned(placed, owner_of, owner).groupBy("part")).applyInArrow(meet, _SCORES)
    return bundle


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", owners: int = OWNERS, part_documents: int = PART_DOCUMENTS, bundle_terms: int = BUNDLE_TERMS) -> DataFrame:
    """The ``top`` best documents for every item: ``item_col``, ``rank``, ``id_col`` and ``score``.

    A document scores for each distinct term that it shares with the item, more if
    the term is rare, frequent in the document, or the document is short.  Equal
    scores are ranked by id, which must be an integer; a null id comes last.
    Documents without a common term are not ranked, and null texts hold no terms.
    Repeated rows count as documents, or items, of their own.  Only the ids and texts are read.
    """
    spark = documents.sparkSession
    docs = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    numbered = stage(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("id"), F.col(item_text_col).alias("text")), "search-items")
    terms = stage(_item_terms(numbered.select("item", "text")).filter(F.size("terms") > 0), "search-terms")
    bundles = math.ceil((terms.agg(F.sum(F.size("terms"))).first()[0] or 0) / bundle_terms)
    ranked = spark.createDataFrame([], "item long, rank int, id long, score long")
    for k in range(bundles):
        own = [(r["item"], [bytes(t) for t in r["terms"]]) for r in terms.filter(F.pmod(F.xxhash64("item"), F.lit(bundles)) == k).collect()]
        best = _search_bundle(docs, own, top, owners, part_documents)
        names = spark.createDataFrame(list(enumerate(i for i, _ in own)), "place int, item long")
        rows = (best.select(F.col("item").alias("place"), F.explode(F.arrays_zip("rows", "ids", "scores")).alias("hit")).join(F.broadcast(names), "place")
                .select("item", "hit.rows", "hit.ids", "hit.scores"))
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("scores"), "ids", "rows"))
        found = rows.withColumn("rank", place).filter(F.col("rank") <= top)
        ranked = ranked.unionByName(found.select("item", "rank", F.nullif("ids", F.lit(_LAST_ID)).alias("id"), F.col("scores").alias("score")))
    return (ranked.join(numbered.select("item", F.col("id").alias("_item_id")), "item")
            .select(F.col("_item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score"))


def benchmark_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most, ranked by their common words."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
