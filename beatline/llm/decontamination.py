"""Find benchmark passages in documents with one Aho-Corasick automaton.

The automaton holds every window of consecutive words of the normalised test
questions and answers.  It reads words, not letters: each word of the benchmark is
a short number, and all other words share one that no window holds.  Each document is
normalised and scanned once; matches map back to offsets in the original text.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.grouping import small
from beatline.llm.text import WORD_BYTES, runs, utf8
from beatline.session import stage

WINDOW_WORDS = 10

#: Windows that one automaton holds, which takes about 170 MB in a worker.  More of them are searched in several passes.
MAX_WINDOWS = 100_000

_IS_WORD = np.frombuffer(WORD_BYTES, np.uint8) != 0x20
_built: dict[str, tuple[ahocorasick.Automaton, dict[bytes, str], int]] = {}
_DIGITS = 64


def normalised_words(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def windows(items: list[tuple[str, bytes]], width: int) -> dict[tuple[bytes, ...], list[str]]:
    """The distinct windows of all items, and the ids of the items that hold each.

    An item of fewer than ``width`` words is one window; an item without words has none.
    """
    owners: dict[tuple[bytes, ...], set[str]] = {}
    for item_id, text in items:
        words = normalised_words(text)
        for k in range(max(1, len(words) - width + 1) if words else 0):
            owners.setdefault(tuple(words[k:k + width]), set()).add(item_id)
    return {w: sorted(o) for w, o in owners.items()}


def _number(k: int, digits: int) -> str:
    """``k`` in few digits.  The first one comes from a set of its own, so a match begins with a word."""
    return chr(0x100 + k % _DIGITS) + "".join([chr(0x200 + k // _DIGITS ** place % _DIGITS) for place in range(1, digits)])


def build_automaton(found: dict[tuple[bytes, ...], list[str]]) -> tuple[ahocorasick.Automaton, dict[bytes, str], int]:
    """The automaton over word numbers, the number of every word, and its digits.

    With one symbol per word the automaton's first state would have a branch for
    every word, and searching those takes most of the time.
    """
    words = sorted({w for window in found for w in window})
    digits = max(1, math.ceil(math.log(len(words) + 1, _DIGITS)))
    numbers = {w: _number(k, digits) for k, w in enumerate(words)}
    automaton = ahocorasick.Automaton()
    for window, owners in found.items():
        automaton.add_word("".join([numbers[w] for w in window]), (len(window), owners))
    automaton.make_automaton()
    return automaton, numbers, digits


def _merged(found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def scan(text: bytes, automaton: ahocorasick.Automaton, numbers: dict[bytes, str], digits: int) -> tuple[int, list[tuple[int, int]], set[str]]:
    """The number of words, the merged word ranges inside any window, and the items found."""
    words = normalised_words(text)
    if not words or not len(automaton):
        return len(words), [], set()
    hits, items = [], set()
    for last, (size, owners) in automaton.iter("".join(map(numbers.get, words, repeat("\0" * digits)))):
        end = last // digits + 1
        hits.append((end - size, end))
        items.update(owners)
    return len(words), _merged(hits), items


_RANGES = "array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>"


def _scanned(texts: DataFrame, found: dict[tuple[bytes, ...], list[str]]) -> DataFrame:
    """(id, n_words, ranges, items) of (id, text) rows; a range has word numbers and offsets."""
    shared = texts.sparkSession.sparkContext.broadcast(found)
    name = uuid.uuid4().hex
    fields = ("first", "last", "start", "end")

    def scanned(batches):
        if name not in _built:  # once in each Python worker
            _built.clear()
            _built[name] = build_automaton(shared.value)
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            n_words, ranges, items = [], [], []
            for i in range(batch.num_rows):
                text = data[offsets[i]:offsets[i + 1]]
                n, hits, own = scan(text.tobytes(), *_built[name])
                n_words.append(n)
                items.append(sorted(own))
                ranges.append([dict(zip(fields, (*hit, *place))) for hit, place in zip(hits, _original(text, hits) if hits else [])])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_words, pa.int64()), pa.array(ranges, pa.list_(pa.struct([(f, pa.int64()) for f in fields]))),
                                              pa.array(items, pa.list_(pa.string()))], names=["id", "n_words", "ranges", "items"])
    return texts.mapInArrow(scanned, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, ranges {_RANGES}, items array<string>")


def _joined(ranges):
    """Sorted ranges of several passes, with those that overlap or touch made one."""
    last = lambda done: F.element_at(done, -1)
    wider = lambda done, r: F.struct(last(done)["first"].alias("first"), F.greatest(last(done)["last"], r["last"]).alias("last"),
                                     last(done)["start"].alias("start"), F.greatest(last(done)["end"], r["end"]).alias("end"))
    touches = lambda done, r: (F.size(done) > 0) & (r["first"] <= F.try_element_at(done, F.lit(-1))["last"])
    return F.aggregate(ranges, F.array().cast(_RANGES), lambda done, r: F.when(
        touches(done, r), F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(wider(done, r)))).otherwise(F.concat(done, F.array(r))))


def find_passages(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Words of documents that lie inside a window of ``width`` consecutive benchmark words.

    One row per document: its id, ``n_words``, ``n_hit``, ``items`` (ids as strings,
    sorted), and ``spans``, the matched ranges as code-point offsets of the
    original text, end exclusive.  Null and empty texts have no words.  A benchmark
    with more than about ``max_windows`` windows is searched in parts, one after another.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).cast("binary").alias("text"))
    # An item has at most one window for every word.
    n_words = F.regexp_count(F.col(item_text_col), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    parts = max(1, math.ceil((benchmark.agg(F.sum(n_words)).first()[0] or 0) / max_windows))
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    part_of = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    patterns = lambda k: windows([(r["item"], bytes(r["text"])) for r in items.filter(part_of == k).collect()], width)
    if parts == 1:
        found = _scanned(docs, patterns(0))
    else:
        numbered = stage(docs.withColumn("row", F.monotonically_increasing_id()), "benchmark-documents")
        rows = numbered.select(F.col("row").alias("id"), "text")
        passes = [stage(_scanned(rows, patterns(k)).filter(F.lit(k == 0) | (F.size("ranges") > 0)), "benchmark-pass") for k in range(parts)]
        merged = (reduce(DataFrame.unionByName, passes).groupBy(F.col("id").alias("row"))
                  .agg(F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("ranges"))).alias("ranges"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
        found = numbered.select("id", "row").join(merged.withColumn("ranges", _joined(F.col("ranges"))), "row")
    n_hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])
    return found.select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), "items",
                        F.transform("ranges", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))).alias("spans"))


def _original(text: np.ndarray, hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word ranges as code-point offsets of the original text."""
    starts, ends, _ = runs(_IS_WORD[text], np.array([0, len(text)]))
    characters = np.cumsum((text & 0xC0) != 0x80)
    return [(int(characters[starts[s]]) - 1, int(characters[ends[e - 1] - 1])) for s, e in hits]


def drop_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without those that hold a benchmark passage, with their columns unchanged."""
    keyed = documents.withColumn("_key", F.xxhash64(F.col(id_col), F.col(text_col)))
    leaks = stage(find_passages(keyed, benchmark, id_col="_key", text_col=text_col, **options).filter("n_hit > 0").select("_key").distinct(), "benchmark-leaks")
    return keyed.join(small(leaks), "_key", "left_anti").select(*documents.columns)


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats a benchmark item, and which items."""
    found = find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
