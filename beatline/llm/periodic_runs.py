"""Periodic runs of words: passages that repeat themselves back to back.

A run is a stretch of words that repeats with a smallest period, at least twice
over, and that neither neighbour extends.  The words go through a suffix
automaton.  Each state remembers where its words last ended.  Appending a word
visits the path of suffix links above its state and recolours it with the new
end, segment by segment, as the access of a link-cut tree does; here the segments
lie on fixed heavy paths, where each recolours a beginning and so forms a stack.
A segment says how far back the same words ended before and how many of them
agree.  Agreeing words as many as the distance make a square, and squares extend
to runs.

A run of twelve words or more repeats a stretch of six.  Only passages where six
words come again close enough go through the automaton, which loses no run.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.text import slices, utf8

MIN_WORDS = 12

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _automaton(codes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest lengths of all states, and the state of every prefix."""
    follow, link, length, prefixes = [{}], [-1], [0], []
    last = 0
    for code in codes:
        state = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in follow[at]:
            follow[at][code] = state
            at = link[at]
        if at >= 0:
            other = follow[at][code]
            if length[other] != length[at] + 1:
                # The shorter words of this state now end in more places: they get a state of their own.
                split = len(follow)
                follow.append(follow[other].copy())
                link.append(link[other])
                length.append(length[at] + 1)
                link[other] = split
                while at >= 0 and follow[at].get(code) == other:
                    follow[at][code] = split
                    at = link[at]
                other = split
            link[state] = other
        prefixes.append(state)
        last = state
    return link, length, prefixes


def _path_tops(link: list[int], length: list[int]) -> list[int]:
    """The highest state of each state's heavy path in the tree of suffix links."""
    order = np.argsort(length, kind="stable").tolist()
    below, heavy = [1] * len(link), [-1] * len(link)
    for state in reversed(order[1:]):
        up = link[state]
        below[up] += below[state]
        if heavy[up] < 0 or below[state] > below[heavy[up]]:
            heavy[up] = state
    top = list(range(len(link)))
    for state in order:
        if heavy[state] >= 0:
            top[heavy[state]] = top[state]
    return top


def squares(codes: list[int]) -> list[tuple[int, int]]:
    """(last word, period) where a run has repeated its period for the first time; every run gives one."""
    link, length, prefixes = _automaton(codes)
    top = _path_tops(link, length)
    segments: dict[int, list[tuple[int, int]]] = {}
    found = []
    for end, state in enumerate(prefixes):
        while state >= 0:
            first, reach = top[state], length[state]
            stack = segments.get(first)
            if stack is None:
                segments[first] = [(reach, end)]
            else:
                while stack:
                    agree, before = stack[-1]
                    if agree > reach:
                        if end - before == reach:
                            found.append((end, reach))
                        break
                    if end - before == agree:
                        found.append((end, agree))
                    stack.pop()
                    if agree == reach:
                        break
                stack.append((reach, end))
            state = link[first]
    return found


def _crowded(codes: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Stretches that hold every run: begin and end of passages where ``width`` words come again close enough.

    In a run of period q, all words but the last period begin such a repeat at most
    q words ahead, and there are at least q - width of them side by side.  So a
    stretch of repeats is left only with those that its length can explain.
    """
    n = len(codes) - width + 1
    grams = np.zeros(n, np.uint64)
    for k in range(width):
        grams = grams * _BASE + codes[k:k + n].astype(np.uint64)
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    if not same.any():
        return []
    ahead = np.zeros(n, np.int64)
    ahead[order[:-1][same]] = (order[1:] - order[:-1])[same]
    at = np.flatnonzero(ahead)
    while len(at):
        border = np.flatnonzero(np.diff(at) > 1) + 1
        begins, ends = np.r_[0, border], np.r_[border, len(at)]
        keep = ahead[at] <= np.repeat(ends - begins, ends - begins) + width
        if keep.all():
            break
        at = at[keep]
    else:
        return []
    out: list[tuple[int, int]] = []
    for begin, size in zip(at[begins].tolist(), (ends - begins).tolist()):
        end = min(begin + 2 * (size + width), len(codes))
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def _agreeing(codes: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal the one a period before them."""
    total, size = 0, 16
    while True:
        first = at + step * total
        last = min(first + size, len(codes)) if step > 0 else max(first - size, period - 1)
        if (last - first) * step <= 0:
            return total
        low, high = (first, last) if step > 0 else (last + 1, first + 1)
        differ = np.flatnonzero(codes[low:high] != codes[low - period:high - period])
        if len(differ):
            return total + int(differ[0] if step > 0 else high - low - 1 - differ[-1])
        total, size = total + high - low, size * 4


def find_runs(codes: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """All runs of at least ``min_words`` words as (start, length, period), by start, then period.

    ``codes`` holds one number per word, equal for equal words.
    """
    width = (min_words + 1) // 2
    if len(codes) < max(min_words, 2):
        return []
    runs = set()
    for begin, end in _crowded(codes, width):
        for last, period in squares(codes[begin:end].tolist()):
            last += begin
            ahead = _agreeing(codes, last + 1, period, 1)
            behind = _agreeing(codes, last, period, -1)
            if behind + ahead + period >= max(min_words, 2 * period):
                runs.add((last - behind - period + 1, behind + ahead + period, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def mark_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The runs of every document, and its text with each run cut down to its first period.

    One row per input row: the id, ``n_words``, ``runs`` (start, length and period
    in words, by start, then period) and ``collapsed`` (the words that stay, one
    space apart).  Words are separated by white space of ASCII.  Null and empty texts
    have no words.  Other columns are left out.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def marked(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, j in slices(offsets):
                sizes, found, kept = [], [], []
                for k in range(i, j):
                    words = data[offsets[k]:offsets[k + 1]].tobytes().split()
                    index: dict[bytes, int] = {}
                    runs = find_runs(np.array([index.setdefault(w, len(index)) for w in words], np.int64), min_words)
                    sizes.append(len(words))
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                    if runs:
                        stays = np.ones(len(words), bool)
                        for start, length, period in runs:
                            stays[start + period:start + length] = False
                        words = compress(words, stays.tolist())
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(i, j - i), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(run)), pa.array(kept, pa.string())],
                                                 names=["id", "n_words", "runs", "collapsed"])

    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(marked, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, "
                                   "runs array<struct<start:long,length:long,period:long>>, collapsed string").withColumnRenamed("id", id_col)


def run_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one with the shortest
    period.  A document without runs has nulls there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return (mark_runs(documents, id_col, text_col).withColumn("_top", longest)
            .select(id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("_top.start")).alias("start"), F.col("_top.length").alias("length"),
                    (-F.col("_top.period")).alias("period"), F.floor(F.lit(1000) * F.col("_top.length") / -F.col("_top.period")).alias("exponent_milli"),
                    digest(lines).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256")))
