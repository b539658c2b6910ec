"""Personal data by patterns and a semi-Markov conditional random field.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  A semi-Markov random field then looks at what they leave: features of
a whole candidate span score it as each type, and a dynamic program over spans of
bounded length jointly chooses boundaries and types.  The field learns from the
spans that the patterns find, rewritten into notations they miss.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.text import utf8

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 6
CONTEXT = 2
SAMPLE_DOCUMENTS = 4000
SAMPLE_WINDOWS = 1500
EPOCHS = 6

#: An added span needs at least this probability.
MIN_PROBABILITY = 0.8

# Runs are taken whole, so every pattern is linear in the text.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_TOKEN = re.compile(r"\S+")
_EVIDENCE = re.compile(r"@|[0-9][0-9().-]*[0-9]|\b(?:at|AT)\b[])}>]")
_DIGITS = re.compile(r"[0-9]+")


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost, non-overlapping: each ``@`` takes the run of local-part characters before it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        head = text[free:at]
        start = free + len(head.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    return found


def _octets(span: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in span.split("."))


def pattern_spans(text: str) -> list[list[tuple[int, int]]]:
    """The spans of each kind that the fixed patterns find, in code points."""
    emails = _emails(text) if "@" in text else []
    if not _DIGITS.search(text):
        return [emails, [], [], []]
    ips = [m.span() for m in _IP.finditer(text) if _octets(m[0])]
    cards = [m.span() for m in _CARD.finditer(text) if 16 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(d)]
    phones = [m.span() for m in _PHONE.finditer(text) if 8 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15] if "+" in text else []
    return [emails, ips, cards, phones]


def _evidence(text: str) -> Iterator[tuple[int, int]]:
    """The tokens with a sign of personal data.  Each is searched once, so the time is linear in the text."""
    at = 0
    while found := _EVIDENCE.search(text, at):
        head = text[at:found.start()]
        start = found.start() - (len(head.rsplit(None, 1)[-1]) if head and not head[-1].isspace() else 0)
        rest = _TOKEN.match(text, found.end())
        at = rest.end() if rest else found.end()
        yield start, at


class _Taken:
    """What the spans of all kinds cover, for lookups in logarithmic time."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def around(self, start: int, end: int) -> tuple[int, int] | None:
        """Where the free stretch around a span begins and ends (0 and -1 at the borders); None if any of the span is taken."""
        k = bisect_left(self.starts, end)
        if k and self.ends[k - 1] > start:
            return None
        return self.ends[k - 1] if k else 0, self.starts[k] if k < len(self.starts) else -1


def features(span: str, tokens: int) -> np.ndarray:
    """What a whole span looks like, independent of its kind."""
    groups = _DIGITS.findall(span)
    digits = "".join(groups) if len(span) <= 200 else ""
    letters, n = sum(c.isalpha() for c in span[:200]), len(digits)
    worded = re.search(r"[\[({<]\s*(?:at|AT)\s*[\])}>]", span) is not None
    return np.array([
        1, tokens == 1, tokens == 2, tokens >= 4, n == 0, 1 <= n <= 6, n == 7, 8 <= n <= 9, 10 <= n <= 12, 13 <= n <= 15, 16 <= n <= 19, n > 19,
        16 <= n <= 19 and luhn(digits), letters == 0, 0 < letters < 6, letters >= 6, "@" in span, worded, bool(re.search(r"\.\s*[A-Za-z]{2,}$|(?:dot|DOT)[\])}>]?\s*[A-Za-z]{2,}$", span)),
        span.startswith("+"), "(" in span and n > 0, "-" in span and n > 0, span.count(".") == 3 and len(groups) == 4, len(groups) == 4 and all(int(g[:4]) <= 255 for g in groups),
        len(groups) >= 3, bool(groups) and len(groups[0]) == 4 and len(groups) >= 4, '"' in span or "=" in span, "|" in span or "," in span[:-1],
        span[:1].isalnum() or span[:1] in "+(", span[-1:].isalnum(),
    ], float)


N_FEATURES = len(features("x", 1))


def candidates(window: list[str]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """All spans of up to ``MAX_TOKENS`` tokens of a window, with their features."""
    spans = [(i, j) for i in range(len(window)) for j in range(i + 1, min(i + MAX_TOKENS, len(window)) + 1)]
    return spans, np.array([features(" ".join(window[i:j]), j - i) for i, j in spans])


def _potentials(spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Tokens outside any entity are spans of their own: column 0 allows one token only."""
    scores = scores.copy()
    scores[[j - i > 1 for i, j in spans], 0] = -np.inf
    return scores


def marginals(n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """The probability of every (span, kind) over all segmentations of ``n`` tokens."""
    total = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0
    for k in sorted(range(len(spans)), key=lambda k: spans[k][1]):
        i, j = spans[k]
        ahead[j] = np.logaddexp(ahead[j], ahead[i] + total[k])
    for k in sorted(range(len(spans)), key=lambda k: -spans[k][0]):
        i, j = spans[k]
        behind[i] = np.logaddexp(behind[i], behind[j] + total[k])
    first, last = np.array(spans).T
    return np.exp(scores + (ahead[first] + behind[last] - ahead[n])[:, None])


def best_segments(n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[int, int]]:
    """The most probable segmentation: (span number, kind) of its entities."""
    best, back = np.full(n + 1, -np.inf), [(-1, 0)] * (n + 1)
    best[0] = 0
    kinds = scores.argmax(axis=1)
    for k in sorted(range(len(spans)), key=lambda k: spans[k][1]):
        i, j = spans[k]
        if best[i] + scores[k, kinds[k]] > best[j]:
            best[j], back[j] = best[i] + scores[k, kinds[k]], (k, int(kinds[k]))
    out, at = [], n
    while at:
        k, kind = back[at]
        if kind:
            out.append((k, kind))
        at = spans[k][0]
    return out[::-1]


def fit(examples: list[tuple[list[str], dict[tuple[int, int], int]]], epochs: int = EPOCHS, rate: float = 0.3, decay: float = 1e-4) -> np.ndarray:
    """Maximum-likelihood weights from windows of tokens and their gold spans, by stochastic gradient ascent."""
    weights = np.zeros((N_FEATURES, len(KINDS) + 1))
    prepared = []
    for window, gold in examples:
        spans, feats = candidates(window)
        target = np.zeros((len(spans), len(KINDS) + 1))
        inside = {t for i, j in gold for t in range(i, j)}
        for k, (i, j) in enumerate(spans):
            if (i, j) in gold:
                target[k, gold[i, j]] = 1
            elif j == i + 1 and i not in inside:
                target[k, 0] = 1
        prepared.append((len(window), spans, feats, target))
    order = random.Random(5)
    for epoch in range(epochs):
        order.shuffle(prepared)
        for n, spans, feats, target in prepared:
            p = marginals(n, spans, _potentials(spans, feats @ weights))
            weights += rate / (1 + epoch) * (feats.T @ (target - p)) - decay * weights
    return weights


def _rewritten(kind: int, span: str, pick: random.Random) -> str:
    """The same datum in a notation that the patterns miss, half of the time."""
    if pick.random() < 0.5:
        return span
    if kind == 1:
        name, _, domain = span.partition("@")
        return f"{name} [at] {domain.replace('.', ' [dot] ')}" if domain.count(".") < 2 else f"{name}[at]{domain}"
    if kind == 4:
        groups = _DIGITS.findall(span)[1:]
        return pick.choice(["({}) {}", "{}-{}", "{} {}"]).format(groups[0], "-".join(groups[1:])) if len(groups) == 3 else span
    return span


def example_windows(text: str, pick: random.Random) -> list[tuple[list[str], dict[tuple[int, int], int]]]:
    """Training windows around the spans that the patterns find, and around other tokens with digits."""
    spans = sorted((s, e, k + 1) for k, found in enumerate(pattern_spans(text)) for s, e in found)
    out, free = [], 0
    for s, e, kind in spans:
        if s >= free:
            before, after = text[max(0, s - 60):s].split()[-CONTEXT:], text[e:e + 60].split()[:CONTEXT]
            body = _rewritten(kind, text[s:e], pick).split()
            if len(body) <= MAX_TOKENS:
                out.append(([*before, *body, *after], {(len(before), len(before) + len(body)): kind}))
            free = e
    taken = _Taken((s, e) for s, e, _ in spans)
    for start, end in _evidence(text):
        if taken.around(start, end):
            out.append(([*text[max(0, start - 60):start].split()[-CONTEXT:], text[start:end], *text[end:end + 60].split()[:CONTEXT]], {}))
    # Digit groups that are no personal data: dates, amounts, serial numbers.
    if out:
        number = str(pick.randrange(10 ** pick.randint(1, 22)))
        other = pick.choice([number, f"{pick.randrange(1900, 2100)}-{pick.randrange(1, 13):02}-{pick.randrange(1, 29):02}", f"{pick.randrange(100)}.{pick.randrange(1000)}", hashlib.sha1(number.encode()).hexdigest()])
        out.append(([*text[:40].split()[:CONTEXT], other, *text[40:80].split()[:CONTEXT]], {}))
    return out


def train(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_documents: int = SAMPLE_DOCUMENTS,
          sample_windows: int = SAMPLE_WINDOWS) -> np.ndarray:
    """Fit the field on windows of about ``sample_documents`` documents, drawn by a hash of the id."""
    total = documents.count()
    share = min(1.0, sample_documents / max(1, total))
    sample = documents.filter(F.pmod(F.xxhash64(F.lit(3), F.col(id_col)), F.lit(1_000_000)) < share * 1_000_000).select(F.coalesce(text_col, F.lit("")).alias("text"))

    def extract(batches):
        for batch in batches:
            rows = [repr(x) for t in batch.column("text").to_pylist() for x in example_windows(t, random.Random(len(t)))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string())], names=["example"])

    picked = sample.mapInArrow(extract, "example string").filter(F.length("example") < 2000).orderBy(F.xxhash64("example"), "example").limit(sample_windows).collect()
    return fit([_parsed(r["example"]) for r in picked])


def _parsed(example: str) -> tuple[list[str], dict[tuple[int, int], int]]:
    from ast import literal_eval
    return literal_eval(example)


def added_spans(text: str, base: list[list[tuple[int, int]]], weights: np.ndarray) -> list[tuple[str, int, int]]:
    """Spans that the field finds outside the pattern spans."""
    taken = _Taken(s for found in base for s in found)
    out, free = [], 0
    for first, last in _evidence(text):
        gap = taken.around(first, last)
        if first < free or gap is None:
            continue
        # The window: the token with evidence and its neighbours up to the next pattern span.
        low, high = max(free, gap[0]), gap[1] if gap[1] >= 0 else len(text)
        before = [t.span() for t in _TOKEN.finditer(text, max(low, first - 80), first)][-CONTEXT:]
        after = [t.span() for t in _TOKEN.finditer(text, last, min(high, last + 120))][:MAX_TOKENS]
        tokens = [*before, (first, last), *after]
        spans, feats = candidates([text[s:e] for s, e in tokens])
        scores = _potentials(spans, feats @ weights)
        p = marginals(len(tokens), spans, scores)
        for k, kind in best_segments(len(tokens), spans, scores):
            start, end = tokens[spans[k][0]][0], tokens[spans[k][1] - 1][1]
            body = text[start:end].rstrip(".,;:!?|")
            if p[k, kind] >= MIN_PROBABILITY and body and start >= free:
                out.append((KINDS[kind - 1], start, start + len(body)))
                free = end
        free = max(free, last)
    return out


def find_personal_data(documents: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``base`` (spans of the patterns) and ``added`` (spans of the field), as (kind, start, end).

    Offsets are code points, end exclusive; ``base`` is ordered by kind, then start.
    A null text counts as empty.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    as_rows = lambda rows: [{"kind": k, "start": s, "end": e} for k, s, e in rows]

    def found(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            base, added = [], []
            for i in range(batch.num_rows):
                text = data[offsets[i]:offsets[i + 1]].tobytes().decode()
                spans = pattern_spans(text)
                base.append(as_rows((kind, s, e) for kind, own in zip(KINDS, spans) for s, e in own))
                added.append(as_rows(added_spans(text, spans, weights)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(base, pa.list_(span)), pa.array(added, pa.list_(span))], names=["id", "base", "added"])

    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.mapInArrow(found, f"id {docs.schema['id'].dataType.simpleString()}, base {spans}, added {spans}").withColumnRenamed("id", id_col)


def listed(spans) -> F.Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate personal data in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_personal_data(docs, train(docs))
    order = F.create_map(*[F.lit(x) for k, kind in enumerate(KINDS) for x in (kind, k)])
    by_kind = F.transform(F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(order[s["kind"]].alias("k"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
                          lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(by_kind).alias("spans"), listed(F.col("added")).alias("added"))
