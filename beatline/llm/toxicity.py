"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities of a lexicon, its nearness to second-person words, and
rates of capitals, punctuation and obfuscated words.  The lexicon is learned from
labelled documents: words and word beginnings that mark toxic texts, in any
language, each with the evidence for it.  Isotonic regression turns the trees'
output into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.grouping import small
from beatline.llm.text import slices, utf8
from beatline.session import stage

#: Labelled documents used for training, at most about this many.
SAMPLE_DOCUMENTS = 12_000
CANDIDATE_TERMS = 50_000
LEXICON_TERMS = 5_000
MIN_DOCUMENTS = 3
FOLDS = 2

#: Words whose terms a task keeps at hand, since few words make up most of any text.
REMEMBERED_WORDS = 1 << 15

#: Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset(w.encode() for w in (
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu toi ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros vuestro").split())
NEAR_WORDS = 5

_PREFIXES = (4, 5, 6, 7, 8)
_LETTERS = bytes(b if 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))
_CAPITALS = bytes(range(0x41, 0x5B))
_SMALL = bytes(range(0x61, 0x7B))
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# 1: letters, 2: what stands in for letters inside a word.
_SHAPE = np.zeros(256, np.uint8)
_SHAPE[[*_CAPITALS, *_SMALL, *range(0x80, 256)]] = 1
_SHAPE[[*b"0134578@$*!"]] = 2

#: The dense features, in order.
FEATURES = ("words", "evidence", "evidence_sum", "hits", "density", "near_you", "second_person", "capitals", "punctuation", "exclamations", "obfuscated")


def words_of(text: bytes) -> list[bytes]:
    return text.decode().lower().encode().translate(_LETTERS).split()


def terms_of(word: bytes) -> list[bytes]:
    """The word itself and its beginnings, which end in ``*``."""
    return [word, *(word[:k] + b"*" for k in _PREFIXES if len(word) > k)]


class Lexicon:
    """Terms with the evidence that they mark toxic texts."""

    def __init__(self, terms: dict[bytes, float]):
        self.whole = {t: e for t, e in terms.items() if not t.endswith(b"*")}
        self.beginnings = {t[:-1]: e for t, e in terms.items() if t.endswith(b"*")}
        self.lengths = sorted({len(t) for t in self.beginnings})
        self.evidence = lru_cache(REMEMBERED_WORDS)(self._evidence)

    def _evidence(self, word: bytes) -> float:
        best = self.whole.get(word, 0.0)
        for k in self.lengths:
            if k >= len(word):
                break
            best = max(best, self.beginnings.get(word[:k], 0.0))
        return best


def text_features(text: bytes, obfuscated: int, lexicon: Lexicon) -> list[float]:
    words = words_of(text)
    n, size, different = max(1, len(words)), max(1, len(text)), set(words)
    # Most texts hold few marked words, so each word is judged once and places are looked up only where needed.
    marked = {w: e for w in different if (e := lexicon.evidence(w)) > 0}
    hits = [(k, marked[w]) for k, w in enumerate(words) if w in marked] if marked else []
    addressed = [] if SECOND_PERSON.isdisjoint(different) else [k for k, w in enumerate(words) if w in SECOND_PERSON]
    near = 0
    if hits and addressed:
        at = np.array(addressed)
        where = np.array([k for k, _ in hits])
        next_one = np.searchsorted(at, where)
        gap = np.minimum(np.abs(at[np.minimum(next_one, len(at) - 1)] - where), np.abs(at[np.maximum(next_one - 1, 0)] - where))
        near = int((gap <= NEAR_WORDS).sum())
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    letters = capitals + len(text) - len(text.translate(None, _SMALL))
    return [math.log1p(len(words)), max((e for _, e in hits), default=0.0), math.log1p(sum(e for _, e in hits)), math.log1p(len(hits)), len(hits) / n,
            near / n, len(addressed) / n, capitals / max(1, letters), (len(text) - len(text.translate(None, _PUNCTUATION))) / size,
            text.count(b"!") / size, obfuscated / n]


def _obfuscated(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per row, the places where a digit or sign stands between two letters."""
    out = np.zeros(len(offsets) - 1, np.int64)
    for i, j in slices(offsets):
        shape = _SHAPE[data[offsets[i]:offsets[j]]]
        at = np.flatnonzero((shape[:-2] == 1) & (shape[1:-1] == 2) & (shape[2:] == 1)) + offsets[i]
        out[i:j] = np.maximum(np.searchsorted(at, offsets[i + 1:j + 1] - 2) - np.searchsorted(at, offsets[i:j]), 0)
    return out


def with_features(texts: DataFrame, lexicons: list[dict[bytes, float]]) -> DataFrame:
    """Replace ``text`` by ``features``; the column ``lexicon`` tells which of the lexicons to use."""
    carried = [c for c in texts.columns if c != "text"]
    shared = texts.sparkSession.sparkContext.broadcast(lexicons)

    def featured(batches):
        use = [Lexicon(t) for t in shared.value]
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            which, odd = batch.column("lexicon").to_pylist(), _obfuscated(data, offsets)
            rows = [text_features(data[offsets[i]:offsets[i + 1]].tobytes(), int(odd[i]), use[which[i]]) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.array(rows, pa.list_(pa.float64()))], names=[*carried, "features"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(*carried).schema.fields)
    return texts.mapInArrow(featured, f"{fields}, features array<double>")


def _term_counts(examples: DataFrame, only: set[bytes] | None = None) -> DataFrame:
    """Documents per (term, group), counted within each task first."""
    shared = examples.sparkSession.sparkContext.broadcast(only)

    def flushed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([t for t, _ in counts], pa.binary()), pa.array([g for _, g in counts], pa.int32()),
                                           pa.array(list(counts.values()), pa.int64())], names=["term", "cell", "n"])

    def counted(batches):
        wanted = shared.value
        counted_terms = lru_cache(REMEMBERED_WORDS)(lambda word: tuple(t for t in terms_of(word) if wanted is None or t in wanted))
        counts: Counter = Counter()
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for i, cell in enumerate(batch.column("cell").to_pylist()):
                words = set(words_of(data[offsets[i]:offsets[i + 1]].tobytes()))
                counts.update((t, cell) for t in {t for w in words for t in counted_terms(w)})
                if len(counts) > 200_000:
                    yield flushed(counts)
                    counts.clear()
        yield flushed(counts)

    return examples.select("text", "cell").mapInArrow(counted, "term binary, cell int, n long").groupBy("term", "cell").agg(F.sum("n").alias("n"))


def evidence(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """Log-likelihood ratio for a term that is more frequent in toxic documents, 0 for others."""
    if toxic < MIN_DOCUMENTS or toxic * n_clean <= 5 * clean * n_toxic:
        return 0.0
    share = (toxic + clean) / (n_toxic + n_clean)
    return 2 * (toxic * math.log(toxic / n_toxic / share) + (clean * math.log(clean / n_clean / share) if clean else 0.0))


def learn_lexicons(examples: DataFrame) -> list[dict[bytes, float]]:
    """A lexicon from all (text, toxic, fold) rows, and one without each fold."""
    cells = examples.withColumn("cell", (F.col("fold") * 2 + F.col("toxic")).cast("int"))
    found = (_term_counts(cells.filter("toxic = 1")).groupBy("term").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_DOCUMENTS)
             .orderBy(F.desc("n"), "term").limit(CANDIDATE_TERMS).collect())
    counts: dict[bytes, list[int]] = {bytes(r["term"]): [0] * (2 * FOLDS) for r in found}
    for r in _term_counts(cells, set(counts)).collect():
        counts[bytes(r["term"])][r["cell"]] = r["n"]
    totals = [0] * (2 * FOLDS)
    for r in cells.groupBy("cell").count().collect():
        totals[r["cell"]] = r["count"]
    lexicons = []
    for left_out in (None, *range(FOLDS)):
        use = [f for f in range(FOLDS) if f != left_out]
        scored = {t: evidence(sum(c[2 * f + 1] for f in use), sum(c[2 * f] for f in use), sum(totals[2 * f + 1] for f in use), sum(totals[2 * f] for f in use)) for t, c in counts.items()}
        lexicons.append(dict(sorted(((t, e) for t, e in scored.items() if e > 0), key=lambda x: (-x[1], x[0]))[:LEXICON_TERMS]))
    return lexicons


@dataclass
class ToxicityModel:
    """A fitted scorer; without labels of both classes, ``trees`` is missing and every score is ``base_rate``."""

    lexicon: dict[bytes, float]
    base_rate: float
    trees: object = None
    calibration: object = None

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, from 0 to 1, to every row; null and empty texts are scored as texts without words."""
        if self.trees is None:
            return documents.withColumn("score", F.lit(self.base_rate))
        carried = [c for c in documents.columns if c not in (text_col, "score")]
        texts = documents.select(F.struct(*carried).alias("row"), F.col(text_col).alias("text"), F.lit(0).alias("lexicon"))
        scored = _trees_output(self.trees, with_features(texts, [self.lexicon]))
        calibrated = self.calibration.transform(scored)
        return calibrated.select("row.*", F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0)).alias("score"))


def _trees_output(trees, rows: DataFrame) -> DataFrame:
    scored = trees.transform(rows.withColumn("features", array_to_vector("features")))
    return scored.withColumn("margin", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from ``labels`` (id, ``toxic`` 0 or 1), from a sample of about ``sample_documents`` of them drawn by a hash of the id.

    Texts that repeat count once.  The features of a training text come from a
    lexicon that has not seen its fold, so the trees learn how far to trust it.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_documents / max(1, labels.count()))
    picked = stage(known.filter(F.pmod(F.xxhash64(F.lit(7), "_id"), F.lit(1_000_000)) < share * 1_000_000), "toxicity-labels")
    examples = stage(documents.join(small(picked), F.col(id_col) == F.col("_id")).select(F.coalesce(text_col, F.lit("")).alias("text"), "toxic")
                     .withColumn("key", F.xxhash64("text")).dropDuplicates(["key", "toxic"])
                     .withColumn("fold", F.pmod(F.col("key"), F.lit(FOLDS)).cast("int")), "toxicity-examples")
    totals = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    base_rate = totals.get(1, 0) / max(1, sum(totals.values()))
    if len(totals) < 2:
        return ToxicityModel({}, base_rate)
    lexicons = learn_lexicons(examples)
    rows = stage(with_features(examples.select("text", "key", F.col("toxic").cast("double").alias("label"), (F.col("fold") + 1).alias("lexicon")), lexicons), "toxicity-features")
    part = F.pmod(F.shiftright("key", 8), F.lit(4))
    grown = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=5).fit(rows.filter(part != 0).coalesce(6).withColumn("features", array_to_vector("features")))
    # Few margins occur, each with many texts: they are averaged before the regression gathers equal ones in one task.
    margins = _trees_output(grown, rows).groupBy("margin").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("texts"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="texts", predictionCol="score").fit(margins)
    return ToxicityModel(lexicons[0], base_rate, grown, calibration)


def drop_toxic(documents: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their columns unchanged."""
    rows = documents.select(F.struct(*documents.columns).alias("document"), F.col(text_col).alias("text"))
    return model.score(rows).filter(F.col("score") < threshold).select("document.*")


def held_out(id_col: str):
    """Every fifth document, by the CRC of its id, is kept from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def toxic_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; labels of held-out documents are never used."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out("doc_id")))
    return model.score(docs).select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
