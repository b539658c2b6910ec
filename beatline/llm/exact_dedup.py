"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is a polynomial over its bytes.  Chunks are hashed on
their own and combine by length-shifted arithmetic, so a huge document is
hashed by many tasks.  Documents that share a fingerprint are then compared
chunk by chunk; the comparison is an aggregation, so a group of any size is
never gathered in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.grouping import small, with_group_summary
from beatline.llm.text import slices, utf8
from beatline.session import stage

CHUNK_BYTES = 1 << 20

#: Two primes below 2^31 and a base for each.
MODULI = ((2147483647, 1103515245), (2147483629, 214013))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def chunk_hashes(data: np.ndarray, offsets: np.ndarray, modulus: int, base: int) -> np.ndarray:
    """The polynomial hash of every row's bytes: the sum of ``(byte + 1) * base^(bytes after it)``."""
    out = np.zeros(len(offsets) - 1, np.int64)
    longest = int(np.diff(offsets).max(initial=0))
    powers = np.ones(max(longest, 1), np.int64)
    have = 1
    while have < longest:  # doubles the table of powers
        more = min(have, longest - have)
        powers[have:have + more] = powers[:more] * pow(base, have, modulus) % modulus
        have += more
    for i, j in slices(offsets):
        at = offsets[i:j + 1] - offsets[i]
        sizes = np.diff(at)
        after = np.repeat(at[1:], sizes) - 1 - np.arange(at[-1])
        terms = (data[offsets[i]:offsets[j]].astype(np.int64) + 1) * powers[after]
        full = sizes > 0
        if full.any():
            out[i:j][full] = np.add.reduceat(terms, at[:-1][full]) % modulus
    return out


def _fingerprints(chunks: DataFrame, carried: list[str], moduli: tuple[tuple[int, int], ...]) -> DataFrame:
    """Replace ``chunk`` by its hashes, shifted by the ``after`` bytes that follow it in its document."""
    (p1, b1), (p2, b2) = moduli

    def hashed(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("chunk"))
            after = batch.column("after").to_numpy()
            cols = [batch.column(c) for c in carried]
            for modulus, base in ((p1, b1), (p2, b2)):
                h = chunk_hashes(data, offsets, modulus, base)
                for k in np.flatnonzero(after):
                    h[k] = int(h[k]) * pow(base, int(after[k]), modulus) % modulus
                cols.append(pa.array(h))
            yield pa.RecordBatch.from_arrays(cols, names=[*carried, "h1", "h2"])

    kept = chunks.select(*carried)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return chunks.select(*carried, "chunk", "after").mapInArrow(hashed, f"{fields}, h1 long, h2 long")


def _split(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """One row per chunk of ``norm``; an empty text has one empty chunk."""
    start = F.col("chunk_no") * chunk_bytes
    return (texts.withColumn("chunk_no", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("n_bytes") / chunk_bytes) - 1, F.lit(0)))))
            .withColumn("chunk", F.substring(F.col("norm").cast("binary"), (start + 1).cast("int"), F.lit(chunk_bytes)))
            .withColumn("after", F.greatest(F.col("n_bytes") - start - chunk_bytes, F.lit(0)))
            .drop("norm"))


def fingerprint(texts: DataFrame, chunk_bytes: int, moduli: tuple[tuple[int, int], ...]) -> DataFrame:
    """Add ``h1`` and ``h2`` to every row of (id, row_no, sha, n_bytes, norm), whatever its length."""
    carried = ["id", "row_no", "sha", "n_bytes"]
    short = (texts.filter(F.col("n_bytes") <= chunk_bytes)
             .withColumn("chunk", F.col("norm").cast("binary")).withColumn("after", F.lit(0).cast("long")))
    long = _split(texts.filter(F.col("n_bytes") > chunk_bytes), chunk_bytes).repartition("row_no", "chunk_no")
    joined = (_fingerprints(long, carried, moduli).groupBy(*carried)
              .agg(*[(F.sum(h) % p).alias(h) for h, (p, _) in zip(("h1", "h2"), moduli)]))
    return _fingerprints(short, carried, moduli).unionByName(joined)


def mark_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                chunk_bytes: int = CHUNK_BYTES, moduli: tuple[tuple[int, int], ...] = MODULI) -> DataFrame:
    """Which documents repeat another one's text, ignoring the case of A-Z.

    One row per input row: the id, ``keep_id`` (the largest id with this text),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.  A null
    text counts as empty.  Exactly one row of a group is kept, also when its id
    repeats; a null id is kept only if all ids of the group are null.  Other
    columns are ignored.
    """
    norm = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)
    texts = (documents.select(F.col(id_col).alias("id"), norm.alias("norm"))
             .withColumn("n_bytes", F.octet_length("norm").cast("long")))
    numbered = (texts.withColumn("row_no", F.monotonically_increasing_id())
                .withColumn("sha", F.sha2(F.col("norm").cast("binary"), 256)))
    digests = stage(fingerprint(numbered, chunk_bytes, moduli).withColumn("print", F.col("h1") * 2 ** 31 + F.col("h2")).drop("h1", "h2"), "exact-dedup")
    key = ["print", "n_bytes"]

    # Texts come back for repeated fingerprints only and are compared chunk by
    # chunk: a group's smallest and largest chunk differ if any two do.
    repeated = stage(digests.groupBy(*key).agg(F.count("*").alias("n")).filter("n > 1").drop("n"), "exact-dedup-repeated")
    suspects = digests.join(small(repeated), key, "left_semi").select(F.col("id").alias("_id"), *key).distinct()
    back = texts.withColumnRenamed("n_bytes", "_n").join(
        small(stage(suspects, "exact-dedup-suspects")), F.col("id").eqNullSafe(F.col("_id")) & (F.col("_n") == F.col("n_bytes")))
    clashes = (_split(back, chunk_bytes).groupBy(*key, "chunk_no").agg((F.min("chunk") != F.max("chunk")).alias("differs"))
               .filter("differs").select(*key).distinct().withColumn("clash", F.lit(True)))

    # Different texts under one fingerprint fall apart by their digest.
    keyed = (digests.join(small(stage(clashes, "exact-dedup-clashes")), key, "left")
             .withColumn("apart", F.when(F.col("clash"), F.col("sha")).otherwise("")).drop("clash"))
    grouped = with_group_summary(
        keyed, [*key, "apart"], "row_no",
        {"n": F.count("*"), "top": F.max(F.struct("id", "row_no"))},
        {"group_size": F.sum("n"), "keep": F.max("top")})
    return grouped.select(F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
                          (F.col("row_no") == F.col("keep.row_no")).alias("kept"), F.col("sha").alias("text_sha256"))


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the copy that stays, the size of its group and the digest of its text."""
    return mark_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
