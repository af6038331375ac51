"""Benchmark passages inside documents, by a prefix-filtered containment join."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.tables import join_large, map_rows, read_table, stash
from rillet.llm.words import alnum_words, mix, word_hashes

#: Slots of the filters that go to every task; their size does not depend on the data.
SLOTS = 1 << 22
#: Word counts that a task gathers before it passes them on.
FLUSH = 500_000
_OFFSET, _LENGTH = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def slot(words: np.ndarray, offset: int = 0, length: int = 0) -> np.ndarray:
    """Filter slot of a word, or of a word at an offset in a window of a given length."""
    place = np.uint64((offset * _OFFSET + length * _LENGTH) % 2**64)
    return (mix(words + place) & np.uint64(SLOTS - 1)).astype(np.int64)


def slot_filter(slots: DataFrame) -> np.ndarray:
    """A filter of ``SLOTS`` flags; the driver receives at most that many distinct numbers."""
    flags = np.zeros(SLOTS, bool)
    flags[slots.toDF("slot").distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    return flags


def _split_items(window_words: int):
    """Every window of an item: its digest and, for each word, the word's hash and offset."""
    def split(rows: dict) -> list:
        out = [[], [], [], [], []]
        for item, text in zip(rows["item_id"], rows["text"]):
            words = alnum_words(text)
            length = min(window_words, len(words))
            hashes = word_hashes(words).view(np.int64)
            for at in range(len(words) - length + 1 if words else 0):
                for column, value in zip(out, (item, digest(words[at:at + length]), length, hashes[at:at + length].tolist(), at)):
                    column.append(value)
        return out

    return split


def digest(words: list[bytes]) -> bytes:
    """128 bits that stand for a sequence of words."""
    return xxhash.xxh3_128_digest(b" ".join(words))


def _document_counts(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """In how many documents each word of the benchmark stands (``word``, ``n``)."""
    packed = np.packbits(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags, found = np.unpackbits(packed).view(bool), Counter()
        for batch in batches:
            for text in batch.column(0):
                hashes = word_hashes(list(set(alnum_words(text.as_py()))))
                found.update(hashes[flags[slot(hashes)]].view(np.int64).tolist())
                if len(found) > FLUSH:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found = Counter()
        if found:
            yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _finder(rare: np.ndarray, placed: np.ndarray, lengths: list[int]):
    """Windows of a document whose rarest word stands where a benchmark window has it."""
    rare, placed = np.packbits(rare), np.packbits(placed)
    cache: list[np.ndarray] = []

    def find(rows: dict) -> list:
        if not cache:
            cache.extend(np.unpackbits(x).view(bool) for x in (rare, placed))
        texts, counts, found = [], [], []
        for text in rows["text"]:
            words = alnum_words(text)
            hashes = word_hashes(words)
            at = np.flatnonzero(cache[0][slot(hashes)])
            windows = set()
            for length in lengths if len(at) else ():
                for offset in range(length):
                    starts = at[cache[1][slot(hashes[at], offset, length)]] - offset
                    windows.update((s, length) for s in starts[(starts >= 0) & (starts <= len(words) - length)].tolist())
            texts.append(xxhash.xxh3_128_digest(b" ".join(words)))
            counts.append(len(words))
            found.append([{"start": s, "length": n, "digest": digest(words[s:s + n])} for s, n in sorted(windows)])
        return [rows["doc_id"], counts, texts, found]

    return find


def find_contamination(docs: DataFrame, items: DataFrame, window_words: int = 13, percent: int = 5) -> DataFrame:
    """Documents that repeat passages of benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  A window is ``window_words`` consecutive words of an item;
    an item with fewer words is one window.  Returns one row per document:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``n_items`` and ``item_ids`` (items with windows in the text, sorted as
    strings) and ``contaminated`` (hit words are at least ``percent`` of all).
    Null and empty texts have no words and are clean; without items all are.

    Containment of a whole window needs all its words, so its rarest word alone is
    the necessary prefix.  Words are ordered by the number of documents they stand
    in.  A document's window is looked up only where such a word stands at the
    offset the benchmark has it at, and is confirmed by a 128-bit digest of the
    window's words.  What goes to every task are two filters of fixed size.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    windows = stash(map_rows(items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")),
                             _split_items(window_words),
                             "item_id string, digest binary, length int, words array<long>, at int"), "item-windows")
    unique = windows.groupBy("digest").agg(F.first("words").alias("words"))
    slots = lambda df, fn: slot_filter(map_rows(df, fn, "slot long"))
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    as_hash = lambda x: np.array(x, np.int64).view(np.uint64)
    counts = _document_counts(docs, slots(vocabulary, lambda r: [slot(as_hash(r["word"]))]))
    rank = Window.partitionBy("digest").orderBy(F.coalesce("n", F.lit(0)), "word", "offset")
    prefix = stash(unique.select("digest", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
                   .join(counts, "word", "left").withColumn("rank", F.row_number().over(rank))
                   .where("rank = 1").select("word", "offset", "length").distinct(), "prefixes")
    lengths = sorted(r["length"] for r in prefix.select("length").distinct().collect())
    rare = slots(prefix, lambda r: [slot(as_hash(r["word"]))])
    placed = slots(prefix, lambda r: [[int(slot(as_hash([w]), o, n)[0]) for w, o, n in zip(r["word"], r["offset"], r["length"])]])

    scanned = stash(map_rows(docs, _finder(rare, placed, lengths),
                             "doc_id long, n_words long, content binary,"
                             " found array<struct<start:int,length:int,digest:binary>>"), "document-windows")
    places = scanned.where("size(found) > 0").select("content", F.explode("found").alias("w")).select("content", "w.*").distinct()
    hits = places.join(windows.select("digest", "item_id").distinct(), "digest")
    covered = F.aggregate(F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, w: F.struct(
        (s["n"] + F.greatest(F.lit(0), w["end"] - F.greatest(s["end"], w["start"]))).alias("n"),
        F.greatest(s["end"], w["end"]).alias("end")))["n"]
    per_text = hits.groupBy("content").agg(
        F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("spans"),
        F.array_sort(F.collect_set(F.coalesce("item_id", F.lit("")))).alias("item_ids"))
    return (join_large(scanned.select("doc_id", "n_words", "content"),
                       per_text.select("content", covered.cast("long").alias("n_hit"), "item_ids"), "content", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents; the items found are given as a digest."""
    found = find_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
