"""Cutting documents into training sequences whose lengths are powers of two.

A document of n tokens becomes full sequences of the greatest length and one sequence for
each binary digit of what is left.  So no sequence holds tokens of two documents, and none
needs padding.  Sequences of equal length are stored together: a trainer reads one length
at a time and puts as many sequences into a batch as make up the same number of tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm.tables import read_table
from rillet.session import new_run_dir

LONGEST = 4096
#: Appended to the ids of every document.
END_ID = 2
#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000
#: Documents that are encoded together.
PER_CALL = 512
PROBE = "It's the first Test, isn't it? (Of 24 or more...)\tYes!"

SEQUENCES = "doc_id long, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long"


class TextEncoder:
    """Token ids of texts.

    Many tokenizers encode each word by itself, whatever stands around it.  With such a one,
    a word that occurs again is looked up; with any other, whole texts are encoded.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self._forget()
        self.by_word = self._by_word(pa.array([PROBE]))[0].tolist() == self._encode([PROBE])[0].tolist()

    def _forget(self) -> None:
        #: The number of every word met so far; its ids are ``ids[ends[number] - size[number]:ends[number]]``.
        self.number: dict[str, int] = {}
        self.ids, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        return self._by_word(texts) if self.by_word else self._encode(texts.to_pylist())

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        apart = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([,.;:!?])", r"\1 \2")
        words = pc.ascii_split_whitespace(apart)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.number) > REMEMBERED:
            self._forget()
        new = [w for w in distinct if w not in self.number]
        if new:
            ids, size = self._encode(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.ids, self.size = np.append(self.ids, ids), np.append(self.size, size)
            self.ends = np.cumsum(self.size)
        place = np.fromiter(map(self.number.__getitem__, distinct), np.int64)[coded.indices.to_numpy()]
        count = self.size[place]
        ends = np.cumsum(count)
        flat = self.ids[np.repeat(self.ends[place] - ends, count) + np.arange(ends[-1])]
        return flat, np.diff(np.append(0, ends)[words.offsets.to_numpy()])


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> TextEncoder:
    return TextEncoder(tokenizer)


def binary_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Lengths of the sequences that ``tokens`` tokens are cut into, longest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def cut_documents(docs: DataFrame, tokenizer_file: str, longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """One row per sequence: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids``, ``ids_crc32`` (checksum of the ids as little-endian 32-bit numbers) and
    ``doc_tokens`` (the document's ids in all).

    Needs ``doc_id`` and ``text``; other columns are ignored.  Every id of a document stands in
    exactly one sequence, ``end_id`` last.  A text that is null or empty gives ``end_id``
    alone, and a repeated row is cut again.  ``longest`` is a power of two.  The driver
    reads ``tokenizer_file`` (of the tokenizers library) and sends it to the tasks.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, PER_CALL):
                rows = batch.slice(at, PER_CALL)
                flat, sizes = encode(pa.array(rows["text"].to_pylist(), pa.string()).fill_null(""))
                flat = np.insert(flat, np.cumsum(sizes), end_id).astype("<u4")
                lengths = [binary_lengths(n + 1, longest) for n in sizes.tolist()]
                pieces = np.array([len(p) for p in lengths])
                length = np.concatenate(lengths)
                ends = np.cumsum(length)
                raw = memoryview(flat).cast("B")
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"].take(pa.array(np.repeat(np.arange(len(pieces)), pieces))),
                    pa.array(ends - length - np.repeat(np.cumsum(sizes + 1) - sizes - 1, pieces)),
                    pa.array(length),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(flat.view("<i4"))),
                    pa.array([zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), length.tolist())], pa.int64()),
                    pa.array(np.repeat(sizes + 1, pieces)),
                ], names=["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, SEQUENCES)


def write_buckets(sequences: DataFrame, path: str) -> DataFrame:
    """Stores sequences below ``path``, one folder per length, and returns the stored table.

    Each sequence gets a ``sequence_id`` that no other has.
    """
    numbered = sequences.withColumn("sequence_id", F.monotonically_increasing_id())
    numbered.write.partitionBy("length").parquet(path)
    return sequences.sparkSession.read.schema(numbered.schema).parquet(path)


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as stored training sequences of up to 4096 tokens, without the ids.

    A sequence is one piece of a document, so every piece stands at offset 0.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    stored = write_buckets(cut_documents(read_table(spark, sf_dir, "documents"), tokenizer), new_run_dir(spark, "sequences"))
    return stored.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.lit(0).cast("long").alias("offset"))
