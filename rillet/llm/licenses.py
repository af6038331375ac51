"""License notices in texts, by an exact containment join with notice templates."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tables import map_rows, read_table
from rillet.llm.words import alnum_words

#: Phrases whose words must stand consecutively, with the label they give.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening sentences of common license notices, with their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "you may not use this file except in compliance with the License": "apache-2",
    "licensed under the GNU General Public License, version 3": "gpl-3",
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This is free and unencumbered software released into the public domain": "unlicense",
}


def template_counts(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each word of the templates stands."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(vocabulary.intersection(alnum_words(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counts.collect()}


class Templates:
    """Templates with their words in the order of rarity, ready to be looked up."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], counts: dict[bytes, int], threshold: float):
        rare = lambda w: (counts.get(w, 0), w)
        self.phrases: dict[bytes, list] = defaultdict(list)
        for phrase, label in phrases.items():
            words = alnum_words(phrase)
            first = min(words, key=rare)
            self.phrases[first].append((words.index(first), words, label))
        self.notices: dict[bytes, list] = defaultdict(list)
        for notice, label in notices.items():
            words = sorted(set(alnum_words(notice)), key=rare)
            need = ceil(threshold * len(words))
            for at, word in enumerate(words[:len(words) - need + 1]):
                self.notices[word].append((at, words, need, len(alnum_words(notice)), label))
        self.keys = frozenset(self.phrases) | frozenset(self.notices)

    def scan(self, text: str | None) -> dict:
        """Phrase places, and for every notice label the best containment that suffices."""
        words = alnum_words(text)
        places, blocks = [], {}
        if not self.keys.isdisjoint(words):
            known = set()
            for i, word in enumerate(words):
                if word not in self.keys:
                    continue
                for offset, phrase, label in self.phrases.get(word, ()):
                    if i >= offset and words[i - offset:i - offset + len(phrase)] == phrase:
                        places.append({"start": i - offset, "label": label})
                for at, notice, need, length, label in self.notices.get(word, ()):
                    # Blocks are twice the notice long and overlap by half: a passage as long as it lies whole in one.
                    for block in {max(0, i // length - 1), i // length}:
                        key = (label, length, block)
                        if key in known or len(words) - block * length < need:
                            continue
                        inside = set(words[block * length:(block + 2) * length])
                        # A block whose first common word is this one can share only the words after it.
                        if len(notice) - at < need or any(w in inside for w in notice[:at]):
                            continue
                        known.add(key)
                        common = len(inside.intersection(notice))
                        if common >= need:
                            blocks[label] = max(blocks.get(label, 0.0), common / len(notice))
        return {"n_words": len(words), "places": sorted(places, key=lambda p: p["start"]),
                "blocks": [{"label": k, "containment": v} for k, v in sorted(blocks.items())]}


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  threshold: float = 0.8) -> DataFrame:
    """License phrases and notices in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``places`` (word position and label of every
    phrase) and ``blocks`` (labels of the notices of which a text block holds at least
    ``threshold`` of the distinct words, with the best containment).  Null and empty
    texts have no words and no finds; other columns are ignored.

    Template words are ordered by the number of documents they stand in.  A block
    that suffices must hold one of a template's rarest words, so all others are
    skipped; length and position in that order rule out more before sets are compared.
    """
    vocabulary = frozenset(w for t in [*phrases, *notices] for w in alnum_words(t))
    templates = Templates(phrases, notices, template_counts(docs, vocabulary), threshold)

    def scan(rows: dict) -> list:
        found = [templates.scan(t) for t in rows["text"]]
        return [rows["doc_id"], *([f[k] for f in found] for k in ("n_words", "places", "blocks"))]

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), scan,
                    "doc_id long, n_words long, places array<struct<start:long,label:string>>,"
                    " blocks array<struct<label:string,containment:double>>")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of all documents, with the places of known phrases."""
    found = find_licenses(read_table(spark, sf_dir, "documents"))
    joined = lambda *labels: F.concat_ws(",", F.array_sort(F.array_distinct(F.concat(*labels))))
    base, more = F.col("places.label"), F.col("blocks.label")
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
                        joined(base).alias("base_labels"), joined(base, more).alias("labels"),
                        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"))
