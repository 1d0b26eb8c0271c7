"""License notices in texts, exact by words and fuzzy by characters.

A notice with up to ``k`` errors contains one of its ``k + 1`` parts unchanged.
These parts are searched first; where one stands, the regex library checks the
few characters around it for the whole notice with bounded edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentinel.llm.words import ALNUM, hash_words, text_bytes, text_chunks, word_bounds, word_hashes, words_per_text

#: Notices found by their words, whatever stands between them, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices found with errors, and their labels.
NOTICES = {
    "under the mit license": "mit",
    "apache license, version 2": "apache-2",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "gnu general public license": "gpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
}
#: One error is allowed for so many characters.
PER_ERROR = 10
CHUNK_BYTES = 4 << 20

MATCH = "struct<label:string,start:bigint,end:bigint,errors:bigint>"


def seeds(notice: str, errors: int) -> list[tuple[int, bytes]]:
    """``(offset, part)``: the notice cut into one part more than it may have errors."""
    edges = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, notice[a:b].encode()) for a, b in zip(edges, edges[1:], strict=False)]


def _places(data: bytes, notice: str, errors: int, begins: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(text, from, to)``: bytes around each place that may hold the notice, in order."""
    found = {}  # the parts of an unchanged notice all point to one place
    for offset, part in seeds(notice, errors):
        at = data.find(part)
        while at >= 0:
            found.setdefault(at - offset, at)
            at = data.find(part, at + 1)
    for start in sorted(found):
        text = int(np.searchsorted(begins, found[start], "right")) - 1
        # an edit may put in a letter of up to four bytes
        yield text, max(start - 4 * errors, int(begins[text])), min(start + len(notice) + 4 * errors, int(begins[text + 1]))


def fuzzy_matches(data: np.ndarray, begins: np.ndarray) -> list[tuple[int, str, int, int, int, float]]:
    """``(text, label, start, end, errors, likeness)`` of notices with errors, in characters.

    Of matches of one notice that overlap, the one with the fewest errors counts.
    """
    low, out, characters = data.tobytes().lower(), [], None
    for notice, label in NOTICES.items():
        errors = len(notice) // PER_ERROR
        pattern = regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors}}}")
        kept = []
        for text, a, b in _places(low, notice, errors, begins):
            while a < b and low[a] & 0xC0 == 0x80:
                a += 1
            m = pattern.search(low[a:b].decode(errors="ignore"))
            if m is None:
                continue
            if characters is None:  # before each byte
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)])
            before, wrong = int(characters[a] - characters[begins[text]]), sum(m.fuzzy_counts)
            new = (text, label, before + m.start(), before + m.end(), wrong, 1 - wrong / len(notice))
            if not kept or kept[-1][0] != text or kept[-1][3] <= new[2]:
                kept.append(new)
            elif wrong < kept[-1][4]:
                kept[-1] = new
        out += kept
    return out


def find_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``row`` (all its columns) and the notices its whole text holds.

    ``n_words`` and ``n_base`` count words and places of :data:`PHRASES`, whose first
    and last start is ``first_word`` and ``last_word``. ``base_labels`` are their
    labels, ``labels`` also those of ``matches``, the notices found with errors;
    ``score`` is the likeness of the best one, 1 for a phrase and 0 for none. Null
    and wordless texts hold nothing.
    """
    phrases = [(hash_words(p.split()), label) for p, label in PHRASES.items()]
    names = ["row", "n_words", "n_base", "first_word", "last_word", "base_labels", "matches", "score"]

    def chunk(rows: pa.RecordBatch) -> pa.RecordBatch:
        data, begins = text_bytes(rows.column(1))
        starts, ends = word_bounds(data, begins, ALNUM)
        first, hashes, n = words_per_text(starts, begins), word_hashes(data, starts, ends), len(rows)
        places, labels = [[] for _ in range(n)], [set() for _ in range(n)]
        for words, label in phrases:
            at = np.flatnonzero(hashes[: max(0, len(hashes) - len(words) + 1)] == words[0])
            for k in range(1, len(words)):
                at = at[hashes[at + k] == words[k]]
            text = np.searchsorted(first, at, "right") - 1
            inside = at + len(words) <= first[text + 1]
            for t, w in zip(text[inside].tolist(), (at - first[text])[inside].tolist(), strict=True):
                places[t].append(w)
                labels[t].add(label)
        matches, score = [[] for _ in range(n)], [float(bool(p)) for p in places]
        for t, label, start, end, wrong, likeness in fuzzy_matches(data, begins):
            matches[t].append({"label": label, "start": start, "end": end, "errors": wrong})
            score[t] = max(score[t], likeness)
        match = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int64())])
        columns = [
            pa.array(np.diff(first), pa.int64()),
            pa.array([len(p) for p in places], pa.int64()),
            pa.array([min(p, default=None) for p in places], pa.int64()),
            pa.array([max(p, default=None) for p in places], pa.int64()),
            pa.array([sorted(x) for x in labels], pa.list_(pa.string())),
            pa.array(matches, pa.list_(match)),
            pa.array(score, pa.float64()),
        ]
        return pa.RecordBatch.from_arrays([rows.column(0), *columns], names)

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, end in text_chunks(b.column(1), CHUNK_BYTES):
                yield chunk(b.slice(start, end - start))

    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    found = rows.mapInArrow(
        batch,
        f"row {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        f"base_labels array<string>, matches array<{MATCH}>, score double",
    )
    return found.withColumn("labels", F.array_sort(F.array_union("base_labels", F.transform("matches", lambda m: m["label"]))))
