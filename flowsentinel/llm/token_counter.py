"""Token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton over the vocabulary lists every piece that ends at each
character. Going through the text, the best score up to each character and the
number of its pieces are enough to count: of equal scores the piece that begins
first wins, and a character that no piece covers alone costs ten less than the
lowest score and counts as its bytes where the vocabulary has pieces for them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flowsentinel.llm.words import text_chunks

SPACE = "▁"
#: Stretches between spaces whose counts a worker remembers, and the longest of them.
KNOWN_PARTS, KNOWN_CHARS = 400_000, 64
CHUNK_BYTES = 4 << 20


class UnigramCounter:
    """Best score and piece count of texts under ``pieces`` and their scores."""

    def __init__(self, pieces: dict[str, float], bytes_known: bool):
        self.bytes_known = bytes_known
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        # No piece goes on after a space that follows other characters, so these parts can be counted alone.
        inner = any(SPACE in p.lstrip(SPACE) for p in pieces)
        breaks = any("\n" in p and len(p) > 1 for p in pieces)
        self.parts = re.compile("(?s).+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+" if breaks else f"{SPACE}*[^{SPACE}\n]+|{SPACE}*\n|{SPACE}+")
        self.known: dict[str, tuple[float, int]] = {}

    def count_part(self, text: str) -> tuple[float, int]:
        """Score and pieces of the best way to cut ``text``."""
        none = float("-inf")
        scores, counts, ends_unknown = [0.0] + [none] * len(text), [0] * (len(text) + 1), [False] * (len(text) + 1)
        matches = self.automaton.iter(text) if len(self.automaton) else iter(())
        last, found = next(matches, (len(text), None))
        for at, char in enumerate(text):
            best, pieces, alone = none, 0, False
            while last == at:
                length, score = found
                alone |= length == 1
                total = scores[at + 1 - length] + score
                if total > best:  # longer pieces come first
                    best, pieces = total, counts[at + 1 - length] + 1
                last, found = next(matches, (len(text), None))
            if not alone and scores[at] + self.unknown > best:
                best, ends_unknown[at + 1] = scores[at] + self.unknown, True
                pieces = counts[at] + (len(char.encode()) if self.bytes_known else 0 if ends_unknown[at] else 1)
            scores[at + 1], counts[at + 1] = best, pieces
        return scores[-1], counts[-1]

    def count(self, text: str | None) -> tuple[float, int]:
        """Score and pieces of a whole text; spaces are marked and one stands before it."""
        score, pieces = 0.0, 0
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            found = self.known.get(part)
            if found is None:
                found = self.count_part(part)
                if len(part) <= KNOWN_CHARS:
                    if len(self.known) >= KNOWN_PARTS:
                        self.known.clear()
                    self.known[part] = found
            score, pieces = score + found[0], pieces + found[1]
        return score, pieces


@lru_cache(1)
def counter(path: str) -> UnigramCounter:
    """Of the ordinary pieces of a sentencepiece model file."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return UnigramCounter({model.id_to_piece(i): model.get_score(i) for i in plain}, any(model.is_byte(i) for i in ids))


def count_tokens(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, score)`` of every row; a null or empty text has no tokens.

    ``model``: a sentencepiece file, ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR`` if
    not given. Its pieces and scores are read as a unigram vocabulary.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    kind = docs.schema[id_col].dataType.simpleString()

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, end in text_chunks(b.column(1), CHUNK_BYTES):
                found = [counter(path).count(t.as_py()) for t in b.column(1).slice(start, end - start)]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(start, end - start), pa.array([n for _, n in found], pa.int64()), pa.array([s for s, _ in found], pa.float64())],
                    ["doc_id", "n_tokens", "score"],
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(batch, f"doc_id {kind}, n_tokens bigint, score double")
