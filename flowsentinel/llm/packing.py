"""Training sequences of equal size from tokenised documents, by multiway differencing.

Documents longer than a sequence are cut into whole sequences; what is left over
is gathered until it fills a group of sequences. The Karmarkar-Karp method shares
a group's pieces out: every piece starts as a partition with one filled window,
and the two partitions with the largest spread merge, the fullest windows of one
with the emptiest of the other, until one near-equal partition is left.
If its fullest window exceeds the capacity, the group gets one window more.
"""

from __future__ import annotations

import heapq
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from flowsentinel.llm.words import text_chunks

#: Sequences that share one differencing run.
GROUP = 256
#: Words whose ids a worker remembers, and the longest of them.
KNOWN_WORDS, KNOWN_BYTES = 600_000, 64
CHUNK_BYTES = 4 << 20
_MARK = b"\x01"


class WordIds:
    """Token ids of texts as little-endian 32-bit bytes, remembered by word.

    For tokenizers that normalise to lower-case NFC, drop white space, split letters
    from other characters and mark the end of each such part in the vocabulary: a
    text's ids are those of its words in turn.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True  # their strings in a text are ordinary text
        self.mark = self.whole.encode(_MARK.decode(), add_special_tokens=False).ids[0]
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.ends = np.zeros(self.whole.get_vocab_size(), bool)
        self.ends[[i for token, i in self.whole.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {b"": b""}
        self.older: dict[bytes, bytes] = {}

    def _learn_letters(self, words: list[bytes]) -> None:
        """Words of lower-case letters only: each is one part, whose last id ends it."""
        for i in range(0, len(words), 1000):
            some = words[i : i + 1000]
            found = self.letters.encode_batch_fast([[w.decode() for w in some]], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found[0].ids, "<u4")
            self._cut(some, ids, np.flatnonzero(self.ends[ids]) + 1, 0)

    def _learn_others(self, words: list[bytes]) -> None:
        """Any words, each followed by a mark that is a token of its own."""
        plain = [w for w in words if _MARK not in w]
        for i in range(0, len(plain), 200):
            some = plain[i : i + 200]
            ids = np.array(self._whole(b" %b " % _MARK, [*some, b""]), "<u4")
            self._cut(some, ids, np.flatnonzero(ids == self.mark), 1)
        for word in words:
            if _MARK in word:
                self.known[word] = np.array(self._whole(b"", [word]), "<u4").tobytes()

    def _whole(self, between: bytes, words: list[bytes]) -> list[int]:
        return self.whole.encode(between.join(words).decode(), add_special_tokens=False).ids

    def _cut(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray, skipped: int) -> None:
        data, begin = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist(), strict=True):
            self.known[word] = data[begin:end]
            begin = end + 4 * skipped

    def _learn(self, words: list[bytes]) -> None:
        """Punctuation after a word's letters is a part of its own, so such words share the ids of their letters."""
        parts, letters, others = [], set(), set()
        for word in words:
            core = word.rstrip(b".,;:!?")
            if core.isalpha() and core.islower() or _plain_letters(core):
                letters.add(core)
                if core != word:
                    parts.append((word, core, word[len(core) :]))
            else:
                others.add(word)
        others.update(rest for _, _, rest in parts)
        self._learn_letters(list(letters - self.known.keys()))
        self._learn_others(list(others - self.known.keys()))
        for word, core, rest in parts:
            self.known[word] = self.known[core] + self.known[rest]

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        # Case is dropped after letters and accents have joined, so texts with loose accents keep theirs until then.
        split = [(t if b"\xcc" in t or b"\xcd" in t else t.lower()).split() for t in (t or b"" for t in texts)]
        if len(self.known) > KNOWN_WORDS // 2:  # words not met since the last time are forgotten
            self.known, self.older = {b"": b""}, self.known
        new = set().union(*split) - self.known.keys()
        met = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in met)
        self._learn(list(new - met))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))
        for word in [w for w in new if len(w) > KNOWN_BYTES]:
            self.known.pop(word, None)


def _plain_letters(word: bytes) -> bool:
    """Only lower-case letters that Python and tokenizers treat alike."""
    text = word.decode()
    return text.isalpha() and text.islower() and max(text) < "\u0530" and is_normalized("NFC", text) and text.lower() == text


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def share_out(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window of every piece, by differencing over ``windows`` partial sums."""
    pieces, order = len(lengths), count()
    heap = []
    for piece, length in enumerate(lengths.tolist()):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], nodes[0] = length, piece
        heap.append((-length, next(order), sums, nodes))
    heapq.heapify(heap)
    merged, free = [], pieces
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        sums, others = sums + other[::-1], others[::-1]
        both = (nodes >= 0) & (others >= 0)
        new = np.where(nodes >= 0, nodes, others)
        new[both] = np.arange(free, free + both.sum())
        merged.append((new[both], nodes[both], others[both]))
        free += int(both.sum())
        fullest = np.argsort(-sums, kind="stable")
        sums = sums[fullest] - sums[fullest[-1]]
        heapq.heappush(heap, (-int(sums[0]), next(order), sums, new[fullest]))
    window = np.zeros(free, np.int64)
    for _, _, _, nodes in heap:
        window[nodes[nodes >= 0]] = np.flatnonzero(nodes >= 0)
    for new, left, right in reversed(merged):
        window[left] = window[right] = window[new]
    return window[:pieces]


def level(lengths: np.ndarray, window: np.ndarray, windows: int, capacity: int) -> list[tuple[int, int, int, int]]:
    """``(window, piece, from, length)`` with what exceeds a window's capacity cut off for windows with room."""
    sums = np.bincount(window, lengths, windows).astype(np.int64)
    out, spare = [], []
    for piece in np.argsort(lengths, kind="stable").tolist():  # the shortest pieces give way first
        w, length = int(window[piece]), int(lengths[piece])
        over = min(max(0, int(sums[w]) - capacity), length)
        sums[w] -= over
        if over < length:
            out.append((w, piece, 0, length - over))
        if over:
            spare.append((piece, length - over, over))
    room = ((w, capacity - int(sums[w])) for w in np.argsort(sums, kind="stable").tolist() if sums[w] < capacity)
    w, free = next(room, (0, 0))
    for piece, start, length in spare:
        while length:
            if not free:
                w, free = next(room)
            cut = min(free, length)
            out.append((w, piece, start, cut))
            start, length, free = start + cut, length - cut, free - cut
    return out


def fill_windows(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """``(window, piece, from, length)``: near-equal windows, none above ``capacity``.

    There are as many windows as the tokens need; one more as soon as they exceed the capacity of all.
    """
    windows = max(1, -(-int(lengths.sum()) // capacity))
    return level(lengths, share_out(lengths, windows), windows, capacity)


class _Packer:
    """Cuts one task's documents into pieces and gives them places in sequences."""

    def __init__(self, task: int, capacity: int):
        self.capacity = capacity
        self.sequence = task << 32
        self.waiting: list[tuple] = []
        self.gathered = 0
        self.out: list[tuple] = []

    def _place(self, sequence: int, offset: int, doc: object, tokens: bytes, start: int, length: int, of: int) -> None:
        self.out.append((doc, start, length, zlib.crc32(tokens), of, self.sequence + sequence, offset))

    def add(self, doc: object, tokens: bytes) -> None:
        total, start = len(tokens) // 4, 0
        while total - start >= self.capacity:
            end = start + self.capacity
            self._place(0, 0, doc, tokens[4 * start : 4 * end], start, self.capacity, total)
            self.sequence, start = self.sequence + 1, end
        while start < total:
            length = min(total - start, GROUP * self.capacity - self.gathered)
            self.waiting.append((doc, tokens[4 * start : 4 * (start + length)], start, length, total))
            self.gathered, start = self.gathered + length, start + length
            if self.gathered == GROUP * self.capacity:
                self.close()

    def close(self) -> None:
        """Share out what has gathered."""
        if not self.waiting:
            return
        offsets: dict[int, int] = {}
        for window, piece, begin, length in fill_windows(np.array([w[3] for w in self.waiting]), self.capacity):
            doc, tokens, start, _, total = self.waiting[piece]
            offset = offsets.get(window, 0)
            self._place(window, offset, doc, tokens[4 * begin : 4 * (begin + length)], start + begin, length, total)
            offsets[window] = offset + length
        self.sequence += max(offsets) + 1
        self.waiting, self.gathered = [], 0


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``capacity`` tokens.

    Each row of ``docs`` is tokenised whole, ended by ``end_id`` and cut where
    sequences end; a null text is empty and gives the end alone. Every task fills
    sequences of its own, so only its last group can leave some unfilled. ``start``
    counts the document's ids before the piece, ``ids_crc32`` checks the piece's ids
    as little-endian 32-bit numbers, and ``offset`` is its place in the sequence.
    ``tokenizer``: a tokenizers file, ``word_bpe_49k.json`` in ``$TOKENIZER_DIR`` if not given.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = struct.pack("<I", end_id)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(TaskContext.get().partitionId(), capacity)
        id_type = None

        def placed() -> pa.RecordBatch:
            rows, packer.out = packer.out, []
            columns = [pa.array([r[0] for r in rows], id_type)] + [pa.array([r[i] for r in rows], pa.int64()) for i in range(1, 7)]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for b in batches:
            id_type = b.column(0).type
            for a, z in text_chunks(b.column(1), CHUNK_BYTES):
                ids = b.column(0).slice(a, z - a).to_pylist()
                for doc, tokens in zip(ids, word_ids(path).encode(b.column(1).slice(a, z - a).cast(pa.binary()).to_pylist()), strict=True):
                    packer.add(doc, tokens + end)
            if packer.out:
                yield placed()
        packer.close()
        if packer.out:
            yield placed()

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(batch, schema)
