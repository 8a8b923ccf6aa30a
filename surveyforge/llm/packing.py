"""Packs documents into training sequences next to documents about the same things.

Documents are read in blocks of a bounded number of tokens. Each block gets a BM25 inverted index
over its token ids, one shard of the index of the corpus. The longest unused document seeds a
sequence, its best-scoring unused neighbours fill the window, and the last one is cut so that no
place stays empty; its rest waits for another sequence. What does not fill a window at the end of a
block goes on to the next, so a task pads one sequence at most.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

WINDOW = 4096
#: Ends each document.
END_ID = 2
BLOCK_TOKENS = 1 << 21
#: Terms of a seed that are looked up, rarest first.
QUERY_TERMS = 32
K1, B = 1.2, 0.75
CACHED_WORDS = 1_000_000


def word_tokenizer() -> str:
    """Path of the word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Token ids of texts through a lower-casing byte-pair tokenizer file that marks word ends.

    No token of such a file holds a space, so texts are encoded word by word, and the ids of words seen
    before are remembered; the memory is emptied when full. Words of letters only skip the tokenizer's
    text rules and go straight to its merges.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        # The file writes each byte as a visible character: itself, or one from 256 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in token.removesuffix("</w>")) + b"\0" * token.endswith("</w>"): i
                 for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.merges = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        if not self.known:
            self._learn([".", ","])
        self._learn([word for word in set().union(*split) if word not in self.known])
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids, words)), "<u4") for words in split]

    def _learn(self, new: list[str]) -> None:
        odd = []
        for word in new:
            bare = word[:-1] if word[-1:] in (".", ",") else word
            plain = normalize("NFC", bare).lower()
            if not plain.isalpha() or "\u03a3" in bare:  # a capital sigma's lower case depends on its place
                odd.append(word)
                continue
            if plain not in self.known:
                self.known[plain] = array("I", self.merges.encode_ordinary(plain + "\0")).tobytes()
            self.known[word] = self.known[plain] + (self.known[word[-1]] if bare != word else b"")
        for a in range(0, len(odd), 10_000):
            part = odd[a:a + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.known[word] = array("I", found.ids).tobytes()


class Shard:
    """BM25 inverted index over the token ids of one block of documents."""

    def __init__(self, docs: list[np.ndarray]):
        sizes = np.array([len(d) for d in docs])
        terms = np.concatenate(docs).astype(np.int64)
        key, tf = np.unique(terms * len(docs) + np.repeat(np.arange(len(docs)), sizes), return_counts=True)
        self.doc, self.size = (key % len(docs)).astype(np.int32), len(docs)
        term = key // len(docs)
        self.terms, self.first, held = np.unique(term, return_index=True, return_counts=True)
        self.ends = self.first + held
        idf = np.log1p((len(docs) - held + 0.5) / (held + 0.5))
        self.weight = np.repeat(idf, held) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[self.doc] / max(sizes.mean(), 1)))
        self.rarity = np.where(held > 1, idf, 0)  # a term that no other document has finds nothing
        self.by_doc = np.argsort(self.doc, kind="stable")
        self.doc_ends = np.searchsorted(self.doc[self.by_doc], np.arange(len(docs) + 1))
        self.term_of = np.repeat(np.arange(len(self.terms)), held)

    def scores(self, doc: int) -> np.ndarray:
        """BM25 score of every document of the shard for the rarest terms of ``doc``."""
        own = self.term_of[self.by_doc[self.doc_ends[doc]:self.doc_ends[doc + 1]]]
        if len(own) > QUERY_TERMS:
            own = own[np.argpartition(-self.rarity[own], QUERY_TERMS)[:QUERY_TERMS]]
        found = np.concatenate([np.arange(self.first[t], self.ends[t]) for t in own if self.rarity[t] > 0] or [np.zeros(0, int)])
        return np.bincount(self.doc[found], self.weight[found], self.size)


def fill_windows(docs: list[np.ndarray], starts: list[int], last: bool) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length). Unless ``last``, an unfilled end is left out."""
    start = np.array(starts)
    left = np.array([len(d) for d in docs]) - start
    for i in np.flatnonzero(left >= WINDOW).tolist():
        while left[i] >= WINDOW:
            yield [(i, int(start[i]), WINDOW)]
            start[i] += WINDOW
            left[i] -= WINDOW
    index, waiting = Shard(docs), int(left.sum())
    for seed in np.argsort(-left, kind="stable").tolist():
        while left[seed] and (waiting >= WINDOW or last):
            window, free = [], WINDOW

            def take(i: int, n: int) -> None:
                window.append((i, int(start[i]), n))
                start[i] += n
                left[i] -= n

            n = int(left[seed])
            take(seed, n)
            free -= n
            score = index.scores(seed)
            while free and waiting > WINDOW - free:
                open_ = np.flatnonzero(left)
                if len(open_) > 64:
                    open_ = open_[np.argpartition(-score[open_], 64)[:64]]
                near = open_[np.argsort(-score[open_], kind="stable")].tolist()
                for i in near:
                    n = int(left[i])
                    if n <= free:
                        take(i, n)
                        free -= n
                for i in near:
                    if free and left[i]:
                        n = min(free, int(left[i]))
                        take(i, n)
                        free -= n
            waiting -= WINDOW - free
            yield window


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Pieces of documents in sequences of at most 4,096 tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor has. Returns per piece the id,
    ``start`` (the document's tokens before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and, if ``with_ids``,
    the ``ids``. Every token lies in exactly one piece. A null or empty text is its end token alone.
    Repeated rows are packed as often as they occur. Other columns are ignored; an empty table gives
    no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + (", ids array<int>" if with_ids else ""))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, made = WordTokenizer(tokenizer), TaskContext.get().partitionId() << 36
        ids, docs, starts, held = [], [], [], 0

        def emit(last: bool) -> pa.RecordBatch:
            nonlocal made, ids, docs, starts, held
            rows, reached = [], list(starts)
            for window in fill_windows(docs, starts, last):
                offset = 0
                for i, a, n in window:
                    piece = docs[i][a:a + n]
                    rows.append((ids[i], a, n, zlib.crc32(piece), len(docs[i]), made, offset, *([piece] if with_ids else [])))
                    offset += n
                    reached[i] = a + n
                made += 1
            rest = [i for i, d in enumerate(docs) if reached[i] < len(d)]
            ids, docs, starts = ([x[i] for i in rest] for x in (ids, docs, reached))
            held = sum(len(d) for d in docs)
            columns = list(zip(*rows, strict=True)) or [[]] * (7 + with_ids)
            types = [id_type] + [pa.int64()] * 6 + [pa.list_(pa.int32())] * with_ids
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                   [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for a in range(0, len(batch), 256):
                part = batch.slice(a, 256)
                for key, found in zip(part.column(0).to_pylist(), words.encode(part.column(1).to_pylist()), strict=True):
                    ids.append(key)
                    docs.append(np.append(found, np.uint32(END_ID)))
                    starts.append(0)
                    held += len(docs[-1])
                    if held >= BLOCK_TOKENS:
                        yield emit(False)
        if docs:
            yield emit(True)

    return docs.select(id_col, text_col).mapInArrow(packed, schema)
