"""Byte-pair encoding with a given vocabulary of lower-cased words, and its decoding.

A word starts as a doubly linked list of its characters. A priority queue holds every
adjacent pair that may merge, by merge rank; entries whose symbols have changed since
are skipped. Decoding looks each id up in the vocabulary and joins the strings.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "word_bpe_49k.json"
# Encoded words that a worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
# str.split() also splits at these separators, which aren't white space in Unicode.
NOT_SPACES = "\x1c\x1d\x1e\x1f"
SPACES = regex.compile(r"[^\S\x1c-\x1f]+")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte value: itself, or else the next one from U+0100 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class Vocabulary:
    """Merge ranks, ids and split rules from a tokenizer file's JSON text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        splitter = parts["pre_tokenizer"]["pretokenizers"][0]
        self.pieces = regex.compile(splitter["pattern"]["Regex"])
        # Ids stand for symbols: of each byte within a word and at its end, of each merged pair by rank.
        alphabet = byte_alphabet()
        self.inner = [self.ids[char] for char in alphabet]
        self.last = [self.ids[char + self.word_end] for char in alphabet]
        self.merged = [self.ids[left + right] for left, right in model["merges"]]
        self.size = max(self.ids.values()) + 1
        self.ranks = {
            self.ids[left] * self.size + self.ids[right]: rank for rank, (left, right) in enumerate(model["merges"])
        }
        strings = {i: s for s, i in [*self.ids.items(), *self.special.items()]}
        self.strings = pa.array([strings.get(i) for i in range(max(strings) + 1)], pa.string())
        self.words: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: str) -> tuple[int, ...]:
        """The ids of one piece of text."""
        text = piece.encode()
        n, size, ranks = len(text), self.size, self.ranks
        symbols = [*map(self.inner.__getitem__, text[:-1]), self.last[text[-1]]]
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # The rank of the pair that starts at each symbol, and a queue of such ranks with their places.
        waiting = [ranks.get(left * size + right) for left, right in pairwise(symbols)] + [None]
        queue = [rank * n + at for at, rank in enumerate(waiting) if rank is not None]
        heapify(queue)
        while queue:
            rank, at = divmod(heappop(queue), n)
            if waiting[at] != rank:
                continue  # stale: one of the two symbols has merged with another neighbour
            gone = after[at]
            symbols[at], symbols[gone], waiting[at], waiting[gone] = self.merged[rank], -1, None, None
            after[at] = following = after[gone]
            if following < n:
                before[following] = at
            for left, right in ((before[at], at), (at, following)):
                if left >= 0 and right < n:
                    waiting[left] = rank = ranks.get(symbols[left] * size + symbols[right])
                    if rank is not None:
                        heappush(queue, rank * n + left)
        return tuple(symbol for symbol in symbols if symbol >= 0)

    def word_ids(self, word: str) -> tuple[int, ...]:
        """The ids of a run of characters without white space."""
        found = self.words.get(word)
        if found is None:
            pieces = [word] if word.isalpha() else self.pieces.findall(word)
            found = self.merge(word) if pieces == [word] else tuple(chain.from_iterable(map(self.word_ids, pieces)))
            if len(self.words) >= REMEMBERED_WORDS:
                self.words.clear()
            self.words[word] = found
        return found

    def plain_ids(self, text: str) -> chain:
        """The ids of a text without special tokens."""
        if not text.isascii():
            # Letters are lower-cased one by one; str.lower() alone would write a sigma at a word's end differently.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        words = SPACES.split(text.lower()) if any(char in text for char in NOT_SPACES) else text.lower().split()
        return chain.from_iterable(map(self.word_ids, filter(None, words)))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. Special tokens written in it get their own ids."""
        if not any(token in text for token in self.special):
            return np.fromiter(self.plain_ids(text), np.int32)
        ids: list = []
        at = 0
        for found in self.special_pattern.finditer(text):
            ids += [self.plain_ids(text[at : found.start()]), (self.special[found[0]],)]
            at = found.end()
        return np.fromiter(chain(*ids, self.plain_ids(text[at:])), np.int32)


@cache
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def read_definition(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoder(definition: str):
    """A column function from texts to arrays of token ids. Null counts as empty; an empty text has no tokens."""
    shared = SparkSession.active().sparkContext.broadcast(definition)  # one file of at most some megabytes

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(shared.value)
        ids = [vocabulary.encode(text.as_py() or "") for text in texts]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))

    return encode


def decoder(definition: str):
    """A column function from arrays of token ids to text: the vocabulary's strings, a space between two."""
    shared = SparkSession.active().sparkContext.broadcast(definition)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        strings = _vocabulary(shared.value).strings.take(ids.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(_offsets(ids), strings), " ")

    return decode


def _offsets(lists: pa.ListArray) -> np.ndarray:
    """Where each list starts in the flattened values; a null list counts as empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def tokenize(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every document, repeated and null rows included."""
    encode, decode = encoder(definition), decoder(definition)
    return documents.select("doc_id", encode("text").alias("ids")).withColumn("decoded", decode("ids"))


def token_digests(documents: DataFrame, definition: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of its decoded text."""
    return tokenize(documents, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_digests_query(spark: SparkSession, root: str) -> DataFrame:
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), read_definition())
