"""Byte-level BPE encoding and decoding with a public tokenizer file.

Encoding is by backtracking: an Aho-Corasick automaton finds every vocabulary
token inside a word, the longest token is taken at each position, and a token is
accepted only if it is compatible with the one before it. Two tokens are
compatible when merging their joined bytes gives just these two tokens again. A
sequence whose neighbours are all compatible is the one that the merge rules
give, so each position is visited once and the work is linear. Decoding looks
token bytes up in an offset table.

A null or empty text has no tokens. Texts are encoded whole; added tokens such as
``<|endoftext|>`` are recognised where their strings occur.
"""

from __future__ import annotations

import json
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from feedloom.llm.batches import add_columns

#: The word pattern of byte-level BPE files, with white space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
         rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Bytes of encoded chunks that a task remembers before it starts afresh, with some for each
#: chunk itself. Long chunks hardly ever return and are not remembered.
REMEMBERED, CHUNK_BYTES, LONGEST = 80_000_000, 200, 100


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Token bytes, merge order and added tokens of a byte-level BPE tokenizer file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"], before.get("type"), before.get("add_prefix_space"),
                spec["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("not a plain byte-level BPE tokenizer")
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        self.vocab = {bytes(byte_of[c] for c in t): i for t, i in model["vocab"].items()}
        self.added = {}
        for token in spec["added_tokens"]:
            if token["single_word"] or token["lstrip"] or token["rstrip"]:
                raise ValueError(f"unsupported added token {token['content']!r}")
            self.added[token["content"]] = token["id"]
        token_id = {t: i for t, i in model["vocab"].items()}
        self.rank, self.parts, self.born = {}, {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = token_id[left], token_id[right]
            self.rank[pair] = rank
            made = token_id[left + right]
            if made not in self.parts:
                self.parts[made], self.born[made] = pair, rank

    def offset_table(self) -> tuple[np.ndarray, np.ndarray]:
        """All token bytes in id order, and where each token starts."""
        names = self.vocab | {t.encode(): i for t, i in self.added.items()}
        by_id = {i: t for t, i in names.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        offsets = np.cumsum([0, *map(len, tokens)], dtype=np.int64)
        return np.frombuffer(b"".join(tokens), np.uint8), offsets


class Encoder(dict):
    """Maps a chunk of text to its token ids as little-endian 32-bit integers.

    Chunks seen before are remembered.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.held = 0
        self.v = vocabulary
        self.known = {t.decode("latin-1"): i for t, i in vocabulary.vocab.items()}
        self.names = {i: t for t, i in self.known.items()}
        self.finder = ahocorasick.Automaton()
        for token, i in self.known.items():
            self.finder.add_word(token, (len(token), i))
        self.finder.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.prefixes: dict[int, tuple[int, int] | None] = {}
        self.words = regex.compile(WORDS)
        self.wide = re.compile(rf"[{SPACE}] (?:[{SPACE}]|\Z)")
        self.added = (re.compile("(" + "|".join(
            map(re.escape, sorted(vocabulary.added, key=len, reverse=True))) + ")")
            if vocabulary.added else None)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens.

        Goes back in time from the finished tokens: undoing the later of the two
        merges that made the tokens at the border shows which tokens met there,
        and for how long. They must not have had a merge of their own in that time.
        """
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        rank, parts, born = self.v.rank, self.v.parts, self.v.born
        a, b = left, right
        a_until = b_until = len(rank)
        while True:
            merge = rank.get((a, b))
            if merge is not None and merge < a_until and merge <= b_until:
                answer = False
                break
            a_born, b_born = born.get(a, -1), born.get(b, -1)
            if a_born == b_born == -1:
                answer = True
                break
            if a_born > b_born:
                a, a_until = parts[a][1], a_born
            else:
                b, b_until = parts[b][0], b_born
        self.pairs[left, right] = answer
        return answer

    def shorter(self, match: tuple[int, int]) -> tuple[int, int] | None:
        """The longest token that begins the matched token and is shorter."""
        size, token = match
        if token not in self.prefixes:
            name = self.names[token]
            self.prefixes[token] = next(((k, self.known[name[:k]])
                                         for k in range(size - 1, 0, -1)
                                         if name[:k] in self.known), None)
        return self.prefixes[token]

    def tokens(self, word: str) -> list[int]:
        """Token ids of one word, given as one character per byte."""
        if word in self.known:
            return [self.known[word]]
        # The longest token at each position; later matches at a position are longer.
        choice: list[tuple[int, int] | None] = [None] * len(word)
        for end, match in self.finder.iter(word):
            choice[end + 1 - match[0]] = match
        taken: list[tuple[int, int]] = []
        dead: set[int] = set()
        pairs = self.pairs
        at, length, last = 0, len(word), -1
        while at < length:
            match = choice[at]
            while match:
                size, token = match
                if at + size not in dead:
                    fits = last < 0 or pairs.get((last, token))
                    if fits or fits is None and self.compatible(last, token):
                        break
                match = self.shorter(match)
            if match:
                taken.append(match)
                choice[at] = match
                at += size
                last = token
            elif taken:
                dead.add(at)
                match = taken.pop()
                at -= match[0]
                choice[at] = self.shorter(match)
                last = taken[-1][1] if taken else -1
            else:
                raise ValueError("the vocabulary lacks a byte of the text")
        return [token for _, token in taken]

    def __missing__(self, chunk: str) -> bytes:
        words = self.words.findall(chunk)
        if len(words) > 1:
            packed = b"".join(map(self.__getitem__, words))
        else:
            ids = [i for word in words for i in self.tokens(word.encode().decode("latin-1"))]
            packed = np.array(ids, "<u4").tobytes()
        if len(chunk) <= LONGEST:
            self.held += CHUNK_BYTES + len(chunk) + len(packed)
            if self.held > REMEMBERED:
                self.clear()
                self.held = CHUNK_BYTES + len(chunk) + len(packed)
            self[chunk] = packed
        return packed

    def plain(self, text: str) -> bytes:
        """Ids of a text without added tokens.

        A word takes at most one space, the one before it. So the text can be cut
        before every space, unless white space stands on both sides of one.
        """
        if self.wide.search(text):
            chunks = self.words.findall(text)
        else:
            first, *rest = text.split(" ")
            chunks = [first, *[" " + part for part in rest]]
        return b"".join(map(self.__getitem__, chunks))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, packed like those of a word."""
        if not text:
            return b""
        if self.added is None:
            return self.plain(text)
        return b"".join(np.array([self.v.added[part]], "<u4").tobytes() if k % 2
                        else self.plain(part) for k, part in enumerate(self.added.split(text)))


def encode(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit) of whole texts.

    ``tokenizer_file`` is read once here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = df.sparkSession.sparkContext.broadcast({"source": f.read()})

    def compute(texts: pa.Array) -> list:
        # A Python worker keeps the broadcast dict between tasks, and the encoder in it.
        kept = shared.value
        if "encoder" not in kept:
            kept["encoder"] = Encoder(Vocabulary(kept["source"]))
        ids = [kept["encoder"].encode(t) for t in texts.to_pylist()]
        return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]

    return add_columns(df, "n_tokens bigint, ids binary", compute, text)


def decode(df: DataFrame, tokenizer_file: str, ids: str = "ids",
           text: str = "decoded") -> DataFrame:
    """Add the text of packed token ids; ids of null are an empty text.

    Bytes that are not valid UTF-8 become the replacement character. An id
    outside the vocabulary is an error.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        blob, offsets = Vocabulary(f.read()).offset_table()
    table = df.sparkSession.sparkContext.broadcast((blob, offsets))

    def one(packed: bytes | None) -> str:
        data, start = table.value
        token = np.frombuffer(packed or b"", "<u4").astype(np.int64)
        size = start[token + 1] - start[token]
        before = np.cumsum(size) - size
        where = np.repeat(start[token] - before, size) + np.arange(int(size.sum()))
        return data[where].tobytes().decode("utf-8", "replace")

    def compute(column: pa.Array) -> list:
        return [pa.array([one(x) for x in column.to_pylist()], pa.string())]

    return add_columns(df, f"`{text}` string", compute, ids)
