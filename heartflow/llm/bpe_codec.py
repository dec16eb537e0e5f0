"""Exact BPE encoding and decoding: speculate, then verify.

A word's tokens are first proposed by taking the longest token that fits, again
and again.  Such a proposal is right exactly if every two tokens next to each
other are what merging their letters together would leave, which is tested for
all pairs of a batch at once.  Only words with a pair that fails are merged
rule by rule.

The vocabulary is one of words in lower case: white space is dropped, and the
last letter of a word is a symbol of its own.  It is read where the query is
planned and sent to the tasks; its size is fixed by the tokenizer.  Special
strings inside a text become their special tokens.  A null or empty text has no
tokens.  Repeated rows and ids each keep their row.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heartflow.llm.token_counts import byte_letters
from heartflow.session import ship_package
from heartflow.sources.tables import read_table

# The split pattern of the vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Letters of which every Unicode version thinks alike.  Texts with others are
# prepared by the tokenizer library, whose tables decide.
SETTLED = r"[\0-\u052F\u05D0-\u074A\u2010-\u206F\u20A0-\u2B73\u3000-\u9FFF\uAC00-\uD7A3\U0001F300-\U0001FAFF]*+"
NEVER = 2**31
SYMBOLS = 9  # bits of a letter: 256 inside a word, 256 at its end
# Words a task remembers, and words it looks up at once.
REMEMBERED = 400_000
WORDS = 250_000
# Bytes of text that it holds as Python strings at once.
SLICE = 4_000_000


@dataclass(frozen=True)
class Codec:
    """Merge rules as arrays.  Rule ``r`` joins ``parts[r]``; tokens are letters
    (``letters`` of them) and then one for each rule, in order of rank."""

    source: str
    parts: np.ndarray
    letters: np.ndarray
    texts: tuple[str, ...]
    specials: dict[str, int]

    @staticmethod
    def read(path: str) -> Codec:
        with open(path, encoding="utf-8") as f:
            source = f.read()
        data = json.loads(source)
        model, added = data["model"], data["added_tokens"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        rules = [r.split(" ") if isinstance(r, str) else r for r in model["merges"]]
        parts = np.array([(vocab[a], vocab[b]) for a, b in rules], dtype=np.int64)
        merged = [vocab[a + b] for a, b in rules]
        splitting = [p.get("pattern", {}).get("Regex") for p in data["pre_tokenizer"]["pretokenizers"]]
        if splitting != [SPLIT, None] or merged != list(range(512, 512 + len(rules))) or data["decoder"] or any(t["normalized"] for t in added):
            raise ValueError(f"{path}: not a vocabulary of words with one rule for each token")
        letters = np.zeros(512, dtype=np.int64)
        for letter, byte in byte_letters().items():
            letters[byte], letters[256 + byte] = vocab[letter], vocab[letter + end]
        specials = {t["content"]: t["id"] for t in added}
        texts = {i: t for t, i in (vocab | specials).items()}
        return Codec(source, parts, letters, tuple(texts[i] for i in range(len(texts))), specials)

    @cached_property
    def rules(self) -> tuple[np.ndarray, np.ndarray]:
        """The rules' pairs, sorted, and their ranks."""
        keys = self.parts[:, 0] << 32 | self.parts[:, 1]
        order = np.argsort(keys)
        return keys[order], order

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys, order = self.rules
        at = np.minimum(np.searchsorted(keys, a << 32 | b), len(keys) - 1)
        return np.where(keys[at] == a << 32 | b, order[at], NEVER)

    def stable(self, a: np.ndarray, b: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether merging the letters of ``a`` and ``b`` by the rules before
        ``until`` leaves these two tokens.

        Seen backwards in time, the token made last is taken apart.  The two
        symbols then at the border lived until that moment; a rule that would
        have joined them earlier breaks the pair.  Among equal ranks the
        leftmost pair is joined first.
        """
        ok, at = np.ones(len(a), dtype=bool), np.arange(len(a))
        while len(at):
            broken = self.ranks(a, b) < until
            ok[at[broken]] = False
            go = ~broken & (np.maximum(a, b) >= 512)
            at, a, b = at[go], a[go], b[go]
            right = b >= a
            rule = np.maximum(a, b) - 512
            until = rule + right
            a, b = np.where(right, a, self.parts[rule, 1]), np.where(right, self.parts[rule, 0], b)
        return ok

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Steps from node and letter to node, sorted, and each node's token.
        Tokens that merging never makes of their own letters are left out."""
        made = self.stable(self.parts[:, 0], self.parts[:, 1], np.arange(len(self.parts))).tolist()
        spelled: list[list[int] | None] = [[i] for i in range(512)]
        steps: dict[int, int] = {}
        tokens = [-1]
        for rule, (a, b) in enumerate(self.parts.tolist()):
            whole = made[rule] and spelled[a] and spelled[b]
            spelled.append(spelled[a] + spelled[b] if whole else None)
        for token, word in enumerate(spelled):
            node = 0
            for letter in word or ():
                node = steps.setdefault(node << SYMBOLS | letter, len(tokens))
                if node == len(tokens):
                    tokens.append(-1)
            if word:
                tokens[node] = token
        keys = np.array(sorted(steps), dtype=np.int64)
        return keys, np.array([steps[k] for k in keys.tolist()]), np.array(tokens)

    def proposed(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and token of each longest match, from the first letter on."""
        keys, nodes, tokens = self.trie
        token, size = letters.copy(), np.ones(len(letters), dtype=np.int64)
        here, node, depth = np.arange(len(letters)), np.zeros(len(letters), dtype=np.int64), 0
        while len(here):
            step = node << SYMBOLS | letters[here + depth]
            at = np.minimum(np.searchsorted(keys, step), len(keys) - 1)
            hit = keys[at] == step
            here, node, depth = here[hit], nodes[at[hit]], depth + 1
            whole = tokens[node] >= 0
            token[here[whole]], size[here[whole]] = tokens[node[whole]], depth
            inside = here + depth < len(letters)
            here, node = here[inside], node[inside]
        after, starts, i = (np.arange(len(letters)) + size).tolist(), [], 0
        while i < len(letters):
            starts.append(i)
            i = after[i]
        return np.array(starts), token[starts]

    def merged(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the letters of several words by the rules, lowest rank first,
        each word's equal pairs together.  A new symbol only occurs in pairs of
        higher rank, so this keeps the order of the rules."""

        def ranks(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(symbols) - 1)
            return np.where((word[at] == word[after]) & (at < after), self.ranks(symbols[at], symbols[after]), NEVER)

        rank, done = ranks(np.arange(len(symbols))), []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            busy = lowest < NEVER
            if not busy.all():
                done.append((word[~busy], symbols[~busy]))
                symbols, word, rank, lowest = symbols[busy], word[busy], rank[busy], lowest[busy]
                if not len(symbols):
                    break
            # Of pairs that overlap, as in "aaa", every other one from the left.
            hit = np.flatnonzero(rank == lowest)
            count = np.arange(len(hit))
            hit = hit[(count - np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, count, 0))) % 2 == 0]
            symbols[hit] = 512 + rank[hit]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hit + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            hit -= np.arange(len(hit))
            changed = np.r_[hit, hit[hit > 0] - 1]
            rank[changed] = ranks(changed)
        words, found = np.concatenate([w for w, _ in done]), np.concatenate([f for _, f in done])
        order = np.argsort(words, kind="stable")
        return found[order], words[order]

    def tokens(self, words: list[bytes]) -> list[bytes]:
        """Each word's token ids, as 32-bit numbers."""
        ends = np.cumsum([len(w) for w in words])
        letters = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        letters[ends - 1] += 256
        letters = self.letters[letters]
        starts, found = self.proposed(letters)
        word = np.searchsorted(ends, starts, side="right")
        inner = np.flatnonzero(word[1:] == word[:-1])
        fits = self.stable(found[inner], found[inner + 1], np.full(len(inner), NEVER))
        edges = np.searchsorted(word, np.arange(len(words) + 1)).tolist()
        packed = found.astype("<u4").tobytes()
        out = [packed[4 * a : 4 * b] for a, b in pairwise(edges)]
        failed = np.zeros(len(words), dtype=bool)
        failed[word[inner[~fits]]] = True
        if failed.any():
            of = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
            symbols, of = self.merged(letters[failed[of]], of[failed[of]])
            packed, edges = symbols.astype("<u4").tobytes(), np.flatnonzero(np.diff(of, prepend=-1, append=-1)).tolist()
            for a, b in pairwise(edges):
                out[of[a]] = packed[4 * a : 4 * b]
        return out

    def decode(self, ids: bytes) -> str:
        """The tokens with a space between them, as a vocabulary without a decoder
        gives them back: word ends stay marked."""
        return " ".join(map(self.texts.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    @cached_property
    def encoder(self) -> Encoder:
        """One for all tasks of a Python worker."""
        return Encoder(self)


class Encoder:
    """Encodes texts and remembers the words it has met."""

    def __init__(self, codec: Codec) -> None:
        self.codec = codec
        self.split, self.settled = regex.compile(SPLIT), regex.compile(SETTLED)
        names = sorted(codec.specials, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.library = Tokenizer.from_str(codec.source)
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, in lists of bounded length."""
        if self.settled.fullmatch(text):
            text = text.lower() if text.isascii() else self.library.normalizer.normalize_str(text)
            if len(text) <= WORDS:
                yield self.split.findall(text)
                return
            found = (m[0] for m in self.split.finditer(text))
        else:
            text = self.library.normalizer.normalize_str(text)
            found = (text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text))
        while part := list(islice(found, WORDS)):
            yield part

    def pieces(self, texts: list[str]) -> Iterator[tuple[int, list[str] | bytes]]:
        """The words of each text, and its special tokens."""
        for i, text in enumerate(texts):
            for n, part in enumerate(self.special.split(text) if self.special else [text]):
                if n % 2:
                    yield i, np.array([self.codec.specials[part]], dtype="<u4").tobytes()
                else:
                    for words in self.words(part):
                        yield i, words

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(words)
        if new:
            self.known.update(zip(new, self.codec.tokens([w.encode() for w in new]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids, as 32-bit numbers."""
        out: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, list[str] | bytes]] = []

        def settle() -> None:
            self.learn({w for _, piece in held if isinstance(piece, list) for w in piece})
            for i, piece in held:
                out[i].append(piece if isinstance(piece, bytes) else b"".join(map(self.known.__getitem__, piece)))
            held.clear()

        size = 0
        for i, piece in self.pieces(texts):
            held.append((i, piece))
            size += len(piece)
            if size >= WORDS:
                settle()
                size = 0
        settle()
        return [b"".join(parts) for parts in out]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with few megabytes of text each."""
    sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    edges = np.flatnonzero(np.diff(sizes // SLICE, prepend=0)).tolist()
    for a, b in pairwise([0, *(e for e in edges if e), len(batch)]):
        yield batch.slice(a, b - a)


def encode_texts(docs: DataFrame, codec: Codec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key``, ``ids`` and ``decoded`` of every text: its token ids, as
    little-endian 32-bit numbers, and what these decode to."""
    ship_package(docs.sparkSession)
    codec.trie  # made once here, then sent along
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    source = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            for rows in slices(batch):
                ids = codec.encoder.encode(rows["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([rows["key"], pa.array(ids), pa.array(map(codec.decode, ids))], ["key", "ids", "decoded"])

    return source.mapInArrow(encoded, f"key {source.schema['key'].dataType.simpleString()}, ids binary, decoded string")


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, with digests of its ids and of what they decode
    to, by which another encoder can be held against this one."""
    codec = Codec.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encode_texts(read_table(spark, folder, "documents"), codec).select(
        F.col("key").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
