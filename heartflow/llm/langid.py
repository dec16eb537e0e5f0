"""Language of words and texts by a linear-chain conditional random field.

A word's features are its prefixes and suffixes, the letter pairs and triples
in it, and the word itself (the lexicon), hashed into a table of weights for
each language.  Learned transitions tie neighbouring words together, so that a
text that switches languages is labelled in stretches.  Forward-backward gives
each word's distribution over languages.

A word is a run of letters, of which every ``LONGEST`` count as a word of their
own.  In scripts that put no spaces between words, every ``UNSPACED_WORD`` do, so
that a phrase weighs about as much as in other scripts.

Training takes excerpts of at most ``SAMPLE`` texts with known languages, drawn
from all over each text, so that a shared header counts for no more than its
part of the text.  It cuts them into runs of a few words and joins runs of
different texts, so that the transitions learn where languages change.

A text is labelled in chains of ``CHAIN`` words, each with its own ends.  Its
language is the one with the most words in expectation, and the score is that
share.  A text that is null or has no letter is ``und`` with score 0.

Fewer than ``CHAIN`` labelled words teach nothing: the model is not ``learned``,
and its languages are equally likely for every text.  Without any labelled text
it has no languages, and every text is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heartflow.llm.tables import bounded_sample
from heartflow.session import ship_package
from heartflow.sources.tables import read_table

SAMPLE = 2_000
# Characters of a passage, and passages in the excerpt of a long text.
PASSAGE = 100
PASSAGES = 8
UNDETERMINED = "und"
LETTER = r"[\p{L}\p{M}]"
LONGEST = 40
UNSPACED_WORD = 3
UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
WORDS = regex.compile(f"{LETTER}{{1,{LONGEST}}}")
MIXED_WORDS = regex.compile(f"(?V1)[{LETTER}--[{UNSPACED}]]{{1,{LONGEST}}}|[{LETTER}&&[{UNSPACED}]]{{1,{UNSPACED_WORD}}}")
# Blocks that hold all letters of those scripts; much faster to look for.
MAYBE_UNSPACED = re.compile("[\u0e00-\u1fff\u2e80-\U0001b2ff\U00020000-\U0003ffff]")
SLOTS = 1 << 18
CHAIN = 64
# Words whose scores a task remembers; more than two stretches of text can hold.
REMEMBERED = 1_000_000
STRETCH = 1_000_000


def words_of(text: str) -> list[str]:
    return (MIXED_WORDS if MAYBE_UNSPACED.search(text) else WORDS).findall(text)


def features(word: str) -> list[int]:
    """Slots of a word's features."""
    word = word.lower()
    edged = f"<{word}>"
    names = {edged[i : i + n] for n in (2, 3) for i in range(len(edged) - n + 1)}
    names |= {edged[:4], edged[-4:], edged[:5], edged[-5:], "=" + word}
    return [crc32(n.encode()) % SLOTS for n in names]


def forward_backward(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For chains of equal length (chains, words, languages): each word's
    distribution, and the expected moves between languages.  Words whose scores
    are all zero carry no evidence and may pad a chain."""
    weight = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, behind = np.empty_like(weight), np.ones_like(weight)
    ahead[:, 0] = weight[:, 0] / weight[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, weight.shape[1]):
        now = ahead[:, t - 1] @ step * weight[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(weight.shape[1] - 2, -1, -1):
        now = (behind[:, t + 1] * weight[:, t + 1]) @ step.T
        behind[:, t] = now / now.sum(axis=1, keepdims=True)
    each = ahead * behind
    each /= each.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (behind * weight)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return each, pairs.sum(axis=(0, 1))


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    weights: np.ndarray  # slots, languages
    moves: np.ndarray  # from, to

    @property
    def learned(self) -> bool:
        """Whether it can tell languages apart."""
        return bool(self.weights.any())

    def word_scores(self, words: list[str]) -> np.ndarray:
        found = [features(w) for w in words]
        starts = np.cumsum([0, *map(len, found)])[:-1]
        return np.add.reduceat(self.weights[np.concatenate(found).astype(np.int64)], starts)


def train(texts: list[str], labels: list[str], rounds: int = 5, seed: int = 0) -> Model:
    """Fits weights and transitions to spliced chains by gradient steps."""
    languages = tuple(sorted(set(labels)))
    rng, number = np.random.default_rng(seed), {name: i for i, name in enumerate(languages)}
    runs = []
    for text, label in zip(texts, labels, strict=True):
        words = words_of(text)
        while words:
            length = int(rng.integers(4, 40))
            runs.append((words[:length], number[label]))
            words = words[length:]
    rng.shuffle(order := np.arange(len(runs)))
    words = [w for i in order for w in runs[i][0]]
    truth = np.array([runs[i][1] for i in order for _ in runs[i][0]], dtype=np.int64)
    count = len(words) // CHAIN * CHAIN
    model = Model(languages, np.zeros((SLOTS, len(languages)), dtype=np.float32), np.zeros((len(languages),) * 2))
    if not count:
        return model
    slots = [np.array(features(w)) for w in words[:count]]
    truth = truth[:count].reshape(-1, CHAIN)
    seen, seen_moves, one = np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6), np.eye(len(languages))
    for _ in range(rounds):
        for at in np.array_split(rng.permutation(len(truth)), max(1, len(truth) // 64)):
            parts = [slots[c * CHAIN + k] for c in at for k in range(CHAIN)]
            where, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
            scores = np.add.reduceat(model.weights[where], np.r_[0, np.flatnonzero(np.diff(owner)) + 1])
            each, moves = forward_backward(scores.reshape(len(at), CHAIN, -1).astype(np.float64), model.moves)
            gap = (one[truth[at]] - each).reshape(len(parts), -1)[owner]
            rows, back = np.unique(where, return_inverse=True)
            slope = np.stack([np.bincount(back, gap[:, k], len(rows)) for k in range(len(languages))], axis=1)
            seen[rows] += slope**2
            model.weights[rows] += 0.3 * slope / np.sqrt(seen[rows]) - 1e-3 * model.weights[rows]
            met = np.zeros_like(moves)
            np.add.at(met, (truth[at][:, :-1], truth[at][:, 1:]), 1)
            seen_moves += (met - moves) ** 2
            model.moves[:] += 0.3 * (met - moves) / np.sqrt(seen_moves)
    return model


class Labeller:
    """Labels the words of texts; remembers the scores of words it has met."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.known: dict[str, int] = {}
        self.scores = np.zeros((REMEMBERED, len(model.languages)))

    def numbers(self, words: list[str]) -> np.ndarray:
        new = list(set(words) - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(set(words))
        if new:
            first, last = len(self.known), len(self.known) + len(new)
            self.known.update(zip(new, range(first, last), strict=True))
            self.scores[first:last] = self.model.word_scores(new)
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))

    def words(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The distribution over languages of each word of each sequence."""
        lengths = np.array([len(s) for s in sequences], dtype=np.int64)
        numbers = self.numbers([w for s in sequences for w in s])
        # Every sequence starts a chain; words without evidence fill its last one.
        room = -(-lengths // CHAIN) * CHAIN
        place = np.arange(len(numbers)) + np.repeat(np.cumsum(room - lengths) - (room - lengths), lengths)
        scores = np.zeros((int(room.sum()), len(self.model.languages)))
        scores[place] = self.scores[numbers]
        each, _ = forward_backward(scores.reshape(-1, CHAIN, scores.shape[1]), self.model.moves)
        return np.split(each.reshape(scores.shape)[place], np.cumsum(lengths)[:-1])

    def texts(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text."""
        totals = np.zeros((len(texts), len(self.model.languages)))
        held: list[list[str]] = []
        owners: list[int] = []

        def settle() -> None:
            for owner, each in zip(owners, self.words(held), strict=True):
                totals[owner] += each.sum(axis=0)
            held.clear()
            owners.clear()

        for i, text in enumerate(texts):
            for at in range(0, len(text or ""), STRETCH):
                if words := words_of(text[at : at + STRETCH]):
                    held.append(words)
                    owners.append(i)
                if sum(map(len, held[-50:])) >= STRETCH // 8 or len(held) >= 50:
                    settle()
        if held:
            settle()
        best, sums = totals.argmax(axis=1), totals.sum(axis=1)
        return [(self.model.languages[b], float(t[b] / n)) if n else (UNDETERMINED, 0.0) for b, t, n in zip(best, totals, sums, strict=True)]


def excerpt(text: str) -> str:
    """A short text, or words from a passage in each of ``PASSAGES`` equal parts."""
    part = len(text) / PASSAGES
    if part <= PASSAGE:
        return text
    places = np.random.default_rng(len(text)).random(PASSAGES) * (part - PASSAGE) + np.arange(PASSAGES) * part
    # A passage may cut its first and last word.
    return " ".join(w for at in places.astype(int).tolist() for w in words_of(text[at : at + PASSAGE])[1:-1])


def fit(texts: DataFrame, text: Column, label: Column, key: Column) -> Model:
    """A model of labelled texts; a hash of ``key`` and text decides on the sample."""
    ship_package(texts.sparkSession)

    def excerpts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(excerpt)

    drawn = F.pandas_udf(excerpts, "string", F.PandasUDFType.SCALAR_ITER)
    known = texts.filter(text.isNotNull() & label.isNotNull())
    known = known.select(drawn(text).alias("text"), label.alias("label"), key.alias("key"), F.xxhash64(text).alias("print"))
    sample = bounded_sample(known, SAMPLE, "key", "print").toPandas()
    return train(sample["text"].tolist(), sample["label"].tolist())


def identify(texts: DataFrame, model: Model, text: Column) -> DataFrame:
    """The rows as ``row``, with ``lang_pred`` and ``score`` of their whole text."""
    spark = texts.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(shared.value) if shared.value.languages else None
        for batch in batches:
            found = labeller.texts(batch.tolist()) if labeller else [(UNDETERMINED, 0.0)] * len(batch)
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    found = F.pandas_udf(labelled, "lang_pred string, score double", F.PandasUDFType.SCALAR_ITER)
    row = F.struct(*[F.col(f"`{c}`") for c in texts.columns]).alias("row")
    return texts.select(row, found(text).alias("found")).select("row", "found.lang_pred", "found.score")


def held_out(key: Column) -> Column:
    """A quarter of all documents, from which nothing is learned."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_model(docs: DataFrame) -> Model:
    key = F.col("doc_id")
    return fit(docs.filter(~held_out(key)), F.col("text"), F.col("lang"), key)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs.select("doc_id", "text"), language_model(docs), F.col("text"))
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")
