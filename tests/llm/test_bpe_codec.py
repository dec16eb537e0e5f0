import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from heartflow.llm.bpe_codec import Codec, Encoder, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test: letters that merge in many ways, rare letters, marks
# next to special strings, and a text longer than a batch.
PIECES = {
    "few letters": ["a", "b", " ", "\n"],
    "common letters": list("etaoinshr"),
    "repeats": ["a", "aa", "!!", "ha", "lo", "ol", "o"],
    "marks": ["'s", "'", "..", "=", "<|endoftext|>", "<|ENDOFTEXT|>", "İ", "Σ", "22", " "],
    "rare letters": ["՘", "Ƛ", "\U0001df2b", "é", "é", "日本", "\U0001f600", " ", "x"],
}


@pytest.fixture(scope="module")
def codec():
    return Codec.read(PATH)


@pytest.mark.parametrize("kind", PIECES)
def test_ids_equal_the_tokenizer_library(codec, kind):
    draw = random.Random(kind)
    texts = ["", *("".join(draw.choices(PIECES[kind], k=draw.randrange(60))) for _ in range(1500))]
    want = [e.ids for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in Encoder(codec).encode(texts)] == want


def test_pairs_that_fit_are_those_that_merging_leaves(codec):
    draw = np.random.default_rng(3)
    a, b = draw.integers(0, 2000, (2, 4000))
    inner = np.array(["</w>" not in t for t in codec.texts[:2000]])
    a, b = a[inner[a]], b[inner[a]]

    def letters(token):
        return [token] if token < 512 else [x for part in codec.parts[token - 512].tolist() for x in letters(part)]

    spelled = [letters(x) + letters(y) for x, y in zip(a.tolist(), b.tolist(), strict=True)]
    symbols, pair = codec.merged(np.concatenate(spelled), np.repeat(np.arange(len(a)), [len(w) for w in spelled]))
    merged = [symbols[pair == i].tolist() == [a[i], b[i]] for i in range(len(a))]
    assert codec.stable(a, b, np.full(len(a), 2**31)).tolist() == merged
    assert 0 < sum(merged) < len(merged)


def test_texts_come_back_with_marked_word_ends(spark, codec):
    library = Tokenizer.from_file(PATH)
    long = "several thousand words of one text, " * 60_000
    rows = [(1, None, "x"), (2, "", "x"), (3, "Hello <|endoftext|>World's", "x"), (3, "Hello <|endoftext|>World's", "x"), (None, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = encode_texts(docs, codec).collect()
    assert len(found) == 5
    texts = {r[0]: r[1] or "" for r in rows}
    for row in found:
        ids = library.encode(texts[row.key], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark, codec):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), codec).collect() == []
