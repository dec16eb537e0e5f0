"""Text operators against brute force, over small made-up rows."""

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from heartflow.llm import contamination, langid, mixing, preferences, repeats, sharding, simhash, token_counts
from heartflow.llm.byte_repeats import drop_repeated_bytes
from heartflow.llm.word_repeats import drop_repeated_passages

SCHEMA = "doc_id long, text string, row_a string, key string"  # two names that operators use inside


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


def kept(texts, length, words):
    """What is left of each text without repeated windows, by counting them all."""
    parts = [(t or "").encode().split() if words else [bytes([b]) for b in (t or "").encode()] for t in texts]
    seen = Counter(tuple(p[i : i + length]) for p in parts for i in range(len(p) - length + 1))
    out = []
    for p in parts:
        gone = {j for i in range(len(p) - length + 1) if seen[tuple(p[i : i + length])] > 1 for j in range(i, i + length)}
        out.append((b" " if words else b"").join(x for i, x in enumerate(p) if i not in gone))
    return out


@pytest.mark.parametrize("group", [256, 2])
def test_repeats_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    rng = random.Random(group)
    pool = ["".join(rng.choice("ab ç") for _ in range(rng.randrange(1, 60))) for _ in range(12)]
    texts = [None, "", "a" * 90, "a" * 70, "ab" * 50] + ["".join(rng.choices(pool, k=rng.randrange(12))) for _ in range(60)]
    docs = documents(spark, [*texts, texts[-1]])
    for operator, length, words in ((drop_repeated_bytes, 24, False), (drop_repeated_passages, 8, True)):
        got = {r["key"]: bytes(r["kept"]) for r in operator(docs, length).collect()}
        assert got == dict(enumerate(kept([*texts, texts[-1]], length, words)))


def test_repeats_of_an_empty_table(spark):
    assert drop_repeated_bytes(documents(spark, [])).count() == 0


def test_token_counts_equal_the_library(spark):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    pieces = ["the", " of", "aaaa", "\n\n", "  ", "é", "漢字", "😀", "'s", "<|endoftext|>", "123", "?!"]
    texts = [None, "", "a" * 3000, " " * 300, *("".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(300))]
    library = Tokenizer.from_file(path)
    got = {r["key"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(documents(spark, texts), token_counts.Merges.read(path)).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}


def plain_fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(7)
    base = [[f"w{rng.randrange(500)}" for _ in range(400)] for _ in range(6)]
    texts = [None, "", " ", "One word"]
    for words in base:
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(400)] = "Changed"
            texts.append(" ".join(copy))
    docs = documents(spark, texts)
    got = {r["key"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert {i: r["print"] % 2**64 for i, r in got.items()} == dict(enumerate(prints))
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and parent[i] != parent[j]:
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    assert {i: r["component"] for i, r in got.items()} == dict(enumerate(parent))
    left = simhash.one_of_each(docs.union(docs))
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(parent))
    assert left.columns == docs.columns


def test_contamination_equals_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [None, "", "two words", *(" ".join(word() for _ in range(rng.randrange(5, 60))) for _ in range(30))]
    texts = [None, "", "Two, words!"]
    for item in items[3:]:
        words = item.split()
        for _ in range(rng.randrange(3)):  # near the least share on either side
            words[rng.randrange(len(words))] = "other"
        texts.append(" ".join([*(word() for _ in range(rng.randrange(200))), *words, *(word() for _ in range(9))]).upper())
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = documents(spark, texts).select("doc_id", F.inline(contamination.items_in(F.col("text"), benchmark)))
    expected = set()
    for i, item in enumerate(items):
        words = (item or "").split()
        n = min(5, len(words))
        own = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
        for d, text in enumerate(texts):
            t = re.findall("[a-z0-9]+", (text or "").lower())
            if own and len(own & {tuple(t[k : k + n]) for k in range(len(t) - n + 1)}) >= 0.8 * len(own):
                expected.add((d, i))
    assert {(r["doc_id"], r["item"]) for r in found.collect()} == expected
    assert len(expected) > 10


def test_contamination_ignores_the_case_of_accented_letters(spark):
    # Made-up items.
    items = ["où l'élève né à Besançon a-t-il étudié", "die große Straße führt über Köln nach Süden", "ο δρόμος της πόλης είναι μακρύς"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, [f"Before {item.upper()} after" for item in items])
    found = docs.select("doc_id", F.inline(contamination.items_in(F.col("text"), benchmark))).collect()
    assert sorted(map(tuple, found)) == [(i, i, 1.0) for i in range(len(items))]


def test_language_of_held_out_texts(spark):
    # Made-up languages with their own syllables.
    rng = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "en", "ver", "ung"], "cc": ["ción", "ez", "do", "la"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(n))
    langs = [rng.choice(list(syllables)) for _ in range(300)]
    model = langid.train([text(lang, 60) for lang in langs], langs)
    texts = [(lang, text(lang, 30)) for lang in syllables for _ in range(20)]
    rows = documents(spark, [t for _, t in texts] + [None, "", "12 34 !"])
    found = [(r["lang_pred"], r["score"]) for r in langid.identify(rows, model, F.col("text")).orderBy("row.doc_id").collect()]
    assert sum(f[0] == lang for f, (lang, _) in zip(found, texts, strict=False)) >= 0.95 * len(texts)
    assert found[-3:] == [("und", 0.0)] * 3
    halves = langid.Labeller(model).words([text("aa", 20).split() + text("bb", 20).split()])[0].argmax(axis=1).tolist()
    assert sum(x == y for x, y in zip(halves, [0] * 20 + [1] * 20, strict=True)) >= 36


def test_languages_are_learned_from_all_over_a_text(spark):
    # Made-up languages; every text opens with words of the first.
    rng = random.Random(4)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "en", "ver", "ung"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(n))
    header = text("aa", 200)
    rows = [(i, f"{header} {text(lang, 1500)}", lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.fit(docs, F.col("text"), F.col("lang"), F.col("doc_id"))
    found = langid.Labeller(model).texts([text(lang, 50) for lang in ["aa", "bb"] * 20])
    assert [lang for lang, _ in found] == ["aa", "bb"] * 20
    assert min(score for _, score in found) > 0.9


def test_long_runs_of_letters_weigh_as_much_as_their_words():
    # Made-up phrases.
    rng = random.Random(6)
    phrase = lambda letters, n: "".join(rng.choices(letters, k=n))
    latin = lambda n: " ".join(phrase("abcdefgh", 5) for _ in range(n))
    for letters in ("今天我们学习语言文字", "กขคงจฉชซ", "абвгдежз"):
        model = langid.train([latin(80), phrase(letters, 400)] * 20, ["aa", "zz"] * 20)
        (found,) = langid.Labeller(model).texts([f"{phrase(letters, 300)} {latin(3)}"])
        assert found[0] == "zz"
    assert langid.words_of("abc漢字かな交 " + "d" * 50) == ["abc", "漢字か", "な交", "d" * 40, "d" * 10]


@pytest.mark.parametrize("langs", [[None] * 12, ["aa", "bb", "cc", "dd"] * 3, ["aa"] * 12])
def test_documents_stay_where_no_language_could_be_learned(spark, langs):
    texts = ["two words", "été", "漢字", "x"] * 2 + ["", None, "12 34 !", "last one"]
    docs = spark.createDataFrame(list(zip(range(12), texts, langs, strict=True)), "doc_id long, text string, lang string")
    left = corpus_pipeline.in_a_language(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [*range(8), 11]


def test_mixture_meets_its_targets(spark):
    rows = [(i, ["a", "b", None][i % 3] if i % 7 else "a", 1 + i * i % 50) for i in range(3000)] + [(-1, "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    sized = mixing.sized_documents(docs, F.col("n"), F.array("source"))
    plan = mixing.plan_mixture(sized, mixing.standard_targets)
    drawn = mixing.draw_documents(sized, plan).select("doc.*", "size", F.size("lots").alias("copies")).collect()
    assert len(drawn) == len(rows)
    assert max(r["copies"] for r in drawn) <= 2
    for source, target in plan.targets.items():
        assert abs(sum(r["size"] * r["copies"] for r in drawn if r["source"] == source) - target) <= 100
    assert sum(plan.targets.values()) == pytest.approx(1.5 * sum(n for *_, n in rows))


def test_overlapping_sources_share_documents():
    found = mixing.lots({'["a"]': 100, '["a","b"]': 100, '["b"]': 10}, {"a": 120, "b": 100}, 2)
    given = Counter()
    for parts in found.values():
        for source, _, start, end in parts:
            given[source] += end - start
    assert given == {"a": 120, "b": 100}
    # All 210 words are used once before ten are used again.
    assert sum(end - start for parts in found.values() for _, copy, start, end in parts if copy) == 10


def test_shards_are_even_and_grow_into_the_new_one(spark):
    docs = documents(spark, [f"text {i}" for i in range(24_000)] + [None])
    rows = sharding.assign_shards(docs.union(docs.filter("doc_id < 5")), sharding.PRODUCTION_TREE).collect()
    counts = Counter(r["shard"] for r in rows)
    assert set(counts) == set(range(24)) and 850 < min(counts.values()) and max(counts.values()) < 1150
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    moved = [r for r in rows if r["shard"] != r["grown_shard"]]
    assert {r["grown_shard"] for r in moved} == {24} and 800 < len(moved) < 1120


def test_preferences_can_be_undone(spark):
    # Made-up turns.
    turns = [("user", "Hi <|end|>"), ("assistant", "Hello"), ("user", None), ("assistant", "Good <|| answer")]
    schema = "conv_id long, turn int, role string, text string"
    good = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)] + [(None, 0, "user", "lost"), (2, 0, "user", "alone")], schema)
    bad = spark.createDataFrame([(1, i, *t) for i, t in enumerate([*turns[:3], ("assistant", "Bad")])], schema)
    (row,) = preferences.format_preferences(good.union(good), bad).collect()
    assert row["prompt_turns"] == 3
    assert [s["trained"] for s in row["chosen"]] == [False, True]

    def undone(text):
        parts = re.findall(r"<\|([^|]*)\|>(.*?)<\|end\|>", text, re.S)
        return [(role, said.replace("<||", "<|")) for role, said in parts]

    for side, last in (("chosen", turns[3]), ("rejected", ("assistant", "Bad"))):
        assert undone(row["prompt"] + "".join(s["text"] for s in row[side])) == [(r, t or "") for r, t in [*turns[:3], last]]
    assert row["prompt"].count("Hello") == 1


def test_sharded_documents_may_have_columns_named_shard_and_slot(spark):
    docs = spark.createDataFrame([(n, f"text {n}", "old", 7, None) for n in range(30)], "doc_id long, text string, shard string, slot int, row string")
    placed = corpus_pipeline.in_shards(spark, docs, "")
    assert placed.columns == ["doc_id", "text", "row", "shard", "slot"]
    assert {r["doc_id"] for r in placed.collect()} == set(range(30))
    assert dict(placed.dtypes)["shard"] == "int"
