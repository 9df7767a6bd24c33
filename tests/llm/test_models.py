"""Models and packing on small texts made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from scoutlake.llm import language_model
from scoutlake.llm.language_id import TRIPLES, LanguageModel, best_labels, identify_languages
from scoutlake.llm.language_model import score_texts, train
from scoutlake.llm.packing import filling_plan, pack
from scoutlake.llm.toxicity import Examples, score_toxicity


def test_language_model_equals_direct_formula(docs):
    rnd = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    texts = [(i, " ".join(rnd.choices(words, [1 / (k + 1) for k in range(60)], k=rnd.randrange(0, 40)))) for i in range(80)]
    texts += [(80, None), (81, "never seen before")]
    model = train(docs(texts[:60]).where("doc_id < 60"))
    cut = lambda t: [*re.findall(r"\S+", t or ""), "</s>"]
    tokens = Counter(w for _, t in texts[:60] for w in cut(t))
    pairs = Counter(p for _, t in texts[:60] for p in zip(["<s>", *cut(t)], cut(t)))
    contexts, follow = Counter(w for _, w in pairs), defaultdict(list)
    for (before, _), n in pairs.items():
        follow[before].append(n)

    def taken(counts):
        one, two, three, four = (sum(c == k for c in counts) for k in (1, 2, 3, 4))
        y = one / (one + 2 * two)
        return [0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three]

    d_pair, d_word = model.pair_discounts, model.word_discounts
    assert np.allclose(d_pair, np.clip(taken(pairs.values()), 0, [0, .95, 1.9, 2.9]))
    total = sum(contexts.values())
    rest = sum(d_word[min(c, 3)] for c in contexts.values()) / total

    def single(w):
        return max(contexts[w] - d_word[min(contexts[w], 3)], 0) / total + rest / (len(tokens) + 1)

    def probability(before, w):
        if before not in follow:
            return single(w)
        n, all_n = pairs[before, w], sum(follow[before])
        return max(n - d_pair[min(n, 3)], 0) / all_n + sum(d_pair[min(c, 3)] for c in follow[before]) / all_n * single(w)

    assert sum(probability("w0", w) for w in tokens) + probability("w0", "new") == pytest.approx(1)
    got = {r.doc_id: r for r in score_texts(docs(texts), model).collect()}
    for doc_id, text in texts:
        mine = cut(text)
        assert got[doc_id].n_tokens == len(mine) and got[doc_id].n_known == sum(w in tokens for w in mine)
        assert got[doc_id].base_score == pytest.approx(sum(
            math.log10((tokens[w] + 1) / (sum(tokens.values()) + len(tokens) + 1)) for w in mine))
        assert got[doc_id].score == pytest.approx(sum(math.log10(probability(a, b)) for a, b in zip(["<s>", *mine], mine)), rel=1e-5)


def test_language_model_of_nothing(docs):
    row = score_texts(docs([(1, "a b")]), train(docs([]))).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0)


def test_counts_of_frequent_words_are_exact(tmp_path):
    word = np.array([5 << 32], np.uint64)
    parts = [language_model._dealt(kind, word, np.array([n]), 1) for kind, n in (("word", 1 << 24), ("word", 1), ("follower", 1))]
    total = language_model._merge_words(tmp_path.as_uri())(pa.Table.from_batches(parts))
    assert total["tokens"].to_pylist() == [(1 << 24) + 1]
    model = language_model.Model(tmp_path.as_uri(), 1, 0, 1, np.zeros(4), np.zeros(4), 0.0, 1.0)
    assert language_model.Lookup(model).find("words", word, 2)[0].tolist() == [(1 << 24) + 1]


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 100, 30)
    scores, penalty = rng.normal(0, 4, (sizes.sum(), 3)).astype(np.float32), 5.0
    labels = best_labels(scores, sizes, penalty)
    for end, n in zip(np.cumsum(sizes), sizes):
        own, best = scores[end - n:end].astype(float), np.zeros(3)
        for row in own:
            best = np.maximum(best, best.max() - penalty) + row
        mine = labels[end - n:end]
        found = own[np.arange(n), mine].sum() - penalty * (mine[1:] != mine[:-1]).sum()
        assert n == 0 or found == pytest.approx(best.max(), abs=1e-3)


def test_score_of_a_word_is_its_own():
    rng = np.random.default_rng(3)
    model = LanguageModel([(lang, i, int(n)) for lang in "ab" for i, n in enumerate(rng.integers(1, 99, TRIPLES + 1))])
    alone = np.concatenate([model.scores([w]) for w in ("one", "a", "three")])
    assert np.allclose(model.scores(["one", "a", "three"]), alone, atol=1e-4)


def test_languages(docs, spark):
    rnd = random.Random(2)
    parts = {"aa": ["kra", "tok", "zur", "gral"], "bb": ["lio", "mea", "nui", "sela"], "cc": ["да", "нет", "мир", "сло"]}
    text = lambda lang, n: " ".join("".join(rnd.choices(parts[lang], k=3)) for _ in range(n))
    known = spark.createDataFrame([(text(lang, 30), lang) for lang in parts for _ in range(20)], "text string, lang string")
    rows = [(1, text("aa", 20)), (2, text("bb", 3)), (3, text("cc", 1)), (4, text("aa", 10) + " " + text("bb", 30)), (5, None), (6, "12 !?"), (7, "")]
    got = {r.doc_id: r for r in identify_languages(docs(rows), known).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {1: "aa", 2: "bb", 3: "cc", 4: "bb", 5: "und", 6: "und", 7: "und"}
    assert [(s.lang, s.words) for s in got[4].spans] == [("aa", 10), ("bb", 30)] and got[5].score == 0
    assert {r.lang_pred for r in identify_languages(docs(rows), known.where("false")).collect()} == {"und"}


def test_toxicity_on_held_out_rows(docs, spark):
    """Insults here are nonsense words made up for the test."""
    rnd = random.Random(3)
    plain, bad = [f"mela{i}" for i in range(50)], ["grunzok", "flubbert", "snarvig"]
    rows = []
    for i in range(400):
        words = rnd.choices(plain, k=30)
        if i % 4 == 0:
            words[rnd.randrange(30)] = rnd.choice(bad) + rnd.choice(["", "en", "s"])
        rows.append((i, " ".join(words)))
    rows += [(500, None), (501, "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs(rows), labels).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert sum((got[i].score >= 0.7) == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert all(e.toxic == 1 for e in got[300].evidence)


def test_nearest_examples_equal_full_scan():
    rnd = np.random.default_rng(4)

    def vector():
        terms = np.sort(rnd.choice(40, rnd.integers(1, 6), replace=False))
        weight = rnd.random(len(terms)).astype(np.float32) + 0.1
        return terms, weight / np.sqrt((weight ** 2).sum())

    rows = [(i, i % 2, *vector()) for i in range(900)] + [(900, 1, np.zeros(0, int), np.zeros(0, np.float32))]
    examples = Examples(rows, 40)
    dense = np.zeros((901, 40), np.float32)
    for i, _, terms, weight in rows:
        dense[i, terms] = weight
    for _ in range(200):
        terms, weight = vector()
        where, cosine = examples.nearest(terms, weight)
        every = dense[:, terms] @ weight
        assert np.allclose(cosine, [c for c in np.sort(every)[::-1][:15] if c > 0], atol=1e-5)
        assert np.allclose(every[examples.ids[where]], cosine, atol=1e-5)


def test_toxicity_of_odd_rows(docs, spark):
    """Equal texts with different labels, repeated ids, a long text and empty tables; the insult is made up for the test."""
    rows = [(i, f"mela{i % 7} " + ("grunzok" if i % 3 == 0 else "fiore")) for i in range(240)]
    odd = [(1000, "grunzok " * 100_000), (0, "another text"), (0, rows[0][1]), (None, "grunzok"), (None, None)]
    labels = spark.createDataFrame(
        [(i, int(i % 3 == 0)) for i in range(240)] + [(3, 0), (None, 1), (5, None), (6, 7)], "doc_id long, toxic int")
    # Few of these short texts differ, so each is given a word of its own.
    rows = [(i, f"{t} x{chr(97 + i % 26)}{chr(97 + i // 26)}") for i, t in rows]
    got = score_toxicity(docs(rows + odd), labels).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(r.score >= 0.7 for r in got if r.doc_id == 1000) and all(r.score < 0.7 for r in got if r.doc_id == 4)
    assert score_toxicity(docs(rows).where("false"), labels).count() == 0
    assert {r.score for r in score_toxicity(docs(odd), labels.where("false")).collect()} == {0.5}


def test_fillings_are_gapless_and_few():
    rnd = random.Random(5)
    counts = Counter(rnd.randrange(1, 2049) for _ in range(3000))
    filled = defaultdict(list)
    for length, first, after, sequence, offset in filling_plan(counts, 2048):
        for k in range(after - first):
            filled[sequence + k].append((offset, length))
    assert Counter(n for pieces in filled.values() for _, n in pieces) == counts
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(filled) <= 1.01 * sum(n * c for n, c in counts.items()) / 2048 + 1


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    rnd = random.Random(6)
    bits = ["word", " ", "  ", "\n", " it's", "é", "123", "!", "\t", "日本", " x", "\r\n ", "<|endoftext|>"]
    rows = [(i, "".join(rnd.choices(bits, k=rnd.randrange(0, 60)))) for i in range(60)] + [(60, None), (61, "word " * 300), (61, "word " * 300)]
    got = pack(docs(rows), capacity=64).collect()
    want = []
    for doc_id, text in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        start, length, piece = 0, len(ids) % 64 or 64, 0
        while start < len(ids):
            want.append((doc_id, piece, start, length, zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes())))
            start, length, piece = start + length, 64, piece + 1
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    assert len({(r.sequence_id, r.offset) for r in got}) == len(got)
    assert pack(docs([])).collect() == []
