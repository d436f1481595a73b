"""Language-model scores on made-up texts, against a model kept in dictionaries."""

import math
from collections import Counter

import numpy as np
import pytest

from airshed.llm import kneser_ney

SCHEMA = "doc_id long, text string, score string"


def plain_scores(training, texts, order):
    """Interpolated modified Kneser-Ney straight from its definition."""
    def grams(text, size):
        words = ["<s>"] * (order - 1) + (text or "").lower().split() + ["</s>"]
        return [tuple(words[i - size + 1:i + 1]) for i in range(order - 1, len(words))]

    # The longest n-grams have their counts; shorter ones have the number of words before them.
    counts = {order: Counter(gram for text in training for gram in grams(text, order))}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter()
        for gram, n in counts[size + 1].items():
            counts[size][gram[1:]] += n if size > 1 and gram[1] == "<s>" else 1
    off = {}
    for size, own in counts.items():
        numbers = Counter(own.values())
        off[size] = kneser_ney.discounts(*[numbers[k] for k in range(1, 5)])
    words = counts[1]
    spare = sum(off[1][min(n, 3)] for n in words.values()) / words.total() / (len(words) + 1)

    def chance(gram):
        own, taken = counts[len(gram)], off[len(gram)]
        n = own[gram]
        if len(gram) == 1:
            return max(n - taken[min(n, 3)], 0) / words.total() + spare
        after = [m for other, m in own.items() if other[:-1] == gram[:-1]]
        shorter = chance(gram[1:])
        return (max(n - taken[min(n, 3)], 0) + sum(taken[min(m, 3)] for m in after) * shorter) / sum(after) if after else shorter

    return [sum(math.log10(chance(gram)) for gram in grams(text, order)) for text in texts]


@pytest.mark.parametrize("copies,order", [(1, 2), (4, 2), (1, 3), (4, 3), (1, 4)])
def test_scores_equal_the_plain_model_and_stay_finite(spark, tmp_path, copies, order):
    rng = np.random.default_rng(2)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choice(vocabulary, 12, p=np.arange(1, 41) / 820)) for _ in range(60)]
    few = [" ".join(rng.choice(vocabulary, 5)) for _ in range(3)]
    training = texts * copies + few + few[:1] * 2 + [None, "", "W1 w2"]
    scored = texts[:5] + ["never seen before", f"{texts[0]} unseen", "w1 w1 w1", "", None]
    frames = [spark.createDataFrame([(i, text, "x") for i, text in enumerate(own)], SCHEMA) for own in (training, scored)]
    folder = str(tmp_path / "model")
    kneser_ney.train(frames[0].drop("score"), folder, order)
    found = kneser_ney.score_texts(frames[1].drop("score"), folder).orderBy("doc_id").toPandas()["score"]
    assert np.isfinite(found).all()
    assert np.allclose(found, plain_scores(training, scored, order))


def test_frequent_words_and_long_contexts_are_counted_in_full(spark, tmp_path):
    # "of" stands before many words and is spread over parts; "one of us" comes more than 255 times.
    training = ["one of us"] * 300 + [f"w{i} of v{i % 90} or of x{i}" for i in range(400)]
    scored = ["one of us", "w7 of v7", "one of x9 or of us", "of of", "v3 or w1 of new"]
    frames = [spark.createDataFrame([(i, text) for i, text in enumerate(own)], "doc_id long, text string") for own in (training, scored)]
    kneser_ney.train(frames[0], str(tmp_path / "model"))
    found = kneser_ney.score_texts(frames[1], str(tmp_path / "model")).orderBy("doc_id").toPandas()["score"]
    assert np.allclose(found, plain_scores(training, scored, 3))


def test_model_takes_few_bytes_for_each_triple_of_words(spark, tmp_path):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.3, 2000) % 20_000) for _ in range(150)]
    words = [["<s>", "<s>", *text.split(), "</s>"] for text in texts]
    triples = len({gram for own in words for gram in zip(own, own[1:], own[2:])})
    kneser_ney.train(spark.createDataFrame([(text,) for text in texts], "text string"), str(tmp_path / "model"))
    assert sum(file.stat().st_size for file in (tmp_path / "model").iterdir()) < 20 * triples


def test_words_are_hashed_together_and_told_apart(monkeypatch):
    single, digest = [], kneser_ney.xxhash.xxh64_intdigest
    monkeypatch.setattr(kneser_ney.xxhash, "xxh64_intdigest", lambda word: single.append(word) or digest(word))
    words = ["a", "a\0", "\0", "b", "\x1c", "\x85", "é", "É", "ÿ", *["x" * n for n in range(1, 100)], *[f"{i:09}" for i in range(2000)]]
    texts = [" ".join(words), None, "", " \t\n\v\f\r ", "\n" + "\r\n".join(words).upper().replace("É", "é", 1) + " ", "B a\tb"]
    expected = [word for text in texts for word in [*(text or "").encode().lower().split(), None]]
    hashes, starts = kneser_ney.tokens(texts)
    assert len(hashes) == len(expected)
    assert len(set(zip(hashes.tolist(), expected))) == len(set(hashes.tolist())) == len(set(expected))
    assert starts.tolist() == [0, *[i + 1 for i, word in enumerate(expected[:-1]) if word is None]]
    assert single and min(map(len, single)) > 50  # only long words take a call each


def test_search_finds_values_in_their_own_ranges():
    rng = np.random.default_rng(4)
    sizes = np.array([1, 2, 3, 700, 1, 40, 5, 64])
    table = np.concatenate([np.sort(rng.choice(1000, size, replace=False)) for size in sizes]).astype(np.uint32)
    edges = np.append(0, np.cumsum(sizes)).astype(np.uint32)
    of = np.repeat(np.arange(len(sizes)), [3, 50, 1, 400, 90, 20, 31, 32])
    wanted = rng.integers(0, 1000, len(of))
    wanted[::2] = table[edges[of[::2]] + rng.integers(0, sizes[of[::2]])]
    places = [{int(v): a + i for i, v in enumerate(table[a:b])} for a, b in zip(edges.tolist(), edges[1:].tolist())]
    found = kneser_ney.search(table, edges[of], edges[of + 1], wanted)
    assert found.tolist() == [places[i].get(int(v), -1) for i, v in zip(of, wanted)]
    assert not len(kneser_ney.search(table, edges[:0], edges[:0], wanted[:0]))


def test_unseen_words_stay_possible_in_stored_copies(spark, tmp_path):
    training = ["a b a c", "a b b", "c a b"] * 4 + ["a c"]
    folder = str(tmp_path / "model")
    kneser_ney.train(spark.createDataFrame([(0, text, "") for text in training], SCHEMA).drop("score"), folder)
    model = kneser_ney.Model(folder)
    scores = {word: model.score([f"a {word}"])["score"][0] for word in ("a", "b", "c", "new")}
    assert np.isfinite([*scores.values()]).all() and scores["b"] > scores["new"]


def test_model_of_no_texts(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    kneser_ney.train(none, str(tmp_path / "model"))
    assert kneser_ney.score_texts(none, str(tmp_path / "model")).count() == 0
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert np.isfinite(kneser_ney.score_texts(one, str(tmp_path / "model")).first()["score"])
