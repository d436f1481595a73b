"""The corpus operators on small made-up rows, against brute force, round trips and held-out accuracy."""

import math
import os
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airshed.llm import (
    components,
    kneser_ney,
    license_digests,
    personal_data,
    piece_bpe,
    secret_scan,
    simhash,
    source_mix,
    spot_signatures,
    toxicity,
    vector_links,
)
from airshed.llm.spans import span_list

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long"


def documents(spark, texts, sources=None):
    """Rows with an extra column whose name the operators use themselves."""
    sources = sources or [None] * len(texts)
    return spark.createDataFrame(
        [(i, text, None, source, None, -1) for i, (text, source) in enumerate(zip(texts, sources))], SCHEMA)


def prose(rng, n):
    return " ".join("".join(rng.choice(list("aeioutnrs"), 5)) for _ in range(n))


# Credentials, cards and addresses below are invented for these tests.
SECRET = "9f3Kq7ZxP1vB8nL2wT6yR4mJ"


def test_secrets_have_code_point_spans(spark):
    texts = [f"é password = {SECRET} and AKIA" + "Q7" * 10, "token: abc", "x" * 5000, "", None,
             " ".join(["0123456789abcdef" * 2] * 300)]
    found = secret_scan.find_secrets(documents(spark, texts), [0.0] * secret_scan.WIDTH ** 2, 1.0)
    spans = [row[0] for row in found.orderBy("doc_id").select(span_list(found["secrets"])).collect()]
    value, key = texts[0].index(SECRET), texts[0].index("AKIA")
    assert spans[0] == f"assign:2:{value + len(SECRET)},access:{key}:{len(texts[0])}"
    assert spans[1:5] == [""] * 4
    assert spans[5] == ",".join(f"hex:{m.start()}:{m.end()}" for m in re.finditer("[0-9a-f]+", texts[5]))


def test_character_models_tell_random_strings_from_identifiers(spark):
    rng = np.random.default_rng(0)
    alphabet = list("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789")
    random = ["".join(rng.choice(alphabet, 30)) for _ in range(300)]
    plain = ["_".join(rng.choice(["user", "name", "count", "total", "index", "value"], 6)) for _ in range(300)]
    samples = spark.createDataFrame([(v, True) for v in random[:200]] + [(v, False) for v in plain[:200]],
                                    "value string, random boolean")
    ratios = secret_scan.character_ratios(samples)
    held = documents(spark, random[200:] + plain[200:])
    rows = secret_scan.find_secrets(held, ratios).orderBy("doc_id").collect()
    flagged = [any(s["kind"] == "random" for s in row["secrets"]) for row in rows]
    assert sum(flagged[:100]) >= 98 and sum(flagged[100:]) <= 2


def test_personal_data_is_confirmed_and_masked(spark):
    texts = ["write to a.b@c.example_x@y.example or 4111 1111 1111 1111, not 4111 1111 1111 1112",
             "host 10.0.0.255 and 10.0.0.256, call +1 (555) 010-0199", "account GB82 WEST 1234 5698 7654 32",
             "plain words", "", None, "1" * 20_000 + "a@" + "b." * 20_000]
    frame = personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id")
    kinds = [[s["kind"] for s in row["personal_data"]] for row in frame.collect()]
    assert kinds[:6] == [["email", "email", "card"], ["ip", "phone"], ["iban"], [], [], []]
    masked = [row[0] for row in frame.select(personal_data.mask_personal_data(frame["text"])).collect()]
    assert masked[0] == "write to <EMAIL><EMAIL> or <CARD>, not 4111 1111 1111 1112"
    assert masked[1] == "host <IP> and 10.0.0.256, call <PHONE>"
    assert masked[2:6] == ["account <IBAN>", "plain words", "", None]


def test_accounts_end_by_country_and_lists_share_their_heading(spark):
    # Invented numbers, and a sample account from public documentation.
    numbers = [f"{n}-45-6789" for n in range(123, 163)]
    texts = ["ES91 2100 0418 4502 0005 1332 BIC", "SSN " + ", ".join(numbers), "SSN 123-45-6789 and 234-56-7890",
             "SSN 123-45-6789 " + "word " * 20 + "234-56-7890"]
    frame = personal_data.find_personal_data(documents(spark, texts)).orderBy("doc_id")
    rows = frame.select("personal_data", personal_data.mask_personal_data(frame["text"]).alias("masked")).collect()
    assert [len(row["personal_data"]) for row in rows] == [1, 40, 2, 1]
    assert rows[0]["masked"] == "<IBAN> BIC" and rows[1]["masked"] == "SSN " + ", ".join(["<NATIONAL_ID>"] * 40)


def test_mix_reaches_targets_and_repeats(spark):
    rng = np.random.default_rng(1)
    sizes = {"a": 400, "b": 200, "c": 30, None: 50}
    rows = [(prose(rng, int(rng.integers(1, 40))), source) for source, n in sizes.items() for _ in range(n)]
    docs = documents(spark, [r[0] for r in rows] + [None, ""], [r[1] for r in rows] + ["a", "a"])
    first = source_mix.mix_sources(docs).toPandas().sort_values("doc_id", ignore_index=True)
    assert len(first) == len(rows) + 2 and (first["taken"] <= 2 * first["size"]).all()
    by_source = first.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 80).all()
    assert math.isclose(by_source["target"].sum(), 1.5 * by_source["size"].sum())
    assert first.equals(source_mix.mix_sources(docs).toPandas().sort_values("doc_id", ignore_index=True))
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == first["copies"].sum()


def test_components_match_a_search(spark):
    rng = np.random.default_rng(2)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (170, 2))] + [(i, i + 1) for i in range(400, 460)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    lowest = {n: n for link in links for n in link}
    for _ in range(100):
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert all(found.get(n, n) == low for n, low in lowest.items())


def test_simhash_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    texts = [prose(rng, 200) for _ in range(20)]
    texts += [text + " end" for text in texts[:8]] + texts[:3] + ["", None, " \n", "one", "ONE"]
    got = simhash.near_duplicate_groups(documents(spark, texts)).toPandas().sort_values("doc_id")
    bits = np.array([simhash.fingerprint(text) for text in texts], dtype=np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4
    lowest = np.arange(len(texts))
    for _ in range(len(texts)):
        lowest = np.array([lowest[row].min() for row in near])
    assert got["component_id"].tolist() == lowest.tolist()
    assert got["fingerprint"].to_numpy().view(np.uint64).tolist() == bits.tolist()


def test_only_the_duplicate_text_of_a_repeated_id_goes(spark):
    rng = np.random.default_rng(11)
    copied, clean = prose(rng, 200), prose(rng, 200)
    docs = documents(spark, [copied, copied, clean]).withColumn("doc_id", F.least("doc_id", F.lit(1)))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((row["doc_id"], row["text"]) for row in kept) == [(0, copied), (1, clean)]


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 24))
    vectors = np.vstack((centres, centres[:20] + rng.normal(0, 0.3, (20, 24)), centres[:5] * 3, centres[:4]))
    odd = [None, [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [1.0, 2.0], []]
    rows = [(i, v) for i, v in enumerate(vectors.tolist() + odd)]
    got = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), tile=16)
    got = got.toPandas().sort_values("vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    lowest = np.arange(len(vectors))
    for _ in range(10):
        lowest = np.array([lowest[row].min() for row in near])
    assert got["n_links"].tolist() == (near.sum(axis=1) - 1).tolist() + [0] * len(odd)
    assert got["component_id"].tolist() == lowest.tolist() + list(range(len(vectors), len(rows)))


def test_piece_ids_equal_the_library(spark):
    import sentencepiece
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = np.random.default_rng(5)
    texts = ["", None, " ", "a  b", "\n\n x\n", "▁a", "<s> <0x0A>", "\U0001f600é", " " * 70 + "the", "x" * 4000]
    texts += ["".join(rng.choice(list(" \nthe▁é<0."), 40)) for _ in range(300)]
    rows = piece_bpe.decode_texts(piece_bpe.encode_texts(documents(spark, texts), model_file), model_file).collect()
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "")
        assert (row["ids"], row["text"]) == (ids, library.decode(ids))


def test_pipeline_ends_with_token_ids(spark):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["some words\nto  encode", "\U0001f600é", "", None] + [f"text {i}" for i in range(1200)]
    name, last = corpus_pipeline.STAGES[-1]
    rows = last(spark, documents(spark, texts).coalesce(1), "").collect()
    assert name == "token_ids" and len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "")
        assert (row["ids"], row["text"]) == (ids, library.decode(ids))


def test_equal_texts_have_equal_fingerprints(spark):
    texts = ["the quick words of a text", "", None, "the quick words of a text", "\n", "x" * 100_000]
    rows = spot_signatures.fingerprint_documents(documents(spark, texts)).orderBy("doc_id").collect()
    marks = [row["fingerprint"] for row in rows]
    assert marks[0] == marks[3] != marks[5] and marks[1] == marks[2] == ""


@pytest.mark.parametrize("anchor", ["", " the "])
def test_texts_without_common_words_are_read_whole(anchor):
    rng = np.random.default_rng(10)
    start, rest, other = "alpha beta gamma ", prose(rng, 60), prose(rng, 60)
    own, edited, apart = (spot_signatures.signatures(start + anchor + text)
                          for text in (rest, rest[:-5] + "omega", other))
    assert 0.8 < spot_signatures.likeness(own, edited) < 1 and spot_signatures.likeness(own, apart) < 0.2


def test_similar_fingerprints_are_all_paired(spark):
    rng = np.random.default_rng(7)
    sets = [np.unique(rng.integers(0, 2**32, 40, dtype=np.uint32)) for _ in range(15)]
    sets += [np.unique(np.append(s[cut:], s[0])) for s in sets for cut in (2, 6, 9)]
    marks = [spot_signatures.as_fingerprint(s) for s in sets]
    frame = spark.createDataFrame([(m,) for m in marks + marks[:3]], "fingerprint string")
    got = {tuple(sorted((r["a"], r["b"]))) for r in spot_signatures.near_duplicates(frame).collect()}
    assert got == {tuple(sorted((marks[i], marks[j]))) for i in range(len(sets)) for j in range(i)
                   if marks[i] != marks[j] and spot_signatures.likeness(sets[i], sets[j]) >= 0.8}


def test_licenses_ignore_case_and_owner(spark):
    text = "Copyright (c) 2020 Somebody\n" + license_digests.KNOWN[0][1].upper().replace("SUBLICENSE", "sub-licence")
    docs = documents(spark, [text, "Some words.\nALL RIGHTS RESERVED", "words", "", None])
    got = license_digests.find_licenses(docs, license_digests.known_digests(spark)).orderBy("doc_id").collect()
    assert [row["license"] for row in got] == ["MIT", None, None, None, None]
    assert got[1]["notices"] == "LicenseRef-all-rights-reserved" and got[2]["notices"] == ""


@pytest.mark.parametrize("width", [40, 60, 72, 78, 80, 100, 10_000])
def test_licenses_are_found_in_any_wrapping(spark, width):
    heads = {"MIT": "MIT License\n\nCopyright (c) 2020 Some Body\n\n",  # invented owners
             "ISC": "ISC License\n\nCopyright 2004-2010 by Some Body <some@body.example>\nAll rights reserved.\n\n",
             "0BSD": "Copyright The Somebody Authors\n"}
    whole = [(name, text) for name, text in license_digests.KNOWN if name in heads and len(text) > 400]
    texts = [heads[name] + textwrap.fill(" ".join(text.split()), width) for name, text in whole]
    got = license_digests.find_licenses(documents(spark, texts), license_digests.known_digests(spark))
    assert [row["license"] for row in got.orderBy("doc_id").collect()] == [name for name, _ in whole] and len(whole) == 3


def test_full_licenses_and_notices_are_known(spark):
    folder = os.path.join(os.path.dirname(license_digests.__file__), "license_texts")
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    texts = []
    for name in names:
        with open(os.path.join(folder, name + ".txt"), encoding="utf-8") as file:
            texts.append(file.read())
    # Invented owners.
    texts[0] = texts[0].replace("[yyyy] [name of copyright owner]", "2021 Some Body")
    texts[2] = "BSD 3-Clause License\n\nCopyright (c) 2020, Some Body\nAll rights reserved.\n\n" + texts[2].replace(
        "name of the copyright holder", "name of Some Body Inc.")
    texts[3] = texts[3].partition("END OF TERMS")[0]
    lines = "# This project is licensed under the terms of the MIT license.\n// SPDX-License-Identifier: Apache-2.0"
    got = license_digests.find_licenses(documents(spark, [*texts, lines]), license_digests.known_digests(spark))
    rows = got.orderBy("doc_id").collect()
    assert [row["license"] for row in rows] == [*names, None] and rows[-1]["notices"] == "Apache-2.0,MIT"


def test_language_model_beats_single_counts(spark, tmp_path):
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choice(words, 12, p=np.arange(1, 31) / 465)) for _ in range(200)] + ["", None]
    folder = str(tmp_path / "model")
    kneser_ney.train(documents(spark, texts), folder)
    scored = kneser_ney.score_texts(documents(spark, texts), folder).toPandas()
    assert scored["score"].sum() > scored["base_score"].sum()
    assert scored["n_tokens"].tolist() == [13] * 200 + [1, 1]
    assert (scored["train_tokens"] == 200 * 13 + 2).all()


def test_toxicity_gradients_and_held_out_accuracy():
    rng = np.random.default_rng(9)
    network = toxicity.Network.fresh()
    inputs, present = rng.normal(size=(6, 3, toxicity.INPUTS)), np.ones((6, 3), dtype=bool)
    present[4:, 0] = False
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        chance = 1 / (1 + np.exp(-network.logits(inputs, present)))
        return -np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))

    for name, found in network.gradients(inputs, present, labels).items():
        weight = network.weights[name].reshape(-1)
        weight[0] += 1e-5
        above = loss()
        weight[0] -= 2e-5
        below = loss()
        weight[0] += 1e-5
        assert found.reshape(-1)[0] == pytest.approx((above - below) / 2e-5, abs=1e-6)

    # Invented insults: one word, and a stem with changing ends.
    marks = [lambda: "grobnak", lambda: "zlurp" + "".join(rng.choice(list("aeiou"), 3))]
    toxic = np.arange(400) % 4 == 0
    texts = [prose(rng, 100) + (" " + " ".join(mark() for mark in marks) + " " if bad else " ") + prose(rng, 60)
             for bad in toxic]
    model = toxicity.fit_model(texts[:300], toxic[:300].astype(int), steps=200)
    scores = toxicity.Scorer(model).score(texts[300:] + ["", None])
    assert ((scores[:100] >= 0.5) == toxic[300:]).mean() >= 0.95
    assert scores[100:].tolist() == [0, 0]


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("doc_id < 0")
    assert source_mix.mix_sources(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert spot_signatures.fingerprint_documents(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_links.link_vectors(vectors).count() == 0
