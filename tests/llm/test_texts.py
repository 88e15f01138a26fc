"""Document operators against plain versions, on small rows that the tests make up."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F

from chatcost.llm import decontaminate, language, language_model, licenses, packing, simhash, toxicity
from chatcost.llm.components import connected_components


def fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, near):
    """Smallest index that links reach, by comparing all pairs."""
    group = list(range(len(values)))
    for _ in values:
        for i in range(len(values)):
            for j in range(len(values)):
                if near(values[i], values[j]):
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_simhash_groups_equal_all_pairs(spark, docs):
    rows = sorted({(r.doc_id, r.text) for r in docs.collect()}, key=lambda r: r[0])
    prints = [fingerprint(t) for _, t in rows]
    group = groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    want = {(i, f"{p:016x}", rows[g][0]) for (i, _), p, g in zip(rows, prints, group)}
    got = simhash.simhash_groups(docs).collect()
    assert {tuple(r) for r in got} == want and len(got) == docs.count()
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted({w[2] for w in want})


def test_different_texts_under_one_id_keep_their_groups(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(300)) for x in "abc")
    rows = [(5, a), (5, b), (3, b), (9, a), (7, c), (7, c), (7, a), (8, None), (2, "x y"), (2, "p q r s t")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == sorted([(5, a), (3, b), (7, c), (8, ""), (2, "x y"), (2, "p q r s t")])


@pytest.mark.parametrize("max_tree", [50_000, 5])
def test_links_join_what_all_pairs_join(spark, max_tree):
    rng = random.Random(3)
    values = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(3)) & (1 << 64) - 1 for b in [rng.getrandbits(64) for _ in range(6)] for _ in range(8)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_tree=max_tree)
    root = {r.node: r.root for r in connected_components(links).collect()}
    group = groups_of(values, lambda a, b: (a ^ b).bit_count() <= 4)
    same = lambda labels: {(i, j) for i in range(len(values)) for j in range(i) if labels[i] == labels[j]}
    assert same([root.get(v, v) for v in signed]) == same(group)


def test_components_of_a_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in connected_components(chain).collect()}
    assert got == {i: 0 for i in range(1, 31)} | {51: 50}
    assert connected_components(chain.limit(0)).count() == 0


def test_language_of_held_out_texts():
    rng = random.Random(1)
    stems = {"a": ["bra", "kel", "tow"], "b": ["öri", "mén", "zul"]}
    text = lambda lang: " ".join("".join(rng.choices(stems[lang], k=3)) for _ in range(20))
    labels = ["a", "b"] * 40
    trees = language.train_context_trees([text(x) for x in labels], labels)
    tests = ["a", "b"] * 20
    bits = language.code_lengths(trees, pa.array([text(x) for x in tests] + [""]))
    assert [trees.languages[i] for i in bits[:-1].argmin(1)] == tests and not bits[-1].any()


def test_language_query_has_every_row(docs):
    got = language.predicted_languages(docs).collect()
    assert len(got) == docs.count() and {r.lang_pred for r in got if r.doc_id in (4, 5, 6)} == {"und"}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in got)
    assert language.predicted_languages(docs.limit(0)).count() == 0


def test_packing_keeps_every_token_once(docs):
    rows = packing.pack_documents(docs, length=128, group_pieces=1000).toPandas().sort_values(["sequence_id", "offset"])
    before = (rows.offset + rows.length).groupby(rows.sequence_id).shift(fill_value=0)
    assert (before == rows.offset).all() and (rows.offset + rows.length).max() <= 128
    assert (rows[rows.doc_id.isin([4, 5, 6])].length == 1).all() and rows[rows.doc_id == 8].length.sum() > 30_000
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 128) + 3
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_each_size_goes_where_the_squares_are_least():
    sizes, capacity = np.array([5, 3, 7, 2, 2, 6, 4, 1, 8, 3, 3, 9, 1, 10]), 10
    bins, offsets = packing.sum_of_squares_bins(sizes, capacity)
    fill, total = {}, lambda f: sum(n * n for n in np.unique([capacity - v for v in f.values() if v < capacity], return_counts=True)[1])
    for i in np.argsort(-sizes, kind="stable"):
        options = [total(fill | {b: fill.get(b, 0) + sizes[i]}) for b in fill if fill[b] + sizes[i] <= capacity]
        assert offsets[i] == fill.get(bins[i], 0)
        fill[int(bins[i])] = fill.get(int(bins[i]), 0) + sizes[i]
        assert total(fill) == min(options, default=total(fill)) and (options or offsets[i] == 0)


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(5)  # invented texts; the insults mark the toxic ones
    clean = lambda: [f"w{rng.randrange(300)}" for _ in range(30)]
    texts = [" ".join(clean() + ([rng.choice(["idiot", "scum", "moron", "trash"]) for _ in range(2)] if i % 4 == 0 else [])) for i in range(800)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.is_toxic for r in toxicity.toxic_documents(docs, labels).collect()}
    assert len(got) == 802 and not got[900] and not got[901]
    assert np.mean([got[i] == (i % 4 == 0) for i in range(400, 800)]) > 0.98
    assert not any(r.is_toxic for r in toxicity.toxic_documents(docs, labels.limit(0)).collect())


def test_passages_with_edits_are_found(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    passages = [" ".join(word() for _ in range(30)) for _ in range(8)]
    broken = list(passages[3])
    for k in (20, 60, 90):
        broken[k] = "Z"
    del broken[120]
    texts = {1: f"Start {passages[0].upper()} end", 2: "x " + "".join(broken) + " y", 3: passages[1][:60] + " " + passages[2][70:120], 4: None, 5: "", 6: passages[5] + " - " + passages[5]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(passages), (90, None), (91, "short"), (92, passages[0])], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.edits) for r in decontaminate.contaminated_documents(docs, bench).collect())
    assert got == [(1, 0, 0), (2, 3, 4), (6, 5, 0), (6, 5, 0)]


def test_word_scores_by_hand(docs):
    rows = docs.where("doc_id != 8").select("doc_id", "text").collect()
    learn = [r for r in rows if zlib.crc32(str(r.doc_id).encode()) % 7 != 2]
    counts = {}
    for r in learn:
        for w in [*(r.text or "").encode().lower().split(), b" "]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for top in (400_000, 20):  # all counts sent to the tasks, and most of them joined
        got = language_model.score_texts(docs.where("doc_id != 8"), broadcast_words=top).collect()
        for r in got:
            words = [*(next(x.text for x in rows if x.doc_id == r.doc_id) or "").encode().lower().split(), b" "]
            assert abs(r.base_score - sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)) < 1e-6
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total) and r.score < 0
        assert len(got) == len(rows)


def test_probabilities_sum_to_one_and_follow_the_counts():
    follows = np.random.default_rng(0).integers(0, 5, (6, 6)) + np.eye(6) * 500
    model = 10 ** language_model.train_log_bilinear(follows)
    assert np.allclose(model.sum(1), 1) and (model.argmax(1) == np.arange(6)).all()


def test_licences_in_odd_texts(spark):
    mit = licenses.TEMPLATES["MIT"][3]
    rows = [(1, f"Foo bar.\nreleased  under the MIT licence.\nReleased under the MIT License. More"), (2, "Copyright A\n\n" + mit.replace("free of charge", "at no cost") + "\n\nrest"), (3, None), (4, ""), (5, "license license under the software")]
    got = [(r.doc_id, r.license, round(r.dice, 2)) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert [g[:2] for g in got] == [(1, "MIT"), (2, "MIT")] and got[0][2] == 1


@pytest.fixture(scope="module")
def matcher():
    return licenses.LicenceMatcher()


@pytest.mark.parametrize("text, want", [
    ("Licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", "LGPL-2.1"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "AGPL-3.0"),
    ("Licensed under CC BY 3.0.", "CC-BY-3.0"), ("Licensed under CC BY-SA 3.0.", "CC-BY-SA-3.0"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "CC-BY-NC-SA-4.0"),
    ("Released under the BSD 2-Clause License.", "BSD-2-Clause"), ("Released under the BSD 3-Clause License.", "BSD-3-Clause"),
    ("Licensed under the Eclipse Public License, version 2.0.", "EPL-2.0"), ("Licensed under CC0 1.0.", "CC0-1.0"),
])
def test_similar_notices_get_the_right_name(matcher, text, want):
    assert [m[0] for m in matcher.match("Some words.\n" + text + "\nMore words.")] == [want]
    assert pc.match_substring_regex(pa.array([text]), matcher.filter)[0].as_py()


def test_whole_licences_get_the_right_name(matcher):
    texts = licenses.full_texts()
    # Not real licences: the titles and a heading of others are put into similar texts for the test.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL", 1).replace("29 June", "19 November", 1).replace("Use with the GNU Affero General Public License", "Remote Network Interaction")
    texts["CC-BY-NC-4.0"] = "Attribution-NonCommercial 4.0 International\n\n" + texts["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", "Attribution-NonCommercial")
    for name, text in texts.items():
        assert [m[0] for m in matcher.match(text)] == [name]
        found = matcher.match("A tool.\n\n" + text + "\n\n" + "The end of the file. " * 2000)
        assert [m[0] for m in found] == [name] and abs(found[0][2] - found[0][1] - len(text)) < 50
    assert all(pc.match_substring_regex(pa.array(list(texts.values())), matcher.filter).to_pylist())


@pytest.mark.parametrize("text, name", [
    ("MIT License", "MIT"), ("SPDX-License-Identifier: MIT", "MIT"), ("// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), ("This project is MIT licensed.", "MIT"),
    ("Apache License, Version 2.0", "Apache-2.0"), ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT"), ("License: Apache 2.0", "Apache-2.0"),
    ("The driving license office of the city opens at nine.", None), ("MIT is a university; its license office is closed.", None), ("SPDX-License-Identifier: Zlib", None)])
def test_short_licence_notices(matcher, text, name):
    import re
    found = matcher.match(f"Some words before.\n\n{text}\n\nSome words after.")
    assert [f[0] for f in found] == [name] * (name is not None)
    assert name is None or re.search(matcher.filter.replace(r"\p{L}\p{N}", r"\w"), text)


def test_texts_in_no_learned_language_score_low(spark):
    """Made-up training texts in two languages, each with one long text that has to be cut."""
    english, german = "the cat sat on the mat and then it went home with the other cats ", "der hund und die katze gehen nicht mit dem kind nach hause weil es regnet "
    rows = [(i, (english if i % 2 else german) * (600 if i < 2 else 3), "en" if i % 2 else "de") for i in range(60)]
    asked = [(100, "the other cat went home and sat on the mat", None), (101, "Кошка сидит на окне и смотрит на улицу", None), (102, "zxq jvk wqpf xzzq kjjq vwxq pqzj qqxv", None), (103, "die katze und der hund gehen nach hause", None)]
    table = spark.createDataFrame(rows + asked, "doc_id long, text string, lang string")
    trees = language.train_language_model(table)
    got = {r.doc_id: r for r in language.identify_languages(table.where("doc_id >= 100"), trees).collect()}
    assert (got[100].lang_pred, got[103].lang_pred) == ("en", "de") and min(got[100].score, got[103].score) > 0.99
    assert max(got[101].score, got[102].score) < 0.01
    only_long = language.train_language_model(table.where("doc_id < 2"))
    assert only_long.languages == ["de", "en"]


def test_code_lengths_equal_a_plain_walk_through_the_contexts():
    texts, labels = ["abcabcabd", "abba", "xyxyx"], ["a", "a", "b"]
    trees = language.train_context_trees(texts, labels)
    from collections import Counter, defaultdict
    seen = {lang: defaultdict(Counter) for lang in labels}
    for text, lang in zip(texts, labels):
        for i, c in enumerate(text):
            for order in range(4):
                seen[lang][("\0" * 3 + text)[i + 3 - order:i + 3]][c] += 1
    size = len(set("".join(texts))) + 1

    def bits(lang, context, c):
        counts = seen[lang][context]
        total, distinct = counts.total(), len(counts)
        if counts[c]:
            return -np.log2(counts[c] / (total + distinct))
        escape = -np.log2(distinct / (total + distinct)) if total else 0
        return escape + (bits(lang, context[1:], c) if context else np.log2(size))

    text = "abcxab"
    want = [sum(bits(lang, ("\0" * 3 + text)[i:i + 3], c) for i, c in enumerate(text)) for lang in trees.languages]
    assert np.allclose(language.code_lengths(trees, pa.array([text]))[0], want, atol=1e-3)


def test_two_hundred_languages_fit_in_a_bounded_table():
    rng = np.random.default_rng(0)
    words = [["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 5)) for _ in range(30)] for _ in range(200)]
    labels = [f"l{i:03}" for i in range(200)]
    trees = language.train_context_trees([" ".join(w) for w in words], labels, table_bytes=20 << 20)
    assert trees.cost.nbytes <= 21 << 20
    assert [trees.languages[i] for i in language.code_lengths(trees, pa.array([" ".join(w[::-1]) for w in words])).argmin(1)] == labels
