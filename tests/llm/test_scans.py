"""Decontamination, licence, personal data and quality scans on made-up rows."""

from __future__ import annotations

import re

import numpy as np
import pytest

from scorelens.llm import decontaminate, licenses, personal_data, quality

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def benchmark(spark, texts):
    items = [(1, texts[32]), (2, texts[2]), (3, "a b"), (4, None), (5, " ."), (10, texts[32])]
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_contamination_matches_a_scan(docs, texts, benchmark, monkeypatch, most):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", most)
    windows: dict[tuple, set[str]] = {}
    for r in benchmark.collect():
        item = words(r.text)
        for k in range(max(1, len(item) - 9) if item else 0):
            windows.setdefault(tuple(item[k : k + 10]), set()).add(str(r.item_id))
    want = {}
    for i, t in texts.items():
        text, hit, items = words(t), set(), set()
        for k in range(len(text)):
            for n in {len(w) for w in windows}:
                if found := windows.get(tuple(text[k : k + n])):
                    hit |= set(range(k, k + n))
                    items |= found
        want[i] = (len(text), len(hit), sorted(items))
    got = {
        r.doc_id: (r.n_words, sum(s.end - s.start for s in r["spans"]), r["items"])
        for r in decontaminate.find_contamination(docs, benchmark).collect()
    }
    assert got == want
    clean = {i for i, (_, hit, _) in want.items() if not hit}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == clean
    cut = {r.doc_id: r.text for r in decontaminate.cut_contaminated(docs, benchmark).collect()}
    assert all(len(words(cut[i])) == n - hit for i, (n, hit, _) in want.items())


def test_many_separate_hits_in_one_text(spark):
    # A made-up text of 20,000 short items with a word between them.
    docs = spark.createDataFrame([(1, "the item and " * 20_000)], "doc_id bigint, text string")
    found = decontaminate.find_contamination(docs, spark.createDataFrame([(1, "the item")], "item_id bigint, text string")).first()
    assert [(s.start, s.end) for s in found.spans] == [(3 * k, 3 * k + 2) for k in range(20_000)]


def test_nothing_to_match(docs, no_docs, benchmark, texts):
    assert decontaminate.find_contamination(no_docs, benchmark).count() == 0
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_rows_without_or_with_repeated_ids(spark, odd_docs):
    prose = odd_docs.first().text
    benchmark = spark.createDataFrame([(1, prose), (None, "other"), (None, None)], "item_id bigint, text string")
    clean = decontaminate.drop_contaminated(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns
    assert {(r.doc_id, r.text) for r in clean.collect()} == {(None, None), (None, "mail a@b.example")}
    assert decontaminate.cut_contaminated(odd_docs, benchmark).where("text = ''").count() == 5
    ratings = spark.createDataFrame([(1, 1, 0), (None, 0, 1), (2, None, None)], "doc_id bigint, quality int, toxic int")
    assert quality.drop_rejected(odd_docs, ratings).count() == 7
    for report in (licenses.license_report, personal_data.personal_data_report):
        assert report(odd_docs).count() == 7


def test_license_phrases_and_misspelt_notices():
    n, places = licenses.find_notices("Code under the MIT-License. Licensed undr the Apache Licence, version 2.0")
    assert n == 13
    assert [(p[0], p[1], p[4]) for p in places] == [("mit", 3, True), ("apache", 5, False)]
    assert places[1][2] == 2 and 0.9 < places[1][3] < 1
    assert licenses.find_notices("smit license, mit licenses") == (4, [])
    assert licenses.find_notices("") == (0, [])


@pytest.mark.parametrize(("name", "labels"), [
    ("MIT", {"mit"}), ("BSD", {"bsd"}), ("ISC", {"isc"}), ("GPL", {"gpl"}), ("MPL", set()), ("zlib", set()), ("", set()),
])
def test_notices_with_the_same_wording_differ_by_name(name, labels):
    for notice in (f"Licensed under the {name} License", f"It is licenced undr the {name} Licence."):
        assert {p[0] for p in licenses.find_notices(notice)[1]} == labels


def test_license_names_may_have_one_edit():
    text = "licensed under the bsd license, licensed under the mit license; licensed under the apach license version 2.0"
    assert [p[:2] for p in licenses.find_notices(text)[1] if not p[4]] == [("bsd", 0), ("mit", 5), ("apache", 10)]
    assert licenses.find_notices("Licensed under a Creative Commons distribution")[1] == []


@pytest.mark.parametrize(("text", "label"), [
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc"), ("(CC-BY-SA-3.0)", "cc-by-sa"), ("see CC BY-ND", "cc-by-nd"),
    ("CC BY-NC-SA", "cc-by-nc-sa"), ("a Creative Commons BY-ND-NC 1.0 text", "cc-by-nc-nd"), ("© Ann, CC BY 4.0", "cc-by"),
    ("Licensd under CC BY", "cc-by"), ("shared under the CC BY", "cc-by"), ("cc by mail, 4 people", None), ("cc bylaws", None),
    ("Licensed under a Creative Commons Attribution 4.0 licence", "cc-by"),
    ("Licensed under a Creative Commons Attribution-NonComercial 4.0 licence", "cc-by-nc"),
    ("licensed under the Creative Commons Attribution Non-Commercial Share Alike", "cc-by-nc-sa"),
    ("Licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 licence", "cc-by-nc-nd"),
])
def test_creative_commons_terms(text, label):
    assert {p[0] for p in licenses.find_notices(text)[1]} == ({label} if label else set())


@pytest.mark.parametrize(("text", "labels"), [
    ("BSD 3-Clause License", {"bsd"}), ("a 3-clause BSDs text", set()), ("# SPDX-License-Identifier: MIT", {"mit"}),
    ("SPDX-License-Identifier: MITRE", set()), ("SPDX-License-Identifier: (LGPL-2.1-only OR BSD-2-Clause)", {"lgpl", "bsd"}),
    ("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0", {"gpl"}), ("SPDX-License-Identifier:", set()),
    ("SPDX-License-Identifier: CC-BY-NC-4.0 and more", {"cc-by-nc"}), ("MIT licensed", {"mit"}), ("MIT licensee", set()),
    ("GNU Lesser General Public License", {"gpl", "lgpl"}), ("lesser generals", set()), ("GNU Affero General Public License", {"gpl", "agpl"}),
    ("Eclipse Public License 2.0", {"epl"}), ("an eclipse in public", set()), ("CC0 1.0 Universal", {"cc0"}), ("CC01.0", set()),
    ("see the Unlicense", {"unlicense"}), ("unlicensed", set()),
])
def test_licenses_named_without_a_notice(text, labels):
    assert {p[0] for p in licenses.find_notices(text)[1]} == labels


def test_phrases_match_a_scan_of_words():
    rng = np.random.default_rng(4)
    parts = ["MIT", "license", "License,", "apache", "general", "public", "é", "-", "mit-LICENSE", "x"]
    for _ in range(300):
        text = " ".join(rng.choice(parts, rng.integers(0, 14)))
        found = words(text)
        want = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(found))
                      if found[i : i + len(phrase.split())] == phrase.split())
        assert sorted((p[1], p[0]) for p in licenses.find_notices(text)[1] if p[4]) == want, text


def test_license_report_covers_every_document(docs, no_docs, texts):
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.score) for r in licenses.license_report(docs).collect()}
    assert got == {i: (len(words(t)), 0, None, 0.0) for i, t in texts.items()}
    assert licenses.license_report(no_docs).count() == 0


def test_personal_data_patterns():
    # Made-up addresses and numbers; the card number is a public test number.
    text = "é a.b@mail.example.org_x@y 10.0.0.256 010.1.2.3.x 4111 1111 1111 1111, +1 (555) 010-9999 or 4111111111111112"
    found = [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.base_spans(text)]
    assert found == [
        ("email", "a.b@mail.example.org"), ("ip", "010.1.2.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]


def test_repeated_number_is_found_through_its_links(spark, no_docs):
    # Made-up rows around a public test number; written twice in a row, the patterns miss it.
    card = "4111111111111111"
    rows = [(k, f"word {card} and then some 12 more") for k in range(30)] + [(99, f"so {card} {card} it is"), (100, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: [(s.kind, s.start, s.base) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert got[0] == [("card", 5, True)] and got[99] == [("card", 3, False), ("card", 20, False)] and got[100] == []
    assert personal_data.personal_data_report(no_docs).count() == 0


def test_held_out_secrets_and_repeats_without_context(spark):
    # Made-up documents: invented keys, which later recur without their name, and codes that nothing names.
    rng = np.random.default_rng(6)
    rows, secrets, others = [], {}, {}
    for i in range(900):
        code, other = ("".join(rng.choice(list("abcdef0123456789"), 32)) + "a1" for _ in range(2))
        form = ['so token = "{}" it', "the api_key: {} and", "Passwort={} dann", "un mot de passe : {} ici"][i % 4]
        if i % 3 == 0:
            text = f"word {form.format(code)} word 12 and 2024 more, then {code}; see 17 words"
            secrets[i] = {m.start() for m in re.finditer(code, text)}
        else:
            text = f"word 12 and 2024 more at +1 (437) 555-{i:04} words" + (f" in build {other} of it" if i >= 600 else "")
            others[i] = text.find(other)
        rows.append((i, text))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = personal_data.train(docs.where("doc_id < 600"))
    found = {i: {s for s, kind, _, _ in personal_data.personal_spans(text, model) if kind == 4} for i, text in rows[600:]}
    wanted = [place in found[i] for i, places in secrets.items() if i >= 600 for place in places]
    assert len(wanted) == 200 and np.mean(wanted) >= 0.9
    assert np.mean([not found[i] for i in others if i >= 600]) >= 0.98


def test_base_spans_match_the_patterns_on_random_texts():
    # Made-up fragments that nearly form addresses and numbers, against one plain scan per kind.
    rng = np.random.default_rng(7)
    parts = ["a.b", "@", "mail", ".org", " ", "10.", "0.", "255", "256", "4111", "1111 1111", "1111", "+1", "(555)", "-", "é", "_"]
    plain = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t, d: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t, d: all(int(p) <= 255 for p in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda t, d: 12 <= len(d) <= 19 and sum(
            sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t, d: 9 <= len(d) <= 15),
    ]
    total = 0
    for _ in range(12_000):
        text = "".join(rng.choice(parts, rng.integers(0, 16)))
        want = sorted((m.start(), k, m.end()) for k, (pattern, valid) in enumerate(plain) for m in re.finditer(pattern, text)
                      if valid(m[0], re.sub("[^0-9]", "", m[0])))
        assert personal_data.base_spans(text) == want, text
        total += len(want)
    assert total > 1000


def test_message_passing_matches_enumeration():
    rng = np.random.default_rng(1)
    local, table = rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
    chain = np.array([[0, 1], [1, 2], [1, 3]])
    total = np.zeros((4, 3))
    for labels in np.ndindex(3, 3, 3, 3):
        p = np.exp(sum(local[k, x] for k, x in enumerate(labels)) + sum(table[labels[a], labels[b]] for a, b in chain))
        total[range(4), labels] += p
    got = personal_data.propagate(local, [(chain, table), (np.zeros((0, 2), int), table)], rounds=60)
    assert np.allclose(got, total / total.sum(1, keepdims=True), atol=1e-6)


def test_quality_on_held_out_rows(spark, texts, no_docs):
    # Made-up documents: plain prose, shouting, and prose with an invented insult that only raters know.
    rng = np.random.default_rng(2)
    plain = [f"w{k}" for k in range(80)]
    rows, bad = [], {}
    for i in range(600):
        text = " ".join(rng.choice(plain, 40))
        bad[i] = i % 3 != 0
        rows.append((i, [text, text.upper() + " !!", text + " grumblefink"][i % 3]))
    docs = spark.createDataFrame([*rows, (999, None)], "doc_id bigint, text string")
    ratings = spark.createDataFrame([(i, 1, int(bad[i])) for i in range(400)], "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r.kept for r in quality.score_quality(docs, ratings).collect()}
    assert np.mean([got[i] != bad[i] for i in range(400, 600)]) > 0.97
    assert quality.score_quality(docs, ratings.limit(0)).where("kept").count() == 601
    assert quality.score_quality(no_docs, ratings).count() == 0


def test_ratings_teach_rare_insults(spark):
    # Made-up documents: prose, some shouting, and few with invented insults that no heuristic knows; raters err at times.
    rng = np.random.default_rng(3)
    plain, insults = [f"w{k}" for k in range(200)], ["grumblefink", "snotterel", "Dölmerich", "zoquetazo"]
    rows, rated, kind = [], [], rng.choice(["prose", "shout", "insult"], 2500, p=[0.78, 0.18, 0.04])
    for i, k in enumerate(kind):
        text = " ".join([*rng.choice(plain, 40), *(rng.choice(insults, 2) if k == "insult" else [])])
        rows.append((i, text.upper() if k == "shout" else text))
        rated.append((i, int(k != "shout"), int(k == "insult" or rng.random() < 0.05)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    ratings = spark.createDataFrame(rated[:1500], "doc_id bigint, quality int, toxic int")
    kept = np.array([r.kept for r in quality.score_quality(docs, ratings).orderBy("doc_id").collect()])[1500:]
    share = {k: kept[kind[1500:] == k].mean() for k in ("prose", "shout", "insult")}
    assert share["prose"] > 0.97 and share["shout"] < 0.03 and share["insult"] < 0.1, share
