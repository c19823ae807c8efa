"""Each corpus operator against a plain restatement, on small rows made up here, odd ones included."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import chat, decontaminate, hosts, language, licenses, maintext, neardup, ordering, packing, topk

DOCS = "doc_id long, text string, lang string, group string"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def word_list(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


@pytest.fixture(scope="module")
def texts():
    """Invented word salad: random texts, light edits of them, copies, and odd rows."""
    r = random.Random(4)
    words = ["".join(r.choices("abcdeéñ", k=r.randint(2, 5))) for _ in range(300)]
    base = [r.choices(words, k=r.randint(3, 120)) for _ in range(25)]
    out = [None, "", " \n ", "One.", "ONE.", "two words", "!!! ??", "😀", "word " * 3000]
    for text in base:
        out.append(" ".join(text))
        for share in (0.01, 0.04, 0.08):
            out.append(" ".join(r.choice(words) if r.random() < share else w for w in text))
    return [*out, out[9].upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_all_pairs(docs, no_docs, texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}
    assert neardup.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("text", ["two words", "only three words"])
def test_near_duplicates_of_a_single_short_text(spark, text):
    rows = neardup.near_duplicates(spark.createDataFrame([(7, text)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in rows] == [(7, 1, 7, True)]


def test_contamination_matches_plain_search(spark, docs, no_docs, texts):
    items = [(1, " ".join(word_list(texts[9])[:25])), (2, "two words"), (3, None), (4, "..."), (None, texts[13]), (5, texts[17])]
    windows = {}
    for item, text in items:
        w = word_list(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.contamination_report(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        w, hit, found = word_list(text), set(), set()
        for window, owners in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= owners - {None}
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].contaminated) == (len(w), len(hit), len(found), bool(hit))
    assert decontaminate.find_contamination(no_docs, benchmark).count() == 0


def test_contamination_is_the_same_in_any_number_of_blocks(spark, docs, texts):
    items = [(None if i == 20 else i % 15, t) for i, t in enumerate(texts[9:40])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    odd = docs.unionByName(docs.where("doc_id > 60")).select(F.when(F.col("doc_id") % 7 > 0, F.col("doc_id") % 50).alias("doc_id"), "text")
    whole, parts = (decontaminate.find_contamination(odd, benchmark, block_windows=n).collect() for n in (1 << 30, 700))
    assert len(whole) == odd.count() and sorted(map(str, whole)) == sorted(map(str, parts))


def test_packing_round_trip(docs, no_docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(docs, packing.default_tokenizer(), capacity=64).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert (total := sum(r.length for r in own)) <= 64 and total & (total - 1) == 0
    assert packing.pack_documents(no_docs, packing.default_tokenizer()).count() == 0


def test_training_order_holds_every_token_once(spark, docs, no_docs, tmp_path):
    for count in (1, 2, 5, 1000):
        assert sorted(ordering.permuted(np.arange(count), count, key=3)) == list(range(count))
    write = lambda df, name: ordering.write_training_order(df, packing.default_tokenizer(), str(tmp_path / name), length=32, shard=16)
    rows = write(docs, "some").collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows))) and all(len(r.ids) == 64 for r in rows)
    packed = packing.pack_documents(docs, packing.default_tokenizer()).agg(F.sum("length")).first()[0]
    assert sum(r.length for r in rows) == packed
    assert ordering.read_from(spark, str(tmp_path / "some"), 20, shard=16).count() == len(rows) - 20
    assert write(no_docs, "none").count() == 0


def test_top_k_matches_brute_force(spark):
    r = random.Random(2)
    vectors = [[r.randint(-3, 3) / 4 for _ in range(4)] for _ in range(150)] + [None, [0.1, None, 0.2, 0.3], [float("nan")] * 4, [0.5, 0.5], []]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, score string")
    usable = {i: [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v] for i, v in enumerate(vectors[:150])}
    want = []
    for q in range(0, 150, 50):
        best = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=True)), i) for i, v in usable.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, topk.top_k(rows, F.col("vec_id") % 50 == 0).collect())) == want
    assert topk.top_k(rows.limit(0), F.lit(True)).count() == 0


def test_language_of_held_out_texts(spark):
    r = random.Random(1)
    parts = {"aa": ["ing", "the", "er"], "bb": ["ção", "os", "que"], "cc": ["sch", "ung", "ein"]}
    rows = [(i, " ".join("".join(r.choices(parts[k], k=3)) for _ in range(12)), k, "x") for i in range(300) for k in [r.choice(list(parts))]]
    rows += [(900, None, "aa", ""), (901, "12 !!", "aa", ""), (902, "", None, "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {x.doc_id: x for x in language.document_languages(docs).collect()}
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, *_ in rows)
    held = [(got[i].lang_pred, lang) for i, _, lang, _ in rows[:300] if got[i].held_out]
    assert len(held) > 40 and sum(a == b for a, b in held) >= 0.98 * len(held)
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert language.document_languages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("count", [1, 3, 12, 40])
def test_language_scores_hold_for_any_number_of_languages(spark, count):
    """Invented languages, each with syllables of its own."""
    rows, mixed = [], []
    for k in range(count):
        r = random.Random(k)
        syllables = ["".join((r.choice("bcdfghklmnprstvwz"), r.choice("aeiouyåäöéíñ"), r.choice(["", "n", "r"]))) for _ in range(40)]
        vocabulary = ["".join(r.choices(syllables, k=r.randint(1, 3))) for _ in range(300)]
        rows += [(100 * k + i, " ".join(r.choices(vocabulary, k=r.randint(20, 120))), f"l{k}", "x") for i in range(30)]
    mixed = [(-1 - i, " ".join(rows[(i + 30 * part) % len(rows)][1] for part in range(3)), None, "x") for i in range(20)]
    noise = (-100, "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz ", k=900)), None, "x")
    frame = spark.createDataFrame([*rows, *mixed, noise], DOCS)
    model = language.fit_language_model(frame.where("doc_id % 2 = 0"))
    got = {x.doc_id: x for x in language.identify_languages(frame, model).collect()}
    assert all(got[i].lang_pred == lang and 0.9 < got[i].score <= 1 and not got[i].ambiguous for i, _, lang, _ in rows)
    assert all(0.5 < got[i].score <= 1 for i, *_ in mixed) and 0 <= got[-100].score < 0.3


def test_license_places_and_covered_rules(spark):
    rows = [(1, "Released under the MIT License. CC BY-NC cc by nc"), (2, "Licensed under the GNU General Public License, version 3."), (3, None), (4, "an mit student"), (5, "Apache License, Version 2.0")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (11, 3, 1, 8, "cc-by-nc,mit")
    assert (got[2].n_base, got[2].first_word, got[2].labels) == (0, None, "gpl-3")  # not also the unversioned license inside it
    assert (got[3].n_words, got[3].labels, got[3].score) == (0, "", 0.0) and got[4].labels == "" and got[5].labels == "apache-2"


def test_license_names_contain_their_keyword():
    for _, keyword, name in licenses.LICENSES:
        while name != (name := re.sub(r"\([^()]*\)\??", "", name)):  # what is left without groups is in every match
            pass
        assert all(keyword in alternative.split() for alternative in name.split("|"))


def test_license_places_match_a_plain_word_search(spark):
    r = random.Random(8)
    words = ["under", "the", "MIT", "license", "Apache", "version", "2", "cc", "by", "nc", "x", "mit."]
    texts = [None, "", "under the mit license " * 20_000, *("".join(r.choice(words) + r.choice([" ", "-", ", "]) for _ in range(r.randint(1, 60))) for _ in range(800))]
    got = {x.doc_id: x for x in licenses.scan_licenses(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, line string")).collect()}
    for i, text in enumerate(texts):
        w = word_list(text)
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(w)) if w[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == (len(w), len(places), min(starts, default=None), max(starts, default=None), labels)


def test_license_texts_are_known_by_their_wording(spark):
    wanted = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\")": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software": "bsd-3-clause",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "The permission to enter is granted to any person.": "",
    }
    rows = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    assert [r.labels for r in licenses.scan_licenses(rows).orderBy("doc_id").collect()] == list(wanted.values())


def test_license_versions(spark):
    wanted = {
        "Licensed under the Expat license": "mit", "licensed under the GPL v3": "gpl-3", "General Public License v3": "gpl-3", "under the GNU General Public License v2.0": "gpl-2",
        "Licensed under the MPL 1.1": "mpl-1.1", "licensed under the MPL 2.0": "mpl-2", "Licensed under the MPL": "mpl-2", "released under LGPLv3": "lgpl-3", "Licensed under the GPL": "gpl",
    }
    rows = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    assert [r.labels for r in licenses.scan_licenses(rows).orderBy("doc_id").collect()] == list(wanted.values())


def test_url_rules_and_spread_distrust(spark):
    rows = [
        (1, "http://A.example.net/en/x?q", ""), (2, "http://b.net/", '<a href="http://b.net/y">'), (3, None, None), (4, "no host", ""),
        (5, "https://friend.example.org/x", '<a href="http://b.net/">'), (6, "https://other.example.org", ""),
    ]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow") and got[2] == ("b.net", "/", "net/", "block")
    assert got[3] == got[4] == ("", "", None, "allow")
    assert got[5][3] == "block" and got[6][3] == "allow"  # the first one links to a blocked host


def test_few_blocked_pages_do_not_condemn_a_host(spark):
    link = '<a href="http://bad.net/">'
    pages = [("http://large.example.com/de/1", "")] + [(f"http://large.example.com/en/{i}", "") for i in range(3)]  # one page in four is blocked
    pages += [(f"http://worse.example.com/de/{i}", "") for i in range(3)] + [("http://worse.example.com/en/1", "")]
    pages += [("http://bad.net/", "")] + [(f"http://once.example.org/{i}", link if i == 0 else "") for i in range(4)]
    pages += [(f"http://farm{i}.example.org/", link) for i in range(5)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {(r.host, r.verdict) for r in hosts.judge_urls(rows).where("rule is null").collect()}
    assert got == {("large.example.com", "allow"), ("worse.example.com", "block"), ("once.example.org", "allow"), *((f"farm{i}.example.org", "block") for i in range(5))}


def test_trust_and_distrust_equal_a_plain_iteration(spark):
    r = random.Random(6)
    names = [f"h{i}.example" for i in range(12)]
    pages = [(i, r.choice(names), " ".join(f'<a href="http://{h}/">' for h in r.sample(names, r.choice([0, 0, 1, 3])))) for i in range(200)]
    states = {h: r.choice(["", "", "allow", "block"]) for h in names}
    rules = tuple(hosts.Rule(h, "/x", verdict) for h, verdict in states.items() if verdict)
    rows = spark.createDataFrame([(i, f"http://{h}/{'x' if i % 3 else 'y'}", html, "z") for i, h, html in pages], "page_id long, url string, html string, host string")
    got = {x.host: (x.trust, x.distrust) for x in hosts.judge_urls(rows, rules).collect()}

    own = {h: [p for p in pages if p[1] == h] for h in names}
    link = np.zeros((12, 12))
    for a, h in enumerate(names):
        for _, _, html in own[h]:
            named = [n for n in names if n != h and f"//{n}/" in html]
            for n in named:
                link[a, names.index(n)] += 1 / len(named) / len(own[h])
    share = lambda verdict: np.array([sum(i % 3 > 0 for i, *_ in own[h]) / len(own[h]) * (states[h] == verdict) for h in names])
    size = np.array([len(own[h]) for h in names])
    trust, distrust = share("allow") * size, share("block")
    for _ in range(300):
        trust = share("allow") * size + 0.85 * link.T @ trust
        distrust = share("block") * (1 - 0.85 * link.sum(axis=1)) + 0.85 * link @ distrust
    for a, h in enumerate(names):
        assert got[h] == pytest.approx((trust[a] / size[a], distrust[a]), abs=0.01)


def test_main_text_of_badly_nested_pages():
    for tag in ("b", "h1", "li", "td"):
        assert maintext.main_text(f"<{tag}>x " * 50_000).count("x") == 50_000


def test_main_text():
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Menu</a></nav><div class="ad">Buy</div>'
        "<article><h1>Head &amp; tail</h1><p>First <b>bold</b>\n text<p>Second<br>line</p><aside>Box</aside></article><footer>&copy; us</footer>"
    )
    assert maintext.main_text(page) == "Head & tail\nFirst bold text\nSecond line"
    assert maintext.main_text(page[: page.index("line</p>")] + "li") == "Head & tail\nFirst bold text\nSecond li"
    assert maintext.main_text(None) == maintext.main_text("") == maintext.main_text("<p>") == ""


def test_main_text_within_wrappers():
    story = "<p>The first long paragraph of the story, with all it has to say.</p><p>The second long paragraph, which ends the story.</p>"
    want = "The first long paragraph of the story, with all it has to say.\nThe second long paragraph, which ends the story."
    menu, talk = '<nav><a href="/">Menu</a></nav>', '<div class="comments">' + "<p>A reader has an opinion.</p>" * 20 + "</div>"
    for wrapper in ('div class="no-sidebar"', 'div class="has-comments"', "form", 'span id="ad-free"'):
        end = f"</{wrapper.split()[0]}>"
        for inside in (story, f"<div>{story}</div>", f"<article>{story}</article>", f"<article>{story}</article>{talk}"):
            assert maintext.main_text(f"<body>{menu}<{wrapper}>{inside}{end}<footer>Us</footer></body>") == want
    assert maintext.main_text(f"<article>{story}</article>{talk}<form>Search</form>") == want
    assert maintext.main_text('<p>One <span class="ad">Buy</span>line, <b>whole</b></p>') == "One line, whole"


def test_chat_repair(spark):
    # Chat turns made up for this test.
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "gpt", "c"), (2, 0, "assistant", "x"), (3, 0, None, None)]
    rows += [(4, i, "user" if i % 2 == 0 else "assistant", str(i)) for i in range(1000)]
    out = chat.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "turn").collect()
    text = lambda c: "".join(r.rendered for r in out if r.conv_id == c)
    assert text(1) == "<|user|>\na\nb<|end|>\n<|assistant|>\nc<|end|>\n"
    assert text(2) == "<|user|>\n<|end|>\n<|assistant|>\nx<|end|>\n"
    assert {r.action for r in out if r.conv_id == 4} == {"keep"} and text(4).count("<|end|>") == 1000
