"""Manifest, personal data and conversation structure against plain restatements, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from carelake.llm import manifest, privacy, turns

TURNS = "conv_id long, turn long, role string, text string, piece string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of a tree of sixteen-fold nodes, and the siblings on every leaf's way to it."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for j in run:
                for leaf in below[j]:
                    ways[leaf].append(("".join(nodes[run[0] : j]), "".join(nodes[j + 1 : run[-1] + 1])))
        nodes, below = [digest("".join(nodes[i] for i in run)) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return nodes[0], ways


def test_manifest_matches_plain_trees(spark):
    r = random.Random(2)
    sizes = {None: 3, "": 1, "b": 16, "ä": 17, "B": 300, **{f"s{i}": 1 for i in range(20)}}
    rows = [(r.choice([None, r.randint(0, 200)]), source, r.choice([None, "", "é:", "1"]), "x") for source, n in sizes.items() for _ in range(n)]
    frame = spark.createDataFrame([*rows, rows[-1]], "id long, origin string, text string, tree string").repartition(5)
    found = manifest.merkle_manifest(frame, "origin", "id", manifest.record_digest(F.col("id"), F.col("text")))
    got = sorted(map(str, found.select("source", "key", "leaf", "subroot", "root", "siblings").collect()))

    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for key, source, text, _ in [*rows, rows[-1]]:
        leaves.setdefault(source, []).append((key is not None, key or 0, digest(part(key) + part(text)), key))
    sources = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf[2] for leaf in sorted(leaves[s], key=lambda x: x[:3])]) for s in sources]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    row = found.select("source", "key", "leaf", "subroot", "root", "siblings").schema
    expected = [(s, leaf[3], leaf[2], subroot, root, way + above) for s, (subroot, ways), above in zip(sources, trees, upper) for leaf, way in zip(sorted(leaves[s], key=lambda x: x[:3]), ways)]
    assert got == sorted(map(str, spark.createDataFrame(expected, row).collect()))


def test_manifest_tells_changed_rows(spark):
    frame = spark.range(100).select("id", F.lit("a").alias("source"), F.concat(F.lit("Text "), "id").alias("text"))
    claimed = manifest.record_digest(F.when(F.col("id") % 7 == 0, F.lower("text")).otherwise(F.col("text")))
    found = manifest.merkle_manifest(frame, "source", "id", manifest.record_digest(F.col("text")), claimed)
    changed = found.where(manifest.folded_root(F.col("carried"), F.col("siblings")) != F.col("root"))
    assert {r.key for r in changed.collect()} == set(range(0, 100, 7))
    assert found.select(manifest.proof_digest(F.col("siblings")).alias("p")).distinct().count() == 100
    assert manifest.merkle_manifest(frame.limit(0), "source", "id", F.col("text")).count() == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(n - 9 * (n > 9) for n in doubled) % 10 == 0
    return kind == "email" or (kind == "ip" and all(int(p) < 256 for p in value.split("."))) or (kind == "phone" and 10 <= len(digits) <= 15)


def test_identifiers_match_plain_patterns(spark):
    # Invented scraps, joined at random, so that all kinds run into each other.
    scraps = ["a", "b.", "@", "1", "23", ".", "+", "-", " ", "(", "4", "255", "1.2.3.4", "+1 (555) 123 45", "x@y.z", "é", "😀", "_", "4111 1111 1111 1111", "0"]
    r = random.Random(1)
    texts = [None, "", "a@b.c " * 600, "1.2.3.4," * 700, *("".join(r.choices(scraps, k=r.randint(0, 60))) for _ in range(1500))]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    for row in privacy.find_private(rows).collect():
        found = sorted((m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, texts[row.doc_id] or "") if plainly_valid(kind, m[0]))
        assert [tuple(s) for s in row.spans] == found
    assert privacy.private_spans(rows.limit(0)).count() == 0


def test_words_that_reveal_an_address_are_masked(spark):
    # All names and addresses are invented.
    r = random.Random(5)
    plain = ["".join(r.choices("aeioklmnst", k=5)) for _ in range(60)]
    filler = lambda n: " ".join(r.choices(plain, k=n))
    texts = [filler(40) for _ in range(300)]
    private = [f"{filler(12)} Quimby Lumbry {filler(2)} q@clinic.example {filler(25)} LUMBRY, {filler(20)}" for _ in range(6)]
    copies = [f"{filler(9)} Zebedee z@clinic.example {filler(9)}"] * 6  # one passage, however often it is copied
    docs = spark.createDataFrame(list(enumerate([*private, *copies, *texts])), "doc_id long, text string")
    for row in privacy.find_private(docs).collect():
        words = [s for s in row.spans if s.kind == "term"]
        if row.doc_id < len(private):
            assert [private[row.doc_id][s.start : s.end] for s in words] == ["Quimby", "Lumbry", "LUMBRY"]
            # Only this name begins with a q, so its initial would reveal as much.
            assert row.sanitised == re.sub("(?i)lumbry", "l.", private[row.doc_id].replace("Quimby", "")).replace("q@clinic.example", "[email]")
        else:
            assert not words
            assert (row.sanitised is None) == (row.doc_id >= len(private) + len(copies))


def test_words_far_from_an_address_are_masked(spark):
    # All names and addresses are invented.
    r = random.Random(6)
    plain = ["".join(r.choices("aeioklmnst", k=5)) for _ in range(60)]
    filler = lambda n: " ".join(r.choices(plain, k=n))
    private = [f"{filler(9)} Quimby {filler(300)} q@clinic.example,Lumbry {filler(200)} Ostrey" for _ in range(6)]
    notice = f"{filler(9)} Zebedee {filler(9)}"  # a copied passage is one place, in whatever text it stands
    copied = [f"{filler(30)} {notice} {filler(30)} z@clinic.example {filler(20)}" for _ in range(6)]
    docs = spark.createDataFrame(list(enumerate([*private, *copied, *(filler(40) for _ in range(300))])), "doc_id long, text string")
    for row in privacy.find_private(docs).collect():
        text = [*private, *copied, ""][min(row.doc_id, 12)]
        assert [text[s.start : s.end] for s in row.spans if s.kind == "term"] == (["Quimby", "Lumbry", "Ostrey"] if row.doc_id < 6 else [])


def plain_repair(rows):
    """Cheapest edits by trying every edit of every turn in every state, from the end; ties by ASCII order."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    names = {"u": "user", "a": "assistant"}

    def with_inserts(best):
        for _ in range(3):
            for state in after:
                for to in set(after[state]) - {"s"}:
                    if to in best:
                        way = (best[to][0] + 3, "I" + best[to][1], [names[to] + ":", *best[to][2]])
                        best[state] = min(way, best.get(state, way))
        return best

    best, seen, counts, faults = with_inserts({"": (0, "", []), "a": (0, "", [])}), set(), [0, 0, 0], []
    for role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        faults.append(0 if not said else 1 if (role, text) in seen else 2 if said[-1] not in ".!?" else None)
        seen.add((role, text))
        if faults[-1] is not None:
            counts[faults[-1]] += 1
    for (role, text), fault in zip(reversed(rows), reversed(faults)):
        new = {}
        for state in after:
            ways = [(best[state][0] + 4, "D" + best[state][1], best[state][2])] if state in best else []
            for to in after[state] if fault in (None, 2) else ():
                for edit, cost, name in (("K", 0, role), ("R", 3, names.get(to))):
                    if name and to in best and (edit == "R" or role[:1] == to):
                        ways.append((best[to][0] + cost + 3 * (fault == 2), edit + best[to][1], [f"{name}:{text}", *best[to][2]]))
            if ways:
                new[state] = min(ways)
        best = with_inserts(new)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (*counts, illegal, best[""][0], best[""][1], digest("\n".join(best[""][2])))


@pytest.mark.parametrize("numbered", [True, False])
def test_structure_repair_finds_the_cheapest_edits(spark, numbered):
    r = random.Random(3)
    rows = []
    for conv in range(300):  # made-up turns with every kind of fault; the last conversations are long
        for i in range(r.choice([1, 2, 3, 5, 8, 20]) if conv < 298 else 1500):
            turn = (i + i // 7) if numbered and r.random() < 0.9 else None
            rows.append((conv if conv else None, turn, r.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), r.choice(["a.", "b", "  ", "c!", f"{i}.", f"{i}?", f"{i}", ""]), "x"))
    frame = spark.createDataFrame([*rows, *rows[:50]], TURNS)
    got = {r.conv_id: tuple(r)[1:] for r in turns.repair_structure(frame, spark.range(1, 310).withColumnRenamed("id", "conv_id")).collect()}
    by_conv = {}
    for conv, turn, role, text, _ in [*rows, *rows[:50]]:
        by_conv.setdefault(conv, []).append((turn is not None, turn or 0, role, hashlib.md5(text.encode()).hexdigest(), text))
    assert len(got) == 310
    for conv, found in got.items():
        own = sorted(by_conv.get(conv, []))
        numbers = {t for known, t, *_ in own if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert found == (gaps, *plain_repair([(x[2], x[4]) for x in own]))


def test_structure_of_no_turns(spark):
    assert turns.repair_structure(spark.createDataFrame([], TURNS)).count() == 0
