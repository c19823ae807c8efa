"""Removal of personal data, and of the words that give it away.

Identifiers (e-mail addresses, network addresses, card and phone numbers) are
found by patterns. Each of them is a protected entity. Any other word of a document
may reveal it as well: the name that always comes with the same address, for
instance, wherever in the text it stands. How much a word reveals is measured over
the whole corpus: the pointwise mutual information of word and entity, as a share
of the entity's own information content. Words above a limit are masked wherever
they stand in a document that holds the entity. They are generalised to their
initial if the initial reveals less than the limit, else removed.

Everything is written in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.matches import let, matches
from carelake.session import ensure_checkpoint_dir, new_run_dir

#: Identifiers by kind, in the order in which spans at one place are listed. Look-behinds and possessive
#: repeats change no match; they keep long runs of letters or digits from being searched again at every character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Text without which a kind cannot occur.
_HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTES = r"(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}"
TERM = "term"

#: The least letters of a word.
LETTERS = 3
#: Different places that must show a word with an entity: texts that hold both, or passages right around the
#: identifier. Copies of a passage are one place.
LEAST_PLACES = 3
#: What makes up a passage: characters on either side of an identifier, and words on either side of a word.
REACH, WORDS_AROUND = 60, 5
#: Share of an entity's information content that a word may reveal.
LIMIT = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.regexp_like(value, F.lit(rf"\A{_BYTES}\z"))
    if kind == "card":
        return let(_digits(value), lambda d: F.length(d).between(14, 19) & F.when(F.length(d).between(14, 19), F.call_function("luhn_check", d)))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def located(text: Column, pattern: Column) -> Column:
    """Matches from the left: start and end in code points, the match, and the text around it."""

    def placed(hits: Column, gaps: Column, starts: Column) -> Column:
        edge = lambda gap: F.when(F.length(gap) < REACH, " ").otherwise("")
        around = lambda i: F.concat(edge(gaps[i]), F.right(gaps[i], F.lit(REACH)), F.lit(" "), F.left(gaps[i + 1], F.lit(REACH)), edge(gaps[i + 1]))
        return F.transform(starts, lambda start, i: F.struct(start.alias("start"), (start + F.length(hits[i])).alias("end"), hits[i].alias("value"), around(i).alias("near")))

    return matches(text, pattern, placed)


def identifiers(text: Column) -> Column:
    """All valid identifiers of a text: kind, start, end, value and near (the text around)."""
    found = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = F.filter(located(text, F.lit(pattern)), lambda s: _valid(kind, s.value))
        spans = F.transform(spans, lambda s: F.struct(F.lit(number).alias("rank"), F.lit(kind).alias("kind"), s.start.alias("start"), s.end.alias("end"), s.value.alias("value"), s.near.alias("near")))
        found.append(F.coalesce(F.when(F.contains(text, F.lit(_HINTS[kind])), spans), F.array()))
    return F.concat(*found)


def _words(text: Column) -> Column:
    """Lower-case words between two other characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"(?<=[^\p{{L}}])\p{{L}}{{{LETTERS},}}+(?=[^\p{{L}}])"), F.lit(0))


def _replaced(text: Column, pattern: Column, valid: Callable[[Column], Column], mask: Callable[[Column], Column]) -> Column:
    """The text with every valid match replaced."""
    swap = lambda gap, hit: F.concat(gap, F.when(hit.isNull(), "").when(valid(hit), mask(hit)).otherwise(hit))
    # The text is named once: replacements are nested, and each would double the expression.
    return let(text, lambda t: F.array_join(F.zip_with(F.split(t, pattern, -1), F.regexp_extract_all(t, pattern, F.lit(0)), swap), ""))


def _without_identifiers(text: Column, mask: Callable[[str], Column]) -> Column:
    """The text with every identifier replaced by the mask of its kind."""
    for kind, expression in PATTERNS.items():
        text = _replaced(text, F.lit(expression), lambda v: _valid(kind, v), lambda _: mask(kind))
    return text


def _initial(word: Column) -> Column:
    return F.concat(F.left(word, F.lit(1)), F.lit("."))


def _terms(words: Column) -> Column:
    """What is counted of a document or passage: its words, their initials, and the empty term for itself."""
    return F.array_distinct(F.concat(F.array(F.lit("")), words, F.transform(words, _initial)))


def _plain(text: Column) -> Column:
    """The text without what is written with digits or an @."""
    return F.regexp_replace(text, r"(?<!\S)(?=[^\s@0-9]*+[@0-9])\S++", " ")


def _mentions(found: DataFrame) -> DataFrame:
    """Terms right beside identifiers: content, entity, term, place (a fingerprint of the passage) and first (1 once a document)."""

    def beside(m: Column) -> Column:
        value = F.when(m.kind == "email", F.lower(m.value)).when(m.kind == "ip", m.value).otherwise(_digits(m.value))
        return F.transform(_terms(_words(_plain(m.near))), lambda t: F.struct(F.concat(m.kind, F.lit(":"), value).alias("entity"), t.alias("term"), F.xxhash64(m.near).alias("place")))

    first = lambda all_, t, i: F.when((i > 0) & (F.get(all_, i - 1).entity == t.entity) & (F.get(all_, i - 1).term == t.term), 0).otherwise(1)
    marked = let(F.array_sort(F.flatten(F.transform("found", beside))), lambda all_: F.transform(all_, lambda t, i: F.struct(t.entity.alias("entity"), t.term.alias("term"), t.place.alias("place"), first(all_, t, i).alias("first"))))
    return found.select("content", F.inline(marked))


def _holders(mentions: DataFrame) -> DataFrame:
    """The texts that hold an entity: entity, content, copies (documents with this text) and size (documents with the entity).

    Entities seen in too few places for any word to reveal them are left out.
    """
    places = mentions.where("term = ''").groupBy("entity", "content", "place").agg(F.sum("first").alias("n"))
    texts = places.groupBy("entity", "content").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("places"))
    entities = texts.groupBy("entity").agg(F.sum("copies").alias("size"), F.sum("places").alias("places")).where(F.col("places") >= LEAST_PLACES)
    return texts.drop("places").join(entities.drop("places"), "entity")


def _text_words(texts: DataFrame) -> DataFrame:
    """All words of whole texts, and their initials: content, term and place (a fingerprint of a passage around it)."""
    words = _words(F.concat(F.lit(" "), _plain(_without_identifiers(F.col("text"), lambda _: F.lit(" "))), F.lit(" ")))
    passage = lambda all_, i: F.slice(all_, F.greatest(i - WORDS_AROUND, F.lit(0)) + 1, F.lit(2 * WORDS_AROUND + 1))
    placed = let(words, lambda all_: F.transform(all_, lambda w, i: F.struct(w.alias("word"), F.xxhash64(passage(all_, i)).alias("place"))))
    terms = texts.select("content", F.inline(placed)).select("content", F.explode(F.array(F.col("word"), _initial(F.col("word")))).alias("term"), "place")
    return terms.groupBy("content", "term").agg(F.min("place").alias("place"))


def revealing_words(docs: DataFrame, mentions: DataFrame, holders: DataFrame, words: DataFrame) -> DataFrame:
    """The words that reveal an entity: entity, term and mask (what to write instead).

    All figures are numbers of documents. ``docs`` holds all texts, ``mentions``
    the terms right beside identifiers, ``holders`` the texts that hold an entity
    and ``words`` all words of these texts.
    """
    everywhere = docs.select(F.explode(_terms(_words(F.concat(F.lit(" "), F.col("text"), F.lit(" "))))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("total")).checkpoint()
    documents = everywhere.where("term = ''").select(F.max("total")).scalar()
    # Mutual information log p(entity | term) / p(entity), as a share of the entity's information -log p(entity).
    share = lambda both: 1 - F.log(both / F.col("total")) / F.nullif(F.log(F.col("size") / documents), F.lit(0.0))
    initial = F.endswith("term", F.lit("."))
    # A word too frequent to reveal the entity even if it came with all its documents need not be counted.
    pairs = words.join(everywhere, "term").join(holders, "content").where(initial | (share(F.least("size", "total")) >= LIMIT))
    pairs = pairs.groupBy("entity", "term", "place").agg(F.sum("copies").alias("n"), F.max("total").alias("total"), F.max("size").alias("size"))
    pairs = pairs.groupBy("entity", "term").agg(F.sum("n").alias("both"), F.count(F.lit(1)).alias("places"), F.max("total").alias("total"), F.max("size").alias("size"))
    known = pairs.select("entity", "term", "places", share(F.col("both")).alias("share"))
    initials = known.where(initial).select("entity", F.col("term").alias("initial"), F.col("share").alias("initial_share"))
    beside = mentions.groupBy("entity", "term").agg(F.count_distinct("place").alias("beside"))
    found = known.where(~initial & (F.col("share") >= LIMIT)).join(beside, ["entity", "term"], "left").where(F.greatest("places", "beside") >= LEAST_PLACES)
    found = found.withColumn("initial", _initial(F.col("term"))).join(initials, ["entity", "initial"])
    return found.select("entity", "term", F.when(F.col("initial_share") < LIMIT, F.col("initial")).otherwise("").alias("mask"))


def find_private(docs: DataFrame) -> DataFrame:
    """Find personal data, and the words that reveal it, in every whole text.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    per document: doc_id, spans (start, rank, kind and end, in this order of
    importance; code points, end excluded; words have kind ``term``) and
    sanitised, the text with its identifiers replaced by their kind and its
    revealing words masked, or null where nothing had to change. A null or empty
    text has no spans. Repeated rows and ids are rows of their own.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_run_dir(spark, "privacy")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = texts.withColumn("found", identifiers(F.col("text")))
    # Texts are kept only where they hold identifiers; equal texts share what is found out about them.
    private = F.size("found") > 0
    found = written(found.select("doc_id", "found", F.when(private, F.md5("text")).alias("content"), F.when(private, F.col("text")).alias("text")), "identifiers")

    mentions = written(_mentions(found), "mentions")
    holders = written(_holders(mentions), "holders")
    words = written(_text_words(found.join(holders, "content", "left_semi")), "words")
    masks = words.join(revealing_words(texts, mentions, holders, words), "term").join(holders, ["content", "entity"]).groupBy("content", "term").agg(F.min("mask").alias("mask"))
    # Read back from files, whose size tells Spark whether it may be sent to all tasks.
    masks = written(masks.groupBy("content").agg(F.map_from_entries(F.collect_list(F.struct("term", "mask"))).alias("masks")), "masks")

    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.map_keys("masks"), "|"), F.lit(r")(?!\p{L})"))
    rows = found.where("content is not null").join(masks, "content", "left").withColumn("pattern", F.when(F.col("masks").isNotNull(), pattern))
    span = lambda s, rank, kind: F.struct(s.start.alias("start"), rank.alias("rank"), kind.alias("kind"), s.end.alias("end"))
    known = F.transform("found", lambda s: span(s, s["rank"], s.kind))
    terms = F.transform(located(F.col("text"), F.col("pattern")), lambda s: span(s, F.lit(len(PATTERNS)), F.lit(TERM)))
    clean = _without_identifiers(F.col("text"), lambda kind: F.lit(f"[{kind}]"))
    masked = _replaced(F.col("clean"), F.col("pattern"), lambda _: F.lit(True), lambda v: F.coalesce(F.element_at("masks", F.lower(v)), F.lit("")))
    rows = rows.select("doc_id", F.array_sort(F.concat(known, F.coalesce(terms, F.array()))).alias("spans"), "masks", "pattern", clean.alias("clean"))
    rows = rows.select("doc_id", "spans", F.when(F.col("pattern").isNull(), F.col("clean")).otherwise(masked).alias("sanitised"))
    return rows.unionByName(found.where("content is null").select("doc_id", F.transform("found", lambda s: span(s, s["rank"], s.kind)).alias("spans"), F.lit(None).cast("string").alias("sanitised")))


def private_spans(docs: DataFrame) -> DataFrame:
    """Counts of identifiers by kind for every document, its spans, and a fingerprint of those of identifiers."""
    base = F.filter("spans", lambda s: s.kind != TERM)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    counts = [F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return find_private(docs).select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def private_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the documents table."""
    return private_spans(spark.read.parquet(f"{folder}/documents.parquet"))
