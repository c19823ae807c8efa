"""The stages of the corpus pipeline on small tables made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from carelake.llm import packing

DOCS = "doc_id long, text string, lang string"


@pytest.fixture()
def stored(spark, tmp_path):
    """Write rows as a documents table and read it back."""

    def write(rows):
        spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
        return spark.read.parquet(str(tmp_path / "documents.parquet"))

    return write


def test_last_stage_holds_the_token_ids(spark, stored):
    from tokenizers import Tokenizer

    text = "The words of this text come back from the sequences."
    rows = corpus_pipeline.STAGES[-1][1](spark, stored([(1, text, "en")]), "").orderBy("start").collect()
    ids = np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist()
    assert ids == [*Tokenizer.from_file(packing.default_tokenizer()).encode(text, add_special_tokens=False).ids, 1]


def test_texts_stay_where_no_language_is_labelled(spark, stored):
    docs = stored([(1, "A clean text. " * 20, None), (2, "Short.", None), (3, "12 !!", None), (None, "", None), (5, None, None)])
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]


def test_texts_like_no_labelled_language_are_dropped(spark, stored):
    r = random.Random(1)
    parts = {"aa": ["ing", "the", "er"], "bb": ["ção", "os", "que"], "cc": ["sch", "ung", "ein"]}
    clean = [(i, " ".join("".join(r.choices(parts[k], k=3)) for _ in range(20)), k) for i in range(300) for k in [r.choice(list(parts))]]
    noise = "".join(r.choices("jkvwxyz", k=400))  # random letters made up for this test
    mixed = " ".join(next(text for _, text, lang in clean if lang == k) for k in ("aa", "bb"))
    docs = stored([*clean, (900, noise, None), (None, noise, None), (901, "Kv.", None), (902, mixed, None)])
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [*range(300), 901, 902]


def test_repeated_and_null_ids_are_rows_of_their_own(spark, stored, tmp_path):
    first, second, third = (" ".join(f"{w}{i}" for i in range(30)) for w in ("red", "green", "blue"))
    docs = stored([(1, first, "a"), (1, first, "a"), (1, second, "a"), (0, second, "b"), (None, third, "a"), (None, third, "a"), (None, first, "a"), (2, None, "a")])
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (0, second), (None, third), (2, None)], key=str)
    spark.createDataFrame([(1, second), (2, third)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(r.doc_id, r.text) for r in corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).collect()]
    assert sorted(clean, key=str) == sorted([(1, first), (1, first), (None, first), (2, None)], key=str)
