"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier over
hashed byte trigrams separates the languages whose bit is set from the others;
its weights are log ratios of trigram frequencies, gathered by Spark over a
bounded sample of labelled texts. A text is assigned to the codeword with the
lowest weighted loss, where a bit counts for a language as much as that
language's own texts are expected to fall on the right side of it. Close calls
between two codewords are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import BLOCK_BYTES, LOWER, text_blocks
from carelake.session import ship_library

UNDETERMINED = "und"
FEATURES = 1 << 15
#: Mean log odds, over the bits that tell the two nearest codewords apart, below which a text is ambiguous (odds of 3 to 2).
CLOSE = 0.4
#: Tasks that gather the sample's trigram frequencies.
SAMPLE_TASKS = 8

_LETTERS = np.where(((LOWER >= 0x61) & (LOWER <= 0x7A)) | (LOWER >= 0x80), LOWER, 0x20).astype(np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, +1 or -1
    weights: np.ndarray  # bits x features
    trust: np.ndarray  # languages x bits, each row sums to 1
    usual: np.ndarray  # features: 1 if usual in any of the languages, else 0


def trigram_features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams around every letter byte: their positions and feature numbers."""
    codes = np.concatenate([[np.uint32(0x20)], _LETTERS[data], [np.uint32(0x20)]]).astype(np.uint32)
    at = np.flatnonzero(codes[1:-1] != 0x20)
    joined = codes[at] | (codes[at + 1] << np.uint32(8)) | (codes[at + 2] << np.uint32(16))
    return at, ((joined * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)).astype(np.int64)


def codewords(n: int) -> np.ndarray:
    """Codes of +1 and -1 for ``n`` languages: every split for up to five, else well separated random ones."""
    if n <= 5:
        splits = np.arange(max(1, 2 ** (n - 1) - 1))
        rows = [np.zeros(len(splits), int)] + [((splits >> k) & 1) ^ 1 for k in range(n - 1)]
        return np.array(rows[:n]) * 2 - 1
    random = np.random.default_rng(7)
    bits = int(np.ceil(10 * np.log2(n)))
    drawn = [random.integers(0, 2, (n, bits)) * 2 - 1 for _ in range(50)]
    apart = lambda m: (np.min((bits - m @ m.T)[~np.eye(n, dtype=bool)]), -np.max(np.abs(m.sum(axis=0))))
    return max(drawn, key=apart)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for part, data, offsets in text_blocks(batch, most=BLOCK_BYTES):
            at, feature = trigram_features(data)
            cut = np.searchsorted(at, offsets)
            for i, lang in enumerate(part.column("lang").to_pylist()):
                own = np.bincount(feature[cut[i] : cut[i + 1]], minlength=FEATURES)
                sums.setdefault(lang, np.zeros(FEATURES))[:] += own / max(1, own.sum())
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["lang", "sums"])


def fit_language_model(labelled: DataFrame, rows_per_language: int = 3000) -> LanguageModel:
    """Fit on texts with known ``lang``, about ``rows_per_language`` of each language.

    The sample is chosen by a hash of doc_id. Only trigram frequencies, one
    fixed-size vector per language and sampling task, reach the driver.
    Rows with a null text or lang are ignored.
    """
    ship_library(labelled.sparkSession)
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    share = known.groupBy("lang").agg((F.lit(float(rows_per_language)) / F.count(F.lit(1))).alias("share"))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    # One row per language: sent to all tasks, so that no text moves before it is drawn.
    sample = known.join(F.broadcast(share), "lang").where(drawn).select("text", "lang").repartition(SAMPLE_TASKS)
    sums: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(_frequencies, "lang string, sums binary").toLocalIterator():
        sums.setdefault(row.lang, np.zeros(FEATURES))[:] += np.frombuffer(row.sums)
    languages = sorted(k for k, v in sums.items() if v.any())
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, FEATURES)), np.zeros((0, 0)), np.zeros(FEATURES))
    shares = np.array([sums[k] / sums[k].sum() for k in languages])
    codes = codewords(len(languages))
    least, even = 0.05 / FEATURES, np.full((1, FEATURES), 1 / FEATURES)
    side = lambda own: (shares[own] if own.any() else even).mean(axis=0) + least  # a single language is told from even frequencies
    weights = np.array([np.log(side(bit > 0) / side(bit < 0)) for bit in codes.T])
    trust = np.maximum(codes * (shares @ weights.T), 1e-6)
    return LanguageModel(languages, codes, weights, trust / trust.sum(axis=1, keepdims=True), (shares.max(axis=0) >= 1 / FEATURES).astype(float))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNDETERMINED], object)
    for batch in batches:
        for part, data, offsets in text_blocks(batch):
            texts, bits = part.num_rows, len(model.weights)
            sums, found, usual = np.zeros((bits, texts)), np.zeros(texts), np.zeros(texts)
            for start in range(0, len(data), BLOCK_BYTES):
                begin, end = max(0, start - 1), min(len(data), start + BLOCK_BYTES + 1)
                at, feature = trigram_features(data[begin:end])
                own = (at + begin >= start) & (at + begin < start + BLOCK_BYTES)
                text = np.searchsorted(offsets, at[own] + begin, side="right") - 1
                feature = feature[own]
                found += np.bincount(text, minlength=texts)
                usual += np.bincount(text, model.usual[feature], minlength=texts)
                for k in range(bits):
                    sums[k] += np.bincount(text, model.weights[k][feature], minlength=texts)
            if model.languages:
                margins = (sums / np.sqrt(np.maximum(found, 1))).T
                loss = np.logaddexp(0, -margins[:, None, :] * model.codes[None])
                apart = (loss * model.trust[None]).sum(axis=2)
                best, second = np.argsort(apart, axis=1, kind="stable")[:, [0, -1 if len(model.languages) == 1 else 1]].T
                # Neither factor depends on the number of languages.
                agree = 1 / (1 + np.exp(-np.clip(margins * model.codes[best], -50, 50)))
                score = (agree * model.trust[best]).sum(axis=1) * usual / np.maximum(found, 1)
                differ = model.codes[best] != model.codes[second]
                lead = (margins * model.codes[best] * differ).sum(axis=1) / np.maximum(differ.sum(axis=1), 1)
                close = differ.any(axis=1) & (lead < CLOSE)
            else:
                best, score, close = np.zeros(texts, int), np.zeros(texts), np.zeros(texts, bool)
            lettered = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best = np.where(lettered, best, len(model.languages))
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(c) for c in part.schema.names if c != "text"),
                    pa.array(names[best], pa.string()),
                    pa.array(np.clip(np.where(lettered, score, 0.0), 0, 1)),
                    pa.array(lettered & close),
                ],
                [*(c for c in part.schema.names if c != "text"), "lang_pred", "score", "ambiguous"],
            )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Returns doc_id, lang_pred, score and ambiguous (the two nearest codewords
    are nearly as likely). The score, from 0 to 1, is the mean probability of
    the codeword's bits times the share of the text's trigrams that are usual
    in any of the languages: near 1 for a text in one of them, about a half for
    a mixture, and low for random letters. A null text or one without a letter gets
    ``und`` with score 0, as does every text if the model knows no language.
    Only ``text`` is looked at.
    """
    ship_library(docs.sparkSession)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_predict, model=model), "doc_id long, lang_pred string, score double, ambiguous boolean"
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that models never learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents outside the held-out quarter and predict all."""
    model = fit_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of the documents table."""
    return document_languages(spark.read.parquet(f"{folder}/documents.parquet"))
