"""Identify a text's language with a string kernel.

The blended-spectrum presence kernel of two texts counts the character
sequences of one to three bytes that both contain, normalised by their
numbers. A few labelled texts per language serve as Nyström landmarks: a text
is represented by its kernel values with them, and one ridge regression per
language, fitted on a bounded sample of labelled documents, scores it. All
texts of a batch are scored by two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.rows import in_small_batches
from ordersmith.llm.words import plain, slices

UNKNOWN = "und"

# Letters a-z and all bytes of other scripts are symbols; what lies between them counts as one blank.
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)
_SYMBOLS = 155
_CODES = _SYMBOLS + _SYMBOLS**2 + _SYMBOLS**3


def spectrum(text: np.ndarray) -> np.ndarray:
    """Sorted distinct codes of all sequences of one to three symbols in a text's bytes."""
    one = _SYMBOL[text]
    two = one[:-1] * _SYMBOLS + one[1:]
    three = two[:-1] * _SYMBOLS + one[2:]
    codes = np.concatenate([one, two + _SYMBOLS, three + (_SYMBOLS + _SYMBOLS**2)])
    codes.sort()
    return codes[np.concatenate([[True], codes[1:] != codes[:-1]])] if len(codes) else codes


@dataclass
class Model:
    """Landmark spectra as a matrix (sequence by landmark) and the regressions' weights."""

    languages: list[str]
    codes: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, spectra: list[np.ndarray]) -> np.ndarray:
        """Normalised kernel of each spectrum with each landmark, and a constant."""
        column = np.full(_CODES, -1, np.int32)
        column[self.codes] = np.arange(len(self.codes))
        present = np.zeros((len(spectra), len(self.codes)), np.float32)
        for row, codes in enumerate(spectra):
            at = column[codes]
            present[row, at[at >= 0]] = 1
        norm = np.sqrt(np.maximum([len(s) for s in spectra], 1)).astype(np.float32)
        return np.hstack([present @ self.landmarks / norm[:, None], np.ones((len(spectra), 1), np.float32)])

    def predict(self, spectra: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and its score from 0 to 1."""
        scores = self.kernel(spectra) @ self.weights
        best = scores.argmax(1)
        return best, np.clip(scores[np.arange(len(best)), best], 0, 1)


def fit(texts: list[str], languages: list[str], per_language: int = 24, ridge: float = 1e-3) -> Model | None:
    """Fit on labelled texts; the first ``per_language`` of each language are the landmarks."""
    names = sorted(set(languages))
    if not names:
        return None
    spectra = [spectrum(np.frombuffer(t.lower().encode(), np.uint8)) for t in texts]
    chosen = [k for name in names for k in [i for i, x in enumerate(languages) if x == name][:per_language]]
    codes = np.unique(np.concatenate([spectra[k] for k in chosen]))
    landmarks = np.zeros((len(codes), len(chosen)), np.float32)
    for column, k in enumerate(chosen):
        landmarks[np.searchsorted(codes, spectra[k]), column] = 1 / np.sqrt(max(1, len(spectra[k])))
    model = Model(names, codes, landmarks, np.zeros((len(chosen) + 1, len(names)), np.float32))
    # Nyström features: kernel values with the landmarks, whitened by the landmarks' own kernel.
    values, vectors = np.linalg.eigh((landmarks.T @ landmarks).astype(float))
    keep = values > 1e-6 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    features = model.kernel(spectra).astype(float)
    features = np.hstack([features[:, :-1] @ whiten, features[:, -1:]])
    wanted = np.array([[x == name for name in names] for x in languages], float)
    penalty = ridge * len(texts) * np.diag([*np.ones(features.shape[1] - 1), 0.0])
    solved = np.linalg.lstsq(features.T @ features + penalty, features.T @ wanted, rcond=None)[0]
    model.weights = np.vstack([whiten @ solved[:-1], solved[-1:]]).astype(np.float32)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of them, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, sample: int = 200) -> Model | None:
    """Fit on about ``sample`` documents of each language in ``docs`` (doc_id, text, lang).

    Only documents with an id and a label that are not held out can be drawn;
    the draw depends on their ids. None if there is no such document.
    """
    known = in_small_batches(docs).where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    counts = F.broadcast(known.groupBy(F.col("lang").alias("named")).count())  # a row per language
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))  # texts tell rows with equal ids apart
    drawn = (
        known.select("text", "lang", place.alias("place"))
        .join(counts, F.col("lang") == F.col("named"))
        .where((F.col("place") * F.col("count") < sample * (1 << 30)) & F.col("text").rlike(r"\p{L}"))
        .select("place", "text", "lang")
    )
    rows = sorted(map(tuple, drawn.collect()))
    return fit([r[1] for r in rows], [r[2] for r in rows])


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to documents, from their whole texts alone.

    A text that is null or has no letter is ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        texts = plain(texts)
        best, score = [np.zeros(0, int)], [np.zeros(0)]
        for start, stop in slices(texts):
            ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset + start : texts.offset + stop + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            found = model.predict([spectrum(data[a:b]) for a, b in zip(ends[:-1], ends[1:])])
            best.append(found[0])
            score.append(found[1])
        named = pa.array(model.languages).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([named, pa.array(np.concatenate(score).astype(float))], ["lang_pred", "score"])

    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.select(*columns, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    guessed = docs.select(*columns, lettered.alias("__lettered"), predict(F.lower("text")).alias("__guess"))
    return guessed.select(
        *columns,
        F.when(F.col("__lettered"), F.col("__guess.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("__lettered"), F.col("__guess.score")).otherwise(0.0).alias("score"),
    )


def document_languages_query(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with whether it was held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), learn(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
