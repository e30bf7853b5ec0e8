"""Language identification with a string kernel.

Two texts are alike when they share many distinct character n-grams of one to
four letters: the blended-spectrum presence kernel. A sample of labelled texts
serves as landmarks (Nystrom's approximation), and kernel ridge regression
learns one score per language against the rest.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objectloom.llm.sampling import first_by_hash
from objectloom.sources.tables import read_table

LONGEST = 4
# N-grams are counted in this many places by hash.
PLACES = 1 << 15
UNKNOWN = "und"
# Texts scored by one matrix product.
BATCH = 128
# Texts to learn from at most, whatever the number of languages.
MOST_SAMPLES = 20_000


@functools.cache
def letters() -> np.ndarray:
    """The lower-case letter of every code point; 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            table[c] = ord(chr(c).lower()[0])
    return table


def spectrum(text: str | None) -> np.ndarray:
    """Places of all n-grams of a whole text; empty when it has no letter.

    Runs of other characters count as one space, so n-grams also tell how
    words begin and end.
    """
    codes = letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")]
    is_letter = codes > 0
    if not is_letter.any():
        return np.empty(0, np.int64)
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    codes = np.concatenate([np.zeros(1, np.uint32), codes[keep], np.zeros(1, np.uint32)])
    found, gram = [], np.zeros(len(codes), np.uint32)
    for n in range(LONGEST):
        gram = gram[: len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
        found.append((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - PLACES.bit_length() + 1))
    return np.concatenate(found).astype(np.int64)


def presence(places: list[np.ndarray]) -> np.ndarray:
    """A row per text with equal weight on each n-gram that occurs, of length 1."""
    out = np.zeros((len(places), PLACES), np.float32)
    for row, at in zip(out, places):
        row[at] = 1
        if len(at):
            row *= 1 / np.sqrt(row.sum())
    return out


@dataclass
class LanguageModel:
    """Landmark texts and, for each language, a weight on the similarity to each."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @functools.cached_property
    def places(self) -> np.ndarray:
        """Similarity is linear in presence, so weights on landmarks give weights on n-grams."""
        return self.landmarks.T @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """A score from 0 to 1 for each text and language."""
        return np.clip((rows @ self.places + 1) / 2, 0, 1)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """The rows of ``presence`` behind packed bits."""
    rows = np.unpackbits(bits, axis=1).astype(np.float32)
    return rows / np.sqrt(rows.sum(1, keepdims=True))


def train(bits: np.ndarray, labels: list[str], landmarks: int = 400, ridge: float = 1e-3) -> LanguageModel:
    """Fit one-versus-rest ridge regression; ``labels`` need not be balanced.

    ``bits`` has the packed n-gram places of each text. Only the landmarks and
    one batch of texts are unpacked at a time.
    """
    languages = sorted(set(labels))
    target = np.array([[1 if x == y else -1 for y in languages] for x in labels], np.float64)
    chosen = from_bits(bits[np.linspace(0, len(bits) - 1, min(landmarks, len(bits))).astype(int)])
    similar = np.concatenate([from_bits(bits[i : i + BATCH]) @ chosen.T for i in range(0, len(bits), BATCH)]).astype(np.float64)
    among = (chosen @ chosen.T).astype(np.float64)
    # Every language weighs the same, however many samples it has.
    weight = np.array([1 / labels.count(x) for x in labels])[:, None] * len(bits) / len(languages)
    normal = similar.T @ (similar * weight) + ridge * len(bits) * among + 1e-6 * np.eye(len(chosen))
    return LanguageModel(languages, chosen, np.linalg.solve(normal, similar.T @ (target * weight)).astype(np.float32))


def sample(labelled: DataFrame, per_language: int, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Up to ``per_language`` texts of each language, chosen by hash of the id; at most ``MOST_SAMPLES`` in all.

    Rows that share an id give one text, the largest.
    """
    ids = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    chosen = first_by_hash(ids, "lang", per_language, "id")
    chosen = chosen.orderBy("n", F.xxhash64("id"), "id").limit(MOST_SAMPLES).select(F.col("id").alias(id_col))
    rows = labelled.select(id_col, F.struct(text_col, lang_col).alias("row")).join(F.broadcast(chosen), id_col, "left_semi")
    return rows.groupBy(id_col).agg(F.max("row").alias("row")).select(f"row.{text_col}", f"row.{lang_col}")


def fit(labelled: DataFrame, per_language: int = 500, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn from up to ``per_language`` texts of each language of ``labelled``;
    null if there is none. What reaches the driver is n-gram places as bits,
    not texts: PLACES / 8 bytes each."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [(presence([at])[0] > 0, lang) for at, lang in zip(map(spectrum, b.column(0).to_pylist()), b.column(1).to_pylist()) if len(at)]
            yield pa.RecordBatch.from_pydict({"bits": pa.array([np.packbits(r).tobytes() for r, _ in rows], pa.binary()), "lang": pa.array([x for _, x in rows], pa.string())})

    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    chosen = sample(usable, per_language, id_col, text_col, lang_col).mapInArrow(bits, "bits binary, lang string").collect()
    if not chosen:
        return None
    chosen.sort(key=lambda r: (r["lang"], bytes(r["bits"])))
    return train(np.stack([np.frombuffer(r["bits"], np.uint8) for r in chosen]), [r["lang"] for r in chosen])


def predict(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, lang_pred, score`` for every row of ``docs``, from its whole text.

    ``und`` with score 0 where the text is null or has no letter, and
    everywhere without a model. Of equal scores the first language in
    alphabetical order wins.
    """
    languages = [*(model.languages if model else []), UNKNOWN]
    shared = docs.sparkSession.sparkContext.broadcast(model.places if model else None)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for b in batches:
            best = np.full(b.num_rows, len(languages) - 1)
            score = np.zeros(b.num_rows)
            for start in range(0, b.num_rows if weights is not None else 0, BATCH):
                places = [spectrum(t) for t in b.column(1).slice(start, BATCH).to_pylist()]
                values = np.clip((presence(places) @ weights + 1) / 2, 0, 1)
                has = np.array([len(p) > 0 for p in places])
                best[start : start + BATCH][has] = values.argmax(1)[has]
                score[start : start + BATCH][has] = values.max(1)[has]
            found = [pa.array([languages[i] for i in best], pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays([b.column(0), *found], names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col))
    return rows.mapInArrow(classify, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def is_held_out(id_col: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    found = predict(docs, fit(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
