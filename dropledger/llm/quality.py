"""Text quality by ordinal regression on graded ratings.

A text's different words and runs of marks are hashed into buckets. All grades share one
weight per bucket; between neighbouring grades lies a threshold, and the chance of a
grade above threshold k is the logistic function of (score - threshold k). The model
gives each text an expected grade, and the chance of the top grade to select by.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropledger.llm.batches import as_binary, chunks, offsets_and_bytes, with_fields
from dropledger.llm.samples import any_rows
from dropledger.llm.shingles import mark_hashes, word_hashes

BUCKETS = 1 << 18


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different buckets of each text of a binary column: row numbers and buckets, in order."""
    found = []
    for hashes, shift in ((None, 0), (mark_hashes(), 1)):
        words, sizes = word_hashes(column, hashes)
        buckets = (words >> np.uint64(20 + shift)).astype(np.int64) % BUCKETS
        found.append(np.repeat(np.arange(len(column)), sizes) * BUCKETS + buckets)
    keys = np.sort(np.concatenate(found))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys // BUCKETS, keys % BUCKETS


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Bucket weights, and the thresholds between the ascending ``grades``."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """By text and threshold, the chance of a grade above it."""
        return logistic(scores[:, None] - self.thresholds)

    def scores(self, rows: np.ndarray, buckets: np.ndarray, count: int) -> np.ndarray:
        return np.bincount(rows, self.weights[buckets], count)


def fit_ordinal(rows: np.ndarray, buckets: np.ndarray, ratings: np.ndarray, rounds: int = 150, penalty: float = 0.02, least: int = 5) -> OrdinalModel:
    """Maximise the penalised likelihood by gradient steps that adapt to each weight (Adam).

    Buckets found in fewer than ``least`` texts keep weight 0.
    """
    grades, grade = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(BUCKETS), np.empty(0))
    common, column = np.unique(buckets, return_inverse=True)
    often = np.bincount(column) >= least
    rows, column = rows[often[column]], (np.cumsum(often) - 1)[column[often[column]]]
    count, wide = len(ratings), int(often.sum())
    share = np.bincount(grade).cumsum()[:-1] / count
    values = np.concatenate([np.zeros(wide), np.log(share / (1 - share))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    every = np.arange(count)
    for step in range(1, rounds + 1):
        scores = np.bincount(rows, values[column], count)
        chance = np.column_stack([np.ones(count), logistic(scores[:, None] - values[wide:]), np.zeros(count)])
        slope = chance * (1 - chance)
        own = np.maximum(chance[every, grade] - chance[every, grade + 1], 1e-12)
        low, high = slope[every, grade] / own, slope[every, grade + 1] / own
        of_threshold = [(high[grade == k].sum() - low[grade == k + 1].sum()) for k in range(len(grades) - 1)]
        gradient = np.concatenate([np.bincount(column, (low - high)[rows], wide), of_threshold]) / count
        gradient[:wide] -= penalty * values[:wide] / 100
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[common[often]] = values[:wide]
    return OrdinalModel(grades, weights, np.sort(values[wide:]))


def fit_quality(docs: DataFrame, ratings: DataFrame, rating: str = "grade", key: str = "doc_id", text: str = "text", most: int = 12_000) -> OrdinalModel:
    """Train on the texts of ``most`` rated documents at most; null ratings and texts take no part."""
    chosen = any_rows(ratings.where(F.col(rating).isNotNull()).select(key, rating), key, most)
    rows = docs.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(chosen), key)
    schema = "grade double, buckets array<int>"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = as_binary(batch.column(1))
            for first, last in chunks(offsets_and_bytes(column)[0]):
                of, buckets = features(column[first:last])
                ends = np.searchsorted(of, np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.ListArray.from_arrays(ends, pa.array(buckets, pa.int32()))], names=["grade", "buckets"])

    table = rows.select(F.col(rating).cast("double"), text).mapInArrow(extract, schema).toArrow()
    lists = table.column("buckets").combine_chunks()
    sizes = np.diff(np.asarray(lists.offsets)) if len(lists) else np.empty(0, np.int64)
    return fit_ordinal(np.repeat(np.arange(len(lists)), sizes), np.asarray(lists.flatten()), np.asarray(table.column("grade")))


def grade_texts(docs: DataFrame, model: OrdinalModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``top_chance`` and ``kept`` (a top chance of ``least`` or more).

    Whole texts are graded. A text without words or marks, null included, has no evidence
    in it and is graded by the thresholds alone. With fewer than two grades in training
    every text gets the one there is (null without any) and is kept. Columns already named
    so are replaced.
    """
    kept = docs.drop("expected_grade", "top_chance", "kept")
    schema = with_fields(kept, "expected_grade double, top_chance double, kept boolean")
    at, names = kept.columns.index(text), schema.names
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            column = as_binary(batch.column(at))
            for first, last in chunks(offsets_and_bytes(column)[0]):
                above = fitted.above(fitted.scores(*features(column[first:last]), last - first))
                if len(fitted.grades):
                    expected = fitted.grades[0] + above @ np.diff(fitted.grades)
                else:
                    expected = np.full(last - first, np.nan)
                top = above[:, -1] if above.shape[1] else np.ones(last - first)
                added = [pa.array(expected, from_pandas=True), pa.array(top), pa.array(top >= least)]
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, *added], names=names)

    return kept.mapInArrow(grade, schema)
