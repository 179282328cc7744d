"""Quality scores from document statistics by kernel ridge regression.

Random Fourier features approximate a Gaussian kernel over a short vector of
text statistics.  The ridge weights come from normal equations summed over
partitions, and isotonic regression turns raw outputs into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.llm.shingles import shingles_of, word_lists
from holdwise.llm.workspace import Workspace

FEATURES, SPREAD, PENALTY = 256, 3.0, 1e-2
#: Labelled rows used for fitting, at most; a random sample by id beyond that.
MOST_LABELLED = 200_000
#: Partial sums sent to the driver, one per fitting partition.
FIT_PARTITIONS = 16
BINS = 1000

_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&<>", "|", "!?", ".,;:", "@/\\_=+~^{}[]()\"'`-", " \t\r\v\f", "\n")
_CLASS_OF = np.zeros((256, len(_CLASSES)))
for _k, _own in enumerate(_CLASSES):
    _CLASS_OF[list(_own.encode()), _k] = 1
STATISTICS = len(_CLASSES) + 5


def text_statistics(texts: list[bytes | None]) -> np.ndarray:
    """One row of statistics per text: character classes, lengths and repetition."""
    out = np.zeros((len(texts), STATISTICS))
    for row, text, words in zip(out, texts, word_lists(texts), strict=True):
        size = len(text or b"")
        if len(words):
            counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            windows = shingles_of(words, 2)
            row[: len(_CLASSES)] = np.sqrt(counts @ _CLASS_OF / size)
            row[len(_CLASSES) :] = (
                np.log1p(len(words)) / 10,
                np.log(size / len(words)) / 3,
                len(np.unique(words)) / len(words),
                len(np.unique(windows)) / len(windows),
                np.count_nonzero(words[1:] == words[:-1]) / len(words),
            )
    return out


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = text_statistics(batch.column(1).to_pylist()).reshape(-1)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(values), STATISTICS).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "statistics"])


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(3)
        directions = draw.normal(0, 1 / SPREAD, (STATISTICS, FEATURES))
        waves = np.cos((statistics - self.mean) / self.scale @ directions + draw.uniform(0, 2 * np.pi, FEATURES))
        return np.hstack([waves * np.sqrt(2 / FEATURES), np.ones((len(statistics), 1))])

    def outputs(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.outputs(statistics), self.raw, self.chance)


def _statistics_of(batch: pa.RecordBatch, name: str = "statistics") -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def _normal_equations(model: QualityModel):
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_statistics_of(batch))
            total += x.T @ np.column_stack([x, batch.column("quality").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    return summed


def isotonic(raw: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing share of good rows as a function of the raw output.

    Takes bins in rising order; neighbours that fall are pooled.
    """
    blocks: list[list[float]] = []
    for x, k, m in zip(raw, good, n, strict=True):
        blocks.append([x * m, k, m])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    sums = np.array(blocks).T
    return sums[0] / sums[2], sums[1] / sums[2]


def fit_quality_model(labelled: DataFrame, most_labelled: int = MOST_LABELLED) -> QualityModel | None:
    """Fit on rows ``(id, statistics, quality)``; None if there are none.

    At most about ``most_labelled`` rows are used, chosen by a hash of their id.
    Three quarters of them fit the weights and the rest calibrate the scores.
    """
    n = labelled.count()
    if not n:
        return None
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003))
    rows = labelled.filter(draw < int(min(1.0, most_labelled / n) * 1_000_003) + 1).withColumn("part", draw % 4)
    value = [F.get("statistics", F.lit(k)) for k in range(STATISTICS)]
    moments = rows.agg(*map(F.avg, value), *map(F.stddev_pop, value)).first()
    mean, scale = np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:])
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    fitting = rows.filter("part > 0").select("statistics", "quality").repartition(FIT_PARTITIONS)
    sums = fitting.mapInArrow(_normal_equations(model), "sums binary").collect()
    total = sum(np.frombuffer(row.sums).reshape(FEATURES + 1, FEATURES + 2) for row in sums)
    ridge = PENALTY * max(1.0, total[-1, -2] / 1000) * np.eye(FEATURES + 1)
    weights = np.linalg.solve(total[:, :-1] + ridge, total[:, -1])
    model = QualityModel(model.mean, model.scale, weights, model.raw, model.chance)

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(model.outputs(_statistics_of(batch)), -0.5, 1.5)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(raw * BINS).astype(np.int64)), batch.column("quality")], ["bin", "quality"])

    held = rows.filter("part = 0").select("statistics", "quality").mapInArrow(binned, "bin long, quality int")
    bins = held.groupBy("bin").agg(F.sum("quality").alias("good"), F.count("*").alias("n")).orderBy("bin").collect()
    if not bins:
        return QualityModel(model.mean, model.scale, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    raw, chance = isotonic(*np.array([(row.bin / BINS, row.good, row.n) for row in bins], float).T)
    return QualityModel(model.mean, model.scale, weights, raw, chance)


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("id").cast("string")) % 5 == 0, F.lit(False))


def _fitted(measured: DataFrame, labels: DataFrame, id_column: str, held_out_fifth: bool) -> QualityModel | None:
    known = labels.filter("quality is not null").select(F.col(id_column).cast("long").alias("id"), F.col("quality").cast("int"))
    return fit_quality_model(measured.filter(~_held_out() if held_out_fifth else F.lit(True)).join(known, "id"))


def _scores(model: QualityModel | None, statistics: np.ndarray) -> np.ndarray:
    return model.scores(statistics) if model else np.full(len(statistics), 0.5)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    work: Workspace,
    id_column: str = "doc_id",
    text_column: str = "text",
    held_out_fifth: bool = True,
) -> DataFrame:
    """Score every text from 0 to 1; higher means more likely good.

    ``labels`` has the id column and ``quality`` (0 or 1).  With
    ``held_out_fifth``, rows whose CRC-32 of the id is divisible by five are
    never learned from, so they can measure accuracy.  Returns ``(id, held_out,
    score)`` for each row.  Null and empty texts are scored like any other,
    from statistics that are all zero.  A null id is scored and not learned
    from; repeated rows get equal scores; without labels every score is 0.5.
    """
    texts = _texts(documents, id_column, text_column)
    measured = work.keep(texts.mapInArrow(_measured, "id long, statistics array<double>"))
    model = _fitted(measured, labels, id_column, held_out_fifth)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_scores(model, _statistics_of(batch)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), scores], ["id", "score"])

    return measured.mapInArrow(scored, "id long, score double").select("id", _held_out().alias("held_out"), "score")


def keep_good_documents(
    documents: DataFrame, labels: DataFrame, work: Workspace, least_score: float, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Rows whose score, by the same model as ``score_quality``, is at least ``least_score``.

    All columns are returned as they are; texts are scored in place and not
    shuffled.
    """
    texts = _texts(documents, id_column, text_column)
    model = _fitted(work.keep(texts.mapInArrow(_measured, "id long, statistics array<double>")), labels, id_column, True)
    place = documents.columns.index(text_column)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(place).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(_scores(model, text_statistics(own)) >= least_score))

    return documents.mapInArrow(good, documents.schema)
