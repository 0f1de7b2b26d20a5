"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its hashed character n-grams, followed by
a linear softmax. The model is trained in numpy by stochastic gradient descent on
a bounded sample of labelled rows; predictions run over whole texts in every task.
A text is rejected if its n-grams are too rare in every known language. How rare is too
rare is set between texts of known languages and texts judged as if theirs were unknown.
As the softmax is linear, the trained model keeps one row of class scores for each
n-gram bucket instead of the embeddings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.llm.tables import map_rows, ship_package

BUCKETS = 1 << 16
UNKNOWN = "und"
#: N-grams of one text in a training example, drawn from the whole text.
BAG = 256
#: N-grams of usual rarity that are added to each text, so that a few rare ones reject no short text.
USUAL = 30
#: Rows that Spark ranks before the shuffle; a larger sample is ranked in several parts.
RANKED = 1000


@dataclass
class LanguageModel:
    """Class scores and rarity by n-gram bucket, a softmax temperature and a rejection threshold.

    Rarity is the negative log of an n-gram's share in a language, less that of the language's usual text,
    in the language where this is least. Texts that mix known languages are thus not strange.
    """

    languages: list[str] = field(default_factory=list)
    scores: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 0), np.float32))
    rarity: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.float32))
    temperature: float = 1.0
    threshold: float = np.inf

    def predict(self, data: bytes | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether the text is accepted as that language."""
        grams = subwords(data)
        if len(grams) == 0 or not self.languages:
            return UNKNOWN, 0.0, False
        p = softmax(self.scores[grams].mean(axis=0, dtype=np.float64) / self.temperature)
        best = int(p.argmax())
        strange = self.rarity[grams].sum(dtype=np.float64) / (len(grams) + USUAL)
        return self.languages[best], float(p[best]), bool(strange <= self.threshold)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def subwords(data: bytes | None) -> np.ndarray:
    """Buckets of the 1- to 4-letter n-grams, with word boundaries as blanks.

    Null and texts without a letter give none.
    """
    text = (data or b"").decode("utf-8", "replace").lower()
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.int64)
    before = np.concatenate(([True], letter[:-1]))
    points = np.where(letter, points, np.uint32(32))[letter | before]
    points = np.concatenate(([np.uint32(32)], points, [np.uint32(32)])).astype(np.uint32)
    grams, code = [], np.zeros(len(points), np.uint32)
    for n in range(1, 5):
        code = code[:len(points) - n + 1] * np.uint32(0x01000193) + points[n - 1:]
        grams.append((code * np.uint32(0x9E3779B1)) >> np.uint32(16))
        if n == 1:
            grams[0] = grams[0][points != 32]
        if len(points) <= n:
            break
    return np.concatenate(grams).astype(np.int64)


def train_language_model(labelled: DataFrame, rows_per_language: int = 1500, dimensions: int = 16,
                         steps: int = 900, false_rejects: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit a model on ``doc_id``, ``text``, ``lang`` rows.

    The sample holds ``rows_per_language`` rows of each language, those that come first
    by a hash of the id in each of a few equal parts. A fifth of it calibrates the temperature
    and the rejection threshold. The threshold lies halfway between the strangest known text,
    but for a share ``false_rejects``, and the usual text of a language that the model does not know.
    Rows with a null text or language teach nothing, and rows that repeat an id count once;
    without rows the model knows no language and rejects everything.
    """
    parts = -(-rows_per_language // RANKED)
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(parts)).cast("int")
    order = Window.partitionBy("lang", "part").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.where(F.col("lang").isNotNull()).select("doc_id", "lang", part.alias("part"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_language // parts)
              .groupBy("doc_id", "lang").agg(F.min(F.col("place") * parts + F.col("part")).alias("place")))
    sample = labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"])

    def bag(row: dict):
        grams = subwords(row["text"])
        if len(grams):
            drawn = np.random.default_rng(row["place"]).choice(grams, BAG)
            yield row["lang"].decode(), row["place"], len(grams), drawn.astype(np.int32).tobytes()

    rows = sorted(map_rows(sample, bag, "lang string, place int, size int, grams binary").groupBy("lang", "place")
                  .agg(F.min(F.struct("size", "grams")).alias("bag")).select("lang", "place", "bag.*").collect())
    if not rows:
        return LanguageModel()
    languages = sorted({r.lang for r in rows})
    x = np.stack([np.frombuffer(r.grams, np.int32) for r in rows])
    y = np.array([languages.index(r.lang) for r in rows])
    held = np.array([r.place // parts % 5 == 0 for r in rows])
    scores = _fit(x[~held], y[~held], len(languages), dimensions, steps, seed)
    rarity = _rarity(x, y, held, len(languages))
    if not held.any():
        return LanguageModel(languages, scores, rarity.min(axis=0))
    logits = scores[x[held]].mean(axis=1, dtype=np.float64)
    loss = {t: -np.log(softmax(logits / t)[np.arange(len(logits)), y[held]] + 1e-12).mean()
            for t in np.geomspace(0.05, 20, 60)}
    temperature = float(min(loss, key=loss.get))
    sizes = np.array([r.size for r in rows])[held]
    strange = lambda rare, own: rare[x[held][own]].mean(axis=1, dtype=np.float64) * (sizes / (sizes + USUAL))[own]
    everywhere = rarity.min(axis=0)
    known = np.quantile(strange(everywhere, slice(None)), 1 - false_rejects)
    unknown = rarity.mean()
    if len(languages) > 1:
        # Each language's texts, judged by the others alone.
        least, second = np.partition(rarity, 1, axis=0)[:2]
        unknown = np.median(np.concatenate([strange(np.where(rarity[c] == least, second, least), y[held] == c)
                                            for c in range(len(languages))]))
    return LanguageModel(languages, scores, everywhere, temperature, float(max(known, (known + unknown) / 2)))


def _rarity(x: np.ndarray, y: np.ndarray, held: np.ndarray, classes: int) -> np.ndarray:
    """How much rarer each n-gram bucket is in each language than those of its usual text.

    The usual text is one kept out of training, where the language has any.
    """
    rarity = np.zeros((classes, BUCKETS), np.float32)
    for c in range(classes):
        own, kept_out = x[(y == c) & ~held], x[(y == c) & held]
        counts = np.bincount(own.ravel(), minlength=BUCKETS) + 0.1
        rarity[c] = -np.log(counts / counts.sum())
        rarity[c] -= np.median(rarity[c][kept_out if len(kept_out) else own].mean(axis=1))
    return rarity


def _fit(x: np.ndarray, y: np.ndarray, classes: int, dimensions: int, steps: int, seed: int) -> np.ndarray:
    """Embeddings and softmax weights by minibatch descent; returns their product."""
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    embedding[np.setdiff1d(np.arange(BUCKETS), x)] = 0
    weights = rng.normal(0, 0.1, (dimensions, classes)).astype(np.float32)
    for step in range(steps if len(x) else 0):
        rate = 1.0 - step / steps
        part = rng.integers(0, len(x), 32)
        hidden = embedding[x[part]].mean(axis=1)
        error = softmax(hidden @ weights)
        error[np.arange(len(part)), y[part]] -= 1
        back = (error @ weights.T).astype(np.float32)
        weights -= rate * (hidden.T @ error) / len(part)
        np.add.at(embedding, x[part], -rate * back[:, None, :] / len(part))
    return embedding @ weights


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add nothing, return ``doc_id, lang_pred, score, accepted`` for each row.

    ``lang_pred`` is ``und`` and the row is rejected where the text is null or has no letter.
    """
    def predict(row: dict):
        yield row["doc_id"], *model.predict(row["text"])

    return map_rows(documents.select("doc_id", "text"), predict,
                    "doc_id long, lang_pred string, score double, accepted boolean")


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows whose text the model accepts, with all their columns."""
    ship_package(documents.sparkSession)
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            accepted = [model.predict(text)[2] for text in batch.column(place).cast(pa.binary()).to_pylist()]
            yield batch.filter(pa.array(accepted, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
