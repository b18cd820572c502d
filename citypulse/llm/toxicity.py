"""Toxicity by a support vector machine on a gap-tolerant subsequence string kernel.

Two words are alike if they share subsequences of three to six bytes, gaps allowed at a discount,
so an insult with inserted, repeated or dropped characters stays close to its plain form. The
kernel is approximated on landmark words (Nyström), among them the words most typical of toxic
texts; the trained machine then folds into one weight per subsequence. It is trained on the words
of labelled texts, and a text is scored by its most toxic words: the length of a text does not
dilute an insult.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.common import map_arrow, ship_package, stored, with_columns
from citypulse.llm.hashing import ALPHANUMERIC, BASE, SPACED, mix, shingles, text_bytes, vocabulary, words

#: Subsequences that count: positions of their bytes from the first on, and the weight of each.
PATTERNS = [((0, 1, 2), 0.5), ((0, 2, 3), 0.3), ((0, 1, 3), 0.3), ((0, 2, 4), 0.2),
            ((0, 1, 2, 3), 0.8), ((0, 2, 3, 4), 0.5), ((0, 1, 3, 4), 0.5), ((0, 1, 2, 4), 0.5),
            ((0, 1, 2, 3, 4, 5), 1.0), ((0, 2, 3, 4, 5, 6), 0.7), ((0, 1, 3, 4, 5, 6), 0.7),
            ((0, 1, 2, 4, 5, 6), 0.7), ((0, 1, 2, 3, 5, 6), 0.7), ((0, 1, 2, 3, 4, 6), 0.7)]
FEATURE_BITS = 20
#: Longest stretch of a word that is compared at once; the stretches of longer words overlap.
STRETCH = 24


class ToxicityModel(NamedTuple):
    weight: np.ndarray  # of every subsequence
    bias: float  # value of a word that shares nothing with any landmark
    scale: np.ndarray  # logistic weights of the two highest word values, and a constant


def _joined(column) -> tuple[np.ndarray, np.ndarray]:
    """Text bytes without ASCII punctuation, so that `i-d-i-o-t` is one word without gaps."""
    data, offsets = text_bytes(column)
    keep = ALPHANUMERIC[data] | ~SPACED[data]
    return data[keep], np.append(0, np.cumsum(keep))[offsets]


def _subsequences(data: np.ndarray, begin: np.ndarray, end: np.ndarray):
    """Index of the word, feature and weight of every subsequence, blanks around each word."""
    size = end - begin + 2
    word = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    inner = (place > 0) & (place < size[word] - 1)
    byte = np.full(len(word), 32, np.uint64)
    byte[inner] = data[(begin[word] + place - 1)[inner]]
    for offsets, weight in PATTERNS:
        n = len(word) - offsets[-1]
        if n > 0:
            at = np.flatnonzero(word[:n] == word[offsets[-1]:])
            key = np.full(len(at), len(offsets), np.uint64)
            for k in offsets:
                key = key << np.uint64(8) | byte[at + k]
            yield word[at], (mix(key) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), weight


def _norm(size: np.ndarray) -> np.ndarray:
    """Length of a word's feature vector, as if no subsequence occurred twice."""
    return np.sqrt(sum(weight ** 2 * (size + 2 - offsets[-1]).clip(0) for offsets, weight in PATTERNS)).clip(1e-9)


def _lay_out(found_words: list[bytes]):
    ends = np.cumsum([len(w) for w in found_words])
    return np.frombuffer(b"".join(found_words), np.uint8), np.append(0, ends[:-1]), ends


def _kernel(some: list[bytes], landmarks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised kernel of each word with each landmark; the landmarks' features and their weights."""
    data, begin, end = _lay_out(landmarks)
    parts = list(_subsequences(data, begin, end))
    features = np.unique(np.concatenate([feature for _, feature, _ in parts]))
    table = np.zeros((len(features) + 1, len(landmarks)), np.float32)
    for word, feature, weight in parts:
        np.add.at(table, (np.searchsorted(features, feature), word), weight)
    table /= _norm(end - begin)
    data, begin, end = _lay_out(some)
    out = np.zeros((len(some), len(landmarks)), np.float32)
    for word, feature, weight in _subsequences(data, begin, end):
        index = np.searchsorted(features, feature).clip(max=len(features) - 1)
        shared = features[index] == feature
        word, index = word[shared], index[shared]
        if len(word):  # words are in order
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            out[word[starts]] += weight * np.add.reduceat(table[index], starts)
    return out / _norm(end - begin)[:, None], features, table[:-1]


def _stretches(begin: np.ndarray, end: np.ndarray):
    """Words as stretches of bounded length, each overlapping the next by half."""
    count = np.maximum(1, -(-(end - begin) // (STRETCH // 2)) - 1)
    word = np.repeat(np.arange(len(begin)), count)
    start = begin[word] + (np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)) * (STRETCH // 2)
    return word, start, np.minimum(start + STRETCH, end[word])


#: Words that are valued together.
TOGETHER = 100_000


def _word_values(model: ToxicityModel, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The machine's value of each distinct word: that of its most toxic stretch."""
    value = np.full(len(begin), -np.inf)
    word, begin, end = _stretches(begin, end)
    for k in range(0, len(word), TOGETHER):
        w, b, e = word[k:k + TOGETHER], begin[k:k + TOGETHER], end[k:k + TOGETHER]
        total = np.zeros(len(w))
        for index, feature, weight in _subsequences(data, b, e):
            total += weight * np.bincount(index, model.weight[feature], len(w))
        np.maximum.at(value, w, total / _norm(e - b) + model.bias)
    return value


def _highest(model: ToxicityModel, column) -> np.ndarray:
    """The values of the two most toxic words of each text; a missing word has that of none."""
    found = vocabulary(_joined(column), SPACED)
    out = np.full((len(found.offsets) - 1, 2), model.bias)
    if len(found.index):
        value = _word_values(model, found.data, found.begin, found.end)[found.index]
        full = np.flatnonzero(np.diff(found.offsets))
        starts = found.offsets[:-1][full]
        out[full, 0] = np.maximum.reduceat(value, starts)
        text = np.repeat(np.arange(len(out)), np.diff(found.offsets))
        top = np.flatnonzero(value == out[text, 0])
        first = top[np.append(True, text[top][1:] != text[top][:-1])]
        value[first] = model.bias
        out[full, 1] = np.maximum.reduceat(value, starts)
    return out


def train(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic",
          texts: int = 20_000, landmark_words: int = 160) -> ToxicityModel:
    """Learns from the rows of `labelled` whose text and label are not null.

    About `texts` rows are used, chosen by a hash of the row. Of copies and near copies among
    them, found by two minwise shingles, one counts, so that a copied text cannot make its words
    look toxic. Without toxic or without clean rows every text later scores 0 or 1.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("toxic"),
                           F.xxhash64(*labelled.columns).alias("draw")).where(
        "text is not null and toxic is not null")
    total = rows.count()
    rows = rows.where(F.pmod("draw", F.lit(1_000_003)) < 1_000_003 * texts / max(1, total))

    def with_minwise(t: pa.Table) -> dict:
        out = []
        for found in words(t["text"]):
            values, at = shingles(found, 5)
            least = np.zeros((found.n_texts, 2), np.uint64)
            full = np.flatnonzero(np.diff(at))
            if len(full):
                least[full] = np.stack(
                    [np.minimum.reduceat(values * np.uint64(f), at[:-1][full]) for f in (1, BASE)], 1)
            out.append(least.view(np.int64))
        out = np.concatenate(out)
        return {c: t[c] for c in ("text", "toxic", "draw")} | {"m1": out[:, 0], "m2": out[:, 1]}

    columns = ["text", "toxic", "draw", "m1", "m2"]
    sample = map_arrow(rows, with_minwise, "text string, toxic int, draw long, m1 long, m2 long")
    for key in ("m1", "m2"):
        sample = sample.groupBy(key).agg(F.min_by(F.struct(*columns), F.struct("draw", "text")).alias("r")).select("r.*")
    sample = stored(sample.select("text", "toxic"), "toxicity-sample")
    sizes = {r.toxic > 0: r["count"] for r in sample.groupBy(F.expr("int(toxic > 0)").alias("toxic")).count().collect()}
    if len(sizes) < 2:
        sure = 20.0 if sizes.get(True) else -20.0
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0, np.array([0, 0, sure]))

    def count(t: pa.Table) -> dict:
        found = vocabulary(_joined(t["text"]), SPACED)
        text = np.repeat(np.arange(t.num_rows), np.diff(found.offsets))
        pair = np.unique(found.index * np.int64(t.num_rows) + text)
        toxic = t["toxic"].to_numpy()[pair % t.num_rows] > 0
        n = np.stack([np.bincount(pair[side] // t.num_rows, minlength=len(found.begin)) for side in (toxic, ~toxic)])
        raw = found.data.tobytes()
        return {"word": pa.array([raw[a:b] for a, b in zip(found.begin.tolist(), found.end.tolist())], pa.binary()),
                "toxic": n[0], "clean": n[1]}

    counted = stored(map_arrow(sample, count, "word binary, toxic long, clean long").groupBy("word")
                     .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "toxicity-words")
    # How surprising a word's share of toxic texts is, in log-likelihood.
    base = sizes[True] / (sizes[True] + sizes[False])
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(share / base) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0)
    # Odds, unlike shares, can be three times as high at any base rate.
    telling = F.col("toxic") * (1 - base) > 3 * base * F.col("clean")
    typical = (counted.where((F.col("toxic") >= 2) & telling).withColumn("surprise", surprise).where("surprise > 6")
               .orderBy(F.desc("surprise"), "word").limit(landmark_words * 4).toPandas())
    plain = counted.where("clean > 0").orderBy(F.desc("clean"), "word").limit(4000).toPandas()
    other = counted.where("clean > 0").orderBy(F.xxhash64("word"), "word").limit(8000).toPandas()

    # The clean words that the first machine takes for toxic teach the next ones.
    clean = pd.concat([plain, other]).drop_duplicates("word")
    for _ in range(3):
        model = _fit(typical, clean, landmark_words)
        mistaken = _valued(counted.where("clean > 0"), model).orderBy(F.desc("value"), "word").limit(3000).toPandas()
        clean = pd.concat([clean, mistaken]).drop_duplicates("word")
    model = _fit(typical, clean, landmark_words)
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def top(t: pa.Table) -> dict:
        high = _highest(shared.value, t["text"])
        return {"first": high[:, 0], "second": high[:, 1], "toxic": t["toxic"]}

    seen = map_arrow(sample, top, "first double, second double, toxic int").toPandas()
    return model._replace(scale=_logistic(seen[["first", "second"]].to_numpy(), seen.toxic.to_numpy() > 0))


def _forms(word: bytes) -> list[bytes]:
    """A word, and if it is not too short also with a character put in or doubled."""
    a, b = len(word) // 3, len(word) // 2
    return [word, word[:a] + b"x" + word[a:], word[:b] + b"x" + word[b:], word[:b] + word[b - 1:]] if len(word) > 4 else [word]


def _fit(typical: pd.DataFrame, clean: pd.DataFrame, landmark_words: int) -> ToxicityModel:
    """A machine on words with their numbers of toxic and clean texts, folded into feature weights."""
    landmarks = [*map(bytes, typical.word[:landmark_words]), *map(bytes, clean.word[-landmark_words:])]
    forms = [_forms(bytes(word)) for word in typical.word]
    surprise = np.repeat(typical.surprise.to_numpy(float), list(map(len, forms)))
    words_ = [*(form for some in forms for form in some), *map(bytes, clean.word)]
    sign = np.append(np.ones(len(surprise)), -np.ones(len(clean)))
    cost = np.append(surprise / max(1e-9, surprise.sum()) * len(clean), np.ones(len(clean)))
    kernel, features, table = _kernel(words_, landmarks)
    own = _kernel(landmarks, landmarks)[0]
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    root = vectors / np.sqrt(values.clip(1e-2))  # Nyström: kernel rows to features whose dot product is the kernel
    weight, bias = _svm(kernel @ root, sign, cost)
    folded = np.zeros(1 << FEATURE_BITS, np.float32)
    folded[features] = table @ (root @ weight)
    return ToxicityModel(folded, bias, np.zeros(3))


def _valued(counted: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = counted.sparkSession.sparkContext.broadcast(model)

    def run(t: pa.Table) -> dict:
        data, begin, end = _lay_out(t["word"].to_pylist())
        return {"word": t["word"], "value": _word_values(shared.value, data, begin, end)}

    return map_arrow(counted.select("word"), run, "word binary, value double")


def _svm(x: np.ndarray, sign: np.ndarray, cost: np.ndarray, steps: int = 15) -> tuple[np.ndarray, float]:
    """Linear support vector machine with a squared hinge loss, each row at its cost, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    w, ridge = np.zeros(x.shape[1]), np.append(np.ones(x.shape[1] - 1), 1e-6)
    for _ in range(steps):
        inside = sign * (x @ w) < 1
        part = x[inside] * cost[inside, None]
        new = np.linalg.solve(part.T @ x[inside] + np.diag(ridge), part.T @ sign[inside])
        done = np.abs(new - w).max() < 1e-3
        w = new
        if done:
            break
    return w[:-1], float(w[-1])


def _logistic(x: np.ndarray, toxic: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights and constant of a logistic fit, with a small penalty that keeps them finite."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
        w = w + step.clip(-3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return w


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """`docs` with the probability that the whole text is toxic.

    A null or empty text is scored as one without any telling word. Rows and columns stay; a column
    called `score_column` is replaced.
    """
    docs = docs.drop(score_column)
    ship_package(docs.sparkSession)
    shared, columns = docs.sparkSession.sparkContext.broadcast(model), docs.columns

    def run(t: pa.Table) -> dict:
        model = shared.value
        value = _highest(model, t[text_column]) @ model.scale[:2] + model.scale[2]
        return {c: t[c] for c in columns} | {score_column: 1 / (1 + np.exp(-value.clip(-30, 30)))}

    return map_arrow(docs, run, with_columns(docs, f"`{score_column}` double"))
