"""Language identification by unigram pieces, summed over all segmentations of each word.

Every language has a probability for each piece of a fixed public vocabulary. A word's probability
in a language is the sum over all ways to cut it into pieces, found by a forward pass; a text is
given to the language under which its words are likeliest. The probabilities come from expected
piece counts over labelled texts (expectation maximisation), summed up by Spark.
"""

from __future__ import annotations

import base64
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.common import map_arrow, ship_package, stored, with_columns
from citypulse.llm.hashing import Vocabulary, sums, vocabulary

#: Longest piece, and longest stretch of a word that is scored in one go, in bytes.
PIECE_BYTES, STRETCH = 7, 32
UNKNOWN = "und"
_LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


class LanguageModel(NamedTuple):
    languages: list[str]
    pieces: np.ndarray  # keys of the vocabulary's pieces, ascending
    probability: np.ndarray  # one row per piece and a last row of zeros, one column per language


def piece_keys(ranks: bytes) -> np.ndarray:
    """Keys of the pieces of a rank file (base64 token and rank per line) that are short enough.

    All single bytes are among them, so that every word can be cut into pieces.
    """
    tokens = {base64.b64decode(line.split()[0]).lower() for line in ranks.splitlines() if line}
    tokens |= {bytes([b]) for b in range(256)}
    return np.unique(np.array([int.from_bytes(t, "little") | len(t) << 56 for t in tokens
                               if 0 < len(t) <= PIECE_BYTES], np.uint64))


def _stretches(found: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words as byte rows that begin with a blank, their lengths and their words.

    A word of more than STRETCH bytes fills several rows, of which only the first has the blank.
    """
    size = found.end - found.begin + 1
    rows = -(-size // STRETCH)
    word = np.repeat(np.arange(len(size)), rows)
    part = np.arange(len(word)) - np.repeat(np.cumsum(rows) - rows, rows)
    length = np.minimum(STRETCH, size[word] - part * STRETCH)
    order = np.argsort(-length, kind="stable")
    word, part, length = word[order], part[order], length[order]
    place = found.begin[word] - 1 + part * STRETCH
    return word, place, length, part


def _pieces_at(model: LanguageModel, found: Vocabulary, place, length, part, step: int) -> list[np.ndarray]:
    """For byte `step` of every row: the row of `model.probability` of the piece of each length."""
    data, key, out = found.data, np.zeros(len(place), np.uint64), []
    none = len(model.pieces)
    for k in range(PIECE_BYTES):
        inside = step + k < length
        at = np.where(inside, place + step + k, 0)
        byte = np.where((at < 0) | ((part == 0) & (step + k == 0)), 32, data[at.clip(0)])
        key |= byte.astype(np.uint64) << np.uint64(8 * k)
        full = key | np.uint64(k + 1 << 56)
        index = np.searchsorted(model.pieces, full).clip(max=none - 1)
        out.append(np.where(inside & (model.pieces[index] == full), index, none))
    return out


def _forward(model: LanguageModel, found: Vocabulary, rows) -> tuple[np.ndarray, list]:
    """Probability of each row's first n bytes, for every n, by language; and the pieces used."""
    _, place, length, part = rows
    total = np.zeros((int(length.max()) + 1, len(place), len(model.languages)))
    total[0], pieces = 1.0, []
    for step in range(len(total) - 1):
        live = int(np.searchsorted(-length, -step))  # rows are in order of falling length
        pieces.append(_pieces_at(model, found, place[:live], length[:live], part[:live], step))
        for k, index in enumerate(pieces[-1]):
            if step + k + 1 < len(total):
                total[step + k + 1, :live] += total[step, :live] * model.probability[index]
    return total, pieces


#: Rows whose forward pass runs together.
TOGETHER = 20_000


def word_scores(model: LanguageModel, found: Vocabulary) -> np.ndarray:
    """Natural log of the probability of each distinct word in each language."""
    rows = _stretches(found)
    score = np.zeros((len(found.begin), len(model.languages)))
    for k in range(0, len(rows[0]), TOGETHER):
        some = tuple(r[k:k + TOGETHER] for r in rows)
        total, _ = _forward(model, found, some)
        np.add.at(score, some[0], np.log(total[some[2], np.arange(len(some[0]))].clip(1e-300)))
    return score


def _expected(model: LanguageModel, found: Vocabulary, weight: np.ndarray) -> np.ndarray:
    """Expected piece counts by language, for words that occur `weight` times in each language."""
    count = np.zeros_like(model.probability)
    rows = _stretches(found)
    for k in range(0, len(rows[0]), TOGETHER):
        some = tuple(r[k:k + TOGETHER] for r in rows)
        word, _, length, _ = some
        total, pieces = _forward(model, found, some)
        rest = np.zeros_like(total)
        rest[length, np.arange(len(word))] = 1.0
        whole = total[length, np.arange(len(word))].clip(1e-300)
        for step in range(len(total) - 2, -1, -1):
            live = len(pieces[step][0])
            for k2, index in enumerate(pieces[step]):
                if step + k2 + 1 < len(total):
                    onward = model.probability[index] * rest[step + k2 + 1, :live]
                    rest[step, :live] += onward
                    share = total[step, :live] * onward / whole[:live] * weight[word[:live]]
                    for language in range(len(model.languages)):
                        count[:, language] += np.bincount(index, share[:, language], len(count))
    return count


def train(docs: DataFrame, pieces: np.ndarray, text_column: str = "text", lang_column: str = "lang",
          texts_per_language: int = 1000, rounds: int = 3) -> LanguageModel:
    """Learns piece probabilities from the rows of `docs` whose text and language are not null.

    About `texts_per_language` texts of each language are used, chosen by a hash of the row.
    """
    rows = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang"),
                       F.pmod(F.xxhash64(*docs.columns), F.lit(1_000_003)).alias("draw")).where(
        "text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces) + 1, 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, texts_per_language / sizes[lang])])
    chosen = F.col("draw") / 1_000_003 < share[F.col("lang")]
    sample = stored(rows.where(chosen), "language-sample")
    start = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    start[-1] = 0
    model = LanguageModel(languages, pieces, start)
    for _ in range(rounds):
        shared, columns = docs.sparkSession.sparkContext.broadcast(model), docs.columns

        def count(t: pa.Table) -> dict:
            model = shared.value
            found = vocabulary(t["text"], _LETTERS)
            own = np.array([model.languages.index(x) for x in t["lang"].to_pylist()])
            weight = np.zeros((len(found.begin), len(model.languages)))
            np.add.at(weight, (found.index, np.repeat(own, np.diff(found.offsets))), 1)
            expected = _expected(model, found, weight) if len(weight) else np.zeros((1, 1))
            piece, language = np.nonzero(expected > 1e-6)
            return {"piece": piece, "language": language, "n": expected[piece, language]}

        counts = (map_arrow(sample, count, "piece long, language long, n double")
                  .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas())
        table = np.full(start.shape, 1e-2)
        table[counts.piece, counts.language] += counts.n
        table[-1] = 0
        model = LanguageModel(languages, pieces, table / table.sum(0))
    return model


def predict(docs: DataFrame, model: LanguageModel, text_column: str = "text", lang_column: str = "lang_pred",
            score_column: str = "score") -> DataFrame:
    """`docs` with its predicted language and a score, the language's share of the likelihood.

    A text that is null or has no letters is `und` with a score of 0, and so is every text if the
    model knows no language. Equal likelihoods go to the language that sorts first. Every whole
    text counts. Rows and columns stay; columns that have the names of the two new ones are
    replaced.
    """
    docs = docs.drop(lang_column, score_column)
    ship_package(docs.sparkSession)
    shared, columns = docs.sparkSession.sparkContext.broadcast(model), docs.columns
    letters = "has_letters"
    while letters in docs.columns:
        letters += "_"

    def run(t: pa.Table) -> dict:
        model = shared.value
        name, score = np.full(t.num_rows, UNKNOWN, object), np.zeros(t.num_rows)
        lettered = t[letters].to_numpy()
        if model.languages and lettered.any():
            found = vocabulary(t[text_column], _LETTERS)
            total = sums(word_scores(model, found)[found.index], found.offsets)
            best = total.argmax(1)
            share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            name[lettered] = np.array(model.languages, object)[best[lettered]]
            score[lettered] = share[lettered]
        return {c: t[c] for c in columns} | {lang_column: pa.array(name, pa.string()), score_column: score}

    has_letters = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    return map_arrow(docs.withColumn(letters, has_letters), run,
                     with_columns(docs, f"`{lang_column}` string, `{score_column}` double"))
