"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier per bit, fitted on byte
n-grams, predicts that bit for a text, and the codeword with the smallest
weighted loss names the language. Bits that are predicted less reliably weigh
less. A small lead over the second codeword marks the text as ambiguous.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.logistic import predict_logistic
from tabulon.llm.sampling import sample_ids
from tabulon.llm.textmap import map_texts

#: Documents that training draws for each language, and the longest text it draws.
ROWS_PER_LANGUAGE, LONGEST_TEXT = 400, 40_000
#: What a text without letters is given.
UNDETERMINED = "und"
_BUCKETS = 2048
_CHUNK = 1 << 20


def ngram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte 1- to 3-grams; a vector of length 1.

    Letters are in lower case, every other run of characters is one space.
    """
    counts = np.zeros(_BUCKETS)
    for i in range(0, len(text), _CHUNK):
        part = re.sub(r"[\W\d_]+", " ", f" {text[i:i + _CHUNK].lower()} ")
        b = np.frombuffer(part.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
        grams = (b, b[:-1] << 8 | b[1:] | 1 << 24, b[:-2] << 16 | b[1:-1] << 8 | b[2:] | 1 << 25)
        for g in grams:
            counts += np.bincount(g * np.uint32(0x9E3779B1) >> np.uint32(21), minlength=_BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1))


def codewords(n: int) -> np.ndarray:
    """One row of signs per language.

    Up to six languages get the exhaustive code (every way to part them in two),
    more get fixed pseudo-random columns, eight for each doubling of ``n``.
    """
    if n <= 6:
        columns = [[1 if i == 0 or not k >> (i - 1) & 1 else -1 for i in range(n)]
                   for k in range(1, 1 << max(n - 1, 0))]
        return np.array(columns, float).reshape(len(columns), n).T
    rng = np.random.default_rng(n)
    columns: set = set()
    while len(columns) < 8 * n.bit_length():
        c = rng.permutation(np.where(np.arange(n) % 2, 1, -1))
        columns.add(tuple((c * c[0]).tolist()))
    return np.array(sorted(columns), float).T


class LanguageModel:
    def __init__(self, languages: list[str], weights: np.ndarray, reliability: np.ndarray):
        self.languages, self.weights, self.reliability = languages, weights, reliability
        self.codes = codewords(len(languages))

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], steps: int = 150) -> LanguageModel:
        """Fit the bit classifiers by gradient steps, and weigh each by its held-back accuracy."""
        languages = sorted(set(labels))
        codes = codewords(len(languages))
        if len(languages) < 2:
            return cls(languages, np.zeros((_BUCKETS + 1, 0)), np.zeros(0))
        x = np.array([ngram_profile(t) for t in texts])
        of = {name: i for i, name in enumerate(languages)}
        row = np.array([of[name] for name in labels])
        y = codes[row] > 0
        share = np.bincount(row)[row]
        weight = (len(row) / (len(languages) * share))[:, None]

        def train(rows: np.ndarray) -> np.ndarray:
            w = np.zeros((_BUCKETS + 1, codes.shape[1]))
            momentum = np.zeros_like(w)
            for _ in range(steps):
                error = weight[rows] * (predict_logistic(x[rows], w) - y[rows]) / len(rows)
                slope = np.r_[x[rows].T @ error, error.sum(0, keepdims=True)] + 1e-5 * w
                momentum = 0.9 * momentum - 20 * slope
                w += momentum
            return w

        back = np.zeros(len(texts), bool)
        for i in range(len(languages)):
            back[np.flatnonzero(row == i)[::5]] = True
        right = np.ones(codes.shape[1])
        if back.any() and not back.all():
            guess = predict_logistic(x[back], train(np.nonzero(~back)[0])) > 0.5
            right = (guess == y[back]).mean(0)
        return cls(languages, train(np.arange(len(texts))), np.clip(2 * right - 1, 0.05, 1))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its score and whether another codeword is about as near."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        bits = ngram_profile(text) @ self.weights[:-1] + self.weights[-1]
        loss = np.logaddexp(0, -self.codes * bits) @ self.reliability
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        best = int(chance.argmax())
        second = np.partition(chance, -2)[-2] if len(chance) > 1 else 0.0
        return self.languages[best], float(chance[best]), bool(chance[best] < 2 * second)


def train_languages(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE,
                    longest_text: int = LONGEST_TEXT) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of ``docs``; rows with a null in either are left out.

    The driver fits it on a bounded sample: about ``rows_per_language`` documents
    of each language, none of more than ``longest_text`` characters.
    """
    sample = sample_ids(docs.select("doc_id", F.col("lang").alias("label")), rows_per_language)
    rows = docs.select("doc_id", "text", "lang").where(F.length("text") <= longest_text) \
        .join(F.broadcast(sample.select("doc_id").distinct()), "doc_id") \
        .where("lang IS NOT NULL").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return LanguageModel.fit([r["text"] for r in rows], [r["lang"] for r in rows])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` of every row of ``docs``, from the whole text alone.

    Null texts and texts without a letter are ``und`` with score 0. Other columns are ignored.
    """
    def predicted(texts: list) -> dict:
        return dict(zip(("lang_pred", "score", "ambiguous"),
                        map(list, zip(*(model.predict(t) for t in texts)))))

    return map_texts(docs, ["doc_id"], predicted, "lang_pred string, score double, ambiguous boolean")
