"""Toxicity by compression distance.

One zstandard dictionary is trained on ordinary text and one on what sets toxic
text apart. Every window of a document is compressed with the ordinary
dictionary and with both; the bytes that the toxic one saves are the window's
distance. A calibrated threshold turns the distances of a document into a score.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.logistic import fit_logistic, predict_logistic
from tabulon.llm.sampling import sample_ids
from tabulon.llm.textmap import map_texts

#: Labelled documents that training draws for each label, and the longest text it draws.
ROWS_PER_LABEL, LONGEST_TEXT = 2500, 40_000
#: Bytes of a window; it ends with the word that reaches this length.
WINDOW = 32
_ORDINARY_BYTES, _TOXIC_BYTES = 32_768, 2_048


def windows(text: str | None) -> list[bytes]:
    """The whole text in lower case, cut into windows at white space."""
    data = b" ".join([b"", *(text or "").lower().encode("utf-8", "surrogatepass").split(), b""])
    out, at, last = [], 0, len(data) - 1
    while at < last:
        end = data.find(b" ", at + WINDOW)
        end = last if end < 0 else end
        out.append(data[at:end + 1])
        at = end
    return out


def _train(samples: list[bytes], size: int) -> bytes:
    """The content of a zstandard dictionary trained on ``samples``."""
    plain = b"".join(samples)
    if len(plain) > 4 * size:
        try:
            return zstandard.train_dictionary(size, samples).as_bytes()[-size * 9 // 10:]
        except zstandard.ZstdError:
            pass  # too little variety to train on: the text itself serves as the dictionary
    return plain[-size:]


class Distance:
    """Two dictionaries: ordinary text, and the same with toxic text added."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.contents = (ordinary, toxic)
        self._compressors = None

    def __getstate__(self):
        return self.contents

    def __setstate__(self, contents):
        self.__init__(*contents)

    @classmethod
    def train(cls, texts: list[str], toxic: list[bool]) -> Distance:
        """Train both dictionaries; toxic samples are the words far commoner in toxic texts."""
        seen, total = (Counter(), Counter()), [0, 0]
        for text, label in zip(texts, toxic):
            seen[label].update(set(text.lower().encode("utf-8", "surrogatepass").split()))
            total[label] += 1
        telling = set()
        for word, n in seen[1].items():
            m = seen[0][word]
            pooled = (n + m) / sum(total)
            spread = math.sqrt(pooled * (1 - min(pooled, 0.999)) * (1 / total[1] + 1 / max(total[0], 1)))
            if n >= 3 and n / total[1] - m / max(total[0], 1) > 6 * spread:
                telling.add(word)
        found = [w for text, label in zip(texts, toxic) if label
                 for w in text.lower().encode("utf-8", "surrogatepass").split() if w in telling]
        phrases = [b" " + b"  ".join(found[i:i + 8]) + b" " for i in range(0, len(found), 8)]
        ordinary = [b"".join(cut[i:i + 8]) for text, label in zip(texts, toxic) if not label
                    for cut in [windows(text)] for i in range(0, len(cut), 8)]
        return cls(_train(ordinary, _ORDINARY_BYTES), _train(phrases * 3, _TOXIC_BYTES))

    def saved(self, text: str | None) -> np.ndarray:
        """Bytes that the toxic dictionary saves in each window."""
        if self._compressors is None:
            ordinary, toxic = self.contents
            # This match finder looks at every position of a dictionary; faster ones skip most.
            how = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_BTLAZY2, min_match=4, window_log=17, hash_log=16,
                chain_log=16, search_log=4, target_length=8, write_content_size=0,
                write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
            self._compressors = []
            for content in (ordinary, toxic + ordinary):
                book = zstandard.ZstdCompressionDict(content.rjust(8), zstandard.DICT_TYPE_RAWCONTENT)
                book.precompute_compress(compression_params=how)
                self._compressors.append(
                    zstandard.ZstdCompressor(dict_data=book, compression_params=how).compress)
        plain, both = self._compressors
        cut = windows(text)
        return np.fromiter((len(plain(w)) - len(both(w)) for w in cut), float, len(cut))

    def features(self, text: str | None) -> list[float]:
        saved = np.sort(self.saved(text))[::-1]
        if not len(saved):
            return [0.0] * 6
        return [saved[0], saved[:3].mean(), saved[:max(1, len(saved) // 10)].mean(), saved.mean(),
                (saved >= 3).mean(), math.log(len(saved))]


class ToxicityModel:
    """The dictionaries and the calibrated threshold on document features."""

    def __init__(self, distance: Distance | None, weights: np.ndarray, scale: tuple):
        self.distance, self.weights, self.scale = distance, weights, scale

    @classmethod
    def fit(cls, texts: list[str], toxic: list[int], toxic_share: float) -> ToxicityModel:
        """Fit on labelled texts; ``toxic_share`` is the share of toxic rows among all labelled ones.

        The threshold is calibrated on texts that the dictionaries they are
        measured with have not seen, in two halves. Without both labels every
        text scores ``toxic_share``.
        """
        labels = np.array(toxic, int)
        halves = np.zeros(len(texts), int)
        for t in (0, 1):
            halves[np.flatnonzero(labels == t)[::2]] = 1
        if min((labels[halves == h] == t).sum() for h in (0, 1) for t in (0, 1)) == 0:
            return cls(None, np.array([toxic_share]), (0.0, 1.0))
        x = np.zeros((len(texts), 6))
        for h in (0, 1):
            pick = np.nonzero(halves != h)[0]
            distance = Distance.train([texts[i] for i in pick], [bool(labels[i]) for i in pick])
            for i in np.nonzero(halves == h)[0]:
                x[i] = distance.features(texts[i])
        scale = (x.mean(0), x.std(0) + 1e-9)
        drawn = labels.mean()
        weight = np.where(labels == 1, toxic_share / drawn, (1 - toxic_share) / (1 - drawn))
        weights = fit_logistic((x - scale[0]) / scale[1], labels, weight)
        return cls(Distance.train(texts, [bool(t) for t in labels]), weights, scale)

    def scores(self, texts: list) -> np.ndarray:
        if self.distance is None:
            return np.full(len(texts), self.weights[0])
        x = np.array([self.distance.features(t) for t in texts]).reshape(len(texts), 6)
        return predict_logistic((x - self.scale[0]) / self.scale[1], self.weights)


def train_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL,
                   longest_text: int = LONGEST_TEXT) -> ToxicityModel:
    """Fit a model on documents (``doc_id, text``) and their labels (``doc_id, toxic``).

    The driver fits it on a bounded sample: about ``rows_per_label`` documents
    of each label, none of more than ``longest_text`` characters. A document
    labelled twice counts as toxic if one label says so.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.where("label IS NOT NULL").groupBy("label")
              .count().collect()}
    sample = sample_ids(known, rows_per_label)
    # The sample's size is bounded by the parameter, whatever the tables hold.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id") \
        .where(F.length("text") <= longest_text).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    share = counts.get(1, 0) / max(sum(counts.values()), 1)
    return ToxicityModel.fit([r["text"] for r in rows], [r["label"] for r in rows], share)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) of every row of ``docs``.

    The score depends on the whole text alone; null and empty texts get the
    score of a text without windows. Other columns are ignored.
    """
    scored = map_texts(docs, ["doc_id"], lambda texts: {"score": model.scores(texts)}, "score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
