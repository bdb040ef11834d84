"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

The symbols of many words lie in one flat array. Each round finds, for every
word at once, its best adjacent pair (best score, then leftmost), merges it and
closes the gaps, until no word has a pair left that the vocabulary knows. One
merge per word and round keeps the exact order of the reference algorithm, so
the ids equal those of the ``sentencepiece`` library.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections import defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabulon.llm.textmap import map_texts

SPACE = "▁"
_NONE = np.int64(np.iinfo(np.int64).max)
_EMPTY = np.int64(np.iinfo(np.int64).min)
_MULTIPLIER = 0x9E3779B97F4A7C15
#: Words of more symbols than this are merged with a heap: rounds grow with the longest word.
_LONG = 512
#: Encoded words a task remembers before it starts afresh, to bound its memory.
_REMEMBER = 400_000
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")

codecs.register_error("bytewise", lambda e: ("�" * (e.end - e.start), e.end))


class Vocabulary:
    """The tables of a BPE model that encoding and decoding need; small enough to ship to tasks.

    Models with byte fallback, no text normalisation and no piece that spans
    two words are supported; others raise an error.
    """

    def __init__(self, model_file: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) for i in range(size)]
        byte = [model.is_byte(i) for i in range(size)]
        plain = {p: i for i, p in enumerate(names) if not special[i] and not byte[i]}
        if sum(byte) != 256 or any(SPACE in p.lstrip(SPACE) for p in plain) \
                or model.decode(model.encode("ａ  b ")) != "ａ  b ":
            raise ValueError(f"{model_file}: not a byte-fallback BPE model without normalisation")
        self.byte_ids = np.array([i for i in range(size) if byte[i]], np.int32)
        self.bytes = [bytes([int(n[3:5], 16)]) if b else b" \xe2\x81\x87 " if model.is_unknown(i)
                      else b"" if s else n.replace(SPACE, " ").encode()
                      for i, (n, s, b) in enumerate(zip(names, special, byte))]
        self.leading = [n.startswith(SPACE) for n in names]
        # Characters that occur in pieces without being one themselves still take part in merges.
        symbols = dict(plain)
        for ch in sorted({c for p in plain for c in p} - plain.keys()):
            symbols[ch] = size + len(symbols) - len(plain)
        self.size = size
        singles = [(ord(p), i) for p, i in symbols.items() if len(p) == 1]
        self.chars = np.array([c for c, _ in sorted(singles)], np.int64)
        self.char_symbols = np.array([i for _, i in sorted(singles)], np.int64)
        scores = sorted({model.get_score(i) for i in plain.values()}, reverse=True)
        rank = {s: r for r, s in enumerate(scores)}
        pairs = sorted((symbols[p[:k]] << 32 | symbols[p[k:]], rank[model.get_score(i)] << 32 | i)
                       for p, i in plain.items() for k in range(1, len(p))
                       if p[:k] in symbols and p[k:] in symbols)
        self.pairs = np.array([a for a, _ in pairs], np.int64)
        self.merges = np.array([b for _, b in pairs], np.int64)
        self._index_pairs()

    def _index_pairs(self) -> None:
        """Hash tables of pairs: each holds what clashed in the one before."""
        self.tables = []
        rows = np.stack([self.pairs, self.merges], axis=1)
        while len(rows):
            bits = (4 * len(rows)).bit_length()
            multiplier = _MULTIPLIER + 2 * len(self.tables)
            slot = self._slot(rows[:, 0], multiplier, bits)
            _, first = np.unique(slot, return_index=True)
            table = np.full((1 << bits, 2), _EMPTY)
            table[slot[first]] = rows[first]
            self.tables.append((multiplier, bits, table))
            rows = np.delete(rows, first, axis=0)

    @staticmethod
    def _slot(key: np.ndarray, multiplier: int, bits: int) -> np.ndarray:
        mixed = key.view(np.uint64) * np.uint64(multiplier)
        mixed ^= mixed >> np.uint64(32)
        return (mixed * np.uint64(multiplier) >> np.uint64(64 - bits)).astype(np.int64)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``rank << 32 | merged symbol`` for every pair, or the largest long if it never merges."""
        key = left << 32 | right
        out = np.full(len(key), _NONE)
        for multiplier, bits, table in self.tables:
            found = table[self._slot(key, multiplier, bits)]
            hit = (found[:, 0] == key) & (left >= 0)
            out[hit] = found[hit, 1]
        return out


def _merge_long(vocab: Vocabulary, symbols: np.ndarray) -> np.ndarray:
    """The merges of one long word, best pair first, with a heap."""
    sym = symbols.tolist()
    n = len(sym)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    first = vocab.merge_of(symbols[:-1], symbols[1:])
    heap = [(m >> 32, i, sym[i], sym[i + 1], m & 0xFFFFFFFF)
            for i, m in enumerate(first.tolist()) if m != _NONE]
    heapq.heapify(heap)
    known = dict(zip(vocab.pairs.tolist(), vocab.merges.tolist()))
    while heap:
        _, i, a, b, merged = heapq.heappop(heap)
        j = after[i]
        if sym[i] != a or j >= n or sym[j] != b:
            continue
        sym[i], sym[j] = merged, None
        after[i] = k = after[j]
        if k < n:
            before[k] = i
        for x, y in ((before[i], i), (i, k)):
            if x >= 0 and y < n and sym[x] >= 0 and sym[y] >= 0:
                m = known.get(sym[x] << 32 | sym[y])
                if m is not None:
                    heapq.heappush(heap, (m >> 32, x, sym[x], sym[y], m & 0xFFFFFFFF))
    return np.array([s for s in sym if s is not None], np.int64)


def _merge_rounds(vocab: Vocabulary, sym: np.ndarray, starts: np.ndarray) -> tuple:
    """Merged symbols of all words and their number per word.

    ``sym`` holds the words' symbols one after the other, ``starts`` where each begins.
    """
    n_words = len(starts)
    sizes = np.diff(starts, append=len(sym))
    done: list[tuple[np.ndarray, np.ndarray]] = []
    word = np.repeat(np.arange(n_words), sizes)
    for w in np.nonzero(sizes > _LONG)[0]:
        merged = _merge_long(vocab, sym[starts[w]:starts[w] + sizes[w]])
        done.append((np.full(len(merged), w), merged))
    keep = (sizes <= _LONG)[word]
    sym, word = sym[keep], word[keep]
    merge = np.full(len(sym), _NONE)
    inner = np.nonzero(word[:-1] == word[1:])[0]
    merge[inner] = vocab.merge_of(sym[inner], sym[inner + 1])
    while len(sym):
        first = np.nonzero(np.diff(word, prepend=-1))[0]
        span = np.diff(first, append=len(sym))
        # Rank above position: the smallest key is the best pair, leftmost among equals.
        key = np.where(merge == _NONE, _NONE, (merge >> 32 << 32) + np.arange(len(sym)))
        best = np.minimum.reduceat(key, first)
        over = best == _NONE
        if over.any():
            out = np.repeat(over, span)
            done.append((word[out], sym[out]))
            best = best[~over]
            stay = ~out
            shift = np.cumsum(out)
            best = best - shift[best & 0xFFFFFFFF]
            sym, word, merge = sym[stay], word[stay], merge[stay]
            if not len(sym):
                break
        at = best & 0xFFFFFFFF
        sym[at] = merge[at] & 0xFFFFFFFF
        stay = np.ones(len(sym), bool)
        stay[at + 1] = False
        sym, word, merge = sym[stay], word[stay], merge[stay]
        at = at - np.arange(len(at))
        for left in (at - 1, at):
            ok = (left >= 0) & (left + 1 < len(sym))
            left = left[ok]
            same = word[left] == word[left + 1]
            merge[left] = np.where(same, vocab.merge_of(sym[left], sym[left + 1]), _NONE)
        merge[-1] = _NONE
    word = np.concatenate([w for w, _ in done]) if done else np.zeros(0, np.int64)
    sym = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int64)
    order = np.argsort(word, kind="stable")
    return sym[order], np.bincount(word, minlength=n_words)


def split_words(text: str) -> list[str]:
    """The words of ``text``, each without the one space mark it begins with.

    The library puts a space before every text. Further spaces stay with the word.
    """
    if not text:
        return []
    if "  " in text or SPACE in text or text[0] == " ":
        return [w[1:] for w in _WORDS.findall(SPACE + text.replace(" ", SPACE))]
    return text.split(" ")


def encode_words(vocab: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``words``, one after the other, and the number of ids of each."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    at = np.minimum(np.searchsorted(vocab.chars, points), len(vocab.chars) - 1)
    # A character that no piece holds becomes a negative symbol; it never merges.
    sym = np.where(vocab.chars[at] == points, vocab.char_symbols[at], -1 - points)
    ids, counts = _merge_rounds(vocab, sym, np.cumsum(lengths) - lengths)
    odd = np.nonzero((ids < 0) | (ids >= vocab.size))[0]
    if len(odd):
        chars = np.where(ids[odd] < 0, -1 - ids[odd], 0)
        extra = ids[odd] >= vocab.size
        if extra.any():
            chars[extra] = vocab.chars[[np.nonzero(vocab.char_symbols == s)[0][0]
                                        for s in ids[odd][extra]]]
        raw = [chr(c).encode("utf-8", "surrogatepass") for c in chars.tolist()]
        width = np.ones(len(ids), np.int64)
        width[odd] = [len(r) for r in raw]
        word = np.repeat(np.arange(len(counts)), counts)
        counts = np.bincount(word, weights=width, minlength=len(counts)).astype(np.int64)
        spread = np.repeat(ids, width)
        spread[(spread < 0) | (spread >= vocab.size)] = vocab.byte_ids[
            np.frombuffer(b"".join(raw), np.uint8)]
        ids = spread
    return ids.astype(np.int32), counts


class Encoder:
    """Encodes texts, remembering the words it has met."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self._forget()

    def _forget(self) -> None:
        self.codes: defaultdict = defaultdict()
        self.codes.default_factory = self.codes.__len__
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def __call__(self, texts: list) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, one after the other, and where each text begins (and the end)."""
        if len(self.codes) > _REMEMBER:
            self._forget()
        known = len(self.codes)
        per_text, codes = [], []
        for text in texts:
            words = split_words(text)
            per_text.append(len(words))
            codes.append(np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words)))
        if len(self.codes) > known:
            new = [SPACE + w for w in islice(self.codes, known, None)]
            ids, counts = encode_words(self.vocab, new)
            self.ids = np.concatenate([self.ids, ids])
            self.counts = np.concatenate([self.counts, counts])
        code = np.concatenate(codes) if codes else np.zeros(0, np.int64)
        counts = self.counts[code]
        ends = np.cumsum(counts)
        begin = (np.cumsum(self.counts) - self.counts)[code]
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(begin - (ends - counts), counts) + np.arange(total)]
        edges = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(per_text)]).astype(int)]
        return ids, edges


def decode_ids(vocab: Vocabulary, ids: list[int]) -> str:
    """The text of ``ids``; bytes that are not UTF-8 become U+FFFD, one each."""
    raw = b"".join(map(vocab.bytes.__getitem__, ids))
    first = next((i for i in ids if vocab.bytes[i]), 0)
    return raw[vocab.leading[first]:].decode("utf-8", "bytewise")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs``, without begin or end ids.

    A null text counts as empty and has no ids. Only the driver reads
    ``model_file``; the vocabulary, whose size the model fixes, travels with the
    tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    encoders: dict = {}

    def encoded(texts: list) -> dict:
        if not encoders:
            encoders["own"] = Encoder(shared.value)
        ids, edges = encoders["own"](texts)
        return {"ids": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids))}

    return map_texts(docs, ["doc_id"], encoded, "ids array<int>")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """The rows of ``encoded`` with the decoded ``text`` of their ``ids`` (null: empty)."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def decoded(batches):
        vocab = shared.value
        for batch in batches:
            rows = batch.column(batch.schema.get_field_index("ids"))
            texts = [decode_ids(vocab, ids.values.to_numpy().tolist() if ids.is_valid else [])
                     for ids in rows]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decoded, f"{fields}, text string")
