"""Line-first quality rules for documents.

Each line is judged on its own: lines that look like navigation, boilerplate or
symbol noise fail and are taken out. A document that loses too large a part of
its words this way is rejected, and so is one that is too short or repeats
itself too much as a whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tabulon.llm.textmap import map_texts, text_chunks

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture and legal notices; a short line that holds one fails.
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (use|service)|privacy policy|cookie|javascript|"
    r"sign (in|up)|log ?in|subscribe|click here|read more|share (this|on)|licen[sc]ed under|"
    r"released under the|lorem ipsum|copyright|powered by", re.IGNORECASE)
NAVIGATION = re.compile(r"\s[|>»·•]\s")

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_failed_lines long, n_failed_words long, base_failed boolean, kept boolean")


def line_fails(line: str, words: int) -> bool:
    """Whether one line (with ``words`` > 0 words) breaks a line rule.

    Punctuation: more than one symbol character for every two words, or more
    than one exclamation or question mark for every two words of a line of at
    least six. Navigation: three or more menu separators with fewer than four
    words between them on average. Boilerplate: a known phrase in a line of at
    most twenty words.
    """
    if 2 * sum(map(line.count, SYMBOLS)) > words:
        return True
    if words >= 6 and 2 * (line.count("!!") + line.count("??")) > words:
        return True
    separators = len(NAVIGATION.findall(line))
    if separators >= 3 and words < 5 * (separators + 1):
        return True
    return words <= 20 and BOILERPLATE.search(line) is not None


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur at least twice."""
    windows = list(zip(*(words[i:] for i in range(size))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, until = 0, 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered += i + size - max(i, until)
            until = i + size
    return covered


def measure(text: str | None, min_words: int, max_repeat: float, max_lost: float) -> tuple:
    """The measures of one text, in the order of ``MEASURES``, and its cleaned lines."""
    text = text or ""
    # bytes.split() parts at the six ASCII white-space characters only.
    words = text.encode("utf-8", "surrogatepass").split()
    spaces = sum(map(text.count, " \t\n\r\x0b\x0c"))
    seen, good = set(), []
    duplicates = failed = failed_words = 0
    for line in text.split("\n"):
        n = len(line.encode("utf-8", "surrogatepass").split())
        if n:
            duplicates += line in seen
            seen.add(line)
            if line_fails(line, n):
                failed += 1
                failed_words += n
                continue
        good.append(line)
    repeated = repeated_window_words(words)
    base_failed = len(words) < min_words or repeated > max_repeat * len(words)
    kept = not base_failed and failed_words <= max_lost * len(words)
    return (len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), duplicates, repeated,
            failed, failed_words, base_failed, kept), "\n".join(good)


#: Defaults: fewest words, largest share of repeated words, largest share of words in failed lines.
LIMITS = (50, 0.5, 0.3)


def judge_documents(docs: DataFrame, limits: tuple = LIMITS) -> DataFrame:
    """Measure every document of ``docs`` (``doc_id, text``) and decide which to keep.

    Returns ``doc_id`` and the measures, one row per input row, repeated rows
    included; other columns are ignored. A null or empty text has no words and
    fails.
    """
    names = [c.split()[0] for c in MEASURES.split(", ")]

    def measured(texts: list) -> dict:
        return dict(zip(names, zip(*(measure(t, *limits)[0] for t in texts))))

    return map_texts(docs, ["doc_id"], measured, MEASURES)


def clean_documents(docs: DataFrame, limits: tuple = LIMITS) -> DataFrame:
    """The kept documents with their failed lines taken out of ``text``.

    All columns of ``docs`` are returned; only ``text`` changes. Null and empty
    texts have too few words and are not kept.
    """
    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for part in text_chunks(batch):
                judged = [measure(t, *limits) for t in part.column(at).to_pylist()]
                texts = pa.array([text for _, text in judged], part.schema.field(at).type)
                yield part.set_column(at, part.schema.field(at), texts).filter(
                    pa.array([bool(m[-1]) for m, _ in judged]))

    return docs.mapInArrow(cleaned, docs.schema)
