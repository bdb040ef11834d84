"""The training-data operators against brute force, on small built tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tabulon.llm import (chat, decontamination, language, near_duplicates, quality, repeated_text,
                         sentencepiece_codec, toxicity, warc)

WORDS = [a + b for a in "ka le mi no pu ra si to vu we".split() for b in "ban dor fel gim lus mer tan".split()]


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, shared passages, nulls and a long one."""
    shared, long = sentence(1, 90), sentence(2, 900)
    out = {i: sentence(100 + i, 60) for i in range(12)}
    out |= {20: long, 21: long, 22: long.replace(long.split()[400], "altered", 1), 23: None, 24: "", 25: " \n ",
            26: f"{sentence(3, 30)} {shared}", 27: f"{shared}\n{sentence(4, 40)}", 28: "two words", 29: "ab " * 700,
            30: f"Ünï {sentence(5, 80)} ÀÉ"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with a repeated row and a column whose name clashes with a result's."""
    rows = [(i, t, "x") for i, t in texts.items()] + [(0, texts[0], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_simhash_groups(docs, texts, empty):
    def brute(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s, 42) >> b & 1)
        return sum(1 << b for b in ones if 2 * ones[b] > len(shingles))

    prints = {i: brute(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2)
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts) + 1
    assert all(int(r["fingerprint"], 16) == prints[r["doc_id"]] for r in rows)
    assert all(r["component_id"] == group[r["doc_id"]] for r in rows)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_are_told_apart_by_id_and_text(spark):
    a, b, c = (sentence(i, 60) for i in (61, 62, 63))
    rows = [(1, a), (2, a), (2, b), (2, b), (None, b), (None, c), (None, c)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (None, c)], key=str)


def test_links_of_a_crowded_posting_connect_everything_within_reach(spark):
    rng = random.Random(7)
    base = rng.getrandbits(63)
    prints = sorted({base ^ 1 << rng.randrange(8) ^ 1 << rng.randrange(16) ^ 1 << rng.randrange(16) for _ in range(300)})
    links = near_duplicates.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert all((r["src"] ^ r["dst"]).bit_count() <= 2 for r in links)

    def components(pairs):
        root = {p: p for p in prints}
        for _ in prints:
            before = dict(root)
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
            if root == before:
                return root

    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    assert components([(r["src"], r["dst"]) for r in links]) == components(close)


def test_repeated_text_is_cut_exactly(docs, texts, empty):
    length = 400
    data = {i: (t or "").encode() for i, t in texts.items()}
    rows = [*data.items(), (0, data[0])]
    starts = Counter(b[p:p + length] for _, b in rows for p in range(len(b) - length + 1))
    got = repeated_text.remove_repeated_text(docs, length).collect()
    assert len(got) == len(rows)
    for r in got:
        b = data[r["doc_id"]]
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - length + 1):
            if starts[b[p:p + length]] > 1:
                gone[p:p + length] = True
        assert r["n_bytes"] == len(b) and bytes(r["kept"]) == np.frombuffer(b, np.uint8)[~gone].tobytes()
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0, append=0))
        assert [tuple(s) for s in r["spans"]] == list(zip(edges[::2].tolist(), edges[1::2].tolist()))
    assert repeated_text.remove_repeated_text(empty, length).count() == 0


def test_token_ids_equal_the_library_and_decode_back(docs, texts, empty):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = sentencepiece_codec.encode_documents(docs, path)
    for r in sentencepiece_codec.decode_documents(encoded, path).collect():
        assert r["ids"] == library.encode(texts[r["doc_id"]] or "") and r["text"] == (texts[r["doc_id"]] or "")
    assert sentencepiece_codec.encode_documents(empty, path).count() == 0
    # Random characters, made up to reach byte fallback, runs of spaces and very long words.
    vocab, rng = sentencepiece_codec.Vocabulary(path), random.Random(1)
    for n in [1, 2, 5, 30, 200, 2000] * 25:
        text = "".join(rng.choice("ab thein  \n\t▁éü<0x>12,.!stch的中😀\x00́") for _ in range(n))
        text = text.replace(" ", "") if n % 3 else text
        ids, _ = sentencepiece_codec.Encoder(vocab)([text])
        assert ids.tolist() == library.encode(text)
        assert sentencepiece_codec.decode_ids(vocab, ids.tolist()) == library.decode(ids.tolist())


def test_conversations_come_back_from_their_examples(spark):
    # Made-up turns; some imitate the template's own marks.
    rows = [(1, 0, "user", r"a </turn> b <\/turn>"), (1, 1, "assistant", "<turn user>x\n"), (1, 2, "user", None),
            (1, 3, "assistant", ""), (1, 4, "user", "last"), (2, 0, "a>b%", "only"), (None, 0, None, "lost"),
            (3, 1, "assistant", "twice"), (3, 1, "assistant", "twice")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, example int")
    examples = chat.expand_examples(table)
    assert examples.where("loss_chars IS NOT NULL").count() == 4
    got = {r["conv_id"]: r for r in chat.conversation_digests(examples).collect()}
    assert set(got) == {1, 2, 3, None}
    for key, r in got.items():
        turns = sorted(((t or 0, role or "", text or "") for c, t, role, text in rows if c == key), key=lambda x: x[0])
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert r["n_turns"] == len(turns) and r["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert r["loss_chars"] == len(loss) and r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.expand_examples(table.where("false")).count() == 0


def test_archive_gives_every_record_back(spark, tmp_path):
    page, other = "<p>" + "é" * 600, "x" * 1200
    rows = [(1, "http://a", page), (2, "http://b\r\nX: y", page), (3, None, "short"), (4, "u", "short"), (5, "u", None),
            (None, "u", page), (6, "u", other)]
    pages = spark.createDataFrame([(*r, b"") for r in rows], "page_id long, url string, html string, payload binary")
    warc.write_archive(pages, str(tmp_path / "all"))
    got = {r["page_id"]: r for r in warc.read_archive(spark, str(tmp_path / "all")).withColumn(
        "record", warc.record_bytes()).collect()}
    assert len(got) == len(rows)
    for key, _, html in rows:
        r, body = got[key], (html or "").encode()
        assert bytes(r["payload"]) == body and r["payload_digest"] == hashlib.sha1(body).hexdigest()
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if html == page and key != 2 else ("response", None))
        head, block = bytes(r["record"]).split(b"\r\n\r\n", 1)
        declared = int(head.rsplit(b"Content-Length: ", 1)[1])
        assert len(block) == declared + 4 and block.endswith(b"\r\n\r\n")
    warc.write_archive(pages.where("false"), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_quality_measures_and_cleaning(spark, empty):
    good = "\n".join(sentence(i, 30) for i in range(4))
    menu = "home | news | shop | help | more"
    rows = [(1, good), (2, f"{good}\n{menu}"), (3, "\n".join([menu] * 12)), (4, None), (5, "a b c a b c x"),
            (6, f"{good}\n{good}"), (6, good)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kept int")
    got = [(r["doc_id"], r["kept"], r["n_repeat_words"], r["n_dup_lines"]) for r in quality.judge_documents(docs).collect()]
    assert sorted(got) == [(1, True, 0, 0), (2, True, 0, 0), (3, False, 108, 11), (4, False, 0, 0), (5, False, 6, 0),
                           (6, False, 240, 4), (6, True, 0, 0)]
    cleaned = quality.clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in cleaned.collect()) == [(1, good), (2, good), (6, good)]
    assert quality.judge_documents(empty).count() == 0


def test_benchmark_items_are_found_wherever_they_stand(spark, empty):
    items = [(i, sentence(500 + i, n)) for i, n in enumerate([8, 20, 47, 90, 300])] + [(9, None), (10, "too short")]
    rows = [(i, f"{sentence(i, 25)}\n{text.upper()}. {sentence(i + 50, 25)}") for i, text in items[:5]]
    changed = items[4][1].split()
    changed[150] = "altered"
    rows += [(6, " ".join(changed)), (7, sentence(70, 500)), (8, None), (None, items[2][1])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {(i, i) for i in range(5)} | {(6, 4), (None, 2)}
    for at_once in (4000, 3):
        found = decontamination.benchmark_matches(docs, bench, items_at_once=at_once).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == want
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, bench).collect()} == {7, 8}
    assert decontamination.benchmark_matches(empty, bench).count() == 0
    assert decontamination.benchmark_matches(docs, bench.where("false")).count() == 0


def test_benchmark_items_are_found_with_as_many_changes_as_allowed():
    # Made-up items and copies: adjacent words are replaced at the start or in the middle.
    for n, changed in ((13, 1), (100, 6), (200, 17), (300, 28)):
        items = [(i, sentence(3000 + i, n)) for i in range(30)]
        index = decontamination.ItemIndex(items, 0.8)
        copies = []
        for i, text in items:
            words, at = text.split(), 0 if n == 13 else 10 + i
            words[at:at + changed] = [f"new{k}" for k in range(changed)]
            copies.append(f"{sentence(i, 20)} {' '.join(words)} {sentence(i + 50, 20)}")
        found = index.find(copies)
        assert [[f["item_id"] for f in fs] for fs in found] == [[i] for i, _ in items]


def test_short_benchmark_items_drop_no_documents(spark):
    item = sentence(900, 12)
    docs = spark.createDataFrame([(1, "Yes, they came."), (2, f"Well, {item}"), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Yes"), (2, item)], "item_id long, text string")
    assert {r["item_id"] for r in decontamination.benchmark_matches(docs, bench).collect()} == {1, 2}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, bench).collect()} == {1, 3}


def test_repetitive_texts_are_searched_at_few_places(monkeypatch):
    words = sentence(901, 40).split()
    # Made-up text: the item with a changed word, over and over.
    changed = " ".join([*words[:39], "altered"])
    index = decontamination.ItemIndex([(1, " ".join(words))], 0.8)
    compared = []
    similarity = decontamination.shingle_similarity
    monkeypatch.setattr(decontamination, "shingle_similarity", lambda a, b: compared.append(1) or similarity(a, b))
    assert [f["start_word"] for f in index.find([f"{changed} " * 2000])[0]] == [0]
    assert len(compared) <= 81


def test_short_and_unspaced_benchmark_items_are_found():
    items = [(1, "Who wrote it?"), (2, "日本で一番高い山は何ですか"), (3, "never there"), (4, None)]
    found = decontamination.ItemIndex(items, 0.8).find(["so who wrote it then", "問題:日本で一番高い山は何ですか。", "never", "who wrote"])
    assert [[f["item_id"] for f in fs] for fs in found] == [[1], [2], [], []]


def test_language_is_learned_from_labelled_text(spark, empty):
    # Made-up languages with letters of their own.
    rng = random.Random(2)
    syllables = {"aa": "ka ke ki", "bb": "zö zü ßa", "cc": "ła ęc żu"}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(n))
    train = spark.createDataFrame([(i, text(lang, 40), lang) for i, lang in enumerate(list(syllables) * 20)]
                                  + [(90, None, "aa"), (91, "x", None)], "doc_id long, text string, lang string")
    model = language.train_languages(train)
    rows = [(i, text(lang, 5)) for i, lang in enumerate(syllables)] + [(7, None), (8, "12 !"), (9, ""), (10, "² ½ Ⅷ")]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict_languages(
        spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [got[i][0] for i in range(3)] == list(syllables) and all(got[i] == ("und", 0.0) for i in (7, 8, 9, 10))
    assert language.train_languages(train.where("false")).predict("words")[0] == "und"


def test_toxicity_tells_held_out_texts_apart(spark):
    # Made-up insults stand for toxic text.
    rng = random.Random(3)

    def text(toxic):
        words = [rng.choice(WORDS) for _ in range(80)]
        for i in rng.sample(range(80), 5 * toxic):
            words[i] = rng.choice(["grubnash", "zilchwit", "mudbrained"])
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.drop("toxic"), table.where("doc_id < 300"))
    scored = toxicity.score_toxicity(table.drop("toxic").union(spark.createDataFrame([(999, None)], "doc_id long, text string")), model)
    held = {r["doc_id"]: r for r in scored.collect() if r["doc_id"] >= 300}
    assert len(held) == 101 and all(0 <= r["score"] <= 1 for r in held.values())
    right = [held[i]["predicted"] == toxic for i, _, toxic in rows[300:]]
    assert sum(right) >= 95
    none = toxicity.train_toxicity(table.drop("toxic"), table.where("false"))
    assert none.scores(["a", None]).tolist() == [0.0, 0.0]
