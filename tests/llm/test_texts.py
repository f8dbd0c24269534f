"""Operators on texts against plain versions of what they compute."""

import os
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from llm.rows import ODD, documents, prose
from tokenizers import Tokenizer

from tradelens.llm import repeated_text
from tradelens.llm.decontamination import find_passages, without_passages
from tradelens.llm.language import identify, learn_pieces
from tradelens.llm.packing import TextEncoder, pack_documents
from tradelens.llm.personal_data import find_personal_data, mask_personal_data
from tradelens.llm.repeated_text import remove_repeats
from tradelens.llm.sharding import shuffle_into_shards
from tradelens.llm.similarity_join import similar_documents
from tradelens.llm.toxicity import grade_toxicity, learn_severity

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def near(text, changes):
    words = text.split()
    for k in range(changes):
        words[7 * k % len(words)] = f"changed{k}"
    return " ".join(words)


def test_near_copies_match_all_pairs(spark):
    texts = ODD + [near(prose(s, 80), c) for s in range(10, 14) for c in range(5)]
    sets = [frozenset(zip(*(w[k:] for k in range(5)))) if len(w) >= 5 else frozenset([tuple(w)] if w else [])
            for w in ((t or "").lower().split() for t in texts)]
    parent = list(range(len(texts)))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    got = {r.doc_id: (r.shingles, r.component_id) for r in similar_documents(documents(spark, texts)).collect()}
    assert got == {i: (len(s), root(i)) for i, s in enumerate(sets)}
    assert similar_documents(documents(spark, [])).count() == 0


def test_near_copies_without_a_doc_id_are_linked(spark):
    texts = documents(spark, [prose(1, 80), near(prose(1, 80), 1), prose(2), near(prose(1, 80), 2)])
    unnamed = texts.selectExpr("if(doc_id = 3, 3, null) as doc_id", "text", "'extra' as component_id")
    assert sorted(str(r.component_id) for r in similar_documents(unnamed).collect()) == ["3", "3", "3", "None"]


def test_template_texts_do_not_meet_all_others(spark):
    # Made up: texts that share most of their words, but too few to be near copies.
    template = prose(5, 88)
    texts = documents(spark, [template + " " + prose(100 + k, 12) for k in range(600)])
    assert similar_documents(texts).where("component_id <> doc_id").isEmpty()


def without_repeats(texts):
    data, first = [(t or "").encode() for t in texts], {}
    for i, text in enumerate(data):
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], i)
    for i, text in enumerate(data):
        gone = {k for at in range(len(text) - 49) if first[text[at:at + 50]] < i for k in range(at, at + 50)}
        yield i, bytes(b for k, b in enumerate(text) if k not in gone)


def test_repeated_bytes_match_every_window(spark):
    texts = [t if t is None or len(t) < 5000 else t[:5000] for t in ODD] + [prose(5)[20:200] + prose(6), prose(5), "é" * 60]
    found = {r.doc_id: bytes(r.kept) for r in remove_repeats(documents(spark, texts)).collect()}
    assert found == dict(without_repeats(texts))


def test_long_texts_are_parsed_in_little_memory():
    text = "".join(prose(s, 3000) for s in range(300)).encode()[:8 << 20]
    assert len(text) > 6 << 20
    tracemalloc.start()
    repeated_text.parse([text], 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20


@pytest.mark.parametrize("stretch", [1, 300, 1000])
def test_stretches_give_the_same_phrases(stretch):
    texts = [b"", prose(1, 300).encode(), b"x", b"ab" * 700, *[b"short"] * 200, prose(2, 200).encode(), b"a" * 999, b""]
    whole, cut = repeated_text.parse(texts, 50), repeated_text.parse(texts, 50, stretch=stretch)
    assert all(np.array_equal(getattr(whole, name), getattr(cut, name)) for name in vars(whole))


def test_no_task_holds_all_text_around_a_common_passage(spark, monkeypatch):
    sort_suffixes = repeated_text.sort_suffixes

    def within_bounds(phrases, length):
        held = Counter()
        for trigger, phrase in zip(phrases.column("trigger").to_pylist(), phrases.column("phrase").to_pylist()):
            held[trigger] += len(phrase) - length + 1
        assert max(held.values()) <= 1 << 16
        return sort_suffixes(phrases, length)

    monkeypatch.setattr(repeated_text, "sort_suffixes", within_bounds)
    texts = [f"{prose(s, 12)} {prose(7, 40)} {prose(-s - 9, 12)}" for s in range(10, 6010)]
    found = {r.doc_id: bytes(r.kept) for r in remove_repeats(documents(spark, texts)).collect()}
    assert found == dict(without_repeats(texts))


def test_passages_are_found_and_cut(spark):
    passage = prose(9, 12)
    texts = [*ODD, f"Before it {passage} after it", passage.upper()]
    benchmark = spark.createDataFrame([(1, passage), (2, "x"), (3, None), (4, "")], "item_id long, text string")
    marked = find_passages(documents(spark, texts), benchmark)
    hits = {r.doc_id: r["items"] for r in marked.collect() if r["items"]}
    assert hits == {3: ["2"], len(ODD): ["1"], len(ODD) + 1: ["1"]}
    left = {r.doc_id: r.text for r in without_passages(documents(spark, texts), benchmark).collect()}
    assert re.fullmatch(r"Before it\W+after it", left[len(ODD)]) and 3 not in left and left[5] == texts[5]


def test_words_with_marks_have_the_ids_of_the_tokenizer(monkeypatch):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    encoder, tokenizer = TextEncoder(path), Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def check(texts):
        ids, starts = encoder.encode(pa.array(texts))
        for text, first, last in zip(texts, starts, starts[1:]):
            assert ids[first:last].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text

    check(["\u0130, \u0130's", "\u00c9t\u00e9!? e\u0301t\u00e9## \u03a3\u0391\u03a3)", "\u65e5\u672c'll \u00bd%"])
    # Plain text never takes the tokenizer's slow way through whole texts.
    monkeypatch.setattr(encoder, "_ids", None)
    check(["The end,### (it's) 'tis I'LL well-known a_b 3.14% x'y '' <|endoftext|>", "end end. END!", ""])


def test_packed_ids_are_the_texts(spark):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = [*ODD, "It's 12,34 ΣΑΣ İı. <|endoftext|> a\x1cb ét"]
    rows = pack_documents(documents(spark, texts), path, 512).collect()
    tokenizer, filled = Tokenizer.from_file(path), defaultdict(list)
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(piece for _, piece in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], i
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for pieces in filled.values():
        ends = np.cumsum([0, *(length for _, length in sorted(pieces))])
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 512


def test_shards_are_even_and_whole(spark):
    source = documents(spark, ODD * 5)
    first = shuffle_into_shards(source, ["doc_id"], "text", 4, bucket_bytes=100_000).collect()
    again = shuffle_into_shards(source, ["doc_id"], "text", 4, bucket_bytes=100_000).collect()
    assert sorted((r.doc_id, r.text) for r in first) == [*enumerate(ODD * 5)]
    assert sorted(first, key=lambda r: r.doc_id) == sorted(again, key=lambda r: r.doc_id)
    slots = defaultdict(list)
    for r in first:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == [*range(len(s))] for s in slots.values()) and {*map(len, slots.values())} <= {11, 12}


def test_personal_data_is_found_and_masked(spark):
    # All addresses, numbers and passwords here are made up.
    text = "é a.b@c.example x@y z 10.0.0.255, 1.2.3.999, 4111 1111 1111 1111, 4111111111111112, "
    text += "+1 (555) 010-9999 password=0a1b2c3d4e5f60718293"
    rows = {r.doc_id: r for r in find_personal_data(documents(spark, [*ODD, text])).collect()}
    found = {kind: [text[s.start:s.end] for s in rows[len(ODD)][kind]] for kind in ("email", "ip", "card", "phone", "secret")}
    assert found == {"email": ["a.b@c.example"], "ip": ["10.0.0.255"], "card": ["4111 1111 1111 1111"],
                     "phone": ["+1 (555) 010-9999"], "secret": ["0a1b2c3d4e5f60718293"]}
    assert all(not rows[i].email for i in range(len(ODD)))
    masked = {r.doc_id: r.text for r in mask_personal_data(documents(spark, [*ODD, text])).collect()}
    assert masked[0] is None and masked[5] == ODD[5] and masked[len(ODD)].startswith("é <email> x@y z <ip>, 1.2.3.999, <card>")


def test_short_passwords_and_provider_keys_are_found(spark):
    # All passwords and keys here are made up.
    key = "0a1B2c3D4e5F6071829a"
    texts = {
        "password=hunter2": "hunter2", "my password: hunter2.": "hunter2", '{"pwd": "correct horse 7"}': "correct horse 7",
        "DB_PASSWORD = s3cr!t# ok": "s3cr!t#", f"token=ghp_{key}": f"ghp_{key}", f"see gho_{key} there": f"gho_{key}",
        f"glpat-{key}.": f"glpat-{key}", f"key: xoxb-1234567890-{key}": f"xoxb-1234567890-{key}", f"sk-{key}": f"sk-{key}",
        "monkey: banana": None, "on 2024-01-01-2024-02-02": None, "password=": None,
    }
    numbers = [f"number {10**17 + i}" for i in range(1000)]
    source = documents(spark, [*texts, *numbers])
    rows = {r.text: [r.text[s.start:s.end] for s in r.secret] for r in find_personal_data(source).collect()}
    assert rows == {text: [found] if found else [] for text, found in texts.items()} | {text: [] for text in numbers}
    masked = {r.text for r in mask_personal_data(source).collect()}
    assert {"password=<secret>", "token=<secret>", "monkey: banana"} <= masked


def test_languages_are_told_apart(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    english, german = "the house and the water of that morning", "das haus und der morgen nicht über wasser"
    examples = spark.createDataFrame([(1, english, "en"), (2, german, "de"), (3, "x", None), (4, None, "fr")],
                                     "doc_id long, text string, lang string")
    got = identify(documents(spark, [None, "12 !", "water of the morning", "nicht das wasser"]), learn_pieces(examples, path), path)
    assert [r.lang_pred for r in got.orderBy("doc_id").collect()] == ["und", "und", "en", "de"]


def test_toxicity_is_learned_and_clean_texts_stay(spark):
    # The insult is made up.
    texts = [prose(s) + (" you grumblewort" if s % 4 == 0 else "") for s in range(100, 220)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)] + [(500, 1), (81, None)], "doc_id long, toxic int")
    learned = learn_severity(documents(spark, texts), labels)
    graded = grade_toxicity(documents(spark, [*texts, None, ""]), learned).collect()
    assert {r.doc_id for r in graded if r.toxic} == {*range(0, 120, 4)}


def test_toxicity_is_found_in_a_rare_language(spark):
    # The insults are made up; in the rare language each text has another form of one word.
    texts = [prose(s) + (" you grumblewort" if s % 4 == 0 else "") for s in range(400)]
    texts += [" ".join(f"ñu{w}o" for w in prose(s).split()) + (f" bomentec{s}ado" if s % 2 else "") for s in range(40)]
    toxic = [int("grumblewort" in text or "bomentec" in text) for text in texts]
    learned = learn_severity(documents(spark, texts), spark.createDataFrame(
        [(i, label) for i, label in enumerate(toxic) if i % 3], "doc_id long, toxic int"))
    found = {r.doc_id for r in grade_toxicity(documents(spark, texts), learned).where("toxic").collect()}
    for language in (range(400), range(400, 440)):
        held_out = [i for i in language if i % 3 == 0]
        assert {i for i in held_out if toxic[i]} == {i for i in held_out if i in found}


@pytest.mark.parametrize("rows", [[], [None]])
def test_empty_tables(spark, rows):
    source = documents(spark, rows)
    no_labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert remove_repeats(source).count() == len(rows)
    assert shuffle_into_shards(source, ["doc_id"], "text").count() == len(rows)
    assert grade_toxicity(source, learn_severity(source, no_labels)).where("toxic").count() == 0
    assert find_personal_data(source).count() == len(rows)
