"""Corpus jobs on small documents; all texts, names and secrets are made up for the tests."""

import collections
import contextlib
import hashlib
import pathlib
import random
import re
import sys
import threading

import numpy as np
import pyarrow as pa
import pytest
from ridgeline.llm.decontaminate import find_contamination
from ridgeline.llm.near_dedup import near_duplicates
from ridgeline.llm.private_data import replace_private_data
from ridgeline.llm.repeat_dedup import remove_repeats
from ridgeline.llm.suffix_array import repeated_positions

ROW = "doc_id long, text string, keys string, label long"


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = words(rng, 200)
    near = base[:]
    near[50] = "other"
    far = base[:100] + words(rng, 100)
    passage = " ".join(words(rng, 120))
    return {10: " ".join(base), 3: " ".join(near), 4: " ".join(far), 5: " ".join(base).upper(), 6: None, 7: "", 8: " \n ", 9: "two words",
            11: "Two  WORDS", 12: "start " + passage + " end", 13: "other start " + passage, 14: "=" * 900, 15: "é" * 300 + " tail",
            16: " ".join(words(rng, 30000))}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], ROW)


def shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0d]+", lower)
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} - {()}


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert got[10][1] == 3 and got[11][1] == 9


def test_long_list_of_near_copies_is_one_component(spark):
    rng = random.Random(2)
    base = words(rng, 150)
    rows = [(0, " ".join(base), "x", 1)]
    for i in range(1, 90):
        copy = base[:]
        copy[rng.randrange(150)] = f"new{i}"
        rows.append((i, " ".join(copy), "x", 1))
    assert {r.component_id for r in near_duplicates(spark.createDataFrame(rows, ROW)).collect()} == {0}


def test_chains_of_overlapping_texts_are_one_component_each(spark):
    rng = random.Random(3)
    rows = []
    for start, size, step in ((0, 200, 3), (1000, 700, 10)):  # shorter and longer than a wide sketch
        base = words(rng, size + 150 * step)
        rows += [(start + i, " ".join(base[i * step:i * step + size]), "x", 1) for i in range(150)]
    got = near_duplicates(spark.createDataFrame(rows, ROW)).collect()
    assert {(r.doc_id // 1000 * 1000, r.component_id) for r in got} == {(0, 0), (1000, 1000)} and len(got) == 300


def test_near_duplicates_of_nothing_and_of_repeated_rows(spark, docs):
    assert near_duplicates(docs.limit(0)).count() == 0
    twice = near_duplicates(docs.filter("doc_id in (4, 9)").union(docs.filter("doc_id = 4"))).collect()
    assert sorted((r.doc_id, r.kept) for r in twice) == [(4, True), (9, True)]


def test_suffix_array_finds_exactly_the_repeats():
    rng = random.Random(1)
    for letters in (1, 2, 4):
        text = np.array([0 if rng.random() < 0.01 else rng.randint(1, letters) for _ in range(1500)], np.uint8)
        text[900:1000] = text[100:200]
        raw = text.tobytes()
        count = collections.Counter(raw[i:i + 16] for i in range(len(raw) - 15) if b"\0" not in raw[i:i + 16])
        assert repeated_positions(text, 16).tolist() == [i + 16 <= len(raw) and count[raw[i:i + 16]] > 1 for i in range(len(raw))]


def test_removed_repeats_match_brute_force(spark, docs, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    count = collections.Counter(b[i:i + 400] for b in raw.values() for i in range(len(b) - 399))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeats(docs).collect()}
    for doc, b in raw.items():
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if count[b[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        assert got[doc] == (len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()), doc


def test_contamination_needs_consistent_values(spark):
    item = "Now Tom has 12 apples and gives 5 apples to Ann who then walks 3 km home today"
    rows = [(1, f"Intro. {item}. More", "x", 1), (2, "So Bob has 99 apples and gives 7 apples to Eve who then walks 8 km home today", "x", 1),
            (3, "So Bob has 99 apples and gives 99 apples to Bob who then walks 8 km home today", "x", 1), (4, None, None, None), (5, "", "x", 1)]
    items = spark.createDataFrame([(1, item), (1, item), (2, "short"), (3, None)], "item_id long, text string")
    found = find_contamination(spark.createDataFrame(rows, ROW), items).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in found) == [(1, 1, True), (2, 1, False)]


def test_contamination_pairs_repeated_phrases_by_place(spark):
    def ask(a, b, c):
        return f"First put {a} red apples in the box on the left and later put {b} red apples in the box that {c} men carry away"

    items = spark.createDataFrame([(1, ask(12, 7, 3))], "item_id long, text string")
    numbers = random.Random(4).sample(range(10, 10000), 120)
    rows = [(i, ask(*numbers[3 * i:3 * i + 3]), "x", 1) for i in range(40)]
    rows += [(100 + i, f"{text} home. {ask(12, 7, 3)}. {text}", "x", 1) for i, text, *_ in rows]
    rows += [(200, ask(12, 7, 3).replace("First put", "First now put"), "x", 1), (201, ask(5, 5, 5), "x", 1)]
    found = {r.doc_id: r.verbatim for r in find_contamination(spark.createDataFrame(rows, ROW), items).collect()}
    assert found == {i: i >= 100 for i, *_ in rows if i != 201}


def test_contamination_sees_names_that_begin_sentences(spark):
    def ask(a, b, m, n):
        return f"{a} has {m} apples. {b} has {n} apples. How many apples do {a} and {b} have together?"

    items = spark.createDataFrame([(1, ask("Tom", "Ann", 12, 5)), (2, "What is the capital of the old land? Which river runs through it?")],
                                  "item_id long, text string")
    rows = [(1, ask("Bob", "Eve", 31, 8), "x", 1), (2, "so " + ask("Tom", "Ann", 12, 5), "x", 1), (3, ask("Bob", "Bob", 31, 31), "x", 1),
            (4, "what is the capital of the old land? which river runs through it?", "x", 1)]
    found = find_contamination(spark.createDataFrame(rows, ROW), items).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in found) == [(1, 1, False), (2, 1, True), (4, 2, True)]


def test_private_values_get_one_stand_in_each(spark):
    mail, card, ip = "ann.42@mail8.example.com", "4337166598464399", "42.144.35.254"
    rows = [(1, f"to {mail}, {card} from {ip}. Mrs Ann Smith and Mr Smith", "x", 1), (2, f"{mail} again; version 3.", "x", 1),
            (2, f"{mail} again; version 3.", "x", 1), (None, ip, None, None), (3, None, "x", 1), (4, "", "x", 1)]
    got = replace_private_data(spark.createDataFrame(rows, ROW), "test key").collect()
    assert len(got) == len(rows)
    first = next(r.text for r in got if r.doc_id == 1)
    new_mail, new_card, new_ip = re.fullmatch(r"to (\S+@\S+\.example\.com), (4\d{15}) from (\d+\.\d+\.\d+\.\d+)\. Mrs \w+ \w+ and Mr \w+", first).groups()
    assert not {new_mail, new_card, new_ip} & {mail, card, ip}
    digits = [int(d) for d in new_card]
    assert sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert first.split()[-4] == first.split()[-1]
    assert [r.text for r in got if r.doc_id == 2] == [f"{new_mail} again; version 3."] * 2
    assert next(r.text for r in got if r.doc_id is None) == new_ip


def test_names_are_replaced_at_every_mention(spark):
    # people and sentences are made up for this test
    rows = [(1, "Smith rang. Mrs Ann Smith called. Smith paid; Ann Smith's bill, said Ann. Smithson and smith stay.", "x", 1),
            (2, "Herr Dr. Weber, Prof Olga Li, Miss Jones and Dr Smith met. Weber, Li and Jones left Smith.", "x", 1),
            (3, "Smith without a title", "x", 1)]
    got = {r.doc_id: r for r in replace_private_data(spark.createDataFrame(rows, ROW), "test key").collect()}
    one = re.fullmatch(r"(\w+) rang\. Mrs (\w+) \1 called\. \1 paid; \2 \1's bill, said \2\. Smithson and smith stay\.", got[1].text)
    two = re.fullmatch(r"Herr Dr\. (\w+), Prof (\w+) (\w+), Miss (\w+) and Dr (\w+) met\. \1, \3 and \4 left \5\.", got[2].text)
    assert one and two and two[5] == one[1]
    assert not {*one.groups(), *two.groups()} & {"Smith", "Ann", "Weber", "Olga", "Li", "Jones"}
    assert (got[1].n_private, got[2].n_private, got[3].n_private) == (6, 8, 0) and got[3].text == rows[2][1]


def test_contamination_sees_marks_in_numbers_and_names_of_any_alphabet(spark):
    def ask(who, pens, cost):
        return f"This week {who} bought {pens} pens that cost {cost} euros each so what did they pay"

    items = spark.createDataFrame([(1, ask("Tom", "950", "12")), (2, "")], "item_id long, text string")
    rows = [(i, ask(*values), "x", 1) for i, values in enumerate(
        [("Tom", "950", "12"), ("Tom", "1,950", "2.5"), ("Émile", "1.234.567,5", "3"), ("Łukasz", "8", "9"), ("Ольга", "7", "0.25"), ("she", "1, 2", "3. 4")])]
    found = {r.doc_id: r.verbatim for r in find_contamination(spark.createDataFrame(rows, ROW), items).collect()}
    assert found == {0: True, 1: False, 2: False, 3: False, 4: False}


def test_names_of_any_alphabet_and_form_are_replaced_whole(spark):
    # people are made up for this test
    names = ["Mr Иванов", "Mr Παπαδόπουλος", "Mr O'Brien", "Dr Émile Zoë", "Ms McDonald", "Herr van der Berg", "Mrs Ann Smith-Jones",
             "Dr J. Conway", "Г-жа Анна Петрова", "Mr Օհանյան"]
    rows = [(i, f"Then {name} came.", "x", 1) for i, name in enumerate(names)] + [(99, "Miss Jones and O'Neill, Mr O'Neill", "x", 1)]
    got = {r.doc_id: r.text for r in replace_private_data(spark.createDataFrame(rows, ROW), "test key").collect()}
    cyrillic, greek, latin = "[А-Яа-яёіїєґ]+", "[Α-Ωα-ωά-ώ]+", r"[^\W\d_]+"
    forms = [f"Mr {cyrillic}", f"Mr {greek}", f"Mr [A-Z]'[A-Z][a-z]{{4}}", f"Dr {latin} {latin}", "Ms [A-Z][a-z][A-Z][a-z]{5}", f"Herr van der {latin}",
             f"Mrs {latin} {latin}-{latin}", rf"Dr J\. {latin}", f"Г-жа {cyrillic} {cyrillic}", "Mr [A-Z][a-z]{6}"]
    for i, (name, form) in enumerate(zip(names, forms)):
        assert re.fullmatch(f"Then {form} came\\.", got[i]), got[i]
        assert not set(re.findall(r"[\w']{3,}", name)[1:]) - {"van", "der"} & set(re.findall(r"[\w']+", got[i])), got[i]
    double = re.search(r"-(\w+) came", got[6])[1]
    assert re.fullmatch(rf"Miss {double} and (\w'\w+), Mr \1", got[99])


def test_numbers_of_people_are_replaced_in_their_form(spark):
    # numbers and passwords are made up for this test
    forms = {"123-45-6789": r"\d{3}-\d{2}-\d{4}", "555 123 4567": r"\d{3} \d{3} \d{4}", "06 12 34 56 78": r"0\d( \d\d){4}", "020 7946 0958": r"0\d\d \d{4} \d{4}",
             "2001:db8:85a3::8a2e:370:7334": r"[0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4}::[0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4}",
             "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d", "GB82WEST12345698765432": r"GB\d\d[A-Z]{4}\d{14}"}
    rows = [(i, f"see {value}, thanks", "x", 1) for i, value in enumerate(forms)]
    rows += [(50, "secret: abcdefghijklmnopqrstuvwx", "x", 1), (51, "at 12:30:45 run std::dead and a[1::2], 10 20 30 40, ISO 9001 2015", "x", 1)]
    got = {r.doc_id: r for r in replace_private_data(spark.createDataFrame(rows, ROW), "test key").collect()}
    for i, (value, form) in enumerate(forms.items()):
        new = re.fullmatch(f"see ({form}), thanks", got[i].text)
        assert new and new[1] != value and got[i].n_private == 1, got[i]
        if value[:2].isalpha():
            number = new[1].replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1
    assert re.fullmatch("secret: [a-z]{24}", got[50].text) and got[50].text != rows[-2][1]
    assert got[51].text == rows[-1][1] and got[51].n_private == 0


def test_columns_named_like_the_count(spark):
    docs = spark.createDataFrame([(1, "from 42.144.35.254", "kept")], "doc_id long, text string, n_private string")
    assert replace_private_data(docs, "test key").select("n_private").collect() == [(1,)]
    same = replace_private_data(docs, "test key", count=None)
    assert same.columns == docs.columns and same.first().n_private == "kept"
