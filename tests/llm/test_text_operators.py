"""The text-preparation operators on small made-up rows, compared with plain Python."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from ratelens.llm import languages, licenses, mixing, near_duplicates, packing, page_text, quality_rules
from ratelens.llm import repeated_lines, repeated_passages, vector_graph

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, size string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(seed: int, n: int, letters: str = "abdeiklmnorstu") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 9))) for _ in range(n))


def documents(spark, rows):
    """Rows (doc_id, text, lang, source), with further columns whose names operators use too."""
    full = [(i, t, lang, s, len(t) if t else None, "x", "y", "z") for i, t, lang, s in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


ODD = [(None, "some words without an id", None, None), (1, None, "en", "a"), (2, "", "en", None), (3, " \n\t ", None, "a"),
       (4, "x" * 70_000, "en", "b"), (5, "!!! 123 ***", "en", "b"), (5, "!!! 123 ***", "en", "b")]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


# Near duplicates

def test_signature_estimates_similarity_and_stops_early():
    a = np.arange(3000, dtype=np.uint64) * np.uint64(7919)
    b = np.concatenate([a[:2700], np.arange(300, dtype=np.uint64) + np.uint64(10**12)])
    same = (near_duplicates.signature(a) == near_duplicates.signature(b)).mean()
    assert abs(same - 2700 / 3300) < 0.12
    assert (near_duplicates.signature(a[:1]) >> np.uint64(56)).max() == near_duplicates.POSITIONS - 1


def test_near_duplicates_follow_links_and_keep_one_of_each_group(spark):
    base = sentence(1, 200).split()
    rows = [(10, " ".join(base)), (11, "  ".join(base).upper()), (12, " ".join(base[:-6])), (13, " ".join(base[:-6] + ["end"])),
            (14, " ".join(base[:100])), (15, sentence(2, 50)), (16, "only four words here"), (17, "ONLY four\nwords here")]
    docs = documents(spark, [(i, t, None, None) for i, t in rows] + ODD)
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(spark, docs, 0.85).collect()}
    assert [found[i].component_id for i in range(10, 18)] == [10, 10, 10, 10, 14, 15, 16, 16]
    assert found[10].n_shingles == 196 and found[16].n_shingles == 1 and found[2].n_shingles == 0
    assert found[1].kept and found[2].component_id == 2 and found[None].component_id is None
    kept = near_duplicates.without_near_duplicates(spark, docs, 0.85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 10, 14, 15, 16]


def plain_components(rows, threshold):
    """The smallest id reachable over all pairs that are similar enough."""
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j > i and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9 and sets[i]:
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()} if a != b else root
    return root


@pytest.mark.parametrize("block, items", [(4096, 1_000_000), (5, 900)])
def test_near_duplicate_groups_equal_those_of_all_pairs(spark, monkeypatch, block, items):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_ITEMS", items)
    r = random.Random(11)
    bases = [sentence(50 + i, 150).split() for i in range(4)]
    rows = [(i, t) for i, t, _, _ in ODD if i is not None][:-1]
    for i in range(20, 200):  # made-up copies with no, few or many changed words
        text = list(r.choice(bases))
        for _ in range(r.choice([0, 1, 2, 3, 5, 8, 20])):
            text[r.randrange(len(text))] = f"w{r.randrange(5)}"
        rows.append((i, " ".join(text)))
    found = near_duplicates.near_duplicates(spark, documents(spark, [(i, t, None, None) for i, t in rows]), 0.8).collect()
    want = plain_components(rows, 0.8)
    assert {x.doc_id: x.component_id for x in found} == want
    assert len(found) == len(rows) and {x.doc_id for x in found if x.kept} == set(want.values())


def test_links_survive_in_a_band_of_many_blocks(spark, monkeypatch):
    """Pairs of near copies among many texts that share a common part of a third."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    common = sentence(1, 80)
    rows = [(2 * i + j, f"{common} {sentence(1000 + i, 160)}{' end' * j}", None, None) for i in range(150) for j in (0, 1)]
    found = near_duplicates.near_duplicates(spark, documents(spark, rows), 0.85).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found)


def test_variants_are_linked_to_an_original_in_another_block(spark, monkeypatch):
    """Made-up variants, many times more than a block holds, each close to the original alone."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "BLOCK_ITEMS", 3000)
    r = random.Random(4)
    base = sentence(6, 400).split()
    rows = [(0, " ".join(base), None, None)]
    for i in range(1, 400):
        own = list(base)
        for at in r.sample(range(0, 400, 8), 6):
            own[at] = f"v{i}x{at}"
        rows.append((i, " ".join(own), None, None))
    found = near_duplicates.near_duplicates(spark, documents(spark, rows), 0.85).collect()
    assert {x.component_id for x in found} == {0}


def test_links_grouped_by_many_tasks_equal_one_group(spark):
    ids = [i.to_bytes(4, "big") for i in range(300)]
    links = [(bytearray(ids[i]), bytearray(ids[i + 1])) for i in range(299) if i % 100 != 99]
    table = spark.createDataFrame(links, "a binary, b binary")
    found = near_duplicates.group_links(spark, table, links_a_task=40).collect()
    assert {bytes(r.node): bytes(r.root) for r in found} == {x: ids[i // 100 * 100] for i, x in enumerate(ids)}
    assert len(found) == 300


# Repeated lines

def test_repeated_lines_stay_in_the_last_document(spark):
    menu = "Home, products, services and our contact page"
    texts = {i: f"{sentence(i, 12)}\n  {menu.upper() if i % 2 else menu}\t\nshort line" for i in range(20, 26)}
    docs = documents(spark, [(i, t, None, None) for i, t in texts.items()] + ODD)
    found = repeated_lines.drop_repeated_lines(spark, docs, filter_bits=1 << 20)
    by = {r.row.doc_id: r for r in found.collect()}
    assert all(by[i].row.text == texts[i].split("\n")[0] + "\nshort line" and by[i].n_dropped == 1 for i in range(20, 25))
    assert by[25].row.text == texts[25] and by[25].n_lines == 3
    assert (by[1].row.text, by[1].n_lines, by[1].n_dropped) == (None, 1, 0)
    assert found.count() == len(texts) + len(ODD)


def test_a_full_filter_changes_no_result(spark):
    docs = documents(spark, [(i, f"{sentence(i % 7, 20)}\n{sentence(i, 20)}", None, None) for i in range(60)])
    small, large = ({(r.row.doc_id, r.row.text) for r in repeated_lines.drop_repeated_lines(spark, docs, filter_bits=b).collect()}
                    for b in (1 << 20, 1 << 22))
    assert small == large and sum(t.count("\n") for _, t in small) == 7


# Mixing

def test_mix_reaches_targets_and_is_repeatable(spark):
    rows = [(i, sentence(i, 5 + i % 40), None, "abc"[i % 3] if i % 10 else None) for i in range(900)]
    docs = documents(spark, rows + ODD)
    found = mixing.mix_sources(spark, docs).collect()
    assert len(found) == len(rows) + len(ODD)
    words = {s: sum(r.size for r in found if r.row.source == s) for s in ("a", "b", "c", None)}
    target = {r.row.source: r.target for r in found}
    total = sum(words.values())
    assert sum(target.values()) == pytest.approx(total)
    full = {s for s in words if target[s] == pytest.approx(3 * words[s])}
    weights = {"a": 1, "b": 2, "c": 3, None: 1}
    levels = [target[s] / weights[s] for s in words if s not in full]
    assert max(levels) == pytest.approx(min(levels))
    for s in words:
        assert abs(sum(r.size * r.copies for r in found if r.row.source == s) - target[s]) <= 45
    assert max(r.copies for r in found) <= 3
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(spark, docs.repartition(5)).collect()))


# Packing

@pytest.mark.parametrize("lengths", [[], [1], [10] * 7, [3] * 10 + [7] * 9 + [10] * 2, list(range(1, 11)) * 30])
def test_packing_plan_fills_sequences_without_gaps(lengths):
    counts = np.bincount(lengths, minlength=11)
    plan = packing.plan_packing(counts)
    places: dict[int, list] = {}
    for n in range(1, 11):
        own = plan[plan[:, 0] == n]
        for number in range(counts[n]):
            _, first, sequence, offset = own[np.searchsorted(own[:, 1], number, side="right") - 1]
            places.setdefault(int(sequence + number - first), []).append((int(offset), n))
    for pieces in places.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end <= 10
    assert len(places) <= 1.1 * -(-sum(lengths) // 10) + 1


def test_token_runs_equal_the_whole_text():
    vocabulary = {"<|end|>": 260, **{chr(b): i for i, b in enumerate([*range(33, 127), *range(161, 173), *range(174, 256)])}}
    vocabulary |= {chr(256 + i): 188 + i for i in range(68)} | {"ab": 256, "Ġab": 257}
    import json
    tokenizer = packing.ByteTokenizer(json.dumps({"model": {"vocab": vocabulary}, "added_tokens": [{"content": "<|end|>", "id": 260}]}))
    for text in ["", "ab ab  ab\n\n ab", "it's  12 ab 　", "\t x  ", "<|end| éab"]:
        assert np.frombuffer(tokenizer.ids(text), "<u4").tolist() == tokenizer.encoding.encode_ordinary(text)
    assert np.frombuffer(tokenizer.ids("ab<|end|> éab"), "<u4").tolist() == [256, 260, *tokenizer.encoding.encode_ordinary(" éab")]


# Languages

def test_languages_of_pure_mixed_and_odd_texts(spark, odd, empty):
    letters = {"aa": "abcdefg", "bb": "mnopqrst", "gr": "αβγδεζηθ"}
    rows = [(i, sentence(i, 60, letters[k]), k, None) for i, k in enumerate(list(letters) * 30)]
    model = languages.train(documents(spark, rows + ODD[:1]))
    assert model.languages == ("aa", "bb", "gr")
    mixed = f"{sentence(900, 30, letters['aa'])} {sentence(901, 50, letters['bb'])}"
    new = documents(spark, [(100, mixed, None, None), (101, sentence(902, 5, letters["gr"]), None, None)] + ODD)
    found = {r.doc_id: r for r in languages.identify_languages(spark, new, model).collect()}
    assert [s.lang for s in found[100].spans] == ["aa", "bb"] and found[100].lang_pred == "bb"
    assert mixed[found[100].spans[1].start:] == mixed.split(" ", 30)[-1]
    assert found[101].lang_pred == "gr" and found[101].score == 1
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (1, 2, 3, 5))
    assert languages.known_language(spark, empty).count() == 0


def test_viterbi_equals_trying_all_labellings():
    from itertools import product
    rng = np.random.default_rng(5)
    for _ in range(60):
        scores = rng.normal(0, 3, (6, 3))
        value = lambda p: sum(scores[i, k] for i, k in enumerate(p)) - 2.5 * sum(a != b for a, b in zip(p, p[1:]))
        assert value(languages.viterbi(scores, 2.5)) == pytest.approx(max(map(value, product(range(3), repeat=6))))


def test_viterbi_prefers_two_languages_to_the_second_best_of_both():
    scores = np.array([[0.0, -20, -9], [-20, 0, -9]])
    assert languages.viterbi(scores, 10).tolist() == [0, 1]


# Quality rules

def test_text_statistics_and_adaptive_limits(spark):
    rows = [(i, sentence(i, 60) + " fine & good", "en", "a") for i in range(10, 90)]
    rows += [(100, "# $ % " * 3 + sentence(500, 30).replace(" ", " ### "), "en", "a"), (101, "one two three four five six " * 4, "en", "a")]
    found = {r.doc_id: r for r in quality_rules.judge(spark, documents(spark, rows + ODD)).collect()}
    assert all(found[i].kept for i in range(10, 90))
    assert not found[100].kept and not found[100].base_failed
    assert found[101].base_failed and found[101].n_repeat_words == 24
    assert found[1].n_words == 0 and found[1].base_failed and found[5].n_symbols == 3


def test_each_adaptive_limit_rejects_an_outlier_by_itself(spark):
    rows = [(i, "\n".join(sentence(100 * i + k, 12) for k in range(10)), "en", "a") for i in range(10, 90)]
    again = sentence(9001, 12)
    rows += [(100, sentence(9002, 60).replace(" ", "# "), "en", "a"),
             (101, "\n".join(x for k in range(8) for x in (sentence(9100 + k, 30), "one")), "en", "a"),
             (102, f"{again} {sentence(9003, 100)} {again} {sentence(9004, 100)}", "en", "a"),
             (103, " ".join(w * 3 for w in sentence(9005, 60).split()), "en", "a")]
    found = {r.doc_id: r for r in quality_rules.judge(spark, documents(spark, rows)).collect()}
    assert all(found[i].kept for i in range(10, 90))
    assert not any(found[i].kept or found[i].base_failed for i in range(100, 104))
    assert [found[i].n_dup_lines for i in (100, 102, 103)] == [0, 0, 0] and found[101].n_repeat_words == 0


def test_repeated_words_equal_a_plain_count(spark):
    r = random.Random(3)
    texts = [[r.choice("abc") for _ in range(n)] for n in range(0, 60, 3)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, words array<string>")
    found = {x.i: x.n for x in table.select("i", quality_rules.repeated_words(table.words).alias("n")).collect()}
    for i, t in enumerate(texts):
        runs = [tuple(t[k:k + 5]) for k in range(len(t) - 4)]
        assert found[i] == len({k + j for k, x in enumerate(runs) if runs.count(x) > 1 for j in range(5)})


# Pages

PAGE = """<html><body><header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><div class="post p{0}"><h1>Title &amp; more</h1><p>First  <b>part</b><br>of {1}
<p>Second</p><script>var x = "<p>no</p>";</script><form><p>Sign up</p></form></div>
<div class="comments"><p>{1} {1}</p></div><aside>Else</aside><footer>&copy;</footer></body>"""


def test_pages_of_a_host_agree_on_the_article(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(i, sentence(i, 9))) for i in range(5)]
    rows += [(10, None, None), (11, "nonsense", "plain text < 5 &lt; 6"), (12, "http://b.example", ""), (13, "http://b.example", "<p title='>'>a<p>b")]
    found = {r.page_id: r.text for r in page_text.extract_pages(spark, spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(5):
        assert found[i] == f"Title & more\nFirst part of {sentence(i, 9)}\nSecond"
    assert (found[10], found[11], found[12], found[13]) == ("", "plain text < 5 < 6", "", "a\nb")


def test_sections_of_an_article_may_have_telling_names():
    page = """<body><nav class="menu">Home</nav><article><h1>Title</h1><section id="related-work"><p>Earlier work.</p></section>
        <section id="search-results"><p>What was found.</p></section><div class="side-effects"><p>None known.</p></div>
        <div id="comments" class="comments-area"><p>First!</p></div><div class="share">Send</div>
        <div class="related-posts"><p>More</p></div></article><div class="side-bar side">Left</div></body>"""
    assert page_text.main_text(page, None) == "Title\nEarlier work.\nWhat was found.\nNone known."


def test_text_beside_the_winning_container_belongs_to_the_article():
    page = "<body><article><h1>Title</h1><p>Lead</p><div class='entry-content'><p>{}</p></div></article><div><p>Else</p></div></body>"
    text = sentence(5, 40)
    found = page_text.blocks(page.format(text))
    assert page_text.main_text(page.format(text), ">".join(page_text.best_path(found))) == f"Title\nLead\n{text}"


def test_a_wrapper_with_a_sidebar_is_no_sidebar():
    page = "<div class='layout has-sidebar'><article><p>Text</p></article><div class='left-sidebar'><p>Else</p></div></div>"
    assert [t for _, t, _ in page_text.blocks(page)] == ["Text"]


# Passages

def test_passages_are_found_wherever_they_stand(spark):
    passage = sentence(77, 60)
    rows = [(1, f"{sentence(1, 90)} {passage} {sentence(2, 40)}"), (2, f"{sentence(3, 33)}\n{passage}"), (3, sentence(4, 200)), (4, None), (5, "")]
    docs = documents(spark, [(i, t, None, None) for i, t in rows])
    found = repeated_passages.find_repeated_passages(spark, docs).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(1, 1), (2, 1)}
    text = dict(rows)
    assert all(text[r.doc_id][r.start:r.end] in passage for r in found)
    left = {r.doc_id: r.text for r in repeated_passages.without_repeated_passages(spark, docs).collect()}
    assert left[1] == text[1] and left[3] == text[3] and len(left[2]) < len(text[2]) - 150 and left[4] is None


def test_overlapping_passages_stay_in_their_own_first_documents(spark):
    a, b, c = (sentence(i, 70) for i in (81, 82, 83))
    rows = {3: f"{a} {b}", 5: f"{a} {b} {c}", 9: f"{b} {c}"}
    left = {r.doc_id: r.text for r in repeated_passages.without_repeated_passages(
        spark, documents(spark, [(i, t, None, None) for i, t in rows.items()])).collect()}
    middle = " ".join(c.split()[20:50])
    assert left[3] == rows[3] and middle in left[5] and middle not in left[9]
    assert " ".join(a.split()[20:50]) not in left[5]


def test_chunks_of_many_texts_come_in_one_table(monkeypatch):
    texts = ["", None, " ", "a", "é" * 40, "ab" * 300, sentence(5, 60), f"{sentence(6, 30)}\n𝄞 {sentence(7, 30)}"]
    made = []
    table = pd.DataFrame
    batch = table({"doc_id": range(len(texts)), "text_hash": range(len(texts)), "text": texts})
    monkeypatch.setattr(repeated_passages.pd, "DataFrame", lambda *a, **b: made.append(1) or table(*a, **b))
    found = list(repeated_passages._chunks(iter([batch])))
    assert len(found) == len(made) == 1
    for doc_id, text in enumerate(texts):
        chunks = found[0][found[0]["doc_id"] == doc_id]
        assert list(chunks["chunk"]) == list(range(len(chunks)))
        assert "".join((text or "")[a:b] for a, b in zip(chunks["start"], chunks["end"])) == (text or "")
        assert chunks["words"].sum() == len((text or "").split())


def test_cuts_lie_where_the_hash_is_smallest_within_reach():
    for text in ("a", "ab" * 60, "é" * 40, sentence(8, 80)):
        data = text.encode()
        gear = [int(x) for x in repeated_passages.GEAR]
        hashes = [sum(gear[data[i - age]] << 2 * age for age in range(min(16, i + 1))) % 2**32 for i in range(len(data))]
        reach = repeated_passages.REACH
        expected = [i + 1 for i in range(len(data) - reach) if hashes[i] == min(hashes[max(0, i - reach): i + reach + 1])]
        assert list(repeated_passages.cuts(np.frombuffer(data, np.uint8))) == expected


@pytest.mark.parametrize("html, text", [
    ('<body><header>Site</header><div class="post"><header><h1>Title</h1></header><p>A long enough text.</p></div></body>', "Title\nA long enough text."),
    ('<body><header>Site</header><p>A long enough text.</p></body>', "A long enough text."),
    ('<div id="page"><header><a href="/">Site name</a></header><p>A long enough text.</p></div>', "A long enough text.")])
def test_headings_in_headers(html, text):
    assert page_text.main_text(html, None) == text


# Licenses

def test_license_phrases_and_notices(spark):
    texts = ["CC-BY cc by. All rights\nreserved", "x\nReleased here, today, under the MIT license!", "released under the old license",
             "Licensed under the Apache License, Version 2.0.", "general public", None, ""]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    found = {r.doc_id: r for r in licenses.scan_licenses(spark, docs).collect()}
    assert found[0].places == {"cc-by": [0, 2], "gpl": [], "reserved": [4]} and found[0].n_words == 7
    assert [(x.line, x.label) for x in found[1].notices] == [(1, "mit")] and found[2].notices == []
    assert [x.label for x in found[3].notices] == ["apache"] and found[5].n_words == found[6].n_words == 0


def test_wrapped_notices_equal_a_comparison_of_all_blocks(spark):
    mit, bsd = (licenses.TEMPLATES[label][at] for label, at in (("mit", 2), ("bsd", 0)))
    wrap = lambda text, n: "\n".join(" ".join(text.split()[i: i + n]) for i in range(0, len(text.split()), n))
    texts = [wrap(mit, 9), "x\n\n# " + wrap(bsd, 7).replace("\n", "\n# ") + "\nmore", mit + "\n" + mit, wrap(mit, 9).replace("\n", " y" * 80 + "\n"),
             "Released under\nthe MIT license", "released under\n\n\n\nthe mit license"]
    words, r = sorted({w for ts in licenses.TEMPLATES.values() for t in ts for w in t.split()}), random.Random(4)
    for _ in range(60):  # made-up mixtures of notices and their words
        parts = [wrap(r.choice(r.choice(list(licenses.TEMPLATES.values()))), r.randint(3, 12)) if r.random() < 0.6
                 else " ".join(r.choices(words, k=r.randint(0, 30))) for _ in range(6)]
        texts.append("\n".join(parts))
    found = {x.doc_id: {(n.line, n.label) for n in x.notices} for x in licenses.scan_licenses(spark, documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()}
    assert found[0] == {(0, "mit")} and found[1] == {(2, "bsd")} and found[2] == {(0, "mit"), (1, "mit")} and not found[3]
    assert found[4] == {(0, "mit")} and not found[5]
    for i, text in enumerate(texts):
        lines, want = text.lower().split("\n"), set()
        for at, line in enumerate(lines):
            more = []
            for following in lines[at + 1: at + licenses.LINES]:
                if max(len(line), len(following)) > licenses.WRAPPED:
                    break
                more += re.findall("[a-z0-9]+", following)
            first = re.findall("[a-z0-9]+", line)
            for label, templates in licenses.TEMPLATES.items():
                for t in map(set, map(str.split, templates)):
                    holds = lambda ws: len(t & set(ws)) >= 0.9 * len(t)
                    if holds(first) or holds(first + more) and not holds(more):
                        want.add((at, label))
        assert found[i] == want


# Vectors

def test_vector_search_finds_the_largest_inner_products(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 12)) * rng.uniform(0.5, 2, (900, 1))
    x[100:140] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (None, [1.0] * 12), (2003, [None] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = vector_graph.nearest_vectors(spark, vectors, vectors.where("vec_id % 20 = 0"), k=10, shard_rows=300, block_rows=16).collect()
    hits = 0
    for q in range(0, 900, 20):
        scores = x @ x[q]
        best = [int(i) for i in np.lexsort((np.arange(900), -scores.round(9))) if i != q][:10]
        own = sorted((r["rank"], r.vec_id) for r in found if r.query_id == q)
        assert [r for r, _ in own] == list(range(1, 11))
        hits += len({i for _, i in own} & set(best))
    assert hits >= 0.95 * 450 and {r.query_id for r in found} == set(range(0, 900, 20))


# Empty tables

def test_empty_tables_give_empty_results(spark, empty):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    for found in (near_duplicates.near_duplicates(spark, empty), repeated_lines.drop_repeated_lines(spark, empty),
                  mixing.mix_sources(spark, empty), quality_rules.judge(spark, empty), page_text.extract_pages(spark, pages),
                  repeated_passages.find_repeated_passages(spark, empty), licenses.scan_licenses(spark, empty),
                  vector_graph.nearest_vectors(spark, vectors, vectors)):
        assert found.count() == 0


@pytest.fixture
def vocabulary():
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        pytest.skip("TOKENIZER_DIR is not set")
    return (Path(folder) / "byte_bpe_50k.json").read_text(encoding="utf-8")


def test_added_tokens_are_read_as_tokenizers_reads_them(vocabulary):
    from tokenizers import Tokenizer

    reference, own = Tokenizer.from_str(vocabulary), packing.ByteTokenizer(vocabulary)
    for text in ["<|endoftext|>", "a b<|endoftext|> c", "x <|endoftext|><|endoftext|>\n\n y", " <|endoftext|", "  <|endoftext|>  z  "]:
        assert np.frombuffer(own.ids(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(4))
def test_packing_never_needs_more_sequences_than_best_fit(seed):
    r = np.random.default_rng(seed)
    lengths = np.clip(r.lognormal(5.5, 1.2, 60_000).astype(int), 1, 512)
    counts = np.bincount(lengths, minlength=513) * (1, 30)[seed % 2]
    used = packing.plan_packing(counts)
    _, alone = packing.plan_with(counts, by_patterns=False)
    last = {}
    for (n, number, first, offset), following in zip(used.tolist(), [*used.tolist()[1:], None]):
        end = following[1] if following and following[0] == n else counts[n]
        last[n] = max(last.get(n, 0), first + end - number)
    assert max(last.values()) <= alone


def test_text_of_emoji_tags_has_no_letter():
    flag = "\U0001F3F4\U000E0067\U000E0062\U000E0065\U000E006E\U000E0067\U000E007F"
    assert not len(languages._grams(flag)[2]) and len(languages._grams("\U000323AF")[2]) == 1
