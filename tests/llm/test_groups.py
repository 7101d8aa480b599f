"""Near duplicates, repeated lines and passages against direct comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from punctuality.llm import grouping, line_dedup, near_duplicates, passage_dedup
from punctuality.llm.components import connected_components


def groups_of(pairs, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def multiset(text):
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def jaccard(a, b):
    a, b = multiset(a), multiset(b)
    total = sum((a | b).values())
    return sum((a & b).values()) / total if total else 0.0


def edited(text, places, draw):
    words = text.split()
    for _ in range(places):
        words[draw.randrange(len(words))] = "changed"
    return " ".join(words)


def test_components_match_union_find(spark):
    draw = random.Random(5)
    pairs = [(draw.randrange(300), draw.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)]
    links = spark.createDataFrame([*pairs, (None, 3), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    assert found == groups_of(pairs, linked)


def test_signatures_estimate_weighted_similarity(prose):
    draw = random.Random(1)
    base = prose(3, 400) + " again and again we say" * 30
    texts = [base, edited(base, 12, draw), base + " again and again we say" * 60]
    items = near_duplicates.multisets(*near_duplicates.shingles(pa.array(texts * 1)))
    registers = near_duplicates.signatures(*items, len(texts))
    for other in (1, 2):
        same = np.mean(registers[0] == registers[other])
        assert abs(same - jaccard(texts[0], texts[other])) < 0.2
        exact = near_duplicates.similarities(pa.array([texts[0], texts[other]]))[0, 1]
        assert abs(exact - jaccard(texts[0], texts[other])) < 1e-9


def test_near_duplicates_match_all_pairs(documents, prose):
    draw = random.Random(2)
    texts = [None, "", " \n", "one two", "one two", "word " * 90]
    for seed in range(12):
        base = prose(seed, draw.choice([8, 60, 300, 900]))
        texts += [base, base] + [edited(base, draw.randint(1, 12), draw) for _ in range(6)]
    order = list(range(len(texts)))
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(documents(*texts)).collect()}
    links = [(a, b) for a, b in combinations(order, 2)
             if (texts[a] or "") == (texts[b] or "") or jaccard(texts[a] or "", texts[b] or "") >= 0.8]
    assert found == groups_of(links, order)


def test_near_duplicates_of_no_documents(documents, spark):
    assert near_duplicates.near_duplicate_groups(documents("x").limit(0)).count() == 0


def test_large_keys_are_compared_in_full(spark, monkeypatch):
    """Groups of 30 and more in two keys, cut into sets of 16; one link joins two of them."""
    monkeypatch.setattr(grouping, "SET_ROWS", 16)
    name = [n // 30 for n in range(150)]
    texts = spark.createDataFrame([(n, f"{name[n]}" + (" 1+3" if n in (47, 101) else "")) for n in range(150)], "node long, text string")
    keys = spark.createDataFrame([(key, node, 3) for key in (1, 2) for node in range(150)], "key long, node long, size int")

    def roots(some, met):
        words = [set(text.split()) for text in some.to_pylist()]
        return grouping.joined(met & np.array([[bool(a & b) for b in words] for a in words]))

    found = {r.node: r.component for r in grouping.linked_groups(keys, texts, roots).collect()}
    assert found == {n: 30 if name[n] == 3 else 30 * name[n] for n in range(150)}


def test_large_group_of_edited_copies_matches_all_pairs(documents, prose, monkeypatch):
    """Many copies are further than the limit from the text they stem from."""
    monkeypatch.setattr(grouping, "SET_ROWS", 20)
    draw = random.Random(9)
    texts = [prose(1, 120)]
    texts += [edited(texts[0], draw.randint(1, 5), draw) for _ in range(150)]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if jaccard(texts[a], texts[b]) >= 0.8]
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(documents(*texts)).collect()}
    assert found == groups_of(links, range(len(texts)))


def test_common_items_count_repeats():
    items = [[1, 1, 2, 9], [1, 1, 1, 2], [], [5], [5, 2]]
    bounds = np.cumsum([0, *map(len, items)])
    counted = grouping.common_items(np.array(sum(items, []), np.uint64), bounds)
    for (i, a), (j, b) in combinations(enumerate(items), 2):
        assert counted[i, j] == sum((Counter(a) & Counter(b)).values())


def test_changed_lines_match_all_pairs(documents, prose):
    draw = random.Random(4)
    lines = []
    for seed in range(60):
        base = prose(seed, draw.choice([12, 20, 36, 80]))
        lines += [base, edited(base, 1, draw), edited(base, len(base.split()) // 10, draw)]
    similar = [(a, b) for a, b in combinations(range(len(lines)), 2)
               if line_dedup.edit_similar(lines[a].split(), lines[b].split(), 0.9)]
    expected = {n for n, first in groups_of(similar, range(len(lines))).items() if n != first}
    found = {r.doc_id for r in line_dedup.dedupe_lines(documents(*lines)).where("removed_lines > 0").collect()}
    assert len(expected) >= 110 and found <= expected and len(found) >= 0.97 * len(expected)


def test_repeated_lines_leave_one_occurrence(documents, prose):
    long = prose(1, 80)
    typo = long.replace(" ", " x ", 1)
    docs = documents(f"first\n{long}\nshort line\n{long}", f"{long.upper()}!\nshort line\nown {prose(2, 9)}", None, "",
                     f"{typo}\nrest")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.dedupe_lines(docs).collect()}
    assert found[0] == (f"first\n{long}\nshort line", 1)
    assert found[1] == (f"own {prose(2, 9)}", 2)
    assert found[2] == (None, 0) and found[3] == ("", 0)
    assert found[4] == ("rest", 1)


def test_short_and_unspaced_lines(documents):
    """Short lines go if equal; Chinese ones are compared by character."""
    chinese = "今天天气很好我们一起去公园散步然后回家吃晚饭看电视剧"
    docs = documents(f"Subscribe now\nPage 1\n\n{chinese}", f"Page 2\nSubscribe now\n\n{chinese.replace('公', '花')}",
                     "subscribe now\nPage 1", "完全不同的另外一行文字没有任何重复")
    found = {r.doc_id: r.text for r in line_dedup.dedupe_lines(docs.withColumn("_removed0", F.lit(1))).collect()}
    assert found == {0: f"Subscribe now\nPage 1\n\n{chinese}", 1: "Page 2\n", 2: "subscribe now",
                     3: "完全不同的另外一行文字没有任何重复"}


def test_very_long_lines(documents, prose):
    long = prose(1, 100_000)
    shuffled = long.split()
    random.Random(2).shuffle(shuffled)
    docs = documents(long, edited(long, 20, random.Random(1)), " ".join(shuffled))
    assert [r.removed_lines for r in line_dedup.dedupe_lines(docs).orderBy("doc_id").collect()] == [0, 1, 0]


def test_lines_of_no_documents(documents):
    assert line_dedup.dedupe_lines(documents("x").limit(0)).count() == 0


def test_edit_similarity():
    same = line_dedup.edit_similar
    assert same("abcdefghij", "abcdefghij", 1) and same("", "", 0.9)
    assert same("abcdefghij", "abcdXefghij", 0.9) and not same("abcdefghij", "abXXcdeYfghij", 0.9)
    assert not same("abc", "", 0.9)


def test_passages_are_found_inside_other_text(documents, prose):
    shared = prose(50, 51)
    texts = [f"{prose(1, 70)} {shared} {prose(2, 40)}", f"é {prose(3, 5)}\n{shared}\n{prose(4, 200)}", prose(5, 300),
             f"{prose(6, 60)} {' '.join(shared.split()[:20])} {prose(7, 60)}", None, "", "same " * 200]
    found = passage_dedup.repeated_passages(documents(*texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.removed, r.group_id) for r in found] == [(0, False, 0), (1, True, 0)]
    for row in found:
        part = texts[row.doc_id][row.start:row.end]
        assert len(set(shared.split()) - set(part.split())) <= 1 and abs(len(part.split()) - 51) <= 10


def test_every_common_run_of_fifty_words_shares_a_key(prose):
    for seed in range(60):
        shared = prose(seed, 50)
        texts = pa.array([f"{prose(seed + 100, seed)} {shared} {prose(seed + 200, 30)}",
                          f"{prose(seed + 300, 60 - seed)} {shared} {prose(seed + 400, 80)}"])
        text, key = passage_dedup.paragraph_keys(texts)
        assert set(key[text == 0]) & set(key[text == 1])


def test_passage_is_found_past_a_document_that_has_part_of_it(documents, prose):
    """The first document shares 28 words with the others, which share 52."""
    shared = prose(50, 52)
    texts = [f"{prose(1, 60)} {' '.join(shared.split()[12:40])} {prose(2, 60)}",
             f"{prose(3, 60)} {shared} {prose(4, 60)}", f"{prose(5, 60)} {shared} {prose(6, 60)}"]
    found = passage_dedup.repeated_passages(documents(*texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.removed, r.group_id) for r in found] == [(1, False, 1), (2, True, 1)]


def test_passages_with_a_changed_word_share_a_key(prose):
    for place in range(50):
        words = prose(place, 50).split()
        changed = [*words[:place], "changed", *words[place + 1:]]
        text, key = passage_dedup.paragraph_keys(pa.array([
            f"{prose(place + 100, 30)} {' '.join(words)} {prose(place + 200, 30)}",
            f"{prose(place + 300, 40)} {' '.join(changed)} {prose(place + 400, 20)}"]))
        assert set(key[text == 0]) & set(key[text == 1])


def test_passages_link_what_comparing_all_pairs_links(documents, prose, monkeypatch):
    """Edited copies of a passage in otherwise different documents, in blocks of about 8."""
    monkeypatch.setattr(passage_dedup, "BLOCK", 8)
    draw = random.Random(4)
    passages = [prose(1, 56), prose(2, 70)]
    texts = [f"{prose(100 + n, 40)} {edited(passages[n % 2], draw.randint(0, 3), draw)} {prose(200 + n, 40)}" for n in range(40)]

    def shingles(text):
        words = text.split()
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]

    def repeats(a, b):
        shared = [x in set(b) for x in a]
        common = [sum(shared[i:i + 46]) for i in range(len(shared) - 45)]
        return any(c >= 0.8 * (92 - c) for c in common)

    items = [shingles(text) for text in texts]
    links = [(a, b) for a, b in combinations(range(40), 2) if repeats(items[a], items[b]) or repeats(items[b], items[a])]
    expected = groups_of(links, range(40))
    found = {r.doc_id: r.group_id for r in passage_dedup.repeated_passages(documents(*texts)).collect()}
    assert found == {n: expected[n] for n in {x for link in links for x in link}}
