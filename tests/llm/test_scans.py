"""Secrets, URLs, benchmark items and text measures against plain versions."""

from __future__ import annotations

import base64
import json
import random
import re
import time
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa

from punctuality.llm import credentials, decontamination, jobs, url_filter


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    head = bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2, "big")
    return bytes([tag]) + head + content


# Made up for the test: random numbers in the shape of a key, not a real one.
FAKE_KEY = der(0x30, der(2, b"\0") + b"".join(der(2, random.Random(i).randbytes(40)) for i in range(8)))


def test_secrets_in_all_forms(documents):
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    # Made-up credentials.
    token = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    key = base64.b64encode(FAKE_KEY).decode()
    armoured = f"-----BEGIN RSA PRIVATE KEY-----\n{key[:64]}\n{key[64:]}\n-----END RSA PRIVATE KEY-----"
    texts = ["é PassWord = 'abc123' x", "token: abc", "api_key:token=abcdef", "AKIA" + "Z9" * 8, "AKIAZ", "f" * 24,
             "f" * 23, token, key, FAKE_KEY.hex(), armoured, "A" * 60, None, "", "secret: token: abcdef"]
    found = {r.doc_id: [(credentials.KINDS[s.kind], s.start, s.end) for s in r.secrets]
             for r in credentials.with_secrets(documents(*texts)).collect()}
    assert found[0] == [("assign", 2, 20)] and found[1] == []
    assert found[2] == [("assign", 0, 20)]
    assert found[3] == [("access", 0, 20)] and found[4] == []
    assert found[5] == [("hex", 0, 24)] and found[6] == []
    assert found[7] == [("signed_token", 0, len(token))]
    assert found[8] == [("private_key", 0, len(key))]
    assert found[9] == [("hex", 0, 2 * len(FAKE_KEY)), ("private_key", 0, 2 * len(FAKE_KEY))]
    assert [kind for kind, *_ in found[10]] == ["private_key"]
    assert found[11] == found[12] == found[13] == found[14] == []


def test_hostile_texts_are_scanned_in_time(documents):
    part = lambda text: base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")
    # Made-up tokens: a header nested too deeply to parse, and one behind other parts.
    nested = f"{part('{"a":' + '[' * 200_000)}.{part('{"b":1}')}.c2ln"
    token = f"{part('{"alg":"none"}')}.{part('{"b":1}')}.c2ln"
    texts = [nested, "eyJ" * 700_000, "eyJ." * 300_000, f"x.y-{token}.z {token}", "eyJ.eyJ.eyJ"]
    started = time.monotonic()
    found = {r.doc_id: [(s.start, s.end) for s in r.secrets if s.kind == 4] for r in credentials.with_secrets(documents(*texts)).collect()}
    assert time.monotonic() - started < 60
    assert found == {0: [], 1: [], 2: [], 3: [(4, 4 + len(token)), (7 + len(token), 7 + 2 * len(token))], 4: []}


def test_secret_report_equals_plain_search(spark, tmp_path):
    draw = random.Random(5)
    # Made-up pieces that look like parts of credentials.
    pieces = ["password", "PassWD", "api_key", "apikey", "token", "secret", ":", "=", " ", '"', "'", "é", "AKIA", "A9" * 8, "ab12" * 3,
              "f0" * 12, "x", "\n", "9f"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 25))) for _ in range(400)] + [None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rules = [("assign", r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6, re.I | re.A),
             ("access", "(AKIA[A-Z0-9]+)", 20, 0), ("hex", "([0-9a-f]+)", 24, 0)]
    for r in jobs.scan_secrets(spark, str(tmp_path)).collect():
        spans = [[(m.start(), i, m.end()) for m in re.finditer(pattern, texts[r.doc_id] or "", flags) if len(m[1]) >= size]
                 for i, (_, pattern, size, flags) in enumerate(rules)]
        listed = ",".join(f"{rules[i][0]}:{a}:{b}" for a, i, b in sorted(sum(spans, [])))
        assert [r.n_assign, r.n_access, r.n_hex] == list(map(len, spans))
        assert r.base_sha256 == sha256(listed.encode()).hexdigest()


def plain_hits(text, items):
    """Every window of every item looked up at every place."""
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = fold(text), set(), set()
    for name, item in items:
        item = fold(item)
        size = min(13, len(item))
        for start in range(len(item) - size + 1 if item else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == item[start:start + size]:
                    hit.update(range(at, at + size))
                    names.add(str(name))
    return len(words), len(hit), names


def test_benchmark_hits_match_plain_search(spark, documents):
    draw = random.Random(4)
    some = lambda n: " ".join(draw.choice(["a", "b", "É", "cd"]) for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([1, 3, 5, 12, 13, 14, 20, 40])] + [(8, None), (9, " .. "), (10, some(60))]
    texts = [some(draw.randint(0, 80)) for _ in range(150)]
    texts += [f"{some(9)}, {items[7][1].upper()}. {some(5)}", items[6][1].replace(" ", "-\n"), None, ""]
    found = decontamination.with_benchmark_hits(documents(*texts), spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        expected = plain_hits(texts[row.doc_id], items)
        assert (row.n_words, row.n_hit, {h.item_id for h in row.hits}) == expected
        for h in row.hits:
            assert plain_hits(texts[row.doc_id][h.start:h.end], [items[int(h.item_id)]])[2] == {h.item_id}


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated)]


def test_urls_by_rule_and_list(spark):
    pages = [(0, "http://A.Example.com/en/1?x#y"), (1, "https://www.example.com/en/"), (2, "x://b.net/es/1"),
             (3, "http://bad.org/p/?utm_source=f"), (4, "http://good.org/p"), (5, None), (6, "no scheme"),
             (7, "http://notexample.com"), (8, "http://bad.org?b=2&a=1#z"), (9, "http://bad.org/p")]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    listed = spark.createDataFrame([("https://www.bad.org/p",), ("http://bad.org/?a=1&b=2",), (None,)], "url string")
    table = spark.createDataFrame(pages, "page_id long, url string").withColumnRenamed("page_id", "block")
    found = {r.block: tuple(r)[2:] for r in url_filter.judge_urls(table, listed, rules).collect()}
    assert found == {
        0: ("a.example.com", "/en/1", "example.com/en/", "block"),
        1: ("www.example.com", "/en/", "www.example.com/en/", "allow"), 2: ("b.net", "/es/1", "net/es/", "block"),
        3: ("bad.org", "/p/", None, "block"), 4: ("good.org", "/p", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("notexample.com", "", None, "allow"), 8: ("bad.org", "", None, "block"),
        9: ("bad.org", "/p", None, "block")}
