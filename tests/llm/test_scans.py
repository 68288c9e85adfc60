"""URL rules, secrets, archives, tokens and benchmark windows against plain versions, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import tiktoken

from bucketeer.llm import byte_bpe, decontamination, secret_scan, url_filter, warc_archive
from bucketeer.session import fresh_folder

# Keys and passwords below are made up for the tests.
SECRET_PIECES = ["password", "PassWd", "token", "api_key", "apikey", "ApiKey", "secret", " = ", ":", "=", "'", '"', " ", "abc", "hunter22",
                 "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "é", "😀", "\n", "K", "toKen:", "x"]


def plain_spans(text):
    found = []
    assign = re.compile(secret_scan.RULES[0].pattern.replace("(?i)", ""), re.I | re.A)
    for m in assign.finditer(text):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, f"assign:{m.start()}:{m.end()}"))
    for order, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return ",".join(x[2] for x in sorted(found))


def test_secrets_match_plain_scan(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(SECRET_PIECES) for _ in range(rng.randrange(40))) for _ in range(400)]
    texts += [None, "", "secret: token: abcdefgh", "token=abcdefg" * 3000, "token=abcdefg"]
    rows = list(enumerate(texts)) + [(0, texts[0])]
    got = secret_scan.secret_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.spans) for r in got) == sorted((i, plain_spans(t or "")) for i, t in rows)
    for r in got:
        assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len([x for x in r.spans.split(",") if x])


def test_trigram_queries():
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.trigram_query("(ab|abcd)x?[0-9]+") == []
    assert secret_scan.trigram_query("(abc|bcd)[0-9]+xyz") == [[frozenset({"abc"}), frozenset({"bcd"})], [frozenset({"xyz"})]]


def plain_verdict(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower() if m[1].isascii() else m[1], m[2]) if m else ("", "")
    fitting = [(len(h + p), h + p, v) for h, p, v in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_url_verdicts_match_plain_rules(spark):
    rng = random.Random(7)
    hosts = ["com", "example.com", "WWW.example.com", "a.www.example.com", "badexample.com", "x.net", "net", "a.org", "", ".com", "a..net"]
    paths = ["", "/", "/en/", "/en", "/EN/x", "/es/1", "/fr/", "/fr", "//", "/en/a/b"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?a=/x', '#t://y'])}" for _ in range(400)]
    urls += [None, "", "example.com/en/", "a://b://c.com/", "http://x.com/\nnew"]
    pages = spark.createDataFrame([(i, url, "own", [i]) for i, url in enumerate(urls)] * 2, "page_id long, url string, host string, keys array<long>")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(pages, rules).collect()
    assert len(judged) == 2 * len(urls) and all(r.page.host == "own" and r.page["keys"] == [r.page.page_id] for r in judged)
    assert {r.page.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged} == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages.limit(0), rules).isEmpty()


def test_cascade_is_exact_on_its_universe(spark):
    universe = spark.range(20_000).selectExpr("cast(id as string) as key")
    levels = url_filter.build_cascade(universe.where("key % 7 = 0"), universe)
    assert len(levels) > 1
    assert universe.where(url_filter.in_cascade(levels, universe.key) != (universe.key % 7 == 0)).count() == 0


def test_archive_round_trip(spark):
    long = "é" * 600
    pages = [(1, "u1", long), (2, "u2", long), (3, None, long), (4, "a\r\nWARC-Type: x", "s"), (5, "u", "s"), (6, "u", None), (7, "u", ""), (8, "u", "b" * 999)]
    archive = warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), fresh_folder(spark, "t"))
    assert spark.read.parquet(archive.payloads).count() == 4
    records = warc_archive.read_archive(spark, archive)
    got = {r.page_id: tuple(r)[1:] for r in warc_archive.describe_records(records).collect()}
    assert got == {i: (len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                       "revisit" if i in (1, 2) else "response", 3 if i in (1, 2) else None) for i, _, h in pages}
    for row in warc_archive.record_bytes(records).collect():
        head, _, rest = bytes(row.record).partition(b"\r\n\r\n")
        assert len(rest) == int(re.search(rb"Content-Length: (\d+)", head)[1]) + 4


def test_encoding_matches_whole_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, byte_bpe.RANK_FILE)
    encoding = byte_bpe.build_encoding(byte_bpe.read_ranks(path))
    assert isinstance(encoding, tiktoken.Encoding)
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice([" ", "  ", "\n", "a", "é", "1", "!", "'s", "'", "\x1c", "\u3000", "the", " \n "]) for _ in range(rng.randrange(60)))
        assert [x for piece, _ in byte_bpe.safe_pieces(text, 5) for x in encoding.encode_ordinary(piece)] == encoding.encode_ordinary(text)
    texts = [None, "", "a b" + " " * 30_000 + "x  y", "\n" * 20_000 + "x", "x\n" + " " * 20_000, "<|endoftext|> 😀", "the end " * 40_000]
    got = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path), path)
    for row in got.collect():
        assert row.token_ids == encoding.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_benchmark_windows_match_plain_search(spark):
    rng = random.Random(2)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    vocabulary = ["the", "of", "A", "b-c", "é", "x1"]

    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [(i, text(rng.choice([1, 3, 10, 14]))) for i in range(20)] + [(20, None), (21, "!?"), (10, "of the")]
    documents = [(i, text(rng.choice([0, 2, 40, 300]))) for i in range(60)] + [(60, None), (61, items[5][1].upper())]

    def words(t):
        return word.findall("".join(c.lower() if c.isascii() else c for c in t or ""))

    def expected(t):
        own, hit, ids = words(t), set(), set()
        for i, item in items:
            mine = words(item)
            size = min(10, len(mine))
            windows = {tuple(mine[k:k + size]) for k in range(len(mine) - size + 1)} if mine else set()
            for k in range(len(own)):
                if size and tuple(own[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    ids.add(str(i))
        return len(own), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)

    frames = (spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: tuple(r)[1:] for r in decontamination.contamination_report(*frames).collect()}
    assert got == {i: expected(t) for i, t in documents}
    in_passes = decontamination.benchmark_hits(*frames, items_per_pass=6).selectExpr("row.doc_id", "size(items) as n").collect()
    assert {r.doc_id: r.n for r in in_passes} == {i: x[2] for i, x in got.items()}
    assert decontamination.drop_contaminated(*frames).count() == sum(not x[4] for x in got.values())
