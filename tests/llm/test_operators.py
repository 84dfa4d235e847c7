"""Whole operators over small tables, with nulls, repeated rows, long texts, ties and extra columns."""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import (byte_bpe, byte_cnn, chat_format, decontamination, kd_shards, quality_rules, repeated_text, simhash,
                         site_lines, token_counts)


def passage(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    long = passage(1, 20_000)
    return [(1, None), (2, ""), (3, passage(2, 300)), (4, passage(2, 300)), (4, passage(2, 300)), (None, "no id"),
            (5, long), (6, passage(3, 80) + " " + passage(2, 100) + " " + passage(4, 40)), (7, "é " * 500), (8, " \n\n ")]


@pytest.fixture(scope="module")
def odd(documents, rows):
    """The odd rows, with extra columns named like those that operators use inside."""
    return documents(rows, key=F.lit(1), row=F.lit("x"), site=F.lit(2), spans=F.array(F.lit(1)), bits=F.lit(3),
                     new=F.lit("n"), lines=F.lit(4), kept_id=F.lit(5))


def by_id(frame, *names):
    return sorted((tuple(r[n] for n in names) for r in frame.collect()), key=repr)


def test_every_operator_takes_an_empty_table(spark, documents):
    none = documents([])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (quality_rules.quality_report(none), quality_rules.clean_documents(none),
                  decontamination.contamination_report(none, benchmark), decontamination.remove_passages(none, benchmark),
                  kd_shards.shard_documents(none, 4), repeated_text.remove_repeats(none), simhash.copy_groups(none),
                  simhash.keep_one(none), site_lines.drop_boilerplate(none, F.col("source")),
                  byte_bpe.encode_documents(none, byte_bpe.read_vocabulary()),
                  token_counts.token_counts(none, token_counts.read_model()), byte_cnn.quality_scores(none, labels)):
        assert found.collect() == []


def test_filters_keep_all_columns(odd, spark):
    benchmark = spark.createDataFrame([(1, None)], "item_id long, text string")
    for found in (quality_rules.clean_documents(odd), decontamination.remove_passages(odd, benchmark), simhash.keep_one(odd),
                  site_lines.drop_boilerplate(odd, F.col("source"))):
        assert found.columns == odd.columns
        assert all(r["new"] == "n" and r["spans"] == [1] for r in found.collect())


def test_repeated_bytes_match_brute_force(odd, rows, monkeypatch):
    raws = [(i, (t or "").encode()) for i, t in rows]
    seen = {}
    for _, raw in raws:
        for i in range(len(raw) - 399):
            seen[raw[i:i + 400]] = seen.get(raw[i:i + 400], 0) + 1
    want = []
    for i, raw in raws:
        gone = bytearray(len(raw))
        for at in range(len(raw) - 399):
            if seen[raw[at:at + 400]] > 1:
                gone[at:at + 400] = b"\1" * 400
        want.append((i, len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                     bytes(b for b, x in zip(raw, gone) if not x)))
    names = "doc_id", "n_bytes", "n_removed", "n_spans", "kept"
    assert by_id(repeated_text.remove_repeats(odd), *names) == sorted(want, key=repr)
    monkeypatch.setattr(repeated_text, "CROWD", 1)  # now strings are counted one by one
    assert by_id(repeated_text.remove_repeats(odd), *names) == sorted(want, key=repr)


def test_planted_passages_go_and_clean_documents_stay(documents):
    planted = [passage(100 + i, 90) for i in range(12)]
    assert min(map(len, planted)) >= 400
    own = {i: passage(200 + i, 120) for i in range(80)}
    rows = [(i, text if i >= 40 else f"{text} {planted[i % 12]} {passage(300 + i, 30)}") for i, text in own.items()]
    found = {r["doc_id"]: r for r in repeated_text.remove_repeats(documents(rows)).collect()}
    for i, text in rows:
        gone = found[i]["n_removed"]
        # A passage goes whole, with the letter or two that happen to follow or precede it elsewhere too.
        assert (gone == 0) if i >= 40 else len(planted[i % 12]) <= gone <= len(planted[i % 12]) + 8, (i, gone)
        assert i >= 40 or planted[i % 12] not in found[i]["kept"].decode()


def test_near_duplicates_match_all_pairs(documents):
    rng, rows = random.Random(8), [(0, None), (1, ""), (2, "one two")]
    for i in range(3, 90):
        words = passage(i % 9, 60).split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(60)] = "changed"
        rows.append((i, " ".join(words)))

    def fingerprint(text):
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in rows}
    root = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if root[a] != root[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    docs = documents(rows)
    assert by_id(simhash.copy_groups(docs), "doc_id", "fingerprint", "component_id") == sorted(
        ((i, f"{p:016x}", root[i]) for i, p in prints.items()), key=repr)
    assert {r["doc_id"] for r in simhash.keep_one(docs).collect()} == set(root.values())


def test_keep_one_drops_repeated_rows(odd):
    kept = [r["doc_id"] for r in simhash.keep_one(odd).collect()]
    assert sorted(kept, key=str) == [1, 3, 5, 6, 7, None]


def test_keep_one_keeps_different_texts_whatever_their_ids(documents):
    texts = [passage(seed, 60) for seed in range(30, 35)]
    docs = documents([(None, texts[0]), (None, texts[1]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[3]),
                      (None, texts[4]), (3, texts[4])])
    assert by_id(simhash.keep_one(docs), "doc_id", "text") == sorted(
        [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (3, texts[4])], key=repr)


def test_passages_of_any_number_of_parts(documents, spark, monkeypatch):
    item, short = passage(20, 30), "Tiny Item"
    benchmark = spark.createDataFrame([(1, item), (2, short), (2, short), (3, None), (4, "")], "item_id long, text string")
    docs = documents([(1, item), (2, passage(21, 50) + ". " + item.upper()), (3, passage(22, 900) + " " + item),
                      (4, "a tiny, item b"), (5, None), (6, passage(23, 50))])
    want = [(1, 30, 30, 1, True), (2, 80, 30, 1, True), (3, 930, 30, 1, False), (4, 4, 2, 1, True), (5, 0, 0, 0, False),
            (6, 50, 0, 0, False)]
    names = "doc_id", "n_words", "n_hit", "n_items", "contaminated"
    assert by_id(decontamination.contamination_report(docs, benchmark), *names) == want
    monkeypatch.setattr(decontamination, "PART_BYTES", 60)
    assert by_id(decontamination.contamination_report(docs, benchmark), *names) == want
    clean = {r["doc_id"]: r["text"] for r in decontamination.remove_passages(docs, benchmark).collect()}
    assert item not in clean[1] and clean[2].startswith(passage(21, 50)) and item.upper() not in clean[2]
    assert item in clean[3] and clean[5] is None and clean[6] == passage(23, 50)


def test_shards_are_even_and_slots_gapless(documents, odd):
    hot = documents([(i, "x" * (i % 50)) for i in range(4000)], source=F.lit("one"))
    found = kd_shards.shard_documents(hot, 7).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert kd_shards.shard_documents(odd, 3).count() == 10
    assert {r["shard"] for r in kd_shards.shard_documents(odd, target_bytes=1 << 40).collect()} == {0}


def test_site_lines_go_by_their_share(spark):
    pages = [(i, "a" if i < 40 else "b", f"menu of the site\nstory {i} is told here\n" + ("rare note" if i == 3 else ""))
             for i in range(42)] + [(99, "a", None), (100, None, "menu of the site")]
    docs = spark.createDataFrame(pages, "page_id long, host string, text string")
    found = {r["page_id"]: r["text"] for r in site_lines.drop_boilerplate(docs, F.col("host"), ratio=0.5).collect()}
    assert found[3] == "story 3 is told here\nrare note" and found[40].startswith("menu") and found[99] is None
    assert found[100] == "menu of the site" and len(found) == 44


def test_site_lines_go_from_short_pages_and_copies_keep_their_content(spark):
    menu = "home and news and weather\nall rights are reserved\n"
    pages = ([(i, "a", f"{menu}story {i} is told here at length") for i in range(40)] + [(40, "a", menu + "short"), (41, "a", menu)]
             + [(i, "a", menu + "a page with many copies") for i in range(50, 90)])
    docs = spark.createDataFrame(pages, "page_id long, host string, text string")
    found = {r["page_id"]: r["text"] for r in site_lines.drop_boilerplate(docs, F.col("host")).collect()}
    assert found[3] == "story 3 is told here at length" and found[40] == "short" and found[41] == ""
    assert {found[i] for i in range(50, 90)} == {"a page with many copies"} and len(found) == len(pages)


def test_page_text(spark):
    html = ("<html><script>var t='</p>';</script><nav><a href='/x'>Home</a></nav><!-- ad --><p>Fish &amp; <b>chips</b></p>"
            "<p>&lt;tag&gt;</p></html>")
    page = spark.createDataFrame([(1, "HTTPS://u@News.Example.org:80/a?b", html), (2, None, None)], "page_id long, url string, html string")
    assert by_id(site_lines.clean_pages(page), "page_id", "host", "text", "n_dropped") == [
        (1, "news.example.org", "Home\nFish & chips\n<tag>", 0), (2, "", None, 0)]


def test_page_text_of_long_runs(spark):
    n = 100_000
    pages = {"tags": "one" + "<td> </td>\n" * n + "two", "open": "1 < 2" + "<b" * n, "comments": "three<!-- " + "<!--<script>" * n, "blank": "one" + " " * n + "two<p>", "bare": "<" * n,
             "entities": "It&#8217;s&nbsp;&hellip;<br>&#x41;&amp;lt;"}
    frame = spark.createDataFrame([(i, None, page) for i, page in enumerate(pages.values())], "page_id long, url string, html string")
    found = dict(zip(pages, (r["text"] for r in site_lines.clean_pages(frame).orderBy("page_id").collect())))
    assert found == {"tags": "one\ntwo", "open": "1 < 2", "comments": "three", "blank": "one" + " " * n + "two", "bare": "<" * n, "entities": "It’s …\nA&lt;"}
    assert site_lines.clean_pages(frame.limit(0)).collect() == []


def test_conversations_read_back(spark):
    # Made-up turns, some of which look like the template.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "\\### x: </turn>"), (1, 2, "assistant", None), (2, 0, None, "a"),
             (None, 1, "assistant", "b"), (2, 0, None, "a")]
    found = chat_format.read_back(chat_format.format_turns(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(0))))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert by_id(found, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256") == sorted([
        (1, 3, digest("user\nhi\nassistant\n\\### x: </turn>\nassistant\n\n"), 15, digest("\\### x: </turn>")),
        (2, 2, digest("\na\n\na\n"), 0, digest("")), (None, 1, digest("assistant\nb\n"), 1, digest("b"))], key=repr)


def test_measures_of_odd_rows(odd, spark):
    report = {r["doc_id"]: r for r in quality_rules.quality_report(odd).collect()}
    assert report[1]["n_words"] == report[8]["n_words"] == 0 and not report[1]["kept"] and report[5]["n_words"] == 20_000
    counts = by_id(token_counts.token_counts(odd, token_counts.read_model()), "doc_id", "n_bytes", "n_tokens")
    assert len(counts) == 10 and (1, 0, 0) in counts and (2, 0, 0) in counts
    tokens = by_id(byte_bpe.token_digest(odd, byte_bpe.read_vocabulary()), "doc_id", "decoded_sha256")
    assert (1, hashlib.sha256(b"").hexdigest()) in tokens and (7, hashlib.sha256("é ".encode() * 500).hexdigest()) in tokens
    scores = byte_cnn.quality_scores(odd, spark.createDataFrame([(3, 1), (3, 1), (9, None)], "doc_id long, quality int"))
    assert len({r["score"] for r in scores.collect()}) == 1
