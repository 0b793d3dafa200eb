"""Corpus operators against brute-force versions, round trips and small hand-made rows.

All texts, pages and addresses here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from plumbline.llm import (components, jaccard, licenses, line_chunks, pieces, quality, token_files,
                           url_rules, warc)

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "word"), (None, "no key at all"), (7, "x" * 5000), (7, "x" * 5000)]


def words(n, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# ---------------------------------------------------------------- similarity join
def test_similar_texts_equal_brute_force(docs):
    rnd, rows = random.Random(5), []
    for group in range(12):
        base = words(60, group)
        for copy in range(rnd.randrange(1, 7)):
            text = list(base)
            for _ in range(rnd.randrange(0, 4)):
                text[rnd.randrange(60)] = "changed"
            rows.append((len(rows), " ".join(text)))
    sets = {i: set(zip(*[t.split()[k:] for k in range(5)])) for i, t in rows}
    near = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}

    def reach(i):
        found, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - found
            found |= new
            todo += new
        return min(found)

    for blocks in (2000, 3):  # groups within one block, and cut into several
        got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jaccard.similar_texts(docs(*rows), block_texts=blocks).collect()}
        assert got == {i: (reach(i), len(near[i])) for i in sets}


def test_links_count_once_beside_an_empty_block(docs):
    rows = [(2 * g + k, " ".join([*words(60, g), f"end{k}"])) for g in range(12) for k in range(2)]
    assert {r["n_links"] for r in jaccard.similar_texts(docs(*rows), block_texts=1).collect()} == {1}


def test_similar_texts_of_odd_rows(docs):
    rows = sorted((r["doc_id"] or 0, r["class_id"], r["n_links"]) for r in jaccard.similar_texts(docs(*ODD)).collect())
    assert rows == [(0, None, 0), (1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 1), (5, 4, 1), (7, 7, 1), (7, 7, 1)]
    assert jaccard.similar_texts(docs()).collect() == []


def test_band_shape_reaches_the_recall():
    bands, rows = jaccard.band_shape(0.8, 0.99, 200)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.99 and bands * rows <= 200


def test_components_of_a_long_chain(spark):
    nodes = random.Random(2).sample(range(10**9), 60)
    edges = spark.createDataFrame([*zip(nodes[:40], nodes[1:40]), *zip(nodes[40:], nodes[41:])], "a long, b long")
    found = {r["node"]: r["component"] for r in components.components(edges).collect()}
    assert len(found) == 60 and len({found[n] for n in nodes[:40]}) == 1 and len(set(found.values())) == 2


# ---------------------------------------------------------------- licences
def test_license_phrases_equal_brute_force(docs):
    rnd = random.Random(3)
    parts = "under the mit license mit apache license version 2 cc by nc by the ,".split()
    rows = [(i, " ".join(rnd.choice(parts) for _ in range(200)).upper()) for i in range(40)]
    phrases = [(t.label, t.text.split()) for t in licenses.PHRASES]
    for r in licenses.scan(docs(*rows)).collect():
        text = re.findall("[a-z0-9]+", rows[r["doc_id"]][1].lower())
        places = [(i, label) for label, p in phrases for i in range(len(text)) if text[i:i + len(p)] == p]
        assert (r["n_words"], r["n_base"]) == (len(text), len(places))
        assert (r["first_word"], r["last_word"]) == (min(places, default=[None])[0], max(places, default=[None])[0])
        assert r["base_labels"] == ",".join(sorted({x for _, x in places}))


def test_edited_license_notice_is_found(docs):
    notice = next(t.text for t in licenses.NOTICES if t.label == "bsd").replace("copyright notice", "big copyright notice")
    row, other, *odd = sorted(licenses.scan(docs((1, f"a b c {notice} d"), (2, "redistribution and use of words"), (3, None))).collect())
    assert row["labels"] == "bsd" and row["base_labels"] == "" and 0.9 < row["score"] <= 1 and row["places"][0]["first_word"] == 3
    assert (other["labels"], other["score"]) == ("", 0.0) and odd[0]["n_words"] == 0


# ---------------------------------------------------------------- web archives
def test_archives_give_back_every_payload(spark, tmp_path):
    htmls = ["a", "é" * 5000, None, "", "a", "WARC/1.1\r\n\r\n\r\n\r\n", "a"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://x/{i}\n", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    files = warc.write_archives(warc.chunk_table(pages, chunk_bytes=999), f"file://{tmp_path}", file_bytes=200)
    chunks = warc.read_archives(files, chunk_bytes=700).orderBy("record_id", "chunk_no").collect()
    payloads, ends = {}, {}
    for c in chunks:
        payloads[c["record_id"]] = payloads.get(c["record_id"], b"") + bytes(c["payload"] or b"")
        assert len(c["payload"] or b"") <= 700
        if c["last"]:
            ends[c["record_id"]] = c
    last = {(h or ""): i for i, h in enumerate(htmls)}
    for i, h in enumerate(htmls):
        body, end = (h or "").encode(), ends[i]
        first = last[h or ""]
        assert (end["payload_bytes"], end["payload_digest"]) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (end["record_type"], end["refers_to"]) == (("response", None) if first == i else ("revisit", first))
        assert payloads[i] == (body if first == i else b"")
    assert len(ends) == len(htmls)


# ---------------------------------------------------------------- line chunks
def test_chunks_join_to_the_text_again(docs):
    rnd = random.Random(4)
    rows = [(i, "\n".join(" ".join(words(rnd.choice([0, 1, 5, 60]), rnd.random())) for _ in range(rnd.randrange(30)))) for i in range(30)]
    from pyspark.sql import functions as F

    cut = docs(*rows).select("text", line_chunks.chunks(F.col("text")).alias("c")).collect()
    assert all("\n".join(x["body"] for x in r["c"]) == r["text"] for r in cut)
    assert all(sum(x["n_lines"] for x in r["c"]) == r["text"].count("\n") + 1 for r in cut)


def test_repeated_passage_stays_once(docs):
    passage = " ".join(words(60, 1))
    own = {i: " ".join(words(20, 100 + i)) for i in range(6)}
    rows = [(i, f"{own[i]}\n{passage}\nend {i}") for i in own] + [(8, None), (9, "")]
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_chunks.remove_repeated_chunks(docs(*rows)).collect()}
    assert found[0] == (rows[0][1], 0) and found[8] == (None, 0) and found[9] == ("", 0)
    assert all(found[i] == (f"{own[i]}\nend {i}", 1) for i in range(1, 6))


def test_inserted_line_moves_no_later_chunk(docs):
    lines = [" ".join(words(8, i)) for i in range(60)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["something new", *lines]))]
    second = {r["doc_id"]: r for r in line_chunks.remove_repeated_chunks(docs(*rows)).collect()}[2]
    assert second["removed_lines"] > 30 and second["text"].startswith("something new")


def test_frequent_chunk_stays_once(docs, monkeypatch):
    monkeypatch.setattr(line_chunks, "PART_ROWS", 3)
    shared = " ".join(words(50, 1))
    found = line_chunks.remove_repeated_chunks(docs(*[(i, f"{shared}\nown {i}") for i in range(20)])).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {0: f"{shared}\nown 0"} | {i: f"own {i}" for i in range(1, 20)}


@pytest.mark.parametrize("n", [2, 3, 4, 6])
def test_short_lines_repeated_together_go(docs, n):
    rows, own = [], {}
    for group in range(12):
        passage = [" ".join(words(44 // n, f"{n} {group} {i}")) for i in range(n)]
        for i in (2 * group, 2 * group + 1):
            own[i] = [" ".join(words(9, f"own {i} {k}")) for k in range(4)]
            rows.append((i, "\n".join([*own[i][:2], *passage, *own[i][2:]])))
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_chunks.remove_repeated_chunks(docs(*rows)).collect()}
    assert found == {i: ("\n".join(own[i]), n) if i % 2 else (text, 0) for i, text in rows}


def test_copies_go_whole_and_single_short_lines_stay(docs):
    text = "\n\n".join(" ".join(words(n, n)) for n in (5, 6, 50, 7, 8, 9))
    rows = [(1, text), (2, text), (3, text.replace("\n\n", " \n")), (4, f"new\n\n{' '.join(words(6, 6))}\n\nother")]
    found = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(docs(*rows)).collect()}
    assert found == {1: text, 2: "", 3: "", 4: rows[3][1]}


def plain_removal(rows, least):
    """{doc_id: text} without the runs of lines, `least` words long, that stand together in an earlier document."""
    left, texts = {}, {i: text.split("\n") for i, text in sorted(rows)}
    for i, own in texts.items():
        gone = set()
        for other in (lines for j, lines in texts.items() if j < i):
            for shift in range(-len(own), len(other)):
                run = []
                for at in range(len(own) + 1):
                    if at < len(own) and 0 <= at + shift < len(other) and own[at] == other[at + shift]:
                        run.append(at)
                    else:
                        gone |= set(run) if sum(len(own[k].split()) for k in run) >= least else set()
                        run = []
        left[i] = "\n".join(line for at, line in enumerate(own) if at not in gone)
    return left


def test_removed_lines_equal_brute_force(docs):
    rnd = random.Random(9)
    passages = [[" ".join(words(rnd.choice([1, 4, 9, 15, 45]), f"{p} {k}")) for k in range(rnd.randrange(1, 9))] for p in range(12)]
    rows = []
    for i in range(40):
        lines = []
        for part in range(rnd.randrange(1, 6)):
            lines += rnd.choice(passages) if rnd.random() < 0.6 else [" ".join(words(9, f"own {i} {part} {k}")) for k in range(3)]
        rows.append((i, "\n".join(lines)))
    found = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(docs(*rows)).collect()}
    assert found == plain_removal(rows, line_chunks.LEAST_WORDS)


def test_code_greetings_and_refrains_stay(docs):
    refrain = "\n".join(" ".join(words(15, k)) for k in range(4))
    rows = [(1, "def first(x):\n    if x is None:\n        return 0\n    x += 1\n    return x\n\nKind regards,\nBob"),
            (2, "def second(x):\n    if x is None:\n        return 0\n    x += 1\n    return x * 2\n\nKind regards,\nBob"),
            (3, f"{refrain}\nverse one\n{refrain}\nverse two\n{refrain}")]
    once = line_chunks.remove_repeated_chunks(docs(*rows))
    again = line_chunks.remove_repeated_chunks(once.withColumnRenamed("variant", "_rest")).collect()
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in again} == {i: (text, 0) for i, text in rows}


def test_very_long_texts_lose_what_they_share(docs):
    shared = "\n".join(" ".join(words(8, k)) for k in range(20_000))
    found = line_chunks.remove_repeated_chunks(docs((1, shared), (2, f"new\n{shared}\nend"), (3, "same\n" * 50_000), (4, "x" * 2_000_000)))
    assert {r["doc_id"]: len(r["text"]) for r in found.collect()} == {1: len(shared), 2: len("new\nend"), 3: 250_000, 4: 2_000_000}


# ---------------------------------------------------------------- URL rules
@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("http://A.Example.ORG/en/15?x", "a.example.org", "/en/15", "example.org/en/1", "block"),
    ("https://example.org/es/", "example.org", "/es/", "example.org/es/", "block"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("https://x.com/fr/1", "x.com", "/fr/1", "com/fr/", "allow"), ("https://x.com/de/1#/fr/", "x.com", "/de/1", "com/de/", "block"),
    ("https://x.com/DE/1", "x.com", "/DE/1", None, "allow"), ("https://best-casino.net/a", "best-casino.net", "/a", None, "block"),
    ("https://x.org", "x.org", "", None, "allow"), ("no address", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("https://x.orgy/", "x.orgy", "/", None, "allow")])
def test_url_verdict(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url), (2, url)], "page_id long, url string")
    found = url_rules.judge_pages(pages).collect()
    assert [tuple(r)[1:5] for r in found] == [(host, path, rule, verdict)] * 2


def test_a_hundred_thousand_rules_equal_brute_force(spark):
    rnd, names = random.Random(15), [f"s{i}.example" for i in range(400)]
    rules = {f"{rnd.choice(names)}/{rnd.choice('abc')}/{rnd.randrange(10_000)}": rnd.choice(["allow", "block"]) for _ in range(100_000)}
    rules |= {f"{name}/": "block" for name in names[:100]} | {"example/b/": "allow"}
    urls = [f"http://{rnd.choice(['', 'www.'])}{rnd.choice(names)}/{rnd.choice('abc')}/{rnd.randrange(10_000)}x" for _ in range(3000)]
    urls += [None, "", "http://", "x" * 100_000]
    table = url_rules.rule_table(spark, (url_rules.prefix_rule(v, r) for r, v in rules.items()))
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = url_rules.judge_pages(pages, table.union(table.limit(9))).collect()
    assert len(found) == len(urls)
    for r in found:
        host, path = r["host"].split("."), r["path"]
        fits = [f"{'.'.join(host[k:])}{path[:n]}" for k in range(len(host)) for n in range(1, len(path) + 1)]
        best = max((f for f in fits if f in rules), key=len, default=None)
        assert (r["rule"], r["verdict"]) == (best, rules.get(best, "allow")), r
    assert url_rules.judge_pages(pages.limit(0)).collect() == []
    assert {r["verdict"] for r in url_rules.judge_pages(pages, table.limit(0)).collect()} == {"allow"}


# ---------------------------------------------------------------- quality rules
def plain_counts(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_equal_brute_force(spark, docs):
    rnd = random.Random(6)
    texts = ["".join(rnd.choice(["a", "b é", " ", "\n", "\n\n", "#", "🎉\x0b", "<c> ", " a b"]) for _ in range(rnd.randrange(400))) for _ in range(60)]
    labels = spark.createDataFrame([(0, 1), (0, 1), (None, 0), (3, None)], "doc_id long, quality int")
    rows = quality.judge(docs(*enumerate(texts), (99, None)), labels).collect()
    for r in rows:
        text = texts[r["doc_id"]] if r["doc_id"] < 99 else ""
        counts = plain_counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0]) == (not r["kept"])


def test_cutoffs_need_enough_labels(spark, docs):
    good, bad = " ".join(words(30, 1)), " ".join(w + " |" for w in words(30, 2))
    def judged(n):
        labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(n)], "doc_id long, quality int")
        table = docs(*((i, f"{good if i % 4 else bad} {i}") for i in range(n)))
        return {r["doc_id"]: r["kept"] for r in quality.judge(table, labels).collect()}
    assert all(judged(40).values())
    assert judged(800) == {i: i % 4 > 0 for i in range(800)}


def test_binomial_tail_is_exact():
    from math import comb

    for n, k, p in ((50, 1, 0.1), (300, 5, 0.05), (20, 0, 0.3)):
        assert quality.binomial_tail(k, n, p) == pytest.approx(sum(comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)))


# ---------------------------------------------------------------- token files
def test_token_codes_round_trip():
    rnd = np.random.default_rng(2)
    for ids in (np.zeros(0, "<u4"), rnd.integers(0, 300_000, 400_003).astype("<u4"), np.full(5, 7, "<u4")):
        ranks, control, data = token_files.pack(ids)
        assert (token_files.unpack(ranks, np.frombuffer(control, "u1"), np.frombuffer(data, "u1"), len(ids)) == ids).all()


def test_token_files_hold_the_library_ids(docs):
    from tokenizers import Tokenizer

    rows = [(5, "Hello, world. İ. it's\x1cso <|endoftext|>"), (3, None), (4, "ΑΣ. a b"), (9, " ".join(words(300, 1))), (-2, "É. x, <|ENDOFTEXT|>")]
    model, start = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), 0
    found = {r["doc_id"]: r for r in token_files.token_round_trip(docs(*rows), tokenizer("word_bpe_49k.json")).collect()}
    for i, text in sorted(rows):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


# ---------------------------------------------------------------- subword pieces
def test_pieces_equal_the_library(docs):
    import sentencepiece

    rnd = random.Random(7)
    texts = ["".join(rnd.choice("abcdeinorst  THE\n.,!%'0123é世🎉=_()") for _ in range(rnd.randrange(80))) for _ in range(400)]
    texts += ["", " ", "   x", "a" * 300, " " * 40 + "y", "<s> </s> <0x0A>", "\n\n a", "----" * 9, "lower newest widest tokenization"]
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    rows = pieces.encode_and_decode(docs(*enumerate(texts), (9999, None)), tokenizer("piece_bpe_32k.model")).collect()
    for r in rows:
        text = texts[r["doc_id"]] if r["doc_id"] < 9999 else ""
        assert (r["ids"], r["decoded"], r["n_pieces"]) == (model.encode(text), text, len(r["ids"]))


def test_odd_rows_keep_their_place(spark, docs):
    table = docs(*ODD)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (quality.judge(table, labels), licenses.scan(table), line_chunks.remove_repeated_chunks(table),
                  pieces.encode_and_decode(table, tokenizer("piece_bpe_32k.model")),
                  token_files.token_round_trip(table, tokenizer("word_bpe_49k.json"))):
        assert sorted(r["doc_id"] or 0 for r in found.select("doc_id").collect()) == [0, 1, 2, 3, 4, 5, 7, 7]
    empty = docs()
    for found in (quality.judge(empty, labels), licenses.scan(empty), line_chunks.remove_repeated_chunks(empty),
                  pieces.encode_and_decode(empty, tokenizer("piece_bpe_32k.model")),
                  token_files.token_round_trip(empty, tokenizer("word_bpe_49k.json"))):
        assert found.collect() == []


def test_pipeline_keeps_clean_documents(spark, docs, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    item = " ".join(words(25, 1))
    near = words(80, 2)
    rows = [(1, " ".join(words(40, 3))), (2, " ".join(near)), (3, " ".join([*near[:79], "end"])), (4, f"{' '.join(words(30, 4))} {item}"),
            (5, "too short"), (6, None), (None, " ".join(words(40, 5)))]
    docs(*rows).drop("variant").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r["decoded"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {1: rows[0][1], 2: rows[1][1], None: rows[6][1]}


def test_copies_of_documents_with_many_lines_leave_no_scraps(spark, docs, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    texts = ["\n".join(" ".join(words(n, f"{k} {n}")) for n in (5, 6, 50, 7, 8, 9)) for k in range(8)]
    rows = [(3 * k + i, text) for k, text in enumerate(texts) for i in range(3)]
    left = corpus_pipeline.drop_repeated_lines(spark, docs(*rows), str(tmp_path)).collect()
    assert {r["doc_id"]: r["text"] for r in left} == {3 * k: text for k, text in enumerate(texts)}


def test_a_rejected_row_takes_no_other_text_along(spark, docs, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    item = " ".join(words(25, 1))
    good = [" ".join(words(40, i)) for i in range(10, 15)]
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = docs((None, good[0]), (None, good[1]), (None, "too short"), (None, f"{good[2]} {item}"),
                (4, good[3]), (4, "short too"), (5, good[4]), (None, good[4] + " end"))
    for stage in (corpus_pipeline.keep_good_documents, corpus_pipeline.keep_one_of_similar, corpus_pipeline.drop_benchmark_leaks):
        rows = stage(spark, rows, str(tmp_path))
    assert sorted(r["text"] for r in rows.collect()) == sorted([good[0], good[1], good[3], good[4]])
