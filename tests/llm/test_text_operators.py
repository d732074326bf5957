"""Text operators on small invented rows: odd input, brute force, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quadrat.llm import (decontaminate, graph, html_text, language, licenses, packing, quality, simhash, token_files,
                         toxicity, url_filter)
from quadrat.llm.token_ids import TokenIds
from quadrat.session import run_folder

BYTES, WORDS = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score double, print long, part int, "
          "n_words string, digest string, _kept long")


def prose(seed: int, words: int, syllables: str = "ka lo mi ne ru ta so ve") -> str:
    """Invented prose."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables.split(), k=draw.randint(1, 4))) for _ in range(words))


#: Where many systems keep whole licence texts.
SYSTEM_LICENSES = "/usr/share/common-licenses"

#: Nulls in each column, empty, blank and very long texts, repeated rows, marks of other scripts.
ODD = [(1, None, "en", "a"), (2, "", "en", None), (None, prose(1, 40), None, None), (3, " \n\t\x0b  ", None, "b"), (4, prose(1, 40), "en", "a"),
       (4, prose(1, 40), "en", "a"), (5, prose(2, 60_000), "fr", "a"), (6, "word " * 30, "de", "a"), (7, "été ́ 漢字 ½ <|endoftext|>  x", "fr", "b"),
       (8, prose(3, 50) + "\n" + prose(3, 50), "en", "a"), (None, None, None, None), (9, "a\0b c\n", "en", "b")]


def table(spark, rows, schema=SCHEMA):
    """Documents with columns whose names clash with those that the operators use."""
    names = schema.count(",") + 1
    return spark.createDataFrame([(*row, *[None] * (names - len(row))) for row in rows], schema)


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    return table(spark, ODD if request.param == "odd" else [])



@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_token_ids_equal_whole_encoding(path):
    encoder = TokenIds(path)
    texts = [t for _, t, *_ in ODD] + ["it's, he'll... (so)", " a", "a ", "a\n b", "x \ny", "A. B, C", "é, e ́.", "a_, b"]
    for _ in range(2):  # once with an empty memory, once from memory
        assert encoder.encode(texts) == [encoder.whole(t or "") for t in texts]


def test_new_words_of_known_letters_are_encoded_by_the_model_alone():
    encoder, whole = TokenIds(WORDS), TokenIds(WORDS).whole("x Étéà, àét")
    encoder.encode(["x É, é t à"])
    encoder._tokenizer = None
    assert encoder.encode(["x Étéà, àét"]) == [whole]


def test_packing_places_every_id_once(docs):
    pieces = packing.pack(docs, BYTES, capacity=64).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id, p.doc_tokens].append((p.start, p.ids))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 64
    encoder, want = TokenIds(BYTES), defaultdict(int)
    for row in docs.collect():
        want[row.doc_id, encoder.whole(row.text or "") + b"\1\0\0\0"] += 1
    total = sum(len(ids) * n for (_, ids), n in want.items())
    assert sum(len(p.ids) for p in pieces) == total
    for (doc_id, ids), n in want.items():
        if n == 1 and doc_id is not None:
            assert b"".join(x for _, x in sorted(documents[doc_id, len(ids) // 4])) == ids
    if total:
        assert total / 4 / (64 * len(sequences)) > 0.9


def test_cut_lengths_sum_to_the_remainder():
    for tokens in range(2048):
        lengths = packing.cut_lengths(tokens, 2048)
        assert sum(lengths) == tokens and all(lengths)


def test_compressed_values_round_trip():
    draw = np.random.default_rng(0)
    for count in (0, 1, 3, 4, 5, 1000):
        values = (draw.integers(0, 2**32, count) >> draw.integers(0, 32, count)).astype(np.uint32)
        control, data = token_files.compress(values)
        assert len(control) == -(-count // 4) and (token_files.decompress(control, data, count) == values).all()


def test_token_files_round_trip_in_order(spark, docs):
    folder = run_folder(spark, "corpus")
    token_files.write_corpus(docs, WORDS, folder)
    found = sorted(token_files.read_corpus(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted([r.doc_id for r in docs.collect()], key=lambda d: -1 if d is None else d)
    encoder, run = TokenIds(WORDS), 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in found:
        assert r.start == run and len(r.ids) == 4 * r.n_tokens
        run += r.n_tokens
        if r.doc_id is not None:
            assert r.ids == encoder.whole(texts[r.doc_id] or "") + b"\2\0\0\0"


def test_fingerprint_follows_its_definition(spark):
    # Bit by bit, over Spark's own XXH64.
    text = "One two THREE four\ttwo three four two three four É"
    words = "one two three four two three four two three four É".split()
    grams = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)]
    hashes = [r.h % 2**64 for r in spark.createDataFrame([(g,) for g in grams], "g string").select(F.xxhash64("g").alias("h")).collect()]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % 2**64 == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def brute_components(nodes, near):
    root = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if near(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return root


@pytest.mark.parametrize("tile", [4096, 8])
def test_near_links_connect_what_brute_force_connects(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(40)} | {0, 3, 2**64 - 1}
    for value in list(values):
        for _ in range(6):  # chains of near values
            value ^= 1 << draw.randrange(64)
            value ^= 1 << draw.randrange(64)
            values.add(value)
    signed = sorted(v - 2**64 * (v >> 63) for v in values)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "print long"))
    found = {r.node: r.root for r in graph.components(links).collect()}
    want = brute_components(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)
    assert {v: found.get(v, v) for v in signed} == want


def test_near_duplicates_of_odd_rows(docs):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    groups = {r.doc_id: r for r in found if r.doc_id is not None}
    if groups:
        assert {groups[k].component_id for k in (1, 2, 3)} == {1} and groups[1].fingerprint == "0" * 16
        assert groups[4].component_id == 4 and groups[5].component_id == 5
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({r.component_id for r in found} - {None})


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(100, k) for k in range(101, 160)] + [(7, 7), (3, 2)]
    found = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 61)} | {k: 100 for k in range(100, 160)}


def test_quality_metrics_by_hand():
    text = "a b c d e a b c d e f\n# $x\n \n# $x\na a"
    # 17 words; "a b c d e" stands there twice, "# $x" as a line too; the last word equals its neighbour.
    assert quality.text_metrics(text) == (17, 19, 4, 1, 10, 1)
    assert quality.text_metrics(None) == quality.text_metrics(" \x0b") == (0, 0, 0, 0, 0, 0)
    assert quality.text_metrics("x y é")[:2] == (2, 4)


def test_quality_limits_adapt_to_their_group(spark):
    # Made-up code snippets of one source hold many symbols; elsewhere the same texts are junk.
    code = [(k, " ".join(f"$w{k}x{j}" for j in range(30)), "en", "code") for k in range(300)]
    plain = [(1000 + k, prose(k, 30), "en", "prose") for k in range(300)]
    junk = [(5000, " ".join(f"$v{j}" for j in range(30)), "en", "prose"), (5001, "ab " * 12, "en", "prose")]
    kept = {r.doc_id for r in quality.keep_good(table(spark, code + plain + junk)).collect()}
    assert kept == {r[0] for r in code + plain}


def test_quality_limits_differ_by_group_and_size_without_a_jump(spark):
    # Made-up sources that hold 0 to 5, 4 to 11, or 8 to 15 symbols in 20 words, the last in few texts.
    def texts(source: str, count: int, low: int, wide: int) -> list[tuple]:
        return [(k, " ".join(["#"] * (low + k % wide) + prose(k, 20 - low - k % wide).split()), "en", source) for k in range(count)]

    rows = texts("plain", 400, 0, 6) + texts("marked", 400, 4, 8) + texts("few", 12, 8, 8)
    found = {r.source: r.max_symbols for r in quality.limits(quality.measure(table(spark, rows))).collect()}
    own = {r.source: r.max_symbols for r in quality.limits(quality.measure(table(spark, texts("few", 400, 8, 8)))).collect()}
    assert 0.6 < found["plain"] < 1.2 and found["marked"] > found["plain"] + 0.3
    assert found["few"] != own["few"]


def test_quality_of_odd_rows(docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert not {1, 2, 3, 6} & set(ids) and (not docs.count() or ids.count(4) == 2)
    measured = quality.measure(docs)
    judged = quality.judge(measured, quality.limits(measured))
    assert judged.count() == docs.count() and judged.where("kept IS NULL OR base_failed IS NULL").isEmpty()


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults: one whole word, and one stem with many endings.
    def text(k: int, toxic: bool) -> str:
        words = prose(k, 60).split()
        if toxic:
            words[k % 50] = "zblorg" if k % 2 else "quibf" + prose(k + 7, 1)
        return " ".join(words)

    rows = [(k, text(k, k % 5 == 0)) for k in range(1200)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0), "x") for k in range(1200)] + [(None, 1, ""), (3, None, "")], "doc_id long, toxic int, text string")
    docs = table(spark, rows)
    grammar = toxicity.train(docs, labels, F.col("doc_id") % 3 != 0)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, grammar).collect()}
    assert all((scores[k] >= 0.5) == (k % 5 == 0) for k in range(0, 1200, 3))


def test_clause_patterns_are_told_apart():
    grammar = toxicity.Grammar(frozenset({"zblorg"}), np.ones(5), 0.0)
    found = {text: toxicity.PATTERNS[int(grammar.features(text).argmax())]
             for text in ("you are a zblorg", "that is not a zblorg", 'they said "zblorg"', "what a zblorg", "I will hurt you")}
    assert list(found.values()) == ["aimed", "negated", "reported", "plain", "threat"]
    assert not grammar.features("you. A day").any() and grammar.features("not now. zblorg").argmax() == toxicity.PATTERNS.index("plain")


def test_threats_count_in_each_language():
    # Made-up threats; the labelled texts hold a made-up insult and no threat.
    grammar = toxicity.fit([(prose(k, 40) + " zblorg" * (k % 4 == 0), int(k % 4 == 0)) for k in range(200)])
    for text in ("I will kill you", "We're going to hurt them", "Ich werde dich töten", "ich töte dich", "Ich bringe dich um!", "Je vais te tuer", "je te tue", "je te tuerai",
                 "Te voy a matar", "te mataré", "voy a matarte"):
        assert grammar.score(f"{prose(1, 30)}. {text}. {prose(2, 30)}") >= 0.5, text
    for text in ("I won't hurt you", "Ich werde dich nicht töten", "ich töte dich nicht", "Ich schlage dir etwas vor", "je ne vais pas te tuer", "no te voy a matar",
                 "I think you should kill the process", "Smoking can kill you"):
        assert grammar.score(text) < 0.5, text


def test_toxicity_of_odd_rows(spark, docs):
    grammar = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    scored = toxicity.score(docs, grammar)
    assert scored.count() == docs.count() and scored.where("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty()


def test_suffix_automaton_knows_exactly_the_substrings():
    text = "abcbcabbbcab"
    moves = language.suffix_automaton([ord(c) for c in text])

    def known(word: str) -> bool:
        state = 0
        for c in word:
            state = moves[state].get(ord(c))
            if state is None:
                return False
        return True

    words = {"".join("abc"[n // 3**k % 3] for k in range(size)) for size in range(1, 6) for n in range(3**size)}
    assert all(known(w) == (w in text) for w in words)


def test_phrases_are_longest_matches():
    model = language.fit({"x": ["kalomi nerukalo"], "y": ["zzz"]})
    for text in ("kalo neruka miz", "lomilomi", "zz k"):
        known, want, rest = " kalomi nerukalo ", 1, text
        while rest:
            size = next((n for n in range(len(rest), 0, -1) if rest[:n] in known), 1)
            rest = rest[size:]
            want += bool(rest)
        # A phrase that ends with the text isn't counted apart from the one before an unknown letter.
        assert abs(int(model.phrases([text])[0, 0]) - want) <= text.count("z")


def test_language_on_held_out_texts(spark):
    sounds = {"a": "ka lo mi ne", "b": "ka lu mo ni", "c": "щи да ве ро"}
    rows = [(k, prose(k, 30, sounds["abc"[k % 3]]), "abc"[k % 3]) for k in range(300)]
    docs = table(spark, rows)
    found = language.identify(docs, language.train(docs, F.col("doc_id") % 4 != 2))
    assert all(r.lang_pred == "abc"[r.doc_id % 3] and 0 <= r.score <= 1 for r in found.collect())


def test_language_of_odd_rows(docs):
    found = language.identify(docs, language.train(docs, F.lit(True))).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in found if r.doc_id in (1, 2, 3)} <= {"und"}


def test_decontamination_catches_reordered_passages(spark):
    item, other = prose(11, 40), prose(12, 40)
    words = item.split()
    rows = [(1, prose(1, 200) + " " + item.upper().replace(" ", ", ") + "! " + prose(2, 100)), (2, " ".join([*words[20:], "and", "so", *words[:20]])),
            (3, prose(3, 300)), (4, " ".join(words[:15])), (5, " ".join(words[::-1])), (6, item + " " + item), (7, None), (8, ""), (None, item), (6, item + " " + item)]
    benchmark = spark.createDataFrame([(1, item, 0), (2, other, 0), (3, None, 0), (4, "too short", 0), (None, prose(13, 9), 0), (1, item, 0)], "item_id long, text string, coverage long")
    found = [(r.doc_id, r.item_id, r.tiles) for r in decontaminate.leaks(table(spark, rows), benchmark).collect()]
    assert sorted(found, key=str) == sorted([(1, 1, 1), (2, 1, 2), (6, 1, 1), (6, 1, 1), (None, 1, 1)], key=str)
    kept = decontaminate.keep_clean(table(spark, rows), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 7, 8]


def test_short_items_and_scripts_without_spaces_are_found(spark):
    # Made-up items: three words, a Chinese and a Thai sentence without spaces.
    chinese, thai = "水在一百度时会沸腾吗", "น้ำเดือดที่กี่องศา"
    benchmark = spark.createDataFrame([(1, "Why oceans boil?"), (2, chinese), (3, thai), (4, "?!")], "item_id long, text string")
    rows = [(1, "Nobody knows why, oceans boil. " + prose(1, 30)), (2, "他问：" + chinese + "？然后走了。"), (3, "ถาม" + thai), (4, "why boil oceans"), (5, chinese[::-1]), (6, "Why oceans"), (7, "")]
    docs = table(spark, rows)
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in decontaminate.leaks(docs, benchmark).collect()) == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)]
    assert sorted(r.doc_id for r in decontaminate.keep_clean(docs, benchmark).collect()) == [4, 5, 6, 7]


def test_benchmark_blocks_find_the_same(spark, monkeypatch, docs):
    benchmark = spark.createDataFrame([(k, prose(k, 40)) for k in range(5)], "item_id long, text string")
    want = sorted(map(tuple, decontaminate.leaks(docs, benchmark).collect()), key=str)
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 50)
    assert sorted(map(tuple, decontaminate.leaks(docs, benchmark).collect()), key=str) == want
    assert bool(want) == bool(docs.count())
    assert decontaminate.leaks(docs, benchmark.limit(0)).isEmpty()


def test_tiles_are_greedy():
    item, text = np.array([1, 2, 3, 4, 5, 6, 7, 8]), np.array([3, 4, 5, 6, -1, 1, 2, 3, -1, 7, 8])
    assert decontaminate.tiles(item, text, 2) == [(2, 0, 4), (0, 5, 2), (6, 9, 2)]


def test_license_texts_and_notices(spark):
    mit = dict(licenses.TEXTS)["MIT"]
    rows = [(1, "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace("SUBLICENSE", "SUBLICENCE").replace(". ", " .\n")),
            (2, "Some text.\n  licensed under the apache licence, version 2.0\nMore."), (3, mit + " Not."), (4, None), (5, ""), (6, "***"), (7, "Released under the MIT License")]
    found = licenses.find_licenses(table(spark, rows), licenses.known_licenses(spark))
    assert {(r.doc_id, r.license_id, r.line) for r in found.collect()} == {(1, "MIT", 0), (2, "Apache-2.0", 2), (7, "MIT", 0)}


def test_entire_licenses_and_headers_of_several_lines(spark):
    clauses = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
               "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
               "and/or other materials provided with the distribution.",
               "Neither the name of Some Person nor the names of its contributors may be used to endorse or promote products derived from this software without specific "
               "prior written permission.")
    rest = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED "
            "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
            "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF "
            "USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
            "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
    allowed = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    bsd3 = "\n\n".join(["BSD 3-Clause License", "Copyright (c) 2020, Some Person", allowed, *(f"{k}. {c}" for k, c in enumerate(clauses, 1)), rest])
    bsd2 = "\n".join([allowed, *(f"* {c}" for c in clauses[:2]), rest])
    header = ("# Made by hand\n#\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with the License.\n"
              "# You may obtain a copy of the License at\n#\n#     http://www.apache.org/licenses/LICENSE-2.0\n#\nimport os\n")
    found = licenses.find_licenses(table(spark, [(1, bsd3), (2, bsd2), (3, header)]), licenses.known_licenses(spark))
    assert sorted((r.doc_id, r.license_id, r.line) for r in found.collect()) == [(1, "BSD-3-Clause", 0), (2, "BSD-2-Clause", 0), (3, "Apache-2.0", 3)]


def test_copyright_lines_without_a_year_do_not_count(spark):
    mit = dict(licenses.TEXTS)["MIT"]
    head, body = mit.split("\n\n", 1)
    rows = [(1, f"{head}\n\nCopyright (c) Some Company Inc.\n\n{body}"), (2, f"{head}\n\n© Some Person\n\n{body}"), (3, f"{head}\n\nCopyright notices matter.\n\n{body}")]
    assert {(r.doc_id, r.line) for r in licenses.find_licenses(table(spark, rows), licenses.known_licenses(spark)).collect()} == {(1, 0), (2, 0)}


@pytest.mark.skipif(not os.path.isdir(SYSTEM_LICENSES), reason="the system has no licence texts")
def test_known_digests_fit_the_canonical_form(spark):
    names = ["Apache-2.0", "CC0-1.0", "GPL-2", "GPL-3", "LGPL-2.1", "LGPL-3", "MPL-2.0"]
    rows = [(k, open(os.path.join(SYSTEM_LICENSES, name), encoding="utf-8").read()) for k, name in enumerate(names)]
    found = licenses.find_licenses(table(spark, rows), licenses.known_licenses(spark)).where("line = 0")
    assert {r.doc_id for r in found.collect()} == set(range(len(names)))


def test_licenses_in_odd_rows(spark, docs):
    assert licenses.find_licenses(docs, licenses.known_licenses(spark)).isEmpty()


URLS = ["http://a.example.net/en/1", "https://EXAMPLE.net/de/", "http://x.org/fr/2?q=/en/", "http://x.org", "http://forg/fr/", "http://example.com/de", "http://example.com/de/x/../", None, "",
        "example.net/en/", "http://example.net?x/en/", "ftp://net/", "http://a.example.net/" + "en/" * 3000, "http://a.example.net/en/1", "http://e.net/par", "http://e.net/parts/1"]


def test_url_rules_against_brute_force(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("e.net", "/part", "allow"), ("net", "/", "block")]
    pages = spark.createDataFrame([(k // 2, u, "x", "y") for k, u in enumerate(URLS)] + [(0, URLS[0], None, None), (None, URLS[1], "", "")], "page_id long, url string, rule string, digest string")
    want = []
    for row in pages.collect():
        rest = (row.url or "").partition("://")[2]
        host = rest.split("/")[0].split("?")[0].split("#")[0]
        path, host = rest[len(host) :].split("?")[0].split("#")[0], host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        want.append((row.page_id, row.url, host, path, *(max(fits)[1:] if fits else (None, "allow"))))
    found = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    empty = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in url_filter.judge_urls(pages, empty, "block").collect()} == {"block"}
    assert url_filter.judge_urls(pages.limit(0), empty).isEmpty()


def page(k: int, body: str) -> str:
    return (f"<!DOCTYPE html><html><head><title>T{k}</title><script>var a = '</p>';</script></head><body><header><p>Site {k}</p></header>"
            f"<nav><ul><li><a href='/'>Home</a></li><li><a href='/x'>X</a></li></ul></nav>{body}<footer>Foot {k}</footer></body></html>")


def test_main_text_of_templates(spark):
    # Two made-up templates, with adverts and comments in the main element of one.
    rows, want = [], {}
    for k in range(12):
        first, second = prose(k, 60), prose(k + 50, 80)
        rows.append((k, f"http://one.example/{k}", page(k, f'<div class="side-bar sidebar"><p>{prose(k, 20)}</p></div><div class="post-{k}" id="main"><h1>Head&amp;line {k}</h1><p>{first}'
                                                         f'<br><i>it</i>alic<div class="ad">Buy</div><p>{second}</p><div class="comments"><p>{prose(k, 90)}</p></div></div>')))
        want[k] = f"Head&line {k}\n\n{first} italic\n\n{second}"
        rows.append((100 + k, f"http://two.example/{k}", page(k, f"<article><header><h1>H</h1></header><p>{first}</p>\n<p> {second}  \n&nbsp;end</p></article>")))
        want[100 + k] = f"H\n\n{first}\n\n{second} end"
    odd = [(200, None, None), (201, "x", ""), (202, "http://one.example/", "<p>a < b<p"), (203, None, "plain"), (0, rows[0][1], rows[0][2])]
    pages = spark.createDataFrame([(*r, "t", "h") for r in rows + odd], "page_id long, url string, html string, text string, host string")
    found = html_text.extract(pages).collect()
    assert len(found) == len(rows) + len(odd)
    assert {r.page_id: r.text for r in found} == want | {200: "", 201: "", 202: "a < b", 203: "plain"}
    assert html_text.extract(pages.limit(0)).isEmpty()


def texts_of(spark, rows):
    pages = spark.createDataFrame([(k, f"http://one.example/{k}", html) for k, html in enumerate(rows)], "page_id long, url string, html string")
    return [r.text for r in html_text.extract(pages).orderBy("page_id").collect()]


def test_main_text_keeps_what_surrounds_an_inner_element(spark):
    # Made-up articles with title, lead and end outside the body, and another template with a small element of the same name.
    inner = [page(k, f'<article><h1>Title {k}</h1><p>Lead {k}</p><div class="body"><p>{prose(k, 90)}</p></div><p>End {k}</p></article>') for k in range(8)]
    other = [page(k, f'<div class="post"><header><h1>Title {k}</h1></header><div class="text"><p>{prose(k, 90)}</p></div></div><article><p>Short {k}</p></article>') for k in range(3)]
    assert texts_of(spark, inner + other) == [f"Title {k}\n\nLead {k}\n\n{prose(k, 90)}\n\nEnd {k}" for k in range(8)] + [
        f"Title {k}\n\n{prose(k, 90)}\n\nShort {k}" for k in range(3)]


def test_layout_classes_do_not_hide_the_text(spark):
    text = prose(1, 60)
    rows = [page(1, f"<p>{text}</p>").replace("<body>", '<body class="no-sidebar comments-open sidebar">'), page(2, f'<main class="has-sidebar"><p>{text}</p></main>'),
            page(3, f'<article class="overflow-hidden widget"><p>{text}</p></article>'), page(4, f'<div class="right-sidebar"><h1>H</h1><p>{text}</p></div>'),
            page(5, f'<article><p>Short</p></article><div class="comment-list"><p>{text}</p></div>'), page(6, f'<div class="with-sidebar"><p>{text}</p><p class="site-notice">N</p></div>')]
    assert texts_of(spark, rows) == [text, text, text, f"H\n\n{text}", "Short", text]


def test_sections_of_an_article_are_kept_whatever_their_name(spark):
    # Made-up article parts whose names also mark menus and the like, and such menus beside them.
    kept = ['<section id="related"><h2>Related work</h2><p>Others <a href="/a">tried</a> this before.</p></section>', '<section id="search"><p>We looked for it everywhere.</p></section>',
            '<div class="reply"><p>No, never.</p></div>', '<p class="social">In social terms it failed.</p>', "<blockquote><p>Be brief.</p><footer>A. Writer</footer></blockquote>"]
    texts = ["Related work\n\nOthers tried this before.", "We looked for it everywhere.", "No, never.", "In social terms it failed.", "Be brief.\n\nA. Writer"]
    dropped = ['<div class="related"><p>See also</p><ul><li><a href="/b">Ten more things. Read on!</a></li></ul></div>', '<div class="search"><label>Search</label></div>', '<div class="ad">Buy now.</div>',
               '<div class="comments"><div class="reply"><p>I agree with you.</p></div></div>', '<div class="social"><a href="/s">Follow us.</a></div>']
    lead = prose(1, 60)
    rows = [page(k, f"<article><h1>H</h1><p>{lead}</p>{part}{dropped[k]}</article>") for k, part in enumerate(kept)]
    assert texts_of(spark, rows) == [f"H\n\n{lead}\n\n{text}" for text in texts]


def test_wrappers_hold_optional_and_repeated_groups():
    wrapper = html_text.page_wrapper("<body><h1>a</h1><p>b<p>c</body>")
    html_text.merge(wrapper, html_text.page_wrapper("<body><h1>a</h1><div>x</div><p>b</p></body>"))
    assert html_text.expression(wrapper) == "(body(h1(#) div(#)? p(#)+))"


def test_crc_of_ids_is_that_of_unsigned_words(spark):
    ids = np.array([1, 300, 70000], "<u4").tobytes()
    assert spark.createDataFrame([(ids,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    item = prose(900, 40)
    good = [(k, prose(k, 80), "en", "a") for k in range(40)]
    # One copy, one near copy in other case, one leak, one text of repeats, one made-up insult in many texts.
    bad = [(50, good[0][1], "en", "a"), (51, good[1][1].upper(), "en", "a"), (52, prose(52, 60) + " " + item, "en", "b"), (53, "so " * 40, "en", "b")]
    toxic = [(100 + k, prose(100 + k, 40) + " zblorg " + prose(200 + k, 40), "en", "a") for k in range(20)]
    table(spark, good + bad + toxic).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(r[0], int(r[0] >= 100)) for r in good + toxic], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = []
    for name, function in corpus_pipeline.STAGES[:-1]:
        before, docs = {r.doc_id for r in docs.collect()}, function(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        gone.append(before - {r.doc_id for r in docs.collect()})
    assert gone == [{53}, {r[0] for r in toxic}, {50, 51}, {52}]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {r[0] for r in good}


def test_deeply_nested_pages_give_their_text(spark):
    deep = "<body><article><p>first</p>" + "<div>" * 100_000 + "inner text" + "</div>" * 100_000 + "<p>last</p></article></body>"
    pages = spark.createDataFrame([(1, "http://a/1", deep), (2, "http://a/2", deep[:-900_000])], "page_id long, url string, html string")
    found = {row.page_id: row.text for row in html_text.extract(pages).collect()}
    assert found[1] == "first\n\ninner text\n\nlast" and found[2].startswith("first")
