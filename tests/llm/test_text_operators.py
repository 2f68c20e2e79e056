"""Operators on training text against brute-force versions, on small rows made up for the tests."""

import json
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from prospectlens.llm import (benchmark_leaks, licence_notices, links, near_duplicates, nearest_vectors, packing, personal_data, text_quality,
                              token_counts, tool_conversations, url_filter)

WORDS = "the of and river stone cloud seven green walk paper light under window quiet market table".split()


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids and texts, blank and very long texts, repeated rows and ids, and columns named like results."""
    base = prose(1)
    rows = [(1, base), (2, base), (2, base), (3, base + " end"), (4, None), (5, ""), (6, " \n\t"), (7, "one word"), (None, prose(2)), (8, prose(3, 30_000)),
            (9, "x" * 70_000), (3, prose(4))]
    return spark.createDataFrame([(*x, "extra", 0.0) for x in rows], "doc_id long, text string, kept string, score double")


def tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


STRANGE = ["<|endoftext|>", " ", "  ", "\n", "\t", "a", "é", "'s", "1", "½", "\x1c", "　", "\xa0", "́", "Ⅷ", "!", "the", " the", "🙂", "É", "Σ"]


def strange_texts(n):
    made = random.Random(5)
    return ["".join(made.choices(STRANGE, k=made.randint(0, 12))) for _ in range(n)]


def test_token_counts_equal_the_library(spark, odd_docs):
    path, library = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), tokenizer("byte_bpe_50k.json")
    counter = token_counts.BytePairCounter(path)
    for text in strange_texts(3000):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)
    found = token_counts.count_tokens(odd_docs, path).collect()
    texts = [x["text"] or "" for x in odd_docs.collect()]
    assert sorted(x["n_tokens"] for x in found) == sorted(len(library.encode(x, add_special_tokens=False).ids) for x in texts)
    assert token_counts.count_tokens(odd_docs.limit(0), path).count() == 0


def test_packed_sequences_give_the_documents_back(spark, odd_docs):
    path, library = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), tokenizer("word_bpe_49k.json")
    docs = odd_docs.unionByName(spark.createDataFrame([(100 + i, x) for i, x in enumerate(strange_texts(200))], "doc_id long, text string"), True)
    pieces = packing.pack_documents(docs, path).orderBy("sequence_id").collect()
    assert all(x["length"] & (x["length"] - 1) == 0 and x["length"] <= 4096 and x["offset"] == 0 for x in pieces)
    assert len({x["sequence_id"] for x in pieces}) == len(pieces)
    built, at = [], None
    for x in pieces:
        if x["start"] == 0:
            built.append((x["doc_id"], []))
        assert x["start"] == len(built[-1][1])
        built[-1][1].extend(np.frombuffer(x["tokens"], "<u4").tolist())
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(built, key=key) == sorted(((x["doc_id"], [*library.encode(x["text"] or "", add_special_tokens=False).ids, 2]) for x in docs.collect()), key=key)


def test_url_rules_and_terms(spark):
    urls = {"http://A.example.ORG/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"), "http://example.org/en/12?x": ("example.org", "/en/12", "example.org/en/1", "block"),
            "https://x.org/": ("x.org", "/", "org/", "allow"), "https://notexample.net/casino": ("notexample.net", "/casino", None, "block"),
            "https://casinos.net/a": ("casinos.net", "/a", None, "allow"), "https://x.net/free-bonus": ("x.net", "/free-bonus", None, "block"),
            "https://x.net/free-free": ("x.net", "/free-free", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "http://a.com?u=http://b.org/": ("a.com", "", None, "allow")}
    pages = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(urls)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [(x["host"], x["path"], x["rule"], x["verdict"]) for x in found] == list(urls.values())


def test_personal_data_spans(spark, odd_docs):
    email, card = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]([\x20-]?[0-9])+")
    made = random.Random(2)
    parts = ["a", "@", "b.c", ".", "-", "1", "255.", "300", "4111111111111111", " ", "+1", "(", "é", "x@y.org", "%", "0000"]  # a public test card number
    for _ in range(20_000):
        text = "".join(made.choices(parts, k=made.randint(0, 14)))
        found = personal_data.strict_spans(text)
        assert [x[1:] for x in found if x[0] == 0] == [x.span() for x in email.finditer(text)]
        digits = lambda x: re.sub("[^0-9]", "", x)
        assert [x[1:] for x in found if x[0] == 2] == [x.span() for x in card.finditer(text) if 16 <= len(digits(x[0])) <= 19 and personal_data.luhn(digits(x[0]))]
    assert personal_data.strict_spans("0" * 5000 + ".1.1.1") == [(1, 0, 5006)]  # a made-up address
    # Made-up address and telephone number.
    docs = odd_docs.unionByName(spark.createDataFrame([(50, "write to ann@mail.example or +1 (555) 010-9999 now")], "doc_id long, text string"), True)
    masked = {(x["doc_id"], x["text"]) for x in personal_data.mask_personal_data(docs).collect()}
    assert (50, "write to <email> or <phone> now") in masked and (4, None) in masked
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_votes_against_never_raise_a_probability():
    made = random.Random(4)
    counts = {(kind, votes): made.randint(1, 500) for kind in range(4) for votes in made.sample(range(81 * 8), 300)}
    chances = personal_data.fit_votes(counts)
    for (kind, votes), chance in chances.items():
        for labeler in range(personal_data.LABELERS):
            if votes // 3**labeler % 3 < 2 and (kind, votes + 3**labeler) in chances:
                assert chances[kind, votes + 3**labeler] >= chance - 1e-12
    assert personal_data.fit_votes({}) == {}


def test_votes_on_made_up_numbers(spark):
    # Made-up telephone and part numbers.
    texts = ([f"please call 250-{413 + i}-1339 today" for i in range(200)] + [f"part 250-{413 + i}-1339 in stock" for i in range(40)] + [f"serial 050-{113 + i}-1339." for i in range(100)])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    taken = {x["doc_id"]: len(x["spans"]) for x in personal_data.find_personal_data(docs).collect()}
    assert all(taken[i] == 1 for i in range(200)) and not any(taken[i] for i in range(240, 340))


def test_many_spans_take_linear_time():
    text = "a@b.org x(at)y.org " * 20_000
    assert len(personal_data.all_spans(text)) == 40_000


def test_quality_separates_held_out_text(spark, odd_docs):
    good = [(i, prose(i)) for i in range(300)]
    bad = [(1000 + i, " ".join(f"{x.upper()}!!" for x in prose(i).split())) for i in range(60)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(100)], "doc_id long")
    found = {x["doc_id"]: x["score"] for x in text_quality.score_quality(docs, trusted).collect()}
    assert np.mean([found[i] >= 0.5 for i in range(100, 300)]) > 0.95 and np.mean([found[1000 + i] < 0.5 for i in range(60)]) > 0.95
    assert text_quality.keep_good_text(odd_docs, trusted).columns == odd_docs.columns
    assert text_quality.score_quality(odd_docs, trusted.limit(0)).where("score <> 0.5").count() == 0
    assert text_quality.score_quality(odd_docs.limit(0), trusted).count() == 0


def test_quality_is_fitted_on_the_rows_of_least_hash(spark):
    rows = spark.range(3000, numPartitions=7).select(
        "id", F.expr(f"cast(rpad(cast(id as string), {text_quality.FEATURES}, 'x') as binary)").alias("features"))
    for most in (0, 1, 40, 5000):
        expected = [x[0] for x in rows.orderBy(F.xxhash64("id", "features")).select("features").limit(most).collect()]
        found = text_quality._drawn(rows, most)
        assert np.array_equal(np.rint(found * 255).astype(np.uint8).tobytes(), b"".join(map(bytes, expected)))


def grouped(texts, percent):
    """Groups by comparing all pairs of shingle sets."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if x == root[i] else x for x in root]
    return root


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    made = random.Random(9)
    texts = [x["text"] for x in odd_docs.where("doc_id is not null").collect()]
    for seed in range(6):
        base = prose(100 + seed, 150).split()
        texts += [" ".join(w if made.random() > 0.012 else "changed" for w in base) for _ in range(25)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    root = grouped(texts, 85)
    least = {x: root.index(x) for x in set(root)}
    found = near_duplicates.near_duplicate_groups(docs, 85).orderBy("doc_id").collect()
    assert [x["component_id"] for x in found] == [least[x] for x in root]
    kept = near_duplicates.drop_near_duplicates(odd_docs, 85)
    assert kept.columns == odd_docs.columns
    assert sorted((x["doc_id"] or 0) for x in kept.collect()) == [0, 1, 3, 4, 5, 6, 7, 8, 9]
    assert near_duplicates.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_links_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 501), (7, 7)], "a long, b long")
    assert {(x["item"], x["root"]) for x in links.group_links(chain).collect()} == {(i, 0) for i in range(101)} | {(500, 500), (501, 500)}


def test_benchmark_leaks(spark, odd_docs):
    items = spark.createDataFrame([(i, prose(200 + i, 20 + i)) for i in range(12)] + [(90, None), (91, ""), (92, "one word")], "item_id long, text string")
    texts = {x["item_id"]: x["text"] for x in items.collect()}
    docs = odd_docs.unionByName(spark.createDataFrame([
        (300, prose(7) + "\n" + texts[3].upper() + "\t" + texts[4]), (301, texts[5]), (302, " ".join(texts[6].split()[:12]) + " " + prose(8)),
        (303, prose(9) + " " + " ".join(texts[11].split()[1:]))], "doc_id long, text string"), True)
    found = {(x["doc_id"], x["item_id"]) for x in benchmark_leaks.find_leaks(docs, items).collect()}
    assert found == {(300, 3), (300, 4), (301, 5), (303, 11), (7, 92)}
    assert benchmark_leaks.drop_leaks(docs, items).count() == docs.count() - 4
    assert benchmark_leaks.find_leaks(docs, items.limit(0)).count() == 0 and benchmark_leaks.find_leaks(docs.limit(0), items).count() == 0


def test_near_copies_of_repeated_benchmark_items(spark):
    text = " ".join(f"word{i}" for i in range(36))
    items = spark.createDataFrame([(i, text) for i in range(10)], "item_id long, text string")
    docs = spark.createDataFrame([(1, text.replace("word35", "changed"))], "doc_id long, text string")
    found = benchmark_leaks.find_leaks(docs, items).collect()
    assert sorted(x["item_id"] for x in found) == list(range(10)) and all(abs(x["similarity"] - 31 / 33) < 1e-9 for x in found)


def test_leaks_with_changed_words(spark):
    items = [(i, " ".join(f"word{i}x{j}" for j in range(49))) for i in range(1500)]
    docs = [(i, text.replace(f"word{i}x20 ", "changed ")) for i, text in items]  # 40 of 50 shingles in common
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert found.where("doc_id = item_id").count() >= 1498


@pytest.mark.parametrize("annulus, together", [(nearest_vectors.ANNULUS_ROWS, nearest_vectors.QUERIES_AT_ONCE), (6, 9)])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, annulus, together):
    monkeypatch.setattr(nearest_vectors, "ANNULUS_ROWS", annulus)
    monkeypatch.setattr(nearest_vectors, "QUERIES_AT_ONCE", together)
    made = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(made.normal(size=(400, 8)))]
    rows += [(400 + i, rows[0][1]) for i in range(100)] + [(900, None), (901, [1.0] * 7 + [None]), (902, [float("nan")] * 8), (903, [1.0]), (20, rows[20][1])]
    found = nearest_vectors.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    kept = [(i, np.floor(256 * np.array(v))) for i, v in rows if v and len(v) == 8 and None not in v and np.isfinite(v).all()]
    expected = []
    for place, (i, v) in enumerate(kept):
        if i % 20 == 0:
            best = sorted((-int(v @ w), j) for at, (j, w) in enumerate(kept) if at != place)[:5]
            expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_nearest_vectors_of_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0])], "vec_id long, embedding array<double>")
    search = lambda rows: [tuple(x) for x in nearest_vectors.top_inner_products(rows, F.col("vec_id") == 0).collect()]
    assert search(few) == [(0, 1, 1, 65536 * 11)]
    assert search(few.limit(0)) == search(few.where("vec_id = 1")) == search(few.where("vec_id = 0")) == []


def test_licences(spark, odd_docs):
    notes = {400: "Released under the MIT License.\n" + prose(1), 401: prose(2) + "\nLicensed under the Apache License, Version 2.0.", 402: "All rights reserved."}
    docs = odd_docs.unionByName(spark.createDataFrame(list(notes.items()), "doc_id long, text string"), True)
    found = {(x["doc_id"], x["paragraph"], x["family"]) for x in licence_notices.find_licences(docs).collect()}
    assert found == {(400, 0, "mit"), (401, 1, "apache-2.0")}


WRAPPED = {
    "mit": """The MIT License (MIT)

Copyright (c) 2020 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "bsd": """BSD 3-Clause License

Copyright (c) 2020, The Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.""",
    "gpl": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
}


def test_wrapped_licences(spark):
    rows = [(family, text) for family, text in WRAPPED.items()]
    rows += [(f"{family} without title", text[text.index("\n\nCopyright"):]) for family, text in WRAPPED.items() if "\n\nCopyright" in text]
    rows += [("mit in prose", f"{prose(3)}\n{prose(4, 8)} This project is licensed under\nthe terms of the MIT license. {prose(5, 8)}\n{prose(6)}"), ("none", prose(7) + "\nsoftware " + prose(8))]
    docs = spark.createDataFrame(rows + [(f"prose {i}", prose(i)) for i in range(20, 60)], "doc_id string, text string")
    found = {(x["doc_id"], x["paragraph"], x["family"]) for x in licence_notices.find_licences(docs).collect()}
    assert found == {("mit", 0, "mit"), ("mit", 4, "mit"), ("bsd", 0, "bsd"), ("bsd", 5, "bsd"), ("gpl", 0, "gpl"),
                     ("mit without title", 4, "mit"), ("bsd without title", 5, "bsd"), ("mit in prose", 1, "mit")}


def test_licences_are_told_apart(spark):
    # Notices of close relatives, short forms, and sentences that grant nothing.
    said = {"agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
                    "Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
            "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the "
                    "Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
            "cc-by-nd": "This text is licensed under CC BY-ND 4.0.", "cc-by-nc-sa": "Licensed under CC BY-NC-SA 4.0.", "mit": "License: MIT", "apache-2.0": "Apache-2.0 licensed",
            "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright "
                   "notice and this permission notice appear in all copies.", "bsd": "SPDX-License-Identifier: BSD-3-Clause",
            "none": "This project is not licensed under the terms of the MIT license.", "none either": "We never released it under the Apache License.",
            "not any more": "This work is no longer licensed under CC BY 4.0.", "beer": "The museum got a license to sell beer."}
    docs = spark.createDataFrame([(name, f"{prose(i)}\n{text}\n{prose(i + 50)}") for i, (name, text) in enumerate(said.items())]
                                 + [(f"prose {i}", prose(i)) for i in range(20, 60)], "doc_id string, text string")
    found = {(x["doc_id"], x["paragraph"], x["family"]) for x in licence_notices.find_licences(docs).collect()}
    assert found == {(name, 1, name) for name in said if name in licence_notices.FAMILIES}
    assert licence_notices.find_licences(docs.limit(0)).count() == 0


def test_tool_calls(spark):
    # Made-up turns: a call that uses another's result, wrong arguments, a circle, a result without call.
    calls = [("b", "add", '{"y": 2, "x": "{{a}}"}'), ("a", "add", '{"y":1,"x":"z"}'), ("c", "add", '{"y":"1","q":0}'), ("d", "none", "[]"), ("e", "add", '{"x":"{{e}}","y":1}')]
    rows = [(1, 0, "user", "hi", None, None), (1, 1, "assistant", None, calls, None), *((1, 2, "tool", x.upper(), None, x) for x in "abcz"), (None, None, None, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    tools = spark.createDataFrame([("add", "x", "string", True), ("add", "y", "integer", True)], "tool string, field string, type string, required boolean")
    found = tool_conversations.format_tool_conversations(messages, tools).orderBy("turn", "depth", "call_id", "part").collect()
    shown = [(x["call_id"], x["part"], x["problems"]) for x in found if x["part"] < 2 or x["call_id"] == "z"]
    assert shown == [("", 0, []), ("a", 1, []), ("c", 1, ["q: unknown", "x: missing", "y: not integer"]), ("d", 1, ["unknown tool", "no result"]), ("b", 1, []),
                     ("e", 1, ["no result", "needs a call that cannot come before"]), ("z", 2, ["no call"])]
    assert '{"arguments":{"x":"{{a}}","y":2},"id":"b","name":"add","role":"assistant"}' in {x["line"] for x in found}


def test_repeated_and_missing_call_ids(spark):
    # Made-up turns that number their calls anew, answer one twice, and leave out ids.
    call = lambda id, x="z": [(id, "add", f'{{"x":"{x}"}}')]
    rows = [(1, 1, "assistant", None, call("a"), None), (1, 2, "tool", "first", None, "a"), (1, 3, "assistant", None, call("a", "{{a}}"), None), (1, 4, "tool", "second", None, "a"),
            (1, 5, "tool", "third", None, "a"), (1, 6, "assistant", None, call(None), None), (1, 7, "tool", "lost", None, None), (None, 8, "assistant", None, call("b"), None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    tools = spark.createDataFrame([("add", "x", "string", True)], "tool string, field string, type string, required boolean")
    found = tool_conversations.format_tool_conversations(messages, tools).where("part > 0").collect()
    shown = sorted((x["turn"], x["part"], x["problems"], json.loads(x["line"]).get("content")) for x in found)
    assert shown == [(1, 1, [], None), (1, 2, [], "first"), (3, 1, ["repeated id"], None), (3, 2, ["repeated id"], "second"), (3, 2, ["repeated id", "repeated result"], "third"),
                     (6, 1, ["no id"], None), (7, 2, ["no id"], "lost"), (8, 1, ["no conversation"], None)]


def test_calls_wait_for_no_later_turn_and_numbers_are_written_alike(spark):
    # Made-up turns: the first call needs one that is only made later.
    rows = [(1, 1, [("b", "add", '{"x":"{{a}}"}')]), (1, 3, [("a", "add", '{"x": 1e2, "y": [100.0, 100, -5.0, 1.05], "z": "1.0, :2.0,"}')])]
    messages = spark.createDataFrame([(c, t, "assistant", None, calls, None) for c, t, calls in rows],
                                     "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    tools = spark.createDataFrame([("add", "x", "string", True)], "tool string, field string, type string, required boolean")
    found = {x["call_id"]: x for x in tool_conversations.format_tool_conversations(messages, tools).collect()}
    assert "needs a call that cannot come before" in found["b"]["problems"] and "needs a call that cannot come before" not in found["a"]["problems"]
    assert json.loads(found["a"]["line"])["arguments"] == {"x": 100, "y": [100, 100, -5, 1.05], "z": "1.0, :2.0,"}
    assert '{"x":100,"y":[100,100,-5,1.05],"z":"1.0, :2.0,"}' in found["a"]["line"]


def test_messages_without_text_keep_their_row(spark):
    # Made-up turns.
    rows = [(1, 0, "user", None, None, None), (1, 1, "assistant", None, [("a", "add", "{}")], None), (1, 2, "assistant", None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    tools = spark.createDataFrame([], "tool string, field string, type string, required boolean")
    found = tool_conversations.format_tool_conversations(messages, tools).where("part = 0").collect()
    assert sorted((x["turn"], x["line"]) for x in found) == [(0, '{"role":"user"}'), (2, '{"role":"assistant"}')]


def test_held_out_documents_are_a_third(spark):
    rows = spark.range(50).select("id", text_quality.is_held_out(F.col("id")).alias("out")).collect()
    assert all(x["out"] == (zlib.crc32(str(x["id"]).encode()) % 3 == 1) for x in rows)
