"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made up here."""
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from posturelab.llm import (
    byte_bpe, components, embedding_dedup, licences, main_text, packing, personal_data, quality, simhash, toxicity, warc,
)

DOCS = "doc_id long, text string, lang string, code string, place long"
WORDS = "river stone quiet morning walk along green valley where birds sing and light falls on old wood near water".split()


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def docs(spark, texts):
    """Documents whose extra columns have names that operators use inside."""
    rows = [(i, t, None if i % 7 == 3 else "en", f"x{i}", -i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    copy = prose(1, 80)
    return [None, "", " \t\n", "word", copy, copy, copy + " end", prose(2, 20_000), "é ß 漢字 🎉  a\x85b", prose(3, 50)]


def file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def groups(n, pairs):
    label = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}
    assert {r["node"]: r["component"] for r in found.collect()} == want
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_counts_each_bit(odd_texts):
    for text in odd_texts[:7]:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        parts = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.text_fingerprint(text) % (1 << 64) == want


@pytest.mark.parametrize("limit", [30, 1000])
def test_index_finds_all_close_codes_even_in_large_groups(spark, limit):
    rnd = random.Random(4)
    base = [rnd.getrandbits(64) for _ in range(6)]
    codes = sorted({b ^ (1 << rnd.randrange(64)) ^ (rnd.random() < 0.5) << rnd.randrange(64) for b in base for _ in range(60)} | {rnd.getrandbits(64) for _ in range(200)})
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame(list(zip(signed, range(len(codes)))), "code long, rep long")
    routed = simhash._routes(rows, 2, limit).repartition("mask", "value").sortWithinPartitions("mask", "value", simhash._gray_rank(F.col("code")))
    links = routed.select("mask", "value", "code", "rep").mapInPandas(simhash._searched(2), "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    pairs = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 2]
    assert [found.get(i, i) for i in range(len(codes))] == groups(len(codes), pairs)


def test_near_copies_keep_their_smallest_id(spark, odd_texts):
    table = docs(spark, odd_texts)
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(table).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[5] == 4 and len(found) == len(odd_texts)
    kept = simhash.keep_one_per_group(table)
    assert kept.columns == table.columns and {r["doc_id"] for r in kept.collect()} == {d for d, c in found.items() if d == c}
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    bad = ["grobnik", "velstra", "mukden"]  # made-up insults
    rnd = random.Random(5)
    texts, labels = [], []
    for i in range(600):
        toxic = int(rnd.random() < 0.3)
        words = prose(i, 40).split()
        if toxic:
            for _ in range(3):
                words.insert(rnd.randrange(40), rnd.choice(bad))
        texts.append(" ".join(words))
        labels.append((i, toxic))
    table = docs(spark, texts + [None, ""])
    marks = spark.createDataFrame(labels + [(600, None), (9999, 1)], "doc_id long, toxic int")
    scored = toxicity.score(table, toxicity.fit(table, marks)).collect()
    held = [r for r in scored if zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1 and r["doc_id"] < 600]
    assert np.mean([r["predicted"] == labels[r["doc_id"]][1] for r in held]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in scored) and len(scored) == 602
    none = toxicity.fit(table, marks.limit(0))
    assert none.score("anything") < 0.01


def test_texts_to_fit_keep_to_their_budget(spark):
    sizes = [(i, 5000 if i % 50 == 0 else 10 + i % 7) for i in range(400)]
    texts = spark.createDataFrame(sizes, "doc_id long, size long")
    taken = [r["size"] for r in toxicity.within_budget(texts, 2000).collect()]
    assert max(taken) <= 20 and 1980 < sum(taken) <= 2000
    assert toxicity.within_budget(texts, 10**7).count() == 400


def test_tokens_equal_those_of_the_tokenizer_library(spark, odd_texts):
    ranks = file("byte_bpe_50k.tiktoken")
    own = byte_bpe.encoder(ranks)
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=own.vocabulary.ranks, special_tokens={})
    rnd = random.Random(6)
    signs = ["a", "th", "ing", " ", "  ", "\n", "'s", "12", "é", "漢", "🎉", "...", "\t", "\0", "࢏"]
    texts = ["".join(rnd.choice(signs) for _ in range(rnd.randrange(30))) for _ in range(2000)] + ["ab" * 2000]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
    for table in (byte_bpe.decode(byte_bpe.encode(docs(spark, odd_texts), ranks), ranks), byte_bpe.encode(docs(spark, odd_texts), ranks, decoded=True)):
        assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in table.collect()} == {i: t or "" for i, t in enumerate(odd_texts)}


def test_prefix_tokens_survive_appends_and_edits():
    vocabulary = byte_bpe.encoder(file("byte_bpe_50k.tiktoken")).vocabulary
    rnd = random.Random(7)
    for _ in range(200):
        text = "".join(rnd.choice("abcdehinrst") for _ in range(30)).encode()
        grown = byte_bpe.Prefixes(vocabulary, text[:11])
        grown.append(text[11:])
        assert grown.tokens() == byte_bpe.Prefixes(vocabulary, text).tokens()
        grown.replace(5, 9, b"ing")
        assert grown.tokens() == byte_bpe.Prefixes(vocabulary, text[:5] + b"ing" + text[9:]).tokens()


PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><header><h2>Site, the name.</h2></header>
<div class="cookie notice">We use cookies, and we like them very much, as you know. Do you?</div><nav><ul><li>Home<li>News</ul></nav>
<div id="content"><h1>A &amp; B</h1><p>First, there was a <b>river</b>bank,&nbsp; and it was long. It went on, and on.<p>Short.
<form>Your name, please: <input></form><p>Then, at last, the sea came into view; it was wide, and it was blue.</div>
<section class="comments"><p>I disagree, wholly and entirely, with every word of this. Really!</p></section><footer>&copy; us</footer>"""


def test_main_text_of_a_page(spark):
    want = "A & B First, there was a riverbank, and it was long. It went on, and on. Short. Then, at last, the sea came into view; it was wide, and it was blue."
    assert main_text.main_text(PAGE) == want
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "", "")], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in main_text.extract(pages).collect()} == {1: want, 2: "", 3: ""}
    assert main_text.main_text("<div>" * 5000 + "Deep, it is.") == "Deep, it is."
    assert main_text.main_text("<article><p>Ok.</p></article>") == "Ok."


@pytest.mark.parametrize("name", ["content has-sidebar", "post no-comments", "elementor-widget", "layout has-sidebar"])
def test_listed_words_on_the_wrapper_of_an_article(name):
    part = "<p>First, there was a river, and it was long.</p><p>Then, at last, the sea came into view; it was blue.</p>"
    want = "First, there was a river, and it was long. Then, at last, the sea came into view; it was blue."
    side = "<div class='sidebar'><p>Read this, too.</p></div><div id='comments'><article class='comment'><p>No, never, not at all!</p></article></div>"
    for inner in (part, f"<article>{part}</article>", part + side, f"<article>{part}</article>{side}"):
        assert main_text.main_text(f"<body><div class='{name}'>{inner}</div></body>") == want
    parts = part.replace("<p>", f"<div class='{name}'><p>").replace("</p>", "</p></div>")
    assert main_text.main_text(f"<body><div>{parts}</div>{side}</body>") == want


@pytest.mark.parametrize("tag", ["div", "section"])
def test_an_article_in_sibling_blocks(tag):
    long = " ".join(f"<p>Here, in part {i}, the river went on, and it was long.</p>" for i in range(12))
    short = "<p>Then, at last, the sea came into view; it was wide, and it was blue.</p>"
    menu = "<div><ul><li><a>Home</a><li><a>News</a></ul></div>"
    want = " ".join(re.sub("<[^>]*>", " ", f"{long} <h2>The sea</h2> {short}").split())
    page = f"<body>{menu}<{tag}>{long}</{tag}><h2>The sea</h2><{tag}>{short}</{tag}>{menu}</body>"
    assert main_text.main_text(page) == want


@pytest.mark.parametrize("split", ["128m", "700b"])
def test_archives_give_back_every_payload(spark, work_dir, split):
    record = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.1\r\nboo"  # made-up content that looks like records
    html = [None, "", "<p>é</p>", "<p>é</p>", record, record * 40, "WARC/1.1\r\n", "\r\n\r\n", "a\r\n\r\n" * 50] + [f"page {i} " * 30 for i in range(30)]
    pages = spark.createDataFrame([(i, f"http://a/{i} b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        warc.write(pages.coalesce(2), f"{work_dir}/archives")
        rows = {r["page_id"]: r for r in warc.read(spark, f"{work_dir}/archives").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(rows) == list(range(len(html)))
    latest = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        first = latest[h or ""]
        assert rows[i]["refers_to"] == (None if first == i else first)
        assert rows[i]["payload"] == ((h or "") if first == i else None)
        assert rows[i]["payload_bytes"] == len((h or "").encode())


@pytest.mark.parametrize("block", [10, 1000])
def test_close_vectors_against_brute_force(spark, block):
    rng = np.random.default_rng(8)
    centre = rng.standard_normal((12, 32))
    rows = np.concatenate([rng.standard_normal((150, 32)), *(c + 0.1 * rng.standard_normal((15, 32)) for c in centre), np.repeat(centre[:1], 5, 0)])
    odd = [None, [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0], []]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist() + odd)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(table, block=block).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1))
    assert sum(found[i]["n_links"] for i in range(len(rows))) >= 0.9 * 2 * len(close)
    want = groups(len(rows), close.tolist())
    assert np.mean([found[i]["component_id"] == want[i] for i in range(len(rows))]) > 0.95
    assert all(found[len(rows) + k]["n_links"] == 0 and found[len(rows) + k]["kept"] for k in range(len(odd)))
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_a_group_of_unequal_near_copies_that_holds_a_third_of_the_vectors(spark):
    rng = np.random.default_rng(11)
    rows = np.concatenate([rng.standard_normal((800, 64)), rng.standard_normal(64) + 0.1 * rng.standard_normal((400, 64))])
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(table).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = np.triu(unit @ unit.T >= 0.95, 1).sum()
    assert close > 70_000 and 0.9 * 2 * close <= sum(r["n_links"] for r in found.values()) <= 2 * close
    assert {found[i]["component_id"] for i in range(800, 1200)} == {800}


def test_packing_holds_every_token_once(spark, odd_texts):
    tokenizer = file("byte_bpe_50k.json").decode()
    ids = packing.token_ids(tokenizer)
    pieces = packing.pack(docs(spark, odd_texts), tokenizer, length=128).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        want = [*ids.slow.encode(odd_texts[doc] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == want and (own["doc_tokens"] == len(want)).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() in {1 << b for b in range(8)}
    assert set(pieces["doc_id"]) == set(range(len(odd_texts)))


def test_personal_data_patterns_and_repeated_mentions(spark):
    # Numbers and addresses made up for the test; the card numbers only pass the check digit.
    text = "Mail Jo.Ann+1@mail.example.org or 10.0.0.255, not 10.0.0.256. Card 4111 1111 1111 1111, phone +1 (017) 555-7713."
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "Jo.Ann+1@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    many = [f"{prose(i, 8)} 4111111111111111 {prose(i + 1, 5)} {i} times" for i in range(60)]
    both = "see 4111111111111111 4111111111111111 there"  # the pattern takes both numbers for one that is too long
    table = docs(spark, [*many, both, None, ""])
    field = personal_data.fit(table)
    spans = {r["doc_id"]: r["spans"] for r in personal_data.find(table, field).collect()}
    assert spans[60] == "card:4:20,card:21:37" and spans[61] == spans[62] == "" and spans[0].count(":") == 2
    masked = {r["doc_id"]: r["text"] for r in personal_data.masked(table, field).collect()}
    assert masked[60] == "see <card> <card> there" and masked[61] is None


def test_a_repeated_phone_number_among_many_plain_numbers(spark):
    # Phone numbers made up for the test.
    plain = [f"{prose(i, 5)} 2024-01-{i % 28 + 1:02} {prose(i, 3)} {10_000_000_000 + 7919 * i} of {i} and 10 (200) {i}" for i in range(300)]
    forms = ["1 (017) 555-7713", "10175557713", "(017) 555-7713", "017 555 7713", "1-017-555-7713", "555-7713"]
    texts = [f"Call +1 (017) 555-7713 now. On 2024-01-05 {prose(i, 4)} {form} {prose(i, 4)} 12 times, 10000000000." for i, form in enumerate(forms)]
    texts.append("From 10.0.0.1 came 10001 birds.")
    table = docs(spark, plain + texts)
    masked = [r["text"] for r in personal_data.masked(table, personal_data.fit(table)).orderBy("doc_id").collect()]
    assert masked[:300] == plain
    assert masked[300:] == [t.replace("+1 (017) 555-7713", "<phone>").replace(f, "<phone>") for t, f in zip(texts, forms)] + ["From <ip> came 10001 birds."]


def test_licence_families(spark):
    texts = [prose(i, 60) + "\n" + prose(i + 1, 9) for i in range(60)]
    texts += ["Intro.\nReleased under the MIT License.", f"{prose(3, 9)}\nLicensed under the Apache License, Version 2.0.", "my driving license is old and under the bed", None, ""]
    table = docs(spark, texts)
    found = {r["doc_id"]: r["families"] for r in licences.by_document(table, licences.scan(table, licences.fit(table))).collect()}
    assert found[60] == ["mit"] and found[61] == ["apache"] and len(found) == len(texts)
    assert not any(f for i, f in found.items() if i not in (60, 61))


def test_reserved_rights_are_a_notice_though_the_corpus_often_has_them(spark):
    texts = [prose(i, 60) + ("\nAll rights reserved." if i % 5 == 0 else "") for i in range(60)]
    table = docs(spark, texts)
    found = {r["doc_id"]: r["families"] for r in licences.by_document(table, licences.scan(table, licences.fit(table))).collect()}
    assert found == {i: ["proprietary"] if i % 5 == 0 else [] for i in range(60)}


#: Usual notices as they appear in files, and lines that only sound like one (made up for the test).
LABELLED = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"),
    ("bsd", "# Redistribution and use in source and\n# binary forms, with or without\n# modification, are permitted provided\n# that the following conditions are met:"),
    ("gpl", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or"),
    ("apache", " * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file except in compliance with the License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License."),
    ("mit", "This project is released under the MIT License."),
    ("agpl", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as\npublished by the Free Software Foundation, either version 3 of the"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above"),
    ("epl", "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at"),
    ("cc0", "To the extent possible under law, Ann Stone has waived all copyright and\nrelated or neighboring rights to River Walks."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("boost", "Distributed under the Boost Software License, Version 1.0.\n(See accompanying file)"),
    (None, "My driving license is old and was released under the bed."),
    (None, "Permission was granted to any person to walk along the river, free of charge."),
    (None, "The terms of the general public are free, as published by the valley."),
    (None, "All rights of way are reserved for birds."),
    (None, "Stone and wood in source and binary rivers, with or without light, are permitted."),
]


def test_wrapped_notices_and_lines_that_only_sound_like_one(spark):
    texts = [prose(i, 60) + "\n" + prose(i + 1, 9) for i in range(60)]
    texts += [f"{prose(i, 30)}\n{text}\n{prose(i + 1, 30)}" for i, (_, text) in enumerate(LABELLED)] + [text for _, text in LABELLED]
    table = docs(spark, texts)
    found = {r["doc_id"]: r["families"] for r in licences.by_document(table, licences.scan(table, licences.fit(table))).collect()}
    want = [[]] * 60 + 2 * [[family] if family else [] for family, _ in LABELLED]
    assert {i: (f, texts[i]) for i, f in found.items() if f != want[i]} == {}


def test_cutoff_keeps_held_back_paragraphs_out(spark):
    trained = licences.fit(docs(spark, [prose(i, 60) for i in range(60)]))
    assert 0.5 <= trained.cutoff < 0.9
    close = spark.createDataFrame([("released under the mit".split(),), (prose(1, 30).split(),)], "words array<string>")
    raised = licences._cutoff(trained.model, close, mistaken=0.0)
    best = max(r["probability"] for r in trained.classify(close).where("family <> 'unknown'").collect())
    assert raised == pytest.approx(max(0.5, best))


def test_repeated_words_against_brute_force():
    rnd = random.Random(9)
    for _ in range(300):
        words = [rnd.choice("ab") for _ in range(rnd.randrange(40))]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert quality.measure(" ".join(words))[4] == len(inside)


def test_quality_cutoffs_keep_their_promise(spark):
    good = [prose(i, 30) + f" {i}" for i in range(900)]
    junk = [prose(i, 30).replace(" ", "### ") for i in range(100)]
    table = docs(spark, good + junk + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 900)) for i in range(1000)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.assess(table, labels).collect()}
    assert np.mean([kept[i] for i in range(900)]) >= 0.97 and not kept[1000] and not kept[1001]
    assert np.mean([kept[i] for i in range(900, 1000) if i % 7 != 3]) == 0
    assert all(kept[i] for i in range(900, 1000) if i % 7 == 3)  # too few labels without a language to take a cutoff
    assert quality.keep(table, labels).count() == sum(kept.values())
    assert quality.upper_bound(0, 300, 0.05) == pytest.approx(1 - 0.05 ** (1 / 300))
