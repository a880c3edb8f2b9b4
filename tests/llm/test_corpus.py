"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, labels and credentials here are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from staylake.llm import (decontaminate, fingerprints, importance, language, licenses, packing, secrets, simhash,
                          toxicity, urls)

ODD_TEXTS = [None, "", " \n\t", "one", "Ünï çødé — ẞ 漢字 x", "a b", "same same same", "same same same", "x" * 5000]


def words(seed, count, letters="abcdefghij"):
    rng = random.Random(seed)
    return [rng.choice(letters) + rng.choice("aeiou") + rng.choice(letters) for _ in range(count)]


def table(spark, texts, name="doc_id"):
    """Ids from 0, one null id and one repeated row at the end, and columns that clash with inner names."""
    rows = [(i, t, "k", i) for i, t in enumerate(texts)] + [(None, "no id here", "k", 0), (0, texts[0], "k", 0)]
    return spark.createDataFrame(rows, f"{name} long, text string, key string, row long")


@pytest.fixture(scope="module")
def docs(spark):
    prose = [" ".join(words(i, 60 + 40 * i)) for i in range(12)]
    near = [prose[5].replace(" ", "  ", 3), prose[6] + " end", prose[7] + "."]
    return table(spark, ODD_TEXTS + prose + near).repartition(3).cache()


def test_simhash_groups_equal_brute_force(spark, docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()

    def expected(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        runs = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: expected(r.text) for r in docs.collect()}
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    groups = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            near = [groups[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3 and groups[b] is not None]
            groups[a] = min(near, default=None)
    assert {r.doc_id: r.component_id for r in rows} == groups


@pytest.mark.parametrize("distance", [2, 3])
def test_links_of_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(120):
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            value ^= 1 << bit
        values.append(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in dict.fromkeys(values)]
    found = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "f long"), distance)
    named = {r.f: r.g for r in found.collect()}
    group = {v: v for v in signed}
    for _ in range(12):
        for a in signed:
            group[a] = min(group[b] for b in signed if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= distance)
    assert len(named) == len(signed)
    assert len(set(named.values())) == len(set(group.values())) == len({(named[v], group[v]) for v in signed})


def test_one_document_of_each_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, groups))


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_words_equal_brute_force(spark, docs, block_bytes):
    source = next(r.text for r in docs.collect() if r.text and len(r.text) > 1000 and " " in r.text).split()
    items = [" ".join(source[5:30]).upper(), "; ".join(source[20:44]), "one", "", None, "ÜNÏ çødé", "not in there at all " * 3]
    found = decontaminate.find_benchmark_text(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
                                              block_bytes=block_bytes)

    def split(text):
        lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    results = {r.doc_id: r for r in found.collect()}
    assert found.count() == docs.count()
    for row in docs.collect():
        text, hit, named = split(row.text), set(), set()
        for number, item in enumerate(map(split, items)):
            size = min(10, len(item))
            for run in {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else ():
                for at in range(len(text) - size + 1):
                    if tuple(text[at:at + size]) == run:
                        hit |= set(range(at, at + size))
                        named.add(str(number))
        got = results[row.doc_id]
        assert (got.n_words, got.n_hit, list(got.item_ids)) == (len(text), len(hit), sorted(named))
        covered = {w for h in got.hits for w in range(h["first"], h["last"])}
        assert len(got.hits) == sum(w - 1 not in hit for w in hit)
        assert covered == hit and all(split(row.text[h.start:h.end]) == text[h.first:h["last"]] for h in got.hits)
    clean = decontaminate.drop_contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
                                            block_bytes=block_bytes)
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(r.doc_id) for r in found.where("n_hit = 0").collect())


def test_packing_keeps_every_token_once(docs):
    rows = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(pieces.setdefault(r.doc_id, []))
        pieces[r.doc_id] += np.frombuffer(r.token_ids, dtype="<u4").tolist()
        sequences.setdefault((r.sequence_id, r.window_tokens), []).append((r.offset, r.length))
    for row in docs.where("doc_id is not null").collect():
        assert pieces[row.doc_id] == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
    for (_, window), parts in sequences.items():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= window
    short = [w for (_, w), parts in sequences.items() if sum(n for _, n in parts) < w]
    assert len(short) <= docs.rdd.getNumPartitions() * 8 and set(short) <= {packing.WINDOWS[0]}


def test_training_steps_hold_equal_numbers_of_tokens(spark, monkeypatch):
    monkeypatch.setattr(packing, "BUFFER_TOKENS", 1 << 14)
    texts = [" ".join(words(i, 20 + i * i % 3000)) for i in range(120)]
    rows = packing.pack_documents(table(spark, texts).repartition(3), step_tokens=8192).collect()
    steps = {}
    for sequence, window, step in {(r.sequence_id, r.window_tokens, r.step_id) for r in rows}:
        steps.setdefault(step, []).append(window)
    assert len({r.sequence_id for r in rows}) == sum(map(len, steps.values()))
    short = [step for step, windows in steps.items() if sum(windows) != 8192]
    assert len(steps) > 12 and len({step >> packing.PARTITION_BITS for step in short}) == len(short)
    assert all(sum(steps[step]) < 8192 for step in short)


def test_word_ids_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids, tokenizer = packing.WordIds(path, capacity=8), Tokenizer.from_file(path)
    for text in ["It's (Über) ÉTÉ, naïve!? don't", "ΑΣ ΟΔΟΣ. İx", "á ét", "<|endoftext|>x", "a\x85b\x1cc d_e 12ab3", "'s'", "ª º µ ß ẞ"]:
        assert ids.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_prefix_hashes_compare_spans():
    one, other = "the quick brown fox", "a quick brown dog"
    a, b = (fingerprints.PrefixHashes(fingerprints.points(t)) for t in (one, other))
    assert a.extension(4, b, 2) == len("quick brown ") and a.extension(0, b, 0) == 0
    assert a.same(4, b, 2, 5) and not a.same(0, b, 0, 3) and a.extension(len(one), b, 0) == 0


@pytest.mark.parametrize("size", [0, 3, 16, 17, 64, 65, 700])
def test_fingerprints_equal_plain_hashing(size):
    text, base, prime = ("é" + " ".join(words(size, 200)))[:size], fingerprints.BASES[0], fingerprints.PRIME

    def scrambled(run):
        value = sum((ord(c) + 1) * pow(base, i, prime) for i, c in enumerate(run)) % prime + (len(run) < 16)
        value = value * 0x9E3779B97F4A7C15 % 2**64
        return (value ^ value >> 29) * 0xBF58476D1CE4E5B9 % 2**64 >> 32

    expected = sorted({scrambled(text[i:i + 16]) for i in range(max(1, size - 15))})[:64]
    for block in (1 << 20, 32):
        blocks = list(fingerprints.hashed_blocks(fingerprints.points(text), block=block))
        assert fingerprints.fingerprint(blocks).tolist() == expected
        for at in range(0, size, 29):
            changed = fingerprints.points(text[:at] + "#" + text[at + 1:])
            assert fingerprints.common_start(blocks, list(fingerprints.hashed_blocks(changed, block=block)), block) == at


def test_edited_texts_follow_the_next_document(docs):
    rows = fingerprints.fingerprint_edits(docs).collect()
    order = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    texts = [r.text or "" for r in order]
    edited = [t[:len(t) - len(t) // 4] + texts[(i + 1) % len(texts)][:len(t) // 4] for i, t in enumerate(texts)]
    assert sorted(r.edited_sha256 for r in rows) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in edited)
    unchanged = [len(os.path.commonprefix(pair)) for pair in zip(texts, edited, strict=True)]
    assert sorted((r.n_chars, r.n_unchanged) for r in rows) == sorted(zip(map(len, texts), unchanged, strict=True))
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    long = [r for r in rows if r.n_chars > 400 and r.n_chars != 5000]
    assert min(r.near_edited for r in long) > 0.5 > max(r.near_next for r in long if r.doc_id < 20)


def test_secret_patterns_and_redaction(spark):
    # Invented credentials in the shapes that the patterns look for.
    texts = ['x password = "abcd1234" y', "token=short", "AKIAABCDEFGHIJKL!", "é " + "0a" * 16, None, "", "TOKEN: ABCDEFGH=",
             "secret=secret:abcdefghi"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets]
             for r in secrets.find_secrets(table(spark, texts), None).collect()}
    assert found[0] == [("assign", 2, 22)] and found[1] == [] and found[2] == [("access", 0, 16)]
    assert found[3] == [("hex", 2, 34)] and found[6] == [("assign", 0, 16)] and found[7] == []
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(table(spark, texts), None).collect()}
    assert clean[0] == 'x [SECRET]" y' and clean[3] == "é [SECRET]" and clean[4] is None and clean[1] == texts[1]


def test_secret_network_finds_unseen_shapes(spark):
    rng = random.Random(3)
    random_key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    known = [f"{' '.join(words(i, 5))} token = \"{random_key()}\" end" for i in range(150)]
    plain = [f"order number 2024-{rng.randrange(10**12):012d}-{''.join(words(i, 3))} sent" for i in range(150)]
    net = secrets.train_network(secrets.labelled_findings(table(spark, known + plain)))
    texts = [f"my credential \"{random_key()[:30]}\" end" for _ in range(20)] + [plain[3], plain[4]]
    kinds = [[k for _, k, _ in spans] for spans in secrets.all_spans(texts, net)]
    assert sum(k == [3] for k in kinds[:20]) >= 15 and kinds[20:] == [[], []]


def test_secret_network_judges_every_candidate(spark):
    # Invented keys of kinds that no pattern finds: without a digit, short, and at the end of a long path.
    rng = random.Random(8)
    draw = lambda letters, size: "".join(rng.choice(letters) for _ in range(size))
    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    common = ["conversation", "Neighbourhood", "requirements", "development", "MANAGEMENT", "2024-05-17", "particular", "photography",
              "celebration", "understand", "555-0147-22", "temperature", "well-known", "instruments", "background", "university"]
    prose = lambda: " ".join(rng.choice(common + ["the", "of", "a", "room", "was", "in"]) for _ in range(30))
    texts = [f"{prose()} password = {draw(mixed, 20)} {prose()}" if i % 4 == 0 else prose() for i in range(600)]
    net = secrets.train_network(secrets.labelled_findings(table(spark, texts)))
    hidden = {"no digit": lambda: draw("abcdefghijklmnopqrstuvwxyz", 18), "short": lambda: draw(mixed, 12),
              "path": lambda: "background/instruments/development/requirements/photography/university/" + draw(mixed, 30)}
    for name, make in hidden.items():
        planted = [f"in the background {make()} was the room" for _ in range(60)]
        found = secrets.all_spans(planted, net)
        assert sum(any(k == 3 and t[a:b].strip() == t.split()[3] for a, k, b in spans) for t, spans in zip(planted, found)) >= 45, name
    assert sum(len(spans) for spans in secrets.all_spans([prose() for _ in range(300)], net)) <= 5
    clean = secrets.redact_secrets(table(spark, planted), net).where("doc_id = 7").first().text
    assert clean == "in the background [SECRET] was the room"


def test_secret_patterns_equal_plain_search(spark):
    # Invented credentials among line breaks, non-ASCII text and near misses.
    rng = random.Random(9)
    pieces = ["password", "PassWd", "api_key", "apikey", "token", "secret", '"', "'", " ", ":", "=", "abc", "AKIA", "ABCDEFGHIJKL", "0a1b2c3d" * 4, "é漢", "\n",
              "x.y/z+w-_=", "ſecret", "12345678"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    for text in texts:
        assign = [(m.start(), 0, m.end()) for m in re.finditer(
            r"([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
            r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[2]) >= 8]
        access = [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        hexes = [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert secrets.pattern_spans(text) == sorted(assign + access + hexes)


def test_language_model_on_held_out_texts(spark):
    alphabets = {"xx": "bcdfg", "yy": "klmnp", "zz": "rstvw"}
    rows = [(i, " ".join(words(i, 80, letters)), lang) for k, (lang, letters) in enumerate(alphabets.items())
            for i in range(k * 100, k * 100 + 100)] + [(900, None, "xx"), (901, "12 !?", "yy"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where(~language.held_out()))
    found = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    truth = {r.doc_id: r.lang for r in docs.where(language.held_out() & (docs.doc_id < 900)).collect()}
    assert np.mean([found[i].lang_pred == lang for i, lang in truth.items()]) > 0.95
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}


def test_toxicity_model_on_held_out_texts(spark):
    rows = [(i, " ".join(words(i, 60) + (["you", "are", "an", "idiot", "zorgle"] if i % 5 == 0 else []) + words(i + 1, 9)))
            for i in range(500)]
    docs = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(1, None), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, labels)
    assert b"zorgle" in model.lexicon
    scores = {r.doc_id: r.score for r in model.score(docs).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(300, 500)) and scores[500] == scores[501] < 0.5
    empty = toxicity.train_toxicity_model(docs, labels.limit(0))
    assert {r.score for r in empty.score(docs).collect()} == {0.0}


def test_importance_draws_target_like_texts(spark):
    good, bad = [(i, " ".join(words(i, 50))) for i in range(200)], [(i, "%% ## " * 30) for i in range(200, 250)]
    docs = spark.createDataFrame([*good, *bad], "doc_id long, text string").repartition(4)
    ids = docs.where("doc_id < 100").select("doc_id")
    drawn = [r.doc_id for r in importance.resample(docs, ids, 0.8).collect()]
    assert len(drawn) == len(set(drawn)) == 200 and sum(i < 200 for i in drawn) == 200
    assert importance.resample(docs.limit(0), ids, 0.8).count() == 0
    owner, grams = importance.ngram_buckets(["a bc a", None, "bc"])
    assert owner.tolist() == [0, 0, 0, 2, 0, 0] and grams[0] == grams[2] and grams[1] == grams[3]


def test_importance_counts_every_target(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "concat('w', id) AS text")
    assert not importance.train_models(docs, docs.select("doc_id")).any()


def test_url_models_tell_digits_letters_and_long_contexts_apart(spark):
    rng = random.Random(5)
    piece = lambda signs: "".join(rng.choice(signs) for _ in range(8))
    known = [f"http://{host}.com/{piece(digits)}/{piece(letters)}/{word}" for _ in range(150) for host, digits, letters, word in
             (("a", "1234", "éàü", "xabcy/zabcw"), ("b", "6789", "жшя", "xabcw/zabcy"))]
    pairs = [("12431243", "67986798"), ("éàüéàü", "жшяжшя"), ("xabcy/zabcw", "xabcw/zabcy")]
    pages = spark.createDataFrame([(u,) for u in known + [f"http://c.org/{p}" for pair in pairs for p in pair]], "url string")
    found = {r.url: r.score for r in urls.judge_urls(pages, [("allow", "a.com", "/"), ("block", "b.com", "/")]).collect()}
    assert all(found[f"http://c.org/{yes}"] > found[f"http://c.org/{no}"] + 0.1 for yes, no in pairs)


def test_url_rules_and_models(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]
    known = [(i, f"http://a{i % 7}.{'good' if i % 2 else 'example'}.com/{'fr' if i % 2 else 'en'}/{i}") for i in range(200)]
    odd = [(900, None), (901, ""), (902, "x.com/en/"), (903, "HTTP://WWW.Example.com/en/?q#f"), (904, "http://example.com"),
           (905, "http://site.good.org/fr/5"), (906, "http://site.example.org/en/6"), (906, "http://site.example.org/en/6")]
    pages = spark.createDataFrame([*known, *odd], "page_id long, url string").withColumnRenamed("page_id", "line")
    found = {r.line: r for r in urls.judge_urls(pages, rules).collect()}
    assert urls.judge_urls(pages, rules).count() == 208 and found[0].rule == "example.com/en/" and found[0].verdict == "block"
    assert found[903][2:5] == ("www.example.com", "/en/", "www.example.com/en/") and found[904].rule is None
    assert all(found[i].host == found[i].path == "" and found[i].verdict for i in (900, 901, 902))
    assert (found[905].verdict, found[906].verdict) == ("allow", "block")


def test_license_lines(spark):
    texts = ["Some prose here to read.\nReleased under the MIT License.\nMore of it.", "Licensed under CC BY-NC 4.0.",
             "He lost his driving licence in May.", "This program is licensed under the Apache License, Version 2.0 as stated.", None, ""]
    filler = [" ".join(words(i, 12)) for i in range(80)]
    found = {(r.doc_id, r.number): r.license for r in licenses.scan_licenses(table(spark, texts + filler)).collect()}
    assert found == {(0, 1): "MIT", (1, 0): "CC-BY-NC", (2, 0): "unknown", (3, 0): "Apache-2.0"}


def test_license_texts_without_a_name_and_wrapped_names(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
           "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation "
           "the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions are met:")
    lesser = ("Some prose here to read.\n# it under the terms of the GNU Lesser General Public\n# License as published by the "
              "Free Software Foundation.\nMore of it.")
    both = "Released under the MIT License.\nAll rights reserved.\nLicensed under CC BY-NC 4.0."
    filler = [" ".join(words(i, 12)) for i in range(80)]
    found = {(r.doc_id, r.number): r.license for r in licenses.scan_licenses(table(spark, [mit, bsd, lesser, both, *filler])).collect()}
    assert found == {(0, 0): "MIT", (1, 0): "BSD", (2, 1): "LGPL", (3, 0): "MIT", (3, 1): "proprietary", (3, 2): "CC-BY-NC"}


def test_license_names_in_any_sentence_and_spacing(spark):
    texts = ["Shared as CC BY 4.0 by us.", "Shared as CC  BY 4.0", "Subject to the terms and conditions of this License, each "
             "Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright "
             "license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work.",
             "If you modify the Program, your modified version must prominently offer all users interacting with it remotely\nthrough "
             "a computer network an opportunity to receive the Corresponding Source of your version.", "Success, by the way, is a habit."]
    filler = [" ".join(words(i, 12)) for i in range(300)]
    found = {r.doc_id: r.license for r in licenses.scan_licenses(table(spark, texts + filler)).collect()}
    assert found == {0: "CC-BY", 1: "CC-BY", 2: "Apache-2.0", 3: "AGPL"}


def test_license_threshold_is_set_on_paragraphs_that_are_scanned(spark):
    texts = ["\n".join(" ".join(words(i, 12)) for i in range(2500))]
    texts += [f"Released under the Mozilla banner by {' '.join(words(i, 2))}." for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    model = licenses.train_license_model(docs)
    found = licenses.scan_licenses(docs, model)
    assert found.count() == 200 and found.where(found.probability > model.threshold).count() <= 4


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert simhash.near_duplicate_groups(none).count() == packing.pack_documents(none).count() == 0
    assert fingerprints.fingerprint_edits(none).count() == licenses.scan_licenses(none).count() == 0
    assert language.identify_language(none, language.train_language_model(none.withColumn("lang", none.key))).count() == 0
    assert urls.judge_urls(none.withColumnRenamed("text", "url"), []).count() == 0
    assert secrets.train_network(secrets.labelled_findings(none)) is None


def test_benchmark_automaton_grows_with_words_not_characters():
    # Made-up items; the same words are 40 times longer in the second table.
    def nodes(stretch):
        words = [f"w{i}" * stretch for i in range(500)]
        windows, _ = decontaminate.build_automaton([(1, " ".join(words))], 10)
        return windows.get_stats()["nodes_count"]

    assert nodes(1) == nodes(40) < 5000
