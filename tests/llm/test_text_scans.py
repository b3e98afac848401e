"""Secrets, licences, quality statistics, token counts and toxicity against plain versions.

All credentials, notices and insults below are made up for these tests.
"""
import hashlib
import random
import re

import numpy as np
import pytest

from sensorium.llm import licenses, quality, scan, secrets, token_counts, toxicity

ODD_TEXTS = [None, "", " ", "\n\n", "É è\n ß x", "a" * 30_000, "🙂 token=abcdefg 🙂", "x  y\n z\n", "one\n"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id LONG, text STRING, spans STRING")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_secrets_match_the_patterns(spark):
    rng = random.Random(1)
    bits = ["Password: hunter22", "api_key='AbC123", "token=abc", "AKIA" + "Z9" * 10, "AKIAZ", "0123456789abcdef" * 2,
            "é", "plain words", "secret  = x_y-z.w", "deadbeef" * 3, "\n"]
    texts = ODD_TEXTS + [" ".join(rng.choices(bits, k=8)) for _ in range(50)]
    found = by_id(secrets.scan_secrets(frame(spark, texts)))
    patterns = [("assign", r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
                           r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
                ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    for i, text in enumerate(texts):
        spans = [(m.start(), k, kind, m.end()) for k, (kind, p, ok) in enumerate(patterns) for m in re.finditer(p, text or "") if ok(m)]
        expected = [(kind, start, end) for start, _, kind, end in sorted(spans)]
        assert [(s["kind"], s["start"], s["end"]) for s in found[i]["spans"] if s["kind"] != "random"] == expected


def test_random_strings_are_found_but_digests_and_names_are_not(spark):
    texts = ["key xK9v2QzT7mWp4RjL8nBc5YhD done", "md5 " + hashlib.md5(b"x").hexdigest().upper(),
             "id 123E4567-E89B-42D3-A456-426614174000", "get_user_account_settings_by_name_2", "internationalisation" * 2]
    found = by_id(secrets.scan_secrets(frame(spark, texts)))
    assert [[s["kind"] for s in found[i]["spans"]] for i in range(5)] == [["random"], [], [], [], []]


def test_random_keys_are_found_behind_words_and_without_digits(spark):
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    key = lambda chars, n: "".join(rng.choices(chars, k=n))
    before = ["", "/download/shared/documents/", "/account/verification/", "see_internal-documentation="]
    keys = [(b, key(letters + "0123456789", 20)) for b in before for _ in range(50)] + [(b, key(letters, 20)) for b in before for _ in range(20)]
    names = ["/download/shared/documents/internationalisation", "PYTHON_WORKER_FACTORY_SECRET_NAME", "/archive/documents/2024-01-02/12-34-56-78",
             "/download/shared/documents/123E4567-E89B-42D3-A456-426614174000"]
    found = by_id(secrets.scan_secrets(frame(spark, [f"é {b}{k} end" for b, k in keys] + names)))
    for i, (b, k) in enumerate(keys):
        spans = found[i]["spans"]
        assert len(spans) == 1 and spans[0]["start"] <= 2 + len(b) and spans[0]["end"] == 2 + len(b + k), b + k
    assert [found[len(keys) + i]["spans"] for i in range(len(names))] == [[]] * len(names)


def test_license_phrases_and_notices(spark):
    texts = ODD_TEXTS + ["x Licensed under the Apache License, Version 2.0. y", "CC-BY and cc by; General   Public\nLicense",
                         "Permission is hereby granted, free of charge, to any person obtaining a copy of THIS software and associated"
                         " documentation files, to deal in the Software without restriction", "the license of this software is free to use"]
    found = by_id(licenses.scan_licenses(frame(spark, texts)))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(texts):
        words = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = {(label, at) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()}
        assert found[i]["n_words"] == len(words)
        assert {(p["label"], p["word"]) for p in found[i]["phrases"]} == places
    n = len(ODD_TEXTS)
    assert [[(s["label"], s["start"]) for s in found[n + i]["notices"]] for i in range(4)] == [[("apache", 1)], [], [("mit", 0)], []]


def test_whole_licences_are_known_and_need_no_opening_sentence(spark):
    isc = """Copyright (c) 2020, A. Holder
# Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
# provided that the above copyright notice and this permission notice appear in all copies.
# THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
# WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
# CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
# NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
    whole = {}
    for label, text in licenses.load_notices():
        whole[label] = max(text, whole.get(label, ""), key=len)
    after = lambda label, words: whole[label][whole[label].index(words):]
    bsd = after("bsd", "Redistributions of source").replace("COPYRIGHT HOLDERS", "FIVE MADE UP WORDS HERE")
    texts = {"isc": isc, "cc0": whole["cc0"], "unlicense": whole["unlicense"], "gpl": "x " * 50 + whole["gpl"][9000:14000],
             "mit": after("mit", "The above copyright"), "bsd": bsd, "apache": after("apache", "2. Grant of Copyright")}
    found = by_id(licenses.scan_licenses(frame(spark, [*texts.values(), after("mit", "The above copyright")[:60]])))
    assert [[s["label"] for s in found[i]["notices"]] for i in range(len(texts) + 1)] == [[label] for label in texts] + [[]]
    scores = {label: found[i]["notices"][0]["score"] for i, label in enumerate(texts)}
    assert scores["cc0"] == scores["unlicense"] == 1 and scores["isc"] > 0.95 and 0.5 < scores["mit"] < 0.8 and scores["gpl"] < 0.3


def test_suffix_automaton_finds_the_longest_matches():
    rng = random.Random(2)
    for _ in range(200):
        stored = ["".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(3)]
        text = "".join(rng.choices("abcd", k=30))
        ends = {}  # by end: the longest match
        for end in range(1, len(text) + 1):
            ends[end] = max((n for n in range(end + 1) if any(text[end - n:end] in s for s in stored)), default=0)
        expected = [(e - n, e, {i for i, s in enumerate(stored) if text[e - n:e] in s}) for e, n in ends.items()
                    if n >= 2 and ends.get(e + 1, 0) != n + 1]
        assert licenses.SuffixAutomaton(stored).longest_matches(text, 2) == expected


def test_quality_statistics(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["\n".join(" ".join(rng.choices(["é", "b#", "c&d"], k=rng.randint(0, 12))) for _ in range(9)) for _ in range(60)]
    found = by_id(quality.quality_statistics(frame(spark, texts)))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        inside = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 5000 else set()
        filled = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(filled) - len(set(filled)), len(inside))
        assert tuple(found[i][n] for n in quality.STATISTICS[:5]) == expected


def test_quality_keeps_prose_and_drops_junk(spark):
    rng = random.Random(4)
    prose = [" ".join(rng.choices("the river runs past old stone walls and quiet green fields of grain".split(), k=60)) + "." for _ in range(80)]
    junk = [p.replace(" ", "### ") for p in prose[:10]] + [p.upper().replace(" ", "!! ") for p in prose[10:20]]
    docs = frame(spark, prose + junk + ["too short", None])
    kept = {i for i, r in by_id(quality.judge_quality(docs)).items() if r["kept"]}
    assert kept == set(range(80))
    again = quality.keep_good(docs)
    assert again.columns == docs.columns and {r["doc_id"] for r in again.collect()} == kept
    assert quality.keep_good(docs.limit(0)).count() == 0 and quality.judge_quality(docs.limit(0)).count() == 0


def test_words_repeated_in_a_row_are_not_kept(spark):
    rng = random.Random(11)
    prose = [" ".join(rng.choices("the river runs past old stone walls and quiet green fields of grain".split(), k=60)) + "." for _ in range(80)]
    echoes = " ".join(f"word{i} " * rng.randint(5, 7) for i in range(12))  # too few in a row for a repeated window
    docs = frame(spark, prose + [echoes])
    judged = by_id(quality.judge_quality(docs))
    assert not judged[80]["base_failed"] and {i for i, r in judged.items() if r["kept"]} == set(range(80))
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == set(range(80))


def test_votes_reveal_the_better_rules():
    rng = random.Random(5)
    truth = [rng.random() < 0.8 for _ in range(5000)]
    vote = lambda good, right: "+" if good == (rng.random() < right) else "-"
    patterns = ["".join(vote(t, right) for right in (0.95, 0.9, 0.9, 0.6)) for t in truth]
    model = quality.fit_votes({p: patterns.count(p) for p in set(patterns)}, {})
    assert np.mean([(model[p] >= 0.5) == t for p, t in zip(patterns, truth)]) > 0.95
    assert model["+++-"] > 0.9 > 0.5 > model["---+"]


def test_token_counts_equal_the_unigram_tokenizer(spark):
    from tokenizers import Tokenizer, models
    pieces = token_counts.load_pieces(scan.tokenizer_file("piece_bpe_32k.model"))
    byte_pieces = [(f"<0x{b:02X}>", -1e6) for b in range(256)]
    plain = Tokenizer(models.Unigram([("<unk>", min(pieces.values())), *byte_pieces, *pieces.items()], 0, True))
    rng = random.Random(6)
    bits = ["the", "Étoile", "einheitlich", "🙂", "中文", "x1y2", "  ", "\n", "!!", "tionnal", "ß"]
    texts = ODD_TEXTS[:5] + ODD_TEXTS[6:] + ["".join(rng.choice(bits) + rng.choice(["", " "]) for _ in range(12)) for _ in range(150)]
    found = by_id(token_counts.count_tokens(frame(spark, texts)))
    for i, text in enumerate(texts):
        expected = len(plain.encode("▁" + text.replace(" ", "▁")).ids) if text else 0
        assert found[i]["n_tokens"] == expected, text


def test_toxicity_is_learned(spark):
    rng = random.Random(7)
    calm, rude = [f"w{i}" for i in range(200)], ["idiot", "trash", "scum", "moron"]
    rows = [(i, " ".join(rng.choices(calm, k=40) + (rng.sample(rude, 3) if i % 5 == 0 else []))) for i in range(800)]
    docs = spark.createDataFrame(rows + [(None, None)], "doc_id LONG, text STRING")
    labels = spark.createDataFrame([(i, int(i % 2 == 0), int(i % 5 == 0)) for i in range(400)] + [(None, 1, 1), (3, 1, None)],
                                   "doc_id LONG, quality INT, toxic INT")
    chain = toxicity.train_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, chain).where("doc_id >= 400").collect()
    assert scored[0].asDict().keys() == {"doc_id", "p_quality", "p_toxic"}
    assert all((r["p_toxic"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in scored)
    nothing = toxicity.train_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, nothing).where("p_toxic > 0.1").count() == 0


@pytest.mark.parametrize("operator", [secrets.scan_secrets, licenses.scan_licenses, quality.quality_statistics, token_counts.count_tokens])
def test_empty_tables_and_repeated_rows(spark, operator):
    docs = frame(spark, ["same text"])
    assert operator(docs.limit(0)).count() == 0
    assert operator(docs.union(docs)).distinct().count() == 1
