"""Line removal, packing, mixing, nearest vectors and near duplicates against plain versions, on made-up rows."""
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from sensorium.llm import components, lines, mixing, near_duplicates, neighbours, packing
from sensorium.llm.scan import tokenizer_file


def key_of(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


def test_shared_lines_stay_in_the_largest_document(spark):
    rng = random.Random(1)
    pool = ["Subscribe to our NEWSLETTER now", " subscribe to our newsletter NOW\t", "Ünïcode Línes are kept whole É", "short",
            "another line that is long enough", "", "x" * 19, "y" * 20]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 6))), 7, "row") for i in range(40)]
    rows += [(100, None, 7, "r"), (101, "", 7, "r"), (5, rows[5][1], 7, "r"), (None, pool[0] + "\nown", 7, "r")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, n_lines INT, lines STRING")
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key_of(line)) >= 20:
                holders[key_of(line)].add(i)
    shared = {k: max(ids) for k, ids in holders.items() if len(ids) >= 3}
    expected = Counter()
    for i, text, *_ in rows:
        parts = (text or "").split("\n")
        kept = [p for p in parts if shared.get(key_of(p), i) == i]
        expected[i, "\n".join(kept), len(parts), len(parts) - len(kept)] += 1
    out = lines.drop_shared_lines(docs)
    assert out.columns == ["doc_id", "text", "lines", "n_lines", "n_dropped"]
    assert Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in out.collect()) == expected
    assert lines.drop_shared_lines(docs.limit(0)).count() == 0


def test_packing_holds_every_token_once(spark):
    rng = random.Random(2)
    words = ["Straße", "it's", "the", "🙂", "x²", "Río!!", "áb", "<|endoftext|>", "42", "don't go", "ABC###", "\x1c", "İ"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 3, 50, 400]))), "s") for i in range(60)]
    rows += [(60, None, "s"), (61, "", "s"), (3, rows[3][1], "s"), (None, "no id", "s")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, length STRING")
    size = 256
    packed = packing.pack_documents(docs, size=size).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = Counter()
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for at in range(0, len(ids), size):
            part = np.array(ids[at:at + size], "<u4")
            expected[i, at, len(part), zlib.crc32(part.tobytes()), len(ids)] += 1
    assert Counter(tuple(r)[:5] for r in packed) == expected
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_histogram_packing_fills_sequences():
    rng = random.Random(3)
    counts = Counter(min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000))
    placed = packing.pack_histogram(counts, 2048)
    parts = defaultdict(list)
    for (length, rank, first, offset), after in zip(placed, placed[1:] + [(0, 0, 0, 0)]):
        for sequence in range(first, first + (after[1] if after[0] == length else counts[length]) - rank):
            parts[sequence].append((offset, offset + length))
    tokens = sum(length * n for length, n in counts.items())
    assert sum(end - start for spans in parts.values() for start, end in spans) == tokens
    for spans in parts.values():
        spans.sort()
        assert [start for start, _ in spans] == [0] + [end for _, end in spans[:-1]] and spans[-1][1] <= 2048
    assert tokens > 0.97 * 2048 * len(parts)


def test_mixing_reaches_the_target_weights(spark):
    rows = [(i, "x" * 99, "big" if i % 10 else "small", 5) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, copy INT")
    mixed = mixing.mix_sources(docs, {"big": 1.0, "small": 1.0}).cache()
    n = Counter(r["source"] for r in mixed.select("source").collect())
    assert abs(n["big"] / 10_000 - 1) < 0.05 and abs(n["small"] / 10_000 - 1) < 0.05
    times = Counter(Counter(r["doc_id"] for r in mixed.where("source = 'small'").collect()).values())
    assert abs(times[5] / 2000 - 0.1755) < 0.03  # Poisson with mean 5
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    order = [r["doc_id"] for r in mixed.select("doc_id").collect()]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.05
    assert sorted(mixing.mix_sources(docs, {"big": 1.0, "small": 1.0}).select("doc_id", "copy").collect()) == \
        sorted(mixed.select("doc_id", "copy").collect())


def test_mixing_odd_rows_and_large_rates(spark):
    rows = [(None, None, None)] * 3 + [(i, "a" * 1000, "a") for i in range(300)] + [(1000 + i, "b" * 9, "b") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING")
    mixed = mixing.mix_sources(docs, exponent=0.0)
    rate = {r["source"]: r["rate"] for r in mixing.source_rates(docs, exponent=0.0).collect()}
    n = Counter(r["source"] for r in mixed.select("source").collect())
    assert rate["b"] > 30 and abs(n["b"] / 300 / rate["b"] - 1) < 0.05
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((600, 24)).astype(np.float32)
    vectors[50:90] = vectors[7]  # repeated vectors: ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(1000, None), (1020, [0.0] * 24), (1040, [None] * 24), (1060, [float("nan")] * 24), (None, [1.0] * 24), (1080, [float("inf")] * 24)]
    table = spark.createDataFrame(rows + bad, "vec_id LONG, embedding ARRAY<FLOAT>")
    found = defaultdict(list)
    for r in sorted(neighbours.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10).collect(), key=lambda r: r["rank"]):
        found[r["query_id"]].append(r["vec_id"])
    exact = vectors.astype(float)
    assert sorted(found) == list(range(0, 600, 20))
    hits = 0
    for q in found:
        scores = (exact * exact[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]
        hits += len(set(best) & set(found[q]))
    assert hits / (10 * len(found)) > 0.99
    few = table.where("vec_id < 5")
    assert neighbours.nearest_vectors(few, few, k=10).count() == 20
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0


def test_repeated_ids_take_one_place_among_the_nearest(spark):
    rng = np.random.default_rng(9)
    vectors = rng.standard_normal((100, 16))
    rows = [(i, v) for i, v in enumerate(vectors)] * 2  # every row twice
    rows += [(7, vectors[0] * 3 + rng.standard_normal(16) / 9) for _ in range(40)]  # one id with many vectors close to a query
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id LONG, embedding ARRAY<DOUBLE>")
    found = defaultdict(list)
    for r in neighbours.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], round(r["score"], 9)))
    for q in range(0, 100, 20):
        products = defaultdict(lambda: -np.inf)
        for i, v in rows:
            products[i] = max(products[i], float(v @ vectors[q]))
        expected = sorted(((i, round(p, 9)) for i, p in products.items() if i != q), key=lambda x: (-x[1], x[0]))[:10]
        assert found[q] == expected


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)] + [(9, 9)]
    root = {}
    find = lambda x: x if root.get(x, x) == x else find(root[x])
    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    out = components.connected_components(spark.createDataFrame(edges, "a LONG, b LONG")).collect()
    nodes = {x for e in edges if e[0] != e[1] for x in e}
    assert {r["node"]: r["component"] for r in out} == {x: find(x) for x in nodes} and len(out) == len(nodes)


def test_components_that_are_stars_take_no_further_round(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "cut_lineage", lambda df: stored.append(df) or df.localCheckpoint())
    edges = spark.createDataFrame([(1, x) for x in range(2, 30)] + [(50, 40), (50, 40)], "a LONG, b LONG")
    out = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert out == {x: 1 for x in range(1, 30)} | {40: 40, 50: 40}
    assert len(stored) == 2  # the edges and the smallest neighbours


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(6)
    errors = []
    for _ in range(40):
        items = rng.integers(0, 2 ** 63, 60).astype(np.uint64)
        a, b = (np.repeat(items, rng.integers(0, 9, 60)) for _ in range(2))
        x, y = near_duplicates.signatures([a, b])
        errors.append((x == y).mean() - near_duplicates.similarity(near_duplicates.counted(a), near_duplicates.counted(b)))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.05


def shingles(text):
    words = re.findall(r"[a-z0-9]+", (text or "").lower())
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 60, 150]))]
        for _ in range(rng.choice([1, 4, 25])):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                words[rng.randrange(len(words))] = "new" + str(rng.random())[2:8]
            texts.append(" ".join(words))
    rows = list(enumerate(texts)) + [(500, None), (501, ""), (502, texts[0].upper()), (502, texts[0].upper()), (None, texts[0]), (None, "alone")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id LONG, text STRING, node INT")
    sets = {i: shingles(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}
    find = lambda x: x if root[x] == x else find(root[x])
    for a in sets:
        for b in sets:
            union = (sets[a] | sets[b]).total()
            if a < b and (not union or (sets[a] & sets[b]).total() >= 0.8 * union):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    out = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(out) == len(rows)
    assert {r["doc_id"]: r["class_id"] for r in out if r["doc_id"] is not None} == {i: find(i) for i in sets}
    assert sorted((r["class_id"] for r in out if r["doc_id"] is None), key=str) == [find(0), None]
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter({find(i) for i in sets}) + Counter({None: 2})
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_unrelated_texts_under_one_id_are_all_kept(spark):
    rng = random.Random(10)
    one, two, three = (" ".join(f"w{rng.randrange(500)}" for _ in range(80)) for _ in range(3))
    rows = [(3, one), (5, one + " end"), (5, two), (5, three), (5, three), (9, "start " + two)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert sorted(map(tuple, kept)) == sorted([(3, one), (5, two), (5, three)])
