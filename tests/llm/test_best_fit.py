"""Best-fit packing against a plain search of all open sequences, and as a whole, on made-up texts."""
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from sensorium.llm import best_fit
from sensorium.llm.scan import tokenizer_file


def test_places_equal_a_plain_search():
    rng = random.Random(24)
    size, limit = 100, 5
    for _ in range(50):
        sequences, free = best_fit.OpenSequences(size, limit), []
        for _ in range(200):
            length = min(size, int(rng.expovariate(1 / 30)) + 1)
            space = min((f for f in free if f >= length), default=size)
            if space in free:
                free.remove(space)
            elif len(free) == limit:
                free.remove(min(free))
            free += [space - length] * (length < space)
            assert sequences.place(length)[1] == size - space
            assert Counter(free) == Counter({f: len(s) for f, s in enumerate(sequences.by_free) if s})


def test_documents_stay_whole(spark):
    rng = random.Random(25)
    words = ["Straße", "it's", "the", "🙂", "42", "ABC###", "Río!!"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 3, 40, 90, 700]))), 1) for i in range(80)]
    rows += [(90, None, 1), (91, "", 1), (3, rows[3][1], 1), (3, rows[3][1], 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, piece INT")
    size, expected = 256, Counter()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for at in range(0, len(ids), size):
            part = np.array(ids[at:at + size], "<u4")
            expected[i, at // size, at, len(part), zlib.crc32(part.tobytes()), len(ids)] += 1
    packed = best_fit.pack_whole_documents(docs, size=size).collect()
    assert Counter(tuple(r)[:6] for r in packed) == expected
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    assert len(sequences) < 1.15 * sum(r["length"] for r in packed) / size
    assert best_fit.pack_whole_documents(docs.limit(0)).count() == 0
