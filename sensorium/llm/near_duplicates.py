"""Groups near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1.  Equal texts are grouped by hash; one of them stands for all.
2.  BagMinHash signatures: every shingle runs Poisson processes over dyadic
    intervals of its weight (how often it stands in the text).  A point counts if
    its cell lies below the weight, so a heavier shingle adds points without
    changing the others, and two signatures agree in a component with
    probability equal to the weighted Jaccard similarity.
3.  Bands of the signature form buckets.  In each bucket all texts are compared
    with the one that shares most buckets with others; this links most of a
    large family with few comparisons.
4.  In buckets that still hold several classes, texts of different classes are
    compared by signature and, where that leaves it possible, by text, so that no
    link between classes is lost.

Comparisons by text use the exact overlap of the multisets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorium.llm.components import connected_components
from sensorium.llm.licenses import split_words
from sensorium.llm.scan import cut_lineage, scan_texts
from sensorium.session import ship_package

SHINGLE = 5
BANDS, ROWS, SIZE = 32, 6, 256  # 32 bands of 6 components find a pair of similarity 0.8 with probability 0.9999
BLOCK = 1000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the output function of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each run of five words; a shorter text is one shingle, one without words has none."""
    words = split_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = mix(total + GOLDEN + hashes[i:i + len(total)])
    return total


def counted(hashes: np.ndarray) -> np.ndarray:
    """Distinct numbers for the elements of a multiset: the n-th copies of equal shingles of two texts agree."""
    hashes = np.sort(hashes)
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    copy = np.arange(len(hashes)) - np.repeat(first, np.diff(np.r_[first, len(hashes)]))
    return hashes if len(first) == len(hashes) else mix(hashes + GOLDEN * copy.astype(np.uint64))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two results of ``counted``."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / max(1, len(a) + len(b) - shared)


def signatures(texts: list[np.ndarray], size: int = SIZE) -> np.ndarray:
    """BagMinHash signatures of several multisets of shingle hashes, one row of ``size`` numbers for each."""
    least = np.full((len(texts), size), np.inf)
    owner, seed, weight = [], [], []
    for i, hashes in enumerate(texts):
        shingles, counts = np.unique(hashes, return_counts=True)
        owner.append(np.full(len(shingles), i))
        seed.append(shingles)
        weight.append(counts)
    owner, seed, weight = map(np.concatenate, (owner, seed, weight))
    # one process for each dyadic interval of weights (0,1], (1,2], (2,4], ... that begins below the weight
    processes, low = [(owner, mix(seed), weight, np.zeros(len(seed)), np.ones(len(seed)))], 1
    while (more := weight > low).any():
        processes.append((owner[more], mix(seed[more] ^ np.uint64(low)), weight[more],
                          np.full(more.sum(), float(low)), np.full(more.sum(), float(low))))
        low *= 2
    owner, state, weight, start, length = map(np.concatenate, zip(*processes))
    time = np.zeros(len(state))
    while len(state):
        state = state + GOLDEN
        drawn = mix(state)
        time = time - np.log1p(-((drawn >> np.uint64(11)) * 2.0 ** -53)) / length
        drawn = mix(drawn + GOLDEN)
        part = (drawn >> np.uint64(40)) % np.uint64(size)
        cell = start + np.floor((drawn & np.uint64(0xFFFFFFFF)) * 2.0 ** -32 * length) + 1
        counts = cell <= weight
        np.minimum.at(least.reshape(-1), owner[counts] * size + part[counts].astype(np.int64), time[counts])
        limit = np.zeros(len(texts))
        alive = np.flatnonzero(np.bincount(owner, minlength=len(texts)))
        limit[alive] = least[alive].max(axis=1)
        going = time < limit[owner]  # later points of the others cannot lower any component
        owner, state, weight, start, length, time = (v[going] for v in (owner, state, weight, start, length, time))
    return least.view(np.uint64)


def describe_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, and the ``bands`` and ``sketch`` (one byte a component) of each text's signature."""
    schema = StructType.fromDDL("doc_id BIGINT, text_hash BINARY, bands ARRAY<BIGINT>, sketch BINARY")
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(schema)
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            bands, sketches, group, held = [None] * len(texts), [None] * len(texts), [], 0
            for i, text in enumerate(texts):
                if len(hashes := shingle_hashes(text)):
                    group.append((i, hashes))
                    held += len(hashes)
                if group and (held > 500_000 or i == len(texts) - 1):
                    signature = signatures([h for _, h in group])
                    joined = np.zeros((len(group), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    for row in range(ROWS):
                        joined = mix(joined + GOLDEN + signature[:, row * BANDS:(row + 1) * BANDS])
                    sketch = (mix(signature) & np.uint64(255)).astype(np.uint8)
                    for (at, _), band, bytes_ in zip(group, joined.view(np.int64), sketch):
                        bands[at], sketches[at] = band, bytes_.tobytes()
                    group, held = [], 0
            hashes = [xxhash.xxh3_128_digest(t) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.binary()), pa.array(bands, out.types[2]),
                                              pa.array(sketches, pa.binary())], schema=out)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def similar_pairs(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` of ids whose texts have at least the given similarity, compared exactly."""
    ship_package(pairs.sparkSession)
    both = (pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", F.col("text_a").cast("binary").alias("text_a"), F.col("text_b").cast("binary").alias("text_b")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, np.ndarray] = {}

        def of(text: bytes) -> np.ndarray:
            if text not in known:
                if len(known) > 500:
                    known.clear()
                known[text] = counted(shingle_hashes(text))
            return known[text]

        for batch in batches:
            mask = [similarity(of(a or b""), of(b or b"")) >= least
                    for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(list(batch.columns[:2]), ["a", "b"]).filter(pa.array(mask, pa.bool_()))

    return both.mapInArrow(run, "a BIGINT, b BIGINT")


def missing_links(members: DataFrame, least: float) -> DataFrame:
    """Pairs ``a``, ``b`` of different classes that similar texts in one bucket join, as many as it takes to join them.

    ``members``: ``band``, ``n`` (the bucket's size), ``node``, ``class_id``,
    ``bands``, ``sketch`` and ``text``.  Large buckets are dealt into blocks, and
    each pair of blocks is compared on its own.  A pair is compared only in the first
    bucket that it shares, and by text only if the sketches leave it possible: a
    similarity lower by four standard deviations is ruled out.
    """
    bound = (least - 4 * (least * (1 - least) / SIZE) ** 0.5) * SIZE
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = (members.withColumns({"block": block, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
             .select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block",
                     "node", "class_id", "bands", "sketch", F.col("text").cast("binary").alias("text"))
             .repartition("band", "i", "j").sortWithinPartitions("band", "i", "j"))
    ship_package(members.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}

        def shingles(node: int, texts: pa.ChunkedArray, at: int) -> np.ndarray:
            if node not in known:
                if len(known) > 2000:
                    known.clear()
                known[node] = counted(shingle_hashes(texts[at].as_py()))
            return known[node]

        def links(table: pa.Table) -> list[tuple[int, int]]:
            band, i, j = (table.column(c)[0].as_py() for c in ("band", "i", "j"))
            block, node, owner = (table.column(c).to_numpy() for c in ("block", "node", "class_id"))
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(node), SIZE)
            bands, text = np.stack(table.column("bands").to_numpy()), table.column("text")
            joined: dict[int, int] = {}

            def root(c: int) -> int:
                while c in joined:
                    c = joined[c]
                return c

            found, left, right = [], np.flatnonzero(block == i), np.flatnonzero(block == j)
            for c in np.unique(owner[left]):
                own, others = left[owner[left] == c], right[(owner[right] > c) if i == j else (owner[right] != c)]
                for at in range(0, len(own), 50):
                    part = own[at:at + 50]
                    x, y = np.nonzero((sketch[part][:, None, :] == sketch[others][None, :, :]).sum(2) >= bound)
                    x, y = part[x], others[y]
                    first = bands[x, (bands[x] == bands[y]).argmax(1)] == band
                    for a, b in zip(x[first], y[first]):
                        if ((one := root(owner[a])) != (two := root(owner[b]))
                                and similarity(shingles(node[a], text, int(a)), shingles(node[b], text, int(b))) >= least):
                            joined[one] = two
                            found.append((owner[a], owner[b]))
            return found

        def emit(table: pa.Table) -> Iterator[pa.RecordBatch]:
            if found := links(table):
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], ["a", "b"])

        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            keys = np.stack([table.column(c).to_numpy() for c in ("band", "i", "j")])
            edges = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1]
            for start, end in zip(edges, edges[1:]):
                yield from emit(table.slice(start, end - start))
            held = table.slice(edges[-1]) if len(table) else None  # the last group may go on in the next batch
        if held is not None:
            yield from emit(held)

    return dealt.mapInArrow(run, "a BIGINT, b BIGINT")


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``class_id`` for each row of ``docs``.

    Two documents are in one class if a chain of pairs with at least the given
    similarity connects them; ``class_id`` is the smallest ``doc_id`` of the class.
    Equal texts are always in one class; null texts count as empty.  Rows that
    repeat an id are one document.  Rows without an id take the class of an equal
    text, else null.  Other columns are ignored.
    """
    rows = cut_lineage(describe_texts(docs))
    nodes = cut_lineage(rows.groupBy("text_hash").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"),
                                                      F.first("sketch").alias("sketch")))
    buckets = nodes.where("node IS NOT NULL").select("node", F.explode("bands").alias("band"))
    sizes = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = cut_lineage(buckets.join(sizes, "band"))
    sought = buckets.groupBy("node").agg(F.sum("n").alias("shares"))
    text = docs.select(F.col("doc_id").cast("long").alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    texts = cut_lineage(text.join(sought.select("node").hint("shuffle_hash"), "node", "left_semi"))

    weight = F.col("shares") * 1024 + F.pmod(F.xxhash64("node"), F.lit(1024))  # the hash settles most ties
    hubs = buckets.join(sought, "node").groupBy("band").agg(F.max_by("node", weight).alias("hub"))
    pairs = (buckets.join(hubs, "band").where("node <> hub")
             .select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct())
    classes = connected_components(similar_pairs(pairs, texts, least)).withColumnRenamed("component", "class_id")

    class_id = F.coalesce("class_id", "node").alias("class_id")
    members = buckets.join(classes, "node", "left").select("band", "n", "node", class_id)
    mixed = members.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    members = (members.join(mixed.select("band"), "band", "left_semi")
               .join(nodes.select("node", "bands", "sketch"), "node").join(texts, "node"))
    joined = connected_components(missing_links(members, least)).withColumnRenamed("node", "class_id")

    by_text = (nodes.join(classes, "node", "left").select("text_hash", class_id).join(joined, "class_id", "left")
               .select("text_hash", F.coalesce("component", "class_id").alias("class_id")))
    return rows.select("doc_id", "text_hash").join(by_text, "text_hash").select("doc_id", "text_hash", "class_id")


def keep_one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one row for each class of near duplicates: the one with the smallest ``doc_id``.

    Different texts under one id are compared each on their own, since they may
    be parts of one document.  Rows without an id are kept, since none of them
    stands for a class.
    """
    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(F.struct(*docs.columns).alias("row"), doc_id.alias("id"), F.xxhash64(doc_id, "text").alias("part"))
    parts = docs.where(doc_id.isNotNull()).select(doc_id.alias("id"), F.xxhash64(doc_id, "text").alias("part"), "text")
    classes = (near_duplicate_classes(parts.select(F.col("part").alias("doc_id"), "text"), least)
               .select(F.col("doc_id").alias("part"), "class_id").dropDuplicates(["part"]))
    first = (parts.select("id", "part").join(classes, "part").groupBy("class_id").agg(F.min(F.struct("id", "part")).alias("first"))
             .select("first.part"))
    kept = (rows.where("id IS NOT NULL").join(first, "part", "left_semi")  # equal rows stand for one part
            .withColumn("n", F.row_number().over(Window.partitionBy("part").orderBy("id"))).where("n = 1").select("row"))
    return kept.union(rows.where("id IS NULL").select("row")).select("row.*")
