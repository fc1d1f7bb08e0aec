"""Exact n-gram Jaccard join with signature trees.

Every document is the set of its distinct word shingles.  Two documents are
linked when the Jaccard similarity of their sets reaches a threshold.

1. Documents with equal sets form one class; only classes are compared.
2. Linked sets share most of their shingles, so a class with too many shingles
   that no other class has is linked with nothing and leaves here.
3. Blocks of classes that may be linked come from an exact filter: hashing
   shingles into more segments than two linked sets can differ in leaves them
   at least one equal segment, so a link never crosses two blocks.
4. Inside a block a signature tree holds documents at its leaves and, at each
   node, the OR of their shingle bitmaps and their size range.  A dual
   traversal drops node pairs whose largest possible overlap is too small and
   node pairs that are linked already; what is left is compared exactly.

Large blocks are cut into parts that share a few seed documents.  Documents
that stay apart from the main group of their block afterwards are compared
with every part of it, so nothing is lost and the work stays far from
quadratic in the size of a group of near copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varejo.llm.components import components, saved
from varejo.llm.hashing import U64, mix, shingle_sets, text_slices

PART_DOCS = 150
SEED_DOCS = 6
CHUNK_SIGNATURES = 400_000
CHUNK_SHINGLES = 2_000_000
MOST_CLASSES = 1 << 16
BUCKETS = 1 << 18
COUNT_SHARES = 16


def class_of(shingles: np.ndarray) -> int:
    """64-bit identity of a shingle set, as a signed long."""
    return int((mix(shingles + U64(1)).sum(dtype=U64) + U64(len(shingles))).astype(np.int64))


def size_class(n: int) -> tuple[int, int]:
    """Number and upper size bound of the size class that holds ``n``."""
    number, top = 0, 4
    while top < n:
        number, top = number + 1, top + (top + 1) // 2
    return number, top


def segment_signatures(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Signatures of which two linked sets always share one.

    Sets of at most U shingles with similarity t differ in at most
    k = 2U(1-t)/(1+t) of them, so of k + 1 + spare hash segments at least
    1 + spare are equal, whatever fixed part of all shingles is looked at.
    Leaving out ``common`` ones keeps texts apart that share only a widespread
    passage.  A set with more than ``spare`` empty segments could share just
    those; it adds signatures over all its shingles and, if that leaves too
    many empty as well, its smallest shingles, one of which any linked set has
    among its own smallest too.
    """
    n = len(shingles)
    rare = shingles[~common[(shingles & U64(BUCKETS - 1)).astype(np.int64)]]
    out = []
    number, top = size_class(n)
    while True:
        differ = (100 - percent) * 2 * top // (100 + percent)
        spare = 2 + differ // 6
        for part, members in enumerate((rare, shingles) if differ else ()):
            segment = ((members >> U64(32)) * U64(differ + 1 + spare)) >> U64(32)
            first = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1]))) if len(members) else segment
            if len(members):
                sums = np.add.reduceat(mix(members + U64(7)), first)
                out.append(mix(sums + mix(segment[first] + U64(2 * number + part << 40))))
            if differ + 1 + spare - len(first) <= spare:
                break
        else:
            if differ:
                smallest = shingles[:n - -(-percent * n // 100) + 1]
                out.append(mix(smallest ^ U64((number + 1) << 48)))
        if top * percent >= n * 100:
            return np.concatenate(out) if out else shingles[:0]
        number, top = number + 1, top + (top + 1) // 2


def shingle_classes(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, class_id) of every row, with a null class_id for
    texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            sets = [(len(s), class_of(s) if len(s) else None) for s in shingle_sets(texts, size)]
            columns = [pa.array(c, pa.int64()) for c in zip(*sets)]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "class_id"])

    return saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, class_id long"), "classes")


def own_shingles(docs: DataFrame, size: int) -> DataFrame:
    """(class_id, own): how many shingles of a class no other class has.

    A task cuts its classes into chunks.  The shingles of a chunk travel as
    packed 32-bit keys, each with the step to its class in the chunk; those that
    no other class has come back to the chunk, which adds them up.  So the bytes
    sent follow the number of shingles, however many partitions share the work.
    A shingle that repeats within a chunk is sent once for all its texts, so
    widespread shingles stay cheap.  Keys that collide only make ``own`` smaller.
    """
    targets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    alone = sole_keys(shingle_keys(docs, size, targets), targets)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, counts = {}, {}
        for batch in batches:
            for chunk, steps, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if ids:
                    classes[chunk] = np.frombuffer(ids, np.int64)
                if steps:
                    own = np.bincount(np.cumsum(np.frombuffer(steps, np.uint16), dtype=np.int64), minlength=MOST_CLASSES)
                    counts[chunk] = counts.get(chunk, 0) + own
        for chunk, own in counts.items():
            some = np.flatnonzero(own)
            yield pa.record_batch([pa.array(classes[chunk][some]), pa.array(own[some])], ["class_id", "own"])

    counted = alone.repartition(targets, "chunk").mapInArrow(add, "class_id long, own long")
    return saved(counted, "own").groupBy("class_id").agg(F.sum("own").alias("own"))


def shingle_keys(docs: DataFrame, size: int, targets: int) -> DataFrame:
    """The shingles of every chunk of classes, dealt by their hash: ``keys`` of
    one class with the ``steps`` from class to class, and keys ``shared`` within
    the chunk.  One more row a chunk holds its class ``ids``."""
    names = ["target", "chunk", "keys", "steps", "shared", "ids"]

    def target_of(keys: np.ndarray) -> np.ndarray:
        return ((keys >> U64(32)) * U64(targets) >> U64(32)).astype(np.int64)

    def pack(chunk: int, found: dict[int, np.ndarray]) -> pa.RecordBatch:
        sets = list(found.values())
        keys, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        ordered = np.sort(keys)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(shared):
            single = shared[np.minimum(np.searchsorted(shared, keys), len(shared) - 1)] != keys
            keys, owner = keys[single], owner[single]
        target = target_of(keys)
        order = np.lexsort((owner, target))
        keys, owner = keys[order].astype(np.uint32), owner[order]
        cuts = np.searchsorted(target[order], np.arange(targets + 1))
        shared_cuts = np.searchsorted(target_of(shared), np.arange(targets + 1))
        rows = [(chunk % targets, chunk, b"", b"", b"", np.array(list(found), np.int64).tobytes())]
        for t in range(targets):
            own, both = slice(cuts[t], cuts[t + 1]), shared[shared_cuts[t]:shared_cuts[t + 1]]
            if cuts[t + 1] > cuts[t] or len(both):
                rows.append((t, chunk, keys[own].tobytes(), np.diff(owner[own], prepend=0).astype(np.uint16).tobytes(),
                             both.astype(np.uint32).tobytes(), b""))
        return pa.record_batch([pa.array(c) for c in zip(*rows)], names)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total, chunk = {}, 0, TaskContext.get().partitionId() << 32
        for _, texts in text_slices(batches):
            for shingles in shingle_sets(texts, size):
                if len(shingles) and (node := class_of(shingles)) not in found:
                    found[node] = shingles
                    total += len(shingles)
                    if total > CHUNK_SHINGLES or len(found) == MOST_CLASSES:
                        yield pack(chunk, found)
                        found, total, chunk = {}, 0, chunk + 1
        if found:
            yield pack(chunk, found)

    return docs.select("text").mapInArrow(
        spread, "target long, chunk long, keys binary, steps binary, shared binary, ids binary")


def sole_keys(keys: DataFrame, targets: int) -> DataFrame:
    """(chunk, steps, ids): the classes whose keys occur nowhere else, one entry
    a key, and the class ids of every chunk."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, held, steps, shared = [], [], [], []
        for batch in batches:
            for chunk, own, gaps, both, ids in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if ids:
                    yield pa.record_batch([pa.array([chunk]), pa.array([b""]), pa.array([ids])], ["chunk", "steps", "ids"])
                else:
                    chunks.append(chunk)
                    held.append(np.frombuffer(own, np.uint32))
                    steps.append(np.frombuffer(gaps, np.uint16))
                    shared.append(np.frombuffer(both, np.uint32))
        if not chunks:
            return
        ends = np.cumsum([len(k) for k in held])
        # Key and position in one number: a plain sort brings equal keys together.
        entries = np.concatenate((*held, *shared, *shared)).astype(U64) << U64(32)
        del held, shared
        entries |= np.arange(len(entries), dtype=U64)
        entries.sort()
        same = entries[1:] >> U64(32) == entries[:-1] >> U64(32)
        alone = np.ones(len(entries), bool)
        alone[1:] &= ~same
        alone[:-1] &= ~same
        sole = np.zeros(len(entries), bool)
        sole[(entries[alone] & U64(0xFFFFFFFF)).astype(np.int64)] = True
        for chunk, gaps, end in zip(chunks, steps, ends):
            owner = np.cumsum(gaps, dtype=np.int64)[sole[end - len(gaps):end]]
            back = np.diff(owner, prepend=0).astype(np.uint16).tobytes()
            yield pa.record_batch([pa.array([chunk]), pa.array([back]), pa.array([b""])], ["chunk", "steps", "ids"])

    return keys.repartitionById(targets, F.col("target").cast("int")).mapInArrow(
        count, "chunk long, steps binary, ids binary")


def widespread(docs: DataFrame, size: int) -> np.ndarray:
    """Which of ``BUCKETS`` hash buckets hold shingles of far more texts than
    the average bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for _, texts in text_slices(batches):
            for shingles in shingle_sets(texts, size):
                np.add.at(counts, (shingles & U64(BUCKETS - 1)).astype(np.int64), 1)
        shares = [c.tobytes() for c in np.split(counts, COUNT_SHARES)]
        yield pa.record_batch([pa.array(range(COUNT_SHARES)), pa.array(shares)], ["share", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, share = None, None
        for batch in batches:
            for share, counts in zip(batch.column("share").to_pylist(), batch.column("counts").to_pylist()):
                counts = np.frombuffer(counts, np.int64)
                total = counts if total is None else total + counts
        if total is not None:
            yield pa.record_batch([pa.array([share]), pa.array([total.tobytes()])], ["share", "counts"])

    shares = docs.select("text").mapInArrow(run, "share long, counts binary")
    summed = shares.repartitionById(COUNT_SHARES, F.col("share").cast("int")).mapInArrow(add, "share long, counts binary")
    found = sorted(summed.collect())
    counts = np.frombuffer(b"".join(bytes(r["counts"]) for r in found), np.int64) if found else np.zeros(BUCKETS)
    mean = counts.mean()
    return counts > mean + 8 * np.sqrt(mean) + 8


def chain(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorts by key; returns distinct links between neighbours of equal key
    (two columns) and the positions of each key's first entry."""
    order = np.lexsort((nodes, keys))
    k, v = keys[order], nodes[order]
    same = k[1:] == k[:-1]
    pairs = np.stack([v[:-1][same], v[1:][same]], 1)
    pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
    return pairs, order, np.concatenate(([True], ~same)) if len(k) else np.zeros(0, bool)


def candidate_links(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """(a, b) links that join all classes sharing a segment signature.

    Each task first links its own classes and passes on one class for each
    signature, so a signature that many documents share stays cheap.  The
    signatures travel as packed arrays, one row per task and target.
    """
    targets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(signatures: list, nodes: list) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate(signatures)
        ids = np.repeat(np.array(nodes, np.int64), [len(s) for s in signatures])
        pairs, order, first = chain(keys, ids)
        keys, ids = keys[order][first], ids[order][first]
        target = ((keys >> U64(32)) * U64(targets) >> U64(32)).astype(np.int64)
        cuts = np.searchsorted(target, np.arange(targets + 1))
        links = np.array_split(pairs, targets)
        rows = [(t, keys[i:j].astype(np.uint32).tobytes(), ids[i:j].tobytes(), links[t].tobytes())
                for t, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i or len(links[t])]
        yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["target", "keys", "ids", "links"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures, nodes, total, seen = [], [], 0, set()
        for _, texts in text_slices(batches):
            for shingles in shingle_sets(texts, size):
                if len(shingles) and (node := class_of(shingles)) not in seen:
                    seen.add(node)
                    signatures.append(segment_signatures(shingles, percent, common))
                    nodes.append(node)
                    total += len(signatures[-1])
            if total > CHUNK_SIGNATURES:
                yield from pack(signatures, nodes)
                signatures, nodes, total, seen = [], [], 0, set()
        if total:
            yield from pack(signatures, nodes)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, links = [], [], [np.zeros((0, 2), np.int64)]
        for batch in batches:
            for k, i, pairs in zip(*(batch.column(c).to_pylist() for c in ("keys", "ids", "links"))):
                keys.append(np.frombuffer(k, np.uint32))
                ids.append(np.frombuffer(i, np.int64))
                links.append(np.frombuffer(pairs, np.int64).reshape(-1, 2))
        if keys:
            links.append(chain(np.concatenate(keys), np.concatenate(ids))[0])
            pairs = np.unique(np.concatenate(links), axis=0)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    packed = docs.select("text").mapInArrow(sign, "target long, keys binary, ids binary, links binary")
    return packed.repartitionById(targets, F.col("target").cast("int")).mapInArrow(match, "a long, b long")


class SignatureTree:
    """Documents in leaves of eight; every node covers a run of documents and
    keeps the OR of their bitmaps, their size range and the largest number of
    shingles that share a bit with another one of the same document."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        bits = min(4096, max(64, 1 << int(np.median(self.sizes)).bit_length()))
        maps = np.zeros((len(sets), bits), bool)
        for row, shingles in zip(maps, sets):
            row[(shingles & U64(bits - 1)).astype(np.int64)] = True
        packed = np.packbits(maps, axis=1).view(U64)
        hidden = self.sizes - np.bitwise_count(packed).sum(1)
        self.levels = []
        width = 1
        while True:
            at = np.arange(0, len(sets), width)
            self.levels.append((width, np.bitwise_or.reduceat(packed, at, axis=0),
                                np.minimum.reduceat(self.sizes, at), np.maximum.reduceat(self.sizes, at),
                                np.maximum.reduceat(hidden, at)))
            if len(at) == 1:
                break
            width *= 8

    def may_link(self, level: int, x: int, y: np.ndarray, percent: int) -> np.ndarray:
        """Which nodes ``y`` of a level can hold a document linked to one of ``x``."""
        _, maps, low, high, hidden = self.levels[level]
        overlap = np.bitwise_count(maps[x] & maps[y]).sum(1) + np.minimum(hidden[x], hidden[y])
        overlap = np.minimum(overlap, np.minimum(high[x], high[y]))
        return overlap * (100 + percent) >= percent * (low[x] + low[y])


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def tree_links(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join every pair of similar sets of different ``groups``.

    Dual traversal from the root pair; pairs of nodes that lie within one
    connected group are skipped, as no link among them would change it.
    """
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    sets, group = [sets[i] for i in order], np.unique(groups[order], return_inverse=True)[1]
    tree, links = SignatureTree(sets), []
    stack = [(len(tree.levels) - 1, 0, 0)]
    while stack:
        level, x, y = stack.pop()
        width = tree.levels[level][0]
        if level == 0:
            if group[x] != group[y]:
                shared = overlap(sets[x], sets[y])
                if 100 * shared >= percent * (len(sets[x]) + len(sets[y]) - shared):
                    links.append((order[x], order[y]))
                    group[group == group[y]] = group[x]
            continue
        one, two = group[x * width:(x + 1) * width], group[y * width:(y + 1) * width]
        if one[0] == two[0] and (one == one[0]).all() and (two == one[0]).all():
            continue
        below = len(tree.levels[level - 1][2])
        for i in range(x * 8, min(x * 8 + 8, below)):
            js = np.arange(max(y * 8, i + (level == 1)) if x == y else y * 8, min(y * 8 + 8, below))
            if len(js):
                stack += [(level - 1, i, j) for j in js[tree.may_link(level - 1, i, js, percent)].tolist()]
    return links


def linked_parts(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b) links inside each part.  ``rows`` has part, doc_id, group and
    text; documents of equal group are linked already."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sets, ids, groups = None, [], [], []

        def done() -> Iterator[pa.RecordBatch]:
            if len(set(groups)) > 1:
                links = tree_links(sets, np.array(groups, np.int64), percent)
                if links:
                    yield pa.record_batch([pa.array([ids[i] for i, _ in links], pa.int64()),
                                           pa.array([ids[j] for _, j in links], pa.int64())], ["a", "b"])

        for batch, texts in text_slices(batches):
            rows = zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "group")))
            for (key, doc, group), shingles in zip(rows, shingle_sets(texts, size)):
                if key != part:
                    yield from done()
                    part, sets, ids, groups = key, [], [], []
                if len(shingles):
                    sets.append(shingles)
                    ids.append(doc)
                    groups.append(group)
        yield from done()

    return (rows.repartition("part").sortWithinPartitions("part")
            .select("part", "doc_id", "group", "text").mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Words are lower-cased in A-Z; a document is the set of its distinct
    ``size``-word shingles (a shorter one has all its words as one shingle).
    Documents link when 100 * intersection >= percent * union; component_id is
    the smallest doc_id reachable over links.  Texts that are null or have no
    words have no shingles and link with nothing.  Rows with equal doc_id count
    as copies; a null doc_id links with nothing and has a null component.
    Sets are held as 64-bit hashes.
    """
    classes = shingle_classes(docs, size)
    reps = (classes.where("class_id is not null and doc_id is not null").groupBy("class_id")
            .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")))
    # The tables of classes, nodes and texts grow with the corpus, so their joins
    # deal both sides by key at every size; a broadcast would pass through the driver.
    linkable = (reps.join(own_shingles(docs, size).hint("merge"), "class_id", "left")
                .where(100 * F.coalesce("own", F.lit(0)) <= (100 - percent) * F.col("n_shingles")).select("doc_id"))
    near = saved(docs.select(F.col("doc_id").cast("long"), "text")
                 .join(linkable.distinct().hint("merge"), "doc_id"), "linkable")
    # Candidates and links are saved before components() reads them: chained,
    # every task would keep two Python workers at once.
    candidates = saved(candidate_links(near, size, percent, widespread(near, size)), "candidates")
    blocks = components(candidates).withColumnsRenamed({"node": "class_id", "component": "block"})
    sizes = blocks.groupBy("block").agg(F.ceil(F.count("*") / F.lit(PART_DOCS)).cast("long").alias("parts"))
    nodes = saved(blocks.join(sizes.hint("merge"), "block").join(reps.hint("merge"), "class_id")
                  .withColumn("part", F.pmod(F.xxhash64("class_id"), "parts")), "blocks")
    first = Window.partitionBy("block").orderBy(F.xxhash64("class_id", F.lit(1)))
    seeds = (nodes.where("parts > 1").withColumn("n", F.row_number().over(first)).where(F.col("n") <= SEED_DOCS)
             .select("class_id", F.lit(True).alias("seed")))
    texts = saved(near.join(nodes.join(seeds, "class_id", "left").hint("merge"), "doc_id"), "texts")
    every = F.when(F.col("seed"), F.expr("sequence(0L, parts - 1)")).otherwise(F.array("part"))
    parts = texts.withColumn("part", F.explode(every)).select(
        F.xxhash64("block", "part").alias("part"), "doc_id", F.col("doc_id").alias("group"), "text")
    links = saved(linked_parts(parts, size, percent), "links")
    groups = components(links)
    rest = saved(rest_links(texts, nodes, groups, size, percent), "links")
    links = links.unionByName(rest)
    joined = components(links).withColumnsRenamed({"node": "doc_id", "component": "component_id"})
    labels = reps.join(joined.hint("merge"), "doc_id", "left").select(
        "class_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    # Texts without words have no class; a key of their own spreads them.
    keyed = classes.withColumn("key", F.coalesce("class_id", F.xxhash64("doc_id")))
    own = F.col("doc_id").isNotNull() & F.col("class_id").isNotNull()
    return keyed.join(labels.withColumnRenamed("class_id", "key").hint("merge"), "key", "left").select(
        "doc_id", "n_shingles", F.when(own, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def rest_links(texts: DataFrame, nodes: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links across the parts of a large block.

    Linked sets differ in size by at most 100 / percent, so every block is cut
    into overlapping bands of set sizes; two documents that can be linked share
    one.  In each band, the documents outside its largest group are compared
    with all others.
    """
    nodes = nodes.where("parts > 1").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    # Slightly wider than the exact ratio, so rounding never parts two sizes.
    step = 1.001 * max(math.log(100 / percent), 0.001)
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / step)
    nodes = nodes.withColumn("band", F.explode(F.array(band, band + 1))).select(
        F.xxhash64("block", "band").alias("block"), "doc_id", F.coalesce("component", "doc_id").alias("group"))
    sizes = nodes.groupBy("block").agg(F.ceil(F.count("*") / F.lit(PART_DOCS)).cast("long").alias("parts"))
    nodes = saved(nodes.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(2)), "parts")),
                  "groups")
    main = (nodes.groupBy("block", "group").count().groupBy("block")
            .agg(F.max_by("group", F.struct("count", "group")).alias("main"),
                 (F.sum("count") - F.max("count")).alias("apart")).where("apart > 0")
            .withColumn("shares", F.ceil(F.col("apart") / F.lit(PART_DOCS)).cast("long")))
    rows = nodes.join(main, "block")
    share = F.pmod(F.xxhash64("doc_id"), "shares")
    sides = (rows.withColumn("share", F.explode(F.expr("sequence(0L, shares - 1)")))
             .unionByName(rows.where(F.col("group") != F.col("main")).withColumn("share", share)
                          .withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))))
    sides = sides.select(F.xxhash64("block", "part", "share").alias("part"), "doc_id", "group").distinct()
    large = texts.where("parts > 1").select("doc_id", "text")
    return linked_parts(sides.join(large, "doc_id"), size, percent)
