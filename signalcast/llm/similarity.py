"""Groups of documents whose word shingles overlap, found with signature trees.

1. Documents with equal shingle sets become one class.
2. Sets that could be similar enough are brought together.  Shingles fall into segments by their hash.  Two
   linked sets differ in at most D shingles, so of D + 1 + S segments at least S + 1 are equal in
   both.  Each set therefore leaves out S segments that other sets have too, in an order that is the same for
   all: one common segment remains in both.  A passage that many texts quote rarely fills more than S
   segments, so it does not bring them together.  Classes that share a remaining segment, directly or through
   others, form a grove.
3. Each grove is a signature tree.  A node holds the combined bitmap of all shingles below it and
   the range of set sizes.  The tree is searched against itself from the root; pairs of nodes whose
   greatest possible overlap is too small are dropped, and the sets below the others are compared exactly.

The first levels of large trees are searched with Spark joins, the lower ones inside tasks.  Links are only
used to join groups; they are never listed.  A large group of near copies fills many nodes of one tree.  Each
node is therefore compared with itself and the next one first; pairs of nodes that lie in one group by then
are settled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalcast.llm.batches import bound_batches
from signalcast.llm.graph import Groups, connected, near_pairs
from signalcast.llm.shingles import chunks, mix, shingle_sets
from signalcast.session import Workspace

WORDS_64 = 16
TREE_SHINGLES = 300_000
SET_COST = 200  # a set costs a task about as much as so many shingles more
LEAF = 8
LEAST_SPARE = 2
SPARE_PER_CENT = 15  # segments that a set may leave out, of the number that may differ
KEY_BITS = np.uint64((1 << 48) - 1)  # shorter keys take less room; one that two sets share by chance costs a comparison at most
LESS = 0.75  # sizes of one band: from this share of its upper end, or less for a lower similarity


class Bands:
    """Segment counts by set size, for a similarity of at least ``per_cent`` / 100.

    A band's segments serve pairs whose larger set lies in the band, so a set also takes part in the next
    band if it is large enough for partners there.
    """

    def __init__(self, per_cent: int, largest: int):
        self.per_cent = per_cent
        less = min(LESS, per_cent / 100)  # partners lie in the same band or the next
        ends = [2]
        while ends[-1] <= int(largest / less) + 2:
            ends.append(max(ends[-1] + 1, int(ends[-1] / less)))
        self.ends = np.array(ends)
        self.most_apart = (100 - per_cent) * 2 * (self.ends - 1) // (100 + per_cent)

    def of(self, sizes: np.ndarray, later: int) -> np.ndarray:
        """The band of each size, or the next one if partners can lie there; -1 for none."""
        own = np.searchsorted(self.ends, sizes, "right")
        if not later:
            return own
        smallest = -(-self.per_cent * self.ends[own] // 100)
        return np.where(sizes >= smallest, own + 1, -1)


def segment_keys(sets: list[np.ndarray], per_cent: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each set, a key for every segment, and the key's side: twice the number of shared keys that
    the set may leave out in that band, plus one in the next band.

    Empty segments have no key and count as left out.  A set with so many of them that a pair might agree in
    those alone has keys for them too and leaves out none.
    """
    sizes = np.array([len(s) for s in sets])
    keys: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)] for _ in sets]
    sides: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in sets]
    bands = Bands(per_cent, int(max(sizes, default=0)))
    for later in (0, 1):
        band = np.where(sizes > 0, bands.of(np.maximum(sizes, 1), later), -1)
        apart = np.where(band >= 0, bands.most_apart[band], 0)
        some = np.flatnonzero(apart > 0)  # otherwise only equal sets link
        if not len(some):
            continue
        values = np.concatenate([sets[i] for i in some])
        owner = np.repeat(some, sizes[some])
        spare = LEAST_SPARE + apart * SPARE_PER_CENT // 100
        parts = (apart + 1 + spare).astype(np.uint64)
        segment = ((values >> np.uint64(32)) * parts[owner]) >> np.uint64(32)
        first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(segment.astype(np.int64), prepend=-1) != 0))
        salt = mix(band.astype(np.uint64) + np.uint64(5))
        found = mix(np.add.reduceat(mix(values ^ np.uint64(0x5BD1E995)), first) + mix(segment[first] + salt[owner[first]]))
        full = np.bincount(owner[first], minlength=len(sets))
        left_out = spare - (parts.astype(np.int64) - full)
        for i, own in zip(some.tolist(), np.split(found, np.cumsum(full[some])[:-1]), strict=True):
            if left_out[i] < 0:
                taken = segment[first][owner[first] == i]
                empty = np.setdiff1d(np.arange(int(parts[i]), dtype=np.uint64), taken)
                own = np.concatenate([own, mix(mix(empty + salt[i]) + np.uint64(1))])
            keys[i].append(own)
            sides[i].append(np.full(len(own), 2 * max(left_out[i], 0) + later))
    return [np.concatenate(k) & KEY_BITS for k in keys], [np.concatenate(k) for k in sides]


def _set_key(values: np.ndarray) -> int:
    """One number for the whole set: equal for equal sets."""
    total = mix(values + np.uint64(3)).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(values))
    return int(mix(total).astype(np.int64)[0])


def _sketch(n: int, per_cent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, "text"):
                sets = shingle_sets(texts, n)
                keys, sides = segment_keys(sets, per_cent)
                ends = pa.array(np.cumsum([0, *map(len, keys)], dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys).view(np.int64))),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sides))),
                    ],
                    names=["id", "size", "class", "keys", "sides"],
                )

    return run


def _first_of_each(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the position where each one's run of equals starts."""
    new = np.diff(keys, prepend=keys[:1] ^ 1) != 0
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


OFFERED = "class long, place long, key long, side long"


def _offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks keys that several classes of one batch have, and sends only one of these classes to the key's place.

    The place is the key itself then, and ``key`` is null.  Keys known to be shared go anywhere.
    """
    for batch in batches:
        held = batch.column("keys")
        keys, sides = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("keys", "sides"))
        owners = np.repeat(batch.column("class").to_numpy(zero_copy_only=False), held.value_lengths().to_numpy(zero_copy_only=False))
        order = np.lexsort((owners, keys))
        keys, owners, sides = keys[order], owners[order].astype(np.int64), sides[order]
        new = np.ones(len(keys), bool)  # equal texts in one batch count once
        new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
        keys, owners, sides = keys[new], owners[new], sides[new]
        if not len(keys):
            continue
        first = _first_of_each(keys)
        lead = first == np.arange(len(keys))
        shared = np.bincount(first, minlength=len(keys))[first] > 1
        spread = mix((keys ^ owners).view(np.uint64)).view(np.int64)
        for place, rows, known in ((keys, lead, False), (spread, shared, True)):
            key = pa.array(keys[rows]) if known else pa.nulls(int(rows.sum()), pa.int64())
            columns = [pa.array(owners[rows]), pa.array(place[rows]), key, pa.array(sides[rows])]
            yield pa.RecordBatch.from_arrays(columns, names=["class", "place", "key", "side"])


def _keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys that more than one class has; rows come sorted by place and class."""
    waiting = None  # the last key's only class so far
    last = None  # the last key, if several classes have it
    for batch in batches:
        yield batch.filter(batch.column("key").is_valid()).select(["class", "key", "side"])
        rest = batch.filter(batch.column("key").is_null()).select(["class", "place", "side"])
        if not rest.num_rows:
            continue
        own, keys, sides = (c.to_numpy(zero_copy_only=False) for c in rest.columns)
        if waiting is not None:
            own, keys, sides = (np.append(w, c) for w, c in zip(waiting, (own, keys, sides), strict=True))
        first = _first_of_each(keys)
        shared = np.zeros(len(keys), bool)
        shared[first[own != own[first]]] = True
        shared = shared[first] | (keys == last if last is not None else False)
        yield pa.RecordBatch.from_arrays([pa.array(c[shared]) for c in (own, keys, sides)], names=["class", "key", "side"])
        last, waiting = (keys[-1], None) if shared[-1] else (None, (own[-1], keys[-1], sides[-1]))


def _remaining_keys(sketches: DataFrame) -> DataFrame:
    """``class`` and ``keys``: the shared keys of each class without those that it may leave out.

    Keys that only one class has come first in the common order and link nothing.
    """
    offered = sketches.select("class", "keys", "sides").mapInArrow(_offer, OFFERED)
    shared = offered.repartition("place").sortWithinPartitions("place", "class").mapInArrow(_keep_shared, "class long, key long, side long")
    held = shared.groupBy("class", "side").agg(F.sort_array(F.collect_set("key")).alias("keys"))
    left_out = F.floor(F.col("side") / 2).cast("int")
    return held.where(F.size("keys") > left_out).select("class", F.slice("keys", left_out + 1, F.size("keys")).alias("keys"))


POOLED = "key long, a long, b long"


def _rows(key: np.ndarray, a: np.ndarray, b: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(a), b], names=["key", "a", "b"])


def _pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links classes that share a key in one batch, and passes only one of them on under that key."""
    for batch in batches:
        held = batch.column("keys")
        keys = held.flatten().to_numpy(zero_copy_only=False)
        owners = np.repeat(batch.column("class").to_numpy(zero_copy_only=False), held.value_lengths().to_numpy(zero_copy_only=False))
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order].astype(np.int64)
        first = _first_of_each(keys) if len(keys) else np.zeros(0, np.int64)
        lead = first == np.arange(len(keys))
        yield _rows(keys[lead], owners[lead], pa.nulls(int(lead.sum()), pa.int64()))
        links = np.unique(np.stack([owners[~lead], owners[first[~lead]]], 1), axis=0)
        links = links[links[:, 0] != links[:, 1]]
        yield _rows(links[:, 0].copy(), links[:, 0].copy(), pa.array(links[:, 1].copy()))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each class with the first one under the same key; rows come sorted by key."""
    last_key, last = None, None
    for batch in batches:
        done = batch.filter(batch.column("b").is_valid())
        yield pa.RecordBatch.from_arrays([done.column("a"), done.column("b")], names=["a", "b"])
        rest = batch.filter(batch.column("b").is_null())
        if not rest.num_rows:
            continue
        keys, own = (rest.column(c).to_numpy(zero_copy_only=False) for c in ("key", "a"))
        lead = own[_first_of_each(keys)].copy()
        if last_key is not None:
            lead[keys == last_key] = last
        last_key, last = keys[-1], lead[-1]
        linked = lead != own
        yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(lead[linked])], names=["a", "b"])


def _bits(values: np.ndarray, words: int) -> np.ndarray:
    """A bitmap of 64 * ``words`` bits with the bits of all values set."""
    at = np.unique((values >> np.uint64(20)) % np.uint64(64 * words)).astype(np.int64)
    flags = np.zeros(64 * words, np.uint8)
    flags[at] = 1
    return np.packbits(flags).view(np.uint64)


def _heaviest_bit(values: np.ndarray, words: int) -> int:
    """Most values of one set that share a bit: a common bit stands for at most so many common values."""
    return int(np.bincount(((values >> np.uint64(20)) % np.uint64(64 * words)).astype(np.int64)).max())


class _Tree:
    """A signature tree over some sets, in order of size; node i has children 2i + 1 and 2i + 2."""

    def __init__(self, sets: list[np.ndarray], words: int):
        self.sets, self.sizes = sets, [len(s) for s in sets]
        self.nodes: dict[int, tuple] = {}
        bits = np.array([_bits(s, words) for s in sets])
        heavy = [_heaviest_bit(s, words) for s in sets]
        self._build(0, 0, len(sets), bits, heavy)

    def _build(self, node: int, start: int, end: int, bits: np.ndarray, heavy: list[int]) -> None:
        sizes = self.sizes[start:end]
        self.nodes[node] = (start, end, np.bitwise_or.reduce(bits[start:end]), max(heavy[start:end]), min(sizes), max(sizes))
        if end - start > LEAF:
            middle = (start + end) // 2
            self._build(2 * node + 1, start, middle, bits, heavy)
            self._build(2 * node + 2, middle, end, bits, heavy)


def _search(left: _Tree, right: _Tree, per_cent: int, groups: Groups, shift: int) -> None:
    """Joins the groups of all linked sets of two trees; ``shift``: number of the right tree's first set."""
    stack = [(0, 0)]
    while stack:
        i, j = stack.pop()
        a, b = left.nodes[i], right.nodes[j]
        # Common / union >= t means common >= t / (1 + t) of both sizes together.
        overlap = min(a[5], b[5], int(np.bitwise_count(a[2] & b[2]).sum()) * min(a[3], b[3]))
        if (100 + per_cent) * overlap < per_cent * (a[4] + b[4]) or 100 * min(a[5], b[5]) < per_cent * max(a[4], b[4]):
            continue
        tops = {groups.top(x) for x in range(a[0], a[1])} | {groups.top(shift + x) for x in range(b[0], b[1])}
        if len(tops) == 1:
            continue
        down_a, down_b = 2 * i + 1 in left.nodes, 2 * j + 1 in right.nodes
        if down_a or down_b:
            rows = (2 * i + 1, 2 * i + 2) if down_a else (i,)
            columns = (2 * j + 1, 2 * j + 2) if down_b else (j,)
            stack += [(r, c) for r in rows for c in columns if left is not right or i != j or r <= c]
            continue
        for x in range(a[0], a[1]):
            for y in range(max(b[0], x + 1) if left is right else b[0], b[1]):
                small, large = sorted((left.sizes[x], right.sizes[y]))
                if 100 * small < per_cent * large or groups.top(x) == groups.top(shift + y):
                    continue
                both = np.concatenate([left.sets[x], right.sets[y]])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= per_cent * (small + large - common):
                    groups.join(x, shift + y)


def _link_trees(per_cent: int):
    def run(rows: pa.Table) -> pa.Table:
        held: dict[tuple, dict[int, list]] = {}
        known = dict(zip(rows.column("id").to_pylist(), rows.column("top").to_pylist(), strict=True))
        for row in rows.select(["tree", "a", "b", "node", "id", "shingles"]).to_pylist():
            held.setdefault((row["tree"], row["a"], row["b"]), {}).setdefault(row["node"], []).append(
                (row["id"], np.frombuffer(row["shingles"], np.uint64))
            )
        ids, roots = [], []
        for sides in held.values():
            sides = [sorted(side, key=lambda s: (len(s[1]), s[0])) for _, side in sorted(sides.items())]
            largest = max(len(s) for side in sides for _, s in side)
            words = 1 << max(3, (largest // 8).bit_length())
            trees = [_Tree([s for _, s in side], words) for side in sides]
            own = [i for side in sides for i, _ in side]
            groups = Groups(len(own))
            first: dict[int, int] = {}
            for i, row_id in enumerate(own):
                groups.join(first.setdefault(known[row_id], i), i)
            for i, tree in enumerate(trees if len(trees) == 1 else trees[:1]):
                _search(tree, trees[-1], per_cent, groups, 0 if len(trees) == 1 else len(sides[i]))
            tops = [groups.top(i) for i in range(len(own))]
            ids += [own[i] for i, t in enumerate(tops) if t != i]
            roots += [own[t] for i, t in enumerate(tops) if t != i]
        return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array(roots, pa.int64())})

    return run


def _fetch(n: int):
    """The shingles of each class's first document, with their bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, "text"):
                sets = shingle_sets(texts, n)
                right = pa.array([len(s) > 0 and _set_key(s) == k for s, k in zip(sets, part.column("class").to_pylist(), strict=True)])
                made = pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in ("id", "class", "tree", "node")),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                        pa.array([_bits(s, WORDS_64).view(np.int64).tolist() for s in sets], pa.list_(pa.int64())),
                        pa.array([_heaviest_bit(s, WORDS_64) if len(s) else 0 for s in sets], pa.int64()),
                    ],
                    names=["id", "class", "tree", "node", "size", "shingles", "bits", "heavy"],
                )
                yield made.filter(right)

    return run


SETS = "id long, class long, tree long, node long, size long, shingles binary, bits array<long>, heavy long"


def similar_groups(df: DataFrame, row_id: str, text: str, words: int = 5, per_cent: int = 80) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document.

    Two documents link when the shared part of their sets of ``words``-word shingles is at least
    ``per_cent`` of the union; ``component_id`` is the smallest id reachable over links.  A text with fewer words
    has one shingle, its whole sequence; null, empty and blank texts have none and link with nothing.
    Rows with equal ids are one document if their texts are equal.  An empty table gives an empty result.
    """
    if not 0 < per_cent <= 100:
        raise ValueError("per_cent must be above 0 and at most 100")
    bound_batches(df.sparkSession)
    spark = df.sparkSession
    work = Workspace(spark, "similar-groups")
    docs = df.select(F.col(row_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sketches = work.table(docs.mapInArrow(_sketch(words, per_cent), "id long, size long, class long, keys array<long>, sides array<long>"), "sketches")
    pooled = _remaining_keys(sketches.where("class is not null")).mapInArrow(_pool, POOLED)
    met = pooled.repartition("key").sortWithinPartitions("key", "a").mapInArrow(_meet, "a long, b long")
    groves = connected(met, work, "groves")
    classes = work.table(
        sketches.where("class is not null").groupBy("class").agg(F.min("id").alias("id"), F.max("size").alias("size")), "classes"
    )
    # Nodes of a grove's tree that fit into a task: neighbours in size, with a bounded number of shingles.
    so_far = F.sum(F.col("size") + SET_COST).over(Window.partitionBy("tree").orderBy("size", "id").rowsBetween(Window.unboundedPreceding, 0))
    members = classes.join(groves.select(F.col("node").alias("class"), F.col("component").alias("tree")), "class")
    members = members.withColumn("node", F.floor(so_far / TREE_SHINGLES)).select("id", "class", "tree", "node")
    members = work.table(members, "members")
    small = members.count() <= 2_000_000  # 32 bytes each
    texts = docs.join(F.broadcast(members) if small else members, "id")
    sets = work.table(texts.mapInArrow(_fetch(words), SETS).dropDuplicates(["class"]), "sets")

    combine = {f"b{i}": F.bit_or(f"b{i}") for i in range(WORDS_64)}
    combine |= {"heavy": F.max("heavy"), "least": F.min("least"), "most": F.max("most")}
    leaves = sets.select(
        "tree", "node", "heavy", F.col("size").alias("least"), F.col("size").alias("most"),
        *(F.col("bits")[i].alias(f"b{i}") for i in range(WORDS_64)),
    )
    leaves = work.table(leaves.groupBy("tree", "node").agg(*(c.alias(n) for n, c in combine.items())), "leaves")

    def may_overlap(a: Column, b: Column) -> Column:
        shared = sum((F.bit_count(a[f"b{i}"].bitwiseAND(b[f"b{i}"])) for i in range(WORDS_64)), F.lit(0))
        overlap = F.least(a["most"], b["most"], shared * F.least(a["heavy"], b["heavy"]))
        return (overlap * (100 + per_cent) >= per_cent * (a["least"] + b["least"])) & (
            F.least(a["most"], b["most"]) * 100 >= per_cent * F.greatest(a["least"], b["least"])
        )

    pairs = near_pairs(leaves, combine, may_overlap, work)
    # Trees of one node share tasks; a pair of nodes of a larger tree has one of its own.
    large = leaves.where("node > 0").select("tree").distinct().withColumn("large", F.lit(True))
    shares = int((sets.agg(F.sum(F.col("size") + SET_COST)).first()[0] or 0) // TREE_SHINGLES) + 1

    def links(pairs: DataFrame, grouped: DataFrame) -> DataFrame:
        placed = pairs.join(large, "tree", "left").withColumn(
            "task", F.when(F.col("large"), F.xxhash64("tree", "a", "b")).otherwise(F.pmod(F.xxhash64("tree"), F.lit(shares)))
        )
        sides = placed.select("task", "tree", "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("node"))
        routed = sides.join(grouped.select("tree", "node", "id", "shingles", "top"), ["tree", "node"])
        return routed.groupBy("task").applyInArrow(_link_trees(per_cent), "a long, b long")

    groups = connected(links(pairs.where("b <= a + 1"), sets.withColumn("top", F.col("id"))), work, "groups")
    far = pairs.where("b > a + 1")
    if not far.isEmpty():
        groups = work.table(groups, "near-groups")
        top = F.coalesce("component", "id").alias("top")
        tops = work.table(members.join(groups.withColumnRenamed("node", "id"), "id", "left").select("tree", "node", "id", top), "tops")
        whole = tops.groupBy("tree", "node").agg(F.min("top").alias("top"), F.max("top").alias("last")).where("top = last")
        settled = far.join(whole.select("tree", F.col("node").alias("a"), "top"), ["tree", "a"]).join(
            whole.select("tree", F.col("node").alias("b"), "top"), ["tree", "b", "top"]
        )
        open_pairs = work.table(far.join(settled.select("tree", "a", "b"), ["tree", "a", "b"], "left_anti"), "open-pairs")
        if not open_pairs.isEmpty():
            more = links(open_pairs, sets.join(tops, ["tree", "node", "id"]))
            known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = connected(known.unionByName(more), work, "all-groups")
    named = classes.join(groups, classes.id == groups.node, "left").select(
        "class", F.coalesce("component", "id").alias("component_id")
    )
    found = sketches.select("id", "size", "class").join(named, "class", "left")
    return work.result(
        found.select(F.col("id").alias(row_id), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
    )
