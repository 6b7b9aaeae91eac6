"""Joins documents whose sets of word shingles are nearly equal.

Two sets link when their Jaccard similarity reaches a threshold.  The join is
exact.  It finds candidates by token-combination prefixes:

1. All shingles are counted in a hashed table of fixed size.  The table orders
   shingles from rare to frequent and marks a frequent class.
2. Similar sets share one of their first shingles in this order.  Rare ones are
   indexed alone.  If the first shared one is frequent, so is the second, within
   a prefix that is one longer: frequent shingles are indexed in pairs.
3. Sets under one key split where sizes differ too much to link.  What remains is
   tied to the smallest set of the bucket, its pivot.  Sets that share a key
   share a pivot, so comparing the sets of each pivot misses no link.
4. Most sets share a key by chance.  Each set has a sketch, its shingles counted in a few bins.  Sketches differ by no
   more than the sets do, so a set whose sketch is far from all others of its pivot links with none of them and is left out.
5. Sets of a pivot are compared if they share one of the rarest shingles that the
   pivot's sets have in common.  A set that already belongs to a component is not
   compared with that component again, so a family of near copies yields one link
   for each member, not one for each pair.

Equal sets are one node throughout, whatever number of documents has them.  Sets
and shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.operators.graph import connected_components

from .rows import COUNTS, ROW, counter_rows, packed, stored, summed, text_groups, unpacked, with_row_key
from .words import blocks, mix, split_words, window_hashes

#: The table of shingle counts has two to this power entries, whatever the size of the collection.
COUNTER_BITS = 21
#: Frequent shingles are indexed in pairs for sets up to this size; larger sets would have too many pairs.
PAIRED_UP_TO = 1024
#: Bytes of shingles compared in one task at most; the sets of a larger pivot meet in several tasks, part by part.
COMPARED_BYTES = 32 << 20
#: Bytes of shingles in one group of small families, on average.
FAMILIES_BYTES = 4 << 20
#: Sets compared with another one at a time.
SETS_AT_ONCE = 1024
#: Links that a task shortens at a time, before components are joined across tasks.
LINKS_PER_TASK = 1_000_000
#: Bins of a sketch.
SKETCH_BINS = 64
#: Sketches are compared for pivots with up to this many sets; larger ones are families of near copies.
SKETCHED_SETS = 1000
#: Rows to be compared are marked in a map of two to this power bits, so that other texts are not shuffled.
MAP_BITS = 24
_LEVELS = 256
_FREQUENT = 4 * _LEVELS


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in one array, and how many each text has."""
    words = split_words(texts, lower=True)
    hashes, counts, first = words.hashes(), words.counts, words.first
    grams = window_hashes(hashes, shingle)
    out, sizes = [], np.zeros(len(counts), np.int64)
    for d in np.flatnonzero(counts):
        if counts[d] >= shingle:
            own = np.sort(grams[first[d]:first[d + 1] - shingle + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:  # the whole sequence counts as one shingle
            own = mix(window_hashes(hashes[first[d]:first[d + 1]], int(counts[d])) + np.uint64(counts[d]))
        sizes[d] = len(own)
        out.append(own)
    return (np.concatenate(out) if out else np.zeros(0, np.uint64)), sizes


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _tally(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for block in blocks(batches):
            total += np.bincount(_slots(shingle_sets(block.column("text"), shingle)[0]), minlength=len(total))
        yield counter_rows(np.minimum(total, 2**31 - 1))

    return run


def frequency_levels(docs: DataFrame, shingle: int) -> np.ndarray:
    """How often the shingles of each table entry occur in the collection, in 256ths of the mean entry."""
    def levels(total: np.ndarray) -> np.ndarray:
        return np.minimum(total * _LEVELS // max(int(total.sum()) // len(total), 1), 65535).astype(np.uint16)

    return summed(docs.select("text").mapInArrow(_tally(shingle), COUNTS), levels)


def _index_keys(shingle: int, percent: int, levels):
    """Each text's size, set hash and index keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = levels.value if len(levels.value) else np.zeros(1 << COUNTER_BITS, np.uint16)
        for block in blocks(batches):
            tokens, sizes = shingle_sets(block.column("text"), shingle)
            ranks = level[_slots(tokens)]
            ends = np.cumsum(sizes)
            nodes, keys, held = np.zeros(len(sizes), np.int64), [], np.zeros(len(sizes), np.int64)
            digests = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens), dtype=np.uint64)])
            sketches = np.zeros((len(sizes), SKETCH_BINS), np.uint8)
            bins = (mix(tokens) % np.uint64(SKETCH_BINS)).astype(np.int64)
            for d in np.flatnonzero(sizes):
                n, a, b = int(sizes[d]), ends[d] - sizes[d], ends[d]
                sketches[d] = np.minimum(np.bincount(bins[a:b], minlength=SKETCH_BINS), 255)
                nodes[d] = mix(digests[b:b + 1] - digests[a:a + 1] + np.uint64(n)).view(np.int64)[0]
                prefix = n + (-percent * n // 100) + 1  # n - ceil(percent / 100 * n) + 1
                own, rank = tokens[a:b], ranks[a:b]
                if prefix + 1 < n:
                    near = rank <= np.partition(rank, prefix)[prefix]
                    own, rank = own[near], rank[near]
                order = np.argsort(rank, kind="stable")[:prefix + 1]  # ties by hash, as own is sorted
                own, frequent = own[order], rank[order] > _FREQUENT
                # Sets near the size limit are indexed both ways, as they may link across it.
                single = own[:prefix][~frequent[:prefix]] if 100 * n < PAIRED_UP_TO * percent else own[:prefix]
                keys.append(single)
                if n * percent <= 100 * PAIRED_UP_TO and frequent.any():
                    common = own[frequent]
                    i, j = np.triu_indices(len(common), 1)
                    keys.append(mix(common[i] * np.uint64(3) + common[j]))
                    held[d] += len(i)
                held[d] += len(single)
            cuts = np.concatenate([[0], np.cumsum(held)])
            yield pa.RecordBatch.from_arrays(
                [block.column(ROW), pa.array(sizes), pa.array(nodes, mask=sizes == 0),
                 packed(np.concatenate(keys) if keys else np.zeros(0, np.uint64), cuts), packed(sketches, np.arange(len(sizes) + 1))],
                names=[ROW, "n_shingles", "node", "keys", "sketch"])

    return run


def _deal_keys(groups: int):
    """Sends keys to their groups; of equal sets in a batch, one is sent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first = np.unique(batch.column("node").to_numpy(zero_copy_only=False), return_index=True)
            batch = batch.take(pa.array(np.sort(first)))
            keys = unpacked(batch.column("keys"), np.uint64)
            if not len(keys):
                continue
            held = pc.binary_length(batch.column("keys")).to_numpy(zero_copy_only=False) // 8
            owner = np.repeat(np.arange(batch.num_rows), held)
            part = (mix(keys) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            parts, cuts = np.unique(part[order], return_index=True)
            cuts, owner = np.append(cuts, len(part)), owner[order]
            nodes = batch.column("node").to_numpy(zero_copy_only=False).astype(np.int64)
            sizes = batch.column("n_shingles").to_numpy(zero_copy_only=False).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts), packed(keys[order], cuts), packed(nodes[owner], cuts), packed(sizes[owner], cuts)],
                names=["part", "keys", "nodes", "sizes"])

    return run


def _pivots(percent: int):
    def run(table: pa.Table) -> pa.Table:
        keys, nodes = unpacked(table["keys"], np.uint64), unpacked(table["nodes"], np.int64)
        sizes = unpacked(table["sizes"], np.int32).astype(np.int64)
        _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
        shared = times[which] > 1
        keys, nodes, sizes = keys[shared], nodes[shared], sizes[shared]
        order = np.lexsort((nodes, sizes, keys))
        keys, nodes, sizes = keys[order], nodes[order], sizes[order]
        new = np.ones(len(keys), bool)  # equal sets come from several batches
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        keys, nodes, sizes = keys[new], nodes[new], sizes[new]
        begins = np.ones(len(keys), bool)
        begins[1:] = (keys[1:] != keys[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])
        at = np.flatnonzero(begins)
        members = np.diff(np.append(at, len(keys)))
        pivot = np.repeat(np.minimum.reduceat(nodes, at), members) if len(at) else nodes
        several = np.repeat(members > 1, members)
        found = np.unique(np.stack([pivot[several], nodes[several]], 1), axis=0)
        return pa.table({"pivot": found[:, 0], "node": found[:, 1]})

    return run


def _near_sketches(percent: int):
    """Sets whose sketch is near enough to that of another set of their pivot."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("pivot")
        pivots, sizes = table["pivot"].to_numpy(), table["n"].to_numpy()
        sketches = unpacked(table["sketch"], np.uint8).reshape(-1, SKETCH_BINS).astype(np.int16)
        cuts = np.append(np.flatnonzero(np.concatenate([[True], pivots[1:] != pivots[:-1]])), len(pivots))
        near = np.zeros(len(pivots), bool)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            for k in range(a, b):
                apart = np.abs(sketches[a:b] - sketches[k]).sum(1, dtype=np.int64)
                # Linked sets differ in at most (100 - percent) / (100 + percent) of both sizes.
                near[k] = np.count_nonzero((100 + percent) * apart <= (100 - percent) * (sizes[a:b] + sizes[k])) > 1
        return table.select(["pivot", "node"]).filter(pa.array(near))

    return run


def _row_map(table: pa.Table) -> pa.Table:
    """The bits of one part of the map of rows."""
    slots = np.zeros(1 << 16, bool)
    slots[table["slot"].to_numpy() % len(slots)] = True
    return pa.table({"part": table["part"][:1], "bits": packed(np.packbits(slots), np.array([0, len(slots) // 8]))})


def _marked_rows(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts whose row key is in ``rows``, and a few others."""
    slot = F.pmod(F.col(ROW), F.lit(1 << MAP_BITS))
    parts = (rows.select(slot.alias("slot")).distinct().withColumn("part", F.floor(F.col("slot") / (1 << 16)))
             .groupBy("part").applyInArrow(_row_map, "part long, bits binary").collect())
    whole = np.zeros((1 << MAP_BITS - 16, 1 << 13), np.uint8)
    for part, bits in parts:
        whole[part] = np.frombuffer(bits, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(whole.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(ROW).to_numpy() & ((1 << MAP_BITS) - 1)
            marked = shared.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1
            yield batch.filter(pa.array(marked.astype(bool)))

    return texts.mapInArrow(run, texts.schema)


def _pivot_sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            tokens, sizes = shingle_sets(block.column("text"), shingle)
            places = block.column("places")
            times = pc.list_value_length(places).to_numpy(zero_copy_only=False)
            own = np.repeat(np.arange(len(sizes)), times)
            sets = packed(tokens, np.concatenate([[0], np.cumsum(sizes)]))
            flat = places.flatten()
            for k in range(0, len(own), 256):
                take = pa.array(own[k:k + 256])
                yield pa.RecordBatch.from_arrays(
                    [flat.field("part").slice(k, 256), flat.field("family").slice(k, 256), block.column("node").take(take), sets.take(take)],
                    names=["part", "family", "node", "tokens"])

    return run


def _positions(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after another."""
    length = end - begin
    return np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())


def _family_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that hold together each group of similar sets of one family.  Shingles are sorted in each set."""
    values = np.concatenate(sets)
    values.sort()
    values = np.unique(values[1:][values[1:] == values[:-1]])  # the shingles that sets have in common
    if not len(values):
        return
    sizes = np.array([len(own) for own in sets])
    places = (np.searchsorted(values, own) for own in sets)
    held = [at[values.take(at, mode="clip") == own].astype(np.int32) for at, own in zip(places, sets, strict=True)]
    starts = np.concatenate([[0], np.cumsum([len(own) for own in held])])
    tokens = np.concatenate(held)
    del held
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), np.diff(starts))

    def postings(open_sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kept = open_sets[owner]
        both = tokens[kept].astype(np.int64)
        both <<= 32
        both |= owner[kept]
        both.sort()
        return both.astype(np.int32), np.searchsorted(both, np.arange(len(values) + 1) << 32)

    def in_common(others: np.ndarray) -> np.ndarray:
        begin, end = starts[others], starts[others + 1]
        return np.add.reduceat(mine[tokens[_positions(begin, end)]], np.cumsum(end - begin) - end + begin, dtype=np.int64)

    mine = np.zeros(len(values), bool)
    unseen = np.ones(len(sets), bool)
    lists, edge = postings(unseen)
    left = listed = len(sets)
    for root in range(len(sets)):
        if not unseen[root]:
            continue
        unseen[root] = False
        left -= 1
        queue = [root]
        while queue:
            x = queue.pop()
            if left * 2 < listed:
                lists, edge = postings(unseen)
                listed = left
            own = tokens[starts[x]:starts[x + 1]]
            # A linked set lacks at most this many of them, so it has one of the rarest.
            spare = len(own) + -percent * sizes[x] // 100
            if spare < 0:
                continue
            rarest = own[np.argsort(edge[own + 1] - edge[own], kind="stable")[:spare + 1]]
            others = lists[_positions(edge[rarest], edge[rarest + 1])]
            others = np.unique(others[unseen[others]])
            if not len(others):
                continue
            mine[own] = True
            common = np.concatenate([in_common(others[k:k + SETS_AT_ONCE]) for k in range(0, len(others), SETS_AT_ONCE)])
            mine[own] = False
            near = others[100 * common >= percent * (sizes[x] + sizes[others] - common)]
            if len(near):
                unseen[near] = False
                left -= len(near)
                queue.extend(near.tolist())
                yield np.full(len(near), nodes[x]), nodes[near]


def _links(percent: int):
    """Links that hold together each group of similar sets of a family, one family after another."""

    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(own.as_buffer(), np.uint64) for own in table["tokens"]]
        members, rows = np.unique(np.stack([table["family"].to_numpy(), table["node"].to_numpy()], 1), axis=0, return_index=True)
        cuts = np.flatnonzero(np.diff(members[:, 0])) + 1
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for nodes, own in zip(np.split(members[:, 1], cuts), np.split(rows, cuts), strict=True):
            found.extend(_family_links(nodes, [sets[k] for k in own], percent))
        a, b = (np.concatenate(side) if found else np.zeros(0, np.int64) for side in (zip(*found, strict=True) if found else ((), ())))
        return pa.table({"node": a, "via": b})

    return run


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the links of a task by direct ones from each node to the smallest that it reaches through them."""
    table = pa.Table.from_batches(list(batches), pa.schema([("node", pa.int64()), ("via", pa.int64())]))
    nodes, ends = np.unique(np.concatenate([table["node"].to_numpy(), table["via"].to_numpy()]), return_inverse=True)
    a, b = ends[:table.num_rows], ends[table.num_rows:]
    label = np.arange(len(nodes))
    while len(a) and (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        for side in (label[a], label[b], a, b):
            np.minimum.at(label, side, low)
        label = label[label]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label] if len(nodes) else nodes)], names=["node", "via"])


def similar_documents(docs: DataFrame, percent: int = 80, shingle: int = 5, id_column: str = "doc_id") -> DataFrame:
    """Groups documents that are linked, directly or through others, by near-equal shingle sets.

    Sets A and B link when ``100 * |A and B| >= percent * |A or B|``; shingles are runs of ``shingle``
    words, with A-Z lower-cased.  Returns the row key, the id, ``n_shingles``, ``component_id``, the
    smallest id of the group, and ``first_row``, the row key of that document, for every row.

    A text with fewer words has one shingle, its whole sequence.  A text without words, or null, has
    none, links with nothing and is its own group.  Rows repeated in the table are members of the same
    group.  A null id is ignored when the smallest is taken, if the group has another.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50, at most 100")
    spark = docs.sparkSession
    keyed = with_row_key(docs.select(F.col(id_column), F.col("text").cast("string").alias("text")), id_column, "text")
    levels = spark.sparkContext.broadcast(frequency_levels(keyed, shingle))
    groups = text_groups(keyed)
    sets = stored(keyed.select(ROW, "text").mapInArrow(
        _index_keys(shingle, percent, levels), f"{ROW} long, n_shingles long, node long, keys binary, sketch binary"), "shingle-sets")
    members = stored(sets.where("node IS NOT NULL").select("node", "n_shingles", "keys")
                     .mapInArrow(_deal_keys(groups), "part long, keys binary, nodes binary, sizes binary")
                     .groupBy("part").applyInArrow(_pivots(percent), "pivot long, node long").distinct(), "pivots")
    sizes = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("n_shingles").alias("n"), F.min(ROW).alias(ROW))
    crowds = members.groupBy("pivot").agg(F.count("*").alias("crowd")).hint("rebalance")
    crowded = members.join(crowds, "pivot")
    sketches = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("n_shingles").alias("n"), F.min("sketch").alias("sketch"))
    near = (crowded.where(F.col("crowd") <= SKETCHED_SETS).join(sketches, "node")
            .groupBy(F.pmod("pivot", F.lit(groups)).alias("part")).applyInArrow(_near_sketches(percent), "pivot long, node long"))
    members = stored(near.union(crowded.where(F.col("crowd") > SKETCHED_SETS).select("pivot", "node")), "near-sets")
    placed = members.join(sizes, "node")
    # A pivot with more than fits one task is cut into parts; each pair of parts meets in a task of its own.
    cuts = members.join(sizes, "node").groupBy("pivot").agg(
        F.ceil(F.sum("n") * 8 / F.lit(COMPARED_BYTES // 2)).alias("cuts"), F.sum("n").alias("volume")).hint("rebalance")  # a large family can then be split
    # Each set of a pivot travels once for every part.
    parts = (cuts.agg(F.sum(F.col("volume") * F.col("cuts"))).first()[0] or 0) * 8 // FAMILIES_BYTES + 1
    own = F.pmod(F.col("node"), F.col("cuts"))
    family = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1),
                         lambda other: F.xxhash64("pivot", F.least(own, other), F.greatest(own, other)))
    places = (placed.join(cuts, "pivot").select(ROW, "node", F.explode(family).alias("family"))
              .groupBy(ROW, "node").agg(F.collect_list(F.struct(F.pmod("family", F.lit(parts)).alias("part"), "family")).alias("places")))
    places = stored(places, "set-places")
    # A broadcast would put both Python steps into one task, with a process for each, and Spark keeps these for later tasks.
    links = stored(_marked_rows(keyed.select(ROW, "text"), places).join(places.hint("merge"), ROW)
                   .mapInArrow(_pivot_sets(shingle), "part long, family long, node long, tokens binary")
                   .groupBy("part").applyInArrow(_links(percent), "node long, via long"), "set-links")
    short = links.repartition(links.count() // LINKS_PER_TASK + 1).mapInArrow(_shorten, "node long, via long").distinct()
    component = connected_components(short.select("node"), short)
    ids = keyed.select(ROW, id_column)
    rows = ids.join(sets.select(ROW, "n_shingles", "node").distinct(), ROW)
    grouped = rows.join(stored(component, "set-components"), "node", "left").withColumn(
        "group", F.coalesce("component", "node", F.xxhash64(ROW)))
    first = F.min(F.struct(F.col(id_column).isNull(), F.col(id_column).alias("id"), F.col(ROW).alias("row"))).alias("first")
    smallest = stored(grouped.groupBy("group").agg(first).select("group", "first.id", "first.row"), "smallest-ids")
    return grouped.join(smallest, "group").select(
        ROW, id_column, "n_shingles", F.col("id").alias("component_id"), F.col("row").alias("first_row"))


def drop_near_copies(docs: DataFrame, percent: int = 80, shingle: int = 5, id_column: str = "doc_id") -> DataFrame:
    """Keeps one row of each group of :func:`similar_documents`, the one with the smallest id, and all columns.

    Only rows that occur more than once are grouped to keep one of them; the texts of all others stay where they are
    as long as the list of near copies can be broadcast.
    """
    groups = similar_documents(docs, percent, shingle, id_column)
    marked = stored(groups.groupBy(ROW).agg(F.max(F.col(ROW) != F.col("first_row")).alias("copy"), F.count("*").alias("times"))
                    .where("copy OR times > 1"), "marked-rows")
    others = stored(marked.where("copy").select(ROW), "near-copies")
    repeated = stored(marked.where("NOT copy").select(ROW), "repeated-rows")
    rows = with_row_key(docs, id_column, "text")
    once = rows.join(others, ROW, "left_anti").join(repeated, ROW, "left_anti")
    return once.unionByName(rows.join(repeated, ROW, "left_semi").dropDuplicates([ROW])).drop(ROW)
