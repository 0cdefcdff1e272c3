"""Exact near-duplicate groups by Jaccard similarity of word shingles.

Jaccard distance is a metric, so a document's distance to a pivot bounds its distance to every
other document around that pivot. The join works in three steps:

1. Documents are placed around pivots. Two similar documents must share one of the few shingles
   that head their lists when shingles are ordered from rare to frequent. Documents with a
   heading shingle in common belong to the region of the smallest of them, the pivot. Nearly all
   heading shingles occur in one document only, so short digests of them are counted first, and
   only those that occur again are moved together with the names of their documents.
2. A region that is too large for one task is cut into rings by distance to its pivot. Linked
   documents lie in the same or in neighbouring rings, so each ring also receives copies of the
   documents of the ring inside it. Rings choose new pivots and are cut again.
3. A small region is joined inside one task: every document in turn is a pivot, and documents
   that the triangle inequality rules out, or that are already connected, are not compared.

Frequencies come from a count sketch of fixed size over all documents. They only decide the
order of shingles, so collisions in the sketch cost time but never a link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.byte_text import mix, shingle_sets
from emporium.llm.components import connected_components
from emporium.llm.workspace import Workspace, add_up, frequent_keys, join_spread, packed

#: Counters of the shingle frequency sketch (4 bytes each) for each document, and their most. The
#: fewer shingles share a counter, the fewer frequent ones head a list and have to be joined.
SKETCH_SHARE = 32
SKETCH_MOST = 1 << 24
#: Least and most bits, as powers of two, of the filters that pick what a later pass needs (at most 32 MB).
FILTER_BITS = (20, 28)
#: Digests of heading shingles that one task compares, and that one task holds before it sends them.
DIGESTS_COMPARED = 500_000
DIGESTS_HELD = 4_000_000
#: Hash buckets of a set's outline, one byte each.
OUTLINE = 256
#: Regions of more documents are not thinned out by outlines.
OUTLINED_MEMBERS = 2000
#: Shingles of all documents in a region that one task joins.
REGION_SHINGLES = 400_000
#: Times a large region is cut by distance before it is cut into blocks.
RING_LEVELS = 2
#: Turns in which small regions are joined, so that only a part of the copied shingle sets is on disk at once.
JOIN_TURNS = 2


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 75,
                          region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable through links, for
    each input row. Null and empty texts have no shingles and stand alone. Rows with equal
    shingle sets always belong together. A null ``doc_id`` is kept and never names a group of
    others; repeated rows give repeated results. An empty table gives an empty result.
    """
    return _grouped_rows(docs, words, percent, region_shingles).select("doc_id", "n_shingles", "component_id")


def _grouped_rows(docs: DataFrame, words: int = 5, percent: int = 75, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """The groups with ``text_id``, a hash of the row's text, and ``root``, which differs for each group.

    Groups can share a ``component_id`` where a ``doc_id`` repeats. All texts without shingles have one root.
    """
    work = Workspace(docs.sparkSession, "jaccard")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_id"))
    counters = min(SKETCH_MOST, max(1 << 16, SKETCH_SHARE * docs.count()))
    profile = work.write(texts.mapInArrow(
        _profiler(words, counters), "doc_id long, text_id long, n_shingles long, set_id long, part binary"), "profile")
    counts = add_up(profile.where("part is not null").select("part"), counters, np.uint32)
    # The sketches of all tasks take far more room than the rows, which are needed to the end.
    sets = work.write(profile.where("part is null").drop("part"), "sets")
    work.drop("profile")

    frequency = docs.sparkSession.sparkContext.broadcast(counts)
    expected = (sets.agg(F.sum("n_shingles")).first()[0] or 0) * (100 - percent) // 100
    group_bits = min(24, max(4, (expected // DIGESTS_COMPARED).bit_length()))
    filter_bits = min(FILTER_BITS[1], max(FILTER_BITS[0], expected.bit_length()))
    repeated = work.write(texts.select("text").mapInArrow(
        _digests(words, percent, frequency, group_bits), "digests_from long, digests binary").groupBy("digests_from").applyInArrow(
        _repeated_digests, "digest long"), "repeated")
    heads = work.write(texts.select("text").mapInArrow(
        _heads(words, percent, frequency, group_bits, _filter_of(repeated, filter_bits)),
        "head long, set_id long, size long, outline binary"), "heads")
    pivots = work.write(heads.where("head is not null").groupBy("head")
                        .agg(F.min("set_id").alias("region"), F.max("set_id").alias("other"))
                        .where("region != other").select("head", "region"), "pivots")
    # Heads of exact copies occur again, but in one set only; a filter spares them the join.
    shared = heads.where("head is not null").select("head", "set_id").mapInArrow(
        _in_filter(_filter_of(pivots.select("head"), filter_bits)), "head long, set_id long")
    outlines = heads.where("head is null").groupBy("set_id").agg(F.first("size").alias("size"), F.first("outline").alias("outline"))
    regions = shared.join(pivots, "head").select("region", "set_id").distinct().join(outlines, "set_id")
    regions = work.write(_with_possible_links(regions, percent), "regions")
    work.drop("repeated", "heads", "pivots")
    regions = work.write(_outermost(regions), "outermost")

    small, large = _by_size(regions, region_shingles)
    # Each set is stored with the regions that one task can join, so that it goes straight to them.
    places = small.groupBy("set_id").agg(F.collect_list("region").alias("regions"))
    wanted = _filter_of(regions.select("set_id"), filter_bits)
    shingles = texts.select("text").mapInArrow(_sets(words, wanted), "set_id long, shingles binary")
    shingles = work.write(shingles.groupBy("set_id").agg(F.first("shingles").alias("shingles")).join(places, "set_id", "left"), "shingles")
    placed = shingles.select(F.explode("regions").alias("region"), "set_id", "shingles")
    shingles = shingles.drop("regions")

    links, level, stored = [], 1, "shingles"
    while True:
        for turn in range(JOIN_TURNS):
            sets_now = placed.where(F.pmod(F.xxhash64("region"), F.lit(JOIN_TURNS)) == turn)
            links.append(work.write(sets_now.groupBy("region").applyInArrow(_join_region(percent), "a long, b long"), f"links{level}-{turn}"))
        regions = work.write(large, f"large{level}")
        if regions.isEmpty():
            break
        # Only sets of large regions are needed from here on, so the others aren't shuffled to meet them.
        wanted = _filter_of(regions.select("set_id"), filter_bits)
        shingles = work.write(shingles.mapInArrow(_in_filter(wanted), "set_id long, shingles binary"), f"shingles{level}")
        work.drop(stored)
        stored = f"shingles{level}"
        if level <= RING_LEVELS:
            found, regions = _cut_into_rings(regions, shingles, percent, work, level)
            links.append(found)
        else:
            regions = _cut_into_blocks(regions, region_shingles, work, level)
        level += 1
        small, large = _by_size(regions, region_shingles)
        # Stored, so that Spark knows its size: while it is small enough to broadcast, the sets aren't shuffled to meet it.
        placed = work.write(small, f"small{level}").join(shingles, "set_id").select("region", "set_id", "shingles")
    work.drop(stored)

    all_links = links[0]
    for more in links[1:]:
        all_links = all_links.unionAll(more)
    roots = connected_components(all_links, work).withColumnsRenamed({"node": "set_id"})
    rooted = work.write(sets.where("n_shingles > 0").join(roots, "set_id", "left").select(
        "doc_id", "text_id", "n_shingles", F.coalesce("root", "set_id").alias("root")), "rooted")
    smallest = work.write(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("rows")), "smallest")
    grouped = join_spread(rooted, smallest.drop("rows"), ["root"], frequent_keys(smallest, ["root"], "rows")).select(
        "doc_id","text_id", "n_shingles", "root", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
    return grouped.unionAll(sets.where("n_shingles = 0").select(
        "doc_id", "text_id", "n_shingles", F.col("set_id").alias("root"), F.col("doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: the smallest ``doc_id`` of each group stays.

    Each row is judged by its own text, so where a ``doc_id`` repeats with different texts, those
    without a copy all stay. Of copies with the same ``doc_id`` one row stays. Rows without a
    ``doc_id`` all stay.
    """
    groups = Workspace(docs.sparkSession, "groups").write(_grouped_rows(docs), "groups")
    gone = groups.where("doc_id != component_id").select("doc_id", "text_id")
    first = groups.where("doc_id = component_id")
    repeated = first.groupBy("doc_id", "root").agg(F.min("text_id").alias("kept_id"), F.count("*").alias("copies")).where("copies > 1")
    gone = gone.union(first.join(repeated, ["doc_id", "root"]).select("doc_id", "text_id"))
    one_each = repeated.select("doc_id", F.col("kept_id").alias("text_id"))

    def same_row(rows: DataFrame) -> Column:
        return (docs["doc_id"] == rows["doc_id"]) & (F.xxhash64(docs["text"]) == rows["text_id"])

    kept = docs.join(gone, same_row(gone), "left_anti")
    return kept.unionByName(docs.join(one_each, same_row(one_each), "left_semi").dropDuplicates(["doc_id", "text"]))


def _by_size(regions: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """The members of regions that one task can join, and those of regions that have to be cut."""
    load = regions.groupBy("region").agg(F.sum("size").alias("load"), F.count("*").alias("members"))
    large = load.where((F.col("load") > limit) & (F.col("members") > 2)).select("region")
    return regions.join(large, "region", "left_anti").select("region", "set_id"), regions.join(large, "region")


def _with_possible_links(regions: DataFrame, percent: int) -> DataFrame:
    """Leave out documents that can't be linked with any other of their region.

    An outline counts a set's shingles by hash bucket. Two sets have at most the sum of the
    smaller counts in common, so outlines rule out most pairs before any set is moved. Very large
    regions are not thinned out here but cut up later.
    """
    members = regions.groupBy("region").agg(F.count("*").alias("members"))
    placed = regions.join(members, "region")
    thinned = placed.where(F.col("members") <= OUTLINED_MEMBERS).select("region", "set_id", "size", "outline").groupBy("region").applyInArrow(
        _thin_out(percent), "region long, set_id long, size long")
    return thinned.unionAll(placed.where(F.col("members") > OUTLINED_MEMBERS).select("region", "set_id", "size"))


def _outermost(regions: DataFrame) -> DataFrame:
    """Leave out regions that lie wholly inside another one, which finds their links too.

    If the smallest region of all members is the same one, it holds them all.
    """
    homes = regions.groupBy("set_id").agg(F.min("region").alias("home"))
    inner = (regions.join(homes, "set_id").groupBy("region").agg(F.min("home").alias("first"), F.max("home").alias("last"))
             .where("first = last AND first != region").select("region"))
    return regions.join(inner, "region", "left_anti")


def _thin_out(percent: int):
    def run(region: pa.Table) -> pa.Table:
        sizes = region.column("size").to_numpy()
        outlines = np.frombuffer(b"".join(x.as_py() for x in region.column("outline")), np.uint8).reshape(len(sizes), -1)
        beyond = sizes - outlines.sum(axis=1, dtype=np.int64)  # shingles that didn't fit in a count of one byte
        linked = np.zeros(len(sizes), dtype=bool)
        for i in np.argsort(sizes).tolist():
            if linked[i]:
                continue
            common = np.minimum(outlines, outlines[i]).sum(axis=1, dtype=np.int64) + np.minimum(beyond, beyond[i])
            possible = common * 100 >= (sizes + sizes[i] - common) * percent
            possible[i] = False
            linked |= possible
            linked[i] = possible.any()
        return region.select(["region", "set_id", "size"]).filter(pa.array(linked))

    return run


def _filter_of(keys: DataFrame, size: int):
    """Broadcast bitmap of two to the power ``size`` bits that holds the hashes of all keys, and of few others."""
    bits = add_up(keys.mapInArrow(_filter_bits(size), "part binary"), 1 << (size - 3), np.uint8, np.bitwise_or)
    return keys.sparkSession.sparkContext.broadcast(bits)


def _cut_into_rings(regions: DataFrame, shingles: DataFrame, percent: int, work: Workspace,
                    level: int) -> tuple[DataFrame, DataFrame]:
    """Measure every document of a region against one pivot and cut the region by that distance.

    Returns the links to pivots and the new regions. Documents linked to the same pivot are
    connected, so the innermost ring is no region of its own.
    """
    order = F.xxhash64("set_id", F.lit(level))
    pivots = regions.groupBy("region").agg(F.min_by("set_id", order).alias("pivot"))
    members = regions.join(pivots, "region").where("set_id != pivot")
    pairs = (members.select("set_id", "pivot").distinct().join(shingles, "set_id")
             .join(shingles.select(F.col("set_id").alias("pivot"), F.col("shingles").alias("pivot_shingles")), "pivot"))
    common = work.write(pairs.mapInArrow(_count_common, "set_id long, pivot long, common long, together long"),
                        f"distances{level}")
    linked = F.col("common") * 100 >= F.col("together") * percent
    # Rings are a hair wider than the largest distance of a link, so rounding can't part one.
    width = (100 - percent) / 100 + 1e-9
    ring = F.when(linked, 0).otherwise(F.greatest(F.lit(1), F.floor((1 - F.col("common") / F.col("together")) / width)))
    placed = members.join(common, ["set_id", "pivot"]).withColumn("ring", ring)
    reached = F.when(F.col("ring") == 0, F.array(F.lit(1))).otherwise(F.array(F.col("ring"), F.col("ring") + 1))
    spread = placed.select("region", "set_id", "size", "ring", F.explode(reached).alias("target"))
    # A ring that holds only copies from the ring inside it has nothing new to compare.
    homes = placed.select("region", F.col("ring").alias("target")).distinct()
    rings = (spread.join(homes, ["region", "target"])
             .select(F.xxhash64("region", "target", F.lit(level)).alias("region"), "set_id", "size"))
    found = common.where(linked).select(F.col("set_id").alias("a"), F.col("pivot").alias("b"))
    return found, work.write(rings, f"rings{level}")


def _cut_into_blocks(regions: DataFrame, limit: int, work: Workspace, level: int) -> DataFrame:
    """Split regions that distances can't thin out: deal documents to blocks, pair the blocks."""
    blocks = regions.groupBy("region").agg(
        F.greatest(F.lit(3), F.ceil(2 * F.sum("size") / limit)).alias("blocks"))
    dealt = regions.join(blocks, "region").withColumn("block", F.pmod(F.xxhash64("set_id", F.lit(level)), "blocks"))
    paired = dealt.select("region", "set_id", "size", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
    return work.write(paired.select(F.xxhash64("region", F.least("block", "with"), F.greatest("block", "with"), F.lit(level))
                                    .alias("region"), "set_id", "size"), f"blocks{level}")


def _set_id(shingles: np.ndarray) -> int:
    """Identity of a shingle set, equal for equal sets only (64 bits)."""
    folded = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([folded])).view(np.int64)[0])


def _head_length(size: int, percent: int) -> int:
    """Shingles that must be looked at so that a set this close shares at least one of them."""
    return size + (-size * percent) // 100 + 1


def _profiler(words: int, counters: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_id", "n_shingles", "set_id", "part"]
        counts = np.zeros(counters, dtype=np.uint32)
        for batch in batches:
            sizes, ids = [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                ids.append(_set_id(shingles))
                np.add.at(counts, shingles % np.uint64(counters), np.uint32(1))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                                   pa.nulls(len(ids), pa.binary())], names)
        yield pa.record_batch([pa.nulls(1, pa.int64())] * 4 + [pa.array([packed(counts)], pa.binary())], names)

    return run


def _headings(column: pa.Array, words: int, percent: int, counts: np.ndarray,
              seen: set[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Identity, shingles and heading shingles of every set that is not in ``seen`` yet."""
    for shingles in shingle_sets(column, words):
        name = _set_id(shingles) if len(shingles) else None
        if name is None or name in seen:
            continue
        if len(seen) > 500_000:
            seen.clear()
        seen.add(name)
        common = counts[shingles % np.uint64(len(counts))]
        yield name, shingles, shingles[np.argsort(common, kind="stable")[:_head_length(len(shingles), percent)]]


def _digest(heads: np.ndarray, group_bits: int) -> np.ndarray:
    """The leading bits of each hash: those that choose the group, and 32 more."""
    return heads >> np.uint64(32 - group_bits)


def _digests(words: int, percent: int, frequency, group_bits: int):
    """Digests of all heading shingles, 4 bytes each, in one value for each group that is compared together.

    A digest is sent at most twice for all sets held at once, so a shingle of very many sets stays small.
    """
    def sent(held: list[np.ndarray]) -> pa.RecordBatch:
        digests = np.sort(_digest(np.concatenate([np.zeros(0, np.uint64), *held]), group_bits))
        digests = digests[np.concatenate([np.ones(min(2, len(digests)), bool), digests[2:] != digests[:-2]])]
        groups = (digests >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        short = digests.astype("<u4")
        values = [short[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(short)])]
        return pa.record_batch([pa.array(groups[starts]), pa.array(values, pa.binary())], ["digests_from", "digests"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, seen = [], 0, set()
        for batch in batches:
            for _, _, heads in _headings(batch.column("text"), words, percent, frequency.value, seen):
                held.append(heads)
                count += len(heads)
                if count > DIGESTS_HELD:
                    yield sent(held)
                    held, count = [], 0
        yield sent(held)

    return run


def _repeated_digests(group: pa.Table) -> pa.Table:
    digests = np.sort(np.frombuffer(b"".join(x.as_py() for x in group.column("digests")), "<u4"))
    again = np.unique(digests[1:][digests[1:] == digests[:-1]]).astype(np.int64)
    return pa.table({"digest": pa.array(again + (group.column("digests_from")[0].as_py() << 32))})


def _heads(words: int, percent: int, frequency, group_bits: int, repeated):
    """Heading shingles whose digests are ``repeated``, and outlines of the sets that have any."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            heads, ids, sizes, lengths, outlines = [], [], [], [], []
            for name, shingles, own in _headings(batch.column("text"), words, percent, frequency.value, seen):
                own = own[_held(repeated.value, _digest(own, group_bits))]
                if not len(own):
                    continue
                heads.append(own)
                ids.append(name)
                sizes.append(len(shingles))
                lengths.append(len(own))
                buckets = np.bincount((shingles & np.uint64(OUTLINE - 1)).astype(np.int64), minlength=OUTLINE)
                outlines.append(np.minimum(buckets, 255).astype(np.uint8).tobytes())
            if heads:
                names, rows = ["head", "set_id", "size", "outline"], sum(lengths)
                yield pa.record_batch([pa.array(np.concatenate(heads).view(np.int64)), pa.array(np.repeat(np.array(ids), lengths)),
                                       pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.binary())], names)
                yield pa.record_batch([pa.nulls(len(ids), pa.int64()), pa.array(ids), pa.array(sizes), pa.array(outlines)], names)

    return run


def _filter_slots(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte of a filter with ``size`` bytes, and bit in it, for each id."""
    slots = mix(ids.view(np.uint64)) >> np.uint64(62 - size.bit_length())
    return (slots >> np.uint64(3)).astype(np.int64), np.uint8(1) << (slots & np.uint64(7)).astype(np.uint8)


def _held(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    places, masks = _filter_slots(ids, len(bits))
    return bits[places] & masks != 0


def _filter_bits(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << (size - 3), dtype=np.uint8)
        for batch in batches:
            np.bitwise_or.at(bits, *_filter_slots(np.asarray(batch.column(0)), len(bits)))
        yield pa.record_batch([pa.array([packed(bits)], pa.binary())], ["part"])

    return run


def _in_filter(wanted):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_held(wanted.value, np.asarray(batch.column(0)))))

    return run


def _sets(words: int, wanted):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        seen: set[int] = set()
        for batch in batches:
            ids, values = [], []
            for shingles in shingle_sets(batch.column("text"), words):
                name = _set_id(shingles)
                if len(shingles) and name not in seen and _held(bits, np.array([name]))[0]:
                    seen.add(name)
                    ids.append(name)
                    values.append(shingles.tobytes())
            if len(seen) > 500_000:
                seen.clear()
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(values, pa.binary())], ["set_id", "shingles"])

    return run


def _count_common(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        common, together = [], []
        for left, right in zip(batch.column("shingles"), batch.column("pivot_shingles")):
            a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right))
            common.append(len(np.intersect1d(a, b, assume_unique=True)))
            together.append(len(a) + len(b) - common[-1])
        yield pa.record_batch([batch.column("set_id"), batch.column("pivot"), pa.array(common, pa.int64()),
                               pa.array(together, pa.int64())], ["set_id", "pivot", "common", "together"])


def _join_region(percent: int):
    def run(region: pa.Table) -> pa.Table:
        ids = region.column("set_id").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in region.column("shingles")]
        pairs = connect(sets, percent)
        a, b = (ids[[p[k] for p in pairs]] if pairs else np.zeros(0, np.int64) for k in (0, 1))
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def connect(sets: list[np.ndarray], percent: int, kept_pivots: int = 8) -> list[tuple[int, int]]:
    """Links that connect all linked sets, found by taking each set in turn as a pivot.

    The distances to earlier pivots bound the distance of a pair from below; a set that no
    unconnected set can be close to is passed over.
    """
    sizes = np.array([len(s) for s in sets])
    _, numbered = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    group = np.arange(len(sets))
    marked = np.zeros(int(numbered.max()) + 1, dtype=bool)
    pivots: list[np.ndarray] = []
    links = []
    reach = (100 - percent) / 100 + 1e-9
    for i in range(len(sets) - 1):
        open_ = (group != group[i]) & (np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * percent)
        open_[:i] = False
        for distances in pivots:
            open_ &= np.abs(distances - distances[i]) <= reach
        if not open_.any():
            continue
        own = numbered[starts[i]:starts[i] + sizes[i]]
        marked[own] = True
        common = np.add.reduceat(marked[numbered], starts, dtype=np.int64)
        marked[own] = False
        together = sizes + sizes[i] - common
        for j in np.flatnonzero(open_ & (common * 100 >= together * percent)):
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
        if len(pivots) < kept_pivots:
            pivots.append(1 - common / together)
    return links
