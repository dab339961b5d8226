"""Jaccard join of texts on word n-grams by chosen paths.

Every text is the set of its five-word shingles.  A run splits the sets on a
sampled shingle that they share, and splits every group that is still large on
a further one, recursively.  Small groups are compared by brute force.  Two sets
of similarity s stay together through a split with probability s; enough runs
bring the chance that a pair is never compared below the wanted loss.

A group that is still large after two splits is compared with one of its sets, the
centre: of about 64 sets, the one most like the others.  Any set would do, but around a
set at the edge few are close, and a group of near-copies would be split again and again.
Sets close to the centre leave the group, linked to it.  Whatever could be
similar to one of them is not far from the centre either, so it is linked as well,
and no pair is lost.  If nearly all sets of a group are linked, the few others are linked
as well, and the group is done.  Only the rest is split further.  Its sets get further runs on
fresh samples, as many as the deepest split asks for.

Texts with equal sets are one class from the start.  Groups found by the runs
are then joined exactly: every pair in a group is compared on its full sets, in
tiles, and only counts and spanning links leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.grouped import components, connected_components, map_groups
from marketlens.llm.stored import row_key, stored
from marketlens.llm.words import find_words, mix, text_chunks, windows, within_rows

SHINGLE = 5
#: Sampled shingles per set, as 32-bit hashes.
SAMPLES = 64
#: Sets in a group that is compared by brute force.
SMALL_GROUP = 500
#: Splits that the first runs allow for.
SPLITS = 2
#: Share of samples that a set has in common with the centre of its group to leave the group.
CLOSE = 0.8
#: Sets of a large group, at least, among which its centre is chosen.
CANDIDATES = 64
#: Share of a large group that is linked to its centre from which on the whole group is.
NEARLY_ALL = 0.95
#: Sets on each side of a tile of exact comparisons.
TILE = 500
_HASH_BITS = 40
_U = np.uint64


def shingle_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sorted distinct shingles of all rows, as ``row << 40 | shingle``.

    A row of fewer than five words has one shingle, all its words.
    """
    count = max(len(hashes) - SHINGLE + 1, 0)
    at = np.flatnonzero(within_rows(bounds, SHINGLE, count))
    rows = np.searchsorted(bounds, at, side="right") - 1
    shingles = windows(hashes, SHINGLE)[at]
    sizes = np.diff(bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    whole = [mix(windows(hashes[bounds[r] : bounds[r + 1]], int(sizes[r])) + _U(sizes[r])) for r in short]
    rows = np.concatenate([rows, short]).astype(_U)
    shingles = np.concatenate([shingles, *whole])
    return np.unique((rows << _U(_HASH_BITS)) | (shingles >> _U(64 - _HASH_BITS)))


def samples(keys: np.ndarray, rows: int) -> np.ndarray:
    """``SAMPLES`` sampled shingles of every row; two rows share one with probability of their similarity.

    Each sample is the smallest shingle in its share of the hash range.  An empty
    share borrows from the next one that is not.
    """
    bits = _HASH_BITS - int(math.log2(SAMPLES))
    cell = keys >> _U(bits)
    first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(keys) else np.empty(0, int)
    grid = np.full(rows * SAMPLES, -1, np.int64)
    grid[cell[first].astype(np.int64)] = (keys[first] & _U(0xFFFFFFFF)).astype(np.int64)
    grid = grid.reshape(rows, SAMPLES)
    twice = np.concatenate([grid, grid], axis=1)
    place = np.where(twice >= 0, np.arange(2 * SAMPLES), 4 * SAMPLES)
    nearest = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1][:, :SAMPLES]
    found = nearest < 2 * SAMPLES
    values = np.take_along_axis(twice, np.where(found, nearest, 0), axis=1)
    values = mix(values.astype(_U) + (_U(1 << 40) * (nearest - np.arange(SAMPLES)).astype(_U)))
    return np.where(found, values >> _U(32), _U(0)).astype(np.uint32).view(np.int32)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column("text")):
            words = find_words(texts)
            keys = shingle_keys(words.hashes, words.bounds)
            edges = np.searchsorted(keys, np.arange(texts.rows + 1, dtype=_U) << _U(_HASH_BITS))
            shingles = keys & _U((1 << _HASH_BITS) - 1)
            sums = [np.append(_U(0), np.cumsum(mix(shingles + _U(salt)), dtype=_U)) for salt in (1 << 50, 1 << 51)]
            sampled = samples(keys, texts.rows)
            offsets = np.arange(0, sampled.size + 1, SAMPLES, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(texts.first_row, texts.rows),
                    pa.array(np.diff(edges)),
                    *(pa.array((s[edges[1:]] - s[edges[:-1]]).view(np.int64)) for s in sums),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(sampled.ravel())),
                ],
                names=["doc_id", "n", "key1", "key2", "samples"],
            )


def _compare_samples(least: float):
    """Spanning links between the rows of each path whose samples agree often enough."""

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        paths = table["path"].to_numpy()
        ids = table["id"].to_numpy()
        small = table["n"].to_numpy() < SAMPLES
        sampled = table["samples"].combine_chunks().flatten().to_numpy().reshape(-1, SAMPLES)
        a, b, gap = [np.empty(0, int)], [np.empty(0, int)], 1
        at = np.arange(len(paths))
        while True:
            at = at[at + gap < len(paths)]
            at = at[paths[at] == paths[at + gap]]
            if not len(at):
                break
            for part in np.array_split(at, -(-len(at) // 50_000)):
                agree = (sampled[part] == sampled[part + gap]).mean(axis=1)
                alike = part[agree >= np.where(small[part] | small[part + gap], least / 2, least)]
                a.append(alike)
                b.append(alike + gap)
            gap += 1
        label = components(len(paths), np.concatenate(a), np.concatenate(b))
        linked = np.flatnonzero(label != np.arange(len(paths)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], names=["a", "b"])

    return run


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which a pair of this similarity has met with probability ``recall``, if two splits do."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**SPLITS))


def further_runs(recall: float, similarity: float, splits: int) -> int:
    """Runs to add for sets that stay in large groups after two splits, when the deepest group took ``splits``.

    A pair is lost if no first run kept it together for two splits, or if one did and
    no run at all kept it together to the end.
    """
    runs = runs_for(recall, similarity)
    apart, parted = (1 - similarity**SPLITS) ** runs, 1 - similarity**splits
    allowed = max(1 - recall - apart, (1 - recall) / 100)
    return max(0, math.ceil(math.log(allowed / max(parted**runs - apart, allowed)) / math.log(parted)))


def _sample_again(first: int, last: int):
    """``SAMPLES`` fresh samples of every text for each number from ``first`` to ``last - 1``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                words = find_words(texts)
                keys = shingle_keys(words.hashes, words.bounds)
                rows, shingles = keys >> _U(_HASH_BITS), keys & _U((1 << _HASH_BITS) - 1)
                ids = batch.column("id").slice(texts.first_row, texts.rows)
                for number in range(first, last):
                    moved = mix(shingles + _U((number + 1) << 52)) >> _U(64 - _HASH_BITS)
                    sampled = samples(np.sort((rows << _U(_HASH_BITS)) | moved), texts.rows)
                    offsets = pa.array(np.arange(0, sampled.size + 1, SAMPLES, dtype=np.int32))
                    numbers = pa.array(np.full(texts.rows, number, np.int32))
                    lists = pa.ListArray.from_arrays(offsets, pa.array(sampled.ravel()))
                    yield pa.RecordBatch.from_arrays([ids, numbers, lists], names=["id", "number", "samples"])

    return run


def least_agreement(similarity: float) -> float:
    """Share of equal samples that a pair of this similarity reaches but for a chance of about 1 in 4,000."""
    return similarity - 3.5 * math.sqrt(similarity * (1 - similarity) / SAMPLES)


def _group(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The small groups of ``rows(id, tokens, path)`` as ``path, id``, and the rows of large ones with their ``least`` id."""
    sizes = rows.groupBy("path").agg(
        F.count("*").alias("size"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("members")
    )
    rows = stored(rows.join(sizes.filter("size > 1"), "path"), name)
    small = rows.filter(F.col("size") <= SMALL_GROUP).select(F.xxhash64("size", "members").alias("path"), "id")
    return small, rows.filter(F.col("size") > SMALL_GROUP).select("id", "tokens", "path", "least", "size")


def most_alike(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Of each path in ``table(path, id, samples)``, the set whose samples agree most with those of the others."""
    table = table.sort_by([("path", "ascending"), ("id", "ascending")]).combine_chunks()
    paths = table["path"].to_numpy()
    sampled = table["samples"].combine_chunks().flatten().to_numpy().reshape(-1, SAMPLES)
    edges = np.flatnonzero(np.append(True, paths[1:] != paths[:-1])).tolist()
    chosen = []
    for a, b in zip(edges, [*edges[1:], len(paths)]):
        chosen.append(a + int(np.argmax([(sampled[a:b] == one).sum() for one in sampled[a:b]])))
    chosen = table.take(chosen).rename_columns(["path", "centre_id", "centre"])
    yield from chosen.combine_chunks().to_batches()


def _centres(rows: DataFrame, own: DataFrame) -> DataFrame:
    """``path``, ``centre_id`` and the samples ``centre`` of a central set of every large group."""
    every = F.greatest(F.floor(F.col("size") / CANDIDATES), F.lit(1))
    some = rows.filter((F.col("id") == F.col("least")) | (F.pmod(F.xxhash64("path", "id"), every) == 0))
    some = some.select("path", "id").join(own, "id").select("path", "id", "samples")
    return map_groups(some, "path", most_alike, "path long, centre_id long, centre array<int>")


def _leave_centre(rows: DataFrame, sets: DataFrame, least: float, name: str) -> tuple[DataFrame, DataFrame]:
    """Links ``a, b`` of sets to the centre of their group, and the rows that are not close to it.

    Samples differ in at most as many places between a set and the centre as between
    the set and a close one plus between that one and the centre.  So a set that is
    similar to a close one agrees with the centre in ``CLOSE + least - 1`` of them.
    Sets with fewer shingles than samples may agree in half of ``least`` only; they and
    sets that could be similar to them leave the group if all samples agree.  A group whose sets are
    nearly all linked leaves as a whole, with links for the others.
    """
    own = sets.select("id", "n", "samples")
    agree = F.aggregate(F.zip_with("samples", "centre", lambda a, b: (a == b).cast("int")), F.lit(0), lambda total, x: total + x) / SAMPLES
    compared = rows.join(own, "id").join(_centres(rows, own), "path")
    compared = stored(compared.select("id", "tokens", "path", "centre_id", "n", agree.alias("agree")), name)
    linked = F.col("agree") >= min(CLOSE + least - 1, least / 2)
    whole = compared.groupBy("path").agg(F.avg(linked.cast("int")).alias("share")).filter(F.col("share") >= NEARLY_ALL)
    links = compared.filter(linked).union(compared.filter(~linked).join(whole, "path", "left_semi").select(*compared.columns))
    links = links.select(F.col("id").alias("a"), F.col("centre_id").alias("b"))
    close = (F.col("agree") == 1) | ((F.col("agree") >= CLOSE) & (F.col("n") * CLOSE >= SAMPLES))
    return links, compared.filter(~close).join(whole, "path", "left_anti").select("id", "tokens", "path")


def _split(sampled: DataFrame, sets: DataFrame, runs: int, least: float) -> tuple[DataFrame, DataFrame, DataFrame | None, int]:
    """Split the sets of ``sampled(id, number, samples)`` in ``runs`` runs for each number.

    Returns the small groups ``path, id``, links ``a, b`` of sets to the centres of
    large groups or to a set that shares all samples of a run, the sets that need more
    than two splits, and the deepest split.  Groups of the same sets have the same path.
    """
    depth = SAMPLES // runs
    tokens = F.array(*(F.struct(F.lit(r).alias("run"), F.slice("samples", r * depth + 1, depth).alias("tokens")) for r in range(runs)))
    rows = sampled.select("id", "number", F.explode(tokens).alias("t")).select(
        "id", "t.tokens", F.xxhash64("number", "t.run", F.get("t.tokens", F.lit(0))).alias("path")
    )
    rows, small, deep = stored(rows, "paths"), [], None
    links = rows.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    for level in range(1, depth + 1):
        groups, rows = _group(rows, f"paths-{level}")
        small.append(groups)
        if rows.isEmpty():
            break
        if level >= SPLITS:
            near, rows = _leave_centre(rows, sets, least, f"centres-{level}")
            groups, rows = _group(rows, f"rest-{level}")
            small.append(groups)
            links = links.union(near)
            if rows.isEmpty():
                break
        if level == SPLITS:
            deep = rows.select("id").distinct()
        if level == depth:
            # These sets share every sample of a run: link them all to the first.
            links = links.union(rows.select(F.col("id").alias("a"), F.col("least").alias("b")))
        else:
            rows = rows.select("id", "tokens", F.xxhash64("path", F.get("tokens", F.lit(level))).alias("path"))
    groups = small[0]
    for more in small[1:]:
        groups = groups.union(more)
    return groups, links, deep, level


def candidate_links(docs: DataFrame, sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links ``a, b`` that connect all sets (``id, n, samples``) that the runs find alike.

    ``id`` is the ``doc_id`` of a text in ``docs`` that has this set.
    """
    runs, least = runs_for(recall, similarity), least_agreement(similarity)
    groups, links, deep, deepest = _split(sets.select("id", F.lit(-1).alias("number"), "samples"), sets, runs, least)
    if deep is not None:
        deep, done = stored(deep, "deep-sets"), 0
        texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(deep, "id")
        while (wanted := math.ceil(further_runs(recall, similarity, deepest) / runs)) > done:
            sampled = texts.mapInArrow(_sample_again(done, wanted), "id long, number int, samples array<int>")
            more_groups, more_links, _, level = _split(sampled.dropDuplicates(["id", "number"]), sets, runs, least)
            groups, links = groups.union(more_groups), links.union(more_links)
            deepest, done = max(deepest, level), wanted
    groups = groups.distinct().join(sets, "id").select("path", "id", "n", "samples")
    return map_groups(groups, "path", _compare_samples(least), "a long, b long").union(links)


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column("text")):
            words = find_words(texts)
            keys = shingle_keys(words.hashes, words.bounds)
            edges = np.searchsorted(keys, np.arange(texts.rows + 1, dtype=_U) << _U(_HASH_BITS))
            data = (keys & _U((1 << _HASH_BITS) - 1)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
            kept = batch.select(["component", "id", "weight", "tiles"]).slice(texts.first_row, texts.rows)
            sets = [data[5 * i : 5 * j] for i, j in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sets, pa.binary())], names=[*kept.schema.names, "shingles"])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of a single set meet nothing; those of all sets add one to every pair.
    everywhere = int((count == len(sets)).sum())
    used = (count > 1) & (count < len(sets))
    number = np.cumsum(used) - 1
    inside = used[column]
    owner, column = owner[inside], number[column[inside]]
    total = np.full((len(sets), len(sets)), everywhere, np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = 1 << 13
    for low in range(0, int(used.sum()), step):
        a, b = np.searchsorted(column, [low, low + step])
        block = np.zeros((len(sets), min(step, int(used.sum()) - low)), np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        total += block @ block.T
    return total


def _join_tiles(similarity: float):
    """Per set, the weight of the sets it is linked to in this tile, and one spanning link."""

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        tiles, ids, weights, sides = (table[c].to_numpy() for c in ("tile", "id", "weight", "side"))
        packed = table["shingles"].to_pylist()
        edges = np.flatnonzero(np.append(True, tiles[1:] != tiles[:-1]))
        out_id, out_links, out_to = [], [], []
        for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(tiles)]):
            if b - a < 2:
                continue
            sets = []
            for x in packed[a:b]:
                wide = np.zeros((len(x) // 5, 8), np.uint8)
                wide[:, :5] = np.frombuffer(x, np.uint8).reshape(-1, 5)
                sets.append(wide.view(_U).ravel())
            shared = _overlaps(sets)
            sizes = np.array([len(s) for s in sets], np.float32)
            alike = shared >= similarity * (sizes[:, None] + sizes[None] - shared) - 1e-3
            np.fill_diagonal(alike, False)
            side = sides[a:b]
            if side.any():
                alike &= side[:, None] != side[None]
            left, right = np.nonzero(alike)
            label = components(b - a, left, right)
            out_id.append(ids[a:b])
            out_links.append(alike @ weights[a:b])
            out_to.append(ids[a:b][label])
        if out_id:
            arrays = [pa.array(np.concatenate(c).astype(np.int64)) for c in (out_id, out_links, out_to)]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "links", "linked_to"])

    return run


def exact_links(docs: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Compare all sets of each component of ``members(id, weight, component)`` pair by pair.

    A component of many sets is cut into tiles, and every pair of tiles is a unit
    of work of its own, so no task holds a whole component.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    members = members.join(sizes, "component").withColumn("tiles", F.ceil(F.col("size") / TILE).cast("int"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(members.drop("size"), "id")
    sets = texts.select("component", "id", "weight", "tiles", "text").mapInArrow(
        _shingles, "component long, id long, weight long, tiles int, shingles binary"
    )
    own = F.pmod(F.xxhash64("id"), F.col("tiles"))
    sets = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiled = sets.select(
        F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
        "id",
        "weight",
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
        "shingles",
    )
    return map_groups(tiled, "tile", _join_tiles(similarity), "id long, links long, linked_to long")


def join_similar(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    Documents are linked when the Jaccard similarity of their shingle sets is at
    least ``similarity``.  ``class_id`` is the smallest ``doc_id`` that a chain of
    links reaches, and ``n_links`` counts the other documents linked directly, exact
    copies included.  Texts that are NULL or have no words are linked to nothing.
    One row comes back per input row; ``doc_id`` names one text.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(
        rows.mapInArrow(_sketch, "doc_id long, n long, key1 long, key2 long, samples array<int>"), "shingle-samples"
    )
    keys = ["key1", "key2"]
    classes = sketches.filter("n > 0").groupBy(*keys).agg(
        F.min("doc_id").alias("id"), F.count("*").alias("weight"), F.min_by("samples", "doc_id").alias("samples"), F.max("n").alias("n")
    )
    classes = stored(classes, "equal-sets")
    candidates = connected_components(candidate_links(docs, classes.select("id", "n", "samples"), similarity, recall))
    members = classes.select("id", "weight").join(candidates.withColumnRenamed("node", "id"), "id")
    linked = stored(exact_links(docs, members, similarity), "exact-links")
    groups = connected_components(linked.select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    found = classes.select(*keys, "id", "weight").join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    found = found.select(
        *keys,
        F.coalesce("component", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
    )
    single = sketches.filter("n = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return sketches.filter("n > 0").select("doc_id", *keys).join(found, keys).select("doc_id", "class_id", "n_links").union(single)


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row of ``docs`` for each class, unchanged: that with the smallest ``doc_id``, if any has one.

    Rows are told apart by ``doc_id`` and text, so those without a ``doc_id`` or with
    another's are compared as well.  Of equal rows one stays.
    """
    key = row_key("doc_id", "text")
    keyed = docs.select(key.alias("key"), F.col("doc_id").cast("long"), "text")
    classes = join_similar(keyed.select(F.col("key").alias("doc_id"), "text"), similarity, recall)
    named = classes.select(F.col("doc_id").alias("key"), "class_id").distinct().join(keyed.select("key", "doc_id"), "key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = named.groupBy("class_id").agg(F.min(order).alias("first")).select(F.col("first.key").alias("key"))
    kept = docs.select(F.struct("*").alias("doc"), key.alias("key")).join(first, "key", "left_semi")
    repeated = keyed.groupBy("key").count().filter("count > 1").select("key")
    once = kept.join(repeated, "key", "left_anti")
    return once.union(kept.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select("doc.*")
