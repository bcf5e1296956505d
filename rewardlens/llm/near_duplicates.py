"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

Documents with equal shingle sets are one class from the start.  Classes that share a
band of MinHash samples meet in a bucket.  There, odd sketches (bitmaps holding the
parity of the samples) estimate from the bits in which they differ how similar two
sets are; likely pairs are confirmed on the full sets.  A bucket returns links that
connect its members rather than all their pairs.

A large bucket is dealt into tiles, and the bucket's first document joins each of them.
Whoever is connected with it there is settled, which in a bucket of near copies is nearly
everyone.  Only the members left apart then meet all others, tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardlens.context import shared_root
from rewardlens.llm.arrow_text import blocks, mix
from rewardlens.llm.components import connected_components
from rewardlens.llm.shingle_profiles import (band_keys, bands_for, min_hashes, most_odd_bits, odd_sketches,
                                             shingle_sets)

TILE_MEMBERS = 256
TILE_BYTES = 16 << 20
#: Sketches this much less similar than the threshold are beyond the spread of the estimate.
SKETCH_MARGIN = 0.18


def _profiles(n_bands: int):
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in blocks(batch.column(1)):
                sets = shingle_sets(data, offsets)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                names, bands = np.zeros(len(sets), np.int64), np.full(len(sets), None, object)
                if len(full):
                    found = [sets[k] for k in full]
                    keys = band_keys(min_hashes(found, n_bands))
                    for k, row, own in zip(full, keys, found):
                        names[k] = mix(np.array([np.add.reduce(mix(own))]))[0].view(np.int64)
                        bands[k] = row
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start), pa.array(sizes, pa.int64()), pa.array(names),
                    pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_name", "bands"])

    return profiles


def _tile_members(n_bands: int):
    def tile_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From texts and the tiles they meet in to one row per tile with the shingle set and its sketch."""
        names = ["tile", "doc_id", "sketch", "shingles"]
        for batch in batches:
            for start, _, data, offsets in blocks(batch.column(1)):
                sets = shingle_sets(data, offsets)
                rows = [k for k, own in enumerate(sets) if len(own)]
                if not rows:
                    continue
                sketches = odd_sketches(min_hashes([sets[k] for k in rows], n_bands))
                tiles, ids = batch.column(2), batch.column(0)
                for k, sketch in zip(rows, sketches):
                    every, shingles = tiles[start + k].as_py(), sets[k].tobytes()
                    step = max(1, TILE_BYTES // len(shingles))
                    for at in range(0, len(every), step):
                        own = every[at:at + step]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(own, pa.int64()), pa.array([ids[start + k].as_py()] * len(own), pa.int64()),
                            pa.array([sketch.tobytes()] * len(own), pa.binary()),
                            pa.array([shingles] * len(own), pa.binary())], names)

    return tile_members


def connecting_links(ids: list[int], sketches: np.ndarray, sets: list[np.ndarray],
                     percent: int) -> tuple[list[tuple], list[int]]:
    """Links that connect all members whose similarity reaches ``percent``, directly or through others.

    Also returns the ids of members that are not connected with the smallest id.
    """
    root = list(range(len(ids)))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    left, right = np.triu_indices(len(ids), 1)
    odd = np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1)
    likely = np.flatnonzero(odd <= most_odd_bits(percent / 100 - SKETCH_MARGIN, bands_for(percent / 100)))
    links = []
    for k in likely[np.argsort(odd[likely], kind="stable")]:
        a, b = int(left[k]), int(right[k])
        if find(a) == find(b):
            continue
        if min(len(sets[a]), len(sets[b])) * 100 < percent * max(len(sets[a]), len(sets[b])):
            continue
        both = np.sort(np.concatenate([sets[a], sets[b]]))
        common = int((both[1:] == both[:-1]).sum())
        if 100 * common >= percent * (len(both) - common):
            root[find(a)] = find(b)
            links.append((ids[a], ids[b]))
    first = min(ids)
    settled = {find(k) for k, own in enumerate(ids) if own == first}
    return links, [own for k, own in enumerate(ids) if find(k) not in settled]


def _links(percent: int):
    def tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(tile: int, rows: list[tuple]) -> pa.RecordBatch:
            sketches = np.array([np.frombuffer(r[1], np.uint64) for r in rows])
            links, apart = connecting_links(
                [r[0] for r in rows], sketches, [np.frombuffer(r[2], np.uint64) for r in rows], percent)
            links += [(own, None) for own in apart]
            return pa.RecordBatch.from_arrays(
                [pa.array([tile] * len(links), pa.int64()), *[pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)]],
                ["tile", "a", "b"])

        tile, rows = None, []
        for batch in batches:
            for name, *row in zip(*[column.to_pylist() for column in batch.columns]):
                if name != tile and len(rows) > 1:
                    yield solve(tile, rows)
                if name != tile:
                    tile, rows = name, []
                rows.append(row)
        if len(rows) > 1:
            yield solve(tile, rows)

    return tile_links


def _tiles(members: Column, size: Column) -> Column:
    """Tiles for so many members with so many shingles together."""
    return F.greatest(F.ceil(members / TILE_MEMBERS), F.ceil(size * 8 / TILE_BYTES)).cast("int")


def _seated(documents: DataFrame, seats: DataFrame) -> DataFrame:
    """The documents that ``seats`` (``first_id, tile``) names, with the tiles of each."""
    own = seats.groupBy("first_id").agg(F.collect_list("tile").alias("tiles"))
    return documents.join(own, F.col("doc_id") == F.col("first_id")).select("doc_id", "text", "tiles")


def _meet(seated: DataFrame, bands: int, percent: int) -> DataFrame:
    """Compare the documents that sit in one tile.

    Returns the links as ``tile, a, b``; without ``b``, ``a`` is not connected with the tile's smallest id.
    """
    return (
        seated.mapInArrow(_tile_members(bands), "tile long, doc_id long, sketch binary, shingles binary")
        .repartition("tile").sortWithinPartitions("tile").mapInArrow(_links(percent), "tile long, a long, b long"))


def _seats_of_the_rest(seats: DataFrame, links: DataFrame) -> DataFrame:
    """Seats at which the members left apart in large buckets meet everyone else of their bucket."""
    apart = links.filter("b IS NULL").select("tile", F.col("a").alias("first_id"), F.lit(True).alias("apart")).distinct()
    # A bucket's first document has seats in all tiles, but counts once.
    large = seats.filter("tiles > 1").drop_duplicates(["band", "first_id"]).join(apart, ["tile", "first_id"], "left").withColumn(
        "apart", F.coalesce("apart", F.lit(False)))

    def tiles(chosen: Column) -> Column:
        return _tiles(F.count_if(chosen), F.sum(F.when(chosen, F.col("size")).otherwise(0)))

    dealt = large.groupBy("band").agg(tiles(F.col("apart")).alias("rest"), tiles(~F.col("apart")).alias("settled")).filter("rest > 0")
    place = F.xxhash64("first_id", "band")
    # Tiles of the rest come first; they meet all tiles, and the settled ones meet only them.
    own = F.when(F.col("apart"), F.pmod(place, "rest")).otherwise(F.col("rest") + F.pmod(place, "settled")).cast("int")
    others = F.sequence(F.lit(0), F.col("rest") - 1 + F.when(F.col("apart"), F.col("settled")).otherwise(0))
    return large.join(dealt, "band").withColumn("own", own).select("first_id", F.explode(F.transform(
        others, lambda other: F.xxhash64("band", F.least("own", other), F.greatest("own", other)))).alias("tile"))


def near_duplicate_classes(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Classes of documents whose five-word shingle sets are alike.

    Returns ``doc_id, n_shingles, component_id, kept``.  Two documents are linked when
    their sets' intersection is at least ``percent`` of their union; a class holds all
    that links reach and is named by its smallest ``doc_id``, whose document alone is
    ``kept``.  Words are compared in lower case (A to Z); fewer than five words count as
    one shingle.  Null, empty and wordless texts have no shingles and no links.

    Pairs at ``percent`` share a band with a probability of 0.9999 or more, more similar
    ones still closer to 1.  Rows that repeat a ``doc_id`` count as one document; rows without
    one are returned unlinked, kept and without a class.  Other columns are ignored.
    """
    spark = documents.sparkSession
    shared_root(spark)
    bands = bands_for(percent / 100)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    profiles = documents.mapInArrow(
        _profiles(bands), "doc_id long, n_shingles long, set_name long, bands array<long>").checkpoint()
    named = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = named.groupBy("set_name").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.max("n_shingles").alias("size")).checkpoint()
    members = classes.select("first_id", "size", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(
        F.count("*").alias("members"), F.sum("size").alias("size"), F.min("first_id").alias("head"),
        F.sum(F.xxhash64("first_id").cast("decimal(20,0)")).alias("who")).filter("members > 1")
    # Buckets with the same members need one look only.
    buckets = buckets.groupBy("members", "who", "head").agg(F.min("band").alias("band"), F.first("size").alias("size"))
    seats = members.join(buckets.select("band", "head", _tiles(F.col("members"), F.col("size")).alias("tiles")), "band")
    own = F.pmod(F.xxhash64("first_id", "band"), "tiles").cast("int")
    every = F.when(F.col("first_id") == F.col("head"), F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(own))
    seats = seats.withColumn("tile", F.explode(F.transform(every, lambda place: F.xxhash64("band", place)))).checkpoint()
    # Only these can meet again, so the second meeting leaves the other texts alone.
    seated = _seated(documents, seats).checkpoint()
    links = _meet(seated, bands, percent).checkpoint()
    rest = _seats_of_the_rest(seats, links).checkpoint()
    if not rest.isEmpty():
        links = links.union(_meet(_seated(seated.drop("tiles"), rest), bands, percent))
    components = connected_components(links.filter("a <> b").select("a", "b"))
    classes = classes.select("set_name", "first_id").join(
        components, F.col("first_id") == F.col("id"), "left").select(
        "set_name", F.coalesce("component", "first_id").alias("class_id"))
    found = profiles.drop("bands").withColumn(
        "set_name", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("set_name"))).join(
        classes, "set_name", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
