"""Near-duplicate documents by weighted MinHash signatures of word shingles.

A document is the multiset of its shingles of five words. Two documents are
linked if the overlap of their multisets (weighted Jaccard) is at least 0.8, and
linked documents form a class.

Signatures are bag MinHashes. Every shingle drives Poisson processes over its
weight axis, one for each range ``[0, 1), [1, 2), [2, 4), [4, 8), ...``; a point
counts if it lies below the shingle's weight in the document. A point also has a
time and a signature component, and each component keeps its earliest point. Two
documents agree on a component with a probability equal to their weighted
Jaccard similarity. Points are drawn in order of time and a process stops once
it is later than everything the document still lacks, so the cost hardly
depends on the weights.

Signatures are cut into bands. Documents with an equal band are first compared
with the most typical one of that band, which settles most of them. Documents
that shared bands connect form an *area*. Where an area is left with more than
one class, its documents of different classes are compared if they share one of
their rarest shingles, as all similar ones do. So every two documents with a
common band end up in one class or are known to differ. All comparisons use the
whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.components import components
from spokewise.llm.text import flat, keyed, mix, original_id, pieces, rolling_hash, table, word_codes
from spokewise.session import scratch_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 5
PIECE_BYTES = 1 << 20
#: Bits for each text in the bitmap of those that occur in a pair, which takes 0.5 to 16 MB.
BITS_EACH = 64
HASH_BITS = 1 << 22, 1 << 27
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """One hash per shingle; a shorter text is one shingle, an empty one none."""
    codes = word_codes(words)
    if 0 < len(codes) < size:
        return rolling_hash(codes, len(codes))
    return rolling_hash(codes, size)


def _uniform(values: np.ndarray) -> np.ndarray:
    return ((values >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(elements: np.ndarray, weights: np.ndarray, rows: np.ndarray, count: int, length: int) -> np.ndarray:
    """Signatures of ``count`` weighted sets, given as parallel arrays.

    ``rows`` says to which set an element belongs. A component of an empty set
    is infinite.
    """
    found = np.full(count * length, np.inf)
    levels = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    index = np.repeat(np.arange(len(elements)), levels)
    level = np.arange(len(index)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level, 2.0 ** (level - 1.0), 0.0)
    width = np.maximum(low, 1.0)
    key = mix(elements[index] + level.astype(np.uint64) * _STEP)
    weight, row, time = weights[index].astype(float), rows[index], np.zeros(len(index))
    drawn = 0
    while len(key):
        # Few processes are left for short texts; they draw many points at once.
        points = int(np.clip((1 << 16) // len(key), 1, 64))
        draw = mix(key[:, None] + np.arange(drawn + 1, drawn + points + 1, dtype=np.uint64) * _STEP)
        gaps = -np.log(_uniform(draw)) / width[:, None]
        gaps[:, 0] += time
        times = np.cumsum(gaps, axis=1)
        other = mix(draw ^ _STEP)
        counts = low[:, None] + _uniform(other) * width[:, None] < weight[:, None]
        place = row[:, None] * length + (mix(other) % np.uint64(length)).astype(np.int64)
        np.minimum.at(found, place[counts], times[counts])
        drawn += points
        latest = found.reshape(count, length).max(axis=1)
        time = times[:, -1]
        active = time < latest[row]
        key, weight, row, time, low, width = (x[active] for x in (key, weight, row, time, low, width))
    return found.reshape(count, length)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    parts = signature.view(np.uint64).reshape(len(signature), bands, -1)
    key = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[None], len(signature), 0)
    for i in range(parts.shape[2]):
        key = mix(key * _STEP + parts[:, :, i])
    return key.view(np.int64)


def weighted_overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets of hashes."""
    (x, nx), (y, ny) = (np.unique(v, return_counts=True) for v in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = int(np.minimum(nx[i], ny[j]).sum())
    return common / max(1, len(a) + len(b) - common)


def _signed(size: int, bands: int, rows_: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", PIECE_BYTES):
            data, bounds = flat(batch.column("text"))
            sets = [shingles(data[a:b].tobytes().split(), size) for a, b in zip(bounds[:-1], bounds[1:])]
            # Within a piece, a set's number and 48 bits of the hash name an element.
            named = np.concatenate([(s >> np.uint64(16)) | np.uint64(i << 48) for i, s in enumerate(sets)])
            unique, weights = np.unique(named, return_counts=True)
            row = (unique >> np.uint64(48)).astype(np.int64)
            keys = band_keys(signatures(unique & np.uint64(2**48 - 1), weights, row, len(sets), bands * rows_), bands)
            bands_ = pa.array([k if len(s) else None for k, s in zip(keys, sets)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc", "part", "digest")), bands_], ["doc", "part", "digest", "bands"])

    return run


def _alike(size: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, None
        for batch in batches:
            keep = []
            for text, other in zip(batch.column("text_a"), batch.column("text_b")):
                first = text.as_buffer().to_pybytes()
                if first != last:
                    last, own = first, shingles(first.split(), size)
                keep.append(weighted_overlap(own, shingles(other.as_buffer().to_pybytes().split(), size)) >= least)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


NODE = "struct<doc: long, part: int>"


def _verified(pairs: DataFrame, texts: DataFrame, size: int, least: float) -> DataFrame:
    """The pairs ``(a, b)`` that are similar enough, from their whole texts."""
    other = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    both = other.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_alike(size, least), f"a {NODE}, b {NODE}")


def _with_typical(members: DataFrame) -> DataFrame:
    """``(key, a, b)``: each member of a bucket beside the most typical one.

    That is the node whose buckets hold most members in total. Edited copies of
    one text differ more from each other than from that text, and it shares more
    buckets with them than they do among themselves.
    """
    shared = members.join(members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key")
    scores = shared.groupBy("node").agg((-F.sum("n")).alias("score"))
    typical = shared.join(scores, "node").groupBy("key").agg(F.min(F.struct("score", "node"))["node"].alias("a"))
    return members.join(typical, "key").where("a != node").select("key", "a", F.col("node").alias("b"))


def _counted_elements(shingled: np.ndarray) -> np.ndarray:
    """One hash per shingle that also tells its first occurrence from later ones."""
    ordered = np.sort(shingled)
    start = np.append(True, ordered[1:] != ordered[:-1])
    place = np.arange(len(ordered))
    return mix(ordered + (place - np.maximum.accumulate(np.where(start, place, 0))).astype(np.uint64) * _STEP)


def _listed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text in enumerate(batch.column("text")):
                found = _counted_elements(shingles(text.as_buffer().to_pybytes().split(), size))
                # Only elements of one area meet.
                keys = mix(found ^ np.uint64(batch.column("area")[at].as_py() % 2**64)).view(np.int64)
                same = [pa.repeat(batch.column(c)[at], len(keys)) for c in ("doc", "part", "class")]
                total = pa.repeat(pa.scalar(len(keys), pa.int64()), len(keys))
                yield pa.RecordBatch.from_arrays([pa.array(keys), *same, total], ["key", "doc", "part", "class", "size"])

    return run


def elements_of(texts: DataFrame, size: int) -> DataFrame:
    """The shingles of ``(doc, part, area, class, text)``, one row for each."""
    return texts.mapInArrow(_listed(size), "key long, doc long, part int, class long, size long")


def sharing_rare_elements(elements: DataFrame, least: float) -> DataFrame:
    """Pairs ``(a, b)`` of texts of different classes that may be similar enough.

    Every text lists its elements by how many texts of the area have them, those
    of its own class alone first. Similar texts have their first common element
    near the start of both lists, so only the starts are joined. A text that
    differs from all other classes by more than the starts is in no pair.
    """
    shared = elements.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    shared = shared.where("low != high").select("key", "n")
    text = ["doc", "part", "class", "size"]
    listed = elements.join(shared, "key").groupBy(*text).agg(F.sort_array(F.collect_list(F.struct("n", "key")))["key"].alias("keys"))

    def start(share: float):
        return F.col("size") - F.ceil(F.col("size") * share - 1e-6) + 1

    own = F.col("size") - F.size("keys")
    starts = listed.select(
        F.struct("doc", "part").alias("node"), "class", "size", own.alias("own"), start(2 * least / (1 + least)).alias("near"),
        F.posexplode(F.slice("keys", F.lit(1), F.greatest(F.lit(0), start(least) - own).cast("int"))).alias("at", "key"),
    ).withColumn("at", F.col("own") + F.col("at"))
    starts = _stored(starts, "list-starts")
    short = starts.where(F.col("at") < F.col("near")).alias("x")
    ordered = "x.key = y.key and x.class != y.class and (x.size, x.node) < (y.size, y.node)"
    # Where the first common element stands, both still have room for enough others.
    room = F.expr("least(x.size - x.at, y.size - y.at)") >= F.expr("x.size + y.size") * (least / (1 + least)) - 1e-6
    both = short.join(starts.alias("y"), F.expr(ordered) & room)
    return both.select(F.expr("x.node as a"), F.expr("y.node as b")).distinct()


def _links_in_areas(compared: DataFrame, classes: DataFrame, texts: DataFrame, size: int, least: float) -> DataFrame:
    """Links between the ``classes`` that are left in each area."""
    areas = components(compared.select("a", "b")).withColumnRenamed("component", "area")
    classed = areas.join(classes, "node", "left").select("node", "area", F.coalesce("component", "node").alias("class"))
    classed = _stored(classed, "areas")
    open_ = classed.groupBy("area").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high").select("area")
    left = _stored(classed.join(open_, "area").select("node", F.xxhash64("area").alias("area"), F.xxhash64("class").alias("class")), "open-areas")
    rows = texts.join(left, "node").select("node.*", "area", "class", "text")
    elements = _stored(elements_of(rows, size), "elements")
    return _verified(sharing_rare_elements(elements, least), texts, size, least)


def _stored(frame: DataFrame, label: str) -> DataFrame:
    path = scratch_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _likely_in(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The texts of ``nodes`` and few others, found without moving any text.

    Every task gets a bitmap of the nodes' hashes. It also passes through the driver,
    so it is no larger than the number of nodes asks for.
    """
    least, most = HASH_BITS
    place = F.pmod(F.xxhash64("node"), F.lit(min(most, max(least, BITS_EACH * nodes.count()))))
    marked = nodes.select(place.alias("place")).groupBy(F.expr("place div 32768").alias("block"))
    bits = marked.agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits"))
    byte = F.expr("cast(conv(hex(substring(bits, cast(place % 32768 div 8 + 1 as int), 1)), 16, 10) as int)")
    placed = texts.withColumn("place", place).withColumn("block", F.expr("place div 32768"))
    found = placed.join(F.broadcast(bits), "block").withColumn("byte", byte)
    return found.where("shiftright(byte, cast(place % 8 as int)) & 1 = 1").select(*texts.columns)


def classes_by_key(texts: DataFrame, size: int = SHINGLE, least: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(doc, part, first)`` for rows keyed as by :func:`text.keyed`.

    ``first`` is the key of the smallest document of the row's class.
    """
    digested = texts.withColumn("digest", F.unhex(F.md5("text")))
    signed = _stored(digested.mapInArrow(_signed(size, bands, rows), "doc long, part int, digest binary, bands array<long>"), "signatures")
    # Equal texts are one node, named by the smallest of their keys.
    copies = signed.groupBy("digest").agg(F.min(F.struct("doc", "part")).alias("node"), F.first("bands").alias("bands"))
    nodes = _stored(copies, "distinct-texts")
    texts = texts.select(F.struct("doc", "part").alias("node"), "text")
    members = nodes.where("bands is not null").select("node", F.explode("bands").alias("key"))
    compared = _stored(_with_typical(members).select("a", "b").distinct(), "band-pairs")
    # Most texts are in no pair. The others are set apart once.
    paired = _stored(compared.select("a").union(compared.select("b")).distinct().withColumnRenamed("a", "node"), "paired")
    texts = _stored(_likely_in(texts, paired).join(paired, "node").dropDuplicates(["node"]), "paired-texts")
    links = _stored(_verified(compared, texts, size, least), "similar")
    found = components(links)
    # The classes so far stand for their links, so only new links are left to follow.
    found = components(found.toDF("a", "b").union(_links_in_areas(compared, found, texts, size, least)))
    first = nodes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("first"))
    return signed.join(first, "digest").select("doc", "part", "first")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``(id, class_id)`` for every document.

    ``class_id`` is the smallest id of the documents linked to it, its own if
    there is none. Copies share a class whatever their length. Texts of one to
    four words are one shingle; texts without words only match their copies. A
    null text counts as empty and a null id as the smallest. Other columns are
    ignored, and an empty table gives no rows.
    """
    found = classes_by_key(keyed(docs, id_col, text_col), **settings)
    return found.select(original_id().alias(id_col), original_id("first.doc").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """One document of each class, the one with the smallest id.

    Its columns stay as they are. Of repeated rows one is kept.
    """
    found = classes_by_key(keyed(docs, id_col, text_col), **settings)
    first = found.where(F.struct("doc", "part") == F.col("first")).select("doc", "part").distinct()
    rows = keyed(docs, id_col, text_col, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).drop("text")
    return rows.join(first, ["doc", "part"]).dropDuplicates(["doc", "part"]).select("row.*")


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))
