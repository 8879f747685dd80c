"""Near-duplicate documents by SimHash: fingerprints, vantage-point shards and linked groups.

Codes within k bits of each other differ by at most floor(k / m) bits in at
least one of m blocks of bits. Each block is searched on its own. Where that
leaves no difference, codes with an equal block form a shard. Otherwise a
block's codes are dealt out by their Hamming distances to a list of vantage
points, level by level like the branches of a vantage-point tree.

By the triangle inequality, codes within radius r of each other have distances
to any vantage point that differ by r at most. So only rings that a code's ball
touches need searching: a code near a ring's boundary is placed in the
neighbouring ring as well, and all pairs within reach meet in some shard. Inside
a shard, codes are ordered by their distance to a vantage point, and each is
compared only with those that the same bound lets through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgescope.llm.common import components, stored, text_batches
from surgescope.session import ship_package

BITS = 64
#: Bit patterns that blocks are compared with; a block of n bits uses the lowest n.
VANTAGE_POINTS = (0x0000000000000000, 0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F, 0x00FF00FF00FF00FF, 0x9669699696696996)
#: Codes compared in one task before a shard is dealt out to several.
SHARD_ROWS = 40_000


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The fingerprint of a text: each bit is the majority among the hashes of its word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    hash_of = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)
    hashes = np.array([hash_of(joined[a:b], seed) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id") -> DataFrame:
    """One row (id, code) for each document; the code is the fingerprint as a signed long."""
    ship_package(docs.sparkSession)

    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames, "text", 4_000_000):
            codes = np.array([simhash(t, shingle_words) for t in frame["text"]], np.uint64)
            yield pd.DataFrame({"id": frame["id"], "code": codes.view(np.int64)})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    return rows.mapInPandas(compute, "id long, code long")


def place(codes: DataFrame, distance: int, blocks: int) -> DataFrame:
    """Rows (shard, code): every shard that a code's ball of radius ``distance`` may reach, for each block."""
    radius = distance // blocks
    width = 2 * radius + 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned("code", a).bitwiseAND(F.lit(_signed((1 << (b - a)) - 1))).alias("bits"),
        )
        for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
    ]
    rows = codes.select("code", F.explode(F.array(*parts)).alias("part")).select(
        "code", "part.bits", F.col("part.block").cast("long").alias("shard")
    )
    if radius == 0:
        return rows.select(F.xxhash64("shard", "bits").alias("shard"), "code")
    size = max(b - a for a, b in zip(edges, edges[1:], strict=False))
    for point in VANTAGE_POINTS:
        far = F.bit_count(F.col("bits").bitwiseXOR(F.lit(_signed(point & ((1 << size) - 1)))))
        ring = F.explode(F.sequence(F.floor(F.greatest(far - radius, F.lit(0)) / width), F.floor((far + radius) / width)))
        rows = rows.select("code", "bits", "shard", ring.alias("ring")).select(
            "code", "bits", (F.col("shard") * (BITS + 2) + F.col("ring")).alias("shard")
        )
    return rows.select("shard", "code")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def near_links(codes: DataFrame, distance: int = 3, blocks: int = 4, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (a, b) between distinct ``codes`` that join all codes within ``distance`` bits into their groups.

    Within a shard only links that join two groups are returned, fewer than
    its codes, never all pairs. A shard of more than ``shard_rows`` codes is
    cut into slots, and each pair of slots is compared in a task of its own.
    """
    placed = place(codes, distance, blocks).withColumn("slots", F.lit(0).cast("long"))
    large = stored(placed.groupBy("shard").count().where(F.col("count") > shard_rows), "large-shards")
    if not large.isEmpty():
        slots = F.ceil(2 * F.col("count") / shard_rows)
        own = F.pmod(F.xxhash64("code"), F.col("n"))
        pair = F.least("own", "other") * F.col("n") + F.greatest("own", "other")
        placed = (
            placed.join(large.select("shard", slots.alias("n")), "shard", "left")
            .select("shard", "code", F.coalesce("n", F.lit(1)).alias("n"))
            .select("shard", "code", "n", own.alias("own"))
            .select("shard", "code", "n", "own", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
            .select("shard", "code", pair.alias("slots"))
        )
    ship_package(codes.sparkSession)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for frame in frames:
            frame = frame if kept is None else pd.concat([kept, frame], ignore_index=True)
            last = (frame["shard"] == frame["shard"].iloc[-1]) & (frame["slots"] == frame["slots"].iloc[-1])
            kept = frame[last]
            yield _links(frame[~last], distance)
        if kept is not None:
            yield _links(kept, distance)

    far = F.bit_count(F.col("code").bitwiseXOR(F.lit(VANTAGE_POINTS[1]))).alias("far")
    dealt = placed.select("*", far).repartition("shard", "slots").sortWithinPartitions("shard", "slots", "far", "code")
    return dealt.mapInPandas(compare, "a long, b long").distinct()


def _links(frame: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links that join the codes of each shard; ``frame`` holds whole shards, in order."""
    codes = frame["code"].to_numpy(np.int64).view(np.uint64)
    shard = frame["shard"].to_numpy(np.int64)
    slots = frame["slots"].to_numpy(np.int64)
    far = frame["far"].to_numpy(np.int64)
    group = np.arange(len(codes))
    left, links, step = np.arange(len(codes)), [], 0
    while True:
        step += 1
        left = left[left + step < len(codes)]
        left = left[(shard[left] == shard[left + step]) & (slots[left] == slots[left + step])]
        # In order of distance to the vantage point, what is out of reach stays out of reach.
        left = left[far[left + step] - far[left] <= distance]
        if not len(left):
            break
        near = left[np.bitwise_count(codes[left] ^ codes[left + step]) <= distance]
        joined = False
        for i in near[group[near] != group[near + step]].tolist():
            a, b = _root(group, i), _root(group, i + step)
            if a != b:
                group[max(a, b)] = min(a, b)
                links.append((i, i + step))
                joined = True
        while joined:
            above = group[group]
            joined = bool((above != group).any())
            group = above
    at = np.array(links, np.int64).reshape(-1, 2)
    signed = codes.view(np.int64)
    return pd.DataFrame({"a": signed[at[:, 0]], "b": signed[at[:, 1]]})


def _root(group: np.ndarray, i: int) -> int:
    while group[i] != i:
        i = int(group[i])
    return i


def near_duplicates(
    docs: DataFrame, distance: int = 3, shingle_words: int = 3, blocks: int = 4, id_column: str = "doc_id"
) -> DataFrame:
    """Every document's fingerprint and group of near copies.

    Returns one row for each row of ``docs``: the id, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id that can be reached over
    links between fingerprints that differ in at most ``distance`` bits. A
    document without near copies has its own id there. Words are runs between
    ASCII white space with A-Z in lower case; texts shorter than a shingle are
    one shingle, and null or blank texts have fingerprint zero, which links
    like any other. Rows with a null id are fingerprinted and grouped, but
    never name a group unless it has no other id. Other columns are ignored.
    """
    rows = stored(fingerprints(docs, shingle_words, id_column), "fingerprints")
    classes = stored(rows.groupBy("code").agg(F.min("id").alias("least")), "fingerprint-classes")
    roots = components(near_links(classes.select("code"), distance, blocks))
    grouped = classes.join(roots, F.col("code") == F.col("node"), "left").select(
        "code", "least", F.coalesce("root", "code").alias("root")
    )
    names = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "root").select("code", "component_id")
    return rows.join(named, "code").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
