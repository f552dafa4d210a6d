"""URL filters held in a Bloom filter cascade: exact answers about every URL of a corpus, without a join.

A rule is a host and the beginning of a path, such as ``example.com/en/``. It fits that host and its subdomains,
and the longest rule that fits decides. A URL therefore asks about a few keys: each ending of its host with each
beginning of its path that has the shape of some rule.

A Bloom filter of the listed keys never misses one, but takes some others for listed. All keys that the corpus can
ask about are known, so the next level holds those others, the level after that the listed keys that the second
one takes for others, and so on until no mistake is left. The levels together take a few bytes for each listed key.

A URL that is null or has no ``://`` has an empty host and path. What no rule fits is not listed, and is allowed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm.words import mix

ALLOW, BLOCK = "allow", "block"
RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}
#: Largest first level that is sent to all tasks; longer lists are asked in parts.
MOST_BYTES = 64 << 20


class Level:
    """A Bloom filter over keys given as two 64-bit hashes each."""

    def __init__(self, number: int, keys: int, mistakes: float):
        self.number, self.hashes = number, max(1, round(-math.log2(mistakes)))
        self.words = np.zeros(int(keys * self.hashes / math.log(2)) // 64 + 1, dtype=np.uint64)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Bits of each key, one row a key."""
        a, b = (mix(hashes[:, i] + np.uint64(self.number)) for i in (0, 1))
        return (a[:, None] + np.arange(self.hashes, dtype=np.uint64) * (b | np.uint64(1))[:, None]) % np.uint64(64 * len(self.words))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = self.places(hashes)
        return (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=1)


class Cascade:
    def __init__(self) -> None:
        self.levels: list[Level] = []

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each key is listed: the first level that lacks it tells, or else the last one."""
        listed, left = np.full(len(hashes), len(self.levels) % 2 == 1), np.arange(len(hashes))
        for k, level in enumerate(self.levels):
            found = level.holds(hashes[left])
            listed[left[~found]] = k % 2 == 1
            left = left[found]
        return listed


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key), F.xxhash64(F.lit(1), key)]


def _pairs(b: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([b.column(c).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for c in ("a", "b")])


def _bits(batches: Iterator[pa.RecordBatch], level: Level) -> Iterator[pa.RecordBatch]:
    for b in batches:
        at = level.places(_pairs(b)).ravel()
        word, which = np.unique(at >> np.uint64(6), return_inverse=True)
        bits = np.zeros(len(word), dtype=np.uint64)
        np.bitwise_or.at(bits, which, np.uint64(1) << (at & np.uint64(63)))
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(bits.view(np.int64))], ["word", "bits"])


def _taken(batches: Iterator[pa.RecordBatch], level: Level) -> Iterator[pa.RecordBatch]:
    for b in batches:
        yield b.filter(pa.array(level.holds(_pairs(b))))


def _hashed(keys: DataFrame) -> DataFrame:
    a, b = _hashes(F.col("key"))
    return keys.select("key", a.alias("a"), b.alias("b"))


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Cascade that tells the keys of ``listed`` from all others in ``universe``; both have a column ``key``."""
    out, inside = Cascade(), _hashed(listed.distinct()).checkpoint()
    n, everything = inside.count(), universe.agg(F.approx_count_distinct("key")).first()[0]
    if not n:
        return out
    outside, mistakes = _hashed(universe), min(0.5, n / (math.sqrt(2) * max(everything - n, 1)))
    while n:
        level = Level(len(out.levels), n, mistakes)
        rows = inside.select("a", "b").mapInArrow(partial(_bits, level=level), "word long, bits long")
        found = rows.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()  # at most the filter itself
        level.words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        out.levels.append(level)
        taken = outside.mapInArrow(partial(_taken, level=level), outside.schema)
        if len(out.levels) == 1:
            taken = taken.distinct().join(inside, "key", "left_anti")
        inside, outside, mistakes = taken.checkpoint(), inside, 0.5
        n = inside.count()
    return out


def _unused(name: str, columns: list[str]) -> str:
    while name in columns:
        name += "_"
    return name


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host of a URL, A-Z in lower case, and its path; both empty where the URL is null or has no ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    return _lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """What a URL asks about: endings of so many labels of its host with so many characters of its path."""
    labels = F.size(F.split(host, r"\.", -1))
    asked = [F.when((labels >= n) & (F.length(path) >= size), F.concat(F.substring_index(host, ".", -n), F.left(path, F.lit(size)))) for n, size in shapes]
    return F.array_compact(F.array(*asked)) if asked else F.array().cast("array<string>")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", most_bytes: int = MOST_BYTES) -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` (the one that decides, or null) and ``verdict``.

    ``rules`` has ``rule`` and ``verdict``, ``allow`` or ``block``; where a rule is listed with both, it blocks.
    Columns of these four names that the pages have already are replaced.
    """
    slash = F.instr("rule", "/")
    host = F.when(slash > 0, F.left("rule", slash - 1)).otherwise(F.col("rule"))
    path = F.when(slash > 0, F.substr("rule", slash)).otherwise("")
    rules = rules.where("rule is not null").select(_lower(host).alias("host"), path.alias("path"), "verdict")
    rules = rules.groupBy(F.concat("host", "path").alias("key"), "host", "path").agg(F.max("verdict").alias("verdict")).checkpoint()
    shape = F.size(F.split("host", r"\.", -1)).alias("labels"), F.length("path").alias("size")
    shapes = [tuple(r) for r in rules.select(*shape).distinct().collect()]  # as many as there are lengths of hosts and paths
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict") or c == url]
    keys, found = _unused("keys", kept), _unused("found", kept)
    host, path = host_and_path(F.col(url))
    out = pages.withColumn(keys, _keys(host, path, shapes)).withColumn(found, F.lit(0))
    universe = pages.select(F.explode(_keys(host, path, shapes)).alias("key"))
    parts = rules.count() * 8 // most_bytes + 1  # a key takes less than 8 bytes while fewer than 1 in 2**44 are listed
    for part in range(parts):
        own = F.pmod(F.xxhash64("key"), F.lit(parts)) == part
        listed = rules.where(own)
        filters = build_cascade(listed.select("key"), universe.where(own)), build_cascade(listed.where(F.col("verdict") == BLOCK).select("key"), listed.select("key"))
        out = out.withColumn(found, _longest(pages.sparkSession, filters, F.col(keys), F.col(found), part, parts))
        if part < parts - 1:
            out = out.checkpoint()
    rule = F.when(F.col(found) != 0, F.get(keys, F.abs(found) - 1))
    verdict = F.when(F.col(found) < 0, BLOCK).otherwise(ALLOW)
    own = [F.col(c) for c in kept if c not in ("host", "path", "rule", "verdict")]
    return out.select(*own, host.alias("host"), path.alias("path"), rule.alias("rule"), verdict.alias("verdict"))


def _longest(spark: SparkSession, filters: tuple[Cascade, Cascade], keys: Column, found: Column, part: int, parts: int) -> Column:
    """Number from 1 of the longest listed key, negative if it blocks; 0 if none is. ``found`` is the answer of earlier parts."""
    shared = spark.sparkContext.broadcast(filters)

    @F.arrow_udf("int")
    def longest(hashes: pa.Array, sizes: pa.Array, before: pa.Array) -> pa.Array:
        listed, blocked = shared.value
        flat = hashes.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        n = sizes.value_lengths().to_numpy(zero_copy_only=False)
        size, row = sizes.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(n)), n)
        number = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + 1
        out = before.to_numpy(zero_copy_only=False).copy()
        pairs = flat.view(np.uint64).reshape(-1, 2)
        asked = np.flatnonzero(flat[::2] % parts == part)
        hit = asked[listed.holds(pairs[asked])]
        signed = np.where(blocked.holds(pairs[hit]), -number[hit], number[hit])
        begins = np.cumsum(n) - n
        earlier = np.flatnonzero(out)
        row = np.concatenate([row[hit], earlier])
        length = np.concatenate([size[hit], size[begins[earlier] + np.abs(out[earlier]) - 1]])
        signed = np.concatenate([signed, out[earlier]])
        order = np.lexsort((length, row))  # the longest of each row is written last
        out[row[order]] = signed[order]
        return pa.array(out, pa.int32())

    a, b = F.transform(keys, lambda k: F.array(*_hashes(k))), F.transform(keys, F.length)
    return longest(F.flatten(a), b, found)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    rules = spark.createDataFrame([*RULES.items()], "rule string, verdict string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), rules).drop("url")
