"""Near-duplicate groups by b-bit MinHash with exact confirmation.

A text is the set of its word shingles. Texts with the same set are one class and
only one of them goes on. Minima of hashed shingles give band keys; classes that
share a band key are candidates. The lowest bits of all minima are packed, and
the count of equal packed values, corrected for values that agree by
chance, estimates the similarity of a pair. Pairs that may be similar enough are
confirmed on their full shingle sets.

A large group of near copies isn't compared pair by pair. Its members are first
compared with a few random members each, which connects nearly all that are
linked at all. Only the members that stay outside of a band's main component are
then compared with everything in the band, so no link between components is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.storage import stored
from cohortlens.llm.words import find_words, grams, mix

#: Bands and minima in each. Two texts of similarity 0.8 share a band key with a
#: probability of 0.9998, of 0.85 with 0.999999.
BANDS = 36
BAND_MINIMA = 7
#: Minima whose low bits are kept: as many again as the bands need, for sharper estimates.
MINIMA = 2 * BANDS * BAND_MINIMA
LOW_BITS = 4
#: Standard errors that an estimate may lie below the wanted similarity.
MARGIN = 3.5
#: Rounds of comparisons with random members, and comparisons of a text in each.
STAR_ROUNDS = 2
STAR_PAIRS = 4

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 1 << 63, MINIMA, dtype=np.uint64)
_PACKED = -(-MINIMA * LOW_BITS // 64)
_EVERY_FOURTH = 0x1111111111111111


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text of fewer words is one
    shingle; one without words has none."""
    words = find_words(texts)
    runs = grams(words.hashes, size)
    sets = []
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if high - low >= size:
            sets.append(np.unique(runs[low:high - size + 1]))
        else:
            sets.append(grams(words.hashes[low:high], high - low) if high > low else runs[:0])
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 2048):
        values = shingles[start:start + 2048, None] * _FACTORS
        values += _TERMS
        np.minimum(least, values.min(0), out=least)
    return least


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """The lowest bits of the mixed minima, packed into 64-bit integers."""
    low = np.zeros(_PACKED * 64 // LOW_BITS, np.uint64)
    low[:MINIMA] = mix(least) & np.uint64((1 << LOW_BITS) - 1)
    shifts = np.arange(0, 64, LOW_BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(low.reshape(_PACKED, -1) << shifts, axis=1)


def _sketch(texts: pa.Array, size: int) -> pa.StructArray:
    sets = shingle_sets(texts, size)
    signs = [minima(s) for s in sets]
    band = np.arange(BANDS, dtype=np.uint64)
    keys = [grams_of_rows(s[:BANDS * BAND_MINIMA].reshape(BANDS, BAND_MINIMA)) + band for s in signs]
    totals = [(s.sum(dtype=np.uint64), mix(s + np.uint64(1)).sum(dtype=np.uint64)) for s in sets]
    whole = np.array(totals, np.uint64).reshape(-1, 2).view(np.int64)

    def lists(rows: list[np.ndarray], width: int) -> pa.Array:
        flat = np.concatenate([np.zeros(0, np.uint64), *rows]).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * width, pa.int32()), pa.array(flat))

    return pa.StructArray.from_arrays(
        [pa.array([len(s) for s in sets], pa.int64()), pa.array(whole[:, 0]), pa.array(whole[:, 1]),
         lists([mix(k) for k in keys], BANDS), lists([pack_low_bits(s) for s in signs], _PACKED)],
        ["n_shingles", "sum1", "sum2", "bands", "bits"])


def grams_of_rows(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of a matrix."""
    total = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        total = mix(total + column)
    return total


def sketches(docs: DataFrame, size: int, doc_id: str, text: str) -> DataFrame:
    """Stored table of the documents' sketches."""
    @F.arrow_udf("n_shingles long, sum1 long, sum2 long, bands array<long>, bits array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        parts = [_sketch(texts.slice(start, 1000), size) for start in range(0, len(texts), 1000)]
        return pa.concat_arrays(parts) if parts else _sketch(texts, size)

    return stored(docs.select(F.col(doc_id).alias("id"), sketch(text).alias("s")).select("id", "s.*"), "sketches")


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity by the packed low bits of two rows, corrected for chance agreement."""
    def differing(x: str) -> Column:
        return F.expr(f"bit_count(({x} | shiftrightunsigned({x}, 1) | shiftrightunsigned({x}, 2)"
                      f" | shiftrightunsigned({x}, 3)) & {_EVERY_FOURTH}L)")

    counts = [differing(f"({a}[{i}] ^ {b}[{i}])") for i in range(_PACKED)]
    equal = 1 - sum(counts[1:], counts[0]) / F.lit(MINIMA)
    chance = 2.0 ** -LOW_BITS
    return (equal - chance) / (1 - chance)


def _least_estimate(percent: int) -> float:
    chance = 2.0 ** -LOW_BITS
    equal = percent / 100 * (1 - chance) + chance
    return percent / 100 - MARGIN * (equal * (1 - equal) / MINIMA) ** 0.5 / (1 - chance)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``u``, ``v`` whose full shingle sets are similar enough, stored."""
    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        both = pa.chunked_array([a, b]).combine_chunks().dictionary_encode()
        sets = [s for start in range(0, len(both.dictionary), 1000)
                for s in shingle_sets(both.dictionary.slice(start, 1000), size)]
        codes = both.indices.to_numpy()
        common = [len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(codes[:len(a)], codes[len(a):])]
        sizes = np.array([len(s) for s in sets], np.int64)
        union = sizes[codes[:len(a)]] + sizes[codes[len(a):]] - np.array(common, np.int64)
        return pa.array(100 * np.array(common, np.int64) >= percent * union)

    first, second = (texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "uv")
    return stored(pairs.join(first, "u").join(second, "v").where(similar("text_u", "text_v")).select("u", "v"), "confirmed")


def _relabel(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with the component of their class in ``component``."""
    found = connected_components(links)
    return members.drop("component").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))


def link_classes(classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between classes (``id``, ``n_shingles``, ``bands``, ``bits``) that connect
    all classes which a chain of similar candidates connects."""
    least = _least_estimate(percent)
    keys = classes.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = stored(keys.join(shared, "key").withColumn("component", F.col("id")), "band-members")
    involved = members.select("id").distinct()
    texts = stored(texts.join(involved, "id", "left_semi"), "candidate-texts")
    marks = stored(classes.join(involved, "id", "left_semi").select("id", "n_shingles", "bands", "bits"), "candidates")
    small, large = F.least("x.n_shingles", "y.n_shingles"), F.greatest("x.n_shingles", "y.n_shingles")
    possible = (small * 100 >= large * percent) & (estimated_similarity("x.bits", "y.bits") >= least)

    links = None
    for turn in range(STAR_ROUNDS):
        leader = members.groupBy("key").agg(
            F.min(F.struct(F.xxhash64("id", "key", F.lit(turn)).alias("order"), F.col("id"), F.col("component"))).alias("l"))
        pairs = members.join(leader, "key").where("component <> l.component").select(
            F.col("id").alias("u"), F.col("l.id").alias("v")).distinct()
        rated = (pairs.join(marks.alias("x"), F.col("u") == F.col("x.id")).join(marks.alias("y"), F.col("v") == F.col("y.id"))
                 .where(possible).select("u", "v", estimated_similarity("x.bits", "y.bits").alias("estimate")))
        best = F.row_number().over(Window.partitionBy("u").orderBy(F.desc("estimate"), "v"))
        found = _confirmed(rated.withColumn("place", best).where(F.col("place") <= STAR_PAIRS).select("u", "v"),
                           texts, size, percent)
        links = found if links is None else links.union(found)
        members = stored(_relabel(members, links), "band-members")

    sizes = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    open_members = stored(members.join(main, "key").select("id", "key", "component", (F.col("component") != F.col("main.component"))
                                                    .alias("outside")).join(marks, "id"), "open-members")
    x, y = open_members.where("outside").alias("x"), open_members.alias("y")
    first = F.expr("array_position(zip_with(x.bands, y.bands, (a, b) -> a = b), true) = array_position(x.bands, x.key)")
    rest = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & possible & first)
    rest = rest.select(F.least("x.id", "y.id").alias("u"), F.greatest("x.id", "y.id").alias("v")).distinct()
    return links.union(_confirmed(rest, texts, size, percent))


def group_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """For each row of ``docs``: its id, ``n_shingles`` and ``component_id``, the
    smallest id among the documents that chains of similar texts connect it with.

    Two texts are similar if their sets of ``size``-word shingles have an
    intersection of at least ``percent`` % of their union. Null, empty and wordless
    texts are linked with nothing. A null id is its own component unless other
    rows have the same shingles.
    """
    sketched = sketches(docs, size, doc_id, text)
    same = ["n_shingles", "sum1", "sum2"]
    sets = stored(sketched.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("class")), "shingle-classes")
    classes = (sketched.where("n_shingles > 0").join(sets.select(F.col("class").alias("id")), "id", "left_semi")
               .dropDuplicates(["id"]))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).dropDuplicates(["id"])
    found = connected_components(link_classes(classes, texts, size, percent))
    named = sets.join(found.withColumnRenamed("id", "class"), "class", "left").select(
        *same, F.coalesce("component", "class").alias("component_id"))
    return sketched.select("id", *same).join(named, same, "left").select(
        F.col("id").alias(doc_id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all columns."""
    groups = group_near_copies(docs, size, percent)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies over all documents, by three-word shingles of which 85 % agree."""
    groups = group_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
