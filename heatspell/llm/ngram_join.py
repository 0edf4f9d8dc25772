"""Similarity join of documents on word n-grams, by partition-and-enumerate signatures.

Documents link when the Jaccard similarity of their n-gram sets reaches a
threshold.  Equal sets are one class from the start.  Classes that share a
signature are candidates; candidates are checked against a small sketch
first, which never rejects a true link, and then on their whole sets.

A signature that many classes share is never turned into all its pairs.
Its members are compared with one of them first, which joins most families
of near copies at once.  Only members that are still in different components
are then compared with each other, in blocks of bounded size and the closest
pairs first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatspell.llm.batches import slices
from heatspell.llm.components import connected_components
from heatspell.llm.ngram_sets import ngram_set, odd_sketch, part_enum_signatures
from heatspell.llm.prefilter import PartnerFilter
from heatspell.llm.storage import stored
from heatspell.sources.tables import read_table

WIDTH = 5
#: Links need a similarity of this many hundredths.
PERCENT = 75
_BLOCK_ROWS = 4096


def _key(elements: np.ndarray) -> int:
    """Identity of a set: a hash of all its elements."""
    return xxhash.xxh3_64_intdigest(elements.tobytes()) - (1 << 63)


def _set_features(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row: id, n_shingles, and the set's class, sketch and signatures (null for empty sets)."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            counts, keys, sketches, signatures = [], [], [], []
            for text in part.column(1):
                elements = ngram_set(text.as_py() or b"", width)
                counts.append(len(elements))
                keys.append(_key(elements) if len(elements) else None)
                sketches.append(odd_sketch(elements) if len(elements) else None)
                signatures.append(part_enum_signatures(elements, percent / 100).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.array(sketches, pa.binary()),
                    pa.array(signatures, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "class", "sketch", "signatures"],
            )

    kinds = [T.LongType(), T.LongType(), T.BinaryType(), T.BinaryType()]
    names = ["n_shingles", "class", "sketch", "signatures"]
    return docs.mapInArrow(batches, T.StructType([docs.schema[0], *map(T.StructField, names, kinds)]))


def _signature_rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (signature, class, n_shingles), once for each class in a task."""
    seen: set[int] = set()
    for part in parts:
        rows = []
        for key, size, signatures in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
            if key not in seen:
                seen.add(key)
                found = np.frombuffer(signatures.as_py(), np.int64)
                rows.append((found, np.full(len(found), key, np.int64), np.full(len(found), size, np.int64)))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in zip(*rows)], names=["signature", "class", "n_shingles"]
            )


def _hub_rows(percent: int):
    """From rows sorted by signature and class: each further class of a signature with the first, its hub.

    ``fits`` tells whether their sizes allow a link.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature = hub = hub_size = last = 0
        started = False
        for part in parts:
            s, c, n = (part.column(i).to_numpy() for i in range(3))
            if not len(s):
                continue
            first = np.append(not started or s[0] != signature, s[1:] != s[:-1])
            origin = np.maximum.accumulate(np.where(first, np.arange(len(s)), -1))
            hubs, sizes = np.where(origin >= 0, c[origin], hub), np.where(origin >= 0, n[origin], hub_size)
            keep = ~first & (c != np.append(last, c[:-1]))
            signature, hub, hub_size, last, started = s[-1], hubs[-1], sizes[-1], c[-1], True
            if keep.any():
                fits = _close(sizes, n, np.int64(0), percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[keep]) for x in (s, hubs, c, fits)], names=["signature", "hub", "class", "fits"]
                )

    return batches


def _close(sizes_a: np.ndarray, sizes_b: np.ndarray, differing: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes that differ in at least ``differing`` elements may link."""
    total = sizes_a + sizes_b
    # intersection = (total - d) / 2 and union = (total + d) / 2 for d differing elements
    return (100 - percent) * total >= (100 + percent) * np.maximum(differing, np.abs(sizes_a - sizes_b))


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) that their sizes and sketches allow to link."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            differing = np.bitwise_count(_sketches(part.column(4)) ^ _sketches(part.column(5))).sum(axis=1)
            keep = _close(part.column(2).to_numpy(), part.column(3).to_numpy(), differing.astype(np.int64), percent)
            yield part.select(["a", "b"]).filter(pa.array(keep))

    sides = [
        classes.select(F.col("class").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
        for x in "ab"
    ]
    return (
        pairs.join(sides[0], "a").join(sides[1], "b")
        .select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
        .mapInArrow(batches, "a bigint, b bigint")
    )


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of classes whose whole sets reach the threshold."""

    asked = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    wanted = stored(classes.join(asked, "class").select("class", F.col("row").alias("doc_id")), "candidate-documents")
    known = PartnerFilter(wanted, "doc_id")

    def sets(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(known.select(part, True) for part in parts):
            found = [ngram_set(text.as_py() or b"", width).tobytes() for text in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary())], names=["doc_id", "set"])

    def links(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            keep = []
            for a, b in zip(part.column(2), part.column(3)):
                x, y = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    schema = T.StructType([docs.schema["doc_id"], T.StructField("set", T.BinaryType())])
    found = known.slotted(docs.select("doc_id", "text")).mapInArrow(sets, schema)
    elements = stored(found.join(wanted, "doc_id").select("class", "set"), "candidate-sets")
    a, b = (elements.select(F.col("class").alias(x), F.col("set").alias(f"set_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b").mapInArrow(links, "a bigint, b bigint")


def _cross_pairs(percent: int, closest: bool):
    """Pairs of a block whose components differ and whose sketches allow a link.

    With ``closest``, only the likeliest partner of each class.

    Rows are sorted by block and hold: block, side, both (true if the block
    is one side with itself), class, component, n_shingles and sketch.
    """

    def pairs(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        side, both = block["side"].to_numpy(), block["both"][0].as_py()
        key, component, size = (block[c].to_numpy() for c in ("class", "component", "n_shingles"))
        sketch = _sketches(block["sketch"].combine_chunks())
        left, right = (np.arange(len(key)),) * 2 if both else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
        found = []
        for i in left:
            other = right[right > i] if both else right
            other = other[component[other] != component[i]]
            differing = np.bitwise_count(sketch[other] ^ sketch[i]).sum(axis=1).astype(np.int64)
            close = _close(size[other], size[i], differing, percent)
            other, differing = other[close], differing[close]
            if closest and len(other):
                other = other[[np.argmin(differing / (size[other] + size[i]))]]
            found.append(np.stack([np.minimum(key[i], key[other]), np.maximum(key[i], key[other])]))
        return np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(tables: list[pa.Table]) -> pa.RecordBatch:
            a, b = np.concatenate([pairs(t) for t in tables], axis=1)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        rest = None
        for part in parts:
            if not len(part):
                continue
            table = pa.Table.from_batches([part])
            table = table if rest is None else pa.concat_tables([rest, table])
            block = table["block"].to_numpy()
            cuts = np.append(0, np.flatnonzero(block[1:] != block[:-1]) + 1)
            if len(cuts) > 1:
                yield result([table.slice(i, j - i) for i, j in zip(cuts, cuts[1:])])
            rest = table.slice(cuts[-1])
        if rest is not None:
            yield result([rest])

    return batches


def _unresolved(
    members: DataFrame, classes: DataFrame, components: DataFrame, percent: int, closest: bool
) -> DataFrame:
    """Candidate pairs (a, b) of classes that share a signature but no component yet."""
    known = components.select(F.col("a").alias("class"), F.col("b").alias("component"))
    hubs = members.groupBy("signature").agg(F.min("hub").alias("class"))
    rows = (
        members.select("signature", "class").unionByName(hubs)
        .join(known, "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    # Hubs have met every other member, so two members have nothing left to compare.
    open_groups = (
        rows.groupBy("signature")
        .agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("size > 2 and low != high")
        .select("signature", F.ceil(F.col("size") / _BLOCK_ROWS).cast("int").alias("sides"))
    )
    own = F.pmod(F.xxhash64("class"), F.col("sides")).cast("int")
    blocks = (
        rows.join(open_groups, "signature")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
        .select(
            F.xxhash64("signature", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
            (F.col("own") == F.col("other")).alias("both"),
            "class",
            "component",
        )
        .join(classes.select("class", "n_shingles", "sketch"), "class")
        .select("block", "side", "both", "class", "component", "n_shingles", "sketch")
    )
    return (
        blocks.repartition("block").sortWithinPartitions("block")
        .mapInArrow(_cross_pairs(percent, closest), "a bigint, b bigint")
        .distinct()
    )


def link_similar(
    docs: DataFrame,
    width: int = WIDTH,
    percent: int = PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The id column, n_shingles and component_id of every row of ``docs``.

    Rows link when 100 * intersection >= ``percent`` * union of their sets
    of ``width``-word n-grams; component_id is the smallest id that a row
    reaches by links, its own included.

    Null, empty and blank texts have no n-grams and link with nothing.
    Repeated rows link with each other.  A null id counts only if no linked
    row has an id.  Other columns are ignored; no rows give no rows.
    """
    named = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    features = stored(_set_features(named, width, percent), "ngram-sets")
    classes = stored(
        features.where("class is not null").groupBy("class").agg(
            F.min("doc_id").alias("row"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
        ),
        "ngram-classes",
    )
    members = stored(
        features.where("class is not null").select("class", "n_shingles", "signatures")
        .mapInArrow(_signature_rows, "signature bigint, class bigint, n_shingles bigint")
        .repartition("signature").sortWithinPartitions("signature", "class")
        .mapInArrow(_hub_rows(percent), "signature bigint, hub bigint, class bigint, fits boolean"),
        "shared-signatures",
    )
    met = members.where("fits").select(F.col("hub").alias("a"), F.col("class").alias("b")).distinct()
    first = stored(
        _likely(met, classes, percent),
        "hub-candidates",
    )
    links = stored(_verified(first, named, classes, width, percent), "hub-links")
    components = connected_components(links)
    tested = first
    # The closest pairs join what is left of large families; the last pass then tests every pair that remains.
    for closest in (True, False):
        open_pairs = _unresolved(members, classes, components, percent, closest)
        rest = stored(open_pairs.join(tested, ["a", "b"], "left_anti"), "candidates")
        components = connected_components(
            components.unionByName(_verified(rest, named, classes, width, percent))
        )
        tested = tested.unionByName(rest)
    roots = classes.join(components, F.col("class") == F.col("a"), "left").select(
        "class", "row", F.coalesce("b", "class").alias("root")
    )
    smallest = roots.groupBy("root").agg(F.min("row").alias("component_id"))
    found = roots.join(smallest, "root").select("class", "component_id")
    return features.join(found, "class", "left").select(
        F.col("doc_id").alias(id_column), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy component of every document."""
    return link_similar(read_table(spark, tables_dir, "documents"))
