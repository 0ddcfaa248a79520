"""Near-duplicate documents: a join on the Jaccard similarity of their five-word shingles.

Two documents link when they share at least 80 % of the shingles of both.  Then they also share several
of the shingles that come first in any fixed order of all shingles, so two cheap passes settle most
documents: those whose first shingles hardly occur elsewhere link with nothing.  The same goes for those
of the rest that have too many shingles for themselves.  What remains, with equal sets counted once, is
grouped by shared first shingles in an order from rare to widespread, so that common passages group nothing.

Within a group the join is a T-occurrence search over inverted lists (shingle to documents): for a
document that needs T shared shingles, its short lists are merged, and documents found often enough there
are looked up in its few long lists by binary search.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.operators.components import connected_components
from fleetlog.llm.repeats import repeated_keys, text_keys
from fleetlog.llm.words import mix, runs, split_words, text_slices, whole_texts
from fleetlog.session import materialize
from fleetlog.sources.tables import read_table

SHINGLE_WORDS = 5
#: Least share of common shingles, in percent.
SIMILARITY = 80
#: How widespread a shingle is: by how many of these numbers of documents it reaches.
LEVELS = (2, 3, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 1024)
#: Shingles that one search task indexes; larger groups are searched part against part.
SHINGLES_PER_TASK = 1_500_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending, and where each text's begin.

    A text with fewer words than a shingle has is one shingle as a whole; one without words has none.
    """
    words = split_words(data, offsets)
    start, hashes = runs(words, SHINGLE_WORDS)
    text = np.searchsorted(words.first, start, "right") - 1
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < SHINGLE_WORDS))
    hashes, text = np.concatenate((hashes, whole_texts(words)[short])), np.concatenate((text, short))
    order = np.argsort(hashes)
    order = order[np.argsort(text[order].astype(np.int32), kind="stable")]
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(offsets)))


def may_differ(n: np.ndarray) -> np.ndarray:
    """How many of its ``n`` shingles a document can have for itself and still link."""
    return n * (100 - SIMILARITY) // 100


def least_shared(n: np.ndarray) -> np.ndarray:
    """How many of the first ``may_differ + least_shared`` shingles two linked documents share at least."""
    return n // 10 + 1


def first_shingles(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of every text, the lowest hashes that a linked text must share some of; and the text of each."""
    n = np.diff(first)
    text = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(hashes)) - first[text]
    low = place < (may_differ(n) + least_shared(n))[text]
    return hashes[low], text[low]


def candidates(docs: DataFrame) -> DataFrame:
    """Set size of every document (id, text); with its shingles, and two marks of the set, if it may link."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated_keys(docs.select("text"), text_keys(
        lambda data, offsets: first_shingles(*shingle_sets(data, offsets))[0]))[0])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1), 4 << 20):
                hashes, first = shingle_sets(data, offsets)
                n = np.diff(first)
                low, text = first_shingles(hashes, first)
                known = np.bincount(text[shared.value.has(low)], minlength=len(n))
                keep = (n > 0) & (known >= least_shared(-(-n * SIMILARITY // 100)))
                sets, marks = [None] * len(n), np.zeros((2, len(n)), np.int64)
                for row in np.flatnonzero(keep).tolist():
                    own = hashes[first[row] : first[row + 1]]
                    sets[row] = own.tobytes()
                    marks[:, row] = np.add.reduce(own).view(np.int64), np.bitwise_xor.reduce(mix(own)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(n, pa.int64()), pa.array(marks[0]), pa.array(marks[1]),
                     pa.array(sets, pa.binary())], ["id", "n", "sum", "xor", "shingles"])

    return docs.select("id", "text").mapInArrow(pick, "id long, n long, sum long, xor long, shingles binary")


def group_keys(sets: DataFrame) -> DataFrame:
    """First shingles, from rare to widespread, of the sets (id, shingles) that still may link: ``id``, ``keys``."""

    def unpack(column: pa.Array) -> Iterator[np.ndarray]:
        for start in range(0, len(column), 2000):
            yield np.frombuffer(b"".join(column.slice(start, 2000).to_pylist()), np.uint64)

    shared = sets.sparkSession.sparkContext.broadcast(repeated_keys(sets.select("shingles"), unpack, LEVELS))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = np.frombuffer(packed, np.uint64)
                level, held = np.zeros(len(own), np.int64), np.arange(len(own))
                for known in shared.value:
                    held = held[known.has(own[held])]
                    level[held] += 1
                if (level == 0).sum() <= may_differ(len(own)):
                    first = np.argsort(level, kind="stable")[: may_differ(len(own)) + 1]
                    ids.append(number)
                    keys.append(own[first[level[first] > 0]].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], ["id", "keys"])

    return sets.select("id", "shingles").mapInArrow(order, "id long, keys array<long>")


class InvertedLists:
    """Documents by shingle, for shingles that several of the documents have."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        document = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)
        hashes = np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")  # documents ascend within a list
        hashes, self.documents = hashes[order], document[order]
        begin = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        length = np.diff(np.append(begin, len(hashes)))
        number = np.empty(len(hashes), np.int64)
        number[order] = np.repeat(np.arange(len(begin)), length)
        self.begin, self.length = begin, length
        self.lists = np.split(number, np.cumsum(self.sizes)[:-1])

    def similar(self, document: int) -> np.ndarray:
        """All documents that link with this one, itself included."""
        own = self.lists[document]
        need = -(-len(own) * SIMILARITY // 100)
        own = own[self.length[own] > 1]
        if len(own) < need:
            return np.array([document])
        own = own[np.argsort(self.length[own], kind="stable")]
        longest = self.length[own[-1]]
        n_long = min(need - 1, int(need / (0.05 * np.log2(longest) * 8 + 1)))
        short, long = own[: len(own) - n_long], own[len(own) - n_long :]
        n = self.length[short]
        merged = self.documents[np.repeat(self.begin[short] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        count = np.bincount(merged, minlength=len(self.sizes))
        found = np.flatnonzero(count >= need - n_long)
        count = count[found]
        for k in long.tolist():
            members = self.documents[self.begin[k] : self.begin[k] + self.length[k]]
            at = np.minimum(np.searchsorted(members, found), len(members) - 1)
            count += members[at] == found
        union = self.sizes[found] + self.sizes[document] - count
        return found[count * 100 >= union * SIMILARITY]


def link_group(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (id, smallest id linked with it through others) for the documents of some groups.

    In each group the document with the most widespread shingles is searched first.  What links with it is
    in one component already, so only the others need searches of their own.
    """
    index = InvertedLists(sets)
    root = np.arange(len(ids))

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    weight = np.array([index.length[x].sum() for x in index.lists])
    order = np.lexsort((-weight, groups))
    first = np.concatenate(([True], groups[order][1:] != groups[order][:-1]))
    centres, done = int(first.sum()), np.zeros(len(ids), bool)
    for turn, document in enumerate(np.concatenate((order[first], order[~first])).tolist()):
        if done[document]:
            continue
        found = index.similar(document)
        if turn < centres:
            done[found] = True
        for other in found.tolist():
            a, b = top(document), top(other)
            if a != b:
                root[max((ids[a], a), (ids[b], b))[1]] = min((ids[a], a), (ids[b], b))[1]
    tops = np.array([top(k) for k in range(len(ids))])
    linked = np.flatnonzero(tops != np.arange(len(ids)))
    return ids[linked], ids[tops[linked]]


def link_candidates(sets: DataFrame, distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect the ``distinct`` ids of the stored ``sets`` as all their links do."""
    keys = materialize(group_keys(sets), "group-keys").join(distinct, "id").select("id", F.explode("keys").alias("key"))
    lowest = keys.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(keys.join(lowest, "key").select(F.col("id").alias("a"), "b"))
    grouped = sets.select("id", "n").join(groups, "id")
    sizes = materialize(grouped.groupBy("component").agg(F.sum("n").alias("size")), "group-sizes")
    tasks = max(1, -(-(sizes.agg(F.sum("size")).first()[0] or 0) // (SHINGLES_PER_TASK // 3)))
    # Small groups share tasks.  A large one is cut into parts, and a task searches two parts together.
    parts = F.greatest(F.lit(1), F.ceil(F.col("size") / (SHINGLES_PER_TASK // 2))).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.concat_ws(
        "-", F.lit("part"), F.col("component"), F.least(k, "own"), F.greatest(k, "own")))
    shared = F.array(F.concat_ws("-", F.lit("task"), F.pmod(F.xxhash64("component"), F.lit(tasks))))
    placed = (grouped.join(sizes.withColumn("parts", parts), "component").withColumn("own", own)
              .select("id", "component", F.when(F.col("parts") > 1, pairs).otherwise(shared).alias("tasks")))
    dealt = (sets.select("id", "shingles").join(placed, "id")
             .select("id", "component", "shingles", F.explode("tasks").alias("task")))

    def search(table: pa.Table) -> pa.Table:
        ids, groups = (table.column(c).to_numpy() for c in ("id", "component"))
        a, b = link_group(ids, groups, [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("task").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Set size and component of every document: ``id_col``, ``n_shingles``, ``component_id``.

    The component is the smallest id reachable by links, the document's own included.  Null texts and texts
    without words have no shingles and link with nothing; repeated rows are alike and so share a component.
    Ids must not be null.  Other columns are ignored.
    """
    sets = materialize(candidates(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))),
                       "shingle-sets")
    may_link = sets.where(F.col("shingles").isNotNull())
    mark = ["n", "sum", "xor"]
    equal = may_link.groupBy(*mark).agg(F.min("id").alias("lowest"))
    distinct = equal.select(F.col("lowest").alias("id")).distinct()
    components = connected_components(link_candidates(may_link, distinct)).select(F.col("id").alias("lowest"), "component")
    of_set = equal.join(components, "lowest", "left").select(*mark, F.coalesce("component", "lowest").alias("component"))
    settled = may_link.select("id", *mark).join(of_set, mark).select("id", "n", "component")
    alone = sets.where(F.col("shingles").isNull()).select("id", "n", F.col("id").alias("component"))
    return settled.unionAll(alone).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                                          F.col("component").alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Component of near-duplicates of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
