"""Exact Jaccard similarity join of documents on word n-grams, filtered under several token orders.

Two sets whose similarity reaches the threshold share a token among the first few of each, in any
order of all tokens. So candidates must meet in the prefixes of every order used; only those that
do are compared in full. All orders put tokens seen in many documents last, which keeps passages
that many documents share out of the prefixes.

Documents with equal sets form one class and are never paired with each other. Within the other
groups only links to two members each are looked up first; parts that those links did not connect are then
compared by short signatures, and only pairs that can be similar are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components
from tabforge.llm.storage import broadcast_if_small, saved
from tabforge.llm.words import WHITE_SPACE, WordHasher, distinct, mix, shingle_sets

ORDERS = 2
FREQUENT_TOKENS = 1 << 18
TOKEN_GROUPS = 4_000_000  # so many are broadcast, 8 bytes each
PARITY_BITS = 1024
GROUP_ROWS = 2000
BLOCK_ROWS = 1000


def _texts(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def _set_key(tokens: np.ndarray) -> int:
    """One 64-bit key for a set of tokens, whatever their order."""
    return int(mix(np.array([mix(tokens, 11).sum() + np.uint64(len(tokens))], np.uint64), 12).view(np.int64)[0])


def _parity(tokens: np.ndarray) -> bytes:
    """For each of PARITY_BITS slots, whether an odd number of tokens fall into it. Two sets differ in
    at least as many tokens as their parities differ in bits."""
    return np.packbits(np.bincount((tokens >> np.uint64(54)).astype(np.int64), minlength=PARITY_BITS) & 1 == 1).tobytes()


def _repeated_tokens(docs: DataFrame, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens found in many documents with their counts, most frequent first kept. All documents are
    counted; tokens seen once among neighbouring documents are left out before the shuffle. The list
    only orders tokens: any list gives the same links."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        for batch in batches:
            sets = []
            for block in _blocks([batch]):
                words, bounds = hasher.words(_texts(block.column(0)))
                sets += [distinct(s) for s in shingle_sets(words, bounds, shingle_words)]
            if not sets:
                continue
            tokens = np.sort(np.concatenate(sets))
            starts = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
            counts = np.diff(np.append(starts, len(tokens)))
            many = counts > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens[starts[many]].view(np.int64)), pa.array(counts[many])], ["token", "n"])

    found = (docs.select("text").mapInArrow(count, "token long, n long").groupBy("token")
             .agg(F.sum("n").alias("n")).where("n > 8").orderBy(F.desc("n"), "token")
             .limit(FREQUENT_TOKENS).toArrow())
    tokens = found["token"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], found["n"].to_numpy().astype(np.uint64)[order]


def _prefixes(docs: DataFrame, shingle_words: int, percent: int, orders: int) -> DataFrame:
    """Per document: id, set size n, set key and, for each order, the prefix tokens."""
    frequent = docs.sparkSession.sparkContext.broadcast(_repeated_tokens(docs, shingle_words))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        known, counts = frequent.value
        for batch in _blocks(batches):
            words, bounds = hasher.words(_texts(batch.column(1)))
            sets = [distinct(s) for s in shingle_sets(words, bounds, shingle_words)]
            sizes = np.array([len(s) for s in sets], np.int64)
            tokens = np.concatenate(sets)
            weight = np.zeros(len(tokens), np.uint64)
            if len(known):
                at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                weight = np.where(known[at] == tokens, np.minimum(counts[at], np.uint64((1 << 20) - 1)), weight)
            ends = np.cumsum(sizes).tolist()
            prefix = (sizes - -(-percent * sizes // 100) + 1).tolist()
            columns = []
            for order in range(orders):
                ranks = (weight << np.uint64(44)) | (mix(tokens, 100 + order) >> np.uint64(20))
                first = []
                for end, size, length in zip(ends, sizes.tolist(), prefix):
                    if size == 0:
                        first.append(tokens[:0])
                        continue
                    own = ranks[end - size:end]
                    first.append(tokens[end - size:end][own <= np.partition(own, length - 1)[length - 1]])
                offsets = np.concatenate(([0], np.cumsum([len(f) for f in first]))).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(offsets, np.concatenate(first).view(np.int64)))
            keys = pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), keys, pa.array(map(_parity, sets), pa.binary()), *columns],
                                             ["id", "n", "key", "parity", *(f"prefix{r}" for r in range(orders))])

    schema = (f"id {docs.schema['id'].dataType.simpleString()}, n long, key long, parity binary, "
              + ", ".join(f"prefix{r} array<long>" for r in range(orders)))
    return docs.select("id", "text").mapInArrow(sketch, schema)


def _shared(sketches: DataFrame, order: int) -> DataFrame:
    """(key, token): the prefix tokens that several classes have.

    Most tokens have one class. The others are sent to all tasks as plain numbers while they are few enough, so that
    only they are shuffled again.
    """
    prefixes = sketches.where("n > 0").select("key", F.col(f"prefix{order}").alias("tokens"))
    single = prefixes.select("key", F.explode("tokens").alias("token"))
    groups = saved(single.groupBy("token").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                   .where("low < high").select("token"), "token-groups")
    if groups.limit(TOKEN_GROUPS + 1).count() > TOKEN_GROUPS:
        return saved(single.join(groups, "token").distinct(), "shared-tokens")
    several = sketches.sparkSession.sparkContext.broadcast(np.sort(groups.toArrow()["token"].to_numpy()))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = several.value
        for batch in batches if len(known) else ():
            lists = batch.column(1)
            tokens = lists.flatten().to_numpy()
            found = known[np.minimum(np.searchsorted(known, tokens), len(known) - 1)] == tokens
            keys = np.repeat(batch.column(0).to_numpy(), np.diff(lists.offsets.to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(keys[found]), pa.array(tokens[found])], ["key", "token"])

    return saved(prefixes.mapInArrow(keep, "key long, token long").distinct(), "shared-tokens")


def _likely_partners(near: DataFrame) -> DataFrame:
    """For each class two others, (a, b): the smallest and the largest member that its tokens have most often."""
    ends = near.groupBy("token").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    often = [F.mode(F.when(F.col(end) != F.col("key"), F.col(end)), True) for end in ("low", "high")]
    partners = near.join(ends, "token").groupBy("key").agg(F.array(*often).alias("partners"))
    return partners.select(F.col("key").alias("a"), F.explode("partners").alias("b")).where("b is not null")


def _similar(pairs: DataFrame, docs: DataFrame, classes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose whole sets reach the threshold."""
    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "wanted")
    members = saved(classes.join(wanted, "key", "left_semi").select("id", "key"), "members")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        for batch in _blocks(batches):
            words, bounds = hasher.words(_texts(batch.column(0)))
            sets = [distinct(s) for s in shingle_sets(words, bounds, shingle_words)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["key", "tokens"])

    texts = docs.join(broadcast_if_small(members.select(F.col("id").alias("of"))),
                      F.col("id").eqNullSafe(F.col("of")), "left_semi").select("text")
    sets = saved(texts.mapInArrow(whole, "key long, tokens binary").join(broadcast_if_small(wanted), "key", "left_semi"), "sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate((x, y))
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("key").alias("a"), F.col("tokens").alias("x")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("tokens").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long").distinct())


def _across_parts(apart: DataFrame, classes: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs (a, b) of classes that share a token but no part and may be similar by their parities; with
    ``nearest``, only the likeliest partners of each class for each token. A class without any then has none at all.

    Members of a token are dealt into groups of about GROUP_ROWS and every two groups meet in one
    task, so no task holds all members of a common token.
    """
    split = apart.groupBy("token").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("groups"))
    units = apart.count() // GROUP_ROWS + 1  # tokens with few members share a task's call
    own = F.pmod(F.xxhash64("key"), F.col("groups")).cast("int")
    members = (apart.join(broadcast_if_small(saved(split, "token-sizes")), "token")
               .join(classes.select("key", "n", "parity"), "key").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
               .select(F.when(F.col("groups") == 1, F.pmod("token", F.lit(units))).otherwise(F.col("token")).alias("unit"),
                       F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                       "token", "own", "key", "part", "n", "parity"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("token")
        i, j, token, own, key, part, n = (table[c].to_numpy() for c in ("i", "j", "token", "own", "key", "part", "n"))
        bits = np.frombuffer(b"".join(table["parity"].to_pylist()), np.uint64).reshape(len(key), -1)
        found_a, found_b = [key[:0]], [key[:0]]
        starts = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(token)]):
            left, right = (start + np.flatnonzero(own[start:end] == side[start:end]) for side in (i, j))
            step = max(1, (1 << 16) // max(1, len(right)))
            closest, partner = np.full(len(right), np.inf), key[right]
            for x in (left[at:at + step, None] for at in range(0, len(left), step)):
                # At the threshold, sets differ in this share of their sizes' sum.
                differ = np.bitwise_count(bits[x] ^ bits[right]).sum(axis=2, dtype=np.int64)
                near = (part[x] != part[right]) & ((100 + percent) * differ <= (100 - percent) * (n[x] + n[right]))
                if nearest and near.any():
                    apart_by = np.where(near, differ / (n[x] + n[right]), np.inf)
                    near &= np.arange(len(right)) == apart_by.argmin(axis=1)[:, None]
                    nearest_left = apart_by.argmin(axis=0)
                    distance = apart_by[nearest_left, np.arange(len(right))]
                    partner = np.where(distance < closest, key[x[nearest_left, 0]], partner)
                    closest = np.minimum(closest, distance)
                at_left, at_right = np.nonzero(near)
                found_a.append(key[x[at_left, 0]])
                found_b.append(key[right[at_right]])
            if i[start] != j[start]:  # else all members were on the left once
                found_a.append(partner[np.isfinite(closest)])
                found_b.append(key[right[np.isfinite(closest)]])
        return pa.table({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})

    return members.groupBy("unit", "i", "j").applyInArrow(compare, "a long, b long")


def similarity_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 5, percent: int = 80, orders: int = ORDERS) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    Words are separated by white space, A-Z lower-cased; a document's set holds its distinct runs of
    ``shingle_words`` words, or all its words as one run if it has fewer. Returns (id, n_shingles,
    component): one row for each input row; component is the smallest id that links lead to, itself
    included. A NULL, empty or blank text has no shingles and no links. Repeated rows stay and fall
    into one component; a NULL id never names a component unless all ids in it are NULL.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = saved(_prefixes(docs, shingle_words, percent, orders), "prefixes")
    classes = saved(sketches.where("n > 0").groupBy("key").agg(F.min("id").alias("id"), F.first("n").alias("n"),
                                                                F.first("parity").alias("parity")), "classes")
    # Each order only looks at the classes that met another one under the orders before.
    shared, meeting = [], sketches
    for order in range(orders):
        shared.append(_shared(meeting, order))
        met = saved(shared[-1].select("key").distinct(), "met")
        meeting = sketches.join(broadcast_if_small(met), "key", "left_semi")

    def candidates(pairs: DataFrame) -> DataFrame:
        """Pairs that also fit in size and meet in the prefixes of all other orders."""
        pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        for side in "ab":
            pairs = pairs.join(classes.select(F.col("key").alias(side), F.col("n").alias(f"n_{side}")), side)
        pairs = pairs.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)").select("a", "b")
        for other in shared[1:]:
            tokens = other.groupBy("key").agg(F.collect_set("token").alias("tokens"))
            for side in "ab":
                pairs = pairs.join(tokens.select(F.col("key").alias(side), F.col("tokens").alias(f"t_{side}")), side)
            pairs = pairs.where(F.arrays_overlap("t_a", "t_b")).select("a", "b")
        return pairs

    near = shared[0]
    tested = saved(candidates(_likely_partners(near)), "candidates")
    links = saved(_similar(tested, docs, classes, shingle_words, percent), "links")

    # Parts that likely partners connect need no more pairs; what is still apart is compared in full.
    parts = connected_components(links)
    for nearest in (True, False):
        placed = saved(near.join(parts.withColumnRenamed("node", "key"), "key", "left")
                       .select("key", "token", F.coalesce("root", "key").alias("part")), "placed")
        split = placed.groupBy("token").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q").select("token")
        apart = placed.join(split, "token", "left_semi")
        if not nearest:
            apart = apart.join(hopeful, "key", "left_semi")
        apart = saved(apart, "apart")
        if apart.isEmpty():
            break
        rest = _across_parts(apart, classes, percent, nearest)
        if nearest:
            rest = saved(rest.distinct(), "likeliest")
            hopeful = saved(rest.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "hopeful")
        rest = candidates(rest)
        rest = saved(rest.join(tested, ["a", "b"], "left_anti"), "candidates")
        if rest.isEmpty():
            continue
        tested = tested.unionByName(rest)
        found = saved(_similar(rest, docs, classes, shingle_words, percent), "links")
        if not found.isEmpty():
            links = links.unionByName(found)
            parts = connected_components(links)

    placed = classes.join(parts.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = placed.groupBy("root").agg(F.min("id").alias("component"))
    named = placed.join(smallest, "root").select("key", "component")
    return (sketches.select("id", "n", "key").join(named, "key", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component")).alias("component")))
