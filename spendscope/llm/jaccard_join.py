"""Exact similarity join of documents on their word n-grams.

Two documents link when their sets of distinct n-grams have a Jaccard
similarity of at least ``SIMILARITY``. Such sets must share an n-gram among the
first of each (its prefix), under whatever order all n-grams are put in. The
search uses several orders: the first finds the candidates, the prefixes under
the others discard most of them, and only the rest fetch their whole sets.

* Documents with equal sets form a class, and only classes are compared.
* The first order goes from rare to frequent n-grams, so passages that many
  documents share don't bring those documents together.
* Each class is first compared with a few others only: those that it meets most
  often among a few on offer. So a large group of near copies comes together
  after a few comparisons per member.
* Then all classes that share a prefix n-gram and are still apart are looked at.
  What two sets have in common begins with their first shared n-gram, so pairs
  for which too little of either set is left from there on need no comparison.
  So no link between groups is missed.

N-grams are 64-bit hashes. A text
with fewer words is one n-gram as a whole; a null text, or one without words,
has no n-grams and links with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.components import components
from spendscope.llm.frames import ROWS_AT_ONCE, map_batches, name_of, stored, with_arrow_columns
from spendscope.llm.textscan import mix, texts_of, windows_of, words_of
from spendscope.sources.shipping import ship_package

WORDS = 5
#: Hundredths of the union that the intersection must reach.
SIMILARITY = 75
#: N-grams are counted in a table of fixed size, where some share a place. The fullest places hold the
#: frequent n-grams, which the first order puts last; any choice gives the same links.
COUNT_BITS = 23
FREQUENT = 1_000_000
FREQUENT_IN_TASK = 3
#: How many likely partners each class is compared with before all pairs still apart are counted; any choice gives the same groups.
PARTNERS = 8
PAIR = ["a", "b"]
ORDERS = (0x5851F42D4C957F2D, 0x14057B7EF767814F, 0x2545F4914F6CDD1D)
#: Size of the bit maps that tell which hashes are worth sending; a wrong bit only costs a row.
MAP_BITS = 27
#: About how many hashes a task holds while it looks for those that several documents have.
BLOCK = 1 << 22


def ngram_sets(column: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text: set i is ``hashes[first[i]:first[i + 1]]``."""
    words = words_of(texts_of(column))
    grams, _ = windows_of(words, size)
    n = np.diff(words.first)
    short = np.flatnonzero((n > 0) & (n < size))
    first = np.concatenate([[0], np.cumsum(np.maximum(n - size + 1, n > 0))])
    found = np.empty(first[-1], np.uint64)
    long = np.ones(len(found), bool)
    long[first[short]] = False
    found[long] = grams
    for i in short:
        placed = words.hashes[words.first[i] : words.first[i + 1]] + np.arange(1, n[i] + 1, dtype=np.uint64)
        found[first[i]] = mix(np.bitwise_xor.reduce(mix(placed), keepdims=True))[0]
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[first[:-1][n > 0]] = True
    return found[new], np.concatenate([[0], np.cumsum(new)])[first]


def _classes(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each set."""
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(ORDERS[2])))])
    size = np.diff(first).astype(np.uint64)
    return mix(running[first[1:]] - running[first[:-1]] + size).view(np.int64)


def prefix_length(size: int | np.ndarray) -> int | np.ndarray:
    """How many first n-grams of a set must hold one that any linked set's prefix has too."""
    return size - (SIMILARITY * size + 99) // 100 + (size > 0)


def _ranks(grams: np.ndarray, order: int, frequent: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Ranks of n-grams in a global order, with those at ``frequent`` places (sorted, with logarithms of their counts) last."""
    rank = mix(grams ^ np.uint64(ORDERS[order])) >> np.uint64(6)
    if frequent is not None and len(frequent[0]):
        place = _place(grams)
        slot = np.minimum(np.searchsorted(frequent[0], place), len(frequent[0]) - 1)
        rank |= np.where(frequent[0][slot] == place, frequent[1][slot], np.uint64(0)) << np.uint64(58)
    return rank


def _bit(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.uint64) >> np.uint64(64 - MAP_BITS)


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = _bit(hashes)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bit_map(df: DataFrame, column: str) -> np.ndarray:
    """A bit map of fixed size in which the top bits of each hash are set."""
    bit = F.shiftrightunsigned(column, 64 - MAP_BITS)
    return _joined_map(df.select(F.floor(bit / 32).alias("at"), F.pow(F.lit(2.0), bit % 32).cast("long").alias("bits")))


def _joined_map(words: DataFrame) -> np.ndarray:
    """One bit map of all 32-bit words ``bits`` and their places ``at``."""
    table = words.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (MAP_BITS - 5), "<u4")
    if table.num_rows:
        out[np.asarray(table["at"].combine_chunks())] = np.asarray(table["bits"].combine_chunks()).astype(np.uint32)
    return out.view(np.uint8)


def _place(grams: np.ndarray) -> np.ndarray:
    """Where an n-gram is counted."""
    return (grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _scan(docs: DataFrame) -> DataFrame:
    """One row for each document (id, class, set size), and rows of places with many n-grams within a task (null id)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = ["id", "class", "n", "gram"], np.zeros(1 << COUNT_BITS, np.uint32)
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                grams, first = ngram_sets(part.column(1))
                np.add.at(counts, _place(grams), np.uint32(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(_classes(grams, first)), pa.array(np.diff(first)), pa.nulls(part.num_rows, pa.bool_())], names=names
                )
        often = np.flatnonzero(counts >= FREQUENT_IN_TASK + 2 * counts.mean())
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(often), pa.int64()), pa.array(often), pa.array(counts[often].astype(np.int64)), pa.array(np.ones(len(often), bool))], names=names
        )

    return map_batches(docs, run, "id long, class long, n long, gram boolean")


def _chosen_sets(batch: pa.RecordBatch, chosen) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-gram sets of a batch's documents whose two bits are set in ``chosen``, some rows at a time."""
    for low in range(0, batch.num_rows, ROWS_AT_ONCE):
        part = batch.slice(low, ROWS_AT_ONCE)
        bits = [_has(chosen.value, np.asarray(part.column(i))) for i in (2, 3)]
        yield ngram_sets(part.column(1).filter(pa.array(bits[0] & bits[1])))


def _prefix_places(grams: np.ndarray, first: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Where the prefix n-grams of each set stand in ``grams``, set by set in the first order."""
    ranks = _ranks(grams, 0, frequent)
    places = [np.zeros(0, np.int64)]
    for a, b, k in zip(first[:-1].tolist(), first[1:].tolist(), prefix_length(np.diff(first)).tolist()):
        if k:
            found = np.argpartition(ranks[a:b], k - 1)[:k] + a
            places.append(found[np.argsort(ranks[found])])
    return np.concatenate(places)


def _shared_map(docs: DataFrame, chosen, frequent, n_grams: int) -> np.ndarray:
    """A bit map of the prefix n-grams that several of the chosen documents have.

    Hashes travel in blocks, without the bits that tell their block. The number
    of blocks follows from ``n_grams``, the size of all sets together, so that
    each fits into a task. A task sends a hash at most twice for each ``BLOCK``
    it has seen, however frequent it is.
    """
    bits = max(4, (n_grams * (100 - SIMILARITY) // 100 // BLOCK).bit_length())

    def blocks(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """One row for each block. Works in place, as several tasks of an executor do this at a time; empties ``held``."""
        keys = np.concatenate(held)
        held.clear()
        keys.sort()
        keys >>= np.uint64(32 - bits)
        starts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(32)).tolist()
        for block, (a, b) in enumerate(zip(starts, [*starts[1:], len(keys)])):
            part = keys[a:b].astype(np.uint32)
            new = np.ones(len(part), bool)
            new[2:] = part[2:] != part[:-2]
            if len(part):
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([part[new].tobytes()], pa.binary())], names=["block", "hashes"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for grams, first in _chosen_sets(batch, chosen):
                held.append(grams[_prefix_places(grams, first, frequent.value)])
                n += len(held[-1])
                if n >= BLOCK:
                    yield from blocks(held)
                    n = 0
        if held:
            yield from blocks(held)

    def repeated(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        found = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["hashes"]]))
        found = np.unique(found[1:][found[1:] == found[:-1]]).astype(np.uint64)
        bit = _bit(np.uint64(key[0].as_py() << (64 - bits)) | found << np.uint64(32 - bits))
        at, start = np.unique(bit >> np.uint64(5), return_index=True)
        words = np.bitwise_or.reduceat(np.uint64(1) << (bit & np.uint64(31)), start) if len(at) else at
        return pa.table({"at": at.astype(np.int64), "bits": words.astype(np.int64)})

    sent = map_batches(docs, send, "block long, hashes binary")
    return _joined_map(sent.groupBy("block").applyInArrow(repeated, "at long, bits long"))


def _prefixes(docs: DataFrame, chosen, frequent, shared) -> DataFrame:
    """The prefix n-grams of the chosen documents' classes under the first order whose bit is set in ``shared``.

    ``left`` is how many n-grams of the set stand from this one on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, first in _chosen_sets(batch, chosen):
                classes, size = _classes(grams, first), np.diff(first)
                lengths = prefix_length(size)
                grams = grams[_prefix_places(grams, first, frequent.value)]
                text = np.repeat(np.arange(len(size)), lengths)
                left = size[text] - np.arange(len(text)) + np.repeat(np.cumsum(lengths) - lengths, lengths)
                known = _has(shared.value, grams)
                text = text[known]
                columns = [grams[known].view(np.int64), classes[text], size[text], left[known]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "class", "n", "left"])

    return map_batches(docs, run, "gram long, class long, n long, left long")


def _of_classes(docs: DataFrame, wanted, column: str, pick: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """What ``pick`` takes from the sets of documents whose two bits are set in ``wanted``, with their classes and the sets' sizes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, first in _chosen_sets(batch, wanted):
                classes, once = np.unique(_classes(grams, first), return_index=True)
                size = np.diff(first)[once]
                found = [pick(grams[first[i] : first[i + 1]]).tobytes() for i in once[size > 0]]
                yield pa.RecordBatch.from_arrays([pa.array(classes[size > 0]), pa.array(size[size > 0]), pa.array(found, pa.binary())], names=["class", "n", column])

    return map_batches(docs, run, f"class long, n long, {column} binary")


def _beginnings(grams: np.ndarray) -> np.ndarray:
    """The upper halves of a set's prefix n-grams under each further order."""
    halves, k = (grams >> np.uint64(32)).astype(np.uint32), prefix_length(len(grams))
    ranks = (_ranks(halves.astype(np.uint64), order) for order in range(1, len(ORDERS)))
    return np.concatenate([halves[np.argpartition(r, k - 1)[:k]] for r in ranks])


def _may_link(n: int, a: np.ndarray, m: int, b: np.ndarray) -> bool:
    """Whether two sets of the given sizes may be similar enough, judging by their prefixes under the further orders.

    They must share an n-gram under each order. And what one prefix holds, but
    not the other although it reaches further, is missing from the other set;
    too many such n-grams, taken over all orders, rule the pair out.
    """
    missing = [], []
    for order, x, y in zip(range(1, len(ORDERS)), np.split(a, len(ORDERS) - 1), np.split(b, len(ORDERS) - 1)):
        both = np.isin(x, y), np.isin(y, x)
        if not both[0].any():
            return False
        ranks = [_ranks(v.astype(np.uint64), order) for v in (x, y)]
        end = min(ranks[0].max(), ranks[1].max())
        for out, v, shared, rank in zip(missing, (x, y), both, ranks):
            out.append(v[~shared & (rank < end)])
    most = min(size - len(np.unique(np.concatenate(out))) for size, out in zip((n, m), missing))
    return (100 + SIMILARITY) * most >= SIMILARITY * (n + m)


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets are similar enough."""
    # Sorted sets: a hash of ``a`` is in ``b`` if it stands where it would be put.
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= SIMILARITY * (len(a) + len(b) - both)


def _marked(owners: DataFrame) -> np.ndarray:
    """A bit map with the two bits of each document that stands for its class."""
    return _bit_map(owners.select(F.explode(F.array("owner", F.xxhash64("owner"))).alias("hash")), "hash")


def _tested(docs: DataFrame, owners: DataFrame, pairs: DataFrame, column: str, pick: Callable, kind: type, test: Callable[..., bool]) -> DataFrame:
    """The pairs (``a``, ``b``) of classes that pass a test of their sizes and of what ``pick`` takes from their sets."""
    classes = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    wanted = docs.sparkSession.sparkContext.broadcast(_marked(classes.join(owners, "class")))
    sets = stored(_of_classes(docs, wanted, column, pick), column)
    of_a, of_b = (sets.select(F.col("class").alias(c), F.struct("n", F.col(column).alias("grams")).alias(f"of_{c}")) for c in PAIR)

    def run(a: pa.Array, b: pa.Array) -> list[pa.Array]:
        # Whole sets can be long, so they are read where they lie.
        sides = [zip(x.field("n").to_pylist(), (np.frombuffer(v.as_buffer(), kind) for v in x.field("grams"))) for x in (a, b)]
        return [pa.array([test(n, x, m, y) for (n, x), (m, y) in zip(*sides)], pa.bool_())]

    fields = [T.StructField("passed", T.BooleanType())]
    tested = with_arrow_columns(pairs.join(of_a, "a").join(of_b, "b"), ["of_a", "of_b"], fields, run, PAIR)
    # A copy whose bits are set by chance repeats its class.
    return stored(tested.where("passed").select(*PAIR).distinct(), "pairs")


def _verified(docs: DataFrame, owners: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of classes that link. Whole sets are fetched only for those that pass the further orders."""
    near = _tested(docs, owners, pairs, "beginnings", _beginnings, np.uint32, _may_link)
    return _tested(docs, owners, near, "sets", lambda grams: grams, np.uint64, lambda _, a, __, b: _linked(a, b))


def _enough(common: F.Column, total: F.Column) -> F.Column:
    """Whether sets with ``total`` n-grams together link if they have ``common`` ones in common."""
    return (100 + SIMILARITY) * common >= SIMILARITY * total


def _pair(one: str, other: str) -> list[F.Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _likely_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of each class with at most ``PARTNERS`` others, those it meets most often.

    On offer are two classes of each n-gram's list, so that the members of a large
    group choose the same few: the first, and the one with the fewest rarer
    n-grams, which has the fewest changes among copies of one text.
    """
    one = F.struct("class", "n", "left")
    ends = rows.groupBy("gram").agg(F.min(one).alias("low"), F.max_by(one, F.struct(F.col("left") - F.col("n"), "class")).alias("high"))
    near = rows.join(ends, "gram").select("class", "n", "left", F.explode(F.array("low", "high")).alias("end"))
    possible = _enough(F.least("left", "end.left"), F.col("n") + F.col("end.n"))
    met = near.where(F.col("class") != F.col("end.class")).groupBy("class", F.col("end.class").alias("other"))
    met = met.agg(F.count("*").alias("count"), F.bool_or(possible).alias("possible")).where("possible")
    # A class has at most two partners for each n-gram of its prefix.
    ranked = met.groupBy("class").agg(F.sort_array(F.collect_list(F.struct("count", "other")), asc=False).alias("best"))
    return ranked.select("class", F.explode(F.slice("best", 1, PARTNERS)["other"]).alias("other")).select(*_pair("class", "other")).distinct()


def _possible_pairs(rows: DataFrame) -> DataFrame:
    """All pairs of classes of different components that may be linked, judging by their prefixes.

    Both sets hold their shared n-grams in the same order. So the intersection
    is at most what is left of either set from the first shared one on, and at
    most those met so far plus what is left after the last of them.
    """
    other = rows.select("gram", F.col("class").alias("other"), F.col("n").alias("m"), F.col("left").alias("rest"), F.col("component").alias("their"))
    total, left = F.col("n") + F.col("m"), F.least("left", "rest")
    met = rows.join(other, "gram").where((F.col("component") < F.col("their")) & _enough(left, total))
    shared = met.groupBy(*_pair("class", "other"), total.alias("total")).agg((F.count("*") - 1 + F.min(left)).alias("most"))
    return shared.where(_enough(F.col("most"), F.col("total"))).select(*PAIR)


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` (the size of its set) and ``component_id``, the smallest id it is linked with."""
    spark = docs.sparkSession
    ship_package(spark)
    own = F.xxhash64(F.col(name_of(id_col)).cast("long"))
    docs = docs.select(F.col(name_of(id_col)).cast("long").alias("id"), F.col(name_of(text_col)).alias("text"), own.alias("owner"), F.xxhash64(own).alias("second"))
    scanned = stored(_scan(docs), "ngram-classes")
    often = scanned.where("gram").groupBy("class").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "class").limit(FREQUENT).toArrow()
    hashes, n = (np.asarray(often[c].combine_chunks()) if often.num_rows else np.zeros(0, np.int64) for c in ("class", "n"))
    order = np.argsort(hashes)
    frequent = spark.sparkContext.broadcast((hashes[order], np.log2(n[order] + 1.0).astype(np.uint64)))

    # One document of each class stands for it, so copies are not read again.
    sets = scanned.where("gram is null and n > 0").groupBy("class").agg(F.min(F.xxhash64("id")).alias("owner"), F.first("n").alias("n"))
    owners = stored(sets, "class-owners")
    chosen = spark.sparkContext.broadcast(_marked(owners))
    n_grams = owners.agg(F.sum("n")).first()[0] or 0
    shared = spark.sparkContext.broadcast(_shared_map(docs, chosen, frequent, n_grams))
    rows = stored(_prefixes(docs, chosen, frequent, shared).distinct(), "shared-prefixes")
    tried = stored(_likely_pairs(rows), "candidates")
    links = _verified(docs, owners, tried)
    group = components(links).select(F.col("node").alias("class"), "component")
    placed = rows.join(group, "class", "left").withColumn("component", F.coalesce("component", "class"))
    several = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = stored(placed.join(several.select("gram"), "gram", "left_semi"), "open-prefixes")
    rest = stored(_possible_pairs(apart).join(tried, PAIR, "left_anti"), "candidates")
    linked = components(links.unionByName(_verified(docs, owners, rest)))

    classes = scanned.where("gram is null")
    members = classes.where("n > 0").join(linked.select(F.col("node").alias("class"), "component"), "class", "left")
    members = members.withColumn("component", F.coalesce("component", "class"))
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    grouped = members.join(smallest, "component").select("id", "n", "component_id")
    alone = classes.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return grouped.unionByName(alone).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose group has a smaller id."""
    groups = similar_groups(docs, id_col, text_col)
    dropped = groups.where(F.col(name_of(id_col)) > F.col("component_id")).select(F.col(name_of(id_col)).alias("__dropped")).distinct()
    return docs.join(stored(dropped, "near-copies"), F.col(name_of(id_col)) == F.col("__dropped"), "left_anti")
