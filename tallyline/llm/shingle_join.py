"""Similarity join of documents on the Jaccard similarity of their word shingles.

Shingles are hashed to 48 bits and put in one global order: rare ones first, then by hash. If two
documents are similar enough, a short prefix of their ordered shingles must agree somewhere:

* a document with enough rare shingles is indexed under the first few of them, one at a time;
* a document made mostly of frequent shingles is indexed under its rare ones and, over a longer
  prefix, under combinations of two neighbouring frequent shingles. A differing shingle spoils two
  combinations at most, so the longer prefix leaves at least one in common.

Documents that share an index entry are candidates. Parity bitmaps discard most of them without
losing a link, and the shingle sets decide about the rest. Within an entry, every document is first
compared with one member only. Pairs of different components are compared after that, so a large
group of near copies costs one comparison a member and not all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components
from tallyline.llm.tables import read_table, stored, stored_in_turn
from tallyline.session import checkpointed, release_shuffles

WORDS = 4
PERCENT = 85
#: Shingles in more than this share of documents (and in at least LEAST_FREQUENT) count as frequent.
FREQUENT_SHARE = 1e-4
LEAST_FREQUENT = 20
#: Size bound of the broadcast class of frequent shingles; others are simply indexed as rare ones.
MOST_FREQUENT = 1 << 21
ROWS_AT_A_TIME = 1000
TOKEN_BYTES = 6
COUNTED_AT_A_TIME = 1 << 22
SALTS = 64
#: Index entries are grouped in so many turns, to have only one part of them in shuffle files at a time.
TURNS = 2
FILTER_BITS = 1 << 26
SKETCH_BITS = 256
MIX = np.uint64(0x9E3779B97F4A7C15)

SET_SCHEMA = "doc_id long, set_id long, n long, tokens binary, parity binary, sketch array<long>"


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text (null: none).

    Letters A-Z are lower-cased and words are split at ASCII white space. A text with fewer words
    than a shingle has its whole sequence of words as its only shingle.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat, ends = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    coded = flat.dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    hashed = hashes[coded.indices.to_numpy()] if len(flat) else np.zeros(0, np.uint64)
    is_word = pc.binary_length(flat).to_numpy() > 0
    found = []
    for start, end in zip(ends[:-1], ends[1:]):
        own = hashed[start:end][is_word[start:end]]
        size = min(words, len(own))
        joined = np.full(max(0, len(own) - size + 1) if size else 0, size, dtype=np.uint64)
        for k in range(size):
            joined = (joined ^ own[k : len(own) - size + 1 + k]) * MIX
            joined ^= joined >> np.uint64(29)
        found.append(np.unique(joined >> np.uint64(16)))
    return found


def packed(tokens: np.ndarray) -> bytes:
    return np.ascontiguousarray(tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES]).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // TOKEN_BYTES, 8), dtype=np.uint8)
    wide[:, :TOKEN_BYTES] = np.frombuffer(data, dtype=np.uint8).reshape(-1, TOKEN_BYTES)
    return wide.view("<u8").ravel()


def parity_bitmap(tokens: np.ndarray) -> bytes:
    """Bit i is set if an odd number of hashes leave i modulo the size, one or two bits a token."""
    size = max(64, 1 << (len(tokens) - 1).bit_length()) if len(tokens) else 64
    counts = np.bincount((tokens & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def sketch(tokens: np.ndarray) -> np.ndarray:
    """A parity bitmap of SKETCH_BITS bits for sets of any size, as 64-bit integers."""
    counts = np.bincount((tokens & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def may_be_similar(a: bytes, b: bytes, total: int, percent: int) -> bool:
    """False only if two sets of ``total`` tokens together differ in too many tokens to be similar."""
    x, y = (np.frombuffer(m, dtype=np.uint8) for m in (a, b))
    size = min(len(x), len(y))
    folded = [np.bitwise_xor.reduce(m.reshape(-1, size), axis=0) for m in (x, y)]
    differing = int(np.bitwise_count(folded[0] ^ folded[1]).sum())
    return (100 + percent) * differing <= (100 - percent) * total


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def are_frequent(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    if not len(frequent):
        return np.zeros(len(tokens), dtype=bool)
    return frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens


def index_entries(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries under which a set is indexed: single shingles, or also pairs with the top bit set.

    Beside each entry stands how many single shingles and how many pairs of the set come before it. If
    it is the first entry that another set has too, the other set has none of these.
    """
    n = len(tokens)
    if n < 2:
        return tokens[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)  # similar only to an equal set
    is_frequent = are_frequent(tokens, frequent)
    rare = tokens[~is_frequent]
    needed = n - -(-percent * n // 100) + 1
    if len(rare) >= needed:
        return rare[:needed], np.arange(needed), np.zeros(needed, np.int64)
    most_changes = (100 - percent) * n // percent
    common = tokens[is_frequent][: 2 * (most_changes - len(rare)) + 2]
    pairs = ((common[:-1] * MIX) ^ common[1:]) * MIX | np.uint64(1 << 63)
    places = np.arange(len(rare) + len(pairs))
    return np.concatenate([rare, pairs]), np.minimum(places, len(rare)), np.maximum(places - len(rare), 0)


def build_sets(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """Store each document's shingle set; documents with equal sets get equal ``set_id``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                sets = shingle_sets(part.column("text"), words)
                tokens = [packed(s) for s in sets]
                ids = pd.util.hash_array(np.array([*tokens, b""], dtype=object), categorize=False)[:-1]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(ids.view(np.int64)), pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(tokens, pa.binary()), pa.array([parity_bitmap(s) for s in sets], pa.binary()),
                        pa.array([sketch(s) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "set_id", "n", "tokens", "parity", "sketch"],
                )

    return stored(documents.select("doc_id", "text").mapInArrow(build, SET_SCHEMA), "shingle-sets")


def frequent_shingles(sets: DataFrame) -> np.ndarray:
    """The class of frequent shingles, sorted; at most MOST_FREQUENT of them.

    Each task counts COUNTED_AT_A_TIME shingles at a time and reports what it met more than once. Any class gives
    the same links: it only decides which entries are used to find them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(parts: list[bytes]) -> pa.RecordBatch:
            tokens, counts = np.unique(unpacked(b"".join(parts)), return_counts=True)
            often = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(tokens[often].astype(np.int64)), pa.array(counts[often])], ["token", "n"])

        parts, size = [], 0
        for batch in batches:
            for tokens in batch.column("tokens").to_pylist():
                parts.append(tokens)
                size += len(tokens)
                if size >= COUNTED_AT_A_TIME * TOKEN_BYTES:
                    yield repeated(parts)
                    parts, size = [], 0
        yield repeated(parts)

    least = max(LEAST_FREQUENT, int(FREQUENT_SHARE * sets.count()))
    found = (
        sets.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least).orderBy(F.desc("n"), "token").limit(MOST_FREQUENT).select("token").toPandas()
    )
    return np.sort(found["token"].to_numpy(dtype=np.int64).astype(np.uint64))


def set_entries(sets: DataFrame, frequent: np.ndarray, percent: int) -> list[DataFrame]:
    """The index entries of the different sets in TURNS parts of about equal size: (entry, set_id, n, before, pairs_before).

    All rows of an entry are in the same part. A set that several tasks meet is indexed by each.
    """
    known = sets.sparkSession.sparkContext.broadcast(frequent)

    def part_of(turn: int) -> DataFrame:
        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            done: set[int] = set()
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                    part = batch.slice(start, ROWS_AT_A_TIME)
                    found, ids, sizes = [index_entries(np.zeros(0, np.uint64), known.value, percent)], [], []
                    for set_id, n, tokens in zip(*(part.column(c).to_pylist() for c in ("set_id", "n", "tokens"))):
                        if set_id not in done:
                            done.add(set_id)
                            found.append(index_entries(unpacked(tokens), known.value, percent))
                            ids.append(set_id)
                            sizes.append(n)
                    lengths = [len(f[0]) for f in found[1:]]
                    entries, before, pairs_before = (np.concatenate(x) for x in zip(*found))
                    columns = [np.repeat(np.array(x, np.int64), lengths) for x in (ids, sizes)]
                    in_turn = entries % np.uint64(TURNS) == turn
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x[in_turn]) for x in (entries.view(np.int64), *columns, before, pairs_before)],
                        ["entry", "set_id", "n", "before", "pairs_before"],
                    )

        return sets.select("set_id", "n", "tokens").mapInArrow(emit, "entry long, set_id long, n long, before long, pairs_before long")

    return [part_of(turn) for turn in range(TURNS)]


def shared_entries(sets: DataFrame, frequent: np.ndarray, percent: int) -> DataFrame:
    """Index entries of the different sets, with the first set of the same entry beside each.

    The first set is the one with the fewest shingles before the entry: among near copies that is the
    text they were made from, or the one closest to it, which links most of them.

    Returns (entry, set_id, n, before, pairs_before, first_id, first_n, first_before). Entries of one rare
    shingle that hold a single set are left out. Combinations have the sign bit set; they are frequent by nature, so each is
    split into SALTS parts with a first set of their own.
    """
    salt = F.when(F.col("entry") < 0, F.pmod("set_id", F.lit(SALTS))).otherwise(0)
    part = Window.partitionBy("entry", "salt")
    member = F.struct("before", "set_id", "n")

    def shared(rows: DataFrame) -> DataFrame:
        marked = rows.withColumn("salt", salt).withColumns({"low": F.min(member).over(part), "high": F.max("set_id").over(part), "least": F.min("set_id").over(part)})
        return marked.where((F.col("least") < F.col("high")) | (F.col("entry") < 0)).select(
            "entry", "set_id", "n", "before", "pairs_before", F.col("low.set_id").alias("first_id"), F.col("low.n").alias("first_n"), F.col("low.before").alias("first_before")
        )

    return stored_in_turn(sets.sparkSession, map(shared, set_entries(sets, frequent, percent)), "shared-entries")


def _sized(percent: int, a: str, b: str):
    """Sets whose sizes differ too much cannot be similar."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def first_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Every set of an entry with the entry's first set: (a, b)."""
    firsts = entries.where("entry < 0").select("entry", F.col("first_id").alias("set_id"), F.col("first_n").alias("n"), F.col("first_before").alias("before")).distinct()
    lowest = firsts.groupBy("entry").agg(F.min(F.struct("before", "set_id", "n")).alias("low"))
    between = firsts.join(lowest, "entry").select(
        "set_id", "n", F.col("low.set_id").alias("first_id"), F.col("low.n").alias("first_n")
    )
    return (
        entries.select("set_id", "n", "first_id", "first_n").union(between)
        .where((F.col("set_id") != F.col("first_id")) & _sized(percent, "n", "first_n"))
        .select(F.least("set_id", "first_id").alias("a"), F.greatest("set_id", "first_id").alias("b")).distinct()
    )


def open_members(entries: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The sets of entries that hold several components, each with its sketch and its entry before this one.

    Sets that could not be similar to any other of the entry, whichever it is, are left out.
    """
    placed = (
        entries.select("entry", "set_id", "n", "before", "pairs_before").join(components, entries["set_id"] == components["node"], "left")
        .select("entry", "set_id", "n", "before", (3 * F.col("before") + F.col("pairs_before")).alias("thirds"), F.coalesce("root", "set_id").alias("root"))
    )
    bounds = placed.groupBy("entry").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.min("thirds").alias("least_thirds"),
        F.min("n").alias("least_n"), F.max("n").alias("most_n"),
    ).where("low < high")
    possible = ((100 + percent) * (F.col("n") - F.col("before")) >= percent * (F.col("n") + F.col("least_n"))) & (
        (100 + percent) * (F.col("thirds") + F.col("least_thirds")) <= 3 * (100 - percent) * (F.col("n") + F.col("most_n")))
    members = placed.join(bounds, "entry").where(possible).select(placed.columns)
    in_order = Window.partitionBy("set_id").orderBy("before", "thirds")
    return stored(
        members.repartition("set_id").dropDuplicates(["set_id", "entry"]).withColumn("previous", F.lag("entry").over(in_order))
        .join(sets.groupBy("set_id").agg(F.first("sketch").alias("sketch")), "set_id"),
        "open-members",
    )


def pairs_between(entries: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share an entry but not yet a component: (a, b).

    Two similar sets have to meet at the first entry they share. There, all shingles before the entry are
    known to differ. So do some of the frequent ones, if pairs come before it: one differing shingle
    spoils two pairs of its own set and one of the other at most. Where too many differ, or the sketches
    do, the sets cannot be similar. Sets that also share the entry just before have met there.
    """
    members = open_members(entries, components, sets, percent)
    release_shuffles(sets.sparkSession)
    other = members.select(*[F.col(c).alias(f"other_{c}" if c != "entry" else c) for c in members.columns]).withColumnRenamed("other_set_id", "other_id")
    both, rest = F.col("n") + F.col("other_n"), F.least(F.col("n") - F.col("before"), F.col("other_n") - F.col("other_before"))
    enough = ((100 + percent) * rest >= percent * both) & (
        (100 + percent) * (F.col("thirds") + F.col("other_thirds")) <= 3 * (100 - percent) * both)
    differing = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(SKETCH_BITS // 64))
    alike = (100 + percent) * differing <= (100 - percent) * both
    return (
        members.join(other, "entry")
        .where((F.col("root") < F.col("other_root")) & enough & alike & ~F.coalesce(F.col("previous") == F.col("other_previous"), F.lit(False)))
        .select(F.least("set_id", "other_id").alias("a"), F.greatest("set_id", "other_id").alias("b")).distinct()
    )


def _with_sides(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of both sets of each pair as ``x`` and ``y``."""
    each = sets.groupBy("set_id").agg(F.first(column).alias(column))
    for side, name in (("a", "x"), ("b", "y")):
        pairs = pairs.join(each.select(F.col("set_id").alias(side), F.col(column).alias(name)), side)
    return pairs


def _id_filter(ids: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that is true for every id of the only column of ``ids``, and for few others.

    The ids set bits of a bitmap of fixed size, so the broadcast does not grow with them.
    """
    bits = ids.toDF("id").select(F.pmod("id", F.lit(FILTER_BITS)).cast("long").alias("bit"))
    words = (
        bits.groupBy(F.shiftright("bit", 6).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toPandas()
    )
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bitmap[words["at"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    shared = ids.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))

    def is_marked(values: np.ndarray) -> np.ndarray:
        at = np.mod(values, FILTER_BITS)
        return (shared.value[at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1) == 1

    return is_marked


def _marked_only(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drop most sets that are in no pair before they are shuffled; the few others fall out in the join."""
    is_marked = _id_filter(pairs.select("a").union(pairs.select("b")))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_marked(batch.column("set_id").to_numpy())))

    return sets.select("set_id", "tokens").mapInArrow(select, "set_id long, tokens binary")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, decided on the whole sets: (a, b)."""

    def by_bitmap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(c).to_pylist() for c in ("x", "y"))
            kept = [may_be_similar(p["parity"], q["parity"], p["n"] + q["n"], percent) for p, q in zip(x, y)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    def by_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(c).to_pylist() for c in ("x", "y"))
            kept = [similar(unpacked(p), unpacked(q), percent) for p, q in zip(x, y)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    bitmaps = sets.select("set_id", F.struct("n", "parity").alias("bitmap"))
    likely = checkpointed(_with_sides(pairs, bitmaps, "bitmap").mapInArrow(by_bitmap, "a long, b long"))
    release_shuffles(sets.sparkSession)
    return checkpointed(_with_sides(likely, _marked_only(sets, likely), "tokens").mapInArrow(by_tokens, "a long, b long"))


def similar_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id linked to it.

    Two documents are linked if 100 * |intersection| >= percent * |union| of their shingle sets.
    Null texts and texts without words have no shingles and stay alone. Repeated rows appear each.
    A document without an id takes part like others and names a component only if no other can.
    """
    sets = build_sets(documents, words)
    entries = shared_entries(sets, frequent_shingles(sets), percent)
    links = verified(first_pairs(entries, percent), sets, percent)
    joined = connected_components(links)
    release_shuffles(sets.sparkSession)
    more = verified(pairs_between(entries, joined, sets, percent), sets, percent)
    release_shuffles(sets.sparkSession)
    components = connected_components(links.union(more))
    placed = (
        sets.select("doc_id", "set_id", "n").join(components, sets["set_id"] == components["node"], "left")
        .select("doc_id", "n", F.coalesce("root", "set_id").alias("root"))
    )
    smallest = placed.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = placed.where("n > 0").join(smallest, "root").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return linked.unionByName(placed.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def keep_one_per_group(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents, with all their columns, less all but one row of each group of similar ones.

    The row with the smallest id stays, and one without an id only if no row of its group has one.
    Rows are told apart by a stored number of their own, since ids may be missing or repeated.
    """
    rows = stored(documents.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("document")), "numbered-documents")
    groups = similar_groups(rows.select(F.col("_row").alias("doc_id"), "document.text"), words, percent)
    ids = rows.select("_row", F.col("document.doc_id").alias("id"))
    members = checkpointed(
        groups.where("n_shingles > 0").join(ids, F.col("doc_id") == F.col("_row")).select("component_id", "id", "_row")
    )
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "_row")).alias("first")).select("first._row")
    others = checkpointed(members.select("_row").join(kept, "_row", "left_anti"))
    # Most documents stay. Only those that may have to go are shuffled, since texts are large.
    is_marked = _id_filter(others.select(F.xxhash64("_row")))
    marked = F.pandas_udf(lambda hashes: pd.Series(is_marked(hashes.to_numpy())), "boolean")(F.xxhash64("_row"))
    return rows.where(~marked).union(rows.where(marked).join(others, "_row", "left_anti")).select("document.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose four-word shingle sets are at least 85 percent alike."""
    return similar_groups(read_table(spark, folder, "documents"))
