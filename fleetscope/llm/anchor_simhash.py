"""SimHash near-duplicates through anchor points of a covering code.

Each 64-bit fingerprint is cut into blocks of 23, 23 and 18 bits. The codewords of the
binary Golay code are the anchors of a block: every 23-bit word lies within 3 bits of
exactly one of them. A fingerprint is at home at its nearest anchors. If two
fingerprints differ in at most two bits, one of them lies within the covering radius
plus those bits of the other's home, so it is copied to every anchor in that reach and
compared there. Anchors are 2^36 in number, so the rows of one stay few as data grows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.components import connected_components
from fleetscope.session import materialize, ship_with_tasks

ship_with_tasks(sys.modules[__name__])

BLOCK = 23
# Generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
CHECK_BITS = 11
RADIUS = 3
MAX_BITS = 2
SHINGLE_WORDS = 3
SEED = 42
# Rows of one anchor that are compared in one piece; a fuller anchor is cut into cells.
CELL_ROWS = 1024


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    span = min(width, len(words))
    hashes = np.array(
        [xxhash.xxh64_intdigest(joined[s : e - 1], SEED) for s, e in zip([0, *ends], ends[span - 1 :])],
        dtype="<u8",
    )
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Append the signed 64-bit fingerprint of every whole text."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype="int64")

    return docs.withColumn(name, prints(text))


Reach = tuple[np.ndarray, list[np.ndarray]]


def reach_tables() -> Reach:
    """Remainder of each high part, and by remainder the bit patterns that lead to an
    anchor needing 0, 1 or 2 bits beyond the covering radius (padded with -1)."""

    def remainder(word: int) -> int:
        for shift in range(BLOCK - CHECK_BITS - 1, -1, -1):
            if word >> (shift + CHECK_BITS) & 1:
                word ^= GENERATOR << shift
        return word

    high = np.array([remainder(i << CHECK_BITS) for i in range(1 << (BLOCK - CHECK_BITS))])
    found: list[list[list[int]]] = [[[] for _ in range(1 << CHECK_BITS)] for _ in range(MAX_BITS + 1)]
    single = [remainder(1 << i) for i in range(BLOCK)]
    for weight in range(RADIUS + MAX_BITS + 1):
        for places in combinations(range(BLOCK), weight):
            rest, pattern = 0, 0
            for p in places:
                rest ^= single[p]
                pattern |= 1 << p
            found[max(0, weight - RADIUS)][rest].append(pattern)
    tables = []
    for by_rest in found:
        width = max(map(len, by_rest))
        tables.append(np.array([row + [-1] * (width - len(row)) for row in by_rest], dtype=np.int64))
    return high, tables


def anchors(prints: np.ndarray, reach: Reach) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Home anchor of each fingerprint; row numbers and anchors of its other reach.

    Of two homes only the larger needs to be visited, so only anchors above the own
    home are listed.
    """
    high, tables = reach
    whole = prints.view(np.uint64)
    steps: list[list[np.ndarray]] = []
    for block in range(3):
        word = (whole >> np.uint64(block * BLOCK) & np.uint64((1 << BLOCK) - 1)).astype(np.int64)
        rest = high[word >> CHECK_BITS] ^ (word & ((1 << CHECK_BITS) - 1))
        reached = []
        for table in tables:
            pattern = table[rest]
            # An anchor is named by the 12 upper bits of its codeword, the rest follow.
            name = (word[:, None] ^ pattern) >> CHECK_BITS << (12 * block)
            reached.append(np.where(pattern < 0, -1, name))
        steps.append(reached)
    home = steps[0][0][:, 0] | steps[1][0][:, 0] | steps[2][0][:, 0]
    rows, names = [], []
    for spent in ((1, 0, 0), (0, 1, 0), (0, 0, 1), (2, 0, 0), (0, 2, 0), (0, 0, 2), (1, 1, 0), (1, 0, 1), (0, 1, 1)):
        a, b, c = (steps[i][n] for i, n in enumerate(spent))
        a, b, c = a[:, :, None, None], b[:, None, :, None], c[:, None, None, :]
        name = np.where((a < 0) | (b < 0) | (c < 0), -1, a | b | c).reshape(len(home), -1)
        row, col = np.nonzero(name > home[:, None])
        rows.append(row)
        names.append(name[row, col])
    return home, np.concatenate(rows), np.concatenate(names)


def near_pairs(prints: np.ndarray, home: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join what lies within ``max_bits``, at most one per row.

    Visitors are only compared with those at home; visitors' own pairs meet elsewhere.
    """
    inside = prints[home].view(np.uint64)
    order = np.concatenate([inside, prints[~home].view(np.uint64)])
    links, group = [], np.arange(len(order))
    for i in range(len(inside)):
        near = np.nonzero(np.bitwise_count(order[i + 1 :] ^ order[i]) <= max_bits)[0] + i + 1
        for other in np.unique(group[near]):
            if other != group[i]:
                links.append((i, int(near[group[near] == other][0])))
                group[group == other] = group[i]
    signed = order.view(np.int64)
    return [(int(signed[a]), int(signed[b])) for a, b in links]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each cell. Rows come sorted by cell; a cell may span batches."""

    def links(rows: pd.DataFrame) -> list[tuple[int, int]]:
        keys = rows[["anchor", "low", "high"]].to_numpy(np.int64)
        cuts = np.nonzero((keys[1:] != keys[:-1]).any(axis=1))[0] + 1
        prints, home = rows["fingerprint"].to_numpy(np.int64), rows["home"].to_numpy(bool)
        out = []
        for start, end in zip([0, *cuts], [*cuts, len(rows)]):
            if end - start > 1:
                out += near_pairs(prints[start:end], home[start:end])
        return out

    held: pd.DataFrame | None = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if rows.empty:
            continue
        last = rows[["anchor", "low", "high"]].iloc[-1]
        open_from = int((rows[["anchor", "low", "high"]] == last).all(axis=1).to_numpy().argmax())
        held = rows.iloc[open_from:].reset_index(drop=True)
        yield pd.DataFrame(links(rows.iloc[:open_from]), columns=["a", "b"], dtype="int64")
    if held is not None:
        yield pd.DataFrame(links(held), columns=["a", "b"], dtype="int64")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within two bits.

    Only as many links are returned as connecting them takes, not all pairs.
    """
    schema = "anchor long, fingerprint long"
    reach = reach_tables()

    def at_home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64)
            yield pd.DataFrame({"anchor": anchors(own, reach)[0], "fingerprint": own})

    def visiting(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64)
            _, rows, names = anchors(own, reach)
            yield pd.DataFrame({"anchor": names, "fingerprint": own[rows]})

    homes = materialize(prints.mapInPandas(at_home, schema), "anchor_homes")
    visits = prints.mapInPandas(visiting, schema).join(homes.select("anchor").distinct(), "anchor", "left_semi")
    members = materialize(
        homes.withColumn("home", F.lit(True)).unionByName(visits.withColumn("home", F.lit(False))),
        "anchor_members",
    )
    sizes = members.groupBy("anchor").count().where("count > 1")
    cells = F.ceil(F.col("count") / CELL_ROWS).cast("int")
    shared = materialize(sizes.select("anchor", cells.alias("n_cells")), "anchor_sizes")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("n_cells")).cast("int")
    dealt = (
        members.join(shared, "anchor")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_cells") - 1)))
        .select(
            "anchor",
            "fingerprint",
            "home",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
        )
    )
    cell = ["anchor", "low", "high"]
    return dealt.repartition(*cell).sortWithinPartitions(*cell).mapInPandas(_compare, "a long, b long")


def rooted_fingerprints(marked: DataFrame) -> DataFrame:
    """Every distinct fingerprint with its smallest ``doc_id`` and its component's ``root``."""
    smallest = materialize(
        marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints"
    )
    roots = connected_components(fingerprint_links(smallest.select("fingerprint")))
    return materialize(
        smallest.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        ),
        "rooted_fingerprints",
    )


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Component of every document under links of at most two differing bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    ``doc_id`` that can be reached. Texts without words share fingerprint 0. Repeated
    rows stay; null ids are members but never name a component unless all are null.
    """
    marked = materialize(
        with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))).drop("text"),
        "fingerprints",
    )
    rooted = rooted_fingerprints(marked)
    named = materialize(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    of_print = materialize(rooted.join(named, "root").select("fingerprint", "component_id"), "print_components")
    return marked.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest id.

    Columns stay as they are. Of rows of a group that share this id one is kept; rows of
    other groups stay, whatever their id. A row without an id is kept only where its
    whole group has none, and then one for the group.
    """
    # Equal rows are in one group, so a row's hash tells its group's keeper.
    row_hash = F.xxhash64(*[name for name, kind in docs.dtypes if "map<" not in kind])
    marked = materialize(
        with_fingerprint(
            docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), row_hash.alias("keeper_hash"))
        ).drop("text"),
        "fingerprints",
    )
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "keeper_hash")
    firsts = marked.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    keepers = (
        firsts.join(rooted_fingerprints(marked).select("fingerprint", "root"), "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("first.keeper_hash")
    )
    kept = docs.withColumn("keeper_hash", row_hash).join(keepers, "keeper_hash", "left_semi")
    return kept.dropDuplicates(["keeper_hash", doc_id]).select(*docs.columns)
