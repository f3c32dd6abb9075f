"""Ranked keyword search: the documents that match each query text best.

A document's score is a sum over the query's terms: how rare the term is, times the
term's impact in the document, which grows with its count there and falls with the
document's length. Scoring every document exactly for every query would look up each
query term in each document. Instead a document's impacts are folded into a sketch of
fixed width: every term hashes to a coordinate, which keeps the largest impact. One
matrix product of sketches and queries then bounds all scores from above. Documents are
scored exactly in the order of these bounds until none can enter the best any more.

Each task keeps its own best documents and only these are merged, so what is shuffled
depends on the number of queries and tasks. Queries are searched in blocks of bounded
size, each with one pass for the statistics of its terms and one for the search.
"""

from __future__ import annotations

import sys
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from math import floor, log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import materialize, ship_with_tasks

ship_with_tasks(sys.modules[__name__])

SKETCH_WIDTH = 4096
# Documents whose sketches are held at once, and terms of the queries searched at once.
GROUP = 256
BLOCK_TERMS = 100_000
BLOCK_QUERIES = 1000

# Terms are runs of letters, digits and all characters beyond ASCII, with A-Z lower-cased.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(TERM_BYTES).split() if text else []


def impact(count, length_factor):
    """A term's part in a score, from its count in a document and :func:`length_factor`."""
    return 1_000_000_000 * count // (1000 * count + 8 * length_factor)


def length_factor(n_terms: int, n_docs: int, all_terms: int) -> int:
    """100 for a document of average length, more for longer ones."""
    return 25 + 75 * n_terms * n_docs // all_terms


def rarity(n_docs: int, holding: int) -> int:
    return floor(1000 * log((2 * n_docs + 2) / (2 * holding + 1)))


class Coordinates(dict):
    """Sketch coordinate of a term, remembered."""

    def __missing__(self, term: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[term] = found = xxhash.xxh32_intdigest(term) % SKETCH_WIDTH
        return found


def sketches(counts: list[Counter], factors: list[int], known: Coordinates) -> np.ndarray:
    """Coordinatewise largest impacts, one row for each document."""
    sizes = [len(c) for c in counts]
    places = np.fromiter(map(known.__getitem__, chain.from_iterable(counts)), np.int64, sum(sizes))
    times = np.fromiter(chain.from_iterable(c.values() for c in counts), np.int64, sum(sizes))
    rows = np.repeat(np.arange(len(counts)), sizes)
    folded = np.zeros(len(counts) * SKETCH_WIDTH, dtype=np.float32)
    np.maximum.at(folded, rows * SKETCH_WIDTH + places, impact(times, np.repeat(factors, sizes)).astype(np.float32))
    return folded.reshape(len(counts), SKETCH_WIDTH)


class Search:
    """The best ``k`` documents of every query among those shown to it."""

    def __init__(self, queries: list[Counter], weights: dict[bytes, int], k: int) -> None:
        self.k = k
        self.terms = [{t: n * weights[t] for t, n in query.items() if weights.get(t)} for query in queries]
        self.known = Coordinates()
        self.lookup = np.zeros((SKETCH_WIDTH, len(queries)), dtype=np.float32)
        for number, terms in enumerate(self.terms):
            for term, weight in terms.items():
                self.lookup[self.known[term], number] += weight
        self.best: list[list[tuple[int, object]]] = [[] for _ in queries]
        self.limits = np.ones(len(queries))

    def show(self, ids: list, counts: list[Counter], factors: list[int]) -> None:
        # Single precision rounds; the bounds must stay above the scores.
        bounds = sketches(counts, factors, self.known) @ self.lookup * np.float32(1.001)
        for number in np.nonzero((bounds >= self.limits).any(axis=0))[0]:
            bound, best, terms = bounds[:, number], self.best[number], self.terms[number]
            rows = np.nonzero(bound >= self.limits[number])[0]
            for row in rows[np.argsort(-bound[rows], kind="stable")]:
                if bound[row] < self.limits[number]:
                    break
                held, factor = counts[row], factors[row]
                found = sum([terms[t] * impact(held[t], factor) for t in terms.keys() & held.keys()])
                if found:
                    insort(best, (-found, ids[row]))
                    if len(best) >= self.k:
                        del best[self.k :]
                        self.limits[number] = -best[-1][0]


def term_statistics(texts: DataFrame, vocabulary: frozenset[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, terms of all documents, and documents holding each term of
    the vocabulary. ``texts`` has one binary column, ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding: Counter = Counter()
        documents = total = 0
        for batch in batches:
            for text in batch["text"]:
                words = terms_of(text)
                documents += bool(words)
                total += len(words)
                holding.update(vocabulary.intersection(words))
        yield pd.DataFrame(
            {"term": [None, b"", *holding], "many": [documents, total, *holding.values()]}
        )

    # No term is empty, so the empty one and null can name the two totals.
    rows = texts.mapInPandas(count, "term binary, many long").groupBy("term").agg(F.sum("many").alias("many"))
    found = {None if r["term"] is None else bytes(r["term"]): r["many"] for r in rows.collect()}
    return found.pop(None, 0), found.pop(b"", 0), found


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """Ids and terms of all queries, a bounded number at a time."""
    block: list[tuple[object, Counter]] = []
    held = 0
    for row in queries.toLocalIterator():
        terms = Counter(terms_of(row["text"]))
        if not terms:
            continue
        if block and (len(block) >= BLOCK_QUERIES or held + len(terms) > BLOCK_TERMS):
            yield block
            block, held = [], 0
        block.append((row["item_id"], terms))
        held += len(terms)
    if block:
        yield block


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other
    columns are ignored. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``;
    equal scores are ranked by ascending ``doc_id``.

    Null and empty texts have no terms: such documents count nowhere and such queries
    find nothing. Documents without an id count in the statistics but are not returned.
    Repeated documents count and rank each time; a query row that is repeated is
    answered once. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    asked = queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    schema = f"query long, item_id {dict(asked.dtypes)['item_id']}, doc_id {dict(docs.dtypes)['doc_id']}, score long"

    def search_block(block: list[tuple[object, Counter]]) -> DataFrame:
        items, terms = [b[0] for b in block], [b[1] for b in block]
        n_docs, all_terms, holding = term_statistics(texts.select("text"), frozenset(t for c in terms for t in c))
        weights = {t: rarity(n_docs, many) for t, many in holding.items()}

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best = Search(terms, weights, k)
            for batch in batches:
                for start in range(0, len(batch), GROUP):
                    part = batch.iloc[start : start + GROUP]
                    words = [terms_of(text) for text in part["text"]]
                    factors = [length_factor(len(w), n_docs, all_terms) if w else 100 for w in words]
                    best.show(part["doc_id"].tolist(), [Counter(w) for w in words], factors)
            rows = [(n, items[n], doc, -score) for n, found in enumerate(best.best) for score, doc in found]
            yield pd.DataFrame(rows, columns=["query", "item_id", "doc_id", "score"], dtype=object)

        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        found = texts.where("doc_id IS NOT NULL").mapInPandas(search, schema)
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return materialize(ranked.select("item_id", "rank", "doc_id", "score"), "ranked_documents")

    found = [search_block(block) for block in query_blocks(asked)]
    if not found:
        nothing = docs.sparkSession.createDataFrame([], schema.replace("query long", "rank int"))
        return nothing.select("item_id", "rank", "doc_id", "score")
    return reduce(DataFrame.unionByName, found)
