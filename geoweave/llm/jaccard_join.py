"""Group documents whose word shingles overlap, by an exact Jaccard similarity join.

Two sets that are similar enough share at least ``l`` of their rarest tokens once each set's prefix
is ``l - 1`` tokens longer than the plain prefix filter needs. The join uses this twice:

1. Over the corpus, each document posts the prefix of its shingles, rare ones first by a count
   sketch. Tokens that several sets post in their plain prefixes bring their sets together in a
   cluster around the smallest of them, so rows follow the postings and not the pairs.
2. In a cluster, sets are first told apart by the posted tokens that they share with any other set.
   Those without a likely partner there leave it, so that whole sets are sent only where they may link.
3. For the rest, counts are exact. Each document lengthens its prefix as long as the estimated cost
   of its candidates falls, and a pair is verified only if it shares as many prefix tokens as the
   shorter lengthening asks for. Documents already linked are not compared again.

Large clusters are cut into blocks, and each pair of blocks is one unit of work, so no task holds
a whole cluster. Documents with the same set are one class throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm import textbatch
from geoweave.operators.components import connected_components
from geoweave.session import save, small_or_not

SKETCH = 1 << 20  # counters of the shingle sketch, 4 MB
SKETCH_BLOCK = 1 << 15
BLOCK_TOKENS = 500_000  # tokens of one block of a cluster
LENGTHENED = 10  # prefixes over the corpus are longer by one token for so many, and ask for as many more in common
NOWHERE = (1 << 63) - 1  # in place of a pivot: the token brings its set to no cluster
SENT_IDS = 1_000_000  # ids of clustered documents that are broadcast; more are joined by a shuffle


def required(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Least overlap of a set of ``n`` tokens with any set similar to it."""
    return -(-n * percent // 100)


def _sets(batch: pa.RecordBatch, text: str, size: int) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text."""
    for part in textbatch.slices(batch, text):
        values, first = textbatch.shingles(*textbatch.words(part.column(text))[::3], size)
        for a, b in zip(first, first[1:], strict=False):
            yield np.unique(values[a:b])


def shingle_sketch(texts: DataFrame, text: str, size: int) -> np.ndarray:
    """Counters of all shingles of the corpus by hash, repeats in a text included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH, dtype=np.int64)
        for batch in batches:
            for part in textbatch.slices(batch, text):
                values, _ = textbatch.shingles(*textbatch.words(part.column(text))[::3], size)
                total += np.bincount((values & np.uint64(SKETCH - 1)).astype(np.int64), minlength=SKETCH)
        for k in range(0, SKETCH, SKETCH_BLOCK):
            yield pa.RecordBatch.from_pydict({"block": [k], "counts": [total[k : k + SKETCH_BLOCK].astype("<i4").tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts.as_buffer(), dtype="<i4").astype(np.int64)
        for k, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"block": [k], "counts": [counts.tobytes()]})

    schema = "block long, counts binary"
    out = np.zeros(SKETCH, dtype=np.int64)
    for row in texts.select(text).mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        out[row.block : row.block + SKETCH_BLOCK] = np.frombuffer(row.counts, dtype=np.int64)
    return out


def levels(sketch: np.ndarray) -> np.ndarray:
    """0 for counters near the mean, else how many times the count doubles beyond twice the mean."""
    return np.log2(np.maximum(sketch / max(sketch.mean(), 1.0), 2.0)).astype(np.uint8) - 1


def linked(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs that join all similar sets of a cluster (two different blocks: across them alone)."""
    m, n = len(sets), np.array([len(s) for s in sets])
    if m == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * both >= percent * (n.sum() - both) else []
    owner = np.repeat(np.arange(m), n)
    _, token, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(token, kind="stable")
    post, begin = owner[order], np.concatenate([[0], np.cumsum(df)])
    mine, first = [], np.concatenate([[0], np.cumsum(n)])
    in_prefix, more = np.zeros(len(token), dtype=bool), np.ones(m, dtype=np.int64)
    for x in range(m):
        at = np.arange(first[x], first[x + 1])
        at = at[np.argsort(df[token[at]], kind="stable")]
        partners = np.cumsum(df[token[at]] - 1)
        plain = n[x] - required(n[x], percent)
        steps = np.unique(np.minimum(1 << np.arange(12), n[x] - plain))
        cost = partners[plain + steps - 1] * (1 + n[x] / steps)  # candidates to count, then those to verify
        more[x] = steps[cost.argmin()]
        in_prefix[at[: plain + more[x]]] = True
        mine.append(token[at])
    indexed = np.where(in_prefix[order], post, m)

    def overlap(tokens: np.ndarray, where: np.ndarray) -> np.ndarray:
        tokens = tokens[df[tokens] > 1]
        if not len(tokens):
            return np.zeros(m + 1, dtype=np.int64)
        return np.bincount(np.concatenate([where[begin[t] : begin[t + 1]] for t in tokens]), minlength=m + 1)

    group, links = np.arange(m), []
    for x in np.argsort([np.count_nonzero(df[t] == 1) / len(t) for t in mine], kind="stable"):
        shared = overlap(mine[x][: n[x] - required(n[x], percent) + more[x]], indexed)[:m]
        open_pairs = (shared >= np.minimum(more, more[x])) & (group != group[x])
        if side.any() and not side.all():
            open_pairs &= side != side[x]
        open_pairs &= (100 * n >= percent * n[x]) & (100 * n[x] >= percent * n)
        if open_pairs.any():
            both = overlap(mine[x], post)[:m]
            for y in np.flatnonzero(open_pairs & (100 * both >= percent * (n + n[x] - both))):
                if group[y] != group[x]:
                    group[group == group[y]] = group[x]
                    links.append((int(x), int(y)))
    return links


def with_partner(tokens: list[np.ndarray], pivots: list[np.ndarray], n: np.ndarray, side: np.ndarray, pivot: int, percent: int) -> np.ndarray:
    """Whether each set of a cluster may be similar to another one there (two different blocks: across them).

    ``tokens`` are the posted tokens of each set, and ``pivots`` the clusters to which they bring it
    (``NOWHERE``: to none). A pair that also meets in a cluster of a smaller pivot is left to that one.
    """
    m = len(tokens)
    owner = np.repeat(np.arange(m), [len(t) for t in tokens])
    _, token, df = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    order = np.argsort(token, kind="stable")
    begin = np.concatenate([[0], np.cumsum(df)])
    post = owner[order]
    # A token that is past the plain prefix of either set does not bring the two together.
    sooner = np.concatenate(pivots) < pivot
    post_sooner = np.where(sooner[order], post, m)
    first = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
    across = side.any() and not side.all()
    found = np.zeros(m, dtype=bool)

    def overlap(at: np.ndarray, where: np.ndarray) -> np.ndarray:
        own = token[at]
        count = df[own]
        places = np.arange(count.sum()) + np.repeat(begin[own] - np.cumsum(count) + count, count)
        return np.bincount(where[places], minlength=m + 1)[:m]

    for x in range(m):
        at = np.arange(first[x], first[x + 1])
        at = at[df[token[at]] > 1]
        fits = overlap(at, post) > np.minimum(n, n[x]) // LENGTHENED
        fits &= (100 * n >= percent * n[x]) & (100 * n[x] >= percent * n)
        fits[x] = False
        if across:
            fits &= side != side[x]
        if fits.any() and (fits & (overlap(at[sooner[at]], post_sooner) == 0)).any():
            found[x] = True
    return found


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows of a sorted stream that agree in the first ``keys`` columns, one table after the other."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(c) for c in batch.columns[:keys]]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for a, b in zip([0, *change], [*change, batch.num_rows], strict=True):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _signer(text: str, size: int, percent: int, level: Callable[[], np.ndarray]) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, prefixes = [], [], []
            for own in _sets(batch, text, size):
                n = len(own)
                own_levels = level()[own & np.uint64(SKETCH - 1)]
                ranked = own[np.argsort(own_levels, kind="stable")] if own_levels.any() else own
                prefixes.append(ranked[: n - required(n, percent) + 1 + n // LENGTHENED].view(np.int64) if n else ranked.view(np.int64))
                keys.append(xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63) if n else None)
                sizes.append(n)
            ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), tokens], names=["id", "key", "n", "prefix"])

    return sign


def common_tokens(signed: DataFrame, percent: int) -> DataFrame:
    """(key, n, token, pivot) for each prefix token of a set that another set posts too.

    ``pivot`` is the smallest set that has the token in its plain prefix, or ``NOWHERE`` where the token
    is past the plain prefix of this one. Prefixes are most of what the join moves, so they are
    shuffled once and in narrow rows: ``mark`` is ``n``, negative past the plain prefix.
    """
    plain = F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100)
    posted = signed.filter("n > 0").select("key", F.col("n").cast("int").alias("n"), F.posexplode("prefix").alias("place", "token"))
    marked = posted.select("token", "key", F.when(plain, F.col("n")).otherwise(-F.col("n")).alias("mark"))
    holding = Window.partitionBy("token")
    least, most = F.min("key").over(holding), F.max("key").over(holding)
    met = marked.withColumns({"least": least, "most": most, "pivot": F.min(F.when(F.col("mark") > 0, F.col("key"))).over(holding)})
    return met.filter("least < most").select("key", F.abs("mark").alias("n"), "token", F.when(F.col("mark") > 0, F.col("pivot")).otherwise(NOWHERE).alias("pivot"))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80, size: int = 5) -> DataFrame:
    """(``doc_id``, n_shingles, component_id) for each row of ``docs``.

    A document's set holds its distinct shingles of ``size`` words (A-Z lower-cased, split at white
    space), or its whole sequence if it has fewer words. Documents link if ``percent`` per cent of
    the union of their sets is shared, and ``component_id`` is the smallest id that links reach. An
    empty or null text has no shingles and stands alone. Rows that share an id are judged by their
    own texts. A row without an id links with nothing, and its component is null.

    Sets are compared by 64-bit hashes of their shingles.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sent = spark.sparkContext.broadcast(levels(shingle_sketch(source, "text", size)))
    kind = source.schema["id"].dataType.simpleString()
    signed, _ = save(source.mapInArrow(_signer("text", size, percent, lambda: sent.value), f"id {kind}, key long, n long, prefix array<long>"), "signed")

    hits = common_tokens(signed, percent).groupBy("key", "n").agg(F.collect_set(F.struct("token", "pivot")).alias("hits"))
    # A similar set is no smaller than percent of this one and shares as many prefix tokens as its own prefix is longer.
    near = hits.filter(F.size("hits") >= 1 + F.floor(F.col("n") * percent / 100 / LENGTHENED))
    members, _ = save(near.select("key", "n", F.col("hits.token").alias("tokens"), F.col("hits.pivot").alias("pivots")), "members")
    met = members.select("key", "n", F.explode(F.array_distinct("pivots")).alias("pivot")).filter(F.col("pivot") != NOWHERE)
    clusters = met.groupBy("pivot").agg(F.count("*").alias("sets"), F.sum("n").alias("tokens")).filter("sets > 1")
    blocks = met.join(clusters.select("pivot", F.ceil(F.col("tokens") / BLOCK_TOKENS).cast("long").alias("blocks")), "pivot")
    mine = F.pmod("key", "blocks")
    spread = blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "pivot", F.least(mine, "other").alias("a"), F.greatest(mine, "other").alias("b"), (mine > F.col("other")).alias("side"), "key"
    )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, 3):
            if len(rows) > 1:
                tokens, pivots = ([np.asarray(x.values) for x in rows[c]] for c in ("tokens", "pivots"))
                found = with_partner(tokens, pivots, np.asarray(rows["n"]), np.asarray(rows["side"]), rows["pivot"][0].as_py(), percent)
                yield from rows.select(["pivot", "a", "b", "side", "key"]).filter(pa.array(found)).to_batches()

    unit = ["pivot", "a", "b"]
    meetings = spread.join(members, "key").select(*unit, "side", "key", "n", "tokens", "pivots").repartition(*unit).sortWithinPartitions(*unit)
    likely, _ = save(meetings.mapInArrow(choose, "pivot long, a long, b long, side boolean, key long"), "likely")
    classes = signed.filter("n > 0").groupBy("key").agg(F.min("id").alias("id"))
    chosen = classes.join(likely.select("key").distinct(), "key", "left_semi").select("id")
    texts = source.join(small_or_not(chosen, SENT_IDS), "id", "left_semi")

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [s.tobytes() for s in _sets(batch, "text", size)]
            yield pa.RecordBatch.from_pydict({"key": pa.array([xxhash.xxh3_64_intdigest(s) - (1 << 63) for s in own], pa.int64()), "tokens": pa.array(own, pa.binary())})

    sets = texts.select("text").mapInArrow(collect_sets, "key long, tokens binary").dropDuplicates(["key"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, 3):
            keys, side = np.asarray(rows["key"]), np.asarray(rows["side"])
            own = [np.frombuffer(t.as_buffer(), dtype=np.uint64) for t in rows["tokens"]]
            if len(own) > 1 and (found := linked(own, side, percent)):
                left, right = np.array(found).T
                yield pa.RecordBatch.from_pydict({"left": keys[left], "right": keys[right]})

    units = likely.join(sets, "key").select(*unit, "side", "key", "tokens")
    links = units.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(link, "left long, right long")
    found = connected_components(links, "left", "right")
    rooted = signed.select("id", "key", "n").join(found, F.col("key") == F.col("node"), "left").select("id", "n", F.coalesce("component", "key").alias("root"))
    names = rooted.filter("n > 0").groupBy("root").agg(F.min("id").alias("least"))
    return rooted.join(names, "root", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("least", "id")).alias("component_id")
    )
