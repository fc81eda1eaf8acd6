"""Find passages that documents share, as stretches of words whose shingles largely agree.

Two passages that agree well enough have a run of shingles in common, since each edit spoils several of
them. For a hash of short phrases, every run has its smallest hash at one place, and all runs that share
that place form a compact window. The windows are the nodes of the Cartesian tree over the hashes, and
those as wide as the run that must be common, about one for each six words, bring such passages together.

1. Texts that hold the phrase of a window are compared with the smallest id among them, its pivot.
2. The pivot may hold just a part of a passage. So where a phrase does not lie in a passage that its text
   shares with the pivot, the texts are compared among each other, unless links between them exist already.

Equal texts are compared once and share the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm import textbatch
from geoweave.llm.jaccard_join import runs
from geoweave.session import save, small_or_not

BLOCK = 200
SENT_ROWS = 1_000_000


def compact_windows(values: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, begin, end) of each smallest value that rules a stretch of at least ``shortest`` values.

    ``end`` is exclusive; of equal values the leftmost rules.
    """
    n = len(values)
    if n < shortest:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    # The smallest of each stretch of exactly `shortest` values: a window is wide enough if it rules one.
    span, low, at = 1, values, np.arange(n)
    while span < shortest:
        step = min(span, shortest - span)
        left, right = low[:-step], low[step:]
        first = left <= right
        low, at, span = np.where(first, left, right), np.where(first, at[:-step], at[step:]), span + step
    place = np.unique(at)
    # The nearest smaller values on both sides rule wider windows, so they are among these places.
    ruling = values[place].tolist()
    begin, end, stack = np.zeros(len(place), dtype=np.int64), np.full(len(place), n), []
    for k, v in enumerate(ruling):
        while stack and ruling[stack[-1]] > v:
            end[stack.pop()] = place[k]
        if stack:
            begin[k] = place[stack[-1]] + 1
        stack.append(k)
    return place, begin, end


def whole_stretches(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values, span = textbatch.mix(values[:-step] * np.uint64(0x9E3779B97F4A7C15) + values[step:]), span + step
    return values


def _sums(values: np.ndarray, powers: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * powers[: len(values)], dtype=np.uint64)])


def aligned(mine: np.ndarray, other: np.ndarray, i: np.ndarray) -> np.ndarray:
    """A place in ``other`` for each place ``i`` of ``mine`` that it holds: of all places of a repeated
    value, the one on the longest run of equal values."""
    order = np.argsort(other, kind="stable")
    ranked = other[order]
    low, high = np.searchsorted(ranked, mine[i]), np.searchsorted(ranked, mine[i], side="right")
    powers = np.full(max(len(mine), len(other)) + 1, 0x9E3779B97F4A7C13, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums, other_sums = _sums(mine, powers), _sums(other, powers)

    def reach(x: int, y: np.ndarray, way: int) -> np.ndarray:
        """How many values agree from (x, y) on, or before it."""
        least, most = np.zeros(len(y), dtype=np.int64), np.minimum(len(mine) - x, len(other) - y) if way > 0 else np.minimum(x, y)
        while (least < most).any():
            n = (least + most + 1) // 2
            a, b = (x, y) if way > 0 else (x - n, y - n)
            same = (sums[a + n] - sums[a]) * powers[b] == (other_sums[b + n] - other_sums[b]) * powers[a]
            least, most = np.where(same, n, least), np.where(same, most, n - 1)
        return least

    places, length = np.full(len(mine), -1), np.zeros(len(mine), dtype=np.int64)
    done = 0
    for x, a, b in zip(i.tolist(), low.tolist(), high.tolist(), strict=True):
        if x < done:
            continue
        y = order[a:b]
        after, before = reach(x, y, 1), reach(x, y, -1)
        best = int((after + before).argmax())
        begin, done, total = x - int(before[best]), x + int(after[best]), int(after[best] + before[best])
        longer = np.flatnonzero(length[begin:done] < total) + begin
        places[longer], length[longer] = longer + int(y[best]) - x, total
    return places[i]


def stretches(mine: np.ndarray, other: np.ndarray, shortest: int, percent: int) -> list[tuple[int, int, int, int, float]]:
    """(begin, end, other begin, other end, similarity): longest stretches of two shingle sequences that
    agree in order, of at least ``shortest`` shingles and ``percent`` per cent of their union."""
    values, where = np.unique(other, return_index=True)
    at = np.minimum(np.searchsorted(values, mine), len(values) - 1)
    i = np.flatnonzero(values[at] == mine) if len(values) else np.zeros(0, dtype=np.int64)
    if len(i) < shortest * percent // 100:
        return []
    j = where[at[i]]
    if len(values) < len(other):
        j = aligned(mine, other, i)
    found, todo = [], [(0, len(i))]
    gap = np.maximum(i[1:] - i[:-1], np.abs(j[1:] - j[:-1]))
    gap[j[1:] <= j[:-1]] = len(mine) + len(other)
    while todo:
        a, b = todo.pop()
        if b - a < shortest * percent // 100:
            continue
        wide, other_wide = i[b - 1] - i[a] + 1, j[b - 1] - j[a] + 1
        worst = a + int(gap[a : b - 1].argmax())
        likeness = (b - a) / max(wide + other_wide - (b - a), 1)
        if gap[worst] <= max(wide, other_wide) and 100 * likeness >= percent:
            if max(wide, other_wide) >= shortest:
                found.append((int(i[a]), int(i[b - 1]) + 1, int(j[a]), int(j[b - 1]) + 1, float(likeness)))
        else:
            todo += [(a, worst + 1), (worst + 1, b)]
    return sorted(found)


def common_run(shortest: int, percent: int, size: int) -> int:
    """How many shingles in a row two passages share at least, if ``percent`` of their union is shared.

    Each place where they part costs both together ``2 * size - 3`` shingles or more, unless one of them
    says several words twice in a row there.
    """
    least, cost = -(-shortest * percent // 100), max(2 * size - 3, 1)
    return min(-(-n // (1 + n * (100 - percent) // (percent * cost))) for n in range(least, 4 * least + 4 * size * percent))


def phrase_width(run: int) -> int:
    """Shingles of a phrase: long enough that few unrelated texts share one, short enough to fit in a run several times."""
    return (run + 1) // 2


def phrases(values: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, first, last): phrases that stand for the compact windows of a text, each with its first and last place.

    Texts that share ``run`` shingles in a row share one of them there.
    """
    width = phrase_width(run)
    if len(values) < run:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none
    hashes = textbatch.mix(whole_stretches(values, width))
    place = compact_windows(hashes, run - width + 1)[0]
    found, first = np.unique(hashes[place], return_index=True)
    _, last = np.unique(hashes[place][::-1], return_index=True)
    return found, place[first], place[::-1][last]


def unlinked(
    texts: list[np.ndarray], ids: np.ndarray, side: np.ndarray, seeds: list[tuple[int, int, int, int, bool]], width: int, shortest: int, percent: int
) -> Iterator[tuple[int, int, list]]:
    """(later text, earlier text, their ``stretches``) for texts that share a phrase but no link there.

    ``seeds`` has (phrase, text, first place, last place, whether it is linked to the pivot), and ``ids`` equal
    numbers for equal ids. Texts are in the order of their ids. With two different blocks, pairs go across them.
    """
    m = len(texts)
    own, times = zip(*(np.unique(t, return_counts=True) for t in texts), strict=True)
    _, token, df = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
    post = np.repeat(np.arange(m), [len(t) for t in own])[np.argsort(token, kind="stable")]
    begin, first = np.concatenate([[0], np.cumsum(df)]), np.concatenate([[0], np.cumsum([len(t) for t in own])])
    open_pairs = np.zeros((m, m), dtype=bool)
    for x in range(m):
        mine = token[first[x] : first[x + 1]]
        n = df[mine]
        places = np.arange(n.sum()) + np.repeat(begin[mine] - np.cumsum(n) + n, n)
        # No passage shares more shingles than the whole texts do, repeats included.
        open_pairs[x] = 100 * np.bincount(post[places], np.repeat(times[x], n), m) >= percent * shortest
    open_pairs &= open_pairs.T & (ids[:, None] != ids)
    if side.any() and not side.all():
        open_pairs &= side[:, None] != side
    known: dict[tuple[int, int], list] = {}
    for _, group in groupby(sorted(seeds), key=lambda s: s[0]):
        rows = list(group)
        at = np.array([r[1] for r in rows])
        part = np.array([0 if r[4] else k + 1 for k, r in enumerate(rows)])
        for k in range(1, len(rows)):
            for j in np.flatnonzero(open_pairs[at[k], at[:k]] & (part[:k] != part[k])):
                if part[j] == part[k]:
                    continue
                x, y = int(at[k]), int(at[j])
                if (x, y) not in known:
                    known[x, y] = stretches(texts[x], texts[y], shortest, percent)
                    if known[x, y]:
                        yield x, y, known[x, y]
                    else:
                        open_pairs[x, y] = open_pairs[y, x] = False
                if all(any(a <= p and p + width <= b for a, b, *_ in known[x, y]) for p in rows[k][2:4]):
                    part[part == part[j]] = part[k]


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50, percent: int = 80, size: int = 5) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with one of a smaller id.

    One row for each: ``doc_id``, ``begin`` and ``end`` (word numbers, end exclusive), ``source_id`` with
    ``source_begin`` and ``source_end``, and ``similarity``, the shared part of the union of their
    shingles, at least ``percent`` per cent. A passage that many documents hold is linked to the
    smallest id of them, not to each other; those that are too unlike it are linked to others that hold
    it. Words are split at white space and A-Z is lower-cased.

    An edited passage can be missed only if several of its edits say two or more words twice in a row.

    Null, empty and shorter texts have no passages. Rows without an id are left out, and rows that
    share an id are not compared with each other.
    """
    shortest = max(min_words - size + 1, 1)
    run = common_run(shortest, percent, size)
    width = phrase_width(run)
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("node")).filter("id is not null and text is not null")
    kind = source.schema["id"].dataType.simpleString()
    holders, _ = save(source.select("id", "node").distinct(), "text-holders")
    copied = holders.groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("node", "first")
    later = holders.join(copied, "node").filter("id != first").select("id", "node", "first")
    later, _ = save(later, "copies")
    texts = source.join(small_or_not(later.select("id", "node"), SENT_ROWS), ["id", "node"], "left_anti").select("node", "id", "text")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbatch.slices(batch, "text"):
                values, first = textbatch.shingles(*textbatch.words(part.column("text"))[::3], size)
                long_enough = np.flatnonzero(np.diff(first) * 100 >= shortest * percent)
                if len(long_enough):
                    found = [phrases(values[first[d] : first[d + 1]], run) for d in long_enough]
                    rows = pa.array(np.repeat(long_enough, [len(f[0]) for f in found]))
                    hashes, begin, last = (np.concatenate(x) for x in zip(*found, strict=True))
                    columns = [pa.array(hashes.view(np.int64)), part.column("node").take(rows), part.column("id").take(rows), pa.array(begin.astype(np.int32)), pa.array(last.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, names=["phrase", "node", "id", "begin", "last"])

    posted = texts.mapInArrow(windows, f"phrase long, node long, id {kind}, begin int, last int")
    holding = Window.partitionBy("phrase")
    met = posted.withColumns({"pivot": F.min(F.struct("id", "node")).over(holding), "end": F.max(F.struct("id", "node")).over(holding)}).filter("pivot.id != end.id")
    shared, _ = save(met.select("phrase", "node", "id", "begin", "last", F.col("pivot.node").alias("pivot"), F.col("pivot.id").alias("pivot_id")), "shared-phrases")
    pairs, _ = save(shared.filter("id != pivot_id").select("node", "pivot").distinct(), "pairs")

    # A text and its pivot meet in a block of at most about BLOCK texts.
    blocks = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = pairs.join(blocks, "pivot").select("pivot", F.pmod("node", "blocks").cast("int").alias("block"), F.lit(1).alias("member"), "node")
    heads = blocks.select("pivot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("member"), F.col("pivot").alias("node"))
    units = texts.join(small_or_not(members.unionByName(heads), SENT_ROWS), "node").select("pivot", "block", "member", "node", "id", "text")
    names = ["node", "begin", "end", "source", "source_id", "source_begin", "source_end", "similarity"]
    schema = f"node long, begin long, end long, source long, source_id {kind}, source_begin long, source_end long, similarity double"

    def passages(rows: pa.Table, found: list[tuple[int, int, list]]) -> Iterator[pa.RecordBatch]:
        flat = [(m, a, b + size - 1, h, c, d + size - 1, likeness) for m, h, parts in found for a, b, c, d, likeness in parts]
        if flat:
            m, a, b, h, c, d, likeness = (pa.array(x) for x in zip(*flat, strict=True))
            nodes, ids = rows["node"].combine_chunks(), rows["id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([nodes.take(m), a, b, nodes.take(h), ids.take(h), c, d, likeness], names=names)

    def sequences(rows: pa.Table) -> list[np.ndarray]:
        values, first = textbatch.shingles(*textbatch.words(rows["text"].combine_chunks())[::3], size)
        return [values[a:b] for a, b in zip(first, first[1:], strict=False)]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, 2):
            own, member = sequences(rows), np.asarray(rows["member"])
            heads, others = np.flatnonzero(member == 0).tolist(), np.flatnonzero(member == 1).tolist()
            yield from passages(rows, [(m, h, stretches(own[m], own[h], shortest, percent)) for h in heads for m in others])

    sorted_units = units.repartition("pivot", "block").sortWithinPartitions("pivot", "block", "member")
    first_links, _ = save(sorted_units.mapInArrow(verify, schema), "pivot-passages")

    # Phrases that lie in no passage shared with the pivot, and all others that hold them.
    reach = first_links.groupBy("node", F.col("source").alias("pivot")).agg(F.collect_list(F.struct("begin", "end")).alias("reach"))

    def covered(place: str) -> Column:
        return F.exists("reach", lambda r: (r["begin"] <= F.col(place)) & (F.col(place) + width + size - 1 <= r["end"]))

    marked = shared.filter("id != pivot_id").withColumnRenamed("begin", "first").join(reach, ["node", "pivot"], "left")
    marked, _ = save(marked.select("phrase", "pivot", "node", "first", "last", F.coalesce(covered("first") & covered("last"), F.lit(False)).alias("linked")), "marked-phrases")
    open_phrases = marked.groupBy("phrase").agg(F.count("*").alias("n"), F.bool_and("linked").alias("done")).filter("n > 1 and not done").select("phrase")
    seeds = marked.join(open_phrases, "phrase").groupBy("pivot", "node").agg(F.collect_list(F.struct("phrase", "first", "last", "linked")).alias("seeds"))
    seeds, _ = save(seeds, "open-texts")
    spread = seeds.join(seeds.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("blocks")).filter("blocks > 0"), "pivot")
    mine = F.pmod("node", "blocks")
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "pivot", F.least(mine, "other").alias("a"), F.greatest(mine, "other").alias("b"), (mine > F.col("other")).alias("side"), "node", "seeds"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, 3):
            if len(rows) > 1:
                ids = rows["id"].combine_chunks().dictionary_encode().indices.to_numpy()
                seeds = [(s["phrase"], k, s["first"], s["last"], s["linked"]) for k, own in enumerate(rows["seeds"].to_pylist()) for s in own]
                yield from passages(rows, list(unlinked(sequences(rows), ids, np.asarray(rows["side"]), seeds, width, shortest, percent)))

    unit = ["pivot", "a", "b"]
    meetings = spread.join(texts, "node").select(*unit, "side", "node", "id", "seeds", "text").repartition(*unit).sortWithinPartitions(*unit, "id")
    links = first_links.unionByName(meetings.mapInArrow(compare, schema)).drop("source")

    # A copy shares its whole text with the first of its kind, and what that one shares.
    words = texts.join(small_or_not(copied.select("node"), SENT_ROWS), "node", "left_semi").select("node", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("end"))
    whole = later.join(words.filter(F.col("end") >= shortest + size - 1), "node").select(
        "id", F.lit(0).cast("long").alias("begin"), "end", F.col("first").alias("source_id"), F.lit(0).cast("long").alias("source_begin"), F.col("end").alias("source_end"), F.lit(1.0).alias("similarity")
    )
    own, _ = save(links, "passages")
    rows = holders.join(own, "node").drop("node").unionByName(whole)
    return rows.distinct().withColumnRenamed("id", doc_id)
