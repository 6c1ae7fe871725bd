"""Periodic runs: stretches of a text whose words repeat with a fixed period, such as a paragraph pasted several times in a row.

A suffix automaton of the words knows every repeated phrase; its suffix links form a tree whose nodes, from a prefix of the text up to
the root, stand for the phrases that end there. Appending a word opens the path from its prefix to the root, as the access operation of
a link-cut tree does, and gives all phrases on it the new end. The path falls into segments that last ended at the same place. If that
place lies ``p`` words back and the segment's longest phrase has at least ``p`` words, the last ``2p`` words are a square; squares of one
period at consecutive ends make up a run. A prefix opens few segments on average, so the whole text costs little more than its length.

The automaton is complete before the words are gone through, so the tree no longer changes. Its preferred paths are therefore kept as
stacks of segments along heavy paths; splay trees would be needed only for a tree that is cut and linked meanwhile.

A run of ``least`` words or more consists of phrases of half that length that occur twice. Words outside such phrases, most of any
text, are found with sorted hashes and never enter an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.tokens import parts

LEAST_WORDS = 12
MIX = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest phrase lengths of all states, and the state of each prefix."""
    follow, link, length, prefixes = [{}], [-1], [0], []
    last = 0
    for word in words:
        state = len(length)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at >= 0:
            known = follow[at][word]
            if length[known] > length[at] + 1:
                # The shorter phrases of a state now end in more places than its longer ones.
                parted = len(length)
                follow.append(follow[known].copy())
                link.append(link[known])
                length.append(length[at] + 1)
                while at >= 0 and follow[at].get(word) == known:
                    follow[at][word] = parted
                    at = link[at]
                link[known] = known = parted
            link[state] = known
        prefixes.append(state)
        last = state
    return link, length, prefixes


def heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The top state of each state's heavy path in the tree of suffix links."""
    order = sorted(range(1, len(link)), key=length.__getitem__)
    size, heavy, top = [1] * len(link), [0] * len(link), [0] * len(link)
    for state in reversed(order):
        above = link[state]
        size[above] += size[state]
        if not heavy[above] or size[state] > size[heavy[above]]:
            heavy[above] = state
    for state in order:
        above = link[state]
        top[state] = top[above] if above and heavy[above] == state else state
    return top


def squares(words: list) -> Iterator[tuple[int, int, int]]:
    """``(end, period, start)`` for each end of a square whose half isn't itself a repetition.

    ``start`` is where the words before ``end`` begin to repeat with that period. A square may come again with a later start.
    """
    link, length, prefixes = suffix_automaton(words)
    top = heavy_paths(link, length)
    # Segments of each heavy path, shortest phrases last: the longest phrase of the segment and where it last ended.
    segments: dict[int, list[tuple[int, int]]] = {}
    for end, state in enumerate(prefixes):
        while state:
            path, longest, reached = segments.setdefault(top[state], []), length[state], 0
            while path and reached < longest:
                reached, before = path[-1]
                if reached <= longest:
                    path.pop()
                shared = min(reached, longest)
                if shared >= end - before:
                    yield end, end - before, before - shared + 1
            path.append((longest, end))
            state = link[top[state]]


def runs_of(words: list, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``least`` words and two periods, in order."""
    growing: dict[int, list[int]] = {}
    found = []
    for end, period, start in squares(words):
        run = growing.get(period)
        if run and run[1] >= end - 1:
            run[1] = end
        else:
            if run:
                found.append((run[0], run[1] - run[0] + 1, period))
            growing[period] = [start, end]
    found += [(start, end - start + 1, period) for period, (start, end) in growing.items()]
    return sorted((start, size, period) for start, size, period in found if size >= least)


def repeated_stretches(words: list, phrase: int) -> list[tuple[int, int]]:
    """Stretches of words that lie in phrases of ``phrase`` words occurring more than once; rarely a few words too many."""
    places = len(words) - phrase + 1
    if places < 2:
        return []
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = codes[:places].copy()
    for k in range(1, phrase):
        mixed = mixed * MIX + codes[k : places + k]
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    begins = np.flatnonzero(np.isin(mixed, twice))
    gaps = np.flatnonzero(np.diff(begins) > phrase)
    return list(zip(begins[np.concatenate(([0], gaps + 1))].tolist(), (begins[np.concatenate((gaps, [-1]))] + phrase).tolist()))


def text_runs(words: list, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """The runs of a whole text, as ``runs_of`` returns them."""
    found = []
    for begin, end in repeated_stretches(words, (least + 1) // 2):
        found += [(begin + start, size, period) for start, size, period in runs_of(words[begin:end], least)]
    return found


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run repeats, so one period of each run stays."""
    kept, at = [], 0
    for begin, end in sorted((start + period, start + size) for start, size, period in runs):
        kept += words[at:begin]
        at = max(at, end)
    return kept + words[at:]


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The periodic runs of every text, and the text with one period left of each: ``doc_id, runs, collapsed``.

    Words are whatever stands between white space. A run is a longest stretch of at least ``least`` words in which words one (smallest)
    period apart are equal for two periods or more; ``runs`` lists start, length and period, counted in words from 0, in that order.
    ``collapsed`` joins the words that stay with single spaces. Null and empty texts have no run and collapse to an empty text; rows that
    repeat a doc_id are treated alike; an empty table gives no rows; other columns are ignored.
    """

    def search(batches):
        for batch in batches:
            for some in parts(batch, 4 << 20):
                sizes, rows, texts = [0], [], []
                for value in some.column(1):
                    words = (value.as_py() or b"").split()
                    runs = text_runs(words, least)
                    sizes.append(sizes[-1] + len(runs))
                    rows += runs
                    texts.append(b" ".join(collapsed(words, runs) if runs else words))
                fields = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((),) * 3)]
                lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([some.column(0), lists, pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    slim = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    return slim.mapInArrow(search, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """A row per document: its number of runs, its longest run (ties: first start, then smallest period) and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
