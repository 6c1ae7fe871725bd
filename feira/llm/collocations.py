"""Phrases whose words keep company more often than chance, found by dynamic itemset counting.

The texts are dealt into shards that are scanned in turn, again and again. Phrases of all lengths are counted side by side: the first
scan counts words, and a longer phrase joins in as soon as the phrases without its last and without its first word have both been seen
``least`` times, wherever in the cycle that happens. Each phrase is counted until every shard has been scanned once since it
joined, so all counts are exact. Scanning stops when no phrase is waiting for a shard.

Once all pairs of words are counted, the texts are cut down to the stretches that can still hold longer phrases, a small part of them.

Tasks learn which phrases have reached ``least`` from a table of a fixed number of slots, which phrases share by hash. Shared slots
can only let in phrases too early or too long. A phrase counted twice in a shard has the same count both times and keeps one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.llm.tokens import parts
from feira.session import remove_own_folder, run_folder

SHARDS = 2
SLOTS = 1 << 22
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Lower-case A-Z, tabs as spaces, and a line break for each character that ends a piece of text.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
#: Deals the phrases of a common language out.
DEALT = 32


def _slots(codes: np.ndarray, words: int, slots: int) -> np.ndarray:
    """Slots of phrases with these codes; phrases of different lengths are dealt apart."""
    mixed = (codes + np.uint64(words)) * MIX
    return ((mixed ^ (mixed >> np.uint64(29))) * MIX >> np.uint64(32)).astype(np.int64) % slots


def _codes(words: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))


def phrase_slots(phrases: list[str], slots: int = SLOTS) -> np.ndarray:
    """The slot of each phrase, given as language, tab and phrase."""
    out = np.zeros(len(phrases), np.int64)
    for at, (lang, phrase) in enumerate(p.rsplit("\t", 1) for p in phrases):
        words = phrase.split(" ")
        code = np.zeros(1, np.uint64)
        for word in _codes(words):
            code = code * MIX + word
        out[at] = _slots(code + _codes([lang]), len(words), slots)[0]
    return out


def plain_texts(texts: pa.StringArray) -> pa.StringArray:
    """Texts with lower-case letters, spaces between words and line breaks between pieces."""
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(PLAIN))
    return pa.StringArray.from_buffers(len(texts), offsets, plain, None, 0, texts.offset)


class Words:
    """The words of some texts as numbers, with the words left in their piece of text and their language."""

    def __init__(self, langs: pa.StringArray, texts: pa.StringArray):
        pieces = pc.split_pattern(plain_texts(texts), "\n")
        split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pieces.flatten()))
        coded, lang_coded = split.flatten().dictionary_encode(), langs.dictionary_encode()
        self.word, self.names, self.lang_names = coded.indices.to_numpy(), coded.dictionary, lang_coded.dictionary
        size = pc.list_value_length(split).to_numpy()
        self.room = np.repeat(np.cumsum(size), size) - np.arange(len(self.word))
        self.lang = np.repeat(np.repeat(lang_coded.indices.to_numpy(), pc.list_value_length(pieces).to_numpy()), size)
        # A piece without words is one empty word.
        self.places = np.flatnonzero(self.word != pc.index(self.names, "").as_py())

    def counted(self, at: np.ndarray, words: int, until: int) -> pa.Table:
        """``phrase, now, until``: how often each phrase of so many words begins at one of these places, as language, tab and phrase."""
        keys = [f"w{k}" for k in range(words + 1)]
        got = pa.table([pa.array(self.lang[at]), *(pa.array(self.word[at + k]) for k in range(words))], keys)
        got = got.group_by(keys).aggregate([([], "count_all")]).combine_chunks()
        phrase = [self.names.take(got.column(key).combine_chunks()) for key in keys[1:]]
        phrase = pc.binary_join_element_wise(*phrase, " ") if words else ""
        lang = self.lang_names.take(got.column("w0").combine_chunks())
        ends = pa.array(np.full(len(got), until, np.int32))
        return pa.table([pc.binary_join_element_wise(lang, phrase, "\t"), got.column("count_all"), ends], ["phrase", "now", "until"])

    def within_reach(self, joined: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length from 2 words on the places of phrases whose two shorter ones have joined, and the later of their steps."""
        word_codes, lang_codes = _codes(self.names.to_pylist())[self.word], _codes(self.lang_names.to_pylist())[self.lang]
        code, at = word_codes, self.places
        for words in range(2, longest + 1):
            since = np.zeros(len(code) + 1, np.int64)
            since[at] = joined[_slots(code[at] + lang_codes[at], words - 1, len(joined))]
            at = at[(self.room[at] >= words) & (since[at] > 0)]
            at = at[since[at + 1] > 0]
            if not len(at):
                return
            yield words, at, np.maximum(since[at], since[at + 1])
            longer = np.zeros_like(code)
            longer[at] = code[at] * MIX + word_codes[at + words - 1]
            code = longer


def count_phrases(langs: pa.StringArray, texts: pa.StringArray, joined: np.ndarray, step: int, shards: int, longest: int) -> Iterator[pa.RecordBatch]:
    """``phrase, now, until`` of the phrases that take part in this step, the last one being step ``until``; a phrase of no words counts all words.

    ``joined`` holds for each slot the step from which its phrases let longer ones take part, or 0.
    """
    words = Words(langs, texts)
    if step < shards:
        yield from words.counted(words.places, 0, shards - 1).to_batches()
        yield from words.counted(words.places, 1, shards - 1).to_batches()
    for size, at, since in words.within_reach(joined, longest) if step else ():
        for start in range(max(step - shards, 0) + 1, step + 1):
            yield from words.counted(at[since == start], size, start + shards - 1).to_batches()


def promising_stretches(langs: pa.StringArray, texts: pa.StringArray, joined: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Languages and texts of all stretches of three words or more in which every pair of words has joined."""
    words = Words(langs, texts)
    at = next((at for size, at, _ in words.within_reach(joined, 3) if size == 3), words.places[:0])
    held, onward = np.zeros((2, len(words.word) + 1), bool)
    for k in range(3):
        held[at + k] = True
        onward[at + k] |= k < 2
    places = np.flatnonzero(held)
    ends = np.concatenate(([0], np.flatnonzero(~onward[places]) + 1))
    stretches = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.names.take(pa.array(words.word[places])))
    return words.lang_names.take(pa.array(words.lang[places[ends[:-1]]])), pc.binary_join(stretches, " ")


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let shuffle files go as soon as the table they lead to is written, so that many steps don't fill the disks."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``lang, phrase, words, count`` of all phrases of up to ``longest`` words that occur ``least`` times in their language.

    A further row for each language, with an empty phrase of no words, counts its words.
    """
    with freed_shuffles(docs.sparkSession):
        return _cyclic_scans(docs, least, longest, shards, slots)


def _cyclic_scans(docs: DataFrame, least: int, longest: int, shards: int, slots: int) -> DataFrame:
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")
    # Shards follow from the texts alone, so every scan can read the documents themselves and finds the same ones.
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("shard", F.pmod(F.xxhash64("lang", "text"), F.lit(shards)).cast("int"))

    in_shards = [f"in_{k}" for k in range(shards)]
    total = sum((F.coalesce(c, F.lit(0)) for c in in_shards), F.lit(0))
    words_in = F.when(F.col("phrase").endswith("\t"), 0).otherwise(F.regexp_count(F.substring_index("phrase", "\t", -1), F.lit(" ")) + 1)
    frequent = (total >= least) & ~F.col("phrase").endswith("\t")
    known = spark.createDataFrame([], ", ".join(["phrase string", *(f"{c} long" for c in in_shards), "until int", "joins boolean"]))
    joined, step, last = np.zeros(slots, np.uint16), 0, shards - 1
    while step <= last:
        table, now = spark.sparkContext.broadcast(joined), step

        def scan(batches):
            for batch in batches:
                for some in parts(batch, 4 << 20):
                    yield from count_phrases(some.column(0), some.column(1), table.value, now, shards, longest)

        def trim(batches):
            for batch in batches:
                for some in parts(batch, 4 << 20):
                    for shard in pc.unique(some.column(2)):
                        own = some.filter(pc.equal(some.column(2), shard))
                        langs, texts = promising_stretches(own.column(0), own.column(1), table.value)
                        yield pa.RecordBatch.from_arrays([langs, texts, pa.array([shard.as_py()] * len(langs), pa.int32())], ["lang", "text", "shard"])

        if step == 2 * shards:
            # All pairs of words are counted, so longer phrases are to be found only where pairs have joined.
            texts.mapInArrow(trim, texts.schema).write.partitionBy("shard").parquet(f"{folder}/stretches")
            texts = spark.read.schema(texts.schema).parquet(f"{folder}/stretches")
        new = texts.where(F.col("shard") == step % shards).select("lang", "text").mapInArrow(scan, "phrase string, now long, until int")
        merged = known.drop("joins").unionByName(new, allowMissingColumns=True).groupBy("phrase").agg(
            *(F.max(c).alias(c) for c in in_shards), F.sum("now").alias("now"), F.max("until").alias("until"))
        merged = merged.withColumn("joins", ~frequent)
        # What was counted here before is the same number again.
        merged = merged.withColumn(f"in_{step % shards}", F.greatest(f"in_{step % shards}", "now")).withColumn("joins", F.col("joins") & frequent)
        # Phrases that have been through their whole cycle without reaching the least count are settled.
        kept = frequent | F.col("phrase").endswith("\t") | (F.col("until") > step)
        merged.where(kept).drop("now").write.parquet(f"{folder}/step-{step}")
        table.unpersist()
        known = spark.read.parquet(f"{folder}/step-{step}")
        if step:
            remove_own_folder(spark, f"{folder}/step-{step - 1}")

        def to_slots(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(phrase_slots(batch.column(0).to_pylist(), slots))], ["slot"])

        # A row for each slot at most, however many phrases there are.
        new_slots = known.where(F.col("joins") & (words_in < longest)).select("phrase").mapInArrow(to_slots, "slot long").distinct().toArrow()
        if len(new_slots):
            joined[new_slots.column("slot").to_numpy()] = step + 1
            last = step + shards
        step += 1
    found = known.where(frequent | F.col("phrase").endswith("\t"))
    lang = F.expr("left(phrase, length(phrase) - length(substring_index(phrase, '\t', -1)) - 1)")
    return found.select(lang.alias("lang"), F.substring_index("phrase", "\t", -1).alias("phrase"), words_in.alias("words"), total.alias("count"))


def _scores(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, words, a, l, r, n, score`` of every phrase at the cut that scores lowest."""
    many = phrases.where("words > 1")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = many.select("lang", "phrase", "words", F.col("count").alias("a"), cut.alias("cut")).select(
        "*", F.expr("substring_index(phrase, ' ', cut)").alias("head"), F.expr("substring_index(phrase, ' ', cut - words)").alias("tail"))
    parts = phrases.where("words > 0")
    heads = parts.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    tails = parts.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    sizes = phrases.where("words = 0").select("lang", F.col("count").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))).alias("dealt"))
    cuts = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("dealt", F.pmod(F.hash("phrase"), F.lit(DEALT)))
    cuts = cuts.join(sizes, ["lang", "dealt"])
    wide = lambda name: f"cast({name} as decimal(19, 0))"
    score = F.expr(f"cast(1000 * {wide('a')} * {wide('n')} as decimal(38, 0)) div ({wide('l')} * {wide('r')})")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n"))
    return cuts.groupBy("lang", "phrase", "words", "a").agg(lowest.alias("at")).select("lang", "phrase", "words", "a", "at.l", "at.r", "at.n", "at.score")


def collocations(docs: DataFrame, top: int = 2000, least: int = 100, longest: int = 5, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language (``lang``, null as ``und``) whose words go together most: ``lang, rank, phrase, a, l, r, n, score``.

    Words are parted by spaces and tabs, phrases never reach over ``. , ; : ! ?`` or a line break, and A-Z count as a-z. ``a`` is how often a
    phrase of 2 to ``longest`` words occurs, overlaps included, ``l`` and ``r`` how often its two parts do, and ``n`` the number of words.
    ``score`` is 1000 a n / (l r), rounded down, at the cut where it is lowest (ties: the first). A phrase that occurs only inside one longer phrase
    gives way to it. Ranks go by score, then ``a``, then phrase. Null and empty texts hold no words; repeated rows
    count as often as they occur; a table without frequent phrases gives no rows; other columns are ignored.
    """
    phrases = frequent_phrases(docs, least, longest, shards)
    scored = _scores(phrases)
    # Where a much longer phrase takes a phrase's place, so does the one with one word more.
    shorter = F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")))
    longer = phrases.where("words > 2").select("lang", shorter.alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
