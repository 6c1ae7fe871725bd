"""Spans of personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is certain. Loose patterns propose more: phone numbers without a plus sign, card numbers
with other separators, addresses written around an "at" or "dot". Card numbers have a check digit, which decides for them
whatever their separators. A gradient-boosted forest judges the other proposals by their format and the words around them.

The forest learns from the corpus itself. Certain phone numbers and addresses, rewritten the loose way where they stand,
show what to accept. Numbers of the same shape that read as dates or have no word about phones before them, and prose such
as "sold at 5.30" rewritten like an address, show what to refuse. Thresholds, one a kind, are set on examples kept aside so
that few of the latter would pass.

Everything runs as DataFrame operations. Positions come from cutting a text at the matches of a pattern: the lengths of
the pieces and the matches add up to where each match ends, in code points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.session import run_folder

KINDS = ("email", "ip", "card", "phone")

# A match starts where the last one ended or where a run of its first characters starts, and possessive quantifiers never
# step back. Both keep the time for long runs in proportion to their length and leave the leftmost matches as they are.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Proposals beyond the strict patterns.
LOOSE = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:\x20?[\[(]\x20?at\x20?[\])]\x20?)[A-Za-z0-9-]{1,63}+(?:(?:\.|\x20?[\[(]\x20?dot\x20?[\])]\x20?)[A-Za-z0-9-]{1,63}+){1,8}+",
    "card": r"(?<![0-9.])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9+.)-])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])[0-9]{2,4}[\x20.-][0-9]{2,4}(?:[\x20.-][0-9]{2,4}){0,2}+(?![0-9.-])",
}
PROSE = r"(?i)(?<![A-Za-z0-9._%+@-])[a-z]{1,20}+ at [a-z0-9-]{1,20}+\.[a-z0-9-]{1,20}+"  # prose that has the shape of an address
JUDGED = ("email", "phone")  # kinds whose loose matches have no check digit
AROUND = 24  # characters before and after a span that the forest sees
CUES = {"email": r"(?i)mail|contact|write|reach", "phone": r"(?i)phone|tel|call|mobile|fax|dial|ring"}
YEAR = r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"
FEATURES = [
    "length", "digits", "groups", "letters", "brackets", "dots", "dashes", "spaces", "year", "ends_in_letters", "number_before", "number_after", "cue", "ends_sentence", "is_phone"]


def digits_of(text: F.Column) -> F.Column:
    return F.regexp_replace(text, "[^0-9]", "")


def is_valid(kind: str, match: F.Column) -> F.Column:
    """Whether a match of the kind's strict pattern passes its strict check."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits_of(match)).between(13, 19) & F.call_function("luhn_check", digits_of(match))
    if kind == "phone":
        return F.length(digits_of(match)).between(9, 15)
    return F.lit(True)


def running(values: F.Column, combine) -> F.Column:
    """Each element combined with all before it, such as running sums; the steps number the logarithm of the length."""
    steps = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(steps, values, lambda done, k: F.transform(
        done, lambda x, i: F.coalesce(combine(x, F.get(done, i - F.call_function("shiftleft", F.lit(1), k))), x)))


def named(value: F.Column, use) -> F.Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def spans_of(text: F.Column, pattern: str) -> F.Column:
    """Array of ``match, start, end, before, after`` for the leftmost non-overlapping matches.

    Places are code points with exclusive ends. ``before`` and ``after`` are the nearest ``AROUND`` characters, no further
    than to the end of the next match on either side. Time grows with the length of the text, however many matches it has.
    """
    def placed(pieces: F.Column) -> F.Column:
        lengths = F.transform(pieces, lambda p: F.char_length(p["gap"]) + F.coalesce(F.char_length(p["match"]), F.lit(0)))
        ends = named(lengths, lambda each: running(each, lambda x, y: x + y))
        spans = F.transform(F.arrays_zip(pieces.alias("piece"), ends.alias("end")), lambda z, i: F.struct(
            z["piece"]["match"].alias("match"), (z["end"] - F.char_length(z["piece"]["match"])).alias("start"), z["end"].alias("end"),
            F.right(F.concat(F.coalesce(F.get(pieces, i - 1)["match"], F.lit("")), z["piece"]["gap"]), F.lit(AROUND)).alias("before"),
            F.left(F.concat(F.get(pieces, i + 1)["gap"], F.coalesce(F.get(pieces, i + 1)["match"], F.lit(""))), F.lit(AROUND)).alias("after")))
        return F.filter(spans, lambda s: s["match"].isNotNull())  # the last piece has no match behind it

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = named(F.arrays_zip(matches.alias("match"), F.split(text, pattern, -1).alias("gap")), placed)
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast("array<struct<match:string,start:int,end:int,before:string,after:string>>"))


def proposals(text: F.Column) -> F.Column:
    """Array of all proposed spans with their kind, whether they are certain, and the text around them.

    Spans of the kind ``prose`` are no proposals but examples of what only looks like an address.
    """
    def seen(kind: str, pattern: str, strict: bool) -> F.Column:
        return F.transform(spans_of(text, pattern), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"),
            F.lit(strict).alias("strict"), (is_valid(kind, s["match"]) if strict or kind == "card" else F.lit(False)).alias("valid"),
            s["before"].alias("before"), s["after"].alias("after")))

    strict = [seen(kind, pattern, True) for kind, pattern in zip(KINDS, (EMAIL, IP, CARD, PHONE))]
    return F.concat(*strict, *[seen(kind, pattern, False) for kind, pattern in LOOSE.items()], seen("prose", PROSE, False))


def has_cue() -> F.Column:
    """Whether the words before a span speak of its kind."""
    return F.coalesce(*[F.when(F.col("kind") == kind, F.regexp_like("before", F.lit(words))) for kind, words in CUES.items()], F.lit(False))


def with_features(spans: DataFrame) -> DataFrame:
    """Adds the forest's inputs to rows with ``kind, match, before, after``."""
    match, number = F.col("match"), lambda column: column.cast("double")
    count = lambda pattern: number(F.regexp_count(match, F.lit(pattern)))
    values = {
        "length": number(F.char_length(match)), "digits": count("[0-9]"), "groups": count("[0-9]+"), "letters": count("[A-Za-z]"), "brackets": count(r"[()\[\]]"),
        "dots": count(r"\."), "dashes": count("-"), "spaces": count(" "), "year": number(F.regexp_like(match, F.lit(YEAR))),
        "ends_in_letters": number(F.regexp_like(match, F.lit("[A-Za-z]{2,}$"))), "number_before": number(F.regexp_like("before", F.lit(r"[0-9][^A-Za-z0-9]{0,3}$"))),
        "number_after": number(F.regexp_like("after", F.lit("^[^A-Za-z0-9]{0,3}[0-9]"))), "cue": number(has_cue()),
        "ends_sentence": number(F.regexp_like("before", F.lit(r"[.!?]\s*$"))), "is_phone": number(F.col("kind") == "phone")}
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spans.withColumns(values)).drop(*FEATURES)


def examples_of(spans: DataFrame) -> DataFrame:
    """``kind, match, before, after, label, aside``: all spans that show what to accept and what to refuse.

    One in four, chosen by a hash, is kept aside to set the thresholds.
    """
    order = F.xxhash64("row", "kind", "start")
    form = F.pmod(F.shiftright(order, 8), F.lit(3))
    around = F.when(form == 0, " [at] ").when(form == 1, " (at) ").otherwise("(at)")
    local = F.regexp_replace("match", r"^\+[0-9]{1,3}[\x20.-]?(?=[(0-9])", "")
    certain, loose = F.col("strict") & F.col("valid"), ~F.col("strict")
    chosen = [
        ("phone", 1.0, certain & (F.col("kind") == "phone") & F.regexp_like(local, F.lit(f"^{LOOSE['phone']}$")), local),
        ("phone", 0.0, loose & (F.col("kind") == "phone") & (~has_cue() | F.regexp_like("match", F.lit(YEAR))), F.col("match")),
        ("email", 1.0, certain & (F.col("kind") == "email"), F.replace("match", F.lit("@"), around)),
        ("email", 0.0, F.col("kind") == "prose", F.replace("match", F.lit(" at "), around))]
    parts = [
        spans.where(which).select(F.lit(kind).alias("kind"), match.alias("match"), "before", "after", F.lit(label).alias("label"), (F.pmod(order, F.lit(4)) == 0).alias("aside"))
        for kind, label, which, match in chosen]
    return reduce(DataFrame.unionByName, parts)


def judge(spans: DataFrame, max_false: float = 0.02) -> DataFrame:
    """Adds ``accepted`` to the proposals: all valid ones, and the loose ones without a check digit that the forest accepts.

    The forest learns from all examples of each kind and label, which weigh the same together; those that look the same to it
    are one row with their number. The threshold of a kind is the lowest score at which no more than ``max_false`` of its
    wrong examples kept aside would pass, and 0.5 at least. A kind without right and wrong examples, some of them aside, gets
    only its valid spans.
    """
    examples = with_features(examples_of(spans)).groupBy("kind", "features", "label", "aside").agg(F.count(F.lit(1)).alias("times")).cache()
    sizes = {(r["kind"], r["label"], r["aside"]): r["n"] for r in examples.groupBy("kind", "label", "aside").agg(F.sum("times").alias("n")).collect()}
    kinds = [kind for kind in JUDGED if all((kind, label, aside) in sizes for label in (0.0, 1.0) for aside in (False, True))]
    spans = spans.where("kind <> 'prose'")
    if not kinds:
        examples.unpersist()
        return spans.withColumn("accepted", F.col("valid"))
    weight = F.coalesce(*[
        F.when((F.col("kind") == kind) & (F.col("label") == label), 1000 / sizes[kind, label, False]) for kind in kinds for label in (0.0, 1.0)])
    learnt = examples.where(~F.col("aside") & F.col("kind").isin(kinds)).withColumn("weight", F.col("times") * weight)
    forest = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=5, weightCol="weight").fit(learnt)
    chance = vector_to_array("probability")[1]
    wrong = forest.transform(examples.where("aside and label = 0")).groupBy("kind").agg(F.percentile(chance, F.lit(1 - max_false), F.col("times")).alias("least")).collect()
    examples.unpersist()
    least = {r["kind"]: max(0.5, r["least"]) for r in wrong}
    passes = F.coalesce(*[F.when(F.col("kind") == kind, chance > least[kind]) for kind in kinds], F.lit(False))
    open_ones = ~F.col("strict") & F.col("kind").isin(kinds)
    scored = forest.transform(with_features(spans.where(open_ones))).withColumn("accepted", passes)
    return spans.where(~open_ones).withColumn("accepted", F.col("valid")).unionByName(scored.select(*spans.columns, "accepted"))


def listed(spans: F.Column) -> F.Column:
    """``kind:start:end`` of each span, comma-joined, by kind as listed in KINDS and then by place."""
    kinds = F.array(*map(F.lit, KINDS))
    order = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("nth"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_spans(docs: DataFrame, **options) -> DataFrame:
    """Personal data in every text: ``doc_id, certain, spans``, both arrays of ``kind, start, end``.

    ``certain`` are the valid matches of the strict patterns; ``spans`` adds valid card numbers with other separators and what the forest accepts, but nothing that overlaps
    a certain span of any kind. Positions are code points with exclusive ends. Null and empty texts hold nothing; rows that repeat a
    doc_id each get a row; other columns are ignored; an empty table gives an empty result.
    """
    spark, run = docs.sparkSession, run_folder(docs.sparkSession, "private_spans")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", proposals(text).alias("proposed")).write.parquet(f"{run}/proposals")
    rows = spark.read.parquet(f"{run}/proposals")
    judged = judge(rows.select("row", F.inline("proposed")), **options).where("accepted")
    # In this order a span comes after all certain ones that begin before its end; it is apart if they end before it begins.
    place = Window.partitionBy("row").orderBy(F.when(F.col("strict"), F.col("start")).otherwise(F.col("end")), "strict").rowsBetween(Window.unboundedPreceding, 0)
    reach = F.max(F.when(F.col("strict"), F.col("end"))).over(place)
    apart = judged.select("row", "strict", F.struct("kind", "start", "end").alias("span"), (F.coalesce(reach, F.lit(0)) <= F.col("start")).alias("apart")).where("strict or apart")
    found = apart.groupBy("row").agg(F.collect_list(F.when(F.col("strict"), F.col("span"))).alias("certain"), F.collect_list("span").alias("spans"))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return rows.select("row", "doc_id").join(found, "row", "left").select("doc_id", F.coalesce("certain", empty).alias("certain"), F.coalesce("spans", empty).alias("spans"))


def redacted(text: F.Column, spans: F.Column, block: int = 1024) -> F.Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one, named after the first.

    Null stays null. The text is cut into blocks of characters first, so that reaching a span doesn't mean walking there.
    """
    def filled(blocks: F.Column) -> F.Column:
        def piece(start: F.Column, end: F.Column) -> F.Column:
            first = F.floor(start / block).cast("int")
            some = F.array_join(F.slice(blocks, first + 1, F.floor(end / block).cast("int") - first + 1), "")
            return F.substring(some, start - first * block + 1, end - start)

        def joined(ordered: F.Column) -> F.Column:
            reach = named(F.transform(ordered, lambda s: s["end"]), lambda ends: running(ends, F.greatest))
            zipped = F.arrays_zip(ordered.alias("span"), F.concat(F.array(F.lit(0)), reach).alias("from"))
            return F.array_join(F.transform(zipped, lambda z: F.when(z["span"].isNull(), piece(z["from"], F.size(blocks) * block)).when(
                z["span"]["start"] < z["from"], "").otherwise(F.concat(piece(z["from"], z["span"]["start"]), F.lit("<"), z["span"]["kind"], F.lit(">")))), "")

        return named(F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))), joined)

    return F.when(text.isNotNull(), named(F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % block), F.lit(0)), filled))
