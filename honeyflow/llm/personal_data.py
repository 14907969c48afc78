"""Find personal data: by form, and by the words that usually stand around it.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. They also serve as seeds, as do long hexadecimal keys: the words
around a seed are patterns, and whatever has a digit or an at sign and stands in
the same pattern is an instance of it. A pattern is as good as its instances are
on average, and an instance as good as its best pattern. Instances of good
patterns become seeds themselves and teach new patterns, until a round finds
nothing new. Those that no form explains are reported as ``other``, such as
account numbers that follow "my account" or keys that follow "token =".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from honeyflow.llm.text import document_key, lower_ascii
from honeyflow.session import materialize
from honeyflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "other")  # also the order of spans with one start

# Each finds the same matches as the plain form beside it, but never tries a long run again from its middle.
FORMS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # a word with a digit or an at sign
    "other": r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+",
}
MARKS = {"email": "@", "ip": r"[0-9]", "card": r"[0-9]", "phone": r"\+", "other": r"[0-9@]"}  # no match without one

IDENTIFIER = "0"  # stands for another instance in a pattern; no other word there has a digit
KEY = r"^[0-9A-Fa-f]{32,}$"  # a secret by its form, once a pattern confirms it
AROUND = "\"'`.,;:!?"  # marks around an instance that are no part of it
MIN_SEEDS = 3  # different seeds behind a pattern
MIN_SCORE = 0.7


def _luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    worth = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    """What a match needs besides its form."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    low = F.forall(F.split(match, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(F.split(match, r"\."), lambda p: F.right(p, F.lit(3)).try_cast("int") <= 255)
    return (F.when(kind == "ip", low)
            .when(kind == "card", F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(10, 15)).otherwise(True))


def find_forms(documents: DataFrame) -> DataFrame:
    """Matches of all forms: ``doc_key``, ``kind``, ``start``, ``end`` (code points), ``match``, ``before`` and ``after``.

    For matches of the kind ``other``, ``before`` holds up to three words between
    the match and the one before it, and ``after`` the word that follows, unless
    that is a match too.
    """
    text = F.col("text")
    by_kind = []
    for kind in KINDS:
        marked = F.when(text.rlike(MARKS[kind]), text)
        parts = F.arrays_zip(F.split(marked, FORMS[kind], -1).alias("gap"), F.regexp_extract_all(marked, F.lit(FORMS[kind]), F.lit(0)).alias("match"))
        by_kind.append(F.struct(F.lit(kind).alias("kind"), parts.alias("parts")))
    each = documents.select(document_key().alias("doc_key"), F.explode(F.array(*by_kind)).alias("k")).where("k.parts is not null").distinct()
    words = F.when(F.col("kind") == "other", F.trim(F.regexp_replace("gap", r"\s+", " ")))
    found = (each.select("doc_key", "k.kind", F.posexplode("k.parts").alias("nr", "p"))
             .select("doc_key", "kind", "nr", F.col("p")["gap"].alias("gap"), F.col("p")["match"].alias("match"))
             .where("match is not null or kind = 'other'").withColumn("words", words)
             .select("doc_key", "kind", "nr", F.length("gap").cast("long").alias("skip"), F.substring_index("words", " ", -3).alias("before"),
                     F.substring_index("words", " ", 1).alias("first"), "match"))
    in_order = Window.partitionBy("doc_key", "kind").orderBy("nr")
    end = F.sum(F.col("skip") + F.length("match")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (found.withColumns({"end": end, "after": F.lead("first").over(in_order)}).where("match is not null")
            .withColumn("start", F.col("end") - F.length("match")).where(_valid(F.col("kind"), F.col("match")))
            .select("doc_key", "kind", "start", "end", "match", "before", "after"))


def _patterns(before: Column, after: Column) -> Column:
    """The contexts of an instance: two or three words before it, or one on either side.

    One word before is enough if it ends in a mark that announces a value.
    """
    words = F.filter(F.split(lower_ascii(before), " "), lambda w: w != "")
    n, last = F.size(words), F.try_element_at(words, F.lit(-1))
    several = [F.when(n >= k, F.concat(F.array_join(F.slice(words, -k, k), " "), F.lit(" _"))) for k in (2, 3)]
    return F.array_compact(F.array(*several, F.when(last.rlike("[:=#]$"), F.concat(last, F.lit(" _"))),
                                   F.when(after != "", F.concat(last, F.lit(" _ "), lower_ascii(after)))))


def discover(found: DataFrame) -> DataFrame:
    """Instances among ``found`` that no form explains, but that stand where personal data does.

    Words that directly follow each other are one instance, such as a number
    written in groups, unless a form explains only some of them.
    """
    named = F.col("kind") != "other"
    up = Window.partitionBy("doc_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("doc_key").orderBy(F.desc("start"), F.desc("end")).rowsBetween(Window.unboundedPreceding, 0)
    met = (F.max(F.when(named, F.col("end"))).over(up) > F.col("start")) | (F.min(F.when(named, F.col("start"))).over(down) < F.col("end"))
    words = found.withColumn("named", F.coalesce(met, F.lit(False))).where(~named)
    in_order = Window.partitionBy("doc_key").orderBy("start")
    follows = (F.col("before") == "") & (F.lag("named").over(in_order) == F.col("named"))
    parts = F.array_sort(F.collect_list(F.struct("start", "match")))
    joined = (words.withColumn("new", F.when(follows, 0).otherwise(1)).withColumn("nr", F.sum("new").over(in_order)).groupBy("doc_key", "nr")
              .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.array_join(F.transform(parts, lambda p: p["match"]), " ").alias("match"),
                   F.min_by("before", "start").alias("before"), F.max_by("after", "start").alias("after"), F.first("named").alias("named")))
    last, second_last = (F.lag("before", n).over(in_order) for n in (1, 2))
    before = F.concat_ws(" ", F.when(second_last.isNotNull(), IDENTIFIER), last, F.when(last.isNotNull(), IDENTIFIER), "before")
    after = F.when((F.col("after") == "") & F.lead("start").over(in_order).isNotNull(), IDENTIFIER).otherwise(F.col("after"))
    open_marks, close_marks = (F.length("match") - F.length(trim("match", F.lit(AROUND))) for trim in (F.ltrim, F.rtrim))
    marked = materialize(joined.withColumn("patterns", _patterns(before, after))
                         .select("doc_key", (F.col("start") + open_marks).alias("start"), (F.col("end") - close_marks).alias("end"),
                                 F.trim("match", F.lit(AROUND)).alias("match"), "patterns", "named"), "identifiers")

    seed = F.col("named") | F.col("match").rlike(KEY)
    links = materialize(marked.select("match", seed.alias("seed"), F.explode("patterns").alias("pattern"))
                        .groupBy("pattern", "match").agg(F.max("seed").alias("seed")), "pattern-instances")
    known = links.where("seed").select("match", F.lit(1.0).alias("score")).distinct()
    while True:
        good = (links.join(known, "match", "left").groupBy("pattern")
                .agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("worth"), F.count("score").alias("seeds"))
                .where((F.col("seeds") >= MIN_SEEDS) & (F.col("worth") >= MIN_SCORE)))
        good = materialize(good, "patterns")
        new = links.join(good, "pattern").join(known, "match", "left_anti").groupBy("match").agg(F.max("worth").alias("score"))
        new = materialize(new, "instances")
        if new.isEmpty():
            break
        known = materialize(known.unionByName(new), "known-instances")
    return (marked.where("not named").select("doc_key", "start", "end", F.explode("patterns").alias("pattern"))
            .join(good, "pattern", "left_semi").select("doc_key", F.lit("other").alias("kind"), "start", "end").distinct())


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` that has any: ``doc_key`` and ``spans`` of personal data.

    ``spans`` are structs of ``start``, ``nr`` (place of the kind in ``KINDS``),
    ``end`` and ``kind``, sorted; positions count code points and ``end`` is
    exclusive. Null and empty texts have none. ``doc_key`` is
    ``document_key()`` of the row, so equal rows share their spans.
    """
    found = materialize(find_forms(documents), "personal-data")
    spans = found.where("kind != 'other'").select("doc_key", "kind", "start", "end").unionByName(discover(found))
    nr = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    return spans.groupBy("doc_key").agg(F.sort_array(F.collect_set(F.struct("start", nr.alias("nr"), "end", "kind"))).alias("spans"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many addresses and numbers it has by form, and where all personal data stands."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,nr:bigint,end:bigint,kind:string>>"))
    joined = documents.select("doc_id", document_key().alias("doc_key")).join(find_personal_data(documents), "doc_key", "left").select("doc_id", spans.alias("spans"))
    by_form = F.filter("spans", lambda s: s["kind"] != "other")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return joined.select("doc_id", *[count(k) for k in KINDS[:4]], F.sha2(_written(by_form), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
