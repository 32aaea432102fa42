"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders, whatever the number
of words in a name. Runs of template words are hashed and joined with those of the benchmark. Where
most of a question's runs appear in a document at about the same distance, the values behind the
placeholders of these runs are compared: a question asked again with other values replaces each
value by the same one everywhere, while a chance likeness does not. Two values may well be replaced
by the same one.

Names are told by their capitals. So that a copy in other letters isn't missed, runs of the plain
lower-case words are searched for too, and a document that holds nearly all of a question's is a
copy. A question shorter than a run is searched for as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table, stored

# Words in a run; a power of two, since runs are hashed by doubling.
RUN_WORDS = 8
# Shorter questions are searched for as they stand, but for those of so few words that any text may hold them.
LEAST_WORDS = 4
# A document holds a question from this share of the question's runs, or of its runs of plain words.
COVERAGE = 0.5
PLAIN_COVERAGE = 0.8
# Runs count together up to this difference in distance, so that a word more or less on the way doesn't part them.
SLACK = 2

# Control characters mark a word as the value of a placeholder.
NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
# Joins the words of one name.
JOINT = "\x04"
UNITS = ("mm|cm|m|km|inch|inches|foot|feet|yards?|miles?|mg|g|kg|tons?|pounds?|ounces?|ml|l|lit(?:er|re)s?|gallons?|"
         "seconds?|minutes?|hours?|days?|weeks?|months?|years?|cents?|dollars?|euros?|percent|degrees?")


def marked(text: Column) -> Column:
    """Lower-case words separated by single spaces, placeholder values marked by type.

    A name is one or more capitalised words within a sentence, a unit a word of measure after a number.
    """
    text = F.concat(F.lit(" "), F.coalesce(text, F.lit("")))
    # Each pattern begins with a literal or one class, so that most characters are passed over quickly.
    text = F.regexp_replace(text, r" (?=\p{Lu}\p{Ll})(?<=[\p{Ll}\p{Nd},] )", f" {NAME}")
    text = F.regexp_replace(text, r"[^\p{L}\p{M}\p{Nd}\x01.,]+", " ")
    # Points and commas stay inside words and numbers.
    text = F.regexp_replace(text, r" ?[.,]+(?![^ ])", "")
    text = F.regexp_replace(text, rf" (?={NAME})(?<={NAME}[^ ]{{1,40}} )", JOINT)
    text = F.regexp_replace(F.lower(text), r" (?=\p{Nd})", f" {NUMBER}")
    return F.trim(F.regexp_replace(text, rf" (?=(?:{UNITS})(?: |$))(?<=\p{{Nd}} )", f" {UNIT}"))


def _plain(text: Column) -> Column:
    """The words of a marked text without marks."""
    return F.translate(text, f"{JOINT}{NAME}{NUMBER}{UNIT}", " ")


def _runs(rows: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """``rows`` with ``marked`` replaced by one row per run of words: at (its position) and run (its hash).

    ``lengths`` says which: 0 for template runs, RUN_WORDS for runs of plain words, or fewer words.
    Positions tell distances within template runs if these come first. Hashes of one length don't
    occur for another, so that runs can be joined on this one number.
    """
    others = [c for c in rows.columns if c != "marked"]
    template = F.regexp_replace("marked", r"(?<=[\x01-\x03])[^ ]+", "")
    rows = rows.select(*others, F.transform(F.split(template, " "), lambda word: F.xxhash64(word)).alias("template"),
                       F.transform(F.split(_plain(F.col("marked")), " "), lambda word: F.xxhash64(word, F.lit(1))).alias("plain"))

    def whole(runs: Column, length: int) -> Column:
        """Without the last words, which begin no whole run."""
        return F.slice(runs, 1, F.greatest(F.size(runs) - (length - 1), F.lit(0)))

    def short_runs(length: int) -> Column:
        return whole(F.transform("plain", lambda _, i: F.xxhash64(F.slice("plain", i + 1, F.lit(length)))), length)

    rows, step = rows.withColumns({f"short{n}": short_runs(n) for n in lengths if 0 < n < RUN_WORDS}), 1
    while step < RUN_WORDS:
        rows = rows.withColumns({name: F.zip_with(name, F.slice(name, step + 1, F.size(name)), lambda a, b: F.xxhash64(a, b))
                                 for name in ("template", "plain")})
        step *= 2
    full = {0: "template", RUN_WORDS: "plain"}
    found = [whole(F.col(full[n]), RUN_WORDS) if n in full else F.col(f"short{n}") for n in lengths]
    return rows.select(*others, F.posexplode(F.concat(*found)).alias("at", "run"))


def _values(rows: DataFrame) -> DataFrame:
    """``rows`` with ``marked`` replaced by one row per placeholder: place and value."""
    words = rows.select(*[c for c in rows.columns if c != "marked"],
                        F.posexplode(F.split("marked", " ")).alias("place", "value"))
    return words.filter(F.col("value").rlike(r"^[\x01-\x03]"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents by id and text hash, so that rows sharing an id are judged each for itself."""
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark question, in its own words or with other values.

    Returns doc_id, key, item_id, runs (found), coverage (their share of the question's), values
    (placeholders compared) and exact (no value differs). Questions without an id or with fewer than
    ``LEAST_WORDS`` words aren't searched for; null and empty documents hold none.
    """
    questions = benchmark.filter("item_id is not null").select("item_id", marked(F.col("text")).alias("marked")).distinct()
    words = F.size(F.split(_plain(F.col("marked")), " "))
    questions = questions.filter(words >= LEAST_WORDS)
    # At most one entry for each number of words below that of a run.
    lengths = sorted(r[0] for r in questions.select(words).filter(words < RUN_WORDS).distinct().collect())
    kinds = [0, RUN_WORDS, *lengths]
    runs = reduce(DataFrame.unionByName, [
        _runs(questions.filter(words == n) if n in lengths else questions, [n]).withColumn("length", F.lit(n)) for n in kinds])
    runs = runs.groupBy("item_id", "length", "run").agg(F.min("at").alias("item_at"))
    sizes = runs.groupBy("item_id", "length").agg(F.count("*").alias("of"))
    # Read back from files, the list of runs has a known size, and Spark can tell whether to broadcast it.
    runs = stored(runs.join(sizes, ["item_id", "length"]), "benchmark-runs")
    found = _runs(_keyed(docs).select("doc_id", "key", marked(F.col("text")).alias("marked")), kinds).join(runs, "run")
    found = stored(found.select("doc_id", "key", "item_id", "length", "of", "item_at", (F.col("at") - F.col("item_at")).alias("shift"))
                   .distinct(), "benchmark-found")
    copies = found.filter("length > 0").groupBy("doc_id", "key", "item_id", "length", "of").agg(
        F.count_distinct("item_at").alias("runs")).filter(F.col("runs") >= PLAIN_COVERAGE * F.col("of"))

    # Each run counts for the distances around its own; the distance with most runs is taken.
    around = F.explode(F.sequence(F.col("shift") - SLACK, F.col("shift") + SLACK)).alias("about")
    place = F.struct(F.abs(F.col("shift") - F.col("about")).alias("off"), "item_at", "shift")
    aligned = found.filter("length = 0").select("*", around).groupBy("doc_id", "key", "item_id", "of", "about").agg(
        F.array_sort(F.collect_set(place)).alias("starts"), F.count_distinct("item_at").alias("runs"),
        F.count_if(F.col("shift") == F.col("about")).alias("straight")).filter(F.col("runs") >= COVERAGE * F.col("of"))
    best = Window.partitionBy("doc_id", "key", "item_id").orderBy(F.desc("runs"), F.desc("straight"), "about")
    likely = stored(aligned.withColumn("order", F.row_number().over(best)).filter("order = 1").drop("order"),
                    "benchmark-likely")

    keys = likely.select("key").distinct()
    theirs = _values(_keyed(docs).join(keys, "key", "left_semi").select("key", marked(F.col("text")).alias("marked")))
    ours = _values(questions).withColumnRenamed("value", "asked")
    # What stands outside the runs found is other text, whose values say nothing about the question.
    around = F.filter("starts", lambda s: F.col("place").between(s["item_at"], s["item_at"] + (RUN_WORDS - 1)))
    pairs = (likely.join(ours, "item_id").withColumn("within", F.get(around, F.lit(0))).filter("within is not null")
             .withColumn("place", F.col("place") + F.col("within.shift"))
             .join(theirs.distinct(), ["key", "place"])
             # Only placeholders of one type stand for each other.
             .filter(F.substring("value", 1, 1) == F.substring("asked", 1, 1)))
    compared = pairs.groupBy("key", "item_id").agg(
        F.count_distinct("place").alias("values"), F.count_distinct("asked", "value").alias("pairs"),
        F.count_distinct("asked").alias("asked"),
        F.bool_and(F.col("asked") == F.col("value")).alias("exact"))
    asked_again = likely.join(compared, ["key", "item_id"], "left").filter("pairs is null or pairs = asked").select(
        "doc_id", "key", "item_id", "runs", "of", F.coalesce("values", F.lit(0)).alias("values"),
        F.coalesce("exact", F.lit(True)).alias("exact"))
    copies = copies.select("doc_id", "key", "item_id", "runs", "of", F.lit(0).cast("long").alias("values"),
                           (F.col("runs") == F.col("of")).alias("exact"))
    return asked_again.unionByName(copies).groupBy("doc_id", "key", "item_id").agg(
        F.max("runs").alias("runs"), F.max(F.col("runs") / F.col("of")).alias("coverage"), F.max("values").alias("values"),
        F.bool_or("exact").alias("exact"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark question."""
    found = leaks(docs, benchmark).select("key").distinct()
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["key"], "left_anti")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions in the documents of a folder."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("key")
