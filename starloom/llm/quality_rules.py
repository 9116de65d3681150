"""Quality rules: how far a document's character and word profile is from its language's.

Every document gets two histograms, over character classes and over the most common words of
its language.  The references are the same histograms summed over all documents of the
language.  A document is rejected when the Jensen-Shannon distance of either histogram from
its reference exceeds a threshold; histograms with too few counts to judge are passed over.

A document whose language is not given is compared with every language, each by its own word
list, and judged by the nearest.  It counts towards the reference of the language whose words
it holds most, so a table without any languages is judged as well.

All measures are computed inside one row with built-in functions, once per document.  The
small table of measures is checkpointed, and references and verdicts come from it alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Character classes; what none of them covers (mostly lower-case letters) is the last class.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{Nd}", r"[.,;:'\"?()-]", r"[^\p{L}\p{M}\p{N}\s.,;:'\"?()-]")

# The most common function words of each language; other languages share the last list.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "a", "in", "that", "is", "was", "for", "it", "with"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "est"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "ist"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"),
    "": ("the", "of", "and", "de", "la", "le", "que", "en", "der", "die", "und", "el"),
}
WORDS_KEPT = len(COMMON_WORDS[""])

MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.6
LEAST_CHARACTERS = 200
LEAST_COMMON_WORDS = 30


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in ``words``."""
    def measure(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(w) - 2), lambda i: F.struct(
            F.xxhash64(F.element_at(w, i), F.element_at(w, i + 1), F.element_at(w, i + 2)).alias("h"),
            i.alias("i")))
        return _once(windows, count)

    def count(windows: Column) -> Column:
        different = F.size(F.array_distinct(F.transform(windows, lambda x: x["h"])))
        return F.when(different == F.size(windows), 0).otherwise(_once(F.sort_array(windows), covered))

    def covered(ordered: Column) -> Column:
        n = F.size(ordered)
        # A neighbour beyond either end is null and never equal.
        starts = F.filter(F.sequence(F.lit(1), n), lambda k: F.coalesce(
            F.element_at(ordered, k)["h"] == F.get(ordered, k)["h"], F.lit(False)) | F.coalesce(
            F.element_at(ordered, k)["h"] == F.get(ordered, k - 2)["h"], F.lit(False)))
        places = F.sort_array(F.transform(starts, lambda k: F.element_at(ordered, k)["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda acc, i: F.struct(
            (acc["n"] + i + 3 - F.greatest(i, acc["end"])).alias("n"), (i + 3).alias("end")),
            lambda acc: acc["n"])

    return F.when(F.size(words) < 4, 0).otherwise(_once(words, measure)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _class_counts(text: Column) -> Column:
    counts = [F.regexp_count(text, F.lit(c)).cast("double") for c in CHARACTER_CLASSES]
    return _once(F.array(*counts), lambda c: F.concat(c, F.array(
        F.length(text) - F.aggregate(c, F.lit(0.0), lambda a, b: a + b))))


def _list_number(lang: Column) -> Column:
    """Place of the language's word list in ``COMMON_WORDS``, from 1."""
    place = F.array_position(F.array(*map(F.lit, COMMON_WORDS)), lang)
    return F.when(place > 0, place).otherwise(len(COMMON_WORDS)).cast("int")


def _common_counts(words: Column, lang: Column) -> Column:
    """Counts by the language's word list, or by every list in turn if the language is null."""
    lists = F.array(*[F.array(*map(F.lit, v)) for v in COMMON_WORDS.values()])
    used = F.when(lang.isNull(), lists).otherwise(F.array(F.element_at(lists, _list_number(lang))))
    return _once(F.transform(words, F.lower), lambda lowered: F.transform(used, lambda listed: _once(
        F.filter(lowered, lambda w: F.array_contains(listed, w)),
        lambda found: F.transform(listed, lambda v: F.size(F.filter(found, lambda w: w == v)).cast("double")))))


def document_measures(docs: DataFrame) -> DataFrame:
    """Counts for every row of ``docs`` (``doc_id``, ``text``, ``lang``); null texts are empty."""
    rows = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    text, lang = F.col("text"), F.when(F.trim("lang") != "", F.col("lang"))

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
            _common_counts(words, lang).alias("common"))

    return rows.select(
        "doc_id", lang.alias("lang"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"), _class_counts(text).alias("classes"),
        _once(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), measures).alias("m"),
    ).select("doc_id", "lang", "m.*", "n_symbols", "n_dup_lines", "classes")


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two count arrays; null if either is empty."""
    def total(a: Column) -> Column:
        return F.aggregate(a, F.lit(0.0), lambda x, y: x + y)

    def term(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    def distance(sums: Column) -> Column:
        terms = F.zip_with(p, q, lambda a, b: term(a / sums[0], b / sums[1]) + term(b / sums[1], a / sums[0]))
        return F.when((sums[0] > 0) & (sums[1] > 0), F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0))))

    return _once(F.array(total(p), total(q)), distance)


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)


def _references(measured: DataFrame) -> DataFrame:
    """Summed histograms of every language, with the number of its word list."""
    own_lists = [k for k in COMMON_WORDS if k]
    totals = F.transform(F.slice("common", 1, len(own_lists)), _total)
    most = F.array_position(totals, F.array_max(totals)).cast("int")
    likely = F.when(F.array_max(totals) > 0, F.element_at(F.array(*map(F.lit, own_lists)), most))
    counted = measured.select(
        F.coalesce("lang", likely).alias("lang"), "classes",
        F.element_at("common", F.when(F.col("lang").isNull(), most).otherwise(1)).alias("common"))
    sums = [F.sum(F.get("classes", F.lit(i))) for i in range(len(CHARACTER_CLASSES) + 1)]
    words = [F.sum(F.get("common", F.lit(i))) for i in range(WORDS_KEPT)]
    return counted.where("lang is not null").groupBy("lang").agg(F.struct(
        _list_number(F.col("lang")).alias("list"), F.array(*sums).alias("classes"),
        F.array(*words).alias("common")).alias("reference"))


def quality_verdicts(docs: DataFrame, max_class_distance: float = MAX_CLASS_DISTANCE,
                     max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """Measures, distances and verdict for every row of ``docs``.

    ``base_failed`` marks texts under 50 words, or with over half their words in repeated
    three-word windows.  ``kept`` is false for those and for texts whose profile is too far
    from their language's, or from every language's if theirs is not given.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = document_measures(docs).checkpoint()
    references = _references(measured)
    every = references.agg(F.collect_list("reference").alias("every"))
    judged = measured.join(references, "lang", "left").crossJoin(F.broadcast(every))
    unknown = F.col("lang").isNull()
    enough = _total(F.col("classes")) >= LEAST_CHARACTERS

    def distances(reference: Column) -> Column:
        common = F.element_at("common", F.when(unknown, reference["list"]).otherwise(1))
        word = F.when(_total(common) >= LEAST_COMMON_WORDS, jensen_shannon(common, reference["common"]))
        return _once(word, lambda d: F.struct(
            d.isNull().alias("unjudged"), d.alias("word"),
            F.when(enough, jensen_shannon(F.col("classes"), reference["classes"])).alias("class")))

    # The smallest is the nearest by words, then by characters.
    nearest = F.array_min(F.transform(F.when(unknown, F.col("every")).otherwise(F.array("reference")), distances))
    judged = (judged.withColumn("nearest", nearest)
              .withColumn("class_distance", F.col("nearest.class")).withColumn("word_distance", F.col("nearest.word")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = (F.coalesce(F.col("class_distance") > max_class_distance, F.lit(False))
           | F.coalesce(F.col("word_distance") > max_word_distance, F.lit(False)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~far).alias("kept"),
                         "class_distance", "word_distance")
