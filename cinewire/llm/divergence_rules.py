"""Quality rules that compare a document's make-up with that of its language.

For each document two histograms are taken: its characters by class, and its
frequent function words against all others.  Their references are fixed mean
histograms of clean texts in the same language, so that a verdict does not
depend on the other documents.  A document is rejected when the Jensen-Shannon
distance between its histogram and the reference is too large.  Short documents
vary too much to be judged, so each distance counts only from a minimum length
on.  Two plain rules come first: a document needs ``MIN_WORDS`` words, and runs
of words that repeat within it may cover at most ``MAX_REPEATED_PERCENT`` of them.

Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Character classes beside white space; all characters in none of them are one more class.
CHARACTER_CLASSES = {"capitals": r"\p{Lu}", "digits": r"\p{Nd}", "punctuation": r".,;:?'\"()\-",
                     "signs": r"!#*$%&|<>=+/\\@_~^{}\[\]"}
# The five most frequent function words of English, German, French and Spanish.
FREQUENT_WORDS = ("the", "of", "and", "to", "in", "der", "die", "und", "den", "la", "de", "le", "et", "les", "que",
                  "el", "en")
MIN_CHARS_JUDGED = 200
MIN_WORDS_JUDGED = 100
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.2

References = dict[str, tuple[list[float], list[float]]]
# By language, the shares of CHARACTER_CLASSES, white space and other characters, and those of FREQUENT_WORDS and other
# words, as ``language_references`` gives them for clean texts.
REFERENCES: References = {
    "de": ([0.0146, 0.0006, 0.0233, 0.0, 0.1537, 0.8077],
           [0.0003, 0.0001, 0.0001, 0.0, 0.0173, 0.0545, 0.0338, 0.0234, 0.0148, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0,
            0.0, 0.0035, 0.8522]),
    "en": ([0.0153, 0.0021, 0.0253, 0.0001, 0.1652, 0.792],
           [0.0572, 0.0332, 0.0244, 0.0186, 0.0126, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0,
            0.0028, 0.851]),
    "es": ([0.0154, 0.0045, 0.025, 0.0001, 0.1606, 0.7945],
           [0.0004, 0.0001, 0.0001, 0.0001, 0.0, 0.0001, 0.0, 0.0001, 0.0, 0.0318, 0.0549, 0.0001, 0.0, 0.0,
            0.0219, 0.0183, 0.0146, 0.8573]),
    "fr": ([0.0161, 0.0017, 0.0254, 0.0001, 0.165, 0.7918],
           [0.0004, 0.0002, 0.0001, 0.0001, 0.0001, 0.0, 0.0, 0.0, 0.0, 0.0337, 0.0559, 0.0235, 0.0184,
            0.0141, 0.0066, 0.0, 0.0105, 0.8363]),
}


def without(text: Column, characters: str) -> Column:
    """``text`` without the characters of a class, given as the inside of its brackets."""
    return F.regexp_replace(text, f"[{characters}]+", "")


def with_histograms(docs: DataFrame) -> DataFrame:
    """Add ``words``, ``marks``, ``word_chars`` and two histograms to ``docs``, whose ``text`` is not null.

    ``words`` are the runs of anything but ASCII white space, ``marks`` the
    characters of ``CHARACTER_CLASSES``.  The histograms ``classes`` and
    ``common`` are arrays of shares, null for a text without characters or words.

    Counts are columns of their own, not fields: Spark would repeat the work behind a field for each use of it.
    """
    all_marks = "".join(CHARACTER_CLASSES.values())
    frequent = rf"(?<!\S)({'|'.join(FREQUENT_WORDS)})(?=[.,;:!?]*(?:\s|\z))"
    docs = docs.withColumns({"words": F.array_remove(F.split("text", SPACES), ""),
                             "marks": without(F.col("text"), "^" + all_marks),
                             "frequent": F.regexp_extract_all("text", F.lit(frequent), F.lit(1)),
                             "n_chars": F.length("text")})
    docs = docs.withColumns({
        "word_chars": F.length(F.array_join("words", "")), "n_words": F.size("words"),
        **{name: F.length("marks") - F.length(without(F.col("marks"), inside))
           for name, inside in CHARACTER_CLASSES.items()},
        # One expression over all words: written out for each, it makes methods too long for the JVM to compile.
        "of_word": F.transform(F.array(*map(F.lit, FREQUENT_WORDS)), lambda word: F.size("frequent") - F.size(
            F.array_remove(F.col("frequent"), word)))})
    docs = docs.withColumn("of_class", F.array(*CHARACTER_CLASSES, F.col("n_chars") - F.col("word_chars")))
    return docs.withColumns({"classes": shares("of_class", "n_chars"), "common": shares("of_word", "n_words")})


def shares(counts: str, total: str) -> Column:
    """An array of counts and the rest of ``total`` as shares of it; null if ``total`` is 0."""
    rest = F.col(total) - F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return F.when(F.col(total) > 0, F.transform(F.concat(counts, F.array(rest)), lambda c: c / F.col(total)))


def with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_dup_lines`` and ``n_repeat_words`` to ``docs``, which has ``text`` and ``words``."""
    docs = docs.withColumn("lines", F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    docs = docs.withColumn("runs", F.when(F.size("words") > REPEAT_WINDOW, F.slice(
        F.transform("words", lambda word, i: F.xxhash64(
            word, *[F.get(F.col("words"), i + k) for k in range(1, REPEAT_WINDOW)])),
        F.lit(1), F.size("words") - (REPEAT_WINDOW - 1))))
    # Only texts with a repeated run need to know where it stands.
    docs = docs.withColumn("ordered", F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))))
    ordered = F.col("ordered")
    repeated = F.filter(ordered, lambda r, i: F.coalesce(F.get(ordered, i - 1)["run"] == r["run"], F.lit(False))
                        | F.coalesce(F.get(ordered, i + 1)["run"] == r["run"], F.lit(False)))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda r: r["at"])), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, at: F.struct((acc["n"] + at + REPEAT_WINDOW - F.greatest(acc["end"], at)).alias("n"),
                                 (at + REPEAT_WINDOW).alias("end")),
        lambda acc: acc["n"])
    return docs.withColumns({"n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
                             "n_repeat_words": F.coalesce(covered, F.lit(0))})


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two equally long arrays of shares."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def language_references(docs: DataFrame) -> References:
    """The mean histograms of each language's documents, each counting alike, in the form of ``REFERENCES``.

    For clean texts only, each of them once: what is in ``docs`` becomes the measure of other documents.
    """
    def means(histogram: str, size: int) -> Column:
        return F.array(*[F.avg(F.col(histogram)[i]) for i in range(size)]).alias(histogram)

    texts = docs.select("lang", "text").filter("lang is not null").filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    rows = with_histograms(texts).groupBy("lang").agg(
        means("classes", len(CHARACTER_CLASSES) + 2), means("common", len(FREQUENT_WORDS) + 1)).collect()
    return {r.lang: (r.classes, r.common) for r in rows}


def with_distances(docs: DataFrame, references: References) -> DataFrame:
    """Add ``character_distance`` and ``word_distance`` to ``docs``, which has ``lang`` and both histograms.

    Without a reference for its language, a text's white space counts as other characters, because not every script
    parts words by it, and its characters are compared with the mean of all references; its words are not compared.
    """
    n = len(CHARACTER_CLASSES)
    classes = F.col("classes")
    of_all = [sum(shares) / len(references) for shares in zip(*[of_classes for of_classes, _ in references.values()])]
    any_lang = [*of_all[:n], 0.0, of_all[n] + of_all[n + 1]]
    has_reference = F.coalesce(F.col("lang").isin(*references), F.lit(False))

    def reference(place: int) -> Column:
        return F.try_element_at(F.create_map(*[
            value for lang, shares in references.items() for value in (F.lit(lang), F.lit(shares[place]))]), F.col("lang"))

    compared = F.when(has_reference, classes).otherwise(
        F.concat(F.slice(classes, 1, n), F.array(F.lit(0.0), classes[n] + classes[n + 1])))
    return docs.withColumns({
        "character_distance": distance(compared, F.coalesce(reference(0), F.lit(any_lang))),
        "word_distance": distance(F.col("common"), reference(1))})


def judged(docs: DataFrame, references: References) -> DataFrame:
    """(row, quality): each row of ``docs`` as a struct, and the struct that ``with_verdict`` adds."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "lang", F.coalesce("text", F.lit("")).alias("text"))
    measured = with_distances(with_repeats(with_histograms(rows)), references).withColumn(
        "n_symbols", F.length("marks") - F.length(without(F.col("marks"), SYMBOLS)))
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (100 * F.col("n_repeat_words").cast("long") > MAX_REPEATED_PERCENT * n_words)
    unlike = ((F.col("n_chars") >= MIN_CHARS_JUDGED) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)
              | (n_words >= MIN_WORDS_JUDGED) & (F.col("word_distance") > MAX_WORD_DISTANCE))
    # The task's number changes nothing, but as it is not a function of the row, Spark leaves a filter on the
    # verdict above this projection instead of copying all the expressions into the filter.
    kept = ~failed & ~F.coalesce(unlike, F.lit(False)) & (F.spark_partition_id() >= 0)
    return measured.select("row", F.struct(
        *[F.col(c).cast("long").alias(c) for c in COUNTS], failed.alias("base_failed"), "character_distance",
        "word_distance", kept.alias("kept")).alias("quality"))


def with_verdict(docs: DataFrame, references: References = REFERENCES) -> DataFrame:
    """Add a struct ``_quality`` to every row of ``docs``, which has ``text`` and ``lang``, either of them null.

    Its fields are the ``COUNTS``, ``base_failed`` (too few words or too many
    repeated), ``character_distance`` and ``word_distance`` (null for a text
    without characters or words, the latter also for a language that is not in
    ``references``) and ``kept``.  A null text counts as an empty one.  All columns
    and repeated rows stay, but for an older ``_quality``, which is replaced.
    """
    return judged(docs, references).select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "_quality"],
                                           F.col("quality").alias("_quality"))


def drop_low_quality(docs: DataFrame, references: References = REFERENCES) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their own columns."""
    return judged(docs, references).filter("quality.kept").select("row.*")
