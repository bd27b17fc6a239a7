"""Rule-based text filter: basic counts, then divergence from the text's language.

A text that passes the basic rules is compared with its language: how its characters
spread over classes, and how often it uses the language's commonest words. Both are
histograms, compared by Jensen-Shannon distance (0: equal, 1: nothing in common) with
those of all texts of that language that pass the basic rules. Short texts are judged
by the basic rules alone, since their histograms say little.

Everything runs in built-in expressions. Texts are read once: the counts of a text,
not the text, are what the comparison passes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Texts with fewer words are not compared with their language.
MIN_COMPARED_WORDS = 100
# A language with fewer texts has no reference; its texts are judged by the basic rules alone.
MIN_REFERENCE_TEXTS = 20
MAX_CHARACTER_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.3

# Twelve of the commonest words of each language; other languages share one reference.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "was", "on"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
_OTHER = "other"
_ALL_COMMON = sorted({word for words in COMMON_WORDS.values() for word in words})
_CLASSES = ("n_upper", "n_digits", "n_marks", "n_spaces", "n_letters")
_WORD_COUNTS = tuple(f"common_{i}" for i in range(12)) + ("uncommon",)

_SPACE = r"[\x20\x09-\x0D]"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _once(df: DataFrame, *kept: str, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator, so that later steps read them instead of
    computing them again for each use."""
    made = F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
    return df.select(*kept, made)


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    return _let(lines, lambda some: (F.size(some) - F.size(F.array_distinct(some))).cast("long"))


def _position_bits(size: Column) -> Column:
    """Ones in as many low bits as a position in ``size`` words needs."""
    return F.pow(F.lit(2.0), F.ceil(F.log2(size + F.lit(2)))).cast("long") - F.lit(1)


def _windows(words: Column) -> Column:
    """A number for each run of three words: its hash above, its position in the low bits."""
    size = F.size(words)
    return F.when(size < 3, F.array().cast("array<bigint>")).otherwise(_let(_position_bits(size), lambda mask: F.transform(
        F.slice(words, 1, F.greatest(size - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
        .bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")))))


def _repeat_positions(windows: Column, size: Column) -> Column:
    """Positions, ascending, of runs whose hash has an equal neighbour in ``windows`` (sorted)."""
    def position(limit):
        def at(x, i):
            def equal(other):
                return F.coalesce(x.bitwiseXOR(F.get(windows, other)).between(F.lit(0), limit), F.lit(False))
            return F.when(equal(i - 1) | equal(i + 1), x.bitwiseAND(limit)).otherwise(F.lit(-1).cast("long"))
        return F.filter(F.transform(windows, at), lambda p: p >= 0)
    return F.sort_array(F.flatten(F.transform(F.array(_position_bits(size)), position)))


def _covered(positions: Column) -> Column:
    """Words in the runs of three that start at ``positions``, each counted once."""
    steps = F.transform(positions, lambda p, i: F.least(
        F.lit(3).cast("long"), F.coalesce(F.get(positions, i + 1) - p, F.lit(3).cast("long"))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def text_counts(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                lang_col: str = "lang") -> DataFrame:
    """One row of counts per text: those of the basic rules and both histograms."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = texts.select(F.col(id_col).alias("id"), text.alias("text"), F.when(
        F.col(lang_col).isin(*COMMON_WORDS), F.col(lang_col)).otherwise(F.lit(_OTHER)).alias("lang"))
    words = F.array_remove(F.split("text", _SPACE + "+"), "")
    # What is left has no lower-case ASCII letters, white space or characters beyond ASCII.
    rest = F.regexp_replace("text", r"[a-z\x09-\x0D\x20\x{80}-\x{10FFFF}]+", "")
    rows = _once(rows, "id", "lang", words=words, rest=rest, n_dup_lines=_repeated_lines(F.col("text")),
                 n_chars=F.length("text"))
    own = F.coalesce(*[F.when(F.col("lang") == lang, F.array(*map(F.lit, some)))
                       for lang, some in COMMON_WORDS.items()],
                     F.array(*[F.lit("")] * 12))
    rows = _once(
        rows, "id", "lang", "n_dup_lines",
        n_words=F.size("words"), windows=F.sort_array(_windows(F.col("words"))),
        word_chars=F.length(F.array_join("words", "")), n_chars=F.col("n_chars"),
        common=F.transform(F.filter("words", lambda w: F.lower(w).isin(_ALL_COMMON)), F.lower), own=own,
        n_symbols=F.length(F.regexp_replace("rest", "[^#*$%&|<>]+", "")),
        n_upper=F.length(F.regexp_replace("rest", "[^A-Z]+", "")),
        n_digits=F.length(F.regexp_replace("rest", "[^0-9]+", "")), n_rest=F.length("rest"))
    rows = _once(
        rows, "id", "lang", "n_dup_lines", "n_words", "word_chars", "n_symbols", "n_upper", "n_digits",
        n_marks=F.col("n_rest") - F.col("n_upper") - F.col("n_digits"),
        n_spaces=F.col("n_chars") - F.col("word_chars"),
        n_letters=F.col("word_chars") - F.col("n_rest"),
        counts=F.transform("own", lambda w: F.size("common") - F.size(F.array_remove("common", w))),
        positions=_repeat_positions(F.col("windows"), F.col("n_words")))
    common = [F.col("counts")[i].alias(f"common_{i}") for i in range(12)]
    uncommon = F.col("n_words") - F.aggregate("counts", F.lit(0), lambda a, b: a + b)
    return rows.select(
        "id", "lang", *[F.col(c).cast("long").alias(c) for c in
                        ("n_words", "word_chars", "n_symbols", "n_dup_lines", *_CLASSES)],
        _covered(F.col("positions")).alias("n_repeat_words"), *common, uncommon.alias("uncommon"))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return _let(total, lambda t: F.transform(counts, lambda c: c / F.greatest(t, F.lit(1.0))))


def _distance(counts: Column, expected: Column) -> Column:
    """Jensen-Shannon distance between two arrays of counts; null if one is."""
    def term(p: Column, q: Column) -> Column:
        def part(share):
            return F.when(share > 0, share * F.log2(share * 2 / (p + q))).otherwise(F.lit(0.0))
        return part(p) + part(q)

    terms = F.zip_with(_shares(counts), _shares(expected), term)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def judge(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> DataFrame:
    """Counts, distances and verdict for every row of ``texts``.

    Null texts count as empty, and fail. Texts in no known language are compared with
    each other. Repeated rows are judged alike.
    """
    counts = text_counts(texts, id_col, text_col, lang_col)
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    # Dealt out once: the references and the verdicts both read all that arrives. Columns that
    # only one of them needs would make Spark count every text twice, so counts are an array.
    numbers = [c for c in counts.columns if c not in ("id", "lang")]
    dealt = counts.select("id", "lang", F.array(*numbers, failed.cast("long")).alias("numbers"))
    dealt = dealt.repartition("id", "numbers")
    numbers.append("base_failed")
    number = {c: F.col("numbers")[i] for i, c in enumerate(numbers)}
    columns = _CLASSES + _WORD_COUNTS
    # One row for each language of COMMON_WORDS and one for the rest: small at any scale.
    references = dealt.groupBy(F.col("lang").alias("of")).agg(
        F.count("id").alias("texts"),
        *[F.sum(F.when(number["base_failed"] == 0, number[c])).alias("all_" + c) for c in columns])
    judged = dealt.join(F.broadcast(references.where(F.col("texts") >= MIN_REFERENCE_TEXTS)), F.col("lang").eqNullSafe(F.col("of")), "left")
    judged = judged.select("*", *[n.alias(c) for c, n in number.items()])
    judged = judged.withColumn("base_failed", F.col("base_failed") == 1)

    def between(columns: tuple[str, ...]) -> Column:
        return _distance(F.array(*columns), F.array(*["all_" + c for c in columns]))

    judged = _once(
        judged, "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        character_distance=between(_CLASSES), word_distance=between(_WORD_COUNTS))
    far = (F.col("n_words") >= MIN_COMPARED_WORDS) & (
        (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE))
    verdict = ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))
    numbers = [c for c in judged.columns if c != "id"]
    judged = _once(judged, "id", *numbers, kept=verdict)
    return judged.select(F.col("id").alias(id_col), *numbers[:6], "kept", *numbers[6:])
