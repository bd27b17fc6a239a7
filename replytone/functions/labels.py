"""Sentence splitting and the lexicon sentence label, as higher-order array expressions.

A text is split into sentences; each sentence is scored by summing the lexicon
weights of its words, and the sign of the sum is its label. Everything runs
inside the JVM as array expressions, so scoring adds no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTENCE = r"[^.!?]+"
WORD = r"[a-z]+"
# Words that flip the sign of the word straight after them.
NEGATORS = ("not", "no", "never")
POSITIVE, NEGATIVE, NO_LABEL = "positive", "negative", "na"

# White space at sentence edges: ASCII white space and Unicode separators.
EDGE_SPACE = r"^[\t\n\x0B\f\r\p{Z}]+|[\t\n\x0B\f\r\p{Z}]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentences(text: str | Column) -> Column:
    """Maximal runs of characters other than '.', '!' and '?', trimmed; blank runs dropped.

    Null text gives an empty array.
    """
    runs = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(SENTENCE), 0)
    trimmed = F.transform(runs, lambda s: F.regexp_replace(s, EDGE_SPACE, ""))
    return F.filter(trimmed, lambda s: s != "")


def words(sentence: Column) -> Column:
    """Maximal runs of a-z in the lower-cased sentence."""
    return F.regexp_extract_all(F.lower(sentence), F.lit(WORD), 0)


def sign_label(score: Column) -> Column:
    """'positive' above zero, 'negative' below, 'na' at zero."""
    return (F.when(score > 0, F.lit(POSITIVE))
            .when(score < 0, F.lit(NEGATIVE))
            .otherwise(F.lit(NO_LABEL)))


def negated(ws: Column, i: Column) -> Column:
    """Whether word ``i`` of ``ws`` directly follows a negator."""
    return (i > 0) & F.coalesce(F.get(ws, i - 1).isin(*NEGATORS), F.lit(False))


def sentence_score(sentence: Column, weights: Column) -> Column:
    """Sum of word weights, a weight after a negator counting negated.

    ``weights`` is an array of small maps; a word is in the one that its CRC-32 picks.

    One left-to-right pass over the words carries the running sum and the
    previous word, so each sentence is split into words once.
    """
    start = F.struct(F.lit(0).cast("bigint").alias("sum"), F.lit("").alias("prev"))

    def step(acc: Column, w: Column) -> Column:
        small = F.get(weights, (F.crc32(w) % F.size(weights)).cast("int"))
        weight = F.coalesce(F.try_element_at(small, w), F.lit(0)).cast("bigint")
        signed = F.when(acc["prev"].isin(*NEGATORS), -weight).otherwise(weight)
        return F.struct((acc["sum"] + signed).alias("sum"), w.alias("prev"))

    return F.aggregate(words(sentence), start, step, lambda acc: acc["sum"])


def sentence_labels(text: str | Column, weights: Column) -> Column:
    """One lexicon label per sentence of ``text``, in order."""
    scores = F.transform(sentences(text), lambda s: sentence_score(s, weights))
    return F.transform(scores, sign_label)


def sentence_annotations(text: str | Column, weights: Column) -> Column:
    """``array<struct<sentence, result>>``: each sentence with its lexicon label."""
    scored = F.transform(sentences(text), lambda s: F.struct(s.alias("sentence"),
                                                             sentence_score(s, weights).alias("score")))
    return F.transform(scored, lambda x: F.struct(x["sentence"].alias("sentence"),
                                                  sign_label(x["score"]).alias("result")))


def first_label(labels: str | Column) -> Column:
    """First label of the array, or '' when it has none."""
    return F.coalesce(F.get(_col(labels), 0), F.lit(""))


def count_label(labels: str | Column, label: str) -> Column:
    """Number of entries of ``labels`` equal to ``label`` (case-sensitive)."""
    return F.size(F.filter(_col(labels), lambda x: x == label)).cast("bigint")


def label_polarity(label: str | Column) -> Column:
    """-1 for 'negative', 1 for 'positive', 0 for anything else."""
    lab = _col(label)
    return F.when(lab == NEGATIVE, -1).when(lab == POSITIVE, 1).otherwise(0)


def finish_annotations(annotations: str | Column, as_array: bool = True, metadata: bool = False) -> Column:
    """Annotation structs ``(sentence, result)`` as a string array of results.

    With ``as_array=False`` the annotations become one string, annotations
    separated by ``@``; with ``metadata=True`` each annotation also carries its
    sentence, values separated by ``#``.
    """
    ann = _col(annotations)
    parts = F.transform(ann, lambda a: F.concat_ws("#", a["result"], a["sentence"]) if metadata else a["result"])
    return parts if as_array else F.array_join(parts, "@")
