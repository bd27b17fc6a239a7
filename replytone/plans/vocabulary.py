"""Words that the sentiment lexicon lacks, with what labelled sentences say about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replytone.functions.labels import NEGATIVE, NEGATORS, POSITIVE, SENTENCE, negated, words
from replytone.functions.text import strip_social_markup
from replytone.operators.filters import filter_language
from replytone.plans import sqlparts as _q
from replytone.plans.report import FOUNDER, extract_replies


def labelled_word_uses(examples: DataFrame) -> DataFrame:
    """``word, positive, negative``: how often each word stands in texts of either label.

    A word straight after a negator, in the same sentence, counts under the opposite label.
    """
    runs = F.regexp_extract_all(F.col("text"), F.lit(SENTENCE), 0)
    sentence = examples.where(F.col("text").isNotNull()).select("label", F.explode(runs).alias("sentence"))
    found = sentence.select("label", F.explode(F.array(words(F.col("sentence")))).alias("words"))
    uses = found.select("label", F.explode(F.transform(
        "words", lambda w, i: F.struct(w.alias("word"), negated(F.col("words"), i).alias("negated")))).alias("use"))
    opposite = F.when(F.col("label") == POSITIVE, NEGATIVE).when(F.col("label") == NEGATIVE, POSITIVE)
    counted = F.when(F.col("use.negated"), opposite).otherwise(F.col("label"))
    return uses.groupBy(F.col("use.word").alias("word")).agg(
        F.count_if(counted == POSITIVE).alias("positive"), F.count_if(counted == NEGATIVE).alias("negative"))


def lexicon_gaps(posts: DataFrame, timeline: DataFrame, examples: DataFrame, lexicon: DataFrame,
                 account: str = FOUNDER, lang: str = "en") -> DataFrame:
    """Words of the account's replies that the lexicon lacks: ``word, replies, positive, negative``.

    ``replies`` counts the replies in ``lang`` that use the word, outside mentions and links;
    ``positive`` and ``negative`` its uses in labelled sentences (0 if there are none).
    """
    replies = extract_replies(filter_language(posts, lang), timeline, account).where(F.col("text").isNotNull())
    texts = replies.groupBy("reply_id").agg(F.collect_set("text").alias("texts"))
    used = F.array_distinct(F.flatten(F.transform("texts", lambda t: words(strip_social_markup(t)))))
    counts = texts.select(F.explode(used).alias("word")).groupBy("word").agg(F.count("*").alias("replies"))
    known = lexicon.where(F.col("word").isNotNull()).select(F.lower("word").alias("word"))
    missing = counts.where(~F.col("word").isin(*NEGATORS)).join(known, "word", "left_anti")
    return missing.join(labelled_word_uses(examples), "word", "left").select(
        "word", "replies", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("positive", "negative")])


# Reference SQL (DuckDB) of what the job returns; the tests compare the job with it.
LEXICON_GAPS_SQL = fr"""
WITH {_q.ANCHOR_IDS}, {_q.REPLIES},
stripped AS (SELECT reply_id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(text,
               'RT\s@[A-Za-z][A-Za-z0-9_-]+', '', 'g'), '@[A-Za-z][A-Za-z0-9_-]+', '', 'g'),
               'http\S+', '', 'g'), 'bit.ly/\S+', '', 'g') AS text
             FROM replies WHERE language = 'en' AND text IS NOT NULL),
used AS (SELECT DISTINCT reply_id, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM stripped),
runs AS (SELECT example_id, label, unnest(regexp_extract_all(text, '[^.!?]+')) AS run FROM sentiment_examples),
split AS (SELECT label, regexp_extract_all(lower(run), '[a-z]+') AS ws, row_number() OVER () AS run_no FROM runs),
placed AS (SELECT label, run_no, unnest(ws) AS word, unnest(generate_series(1, len(ws))) AS i FROM split),
marked AS (SELECT word, (label = 'positive') <> coalesce(
             lag(word) OVER (PARTITION BY run_no ORDER BY i) IN ('not', 'no', 'never'), false) AS good FROM placed),
uses AS (SELECT word, count(*) FILTER (good) AS positive, count(*) FILTER (NOT good) AS negative FROM marked GROUP BY word),
counts AS (SELECT word, count(*) AS replies FROM used
           WHERE word NOT IN ('not', 'no', 'never') AND word NOT IN (SELECT lower(word) FROM lexicon WHERE word IS NOT NULL)
           GROUP BY word)
SELECT word, replies, coalesce(positive, 0) AS positive, coalesce(negative, 0) AS negative
FROM counts LEFT JOIN uses USING (word)"""
