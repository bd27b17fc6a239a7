"""Accounts that post the same text at nearly the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replytone.functions.text import ASCII_SPACE_RUN, strip_social_markup
from replytone.operators.components import stars

MIN_FORM_LENGTH = 10
MAX_GAP_MS = 60 * 60 * 1000
# Posts of one text are looked at in spans of so many gaps, so that a common text has many tasks.
GAPS_PER_SPAN = 6


def text_forms(posts: DataFrame, min_length: int = MIN_FORM_LENGTH) -> DataFrame:
    """Distinct ``form, user_id, ms``: a post's text without markup and spare white space, and its earliest time."""
    by_id = posts.where(F.col("tweet").isNotNull()).groupBy("id").agg(
        F.min("created_at").alias("ms"), F.collect_set(F.struct("tweet", "user_id")).alias("copies"))
    copies = by_id.select("ms", F.explode("copies").alias("copy")).select("ms", "copy.*")
    form = F.trim(F.regexp_replace(strip_social_markup("tweet"), ASCII_SPACE_RUN, " "))
    # A one-row generator: texts are cleaned once, and not again for the filter.
    cleaned = copies.select("user_id", "ms", F.explode(F.array(form)).alias("form"))
    return cleaned.where((F.length("form") >= min_length) & F.col("user_id").isNotNull()).distinct()


def linked_accounts(forms: DataFrame, max_gap_ms: int = MAX_GAP_MS) -> DataFrame:
    """``form, a, b``: accounts that posted one text at most ``max_gap_ms`` apart.

    Not all such pairs, which would grow with the square of a text's posts: each post is linked to
    the latest one before it by another account. That connects the same accounts, and every account
    that is close to another one has a link.
    """
    span = max_gap_ms * GAPS_PER_SPAN
    own = F.floor(F.col("ms") / span)
    # Posts near the end of a span are seen in the next one, too, by those that come after them.
    near_end = F.col("ms") + max_gap_ms >= (own + 1) * span
    seen = forms.withColumn("span", F.explode(F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))))
    order = Window.partitionBy("form", "span").orderBy("ms", "user_id")
    before = F.struct(F.lag("user_id").over(order).alias("user_id"), F.lag("ms").over(order).alias("ms"))
    # In a run of posts by one account, the first has another account's post before it.
    changed = seen.withColumn("other", F.when(F.lag("user_id").over(order) != F.col("user_id"), before))
    latest = changed.withColumn("other", F.last("other", ignorenulls=True).over(order))
    return latest.where(F.col("ms") - F.col("other.ms") <= max_gap_ms).select(
        "form", F.least("user_id", "other.user_id").alias("a"), F.greatest("user_id", "other.user_id").alias("b")).distinct()


def coordinated_accounts(posts: DataFrame, min_length: int = MIN_FORM_LENGTH,
                         max_gap_ms: int = MAX_GAP_MS) -> DataFrame:
    """Accounts linked by equal texts posted close together: ``user_id, group_id, accounts, texts``.

    Links chain, so a group is all accounts that links connect; ``group_id`` is its smallest account
    and ``accounts`` its size. ``texts`` counts the texts that link the account to another one.
    Texts are compared without retweet marks, mentions, links and spare white space.
    """
    links = linked_accounts(text_forms(posts, min_length), max_gap_ms)
    groups = stars(links.select("a", "b"))
    members = groups.select(F.col("a").alias("user_id"), F.col("b").alias("group_id")).union(
        groups.select("b", "b").distinct())
    sizes = members.groupBy("group_id").agg(F.count("*").alias("accounts"))
    texts = (links.select("form", F.explode(F.array("a", "b")).alias("user_id")).distinct()
             .groupBy("user_id").agg(F.count("*").alias("texts")))
    return members.join(sizes, "group_id").join(texts, "user_id").select(
        F.col("user_id").cast("bigint"), F.col("group_id").cast("bigint"), "accounts", "texts")
