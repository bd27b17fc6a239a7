"""Column names and Spark schemas of the scraped post archive and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 36 fields of a scraped post record, in file order.
POST_FIELDS = (
    "id", "conversation_id", "created_at", "date", "time",
    "timezone", "user_id", "username", "name", "place",
    "tweet", "language", "mentions", "urls", "photos",
    "replies_count", "retweets_count", "likes_count", "hashtags", "cashtags",
    "link", "retweet", "quote_url", "video", "thumbnail",
    "near", "geo", "source", "user_rt_id", "user_rt",
    "retweet_id", "reply_to", "retweet_date", "translate", "trans_src",
    "trans_dest",
)

# Raw records keep every field as text; typing happens after validation.
RAW_POST_DDL = ", ".join(f"`{n}` string" for n in POST_FIELDS)

LANDING_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

# Integer fields of the post archive; the rest stay strings as scraped.
POST_BIGINT_FIELDS = (
    "id", "conversation_id", "created_at", "user_id",
    "replies_count", "retweets_count", "likes_count",
)

# Tables that can also come as CSV files with a header.
CSV_TABLES = {
    "questions": "id bigint, owner_user_id bigint, creation_date timestamp, closed_date timestamp, score int, "
                 "title string, body string",
    "answers": "id bigint, owner_user_id bigint, creation_date timestamp, parent_id bigint, score int, "
               "is_accepted_answer boolean, body string",
    "sentiment_examples": "example_id bigint, text string, label string",
    "lexicon": "word string, weight int",
}
