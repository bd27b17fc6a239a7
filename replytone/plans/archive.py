"""Audits of the keyword archive and of the scraper's progress.

These jobs answer operational questions: where collection has gaps, where a
stopped worker must resume, how much searches overlap, and how the archive is
laid out. Each is a small number of hash aggregates over the archive scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replytone.functions.times import epoch_ms_timestamp, valid_date
from replytone.operators.aggregates import count_rows, day_keyword_grid
from replytone.operators.broadcast import broadcast_if_small
from replytone.operators.windows import assign_day_windows, top_k_per_group
from replytone.plans.corpus import KEYWORDS
from replytone.plans.report import FOUNDER, anchor_ids


def archive_coverage(spark: SparkSession, posts: DataFrame, keywords: Sequence[str] = KEYWORDS,
                     since: str = "2011-01-01", until: str = "2021-01-01") -> DataFrame:
    """Distinct posts per local day and search keyword, with zero rows for days without any."""
    day = valid_date("date")
    counts = (posts.where(F.col("search_keyword").isin(*keywords))
              .select(day.alias("day"), F.col("search_keyword").alias("keyword"), "id")
              .where(F.col("day").isNotNull() & (F.col("day") >= F.lit(since).cast("date"))
                     & (F.col("day") < F.lit(until).cast("date")))
              .groupBy("day", "keyword").agg(F.countDistinct("id").alias("posts")))
    grid = day_keyword_grid(spark, keywords, since, until)
    return (grid.join(counts, ["day", "keyword"], "left")
            .select("day", "keyword", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")))


def collection_completeness(posts: DataFrame) -> DataFrame:
    """Per year and search keyword: how many matching posts there were, by an estimate, and the share found.

    Every local day is searched twice, by the search that starts on it and by the one that starts the
    day before. As in a capture-recapture count of animals, the posts that both searches caught tell
    how many both missed (Chapman's estimator). Rows found outside these two searches count nowhere.
    """
    day = valid_date("date")
    hits = posts.where(F.col("id").isNotNull()).select(
        "id", day.alias("day"), F.col("search_keyword").alias("keyword"), F.date_diff(day, "search_since").alias("age"))
    caught = hits.where(F.col("age").isin(0, 1)).groupBy("keyword", "day", "id").agg(
        F.bool_or(F.col("age") == 0).alias("same"), F.bool_or(F.col("age") == 1).alias("before"))
    counts = caught.groupBy(F.year("day").alias("year"), "keyword").agg(
        F.count_if("same").alias("same_day"), F.count_if("before").alias("day_before"),
        F.count_if(F.col("same") & F.col("before")).alias("both"), F.count("*").alias("found"))
    estimated = (F.col("same_day") + 1) * (F.col("day_before") + 1) / (F.col("both") + 1) - 1
    return counts.withColumn("estimated", estimated.cast("double")).withColumn("share", F.col("found") / F.col("estimated"))


def valid_markers(markers: DataFrame) -> DataFrame:
    """Markers whose text is a real ``YYYY-MM-DD`` date within the worker's year."""
    d = valid_date("marker_text")
    return (markers.select("worker_year", "written_at", d.alias("done"))
            .where(F.col("done").isNotNull() & (F.year("done") == F.col("worker_year"))))


def last_done(markers: DataFrame) -> DataFrame:
    """Per worker year present: the date of its latest valid marker (ties: later date), or null."""
    years = markers.select("worker_year").distinct()
    latest = (valid_markers(markers).groupBy("worker_year")
              .agg(F.max(F.struct("written_at", "done")).alias("_m"))
              .select("worker_year", F.col("_m.done").alias("last_done")))
    return years.join(latest, "worker_year", "left")


def scrape_resume_points(markers: DataFrame) -> DataFrame:
    """Per worker year: last completed day, whether the year is done, and where to resume."""
    ld = last_done(markers)
    dec31 = F.make_date(F.col("worker_year"), F.lit(12), F.lit(31))
    finished = F.coalesce(F.col("last_done") == dec31, F.lit(False))
    resume = (F.when(finished, F.lit(None).cast("date"))
              .when(F.col("last_done").isNull(), F.make_date(F.col("worker_year"), F.lit(1), F.lit(1)))
              .otherwise(F.date_add("last_done", 1)))
    return ld.select("worker_year", "last_done", resume.alias("resume_from"), finished.alias("finished"))


def collection_gaps(markers: DataFrame, posts: DataFrame) -> DataFrame:
    """Days a worker marked done (1 January through its last marker) on which the archive has no post."""
    ld = last_done(markers).where(F.col("last_done").isNotNull())
    done_days = ld.select("worker_year", F.explode(F.sequence(
        F.make_date(F.col("worker_year"), F.lit(1), F.lit(1)), F.col("last_done"))).alias("day"))
    post_days = posts.select(valid_date("date").alias("day")).where(F.col("day").isNotNull()).distinct()
    return done_days.join(post_days, "day", "left_anti").select("day", "worker_year")


def duplicate_scrape_audit(posts: DataFrame) -> DataFrame:
    """Per source file: rows, distinct ids, ids also found in another file, and exact repeats.

    Rows are told apart by a SHA-256 of all their fields, so no text is shuffled.
    """
    row_hash = F.sha2(F.to_json(F.struct(*posts.columns)), 256)
    per_file_id = (posts.select("source_file", "id", row_hash.alias("_hash"))
                   .groupBy("source_file", "id", "_hash").agg(F.count(F.lit(1)).alias("_n"))
                   .groupBy("source_file", "id").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct")))
    files = F.count(F.lit(1)).over(Window.partitionBy("id"))
    return (per_file_id.withColumn("_files", files).groupBy("source_file")
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("posts"),
                 F.count_if(F.col("_files") > 1).alias("shared_posts"),
                 F.sum(F.col("_n") - F.col("_distinct")).cast("bigint").alias("repeated_rows")))


def count_drift(posts: DataFrame) -> DataFrame:
    """Ids whose copies disagree on (replies, retweets, likes), with their ranges."""
    triple = F.struct("replies_count", "retweets_count", "likes_count")
    return (posts.groupBy(F.col("id").cast("bigint").alias("id"))
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct(triple).alias("_variants"),
                 F.min("likes_count").cast("bigint").alias("likes_min"),
                 F.max("likes_count").cast("bigint").alias("likes_max"),
                 F.min("replies_count").cast("bigint").alias("replies_min"),
                 F.max("replies_count").cast("bigint").alias("replies_max"))
            .where(F.col("_variants") > 1).drop("_variants"))


def thread_sizes(posts: DataFrame) -> DataFrame:
    """Per conversation: distinct posts and authors, first and last ``created_at``."""
    return (posts.groupBy(F.col("conversation_id").cast("bigint").alias("conversation_id"))
            .agg(F.countDistinct("id").alias("posts"), F.countDistinct("user_id").alias("authors"),
                 F.min("created_at").cast("bigint").alias("first_ms"),
                 F.max("created_at").cast("bigint").alias("last_ms")))


def top_posters(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per year of the valid date field: the ``k`` accounts with the most distinct posts."""
    per = (posts.select(F.year(valid_date("date")).alias("year"), "user_id", "id", "username")
           .where(F.col("year").isNotNull())
           .groupBy("year", F.col("user_id").cast("bigint").alias("user_id"))
           .agg(F.countDistinct("id").alias("posts"), F.min("username").alias("username")))
    ranked = top_k_per_group(per, ["year"], [F.desc("posts"), F.asc("user_id")], k)
    return ranked.select("year", F.col("rank").cast("int"), "user_id", "username", "posts")


def day_window_counts(posts: DataFrame, size_days: int = 2, step_days: int = 1) -> DataFrame:
    """Distinct posts in each sliding two-day UTC window that holds any."""
    ts = posts.select("id", epoch_ms_timestamp("created_at").alias("ts")).where(F.col("ts").isNotNull())
    win = assign_day_windows(ts, "ts", size_days, step_days)
    return (win.groupBy("window_start", "window_end").agg(F.countDistinct("id").alias("posts"))
            .select("window_start", "window_end", "posts"))


def stage_row_counts(posts: DataFrame, timeline: DataFrame, lines: DataFrame,
                     account: str = FOUNDER) -> DataFrame:
    """Row counts of the inputs and the main stages, one row per stage.

    The archive is read once: its rows are counted per post, with those that answer the account.
    """
    anchors = anchor_ids(timeline, account)
    per_post = posts.select("id", "conversation_id").join(
        broadcast_if_small(anchors), F.col("conversation_id") == F.col("anchor_id"), "left").groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("anchor_id").alias("replies"))
    archive = per_post.agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("posts"), F.sum("replies").alias("replies"))
    stages = [
        archive.select(F.inline(F.array(*(
            F.struct(F.lit(stage).alias("stage"), F.coalesce(column, F.lit(0)).alias("rows"))
            for stage, column in (("archive_rows", "rows"), ("archive_posts", "posts"), ("reply_rows", "replies")))))),
        count_rows(timeline, "timeline_rows"),
        count_rows(anchors, "anchor_posts"),
        count_rows(lines, "landing_lines"),
    ]
    out = stages[0]
    for s in stages[1:]:
        out = out.unionByName(s)
    return out.select("stage", F.col("rows").cast("bigint"))


# Reference SQL (DuckDB) of what the jobs above return; the tests compare the jobs with it.
from replytone.plans import sqlparts as _q

ARCHIVE_COVERAGE_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM range(TIMESTAMP '2011-01-01', TIMESTAMP '2021-01-01', INTERVAL 1 DAY) t(d)),
kw AS (SELECT * FROM (VALUES ('qorvane'), ('qorvane_lead')) k(keyword)),
c AS (SELECT {_q.valid_day()} AS day, search_keyword AS keyword, count(DISTINCT id) AS posts
      FROM tweets WHERE search_keyword IN ('qorvane', 'qorvane_lead') GROUP BY 1, 2)
SELECT d.day, k.keyword, CAST(coalesce(c.posts, 0) AS BIGINT) AS posts
FROM days d CROSS JOIN kw k LEFT JOIN c ON c.day = d.day AND c.keyword = k.keyword"""

_LAST_DONE = f"""
valid AS (SELECT worker_year, written_at, {_q.valid_day('marker_text')} AS done FROM scrape_markers),
ranked AS (SELECT worker_year, done,
                  row_number() OVER (PARTITION BY worker_year ORDER BY written_at DESC, done DESC) AS rn
           FROM valid WHERE done IS NOT NULL AND year(done) = worker_year),
last AS (SELECT worker_year, done AS last_done FROM ranked WHERE rn = 1)"""

SCRAPE_RESUME_POINTS_SQL = f"""
WITH {_LAST_DONE},
years AS (SELECT DISTINCT worker_year FROM scrape_markers)
SELECT y.worker_year, l.last_done,
       CASE WHEN l.last_done = make_date(y.worker_year, 12, 31) THEN NULL
            WHEN l.last_done IS NULL THEN make_date(y.worker_year, 1, 1)
            ELSE CAST(l.last_done + INTERVAL 1 DAY AS DATE) END AS resume_from,
       coalesce(l.last_done = make_date(y.worker_year, 12, 31), false) AS finished
FROM years y LEFT JOIN last l USING (worker_year)"""

COLLECTION_GAPS_SQL = f"""
WITH {_LAST_DONE},
done_days AS (SELECT worker_year, CAST(unnest(generate_series(CAST(make_date(worker_year, 1, 1) AS TIMESTAMP),
                                                         CAST(last_done AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
              FROM last),
post_days AS (SELECT DISTINCT {_q.valid_day()} AS day FROM tweets)
SELECT day, worker_year FROM done_days
WHERE day NOT IN (SELECT day FROM post_days WHERE day IS NOT NULL)"""

DUPLICATE_SCRAPE_AUDIT_SQL = """
WITH pf AS (SELECT source_file, id, count(*) AS n FROM tweets GROUP BY 1, 2),
fi AS (SELECT id, count(*) AS files FROM pf GROUP BY id),
agg AS (SELECT pf.source_file, sum(n) AS rows, count(*) AS posts, count(*) FILTER (WHERE files > 1) AS shared
        FROM pf JOIN fi USING (id) GROUP BY 1),
d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM tweets) GROUP BY 1)
SELECT source_file, CAST(rows AS BIGINT) AS rows, CAST(posts AS BIGINT) AS posts,
       CAST(shared AS BIGINT) AS shared_posts, CAST(rows - distinct_rows AS BIGINT) AS repeated_rows
FROM agg JOIN d USING (source_file)"""

COUNT_DRIFT_SQL = """
SELECT id, count(*) AS copies, min(likes_count) AS likes_min, max(likes_count) AS likes_max,
       min(replies_count) AS replies_min, max(replies_count) AS replies_max
FROM tweets GROUP BY id
HAVING count(DISTINCT coalesce(CAST(replies_count AS VARCHAR), '~') || ',' ||
                      coalesce(CAST(retweets_count AS VARCHAR), '~') || ',' ||
                      coalesce(CAST(likes_count AS VARCHAR), '~')) > 1"""

THREAD_SIZES_SQL = """
SELECT conversation_id, count(DISTINCT id) AS posts, count(DISTINCT user_id) AS authors,
       min(created_at) AS first_ms, max(created_at) AS last_ms
FROM tweets GROUP BY conversation_id"""

TOP_POSTERS_SQL = f"""
WITH per AS (SELECT CAST(year({_q.valid_day()}) AS INTEGER) AS year, user_id,
                    count(DISTINCT id) AS posts, min(username) AS username
             FROM tweets WHERE {_q.valid_day()} IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY posts DESC, user_id) AS rank FROM per)
SELECT year, CAST(rank AS INTEGER) AS rank, user_id, username, posts FROM ranked WHERE rank <= 10"""

DAY_WINDOW_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT id, CAST(floor(created_at / 86400000) AS BIGINT) AS d
           FROM tweets WHERE created_at IS NOT NULL),
w AS (SELECT id, d AS s FROM p UNION ALL SELECT id, d - 1 AS s FROM p)
SELECT make_timestamp(s * 86400000000) AS window_start, make_timestamp((s + 2) * 86400000000) AS window_end,
       count(DISTINCT id) AS posts
FROM w GROUP BY s"""

STAGE_ROW_COUNTS_SQL = f"""
WITH {_q.ANCHOR_IDS}
SELECT 'archive_rows' AS stage, count(*) AS rows FROM tweets
UNION ALL SELECT 'archive_posts', count(DISTINCT id) FROM tweets
UNION ALL SELECT 'timeline_rows', count(*) FROM timeline
UNION ALL SELECT 'anchor_posts', count(*) FROM anchor_ids
UNION ALL SELECT 'reply_rows', count(*) FROM tweets WHERE conversation_id IN (SELECT anchor_id FROM anchor_ids)
UNION ALL SELECT 'landing_lines', count(*) FROM landing_lines"""

COLLECTION_COMPLETENESS_SQL = f"""
WITH hits AS (SELECT id, search_keyword AS keyword, search_since, {_q.valid_day()} AS day FROM tweets),
caught AS (SELECT DISTINCT id, day, keyword, date_diff('day', search_since, day) AS age FROM hits
           WHERE id IS NOT NULL AND day IS NOT NULL AND date_diff('day', search_since, day) IN (0, 1)),
pairs AS (SELECT id, day, keyword, bool_or(age = 0) AS same, bool_or(age = 1) AS before FROM caught GROUP BY ALL),
counts AS (SELECT CAST(year(day) AS INTEGER) AS year, keyword, count(*) FILTER (same) AS same_day,
                  count(*) FILTER (before) AS day_before, count(*) FILTER (same AND before) AS "both", count(*) AS found
           FROM pairs GROUP BY 1, 2)
SELECT *, (same_day + 1.0::DOUBLE) * (day_before + 1) / ("both" + 1) - 1 AS estimated, found / estimated AS share FROM counts"""
