"""Reusable pieces of the DuckDB reference SQL that the tests compare the jobs with.

The SQL states what a job returns in a second, independent form: sentences
and words are unnested with their positions, negation uses ``lag``, and the
lexicon is joined as a table. The tables are registered as views under their
own names.
"""

FOUNDER_SQL = "'qorvane_lead'"

# Distinct ids of the founder's timeline posts.
ANCHOR_IDS = f"""
anchor_ids AS (
  SELECT DISTINCT id AS anchor_id FROM timeline
  WHERE lower(username) = {FOUNDER_SQL} AND id IS NOT NULL AND date IS DISTINCT FROM 'date'
)"""

# Every archived reply to a founder post, with the replying account and times.
REPLIES = """
replies AS (
  SELECT t.conversation_id AS anchor_id, t.id AS reply_id, t.tweet AS text,
         t.user_id, t.username, t.created_at, t.language
  FROM tweets t JOIN anchor_ids a ON t.conversation_id = a.anchor_id
)"""


def local_utc(date: str = "date", time: str = "time") -> str:
    """UTC timestamp of local date and time at -07:00; null unless both are well formed."""
    return (f"CASE WHEN regexp_full_match({date}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND regexp_full_match({time}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_cast({date} || ' ' || regexp_replace({time}, '^24:', '00:') AS TIMESTAMP) "
            f"+ INTERVAL 7 HOUR END")


def valid_day(date: str = "date") -> str:
    """The date of a real ``YYYY-MM-DD`` text, else null."""
    return f"CASE WHEN regexp_full_match({date}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({date} AS DATE) END"


# Distinct clean anchor rows of the founder.
CLEAN_ANCHORS = f"""
clean_anchors AS (
  SELECT DISTINCT CAST(ts AS DATE) AS date_utc, id AS anchor_id, tweet AS text, replies_count
  FROM (SELECT id, tweet, replies_count, {local_utc()} AS ts FROM timeline
        WHERE lower(username) = {FOUNDER_SQL} AND date IS DISTINCT FROM 'date')
  WHERE ts IS NOT NULL AND id IS NOT NULL
)"""

EDGE = r"'^[\t\n\v\f\r\p{Z}]+|[\t\n\v\f\r\p{Z}]+$'"


def text_labels(texts: str = "texts", out: str = "text_labels") -> str:
    """CTEs turning a one-column relation ``texts(text)`` into ``out(text, labels)``."""
    return f"""
_sent AS (
  SELECT text, list_filter(list_transform(regexp_extract_all(text, '[^.!?]+'),
                                          lambda s: regexp_replace(s, {EDGE}, '', 'g')), lambda s: s <> '') AS ss
  FROM {texts}
),
_s1 AS (SELECT text, unnest(generate_series(1, len(ss))) AS sp, unnest(ss) AS s FROM _sent),
_w0 AS (SELECT text, sp, regexp_extract_all(lower(s), '[a-z]+') AS ws FROM _s1),
_w1 AS (SELECT text, sp, unnest(generate_series(1, len(ws))) AS wp, unnest(ws) AS w FROM _w0),
_w2 AS (SELECT text, sp, wp, w, lag(w) OVER (PARTITION BY text, sp ORDER BY wp) AS prev FROM _w1),
_sc AS (
  SELECT s.text, s.sp,
         coalesce(sum(coalesce(l.weight, 0) * CASE WHEN w.prev IN ('not', 'no', 'never') THEN -1 ELSE 1 END), 0)
           AS score
  FROM _s1 s LEFT JOIN _w2 w ON s.text = w.text AND s.sp = w.sp
             LEFT JOIN lexicon l ON l.word = w.w
  GROUP BY s.text, s.sp
),
{out} AS (
  SELECT t.text,
         coalesce(list(CASE WHEN c.score > 0 THEN 'positive' WHEN c.score < 0 THEN 'negative' ELSE 'na' END
                       ORDER BY c.sp) FILTER (WHERE c.sp IS NOT NULL), []::VARCHAR[]) AS labels
  FROM {texts} t LEFT JOIN _sc c ON t.text = c.text
  GROUP BY t.text
)"""


def counts_of(triples: str = "triples") -> str:
    """Positive and negative totals per anchor over a relation ``(anchor_id, labels)``."""
    return f"""
counts AS (
  SELECT anchor_id,
         CAST(sum(len(list_filter(labels, lambda x: x = 'positive'))) AS BIGINT) AS positive,
         CAST(sum(len(list_filter(labels, lambda x: x = 'negative'))) AS BIGINT) AS negative
  FROM {triples} GROUP BY anchor_id
  HAVING bool_or(len(labels) = 0 OR len(list_filter(labels, lambda x: x <> 'na')) > 0)
)"""


def html_text(body: str = "body") -> str:
    """Cleaned document text of an HTML body."""
    return (f"trim(regexp_replace(regexp_replace(lower(coalesce({body}, '')), '\\.|<[^>]*>|,|\\?', ' ', 'g'), "
            f"'[\\t\\n\\v\\f\\r ]+', ' ', 'g'), ' ')")
