"""Coordinated accounts against all pairs of posts, and posts at the edges of an anchor's windows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from replytone.operators.components import stars
from replytone.operators.sentiment import LexiconScorer
from replytone.plans import campaigns
from replytone.plans.effects import founder_post_effect
from replytone.sources.tables import Tables
from tests.conftest import tables

HOUR = 3_600_000


def groups_of(links):
    """The smallest member of each node's component."""
    group = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = least
    return group


def plain_accounts(rows):
    """``rows`` of (id, user_id, created_at, tweet)."""
    first, posts = {}, defaultdict(set)
    for i, _, ms, tweet in rows:
        if tweet is not None:
            first[i] = min(ms, first.get(i, ms))
    for i, user, _, tweet in rows:
        if tweet is not None:
            form = tweet
            for pattern in (r"RT\s@[A-Za-z][A-Za-z0-9_-]+", r"@[A-Za-z][A-Za-z0-9_-]+", r"http\S+", r"bit.ly/\S+"):
                form = re.sub(pattern, "", form, flags=re.ASCII)
            form = re.sub(r"[ \t\n\x0b\f\r]+", " ", form).strip(" ")
            if len(form) >= 10:
                posts[form].add((first[i], user))
    links, texts = set(), defaultdict(set)
    for form, found in posts.items():
        for ms, a in found:
            for other_ms, b in found:
                if a != b and abs(ms - other_ms) <= HOUR:
                    links.add((a, b))
                    texts[a].add(form)
    group = groups_of(links)
    sizes = defaultdict(int)
    for g in group.values():
        sizes[g] += 1
    return sorted((user, g, sizes[g], len(texts[user])) for user, g in group.items())


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_archive_accounts(spark, scale):
    tweets = Tables(spark, tables(scale)).tweets
    rows = [tuple(r) for r in tweets.select("id", "user_id", "created_at", "tweet").collect()]
    expected = plain_accounts(rows)
    assert expected and sorted(map(tuple, campaigns.coordinated_accounts(tweets).collect())) == expected


def test_long_chains_and_a_very_common_text(spark):
    rng = random.Random(3)
    chain = [(i, 1000 + i, i * HOUR, "a text that travels on") for i in range(40)]
    common = [(100 + i, 2000 + rng.randrange(60), rng.randrange(0, 400) * HOUR // 3, "one very common text") for i in range(500)]
    alone = [(700, 3000, 0, "a text of one account"), (701, 3000, 5, "a text of one account"), (702, 3001, 0, "short"),
             (703, 3002, 0, "short"), (704, 3003, 0, None), (705, 3004, HOUR + 1, "just too late here"), (706, 3005, 0, "just too late here")]
    rows = chain + common + alone + chain[:5]
    frame = spark.createDataFrame(rows, "id bigint, user_id bigint, created_at bigint, tweet string").repartition(4)
    found = sorted(map(tuple, campaigns.coordinated_accounts(frame).collect()))
    assert found == plain_accounts(rows)
    assert [row for row in found if row[0] < 2000] == [(1000 + i, 1000, 40, 1) for i in range(40)]
    # Links grow with the posts of a text, not with their square.
    assert campaigns.linked_accounts(campaigns.text_forms(frame)).count() < len(rows)


def test_components_of_random_graphs(spark):
    rng = random.Random(9)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(7, 7)] + [(500, i) for i in range(501, 560)]
    expected = groups_of([link for link in links if link[0] != link[1]])
    found = {r["a"]: r["b"] for r in stars(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {node: least for node, least in expected.items() if node != least}


def test_window_edges_of_an_anchor(spark):
    day = 24 * HOUR
    timeline = spark.createDataFrame([(1, "Qorvane_Lead", "2020-01-02", 10 * day + 5), (1, "qorvane_lead", "2020-01-02", 10 * day + 9),
                                      (2, "qorvane_lead", "2020-03-02", 90 * day), (3, "other", "2020-01-02", 10 * day)],
                                     "id bigint, username string, date string, created_at bigint")
    at = 10 * day + 5
    rows = [(11, 11, at - day - 1, "en", "good"), (12, 12, at - day, "en", "good"), (13, 13, at - 1, "en", "bad. good"),
            (14, 14, at, "en", "bad"), (15, 15, at + day - 1, "en", "bad"), (16, 16, at + day, "en", "bad"),
            (17, 1, at + 3, "en", "good"), (18, 18, at + 3, "en", "good"), (18, 1, at + 3, "fr", None), (19, 19, at, "fr", "good"),
            (14, 14, at, "en", "bad"), (14, 14, at + 7, "en", "bad bad. bad")]
    posts = spark.createDataFrame(rows, "id bigint, conversation_id bigint, created_at bigint, language string, tweet string")
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1)], "word string, weight int")
    found = founder_post_effect(posts, timeline, LexiconScorer(lexicon)).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 2, 1, 2, 0, 4), (2, 0, 0, 0, 0, 0, 0)]
