"""One function per job, each taking ``(spark, tables_dir)`` and returning a lazy DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
These functions only load tables, pick parameters and call the plans; the
logic lives in ``replytone.plans`` and the operators beneath it. Jobs that
write (archives, models) put their files in a fresh folder under the shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replytone.operators.sentiment import LexiconScorer
from replytone.plans import archive as A
from replytone.plans import campaigns as CA
from replytone.plans import corpus as C
from replytone.plans import documents as D
from replytone.plans import effects as E
from replytone.plans import ingest as I
from replytone.plans import modelled as M
from replytone.plans import report as R
from replytone.plans import split_posts as SP
from replytone.plans import threads as TH
from replytone.plans import topics as T
from replytone.plans import vocabulary as V
from replytone.session import run_folder
from replytone.sources.archive import partition_counts, read_partitioned, write_partitioned
from replytone.sources.stages import StageFiles
from replytone.sources.tables import Tables


def _lexicon(t: Tables) -> LexiconScorer:
    return LexiconScorer(t.lexicon)


# --- the reply report and its stages -------------------------------------------------------

def reply_sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: per founder post, UTC date, scraped reply count, positive and negative labels."""
    t = Tables(spark, tables_dir)
    return R.reply_sentiment_report(t.tweets, t.timeline, _lexicon(t))


def clean_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The founder's posts with UTC date and scraped reply count, distinct by whole row."""
    return R.clean_anchors(Tables(spark, tables_dir).timeline)


def extract_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived reply to a founder post, with the anchor it answers."""
    t = Tables(spark, tables_dir)
    return R.extract_replies(t.tweets, t.timeline)


def clean_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies with symbols stripped and near-empty replies dropped."""
    t = Tables(spark, tables_dir)
    return R.clean_replies(R.extract_replies(t.tweets, t.timeline))


def score_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence labels per distinct (reply_id, text)."""
    t = Tables(spark, tables_dir)
    return R.score_replies(R.extract_replies(t.tweets, t.timeline), _lexicon(t))


def attach_reply_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (reply_id, anchor_id, labels) triples."""
    t = Tables(spark, tables_dir)
    return R.attach_reply_scores(R.extract_replies(t.tweets, t.timeline), _lexicon(t))


def count_reply_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative label totals per founder post."""
    t = Tables(spark, tables_dir)
    return R.count_reply_sentiment(R.attach_reply_scores(R.extract_replies(t.tweets, t.timeline), _lexicon(t)))


def long_route_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report via distinct-text scoring and a join back on text; equals the flagship."""
    t = Tables(spark, tables_dir)
    return R.long_route_report(t.tweets, t.timeline, _lexicon(t))


def english_reply_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over English replies only, without anchors answering themselves."""
    t = Tables(spark, tables_dir)
    return R.english_reply_report(t.tweets, t.timeline, _lexicon(t))


def clean_reply_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over symbol-stripped replies with near-empty ones dropped."""
    t = Tables(spark, tables_dir)
    return R.clean_reply_report(t.tweets, t.timeline, _lexicon(t))


def merged_reply_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over the archive plus newly landed records."""
    t = Tables(spark, tables_dir)
    return R.merged_reply_report(t.tweets, I.ingest_posts(t.landing_lines), t.timeline, _lexicon(t))


def report_from_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over newly landed files alone, in stages that pass their rows on as files.

    The files of all stages are in a new folder under ``spark.checkpoint.dir``.
    """
    t = Tables(spark, tables_dir)
    files = StageFiles(spark, run_folder(spark, "report-stages"))
    return R.report_from_raw_files(files, I.ingest_posts(t.landing_lines), t.timeline, _lexicon(t))


def yearly_report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly totals of the flagship report."""
    return R.yearly_report_summary(reply_sentiment_report(spark, tables_dir))


# --- corpus and text ---------------------------------------------------------------------------

def clean_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English archive posts with UTC time, one row per id."""
    return C.clean_corpus(Tables(spark, tables_dir).tweets)


def strip_social_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post text without retweet prefixes, mentions and links."""
    return C.strip_post_markup(Tables(spark, tables_dir).tweets)


def normalize_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased post text with punctuation as spaces and white space collapsed."""
    return C.normalize_post_text(Tables(spark, tables_dir).tweets)


def search_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of 2018 mentioning each search keyword."""
    return C.search_keywords(Tables(spark, tables_dir).tweets)


# --- ingest of landed files ----------------------------------------------------------------------

def ingest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines parsed into the 36-field post table."""
    return I.ingest_posts(Tables(spark, tables_dir).landing_lines)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that are not records, with the reason."""
    return I.quarantine_bad_lines(Tables(spark, tables_dir).landing_lines)


def audit_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines per ingest outcome and language tag."""
    return I.audit_ingest(Tables(spark, tables_dir).landing_lines)


def landing_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: records, headers and broken lines."""
    return I.landing_file_report(Tables(spark, tables_dir).landing_lines)


def merge_new_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a new version of the archive with landed records merged in by post id; return its main columns.

    The version goes to a new folder under ``spark.checkpoint.dir``; the archive it was made
    from stays as it is.
    """
    t = Tables(spark, tables_dir)
    version = run_folder(spark, "merged-archive")
    I.merged_archive(t.tweets, t.landing_lines).write.parquet(version)
    return spark.read.parquet(version).select(*I.MERGED_COLUMNS)


def landing_new_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed post ids the archive does not hold yet."""
    t = Tables(spark, tables_dir)
    return I.landing_new_posts(t.tweets, t.landing_lines)


def recover_split_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed posts with line breaks, put together again from their lines."""
    return SP.recover_split_posts(Tables(spark, tables_dir).landing_lines)


def late_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records dated before their file's search window."""
    return I.late_landed_records(Tables(spark, tables_dir).landing_lines)


# --- archive and collection audits ---------------------------------------------------------------

def archive_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per local day and keyword, 2011 through 2020, zero rows included."""
    return A.archive_coverage(spark, Tables(spark, tables_dir).tweets)


def collection_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days marked done without any archived post."""
    t = Tables(spark, tables_dir)
    return A.collection_gaps(t.scrape_markers, t.tweets)


def scrape_resume_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection year, the last completed day and where to resume."""
    return A.scrape_resume_points(Tables(spark, tables_dir).scrape_markers)


def duplicate_scrape_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file, overlap with other searches and exact repeats."""
    return A.duplicate_scrape_audit(Tables(spark, tables_dir).tweets)


def count_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose copies disagree on engagement counts."""
    return A.count_drift(Tables(spark, tables_dir).tweets)


def collection_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and keyword, the estimated share of all matching posts that the searches caught."""
    return A.collection_completeness(Tables(spark, tables_dir).tweets)


def thread_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and time span of every conversation."""
    return A.thread_sizes(Tables(spark, tables_dir).tweets)


def top_posters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most active accounts per year."""
    return A.top_posters(Tables(spark, tables_dir).tweets)


def day_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts in sliding two-day UTC windows."""
    return A.day_window_counts(Tables(spark, tables_dir).tweets)


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the inputs and main stages."""
    t = Tables(spark, tables_dir)
    return A.stage_row_counts(t.tweets, t.timeline, t.landing_lines)


def write_partitioned_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive partitioned by year, window start and keyword; rows per partition read back."""
    t = Tables(spark, tables_dir)
    tweets = t.tweets
    path = run_folder(spark, "partitioned_archive")
    write_partitioned(tweets, path)
    return partition_counts(read_partitioned(spark, path, tweets.schema))


# --- thread analytics ----------------------------------------------------------------------------

def reply_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct replies per founder post and language tag."""
    t = Tables(spark, tables_dir)
    return TH.reply_language_mix(t.tweets, t.timeline)


def top_anchors_by_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten founder posts with the most replies in each year."""
    t = Tables(spark, tables_dir)
    return TH.top_anchors_by_replies(t.tweets, t.timeline)


def silent_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Founder posts without any archived reply."""
    t = Tables(spark, tables_dir)
    return TH.silent_anchors(t.tweets, t.timeline)


def anchor_reply_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies per founder post per UTC day."""
    t = Tables(spark, tables_dir)
    return TH.anchor_reply_timeline(t.tweets, t.timeline)


def reply_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact first and mean reply delay per founder post."""
    t = Tables(spark, tables_dir)
    return TH.reply_delay_stats(t.tweets, t.timeline)


def approx_reply_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched median and 90th percentile reply delay per founder post."""
    t = Tables(spark, tables_dir)
    return TH.approx_reply_delay_quantiles(t.tweets, t.timeline)


def approx_distinct_repliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct replying accounts per founder post."""
    t = Tables(spark, tables_dir)
    return TH.approx_distinct_repliers(t.tweets, t.timeline)


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used words per year in English posts."""
    return TH.top_terms(Tables(spark, tables_dir).tweets)


def top_repliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty accounts replying most to the founder, with their tone."""
    t = Tables(spark, tables_dir)
    return TH.top_repliers(t.tweets, t.timeline, _lexicon(t))


def reply_sentiment_decay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply label totals per founder post and hour since posting."""
    t = Tables(spark, tables_dir)
    return TH.reply_sentiment_decay(t.tweets, t.timeline, _lexicon(t))


def account_tone_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per replying account: replies, anchors answered and the positive share of its sentences."""
    t = Tables(spark, tables_dir)
    return TH.account_tone_profile(t.tweets, t.timeline, _lexicon(t))


def spam_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply texts posted under many distinct ids."""
    t = Tables(spark, tables_dir)
    return TH.spam_texts(t.tweets, t.timeline)


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply label totals per UTC day of posting."""
    t = Tables(spark, tables_dir)
    return TH.daily_sentiment(t.tweets, t.timeline, _lexicon(t))


def keyword_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sentiment of English posts per search keyword."""
    t = Tables(spark, tables_dir)
    return TH.keyword_sentiment(t.tweets, _lexicon(t))


def reply_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics of the English replies, with their main words and tone."""
    t = Tables(spark, tables_dir)
    return T.reply_topics(t.tweets, t.timeline, _lexicon(t))


def coordinated_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts that post equal texts within an hour of each other."""
    return CA.coordinated_accounts(Tables(spark, tables_dir).tweets)


def founder_post_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tone of other English posts in the day before and the day after each founder post."""
    t = Tables(spark, tables_dir)
    return E.founder_post_effect(t.tweets, t.timeline, _lexicon(t))


def lexicon_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of English replies that the lexicon lacks, with their use in labelled sentences."""
    t = Tables(spark, tables_dir)
    return V.lexicon_gaps(t.tweets, t.timeline, t.sentiment_examples, t.lexicon)


def sample_replies_for_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of scored replies, stratified by first label."""
    return TH.sample_for_review(score_replies(spark, tables_dir))


# --- documents -----------------------------------------------------------------------------------

def document_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per Q&A question from its HTML body."""
    t = Tables(spark, tables_dir)
    return D.document_sentiment(t.questions, _lexicon(t))


def answer_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per Q&A answer from its HTML body."""
    t = Tables(spark, tables_dir)
    return D.answer_sentiment(t.answers, _lexicon(t))


def answer_thread_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question, how many answers read positive and negative."""
    t = Tables(spark, tables_dir)
    return D.answer_thread_sentiment(t.answers, _lexicon(t))


def question_sentiment_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals of question labels."""
    t = Tables(spark, tables_dir)
    return D.question_sentiment_by_month(t.questions, _lexicon(t))


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and punctuation tokens of cleaned question bodies."""
    return D.tokenize_text(Tables(spark, tables_dir).questions)


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter-only question tokens."""
    return D.normalize_tokens(Tables(spark, tables_dir).questions)


# --- the trained model ---------------------------------------------------------------------------

def train_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on four fifths of the labelled sentences, save, reload and predict the rest."""
    t = Tables(spark, tables_dir)
    return M.train_and_evaluate(t.sentiment_examples, run_folder(spark, "sentiment_model"))


def tune_sentiment_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated accuracy per smoothing value."""
    return M.tune_smoothing(Tables(spark, tables_dir).sentiment_examples)


def score_with_trained_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply sentence labels from the model trained on all labelled sentences."""
    t = Tables(spark, tables_dir)
    scorer = M.trained_scorer(t.sentiment_examples, run_folder(spark, "sentiment_model"))
    return M.score_with_model(t.tweets, t.timeline, scorer)


def trained_reply_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reply report with the trained model's labels."""
    t = Tables(spark, tables_dir)
    scorer = M.trained_scorer(t.sentiment_examples, run_folder(spark, "sentiment_model"))
    return M.trained_reply_report(t.tweets, t.timeline, scorer)


def scorer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the lexicon and the trained model agree on the reply sentences of each founder post."""
    t = Tables(spark, tables_dir)
    scorer = M.trained_scorer(t.sentiment_examples, run_folder(spark, "sentiment_model"))
    return M.scorer_agreement(t.tweets, t.timeline, _lexicon(t), scorer)
