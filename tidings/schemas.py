"""Explicit schemas of the input tables and of the tables the jobs write.

Reading with a fixed schema keeps scans free of inference passes and makes a
stream's schema independent of whatever files happen to be present.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POST_MESSAGES = _struct(("topic", S), ("msg_partition", I), ("msg_offset", L),
                        ("broker_ts", TS), ("payload", T.BinaryType()))

SERVICE_REPLIES = _struct(("msg_partition", I), ("msg_offset", L), ("status", I),
                          ("body", S), ("replied_at", TS))

EXPORT_COLUMNS = ("export_file", "author", "author_id", "conversation_id", "created_at", "geo",
                  "id", "lang", "location", "name", "profile_image_url", "public_metrics",
                  "reply_settings", "source", "text", "username", "verified")
POST_EXPORTS = _struct(*[(c, S) for c in EXPORT_COLUMNS])

PUBLIC_METRICS = _struct(("retweet_count", L), ("reply_count", L), ("like_count", L),
                         ("quote_count", L), ("bookmark_count", L), ("impression_count", L))
SEARCH_POST = _struct(("id", S), ("text", S), ("created_at", S), ("lang", S), ("source", S),
                      ("public_metrics", PUBLIC_METRICS), ("geo", S), ("conversation_id", S),
                      ("reply_settings", S), ("author_id", S))
SEARCH_USER = _struct(("id", S), ("username", S), ("name", S), ("verified", B),
                      ("profile_image_url", S), ("location", S))
SEARCH_RESPONSES = _struct(("response_id", L), ("fetched_at", TS), ("query", S), ("status", I),
                           ("data", T.ArrayType(SEARCH_POST)),
                           ("includes", _struct(("users", T.ArrayType(SEARCH_USER)))))

TRAINING_POSTS = _struct(("line_no", L), ("target", S), ("text", S))

CLASSIFIER_OUTPUTS = _struct(("output_id", L), ("line_no", L), ("model", S), ("label", S),
                             ("score", D), ("logits", T.ArrayType(D)), ("scored_at", TS))

SENTIMENT_LEXICON = _struct(("word", S), ("polarity", D), ("subjectivity", D))

STOP_WORDS = _struct(("word", S), ("lang", S))

TABLES = {
    "post_messages": POST_MESSAGES,
    "service_replies": SERVICE_REPLIES,
    "post_exports": POST_EXPORTS,
    "search_responses": SEARCH_RESPONSES,
    "training_posts": TRAINING_POSTS,
    "classifier_outputs": CLASSIFIER_OUTPUTS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "stop_words": STOP_WORDS,
}

# The enriched store: one row per valid post record.
ENRICHED = _struct(("msg_partition", I), ("msg_offset", L), ("user", S), ("tweet", S),
                   ("created_at", TS), ("followers_count", L), ("retweet_count", L),
                   ("favorite_count", L), ("hashtags", T.ArrayType(S)), ("cleaned_tweet", S),
                   ("sentiment", S), ("engagement", D))
