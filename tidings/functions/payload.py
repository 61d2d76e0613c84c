"""Post record payloads: JSON objects of six post fields, carried as bytes.

A record is valid when its payload is UTF-8 JSON whose top level is an object
holding a non-null ``tweet``. The standard is strict: single quotes, raw control
characters, ``NaN`` and text after the object are errors. One parse checks a payload
and extracts its fields as text: strings are unescaped, nested values come back
as JSON text, and the last of repeated keys counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POST_FIELDS = ("user", "tweet", "created_at", "followers_count", "retweet_count", "favorite_count")

NULL_PAYLOAD, NOT_JSON, NOT_OBJECT, NO_TWEET, VALID = (
    "null_payload", "not_json", "not_object", "no_tweet", "valid")


def payload_text(payload: Column) -> Column:
    """Payload bytes as a string, without validation (cheap)."""
    return payload.cast("string")


def readable_payload(payload: Column) -> Column:
    """Payload decoded as UTF-8 with invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(payload: Column, kind: str) -> Column:
    """The payload parsed as one JSON value of the type ``kind``, in an array of one element, null if it isn't one.

    It is read as the first of two values in a list. The second, the payload's checksum, shows
    that the payload neither closes the list nor brings further values.
    """
    text, last = payload.cast("string"), F.xxhash64(payload).cast("string")
    pair = F.concat(F.lit("["), F.when(F.is_valid_utf8(text), text), F.lit(',{"end of payload":"'), last, F.lit('"}]'))
    end = (lambda value: F.get_json_object(value, "$['end of payload']")) if kind == "string" else (
        lambda value: value["end of payload"])
    return F.transform(F.array(F.from_json(pair, f"array<{kind}>", STRICT)),
                       lambda values: F.when((F.size(values) == 2) & (end(F.get(values, F.lit(1))) == last), F.get(values, F.lit(0))))


def post_fields(payload: Column, fields=POST_FIELDS) -> Column:
    """The fields of a JSON object as a struct, null for anything else.

    It is a generator with one row for each row: Spark then doesn't repeat the
    parse for filters on the fields.
    """
    kinds = ", ".join(f"`{name}`: string" for name in (*fields, "end of payload"))
    named = lambda post: F.when(post.isNotNull(), F.struct(*[post[name].alias(name) for name in fields]))
    return F.explode(F.transform(_parsed(payload, f"struct<{kinds}>"), named))


def rejection_reason(payload: Column, post: Column) -> Column:
    """Why a record yields no post, or ``valid``; ``post`` comes from :func:`post_fields`.

    Only records without an object are parsed again, as any JSON value.
    """
    value = F.get(_parsed(payload, "string"), F.lit(0))
    is_null = payload.cast("string").rlike("^[ \\t\\r\\n]*null[ \\t\\r\\n]*\\z")
    return (F.when(payload.isNull(), F.lit(NULL_PAYLOAD))
            .when(post["tweet"].isNotNull(), F.lit(VALID))
            .when(post.isNotNull(), F.lit(NO_TWEET))
            .when(value.isNotNull() | is_null, F.lit(NOT_OBJECT))
            .otherwise(F.lit(NOT_JSON)))
