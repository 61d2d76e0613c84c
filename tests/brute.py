"""Plain-Python statements of the post rules, used to check the Spark jobs.

Each function restates one rule row by row with the standard library, so a
test can compare a distributed result with an independent, obvious version.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

POST_FIELDS = ("user", "tweet", "created_at", "followers_count", "retweet_count", "favorite_count")


def _reject_constant(name):
    raise ValueError(name)


def load_json(payload: bytes | None):
    """('ok', value) or (reason, None) following the record validation rules."""
    if payload is None:
        return "null_payload", None
    try:
        text = bytes(payload).decode("utf-8")
        value = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    return "ok", value


def outcome(payload) -> str:
    status, value = load_json(payload)
    if status != "ok":
        return status
    return "valid" if value.get("tweet") is not None else "no_tweet"


def field_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_fields(payload):
    """Six text fields of a valid record, else None."""
    status, value = load_json(payload)
    if status != "ok" or value.get("tweet") is None:
        return None
    return {f: field_text(value.get(f)) for f in POST_FIELDS}


_ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?Z"
                  r"| (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?)", re.ASCII)
_LEGACY = re.compile(r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct"
                     r"|Nov|Dec) (\d{2}) (\d{2}):(\d{2}):(\d{2}) \+0000 (\d{4})", re.ASCII)


def post_time(text):
    if text is None:
        return None
    m = _ISO.fullmatch(text)
    try:
        if m:
            y, mo, d = int(m[1]), int(m[2]), int(m[3])
            h, mi, s, frac = (m[4], m[5], m[6], m[7]) if m[4] else (m[8], m[9], m[10], m[11])
            micro = int((frac or "").ljust(6, "0"))
            return dt.datetime(y, mo, d, int(h), int(mi), int(s), micro, tzinfo=dt.timezone.utc)
        m = _LEGACY.fullmatch(text)
        if m:
            mo = list(calendar.month_abbr).index(m[2])
            return dt.datetime(int(m[7]), mo, int(m[3]), int(m[4]), int(m[5]), int(m[6]),
                               tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return None


def count(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text, re.ASCII):
        return None
    v = int(text)
    return v if -2 ** 63 <= v < 2 ** 63 else None


def hashtags(tweet):
    return [p for p in (tweet or "").split(" ") if p.startswith("#")]


ASCII = dict(word="a-zA-Z0-9_", space="\t-\r ", digit="0-9", breaks="\n\r\x85  ")


def clean_ascii(text):
    if text is None:
        return ""
    w, s, d, b = ASCII["word"], ASCII["space"], ASCII["digit"], ASCII["breaks"]
    c = text.lower()
    c = re.sub(f"(?:http|www)[^{s}]+", "", c)
    c = re.sub(f"@[{w}]+", "", c)
    c = c.replace("#", "")
    c = re.sub(f"[{d}]", "", c)
    c = re.sub(f"<[^{b}>]*>", "", c)
    c = re.sub(f"[^{w}{s}]", "", c)
    c = re.sub(f"[{s}]+", " ", c)
    return c.strip(" ")


def _is_word(ch):
    import unicodedata
    cat = unicodedata.category(ch)
    return ch == "_" or cat.startswith("L") or cat.startswith("N")


def _is_space(ch):
    import unicodedata
    return ("\t" <= ch <= "\r") or ("\x1c" <= ch <= "\x1f") or ch == "\x85" \
        or unicodedata.category(ch).startswith("Z")


def _is_digit(ch):
    import unicodedata
    return unicodedata.category(ch) == "Nd"


def clean_unicode(text):
    """The training cleaner, written with character predicates instead of regex classes."""
    if text is None:
        return ""
    c = text.lower()
    out, i = [], 0
    # 2: http/www plus a non-empty run of non-space characters
    while i < len(c):
        if c.startswith(("http", "www"), i):
            j = i + (4 if c.startswith("http", i) else 3)
            k = j
            while k < len(c) and not _is_space(c[k]):
                k += 1
            if k > j:
                i = k
                continue
        out.append(c[i])
        i += 1
    c = "".join(out)
    out, i = [], 0
    # 3: @ plus one or more word characters
    while i < len(c):
        if c[i] == "@" and i + 1 < len(c) and _is_word(c[i + 1]):
            i += 1
            while i < len(c) and _is_word(c[i]):
                i += 1
            continue
        out.append(c[i])
        i += 1
    c = "".join(out).replace("#", "")
    c = "".join(ch for ch in c if not _is_digit(ch))                       # 4
    c = re.sub(r"<[^\n>]*>", "", c)                                         # 5
    c = "".join(ch for ch in c if _is_word(ch) or _is_space(ch))            # 6
    collapsed, prev_space = [], False                                       # 7
    for ch in c:
        if _is_space(ch):
            if not prev_space:
                collapsed.append(" ")
            prev_space = True
        else:
            collapsed.append(ch)
            prev_space = False
    return "".join(collapsed).strip(" ")


def strip_stop(cleaned, stop):
    return " ".join(w for w in cleaned.split(" ") if w != "" and w not in stop)


def lexicon(rows):
    """rows of (word, polarity) -> {word: mean polarity}."""
    acc = {}
    for word, pol in rows:
        if pol is None or word is None:
            continue
        key = word.strip().lower()
        if key == "":
            continue
        acc.setdefault(key, []).append(pol)
    return {k: sum(v) / len(v) for k, v in acc.items()}


def polarity(cleaned, lex):
    total = 0.0
    for tok in cleaned.split(" "):
        total += lex.get(tok, 0.0)
    return float(Decimal(repr(total)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))


def polarity_label(p):
    return "positive" if p > 0 else "negative" if p < 0 else "neutral"


def sentiment(cleaned, lex):
    return "unknown" if cleaned == "" else polarity_label(polarity(cleaned, lex))


def engagement(followers, favorites, retweets, sent):
    if followers is None or favorites is None or retweets is None:
        return None
    return float(followers) * (1.0 if sent == "positive" else 0.0) * (float(favorites) + float(retweets))


# --- collector exports -------------------------------------------------------

_KEY = r"(?:'[^'\\]*'|\"[^\"\\]*\")"
_VAL = r"(?:[+-]?[0-9]+|None|True|False|null)"
_WS = r"[ \t\n\r]*"
_PAIR = f"{_KEY}{_WS}:{_WS}{_VAL}"
_DICT = re.compile(f"{_WS}\\{{{_WS}(?:{_PAIR}(?:{_WS},{_WS}{_PAIR})*{_WS},?)?{_WS}\\}}{_WS}")


def metrics_cell(cell):
    """A flat dict literal of integer / None / True / False / null values, else {}."""
    if cell is None or not _DICT.fullmatch(cell):
        return {}
    out = {}
    for key, value in re.findall(f"['\"]([^'\"]*)['\"]{_WS}:{_WS}({_VAL})", cell):
        out[key] = int(value) if re.fullmatch(r"[+-]?[0-9]+", value) else None
    return out


def published(row, run_time="RUN"):
    m = metrics_cell(row["public_metrics"])
    out = {"export_file": row["export_file"], "user": row["username"] or "",
           "tweet": row["text"] or "", "created_at": row["created_at"] or run_time}
    for key, flag in (("followers_count", "followers_filled"), ("retweet_count", "retweets_filled"),
                      ("favorite_count", "favorites_filled")):
        v = m.get(key)
        out[key] = v if v is None or -2 ** 63 <= v < 2 ** 63 else None
        out[flag] = key not in m
    return out


# --- corpus ------------------------------------------------------------------

def decode_target(target):
    return {"0": "NEGATIVE", "2": "NEUTRAL", "4": "POSITIVE"}.get((target or "").strip()) \
        if target is not None else None


def split_of(sentence, seed=42, fraction=0.1):
    import hashlib
    h = int(hashlib.md5(f"{seed}:{sentence}".encode("utf-8")).hexdigest()[:8], 16)
    return "test" if h / 2 ** 32 < fraction else "train"
