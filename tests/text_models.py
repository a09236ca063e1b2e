"""Plain-Python models of the text operators, written from their definitions.

Tests run the Spark expressions and these models over the same rows and compare. The
models work word by word on Python strings, independent of the regular expressions the
library uses.
"""

from __future__ import annotations

import re
import string

PUNCT = set(string.punctuation)
WS = " \t\n\r\f\v"
LINE_TERMINATORS = "\n\r\u0085\u2028\u2029"


def rtrim_spaces(s):
    return s.rstrip(" ")


def words(s):
    return rtrim_spaces(s).split(" ")


def lowercase(s):
    return None if s is None else s.lower()


def squeeze(s):
    if s is None:
        return None
    s = s.strip(" ")
    return re.sub(r"[ \t\n\r\f\v]{2,}", " ", s)


def drop_short_words(s, n=3):
    if s is None:
        return None
    return " ".join(w for w in words(s) if len(w) > n)


def strip_leading_digits(s):
    if s is None:
        return None
    i = 0
    while i < len(s) and s[i] in "0123456789":
        i += 1
    return s[i:]


def replace_digits(s):
    return None if s is None else "".join(ch for ch in s if ch not in "0123456789")


def blank_digit_words(s):
    if s is None:
        return None
    return " ".join("" if any(ch in "0123456789" for ch in w) else w for w in words(s))


def punctuation_to_space(s):
    return None if s is None else "".join(" " if ch in PUNCT else ch for ch in s)


def split_camel(s):
    if s is None:
        return None
    out = []
    for w in words(s):
        pieces = []
        i = 0
        while i < len(w):
            if "A" <= w[i] <= "Z":
                j = i + 1
                while j < len(w) and not ("A" <= w[j] <= "Z"):
                    j += 1
                if j > i + 1:
                    pieces.append(w[i:j])
                    i = j
                    continue
            i += 1
        out.append(" ".join(pieces) if pieces else w)
    return " ".join(out)


def remove_characters(s, chars=("ç", "ñ")):
    return None if s is None else "".join(ch for ch in s if ch not in chars)


def blank_words(s, listed=("good", "bad")):
    if s is None:
        return None
    return " ".join("" if w in listed else w for w in words(s))


def remove_non_ascii(s):
    return None if s is None else "".join(ch for ch in s if ord(ch) < 128)


def remove_phrases(s, phrases=("good bye", "bad", "friend")):
    if s is None:
        return None
    out = []
    i = 0
    while i < len(s):
        for p in phrases:
            if p and s.startswith(p, i):
                i += len(p)
                break
        else:
            out.append(s[i])
            i += 1
    return "".join(out)


def strip_html(s, tokens=("&bnsp;",)):
    if s is None:
        return None
    out = []
    i = 0
    while i < len(s):
        tok = next((t for t in tokens if t and s.startswith(t, i)), None)
        if tok:
            i += len(tok)
            continue
        if s[i] == "<":
            j = i + 1
            while j < len(s) and s[j] != ">" and s[j] not in LINE_TERMINATORS:
                j += 1
            if j < len(s) and s[j] == ">":
                i = j + 1
                continue
        out.append(s[i])
        i += 1
    return "".join(out)


def strip_edge_quotes(s):
    if s is None:
        return None
    if s.startswith("'"):
        s = s[1:]
    if s.endswith("'"):
        s = s[:-1]
    return s


_HOST = re.compile(r"(?:https?://|site:)?([a-z0-9]+(?:[-.][a-z0-9]+)*)\.([a-z]{2,5})(?::[0-9]{1,5})?(?:/(?s:.*))?")


def is_url(w):
    m = _HOST.fullmatch(w)
    if not m:
        return False
    host = m.group(1)
    joins = sum(1 for ch in host if ch in "-.") + 1
    return joins <= 127


def domain(w):
    body = re.sub(r"^(?:https?://|site:)", "", w)
    host = re.match(r"[a-z0-9.-]+", body).group(0)
    labels = host.split(".")
    if len(labels) < 3:
        return labels[0]
    if labels[-2] == "co":
        return labels[-3]
    return labels[-2]


def remove_urls(s):
    if s is None:
        return None
    return " ".join("" if is_url(w) else w for w in words(s))


def urls_to_domain(s, capitalize=False):
    if s is None:
        return None
    out = []
    for w in words(s):
        if is_url(w):
            d = domain(w)
            out.append(d[:1].upper() + d[1:] if capitalize else d)
        else:
            out.append(w)
    return " ".join(out)


IS_STEMS = {"it", "he", "she", "that", "what", "where", "who", "how", "there", "here"}


def resolve_contractions(s):
    if s is None:
        return None
    ws = words(s)
    out = []
    for i, w in enumerate(ws):
        nxt = next((x for x in ws[i + 1 :] if x != ""), None)
        past = nxt is not None and nxt.lower().endswith("ed")
        lw = w.lower()
        if lw.endswith("'d"):
            out.append(w[:-2] + (" had" if past else " would"))
        elif lw.endswith("'s") and lw != "let's":
            stem = w[:-2]
            if past:
                out.append(stem + " has")
            elif stem.lower() in IS_STEMS:
                out.append(stem + " is")
            else:
                out.append(stem)
        else:
            out.append(w)
    return " ".join(out)


def replace_words(s, mapping):
    if s is None:
        return None
    return " ".join(mapping.get(w, w) if w else w for w in words(s))


def first_entries(rows):
    """rows: (entry_no, key, value); earliest entry per non-empty key."""
    best = {}
    for no, k, v in sorted(rows):
        if k and k not in best:
            best[k] = v
    return best


def preprocess(s):
    if s is None:
        return None
    s = lowercase(s)
    s = drop_short_words(s, 3)
    s = strip_leading_digits(s)
    s = replace_digits(s)
    s = blank_digit_words(s)
    s = punctuation_to_space(s)
    return squeeze(s)


def clean(s, contractions, slang):
    s = resolve_contractions(s)
    s = replace_words(s, contractions)
    s = split_camel(s)
    s = remove_characters(s)
    s = blank_words(s)
    s = remove_non_ascii(s)
    s = remove_phrases(s)
    s = strip_html(s)
    s = strip_edge_quotes(s)
    s = replace_words(s, slang)
    return remove_urls(s)


def tokenize(s):
    """Lower-case and split at each whitespace character; trailing empties dropped."""
    if s is None:
        return None
    parts = re.split(r"[ \t\n\r\f\v]", s.lower())
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and s != "":
        return []
    return parts
