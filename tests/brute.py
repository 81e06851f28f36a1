"""Plain-Python versions of page and transcript rules, written from their definitions, for comparison."""

from __future__ import annotations

import html
import json
from collections import OrderedDict
from itertools import groupby

QUOTE = "page-call-detail-transcript-quote"
# The words that mark a question.
WORDS = ["?", "como", "qual", "quando", "onde", "por que", "o que"]


def _element(page: str, name: str, start: int):
    """The next ``name`` element at or after ``start``: its tag, the text up to its closing tag, and the end."""
    opening = page.find(f"<{name}", start)
    tag_end = page.find(">", opening)
    closing = page.find(f"</{name}>", tag_end)
    if min(opening, tag_end, closing) < 0:
        return None
    return page[opening:tag_end], page[tag_end + 1:closing], closing + len(name) + 3


def _without(text: str, first: str, last: str) -> str:
    """``text`` without the stretches from ``first`` to the next ``last`` that hold something in between."""
    kept, at = [], 0
    while (begin := text.find(first, at)) >= 0 and (end := text.find(last, begin + 2)) >= 0:
        if text[begin + 1] == last:
            kept.append(text[at:begin + 1])
            at = begin + 1
            continue
        kept.append(text[at:begin])
        at = end + 1
    return "".join(kept) + text[at:]


def _quotes(page: str, with_name: bool):
    """Walk the page from quote to quote; each takes the next name, if asked for, and the next paragraph."""
    at = 0
    while (at := page.find(f"<{QUOTE}", at)) >= 0:
        tag_end = page.find(">", at)
        tag = page[at:tag_end]
        at = tag_end + 1
        if 'data-cue-id="' not in tag:
            continue
        name = ""
        if with_name:
            cite = _element(page, "cite", at)
            if cite is None:
                return
            name, at = cite[1].strip(), cite[2]
        paragraph = _element(page, "p", at)
        if paragraph is None:
            return
        at = paragraph[2]
        yield tag.split('data-cue-id="')[1].split('"')[0], name, _without(paragraph[1], "<", ">")


def cues(page: str):
    return [(cue, name, _without(text, "&", ";").strip()) for cue, name, text in _quotes(page, True)]


def previews(page: str, n: int = 10):
    return [(cue, text.strip()) for cue, _, text in _quotes(page, False)][:n]


def payload(page: str):
    _, found, rest = page.partition('data-page="')
    value, closed, _ = rest.partition('"')
    try:
        data = json.loads(html.unescape(value)) if found and closed else None
    except ValueError:
        return None
    return data if isinstance(data, dict) else None


def speaker_totals(utterances):
    out = OrderedDict()
    for u in utterances:
        s = out.setdefault(u["speaker"], [u["channel"], 0, 0])
        s[1] += u["end"] - u["start"]
        s[2] += 1
    return out


def questions(utterances):
    """Speaker and text of what contains a question word; long texts end in dots after 150 characters."""
    said = [(u["speaker"], u["text"]) for u in utterances if u["text"]]
    asked = [(who, text) for who, text in said if any(word in text.lower() for word in WORDS)]
    return [(who, text if len(text) <= 150 else f"{text[:150]}...") for who, text in asked]


def turns(cue_rows):
    out = []
    pos = 0
    for name, grp in groupby(cue_rows, key=lambda c: c[1]):
        grp = list(grp)
        out.append((name, pos, len(grp), "\n".join(f"[{c[0]}] {c[2]}" for c in grp)))
        pos += len(grp)
    return out
