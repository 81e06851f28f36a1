"""The Snowball stemmer for Portuguese.

Verb forms, plurals, genders and derived nouns of a word get one stem.  Suffixes
are only removed within regions of the word: RV leaves the first syllable alone,
R1 starts after the first vowel and consonant, R2 after the next ones in R1.
"""

from __future__ import annotations

import re
from functools import lru_cache

#: Words whose stems a Python worker remembers; the commonest ones recur, so more of them cost memory and save little.
REMEMBERED_WORDS = 1 << 15

_V = "aeiouáéíóúâêô"
_RV = re.compile(rf"^(?:.[^{_V}].*?[{_V}]|[{_V}]{{2}}.*?[^{_V}]|[^{_V}][{_V}].)")
_R = re.compile(rf"[{_V}][^{_V}]")

#: Endings of derived words that go if they lie in R2.
DERIVED = """
eza ezas ico ica icos icas ismo ismos ável ível ista istas oso osa osos osas amento amentos imento imentos
adora ador aça~o adoras adores aço~es ante antes ância
""".split()
#: Endings that go with certain endings before them, if these lie in R2 too.
STACKED = {
    "mente": ("ante", "avel", "ível"),
    "idade": ("abil", "ic", "iv"),
    "idades": ("abil", "ic", "iv"),
    "iva": ("at",), "ivo": ("at",), "ivas": ("at",), "ivos": ("at",),
}
#: Endings that another one takes the place of.
REPLACED = {"logia": "log", "logias": "log", "uça~o": "u", "uço~es": "u", "ência": "ente", "ências": "ente"}
#: Endings of verbs, which go if they lie in RV.
VERBAL = """
ada ida ia aria eria iria ará ara erá era irá ava asse esse isse aste este iste ei arei erei irei am iam ariam eriam iriam
aram eram iram avam em arem erem irem assem essem issem ado ido ando endo indo ara~o era~o ira~o ar er ir as adas idas ias
arias erias irias arás aras erás eras irás avas es ardes erdes irdes ares eres ires asses esses isses astes estes istes is
ais eis íeis aríeis eríeis iríeis áreis areis éreis ereis íreis ireis ásseis ésseis ísseis áveis ados idos ámos amos íamos
aríamos eríamos iríamos áramos éramos íramos ávamos emos aremos eremos iremos ássemos êssemos íssemos imos armos ermos irmos
eu iu ou ira iras
""".split()


def _endings(*names: str) -> re.Pattern:
    return re.compile(f"(?:{'|'.join(names)})$")


_STANDARD = _endings(*DERIVED, *STACKED, *REPLACED, "amente", "ira", "iras")
_VERB = _endings(*VERBAL)


def _standard(word: str, r1: int, r2: int, rv: int) -> str:
    """The word without the ending of a derived word; the longest that fits decides."""
    found = _STANDARD.search(word)
    if not found:
        return word
    ending, at = found[0], found.start()
    if ending in ("ira", "iras"):
        return word[:at] + "ir" if at >= rv and word[:at].endswith("e") else word
    if ending == "amente":
        if at < r1:
            return word
        for before in ("ativ", "iv", "os", "ic", "ad"):
            if word[:at].endswith(before) and at - len(before) >= r2:
                return word[: at - len(before)]
        return word[:at]
    if at < r2:
        return word
    for before in STACKED.get(ending, ()):
        if word[:at].endswith(before) and at - len(before) >= r2:
            return word[: at - len(before)]
    return word[:at] + REPLACED.get(ending, "")


@lru_cache(REMEMBERED_WORDS)
def portuguese_stem(word: str) -> str:
    """The stem of a word in lower case."""
    word = word.replace("ã", "a~").replace("õ", "o~")
    start = _RV.match(word)
    rv = start.end() if start and len(word) > 2 else len(word)
    first = _R.search(word)
    r1 = first.end() if first else len(word)
    second = _R.search(word, r1)
    r2 = second.end() if second else len(word)
    stem = _standard(word, r1, r2, rv)
    if stem == word:
        verb = _VERB.search(word, min(rv, len(word)))
        stem = word[: verb.start()] if verb else word
    if stem != word:
        if stem.endswith("ci") and len(stem) - 1 >= rv:
            stem = stem[:-1]
    else:
        rest = re.search(r"(?:os|[aioáíó])$", stem)
        if rest and rest.start() >= rv:
            stem = stem[: rest.start()]
    if stem[-1:] in ("e", "é", "ê") and len(stem) - 1 >= rv:
        stem = stem[:-1]
        if stem.endswith(("gu", "ci")) and len(stem) - 1 >= rv:
            stem = stem[:-1]
    elif stem.endswith("ç"):
        stem = stem[:-1] + "c"
    return stem.replace("a~", "ã").replace("o~", "õ")
