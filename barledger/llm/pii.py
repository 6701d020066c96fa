"""Personal data in text: strict patterns, and candidates judged by boosted trees.

Strict patterns are always reported. Beside them, loose generators propose
overlapping spans such as numbers in odd groupings or spelled-out addresses.
Boosted trees score each candidate by its format and the words around it, and a
threshold calibrated on held-out candidates selects those to report.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barledger.llm.boosting import BoostedTrees
from barledger.llm.spans import SPANS, in_order, overlap_test

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "number", "contact"]
TRAIN_DOCUMENTS = 5000
TRAIN_CANDIDATES = 20_000
MIN_PRECISION = 0.98

_LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Like the plain pattern, as no address can start inside a run of digits that failed from its start.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_NUMBER = re.compile(r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){5,40}")
_CONTACT = re.compile(r"[\w.+-]{1,64}(?:@|\x20?[(\[]at[)\]]\x20?)[\w-]{1,64}(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[\w-]{1,64})*")
_DOT = re.compile(r"\.|[(\[]dot[)\]]")
_WORD = re.compile(r"[^\W\d_]{2,20}")
_GAP = re.compile(r"(?<=[^\W\d])\x20(?=[^\W\d])")
_DATE = re.compile(r"(?:19|20)[0-9]{2}([./-]?)[01][0-9]\1[0-3][0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2}")
_CUES = re.compile(r"(tel|phone|call|mobile|fax)|(card|visa|credit|account|iban)|(mail|contact|write|address)|(ip|host|server)",
                   re.ASCII | re.IGNORECASE)

# Ways to write phone numbers that the strict pattern misses; # is any digit, N any but 0.
PHONE_FORMS = """
(N##) ###-####|(N##)###-####|N##-###-####|N##.###.####|N## ### ####|N##/###-####|1-N##-###-####|1 (N##) ###-####
0N# #######|0N#/#######|0N#-#######|0N## #######|0N##/#######|0N##-#######|0N### ######|(0N##) #######|0N##/### ## ##
0N# #### ####|0N## ### ####|(0N#) #### ####|0N ## ## ## ##|0N.##.##.##.##|0N ### ## ##|0N-####-####
00NN N## #######|00NN (0)N## #######|NN N## ### ####
""".strip().replace("\n", "|").split("|")
CARD_FORMS = ["####.####.####.####", "####/####/####/####", "####  ####  ####  ####"]
# Dates, times, prices, quantities, versions, serial and book numbers; Y is a year, M a month, D a day.
OTHER_FORMS = """
Y-M-D|D.M.Y|M/D/Y|D/M/Y|Y/M/D|D-M-Y|YMD|Y-M-D ##|D.M.Y ##|Y-Y|Y/Y|Y-M-D - Y-M-D|Y Y Y
$N###.##|$N#.###.###|€N## ###|€ N#.###.##|£N#####|N###.##|N## ###|N# ### ###|N ### ###|N## ### ###|N.###.###|N##.###.###
N#####|N######|N#######|N#########|N###########|N###############|0.######|N.######|N#.######|N#.#.#####.###|N.#.#.#.#.#
N##-N##|N###-N###|N#-N# N#-N#|N#/N#/N#|#N N# N# N#|Y-######|97#-#-##-######-#|97#-#-####-####-#
""".strip().replace("\n", "|").split("|")
# Ways to write @ and the dots after it that the strict pattern misses.
ADDRESS_FORMS = [(" (at) ", " (dot) "), (" [at] ", " [dot] "), ("(at)", "(dot)"), ("[at]", "[dot]"), ("(at)", "."),
                 (" (at) ", "."), (" [at] ", "."), ("[at]", "."), ("@", " (dot) "), ("@", "[dot]")]
PLACES = 20


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, each found from its @ so that long words cost no more than their length."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def strict_spans(text: str) -> list[tuple[str, int, int, None]]:
    """E-mail and IPv4 addresses, card numbers with a right check digit, and international phone numbers."""
    found = [("email", s, e, None) for s, e in _emails(text)]
    if not _DIGITS.search(text):
        return found
    found += [("ip", m.start(), m.end(), None) for m in _IP.finditer(text)
              if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if _is_card(digits):
                found.append(("card", m.start(), m.end(), None))
    found += [("phone", m.start(), m.end(), None) for m in _PHONE.finditer(text)
              if 9 <= len(_DIGITS.findall(m[0])) <= 15]
    return found


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Loose spans that may be personal data; they may overlap each other and the strict ones."""
    found = [("number", m.start(), m.end()) for m in _NUMBER.finditer(text)]
    if "@" in text or "at)" in text or "at]" in text:
        found += [("contact", m.start(), m.end()) for m in _CONTACT.finditer(text)]
    return found


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a span and cues in the 30 characters on either side."""
    span = text[start:end]
    groups = re.findall("[0-9]+", span)
    sizes = [len(g) for g in groups] or [0]
    cues = [0.0] * 4
    for m in _CUES.finditer(text[max(0, start - 30):start] + "\n" + text[end:end + 30]):
        cues[m.lastindex - 1] = 1.0
    before, after = text[max(0, start - 1):start], text[end:end + 1]
    digits = "".join(groups)
    domain = re.split(r"@|at[)\]]", span, maxsplit=1)[-1] if kind == "contact" else ""
    return [float(kind == "contact"), len(span), sum(sizes), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1],
            *[span.count(c) for c in "+-. (/@"], float(before.isalnum()), float(after.isalnum()),
            float(_unit(text, start) != ""), float(span.lstrip("(+")[:1] == "0"), float(_is_card(digits)),
            float(_DATE.match(span) is not None), len(_DOT.findall(domain)), *cues]


def _unit(text: str, start: int) -> str:
    """Currency or number sign before a span, with or without a space between; empty without one."""
    sign = text[max(0, start - 2):start].rstrip()[-1:]
    return sign if sign in ("$", "€", "£", "#") else ""


def _is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and luhn(digits)


def _fill(form: str, rng: Random) -> str:
    """A number written in a form, with digits drawn by ``rng``."""
    draw = {"#": lambda: str(rng.randrange(10)), "N": lambda: str(rng.randrange(1, 10)), "Y": lambda: str(rng.randrange(1900, 2100)),
            "M": lambda: f"{rng.randrange(1, 13):02}", "D": lambda: f"{rng.randrange(1, 29):02}"}
    return "".join(draw[c]() if c in draw else c for c in form)


def _clearly_other(text: str, start: int, end: int) -> bool:
    """Whether a number is part of a longer code, a price or a date, or too long for a phone and no card."""
    digits = "".join(_DIGITS.findall(text, start, end))
    return (text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum() or _unit(text, start) != ""
            or _DATE.fullmatch(text, start, end) is not None or (len(digits) > 15 and not _is_card(digits)))


def examples(text: str) -> list[tuple[list[float], bool]]:
    """Features of candidates that are known to be personal data or known not to be.

    Where an address, phone or card number stands, loose forms that no strict
    pattern matches take its place: these are the examples. Counter-examples are
    other numbers and word pairs put between words elsewhere in the text, and the
    text's own numbers that are clearly something else. Own candidates that could
    be either are left out. At most ``PLACES`` places of a text are used.
    """
    strict, rng = strict_spans(text), Random(zlib.crc32(text.encode("utf-8", "replace")))
    taken = overlap_test(strict)
    out = [(features(text, *c), False) for c in candidates(text)
           if c[0] == "number" and not taken(c[1], c[2]) and _clearly_other(text, c[1], c[2])]

    def put(form: str, start: int, end: int, personal: bool) -> None:
        before = text[max(0, start - 31):start]
        near, first, last = before + form + text[end:end + 31], len(before), len(before) + len(form)
        known = overlap_test(strict_spans(near))
        for kind, s, e in candidates(near):
            if ((s, e) == (first, last) if personal else first <= s and e <= last) and not known(s, e):
                out.append((features(near, kind, s, e), personal))

    places = [s for s in strict if s[0] != "ip"]
    if not places:
        return out
    words = _WORD.findall(text) or ["word"]
    gaps = [m.start() for m in _GAP.finditer(text)] or [len(text)]
    for kind, start, end, _ in rng.sample(places, min(PLACES, len(places))):
        if kind == "card":
            digits = "".join(_DIGITS.findall(text, start, end))
            for form in CARD_FORMS if len(digits) == 16 else []:
                put(form.replace("#", "{}").format(*digits), start, end, True)
            continue
        address = text[start:end] if kind == "email" else f"{rng.choice(words)}@{rng.choice(words)}.com"
        name, domain = address.split("@", 1)
        for form in PHONE_FORMS:
            put(_fill(form, rng), start, end, True)
        for at, dot in ADDRESS_FORMS:
            put(name + at + domain.replace(".", dot), start, end, True)
        pairs = [rng.choice(words) + at + rng.choice(words) for at in (" (at) ", " [at] ", "(at)", "[at]", "@")]
        for form in [*[_fill(f, rng) for f in OTHER_FORMS], *pairs]:
            gap = rng.choice(gaps)
            put(f" {form}", gap, gap, False)
    return out


@dataclass
class CandidateModel:
    """Trees and the probability from which a candidate is reported; None reports none."""

    trees: BoostedTrees | None
    threshold: float


def train_candidate_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          max_documents: int = TRAIN_DOCUMENTS, max_candidates: int = TRAIN_CANDIDATES,
                          min_precision: float = MIN_PRECISION) -> CandidateModel:
    """Learns what personal data looks like from the candidates of about ``max_documents`` documents.

    What is personal data and what is not comes from ``examples``. Every fifth
    candidate is held out; the threshold is the lowest at which ``min_precision``
    of the held-out candidates above it are examples. At most ``max_candidates`` candidates, chosen by hash, are used.
    """
    share = min(1.0, max_documents / max(1, docs.count()))
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit("candidates")), F.lit(1 << 30)) / float(1 << 30)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame([row for text in pdf["text"] for row in examples(text)], columns=["x", "y"])

    table = (docs.where((place < share) & F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
             .mapInPandas(describe, "x array<double>, y boolean")
             .orderBy(F.xxhash64("x", "y")).limit(max_candidates).toPandas())
    if table["y"].nunique() < 2:
        return CandidateModel(None, 1.0)
    x, y = np.stack(table["x"].to_numpy()), table["y"].to_numpy(float)
    held = np.arange(len(y)) % 5 == 0
    trees = BoostedTrees().fit(x[~held], y[~held])
    p = trees.predict(x[held])
    order = np.argsort(-p)
    precision = np.cumsum(y[held][order]) / np.arange(1, held.sum() + 1)
    good = np.flatnonzero(precision >= min_precision)
    return CandidateModel(trees, max(0.5, float(p[order][good[-1]]))) if len(good) else CandidateModel(None, 1.0)


def pii_column(text: Column, model: CandidateModel) -> Column:
    """Personal data in each text as an array of spans; empty for null and empty texts.

    Strict kinds come as found. ``number`` and ``contact`` are candidates that the
    model selects and that overlap no strict span; their detail is the probability.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        found, loose, rows = [], [], []
        for i, text in enumerate(texts):
            text = text or ""
            strict = strict_spans(text)
            found.append(strict)
            if model.trees:
                taken = overlap_test(strict)
                for c in candidates(text):
                    if not taken(c[1], c[2]):
                        loose.append((i, c))
                        rows.append(features(text, *c))
        if rows:
            for (i, c), p in zip(loose, model.trees.predict(np.array(rows))):
                if p >= model.threshold:
                    found[i].append((*c, f"{p:.3f}"))
        return pd.Series([[dict(zip(("kind", "start", "end", "detail"), s)) for s in in_order(f, KINDS)] for f in found],
                         dtype=object)
    return spans(text)
