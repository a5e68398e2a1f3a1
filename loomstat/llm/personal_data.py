"""Find personal data in texts by weak supervision.

Exact patterns give the certain spans: e-mail addresses, IPv4 addresses, card
numbers that pass the Luhn check, and international phone numbers.  Looser
patterns propose more: long account numbers, local phone numbers and spelled-out
e-mail addresses.  Four labelers vote on every span, for, against or not at all:

- shape: is it grouped the way people write such data?
- check: do check digits and number plans allow it?
- gazetteer: is it of a known card issuer, country code or mail host?
- context: do the words before it speak of personal data, or of orders and versions?

Expectation-maximisation estimates from the votes alone how reliable each labeler
is.  A logistic regression is trained on the resulting probabilities and decides
which proposed spans count.  Both work on the counts of distinct vote patterns, of
which there are at most a few hundred, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.rows import arrow_batches, arrow_rows
from loomstat.session import scratch_dir
from loomstat.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "local_phone", "spelled_email")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
_SPELLED = re.compile(r"([A-Za-z0-9._-]{1,64})(?: at | ?[\[(]at[\])] ?)([A-Za-z0-9-]{1,64})$")
_SPELLED_END = re.compile(r"(?: dot | ?[\[(]dot[\])] ?)(?:com|org|net|edu|io|de|fr|es)\b")
_ANY = re.compile(r"[0-9@]")

_ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65|35")
_COUNTRY_CODES = re.compile(r"\+(?:1|7|20|27|3[0-46-9]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])")
_MAIL_HOSTS = re.compile(r"(?:gmail|googlemail|yahoo|hotmail|outlook|icloud|gmx|web|aol|proton|mail)\b|mail", re.I)
_PERSONAL = re.compile(r"\b(?:card|account|iban|phone|tel|call|mobile|fax|contact|e-?mail|mail|write to|reach)\b", re.I)
_IMPERSONAL = re.compile(r"\b(?:order|invoice|version|isbn|serial|model|total|sum|page|part|id|hash|token)\b", re.I)


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each ``@`` outwards so that long words are read once."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last
        at = text.find("@", last)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Certain spans as (start, index in KINDS, end), sorted; end is exclusive."""
    if not _ANY.search(text):
        return []
    found = [(s, 0, e) for s, e in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def proposed_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Looser spans that touch no certain one."""
    found = []
    if _ANY.search(text):
        found += [(m.start(), 4, m.end()) for m in _DIGITS.finditer(text)
                  if 12 <= len(m[0].replace(" ", "").replace("-", "")) <= 19]
        found += [(m.start(), 5, m.end()) for m in _LOCAL_PHONE.finditer(text)]
    for end in _SPELLED_END.finditer(text):
        start = _SPELLED.search(text, max(0, end.start() - 140), end.start())
        if start:
            found.append((start.start(), 6, end.end()))
    free, taken, i = [], sorted((s, e) for s, _, e in base), 0
    reach = 0
    for start, kind, end in sorted(found):
        while i < len(taken) and taken[i][0] < end:
            reach = max(reach, taken[i][1])
            i += 1
        if reach <= start:
            free.append((start, kind, end))
    return free


def votes(text: str, start: int, kind: int, end: int) -> str:
    """The labelers' votes on a span, each ``+``, ``-`` or ``0``."""
    span, name = text[start:end], KINDS[kind]
    digits = re.sub(r"[^0-9]", "", span)
    before = text[max(0, start - 40):start]
    shape = check = known = "0"
    if name in ("card", "account"):
        shape = "+" if re.fullmatch(r"[0-9]{15,16}|(?:[0-9]{4}[ -]){3}[0-9]{4}", span) else "-"
        check = "+" if luhn(digits) else "-"
        known = "+" if _ISSUERS.match(digits) else "-"
    elif name in ("phone", "local_phone"):
        shape = "+" if re.search(r"[ ()-]", span) else "0"
        check = "-" if name == "local_phone" and (digits[0] in "01" or digits[3] in "01") else "+"
        known = "+" if _COUNTRY_CODES.match(span) else "0"
    elif name in ("email", "spelled_email"):
        shape = "+" if re.search(r"[@\[(]", span) else "-"
        known = "+" if _MAIL_HOSTS.search(span) else "0"
    elif name == "ip":
        shape = "+"
        check = "-" if span.startswith(("0.", "127.")) else "+"
    context = "+" if _PERSONAL.search(before) else "-" if _IMPERSONAL.search(before) else "0"
    return shape + check + known + context


def estimate_truth(patterns: list[str], counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Probability that spans with each vote pattern are personal data, by expectation-maximisation.

    Labelers are taken to err independently of each other.  Each one's chances of
    every vote, given the truth, are estimated along with the truth, starting from
    the balance of votes and smoothed so that no vote is ever impossible.
    """
    vote = np.array([["-0+".index(v) for v in p] for p in patterns])
    truth = 1 / (1 + np.exp(-1.5 * (vote - 1).sum(1)))
    for _ in range(steps):
        weight = np.stack([counts * (1 - truth), counts * truth])
        prior = (weight.sum(1) + 1) / (counts.sum() + 2)
        logs = np.log(prior)[:, None].repeat(len(patterns), 1)
        for k in range(vote.shape[1]):
            chance = np.stack([np.bincount(vote[:, k], w, 3) for w in weight]) + 1
            chance /= chance.sum(1, keepdims=True)
            logs += np.log(chance[:, vote[:, k]])
        truth = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return truth


def train_span_classifier(patterns: list[str], counts: np.ndarray, truth: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression from votes to the estimated truth; returns each pattern's probability."""
    inputs = np.array([[v == s for v, s in product(p, "-+")] + [True] for p in patterns], float)
    weights, share = np.zeros(inputs.shape[1]), counts / counts.sum()
    for _ in range(steps):  # Newton steps settle within a few rounds; the small ridge keeps them finite
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (share * (guess - truth)) + 1e-3 * weights
        curve = (inputs * (share * guess * (1 - guess))[:, None]).T @ inputs + 1e-3 * np.eye(len(weights))
        move = np.linalg.solve(curve, slope)
        weights -= move
        if np.abs(move).max() < 1e-6:
            break
    return 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("votes", pa.string())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(_SPAN))])


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with ``spans``: (start, kind, end, votes), sorted, in characters.

    ``kind`` indexes ``KINDS``.  Certain spans are always there; proposed ones when
    the trained classifier gives them a half or more.  A null or empty text has no
    spans, and equal texts have equal spans.  The texts are read once; the spans
    found are stored under the session's checkpoint folder.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for doc_id, text in arrow_rows(batches):
                text = text or ""
                base = base_spans(text)
                yield doc_id, [{"start": s, "kind": k, "end": e, "votes": votes(text, s, k, e)}
                               for s, k, e in sorted(base + proposed_spans(text, base))]

        yield from arrow_batches(found(), _FOUND)

    path = scratch_dir(docs.sparkSession, "personal-data-spans")
    docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(search, "doc_id long, spans array<struct<start:long,kind:int,end:long,votes:string>>") \
        .write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    seen = stored.select(F.explode("spans.votes").alias("votes")).groupBy("votes").count().orderBy("votes").collect()
    patterns, counts = [r.votes for r in seen], np.array([r["count"] for r in seen], float)
    good = []
    if patterns:
        chance = train_span_classifier(patterns, counts, estimate_truth(patterns, counts))
        good = [p for p, c in zip(patterns, chance) if c >= 0.5]
    return stored.select("doc_id", F.filter("spans", lambda s: (s["kind"] < len(BASE_KINDS)) | s["votes"].isin(good))
                         .alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as ``kind:start:end`` lists."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    names = F.array(*(F.lit(k) for k in KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long") for kind in range(len(BASE_KINDS))]
    return found.select("doc_id", *(n.alias(f"n_{kind}") for n, kind in zip(counts, BASE_KINDS)),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
