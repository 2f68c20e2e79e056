"""Personal data in texts: email addresses, IP addresses, payment cards and telephone numbers.

Spans in a strict form are always taken.  Looser forms are candidates: labelers by
pattern, word list and context vote on each, expectation-maximisation estimates how far
every labeler can be trusted from their agreement over the whole corpus, and a
classifier trained on the resulting probabilities decides which candidates are added.
It also sees what the labelers don't: the span's length and what surrounds it.
Votes are summed by pattern before anything leaves the executors, so what is fitted does
not grow with the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
NUMBER_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

HIDDEN_EMAIL = re.compile(r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:[(\[]dot[)\]]|\.) ?[A-Za-z0-9-]{2,63})+", re.I)
HIDDEN_IP = re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}(?![0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![0-9-])")

#: Top-level domains that most mail addresses have.
MAIL_DOMAINS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "eu", "it", "nl", "ch", "at", "ca", "us")
#: First digits of the large card schemes.
CARD_STARTS = ("4", "34", "37", "51", "52", "53", "54", "55", "6011", "65", "35", "36", "38")
#: Words before personal data of each kind, in English, German, French and Spanish.
CONTEXT = {
    "email": re.compile(r"mail|contact|write|kontakt|courriel|correo|escri", re.I),
    "ip": re.compile(r"\bip\b|address|client|login|adresse|direcci", re.I),
    "card": re.compile(r"card|visa|amex|master|credit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax|anruf|appel|llam", re.I),
}
#: Words before numbers and names that are not personal.
OTHER_CONTEXT = re.compile(r"isbn|version|order|invoice|part|serial|rechnung|facture|factura", re.I)
CONTEXT_LENGTH = 40


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        first = at
        while first > end and text[first - 1] in LOCAL_CHARACTERS:
            first -= 1
        if first < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield first, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every span in strict form, by kind and then start; offsets count code points."""
    found = [(0, *x) for x in _emails(text)]
    for run in DOTTED_NUMBERS.finditer(text):
        if run[0].count(".") >= 3:
            for four in batched(re.finditer("[0-9]+", run[0]), 4):
                if len(four) == 4 and all(len(x[0].lstrip("0")) <= 3 and int(x[0].lstrip("0") or 0) <= 255 for x in four):
                    found.append((1, run.start() + four[0].start(), run.start() + four[3].end()))
    for run in NUMBER_GROUPS.finditer(text):
        if run.end() - run.start() >= 16 and 16 <= len(digits := run[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append((2, *run.span()))
    if "+" in text:
        found += [(3, *x.span()) for x in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, x[0])) <= 15]
    return found


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    """Candidates in forms that are often, but not always, personal data."""
    found = []
    if "(at)" in (low := text.lower()) or "[at]" in low:
        found += [(0, *x.span()) for x in HIDDEN_EMAIL.finditer(text)]
    if "[.]" in text:
        found += [(1, *x.span()) for x in HIDDEN_IP.finditer(text)]
    for run in NUMBER_GROUPS.finditer(text):
        if run.end() - run.start() >= 13 and 13 <= len(re.sub("[ -]", "", run[0])) <= 15:
            found.append((2, *run.span()))
    return found + [(3, *x.span()) for x in LOCAL_PHONE.finditer(text)]


def votes(text: str, kind: int, start: int, end: int, strict: bool) -> int:
    """What the labelers say of a span, as base-3 digits: 0 against, 1 no opinion, 2 for."""
    value, before = text[start:end], text[max(0, start - CONTEXT_LENGTH):start]
    digits = re.sub("[^0-9]", "", value)
    by_form = 2 if strict else 1
    if kind == 0:
        by_list = 2 if re.split(r"[^a-z]+", value.lower())[-1] in MAIL_DOMAINS else 0
        by_check = 1
    elif kind == 1:
        by_list = 0 if digits.startswith(("127", "000")) else 1
        by_check = 2 if all(int(x) <= 255 for x in re.findall("[0-9]{1,9}", value)) else 0
    elif kind == 2:
        by_list = 2 if digits.startswith(CARD_STARTS) else 0
        by_check = 2 if luhn(digits) else 0
    else:
        by_list = 1 if strict else 2 if digits[0] not in "01" and digits[3] not in "01" else 0
        by_check = 1
    by_context = 0 if OTHER_CONTEXT.search(before) else 2 if CONTEXT[KINDS[kind]].search(before) else 1
    return by_form + 3 * by_list + 9 * by_check + 27 * by_context


LABELERS, SURROUNDINGS = 4, 3


def surroundings(text: str, start: int, end: int) -> int:
    """Facts on a span for the classifier, as bits: it touches a word, it ends its sentence or line, it is long."""
    around = text[max(0, start - 1):start] + text[end:end + 1]
    return any(x.isalnum() or x == "_" for x in around) + 2 * (text[end:end + 1] in ("", "\n", ".", ",", ";", ")")) + 4 * (end - start > 16)


def all_spans(text: str) -> list[tuple[int, int, int, bool, int]]:
    """Strict spans, and candidates that overlap none of their kind: (kind, start, end, strict, votes).

    ``votes`` also holds the surroundings, above the labelers' digits.
    """
    strict = strict_spans(text)

    def free(kind: int, start: int, end: int) -> bool:
        i = bisect_left(strict, (kind, end)) - 1  # the last strict span that begins before the end
        return i < 0 or strict[i][0] != kind or strict[i][2] <= start

    loose = [x for x in loose_spans(text) if free(*x)]
    return sorted((*x, is_strict, votes(text, *x, is_strict) + 3**LABELERS * surroundings(text, *x[1:])) for part, is_strict in ((strict, True), (loose, False)) for x in part)


def fit_votes(counts: dict[tuple[int, int], int], rounds: int = 50) -> dict[tuple[int, int], float]:
    """Probability that a span is personal, for each (kind, votes) pattern.

    Expectation-maximisation estimates each labeler's votes on personal and other spans; a logistic
    classifier over kind, votes and surroundings is then trained on the probabilities.  A vote for a span never
    lowers its probability there, and one against never raises it.  No spans: no patterns.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    n = np.array([counts[x] for x in patterns], dtype=float)
    digit = np.array([[v // 3**i % 3 for i in range(LABELERS)] for _, v in patterns])
    chance = np.clip(0.5 + 0.2 * (digit - 1).sum(1), 0.05, 0.95)
    for _ in range(rounds):
        likely = np.zeros((2, len(patterns)))
        for side, weight in enumerate((n * (1 - chance), n * chance)):
            likely[side] = np.log(weight.sum() + 1)
            for i in range(LABELERS):
                said = np.bincount(digit[:, i], weight, 3) + 1 + np.array([(2, 0, 0), (0, 0, 2)][side])
                likely[side] += np.log(said / said.sum())[digit[:, i]]
        chance = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -30, 30)))
    # Each vote counts by steps, from against to no opinion to for, whose weights can't fall below zero.
    steps = np.column_stack([digit >= 1, digit >= 2])
    facts = np.array([[v // 3**LABELERS >> i & 1 for i in range(SURROUNDINGS)] for _, v in patterns])
    features = np.column_stack([steps, facts, np.eye(len(KINDS))[[k for k, _ in patterns]]]).astype(float)
    weight = np.zeros(features.shape[1])
    for _ in range(500):
        guess = 1 / (1 + np.exp(-features @ weight))
        share = np.log1p(n) / np.log1p(n).sum()
        weight -= 2.0 * (features.T @ (share * (guess - chance)) + 1e-4 * weight)
        weight[:steps.shape[1]] = weight[:steps.shape[1]].clip(0)
    return dict(zip(patterns, (1 / (1 + np.exp(-features @ weight))).tolist(), strict=True))


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and spans (kind, start, end, strict, votes) of each document; a null text has none."""
    def scan(batches):
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "strict", "votes"), x)) for x in all_spans(text)] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["id", "spans"])

    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_()), ("votes", pa.int32())]))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, "
                                 "spans array<struct<kind: int, start: bigint, end: bigint, strict: boolean, votes: int>>")


def accepted_patterns(candidates: DataFrame, threshold: float = 0.5) -> list[tuple[int, int]]:
    """The (kind, votes) patterns of loose spans to take; at most 4 x 81 x 8 patterns reach the driver."""
    counted = candidates.select(F.inline("spans")).groupBy("kind", "votes").count().collect()
    chances = fit_votes({(x["kind"], x["votes"]): x["count"] for x in counted})
    return [pattern for pattern, chance in chances.items() if chance >= threshold]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and spans (kind, start, end, strict, votes) taken as personal data, by kind and start.

    Whole texts are read; null and empty ones have no spans.  Repeated rows and null ids give a row
    each, other columns are ignored, an empty table gives no rows.  Offsets count code points.
    """
    candidates = find_candidates(docs, id_col, text_col).checkpoint()
    taken = [1000 * kind + pattern for kind, pattern in accepted_patterns(candidates)]
    wanted = lambda x: x["strict"] | (1000 * x["kind"] + x["votes"]).isin(taken)
    return candidates.select(F.col("id").alias(id_col), F.filter("spans", wanted).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with each span of personal data replaced by its kind, as in ``<email>``; null texts stay null."""
    patterns = set(accepted_patterns(find_candidates(docs.select(F.lit(0).alias("row"), text_col), "row", text_col).checkpoint()))

    place = docs.columns.index(text_col)

    def mask(text: str | None) -> str | None:
        if not text:
            return text
        parts, end = [], 0
        for kind, start, stop, strict, said in sorted(all_spans(text), key=lambda x: x[1:3]):
            if start >= end and (strict or (kind, said) in patterns):
                parts += [text[end:start], f"<{KINDS[kind]}>"]
            end = max(end, stop) if strict or (kind, said) in patterns else end
        return "".join([*parts, text[end:]])

    def masked(batches):
        for batch in batches:
            texts = pa.array(map(mask, batch.column(place).to_pylist()), batch.column(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return docs.mapInArrow(masked, docs.schema)


def _listed(spans: Column) -> Column:
    name = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1)
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x), x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts by kind, a digest of the strict spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    strict = _listed(F.filter("spans", lambda x: x["strict"]))
    return found.select("doc_id", *counts, F.sha2(strict, 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
