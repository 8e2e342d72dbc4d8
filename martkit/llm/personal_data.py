"""Personal data in whole texts: patterns for exact forms, and a semi-Markov conditional random field for others.

The patterns find e-mail addresses, IP addresses, card and phone numbers in their regular forms. The random field looks
at runs of numbers, and at words around a written-out @: it scores whole candidate spans by features such as their digits,
grouping, check digit and the word before, and chooses boundaries and kinds together, each span at most MOST_GROUPS pieces
long. It learns from what the patterns find in a sample, from the same texts with each find in forms that the patterns
miss, such as a phone number without its country code, and from the same texts with each find spoiled, so that it is personal
data no more. What it adds never replaces a pattern's span.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.words import chunks

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits is only tried from its first one: if that fails, so do the others.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

#: Runs of numbers that the random field looks at, and numbers in a span of it at most.
NUMBERS = re.compile(r"[+(]?[0-9](?:[\x20().+\[\]-]{0,3}[0-9])+")
NUMBER = re.compile(r"[+(]?[0-9]+")
#: A written-out @, and the words beside it that may belong to an address.
AT = re.compile(r"[\[(](?:at|AT|@)[\])]")
NAME = re.compile(r"[A-Za-z0-9_%+-]+(?:\.[A-Za-z0-9_%+-]+)*")
NAMES_BESIDE, NAMES_WITHIN = 2, 100
LETTER = re.compile("[A-Za-z]")
#: A span that goes on in more digits is most likely part of a longer number.
JOINED_BEFORE, JOINED_AFTER = re.compile("[0-9][.-]?$"), re.compile("[.-]?[0-9]")
MOST_GROUPS = 6
#: How likely a span must be to be added, and texts, steps and passes of the training.
SURE = 0.9
TRAINING_TEXTS, PASSES, STEP = 400, 6, 0.2
#: Characters that a text has less than if it is learned from.
TRAINING_CHARACTERS = 20_000

Span = tuple[str, int, int]


def runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Pieces, by place, of each run that may hold personal data in an irregular form."""
    for run in NUMBERS.finditer(text):
        yield [m.span() for m in NUMBER.finditer(text, *run.span())]
    for at in AT.finditer(text):
        before = [m.span() for m in NAME.finditer(text, max(0, at.start() - NAMES_WITHIN), at.start())]
        after = [m.span() for m in NAME.finditer(text, at.end(), at.end() + NAMES_WITHIN)]
        if before and after and "." in text[slice(*after[0])]:
            yield [*before[-NAMES_BESIDE:], at.span(), *after[:NAMES_BESIDE]]


def irregular(kind: str, span: str, form: int) -> str:
    """The same personal data in one of two forms that the patterns miss; a phone number without separators stays as it is."""
    if kind == "email":
        return span.replace("@", ("[at]", " (at) ")[form])
    if kind == "ip":
        return span.replace(".", ("[.]", "(.)")[form])
    if kind == "card":
        digits = re.sub("[^0-9]", "", span)
        return ("." if form == 0 else " - ").join(digits[k:k + 4] for k in range(0, len(digits), 4))
    national = re.sub(r"^\+[0-9]{1,3}[\x20.-]+(?=[(0-9])", "", span)
    return national if form == 0 or national == span else "-".join(re.findall("[0-9]+", national))


def spoiled(kind: str, span: str) -> str:
    """Something that looks alike but is no personal data: a number too long or too short, or with a wrong check digit."""
    if kind == "email":
        return span.split("@")[0]
    if kind == "ip":
        return span.replace(".", "-")
    if kind == "card":
        return span[:-1] + str((int(span[-1]) + 1) % 10)
    groups = re.findall("[0-9]+", span)[1:]
    return "-".join([*groups, groups[-1][:2]] if len(span) % 2 else groups[:-1]) if len(groups) > 1 else "0"


def rewritten(text: str, spans: list[Span], rewrite: Callable[[str, str], str]) -> tuple[str, list[Span]]:
    """The text with each of `spans` (by kind and text) rewritten, and where those are; of overlapping ones only the first."""
    out, size, past, places = [], 0, 0, []
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= past:
            new = rewrite(kind, text[start:end])
            size += start - past
            places.append((kind, size, size + len(new)))
            out += [text[past:start], new]
            size, past = size + len(new), end
    return "".join([*out, text[past:]]), places


def luhn(digits: str) -> bool:
    """Whether the check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    past = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > past and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            past = domain.end()
            yield "email", start, past
        at = text.find("@", max(at + 1, past))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the regular forms by kind and place, in code points; those of one kind don't overlap."""
    found = list(emails(text))
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 16:
                digits = m.group().replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m.group())) <= 15]
    return found


class SpanField:
    """Weights of whole-span features, and the sums over all ways to cut a run into spans."""

    LABELS = ("other", *KINDS)

    def __init__(self):
        self.weight: dict[tuple[str, str], float] = defaultdict(float)

    def features(self, text: str, start: int, end: int) -> list[str]:
        span = text[start:end]
        if at := AT.search(span):
            return ["address", f"names {len(NAME.findall(span[:at.start()]))} {len(NAME.findall(span[at.end():]))}"]
        if LETTER.search(span):
            return ["words"]
        groups = re.findall("[0-9]+", span)
        digits = "".join(groups)
        before = text[max(0, start - 24):start].split()
        return ["any", f"digits {min(len(digits), 20)}", f"groups {len(groups)}", f"shape {'-'.join(str(min(len(g), 9)) for g in groups)}",
                f"first {span[0] if span[0] in '+(' else 'digit'}", f"marks {''.join(sorted(set(re.sub('[0-9]', '', span[1:]))))}",
                f"octets {len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)}",
                f"check {len(digits) >= 13 and luhn(digits)} {span[0] == '+'}", f"after {before[-1].lower().strip(':.') if before else ''}",
                f"joined {bool(JOINED_BEFORE.search(text[max(0, start - 2):start]))} {bool(JOINED_AFTER.match(text, end))}"]

    def spans(self, text: str, pieces: list[tuple[int, int]]) -> list[tuple[int, int, int, int, list[str]]]:
        """Candidates in a run: first and past-last piece, start and end in the text, features."""
        return [(i, j, pieces[i][0], pieces[j - 1][1], self.features(text, pieces[i][0], pieces[j - 1][1]))
                for i in range(len(pieces)) for j in range(i + 1, min(i + MOST_GROUPS, len(pieces)) + 1)]

    def likelihoods(self, spans: list) -> dict[tuple[int, int, str], float]:
        """Of each candidate with each label; `other` only covers single pieces."""
        n = max(s[1] for s in spans)
        score = {(i, j, label): sum(self.weight[label, f] for f in features) for i, j, _, _, features in spans
                 for label in self.LABELS if label != "other" or j == i + 1}
        ending, starting = defaultdict(list), defaultdict(list)
        for (i, j, _), s in score.items():
            ending[j].append((i, s))
            starting[i].append((j, s))
        ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
        for j in range(1, n + 1):
            ahead[j] = log_sum([ahead[i] + s for i, s in ending[j]])
        for i in range(n - 1, -1, -1):
            behind[i] = log_sum([behind[j] + s for j, s in starting[i]])
        return {key: exp(min(0.0, ahead[key[0]] + s + behind[key[1]] - ahead[n])) for key, s in score.items()}

    def best_cut(self, spans: list) -> list[tuple[int, int, str]]:
        """The spans and labels that together score most."""
        best = {0: (0.0, None)}  # by past-last piece; spans come by first piece, so what ends there is settled
        for i, j, _, _, features in spans:
            for label in self.LABELS if j == i + 1 else KINDS:
                score = best[i][0] + sum(self.weight[label, f] for f in features)
                if j not in best or score > best[j][0]:
                    best[j] = score, (i, j, label)
        cut, at = [], max(best)
        while at:
            cut.append(best[at][1])
            at = cut[-1][0]
        return cut

    def learn(self, texts: list[str]) -> SpanField:
        """Raise the likelihood of the spans that the patterns find, as found and in irregular forms, and lower that of spoiled ones."""
        examples = []
        for text in texts:
            found = pattern_spans(text)
            versions = [(text, found), *(rewritten(text, found, lambda kind, span: irregular(kind, span, form)) for form in (0, 1))]
            for version, right in (*versions, (rewritten(text, found, spoiled)[0], [])):
                known = {(a, b): kind for kind, a, b in right}
                for pieces in runs(version):
                    spans = self.spans(version, pieces)
                    inside = {(i, j): known[a, b] for i, j, a, b, _ in spans if (a, b) in known}
                    covered = {k for i, j in inside for k in range(i, j)}
                    examples.append((spans, {(i, j, kind) for (i, j), kind in inside.items()}
                                     | {(i, j, "other") for i, j, *_ in spans if j == i + 1 and i not in covered}))
        for _ in range(PASSES):
            for spans, right in examples:
                feature = {(i, j): f for i, j, _, _, f in spans}
                for key, p in self.likelihoods(spans).items():
                    if abs(change := (key in right) - p) > 0.001:
                        for f in feature[key[:2]]:
                            self.weight[key[2], f] += STEP * change
        return self

    def more_spans(self, text: str, known: list[Span]) -> list[Span]:
        """Spans that touch none of `known`, from the best way to cut each run into spans, if they are likely too."""
        found = []
        for pieces in runs(text):
            spans = self.spans(text, pieces)
            place = {(i, j): (s, e) for i, j, s, e, _ in spans}
            likely = self.likelihoods(spans)
            found += [(label, *place[i, j]) for i, j, label in self.best_cut(spans) if label != "other" and likely[i, j, label] > SURE]
        return [(kind, a, b) for kind, a, b in found if not any(s < b and a < e for _, s, e in known)]


def log_sum(values: list[float]) -> float:
    most = max(values)
    return most + log(sum(exp(v - most) for v in values))


def train(docs: DataFrame, text: str = "text") -> SpanField:
    """A random field from at most TRAINING_TEXTS texts with long numbers or addresses: the smallest hash of each of so many hash classes.

    Texts of TRAINING_CHARACTERS or more are not learned from, to bound what the driver holds; they are searched like all others.
    Tasks send the driver nothing but those texts, however many tasks there are.
    """
    some = docs.select(F.col(text).alias("text")).where(F.col("text").rlike(r"[0-9][0-9 ().+-]{7,}[0-9]|[0-9]@|[A-Za-z]@[A-Za-z]") & (F.length("text") < TRAINING_CHARACTERS))
    some = some.withColumn("hash", F.xxhash64("text")).groupBy(F.pmod("hash", F.lit(TRAINING_TEXTS)).alias("class"))
    chosen = some.agg(F.min(F.struct("hash", "text"))["text"].alias("text"), F.min("hash").alias("hash")).collect()
    field = SpanField().learn([r["text"] for r in sorted(chosen, key=lambda r: r["hash"])])
    field.weight = defaultdict(float, field.weight)
    return field


def all_spans(text: str | None, field: SpanField) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether a pattern found it, by kind and start."""
    known = pattern_spans(text) if text else []
    more = field.more_spans(text, known) if text else []
    return sorted([(*s, True) for s in known] + [(*s, False) for s in more], key=lambda s: (KINDS.index(s[0]), s[1]))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())]))


def personal_data(docs: DataFrame, field: SpanField, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: its id and spans (kind, start, end in code points, pattern: found by a pattern).

    Null and empty texts have none. Repeated rows are searched alike; a null id stays null; other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            spans = [[dict(zip(("kind", "start", "end", "pattern"), s, strict=True)) for s in all_spans(t, field)]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, SPANS)], names=["id", "spans"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(search, f"id {kind}, spans array<struct<kind: string, start: long, end: long, pattern: boolean>>")
    return found.withColumnRenamed("id", id)


def redacted(docs: DataFrame, field: SpanField, text: str = "text") -> DataFrame:
    """`docs` with each span of personal data in `text` replaced by its kind in brackets; overlapping ones by the first's."""

    def replace(value: str | None) -> str | None:
        out, past = [], 0
        for kind, start, end, _ in sorted(all_spans(value, field), key=lambda s: (s[1], -s[2])):
            if start >= past:
                out += [value[past:start], f"[{kind.upper()}]"]
            past = max(past, end)
        return "".join([*out, value[past:]]) if out else value

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            at = batch.schema.get_field_index(text)
            new = pa.array([replace(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), new)

    return docs.mapInArrow(redact, docs.schema)
