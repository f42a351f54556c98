"""Personal data in texts: plain patterns, and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in their usual forms. The model adds what they miss, such as phone
numbers without a plus sign, and secrets (passwords, keys). It scores whole candidate spans, not single
tokens: a span's shape, length, digits, check sum and the word before it. A
dynamic programme over spans of at most LONGEST tokens chooses boundaries and
kinds together. It looks at the stretches of a text that hold digits or an at
sign, so its work depends on these.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.rows import map_rows

Span = tuple[str, int, int]  # kind, start, end (exclusive) in code points

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def by_pattern(text: str) -> list[Span]:
    """Personal data in its usual forms, in order of start, then kind. Spans of different kinds may overlap."""
    found: list[Span] = []
    free = 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append(("email", start, m.end()))
                free = m.end()
    for m in _CARD.finditer(text):
        if 12 <= m.end() - m.start() and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# --- The model ---------------------------------------------------------------

LONGEST = 8  # tokens in a span
_WEIGHTS = 1 << 13
_TOKEN = re.compile(r"\+?[^\W_]++(?:[@._%+/-]++[^\W_]++)*+|[()]")
_SIGN = re.compile(r"[0-9@]")

Stretch = tuple[str, list[tuple[int, int]]]  # the word before the first token, and the tokens


def stretches(text: str) -> list[Stretch]:
    """Runs of nearby tokens with digits or an at sign. Tokens are whole, however long."""
    out: list[Stretch] = []
    at = 0
    while sign := _SIGN.search(text, at):
        # Back to the start of the word, and one more word for context.
        start = max(text.rfind(c, at, sign.start()) for c in " \n\t\"=:") + 1 or at
        tokens: list[tuple[int, int]] = []
        end = start
        while token := _TOKEN.search(text, end):
            held = _SIGN.search(token[0]) or token[0] in "()"
            if not held and token.end() <= sign.start():  # the sign is in a later token of the same word
                tokens, start, end = [], token.end(), token.end()
                continue
            near = token.start() - end <= 2 if tokens else token.start() <= sign.start()
            if not near or "\n" in text[end : token.start()] or not held:
                break
            tokens.append(token.span())
            end = token.end()
        at = max(end, sign.end())
        if tokens:
            before = re.findall(r"[^\W\d_]+", text[max(0, start - 30) : start])
            out.append((before[-1].lower() if before else "", tokens))
    return out


@cache
def _feature(name: str) -> int:
    return zlib.crc32(name.encode()) % _WEIGHTS


def features(text: str, start: int, end: int, before: str) -> list[int]:
    """Properties of a whole span, as indices of weights."""
    span = text[start:end]
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", "9", span))
    digits = _digits(span)
    letters = sum(map(str.isalpha, span))
    mixed = len(re.findall(r"[0-9][A-Za-z]|[A-Za-z][0-9]", span))
    names = [
        "any", f"shape {shape if len(shape) < 14 else 'long'}", f"digits {min(len(digits), 20)}", f"letters {min(letters, 12)}",
        f"length {min(len(span) // 4, 10)}", f"at {'@' in span}", f"dots {min(span.count('.'), 4)}", f"mixed {min(mixed, 4)}",
        f"plus {span[0] == '+'}", f"before {before if before in CUES else '-'}",
        f"number {letters == 0} {9 <= len(digits) <= 15} {' ' in span or '-' in span or '.' in span}",
        f"card {letters == 0 and 12 <= len(digits) <= 19 and luhn(digits)}",
        f"long {len(span) > 60} {min(span.count('/') * 20 // len(span), 1)} {min(mixed * 12 // len(span), 1)}",
        f"brackets {span.count('(') - span.count(')')} {span[-1] == '('}",
    ]
    return [_feature(name) for name in names]


#: Words that tell what follows.
CUES = {
    "address", "api", "call", "card", "email", "fax", "ip", "key", "mail", "mobile", "page", "password", "passwd", "phone",
    "pwd", "secret", "tel", "telephone", "token", "version", "visa", "year",
}


def _lattice(text: str, stretch: Stretch) -> list[tuple[int, int, list[int]]]:
    """Candidate spans as first token, token after the last, and features."""
    before, tokens = stretch
    out = []
    for i, (start, _) in enumerate(tokens):
        word = before if i == 0 else ""
        for j in range(i + 1, min(i + LONGEST, len(tokens)) + 1):
            out.append((i, j, features(text, start, tokens[j - 1][1], word)))
    return out


class SpanModel:
    """Weights of each feature for "nothing" and for every kind."""

    def __init__(self):
        self.weights = np.zeros((_WEIGHTS, 1 + len(KINDS)))

    def _scores(self, lattice) -> list[np.ndarray]:
        scores = [self.weights[f].sum(axis=0) for _, _, f in lattice]
        for (i, j, _), score in zip(lattice, scores):
            if j > i + 1:
                score[0] = -np.inf  # "nothing" is always a single token
        return scores

    def fit(self, examples: list[tuple[str, list[Span]]], rounds: int = 4, rate: float = 0.3) -> SpanModel:
        """Maximise the likelihood of the examples' spans, with a step for each stretch of text."""
        data = []
        for text, spans in examples:
            for stretch in stretches(text):
                tokens, lattice = stretch[1], _lattice(text, stretch)
                truth = {(s, e): 1 + KINDS.index(k) for k, s, e in spans}
                taken = {t for t, (a, b) in enumerate(tokens) for s, e in truth if s <= a and b <= e}
                gold = [truth.get((tokens[i][0], tokens[j - 1][1]), 0 if j == i + 1 and i not in taken else -1) for i, j, _ in lattice]
                data.append((len(tokens), lattice, gold))
        squares = np.full_like(self.weights, 1e-6)
        order = random.Random(5)
        for _ in range(rounds):
            order.shuffle(data)
            for n, lattice, gold in data:
                scores = self._scores(lattice)
                ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
                ahead[0] = behind[n] = 0
                sums = [np.logaddexp.reduce(s) for s in scores]
                for (i, j, _), s in zip(lattice, sums):  # in order of i
                    ahead[j] = np.logaddexp(ahead[j], ahead[i] + s)
                for (i, j, _), s in zip(reversed(lattice), reversed(sums)):
                    behind[i] = np.logaddexp(behind[i], behind[j] + s)
                for (i, j, f), score, kind in zip(lattice, scores, gold):
                    step = -np.exp(score + ahead[i] + behind[j] - ahead[n])
                    if kind >= 0:
                        step[kind] += 1
                    if np.abs(step).max() > 1e-3:
                        squares[f] += step**2
                        self.weights[f] += rate * step / np.sqrt(squares[f])
        return self

    def find(self, text: str) -> list[Span]:
        """The best division of each stretch into spans; those that are something."""
        found: list[Span] = []
        for stretch in stretches(text):
            tokens, lattice = stretch[1], _lattice(text, stretch)
            best: list[tuple] = [(0.0, None, 0, 0)] + [(-np.inf, None, 0, 0)] * len(tokens)
            for (i, j, _), score in zip(lattice, self._scores(lattice)):
                kind = int(score.argmax())
                if (total := best[i][0] + score[kind]) > best[j][0]:
                    best[j] = (total, i, kind, j)
            j = len(tokens)
            while j:
                _, i, kind, _ = best[j]
                if kind:
                    found.append((KINDS[kind - 1], tokens[i][0], tokens[j - 1][1]))
                j = i
        return sorted(found, key=lambda s: s[1])


def examples(many: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Invented sentences with and without personal data, and the spans in them."""
    r = random.Random(seed)
    number = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    word = lambda: "".join(r.choice("abcdefghijklmnoprstuvwz") for _ in range(r.randint(2, 9)))

    mixed = lambda n: "".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n))

    def card() -> str:
        digits = r.choice("3456") + number(14)
        digits += next(d for d in "0123456789" if luhn(digits + d))
        return r.choice(["", " ", "-"]).join(digits[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        return r.choice([
            lambda: f"+{r.randint(1, 99)} ({number(3)}) {number(3)}-{number(4)}", lambda: f"({number(3)}) {number(3)}-{number(4)}",
            lambda: f"{number(3)}-{number(3)}-{number(4)}", lambda: f"+{r.randint(10, 99)} {number(2)} {number(4)} {number(4)}",
            lambda: f"0{number(2)} {number(4)} {number(4)}", lambda: f"{number(3)}.{number(3)}.{number(4)}"])()

    kinds = {
        "email": lambda: f"{word()}.{number(2)}@{word()}.{r.choice(['com', 'org', 'example.com'])}" if r.random() < 0.5 else f"{word()}@{word()}.net",
        "ip": lambda: ".".join(str(r.randint(0, 255)) for _ in range(4)), "card": card, "phone": phone,
        "secret": lambda: r.choice([lambda: "".join(r.choice("0123456789abcdef") for _ in range(r.choice([16, 18, 32, 40]))),
                                    lambda: "AKIA" + "".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16)),
                                    lambda: ".".join(mixed(r.randint(30, 120)) for _ in range(3)), lambda: mixed(r.randint(40, 200))])(),
    }
    cues = {"email": ["mail", "email"], "ip": ["ip", "address"], "card": ["card", "visa"], "phone": ["call", "phone", "tel"],
            "secret": ["password=", "token = \"", "key: ", "secret="]}
    plain = [
        lambda: f"{r.randint(1, 12)}.{r.randint(0, 9)}", lambda: f"version {r.randint(1, 9)}", lambda: str(r.randint(1, 3000)),
        lambda: f"{r.randint(1900, 2030)}-{r.randint(10, 12)}-{r.randint(10, 28)}", lambda: f"{r.randint(1, 23)}:{r.randint(10, 59)}",
        lambda: f"{r.randint(1, 28)}.{r.randint(1, 12)}.{r.randint(1990, 2030)}", lambda: f"{number(3)} {number(3)}", lambda: f"{word()}{number(2)}",
        lambda: f"({r.randint(1, 99)})", lambda: f"{r.randint(1, 9)},{number(3)},{number(3)}", lambda: f"{r.randint(1900, 2000)}-{r.randint(2001, 2030)}",
        lambda: f"{number(1)}.{number(1)}.{number(2)}", lambda: f"{number(r.randint(5, 8))}", lambda: f"@{word()}", lambda: f"A{number(1)}/B{number(2)}",
        lambda: "/".join(r.choice([word, word, lambda: number(r.randint(1, 4))])() for _ in range(r.randint(4, 40))),
    ]
    out = []
    for _ in range(many):
        text, spans = word(), []
        for _ in range(r.randint(1, 3)):
            text += " " + " ".join(word() for _ in range(r.randint(0, 3)))
            text = text.rstrip() + " "
            if r.random() < 0.5:
                text += r.choice(plain)()
            else:
                kind = r.choice(KINDS)
                if r.random() < 0.4:
                    cue = r.choice(cues[kind])
                    text += cue if not cue[-1].isalpha() else cue + " "
                made = kinds[kind]()
                start = len(text)
                spans.append((kind, start, start + len(made)))
                text += made
            text += r.choice(["", "", ".", ",", "\n"])
        out.append((text, spans))
    return out


@cache
def trained(many: int = 1200) -> SpanModel:
    return SpanModel().fit(examples(many, seed=1))


def personal_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """What the patterns find, and that together with the model's spans that do not overlap it."""
    base = by_pattern(text)
    covered = sorted((s, e) for _, s, e in base)
    more = [x for x in model.find(text) if not any(s < x[2] and x[1] < e for s, e in covered)]
    return base, sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0])))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find(documents: DataFrame) -> DataFrame:
    """The personal data of every text.

    Columns doc_id, n_email, n_ip, n_card, n_phone and base_sha256 (of the
    patterns' spans as kind:start:end, joined by commas), and spans (all of them, listed
    likewise). A null text counts as empty. Rows keep their doc_id, null or
    repeated; other columns are not used.
    """
    model = documents.sparkSession.sparkContext.broadcast(trained())

    def each(doc_id, text):
        base, spans = personal_spans(text or "", model.value)
        count = [sum(kind == k for k, _, _ in base) for kind in KINDS[:4]]
        yield doc_id, *count, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)

    return map_rows(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), lambda: each,
                    "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(text: str | None, model: SpanModel) -> str | None:
    """The text with the kind's name in brackets in place of each span; overlapping spans are replaced as one."""
    if not text:
        return text
    parts, at = [], 0
    for kind, start, end in personal_spans(text, model)[1]:
        if start >= at:
            parts += text[at:start], f"[{kind}]"
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask(documents: DataFrame) -> DataFrame:
    """The documents with personal data masked in text; all rows and columns stay, and n_chars, if there, fits the new text."""
    model = documents.sparkSession.sparkContext.broadcast(trained())
    names = documents.columns

    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: masked(text, model.value))

    out = documents.withColumn("text", replaced("text"))
    if "n_chars" in names:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out
