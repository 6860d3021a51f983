"""Secret scan: fixed rules, plus a small convolutional network.

Rules find credentials of known form. Every other stretch of 16 or more token
characters is judged, with the text around it, by a character network that was
trained on labelled findings. Long ones pass through it piece by piece. Its score is calibrated, and its threshold is the highest
one that still keeps the required share of the known secrets.
"""

from __future__ import annotations

import dataclasses
import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "learned")

SHORTEST = 16
_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % SHORTEST)
_AROUND = 24
# Characters that go through the network at once.
PIECE_CHARS = 32_768
# Labelled findings that one fit reads, and the longest of them.
FIT_ROWS, FIT_CHARS = 6000, 4096
RECALL = 0.95

Finding = tuple[str, int, int, bool]


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of what the rules find, by start and kind."""
    found = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def candidates(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Start and end of what ``spans``, sorted, leave uncovered of each token,
    where that is long enough to be a secret."""
    covered: list[list[int]] = []
    for a, b, _ in spans:
        if covered and a <= covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], b)
        else:
            covered.append([a, b])
    at = 0
    for token in _TOKEN.finditer(text):
        lo, hi = token.span()
        while at < len(covered) and covered[at][0] < hi:
            a, b = covered[at]
            if a - lo >= SHORTEST:
                yield lo, a
            lo = max(lo, b)
            if b > hi:
                break
            at += 1
        if hi - lo >= SHORTEST:
            yield lo, hi


def example_findings(n: int = 3000, seed: int = 7) -> list[Finding]:
    """Made-up findings to learn from: random credentials of many forms, and
    look-alikes such as host names, versions, paths and file names."""
    rng = random.Random(seed)
    draw = lambda letters, a, b: "".join(rng.choices(letters, k=rng.randint(a, b)))
    word = lambda: draw("aeiounrtslhd", 2, 9)
    mixed, low = string.ascii_letters + string.digits, string.ascii_lowercase
    secrets = [
        lambda: draw(mixed, 20, 64),
        lambda: draw(mixed + "+/", 24, 88) + "=" * rng.randint(0, 2),
        lambda: draw(low, 2, 4) + "_" + draw(mixed, 24, 40),
        lambda: draw(low, 2, 3) + "_live_" + draw(mixed, 20, 32),
        lambda: draw(string.ascii_uppercase + string.digits, 20, 40),
        lambda: ".".join(draw(mixed + "-_", 18, 60) for _ in range(3)),
        lambda: draw("0123456789abcdef", 20, 31),
    ]
    others = [
        lambda: f"{word()}.{draw(string.digits, 1, 3)}.{word()}.example.com",
        lambda: f"{word()}{rng.randint(0, 99)}.{word()}.{rng.choice(['org', 'net', 'com'])}/{word()}",
        lambda: f"/{word()}/{word()}/{word()}-{rng.randint(1, 2030)}/{word()}.html",
        lambda: f"{word()}-{word()}-{word()}-{rng.randint(0, 99)}.{rng.randint(0, 99)}",
        lambda: f"{word()}_{word()}_{word()}_{rng.randint(0, 9999)}",
        lambda: f"20{rng.randint(10, 40)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}.{word()}",
        lambda: f"{word()}{word()}{word()}{word()}{rng.randint(0, 99)}",
        lambda: f"{word().upper()}{word().upper()}{word().upper()}{word().upper()}{rng.randint(0, 99)}",
        lambda: f"{rng.randint(10**9, 10**15)}.{word()}{word()}{word()}",
        lambda: "".join(word() for _ in range(rng.randint(4, 6))),
        lambda: rng.choice("-_./").join(word() for _ in range(rng.randint(4, 7))),
        lambda: rng.choice("-=_.") * rng.randint(16, 80),
        lambda: draw(string.digits, 16, 30),
    ]
    leads = ["key: ", "Authorization: Bearer ", "export KEY=", "credentials ", "auth=", "\"", "client id ", ""]
    out: list[Finding] = []
    for _ in range(n):
        real = rng.random() < 0.5
        value = rng.choice(secrets if real else others)()
        before = " ".join(word() for _ in range(rng.randint(0, 6))) + " " + (rng.choice(leads) if rng.random() < (0.6 if real else 0.2) else "")
        after = rng.choice(["", "\" ", " ", ", ", "\n"]) + " ".join(word() for _ in range(rng.randint(0, 6)))
        out.append((before + value + after, len(before), len(before) + len(value), real))
    return out


def _classes() -> np.ndarray:
    """A number for each ASCII character; all others share the last one."""
    table = np.full(128, 3)
    for i, c in enumerate(string.ascii_letters + string.digits + "+/_.=-:\"' \n", 4):
        table[ord(c)] = i
    return table


_CLASSES = _classes()
_N_CLASSES, _EMBED, _WIDTH, _FILTERS = 80, 8, 5, 24


@dataclasses.dataclass
class _Piece:
    """Characters of some candidates and their surroundings, one after another:
    whether each lies in a candidate, whether it counts (not what only fills up
    the last windows), where each stretch begins and whose it is."""

    chars: np.ndarray
    inside: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    owner: np.ndarray


def _stretches(findings: list[tuple[str, int, int]]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for i, (text, start, end) in enumerate(findings):
        first, last = max(0, start - _AROUND), min(len(text), end + _AROUND)
        for lo in range(first, last, PIECE_CHARS):
            hi = min(last, lo + PIECE_CHARS)
            ahead = min(last, hi + _WIDTH - 1)
            part = np.frombuffer(text[lo:ahead].encode("utf-32-le", "surrogatepass"), np.uint32)
            chars = np.zeros(hi - lo + _WIDTH - 1, int)
            chars[: ahead - lo] = np.where(part < 128, _CLASSES[np.minimum(part, 127)], 2)
            place = np.arange(lo, lo + len(chars))
            yield i, chars, ((place >= start) & (place < end)).astype(int), place < hi


def _pieces(findings: list[tuple[str, int, int]]) -> Iterator[_Piece]:
    """All findings in pieces of bounded length; a long one is in several."""
    held, size = [], 0
    for stretch in _stretches(findings):
        if held and size + len(stretch[1]) > PIECE_CHARS:
            yield _piece(held)
            held, size = [], 0
        held.append(stretch)
        size += len(stretch[1])
    if held:
        yield _piece(held)


def _piece(held: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> _Piece:
    owner, chars, inside, counts = zip(*held, strict=True)
    starts = np.cumsum([0, *map(len, chars)])[:-1]
    return _Piece(np.concatenate(chars), np.concatenate(inside), np.concatenate(counts), starts, np.array(owner))


@dataclasses.dataclass
class SecretModel:
    """Embedding, one layer of filters, the largest response of each filter
    inside the candidate and around it, and a logistic output."""

    parts: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def respond(self, piece: _Piece) -> tuple[np.ndarray, np.ndarray]:
        """Response of each filter at each character, inside the candidate and
        around it, and the windows of characters that it saw."""
        p = self.parts
        embedded = p["embed"][piece.chars + _N_CLASSES * piece.inside]
        padded = np.concatenate([embedded, np.zeros((_WIDTH - 1, _EMBED), embedded.dtype)])
        windows = np.concatenate([padded[i : i + len(piece.chars)] for i in range(_WIDTH)], 1)
        response = np.maximum(windows @ p["filters"] + p["bias"], 0) * piece.counts[:, None]
        return np.concatenate([response * piece.inside[:, None], response * (1 - piece.inside[:, None])], 1), windows

    def features(self, findings: list[tuple[str, int, int]]) -> np.ndarray:
        """Largest and mean response of each filter for each finding. Maxima
        and sums of the pieces add up to those of the whole."""
        most, total = np.zeros((2, len(findings), 2 * _FILTERS))
        sizes = np.zeros(len(findings))
        for piece in _pieces(findings):
            within, _ = self.respond(piece)
            np.maximum.at(most, piece.owner, np.maximum.reduceat(within, piece.starts, 0))
            np.add.at(total, piece.owner, np.add.reduceat(within, piece.starts, 0, dtype=float))
            np.add.at(sizes, piece.owner, np.add.reduceat(piece.counts, piece.starts, dtype=float))
        return np.concatenate([most, total / np.maximum(sizes, 1)[:, None]], 1)

    def logits(self, findings: list[tuple[str, int, int]]) -> np.ndarray:
        return self.features(findings) @ self.parts["out"] + self.parts["base"]

    def scores(self, findings: list[tuple[str, int, int]]) -> np.ndarray:
        """Calibrated chance of each candidate to be a secret."""
        return 1 / (1 + np.exp(-np.clip(self.logits(findings) * self.scale + self.shift, -50, 50)))


def _gradients(model: SecretModel, findings: list[Finding]) -> dict[str, np.ndarray]:
    wanted = np.array([f[3] for f in findings], float)
    features = model.features([f[:3] for f in findings])
    error = (1 / (1 + np.exp(-np.clip(features @ model.parts["out"] + model.parts["base"], -50, 50))) - wanted) / len(wanted)
    to_features = np.outer(error, model.parts["out"])
    sizes = np.array([min(len(t), b + _AROUND) - max(0, a - _AROUND) for t, a, b, _ in findings])[:, None]
    half = 2 * _FILTERS
    out = {"embed": np.zeros_like(model.parts["embed"]), "filters": np.zeros_like(model.parts["filters"]), "bias": np.zeros_like(model.parts["bias"])}
    for piece in _pieces([f[:3] for f in findings]):
        within, windows = model.respond(piece)
        which = np.repeat(piece.owner, np.diff([*piece.starts, len(piece.chars)]))
        back = (within == features[which, :half]) * to_features[which, :half] + (to_features[:, half:] / sizes)[which]
        back *= within > 0
        back = back[:, :_FILTERS] * piece.inside[:, None] + back[:, _FILTERS:] * (1 - piece.inside[:, None])
        to_windows = (back @ model.parts["filters"].T).reshape(len(piece.chars), _WIDTH, _EMBED)
        codes = piece.chars + _N_CLASSES * piece.inside
        for i in range(_WIDTH):
            part = to_windows[: len(codes) - i, i]
            for j in range(_EMBED):
                out["embed"][:, j] += np.bincount(codes[i:], part[:, j], len(out["embed"]))
        out["filters"] += windows.T @ back
        out["bias"] += back.sum(0)
    return out | {"out": features.T @ error, "base": error.sum()}


def train(findings: list[Finding], *, recall: float = RECALL, epochs: int = 12, seed: int = 3) -> SecretModel:
    """Fit the network on three quarters of the findings; the rest calibrates
    its scores and sets the threshold that keeps ``recall`` of the secrets.
    Only findings that a scan would put before the network count."""
    rng = np.random.default_rng(seed)
    findings = [f for f in findings if any(a < f[2] and f[1] < b for a, b in candidates(f[0], rule_spans(f[0])))]
    findings = [findings[i] for i in rng.permutation(len(findings))]
    held, used = findings[: len(findings) // 4], findings[len(findings) // 4 :]
    draw = lambda *shape: rng.normal(0, (2 / shape[0]) ** 0.5, shape).astype(np.float32)
    model = SecretModel(
        {"embed": draw(2 * _N_CLASSES, _EMBED) * 3, "filters": draw(_WIDTH * _EMBED, _FILTERS), "bias": np.zeros(_FILTERS, np.float32), "out": draw(4 * _FILTERS, 1)[:, 0], "base": np.float32(0)}
    )
    first = {k: np.zeros_like(v) for k, v in model.parts.items()}
    second, step = {k: np.zeros_like(v) for k, v in model.parts.items()}, 0
    for _ in range(epochs):
        order = rng.permutation(len(used))
        for lo in range(0, len(used), 64):
            batch = [used[i] for i in order[lo : lo + 64]]
            step += 1
            for k, g in _gradients(model, batch).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                model.parts[k] = (model.parts[k] - 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    logits = model.logits([f[:3] for f in held])
    wanted = np.array([f[3] for f in held], float)
    for _ in range(300):
        error = 1 / (1 + np.exp(-np.clip(logits * model.scale + model.shift, -50, 50))) - wanted
        model.scale -= 0.1 * float((error * logits).mean())
        model.shift -= 0.1 * float(error.mean())
    known = np.sort(model.scores([f[:3] for f in held])[wanted > 0])
    model.threshold = float(known[int((1 - recall) * len(known))]) if len(known) else 1.0
    return model


def labelled_findings(table: DataFrame, rows: int = FIT_ROWS) -> list[Finding]:
    """Reviewed findings from a table with ``text``, ``start``, ``end`` (code
    points) and ``is_secret``; at most ``rows``, chosen by hash, of up to
    ``FIT_CHARS`` characters. Only the text around each one is read."""
    usable = table.select("text", "start", "end", "is_secret").dropna().where("start >= 0 AND end > start AND end <= length(text)").where(F.col("end") - F.col("start") <= FIT_CHARS)
    first = F.greatest(F.lit(0), F.col("start") - _AROUND)
    part = F.col("text").substr((first + 1).cast("int"), (F.col("end") + _AROUND - first).cast("int"))
    usable = usable.select(part.alias("text"), (F.col("start") - first).alias("start"), (F.col("end") - first).alias("end"), "is_secret")
    return [tuple(r) for r in usable.orderBy(F.xxhash64("text", "start", "end"), "text", "start", "end", "is_secret").limit(rows).collect()]


def scan(text: Column, model: SecretModel) -> Column:
    """All findings of a text: kind, start, end (code points, end exclusive)
    and score, by start and then kind. Null and empty texts have none.

    Spans of the rules have score 1. ``learned`` spans are those that the
    model adds; they never overlap with a span of the rules.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    @F.arrow_udf(returnType="array<struct<kind: string, start: bigint, end: bigint, score: double>>")
    def find(column: pa.Array) -> pa.Array:
        found: list[list[tuple]] = []
        open_: list[tuple[str, int, int]] = []
        owner: list[int] = []
        for i, value in enumerate(column.to_pylist()):
            spans = rule_spans(value) if value else []
            found.append([(a, b, k, 1.0) for a, b, k in spans])
            for a, b in candidates(value or "", spans):
                open_.append((value, a, b))
                owner.append(i)
        for i, (_, a, b), score in zip(owner, open_, model.scores(open_).tolist(), strict=True):
            if score >= model.threshold:
                found[i].append((a, b, 3, score))
        rows = [[{"kind": KINDS[k], "start": a, "end": b, "score": s} for a, b, k, s in sorted(spans, key=lambda s: (s[0], s[2]))] for spans in found]
        return pa.array(rows, kind)

    return find(text)
