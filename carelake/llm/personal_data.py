"""Personal data: patterns, and a character-level LSTM-CRF for what they miss.

Emails, addresses of machines, card and phone numbers are first found by fixed
patterns. A small bidirectional LSTM with CRF transitions then reads the text
around digits and at signs (no span is without one). It is trained in numpy on
the spans that the patterns label in a bounded sample of documents, and on the
same spans in other usual spellings, so it also finds, say, phone numbers
without a country code. Long stretches are read in overlapping windows; their
scores are averaged with most weight on each window's middle, and one path of
tags is decoded over the whole stretch. Spans that the network adds must pass
the checks of their kind and touch no pattern's span.

Null texts count as empty. Positions are in code points, ends exclusive.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCUMENTS = 300  # whose labelled spans train the network
WINDOW, STRIDE, HIDDEN, BATCH, UPDATES = 64, 32, 16, 32, 450
ADDED_PHONE_DIGITS = 9  # fewer may be a date
PART, GROUP = 1024, 1 << 17  # characters of a long stretch read at once, and of all parts decoded together

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# starting at a run's first digit only keeps long runs of digits from being read again and again
_SHAPES = {"ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
           "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]")}


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


CHECKS = {
    "email": lambda s: re.fullmatch(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", s) is not None,
    "ip": lambda s: s.count(".") == 3 and all(0 < len(p) and p.isdigit() and (len(p.lstrip("0")) <= 3) and int(p.lstrip("0") or 0) <= 255 for p in s.split(".")),
    "card": lambda s: 16 <= len(_digits(s)) <= 19 and _luhn(_digits(s)),
    "phone": lambda s: 8 <= len(_digits(s)) <= 15,
}


def shaped_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of each kind's pattern, before any check."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while start > free and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if domain and start < at:
            found.append(("email", start, domain.end()))
            free = domain.end()
        free = max(free, at + 1)
        at = text.find("@", free)
    return found + [(kind, m.start(), m.end()) for kind, shape in _SHAPES.items() for m in shape.finditer(text)]


def base_spans(text: str) -> list[tuple[str, int, int]]:
    return [s for s in shaped_spans(text) if CHECKS[s[0]](text[s[1]:s[2]])]


# Characters are told apart as far as numbers and addresses need it.
_TABLE = np.full(129, 1, np.int64)
for _k, _group in enumerate(["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "@", ".", "-", "+", "(", ")", " ", "\n\t\r", "_%", "\"'", "=:"]):
    _TABLE[[ord(c) for c in _group]] = _k + 2
_TABLE[128] = 17
N_SYMBOLS, N_TAGS = 18, 1 + 2 * len(KINDS)


def symbols(text: str) -> np.ndarray:
    return _TABLE[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


def tags(length: int, spans: list[tuple[str, int, int]]) -> np.ndarray:
    """0 outside; 1 + 2k where a span of kind k begins, 2 + 2k where it goes on."""
    out = np.zeros(length, np.int64)
    for kind, start, end in spans:
        if 0 <= start and end <= length and not out[start:end].any():
            out[start:end] = 2 + 2 * KINDS.index(kind)
            out[start] -= 1
    return out


def _logsum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


class SpanTagger:
    """Bidirectional LSTM over characters with CRF transitions between tags."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        shape = {"in0": (N_SYMBOLS, 4 * HIDDEN), "in1": (N_SYMBOLS, 4 * HIDDEN), "re0": (HIDDEN, 4 * HIDDEN), "re1": (HIDDEN, 4 * HIDDEN),
                 "out": (2 * HIDDEN, N_TAGS), "bias": (N_TAGS,), "next": (N_TAGS, N_TAGS)}
        self.w = {k: (rng.normal(0, 0.2, s) if k not in ("bias", "next") else np.zeros(s)).astype(np.float32) for k, s in shape.items()}

    def _read(self, x: np.ndarray, side: int, keep: list | None = None) -> np.ndarray:
        w_in, w_re = self.w[f"in{side}"], self.w[f"re{side}"]
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        out = np.empty((len(x), x.shape[1], HIDDEN), np.float32)
        for t in range(x.shape[1]) if side == 0 else range(x.shape[1] - 1, -1, -1):
            a = w_in[x[:, t]] + h @ w_re
            gate = 1 / (1 + np.exp(-a[:, :3 * HIDDEN]))
            fresh, before, h_before = np.tanh(a[:, 3 * HIDDEN:]), c, h
            c = gate[:, HIDDEN:2 * HIDDEN] * c + gate[:, :HIDDEN] * fresh
            bent = np.tanh(c)
            out[:, t] = h = gate[:, 2 * HIDDEN:] * bent
            if keep is not None:
                keep.append((t, gate, fresh, before, h_before, bent))
        return out

    def emissions(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([self._read(x, 0), self._read(x, 1)], axis=2) @ self.w["out"] + self.w["bias"]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Negative log-likelihood of the tags ``y`` and its gradients, both for each window."""
        keep: tuple[list, list] = ([], [])
        hidden = np.concatenate([self._read(x, 0, keep[0]), self._read(x, 1, keep[1])], axis=2)
        score, step = hidden @ self.w["out"] + self.w["bias"], self.w["next"]
        n, length = x.shape
        ahead, back = np.empty_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            ahead[:, t] = score[:, t] + _logsum(ahead[:, t - 1, :, None] + step, 1)
        for t in range(length - 2, -1, -1):
            back[:, t] = _logsum(step + (score[:, t + 1] + back[:, t + 1])[:, None, :], 2)
        total = _logsum(ahead[:, -1], 1)
        rows = np.arange(n)[:, None]
        loss = (total - score[rows, np.arange(length), y].sum(1) - step[y[:, :-1], y[:, 1:]].sum(1)).mean()
        wrong = np.exp(ahead + back - total[:, None, None])
        wrong[rows, np.arange(length), y] -= 1
        pairs = np.exp(ahead[:, :-1, :, None] + step + (score[:, 1:] + back[:, 1:])[:, :, None, :] - total[:, None, None, None]).sum((0, 1))
        np.subtract.at(pairs, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
        wrong /= n
        g = {"next": pairs / n, "bias": wrong.sum((0, 1)), "out": np.einsum("nth,ntk->hk", hidden, wrong)}
        d_hidden, one_hot = wrong @ self.w["out"].T, np.eye(N_SYMBOLS, dtype=np.float32)[x]
        for side in (0, 1):
            d_in, d_re = np.zeros_like(self.w[f"in{side}"]), np.zeros_like(self.w[f"re{side}"])
            dh = dc = np.zeros((n, HIDDEN), np.float32)
            for t, gate, fresh, before, h_before, bent in reversed(keep[side]):
                take, hold, show = gate[:, :HIDDEN], gate[:, HIDDEN:2 * HIDDEN], gate[:, 2 * HIDDEN:]
                dh = dh + d_hidden[:, t, side * HIDDEN:(side + 1) * HIDDEN]
                dc = dc + dh * show * (1 - bent**2)
                da = np.concatenate([dc * fresh * take * (1 - take), dc * before * hold * (1 - hold), dh * bent * show * (1 - show), dc * take * (1 - fresh**2)], axis=1)
                d_in += one_hot[:, t].T @ da
                d_re += h_before.T @ da
                dh, dc = da @ self.w[f"re{side}"].T, dc * hold
            g[f"in{side}"], g[f"re{side}"] = d_in, d_re
        return float(loss), g

    def fit(self, x: np.ndarray, y: np.ndarray, updates: int = UPDATES, rate: float = 0.02, seed: int = 7) -> "SpanTagger":
        """Adam over shuffled batches of windows."""
        rng, moments, k = np.random.default_rng(seed), {n: (np.zeros_like(v), np.zeros_like(v)) for n, v in self.w.items()}, 0
        while k < updates and len(x):
            order = rng.permutation(len(x))
            for at in range(0, len(x), BATCH)[:updates - k]:
                k += 1
                _, g = self.gradients(x[order[at:at + BATCH]], y[order[at:at + BATCH]])
                for name, value in self.w.items():
                    m, v = moments[name]
                    m += 0.1 * (g[name] - m)
                    v += 0.01 * (g[name]**2 - v)
                    value -= (rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-6)).astype(np.float32)
        return self

    def decode(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """The best path of tags over each stretch of scores, all stretches together."""
        length = np.array([len(s) for s in stretches])
        scores = np.zeros((len(stretches), length.max(), N_TAGS), np.float32)
        for k, own in enumerate(stretches):
            scores[k, :len(own)] = own
        best, come = scores[:, 0], np.empty(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            ways, goes_on = best[:, :, None] + self.w["next"], (t < length)[:, None]
            come[:, t] = np.where(goes_on, ways.argmax(1), np.arange(N_TAGS))
            best = np.where(goes_on, ways.max(1) + scores[:, t], best)
        path, rows = np.empty(scores.shape[:2], np.int64), np.arange(len(stretches))
        path[:, -1] = best.argmax(1)
        for t in range(scores.shape[1] - 1, 0, -1):
            path[:, t - 1] = come[rows, t, path[:, t]]
        return [path[k, :n] for k, n in enumerate(length)]


def covered(text: str, spans: list[tuple[str, int, int]]) -> bytearray:
    """One byte for each character: whether a span holds it."""
    mask = bytearray(len(text))
    for _, start, end in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def stretches(text: str, known: bytearray | None = None) -> list[tuple[int, int]]:
    """Parts of the text within half a window of a digit or at sign that no known span holds."""
    found: list[list[int]] = []
    for m in re.finditer("[0-9@]+", text):
        if known is not None and known.find(0, m.start(), m.end()) < 0:
            continue
        low, high = max(0, m.start() - STRIDE), min(len(text), m.end() + STRIDE)
        if found and low <= found[-1][1]:
            found[-1][1] = high
        else:
            found.append([low, high])
    return [(a, b) for a, b in found]


def _spans_of(path: np.ndarray, start: int) -> list[tuple[str, int, int]]:
    """Spans that a path of tags names."""
    edges = np.flatnonzero(np.concatenate(([True], (path[1:] != path[:-1]) & ~((path[1:] == path[:-1] + 1) & (path[:-1] % 2 == 1)) | (path[1:] % 2 == 1), [True])))
    return [(KINDS[(path[a] - 1) // 2], start + int(a), start + int(b)) for a, b in zip(edges[:-1], edges[1:]) if path[a]]


def added_spans(tagger: SpanTagger, texts: list[tuple[str, list]]) -> list[list[tuple[str, int, int]]]:
    """What the network adds to each text's pattern spans, which are given with it.

    A long stretch is read in parts with a window's margin at both sides; a
    span counts in the part where it begins.
    """
    masks = [covered(text, known) for text, known in texts]
    places = [(k, max(a, c - WINDOW), c, min(c + PART, b), min(c + PART + WINDOW, b))
              for k, (text, _) in enumerate(texts) for a, b in stretches(text, masks[k]) for c in range(a, b, PART)]
    places.sort(key=lambda p: p[4] - p[1])  # parts of like length are decoded together
    added: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    middle = 1 + np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]).astype(np.float32)[:, None]
    while places:
        size = max(1, GROUP // (places[-1][4] - places[-1][1]))
        group, places = places[-size:], places[:-size]
        windows, starts = [], []
        for k, a, _, _, b in group:
            read = np.pad(symbols(texts[k][0][a:b]), (0, WINDOW))
            starts.append(range(0, max(1, b - a - STRIDE), STRIDE))
            windows += [read[s:s + WINDOW] for s in starts[-1]]
        scores, at, joined = tagger.emissions(np.stack(windows)), 0, []
        for (k, a, _, _, b), own in zip(group, starts):
            total, weight = np.zeros((b - a + WINDOW, N_TAGS), np.float32), np.zeros((b - a + WINDOW, 1), np.float32)
            for s in own:
                total[s:s + WINDOW] += scores[at] * middle
                weight[s:s + WINDOW] += middle
                at += 1
            joined.append(total[:b - a] / weight[:b - a])
        for (k, a, first, last, _), path in zip(group, tagger.decode(joined)):
            text = texts[k][0]
            for kind, start, end in _spans_of(path, a):
                alone = not text[start - 1:start].isalnum() and not text[end:end + 1].isalnum()
                enough = kind != "phone" or len(_digits(text[start:end])) >= ADDED_PHONE_DIGITS
                if first <= start < last and alone and enough and CHECKS[kind](text[start:end]) and masks[k].find(1, start, end) < 0:
                    added[k].append((kind, start, end))
    return added


def other_spellings(text: str, spans: list[tuple[str, int, int]], seed: int) -> tuple[str, list[tuple[str, int, int]]]:
    """The same text with its phone numbers in national spellings, and the spans there.

    Half of the machine addresses give way to dates, prices and versions, which are no personal data.
    """
    rng, out, moved, last = np.random.default_rng(seed), [], [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < last:
            continue
        out.append(text[last:start])
        value, digits = text[start:end], _digits(text[start:end])
        if kind == "phone" and len(digits) > 9:
            area, first, rest = digits[-10:-7], digits[-7:-4], digits[-4:]
            value = [f"({area}) {first}-{rest}", f"{area}-{first}-{rest}", f"{area}.{first}.{rest}", f"{area} {first} {rest}"][rng.integers(4)]
        other = kind == "ip" and rng.random() < 0.5
        if other:
            a, b, c = digits[:2], digits[2:4], digits[-2:]
            value = [f"20{a}-{b}-{c}", f"{a}.{b}.20{c}", f"{digits[:4]}.{c}", f"{a}.{b}.{c}", f"{digits[:3]}-{digits[-3:]}"][rng.integers(5)]
        at = sum(map(len, out))
        out.append(value)
        moved += [] if other else [(kind, at, at + len(value))]
        last = end
    return "".join(out) + text[last:], moved


def training_windows(sample: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of symbols and tags from the pattern spans of the texts, as written and in other spellings."""
    x, y = [np.zeros((0, WINDOW), np.int64)], [np.zeros((0, WINDOW), np.int64)]
    for text in sample:
        # numbers that read as a longer one are labelled as that; the checks come later
        spans = sorted(shaped_spans(text), key=lambda s: (s[1] - s[2], KINDS.index(s[0])))
        taken, free = bytearray(len(text)), []
        for kind, a, b in spans:
            if taken.find(1, a, b) < 0 and (kind in ("email", "ip") or len(_digits(text[a:b])) > 7):
                free.append((kind, a, b))
            taken[a:b] = b"\1" * (b - a)
        spans = free
        for version, own in ((text, spans), other_spellings(text, spans, zlib.crc32(text.encode()))):
            label = tags(len(version), own)
            for a, b in stretches(version)[:20]:
                read, known = np.pad(symbols(version[a:b]), (0, WINDOW)), np.pad(label[a:b], (0, WINDOW))
                cuts = range(0, min(max(1, b - a - STRIDE), 8 * STRIDE), STRIDE)
                x.append(np.stack([read[s:s + WINDOW] for s in cuts]))
                y.append(np.stack([known[s:s + WINDOW] for s in cuts]))
    return np.concatenate(x), np.concatenate(y)


def train_tagger(docs: DataFrame, size: int = SAMPLE_DOCUMENTS) -> SpanTagger:
    """Fit on ``size`` different texts with digits or at signs, chosen by hash (of each up to 20 stretches).

    Only these texts reach the driver: the hash up to which they are taken is found first.
    """
    marked = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("h"), "text")
    edge = marked.select("h").distinct().orderBy("h").limit(size).agg(F.max("h")).first()[0]
    sample = marked.where(F.col("h") <= F.lit(edge)).groupBy("h").agg(F.first("text").alias("text")).toPandas().sort_values("h")["text"].tolist()
    return SpanTagger().fit(*training_windows(sample))


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """doc_id and an array of spans (kind, start, end, pattern: whether a pattern found it) for every row of (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train_tagger(docs))
    order = {kind: k for k, kind in enumerate(KINDS)}
    has_any = re.compile("[0-9@]").search

    @F.arrow_udf("array<struct<kind:string,start:long,end:long,pattern:boolean>>")
    def find(column: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(column))]
        marked = [(k, t, base_spans(t)) for k, t in enumerate(column.to_pylist()) if t and has_any(t)]
        for (k, _, known), added in zip(marked, added_spans(shared.value, [(t, s) for _, t, s in marked])):
            spans = [(*s, True) for s in known] + [(*s, False) for s in added]
            out[k] = [dict(zip(("kind", "start", "end", "pattern"), s)) for s in sorted(spans, key=lambda s: (order[s[0]], s[1]))]
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())])))

    return docs.select("doc_id", find("text").alias("spans"))


def report_personal_data(docs: DataFrame) -> DataFrame:
    """Counts by kind and a digest of the pattern spans, and all spans as text."""
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["pattern"])
    counts = [F.size(F.filter(base["kind"], F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(docs).select("doc_id", *counts, F.sha2(named(base).cast("binary"), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))


def run_personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Find personal data in every document under ``path``."""
    return report_personal_data(read_table(spark, path, "documents").select("doc_id", "text"))
