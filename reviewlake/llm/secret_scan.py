"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

The field tags each token of a line as the begin of a secret, as inside one or as outside,
from the token's shape, the words near it and what the file is like.  It is fitted to lines
that :func:`training_lines` makes up, so it is the same for every input.  Viterbi finds the
best tags of all lines of a batch side by side.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.words import WORDS_AND_MARKS, text_bytes

#: Pattern, group whose length counts, least length.  Matches that are too short are dropped.
PATTERNS = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
_COMPILED = {kind: (re.compile(p), group, least) for kind, (p, group, least) in PATTERNS.items()}
MODEL = "model"

#: Parts of words near which secrets stand, in lower case.
HINTS = [b"passw", b"secret", b"token", b"apikey", b"api_key", b"api-key", b"credential", b"private", b"auth", b"bearer", b"pwd", b"access"]
OUTSIDE, BEGIN, INSIDE = range(3)

_KIND = np.zeros((5, 256), bool)  # digit, lower case, upper case, beyond ASCII, hexadecimal digit
for _row, _chars in enumerate([b"0123456789", bytes(range(97, 123)), bytes(range(65, 91)), bytes(range(128, 256)), b"0123456789abcdef"]):
    _KIND[_row, list(_chars)] = True


def tokens_and_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tokens of a batch of texts: starts, ends, line of each, and a row of features for each."""
    kind = WORDS_AND_MARKS[data]
    change = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    if not len(starts):
        return starts, ends, starts, np.zeros((0, 1), np.float32)
    new_line = data == 10
    line = np.cumsum(new_line, dtype=np.int32)[starts] + np.searchsorted(offsets, starts, side="right")
    size = ends - starts
    digit, lower, upper, foreign, hexa = (np.add.reduceat(row[data], np.stack([starts, np.minimum(ends, len(data) - 1)], 1).ravel(), dtype=np.int32)[::2] for row in _KIND)
    # The last token may end with the data, where reduceat has no end to stop at.
    if ends[-1] == len(data):
        last = data[starts[-1] :]
        digit[-1], lower[-1], upper[-1], foreign[-1], hexa[-1] = (int(row[last].sum()) for row in _KIND)
    mark = kind[starts] == 2
    joined = np.zeros(len(starts), bool)
    joined[1:] = (starts[1:] == ends[:-1]) & (line[1:] == line[:-1])
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8).tobytes()
    hint = np.zeros(len(starts), bool)
    for word in HINTS:
        at = folded.find(word)
        while at >= 0:
            hint[np.searchsorted(starts, at, side="right") - 1] = True
            at = folded.find(word, at + len(word))

    def back(x, k):
        out = np.zeros_like(x)
        out[k:] = x[:-k] & (line[k:] == line[:-k]) if k < len(x) else False
        return out

    sets = mark & np.isin(data[starts], np.frombuffer(b"=:", np.uint8))
    quote = mark & np.isin(data[ends - 1], np.frombuffer(b"\"'", np.uint8))
    near = back(hint, 1) | back(hint, 2) | back(hint, 3) | back(hint, 4)
    given = back(sets, 1) | (back(sets, 2) & back(quote, 1))
    mixed = (digit > 0) & (lower + upper > 0)
    text = np.searchsorted(offsets, starts, side="right") - 1
    code = np.bincount(text, weights=sets, minlength=len(offsets)) > 0.02 * np.bincount(text, minlength=len(offsets))
    columns = [
        np.ones(len(starts), bool), mark, joined, size >= 6, size >= 10, size >= 16, size >= 24, size >= 36,
        digit > 0, mixed, mixed & (size >= 10), mixed & (size >= 16), (digit * 8 > size) & mixed, digit == size, hexa == size,
        (lower > 0) & (upper > 1), upper == size, foreign > 0, hint, near, given, near & given, near & given & (size >= 6),
        near & mixed & (size >= 6), near & mark, joined & mixed, code[text] & mixed,
    ]
    return starts, ends, line, np.stack(columns, 1).astype(np.float32)


def training_lines(n: int, seed: int) -> tuple[list[str], list[list[tuple[int, int]]]]:
    """Made-up lines and the places of the secrets in them: keys in several forms, and prose,
    numbers, links and codes that are none."""
    rnd = np.random.default_rng(seed)
    pick = lambda items: items[rnd.integers(len(items))]
    run = lambda letters, a, b: "".join(letters[i] for i in rnd.integers(0, len(letters), rnd.integers(a, b)))
    small, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    both = small + small.upper() + digits
    word = lambda: pick([run(small, 1, 13), run(small, 1, 13), run(small + "éüñçß", 3, 12), run(small, 2, 9).capitalize(), run(small.upper(), 2, 4) + run(small, 2, 12), run(small.upper(), 2, 10) + pick(["", "!!"])]) + pick(["", "", "", "", ",", ".", "###", "&&&", "%%%"])
    secret = lambda: pick([lambda: run("0123456789abcdef", 12, 65), lambda: run(both, 12, 45), lambda: run(small, 4, 8) + run(digits, 2, 6), lambda: "AKIA" + run(both[26:], 16, 17).upper(), lambda: f"{run(both, 8, 20)}/{run(both, 6, 20)}+{run(both, 3, 9)}"])()
    key = ["password", "secret", "token", "api_key", "apikey", "db_password", "SECRET_KEY", "auth", "pwd", "credential", "private_key", "access_key", "Passwd"]
    plain = [
        lambda: f"+{run(digits, 1, 3)} {run(digits, 3, 4)}-{run(digits, 3, 5)}-{run(digits, 4, 5)}",
        lambda: f"{run(small, 3, 9)}.{run(small, 3, 9)}{run(digits, 0, 4)}@{run(small, 4, 9)}.com",
        lambda: f"https://{run(small, 4, 9)}.org/{run(small, 2, 9)}/{run(digits, 1, 7)}?page={run(digits, 1, 3)}",
        lambda: f"{run(digits, 4, 5)}-{run(digits, 2, 3)}-{run(digits, 2, 3)}",
        lambda: f"{pick(['id', 'size', 'count', 'x'])} = {run(digits, 1, 8)}",
        lambda: f"{run(digits, 1, 4)}.{run(digits, 1, 4)}.{run(digits, 1, 4)}.{run(digits, 1, 4)}",
        lambda: f"{run(small.upper(), 2, 4)}{run(digits, 2, 22)}",
        lambda: f"the {pick(key)} of {word()}",
        lambda: f"{pick(key)}: {run(small, 1, 5)} {word()}",
    ]
    lines, spans = [], []
    for _ in range(n):
        parts = [word() for _ in range(rnd.integers(0, 14))]
        for _ in range(rnd.integers(0, 3)):
            parts.insert(rnd.integers(0, len(parts) + 1), pick(plain)())
        line, places = " ".join(parts), []
        if rnd.random() < 0.5:
            value, quote = secret(), pick(["", "", '"', "'"])
            before = f"{line} {pick(key)}{pick([' = ', '=', ': ', ' '])}{quote}"
            places.append((len(before.encode()), len((before + value).encode())))
            line = before + value + quote + pick(["", " ", " " + word()])
        lines.append(line)
        spans.append(places)
    return lines, spans


def tags_of(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, spans: list[list[tuple[int, int]]]) -> np.ndarray:
    tags = np.zeros(len(starts), np.int64)
    for base, places in zip(offsets, spans):
        for a, b in places:
            held = np.flatnonzero((starts >= base + a) & (ends <= base + b))
            tags[held], tags[held[:1]] = INSIDE, BEGIN
    return tags


def _padded(line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each token as (row of its line, column), with the longest lines first."""
    first = np.flatnonzero(np.diff(line, prepend=-1))
    size = np.diff(first, append=len(line))
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(-size, kind="stable")] = np.arange(len(first))
    return np.repeat(rank, size), np.arange(len(line)) - np.repeat(first, size)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


@functools.cache
def fitted(lines: int = 1500, steps: int = 200, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features by tag, and of tag pairs: the likelihood of made-up lines is climbed
    with Adam; its gradient is what is seen less what forward-backward expects."""
    texts, spans = training_lines(lines, seed)
    data, offsets = text_bytes(pa.array(texts))
    starts, ends, line, x = tokens_and_features(data, offsets)
    tags = tags_of(starts, ends, offsets, spans)
    row, column = _padded(line)
    rows, width = row.max() + 1, column.max() + 1
    there = np.zeros((rows, width), bool)
    there[row, column] = True
    follows = np.flatnonzero(column[1:] > 0)
    seen = np.zeros((3, 3))
    np.add.at(seen, (tags[follows], tags[follows + 1]), 1)
    truth = np.eye(3)[tags]
    parts = [np.zeros((x.shape[1], 3)), np.zeros((3, 3))]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        weights, pairs = parts
        score = np.zeros((rows, width, 3))
        score[row, column] = x @ weights
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, width):
            n = there[:, t].sum()
            ahead[:n, t] = score[:n, t] + _log_sum(ahead[:n, t - 1, :, None] + pairs, 1)
        expected = np.zeros((3, 3))
        total = _log_sum(ahead[np.arange(rows), there.sum(1) - 1], 1)
        for t in range(width - 2, -1, -1):
            n = there[:, t + 1].sum()
            later = score[:n, t + 1] + behind[:n, t + 1]
            behind[:n, t] = _log_sum(pairs + later[:, None, :], 2)
            expected += np.exp(ahead[:n, t, :, None] + pairs + later[:, None, :] - total[:n, None, None]).sum(0)
        chance = np.exp(ahead + behind - total[:, None, None])[row, column]
        for i, slope in enumerate([x.T @ (truth - chance) / rows - 1e-4 * weights, (seen - expected) / rows - 1e-4 * pairs]):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope**2
            parts[i] = parts[i] + 0.15 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    return parts[0].astype(np.float32), parts[1].astype(np.float32)


def viterbi(score: np.ndarray, line: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The best tags of every line.

    A line is left out if tags other than "outside" can't gain anything there: each such token
    gains its score and the best pair that leads to it at most, which a line's first token does
    without, and what leading out again may add.
    """
    rest = pairs - pairs[OUTSIDE, OUTSIDE]
    first = np.diff(line, prepend=line[0] - 1) != 0
    enter = np.where(first[:, None], 0, rest[:, 1:].max(0))
    gain = (score[:, 1:] + enter).max(1) - score[:, OUTSIDE] + max(0.0, float(rest[1:, OUTSIDE].max()))
    number = np.cumsum(first) - 1
    may = np.bincount(number, weights=np.maximum(gain, 0)) > 0
    tags = np.zeros(len(score), np.int64)
    used = np.flatnonzero(may[number])
    if not len(used):
        return tags
    row, column = _padded(line[used])
    order = np.lexsort((row, column))
    edge = np.searchsorted(column[order], np.arange(column.max() + 2))
    by_column = score[used][order]  # tokens of each column, longest lines first
    best, came = by_column[: edge[1]], []
    final = np.zeros(edge[1], np.int64)
    for t in range(1, len(edge) - 1):
        n = edge[t + 1] - edge[t]
        final[n : len(best)] = best[n:].argmax(1)
        paths = best[:n, :, None] + pairs
        came.append(paths.argmax(1))
        best = paths.max(1) + by_column[edge[t] : edge[t + 1]]
    final[: len(best)] = best.argmax(1)
    out, tag = np.zeros(len(used), np.int64), final
    for t in range(len(edge) - 2, -1, -1):
        n = edge[t + 1] - edge[t]
        out[edge[t] : edge[t + 1]] = tag[:n]
        if t:
            tag[:n] = came[t - 1][np.arange(n), tag[:n]]
    tags[used[order]] = out
    return tags


def model_spans(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``text, start, end`` in bytes of the text for each secret that the model tags."""
    starts, ends, line, x = tokens_and_features(data, offsets)
    if not len(starts):
        return
    tags = viterbi(x @ weights, line, pairs)
    held = np.flatnonzero(tags)
    opens = (tags[held] == BEGIN) | (np.diff(held, prepend=-2) > 1) | (line[held] != line[held - 1])
    first = held[opens]
    last = held[np.append(np.flatnonzero(opens)[1:] - 1, len(held) - 1)] if len(held) else first
    text = np.searchsorted(offsets, starts[first], side="right") - 1
    yield from zip(text.tolist(), (starts[first] - offsets[text]).tolist(), (ends[last] - offsets[text]).tolist())


def _long_hex(data: np.ndarray, offsets: np.ndarray, least: int) -> np.ndarray:
    """Where runs of at least ``least`` hexadecimal digits start; a run ends with its text."""
    digit, border = np.zeros(len(data) + 2, bool), np.zeros(len(data) + 1, bool)
    digit[1:-1], border[offsets] = _KIND[4][data], True
    starts = np.flatnonzero(digit[1:] & (border | ~digit[:-1]))
    ends = np.flatnonzero(digit[:-1] & (border | ~digit[1:]))
    return starts[ends - starts >= least]


_ASSIGNED = [b"passw", b"secret", b"token", b"apikey", b"api_key"]


def _with_patterns(data: np.ndarray, offsets: np.ndarray) -> set[int]:
    """Texts of a batch that may hold a match of ``PATTERNS``."""
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8).tobytes()
    at = _long_hex(data, offsets, PATTERNS["hex"][2]).tolist()
    for word in [*_ASSIGNED, b"akia"]:
        i = folded.find(word)
        while i >= 0:
            at.append(i)
            i = folded.find(word, i + 1)
    return set((np.searchsorted(offsets, at, side="right") - 1).tolist())


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of the matches of ``PATTERNS``, by start, then kind as listed."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(_COMPILED.items()):
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def find_secrets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per row of ``docs``: ``id`` and ``secrets``, an array of ``kind``, ``start``, ``end``.

    Places are in characters, the end exclusive, ordered by start, then kind: as in
    ``PATTERNS``, then ``model`` for secrets that only the model finds, which overlap no match.
    Null and empty texts have none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(fitted())
    span = T.StructType().add("kind", T.StringType()).add("start", T.LongType()).add("end", T.LongType())
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([narrow.schema["id"]]).add("secrets", T.ArrayType(span))
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            raw = data.tobytes()
            found: dict[int, list] = {i: [] for i in _with_patterns(data, offsets)}
            for i in found:
                found[i] = pattern_spans(raw[offsets[i] : offsets[i + 1]].decode())
            for i, a, b in model_spans(data, offsets, *sent.value):
                whole = raw[offsets[i] : offsets[i + 1]]
                start = len(whole[:a].decode())
                end = start + len(whole[a:b].decode())
                if all(end <= x or start >= y for x, y, _ in found.get(i, ())):
                    found.setdefault(i, []).append((start, end, MODEL))
            order = [*PATTERNS, MODEL]
            rows = [[{"kind": k, "start": a, "end": b} for a, b, k in sorted(found.get(i, ()), key=lambda s: (s[0], order.index(s[2])))] for i in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, arrow)], ["id", "secrets"])

    return narrow.mapInArrow(scan, schema)
