"""Per-document counts behind the quality score and the quality rules.

Words are runs of characters other than the six ASCII white-space characters.
All counts cover the whole text; a null text counts like an empty one.
"""

from __future__ import annotations

import numpy as np

from roadcast.llm.corpus import slices

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = CAPITALS + CAPITALS.lower()
WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_doubled_words", "n_capitals", "n_letters",
          "n_digits", "n_exclamations", "n_stops"]


def _count(raw: bytes, characters: bytes) -> int:
    return len(raw) - len(raw.translate(None, characters))


def _runs(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words inside repeated windows, and words equal to the one before."""
    doubled = np.bincount(rows[1:][(words[1:] == words[:-1]) & (rows[1:] == rows[:-1])], minlength=n)
    if len(words) < WINDOW:
        return np.zeros(n, np.int64), doubled
    keys = words.view(np.uint64)
    for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        keys = keys[:-step] * np.uint64(factor) + (keys[step:] ^ (keys[step:] >> np.uint64(29)))
    starts = np.flatnonzero(rows[:1 - WINDOW] == rows[WINDOW - 1:])
    keys = keys[starts] + rows[starts].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    starts = starts[np.isin(keys, repeated)] if len(repeated) else starts[:0]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return np.bincount(rows[np.cumsum(edges[:-1]) > 0], minlength=n), doubled


def count_texts(texts: list[str | None]) -> np.ndarray:
    """One row of ``COUNTS`` for each text."""
    whole = [t or "" for t in texts]
    table = np.zeros((len(texts), len(COUNTS)), np.int64)
    for start, stop in slices(whole):
        hashes, sizes = [], []
        for i in range(start, stop):
            raw = whole[i].encode("utf-8", "surrogatepass")
            words = raw.split()
            lines = [line for line in raw.split(b"\n") if line.strip()]
            hashes.extend(map(hash, words))
            sizes.append(len(words))
            table[i] = (len(words), len(whole[i]) - _count(raw, WHITE_SPACE), _count(raw, SYMBOLS),
                        len(lines) - len(set(lines)), 0, len(lines), len(set(words)), 0,
                        _count(raw, CAPITALS), _count(raw, LETTERS), _count(raw, b"0123456789"),
                        raw.count(b"!"), _count(raw, b".,;:?"))
        rows = np.repeat(np.arange(stop - start), sizes)
        repeated, doubled = _runs(np.array(hashes, np.int64), rows, stop - start)
        table[start:stop, COUNTS.index("n_repeat_words")] = repeated
        table[start:stop, COUNTS.index("n_doubled_words")] = doubled
    return table


def profile(counts: np.ndarray) -> np.ndarray:
    """Ratios that do not depend on a document's length, and two log sizes."""
    c = dict(zip(COUNTS, counts.T.astype(float)))
    words, lines = np.maximum(c["n_words"], 1), np.maximum(c["n_lines"], 1)
    chars, letters = np.maximum(c["word_chars"], 1), np.maximum(c["n_letters"], 1)
    return np.stack([
        np.log1p(c["n_words"]), np.log1p(words / lines), np.log1p(c["word_chars"] / words),
        c["n_symbols"] / words, c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
        c["n_distinct_words"] / words, c["n_doubled_words"] / words, c["n_capitals"] / letters,
        c["n_letters"] / chars, c["n_digits"] / chars, c["n_exclamations"] / words,
        c["n_stops"] / words], axis=1)
