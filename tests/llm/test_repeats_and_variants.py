"""Periodic runs, repeated strings and spelling variants against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from ledgerloom.llm.periodic_runs import collapse_runs, find_runs, run_digests
from ledgerloom.llm.repeated_strings import remove_repeated_strings
from ledgerloom.llm.spelling_variants import group_variants

ODD_ROWS = [(1, None), (2, ""), (3, " \n\t"), (4, "one word"), (4, "one word"), (None, "no id"), (5, "x" * 50_000), (6, "y " * 9_000)]


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every stretch of 6 words or more that repeats itself 4 times or more."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(draw: random.Random, letters: str) -> list[str]:
    words: list[str] = []
    for _ in range(draw.randint(1, 6)):
        part = draw.choices(letters, k=draw.randint(1, 14))
        words += (part * 90)[: draw.randint(1, 90)] if draw.random() < 0.6 else part
    return words


def test_runs_in_codes_match_plain_search():
    for seed in range(300):
        words = repetitive(random.Random(seed), "abc"[: 1 + seed % 3])
        codes = np.unique(words, return_inverse=True)[1]
        assert find_runs(codes, len(codes)) == plain_runs(words)


def test_collapsed_documents_match_plain_search(spark, documents):
    texts = {k: repetitive(random.Random(k), "abcdé") for k in range(10, 60)}
    rows = ODD_ROWS + [(k, "\n ".join(words)) for k, words in texts.items()]
    got = {r.doc_id: r for r in run_digests(collapse_runs(documents(rows))).collect()}
    assert len(got) == len({k for k, _ in rows})
    for k, text in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1_000 else [(0, len(words), 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = b" ".join(w for i, w in enumerate(words) if i not in gone)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        row = got[k]
        assert (row.n_runs, row.runs_sha256) == (len(runs), hashlib.sha256(lines.encode()).hexdigest())
        assert row.collapsed_sha256 == hashlib.sha256(left).hexdigest()
        if runs:
            start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]))
            assert (row.start, row.length, row.period, row.exponent_milli) == (start, length, period, 1000 * length // period)
        else:
            assert (row.start, row.length, row.period, row.exponent_milli) == (None,) * 4
    assert collapse_runs(documents([])).count() == 0


def plain_remainders(rows: list[tuple[int, bytes]], length: int) -> dict[int, tuple[int, bytes]]:
    first: dict[bytes, tuple[int, int]] = {}
    for k, text in sorted(rows):
        for i in range(len(text) - length + 1):
            first.setdefault(text[i : i + length], (k, i))
    out = {}
    for k, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if first[text[i : i + length]] < (k, i):
                gone[i : i + length] = True
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out[k] = spans, bytes(b for b, g in zip(text, gone) if not g)
    return out


def test_repeated_strings_match_brute_force(spark, documents):
    draw = random.Random(7)
    prose = lambda n: "".join(draw.choices("abcdefg é\n", k=n))
    shared = [prose(draw.randint(90, 400)) for _ in range(6)]
    rows = [(k, prose(draw.randint(0, 150)).join(draw.choices(shared, k=draw.randint(0, 4)))) for k in range(60, 160)]
    rows += [(k, shared[0]) for k in range(160, 190)]  # exact copies
    rows += [(k, shared[1][:120] + str(k) + shared[1][120:]) for k in range(190, 220)]  # nearly
    rows += [(300, "ab" * 400), (301, "b" + "ab" * 90), (302, "z" * 99), (303, "z" * 100), (304, "z" * 101)]
    draw.shuffle(rows)
    want = plain_remainders([(k, t.encode()) for k, t in rows], 100)
    for block_rows in (100_000, 50):
        cut = remove_repeated_strings(documents(rows).repartition(3), block_rows=block_rows)
        got = {r.doc_id: (len(r.removed), bytes(r.kept)) for r in cut.collect()}
        assert got == want


def test_repeated_strings_in_odd_rows(spark, documents):
    rows = remove_repeated_strings(documents(ODD_ROWS + [(None, "z" * 500), (8, "z" * 500), (8, "z" * 500)])).collect()
    assert len(rows) == len(ODD_ROWS) + 3
    assert sorted(len(r.kept) for r in rows if r.doc_id == 8) == [1, 1]
    assert [len(r.kept) for r in rows if r.doc_id in (1, 2)] == [0, 0]
    assert {bytes(r.kept) for r in rows if r.doc_id is None} == {b"no id", b"z" * 500}
    assert remove_repeated_strings(documents([])).count() == 0


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_match_comparison_of_all_words(spark, documents):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcçÀ", k=draw.randint(5, 8))) for _ in range(300)] + ["aaaaaaa", "aaaaaaaa", "Aaaaaaaaa"]
    texts = [" ".join(draw.choices(words, weights=[1 / (1 + k % 40) ** 2 for k in range(len(words))], k=400)) for _ in range(40)]
    texts.append("accaccaa " * 5 + "accaccab " * 40 + "accaccbb " * 400)  # a form that has a form
    counts = Counter(w.translate({65 + k: 97 + k for k in range(26)}) for t in texts for w in t.split())
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    want = {}
    for w, n in kept.items():
        near = [x for x in kept if one_edit_apart(w, x)]
        best = min(near, key=lambda x: (-kept[x], x), default=None)
        want[w] = (best if best and kept[best] >= 5 * n else None, n, len(near))
    got = {r.word: r for r in group_variants(documents(ODD_ROWS + list(enumerate(texts, 10)))).collect() if "x" not in r.word}
    assert {w: (r.form, r.n, r.n_near) for w, r in got.items()} == want
    assert any(r.form and got[r.form].form for r in got.values())
    for w, r in got.items():
        root = w
        while want[root][0]:
            root = want[root][0]
        assert (r.root, r.form_n) == (root, kept.get(r.form))
    assert group_variants(documents([])).count() == 0
