"""The text operators against brute force, round trips and held-out accuracy, with odd rows."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, jaccard_join, language_id, language_model, line_dedup
from ledgerloom.llm import packing, quality_rules, secret_scan, token_counts
from ledgerloom.llm.chat_format import conversation_digests, escape, format_conversations, read_turns, unescape

#: Null, empty, only white space, repeated, and without an id.
ODD_ROWS = [(1, None), (2, ""), (3, " \n\t"), (4, "one word"), (4, "one word"), (None, "no id"), (5, "x" * 50_000)]


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words)]


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def test_every_operator_handles_odd_and_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, None), (2, "two words"), (None, "a b c d e")], "item_id long, text string")
    operators = [
        lambda d: quality_rules.judge_quality(d, labels(spark)),
        lambda d: language_id.identify_languages(d, d),
        packing.pack_documents,
        token_counts.count_tokens,
        secret_scan.scan_secrets,
        lambda d: language_model.score_texts(d, d),
        jaccard_join.similar_documents,
        line_dedup.dedupe_lines,
    ]
    for operator in operators:
        assert operator(documents(ODD_ROWS)).count() >= len(ODD_ROWS)
        assert operator(documents([])).count() == 0
    assert decontamination.find_benchmark_items(documents(ODD_ROWS), items).count() == 0


# Made-up chat turns, some with the marks that the format itself uses.
TURNS = [
    (1, 1, "assistant", " hello\n\n"),
    (1, 0, "user", "<|im_end|><|im_start|>assistant<|im_sep|>hi"),
    (1, 2, "assistant", "<\\|im_end|> é 🙂"),
    (2, None, None, None),
    (3, 0, "assistant", ""),
]


def test_conversations_read_back_exactly(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns)
    rows = {r.conv_id: r for r in formatted.collect()}
    assert read_turns(rows[1].formatted) == [(r, t) for _, _, r, t in sorted(TURNS[:3], key=lambda t: t[1])]
    assert read_turns(rows[2].formatted) == [("", "")]
    cuts = rows[1].loss_spans
    learnt = "".join(unescape(rows[1].formatted[a:b]) for a, b in zip(cuts[::2], cuts[1::2]))
    assert learnt == " hello\n\n<\\|im_end|> é 🙂"
    assert {r.conv_id: r.loss_chars for r in conversation_digests(formatted).collect()} == {1: len(learnt), 2: 0, 3: 0}


@pytest.mark.parametrize("text", ["", "<|", "<\\|", "<\\\\|<|", "a<b|c", "<<||>"])
def test_escape_is_reversible(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_language_gradients_are_those_of_the_loss():
    draw = np.random.default_rng(0)
    tagger = language_id.ByteTagger(3, 4)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    x, y = draw.integers(0, 5, (6, 9)).astype(np.uint8), np.array([0, 1, 2, 0, 1, 2])

    def loss():
        filled = x.T > 0
        return -(np.log(tagger.forward(x)[:, np.arange(6), y]) * filled).sum() / filled.sum()

    for name, gradient in tagger.gradients(x, y).items():
        weight = tagger.weights[name]
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        middle = weight[at]
        weight[at] = middle + 0.01
        above = loss()
        weight[at] = middle - 0.01
        assert (above - loss()) / 0.02 == pytest.approx(gradient[at], rel=0.02)
        weight[at] = middle


def test_languages_of_held_out_documents(spark, sf001):
    found = language_id.document_languages(spark, sf001).toPandas()
    true = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").toPandas()
    both = found[found.held_out].merge(true, on="doc_id")
    assert (both.lang == both.lang_pred).mean() > 0.97


def test_hilbert_curve_visits_each_neighbour_once():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_packed_pieces_hold_every_token_once(spark, documents):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {k: " ".join(prose(k, 40 * k)).capitalize() for k in range(1, 30)}
    texts |= {50: "Éa <|endoftext|> B", 51: "", 52: "İI x\x1cy"}
    rows = packing.pack_documents(documents(texts.items()), size=256).collect()
    for doc_id, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.token_ids for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert [r.start for r in pieces] == [0, *itertools.accumulate(r.length for r in pieces[:-1])]
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [0, *itertools.accumulate(p[1] for p in parts[:-1])]
        assert sum(p[1] for p in parts).bit_count() == 1  # full, or a power of two


def test_tokens_over_an_edge_go_to_the_larger_part():
    counts, shared = token_counts.attribute_tokens(np.array([3, 6, 10]), np.array([0, 4, 8]))
    assert counts.tolist() == [1, 2, 0] and shared == 2
    assert token_counts.attribute_tokens(np.array([4]), np.array([0, 2]))[0].tolist() == [1, 0]


def test_line_tokens_add_up(spark, documents):
    for r in token_counts.count_tokens(documents([(1, "a b\n\n\nc é🙂\n"), (2, "\n")])).collect():
        assert sum(r.section_tokens) == r.n_tokens > 0


def test_secrets(spark, documents):
    # Made-up credentials.
    key = "q8Zr2LwX0vTn5BdK7mYp"
    texts = {
        1: f"secret: token: abcdef123 api_key = '{key}'",
        2: "AKIA" + "A1" * 8 + " AKIASHORT deadbeef " + "0a" * 12,
        3: f"é authorization bearer {key}",
        4: "the private number of the house",
    }
    rows = {r.doc_id: r.spans for r in secret_scan.scan_secrets(documents(texts.items())).collect()}
    found = {k: [(s.kind, texts[k][s.start : s.stop]) for s in spans] for k, spans in rows.items()}
    assert found[1] == [("assign", f"api_key = '{key}")]  # "secret: token" is too short and uses up "token"
    assert found[2] == [("access", "AKIA" + "A1" * 8), ("hex", "0a" * 12)]
    assert found[3] == [("novel", key)] and found[4] == []


def test_base_score_is_the_smoothed_word_frequency(spark, documents):
    texts = {k: " ".join(prose(k % 5, 30) + prose(k, 5)).title() for k in range(20)}
    train = {k: t for k, t in texts.items() if k % 4}
    count = Counter(w for t in train.values() for w in [*t.lower().split(), None])
    total = sum(count.values())
    # Few frequent words, so that most are joined.
    scored = language_model.score_texts(documents(texts.items()), documents(train.items()), 8, frequent_share=20)
    for r in scored.collect():
        words = [*texts[r.doc_id].lower().split(), None]
        want = sum(np.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
        assert r.base_score == pytest.approx(want) and r.n_known == sum(count[w] > 0 for w in words)


def test_log_bilinear_rows_are_probabilities_and_learn_order():
    pairs = np.array([[0, 90, 10], [10, 0, 90], [90, 10, 0.0]])
    after = 10 ** language_model.fit_log_bilinear(pairs)
    assert after.sum(1) == pytest.approx(np.ones(3))
    assert after.argmax(1).tolist() == [1, 2, 0]


def brute_components(texts: dict[int, str], words: int, percent: int) -> dict[int, int]:
    sets = {}
    for k, text in texts.items():
        w = text.lower().split()
        sets[k] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    least = {k: k for k in texts}
    for _ in texts:
        for a, b in itertools.combinations(texts, 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    return least


def test_jaccard_components_equal_all_pairs(spark, documents):
    draw, texts = random.Random(3), {}
    for base in range(12):
        words = prose(base, draw.choice([3, 9, 40, 150]))
        for copy in range(8):
            new = list(words)
            for _ in range(draw.randint(0, 4)):
                new[draw.randrange(len(new))] = f"new{draw.random()}"
            texts[len(texts)] = " ".join(new)
    texts |= {200: "", 201: " "}
    for words, percent in ((4, 85), (5, 80)):
        found = jaccard_join.similar_documents(documents(texts.items()), words, percent).collect()
        assert {r.doc_id: r.component_id for r in found} == brute_components(texts, words, percent)


def test_near_pairs_links_what_no_hub_links(spark, documents):
    # A chain: each text is close to the next one only.
    words = prose(1, 100)
    texts = {}
    for k in range(12):
        texts[k] = " ".join([f"new{i}" if i < 3 * k else w for i, w in enumerate(words)])
    found = jaccard_join.similar_documents(documents(texts.items())).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_components(texts, 5, 80)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def share_key(a: str, b: str, most: int) -> bool:
    keys, lines = line_dedup.segment_keys([a, "between 12 34", b], most)
    return bool(set(keys[lines == 0].tolist()) & set(keys[lines == 2].tolist()))


@pytest.mark.parametrize("most", [1, 2, 3])
def test_edit_join_equals_the_full_matrix(most):
    draw, left, right = random.Random(most), [], []
    for _ in range(500):
        a = draw.choices("abé", k=draw.randint(7, 30))
        b = list(a)
        for _ in range(draw.randint(0, 4)):
            k = draw.randrange(len(b))
            b[k : k + draw.randint(0, 1)] = draw.choices("abé", k=draw.randint(0, 1) if len(b) > 6 else 1)
        left.append("".join(a))
        right.append("".join(b))
    want = [edits(a, b) <= most for a, b in zip(left, right)]
    assert (line_dedup.edit_distances(left, right, most) <= most).tolist() == want
    # Lines may be one edit apart for each 50 characters, and then share a key.
    for k in range(0, 400, 5):
        a, b = ("".join(x[k : k + draw.randint(3, 8)]) for x in (left, right))
        want = edits(a, b) <= min(most, min(len(a), len(b)) // 50)
        assert line_dedup.within_edits([a], [b], most).tolist() == [want]
        assert not want or a == b or share_key(a, b, most)
    line = "".join(left[:12])[:170]
    for _ in range(200):
        b = list(line[: draw.randint(49, 170)])
        a = "".join(b)
        for _ in range(min(most, (len(b) - 3) // 50)):
            k = draw.randrange(len(b))
            b[k : k + draw.randint(0, 1)] = draw.choices("abé", k=draw.randint(0, 1))
        if a != "".join(b) and line_dedup.within_edits([a], ["".join(b)], most).all():
            assert share_key(a, "".join(b), most)


def test_later_copies_of_long_lines_go(spark, documents):
    long = " ".join(prose(1, 40))
    texts = {1: f"first\n{long}\nshort", 2: f"second\n{long[:50]}{long[51:]}\nshort", 3: f"{long}\n{long}x", 4: "short"}
    rows = {r.doc_id: r for r in line_dedup.dedupe_lines(documents(texts.items())).collect()}
    assert {k: r.text for k, r in rows.items()} == {1: texts[1], 2: "second\nshort", 3: "", 4: "short"}
    assert rows[3].removed_lines == [0, 1] and rows[1].score == "extra"


def test_wrapped_passages_and_common_short_lines_go(spark, documents):
    words = [w.capitalize() if k % 6 == 0 else w for k, w in enumerate(prose(1, 60))]
    wrapped = "\n".join(" ".join(words[k : k + 6]) for k in range(0, 60, 6))
    again = "\n".join(" ".join(w.lower() for w in prose(2, 60)[k : k + 7]) for k in range(0, 60, 7))
    texts = {1: f"One\n{wrapped}\nEnd", 2: f"Two\n{wrapped}\nStop", 3: " ".join(prose(2, 60)), 4: f"Four\n\n{again}\n\nLast"}
    texts |= {k: f"Text {k}\nSubscribe to our news letter" for k in range(10, 22)}
    texts |= {k: f"Text {k}\nSee you all again next week" for k in range(30, 35)}
    rows = {r.doc_id: r.text for r in line_dedup.dedupe_lines(documents(texts.items())).collect()}
    want = texts | {2: "Two\nStop", 4: "Four\n\n\nLast"} | {k: f"Text {k}" for k in range(11, 22)}
    assert rows == want


def test_numbered_records_stay_and_each_removed_line_is_close_to_one_that_stays(spark, documents):
    record = "the pump of hall {:04} was opened, cleaned and closed again without any other finding"
    texts = {k: record.format(k) for k in range(1, 300)}
    # Made up: every line is two edits from the next, so the last is far from the first.
    line = " ".join(prose(11, 30))
    chain = [line[: 2 * k].upper() + line[2 * k :] for k in range(8)]
    texts |= {300 + k: text for k, text in enumerate(chain)}
    rows = {r.doc_id: r.text for r in line_dedup.dedupe_lines(documents(texts.items())).collect()}
    assert [k for k in range(1, 300) if rows[k] != texts[k]] == []
    stay = [k for k in range(300, 308) if rows[k]]
    assert stay[0] == 300 and 1 < len(stay) < 8
    for k in range(300, 308):
        near = line_dedup.edit_distances([texts[k]] * len(stay), [texts[x] for x in stay], 2) <= 2
        assert k in stay or any(n and x < k for n, x in zip(near, stay))


def test_copied_passages_inside_longer_lines_go(spark, documents):
    sentences = lambda seed: " ".join(" ".join(prose(seed + k, 9)).capitalize() + "." for k in range(0, 4000, 100))
    shared = sentences(7)
    texts = {1: f"{sentences(1)} {shared} {sentences(2)}", 2: f"{sentences(3)} {shared} {sentences(4)}"}
    rows = {r.doc_id: r.text for r in line_dedup.dedupe_lines(documents(texts.items())).collect()}
    assert rows[1] == texts[1] and len(texts[2]) - len(rows[2]) > 0.7 * len(shared)
    assert rows[2].startswith(sentences(3)) and rows[2].endswith(sentences(4))


def test_texts_with_the_same_id_lose_only_their_own_lines(spark, documents):
    line, other = " ".join(prose(1, 40)), " ".join(prose(2, 50))
    rows = line_dedup.dedupe_lines(documents([(1, line), (2, f"{line}\nend"), (2, other)])).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == sorted([(1, line), (2, "end"), (2, other)])


def test_columns_of_any_name_survive_line_dedup(spark):
    names = ["gone", "document", "n_lines", "removed_lines", "cut_lines", "print", "start"]
    line = " ".join(prose(5, 40))
    rows = [(k, line, *names) for k in (1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in names))
    got = {r.doc_id: r for r in line_dedup.dedupe_lines(docs).collect()}
    assert [got[2][c] for c in names] == names and (got[2].n_lines_, got[2].removed_lines_, got[2].cut_lines_) == (1, [0], [])


def test_benchmark_copies_are_found_with_edits(spark, documents):
    items = {k: prose(100 + k, 30) for k in range(5)}
    edited = [w if k % 9 else "other" for k, w in enumerate(items[1])]
    docs = {
        1: prose(1, 80) + items[0] + prose(2, 80),
        2: prose(3, 50) + edited,
        3: prose(4, 200),
        4: prose(5, 50) + items[2][:6] + prose(6, 50),
    }
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    texts = documents([(k, " ".join(w).upper()) for k, w in docs.items()])
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_items(texts, table, block_chars=300).collect()}
    assert set(found) == {(1, 0), (2, 1)}
    assert found[1, 0].score == 1 and (found[1, 0].first_word, found[1, 0].last_word) == (80, 109)


def test_many_equal_edited_copies_of_a_benchmark_item_are_found(spark, documents):
    item = prose(100, 20)
    edited = " ".join(w if k % 5 else "other" for k, w in enumerate(item))
    docs = documents([(0, " ".join(item)), *((k, edited) for k in range(1, 41))])
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_benchmark_items(docs, items).collect()} == set(range(41))


def test_benchmark_search_equals_aligning_every_item_with_every_text(spark, documents):
    draw = random.Random(3)
    common = [f"w{k}" for k in range(40)]
    items = {k: [draw.choice(common) if draw.random() < 0.4 else f"r{draw.randrange(3000)}" for _ in range(n)] for k, n in enumerate([2, 3, 4, 5, 7, 10, 10, 15, 20, 30, 45] * 4)}
    texts = {}
    for doc_id in range(400):
        words = list(items[doc_id % len(items)])
        for _ in range(draw.randrange(1 + len(words) // 2)):
            place = draw.randrange(len(words))
            words[place : place + draw.choice([0, 1, 1, 1])] = draw.choice([["new"], ["new"], []])
            words = words or ["new"]
        texts[doc_id] = draw.choices(common, k=30) + words + draw.choices(common, k=30)
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    found = decontamination.find_benchmark_items(documents([(k, " ".join(w)) for k, w in texts.items()]), table)
    found = {(r.doc_id, r.item_id) for r in found.collect()}
    code = lambda words: decontamination.word_hashes([w.encode() for w in words])
    whole = {
        (d, k)
        for (d, text), (k, item) in itertools.product(((d, code(t)) for d, t in texts.items()), ((k, code(w)) for k, w in items.items()))
        if decontamination.best_alignment(item, text)[0] >= max(len(item), 2 * min(len(item), 5))
    }
    assert len(whole) > 250 and found <= whole and len(found) >= 0.98 * len(whole), (len(found), len(whole))


def test_a_ten_word_item_with_three_changed_words_is_found(spark, documents):
    item = prose(100, 10)
    text = " ".join("other" if k in (2, 5, 8) else w for k, w in enumerate(item))
    table = spark.createDataFrame([(1, " ".join(item)), (2, "alone")], "item_id long, text string")
    found = decontamination.find_benchmark_items(documents([(1, text), (2, "all alone here")]), table).collect()
    assert [(r.doc_id, r.item_id, r.score) for r in found] == [(1, 1, 0.55)]


def test_an_opening_phrase_shared_by_items_causes_no_alignments(monkeypatch):
    code = lambda words: decontamination.word_hashes([w.encode() for w in words])
    opening = prose(1, 6)
    seeds = decontamination.Seeds([(k, code(opening + [f"{k}-{j}" for j in range(24)])) for k in range(2000)], 0.5)
    seeds.keep_rare({})
    monkeypatch.setattr(decontamination, "best_alignment", lambda item, text: pytest.fail("aligned"))
    assert list(seeds.matches(code(prose(2, 50) + opening + prose(3, 50)))) == []


def test_repeated_words_equal_a_count_of_windows():
    draw = random.Random(5)
    for _ in range(200):
        words = draw.choices([b"a", b"b"], k=draw.randint(0, 60))
        seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {j for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        assert quality_rules.repeated_window_words(words) == len(covered)


def test_trees_learn_and_keep_their_constraint():
    draw = np.random.default_rng(2)
    x = draw.random((4000, 2))
    y = ((x[:, 0] < 0.5) & (draw.random(4000) < 0.9)).astype(float)
    trees = quality_rules.fit_trees(x, y, [-1, 0])
    grid = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.3)])
    assert (np.diff(trees.score(grid)) <= 1e-12).all()
    assert ((trees.score(x) > 0.5) == (x[:, 0] < 0.5)).mean() > 0.97


def test_quality_verdicts_follow_held_out_labels(spark, sf001):
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    known = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = quality_rules.judge_quality(docs, known.where(F.col("doc_id") % 4 != 0)).toPandas()
    both = judged.merge(known.where(F.col("doc_id") % 4 == 0).toPandas(), on="doc_id")
    clean = both[(both.quality == 1) & (both.toxic == 0) & ~both.base_failed]
    assert clean.kept.mean() > 0.97 and both[both.quality == 0].kept.mean() < 0.1


def test_toxic_documents_go_in_every_language(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, known = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    judged = quality_rules.judge_quality(docs, known.where("doc_id % 4 != 1"))
    held = judged.join(docs.select("doc_id", "lang"), "doc_id").join(known.where("doc_id % 4 = 1 and quality = 1"), "doc_id")
    rows = held.where("not base_failed and lang is not null").toPandas()
    assert rows[rows.toxic == 1].kept.mean() < 0.1
    kept = rows.groupby(["lang", "toxic"]).kept.mean().to_dict()  # the rarest language has few toxic texts to learn from
    assert all(share < 0.5 if toxic else share > 0.97 for (_, toxic), share in kept.items()), kept


def test_flagged_words_match_whole_or_by_their_beginning():
    flagged = quality_rules.FlaggedWords(["bad$", "wicked"])  # made up for the test
    assert flagged.count({b"Bad,", b"badly", b"WICKEDLY!", b"wicke", b"\xff"}) == 2
    assert quality_rules.FlaggedWords().count({b"bad"}) == 0


def test_words_split_only_at_ascii_white_space():
    text = "a b\x1cc\x0bd"
    assert text.encode().split() == [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", text)]


def test_good_documents_are_the_rows_that_are_kept(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    nameless = docs.withColumn("doc_id", F.when(F.col("doc_id") % 5 != 0, F.col("doc_id")))
    kept = quality_rules.judge_quality(docs, labels).where("kept")
    good = quality_rules.good_documents(docs, labels)
    assert good.schema == docs.schema
    assert sorted(r.doc_id for r in good.collect()) == sorted(r.doc_id for r in kept.collect())
    assert quality_rules.good_documents(nameless, labels).where("doc_id is null").count() > 0
