"""Spelling variants, periodic runs and quality rules against brute force, on rows made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from segscope.llm import periodic_runs, quality_rules, spelling

SCHEMA = "doc_id long, text string, lang string, word string, n long, runs int, failed string, gram long, place long"
CLASH = ("en", "clash", 1, 2, "clash", 3, 4)


def table(spark, texts):
    return spark.createDataFrame([(None if i == 3 else i // 2 * 2, t, *CLASH) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("letters, shortest", [("ab", 5), ("abcdeéÿ", 5), ("abc", 3)])
def test_near_words_match_brute_force(spark, letters, shortest):
    rng = random.Random(7)
    words = sorted({"".join(rng.choices(letters, k=rng.randint(shortest, 13))) for _ in range(700)} | {"x" * 3000, "x" * 3001})
    expected = {(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if abs(len(a) - len(b)) < 2 and one_edit(a, b)}
    table = spark.createDataFrame([(w,) for w in words], "word string")
    for list_words, max_grams in ((0, 10**6), (3, 10**6), (300, 10**6), (0, 40)):
        found = spelling.near_words(table, list_words, max_grams).collect()
        assert {tuple(sorted(pair)) for pair in found} == expected


def test_no_join_sends_the_vocabulary_to_every_task(spark, capsys):
    # a vocabulary of few bytes has many grams, which Spark can't foresee
    words = spark.range(1000).select(F.concat(F.lit("word"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("word"))
    spelling.near_words(words).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_spelling_variants_follow_the_more_frequent_form(spark, empty):
    rng = random.Random(5)
    words = ["".join(rng.choices("abÀÿ", k=rng.randint(4, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, weights=[1 + i % 40 for i in range(300)], k=200)) + ", ABBAB-x9" for _ in range(60)]
    counts = Counter(w for t in texts for w in t.replace(",", "").replace("ABBAB-x9", "abbab").split())
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    form, near = {}, {}
    for w, n in words.items():
        others = sorted((-words[o], o) for o in words if abs(len(o) - len(w)) < 2 and one_edit(w, o))
        near[w] = len(others)
        form[w] = others[0][1] if others and -others[0][0] >= 2 * n else None
    def root(w):
        return root(form[w]) if form[w] else w

    found = spelling.spelling_variants(table(spark, [*texts, None, "", " \n"])).collect()
    assert {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == {(w, form[w], root(w), n, near[w], words.get(form[w])) for w, n in words.items()}
    assert len(found) == len(words) and any(form.values())
    assert spelling.spelling_variants(empty).count() == 0


def all_runs(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[start : end + q]
            if len(run) >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.add((start, len(run), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_brute_force(spark, empty):
    rng = random.Random(11)
    texts = [None, "", " \t\n", "ab " * 6, "ab " * 6, "one", "x y " * 50_000, "é è " * 8]
    for _ in range(400):
        words = []
        while len(words) < 60:
            words += (rng.choices("ab", k=rng.randint(1, 11)) * rng.randint(1, 7))[: rng.randint(1, 60)]
        texts.append(rng.choice([" ", "\n", "\x0b "]).join(words))
    docs = table(spark, texts)
    found = periodic_runs.periodic_runs(docs, ("doc_id", "text")).collect()
    assert len(found) == len(texts)
    for r in found:
        words = (r.text or "").encode().split()
        expected = [(0, len(words), 2)] if len(words) > 1000 else all_runs(words)
        assert [tuple(x) for x in r.runs] == expected
        dropped = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert periodic_runs.periodic_runs(empty).count() == 0


def test_quality_measures_and_policies_match_brute_force(spark, empty):
    rng = random.Random(3)
    good = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(10, 80))) for _ in range(60)]
    bad = ["word### " * 3 + good[0].replace(" ", "$ "), " ".join(w for w in good[1].split() for _ in "ab"), good[2].upper(), (good[3] + "\n") * 3]
    short = [None, "", " \n\t", "one two", "one two", " é ü"]
    texts = good + bad + short + ["long " + "x" * 3_000_000]
    rows = quality_rules.ledger(table(spark, texts), ("doc_id", "text")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = r.text or ""
        words = text.encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        lines = [line for line in text.split("\n") if line.encode().strip()]
        assert r.n_words == len(words) and r.word_chars == sum(len(w.decode()) for w in words)
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)})
    latest = quality_rules.POLICIES[-1]
    kept = {r.text for r in rows if not r.failed & latest.mask}
    assert kept == set(good)

    table_of_bits = spark.createDataFrame([(r.failed,) for r in rows], "failed long")
    costs = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(table_of_bits, latest).collect()}
    for rule in latest.rules:
        bit = quality_rules.Policy("", 0, (rule,)).mask
        without = latest.mask & ~bit
        failed = sum(bool(r.failed & bit) for r in rows)
        regained = sum(bool(r.failed & latest.mask) and not r.failed & without for r in rows)
        assert costs[rule] == (failed, regained)
    assert quality_rules.ledger(empty).count() == 0
    assert quality_rules.ablation(quality_rules.ledger(empty), latest).count() == 0
    names = quality_rules.rule_names(F.col("failed"))
    assert spark.createDataFrame([(5,)], "failed long").select(names.alias("x")).first().x == ["few_words", "symbols"]
