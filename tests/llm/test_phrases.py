"""Phrase mining against SQL over the stored documents and against counting in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pytest

from siterank.llm import phrases
from siterank.llm.phrases import CountAutomaton, document_phrases, mine_phrases, united
from tests.helpers import duck

SCHEMA = "doc_id long, text string, lang string, words int, n int, `range` int"


def counted(rows, least, top, absorbed=100, longest=4):
    """The phrases of rows of (text, lang), counted one by one."""
    times, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + longest, len(words)) + 1):
                    times[lang, tuple(words[i:j])] += 1
    out: dict = {}
    for (lang, words), a in times.items():
        inside = [n for (other, run), n in times.items() if other == lang and len(run) > len(words) and n >= least
                  and any(run[i : i + len(words)] == words for i in range(len(run)))]
        if len(words) > 1 and a >= least and not any(100 * n >= absorbed * a for n in inside):
            cuts = [(1000 * a * sizes[lang] // (times[lang, words[:k]] * times[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), times[lang, words[:k]], times[lang, words[k:]], sizes[lang]))
    return sorted((lang, rank, p.decode(), -a, left, right, n, -s) for lang, found in out.items()
                  for rank, (s, a, p, left, right, n) in enumerate(sorted(found)[:top], 1))


@pytest.mark.parametrize("absorbed", [100, 60])
def test_phrases_equal_those_counted_one_by_one(spark, absorbed):
    rng = random.Random(absorbed)
    vocabulary = ["The", "of", "größe", "a b", "x", "Zürich", "1", "ab", "b"]
    rows = [("".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None, "und"])) for _ in range(120)]
    rows += [(None, "en"), ("", None), ("only" * 1000, "fr"), *rows[:5]]
    docs = spark.createDataFrame([(i, *r, 1, 2, 3) for i, r in enumerate(rows)], SCHEMA).repartition(3)
    got = mine_phrases(docs, least=6, longest=4, top=25, absorbed=absorbed).collect()
    assert sorted(map(tuple, got)) == counted(rows, 6, 25, absorbed)


def test_stored_documents_equal_the_sql(spark, odd):
    want = duck(odd).execute(Path(phrases.__file__).with_suffix(".sql").read_text()).fetchall()
    assert sorted(map(tuple, document_phrases(spark, odd).collect())) == sorted(want)


def test_automaton_spells_its_counts_and_shares_states():
    runs = sorted((("l", a, b), 1 + (b == "y")) for a in "pqr" for b in "xy")
    automaton = CountAutomaton.build(runs)
    assert list(automaton.paths()) == runs
    assert automaton.weight(("l", "q", "y")) == 2 and automaton.weight(("l", "z")) == 0
    assert len(automaton.states) == 4  # the three first words lead to one state
    assert list(united([automaton, automaton], 3)) == [(("l", a, "y"), 4) for a in "pqr"]
    assert not list(CountAutomaton.build([]).paths())


def test_empty_table_has_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
