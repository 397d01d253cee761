"""Operators over documents, against brute force on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from siterank.llm.language_id import UNKNOWN, fit_languages, identify_languages
from siterank.llm.line_dedup import drop_repeated_lines, edit_distance, line_keys, similar
from siterank.llm.ngram_join import fewest_matches, ngram_jaccard_join
from siterank.llm.ngram_lm import count_bytes, fit_bigrams, score_texts
from siterank.llm.pieces import MODEL_FILE, Codec, PieceModel, StreamingEncoder, encode_texts
from siterank.llm.scratch import Scratch
from siterank.llm.source_mix import fit_lengths, mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, size int, cell int, `_key` int, file string"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(words)]


def table(spark, rows):
    """Rows of (doc_id, text, lang, source) with further columns whose names the operators use inside."""
    return spark.createDataFrame([(*row, 1, "x", 2, 3, 4, "y") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up documents: copies, near-copies, repeated rows, nulls, empty and very long texts."""
    base = prose(1, 60)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (5, 30, 55)]
    texts = [" ".join(base), " ".join(base).upper(), *near, None, "", "  \n ", "?!", "one", "one", " ".join(prose(2, 30000)), " ".join(prose(3, 80))]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, " ".join(base), None, None)]


def test_join_finds_the_links_of_brute_force(spark, odd_rows):
    sets = []
    for _, text, *_ in odd_rows:
        words = (text or "").lower().replace("?!", "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [sum(j != i and bool(a | b) and len(a & b) / len(a | b) >= 0.8 for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    got = ngram_jaccard_join(table(spark, odd_rows)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_links) for r in got) == sorted((r[0] is None, r[0] or 0, n) for r, n in zip(odd_rows, links, strict=True))
    assert all(r.kept for r in got if not r.n_links)


def test_pruning_keeps_pairs_at_the_threshold():
    assert fewest_matches(20, 0.8, 1e-4) <= 10
    assert fewest_matches(140, 0.8, 1e-4) > 80


def test_edit_distance_equals_the_table_method():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        assert edit_distance(a, b) == row[-1]


def test_similarity_of_texts_with_common_ends_follows_the_edit_distance():
    rng = np.random.default_rng(5)
    for _ in range(300):
        a = "".join(rng.choice(list("ab "), rng.integers(0, 60)))
        at, drop = rng.integers(0, len(a) + 1), rng.integers(0, 12)
        b = a[:at] + "".join(rng.choice(list("abc"), rng.integers(0, 12))) + a[at + drop :]
        assert similar(a, b, 0.8) == (edit_distance(a, b) <= 0.2 * max(len(a), len(b)) + 1e-9)


def test_first_occurrence_of_each_line_stays(spark):
    long = " ".join(prose(5, 120))
    rows = [(1, f"Alpha beta gamma.\n{long}\n\nown one", None, None), (2, f"own two\nALPHA  beta, gamma\n{long[:-1]}", None, None),
            (3, None, None, None), (4, "", None, None), (5, "---\n---", None, None), (6, "alpha beta gamma", None, None)]
    got = {r.doc_id: r for r in drop_repeated_lines(table(spark, rows)).collect()}
    assert got[1].text == rows[0][1] and got[1].n_lines == 4
    assert got[2].text == "own two" and got[2].n_removed == 2
    assert got[3].text is None and got[4].text == "" and got[5].text == "---\n---"
    assert got[6].text == "" and got[6].component == "x"


@pytest.mark.parametrize("n_words", [3, 4, 6, 12, 40])
def test_similar_lines_of_any_length_share_a_key(n_words):
    # Made-up lines, each with one letter replaced.
    rng = random.Random(n_words)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
    lines = [" ".join(word() for _ in range(n_words)) for _ in range(500)]
    places = [rng.randrange(len(x)) for x in lines]
    changed = [x[:i] + "0" + x[i + 1 :] for x, i in zip(lines, places, strict=True)]
    a, b = line_keys(pa.array(lines)), line_keys(pa.array(changed))
    assert ((a == b) & (a > 0)).any(axis=1).mean() > 0.97


def test_keys_do_not_depend_on_what_surrounds_the_words():
    lines = ["alpha beta gamma delta report", "  alpha - beta gamma, delta report.", "alpha beta gamma delta report!? "]
    keys = line_keys(pa.array(lines))
    assert (keys == keys[0]).all() and (keys[0] > 0).any()


def test_groups_equal_those_of_comparing_all_lines(spark):
    # Made-up lines with typos, full stops and repeated rows.
    rng = random.Random(12)
    lines = [" ".join(prose(i, rng.randint(3, 25))) for i in range(60)]
    for line in lines[:40]:
        at = rng.randrange(len(line))
        lines.append(line[:at] + "z" + line[at + 1 :] + rng.choice(["", ".", "!"]))
    plain = [x.rstrip(".!") for x in lines]
    group = list(range(len(lines)))
    for i, j in itertools.combinations(range(len(lines)), 2):
        if similar(plain[i], plain[j], 0.8):
            group = [group[i] if g == group[j] else g for g in group]
    want = {i for i in range(len(lines)) if any(group[j] == group[i] for j in range(i))}
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(lines)] + [(3, lines[3])], "doc_id long, text string")
    got = {r.doc_id for r in drop_repeated_lines(docs).where("n_removed > 0").collect()}
    assert got <= want and len(got) >= 0.95 * len(want) and len(want) >= 40


def test_short_lines_that_differ_in_the_year_are_one(spark):
    # Made-up footers.
    docs = spark.createDataFrame([(i, f"Copyright {1990 + i} Acme Ltd") for i in range(30)], "doc_id long, text string")
    assert sum(r.n_removed for r in drop_repeated_lines(docs).collect()) == 29


def test_other_lines_with_the_same_start_hide_no_similar_line(spark):
    lines = []
    for i in range(100):
        start, end = prose(2 * i + 100, 15), prose(2 * i + 101, 15)
        lines += [start + end, start + end[:-1] + ["changed"], *(start + prose(1000 + 20 * i + k, 15) for k in range(20))]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in drop_repeated_lines(docs).where("n_removed > 0").collect()} == set(range(1, len(lines), 22))


def test_lengths_add_up_to_the_best_sum():
    rng = np.random.default_rng(6)
    for _ in range(100):
        lengths = rng.choice(np.arange(1, 30), 5, replace=False)
        counts = rng.integers(1, 4, 5)
        budget = int(rng.integers(0, (lengths * counts).sum() + 1))
        taken = fit_lengths(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        sums = {int(np.dot(c, lengths)) for c in itertools.product(*(range(n + 1) for n in counts))}
        best = max(s for s in sums if s <= budget)
        assert best - lengths.max() <= (taken * lengths).sum() <= budget


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(prose(i, 1 + i % 40)), None, [None, "a", "b", "c"][i % 4]) for i in range(400)] + [(900, None, None, "a"), (901, "", None, "empty")]
    got = mix_sources(table(spark, rows)).toPandas()
    by_source = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (by_source.target <= 2 * by_source["size"] + 1e-6).all()
    assert by_source.target.sum() == pytest.approx(1.5 * by_source["size"].sum())
    assert ((by_source.target - by_source.taken).abs() <= 2).all()
    again = mix_sources(table(spark, rows).repartition(5)).toPandas()
    assert sorted(zip(got.doc_id, got.taken, strict=True)) == sorted(zip(again.doc_id, again.taken, strict=True))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    kinds = {"aa": ["the", "and", "with", "thing"], "bb": ["der", "und", "nicht", "ßein"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=12)), k, None) for i in range(60) for k in kinds]
    model = fit_languages(table(spark, rows[:80]))
    got = identify_languages(table(spark, rows[80:]), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.lang_score <= 1 for r in got)
    odd = identify_languages(table(spark, [(1, None, None, None), (2, "", None, None), (3, "12 !?", None, None)]), model).collect()
    assert {(r.lang_pred, r.lang_score) for r in odd} == {(UNKNOWN, 0.0)}
    assert fit_languages(table(spark, []).where("false")) is None


def test_bigrams_prefer_what_they_have_read(spark):
    read = [(i, "to be or not to be", None, None) for i in range(5)] + [(9, "that is the question", None, None), (10, None, None, None)]
    model = fit_bigrams(table(spark, read), Scratch(spark, "test-bigrams"))
    got = {r.doc_id: r for r in score_texts(table(spark, [(1, "To be", None, None), (2, "be to", None, None), (3, "", None, None), (4, "unseen", None, None)]), model).collect()}
    assert got[1].score > got[2].score and got[1].base_score == pytest.approx(got[2].base_score)
    assert (got[3].n_tokens, got[3].n_known, got[4].n_tokens, got[4].n_known) == (1, 1, 2, 1)
    assert model.words[5] == 5 * 7 + 5 + 1 and all(r.score < 0 for r in got.values())


def test_counts_take_four_bytes_unless_they_are_very_large(spark):
    model = fit_bigrams(table(spark, [(1, "to be or not to be", None, None)]), Scratch(spark, "test-bigrams"))
    sizes = {(kind, shard): os.path.getsize(os.path.join(model.arrays.folder, file[0])) for (kind, shard), file in model.arrays.files.items()}
    assert sum(size for (kind, _), size in sizes.items() if kind == 0) == 5 * (8 + 4)  # four words and the end
    assert count_bytes(np.array([1, (1 << 32) - 1])) == 4 and count_bytes(np.array([1]), np.array([1 << 32])) == 8


@pytest.fixture(scope="module")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def test_pieces_equal_those_of_the_library(spark, piece_model):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=piece_model)
    texts = ["", " ", "a  b", "  a", "é\n b\tc ", "Hello world, hello", "x" * 500, " " * 70 + "a", "日本語 text 🎉🎉", "<s> </s> <0x41>", "\r\nab", None, " ".join(prose(9, 500))]
    codec = Codec(PieceModel(piece_model))
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [processor.encode(t or "") for t in texts]
    assert codec.decode(ids).to_pylist() == [t or "" for t in texts]
    rows = encode_texts(table(spark, [(i, t, None, None) for i, t in enumerate(texts)]), piece_model).collect()
    assert all(r.text_back and r.n_ids == len(r.ids) for r in rows)


def test_ids_do_not_depend_on_how_text_arrives(piece_model):
    model, text = PieceModel(piece_model), " ".join(prose(10, 300))
    whole, parts, rng = StreamingEncoder(model), StreamingEncoder(model), random.Random(3)
    out, at, held = [], 0, 0
    while at < len(text):
        size = rng.randint(1, 40)
        out += parts.push(text[at : at + size])
        at, held = at + size, max(held, len(parts._text))
    assert out + parts.finish() == whole.push(text) + whole.finish()
    assert held < 10 * model.longest


@pytest.mark.parametrize("job", [ngram_jaccard_join, drop_repeated_lines, mix_sources])
def test_empty_table_gives_no_rows(spark, job):
    assert job(table(spark, []).where("false")).count() == 0
