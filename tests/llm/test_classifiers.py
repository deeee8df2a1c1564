"""Quality and toxicity scores: held-out accuracy, odd texts, and the misspelling automaton."""

import numpy as np
import pyarrow as pa
import pytest

from hearth.llm import quality, toxicity

ODD_TEXTS = [None, "", " ", "x", "x" * 200_000, "a b " * 50_000, "İ\U0001f600 \x00"]


@pytest.mark.parametrize("job, label, least", [(quality.score_quality, "quality", 0.95),
                                               (toxicity.score_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, sf01, job, label, least):
    scored = job(spark, sf01)
    assert scored.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()
    assert scored.filter("score is null or score < 0 or score > 1").isEmpty()
    judged = scored.join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").filter("held_out")
    right = judged.filter(f"predicted = {label}").count()
    assert right >= least * judged.count() > 0


def test_odd_texts_and_columns(spark, sf001):
    docs = spark.createDataFrame([(i, t, 0.5, "s") for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, score double, label string")
    assert quality.keep_good_documents(spark, docs, sf001).columns == docs.columns
    clean = toxicity.drop_toxic_documents(spark, docs.union(docs), sf001)
    assert clean.count() == 2 * len(ODD_TEXTS)
    assert toxicity.drop_toxic_documents(spark, docs.filter("doc_id < 0"), sf001).count() == 0


def test_discriminant_without_a_class():
    rows = np.zeros((3, 2))
    model = quality.fit_discriminant(rows, np.array([1, 1, 1]))
    assert np.isfinite(model.score(rows)).all()
    assert np.isfinite(quality.fit_discriminant(rows[:0], np.zeros(0)).score(rows)).all()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_automaton_finds_all_words_within_one_edit():
    terms = {"idiot": 1.0, "idiotic": 2.0, "scum": 3.0, "moron": 4.0}
    automaton = toxicity.compile_lexicon(terms)
    rng = np.random.default_rng(0)
    words = list(terms) + ["scam", ""]
    for term in terms:  # made-up misspellings
        for _ in range(200):
            letters = list(term)
            for _ in range(rng.integers(1, 3)):
                place = rng.integers(len(letters))
                letters[place:place + rng.integers(2)] = rng.choice(list("idotxmrn"), rng.integers(2))
            words.append("".join(letters))
    text = " ".join(words)
    starts, lengths, _ = toxicity.find_terms(automaton, automaton.symbols(), text)
    found = {text[a:a + n] for a, n in zip(starts, lengths)}
    expected = {w for w in words for t in terms if w == t or (len(t) >= 5 and edits(w, t) <= 1)}
    assert found == expected


def test_quoted_terms_count_less():
    automaton = toxicity.compile_lexicon({"idiot": 3.0})
    abuse, quoted = toxicity.context_scores(
        automaton, pa.array(["you idiot", 'they wrote "you idiot" to me']))
    assert abuse[0] > 0 and abuse[3] > 0 and quoted[0] == quoted[3] == 0 and quoted[2] > 0


def test_only_terms_inside_quotations_are_quoted():
    automaton = toxicity.compile_lexicon({"idiot": 3.0})
    # Made-up insults.
    abuse = ["I don’t care, you idiot, you’re done", "“Hello,” you idiot, “and goodbye”",
             '"Hello," you idiot, "and goodbye"', 'a 5" pipe, you idiot, not 6" wide',
             "the dogs’ idiot, it’s the cats’", "«oui» idiot «non»", '"one\nidiot"', "“never closed, idiot"]
    quoted = ["he said “you idiot” to me", "he wrote ‘I don’t know, idiot’ to me", "„du idiot“, sagte er",
              "»du idiot«", "«idiot»", '"well, idiot"', "”din idiot”", "“he said ‘idiot’ to me”"]
    scores = toxicity.context_scores(automaton, pa.array(abuse + quoted))
    assert [row[2] > 0 for row in scores] == [False] * len(abuse) + [True] * len(quoted)
    assert [row[0] > 0 for row in scores] == [True] * len(abuse) + [False] * len(quoted)
