"""Quality votes and toxicity scores against labels that were held out."""

import random

import pytest

from routecast.llm.neighbour_quality import learn_neighbours, quality
from routecast.llm.toxic_lexicon import choose_entries, folded_words, learn_lexicon, toxicity

LABELS = "doc_id long, quality int, toxic int"
#: Stands for insults in these made-up texts.
RUDE = ("grobnok", "snarfel", "plimbor")


@pytest.fixture
def corpus(spark, make_docs, prose):
    """400 made-up documents: every fifth one shouts or repeats itself, every seventh is rude."""
    rng, pairs, labels = random.Random(9), [], []
    for i in range(400):
        text = prose(rng.randint(30, 90)).capitalize() + "."
        if i % 10 == 0:
            text = text.upper().replace(" ", "!! ")
        elif i % 10 == 5:
            text = " ".join(w for word in text.split()[:8] for w in [word] * 12)
        words = text.split(" ")
        if i % 7 == 0:
            for _ in range(4):
                words.insert(rng.randint(1, len(words)), rng.choice(RUDE))
        pairs.append((i, " ".join(words)))
        labels.append((i, int(i % 5 > 0), int(i % 7 == 0)))
    odd = [(1000, None), (1001, ""), (1002, "  "), (None, "No id here."), (3, pairs[3][1])]
    return make_docs(pairs + odd), spark.createDataFrame([*labels, (5000, 1, 1), (None, 0, 0), (4, None, None)], LABELS)


def held_out_errors(docs, score, label):
    rows = docs.where("doc_id < 400 and doc_id % 4 = 1").select("doc_id", score.alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    return sum((r.score >= 0.5) != label(r.doc_id) for r in rows) / len(rows)


def test_quality_of_held_out_documents(corpus):
    docs, labels = corpus
    score = quality(docs.text, learn_neighbours(docs, labels.where("doc_id % 4 <> 1 or doc_id is null")))
    assert held_out_errors(docs, score, lambda i: i % 5 > 0) <= 0.03
    assert all(0 <= r.s <= 1 for r in docs.where("doc_id >= 1000").select(score.alias("s")).collect())


def test_toxicity_of_held_out_documents(corpus):
    docs, labels = corpus
    lexicon = learn_lexicon(docs, labels.where("doc_id % 4 <> 1 or doc_id is null"))
    assert {w.strip() for w in lexicon.weights} == {folded_words(w)[0] for w in RUDE}
    assert held_out_errors(docs, toxicity(docs.text, lexicon), lambda i: i % 7 == 0) <= 0.03
    empty = docs.where("doc_id >= 1000").select(toxicity(docs.text, lexicon).alias("s")).collect()
    assert all(r.s < 0.5 for r in empty)


def test_disguised_words_are_found(corpus, make_docs):
    docs, labels = corpus
    lexicon = learn_lexicon(docs, labels)
    # Digits, a Cyrillic letter and a sign in place of letters.
    hidden = make_docs([(1, "ti vo gr0bn0k se"), (2, "ti vo plimbоr se"), (3, "ti vo $narfel se"), (4, "ti vo se ba")])
    got = {r.doc_id: r.s for r in hidden.select("doc_id", toxicity(hidden.text, lexicon).alias("s")).collect()}
    assert min(got[1], got[2], got[3]) > 0.5 > got[4]


def test_longest_beginning_that_stands_for_the_others_is_the_entry():
    found = choose_entries([(" gro", 40, 4.0), (" grob", 40, 5.0), (" grobn", 39, 5.1), (" grobnok ", 12, 5.2)])
    assert set(found) == {" grobn"}


def test_without_labels_scores_are_neutral(spark, make_docs, prose):
    docs, none = make_docs([(1, prose(20))]), spark.createDataFrame([], LABELS)
    assert docs.select(quality(docs.text, learn_neighbours(docs, none))).first()[0] == 0.5
    assert docs.select(toxicity(docs.text, learn_lexicon(docs, none))).first()[0] < 0.5
    empty = make_docs([])
    assert empty.select(toxicity(empty.text, learn_lexicon(empty, none))).count() == 0


def test_few_toxic_labels_without_a_telling_word(spark, make_docs, prose):
    """Three toxic examples are too few for any entry, so nothing is rejected."""
    docs = make_docs([(i, prose(30)) for i in range(40)])
    labels = spark.createDataFrame([(i, 1, int(i < 3)) for i in range(40)], LABELS)
    lexicon = learn_lexicon(docs, labels)
    assert lexicon.weights == {}
    assert all(0 <= r.s < 0.5 for r in docs.select(toxicity(docs.text, lexicon).alias("s")).collect())
