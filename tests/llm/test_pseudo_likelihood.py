import math
import random

from citelink.llm import pseudo_likelihood


def test_held_out_texts_score_above_shuffled_ones(documents):
    pick = random.Random(9)
    after = {f"w{i}": [f"w{(i * 7 + k) % 60}" for k in range(3)] for i in range(60)}  # each word allows three next ones

    def text(n):
        out = ["w1"]
        while len(out) < n:
            out.append(pick.choice(after[out[-1]]))
        return out

    docs = documents(*[(i, " ".join(text(400))) for i in range(1000)]).coalesce(2)
    model = pseudo_likelihood.train(docs)
    rows = []
    for i in range(30):
        held = text(200)
        rows += [(2 * i, " ".join(held)), (2 * i + 1, " ".join(pick.sample(held, len(held))))]
    rows += [(100, None), (101, ""), (101, ""), (102, "w1"), (None, "rare " * 50_000)]
    found = pseudo_likelihood.score(documents(*[(*r, "x") for r in rows], columns="doc_id long, text string, n_words string"), model).collect()
    scores = {r.doc_id: r for r in found}
    assert len(found) == len(rows) and scores[100].log_likelihood == 0 and scores[101].per_word is None
    assert sum(scores[2 * i].per_word > scores[2 * i + 1].per_word + 0.5 for i in range(30)) >= 29
    assert all(r.log_likelihood <= 0 for r in found)


def test_each_word_is_learned(documents):
    cycle = [f"w{i}" for i in range(10)]
    docs = documents(*[(i, " ".join(cycle * 40)) for i in range(500)], columns="doc_id long, text string").coalesce(2)
    found = pseudo_likelihood.score(documents((0, " ".join(cycle * 40)), columns="doc_id long, text string"), pseudo_likelihood.train(docs)).collect()
    assert found[0].per_word > -0.5


def test_masks_cover_each_word_once():
    masks = [pseudo_likelihood._masked(1003, turn) for turn in range(pseudo_likelihood.MASKED)]
    assert sorted(x for mask in masks for x in mask) == list(range(1003))


def test_probabilities_of_all_words_add_up_to_one(documents):
    own = [f"often{i}" for i in range(pseudo_likelihood.SYMBOLS - 1)]
    rare = {f"rare{i}": 1 + i % 5 for i in range(400)}
    docs = documents((1, " ".join(own * 6)), (2, " ".join(w for w, n in rare.items() for _ in range(n))), columns="doc_id long, text string")
    single = [*own, *rare, "unseen"]
    found = pseudo_likelihood.score(documents(*enumerate(single), columns="doc_id long, text string"), pseudo_likelihood.train(docs)).collect()
    scores = {single[r.doc_id]: r.log_likelihood for r in found}
    assert math.isclose(sum(map(math.exp, scores.values())), 1, rel_tol=1e-4)
    assert math.isclose(scores["rare4"] - scores["rare0"], math.log(5), rel_tol=1e-6)


def test_empty_table(documents):
    docs = documents(columns="doc_id long, text string")
    assert pseudo_likelihood.score(docs, pseudo_likelihood.train(docs)).collect() == []
