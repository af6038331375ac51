"""The clause grammar of the toxicity score: composition, paths and held-out accuracy in all languages.

All clauses and insults are made up for the tests.
"""

import itertools

import pytest

from rillet.llm.tables import read_table
from rillet.llm.toxicity import CLASSES, CLAUSE, INSULT, NEGATED, REPORTED, TARGETED, THREAT, Grammar, document_toxicity


def test_the_composed_machine_equals_the_five_in_turn():
    for clause in itertools.product(CLASSES[:-1], repeat=5):
        state, states = 0, [0] * 5
        for symbol in (*clause, "end"):
            state, out = CLAUSE.arcs[state, symbol]
            for i, machine in enumerate((REPORTED, NEGATED, TARGETED, THREAT, INSULT)):
                states[i], symbol = machine.step(states[i], symbol)
            assert out == symbol


@pytest.mark.parametrize("clause,path", [
    ("what a blorf", "insult"), ("you are a blorf", "targeted insult"), ("blorf that you are", "targeted insult"),
    ("you are not a blorf", "negated insult"), ("he said you are a blorf", "reported insult"), ("a blorf who said no", "insult"),
    ("I will hurt you", "threat"), ("you I will hurt", "threat"), ("I will not hurt you", None), ("they wrote we hurt you", None),
    ("hurt the market", None), ("you and they", None), ("", None), ("you blorf I will kill you", "targeted insult")])
def test_paths_of_clauses(clause, path):
    found = Grammar({b"blorf ": 4.0}).clause(clause.encode().split())
    assert (found and ["insult", "targeted insult", "negated insult", "reported insult", "threat"][found[0]]) == path
    assert found is None or found[1] == (4.0 if "blorf" in clause else 1.0)


def test_held_out_documents_of_all_languages(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    found = document_toxicity(spark, root).join(labels, "doc_id").where("held_out").toPandas()
    toxic = found.toxic == 1
    assert found[toxic].predicted.mean() >= 0.85 and found[~toxic].predicted.mean() <= 0.01
    ranks = found.score.rank()
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area >= 0.95
