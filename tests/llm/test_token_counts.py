import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from assay_matrix.llm import token_counts
from assay_matrix.llm.token_counts import MODEL, count_tokens, frequent_parts, parts, splits_at_spaces

from .samples import empty_docs, made_up_text, odd_docs

CHARACTERS = ["a", "the", " ", "  ", "▁", "\n", "\t", "é", "漢", ".", "<s>", "</s>", "<0x0A>", "\0", "　", "ﬁ", "😀", "Z", "1"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def expected(definition, docs):
    model = SentencePieceProcessor(model_proto=definition)
    return sorted((-1 if r.doc_id is None else r.doc_id, len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in docs.collect())


def counted(docs, definition, **settings):
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(docs, definition, **settings).collect())


def test_counts_equal_the_library(spark, definition):
    rng = random.Random(6)
    rows = [(i, "".join(rng.choice(CHARACTERS) for _ in range(rng.randint(0, 40)))) for i in range(3000)]
    rows += [(i, made_up_text(rng, 300)) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = expected(definition, docs)
    assert counted(docs, definition) == want
    assert counted(docs, definition, most=3) == want


def test_odd_rows(spark, definition):
    docs = odd_docs(spark)
    assert counted(docs, definition) == expected(definition, docs)
    assert counted(empty_docs(spark), definition) == []


def test_models_that_reach_across_spaces_get_whole_texts(spark, definition, monkeypatch):
    monkeypatch.setattr(token_counts, "splits_at_spaces", lambda model: False)
    docs = odd_docs(spark)
    assert counted(docs, definition) == expected(definition, docs)


def test_parts_rebuild_the_text(monkeypatch):
    monkeypatch.setattr(token_counts, "STRETCH", 7)
    rng = random.Random(8)
    for _ in range(500):
        text = "".join(rng.choice(CHARACTERS) for _ in range(30))
        whole = [p for some in parts(text) for p in some]
        assert "".join(whole) == " " + text
        assert whole == token_counts.PART.findall(" " + text)


def test_frequent_parts_come_first(spark, definition):
    assert splits_at_spaces(SentencePieceProcessor(model_proto=definition))
    docs = spark.createDataFrame([(i, f"of the {i}") for i in range(100)] + [(None, "the")], "doc_id long, text string")
    assert frequent_parts(docs, 2) == [" the", " of"]
