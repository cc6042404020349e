import random

import corpus_pipeline
from tessera.llm.common import stored
from tessera.llm.mixing import mix_documents


def prose(seed, n=120):
    drawn = random.Random(seed)
    return "\n".join(" ".join(f"w{drawn.randrange(9999)}" for _ in range(n // 4)) for _ in range(4))


def test_stages_keep_clean_documents_and_one_of_each_copy(spark, make_docs):
    rows = [(i, prose(i), "a") for i in range(30)]
    rows += [(100 + i, prose("copied"), "a") for i in range(15)]
    rows += [(200, "too short", "a"), (201, None, None), (202, "", "a")]
    docs = make_docs(rows)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs, columns = stored(stage(spark, docs, ""), name), docs.columns
        assert docs.columns == columns
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert {i: kept.get(i) for i in range(30)} == {i: prose(i) for i in range(30)}
    assert kept[100] == prose("copied") and not {200, 201, 202} & set(kept)
    assert [t for i, t in kept.items() if i > 100] in ([], [""])


def test_mixed_texts_are_made_of_the_words_taken(make_docs):
    rows = [(i, prose(i), "ab"[i % 2]) for i in range(20)]
    mixed = mix_documents(make_docs(rows)).collect()
    assert {r.source for r in mixed} == {"a", "b"}
    texts = dict((i, t) for i, t, _ in rows)
    for r in mixed:
        words = iter(texts[r.doc_id].split())
        assert r.n_chars == len(r.text) and all(w in words for w in r.text.split())
    assert any(r.text == texts[r.doc_id] for r in mixed)
    assert abs(sum(len(r.text.split()) for r in mixed) - 20 * 120) <= 128


def test_an_empty_table_gives_no_pieces(spark, make_docs):
    docs = make_docs([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
