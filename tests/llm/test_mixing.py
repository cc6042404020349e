import random

import pytest

from tessera.llm.mixing import apportion, mix_documents, mix_plan, share_targets


def by_highest_quotient(targets, limits, seats):
    got = [0] * len(targets)
    for _ in range(min(seats, sum(limits))):
        i = max((i for i in range(len(got)) if got[i] < limits[i]), key=lambda i: (targets[i] / (2 * got[i] + 1), -i))
        got[i] += 1
    return got


@pytest.mark.parametrize("seed", range(8))
def test_quotas_equal_one_by_one_awards(seed):
    drawn = random.Random(seed)
    targets = [drawn.uniform(1, 1000) for _ in range(9)]
    limits = [drawn.randrange(1, 80) for _ in targets]
    seats = drawn.randrange(0, sum(limits) + 5)
    assert apportion(targets, limits, seats) == by_highest_quotient(targets, limits, seats)


def test_capped_targets_are_shared_again():
    targets = share_targets([10, 1000, 90], [5, 2, 1], 3)
    assert targets[0] == 30 and targets[2] == 270 and targets[1] == pytest.approx(800)


def test_mix_meets_targets_and_repeats_itself(make_docs):
    drawn = random.Random(3)
    rows = [(i, "w " * drawn.randrange(0, 400), [None, "a", "b", ""][i % 4]) for i in range(400)]
    rows += [(1000, None, "a"), (1001, " \n\t ", None)]
    docs = make_docs(rows)
    plan = {r.doc_id: r for r in mix_plan(docs, rows_per_group=40).collect()}
    assert len(plan) == len(rows)
    for source in (None, "a", "b", ""):
        own = [r for r in plan.values() if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * 64
    assert all(r.taken <= 3 * r.size for r in plan.values())
    assert all(r.taken == sum(s.words * len(s.shards) for s in r.spans) for r in plan.values())
    again = {r.doc_id: r.taken for r in mix_plan(docs.repartition(7), rows_per_group=40).collect()}
    assert again == {k: r.taken for k, r in plan.items()}


def test_only_documents_at_the_ends_are_cut(make_docs):
    drawn = random.Random(5)
    texts = {f"{i} " + "w " * drawn.randrange(50, 1500) + "end": "ab"[i % 2] for i in range(200)}
    rows = [(None if i % 3 else i, text, source) for i, (text, source) in enumerate(texts.items())]
    mixed = mix_documents(make_docs(rows)).collect()
    assert len(mixed) > 150 and {r.source for r in mixed} == {"a", "b"}
    for source in "ab":
        cut = [r.text for r in mixed if r.source == source and r.text not in texts]
        assert len(cut) <= 2
        assert all(any(part in text for text in texts) for part in cut)


def test_empty_table_and_no_words(make_docs):
    assert mix_plan(make_docs([])).count() == 0
    assert [r.taken for r in mix_plan(make_docs([(1, None), (2, "")])).collect()] == [0, 0]
