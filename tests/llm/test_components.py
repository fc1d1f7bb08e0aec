import random

import pytest

from varejo.llm import components as cc


def smallest_reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


@pytest.mark.parametrize("task_links", [cc.TASK_LINKS, 10])
def test_components_in_one_task_or_in_rounds(spark, monkeypatch, task_links):
    monkeypatch.setattr(cc, "TASK_LINKS", task_links)
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(5000, 5200)]
    links = chain + [(a, b) for a, b in ((draw.randrange(900), draw.randrange(900)) for _ in range(400)) if a != b]
    draw.shuffle(links)
    found = cc.components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == smallest_reachable(links)


def test_few_links_take_few_jobs(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(3000)], "a long, b long").repartition(6)
    spark.sparkContext.setJobGroup("few links", "")
    try:
        cc.components(links)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few links")) < 10
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
