"""Connected components against a plain search."""

import numpy as np
import pytest

from keyfold.llm.components import components, contracted


def reached(links):
    least = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for u, v in links:
            low = min(least[u], least[v])
            changed |= least[u] != low or least[v] != low
            least[u] = least[v] = low
    return least


def random_links(seed, nodes=300, count=220):
    return np.random.default_rng(seed).integers(-nodes, nodes, (count, 2)).tolist()


@pytest.mark.parametrize("seed", range(20))
def test_contracted_links_lead_to_the_least_node(seed):
    links = random_links(seed)
    u, v = contracted(*np.array(links).T)
    found = dict(zip(u.tolist(), v.tolist(), strict=True))
    assert {node: found.get(node, node) for link in links for node in link} == reached(links)


def test_components_of_links_in_many_tasks(spark):
    chain = [[k, k + 1] for k in range(1000, 1400)]
    links = random_links(7) + chain + chain[:3]
    found = components(spark.createDataFrame(links, "u long, v long").repartition(16)).collect()
    wanted = {node: least for node, least in reached(links).items() if node != least}
    assert {r["id"]: r["component"] for r in found} == wanted


def test_no_links(spark):
    assert components(spark.createDataFrame([[1, 1]], "u long, v long")).count() == 0
