import random

from skytally.llm.components import connected_components
from skytally.workspace import working_tables
from tests.llm.corpora import reference_connected_components
from tests.support import LARGE_SCALE_CONF, settings


def test_connected_components_handles_chains_hubs_and_self_loops_with_small_batches(
    spark,
):
    rng = random.Random(1)
    chain = rng.sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(1500, leaf) for leaf in range(1000, 2000)],
        (7000, 7000),
        (1, 2),
        (1, 2),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(140)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )

    small_batch_conf = {
        **LARGE_SCALE_CONF,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    with settings(spark, small_batch_conf), working_tables(
        spark, "test"
    ) as materialize:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long"), materialize
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
