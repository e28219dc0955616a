"""Connected components of a document graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from monthwise.operators.components import connected_components

EDGES_PER_BLOCK = 1_000_000


def find_connected_components(
    edges_df: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``(doc_id, group)`` for each document connected to one with a lower id.

    Blocks of ``(left, right)`` edges are first contracted to stars within each partition.
    Near-duplicates form short chains, so few shuffle iterations are needed afterwards.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= links_per_block:
                yield _contract_to_stars(pa.concat_batches(block))
                block = []
        if block:
            yield _contract_to_stars(pa.concat_batches(block))

    coalesced_df = edges_df.select("left", "right").coalesce(
        edges_df.count() // links_per_block + 1
    )
    star_edges_df = coalesced_df.mapInArrow(contract_partition, "left long, right long")
    return connected_components(star_edges_df, "left", "right").toDF("doc_id", "group")


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return an edge from each non-root document to the lowest id reachable within the block."""
    ids, endpoints = np.unique(
        [edges["left"].to_numpy(), edges["right"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = ids[parent] != ids
    return pa.record_batch(
        {"left": ids[is_non_root], "right": ids[parent][is_non_root]}
    )
