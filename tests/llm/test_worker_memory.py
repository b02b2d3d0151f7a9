import ctypes
import platform
import re
from pathlib import Path

import numpy as np
import pyarrow as pa

from formbook.llm.kernels.inverted_index import Block, SparseRows
from formbook.llm.kernels.neighbour_votes import build_vector_index
from formbook.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.support import create_documents_df, generate_text


def release_worker_memory(spark) -> dict[int, float]:
    """Release the Python workers' unused memory to the OS and return the megabytes released, keyed by PID."""

    def release_memory(batches):
        def read_proc_status(field: str) -> int:
            return int(
                re.search(
                    rf"\n{field}:\s+(\d+)", Path("/proc/self/status").read_text()
                )[1]
            )

        for _ in batches:
            rss_before_kb = read_proc_status("RssAnon")
            pa.default_memory_pool().release_unused()
            if platform.libc_ver()[0] == "glibc":
                ctypes.CDLL(None).malloc_trim(0)
            yield pa.record_batch(
                {
                    "pid": [read_proc_status("Pid")],
                    "freed": [(rss_before_kb - read_proc_status("RssAnon")) / 1024],
                }
            )

    reports_df = spark.range(64, numPartitions=64).mapInArrow(
        release_memory, "pid long, freed double"
    )
    return dict(reports_df.groupBy("pid").max("freed").collect())


def test_workers_do_not_retain_unused_memory_after_scoring(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 800)) for doc_id in range(600)]
    )
    labels_df = spark.range(600).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    model = fit_toxicity(docs_df, labels_df)
    workers = release_worker_memory(spark)
    assert drop_toxic(docs_df.coalesce(1), model, 2.0).count() == 600
    assert (
        max(
            freed_mb
            for pid, freed_mb in release_worker_memory(spark).items()
            if pid in workers
        )
        < 8
    )


def test_builds_index_from_block_generator():
    ones = np.ones(2, int)
    blocks = (
        Block.of(SparseRows(ones, np.array([start, start + 1]), ones))
        for start in range(0, 12, 2)
    )
    index = build_vector_index(blocks, np.ones(12), np.arange(12) != 9)
    indices, cosines = index.search(
        SparseRows(np.ones(12, int), np.arange(12), np.ones(12)), 1
    )
    assert indices[cosines == 1].tolist() == [0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 11]
    assert cosines[9, 0] == 0
