"""The stored chunk index after additions, edits, removals and repeated runs, on made-up documents."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from tickweave.operators.document_index import stored_chunks, sync_documents
from tickweave.sources.schemas import TABLES
from tickweave.sources.tables import scratch_path

LONG = "\n\n".join(f"parte {n} " + "palavra " * 90 for n in range(4))


def _files(spark, rows):
    """Rows of (file_id, path, body, month of 2024)."""
    return spark.createDataFrame([(i, path, body, None, datetime(2024, month, 1)) for i, path, body, month in rows], TABLES["doc_files"])


def _content(chunks):
    return sorted((r.path, r.chunk_no, r.text, r.file_id, tuple(r.embedding or ())) for r in chunks.collect())


def test_empty_folder_gives_an_empty_index(spark):
    index = scratch_path(spark, "index")
    assert sync_documents(_files(spark, []), index).count() == 0
    sync_documents(_files(spark, [(1, "a.md", "um", 1)]), index)
    assert [tuple(r) for r in sync_documents(_files(spark, []), index).collect()] == [("a.md", 1, 0, 0)]
    assert stored_chunks(spark, index).count() == 0
