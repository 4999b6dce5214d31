from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample: str) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
