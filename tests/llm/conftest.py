from __future__ import annotations

import os

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])


@pytest.fixture
def documents(spark):
    """Builds a table of documents from texts, with further columns whose names clash with working ones."""

    def build(texts, first=0):
        rows = [(first + i, t, 7, i, None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, component long, slot int, words string")

    return build
