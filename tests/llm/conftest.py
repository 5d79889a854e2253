import pytest

from brewatlas.llm import (
    arrays,
    bpe,
    decontamination,
    jaccard,
    recurring,
    segments,
    sharding,
    suffix_arrays,
)
from tests.llm import corpus
from tests.support import configured


@pytest.fixture(scope="session")
def documents(data_root) -> dict[int, str | None]:
    """Return the sf0.001 texts plus the handwritten edge cases, keyed by id."""
    return (
        corpus.read_texts(data_root / "sf0.001", "documents") | corpus.EDGE_CASE_TEXTS
    )


@pytest.fixture(scope="session")
def items(data_root) -> dict[int, str | None]:
    return (
        corpus.read_texts(data_root / "sf0.001", "benchmark") | corpus.EDGE_CASE_ITEMS
    )


@pytest.fixture(scope="session")
def corpus_dir(documents, items, tmp_path_factory) -> str:
    return corpus.write_corpus(
        tmp_path_factory.mktemp("corpus"), documents.items(), items.items()
    )


@pytest.fixture
def tiny_limits(spark, as_if_large, monkeypatch):
    """Also lower the text operators' size thresholds so that small inputs exercise the large-corpus code paths."""
    monkeypatch.setattr(arrays, "SLICE_BYTES", 300)
    monkeypatch.setattr(recurring, "BUCKET_ROWS", 8)
    monkeypatch.setattr(segments, "CROWDED_BYTES", 150)
    monkeypatch.setattr(segments, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(suffix_arrays, "STRETCH_BYTES", 50)
    monkeypatch.setattr(suffix_arrays, "MEMBERS_PER_BATCH", 16)
    monkeypatch.setattr(jaccard, "TILE_SETS", 3)
    monkeypatch.setattr(jaccard, "COMPARISONS_PER_POSTING", 0)
    monkeypatch.setattr(decontamination, "PART_BYTES", 40)
    monkeypatch.setattr(sharding, "BUCKETS_PER_BLOCK", 4)
    monkeypatch.setattr(bpe, "FREQUENT_WORD_BYTES", 0)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.fixture(params=["usual_limits", "tiny_limits"])
def any_limits(request):
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")
