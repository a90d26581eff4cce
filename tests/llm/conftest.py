from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame

from holdshelf.llm.lattice import PieceModel
from holdshelf.llm.queries import BYTE_LEVEL_RANKS, PIECE_MODEL
from holdshelf.llm.vocabularies import (
    Vocabulary,
    load_vocabulary,
    resolve_tokenizer_path,
)
from holdshelf.sources.workspace import materialize


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that writes rows as a two-file table (default: ``doc_id``, ``text``)."""

    def create_table(
        rows: Iterable[tuple], schema: str = "doc_id long, text string"
    ) -> DataFrame:
        rdd = spark.sparkContext.parallelize(list(rows), 2)
        return materialize(spark.createDataFrame(rdd, schema), "rows")

    return create_table


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="session")
def vocabularies() -> list[Vocabulary]:
    return [
        load_vocabulary(resolve_tokenizer_path(name))
        for name in (PIECE_MODEL, BYTE_LEVEL_RANKS)
    ]
