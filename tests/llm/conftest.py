import pytest

from wavewarden.llm.bpe import ByteBpe
from wavewarden.session import overriding


@pytest.fixture(scope="session")
def tokenizer():
    return ByteBpe.from_ranks()


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that Python tasks process many batches."""
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
