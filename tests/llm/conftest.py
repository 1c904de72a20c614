import random

import pytest

from tests.llm.corpus import junk, prose, table
from tillhouse.llm import queries
from tillhouse.llm.vocabularies import read_unigram_model, tokenizer_path


@pytest.fixture(scope="session")
def codec():
    return queries.load_codec(tokenizer_path(queries.RANKS_FILE))


@pytest.fixture(scope="session")
def pieces():
    return read_unigram_model(tokenizer_path(queries.PIECES_FILE))


@pytest.fixture(scope="session")
def labelled_folder(spark, tmp_path_factory) -> str:
    """Write a fully labelled synthetic corpus in which every fourth document is low quality."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("labelled")
    documents = table(spark, ((n, (prose if n % 4 else junk)(rng)) for n in range(240)))
    documents.write.parquet(f"{data_dir}/documents.parquet")
    labels = documents.selectExpr("doc_id", "int(doc_id % 4 > 0) AS quality")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def quality_model(spark, labelled_folder):
    return queries.train_quality_model(spark, labelled_folder)
