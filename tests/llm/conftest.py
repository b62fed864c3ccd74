import pytest

from cairnway.llm.corpus import as_corpus
from cairnway.llm.tokenizer import ByteBpe
from tests.llm.corpora import (
    make_documents_df,
    load_reference_tokenizer,
    make_mixed_corpus,
)


@pytest.fixture(scope="session")
def texts():
    return make_mixed_corpus()


@pytest.fixture(scope="session")
def corpus(spark, texts):
    return as_corpus(make_documents_df(spark, texts))


@pytest.fixture(scope="session")
def tokenizer(spark):
    return ByteBpe(spark)


@pytest.fixture(scope="session")
def library():
    return load_reference_tokenizer()


@pytest.fixture(scope="session")
def token_ids(texts, library):
    return {
        doc_id: library.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
