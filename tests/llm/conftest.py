import pytest

SCHEMA = "doc_id long, text string, lang string, source string, digest string, id long, _text string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts or (doc_id, text, lang, source) rows.

    The last columns carry names that operators might use themselves.
    """

    def make(rows):
        full = [r if isinstance(r, tuple) else (i, r, "en", "a") for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, "x", 7, "y") for r in full], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts with what real tables hold now and then."""
    return [
        None, "", " \n\t ", "one", "one two", "One  two", "a a a a a a a a a a", "Straße «ça» 東京 🙂 é",
        "x" * 3000, "word " * 700, "tab\tand\x0bmore\x0c\r\nlines\n\nlines", "one two", "<|endoftext|> and <s> ▁ </s>",
        "no break space", "\x00\x01 control", "123 4567 $$$ !!! ...", "it's we'll I'd  two  spaces ",
    ]
