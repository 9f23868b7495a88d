import pytest

#: Made-up texts that any operator must take: null, empty, blank, one word, ties, repeats, odd letters, no spaces.
ODD_TEXTS = [None, "", " \t\r\n\x0b\x0c ", "word", "aaa aaaa aaa", "Same text here.", "Same  text\nhere.", "Same text here.",
             "ΣΑΣ İx ñé 中文字 🙂👍🏽 ٣½ ﬁ", "'s 'RE don't!!! ... <|endoftext|>x <|startoftext|>", "ab" * 20_000,
             "one two three four five six seven " * 3_000]


@pytest.fixture()
def odd_docs(spark):
    """Odd texts with a null id, a repeated row, a repeated id and columns whose names operators use themselves."""
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (3, "word"), (4, "another text under one id")]
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows],
                                 "doc_id long, text string, ids string, kept string, score int")


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
