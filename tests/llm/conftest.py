from __future__ import annotations

import pytest

from dqimpact.llm.shipping import ship_package


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    ship_package(spark)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with NULLs, empty, repeated and very long texts, and a column that clashes."""
    line = "This line stands in many documents of the test."
    long = " ".join(f"word{n % 977} and{n % 31}" for n in range(30_000))
    texts = {
        1: None, 2: "", 3: " \n\t ", 4: "two words", 5: f"{line}\nfirst ends here", 6: f"  {line.upper()} \nsecond ends here",
        7: f"third\n{line}\n{line}", 8: long, 9: long + " tail", 10: long, 11: "é 日本 ﬁ x\x1cy  z \n\n <|endoftext|> <s>",
        12: "la " * 500, 13: f"{line}\nfourth",
    }
    rows = [(key, text, "clash") for key, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_lines string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
