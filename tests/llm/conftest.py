"""Small made-up documents with odd rows, shared by the operators' tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, name string, size string, document string, h string"
ENGLISH = "the of and to in is that for with was on are this have from they which their there would about people time other".split()
GERMAN = "der die das und nicht ist ein mit sich auf für auch werden über zwischen können größer schließlich straße müssen durch".split()


def build_texts() -> list[str | None]:
    """Invented prose in two languages, with copies, shared lines and passages, and odd texts."""
    r = random.Random(3)

    def prose(words, n):
        return " ".join(r.choice(words) + r.choice(["", "", "", ",", "."]) for _ in range(n))

    passage = prose(ENGLISH, 60)
    line = "This line is found in very many documents of the corpus, word for word."
    texts: list[str | None] = []
    for i in range(60):
        words = GERMAN if i % 3 == 0 else ENGLISH
        text = "\n".join(prose(words, r.randint(5, 40)) for _ in range(r.randint(1, 5)))
        if i % 5 == 0:
            text += "\n \t" + (line.upper() if i % 2 else line) + " "
        if i % 7 == 0:
            text = passage + " " + text
        texts.append(text)
    texts += [texts[4], texts[4] + " ", texts[4].replace(" ", "  ", 3), texts[9] + " end"]
    texts += [None, "", " \n\t", "\n", "x", "12345 !!", "a " * 3000, "日本語のテキスト 😀 " * 5, "\x01\x1c\x85 odd　spaces  here", prose(ENGLISH, 30_000)]
    return texts


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    return list(enumerate(build_texts()))


@pytest.fixture(scope="session")
def docs(spark, texts) -> DataFrame:
    """The texts as documents, with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 11 == 0 else "de" if i % 3 == 0 else "en", None if i % 13 == 0 else f"s{i % 4}", len(t or ""),
             "x", "y", "z", "w") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def repeated(docs) -> DataFrame:
    """Every row twice, and rows without an id."""
    return docs.union(docs).union(docs.limit(3).selectExpr("cast(null as bigint) as doc_id", *docs.columns[1:]))
