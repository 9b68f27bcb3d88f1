"""Small made-up documents with odd rows, shared by the corpus tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, kept string, spans int"


def made_up_texts() -> list[str | None]:
    """Invented prose with copies, near copies, shared passages, and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 8))) for _ in range(300)]
    prose = [" ".join(rng.choices(words, k=rng.randint(3, 400))).capitalize() + "." for _ in range(25)]
    passage = " ".join(rng.choices(words, k=25))
    return [
        *prose,
        prose[3], prose[3].replace(" ", "\n"), prose[4] + " ", prose[5] + " more", prose[6][:-9] + "end.",
        prose[7] + " " + passage, passage + "! " + prose[8], passage.upper(), passage[:49], passage[10:60],
        None, "", " \t\n", "a", "a  b   c \n d", "na" * 400, "x" * 60, "<|endoftext|> it's 3 ½ İ",
        " ".join(rng.choices(words, k=5000)),
    ]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with missing and repeated ids and clashing column names."""
    prose = " ".join(f"word{k}" for k in range(40))
    rows = [(1, prose), (1, prose), (2, prose), (None, prose), (None, None), (None, "mail a@b.example"), (4, "other")]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
