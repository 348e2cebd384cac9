"""Small corpora made up for these tests, with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame

COLUMNS = "doc_id long, text string, lang string, source string, print string, size int, row int, score string, start int"


@pytest.fixture(scope="session")
def words() -> list[str]:
    """An invented vocabulary in which a few words are frequent."""
    rng = random.Random(5)
    made = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    return [w for i, w in enumerate(made) for _ in range(max(1, 40 - i))]


@pytest.fixture(scope="session")
def odd_rows(words) -> list[tuple]:
    """(doc_id, text, source): null and empty texts, a very long one, copies, repeated rows, a null id and source."""
    rng = random.Random(6)

    def text(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    rows = [(i, text(rng.choice((1, 2, 5, 30, 120))), f"s{i % 4}") for i in range(60)]
    long = text(60_000)
    passage = text(60)
    rows += [(100, None, "s1"), (101, "", "s1"), (102, " \t\n", None), (103, long, "s2"), (104, long.replace(" ", "\n ", 50), "s2"),
             (105, long + " end", "s2"), (106, "Ünïcode, «ok» 世界   x", None), (None, rows[3][1], "s3"), (None, None, None),
             (3, rows[3][1], "s3"), (3, rows[3][1], "s3"), (4, text(40), "s0"),
             (107, text(30) + " " + passage + " " + text(20), "s1"), (108, passage + " " + text(80), "s1")]
    return rows + [(200 + i, rows[9][1], "hot") for i in range(40)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows) -> DataFrame:
    """The odd rows with further columns whose names an operator might use itself."""
    return spark.createDataFrame([(i, t, None, s, "p", 1, 2, "x", 3) for i, t, s in odd_rows], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return spark.createDataFrame([], COLUMNS)
