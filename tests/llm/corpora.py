"""Small invented texts for the tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, source string, kept boolean, size int, hits string"


def docs(spark, rows):
    """Documents with extra columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, t, s, None, 7, "x") for i, t, s in rows], SCHEMA)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def odd_rows():
    """NULL, empty, blank, short, long, repeated and overlapping texts; one NULL source."""
    base, passage = prose(1, 60), prose(2, 30)
    return [
        (1, base, "a"),
        (2, None, "a"),
        (3, "", "b"),
        (4, " \n\t ", "b"),
        (5, base, "a"),
        (6, base + " end", None),
        (7, "é ü ß  " + passage, "b"),
        (8, prose(3, 40) + "\n" + passage + "\n" + prose(4, 40), "c"),
        (9, "one two three", "c"),
        (10, "one two three", "c"),
        (11, "again and again " * 40, "c"),
        (12, prose(5, 30_000), "a"),
        (12, prose(5, 30_000), "a"),
    ]
