"""Small document tables, made up for the tests, with odd rows among them."""

import random

WORDS = "the of river stone quick amber field no letter wind über café naïve market seven copper".split()


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) + str(rng.randrange(900)) for _ in range(words))


def documents(spark, texts, first_id=0):
    rows = [(first_id + i, text, "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")


ODD = [None, "", "   ", "x", "a" * 200_000, prose(1), prose(1), prose(1) + " tail", prose(2, 3000)]
