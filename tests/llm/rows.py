"""Small texts made up for these tests, odd ones included."""

from random import Random

WORDS = "the of stone river quiet lamp under green paper walks seven over, market. Tall".split()
SCHEMA = "doc_id long, text string, note string"


def prose(chance: Random, words: int) -> str:
    return " ".join(chance.choice(WORDS) + str(chance.randint(0, 40)) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Empty, null, blank, repeated, oddly spaced, many-script and very long texts."""
    chance = Random(5)
    long = prose(chance, 30_000)
    return [None, "", "   ", "\n\n", "one", "One  two\tthree\n", "a b c d", "a b c d", "été 日本語 naïve ½ 🎉\x1cx\x85y",
            "<|endoftext|> is plain text", "x" * 5000, "it's we'll  \n \n 12345 -- !?", long, long, None]


def documents(spark, texts: list[str | None] | None = None):
    texts = odd_texts() if texts is None else texts
    return spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], SCHEMA)
