import os
import random

import pytest

NAMES = ["alder", "birch", "cedar", "dogwood", "elm", "fir", "ginkgo", "hazel", "iris", "juniper", "kapok", "larch"]


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(rng: random.Random, words: int) -> str:
    """Invented text of so many words, a line break after every twelfth."""
    out = [rng.choice(NAMES) + rng.choice(["", "s", "y", ",", "."]) + str(rng.randrange(40)) * (rng.random() < 0.1) for _ in range(words)]
    return "\n".join(" ".join(out[i : i + 12]) for i in range(0, words, 12))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Documents made up for the tests: copies, near copies, shared passages, odd and empty ones."""
    rng = random.Random(5)
    base, shared = prose(rng, 300), prose(rng, 90)
    near = lambda n: " ".join("changed" if i % n == 7 else w for i, w in enumerate(base.split(" ")))
    rows = [base, base, near(150), near(90), near(20), None, "", " \n\n ", "one", "two words", "é" * 500, "ab " * 300]
    rows += [f"{prose(rng, 40)}\n{shared}\n{prose(rng, 40)}" for _ in range(6)]
    rows += [prose(rng, rng.choice([3, 30, 400])) for _ in range(20)] + [prose(rng, 6000)]
    return [(3 * i + 1, t) for i, t in enumerate(rows)] + [(1, base), (None, "a row without an id"), (None, None)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(d, t, "x", "mine", i) for i, (d, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, key int").repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, score string, key int")
