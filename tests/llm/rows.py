"""Made-up documents for the tests: plain, repeated, odd and empty ones."""

import random

WORDS = "the of and river stone cloud lamp green seven walk table north paper sail under light bread coin".split()


def text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "s", str(rng.randrange(9))]) for _ in range(n))


def documents(spark, n: int = 60):
    """Ids, texts and languages, with a column that clashes with result names."""
    rng = random.Random(3)
    rows = [(i, text(rng, rng.randrange(60, 160)), rng.choice(["en", "de", None]), "x") for i in range(n)]
    odd = ["", None, " \t\n", "one", "two words", "Ünï ß 数据 🙂", "a\n\na\nA \na", "#$%& <b> " * 30, "same words here again " * 40]
    rows += [(1000 + i, t, "en", None) for i, t in enumerate(odd)] + [(1003, "one", None, "x"), (0, rows[0][1], "en", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
