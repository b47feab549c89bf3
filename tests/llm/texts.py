"""Documents made up for the tests, and plain rereadings of the word rules."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans int, quality int"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng, n):
    return " ".join(rng.choice(["The", "of", "and", "été", "Straße", "x1", "one,", "two.", "\n", "three"])
                    + rng.choice(["", "", str(rng.randrange(40))]) for _ in range(n))


def made_up(spark, seed=1, n=60):
    """Copies, near copies, shared passages, and rows with nothing in them. Two
    extra columns carry the names of columns that operators add."""
    rng = random.Random(seed)
    passage, texts = prose(rng, 60), [None, "", " \n\t ", "one", "one", "Two words", "a" * 5000, "é" * 700]
    for _ in range(n):
        text = prose(rng, rng.choice([8, 40, 150, 400]))
        texts += [text, *[text] * rng.choice([0, 0, 2])]
        words = text.split(" ")
        words[rng.randrange(len(words))] = "edited"
        texts += [" ".join(words)] * rng.choice([0, 1]) + [text + " " + passage + " end"] * rng.choice([0, 0, 1])
    rows = [(i * 3, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "Z", None]), len(t or ""), 1, 2)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4), {r[0]: r[1] or "" for r in rows}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)
