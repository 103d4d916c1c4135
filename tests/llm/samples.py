"""Small texts made up for the tests, and plain-Python word rules."""

import random
import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def letter_words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def runs(words, length):
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def made_up_text(seed, words=60, syllables="ka lo mi ren tu sha bel ora fi dun"):
    pick = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 3))) for _ in range(words))


ODD_TEXTS = [None, "", " \t\n", "one", "One", "É one two", "a b c", "\x00 zero", "x" * 300_000, "word " * 70_000]


def documents(spark, texts):
    """Documents with ids from 0 and columns whose names an operator might use itself."""
    rows = [(i, text, "kept", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n long")
