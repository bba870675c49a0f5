"""Small documents made up for the tests, with copies, near copies, nulls and odd texts."""

from __future__ import annotations

import random
import re

SPACES = r"[\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, id long, cell int"


def words_of(text: str | None) -> list[str]:
    return [w for w in re.split(SPACES, text or "") if w]


def fold(text: str) -> str:
    """A-Z as a-z, all else unchanged."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def some_documents(n: int = 120, seed: int = 1) -> list[tuple]:
    """Invented word salad; a third of the rows come from one source."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeüé", k=rng.randint(1, 7))) for _ in range(400)]
    shared = " ".join(rng.choices(vocabulary, k=60))
    texts: list[str | None] = [None, "", " \t\n", "one", "one two", "One  two", "a" * 5000, "x y " * 3000]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.5 or len(texts) < 20:
            own = rng.choices(vocabulary, k=rng.randint(5, 300))
            texts.append(" ".join(w + rng.choice(["", "", "", ",", ".\n", "\t"]) for w in own))
        elif kind < 0.6:
            texts.append(f"{rng.choice(vocabulary)} {shared}\n{' '.join(rng.choices(vocabulary, k=30))}")
        elif kind < 0.75:
            texts.append((rng.choice(texts) or "").replace(" ", "  ", 1))
        else:
            near = words_of(rng.choice(texts))
            for _ in range(rng.randint(0, 1 + len(near) // 40)):
                near[rng.randrange(len(near)) if near else 0 :][:1] = []
                if near:
                    near[rng.randrange(len(near))] = rng.choice(vocabulary).upper()
            texts.append(" ".join(near))
    rows = []
    for i, text in enumerate(texts):
        source = "hot" if i % 3 == 0 else rng.choice(["a", "b", None])
        rows.append((i * 7 % 1009, text, rng.choice(["en", "de", None]), source, len(text or ""), "x", 5, 1))
    return rows
