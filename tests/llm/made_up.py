"""Small texts made up for the tests: invented words, copies, near copies and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, component string"


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Rows for :data:`SCHEMA`; the last two columns only clash with names that operators use."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choice("abcdeéñ日") for _ in range(r.randint(1, 6))) for _ in range(300)]
    passage = " ".join(r.choice(vocabulary) for _ in range(30))
    texts: list[str | None] = []
    for i in range(n):
        words = [r.choice(vocabulary) for _ in range(r.randint(5, 80))]
        text = " ".join(words)
        if i % 7 == 3 and texts[i - 1]:
            text = texts[i - 1].upper() if i % 2 else texts[i - 1]
        elif i % 7 == 4 and texts[i - 2]:
            text = texts[i - 2] + " extra"
        elif i % 5 == 0:
            text = text[: len(text) // 2] + "\n" + passage + "\n" + text[len(text) // 2 :]
        texts.append(text)
    texts += [None, "", " \t\n ", "one", "one two", "a" * 5000, "a" * 5000, " ".join(vocabulary * 20), None]
    rows = [(i, t, "en", [None, "b", "a", "c"][i % 4], len(t or ""), "x", None) for i, t in enumerate(texts)]
    r.shuffle(rows)
    return rows
