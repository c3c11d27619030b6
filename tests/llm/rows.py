"""Small made-up documents for the corpus operators, odd ones among them."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = "the of and to in that river stone cloud green paper night under seven walk bright over ledger sail copper wind north quiet hand".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY) + pick.choice(["", "", "", str(pick.randint(0, 99))]) for _ in range(words))


def edited(text: str, seed: int, edits: int) -> str:
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"edit{pick.randint(0, 999)}"
    return " ".join(words)


def documents() -> list[tuple[int, str | None]]:
    """Unrelated texts, exact and near copies, shared passages and odd texts, by id."""
    base, passage = prose(1, 200), prose(2, 60)
    texts = [prose(10 + i, 40 + 13 * i) for i in range(12)] + [base] * 3 + [edited(base, i, 1 + i % 6) for i in range(14)]
    texts += [f"{prose(50 + i, 30)}\n{passage}\n\t{prose(70 + i, 20)}" for i in range(5)]
    texts += [None, "", " \n\t ", "one", "one two", "One  TWO", "a b a b a b a b a b a b a b a b a b a b", "é ß 漢字 😀 " * 9, "word " * 3000, "x" * 40_000]
    order = list(range(len(texts)))
    random.Random(3).shuffle(order)
    return [(number, texts[i]) for number, i in enumerate(order)]
