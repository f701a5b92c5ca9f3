"""Small random texts for the tests, with odd ones among them."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \t\n", "é", "one", "a b c", "A\x0bb\x0cC", "日本 語", " x y", "word " * 3000]


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lowered(text: str | None) -> str:
    """A to Z in lower case; other letters stay."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed: int, length: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return "".join(f"w{rng.randrange(vocabulary)}{rng.choice(['', '', '', ',', '.'])}{rng.choice('     ' + chr(10))}"
                   for _ in range(length))


def changed(text: str, seed: int, every: int) -> str:
    """A copy with about one word in ``every`` replaced."""
    rng = random.Random(seed)
    return " ".join(f"new{rng.randrange(10 ** 6)}" if rng.randrange(every) == 0 else w for w in words(text))
