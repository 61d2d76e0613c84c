import random

import pytest

SYLLABLES = ["ba", "co", "di", "fu", "ge", "hi", "jo", "ka", "lu", "me", "no", "pa", "re", "si", "to", "vu"]


@pytest.fixture()
def prose():
    """A function that invents prose for the tests: so many words, the same for the same seed."""
    def write(seed, count):
        source = random.Random(seed)
        return " ".join("".join(source.choices(SYLLABLES, k=source.choice([1, 2, 2, 3]))) for _ in range(count))
    return write
