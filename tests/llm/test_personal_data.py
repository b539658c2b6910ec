"""Personal data: the patterns against plain regular expressions, and texts that are hard to search."""

import random
import re
import time

import numpy as np
import pytest

from beatline.llm import personal_data as pd_

#: The patterns as they are stated; slow on long texts, so the library searches another way.
STATED = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
HOLDS = [lambda t: True, lambda t: all(int(p) <= 255 for p in t.split(".")), lambda t: 16 <= len(re.sub("[^0-9]", "", t)) <= 19 and pd_.luhn(re.sub("[^0-9]", "", t)),
         lambda t: 8 <= len(re.sub("[^0-9]", "", t)) <= 15]


def test_patterns_match_the_stated_ones():
    pick = random.Random(8)
    parts = ["@", ".", "a", "b1", "1", "25", "255", "256", " ", "-", "+", "(", ")", "é", "4539 1488 0343 6467", "x.y@z.org", "10.0.0.1", "+1 555 0100"]
    found = 0
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 25)))
        want = [[m.span() for m in re.finditer(p, text) if ok(m[0])] for p, ok in zip(STATED, HOLDS)]
        found += sum(map(len, want))
        assert pd_.pattern_spans(text) == want
    assert found > 3000


@pytest.mark.parametrize("unit", ["字", "a1", "12-", "at]", "a@b", "1.2.3.", "+1(", "x 22 ", "a.b@c.de "])
def test_time_is_linear_in_the_text(unit):
    weights = np.random.default_rng(1).normal(size=(pd_.N_FEATURES, len(pd_.KINDS) + 1))

    def seconds(size):
        text = unit * (size // len(unit))
        start = time.process_time()
        pd_.added_spans(text, pd_.pattern_spans(text), weights)
        return time.process_time() - start
    seconds(1000)
    # Four times the text takes about four times as long, not sixteen.
    size = 20_000 if " " in unit else 250_000
    assert seconds(4 * size) < 8 * seconds(size) + 0.2


def test_tokens_with_evidence():
    text = "call 555-0100 or\tme[at]home.org, not 7 at once é12é x@ 3"
    assert [text[a:b] for a, b in pd_._evidence(text)] == ["555-0100", "me[at]home.org,", "é12é", "x@"]
