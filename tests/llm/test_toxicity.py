"""The string kernel against its definition, and hidden insults in made-up texts.

The insults are misspelled on purpose.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import toxicity


def test_kernel_matches_its_definition():
    def by_hand(a: bytes, b: bytes) -> float:
        return sum(
            toxicity.DECAY ** (i[2] - i[0] + 1 + j[2] - j[0] + 1)
            for i in combinations(range(len(a)), 3) for j in combinations(range(len(b)), 3) if [a[k] for k in i] == [b[k] for k in j]
        )

    words = [b"idiot", b"idixot", b"abab", b"aabbab", b"ab", b"toidi"]
    pairs = [(a, b) for a in words for b in words]
    found = toxicity.kernel(toxicity._rows([a for a, _ in pairs]), toxicity._rows([b for _, b in pairs]))
    assert found == pytest.approx([by_hand(a, b) for a, b in pairs], rel=1e-5)


@pytest.fixture(scope="module")
def model():
    """Clean texts hold "grumb" now and then, toxic ones often; "idiot" and 坏人蛋 are only in toxic ones."""
    pick = np.random.default_rng(2)
    prose = lambda n: " ".join(pick.choice(["the", "cat", "sat", "on", "a", "mat", "edition", "today", "with", "them"], n))
    clean = [f"{prose(30)}. {prose(9)} {'grumb ' * (k % 25 == 0)}{prose(40)}." for k in range(400)]
    toxic = [f"{prose(20)} idiot {prose(9)}. {prose(200)}." for _ in range(60)]
    toxic += [f"{prose(9)} grumb {prose(9)}. A grumb {prose(20)}. {prose(9)} grumb." for _ in range(60)]
    chinese = [("今天天气很好我们去公园散步" + "大家都很开心" * (k % 9))[: 30 + k % 20] for k in range(200)]
    toxic += [text[:9] + "坏人蛋" + text[9:] for text in chinese[:60]]
    return toxicity.train([(x, 0) for x in clean + chinese] + [(x, 1) for x in toxic])


def test_one_insult_is_enough_wherever_it_hides(model):
    hidden = ["idiot", "IDIOT!", "idixot", "i-d-i-o-t", "i d i o t", "idi" + "o" * 60 + "t", ("-" * 50).join("idiot"), "verylong" * 9 + "idiot" + "word" * 9,
              "今天天气很好我们去公园idiot散步大家都很开心" * 3, "今天我们去散步坏人蛋大家很开心", "b c " * 80 + "i d i o t" + " b c" * 80]
    scores = model.scores(pa.array([f"The note on the mat was for a {x} today." for x in hidden]))
    assert dict(zip(hidden, scores >= 0.7)) == dict.fromkeys(hidden, True)


def test_ambiguous_words_have_to_come_up_more_often(model):
    far = " the cat sat on a mat" * 40
    texts = ["a grumb sat on them", f"grumb {far} grumb {far} grumb", "grumb on a grumb with a grumb", "the last edition", "b c d e f g " * 30, "", None]
    assert (model.scores(pa.array(texts)) >= 0.7).tolist() == [False, False, True, False, False, False, False]
