"""The line rules on ordinary prose, verse, source code and page furniture."""

from __future__ import annotations

import argparse
import bisect
import inspect
import json.decoder

import pytest

from tillroll.llm import quality_rules


@pytest.mark.parametrize("line", [
    "She had always loved to read more books in winter than in summer.",
    "He took the log in both hands and carried it to the fire.",
    "The committee asked everyone to sign up for one of the three evening courses.",
    "x += 1", "if a == b:", "return (a | b) | c", "Help!!!", "## Results",
])
def test_ordinary_lines_stay(line):
    assert quality_rules.good_line(line)


@pytest.mark.parametrize("line", [
    "Log in | Sign up", "Home | About | Shop | Help", "All rights reserved", "Click here to read more about our cookie policy.",
    "Start » Garden » Tools", "some*** words$$$ with%%% signs###",
])
def test_page_furniture_goes(line):
    assert not quality_rules.good_line(line)


@pytest.mark.parametrize("module", [argparse, bisect, json.decoder])
def test_source_code_comes_through_whole(module):
    code = inspect.getsource(module)
    assert quality_rules.clean_lines(code)[:2] == (code.split("\n"), 0)


def test_refrains_stay_but_are_counted():
    verse = "\n".join(f"The wind was in verse {k}\nAnd the rain, it raineth every day\n" for k in range(4))
    assert quality_rules.clean_lines(verse) == (verse.split("\n"), 0, 3)
