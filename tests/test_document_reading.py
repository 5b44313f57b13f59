"""Documents in plain block form are read fast, and as the YAML library reads them; the texts are made up for the test."""

from __future__ import annotations

import pytest
import yaml

from tilecat.sources.dataset_docs import _loader, read_block_form

PLAIN = """a: 'x: y # z'
b:
  c: "q"
  d:
  - - - 1.5
      - -2e3
    - - 3
      - null
  e: {}
f:
  - EPSG:3577
  - []
g:
b:
  again: 2020-01-01
"""


def test_plain_block_form_is_read_as_by_the_library():
    assert read_block_form(PLAIN) == yaml.load(PLAIN, Loader=_loader())
    assert read_block_form(PLAIN)["f"] == ["EPSG:3577", []]


@pytest.mark.parametrize("text", [
    "", "a", "- 1", "a: b c", "a: 1\n  b: 2", "a: 1\n  - 2", "a: &x 1\nb: *x", "a: !!int 1", "a: 'it''s'", 'a: "\\n"', "a: 1 # note",
    "a:\n  - 1\n  b: 2", "a:\n    b: 1\n  c: 2", "null: 1", "<<: {}", "a: b:", "---\na: 1", "a: [1, 2]", "a: |\n  b", "- a: 1\n  b: 2", "a:\t1"])
def test_everything_else_is_left_to_the_library(text):
    assert read_block_form(text) is None
