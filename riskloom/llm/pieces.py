"""Cutting text where no match of the byte-level split pattern can cross.

The pattern of byte-level vocabularies matches white space only as one leading
space or as a run of its own.  A match therefore ends wherever a run of other
characters ends, and the pieces found here are unions of whole matches:
encoding piece by piece gives the ids of the whole text.
"""

from __future__ import annotations

import re

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"

PIECE = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")

#: The end of a run of other characters: the text before and after it is encoded independently.
STABLE = re.compile(f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
