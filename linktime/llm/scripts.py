"""Map Unicode code points to scripts (writing systems)."""

import unicodedata
from functools import cache

import numpy as np

# The Unicode blocks of each script, as inclusive ranges of code points.
SCRIPT_RANGES = {
    "Latin": ((0x41, 0x36F), (0x1D00, 0x1EFF), (0xA720, 0xA7FF), (0xFB00, 0xFB06)),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F),),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF), (0xFB1D, 0xFB4F)),
    "Arabic": ((0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Gurmukhi": ((0xA00, 0xA7F),),
    "Gujarati": ((0xA80, 0xAFF),),
    "Oriya": ((0xB00, 0xB7F),),
    "Tamil": ((0xB80, 0xBFF),),
    "Telugu": ((0xC00, 0xC7F),),
    "Kannada": ((0xC80, 0xCFF),),
    "Malayalam": ((0xD00, 0xD7F),),
    "Sinhala": ((0xD80, 0xDFF),),
    "Thai": ((0xE00, 0xE7F),),
    "Lao": ((0xE80, 0xEFF),),
    "Tibetan": ((0xF00, 0xFFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

# A script's id is its index in this tuple: 0 for non-letters, 1 for letters of unlisted scripts.
SCRIPTS = ("None", "Other", *SCRIPT_RANGES)

# Scripts from this id onward have no spaces between words, so each character counts as a word.
FIRST_UNSPACED_SCRIPT = SCRIPTS.index("Kana")

# Exclusive upper bound on the code points of letters and digits.
_CODE_POINT_LIMIT = 0x32400


@cache
def script_numbers(with_digits: bool = False) -> np.ndarray:
    """Build a lookup table from code point to script id for letters and combining marks.

    If ``with_digits`` is true, digits are mapped to Latin.
    """
    script_ids = np.ones(_CODE_POINT_LIMIT + 1, np.uint8)
    for script, blocks in SCRIPT_RANGES.items():
        for first, last in blocks:
            script_ids[first : last + 1] = SCRIPTS.index(script)
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(_CODE_POINT_LIMIT)
        ]
        + ["C"]
    )
    script_ids[~np.isin(categories, ["L", "M"])] = 0
    if with_digits:
        script_ids[categories == "N"] = SCRIPTS.index("Latin")
    return script_ids
